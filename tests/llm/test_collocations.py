import random
import re
from collections import Counter, defaultdict

import numpy as np

from triagekit.llm import collocations


def strongest_phrases(rows, most=3, least=10, top=2000):
    """Counts all phrases in one dictionary per language."""
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            piece = [w for w in re.split("[ \t]", piece) if w]
            words[lang] += len(piece)
            for k in range(1, most + 1):
                found[lang].update(zip(*[piece[i:] for i in range(k)]))
    out = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 50 * f[p[i:i + k]]}
        scored = []
        for p in often.keys() - inside:
            cuts = [(10**6 * f[p]**2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_texts(seed, rows):
    """Texts made up for the test from few words, so that phrases repeat."""
    r = random.Random(seed)
    names = ["a", "B", "b", "é", "É", "-", "x\xa0y", "the", "The", "of", "#"] + ["w%d" % k for k in range(12)]
    gaps = [" "] * 9 + ["  ", "\t", ", ", "\n", ".", " ? ", "\x0b", ":"]
    for _ in range(rows):
        text = "".join(r.choice(names) + r.choice(gaps) for _ in range(r.choice([0, 1, 2, 40, 200])))
        yield r.choice(["en", "en", "en", "de", None, "", "two\nlines,", "."]), text


def test_phrases_equal_a_count_in_one_dictionary(spark, monkeypatch):
    rows = list(made_up_texts(1, 400)) + [("en", None), ("fr", None), ("fr", "...")] + [("en", "hot pair " * 9000)]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "2 as phrase", "3 as length")
    monkeypatch.setattr(collocations, "SHARD_BYTES", 3000)
    monkeypatch.setattr(collocations, "RANGE_BYTES", 20_000)
    found = sorted(tuple(x) for x in collocations.collocations(docs, top=50).collect())
    assert found == strongest_phrases(rows, top=50) and len(found) > 100
    found = sorted(tuple(x) for x in collocations.collocations(docs, most_words=4, least=3).collect())
    assert found == strongest_phrases(rows, most=4, least=3)


def test_scores_of_products_beyond_64_bits(spark, monkeypatch):
    a, left, right = 3 * 10**12 + 7, 5 * 10**12 + 1, 3 * 10**12 + 9
    counts = spark.createDataFrame(
        [(0, "en", "", 10**14), (1, "en", "x", left), (1, "en", "y", right), (2, "en", "x y", a)],
        "length int, lang string, phrase string, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts)
    assert collocations.collocations(counts).first()["score"] == 10**6 * a * a // (left * right)


def test_automaton_gives_back_its_phrases():
    r = np.random.default_rng(1)
    rows = np.unique(r.integers(0, 9, (300, 4)), axis=0)
    counts = np.where(r.random(len(rows)) < 0.1, r.integers(1, 1 << 40, len(rows)), 1)
    levels = collocations.automaton(rows, counts)
    assert len(levels[-2]) < len(rows)  # equal endings are shared
    back = collocations.paths(collocations.unpacked(collocations.packed(*levels)))
    assert (back[0] == rows).all() and (back[1] == counts).all()


def test_no_rows_and_no_words(spark):
    docs = spark.createDataFrame([("en", " . "), (None, None)], "lang string, text string")
    assert collocations.collocations(docs).collect() == []
    assert collocations.collocations(docs.limit(0)).collect() == []
