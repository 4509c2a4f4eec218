import hashlib
import os
import random
from collections import defaultdict

import numpy as np

from triagekit.llm import components, lattice, shingle_join, substrings


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def made_up_documents(seed):
    """Texts made up for the test: copies, edited copies and shared passages."""
    r = random.Random(seed)
    word = lambda: "w%d" % r.randint(0, 3000)
    passage = [word() for _ in range(40)]
    texts = [None, "", "one", "One", "two words"]
    for k in range(25):
        base = [word() for _ in range(r.randint(4, 150))]
        texts.append(" ".join(base))
        for _ in range(r.randint(0, 4)):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = word()
            texts.append("\n".join(copy[:3]) + "  " + " ".join(copy[3:] + (passage if r.random() < 0.3 else [])))
    r.shuffle(texts)
    return list(enumerate(texts))


def test_components_find_the_smallest_id(spark):
    r = random.Random(1)
    links = [(r.randint(0, 200), r.randint(0, 200)) for _ in range(120)] + [(k, k + 1) for k in range(300, 340)]
    got = {x.id: x.component_id for x in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({x for link in links for x in link}, links)
    assert got == {k: v for k, v in want.items() if k != v}


def test_jaccard_groups_equal_comparing_all_pairs(spark):
    rows = made_up_documents(4)
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, n_shingles int")
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in shingle_join.similar_documents(docs).collect()}
    want = smallest_reachable(sets, links)
    assert len(links) > 10
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}


def test_near_misses_of_a_large_group_keep_their_links(spark):
    r = random.Random(8)
    word = lambda: "w%d" % r.randint(0, 5000)
    base = [word() for _ in range(90)]
    rows = []
    # made up for the test: copies of one text with up to eight changed words, many of them just below the threshold
    for k in range(150):
        copy = list(base)
        for _ in range(r.randint(0, 8)):
            copy[r.randrange(len(copy))] = word()
        rows.append((k, " ".join(copy)))
        if k % 10 == 0:
            copy[r.randrange(len(copy))] = word()
            rows.append((1000 + k, " ".join(copy)))
    rows.append((1000, rows[30][1]))
    sets = {}
    for i, text in rows:
        words = text.split()
        sets.setdefault(i, []).append({tuple(words[k:k + 5]) for k in range(len(words) - 4)})
    alike = lambda x, y: 100 * len(x & y) >= 75 * len(x | y)
    links = [(a, b) for a in sets for b in sets if a < b and any(alike(x, y) for x in sets[a] for y in sets[b])]
    want = smallest_reachable(sets, links)
    got = {x.doc_id: x.component_id for x in shingle_join.similar_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == want
    assert len(set(want.values())) > 5


def stored_bytes(spark):
    top = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(top) for f in names)


def test_the_jaccard_join_stores_less_than_the_texts(spark):
    r = random.Random(6)
    words = lambda n: " ".join("w%d" % r.randint(0, 10**6) for _ in range(n))
    # made up for the test: every two texts share an eighth of their words, which is too little for a link
    texts = [f"{words(700)} {passage}" for passage in (words(100) for _ in range(150)) for _ in range(2)]
    before = stored_bytes(spark)
    groups = shingle_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert groups.where("doc_id <> component_id").count() == 0
    assert stored_bytes(spark) - before < sum(map(len, texts))


def test_mentioned_documents_are_picked_where_they_lie(spark):
    docs = spark.range(0, 50_000, 1, 4).selectExpr("id * 7 - 9000 as doc_id", "string(id) as text")
    pairs = spark.createDataFrame([(7 * k - 9000, 7 * k - 8300) for k in range(0, 40_000, 400)] + [(1, None)], "a long, b long")
    picked = shingle_join.mentioned(docs, pairs)
    got = {x.doc_id for x in picked.collect()}
    wanted = {x for pair in pairs.collect()[:-1] for x in pair}
    assert wanted <= got and len(got) < len(wanted) + 50
    assert "hashpartitioning(doc_id" not in picked._jdf.queryExecution().executedPlan().toString()


def test_removed_passages_equal_checking_every_window(spark):
    rows, first = made_up_documents(5), {}
    words = {i: (text or "").split() for i, text in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    docs = spark.createDataFrame([(*x, "x") for x in rows], "doc_id long, text string, spans string")
    got = {x.doc_id: x for x in substrings.remove_repeats(docs).collect()}
    for i, w in words.items():
        keep = [True] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                keep[k:k + 13] = [False] * 13
        left = [x for x, stays in zip(w, keep) if stays]
        assert (got[i].n_words, got[i].n_removed, got[i].kept_words) == (len(w), keep.count(False), " ".join(left))
        assert (got[i].text or "").split() == left
    assert sum(x.n_removed for x in got.values()) > 0
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_lattice_links_equal_all_cosines(spark):
    r = np.random.default_rng(3)
    x = r.standard_normal((120, 64))
    x[60:] = x[:60] + r.standard_normal((60, 64)) * r.uniform(0.02, 0.4, (60, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (200, None), (201, [0.0] * 64), (202, [float("nan")] * 64), (203, [1.0, 2.0]), (204, [1.0, 2.0])]
    got = {g.vec_id: g for g in lattice.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i].n_links for i in range(120)])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum() > 0
    assert [got[i].n_links for i in (200, 201, 202, 203, 204)] == [0, 0, 0, 1, 1]


def test_a_document_loaded_twice_is_kept_once(spark):
    import corpus_pipeline
    long = " ".join(f"word{i}" for i in range(80))
    rows = [(1, long), (1, long), (2, "another text " + long[::-1]), (3, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(d.doc_id for d in kept.collect()) == [1, 2]
