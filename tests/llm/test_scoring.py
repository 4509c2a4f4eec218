import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from triagekit.llm import quality, rules, toxicity

# Made up for the test: plain, repeated, symbol-laden and shouting texts.
WORDS = "river stone garden letter window summer market bridge yellow paper silent morning".split()


def plain(r, n=80):
    return " ".join(r.choice(WORDS) + str(r.randint(0, 99)) for _ in range(n))


def test_rule_measures_and_verdicts(spark):
    r = random.Random(2)
    rows = [plain(r), None, "", " \n\t", "a b a b a b a b", "x\nx\n\nx\n y", plain(r, 49), "go on " * 60,
            " ".join(w + " ###" for w in plain(r).split()), plain(r).upper(), "one\u00a0two \u00e9"]
    docs = spark.createDataFrame([(i, x, 7) for i, x in enumerate(rows)], "doc_id long, text string, n_words int")
    got = {g.doc_id: g for g in rules.quality_verdicts(docs).collect()}
    for i, text in enumerate(rows):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        times = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k, x in enumerate(zip(w, w[1:], w[2:])) if times[x] > 1 for j in range(3)}
        assert got[i][1:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                               len(lines) - len(set(lines)), len(covered))
    assert [i for i, g in got.items() if g.kept] == [0]
    assert [d.doc_id for d in rules.passing_documents(docs).collect()] == [0]
    assert rules.quality_verdicts(docs.limit(0)).count() == 0


def test_length_alone_fails_no_text(spark):
    r = random.Random(4)
    known = [a + str(i) for i in range(300) for a in WORDS]
    book = " ".join(r.choice(known) for _ in range(200_000))
    narrow = " ".join(r.choice(known[:100]) for _ in range(5000))
    docs = spark.createDataFrame([(1, book), (2, narrow)], "doc_id long, text string")
    assert {g.doc_id: g.kept for g in rules.quality_verdicts(docs).collect()} == {1: True, 2: False}
    assert [d.doc_id for d in rules.passing_documents(docs).collect()] == [1]


def test_additive_model_learns_an_interaction():
    r = np.random.default_rng(0)
    x = r.uniform(size=(4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert 0 < quality.fit(x[:0], y[:0]).score(x[:1])[0] < 1


def test_models_on_held_out_texts(spark):
    r = random.Random(5)
    rows = []
    for i in range(600):
        bad = i % 3 == 0
        rows.append((i, plain(r) + (" grumblefish!" * r.randint(1, 7) if bad else ""), int(bad), int(not bad)))
    docs = spark.createDataFrame([(a, b) for a, b, _, _ in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(a, c, d) for a, _, c, d in rows], "doc_id long, toxic int, quality int")
    toxic = toxicity.toxic_probabilities(docs, toxicity.train(docs, labels)).collect()
    assert {g.doc_id for g in toxic if g.toxic} == {a for a, _, bad, _ in rows if bad}
    scores = quality.score_documents(docs, quality.train(docs, labels)).collect()
    unseen = [g.predicted == rows[g.doc_id][3] for g in scores if g.held_out and g.doc_id < 900]
    assert len(scores) == 601 and np.mean(unseen) > 0.9
    empty = toxicity.toxic_probabilities(docs, toxicity.train(docs, labels.limit(0))).where("toxic").count()
    assert empty == 0


def test_rules_with_more_rejections_per_second_come_first(spark):
    docs = spark.range(4000).selectExpr("repeat(id, 40) as text")
    text = F.col("text")
    slow = F.length(F.regexp_replace(text, "(1+2|1+3|9+1)+$", "")) < 0
    order = rules.order_rules(docs, {"none": slow, "few": text.startswith("11"), "all": text.isNotNull()})
    assert order == ["all", "few", "none"]
    assert rules.order_rules(docs.limit(0), {"a": slow}) == ["a"]
