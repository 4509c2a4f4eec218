import itertools
import random
from collections import defaultdict

import numpy as np

from triagekit.llm import mixing


def shared_by_weight(sizes, weights, budget, most=2):
    """Deals the budget by weight and deals what full sources cannot take again."""
    targets = dict.fromkeys(sizes, 0.0)
    open_, left = [s for s in sizes if sizes[s]], budget
    while left > 1e-9 and open_:
        whole = sum(weights[s] for s in open_)
        excess = 0.0
        for s in open_:
            targets[s] += left * weights[s] / whole
            excess += max(targets[s] - most * sizes[s], 0)
            targets[s] = min(targets[s], most * sizes[s])
        open_, left = [s for s in open_ if targets[s] < most * sizes[s]], excess
    return targets


def test_knapsack_is_as_near_as_trying_all_choices():
    r = random.Random(1)
    for _ in range(200):
        sizes = np.array(r.sample(range(1, 30), r.randint(1, 4)))
        counts = np.array([r.randint(0, 3) for _ in sizes])
        budget = r.randint(0, int(sizes @ counts) + 3)
        taken = mixing.knapsack(sizes, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        best = min(abs(int(sizes @ np.array(c)) - budget) for c in itertools.product(*[range(n + 1) for n in counts]))
        assert abs(int(sizes @ taken) - budget) == best


def test_lengths_keep_their_share_and_meet_the_budget():
    r = np.random.default_rng(2)
    sizes, counts = np.arange(20, 1020), r.integers(1, 50, 1000)
    total = int(sizes @ counts)
    taken = mixing.counts_by_length(sizes, counts, total // 3)
    assert int(sizes @ taken) == total // 3 and (taken <= counts).all()
    share = (sizes * taken).reshape(10, -1).sum(1) / (sizes * counts).reshape(10, -1).sum(1)
    assert np.abs(share - 1 / 3).max() < 0.05


def test_mix_meets_targets_and_repeats_itself(spark):
    r = random.Random(3)
    rows = [(k, r.choice(["a", "b", "é", "B", "tiny", None]), " \t".join(["x"] * r.choice([1, 7, 7, 7, r.randint(1, 90)])))
            for k in range(3000)]
    rows = [x for x in rows if x[1] != "tiny" or x[0] < 60]
    rows += [(5000, "a", None), (5001, "void", "  \n"), (5002, "b", ""), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    clashing = docs.selectExpr("*", "1 as size", "2 as place", "3 as target", "4 as passes")
    found = mixing.mixed_documents(clashing).collect()
    assert sorted(found) == sorted(mixing.mixed_documents(docs.repartition(7)).collect())
    assert sorted(x.doc_id for x in found) == sorted(x[0] for x in rows)

    words = {(k, s): len((t or "").split()) for k, s, t in rows}
    source_of = {k: s for k, s, _ in rows}
    names = sorted({s for _, s, _ in rows if s is not None}) + [None]
    sizes = defaultdict(int)
    for k, s, t in rows:
        sizes[s] += len((t or "").split())
    targets = shared_by_weight(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes.values()))
    taken = defaultdict(int)
    for x in found:
        source = source_of[x.doc_id]
        assert x.size == words[x.doc_id, source] and x.source_size == sizes[source]
        assert abs(x.target - targets[source]) < 1e-6 * max(targets[source], 1)
        assert x.taken in (0, x.size, 2 * x.size)
        taken[source] += x.taken
    assert all(abs(taken[s] - targets[s]) < 3 for s in names)


def test_one_source_and_no_rows(spark):
    docs = spark.createDataFrame([(k, "s", "one two") for k in range(4)], "doc_id long, source string, text string")
    assert sorted(x.taken for x in mixing.mixed_documents(docs).collect()) == [2, 2, 4, 4]
    assert mixing.mixed_documents(docs.limit(0)).collect() == []
    assert [x.taken for x in mixing.mixed_documents(docs.selectExpr("doc_id", "source", "null as text")).collect()] == [0] * 4
