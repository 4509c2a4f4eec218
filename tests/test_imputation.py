import statistics
from collections import defaultdict

import numpy as np
import pandas as pd

from triagekit.operators import mice


def test_matched_values_come_from_the_nearest_predictions():
    rng = np.random.default_rng(1)
    for n in (1, 3, 5, 8, 60):
        predicted = rng.integers(0, 25, n).astype(float)
        values, wanted = np.arange(n), rng.random(400) * 30 - 2
        for w, v in zip(wanted, mice.matched(predicted, values, wanted, 5, rng)):
            far = np.sort(np.abs(predicted - w))
            assert abs(predicted[v] - w) <= far[min(5, n) - 1] + 1e-12
    chosen = mice.matched(np.zeros(50), np.arange(50), np.zeros(4000), 5, rng)
    assert len(set(chosen)) == 5  # ties are broken once for all, then drawn evenly
    assert min(np.unique(chosen, return_counts=True)[1]) > 650


def test_drawn_classes_follow_their_predictors():
    rng = np.random.default_rng(2)
    x = np.column_stack((np.ones(6000), rng.integers(0, 2, 6000), rng.normal(50, 9, 6000)))
    truth = np.where(x[:, 1] == 1, rng.choice([1, 2, 6], 6000, p=[0.7, 0.2, 0.1]),
                     rng.choice([1, 2, 6], 6000, p=[0.1, 0.3, 0.6]))
    drawn = mice.drawn_classes(x[:3000], truth[:3000], x[3000:], rng)
    for flag in (0, 1):
        found, real = (y[x[3000:, 1] == flag] for y in (drawn, truth[3000:]))
        assert all(abs((found == k).mean() - (real == k).mean()) < 0.06 for k in (1, 2, 6))
    split = np.column_stack((np.ones(80), np.arange(80) >= 40)).astype(float)  # separated classes
    assert (mice.drawn_classes(split, np.arange(80) // 40, split, rng) == np.arange(80) // 40).mean() > 0.75
    assert set(mice.drawn_classes(split, np.full(80, 4), split[:3], rng)) == {4}


def test_missing_values_follow_the_other_columns():
    rng = np.random.default_rng(3)
    a = rng.normal(100, 20, 4000)
    rows = pd.DataFrame({"a": a, "b": a / 2 + rng.normal(0, 2, 4000), "f": "x"})
    gaps = rng.random(4000) < 0.4
    full = mice.completed(rows.assign(b=rows["b"].mask(gaps)), ["a", "b"], [], ["f"], 5, 5, rng)
    error = full["b"][gaps] - rows["b"][gaps]
    assert error.std() < 3.5 and abs(error.mean()) < 0.3 and (full["b"][~gaps] == rows["b"][~gaps]).all()


def test_every_set_is_complete_whatever_the_shards(spark):
    rows = [(i, float(60 + i % 40) if i % 7 else None, float(i) if i == 5 else None, None, i % 6 + 1 if i % 3 else None,
             "x" if i % 2 else None) for i in range(240)]
    df = spark.createDataFrame(rows, "id long, a double, rare double, never double, g int, f string")
    out = mice.chained_impute(df, "id", ["a", "rare", "never"], ["g"], ["f"], m=3, sweeps=2, shard_rows=50)
    found = defaultdict(dict)
    for x in out.collect():
        found[x.imp][x.id] = x
    assert {k: len(v) for k, v in found.items()} == {0: 240, 1: 240, 2: 240, 3: 240}
    for i, a, rare, never, g, _ in rows:
        assert tuple(found[0][i])[2:] == (a, rare, never, g)
        for k in (1, 2, 3):
            x = found[k][i]
            assert x.never is None and x.rare == 5.0
            assert x.a == a if a is not None else x.a in {r[1] for r in rows}
            assert x.g == g if g is not None else x.g in range(1, 7)
    assert len({tuple(found[k][i].g for i in range(0, 240, 3)) for k in (1, 2, 3)}) == 3
    assert mice.chained_impute(df.limit(0), "id", ["a"], ["g"], ["f"]).count() == 0


def test_draws_by_kind_of_row_equal_plain_least_squares():
    rng = np.random.default_rng(4)
    flags, kind = np.array([[1.0, 0, 0], [1, 1, 0], [1, 0, 1]]), rng.integers(0, 3, 500)
    others = rng.normal(80, 9, (2, 500))
    y = 3 * kind + others[0] - others[1] / 2 + rng.normal(0, 1, 500)
    fitted, _ = mice.posterior_draw(flags, kind, others, y, rng)
    x = np.column_stack((flags[kind], *others))
    assert np.abs(fitted - x @ np.linalg.lstsq(x, y)[0]).max() < 0.05


def test_donors_are_the_nearest_in_order():
    for n in (1, 4, 9, 200):
        rng = np.random.default_rng(n)
        predicted, wanted = rng.integers(0, 60, n) / 2, rng.random(300) * 32 - 1
        found = predicted[mice.matched(predicted, np.arange(n), wanted, 5, np.random.default_rng(7))]
        again = np.random.default_rng(7)
        again.random(n)  # the order of equal predictions
        turn = again.integers(0, min(5, n), 300)
        far = np.sort(np.abs(predicted - wanted[:, None]), axis=1)
        assert (np.abs(found - wanted) == far[np.arange(300), turn]).all()


def test_class_draws_by_kind_of_row_equal_plain_draws():
    rng = np.random.default_rng(5)
    flags, kind = np.array([[1.0, 0, 0], [1, 1, 0], [1, 0, 1]]), rng.integers(0, 3, 900)
    x = np.column_stack((flags[kind], rng.normal(80, 9, 900)))
    y = np.where(rng.random(900) < 0.6, kind, rng.integers(0, 3, 900))
    plain = mice.drawn_classes(x[:600], y[:600], x[600:], np.random.default_rng(6))
    assert (plain == mice.drawn_classes(x[:600], y[:600], x[600:], np.random.default_rng(6), kind[:600], 3)).all()
