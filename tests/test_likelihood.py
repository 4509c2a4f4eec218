import math
import random

import numpy as np

from triagekit.operators.likelihood import LogisticModels


def frame(spark, rows):
    return spark.createDataFrame([tuple(map(float, r)) for r in rows], ["label_num", *(f"x{k}" for k in range(1, len(rows[0])))])


def test_bounds_of_one_group_difference_equal_a_search_by_hand(spark):
    # made-up counts: 30 of 40 events in one group, 10 of 60 in the other
    rows = [(1, 1)] * 30 + [(0, 1)] * 10 + [(1, 0)] * 10 + [(0, 0)] * 50
    models = LogisticModels(frame(spark, rows), ["x1"])
    fit = models.fit()[0]
    assert abs(fit.coefficients[1] - math.log(3 / 0.2)) < 1e-7
    assert abs(fit.std_errors[1] - math.sqrt(1 / 30 + 1 / 10 + 1 / 10 + 1 / 50)) < 1e-6

    def best(slope):  # the intercept is fitted by halving
        def pull(a):
            return 40 - 60 / (1 + math.exp(-a)) - 40 / (1 + math.exp(-a - slope))
        low, high = -40.0, 40.0
        for _ in range(200):
            mid = (low + high) / 2
            low, high = (mid, high) if pull(mid) > 0 else (low, mid)
        return 10 * low + 30 * (low + slope) - 60 * math.log1p(math.exp(low)) - 40 * math.log1p(math.exp(low + slope))

    for bound in models.profile_bounds(fit, 1.92)[1]:
        assert abs(fit.log_likelihood - best(bound) - 1.92) < 2e-4


def test_separated_groups_have_one_infinite_bound(spark):
    r = random.Random(1)
    rows = [(1, 1, r.random()) for _ in range(30)] + [(k % 3 == 0, 0, r.random()) for k in range(60)]
    models = LogisticModels(frame(spark, rows), ["x1", "x2"])
    low, high = models.profile_bounds(models.fit()[0], 1.92)[1]
    assert high == math.inf and 0 < low < 10


def test_candidate_models_are_fitted_together(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 3))
    y = rng.random(500) < 1 / (1 + np.exp(-(x @ [1.0, -0.5, 0.0] + 0.3)))
    models = LogisticModels(frame(spark, np.column_stack((y, x)).tolist()), ["x1", "x2", "x3"])
    full, small, empty = models.fit([[1, 2, 3], [1, 2], []])
    assert small.coefficients[3] == 0 and max(small.aic, full.aic) < empty.aic
    assert abs(empty.coefficients[0] - math.log(y.mean() / (1 - y.mean()))) < 1e-7
    assert small.log_likelihood <= full.log_likelihood
