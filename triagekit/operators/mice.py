"""Multiple imputation by chained equations.

Incidents are dealt at random into shards of bounded size.  A shard is a simple
random sample of all rows, so models fitted on it estimate what models of the
whole table would, and every completed set of a shard runs its whole chain in
one task, in memory and without a shuffle between steps.  All rows of all
shards are imputed; tables of up to ``SHARD_ROWS`` rows form one shard.

A sweep visits the numeric columns in turn: a linear model of the column on all
others, a draw of its coefficients from their posterior, and for each missing
cell one of the observed values whose prediction is nearest.  Category columns
predict nothing, so they need no sweeps: each is drawn once, after the last
one, from a multinomial model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit.session import materialize

#: Rows that one task imputes.
SHARD_ROWS = 100_000
RIDGE = 1e-5
NO_VALUE = "(missing)"


def indicators(factors: pd.DataFrame) -> np.ndarray:
    """One column of 0 and 1 per level, without the first of each factor."""
    columns = [np.ones(len(factors))]
    for name in factors:
        for level in np.unique(factors[name])[1:]:
            columns.append((factors[name] == level).to_numpy(float))
    return np.stack(columns, 1)


def predictions(flags: np.ndarray, kind: np.ndarray, others: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Predictions for rows that have the indicators ``flags[kind]`` and the columns ``others``."""
    width = flags.shape[1]
    return (flags @ beta[:width])[kind] + beta[width:] @ others


def posterior_draw(flags: np.ndarray, kind: np.ndarray, others: np.ndarray, y: np.ndarray,
                   rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Predictions of ``y`` by least squares, and coefficients drawn from their posterior.

    Rows of one kind share their indicators, so these are summed by kind.
    """
    def summed(v: np.ndarray | None) -> np.ndarray:
        return np.bincount(kind, v, len(flags))

    mixed = np.array([flags.T @ summed(o) for o in others]).reshape(len(others), flags.shape[1])
    xx = np.block([[(flags * summed(None)[:, None]).T @ flags, mixed.T], [mixed, others @ others.T]])
    v = np.linalg.inv(xx + np.diag(np.maximum(np.diag(xx), 1.0)) * RIDGE)
    beta = v @ np.concatenate((flags.T @ summed(y), others @ y))
    fitted = predictions(flags, kind, others, beta)
    sigma = np.sqrt(((y - fitted) ** 2).sum() / rng.chisquare(max(len(y) - len(beta), 1)))
    return fitted, beta + sigma * np.linalg.cholesky((v + v.T) / 2) @ rng.standard_normal(len(beta))


def matched(predicted: np.ndarray, values: np.ndarray, wanted: np.ndarray, donors: int,
            rng: np.random.Generator) -> np.ndarray:
    """For each wanted prediction the value of one of the ``donors`` rows predicted nearest to it."""
    lot, order = rng.random(len(predicted)), np.argsort(predicted)
    donors = min(donors, len(values))
    turn = rng.integers(0, donors, len(wanted))  # the nearest row is 0
    predicted = predicted[order]
    first = np.diff(predicted, prepend=-np.inf) != 0
    level, starts = np.cumsum(first) - 1, np.append(np.flatnonzero(first), len(order))
    tied = np.flatnonzero(np.diff(starts)[level] > 1)
    order[tied] = order[tied][np.argsort(level[tied] + lot[order[tied]])]  # equal predictions in any order
    seen = np.argsort(wanted)  # neighbours are found faster in order
    wanted, turn = wanted[seen], turn[seen]
    place = np.searchsorted(predicted, wanted)
    edged = np.concatenate(([-np.inf], predicted, [np.inf]))
    below, above = place - 1, place.copy()
    for passed in range(donors):  # walk away from the wanted value, always to the nearer side
        down = wanted - edged[below + 1] <= edged[above + 1] - wanted
        if passed < donors - 1:
            on = turn > passed
            below -= down & on
            above += ~down & on
    # of equal predictions below, those within reach are taken from the first on
    reach = np.clip(place - donors, 0, len(order) - min(2 * donors, len(order)))
    same = level[below]
    below = np.maximum(starts[same], reach) + starts[same + 1] - 1 - below
    found = np.empty(len(wanted), values.dtype)
    found[seen] = values[order[np.where(down, below, above)]]
    return found


def chances(x: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Probability of every class; the last one is the baseline."""
    z = np.column_stack((x @ b, np.zeros(len(x))))
    z = np.exp(z - z.max(1, keepdims=True))
    return z / z.sum(1, keepdims=True)


def products(x: np.ndarray, weights: np.ndarray, kind: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """``x.T @ diag(weights) @ x``, where the first columns of ``x`` are ``kinds[kind]``."""
    own = x[:, kinds.shape[1]:]
    weighted = own * weights[:, None]
    mixed = kinds.T @ np.array([np.bincount(kind, c, len(kinds)) for c in weighted.T]).reshape(-1, len(kinds)).T
    shared = (kinds * np.bincount(kind, weights, len(kinds))[:, None]).T @ kinds
    return np.block([[shared, mixed], [mixed.T, weighted.T @ own]])


def drawn_classes(x: np.ndarray, y: np.ndarray, wanted: np.ndarray, rng: np.random.Generator,
                  kind: np.ndarray | None = None, width: int = 0) -> np.ndarray:
    """Classes for the rows ``wanted``, drawn from a multinomial model of ``y`` on ``x``.

    The model is fitted by Newton steps with a standard normal prior, and its
    coefficients are drawn from the posterior before they are used.  Rows of
    one ``kind`` share their first ``width`` columns, which are summed by kind.
    """
    classes, code = np.unique(y, return_inverse=True)
    k, d = len(classes) - 1, x.shape[1]
    if not k:
        return np.repeat(classes, len(wanted))
    middle, spread = x.mean(0), np.where(x.std(0) > 0, x.std(0), 1.0)
    middle[0] = 0.0  # the intercept
    x, wanted = (x - middle) / spread, (wanted - middle) / spread
    truth, b = np.eye(k + 1)[code][:, :k], np.zeros((d, k))
    _, at, kind = np.unique(np.zeros(len(x), int) if kind is None else kind, return_index=True, return_inverse=True)
    kinds = x[at, :width]

    def loss(b: np.ndarray) -> float:
        return (b ** 2).sum() / 2 - np.log(np.maximum(chances(x, b)[np.arange(len(x)), code], 1e-300)).sum()

    now = loss(b)
    for _ in range(30):
        p = chances(x, b)[:, :k]
        slope = (x.T @ (truth - p) - b).T.ravel()
        bend = np.eye(k * d)
        for i in range(k):
            for j in range(i, k):
                part = products(x, p[:, i] * ((i == j) - p[:, j]), kind, kinds)
                bend[i * d:i * d + d, j * d:j * d + d] += part
                if i != j:
                    bend[j * d:j * d + d, i * d:i * d + d] += part.T
        step, size = np.linalg.solve(bend, slope).reshape(k, d).T, 1.0
        while (after := loss(b + size * step)) > now and size > 1e-6:
            size /= 2
        if now - after < 1e-6 * abs(now):
            break
        b, now = b + size * step, after
    b = b + np.linalg.solve(np.linalg.cholesky(bend).T, rng.standard_normal(k * d)).reshape(k, d).T
    edge = chances(wanted, b).cumsum(1)
    return classes[np.minimum((edge < rng.random((len(wanted), 1))).sum(1), k)]


def completed(rows: pd.DataFrame, numeric: list[str], digits: list[str], factors: list[str], sweeps: int,
              donors: int, rng: np.random.Generator) -> pd.DataFrame:
    """``rows`` with all missing cells of ``numeric`` and ``digits`` filled.

    A column without any observed value here takes that of its ``_spare`` column.
    """
    rows = rows.copy()
    kind = rows.groupby(factors, sort=False).ngroup().to_numpy() if factors else np.zeros(len(rows), int)
    flags = indicators(rows[factors].iloc[np.unique(kind, return_index=True)[1]])  # one row per kind
    missing = {c: rows[c].isna().to_numpy() for c in (*numeric, *digits)}
    for c in (*numeric, *digits):
        if missing[c].all():
            rows[c] = rows[f"_spare_{c}"]
            missing[c][:] = False
    values = {c: rows[c].to_numpy(float, copy=True) for c in numeric if rows[c].notna().any()}
    for c, v in values.items():
        v[missing[c]] = rng.choice(v[~missing[c]], missing[c].sum())
    places = {c: (np.flatnonzero(~missing[c]), np.flatnonzero(missing[c])) for c in values if missing[c].any()}
    for _ in range(sweeps):
        for c, (known, gaps) in places.items():
            others = [o for name, o in values.items() if name != c]
            beside, wanted = (np.array([o[at] for o in others]).reshape(len(others), len(at)) for at in (known, gaps))
            y = values[c][known]
            fitted, drawn = posterior_draw(flags, kind[known], beside, y, rng)
            values[c][gaps] = matched(fitted, y, predictions(flags, kind[gaps], wanted, drawn), donors, rng)
    x = np.column_stack((flags[kind], *values.values()))
    for c in digits:
        if missing[c].any():
            known = rows[c].to_numpy(float, copy=True)
            known[missing[c]] = drawn_classes(x[~missing[c]], known[~missing[c]], x[missing[c]], rng,
                                              kind[~missing[c]], flags.shape[1])
            rows[c] = known
    return rows.assign(**values)


def chained_impute(df: DataFrame, key: str, numeric: list[str], digits: list[str] = (), factors: list[str] = (),
                   m: int = 5, sweeps: int = 40, seed: int = 500, donors: int = 5,
                   shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``imp, key`` and all imputed columns: the original rows (``imp`` 0) and ``m`` completed sets.

    ``df`` holds one row per ``key``.  ``numeric`` columns become double and are
    filled by predictive mean matching, ``digits`` become int and are drawn from
    a multinomial model.  ``factors`` predict; their nulls are a level.
    """
    numeric, digits, factors = list(numeric), list(digits), list(factors)
    base = materialize(df.select(
        key, *[F.col(c).cast("double").alias(c) for c in numeric], *[F.col(c).cast("int").alias(c) for c in digits],
        *[F.coalesce(F.col(f).cast("string"), F.lit(NO_VALUE)).alias(f) for f in factors]))
    shards = max(-(-base.count() // shard_rows), 1)
    spare = base.agg(*[F.min(c).alias(f"_spare_{c}") for c in (*numeric, *digits)])
    copies = (base.crossJoin(F.broadcast(spare))  # one row
              .withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(shards)))
              .withColumn("imp", F.explode(F.sequence(F.lit(1), F.lit(m)))))
    columns = ["imp", key, *numeric, *digits]

    def complete(shard: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng([seed, *map(int, shard)])
        rows = rows.sort_values(key, ignore_index=True)
        return completed(rows, numeric, digits, factors, sweeps, donors, rng)[columns]

    original = base.withColumn("imp", F.lit(0)).select(columns)
    # more partitions than groups, so that few groups wait for one another
    filled = (copies.repartition(min(8 * m * shards, 20_000), "imp", "_shard").groupBy("imp", "_shard")
              .applyInPandas(complete, original.schema))
    return materialize(original.unionByName(filled))


def imputation_diagnostics(stacked: DataFrame, numeric: list[str]) -> DataFrame:
    """Nulls left, mean, SD and drift from the original per set and column, with the sets ranked.

    Drift is the absolute change of mean and SD over the original SD.  Rank 1
    has the smallest sum of drifts; the original (``imp`` 0) has no rank.
    """
    found = stacked.unpivot(["imp"], list(numeric), "variable", "value").groupBy("imp", "variable").agg(
        F.count_if(F.col("value").isNull()).alias("nulls"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"))
    found = materialize(found)  # one row per set and column
    first = found.where("imp = 0").select("variable", F.col("mean").alias("_mean"), F.col("sd").alias("_sd"))
    moved = F.abs(F.col("mean") - F.col("_mean")) + F.abs(F.col("sd") - F.col("_sd"))
    found = found.join(F.broadcast(first), "variable").withColumn("drift", F.try_divide(moved, F.col("_sd")))
    ranks = (found.where("imp > 0").groupBy("imp").agg(F.sum(F.coalesce("drift", F.lit(0.0))).alias("_total"))
             .select("imp", F.row_number().over(Window.orderBy("_total", "imp")).alias("set_rank")))
    return found.join(F.broadcast(ranks), "imp", "left").select(
        "imp", "variable", "nulls", "mean", "sd", "drift", "set_rank")
