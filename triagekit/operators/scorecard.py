"""A scorecard that is learned once, stored as a table, and applied anywhere.

The stored model has one row per bin of every kept predictor: where the bin
lies, what it adds to the logit and its points; the row ``base`` holds what all
incidents share.  A session that reads the table can score without refitting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from triagekit import constants as K
from triagekit.operators.likelihood import LogisticModels
from triagekit.operators.woe import MISSING, learn_bins, woe_expressions
from triagekit.session import materialize

FACTOR = K.CARD_PDO / math.log(2)
MODEL_SCHEMA = ("variable string, bin string, lo double, hi double, levels array<string>, woe double, "
                "coefficient double, logit double, points int")


def selected_terms(models: LogisticModels) -> tuple[list[int], object]:
    """Backward selection by AIC: the numbers of the kept terms, and their fit.

    All candidates of a step are fitted in the same passes.
    """
    kept = list(range(1, models.size))
    best = models.fit([kept])[0]
    while kept:
        trials = [[t for t in kept if t != out] for out in kept]
        fits = models.fit(trials)
        k = min(range(len(fits)), key=lambda k: fits[k].aic)
        if fits[k].aic >= best.aic:
            break
        kept, best = trials[k], fits[k]
    return kept, best


def learn_scorecard(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str,
                    positive: str = "Y") -> DataFrame:
    """Bins, selected logistic model and points, learned from ``train`` alone.

    Missing values are a bin of their own.  A predictor that does not improve
    the AIC is left out of the result.
    """
    variables = [*numeric, *categorical]
    bins = learn_bins(train, numeric, categorical, label, positive)
    found = bins.collect()  # a few bins per predictor
    woe = woe_expressions(bins, numeric, categorical)
    frame = materialize(train.select((F.col(label) == positive).cast("double").alias("label_num"),
                                     *[woe[v].cast("double").alias(f"woe_{v}") for v in variables]))
    kept, fit = selected_terms(LogisticModels(frame, [f"woe_{v}" for v in variables]))
    base = float(fit.coefficients[0])
    rows = [("base", None, None, None, None, None, None, base,
             round(K.CARD_POINTS - FACTOR * (base + math.log(1 / K.CARD_ODDS))))]
    for k in kept:
        weight = float(fit.coefficients[k])
        rows += [(x["variable"], x["bin"], x["lo"], x["hi"], x["levels"], x["woe"], weight, weight * x["woe"],
                  round(-FACTOR * weight * x["woe"])) for x in found if x["variable"] == variables[k - 1]]
    return train.sparkSession.createDataFrame(rows, MODEL_SCHEMA)


def _bin_value(bins: list[Row], field: str) -> Column:
    """What the bin of a row's value adds; values that no bin holds add 0."""
    value, out = F.col(f"`{bins[0]['variable']}`"), F.when(F.lit(False), F.lit(0))
    for x in bins:
        if x["bin"] == MISSING:
            inside = value.isNull()
        elif x["levels"] is None:
            inside = (value >= x["lo"]) & (value < x["hi"])
        else:
            inside = value.cast("string").isin(x["levels"])
        out = out.when(inside, F.lit(x[field]))
    return out.otherwise(F.lit(0))


def apply_scorecard(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``logit, probability, score`` and ``points``; a low score means great need."""
    rows = model.collect()  # a few bins per predictor
    by_variable: dict[str, list[Row]] = {}
    for x in rows:
        by_variable.setdefault(x["variable"], []).append(x)
    base = by_variable.pop("base")[0]
    logit, points = F.lit(base["logit"]), F.lit(base["points"])
    for _, bins in sorted(by_variable.items()):
        logit, points = logit + _bin_value(bins, "logit"), points + _bin_value(bins, "points")
    return (df.withColumn("logit", logit.cast("double")).withColumn("probability", 1 / (1 + F.exp(-F.col("logit"))))
            .withColumn("score", K.CARD_POINTS - FACTOR * (F.col("logit") + math.log(1 / K.CARD_ODDS)))
            .withColumn("points", points.cast("int")))


def separation(scored: DataFrame, label: str, positive: str = "Y") -> DataFrame:
    """One row: incidents, accuracy at probability 0.5, AUC, KS and Gini.

    Incidents are counted by probability first; a card has few distinct ones.
    """
    hit = F.col(label) == positive
    counts = scored.groupBy("probability").agg(F.count_if(hit).alias("y"), F.count_if(~hit).alias("n"))
    table = sorted(tuple(x) for x in counts.collect())
    y, n = sum(x[1] for x in table), sum(x[2] for x in table)
    right = sum(x[1] if x[0] > 0.5 else x[2] for x in table)
    auc = ks = below_y = below_n = 0
    for _, a, b in table:
        auc += a * (below_n + b / 2)
        below_y, below_n = below_y + a, below_n + b
        ks = max(ks, abs(below_y / y - below_n / n)) if y and n else ks
    auc = auc / (y * n) if y and n else math.nan
    return scored.sparkSession.createDataFrame(
        [(y + n, right / (y + n) if y + n else math.nan, float(auc), float(ks), 2 * auc - 1)],
        "incidents long, accuracy double, auc double, ks double, gini double")
