"""Weight-of-evidence binning, the points scorecard and score decomposition.

Spark counts events per fine bin for every predictor in one pass (fine bins
are about 2% quantile ranges, or the levels of a category).  The split
search then reads only that bounded table: starting from one bin it adds
the cut with the highest information value, keeping at least 5% of rows in
every bin, and stops at 8 bins or when a cut adds less than 10%.  Missing
values form their own bin.  Numeric bins are closed on the left.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit import constants as K
from triagekit.operators import models as M

MAX_BINS = 8
MIN_SHARE = 0.05
MIN_GAIN = 0.10
FINE_STEP = 0.02
MISSING = "missing"


def _iv(groups, ty, tn):
    total = 0.0
    for y, n in groups:
        sy = (y if y else K.IV_ZERO_COUNT) / ty
        sn = (n if n else K.IV_ZERO_COUNT) / tn
        total += (sy - sn) * math.log(sy / sn)
    return total


def _search(cells, ty, tn, total_rows):
    """Greedy cuts over an ordered list of (y, n) cells; returns cut positions."""
    cuts = []

    def groups(cs):
        edges = [0] + sorted(cs) + [len(cells)]
        return [(sum(c[0] for c in cells[a:b]), sum(c[1] for c in cells[a:b])) for a, b in zip(edges, edges[1:])]

    best = _iv(groups(cuts), ty, tn)
    while len(cuts) + 1 < MAX_BINS:
        trial = None
        for pos in range(1, len(cells)):
            if pos in cuts:
                continue
            g = groups(cuts + [pos])
            if min(y + n for y, n in g) < MIN_SHARE * total_rows:
                continue
            iv = _iv(g, ty, tn)
            if trial is None or iv > trial[0]:
                trial = (iv, pos)
        if trial is None or (best > 0 and (trial[0] - best) / best < MIN_GAIN):
            break
        best = trial[0]
        cuts.append(trial[1])
    return sorted(cuts)


def learn_bins(train: DataFrame, numeric, categorical, label: str, positive: str = "Y") -> DataFrame:
    """Bins per predictor: ``variable, bin, lo, hi, levels, n, n_y, woe, iv``."""
    spark = train.sparkSession
    y = (F.col(label) == positive).cast("int")
    probs = [round(i * FINE_STEP, 4) for i in range(1, int(1 / FINE_STEP))]
    qs = train.approxQuantile(list(numeric), probs, 0.001) if numeric else []
    breaks = {v: sorted(set(q)) for v, q in zip(numeric, qs)}
    fine = []
    for v in numeric:
        arr = F.array(*[F.lit(float(b)) for b in breaks[v]])
        idx = F.when(F.col(v).isNull(), F.lit(-1)).otherwise(F.size(F.filter(arr, lambda b: b <= F.col(v))))
        fine.append(F.struct(F.lit(v).alias("variable"), idx.alias("cell"), F.lit(None).cast("string").alias("level")))
    for v in categorical:
        fine.append(F.struct(F.lit(v).alias("variable"),
                             F.when(F.col(v).isNull(), F.lit(-1)).otherwise(F.lit(0)).alias("cell"),
                             F.col(v).cast("string").alias("level")))
    counts = (train.select(y.alias("_y"), F.explode(F.array(*fine)).alias("_f"))
              .groupBy("_f.variable", "_f.cell", "_f.level")
              .agg(F.sum("_y").alias("n_y"), F.count(F.lit(1)).alias("n")).collect())
    totals = train.agg(F.sum(y).alias("ty"), F.count(F.lit(1)).alias("tt")).first()
    ty, tt = float(totals["ty"]), float(totals["tt"])
    tn = tt - ty
    rows = []
    for v in list(numeric) + list(categorical):
        mine = [r for r in counts if r["variable"] == v]
        miss = [r for r in mine if r["cell"] == -1]
        present = [r for r in mine if r["cell"] != -1]
        if v in numeric:
            present.sort(key=lambda r: r["cell"])
            edges = [-math.inf] + breaks[v] + [math.inf]
            cells = [(r["n_y"], r["n"] - r["n_y"], edges[r["cell"]], edges[r["cell"] + 1], None) for r in present]
        else:
            present.sort(key=lambda r: (r["n_y"] / r["n"], r["level"]))
            cells = [(r["n_y"], r["n"] - r["n_y"], None, None, r["level"]) for r in present]
        cuts = _search([(c[0], c[1]) for c in cells], ty, tn, tt)
        bounds = [0] + cuts + [len(cells)]
        for a, b in zip(bounds, bounds[1:]):
            part = cells[a:b]
            ny, nn = sum(c[0] for c in part), sum(c[1] for c in part)
            if v in numeric:
                lo, hi = part[0][2], part[-1][3]
                label_txt, lv = f"[{_fmt(lo)},{_fmt(hi)})", None
            else:
                lo = hi = None
                lv = [c[4] for c in part]
                label_txt = "%,%".join(lv)
            rows.append((v, label_txt, lo, hi, lv, ny + nn, ny))
        if miss:
            ny = sum(r["n_y"] for r in miss)
            rows.append((v, MISSING, None, None, None, sum(r["n"] for r in miss), ny))
    out = []
    for v, b, lo, hi, lv, n, ny in rows:
        sy = (ny if ny else K.IV_ZERO_COUNT) / ty
        sn = ((n - ny) if (n - ny) else K.IV_ZERO_COUNT) / tn
        w = math.log(sy / sn)
        out.append((v, b, lo, hi, lv, int(n), int(ny), w, (sy - sn) * w))
    return spark.createDataFrame(out, "variable string, bin string, lo double, hi double, levels array<string>, "
                                      "n long, n_y long, woe double, iv double")


def _fmt(x: float) -> str:
    if math.isinf(x):
        return "-Inf" if x < 0 else "Inf"
    return f"{x:g}"


def woe_expressions(bins: DataFrame, numeric, categorical):
    """One WOE column expression per predictor, generated from the (small) bin table."""
    table = bins.collect()
    exprs = {}
    for v in list(numeric) + list(categorical):
        mine = [r for r in table if r["variable"] == v]
        e = None
        for r in mine:
            if r["bin"] == MISSING:
                cond = F.col(v).isNull()
            elif v in numeric:
                cond = (F.col(v) >= r["lo"]) & (F.col(v) < r["hi"])
            else:
                cond = F.col(v).cast("string").isin(list(r["levels"]))
            e = F.when(cond, r["woe"]) if e is None else e.when(cond, r["woe"])
        exprs[v] = e.otherwise(0.0) if e is not None else F.lit(0.0)
    return exprs


def scale():
    """(factor, offset): 500 points at odds 1:15, 30 points to double the odds."""
    factor = K.CARD_PDO / math.log(2.0)
    offset = K.CARD_POINTS - factor * math.log(1.0 / K.CARD_ODDS)
    return factor, offset


def build_card(train: DataFrame, bins: DataFrame, numeric, categorical, label: str, positive: str = "Y"):
    """Fit the logistic model on WOE columns and scale it into integer points.

    Returns (card, model) where card rows are ``variable, bin, woe, points``
    with a ``base`` row holding the base points.
    """
    exprs = woe_expressions(bins, numeric, categorical)
    variables = list(numeric) + list(categorical)
    frame = train.select((F.col(label) == positive).cast("double").alias("label_num"),
                         *[exprs[v].alias(f"_w_{v}") for v in variables])
    model = M.glm(frame, [f"_w_{v}" for v in variables])
    factor, offset = scale()
    coef = dict(zip(variables, (float(c) for c in model.coefficients)))
    base = round(offset - factor * float(model.intercept))
    spark = train.sparkSession
    table = [(r["variable"], r["bin"], r["woe"], int(round(-factor * coef[r["variable"]] * r["woe"])))
             for r in bins.collect()]
    card = spark.createDataFrame([("base", None, None, int(base))] + table,
                                 "variable string, bin string, woe double, points int")
    return card, (model, variables, exprs)


def decompose(df: DataFrame, bins: DataFrame, fitted, numeric, categorical, key: str = "incident_id"):
    """Unrounded score from the logit and each variable's share of it."""
    model, variables, exprs = fitted
    factor, offset = scale()
    coef = dict(zip(variables, (float(c) for c in model.coefficients)))
    shares = {v: F.lit(-factor * coef[v]) * exprs[v] for v in variables}
    logit = F.lit(float(model.intercept))
    for v in variables:
        logit = logit + F.lit(coef[v]) * exprs[v]
    return df.select(key, logit.alias("logit"), (F.lit(offset) - F.lit(factor) * logit).alias("score"),
                     F.lit(offset - factor * float(model.intercept)).alias("base"),
                     *[shares[v].alias(f"share_{v}") for v in variables])
