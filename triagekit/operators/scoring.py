"""Points cards, threshold metrics, weight of evidence and transport advice.

A points sheet (``variable, bin, points``) is a small lookup; each case's
eight calculator variables are unpivoted to (variable, bin) rows, joined to
the sheet by broadcast and summed back per case.  The sum runs on the
case key the frame is already partitioned by, so it adds no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit import constants as K
from triagekit.functions.clinical import age_band, age_years, cut_closed
from triagekit.functions.numeric import safe_div
from triagekit.operators.features import with_drive_estimate
from triagekit.operators.ranking import running_sums
from triagekit.session import materialize

CARD_VARIABLES = ("age_band", "gender", "vehicle_accident", "gcs_motor", "gcs_verbal",
                  "oximetry", "sbp", "pulse")


def leading_digit(c) -> F.Column:
    """The leading digit of a coma-scale text such as ``5 - Localizing pain``."""
    d = F.regexp_extract(c, r"^\s*([0-9])", 1)
    return F.when(d != "", d)


def card_bins(df: DataFrame, *keys: str, pulse_col: str = "pulse") -> DataFrame:
    """The eight calculator variables of each case as bin labels, after its ``keys``.

    Expects ``age_band``, ``gender``, ``vehicle_accident``, ``gcs_motor`` and
    ``gcs_verbal`` as text and ``oximetry``, ``sbp`` and ``pulse_col`` as numbers.
    """
    ox, sbp, pulse = (K.CALCULATOR_BREAKS[v] for v in ("oximetry", "sbp", "pulse"))
    return df.select(
        *keys, "age_band", "gender", "vehicle_accident",
        F.col("gcs_motor").cast("string").alias("gcs_motor"),
        F.col("gcs_verbal").cast("string").alias("gcs_verbal"),
        cut_closed(F.col("oximetry"), *ox).alias("oximetry"),
        cut_closed(F.col("sbp"), *sbp).alias("sbp"),
        cut_closed(F.col(pulse_col), *pulse).alias("pulse"))


def points_lookup(sheet: DataFrame) -> DataFrame:
    """One row per (variable, bin): copies in the sheet count once."""
    return F.broadcast(sheet.select("variable", "bin", "points").dropDuplicates(["variable", "bin"]))


def card_total(bins: DataFrame, sheet: DataFrame, key: str,
               base: int = K.CALCULATOR_BASE) -> DataFrame:
    """``base`` plus the points of each variable's bin; unmatched or null bins score 0."""
    long = bins.unpivot([key], list(CARD_VARIABLES), "variable", "bin")
    scored = long.join(points_lookup(sheet), ["variable", "bin"], "left")
    return scored.groupBy(key).agg(
        (F.lit(base) + F.coalesce(F.sum("points"), F.lit(0))).cast("int").alias("total"))


def probability_from_total(total) -> F.Column:
    """Calculator probability: 1 / (1 + 15 exp(ln 2 (total - 500) / 30))."""
    odds = 1.0 / K.CARD_ODDS
    return 1.0 / (1.0 + odds * F.exp(math.log(2.0) * (total - K.CARD_POINTS) / K.CARD_PDO))


def recommendation(probability, minutes) -> tuple[F.Column, F.Column]:
    """Rapid-need label and transport advice from probability and ground minutes."""
    rapid = probability > K.RAPID_PROBABILITY
    need = F.when(rapid, K.NEED_RAPID).otherwise(K.NO_NEED_RAPID)
    advice = (F.when(rapid & F.coalesce(minutes > K.CALCULATOR_MINUTES, F.lit(False)), K.RECOMMEND_AIR)
              .otherwise(K.RECOMMEND_GROUND))
    return need, advice


# Threshold metrics over (score, label) pairs.  A lower score means greater
# need, so a case is predicted positive at threshold t when score <= t.

def threshold_table(pairs: DataFrame, score: str = "total", label: str = "rapid",
                    positive: str = "Y", buckets: int = 64) -> DataFrame:
    """Per distinct score t: ``tp``, ``fp`` (cases at or below t), and the class totals.

    Columns: ``threshold, pos, neg, tp, fp, n_pos, n_neg``.
    """
    p = pairs.filter(F.col(score).isNotNull())
    counts = p.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == positive).alias("pos"),
        F.count_if(F.col(label) != positive).alias("neg"))
    # one row per distinct score: written once so the range sketch and the
    # sums read it instead of re-running the pipeline behind ``pairs``
    counts = materialize(counts)
    cum = running_sums(counts, "threshold", ["pos", "neg"], buckets=buckets)
    totals = counts.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return (cum.withColumnRenamed("pos_cum", "tp").withColumnRenamed("neg_cum", "fp")
               .join(F.broadcast(totals), how="cross"))


def roc_curve(table: DataFrame) -> DataFrame:
    """tpr and fpr per threshold, with a first row (null threshold) at 0, 0."""
    pts = table.select(F.col("threshold").cast("int").alias("threshold"),
                       safe_div(F.col("tp"), F.col("n_pos")).alias("tpr"),
                       safe_div(F.col("fp"), F.col("n_neg")).alias("fpr"))
    start = table.limit(1).select(F.lit(None).cast("int").alias("threshold"),
                                  F.when(F.col("n_pos") > 0, F.lit(0.0)).alias("tpr"),
                                  F.when(F.col("n_neg") > 0, F.lit(0.0)).alias("fpr"))
    return start.unionByName(pts)


def precision_recall_curve(table: DataFrame) -> DataFrame:
    return table.select(F.col("threshold").cast("int").alias("threshold"),
                        safe_div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                        safe_div(F.col("tp"), F.col("n_pos")).alias("recall"))


def accuracy_by_threshold(table: DataFrame) -> DataFrame:
    tn = F.col("n_neg") - F.col("fp")
    return table.select(F.col("threshold").cast("int").alias("threshold"),
                        safe_div(F.col("tp") + tn, F.col("n_pos") + F.col("n_neg")).alias("accuracy"))


def auc_ks_gini(table: DataFrame) -> DataFrame:
    """AUC (ties count one half), KS = max(tpr - fpr) and Gini, as percentages."""
    below = F.col("tp") - F.col("pos")
    a = table.agg(
        F.sum(F.col("neg") * (below + F.col("pos") / 2.0)).alias("_u"),
        F.max(safe_div(F.col("tp"), F.col("n_pos")) - safe_div(F.col("fp"), F.col("n_neg"))).alias("_ks"),
        F.first("n_pos").alias("_p"), F.first("n_neg").alias("_n"))
    auc = 100.0 * safe_div(F.col("_u"), F.col("_p") * F.col("_n"))
    return a.select(auc.alias("auc"), (100.0 * F.greatest(F.col("_ks"), F.lit(0.0))).alias("ks"),
                    (2 * auc - 100.0).alias("gini"))


def confusion_metrics(pairs: DataFrame, threshold: float, score: str = "total",
                      label: str = "rapid", positive: str = "Y") -> DataFrame:
    """Confusion counts and summary metrics when ``score <= threshold`` predicts positive."""
    p = pairs.filter(F.col(score).isNotNull())
    pred = F.col(score) <= threshold
    act = F.col(label) == positive
    c = p.agg(F.count_if(pred & act).alias("tp"), F.count_if(pred & ~act).alias("fp"),
              F.count_if(~pred & ~act).alias("tn"), F.count_if(~pred & act).alias("fn"))
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    acc = safe_div(tp + tn, n)
    pe = safe_div((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    sens = safe_div(tp, tp + fn)
    prec = safe_div(tp, tp + fp)
    return c.select(
        "tp", "fp", "tn", "fn", acc.alias("accuracy"),
        safe_div(acc - pe, F.lit(1.0) - pe).alias("kappa"),
        sens.alias("sensitivity"), safe_div(tn, tn + fp).alias("specificity"),
        prec.alias("precision"), safe_div(2 * prec * sens, prec + sens).alias("f1"))


def equal_width_bins(df: DataFrame, value: str, bins: int = 25, group: str | None = None) -> DataFrame:
    """Add ``bin`` (1..bins), ``lo``, ``width`` for equal-width bins over the observed range.

    ``lo`` is in bin 1 and the maximum in the last bin; a constant column is
    all in bin 1.  Ranges are per ``group`` when given (one small row each).
    """
    keys = [group] if group else []
    rng = df.groupBy(*keys).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    rng = rng.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    j = df.join(F.broadcast(rng), keys, "inner") if keys else df.join(F.broadcast(rng), how="cross")
    raw = F.ceil((F.col(value) - F.col("lo")) / F.col("width"))
    b = F.when(F.col("width") == 0, 1).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    return j.withColumn("bin", F.when(F.col(value).isNotNull(), b).cast("int"))


def woe_columns(n_y, n_n, total_y, total_n) -> tuple[F.Column, F.Column]:
    """(woe, iv contribution) of one bin; a zero count is replaced by 0.9."""
    sy = F.when(n_y == 0, K.IV_ZERO_COUNT).otherwise(n_y) / total_y
    sn = F.when(n_n == 0, K.IV_ZERO_COUNT).otherwise(n_n) / total_n
    woe = F.log(sy / sn)
    return woe, (sy - sn) * woe


def woe_by_bin(long: DataFrame, label: str = "rapid", positive: str = "Y") -> DataFrame:
    """Per (variable, bin): n, n_y, event rate, woe and iv contribution.

    ``long`` holds one row per case and variable (``variable, bin, label``);
    the class totals are per variable, taken over the small per-bin table.
    """
    per = long.groupBy("variable", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == positive).alias("n_y"))
    w = Window.partitionBy("variable")
    total_y = F.sum("n_y").over(w)
    total_n = F.sum(F.col("n") - F.col("n_y")).over(w)
    woe, iv = woe_columns(F.col("n_y"), F.col("n") - F.col("n_y"), total_y, total_n)
    return per.select("variable", "bin", "n", "n_y",
                      (F.col("n_y") / F.col("n")).alias("event_rate"),
                      woe.alias("woe"), iv.alias("bin_iv"))


def iv_strength(iv) -> F.Column:
    expr = None
    for bound, name in K.IV_STRENGTH:
        cond = iv <= bound if name == "strong" else iv < bound
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("suspicious")


def information_value(long: DataFrame, label: str = "rapid", positive: str = "Y") -> DataFrame:
    """Information value per variable with its strength label."""
    return (woe_by_bin(long, label, positive).groupBy("variable").agg(F.sum("bin_iv").alias("iv"))
            .withColumn("strength", iv_strength(F.col("iv"))))


def rule_triage_score(df: DataFrame, *keys: str) -> DataFrame:
    """Fixed 0-6 score: one point each for coma-scale motor 2 or 4, eye 2-4,
    SBP deviation above 30, respiration deviation above 1, pulse deviation
    above 2, and oximetry deviation strictly between -5 and -1."""
    def pt(cond):
        return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)
    parts = {
        "gcs_motor_point": pt(F.col("gcs_motor_digit").isin("2", "4")),
        "gcs_eye_point": pt(F.col("gcs_eye_digit").isin("2", "3", "4")),
        "sbp_point": pt(F.col("sbp_deviation") > 30),
        "respiration_point": pt(F.col("respiration_deviation") > 1),
        "pulse_point": pt(F.col("pulse_deviation") > 2),
        "oximetry_point": pt((F.col("oximetry_deviation") > -5) & (F.col("oximetry_deviation") < -1)),
    }
    total = None
    for v in parts.values():
        total = v if total is None else total + v
    return df.select(*(keys or ("incident_id",)), *[v.alias(k) for k, v in parts.items()], total.alias("rule_score"))


def card_total_by_lookup(bins: DataFrame, sheet: DataFrame, base: int = K.CALCULATOR_BASE) -> DataFrame:
    """Add ``total`` by one broadcast lookup per calculator variable.

    Row-wise and stateless, so it serves a stream as well as a batch; the
    sheet is a small lookup with one row per (variable, bin).
    """
    pts = points_lookup(sheet)
    out = bins
    total = F.lit(base)
    for i, v in enumerate(CARD_VARIABLES):
        look = pts.filter(F.col("variable") == v).select(F.col("bin").alias(f"_b{i}"),
                                                         F.col("points").alias(f"_p{i}"))
        out = out.join(F.broadcast(look), F.col(v) == F.col(f"_b{i}"), "left")
        total = total + F.coalesce(F.col(f"_p{i}"), F.lit(0))
    return out.withColumn("total", total.cast("int")).drop(
        *[f"_b{i}" for i in range(len(CARD_VARIABLES))], *[f"_p{i}" for i in range(len(CARD_VARIABLES))])


def score_requests(requests: DataFrame, sheet: DataFrame, zips: DataFrame,
                   facilities: DataFrame) -> DataFrame:
    """Score calculator requests: total, probability, ground minutes, need, advice.

    Row-wise apart from the lookups, so the same plan scores a batch or a stream.
    """
    r = requests.select(
        "request_id", age_band(age_years(F.col("age"), F.col("units"))).alias("age_band"),
        "gender", "vehicle_accident", "gcs_motor", "gcs_verbal", "oximetry", "sbp", "pulse_rate",
        "injury_zip", "facility")
    ox, sbp, pulse = (K.CALCULATOR_BREAKS[v] for v in ("oximetry", "sbp", "pulse"))
    bins = r.select("request_id", "age_band", "gender", "vehicle_accident", "gcs_motor", "gcs_verbal",
                    cut_closed(F.col("oximetry"), *ox).alias("oximetry"),
                    cut_closed(F.col("sbp"), *sbp).alias("sbp"),
                    cut_closed(F.col("pulse_rate"), *pulse).alias("pulse"),
                    "injury_zip", "facility")
    scored = with_drive_estimate(card_total_by_lookup(bins, sheet), zips, facilities)
    prob = probability_from_total(F.col("total"))
    need, advice = recommendation(prob, F.col("ground_minutes"))
    return scored.select("request_id", "total", prob.alias("probability"), "ground_minutes",
                         need.alias("need"), advice.alias("recommendation"))


def latest_request(requests: DataFrame) -> DataFrame:
    """One row per request id: the latest received, ties broken on the row's values."""
    others = [c for c in requests.columns if c != "request_id"]
    best = F.max_by(F.struct(*others), F.struct("received_at", *others))
    return requests.groupBy("request_id").agg(best.alias("_r")).select(
        "request_id", *[F.col(f"_r.{c}").alias(c) for c in others])
