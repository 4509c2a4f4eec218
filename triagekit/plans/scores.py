"""Calculator scoring of registry incidents and the threshold metrics of that score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit import sqlref as _q
from triagekit.operators import scoring as S
from triagekit.plans.reports import _INCIDENT_CTES, incident_frame
from triagekit.session import materialize
from triagekit.sources.tables import read_table

#: Threshold at which the confusion matrix is reported by default.
DEFAULT_THRESHOLD = 500


def card_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incident: the calculator inputs, the points total and the rapid label."""
    f = incident_frame(spark, tables_dir).select(
        "incident_id", "rapid", "helicopter", "mode", "age_band", "gender", "vehicle_accident",
        S.leading_digit(F.col("gcs_motor")).alias("gcs_motor"),
        S.leading_digit(F.col("gcs_verbal")).alias("gcs_verbal"),
        S.leading_digit(F.col("gcs_eye")).alias("gcs_eye"),
        "oximetry", "sbp", "pulse", "respiration")
    # the inputs travel beside their bins, so the total needs no join back by incident
    bins = S.card_bins(f.withColumn("inputs", F.struct(*f.columns)), "inputs")
    total = S.card_total_by_lookup(bins, read_table(spark, tables_dir, "points_sheet"))
    return total.select("inputs.*", "total")


def registry_card_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calculator points total for each registry incident from the points sheet."""
    return card_frame(spark, tables_dir).select("incident_id", "total")


def _table(spark, tables_dir):
    return S.threshold_table(card_frame(spark, tables_dir).select("total", "rapid"))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false positive rates of the calculator total at every distinct threshold."""
    return S.roc_curve(_table(spark, tables_dir))


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.precision_recall_curve(_table(spark, tables_dir))


def accuracy_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.accuracy_by_threshold(_table(spark, tables_dir))


def auc_ks_gini(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC, KS and Gini of the calculator total, as percentages."""
    return S.auc_ks_gini(_table(spark, tables_dir))


def confusion_metrics(spark: SparkSession, tables_dir: str,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Confusion matrix and summary metrics of the calculator at a fixed threshold."""
    return S.confusion_metrics(card_frame(spark, tables_dir), threshold)


def quantile_cutoff(spark: SparkSession, tables_dir: str, q: float = 0.4) -> DataFrame:
    """Predict need when the need score (minus the total) is above its ``q`` quantile."""
    c = card_frame(spark, tables_dir).select("incident_id", (-F.col("total")).cast("double").alias("need"))
    cut = c.agg(F.percentile("need", F.lit(q)).alias("_q"))
    return (c.join(F.broadcast(cut), how="cross")
             .select("incident_id", "need", F.when(F.col("need") > F.col("_q"), 1).otherwise(0).alias("predicted")))


def score_band_outcomes(spark: SparkSession, tables_dir: str, bands: int = 25) -> DataFrame:
    """Rapid-need counts in equal-width bands of the calculator total, zeros included."""
    scores = card_frame(spark, tables_dir).groupBy("total", "rapid").agg(F.count(F.lit(1)).alias("n"))
    # one row per distinct score and label: written once so the range and the
    # bands read it instead of each re-running the pipeline behind the card
    binned = S.equal_width_bins(materialize(scores), "total", bands)
    counts = binned.groupBy(F.col("bin").alias("band"), "rapid").agg(F.sum("n").alias("n"))
    grid = (spark.range(1, bands + 1).select(F.col("id").cast("int").alias("band"))
            .join(spark.createDataFrame([("Y",), ("N",)], "rapid string"), how="cross"))
    return (F.broadcast(grid).join(counts, ["band", "rapid"], "left")
            .select("band", "rapid", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def woe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, event rate, weight of evidence and information value per calculator bin."""
    f = card_frame(spark, tables_dir)
    bins = S.card_bins(f, "incident_id", "rapid")
    long = bins.unpivot(["incident_id", "rapid"], list(S.CARD_VARIABLES), "variable", "bin")
    return S.woe_by_bin(long)


PREDICTORS = ("age_band", "gender", "vehicle_accident", "gcs_eye", "gcs_verbal", "gcs_motor",
              "sbp", "respiration", "pulse", "oximetry")


def information_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Information value of each raw predictor for rapid need, with a strength label."""
    f = card_frame(spark, tables_dir)
    wide = f.select("incident_id", "rapid", *[F.col(c).cast("string").alias(c) for c in PREDICTORS])
    long = wide.unpivot(["incident_id", "rapid"], list(PREDICTORS), "variable", "bin")
    return S.information_value(long)


# Reference SQL (DuckDB).

def _card_cte() -> str:
    def digit(c):
        return f"nullif(regexp_extract({c}, '^\\s*([0-9])', 1), '')"
    nums = ", ".join(f"{_q.num(c)} AS {c}" for c in ("sbp", "respiration", "pulse", "oximetry", "gcs_total"))
    return f"""{_INCIDENT_CTES},
rn AS (SELECT incident_id, {nums}, gcs_eye_text, gcs_verbal_text, gcs_motor_text FROM reg),
rv AS (SELECT DISTINCT incident_id, sbp, respiration, pulse, oximetry, gcs_total FROM rn),
vit AS (SELECT incident_id, round_even(avg(sbp), 0) AS sbp, round_even(avg(respiration), 0) AS respiration,
               round_even(avg(pulse), 0) AS pulse, round_even(avg(oximetry), 0) AS oximetry FROM rv GROUP BY 1),
gt AS (SELECT incident_id, min([gcs_eye_text, gcs_verbal_text, gcs_motor_text]) FILTER (
          WHERE gcs_eye_text IS NOT NULL AND gcs_verbal_text IS NOT NULL AND gcs_motor_text IS NOT NULL
            AND NOT starts_with(gcs_eye_text, 'Not') AND NOT starts_with(gcs_verbal_text, 'Not')
            AND NOT starts_with(gcs_motor_text, 'Not')) AS t FROM rn GROUP BY 1),
ages AS (SELECT incident_id, {_q.num('age')} AS a, age_units FROM reg),
band AS (SELECT incident_id, min(CASE
          WHEN y = 0 THEN '<1' WHEN y BETWEEN 1 AND 5 THEN '1-5' WHEN y BETWEEN 6 AND 10 THEN '6-10'
          WHEN y BETWEEN 11 AND 17 THEN '11-17' WHEN y BETWEEN 18 AND 34 THEN '18-34'
          WHEN y BETWEEN 35 AND 49 THEN '35-49' WHEN y BETWEEN 50 AND 64 THEN '50-64' WHEN y >= 65 THEN '65+' END) AS age_band
        FROM (SELECT incident_id, CAST(CASE WHEN age_units IS NULL OR age_units = 'Years' THEN floor(a)
                     WHEN age_units = 'Months' THEN floor(a / 12) WHEN age_units = 'Days' THEN floor(a / 365) END AS INTEGER) AS y
              FROM ages) GROUP BY 1),
veh AS (SELECT incident_id, CASE WHEN bool_or(NOT ((ab IS NULL OR ab IN ('Not Applicable', 'Airbag Not Deployed'))
                                             AND (sd IS NULL OR sd = 'None'))) THEN 'Yes' ELSE 'No' END AS vehicle_accident
        FROM (SELECT incident_id,
                     CASE WHEN airbag IN ('-Select-', 'Not Known/Not Recorded') THEN 'Not Applicable' ELSE airbag END AS ab,
                     CASE WHEN safety_device IN ('-Select-', 'Not Known/Not Recorded') THEN 'None' ELSE safety_device END AS sd
              FROM reg) GROUP BY 1),
gen AS (SELECT incident_id, min(gender) AS gender FROM reg GROUP BY 1),
cin AS (SELECT v.incident_id, b.age_band, g.gender, h.vehicle_accident,
               {digit('gt.t[3]')} AS gcs_motor, {digit('gt.t[2]')} AS gcs_verbal,
               CASE WHEN v.oximetry < 92 THEN '[-Inf,92)' WHEN v.oximetry < 95 THEN '[92,95)'
                    WHEN v.oximetry < 98 THEN '[95,98)' WHEN v.oximetry IS NOT NULL THEN '[98,Inf)' END AS oximetry,
               CASE WHEN v.sbp < 100 THEN '[-Inf,100)' WHEN v.sbp < 145 THEN '[100,145)'
                    WHEN v.sbp < 170 THEN '[145,170)' WHEN v.sbp IS NOT NULL THEN '[170,Inf)' END AS sbp,
               CASE WHEN v.pulse <= 65 THEN '(-Inf,65]' WHEN v.pulse <= 75 THEN '(65,75]'
                    WHEN v.pulse <= 100 THEN '(75,100]' WHEN v.pulse IS NOT NULL THEN '(100,Inf]' END AS pulse
        FROM vit v JOIN gt USING (incident_id) JOIN band b USING (incident_id) JOIN veh h USING (incident_id)
        JOIN gen g USING (incident_id)),
sheet AS (SELECT DISTINCT variable, bin, points FROM points_sheet),
cl AS (UNPIVOT cin ON age_band, gender, vehicle_accident, gcs_motor, gcs_verbal, oximetry, sbp, pulse
       INTO NAME variable VALUE bin),
card AS (SELECT c.incident_id, CAST(334 + coalesce(sum(s.points), 0) AS INTEGER) AS total
         FROM (SELECT DISTINCT incident_id FROM vit) c LEFT JOIN cl USING (incident_id)
         LEFT JOIN sheet s ON cl.variable = s.variable AND cl.bin = s.bin GROUP BY 1),
pairs AS (SELECT card.incident_id, total, l.rapid FROM card JOIN inc_labels l USING (incident_id)),
thr AS (SELECT total AS threshold, count(*) FILTER (WHERE rapid = 'Y') AS pos,
               count(*) FILTER (WHERE rapid <> 'Y') AS neg FROM pairs GROUP BY 1),
cum AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold) AS tp, sum(neg) OVER (ORDER BY threshold) AS fp,
               sum(pos) OVER () AS n_pos, sum(neg) OVER () AS n_neg FROM thr)"""


_CARD = _card_cte()

REGISTRY_CARD_SCORE_SQL = f"WITH {_CARD} SELECT incident_id, total FROM card"

ROC_CURVE_SQL = f"""WITH {_CARD}
SELECT CAST(threshold AS INTEGER) AS threshold, tp / n_pos AS tpr, fp / n_neg AS fpr FROM cum
UNION ALL SELECT NULL, 0.0, 0.0"""

PRECISION_RECALL_CURVE_SQL = f"""WITH {_CARD}
SELECT CAST(threshold AS INTEGER) AS threshold, tp / (tp + fp) AS precision, tp / n_pos AS recall FROM cum"""

ACCURACY_BY_THRESHOLD_SQL = f"""WITH {_CARD}
SELECT CAST(threshold AS INTEGER) AS threshold, (tp + n_neg - fp) / (n_pos + n_neg) AS accuracy FROM cum"""

AUC_KS_GINI_SQL = f"""WITH {_CARD},
a AS (SELECT 100.0 * sum(neg * (tp - pos + pos / 2.0)) / (max(n_pos) * max(n_neg)) AS auc,
             100.0 * greatest(max(tp / n_pos - fp / n_neg), 0) AS ks FROM cum)
SELECT auc, ks, 2 * auc - 100 AS gini FROM a"""

CONFUSION_METRICS_SQL = f"""WITH {_CARD},
c AS (SELECT count(*) FILTER (WHERE total <= 500 AND rapid = 'Y') AS tp,
             count(*) FILTER (WHERE total <= 500 AND rapid <> 'Y') AS fp,
             count(*) FILTER (WHERE total > 500 AND rapid <> 'Y') AS tn,
             count(*) FILTER (WHERE total > 500 AND rapid = 'Y') AS fn FROM pairs),
d AS (SELECT *, tp + fp + tn + fn AS n, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
             ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / ((tp + fp + tn + fn) ^ 2) AS pe,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision FROM c)
SELECT tp, fp, tn, fn, accuracy, CASE WHEN pe <> 1 THEN (accuracy - pe) / (1 - pe) END AS kappa, sensitivity,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity, precision,
       CASE WHEN precision + sensitivity > 0 THEN 2 * precision * sensitivity / (precision + sensitivity) END AS f1
FROM d"""

QUANTILE_CUTOFF_SQL = f"""WITH {_CARD},
n AS (SELECT incident_id, -CAST(total AS DOUBLE) AS need FROM card),
q AS (SELECT quantile_cont(need, 0.4) AS q FROM n)
SELECT incident_id, need, CASE WHEN need > q THEN 1 ELSE 0 END AS predicted FROM n, q"""

SCORE_BAND_OUTCOMES_SQL = f"""WITH {_CARD},
r AS (SELECT min(total) AS lo, max(total) AS hi, (max(total) - min(total)) / 25.0 AS width FROM pairs),
b AS (SELECT CAST(CASE WHEN width = 0 THEN 1 ELSE least(greatest(ceil((total - lo) / width), 1), 25) END AS INTEGER)
             AS band, rapid FROM pairs, r),
g AS (SELECT * FROM range(1, 26) t(band), (VALUES ('Y'), ('N')) l(rapid))
SELECT g.band, g.rapid, count(b.band) AS n FROM g LEFT JOIN b ON g.band = b.band AND g.rapid = b.rapid
GROUP BY 1, 2"""

_WOE_FROM = """
per AS (SELECT variable, bin, count(*) AS n, count(*) FILTER (WHERE rapid = 'Y') AS n_y FROM long GROUP BY 1, 2),
tot AS (SELECT variable, sum(n_y) AS ty, sum(n - n_y) AS tn FROM per GROUP BY 1),
w AS (SELECT per.*, (CASE WHEN n_y = 0 THEN 0.9 ELSE n_y END) / ty AS sy,
             (CASE WHEN n - n_y = 0 THEN 0.9 ELSE n - n_y END) / tn AS sn FROM per JOIN tot USING (variable))"""

WOE_TABLE_SQL = f"""WITH {_CARD},
cr AS (SELECT cin.*, l.rapid FROM cin JOIN inc_labels l USING (incident_id)),
long AS (SELECT * FROM cr UNPIVOT INCLUDE NULLS (bin FOR variable IN (age_band, gender, vehicle_accident,
         gcs_motor, gcs_verbal, oximetry, sbp, pulse))), {_WOE_FROM}
SELECT variable, bin, n, n_y, n_y / n AS event_rate, ln(sy / sn) AS woe, (sy - sn) * ln(sy / sn) AS bin_iv FROM w"""

INFORMATION_VALUE_SQL = f"""WITH {_CARD},
raw AS (SELECT v.incident_id, l.rapid, b.age_band, g.gender, h.vehicle_accident,
               nullif(regexp_extract(gt.t[1], '^\\s*([0-9])', 1), '') AS gcs_eye,
               nullif(regexp_extract(gt.t[2], '^\\s*([0-9])', 1), '') AS gcs_verbal,
               nullif(regexp_extract(gt.t[3], '^\\s*([0-9])', 1), '') AS gcs_motor,
               CAST(v.sbp AS VARCHAR) AS sbp, CAST(v.respiration AS VARCHAR) AS respiration,
               CAST(v.pulse AS VARCHAR) AS pulse, CAST(v.oximetry AS VARCHAR) AS oximetry
        FROM vit v JOIN gt USING (incident_id) JOIN band b USING (incident_id) JOIN veh h USING (incident_id)
        JOIN gen g USING (incident_id) JOIN inc_labels l USING (incident_id)),
long AS (SELECT * FROM raw UNPIVOT INCLUDE NULLS (bin FOR variable IN (age_band, gender, vehicle_accident,
         gcs_eye, gcs_verbal, gcs_motor, sbp, respiration, pulse, oximetry))), {_WOE_FROM},
iv AS (SELECT variable, sum((sy - sn) * ln(sy / sn)) AS iv FROM w GROUP BY 1)
SELECT variable, iv, CASE WHEN iv < 0.02 THEN 'useless' WHEN iv < 0.1 THEN 'weak' WHEN iv < 0.3 THEN 'medium'
                          WHEN iv <= 0.5 THEN 'strong' ELSE 'suspicious' END AS strength FROM iv"""
