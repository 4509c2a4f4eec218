"""Profiles and hypothesis tests of the vital signs, the rule score and the
transport-need contingency table.

The analysis set is one row per incident (mean vitals over distinct
readings) with the incident's rapid and helicopter labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.clinical import vital_deviations
from triagekit.operators import profile as Pr
from triagekit.operators import stats as St
from triagekit.operators import triage
from triagekit.operators.scoring import leading_digit, rule_triage_score as rule_points
from triagekit.plans.reports import incident_frame
from triagekit.plans.scores import _CARD
from triagekit.session import materialize
from triagekit.sources.tables import registry

QUANTILE_GRID = [round(i / 10, 1) for i in range(1, 10)]
QQ_GRID = [round(i / 100, 2) for i in range(1, 100)]


def _long(spark, tables_dir, keys=("incident_id",)):
    return Pr.vitals_long(incident_frame(spark, tables_dir), keys)


def vital_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vital: count, nulls, minimum, quartiles, mean, standard deviation and maximum."""
    return Pr.summary(_long(spark, tables_dir))


def vital_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quantiles of each vital at the deciles 0.1 to 0.9."""
    return Pr.quantiles(_long(spark, tables_dir), QUANTILE_GRID)


def vital_qq_normal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample quantiles of each vital against standard normal quantiles, p = 0.01..0.99."""
    return Pr.qq_normal(_long(spark, tables_dir), QQ_GRID)


def vital_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each vital in 25 equal-width bins over its observed range."""
    return Pr.histogram(_long(spark, tables_dir), 25)


def vital_boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of each vital by rapid-transport label."""
    return Pr.boxplot_stats(_long(spark, tables_dir, ("incident_id", "rapid")))


def extreme_vital_outlier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value of each vital farthest from its mean."""
    return Pr.extreme_outlier(_long(spark, tables_dir))


def vital_kernel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of each vital on a 512-point grid."""
    return Pr.kernel_density(_long(spark, tables_dir), 512)


def vital_mean_sd_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each vital by rapid-transport label."""
    return Pr.mean_sd(_long(spark, tables_dir, ("incident_id", "rapid")))


def _moments(spark, tables_dir):
    return St.two_sample_moments(_long(spark, tables_dir, ("incident_id", "rapid")), "rapid", "N", "Y")


def vital_welch_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-test of each vital, incidents not needing minus needing rapid transport."""
    return St.welch_t_test(_moments(spark, tables_dir))


def vital_pooled_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled-variance t-test of each vital between rapid-transport labels."""
    return St.pooled_t_test(_moments(spark, tables_dir))


def vital_bartlett_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bartlett test of equal variance of each vital across rapid label and gender groups."""
    long = _long(spark, tables_dir, ("incident_id", "rapid", "gender"))
    return St.bartlett_test(long, ["rapid", "gender"])


def null_profile_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the four vitals by gender, by age band and by both, in one result."""
    genders = registry(spark, tables_dir).select("incident_id", "gender").distinct()
    return Pr.null_profile_by_group(incident_frame(spark, tables_dir), genders)


def missing_pair_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of each vital split by whether another vital is missing."""
    return Pr.missing_pair_margins(incident_frame(spark, tables_dir))


def _rule_frame(spark, tables_dir):
    f = incident_frame(spark, tables_dir)
    devs = vital_deviations("sbp", "respiration", "pulse", "oximetry", F.col("age_value"),
                            F.col("age_units"), F.col("age_years"))
    return f.select("incident_id", "rapid", "mode", *[v.alias(k) for k, v in devs.items()],
                    leading_digit(F.col("gcs_motor")).alias("gcs_motor_digit"),
                    leading_digit(F.col("gcs_eye")).alias("gcs_eye_digit"))


def rule_triage_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed 0-6 rule score per incident from coma-scale parts and vital deviations."""
    return rule_points(_rule_frame(spark, tables_dir))


def score_summary_with_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule score distribution by rapid label and transport mode, plus an all-modes margin."""
    f = _rule_frame(spark, tables_dir)
    s = rule_points(f, "incident_id", "rapid", "mode")
    g = s.rollup("rapid", "mode").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rule_score").alias("mean"),
        F.min("rule_score").cast("double").alias("min"),
        F.percentile("rule_score", F.lit(0.5)).alias("median"),
        F.max("rule_score").cast("double").alias("max"), F.grouping("rapid").alias("_gr"),
        F.grouping("mode").alias("_gm"))
    return g.filter(F.col("_gr") == 0).select(
        "rapid", "mode", (F.col("_gm") == 1).alias("is_margin"), "n", "mean", "min", "median", "max")


def _transport_cells(spark, tables_dir):
    # a handful of cells read by several self-joins: written once, so the
    # incident pipeline behind them runs once
    return materialize(triage.transport_outcome_crosstab(incident_frame(spark, tables_dir)))


def transport_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of independence between transport mode and helicopter need."""
    return St.chi_square_test(_transport_cells(spark, tables_dir), "mode", "helicopter")


def chi_square_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson residual and percentage contribution of each transport-need cell."""
    c = St.chi_square_contributions(_transport_cells(spark, tables_dir), "mode", "helicopter")
    return c.select("mode", "helicopter", "observed", "expected", "residual", "contribution")


# Reference SQL (DuckDB).

_S = f"""{_CARD},
s AS (SELECT v.*, l.rapid, g.gender FROM vit v JOIN inc_labels l USING (incident_id) JOIN gen g USING (incident_id)),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (value FOR variable IN (sbp, respiration, pulse, oximetry)))"""

VITAL_SUMMARY_SQL = f"""WITH {_S}
SELECT variable, count(value) AS n, count(*) FILTER (WHERE value IS NULL) AS n_miss, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       avg(value) AS mean, stddev_samp(value) AS sd, max(value) AS max
FROM long GROUP BY variable"""

_GRID = ", ".join(str(p) for p in QUANTILE_GRID)

VITAL_QUANTILES_SQL = f"""WITH {_S},
q AS (SELECT variable, quantile_cont(value, [{_GRID}]) AS qs FROM long WHERE value IS NOT NULL GROUP BY 1)
SELECT variable, unnest([{_GRID}]::DOUBLE[]) AS p, unnest(qs) AS value FROM q"""

VITAL_HISTOGRAM_SQL = f"""WITH {_S},
r AS (SELECT variable, min(value) AS lo, (max(value) - min(value)) / 25.0 AS width FROM long
      WHERE value IS NOT NULL GROUP BY 1),
b AS (SELECT l.variable, CAST(CASE WHEN width = 0 THEN 1 ELSE least(greatest(ceil((value - lo) / width), 1), 25) END
             AS INTEGER) AS bin FROM long l JOIN r USING (variable) WHERE value IS NOT NULL),
g AS (SELECT r.*, bin FROM r, range(1, 26) t(bin))
SELECT g.variable, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * width AS bin_lo, lo + g.bin * width AS bin_hi,
       count(b.bin) AS n
FROM g LEFT JOIN b ON g.variable = b.variable AND g.bin = b.bin GROUP BY ALL"""

VITAL_BOXPLOT_STATS_SQL = f"""WITH {_S},
q AS (SELECT variable, rapid, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
w AS (SELECT q.variable, q.rapid, q1, median, q3,
             min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower,
             max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper
      FROM q JOIN long l ON q.variable = l.variable AND q.rapid = l.rapid WHERE value IS NOT NULL GROUP BY ALL)
SELECT w.*, (SELECT count(*) FROM long l WHERE l.variable = w.variable AND l.rapid = w.rapid
              AND (l.value < w.lower OR l.value > w.upper)) AS n_out FROM w"""

EXTREME_VITAL_OUTLIER_SQL = f"""WITH {_S},
a AS (SELECT variable, avg(value) AS mean, min(value) AS lo, max(value) AS hi FROM long GROUP BY 1)
SELECT variable, mean, CASE WHEN hi - mean > mean - lo THEN hi ELSE lo END AS outlier FROM a WHERE mean IS NOT NULL"""

VITAL_MEAN_SD_BY_GROUP_SQL = f"""WITH {_S}
SELECT variable, rapid, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd
FROM long WHERE value IS NOT NULL GROUP BY 1, 2"""

MISSING_PAIR_MARGINS_SQL = f"""WITH {_S},
vpairs AS (SELECT * FROM (VALUES ('sbp'), ('respiration'), ('pulse'), ('oximetry')) a(a),
                        (VALUES ('sbp'), ('respiration'), ('pulse'), ('oximetry')) b(b) WHERE a <> b),
x AS (SELECT a, b, CASE a WHEN 'sbp' THEN sbp WHEN 'respiration' THEN respiration WHEN 'pulse' THEN pulse
                          ELSE oximetry END AS va,
             (CASE b WHEN 'sbp' THEN sbp WHEN 'respiration' THEN respiration WHEN 'pulse' THEN pulse
                     ELSE oximetry END) IS NULL AS b_missing FROM s, vpairs)
SELECT a, b, b_missing, count(*) AS n, count(va) AS n_a, min(va) AS min_a, quantile_cont(va, 0.5) AS median_a,
       max(va) AS max_a FROM x GROUP BY 1, 2, 3"""

NULL_PROFILE_BY_GROUP_SQL = f"""WITH {_S},
gd AS (SELECT DISTINCT incident_id, gender FROM reg),
j AS (SELECT s.incident_id, gd.gender, b.age_band, s.sbp, s.respiration, s.pulse, s.oximetry
      FROM s JOIN band b USING (incident_id) LEFT JOIN gd USING (incident_id)),
l AS (SELECT * FROM j UNPIVOT INCLUDE NULLS (value FOR variable IN (sbp, respiration, pulse, oximetry)))
SELECT CASE WHEN grouping(gender) = 0 AND grouping(age_band) = 0 THEN 'both'
            WHEN grouping(gender) = 0 THEN 'gender' ELSE 'age_band' END AS grouping,
       gender, age_band, variable, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS n_miss,
       100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS pct_miss
FROM l GROUP BY GROUPING SETS ((gender, variable), (age_band, variable), (gender, age_band, variable))"""

TRANSPORT_CHI_SQUARE_SQL = f"""WITH {_CARD},
f AS (SELECT m.mode, l.helicopter FROM inc_mode m JOIN inc_labels l USING (incident_id) WHERE m.mode IS NOT NULL),
cells AS (SELECT * FROM (VALUES ('air'), ('ground')) a(mode), (VALUES ('Y'), ('N')) b(helicopter)),
c AS (SELECT cells.mode, cells.helicopter, count(f.mode) AS o FROM cells LEFT JOIN f USING (mode, helicopter) GROUP BY ALL),
e AS (SELECT *, sum(o) OVER (PARTITION BY mode) * sum(o) OVER (PARTITION BY helicopter) / sum(o) OVER () AS ex,
             sum(o) OVER (PARTITION BY mode) AS rt, sum(o) OVER (PARTITION BY helicopter) AS ct FROM c)
SELECT CASE WHEN min(least(rt, ct)) > 0 THEN sum(pow(abs(o - ex) - least(0.5, abs(o - ex)), 2) / ex) END AS statistic,
       1 AS df FROM e"""
