"""Cleaning jobs: cohort, patches, location imputation, ages, dates, dispatch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit import constants as K
from triagekit import sqlref as _q
from triagekit.operators import cleaning as C
from triagekit.operators import features as Fe
from triagekit.operators import impute as I
from triagekit.operators import normalize as N
from triagekit.operators.aggregate import group_mode
from triagekit.sources.sinks import write_table
from triagekit.sources.tables import checked_broadcast, dispatch, read_table, registry


def cohort_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents qualifying for the transport-need cohort.

    The number of rows failing each rule is stored as ``cohort_rule_counts``.
    """
    rows = registry(spark, tables_dir)
    write_table(C.cohort_rule_counts(rows), "cohort_rule_counts")
    return C.cohort_filter(rows)


def repair_age_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medicare ages in months or days: above 10 become years, else the incident is dropped."""
    return C.repair_age_units(registry(spark, tables_dir))


def _raw_location_tuples(rows: DataFrame) -> DataFrame:
    return rows.select("incident_id", *I.LOCATION).distinct()


def apply_record_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply hand corrections to location fields; set-aside incidents are stored apart."""
    tuples = _raw_location_tuples(registry(spark, tables_dir))
    kept, aside = I.apply_patches(tuples, read_table(spark, tables_dir, "record_patches"))
    write_table(aside, "set_aside_incidents")
    return kept


def location_mode_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent scene ZIP recorded for each receiving facility."""
    t = I.location_tuples(registry(spark, tables_dir))
    return group_mode(t, "facility", "injury_zip", out="zip_mode", count_out="n")


def impute_location_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing ZIP, agency and facility by seven ordered mode lookups."""
    return I.impute_location_cascade(I.location_tuples(registry(spark, tables_dir)))


def impute_location_iterative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill ZIP, agency and facility in place by sixteen ordered mode lookups."""
    rows = registry(spark, tables_dir)
    scene = rows.filter(F.col("transfer") == "No").select("incident_id").distinct()
    t = I.location_tuples(rows).join(scene, "incident_id", "left_semi")
    t = t.filter(F.col("injury_zip").isNotNull() | F.col("agency").isNotNull()
                 | F.col("facility").isNotNull() | F.col("county").isNotNull())
    return I.impute_location_iterative(t)


def impute_location_from_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cascade, then fills from modes observed in scene dispatch records."""
    t = I.location_tuples(registry(spark, tables_dir))
    donors = I.dispatch_donors(dispatch(spark, tables_dir), K.SCENE_SERVICE)
    return I.impute_location_from_dispatch(t, donors, broadcast=checked_broadcast)


def fill_discharge_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing hospital discharge dates by the ordered rules; ``fill_rule`` names the rule."""
    return C.fill_discharge_date(C.parsed_dates(registry(spark, tables_dir)))


def repair_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair discharge before admission and admission before the incident."""
    return C.repair_date_order(C.fill_discharge_date(C.parsed_dates(registry(spark, tables_dir))))


def merge_dispatch_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scene responses with parsed times, minutes to scene and facility, dispatch hour."""
    return write_table(C.scene_responses(dispatch(spark, tables_dir)), "scene_response")


def clean_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned registry, one row per cohort incident, stored as ``clean_registry``.

    Patches are applied to the location tuples, locations imputed by the
    cascade and the dispatch donors, Medicare ages repaired, discharge dates
    filled and put in order, and coma-scale readings parsed; each part is one
    row per incident (smallest value where records disagree) joined on the
    incident key.
    """
    rows = registry(spark, tables_dir)
    cohort = C.cohort_filter(rows)
    raw = _raw_location_tuples(rows)
    patched, aside = I.apply_patches(raw, read_table(spark, tables_dir, "record_patches"))
    patched = patched.withColumn("county", F.when(F.col("county") != "Not Applicable", F.col("county")))
    donors = I.dispatch_donors(dispatch(spark, tables_dir), K.SCENE_SERVICE)
    loc = I.impute_location_from_dispatch(patched, donors, broadcast=checked_broadcast)
    loc = loc.groupBy("incident_id").agg(*[F.min(c).alias(c) for c in
                                           ("injury_zip", "agency", "facility", "county",
                                            "zip_imp", "ems_imp", "facility_imp")])
    ages = C.repair_age_units(rows).groupBy("incident_id").agg(
        F.min_by(F.struct("age", "age_units", "payer"), F.struct("age", "age_units")).alias("_a")
    ).select("incident_id", "_a.age", "_a.age_units", "_a.payer")
    dates = C.repair_date_order(C.fill_discharge_date(C.parsed_dates(rows))).groupBy("incident_id").agg(
        F.min("inc").alias("incident_date"), F.min("admission_repaired").alias("admission_date"),
        F.min("ed").alias("ed_discharge_date"), F.min("discharge_repaired").alias("discharge_date"),
        F.min("ed_disposition").alias("ed_disposition"),
        F.min("hospital_disposition").alias("hospital_disposition"))
    gcs = Fe.gcs_components(rows).groupBy("incident_id").agg(
        F.min_by(F.struct("eye", "verbal", "motor", "total", "total_imp", "mismatch"),
                 F.struct(F.col("total_imp").isNull(), "eye", "verbal", "motor", "total")).alias("_g")
    ).select("incident_id", F.col("_g.eye").alias("gcs_eye"), F.col("_g.verbal").alias("gcs_verbal"),
             F.col("_g.motor").alias("gcs_motor"), F.col("_g.total").alias("gcs_total"),
             F.col("_g.total_imp").alias("gcs_total_imp"), F.col("_g.mismatch").alias("gcs_mismatch"))
    readings = N.prehospital_readings(rows).select("incident_id", *N.VITALS)
    out = (cohort.join(loc, "incident_id", "inner").join(ages, "incident_id", "inner")
                 .join(dates, "incident_id", "left").join(gcs, "incident_id", "left")
                 .join(readings, "incident_id", "left"))
    return write_table(out, "clean_registry")


# Reference SQL (DuckDB) for the jobs above.

_UNKNOWN = "('Not Applicable', 'Not Known', 'Not Known/Not Recorded')"

COHORT_FILTER_SQL = f"""
WITH {_q.REG_CTE}
SELECT DISTINCT incident_id FROM reg
WHERE coalesce(transfer = 'No', false)
  AND gender IS NOT NULL AND gender NOT IN {_UNKNOWN} AND gender <> '-Select-'
  AND {_q.num('age')} IS NOT NULL AND coalesce(age_units IN ('Years', 'Months', 'Days'), false)
  AND ed_disposition IS NOT NULL AND ed_disposition NOT IN {_UNKNOWN}
"""

REPAIR_AGE_UNITS_SQL = f"""
WITH {_q.REG_CTE},
t AS (SELECT DISTINCT incident_id, {_q.num('age')} AS age, age_units, payer FROM reg),
s AS (SELECT *, coalesce(payer = 'Medicare', false) AND coalesce(age_units IN ('Months', 'Days'), false) AS suspect FROM t),
bad AS (SELECT DISTINCT incident_id FROM s WHERE suspect AND NOT coalesce(age > 10, false))
SELECT DISTINCT incident_id, age, CASE WHEN suspect AND age > 10 THEN 'Years' ELSE age_units END AS age_units, payer
FROM s WHERE incident_id NOT IN (SELECT incident_id FROM bad)
"""

APPLY_RECORD_PATCHES_SQL = f"""
WITH {_q.REG_CTE},
t AS (SELECT DISTINCT incident_id, injury_zip, agency, facility, county FROM reg),
r AS (SELECT *, row_number() OVER (PARTITION BY incident_id, field
                                   ORDER BY entered_at DESC, value DESC NULLS LAST) AS rn
      FROM record_patches),
p AS (SELECT incident_id,
             max(value) FILTER (WHERE field = 'injury_zip' AND rn = 1) AS p_zip,
             max(value) FILTER (WHERE field = 'agency' AND rn = 1) AS p_agency,
             max(value) FILTER (WHERE field = 'facility' AND rn = 1) AS p_facility,
             max(value) FILTER (WHERE field = 'county' AND rn = 1) AS p_county,
             bool_or(set_aside) AS aside
      FROM r GROUP BY incident_id)
SELECT DISTINCT t.incident_id, coalesce(p_zip, injury_zip) AS injury_zip, coalesce(p_agency, agency) AS agency,
       coalesce(p_facility, facility) AS facility, coalesce(p_county, county) AS county
FROM t LEFT JOIN p USING (incident_id) WHERE NOT coalesce(aside, false)
"""

_LOC_TUPLES = f"""{_q.REG_CTE},
t AS (SELECT DISTINCT incident_id, injury_zip, agency, facility,
             CASE WHEN county <> 'Not Applicable' THEN county END AS county FROM reg)"""


def _mode_cte(name: str, src: str, group: str, value: str) -> str:
    return f"""{name} AS (
  SELECT g, v, n FROM (
    SELECT g, v, n, row_number() OVER (PARTITION BY g ORDER BY n DESC, v ASC) AS rn FROM (
      SELECT {group} AS g, {value} AS v, count(*) AS n FROM {src}
      WHERE {group} IS NOT NULL AND {value} IS NOT NULL GROUP BY 1, 2)) WHERE rn = 1)"""


def _steps_sql(start: str, steps, prefix: str) -> tuple[str, str]:
    ctes, cur = [], start
    for i, (target, by) in enumerate(steps):
        m, s = f"{prefix}m{i}", f"{prefix}s{i}"
        ctes.append(_mode_cte(m, cur, by, target))
        ctes.append(f"{s} AS (SELECT {cur}.* REPLACE (coalesce({cur}.{target}, {m}.v) AS {target}) "
                    f"FROM {cur} LEFT JOIN {m} ON {cur}.{by} = {m}.g)")
        cur = s
    return ",\n".join(ctes), cur


_CASCADE_CTES, _CASCADE_LAST = _steps_sql("c0", I.CASCADE_STEPS, "c")

LOCATION_MODE_LOOKUP_SQL = f"""
WITH {_LOC_TUPLES}, {_mode_cte('m', 't', 'facility', 'injury_zip')}
SELECT g AS facility, v AS zip_mode, n FROM m
"""

IMPUTE_LOCATION_CASCADE_SQL = f"""
WITH {_LOC_TUPLES},
c0 AS (SELECT *, injury_zip AS zip_imp, agency AS ems_imp, facility AS facility_imp FROM t),
{_CASCADE_CTES}
SELECT * FROM {_CASCADE_LAST}
"""

_ITER_CTES, _ITER_LAST = _steps_sql("i0", I.ITERATIVE_STEPS, "i")

IMPUTE_LOCATION_ITERATIVE_SQL = f"""
WITH {_LOC_TUPLES},
i0 AS (SELECT * FROM t WHERE incident_id IN (SELECT incident_id FROM reg WHERE transfer = 'No')
       AND (injury_zip IS NOT NULL OR agency IS NOT NULL OR facility IS NOT NULL OR county IS NOT NULL)),
{_ITER_CTES}
SELECT * FROM {_ITER_LAST}
"""


def _donor_sql() -> str:
    ctes, cur = [], _CASCADE_LAST
    for i, (target, lookup, value, by) in enumerate(I.DISPATCH_STEPS):
        m, s = f"dm{i}", f"ds{i}"
        ctes.append(_mode_cte(m, "donors", by, value))
        ctes.append(f"{s} AS (SELECT {cur}.* REPLACE (coalesce({cur}.{target}, {m}.v) AS {target}) "
                    f"FROM {cur} LEFT JOIN {m} ON {cur}.{lookup} = {m}.g)")
        cur = s
    return ",\n".join(ctes), cur


_DONOR_CTES, _DONOR_LAST = _donor_sql()

IMPUTE_LOCATION_FROM_DISPATCH_SQL = f"""
WITH {_LOC_TUPLES},
c0 AS (SELECT *, injury_zip AS zip_imp, agency AS ems_imp, facility AS facility_imp FROM t),
{_CASCADE_CTES},
d0 AS (SELECT DISTINCT * FROM dispatch_responses WHERE service_type = '911 Response (Scene)'),
donors AS (SELECT {_q.pad('scene_zip')} AS zip, agency, destination FROM d0),
{_DONOR_CTES}
SELECT * FROM {_DONOR_LAST}
"""

MERGE_DISPATCH_RESPONSES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM dispatch_responses
           WHERE service_type = '911 Response (Scene)' AND canceled_at IS NULL),
p AS (SELECT id, agency, {_q.pad('scene_zip')} AS scene_zip, destination,
             {_q.mdy_hm('notified_at')} AS notified_at, {_q.mdy_hm('arrived_at')} AS arrived_at,
             {_q.mdy_hm('left_scene_at')} AS left_scene_at, {_q.mdy_hm('destination_at')} AS destination_at
      FROM d)
SELECT *, CAST(datediff('minute', notified_at, arrived_at) AS INTEGER) AS minutes_to_scene,
       CAST(datediff('minute', left_scene_at, destination_at) AS INTEGER) AS minutes_to_facility,
       CAST(hour(notified_at) AS INTEGER) AS dispatch_hour
FROM p
"""
