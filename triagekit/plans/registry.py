"""Registry merge and normalisation jobs.

The merged registry and each normalised table are stored whole (overwrite),
so a rerun after a stop yields the same tables; each job returns the stored
table read back, which also cuts the lineage for later stages.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit import sqlref as _q
from triagekit.operators import normalize as N
from triagekit.sources.sinks import write_table
from triagekit.sources.tables import REGISTRY_TEXT_COLUMNS, read_table, registry


def merge_registry_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all extract rows into the stored registry table, exact repeats once."""
    return write_table(N.merged_registry(registry(spark, tables_dir)), "registry")


def incident_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incident-time record per incident, preferring records with a notified date."""
    return write_table(N.incident_table(registry(spark, tables_dir)), "incident")


def prehospital_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vitals and one valid coma-scale triple per incident."""
    return write_table(N.prehospital_readings(registry(spark, tables_dir)), "prehospital")


def diagnosis_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_table(N.diagnosis_codes(registry(spark, tables_dir)), "diagnosis")


def code_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_table(N.code_dictionary(registry(spark, tables_dir)), "code_dictionary")


def motor_safety_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_table(N.motor_safety_table(registry(spark, tables_dir)), "motor_safety")


def alcohol_drug_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_table(N.alcohol_drug_table(registry(spark, tables_dir)), "alcohol_drug")


def comorbidity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_table(N.value_table(registry(spark, tables_dir), "comorbidity"), "comorbidity")


def respiratory_assistance_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_table(N.value_table(registry(spark, tables_dir), "respiratory_assistance"),
                       "respiratory_assistance")


def patient_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One patient record per incident; conflicting rows resolve to the smallest value."""
    return write_table(N.patient_table(registry(spark, tables_dir)), "patient")


def normalize_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the merged registry into its nine tables; returns each table's row count.

    The merged registry is stored first and every table is derived from that
    stored copy, so the raw extracts are scanned once.
    """
    merged = merge_registry_extracts(spark, tables_dir)
    jobs = {
        "incident": N.incident_table(merged),
        "patient": N.patient_table(merged),
        "prehospital": N.prehospital_readings(merged),
        "motor_safety": N.motor_safety_table(merged),
        "alcohol_drug": N.alcohol_drug_table(merged),
        "comorbidity": N.value_table(merged, "comorbidity"),
        "diagnosis": N.diagnosis_codes(merged),
        "code_dictionary": N.code_dictionary(merged),
        "respiratory_assistance": N.value_table(merged, "respiratory_assistance"),
    }
    # the nine writes are independent jobs: submit them together so small
    # tables do not leave executors idle while they wait their turn
    with ThreadPoolExecutor(len(jobs)) as pool:
        stored = dict(zip(jobs, pool.map(lambda item: write_table(item[1], item[0]), jobs.items())))
    counts = [stored[name].agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table"), "rows") for name in jobs]
    return reduce(DataFrame.unionByName, counts)


def duplicate_incident_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct registry rows whose incident key occurs on several of them."""
    return N.duplicate_incident_keys(registry(spark, tables_dir))


def registry_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and percentage per registry column over all rows, largest first."""
    rows = registry(spark, tables_dir)
    return N.null_profile(rows, rows.columns)


def registry_columns(spark: SparkSession, tables_dir: str) -> list[str]:
    return read_table(spark, tables_dir, "registry_extract").columns


# Reference SQL (DuckDB) for the jobs above.
_BLANK_ALL = _q.blank_registry(REGISTRY_TEXT_COLUMNS)

MERGE_REGISTRY_EXTRACTS_SQL = f"SELECT DISTINCT incident_id, {_BLANK_ALL} FROM registry_extract"

INCIDENT_TABLE_SQL = f"""
WITH {_q.REG_CTE},
t AS (SELECT DISTINCT incident_id, incident_date, incident_time, notified_date, notified_time,
             arrived_on_scene, left_scene FROM reg),
s AS (SELECT incident_id, count(*) AS n, count(notified_date) AS k FROM t GROUP BY incident_id)
SELECT t.* FROM t JOIN s USING (incident_id)
WHERE s.n = 1 OR s.k = 0 OR t.notified_date IS NOT NULL
"""

PREHOSPITAL_READINGS_SQL = f"""
WITH {_q.REG_CTE},
n AS (SELECT incident_id, {_q.num('sbp')} AS sbp, {_q.num('respiration')} AS respiration,
             {_q.num('pulse')} AS pulse, {_q.num('oximetry')} AS oximetry,
             {_q.num('gcs_total')} AS gcs_total, gcs_eye_text, gcs_verbal_text, gcs_motor_text
      FROM reg),
v AS (SELECT DISTINCT incident_id, sbp, respiration, pulse, oximetry, gcs_total FROM n),
m AS (SELECT incident_id, round_even(avg(sbp), 0) AS sbp, round_even(avg(respiration), 0) AS respiration,
             round_even(avg(pulse), 0) AS pulse, round_even(avg(oximetry), 0) AS oximetry,
             round_even(avg(gcs_total), 0) AS gcs_total FROM v GROUP BY incident_id),
g AS (SELECT incident_id,
             min([gcs_eye_text, gcs_verbal_text, gcs_motor_text]) FILTER (
               WHERE gcs_eye_text IS NOT NULL AND gcs_verbal_text IS NOT NULL AND gcs_motor_text IS NOT NULL
                 AND NOT starts_with(gcs_eye_text, 'Not') AND NOT starts_with(gcs_verbal_text, 'Not')
                 AND NOT starts_with(gcs_motor_text, 'Not')) AS t
      FROM n GROUP BY incident_id)
SELECT m.*, g.t[1] AS gcs_eye, g.t[2] AS gcs_verbal, g.t[3] AS gcs_motor
FROM m JOIN g USING (incident_id)
"""

DIAGNOSIS_CODES_SQL = f"""
WITH {_q.REG_CTE},
p AS (SELECT incident_id, trim(unnest(string_split(icd10_codes, ',')), {_q.WS}) AS code
      FROM reg WHERE icd10_codes IS NOT NULL)
SELECT DISTINCT incident_id, code FROM p WHERE code <> ''
"""

CODE_DICTIONARY_SQL = f"""
WITH {_q.REG_CTE},
l AS (SELECT unnest(regexp_split_to_array(icd10_descriptions, '\\r?\\n|\\r')) AS line
      FROM reg WHERE icd10_descriptions IS NOT NULL)
SELECT DISTINCT trim(regexp_extract(line, '^\\s*\\(([^)]*)\\)(.*)$', 1), {_q.WS}) AS code,
       trim(regexp_extract(line, '^\\s*\\(([^)]*)\\)(.*)$', 2), {_q.WS}) AS description
FROM l WHERE regexp_matches(line, '^\\s*\\(([^)]*)\\)(.*)$')
"""

MOTOR_SAFETY_TABLE_SQL = f"""
WITH {_q.REG_CTE},
r AS (SELECT incident_id,
             CASE WHEN airbag IN ('-Select-', 'Not Known/Not Recorded') THEN 'Not Applicable' ELSE airbag END AS airbag,
             CASE WHEN safety_device IN ('-Select-', 'Not Known/Not Recorded') THEN 'None' ELSE safety_device END AS safety_device
      FROM reg)
SELECT DISTINCT * FROM r WHERE airbag IS NOT NULL OR safety_device IS NOT NULL
"""

ALCOHOL_DRUG_TABLE_SQL = f"""
WITH {_q.REG_CTE},
r AS (SELECT incident_id,
             CASE WHEN alcohol IN ('No(confirmed by test)', 'No(not tested)', 'Not Applicable', 'Not Known',
                                   'Not Known/Not Recorded') THEN 'No'
                  WHEN alcohol IN ('Yes(confirmed by test [beyond legal limits])',
                                   'Yes(confirmed by test [trace levels])') THEN 'Yes'
                  ELSE alcohol END AS alcohol,
             CASE WHEN drug IN ('No(confirmed by test)', 'No (confirmed by test)', 'Not Applicable', 'Not Known',
                                'Not Known/Not Recorded', 'Not Performed') THEN 'No'
                  WHEN drug IN ('Yes (confirmed by test [illegal use drug])',
                                'Yes (confirmed by test [prescription drug])') THEN 'Yes'
                  ELSE drug END AS drug
      FROM reg)
SELECT DISTINCT * FROM r WHERE alcohol IS NOT NULL OR drug IS NOT NULL
"""

COMORBIDITY_TABLE_SQL = (f"WITH {_q.REG_CTE} SELECT DISTINCT incident_id, comorbidity FROM reg "
                         "WHERE comorbidity IS NOT NULL")

RESPIRATORY_ASSISTANCE_TABLE_SQL = (
    f"WITH {_q.REG_CTE} SELECT DISTINCT incident_id, respiratory_assistance FROM reg "
    "WHERE respiratory_assistance IS NOT NULL")

DUPLICATE_INCIDENT_KEYS_SQL = f"""
WITH d AS (SELECT DISTINCT incident_id, {_BLANK_ALL} FROM registry_extract),
c AS (SELECT incident_id, count(*) OVER (PARTITION BY incident_id) AS dupe_count FROM d)
SELECT incident_id, dupe_count FROM c WHERE dupe_count > 1
"""

_ALL_COLUMNS = ["incident_id", "extract", *REGISTRY_TEXT_COLUMNS]

REGISTRY_NULL_PROFILE_SQL = f"""
WITH r AS (SELECT incident_id, extract, {_BLANK_ALL} FROM registry_extract),
w AS (SELECT count(*) AS total, {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _ALL_COLUMNS)} FROM r),
u AS (UNPIVOT w ON {", ".join(_ALL_COLUMNS)} INTO NAME variable VALUE n_miss)
SELECT variable, n_miss, 100.0 * n_miss / total AS pct_miss FROM u
"""
