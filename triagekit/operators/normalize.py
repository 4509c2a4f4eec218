"""Split the wide registry into normalised per-incident tables.

Each operator takes registry rows whose blank cells are already null (see
:func:`triagekit.sources.registry`) and returns one table.  Rows of one
incident repeat once per combination of child records, so every table is
built from distinct tuples; per-incident choices are aggregations, which
reduce a hot incident map-side instead of gathering it in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit import constants as K
from triagekit.functions.text import to_number, trimmed
from triagekit.operators.relational import dedup_prefer_non_null, explode_list
from triagekit.session import materialize
from triagekit.sources.tables import REGISTRY_TEXT_COLUMNS

VITALS = ("sbp", "respiration", "pulse", "oximetry")
READING_NUMBERS = ("sbp", "respiration", "pulse", "oximetry", "gcs_total")
INCIDENT_COLUMNS = ("incident_id", "incident_date", "incident_time", "notified_date",
                    "notified_time", "arrived_on_scene", "left_scene")
PATIENT_COLUMNS = ("incident_id", "admission_date", "admission_time", "ed_discharge_date",
                   "ed_discharge_time", "ed_disposition", "ed_death", "payer", "discharge_date",
                   "hospital_disposition", "discharge_order_date", "icu_days", "county", "state",
                   "cause", "injury_zip", "transfer", "injury_severity", "location", "age",
                   "age_units", "ethnicity", "gender", "transport", "agency", "facility")


#: Checksums of repeated rows that are shipped to every task, at about 40 bytes each.
REPEATED_MARKS = 5_000_000


def merged_registry(rows: DataFrame) -> DataFrame:
    """Registry rows without the source column, each distinct row once.

    A row whose checksum occurs once has no equal, so it stays where it is.
    Only rows that share a checksum are shuffled and compared in full.
    """
    columns = ["incident_id", *REGISTRY_TEXT_COLUMNS]
    marked = rows.select(*columns, F.xxhash64(*columns).alias("_mark"))
    repeated = materialize(marked.groupBy("_mark").count().where("count > 1").select("_mark"))
    if repeated.count() > REPEATED_MARKS:
        return marked.select(*columns).distinct()
    repeated = F.broadcast(repeated)
    single = marked.join(repeated, "_mark", "left_anti").select(*columns)
    return single.unionByName(marked.join(repeated, "_mark", "left_semi").select(*columns).distinct())


def incident_table(rows: DataFrame) -> DataFrame:
    """Incident-time records, preferring those with a notified date.

    An incident with several distinct records keeps those that have a
    notified date, or all of them when none has one.
    """
    tuples = rows.select(*INCIDENT_COLUMNS).distinct()
    return dedup_prefer_non_null(tuples, ["incident_id"], "notified_date")


def prehospital_readings(rows: DataFrame) -> DataFrame:
    """One row per incident: mean vitals and one valid coma-scale triple.

    Vitals are averaged over the incident's distinct numeric readings and
    rounded half to even.  A coma-scale triple is valid when no part is
    missing or starts with ``Not``; the smallest valid triple is kept.
    """
    nums = rows.select("incident_id", *[to_number(c).alias(c) for c in READING_NUMBERS],
                       "gcs_eye_text", "gcs_verbal_text", "gcs_motor_text")
    texts = [F.col("gcs_eye_text"), F.col("gcs_verbal_text"), F.col("gcs_motor_text")]
    valid = None
    for t in texts:
        ok = t.isNotNull() & ~t.startswith("Not")
        valid = ok if valid is None else valid & ok
    triple = F.when(valid, F.struct(*[t.alias(n) for t, n in
                                      zip(texts, ("gcs_eye", "gcs_verbal", "gcs_motor"))]))
    per_tuple = (nums.groupBy("incident_id", *READING_NUMBERS)
                     .agg(F.min(triple).alias("_gcs")))
    return (per_tuple.groupBy("incident_id")
                     .agg(*[F.bround(F.avg(c), 0).alias(c) for c in READING_NUMBERS],
                          F.min("_gcs").alias("_gcs"))
                     .select("incident_id", *READING_NUMBERS,
                             F.col("_gcs.gcs_eye").alias("gcs_eye"),
                             F.col("_gcs.gcs_verbal").alias("gcs_verbal"),
                             F.col("_gcs.gcs_motor").alias("gcs_motor")))


def diagnosis_codes(rows: DataFrame) -> DataFrame:
    """One row per incident and distinct code of its comma-separated lists."""
    lists = rows.select("incident_id", "icd10_codes").filter(F.col("icd10_codes").isNotNull()).distinct()
    return explode_list(lists, ["incident_id"], "icd10_codes", "code", sep=",")


def code_dictionary(rows: DataFrame) -> DataFrame:
    """Distinct (code, description) pairs from ``(CODE) text`` description lines.

    Texts are cut into lines where they are read: few lines differ, so each
    task passes on far less than the texts themselves.
    """
    lines = rows.select(F.explode(F.split("icd10_descriptions", r"\r?\n|\r")).alias("line")).distinct()
    pattern = r"^\s*\(([^)]*)\)(.*)$"
    parsed = lines.filter(F.col("line").rlike(pattern)).select(
        trimmed(F.regexp_extract("line", pattern, 1)).alias("code"),
        trimmed(F.regexp_extract("line", pattern, 2)).alias("description"))
    return parsed.distinct()


def recode(c: str, mapping: dict):
    """Map listed labels to canonical ones; other values and nulls pass through."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, F.col(c)), F.col(c))


_recode = recode


def motor_safety_table(rows: DataFrame) -> DataFrame:
    """Airbag and safety-device records per incident, placeholders recoded."""
    out = rows.select("incident_id",
                      _recode("airbag", K.AIRBAG_RECODE).alias("airbag"),
                      _recode("safety_device", K.SAFETY_RECODE).alias("safety_device"))
    return out.filter(F.col("airbag").isNotNull() | F.col("safety_device").isNotNull()).distinct()


def alcohol_drug_table(rows: DataFrame) -> DataFrame:
    """Alcohol and drug screening results per incident, recoded to Yes or No."""
    out = rows.select("incident_id",
                      _recode("alcohol", K.ALCOHOL_RECODE).alias("alcohol"),
                      _recode("drug", K.DRUG_RECODE).alias("drug"))
    return out.filter(F.col("alcohol").isNotNull() | F.col("drug").isNotNull()).distinct()


def value_table(rows: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of one child column per incident."""
    return rows.select("incident_id", column).filter(F.col(column).isNotNull()).distinct()


def patient_table(rows: DataFrame) -> DataFrame:
    """One patient record per incident, resolving conflicting rows.

    The record is one whole row of the incident, so its values stood together
    in the source: the row with the most known fields, and among equals the
    greatest in the order of the columns.
    """
    fields = [c for c in PATIENT_COLUMNS if c != "incident_id"]
    known = sum((F.col(c).isNotNull().cast("int") for c in fields), F.lit(0))
    best = F.max(F.struct(known.alias("known"), *fields)).alias("best")
    return rows.groupBy("incident_id").agg(best).select("incident_id", *[f"best.{c}" for c in fields])


def duplicate_incident_keys(rows: DataFrame) -> DataFrame:
    """Distinct registry rows whose incident occurs on two or more of them.

    Rows are told apart by a SHA-256 digest of all their columns.
    """
    # null cells are left out of the JSON text, so they differ from every value
    digest = F.unhex(F.sha2(F.to_json(F.struct(*REGISTRY_TEXT_COLUMNS)), 256))
    counts = (rows.select("incident_id", digest.alias("_row")).distinct()
              .groupBy("incident_id").agg(F.count(F.lit(1)).alias("dupe_count")))
    dupes = counts.filter(F.col("dupe_count") > 1)
    return (dupes.select("incident_id", F.explode(F.array_repeat(F.lit(1), F.col("dupe_count").cast("int"))).alias("_r"),
                         "dupe_count").drop("_r"))


def null_profile(rows: DataFrame, columns) -> DataFrame:
    """Null count and share per column over all rows, largest first."""
    columns = list(columns)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    wide = rows.agg(*aggs)
    long = wide.unpivot(["_rows"], columns, "variable", "n_miss")
    return (long.select("variable", F.col("n_miss").cast("long").alias("n_miss"),
                        (F.lit(100.0) * F.col("n_miss") / F.col("_rows")).alias("pct_miss"))
                .orderBy(F.desc("n_miss"), F.asc("variable")))
