"""Typed scans of the raw registry tables and the small lookups.

Every scan declares its schema, so columns bind by name and a renamed or
reordered source file cannot silently shift values.  Text columns of the
registry treat null, empty, white-space-only and ``NA`` cells as null.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.functions.text import blank_to_null, name_key, pad_zip

S, L, D, I, B, TS = (T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(),
                     T.BooleanType(), T.TimestampType())

REGISTRY_TEXT_COLUMNS = [
    "incident_date", "incident_time", "notified_date", "notified_time", "arrived_on_scene",
    "left_scene", "admission_date", "admission_time", "ed_discharge_date", "ed_discharge_time",
    "ed_disposition", "ed_death", "payer", "discharge_date", "hospital_disposition",
    "discharge_order_date", "icu_days", "county", "state", "cause", "injury_zip", "transfer",
    "injury_severity", "location", "age", "age_units", "ethnicity", "gender", "transport",
    "agency", "facility", "gcs_eye_text", "gcs_verbal_text", "gcs_motor_text", "gcs_total",
    "oximetry", "pulse", "respiration", "sbp", "airbag", "safety_device", "alcohol", "drug",
    "comorbidity", "respiratory_assistance", "icd10_codes", "icd10_descriptions",
]


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "registry_extract": _schema(("incident_id", L), ("extract", S),
                                *[(c, S) for c in REGISTRY_TEXT_COLUMNS]),
    "dispatch_responses": _schema(("id", L), ("agency", S), ("service_type", S),
                                  ("notified_at", S), ("arrived_at", S), ("left_scene_at", S),
                                  ("destination_at", S), ("canceled_at", S), ("scene_zip", S),
                                  ("destination", S)),
    "score_requests": _schema(("request_id", L), ("received_at", TS), ("age", D), ("units", S),
                              ("gender", S), ("vehicle_accident", S), ("gcs_motor", S),
                              ("gcs_verbal", S), ("oximetry", D), ("sbp", D), ("pulse_rate", D),
                              ("injury_zip", S), ("facility", S)),
    "record_patches": _schema(("incident_id", L), ("field", S), ("value", S), ("set_aside", B),
                              ("entered_at", TS)),
    "zip_centroids": _schema(("zip", S), ("latitude", D), ("longitude", D), ("county", S),
                             ("state", S)),
    "zip_rurality": _schema(("zip_code", S), ("rural_ind", S)),
    "facility_sites": _schema(("facility_name", S), ("zip_code", S), ("trauma_level", I)),
    "agency_stations": _schema(("ems_service_name", S), ("zip", S)),
    "points_sheet": _schema(("variable", S), ("bin", S), ("points", I)),
}

#: Row bound under which a lookup is shipped whole to every task.
LOOKUP_BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored input table with its declared schema."""
    path = posixpath.join(tables_dir, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def normalize_blanks(df: DataFrame, columns=None) -> DataFrame:
    """Turn blank text cells of ``columns`` (default: all text columns) into nulls."""
    text = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[blank_to_null(F.col(c)).alias(c) if c in text else F.col(c)
                       for c in df.columns])


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry extract rows with blank cells as null; columns are pruned lazily."""
    return normalize_blanks(read_table(spark, tables_dir, "registry_extract"),
                            REGISTRY_TEXT_COLUMNS)


def dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dispatch_responses")


_COUNTS: dict[int, int] = {}


def checked_broadcast(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it below ``max_rows``.

    Above the bound the frame is returned unchanged and the join falls back
    to a shuffle join, which adaptive execution may still convert.  Counts
    are remembered per plan for the life of the process, so a lookup used by
    many jobs is counted once.
    """
    key = df.semanticHash()
    n = _COUNTS.get(key)
    if n is None:
        n = _COUNTS[key] = df.count()
    return F.broadcast(df) if n <= max_rows else df


def zip_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP centroids: ``zip, latitude, longitude`` (one row per ZIP)."""
    return checked_broadcast(
        read_table(spark, tables_dir, "zip_centroids").select("zip", "latitude", "longitude"))


def facility_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility locations keyed by upper-cased trimmed name: ``facility_key, lat, lon``.

    A facility name that maps to several sites keeps its smallest ZIP so the
    lookup stays one row per key.
    """
    sites = read_table(spark, tables_dir, "facility_sites")
    zips = read_table(spark, tables_dir, "zip_centroids")
    per_key = (sites.select(name_key("facility_name").alias("facility_key"),
                            pad_zip("zip_code").alias("facility_zip"))
               .groupBy("facility_key").agg(F.min("facility_zip").alias("facility_zip")))
    out = (per_key.join(zips, per_key.facility_zip == zips.zip, "left")
           .select("facility_key", "facility_zip",
                   F.col("latitude").alias("facility_lat"),
                   F.col("longitude").alias("facility_lon")))
    return checked_broadcast(out)


def rurality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rurality per padded ZIP: the first value in ascending order, nulls last."""
    z = read_table(spark, tables_dir, "zip_rurality")
    out = (z.select(pad_zip("zip_code").alias("zip"), blank_to_null("rural_ind").alias("rural_ind"))
           .groupBy("zip").agg(F.min("rural_ind").alias("rural")))
    return checked_broadcast(out)
