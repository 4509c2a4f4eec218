"""Feature operators: age, coma scale, time of day, vehicle, vitals, distance, labels.

Inputs are registry rows with blank cells already null.  Lookups (ZIP
centroids, facility sites, stations, rurality) are small dimensions joined
by broadcast after a size check in :mod:`triagekit.sources.tables`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit import constants as K
from triagekit.functions.clinical import (
    age_band, age_decimal, age_years, day_part, gcs_severity, helicopter_label, is_critical,
    rapid_label, vital_deviations, vital_flags,
)
from triagekit.functions.dates import clock_hour, parse_date
from triagekit.functions.geo import drive_miles, ground_minutes, haversine
from triagekit.functions.text import first_token, in_list, name_key, pad_zip, to_int, to_number
from triagekit.operators.normalize import recode


def age_features(rows: DataFrame) -> DataFrame:
    """Whole and decimal years and the age band per distinct (incident, age, unit)."""
    t = rows.select("incident_id", "age", "age_units").distinct()
    a, u = to_number("age"), F.col("age_units")
    years = age_years(a, u)
    return t.select("incident_id", "age", "age_units",
                    years.alias("age_years"),
                    age_decimal(a, u).alias("age_decimal"),
                    age_band(years).alias("age_band"))


def gcs_components(rows: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Numeric coma-scale parts, total, derived total and mismatch flag per reading.

    Readings that differ in the columns ``also`` stay apart.
    """
    t = rows.select("incident_id", *also, "gcs_eye_text", "gcs_verbal_text", "gcs_motor_text",
                    "gcs_total").distinct()
    eye, verbal, motor = (to_int(first_token(c)) for c in
                          ("gcs_eye_text", "gcs_verbal_text", "gcs_motor_text"))
    t = t.select("*", eye.alias("eye"), verbal.alias("verbal"), motor.alias("motor"),
                 to_int("gcs_total").alias("total"))
    parts = F.col("eye") + F.col("verbal") + F.col("motor")
    positive = (F.col("eye") > 0) & (F.col("verbal") > 0) & (F.col("motor") > 0)
    complete = F.col("eye").isNotNull() & F.col("verbal").isNotNull() & F.col("motor").isNotNull()
    return t.select(
        "*",
        F.coalesce(F.col("total"), F.when(positive, parts)).alias("total_imp"),
        F.when(F.col("total").isNotNull() & complete, F.col("total") != parts).alias("mismatch"))


def gcs_zero_policy(components: DataFrame) -> DataFrame:
    """Coma-scale parts and total under the zero policy.

    With a total of 15 a missing part takes its maximum, with 3 it takes 1,
    otherwise 0; then a missing total is the sum, 0 becomes 15, and a total
    that disagrees with all-positive parts becomes their sum.
    """
    total = F.col("total")
    filled = {}
    for part, top in K.GCS_MAX.items():
        c = F.col(part)
        filled[part] = (F.when(c.isNotNull(), c).when(total == 15, top).when(total == 3, 1)
                        .otherwise(0))
    out = components.select("incident_id", "gcs_eye_text", "gcs_verbal_text", "gcs_motor_text",
                            "gcs_total", *[v.alias(k) for k, v in filled.items()], "total")
    parts = F.col("eye") + F.col("verbal") + F.col("motor")
    positive = (F.col("eye") > 0) & (F.col("verbal") > 0) & (F.col("motor") > 0)
    known = F.coalesce(total, parts)
    raised = F.when(known == 0, 15).otherwise(known)
    fixed = F.when(positive & (raised != parts), parts).otherwise(raised)
    return out.withColumn("total", fixed.cast("int"))


def gcs_severity_table(rows: DataFrame) -> DataFrame:
    """Parsed total and severity class per distinct (incident, total text)."""
    t = rows.select("incident_id", "gcs_total").distinct()
    g = to_number("gcs_total")
    return t.select("incident_id", "gcs_total", g.alias("total"), gcs_severity(g).alias("severity"))


def time_of_day(rows: DataFrame) -> DataFrame:
    """Hour and part of day from the first available notified, incident, admission time."""
    t = rows.select("incident_id", "notified_time", "incident_time", "admission_time").distinct()
    hour = F.coalesce(clock_hour("notified_time"), clock_hour("incident_time"),
                      clock_hour("admission_time"))
    return t.select("*", hour.alias("hour")).withColumn("day_part", day_part(F.col("hour")))


def vehicle_accident_flag(rows: DataFrame) -> DataFrame:
    """``Yes`` when any airbag or safety-device record of the incident shows a vehicle."""
    airbag = recode("airbag", K.AIRBAG_RECODE)
    safety = recode("safety_device", K.SAFETY_RECODE)
    no_vehicle = ((airbag.isNull() | in_list(airbag, K.NO_VEHICLE_AIRBAG))
                  & (safety.isNull() | in_list(safety, K.NO_VEHICLE_SAFETY)))
    return (rows.groupBy("incident_id").agg(F.bool_or(~no_vehicle).alias("_v"))
                .select("incident_id", F.when(F.col("_v"), "Yes").otherwise("No").alias("vehicle_accident")))


def with_drive_estimate(df: DataFrame, zips: DataFrame, facilities: DataFrame,
                        zip_col: str = "injury_zip", facility_col: str = "facility") -> DataFrame:
    """Add ``miles``, ``drive_miles`` and ``ground_minutes`` from scene ZIP to facility.

    ``zips`` is :func:`~triagekit.sources.tables.zip_points` and ``facilities``
    :func:`~triagekit.sources.tables.facility_points`; any missing match gives nulls.
    """
    scene = zips.select(F.col("zip").alias("_szip"), F.col("latitude").alias("_slat"),
                        F.col("longitude").alias("_slon"))
    fac = facilities.select(F.col("facility_key").alias("_fkey"), F.col("facility_lat").alias("_flat"),
                            F.col("facility_lon").alias("_flon"))
    j = (df.join(scene, pad_zip(F.col(zip_col)) == scene._szip, "left")
           .join(fac, name_key(F.col(facility_col)) == fac._fkey, "left"))
    miles = haversine(F.col("_slon"), F.col("_slat"), F.col("_flon"), F.col("_flat"))
    dm = drive_miles(miles)
    return (j.withColumn("miles", miles).withColumn("drive_miles", dm)
             .withColumn("ground_minutes", ground_minutes(F.col("drive_miles")))
             .drop("_szip", "_slat", "_slon", "_fkey", "_flat", "_flon"))


def drive_estimate(rows: DataFrame, zips: DataFrame, facilities: DataFrame) -> DataFrame:
    """Road miles and ground minutes per distinct (incident, scene ZIP, facility)."""
    t = rows.select("incident_id", "injury_zip", "facility").distinct()
    return with_drive_estimate(t, zips, facilities).select(
        "incident_id", "injury_zip", "facility", "miles", "drive_miles", "ground_minutes")


def nearest_station(rows: DataFrame, stations: DataFrame, zips: DataFrame) -> DataFrame:
    """Closest station of the responding agency to each scene ZIP.

    ``stations`` is a small lookup (``ems_service_name, zip``), broadcast by
    the caller after a size check.

    Stations match the agency trimmed and upper-cased.  The nearest station
    wins, null distances last, ties to the smallest station ZIP; tuples whose
    agency has no station are left out.
    """
    t = (rows.select("incident_id", "agency", "injury_zip")
             .filter(F.col("agency").isNotNull() & F.col("injury_zip").isNotNull()).distinct())
    st = stations.select(F.col("ems_service_name").alias("_agency"),
                         F.col("zip").alias("station_zip"))
    scene = zips.select(F.col("zip").alias("_szip"), F.col("latitude").alias("_slat"),
                        F.col("longitude").alias("_slon"))
    stz = zips.select(F.col("zip").alias("_tzip"), F.col("latitude").alias("_tlat"),
                      F.col("longitude").alias("_tlon"))
    pairs = (t.join(st, name_key("agency") == F.col("_agency"), "inner")
              .join(scene, pad_zip("injury_zip") == F.col("_szip"), "left")
              .join(stz, F.col("station_zip") == F.col("_tzip"), "left")
              .withColumn("miles", haversine(F.col("_slon"), F.col("_slat"),
                                             F.col("_tlon"), F.col("_tlat"))))
    order = F.struct(F.col("miles").isNull().alias("a"), F.col("miles").alias("b"),
                     F.col("station_zip").isNull().alias("c"), F.col("station_zip").alias("d"))
    best = F.min_by(F.struct("station_zip", "miles"), order)
    return (pairs.groupBy("incident_id", "agency", "injury_zip").agg(best.alias("_b"))
                 .select("incident_id", "agency", "injury_zip",
                         F.col("_b.station_zip").alias("station_zip"),
                         F.col("_b.miles").alias("miles")))


OUTCOME_COLUMNS = ("incident_id", "ed_disposition", "hospital_disposition", "admission_date",
                   "discharge_date", "injury_zip", "facility")


def outcome_labels(rows: DataFrame, zips: DataFrame, facilities: DataFrame,
                   critical_ed=K.CRITICAL_ED, critical_hospital=K.CRITICAL_HOSPITAL,
                   limit: int = K.HELICOPTER_MINUTES) -> DataFrame:
    """Stay length, rapid-transport need and helicopter need per distinct tuple."""
    t = rows.select(*OUTCOME_COLUMNS).distinct()
    t = with_drive_estimate(t, zips, facilities)
    stay = F.datediff(parse_date("discharge_date"), parse_date("admission_date"))
    crit = is_critical(F.col("ed_disposition"), F.col("hospital_disposition"),
                       critical_ed, critical_hospital)
    return (t.select(*OUTCOME_COLUMNS, stay.alias("stay_days"), "ground_minutes",
                     rapid_label(crit, stay).alias("rapid"))
             .withColumn("helicopter", helicopter_label(F.col("rapid"), F.col("ground_minutes"), limit)))


def incident_labels(outcomes: DataFrame) -> DataFrame:
    """Per incident: ``rapid`` and ``helicopter`` are ``Y`` if any tuple is, and
    ``minutes_known`` tells whether any tuple has a ground time."""
    return outcomes.groupBy("incident_id").agg(
        F.max("rapid").alias("rapid"),
        F.max("helicopter").alias("helicopter"),
        F.bool_or(F.col("ground_minutes").isNotNull()).alias("minutes_known"))


def incident_age(rows: DataFrame) -> DataFrame:
    """Per incident: the first (age, unit) tuple with a usable age, for vital ranges.

    The smallest band, and the tuple giving it, are kept so that one incident
    has one age whatever the row order.
    """
    a = age_features(rows).filter(F.col("age_years").isNotNull())
    best = F.min_by(F.struct(to_number("age").alias("age_value"), "age_units", "age_years", "age_band"),
                    F.struct("age_years", "age_units", "age"))
    return (a.groupBy("incident_id").agg(best.alias("_b"))
             .select("incident_id", "_b.age_value", "_b.age_units", "_b.age_years", "_b.age_band"))


def vital_features(readings: DataFrame, ages: DataFrame) -> DataFrame:
    """In-range flags and signed deviations of the four vitals per incident."""
    j = readings.join(ages, "incident_id", "left")
    args = ("sbp", "respiration", "pulse", "oximetry")
    age, units, years = F.col("age_value"), F.col("age_units"), F.col("age_years")
    flags = vital_flags(*args, age, units, years)
    devs = vital_deviations(*args, age, units, years)
    return j.select("incident_id", *args, "age_years",
                    *[v.alias(k) for k, v in flags.items()],
                    *[v.alias(k) for k, v in devs.items()])
