"""Per-incident triage frame and the transport reports built on it.

The frame is built in one scan of the registry rows: row-level broadcast
joins to the ZIP and facility lookups, then aggregations keyed by incident
with partial aggregation map-side, so an incident with very many rows is
reduced before it moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit import constants as K
from triagekit.functions.clinical import (
    age_band, age_years, day_part, helicopter_label, is_critical, rapid_label, transport_mode,
)
from triagekit.functions.dates import clock_hour, parse_date
from triagekit.functions.text import in_list, pad_zip, to_number
from triagekit.operators.features import with_drive_estimate
from triagekit.operators.normalize import READING_NUMBERS as READINGS
from triagekit.operators.normalize import recode


def incident_frame(rows: DataFrame, zips: DataFrame, facilities: DataFrame,
                   critical_ed=K.CRITICAL_ED, critical_hospital=K.CRITICAL_HOSPITAL,
                   limit: int = K.HELICOPTER_MINUTES) -> DataFrame:
    """One row per incident with everything the reports, scores and tests use.

    * ``rapid``, ``helicopter``: ``Y`` when any of the incident's records is;
      ``minutes_known``: whether any record has a ground time;
    * ``transport``: smallest recorded mode, ``mode`` its air/ground class;
      ``scene_zip``, ``day_part``, ``gender``, ``age_band``: smallest values;
    * ``vehicle_accident``: ``Yes`` when any safety record shows a vehicle;
    * ``sbp``, ``respiration``, ``pulse``, ``oximetry``, ``gcs_total``: means
      over the incident's distinct numeric readings, rounded half to even;
    * ``gcs_eye``, ``gcs_verbal``, ``gcs_motor``: the smallest valid triple;
    * ``age_value``, ``age_units``, ``age_years``: the age tuple used for
      normal vital ranges (smallest whole years, then unit, then text).

    Two aggregations: the first is keyed by incident and numeric reading
    (distinct readings), the second by incident.  Both aggregate map-side,
    so a very large incident is reduced before it is shuffled.
    """
    r = with_drive_estimate(rows, zips, facilities)
    stay = F.datediff(parse_date("discharge_date"), parse_date("admission_date"))
    crit = is_critical(F.col("ed_disposition"), F.col("hospital_disposition"),
                       critical_ed, critical_hospital)
    rapid = rapid_label(crit, stay)
    heli = helicopter_label(rapid, F.col("ground_minutes"), limit)
    hour = F.coalesce(clock_hour("notified_time"), clock_hour("incident_time"),
                      clock_hour("admission_time"))
    age = to_number("age")
    years = age_years(age, F.col("age_units"))
    airbag = recode("airbag", K.AIRBAG_RECODE)
    safety = recode("safety_device", K.SAFETY_RECODE)
    no_vehicle = ((airbag.isNull() | in_list(airbag, K.NO_VEHICLE_AIRBAG))
                  & (safety.isNull() | in_list(safety, K.NO_VEHICLE_SAFETY)))
    texts = [F.col("gcs_eye_text"), F.col("gcs_verbal_text"), F.col("gcs_motor_text")]
    valid = reduce(lambda a, b: a & b, [t.isNotNull() & ~t.startswith("Not") for t in texts])
    triple = F.when(valid, F.struct(*[t.alias(n) for t, n in
                                      zip(texts, ("gcs_eye", "gcs_verbal", "gcs_motor"))]))
    age_key = F.when(years.isNotNull(), F.struct(years.alias("age_years"), F.col("age_units"),
                                                 F.col("age").alias("age_text"),
                                                 age.alias("age_value")))
    per_row = r.select(
        "incident_id", *[to_number(c).alias(c) for c in READINGS],
        rapid.alias("rapid"), heli.alias("helicopter"),
        F.col("ground_minutes").isNotNull().alias("has_minutes"),
        "transport", pad_zip("injury_zip").alias("scene_zip"),
        day_part(hour).alias("day_part"), "gender", age_band(years).alias("age_band"),
        (~no_vehicle).alias("vehicle"), triple.alias("gcs"), age_key.alias("age_key"))
    carried = [
        (F.max, "rapid"), (F.max, "helicopter"), (F.bool_or, "has_minutes"), (F.min, "transport"),
        (F.min, "scene_zip"), (F.min, "day_part"), (F.min, "gender"), (F.min, "age_band"),
        (F.bool_or, "vehicle"), (F.min, "gcs"), (F.min, "age_key"),
    ]
    level1 = per_row.groupBy("incident_id", *READINGS).agg(*[f(c).alias(c) for f, c in carried])
    level2 = level1.groupBy("incident_id").agg(
        *[F.bround(F.avg(c), 0).alias(c) for c in READINGS],
        *[f(c).alias(c) for f, c in carried])
    return level2.select(
        "incident_id", "rapid", "helicopter", F.col("has_minutes").alias("minutes_known"),
        "transport", transport_mode(F.col("transport")).alias("mode"), "scene_zip", "day_part",
        "gender", "age_band",
        F.when(F.col("vehicle"), "Yes").otherwise("No").alias("vehicle_accident"),
        *READINGS, F.col("gcs.gcs_eye").alias("gcs_eye"), F.col("gcs.gcs_verbal").alias("gcs_verbal"),
        F.col("gcs.gcs_motor").alias("gcs_motor"),
        F.col("age_key.age_value").alias("age_value"), F.col("age_key.age_units").alias("age_units"),
        F.col("age_key.age_years").alias("age_years"))


def need_label(frame: DataFrame) -> DataFrame:
    """Add ``need``: the helicopter label, or ``unknown`` for a rapid case
    without any ground time."""
    need = (F.when((F.col("rapid") == "Y") & ~F.col("minutes_known"), "unknown")
            .otherwise(F.col("helicopter")))
    return frame.withColumn("need", need)


def utilization_report(frame: DataFrame, rural: DataFrame) -> DataFrame:
    """Helicopter use against helicopter need: overall, by rurality, by part of day.

    ``rural`` maps a padded ZIP to ``rural`` (see
    :func:`~triagekit.sources.tables.rurality`).  One grouping-sets
    aggregation; columns not grouped are null and ``grouping`` names the set.
    """
    f = need_label(frame).filter(F.col("mode").isNotNull())
    f = f.join(rural, f.scene_zip == rural.zip, "left").select(
        "incident_id", "mode", "need", "rural", "day_part")
    g = (f.groupingSets([["mode", "need"], ["rural", "mode", "need"], ["day_part", "mode", "need"]],
                        "rural", "day_part", "mode", "need")
          .agg(F.count(F.lit(1)).alias("n"), F.grouping("rural").alias("_gr"),
               F.grouping("day_part").alias("_gd")))
    name = (F.when((F.col("_gr") == 1) & (F.col("_gd") == 1), "overall")
            .when(F.col("_gr") == 0, "rural").otherwise("day_part"))
    return g.select(name.alias("grouping"), "rural", "day_part", "mode", "need",
                    F.col("n").cast("long").alias("n"))


def transport_outcome_crosstab(frame: DataFrame) -> DataFrame:
    """Counts and shares of transport mode against helicopter need, empty cells included."""
    f = frame.filter(F.col("mode").isNotNull()).select("mode", "helicopter")
    spark = frame.sparkSession
    cells = spark.createDataFrame([(m, h) for m in ("air", "ground") for h in ("Y", "N")],
                                  "mode string, helicopter string")
    counts = f.groupBy("mode", "helicopter").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_t"))
    return (F.broadcast(cells).join(counts, ["mode", "helicopter"], "left")
              .crossJoin(F.broadcast(total))
              .select("mode", "helicopter", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      (F.coalesce("n", F.lit(0)) / F.col("_t")).alias("share")))
