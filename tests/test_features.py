import pytest
from pyspark.sql import functions as F

from triagekit.functions.clinical import age_band, gcs_severity, vital_deviations, vital_flags
from triagekit.functions.geo import drive_miles, ground_minutes, haversine


def test_severity_and_band_edges(spark):
    df = spark.createDataFrame([(0,), (8,), (9,), (13,), (15,), (None,)], "g int")
    got = [r[0] for r in df.select(gcs_severity(F.col("g"))).collect()]
    assert got == ["Minor", "Severe", "Moderate", "Mild", "Minor", None]
    df = spark.createDataFrame([(0,), (1,), (65,), (None,), (-1,)], "y int")
    assert [r[0] for r in df.select(age_band(F.col("y"))).collect()] == ["<1", "1-5", "65+", None, None]


def test_sbp_flags_and_deviations_for_adult(spark):
    df = spark.createDataFrame([(v,) for v in (89.0, 90.0, 120.0, 121.0, 0.0, None)], "sbp double")
    age, units, years = F.lit(30.0), F.lit("Years"), F.lit(30)
    flags = vital_flags("sbp", F.lit(None), F.lit(None), F.lit(None), age, units, years)
    devs = vital_deviations("sbp", F.lit(None), F.lit(None), F.lit(None), age, units, years)
    rows = df.select(flags["sbp_in_range"], devs["sbp_deviation"]).collect()
    assert [r[0] for r in rows] == [0, 1, 1, 0, 0, 1]
    assert [r[1] for r in rows] == [-1.0, 0.0, 0.0, 1.0, 0.0, 0.0]


def test_sbp_floor_differs_between_flag_and_deviation_at_ten(spark):
    df = spark.createDataFrame([(101.0,)], "sbp double")
    args = ("sbp", F.lit(None), F.lit(None), F.lit(None), F.lit(10.0), F.lit("Years"), F.lit(10))
    r = df.select(vital_flags(*args)["sbp_in_range"], vital_deviations(*args)["sbp_deviation"]).first()
    assert r[0] == 0 and r[1] == 0.0


def test_haversine_known_value_symmetry_and_zero(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    r = df.select(haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d"), unit="km").alias("x"),
                  haversine(F.col("c"), F.col("d"), F.col("a"), F.col("b"), unit="km").alias("y"),
                  haversine(F.col("a"), F.col("b"), F.col("a"), F.col("b")).alias("z")).first()
    assert abs(r.x - 111.3195) < 1e-3 and abs(r.x - r.y) < 1e-9 and r.z == 0.0


def test_same_zip_drive_is_one_point_three_miles_three_minutes(spark):
    r = spark.range(1).select(drive_miles(F.lit(0.0)).alias("d")).select(
        "d", ground_minutes(F.col("d")).alias("m")).first()
    assert r.d == 1.3 and r.m == 3


def test_coma_scale_zero_policy_applies_its_steps_in_order(spark):
    from triagekit.operators.features import gcs_zero_policy
    # made up for the test: eye, verbal, motor, total and what they become
    cases = [((3, 4, 5, 0), (3, 4, 5, 12)), ((None, None, None, None), (0, 0, 0, 15)),
             ((None, 5, 6, 15), (4, 5, 6, 15)), ((None, None, 1, 3), (1, 1, 1, 3)),
             ((2, None, 4, None), (2, 0, 4, 6)), ((4, 5, 6, 9), (4, 5, 6, 15))]
    rows = spark.createDataFrame([(i, "", "", "", "", *c) for i, (c, _) in enumerate(cases)],
                                 "incident_id long, gcs_eye_text string, gcs_verbal_text string, "
                                 "gcs_motor_text string, gcs_total string, eye int, verbal int, motor int, total int")
    got = {r.incident_id: (r.eye, r.verbal, r.motor, r.total) for r in gcs_zero_policy(rows).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
