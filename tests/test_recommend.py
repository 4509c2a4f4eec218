import os
import shutil
import tempfile

from pyspark.sql import functions as F

from triagekit.operators import scoring as S


def test_probability_maps_500_to_one_sixteenth(spark):
    r = spark.range(1).select(S.probability_from_total(F.lit(500)).alias("p")).first()
    assert abs(r.p - 1 / 16) < 1e-12


def test_advice_at_sixty_and_sixty_one_minutes(spark):
    df = spark.createDataFrame([(0.9, 60), (0.9, 61), (0.9, None)], "p double, m int")
    need, advice = S.recommendation(F.col("p"), F.col("m"))
    assert [r[0] for r in df.select(advice).collect()] == [
        "Recommend Ground Ambulance", "Recommend HEMS Transport", "Recommend Ground Ambulance"]
