from concurrent.futures import ThreadPoolExecutor

import pytest

from triagekit.plans import registry
from triagekit.sources import sinks


def test_an_earlier_version_stays_readable(spark):
    old = sinks.write_table(spark.range(3), "versions")
    new = sinks.write_table(spark.range(5).selectExpr("id", "id % 2 as key"), "versions", partition_by=["key"])
    assert (old.count(), new.count(), sinks.read_stored(spark, "versions").count()) == (3, 5, 5)
    with pytest.raises(FileNotFoundError):
        sinks.read_stored(spark, "never written")


def test_two_jobs_write_one_table_at_the_same_time(spark, small_dir):
    with ThreadPoolExecutor(2) as pool:
        whole = pool.submit(registry.normalize_registry, spark, small_dir)
        part = pool.submit(registry.respiratory_assistance_table, spark, small_dir)
        rows = {x["table"]: x["rows"] for x in whole.result().collect()}
        assert part.result().count() == rows["respiratory_assistance"] > 0
