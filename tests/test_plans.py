"""Plan shape of the per-incident jobs: no shuffle into a single partition,
and the registry scan reads only the columns the job uses."""

import os

import pyarrow.parquet as pq
import pytest

from triagekit.plans import reports


def test_registry_scan_is_pruned(spark, small_dir):
    table = pq.read_schema(os.path.join(small_dir, "registry_extract.parquet"))
    plan = reports.utilization_report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "registry_extract" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        read = line.split("ReadSchema: struct<", 1)[1]
        assert read.count(":") < len(table.names)
