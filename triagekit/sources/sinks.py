"""Stored tables: every write makes a new version, which readers find when it is whole.

A version is a folder of its own under the table's name, so a job that still
reads an earlier one is not disturbed, and two jobs may write the same table at
once.  Earlier versions stay until someone removes them.  Reading the written
table back cuts the plan's lineage, which later stages and lost executors
benefit from.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from triagekit.session import table_path


def write_table(df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Store ``df`` as the newest version of the Parquet table ``name`` and return it."""
    spark = df.sparkSession
    path = posixpath.join(table_path(spark, name), f"{time.time_ns():020d}-{uuid.uuid4().hex}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def read_stored(spark: SparkSession, name: str) -> DataFrame:
    """The newest whole version of the table ``name``."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_path(spark, name))
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    whole = files.globStatus(jvm.org.apache.hadoop.fs.Path(root, "*/_SUCCESS")) or []
    if not len(whole):
        raise FileNotFoundError(f"no version of table {name} in {root}")
    return spark.read.parquet(max(x.getPath().getParent().toString() for x in whole))


def write_csv(df: DataFrame, path: str, partition_by=None) -> None:
    """Write a table as CSV with a header, nulls written as ``NA``."""
    writer = df.write.mode("overwrite").option("header", True).option("nullValue", "NA")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
