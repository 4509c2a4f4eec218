"""CSV and JDBC scans of raw extracts.

CSV cells are read as text and typed afterwards with lenient casts, so a bad
cell becomes null instead of failing the job.  A folder of extracts whose
files order their columns differently is scanned one header group at a time
and unioned by name; a single multi-file scan would bind by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.sources.tables import normalize_blanks


def csv_scan(spark: SparkSession, paths, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header; ``""``, ``" "`` and ``NA`` become null.

    With ``schema`` the text columns are cast leniently to the declared types
    (a cell that does not convert is null) and matched by name.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .csv(paths))
    raw = normalize_blanks(raw)
    if schema is None:
        return raw
    cols = []
    for f in schema.fields:
        if f.name in raw.columns:
            c = F.col(f"`{f.name}`")
            if isinstance(f.dataType, (T.IntegerType, T.LongType)):
                c = c.try_cast("double").try_cast(f.dataType)
            elif not isinstance(f.dataType, T.StringType):
                c = c.try_cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def csv_directory_scan(spark: SparkSession, files: list[str],
                       schema: T.StructType | None = None) -> DataFrame:
    """Append every CSV file, matching columns by name.

    Files are grouped by their header line; each group is one scan, and the
    groups are unioned by name, missing columns as null.
    """
    headers = {}
    for path in files:
        header = tuple(spark.read.option("header", True).csv(path).columns)
        headers.setdefault(header, []).append(path)
    frames = [csv_scan(spark, paths, schema) for paths in headers.values()]
    if not frames:
        raise ValueError("no files to scan")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole database table, split on a numeric column when given."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Drop and rewrite a database table with the frame's rows."""
    df.write.mode("overwrite").jdbc(url, table, properties=dict(properties or {}))
