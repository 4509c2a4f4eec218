"""Helpers shared by the text and embedding operators."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.session import materialize


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table; columns are pruned by what the caller selects."""
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with a null text read as empty; other columns are ignored."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given names, each with as many underscores added as make it new to ``df``."""
    taken = {c.lower() for c in df.columns}
    return [n + "_" * next(k for k in range(len(taken) + 1) if n + "_" * k not in taken) for n in names]


def positions(df: DataFrame, group: list[str], order: list[str], size: str | None = None,
              rows_per_part: int = 50_000) -> DataFrame:
    """Add ``position`` (from 0) within ``group``, and ``before``: the sizes ahead of a row.

    A group may hold any share of the rows.  Rows are dealt by ``order`` into
    parts that are numbered on their own; the parts' totals, a small table,
    then say where each part starts.  ``df`` is read more than once, so it
    should be a stored table; ``group`` and ``order`` columns hold no nulls.
    """
    amount = F.col(size) if size else F.lit(1)
    parts = df.count() // rows_per_part + 1
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    within = Window.partitionBy(*group, "_part").orderBy(*order)
    ahead = within.rowsBetween(Window.unboundedPreceding, -1)
    numbered = (dealt.withColumn("position", F.row_number().over(within) - 1)
                .withColumn("before", F.coalesce(F.sum(amount).over(ahead), F.lit(0))))
    earlier = (Window.partitionBy(*group).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (dealt.groupBy(*group, "_part").agg(F.count("*").alias("_rows"), F.sum(amount).alias("_sizes"))
              .select(*group, "_part",
                      F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"),
                      F.coalesce(F.sum("_sizes").over(earlier), F.lit(0)).alias("_start")))
    return (numbered.join(starts, [*group, "_part"])
            .withColumn("position", F.col("position") + F.col("_first"))
            .withColumn("before", F.col("before") + F.col("_start"))
            .drop("_part", "_first", "_start"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The shuffle files behind it are removed as soon as it is written.
    """
    spark = df.sparkSession
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        return materialize(df)
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def held_out(doc_id: str) -> Column:
    """Whether a document is kept for testing: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``most`` labelled documents that are not held out.

    Documents are taken in the order of a hash of their id.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("long").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # ``most`` bounds the broadcast table
    return texts(docs).join(F.broadcast(chosen), "doc_id")
