"""Aggregations: modes, frequency tables, crosstabs, exact quantiles.

Counting always happens before any per-group choice, so a hot group is
reduced map-side to one partial row per (group, value) before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_mode(df: DataFrame, by, value: str, weight: str | None = None,
               out: str = "mode", count_out: str = "n") -> DataFrame:
    """Most frequent non-null ``value`` per non-null group; ties go to the smallest.

    ``weight`` counts each row that many times (rows of distinct tuples that
    stand for several originals).  Returns ``by..., out, count_out``.
    """
    by = [by] if isinstance(by, str) else list(by)
    w = F.sum(weight) if weight else F.count(F.lit(1))
    kept = df.filter(F.col(value).isNotNull())
    for b in by:
        kept = kept.filter(F.col(b).isNotNull())
    counts = kept.groupBy(*by, value).agg(w.alias("_n"))
    best = F.min_by(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")),
                    F.struct((-F.col("_n")).alias("k"), F.col(value).alias("v")))
    return (counts.groupBy(*by).agg(best.alias("_b"))
                  .select(*by, F.col("_b.v").alias(out), F.col("_b.n").cast("long").alias(count_out)))


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each non-null level."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select(
        column, "n", (F.col("n") / F.col("_t")).alias("share"))


def crosstab(df: DataFrame, row: str, column: str, row_levels=None, col_levels=None) -> DataFrame:
    """Two-way counts including empty cells, with shares of the grand total.

    The cells are the product of the two level lists (given, or the observed
    non-null levels); both lists are small dimensions.
    """
    counted = (df.filter(F.col(row).isNotNull() & F.col(column).isNotNull())
                 .groupBy(row, column).agg(F.count(F.lit(1)).alias("n")))
    spark = df.sparkSession
    rows = (spark.createDataFrame([(v,) for v in row_levels], [row]) if row_levels is not None
            else counted.select(row).distinct())
    cols = (spark.createDataFrame([(v,) for v in col_levels], [column]) if col_levels is not None
            else counted.select(column).distinct())
    cells = F.broadcast(rows).crossJoin(F.broadcast(cols))
    full = cells.join(counted, [row, column], "left").select(
        row, column, F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    total = counted.agg(F.sum("n").alias("_t"))
    return (full.crossJoin(F.broadcast(total))
                .select(row, column, "n", (F.col("n") / F.col("_t")).alias("share")))


def exact_quantile(c: str | Column, p: float) -> Column:
    """Quantile by linear interpolation between order statistics (type 7).

    Spark's exact percentile keeps a count per distinct value and merges the
    counts map-side, so its memory follows the number of distinct values, not
    rows: bounded for vitals and scores, which are small integer ranges.
    """
    return F.percentile(c, F.lit(p))


def rounded_mean(c: str) -> Column:
    """Mean ignoring nulls, rounded half to even to a whole number."""
    return F.bround(F.avg(c), 0)
