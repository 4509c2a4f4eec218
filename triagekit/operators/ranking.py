"""Global running sums and ranks without a single-partition window.

A window with no partition key moves every row to one task.  These helpers
split the ordering key into ranges (boundaries from an approximate quantile
sketch, a bounded list), total each range, turn the range totals into
offsets over that small table, and finish with windows partitioned by range.
The result is exact; only the range boundaries are approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _range_of(order_col: str, bounds: list) -> F.Column:
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < F.col(order_col)))


def range_buckets(df: DataFrame, order_col: str, buckets: int = 64) -> list:
    """Distinct range boundaries of ``order_col`` (at most ``buckets - 1``)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.approxQuantile(order_col, probs, 0.001)
    return sorted(set(b for b in bounds if b is not None))


def running_sums(df: DataFrame, order_col: str, value_cols, buckets: int = 64,
                 suffix: str = "_cum") -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows with ``order_col``
    less than or equal to this row's (ties summed together).

    ``df`` should hold one row per distinct ``order_col`` (aggregate first);
    nulls in ``order_col`` are left out.
    """
    value_cols = list(value_cols)
    d = df.filter(F.col(order_col).isNotNull())
    bounds = range_buckets(d, order_col, buckets)
    d = d.withColumn("_rng", _range_of(order_col, bounds))
    totals = d.groupBy("_rng").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    w_off = Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rng", *[F.coalesce(F.sum(f"_t_{v}").over(w_off), F.lit(0)).alias(f"_o_{v}")
                                      for v in value_cols])
    w_in = (Window.partitionBy("_rng").orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = d.join(F.broadcast(offsets), "_rng", "left")
    return out.select(*df.columns, *[(F.col(f"_o_{v}") + F.sum(v).over(w_in)).alias(f"{v}{suffix}")
                                     for v in value_cols])


def keyed_rank(df: DataFrame, group_cols, uniform_col: str, key_col: str,
               buckets: int = 1024, out: str = "rank") -> DataFrame:
    """1-based rank of each row within its group by ``(uniform_col, key_col)``.

    ``uniform_col`` lies in [0, 1); rows are split into ``buckets`` equal
    ranges of it, counted per (group, range), and ranked within a range after
    adding the counts of lower ranges.  A large group is spread over many
    window partitions instead of one.
    """
    group_cols = list(group_cols)
    d = df.withColumn("_b", F.floor(F.col(uniform_col) * buckets).cast("int"))
    counts = d.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_off = (Window.partitionBy(*group_cols).orderBy("_b")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group_cols, "_b", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*group_cols, "_b").orderBy(uniform_col, key_col)
    return (d.join(offsets, [*group_cols, "_b"], "left")
             .withColumn(out, (F.col("_off") + F.row_number().over(w)).cast("long"))
             .drop("_b", "_off"))
