"""Mixing sources to target weights with whole documents.

Every source gets a target in words.  Whole passes over the source fill most
of it.  For the rest, documents are counted by exact length, most of each
length's share is taken outright, and a bounded knapsack over the remaining
counts finds the lengths that meet what is left.  Which documents of a length
are taken follows a seeded draw, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.llm.common import positions, read_table, stored

WORD = r"[^ \t-\r]+"
#: Weights of the sources in order of name, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix for every word of the input, and how often a document may appear.
SHARE, MOST_PASSES = 1.5, 2
#: Average documents left to the knapsack, and the most words it fits.
FITTED_DOCUMENTS, FITTED_WORDS = 10, 1 << 22


def numbered(df: DataFrame, order: Column) -> DataFrame:
    """``df`` with its place (from 0) in ``order`` as ``place``; no single task sees all rows."""
    rows = stored(df.orderBy(order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(part.alias("_part")).count()  # one row per partition
              .select("_part", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_start")))
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("place", F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1))
            .drop("_id", "_part", "_start"))


def source_targets(sources: DataFrame, share: float = SHARE, most: int = MOST_PASSES) -> DataFrame:
    """``sources`` (``weight, source_size``) with the ``target`` of each in words.

    Targets are in proportion to the weights and add up to ``share`` of all
    words.  None exceeds ``most`` times its source; what a full source cannot
    take goes to the others by weight, until no target is too high.
    """
    limit = most * F.col("source_size")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        is_full = limit <= level * F.col("weight")
        taken, weight, count = sources.agg(
            F.coalesce(F.sum(F.when(is_full, limit)), F.lit(0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0)), F.count_if(is_full)).first()
        if count == full or not weight:
            return sources.withColumn("target", F.least(limit, level * F.col("weight")).cast("double"))
        level, full = (budget - taken) / weight, count


def knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each size to take so that their sum comes nearest to ``budget``.

    ``first`` holds for every sum the step that reached it first.  The sum
    before that step was reached earlier, which leads back to the items taken.
    """
    taken = np.zeros(len(sizes), np.int64)
    top = 2 * budget
    first = np.full(top + 1, -1, np.int32)
    first[0] = 0
    steps = [(0, 0)]
    for k, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        left, copies = min(count, top // size), 1
        while left:
            copies = min(copies, left)
            width = copies * size
            new = np.flatnonzero((first[:top + 1 - width] >= 0) & (first[width:] < 0)) + width
            first[new] = len(steps)
            steps.append((k, copies))
            left, copies = left - copies, 2 * copies
        if first[budget] >= 0:
            break
    sums = np.flatnonzero(first >= 0)
    at = int(sums[np.abs(sums - budget).argmin()])
    while at:
        k, copies = steps[first[at]]
        taken[k] += copies
        at -= copies * int(sizes[k])
    return taken


def counts_by_length(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length (positive, distinct) to take for ``budget`` words.

    Each length gives its share of the budget less what is left to the knapsack.
    """
    words = sizes * counts
    total = int(words.sum())
    taken = np.zeros(len(sizes), np.int64)
    if not total or budget <= 0:
        return taken
    fitted = min(budget, FITTED_DOCUMENTS * total // int(counts.sum()) + 1)
    order = np.argsort(-sizes)
    wanted = np.cumsum(words[order]) * ((budget - fitted) / total)
    so_far = 0
    for k, want in zip(order.tolist(), wanted.tolist()):
        taken[k] = max(min(int(counts[k]), int(want - so_far) // int(sizes[k])), 0)
        so_far += int(taken[k] * sizes[k])
    mixed = np.random.default_rng(0).permutation(order)  # the same for any order of rows
    taken[mixed] += knapsack(sizes[mixed], (counts - taken)[mixed], min(budget - so_far, FITTED_WORDS))
    return taken


def extra_documents(lengths: DataFrame) -> DataFrame:
    """``place, size, extra``: documents of each length that the mix takes once more.

    ``lengths`` has ``place, size, count, rest``, the last being the words that
    whole passes leave open.  A source of ``w`` words has at most the root of
    ``2 * w`` different lengths, which bounds a group.
    """
    def choose(group: pd.DataFrame) -> pd.DataFrame:
        extra = counts_by_length(group["size"].to_numpy(), group["count"].to_numpy(), int(group["rest"].iloc[0]))
        return group[["place", "size"]].assign(extra=extra)[extra > 0]

    return (lengths.where("size > 0 and rest > 0").groupBy("place")
            .applyInPandas(choose, "place long, size long, extra long"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                    most: int = MOST_PASSES, seed: int = 0) -> DataFrame:
    """How many words the mix takes of every row of ``doc_id, text, source``.

    A document is taken whole, up to ``most`` times.  Null and empty texts have
    size 0 and are taken as nothing.  Rows without a source form one source,
    the last in order.  Repeated rows count as documents of their own; an empty
    table gives an empty result.  Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")))
    sources = numbered(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                       F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = source_targets(stored(sources.withColumn("weight", weight)), share, most)
    passes = F.least(F.floor(F.try_divide("target", "source_size")), F.lit(most))
    sources = stored(
        sources.withColumn("passes", F.coalesce(passes, F.lit(0)))
        .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")))
    placed = stored(sized.join(sources, sized["source"].eqNullSafe(sources["source"]))
                    .select("doc_id", "size", "place", "source_size", "target", "passes", "rest",
                            F.xxhash64(F.lit(seed), "doc_id").alias("draw")))
    extra = extra_documents(placed.groupBy("place", "size", "rest").count())
    drawn = positions(placed, ["place", "size"], ["draw"])
    again = F.col("position") < F.coalesce("extra", F.lit(0))
    return (drawn.join(extra, ["place", "size"], "left")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * (F.col("passes") + again.cast("long"))).cast("long").alias("taken")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all documents: weights 3, 1, 2 by source, half as many words again as the input."""
    return mixed_documents(read_table(spark, tables_dir, "documents"))
