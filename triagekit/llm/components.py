"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for ids that are not the smallest of their component.

    ``links`` has the columns ``a`` and ``b``.  Every pass hangs the larger
    neighbours of an id below the smallest one, then the smaller ones, so that
    components become stars around their smallest id in a logarithmic number
    of passes.  An id linked to a third of all others costs one row per link,
    and joins meet one row per id on one side, which lets skewed ids be split.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = (both.where("b > a").join(least, "a")
                .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(hung.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(least.select("a", "m")).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = now
