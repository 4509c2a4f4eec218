"""Levelling the sizes of shards while moving as few bytes as possible.

Bytes flow from the old shards, whose sizes are given, to the new ones, whose
capacities are given.  Staying costs nothing and moving costs one per byte; the
cheapest flow says how much each shard passes to which other.  Documents are
then laid along each old shard in the order of their ids, and each takes the
destination of the stretch in which its middle lies.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.llm.common import positions, read_table, stored
from triagekit.session import table_path

SHARDS = 8


def cheapest_flow(supply: dict[int, int], capacity: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard, moving the fewest in all.

    Shortest paths are found by relaxing edges and filled one after another.
    Capacities must hold the supplies together; the work depends on the
    number of shards alone.
    """
    old, new = sorted(supply), sorted(capacity)
    flow = {(a, b): 0 for a in old for b in new}
    waiting, free = dict(supply), dict(capacity)
    while any(waiting.values()):
        far = float("inf")
        cost = {("old", a): 0 if waiting[a] else far for a in old} | {("new", b): far for b in new}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            for a in old:
                for b in new:
                    price, u, v = int(a != b), ("old", a), ("new", b)
                    if cost[u] + price < cost[v]:
                        cost[v], came[v], changed = cost[u] + price, u, True
                    if flow[a, b] and cost[v] - price < cost[u]:
                        cost[u], came[u], changed = cost[v] - price, v, True
        node = min((("new", b) for b in new if free[b]), key=cost.__getitem__, default=None)
        if node is None:
            raise ValueError("the new shards are too small for the old ones")
        path = [node]
        while path[-1] in came:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        amount = min([free[node[1]], waiting[path[-1][1]],
                      *[flow[v[1], u[1]] for u, v in steps if u[0] == "new"]])
        for u, v in steps:
            if u[0] == "old":
                flow[u[1], v[1]] += amount
            else:
                flow[v[1], u[1]] -= amount
        free[node[1]] -= amount
        waiting[path[-1][1]] -= amount
    return {k: n for k, n in flow.items() if n}


def reshard(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to stored rows with ``doc_id``, ``size`` and ``old_shard``.

    New shards 0 to ``shards - 1`` get equal capacities.  Slots count from 0
    without gaps.  ``size`` must be positive; an empty table stays empty.
    """
    supply = {r["old_shard"]: r["size"] for r in
              rows.groupBy("old_shard").agg(F.sum("size").alias("size")).collect()}
    total = sum(supply.values())
    room = {k: total // shards + (k < total % shards) for k in range(shards)}
    stretches, start = [], {}
    for (a, b), n in sorted(cheapest_flow(supply, room).items(), key=lambda x: (x[0][0], x[0][0] != x[0][1], x[0][1])):
        stretches.append((a, start.get(a, 0), start.get(a, 0) + n, b))
        start[a] = start.get(a, 0) + n
    plan = rows.sparkSession.createDataFrame(stretches, "old_shard int, low long, high long, shard int")
    laid = positions(rows, ["old_shard"], ["doc_id"], "size")
    middle = F.col("before") + F.floor(F.col("size") / 2)
    # one row for each pair of shards at most
    placed = (laid.join(F.broadcast(plan), (laid["old_shard"] == plan["old_shard"])
                        & (middle >= F.col("low")) & (middle < F.col("high")))
              .select(*[laid[c] for c in rows.columns], "shard"))
    return (positions(stored(placed), ["shard"], ["doc_id"])
            .withColumnRenamed("position", "slot").drop("before"))


def rewrite_shards(docs: DataFrame, placed: DataFrame, folder: str) -> list[int]:
    """Write the documents of every shard that changed to ``folder/shard=N``.

    ``placed`` comes from :func:`level_documents`.  Shards that kept exactly
    their rows are left alone.  Returns those written.  Files hold the columns
    of ``docs`` and the ``slot`` of each document in its shard.
    """
    moved = placed.where(F.col("old_shard") != F.col("shard"))
    touched = sorted(r[0] for r in moved.select(F.explode(F.array("old_shard", "shard")))
                     .distinct().collect())
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    # one place as a rule; rows that repeat an id take theirs in the order of their texts
    places = placed.groupBy("doc_id").agg(F.sort_array(F.collect_list(
        F.struct("text_crc32", "shard", F.col("slot").cast("long").alias("slot")))).alias("_places"))
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.crc32(_text().cast("binary"))))
    (docs.select(*columns).join(places, "doc_id").withColumn("_copy", copy)
     .withColumn("_place", F.element_at("_places", F.col("_copy"))).select(*columns, "_place.slot", "_place.shard")
     .where(F.col("shard").isin(touched)).write.partitionBy("shard").parquet(folder))
    return touched


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def measured(docs: DataFrame, *kept: str, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, old_shard`` of every document, and the columns ``kept``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(_text()) + 1).cast("long").alias("size"),
        F.crc32(_text().cast("binary")).alias("text_crc32"),
        F.pmod(F.crc32(F.coalesce(F.col("source").cast("string"), F.lit("")).cast("binary")),
               F.lit(shards)).cast("int").alias("old_shard"), *kept)


def level_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every document, taking shards by source as the layout to start from.

    The old shard of a document follows from its source (null: empty), so a
    large source makes one old shard much larger than the others.  A size is
    the text's UTF-8 length plus 1; a null text counts as empty.
    """
    return reshard(stored(measured(docs, shards=shards)), shards)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to eight shards of nearly equal size and list what the shards hold.

    Each call writes a new folder under the stored table ``document_shards``.
    """
    docs = read_table(spark, tables_dir, "documents")
    placed = stored(level_documents(docs))
    folder = posixpath.join(table_path(spark, "document_shards"), uuid.uuid4().hex)
    touched = rewrite_shards(docs, placed, folder)
    files = docs.drop("shard", "slot").withColumns({"slot": F.lit(0).cast("long"), "shard": F.lit(0)}).schema
    written = measured(spark.read.schema(files).parquet(folder), "shard", "slot")
    left_alone = placed.where(~F.col("shard").isin(touched)).select(written.columns)
    return written.unionByName(left_alone).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "old_shard")
