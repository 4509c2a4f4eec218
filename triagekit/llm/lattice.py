"""Near-duplicate embeddings found by lattice hashing.

Each table projects the vectors to eight random dimensions and takes the
nearest point of the E8 lattice as the cell of a vector.  Vectors that lie
close together but on two sides of a border are caught because every vector
also enters its nearest neighbouring cells.  Within a cell all vectors are
compared by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.common import read_table, stored
from triagekit.llm.components import components

THRESHOLD = 0.9
TABLES = 8
PROBES = 3
#: Length of a unit vector's projection is about this over the root of eight.
SCALE = 6.0
#: Most vectors of one cell that are compared in one block.
BLOCK = 1000


def lattice_steps() -> np.ndarray:
    """The 240 steps from an E8 point to its nearest neighbours."""
    whole = [[s if i == a else t if i == b else 0 for i in range(8)]
             for a, b in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    half = [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(whole + half, float)


def nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum of coordinates."""
    near = np.rint(x)
    gap = x - near
    row = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(gap[row]).argmax(1)
    near[row, worst] += np.where(gap[row, worst] >= 0, 1, -1)
    return near


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(unit: np.ndarray, tables: int, probes: int, scale: float) -> np.ndarray:
    """Hashes of the cells that each unit vector enters, ``probes + 1`` per table."""
    steps, out = lattice_steps(), []
    r = np.random.default_rng(unit.shape[1])
    weights = r.integers(1, 1 << 62, 8) | 1
    for table in range(tables):
        turn = r.standard_normal((unit.shape[1], 8)) / np.sqrt(unit.shape[1])
        x = unit @ turn * scale + r.uniform(0, 2, 8)
        home = nearest_lattice_point(x)
        towards = np.argsort(-((x - home) @ steps.T), axis=1, kind="stable")[:, :probes]
        for point in (home, *(home + steps[towards[:, k]] for k in range(probes))):
            out.append(((2 * point).astype(np.int64) * weights).sum(1) * 64 + table)
    return np.stack(out, 1)


def compare_cell(ids: np.ndarray, unit: np.ndarray, cells: np.ndarray, blocks: np.ndarray | None,
                 cell: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector within a cell, and the smallest id it reaches there.

    A pair that meets in several cells is counted in the smallest of them.
    With ``blocks`` only pairs from different blocks are compared.
    """
    linked = unit @ unit.T >= threshold
    linked &= ids[:, None] != ids
    if blocks is not None:
        linked &= blocks[:, None] != blocks
    earlier, row = np.where(cells < cell, cells, cell), linked.any(1)
    shared, count = np.unique(earlier[row], return_counts=True)
    for c in shared[(count > 1) & (shared < cell)]:
        both = (earlier == c).any(1)
        linked[np.ix_(both, both)] = False
    low, least = None, ids.copy()
    while low is None or (low != least).any():
        low = least
        least = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(1))
    return linked.sum(1), low


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tables: int = TABLES,
                 probes: int = PROBES, scale: float = SCALE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Vectors that are null, zero or hold a null or non-finite number link with
    nothing, nor do vectors of different length.  Exact repeats of a row count
    once, and rows that share a ``vec_id`` share their result.  Cells with more
    vectors than fit one block are compared block by block in separate groups.
    """
    width = tables * (probes + 1)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    schema = "vec_id long, embedding binary, cells binary"

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size: dict[int, list] = {}
            for vec, x in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                x = np.array(x.values, float) if x.is_valid else np.empty(0)
                length = np.linalg.norm(x)
                if 0 < length < np.inf:
                    by_size.setdefault(len(x), []).append((vec, x / length))
            for found in by_size.values():
                unit = np.stack([x for _, x in found])
                cells = lattice_cells(unit, tables, probes, scale)
                yield pa.record_batch([pa.array([v for v, _ in found], pa.int64()),
                                       pa.array([x.tobytes() for x in unit], pa.binary()),
                                       pa.array([c.tobytes() for c in cells], pa.binary())],
                                      names=["vec_id", "embedding", "cells"])

    def own_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.int64)
            yield pa.record_batch([pa.array(np.repeat(batch["vec_id"].to_numpy(), width)),
                                   pa.array(cells)], names=["vec_id", "cell"])

    located = stored(rows.where("vec_id is not null").distinct().mapInArrow(locate, schema))
    entries = located.select("vec_id", "cells").mapInArrow(own_cells, "vec_id long, cell long").distinct()
    crowds = entries.groupBy("cell").count().where("count > 1")
    share = F.ceil(F.col("count") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    dealt = (entries.join(crowds, "cell").withColumn("blocks", share).withColumn("block", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("vec_id", "cell", "block", F.least("block", "other").alias("i"),
                     F.greatest("block", "other").alias("j")))
    groups = located.count() * width // 20_000 + 1
    placed = dealt.join(located, "vec_id").withColumn(
        "task", F.pmod(F.xxhash64("cell", "i", "j"), F.lit(groups)))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("cell", "ascending"), ("i", "ascending"), ("j", "ascending")])
        ids, cell, i, j, block = (group[c].to_numpy() for c in ("vec_id", "cell", "i", "j", "block"))
        edges = np.flatnonzero((np.diff(cell) != 0) | (np.diff(i) != 0) | (np.diff(j) != 0)) + 1
        out = []
        for a, b in zip([0, *edges], [*edges, len(ids)]):
            units: dict[int, list[int]] = {}
            data = group["embedding"][a:b].to_pylist()
            for k, x in enumerate(data):
                units.setdefault(len(x), []).append(k)
            cells = group["cells"][a:b].to_pylist()
            for at in units.values():
                if len(at) > 1:
                    unit = np.stack([np.frombuffer(data[k]) for k in at])
                    own = np.stack([np.frombuffer(cells[k], np.int64) for k in at])
                    who, where = ids[a:b][at], block[a:b][at] if i[a] != j[a] else None
                    n, low = compare_cell(who, unit, own, where, cell[a], threshold)
                    out.append(np.stack([who, n, low])[:, n > 0])
        found = np.concatenate(out, 1) if out else np.empty((3, 0), np.int64)
        return pa.table([pa.array(x) for x in found.astype(np.int64)], names=["a", "n", "b"])

    links = stored(placed.groupBy("task").applyInArrow(compare, "a long, n long, b long"))
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups_of = components(links.select("a", "b")).withColumnRenamed("id", "vec_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(groups_of, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
