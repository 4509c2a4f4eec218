"""Resampling: exact stratified splits, up- and down-sampling, ROSE and SMOTE.

Randomness is a keyed uniform of a seed and the row key, so results do not
depend on partitioning, row order or cluster size.  Ranks within a class are
computed range by range (see :func:`triagekit.operators.ranking.keyed_rank`),
so a class of any size is spread over many tasks.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions.numeric import keyed_normal, keyed_uniform
from triagekit.operators.ranking import keyed_rank
from triagekit.session import materialize

#: Rows for which neighbours are first searched in cells of the full width.
FULL_WIDTH_ROWS = 20_000


def _class_counts(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))


def stratified_split(df: DataFrame, label: str, key: str, p: float = 0.75, seed: int = 42) -> DataFrame:
    """Add ``is_train``: exactly ``ceil(p n)`` rows of each class go to training."""
    u = df.withColumn("_u", keyed_uniform(seed, F.col(key)))
    ranked = keyed_rank(u, [label], "_u", key, out="_rank")
    counts = _class_counts(df, label)
    return (ranked.join(F.broadcast(counts), label)
                  .withColumn("is_train", F.col("_rank") <= F.ceil(F.col("_n") * p))
                  .drop("_u", "_rank", "_n"))


def downsample(df: DataFrame, label: str, key: str, seed: int = 42) -> DataFrame:
    """Keep exactly as many rows of each class as the smallest class has."""
    u = df.withColumn("_u", keyed_uniform(seed, F.col(key)))
    ranked = keyed_rank(u, [label], "_u", key, out="_rank")
    m = _class_counts(df, label).agg(F.min("_n").alias("_m"))
    return ranked.crossJoin(F.broadcast(m)).filter(F.col("_rank") <= F.col("_m")).drop("_u", "_rank", "_m")


def upsample(df: DataFrame, label: str, key: str, seed: int = 42) -> DataFrame:
    """Copy rows of each smaller class until it has as many rows as the largest.

    Every row is kept once; a class of n rows needing e extra rows gives
    every row ``e // n`` extra copies and the first ``e % n`` rows in keyed
    order one more, so each class ends with exactly the largest count.
    """
    u = df.withColumn("_u", keyed_uniform(seed, F.col(key)))
    ranked = keyed_rank(u, [label], "_u", key, out="_rank")
    counts = _class_counts(df, label)
    big = counts.agg(F.max("_n").alias("_M"))
    j = ranked.join(F.broadcast(counts), label).crossJoin(F.broadcast(big))
    extra = F.col("_M") - F.col("_n")
    copies = 1 + F.floor(extra / F.col("_n")) + F.when(F.col("_rank") <= extra % F.col("_n"), 1).otherwise(0)
    return (j.withColumn("copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
             .drop("_u", "_rank", "_n", "_M"))


def rose(df: DataFrame, label: str, key: str, features, seed: int = 42, size: int | None = None) -> DataFrame:
    """Balanced smoothed bootstrap: half the rows from each class, with Gaussian noise.

    Each output row picks a class by a keyed coin, a seed row of that class
    by keyed rank, and adds noise scaled by the class SD times
    ``(4 / ((d + 2) n)) ** (1 / (d + 4))``.
    """
    features = list(features)
    d = len(features)
    counts = _class_counts(df, label)
    classes = counts.orderBy(label)
    u = df.withColumn("_u", keyed_uniform(seed, F.col(key)))
    ranked = keyed_rank(u, [label], "_u", key, out="_rank")
    stats = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"),
                                  *[F.stddev_samp(f).alias(f"_sd_{f}") for f in features])
    total = df.count() if size is None else size
    levels = [r[0] for r in classes.select(label).collect()]
    spark = df.sparkSession
    out = spark.range(total).withColumn("_c", F.floor(keyed_uniform(f"{seed}:class", F.col("id")) * len(levels)))
    lv = spark.createDataFrame([(i, v) for i, v in enumerate(levels)], f"_c long, {label} string")
    out = out.join(F.broadcast(lv), "_c").join(F.broadcast(stats), label)
    out = out.withColumn("_rank", (F.floor(keyed_uniform(f"{seed}:row", F.col("id")) * F.col("_n")) + 1).cast("long"))
    j = out.join(ranked.select(label, "_rank", *features), [label, "_rank"])
    bw = F.pow(F.lit(4.0) / ((d + 2) * F.col("_n")), 1.0 / (d + 4))
    return j.select(F.col("id").alias("synthetic_id"), label,
                    *[(F.col(f) + keyed_normal(f"{seed}:{f}", F.col("id")) * F.col(f"_sd_{f}") * bw).alias(f)
                      for f in features])


def smote(df: DataFrame, label: str, key: str, features, minority: str, k: int = 5,
          perc_over: int = 200, perc_under: int = 200, seed: int = 42, width: float = 0.25) -> DataFrame:
    """Synthetic minority rows between near neighbours, plus a sample of the majority.

    Each minority row makes ``perc_over / 100`` new rows on the segment to
    one of its ``k`` nearest minority neighbours (standardised features), or
    to any other minority row when there are no more than ``k``,
    and ``perc_under / 100`` majority rows are kept per new row.

    Neighbours are searched exactly on the distinct feature vectors, each
    weighted by how many rows share it (a row's own copies are its nearest
    neighbours, at distance 0).  A vector meets the vectors of its own and
    adjacent grid cells; a vector whose ``k`` nearest rows are not all within
    one cell width is searched again with cells twice as wide, until all are
    settled.  A vector with more than ``k`` rows needs no search.  The first
    cells are narrower the more rows there are, so that a cell holds about as
    many rows in a large table as in a small one.
    """
    features = list(features)
    d = len(features)
    mino = df.filter(F.col(label) == minority).select(key, *features).dropna()
    n_minority = mino.count()
    k = max(1, min(k, n_minority - 1))
    stats = mino.agg(*[F.avg(f).alias(f"_m_{f}") for f in features],
                     *[F.stddev_samp(f).alias(f"_s_{f}") for f in features])
    zcols = [((F.col(f) - F.col(f"_m_{f}")) / F.coalesce(F.nullif(F.col(f"_s_{f}"), F.lit(0.0)), F.lit(1.0)))
             .alias(f"_z{i}") for i, f in enumerate(features)]
    vec = F.to_json(F.array(*[F.col(f).cast("double") for f in features]))
    vectors = (mino.crossJoin(F.broadcast(stats)).select(vec.alias("_vid"), *features, *zcols)
               .groupBy("_vid", *features, *[f"_z{i}" for i in range(d)]).agg(F.count(F.lit(1)).alias("_m")))
    vectors = materialize(vectors)
    width *= min(1.0, FULL_WIDTH_ROWS / max(n_minority, 1)) ** (1 / d)
    pending = vectors.filter(F.col("_m") <= k)
    found = vectors.filter(F.col("_m") > k).select(
        "_vid", F.col("_vid").alias("_nbr"), F.lit(0.0).alias("_dist"),
        F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_j"), F.lit(0.0).alias("_kdist"))
    while True:
        nb = materialize(_grid_neighbours(pending, vectors, d, k, width))
        found = found.unionByName(nb.filter(F.col("_kdist") <= width))
        rest = pending.join(nb.filter(F.col("_kdist") > width).select("_vid").distinct(), "_vid", "left_semi")
        if rest.limit(1).count() == 0:
            break
        if width > 1e6:
            found = found.unionByName(nb.filter(F.col("_kdist") > width))
            break
        pending, width = rest, width * 2
    per = int(perc_over // 100)
    rows = mino.select(key, vec.alias("_vid"), *features)
    new = rows.withColumn("_t", F.explode(F.sequence(F.lit(1), F.lit(per))))
    new = new.withColumn("_j", (F.floor(keyed_uniform(f"{seed}:nb", F.col(key), F.col("_t")) * k) + 1).cast("int"))
    target = vectors.select(F.col("_vid").alias("_nbr"), *[F.col(f).alias(f"_b_{f}") for f in features])
    gap = keyed_uniform(f"{seed}:gap", F.col(key), F.col("_t"))
    synth = new.join(found.select("_vid", "_j", "_nbr"), ["_vid", "_j"]).join(target, "_nbr")
    synth = synth.select(
        F.concat_ws(":", F.col(key).cast("string"), F.col("_t").cast("string")).alias("row_id"),
        F.lit(minority).alias(label), F.lit(True).alias("synthetic"),
        *[(F.col(f) + gap * (F.col(f"_b_{f}") - F.col(f))).alias(f) for f in features])
    keep = n_minority * per * perc_under // 100
    maj = df.filter(F.col(label) != minority).select(key, label, *features)
    maj = keyed_rank(maj.withColumn("_u", keyed_uniform(f"{seed}:maj", F.col(key))), [], "_u", key, out="_r")
    maj = maj.filter(F.col("_r") <= keep).select(F.col(key).cast("string").alias("row_id"), label,
                                                  F.lit(False).alias("synthetic"), *features)
    orig = df.filter(F.col(label) == minority).select(F.col(key).cast("string").alias("row_id"), label,
                                                      F.lit(False).alias("synthetic"), *features)
    return orig.unionByName(synth).unionByName(maj)


def _offsets(d: int) -> list[tuple[int, ...]]:
    """Offsets from a grid cell to itself and every adjacent cell: {-1, 0, 1}^d."""
    return list(itertools.product((-1, 0, 1), repeat=d))


def _grid_neighbours(pending: DataFrame, vectors: DataFrame, d: int, k: int, width: float) -> DataFrame:
    """The ``k`` nearest rows (as vectors, copies counted) of each pending vector.

    Returns ``_vid, _j (1..k), _nbr, _kdist``; ``_kdist`` is the distance of
    the k-th row, exact whenever it is at most ``width``.
    """
    zc = [F.col(f"_z{i}") for i in range(d)]
    cells = [F.floor(c / width).cast("long") for c in zc]
    home = vectors.select(F.col("_vid").alias("_nbr"), *[c.alias(f"_q{i}") for i, c in enumerate(zc)],
                          F.col("_m").alias("_nm"), F.array(*cells).alias("_cell"))
    probe = pending.select("_vid", "_m", *zc, F.explode(F.array(*[
        F.array(*[cells[i] + o[i] for i in range(d)]) for o in _offsets(d)])).alias("_cell"))
    pairs = probe.join(home, "_cell")
    dist = F.sqrt(sum((F.col(f"_z{i}") - F.col(f"_q{i}")) ** 2 for i in range(d)))
    # a vector's own copies are its nearest rows: one fewer of them than its count
    copies = F.when(F.col("_vid") == F.col("_nbr"), F.col("_m") - 1).otherwise(F.col("_nm"))
    pairs = pairs.select("_vid", "_nbr", dist.alias("_dist"), copies.alias("_c"))
    group = Window.partitionBy("_vid")
    upto = group.orderBy("_dist", "_nbr").rowsBetween(Window.unboundedPreceding, 0)
    ranked = pairs.withColumn("_hi", F.sum("_c").over(upto)).withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    near = (F.col("_c") > 0) & (F.col("_lo") <= k)
    ranked = ranked.select("*", F.sum("_c").over(group).alias("_have"),
                           F.max(F.when(near, F.col("_dist"))).over(group).alias("_far"))
    # a vector that meets no other row keeps one line without a neighbour
    alone = (F.col("_have") == 0) & (F.col("_vid") == F.col("_nbr"))
    return ranked.filter(near | alone).select(
        "_vid", F.when(~alone, F.col("_nbr")).alias("_nbr"), F.when(~alone, F.col("_dist")).alias("_dist"),
        F.explode(F.when(alone, F.array(F.lit(1))).otherwise(F.sequence(
            F.col("_lo").cast("int"), F.least(F.col("_hi"), F.lit(k)).cast("int")))).alias("_j"),
        F.when(F.col("_have") < k, F.lit(math.inf)).otherwise(F.col("_far")).alias("_kdist"))


def near_zero_variance(long: DataFrame, ratio: float = 19.0, unique_pct: float = 10.0) -> DataFrame:
    """Per variable: top-two frequency ratio, percent distinct, and whether to drop it.

    ``long`` has ``variable, value`` (nulls are ignored).  Counts per value
    are aggregated first; the two largest counts come from two small
    aggregations over that table.
    """
    v = long.filter(F.col("value").isNotNull())
    counts = v.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("_c"))
    top = counts.groupBy("variable").agg(
        F.max_by("value", F.struct("_c", "value")).alias("_top"), F.max("_c").alias("_c1"),
        F.sum("_c").alias("_nn"), F.count(F.lit(1)).alias("_nd"))
    second = (counts.join(F.broadcast(top.select("variable", "_top")), "variable")
                    .filter(F.col("value") != F.col("_top"))
                    .groupBy("variable").agg(F.max("_c").alias("_c2")))
    j = top.join(second, "variable", "left")
    fr = F.when(F.col("_c2").isNull(), F.lit(math.inf)).otherwise(F.col("_c1") / F.col("_c2"))
    pct = 100.0 * F.col("_nd") / F.col("_nn")
    return j.select("variable", fr.cast("double").alias("freq_ratio"), pct.alias("pct_unique"),
                    ((F.col("_nd") == 1) | ((fr > ratio) & (pct <= unique_pct))).alias("drop"))
