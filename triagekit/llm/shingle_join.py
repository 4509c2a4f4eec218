"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two sets that overlap as much as the threshold asks share a token among their
first tokens (their prefixes) under any order of all tokens.  The join uses
several orders, and only pairs that share a prefix token under each of them are
verified.  Every order puts tokens that many documents hold last, so prefixes
consist of rare tokens wherever a document has any.

Large groups of copies would still meet in all their tokens.  Equal sets are
therefore joined into one document first.  Every document that shares its first
token under several orders with others is then compared with one hub, the
document among them that resembles most others.  Documents with the same hub are
compared by what sets them apart from it: two sets differ from each other exactly
where one of them, but not both, differs from the hub.  So near misses of a large
group meet few of its members.  The join over whole sets looks for links between
documents of different hubs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.llm.common import read_table, stored, texts
from triagekit.llm.components import components
from triagekit.llm.words import run_hashes, scrambled, word_hashes

SHINGLE = 5
PERCENT = 75
#: Orders whose first tokens gather near-copies, and how many a document must share with its hub.
FIRSTS, SHARED_FIRSTS = 16, 4
#: Most frequent tokens that all orders put last; any number gives the same links.
COMMON_TOKENS = 300_000
#: Size of the filter that picks documents by id (8 MB); a fuller one lets more of the others through.
FILTER_BITS = 1 << 26

#: Frequent tokens, sorted, and the rank of each by count.
Common = tuple[np.ndarray, np.ndarray]


def shingles(text: str, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct shingles of a text as 64-bit hashes; A-Z count as a-z."""
    words = text.encode().lower().split()
    hashes = word_hashes(words)
    return np.unique(run_hashes(hashes, min(size, len(words)) or 1))


def prefix(tokens: np.ndarray, order: int, common: np.ndarray, rank: np.ndarray, percent: int) -> np.ndarray:
    """The tokens of which a similar set must share one, first ones first under the given order.

    ``common`` holds frequent tokens, sorted, and ``rank`` their order by count.
    """
    if len(tokens) == 0:
        return tokens
    place = scrambled(tokens, order) >> np.uint64(1)
    if len(common):
        at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
        known = common[at] == tokens
        place[known] = rank[at[known]] + np.uint64(1 << 63)
    n = len(tokens)
    size = n - -(-n * percent // 100) + 1
    chosen = np.argpartition(place, size - 1)[:size]
    return tokens[chosen[np.argsort(place[chosen])]]


def first_tokens(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The least number of every set under each of ``FIRSTS`` scramblings; none for an empty set."""
    filled = [s for s in sets if len(s)]
    if not filled:
        return [np.empty(0, np.int64)] * len(sets)
    tokens, starts = np.concatenate(filled), np.cumsum([0] + [len(s) for s in filled[:-1]])
    least = iter(np.stack([np.minimum.reduceat(scrambled(tokens, k), starts) for k in range(FIRSTS)], 1).view(np.int64))
    return [next(least) if len(s) else np.empty(0, np.int64) for s in sets]


def profiles(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, firsts, often, times`` per document.

    The last two list tokens found several times in one batch of documents, on
    the first row of the batch.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("firsts", pa.list_(pa.int64())), ("often", pa.list_(pa.int64())),
                        ("times", pa.list_(pa.int64()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest
        for batch in batches:
            sets = [shingles(t) for t in batch["text"].to_pylist()]
            if not sets:
                continue
            often, times = np.unique(np.concatenate(sets), return_counts=True)
            often, times = often[times > 2].view(np.int64), times[times > 2]
            rest = [None] * (len(sets) - 1)
            yield pa.record_batch(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) for s in sets]), pa.array(first_tokens(sets), schema.field(3).type),
                 pa.array([often, *rest], schema.field(4).type), pa.array([times, *rest], schema.field(5).type)],
                schema=schema)

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_key binary, firsts array<long>, "
                                     "often array<long>, times array<long>")


def common_tokens(described: DataFrame) -> Common:
    """The most frequent tokens, sorted, and their rank by count."""
    pairs = described.where("often is not null").select(F.explode(F.arrays_zip("often", "times")).alias("x"))
    top = (pairs.groupBy("x.often").agg(F.sum("x.times").alias("n")).orderBy(F.desc("n"), "often")
           .limit(COMMON_TOKENS).toArrow())
    tokens = top["often"].to_numpy().view(np.uint64)
    by_token = np.argsort(tokens)
    return tokens[by_token], (len(tokens) - by_token).astype(np.uint64)


def enough_shared(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of ``a`` and ``b`` tokens can link when their prefixes share that many.

    All other shared tokens lie behind the prefix of one of the two sets.
    """
    needed = F.ceil(percent * (a + b) / (100 + percent))
    behind = F.ceil(percent * F.greatest(a, b) / 100) - 1
    return shared >= F.greatest(needed - behind, F.lit(1))


def mentioned(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The documents whose id stands in a column of ``pairs``, and a few others.

    A join on the id would move all texts.  Here a bitmap of hashed ids goes to
    the texts, so only what is picked has to move later.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bit = F.bitmap_bit_position(place)
    bitmaps = (pairs.select(F.explode(F.array(*pairs.columns)).alias("doc_id"))
               .groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
    # FILTER_BITS bounds the broadcast table
    return (docs.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), "bucket")
            .where(F.getbit(byte.cast("long"), (bit % 8).cast("int")) == 1).select(*docs.columns))


def verified(pairs: DataFrame, docs: DataFrame, common: Common, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets overlap enough.

    Whole sets are made and compared only for pairs that pass the prefix filter of a second order.
    """
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t) for t in batch["text"].to_pylist()]
            yield pa.record_batch(
                [batch["doc_id"], pa.array([len(s) for s in found], pa.int64()),
                 pa.array([prefix(s, 1, *common, percent).view(np.int64) for s in found], pa.list_(pa.int64()))],
                names=["doc_id", "n", "second"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t).tobytes() for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.binary())], names=["doc_id", "tokens"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                both = np.concatenate((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)))
                both.sort()
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.record_batch([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    second = stored(mentioned(docs, pairs).mapInArrow(prefixes, "doc_id long, n long, second array<long>"))
    passed = stored(pairs.join(second.toDF("a", "n_a", "x"), "a").join(second.toDF("b", "n_b", "y"), "b")
                    .where(enough_shared(F.size(F.array_intersect("x", "y")), F.col("n_a"), F.col("n_b"), percent))
                    .select("a", "b"))
    tokens = stored(mentioned(docs, passed).mapInArrow(sets, "doc_id long, tokens binary"))
    return (passed.join(tokens.toDF("a", "x"), "a").join(tokens.toDF("b", "y"), "b")
            .select("a", "b", "x", "y").mapInArrow(check, "a long, b long"))


def hubs(single: DataFrame) -> DataFrame:
    """``doc_id, hub``: the document that shares most first tokens with this one.

    Only documents that share enough of them with another have a row.  Among the
    holders of a first token, the one whose first tokens are held most often counts.
    """
    firsts = single.select("doc_id", F.explode("firsts").alias("token"))
    held = firsts.groupBy("token").count().where("count > 1")
    firsts = stored(firsts.join(held, "token"))
    ranked = stored(firsts.join(firsts.groupBy("doc_id").agg(F.sum("count").alias("weight")), "doc_id"))
    heads = ranked.groupBy("token").agg(F.max(F.struct("weight", -F.col("doc_id"))).alias("head"))
    votes = (ranked.join(heads, "token").groupBy("doc_id", "head").agg(F.count("*").alias("votes"))
             .where(F.col("votes") >= SHARED_FIRSTS))
    return stored(votes.groupBy("doc_id").agg(F.max(F.struct("votes", "head")).alias("best"))
                  .select("doc_id", (-F.col("best.head.col2")).alias("hub")))


def differences(chosen: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """How every document differs from its hub: ``doc_id, hub, hub_set, linked, n, apart, reach``.

    ``apart`` lists the tokens that only one of the two holds, those foreign to the
    hub first.  A document with the same hub that links with this one, while one
    of both does not link with the hub, shares one of the first ``reach`` of them.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_digest
        for batch in batches:
            rows = []
            for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                own, hub = shingles(x), shingles(y)
                new, gone = np.setdiff1d(own, hub, True), np.setdiff1d(hub, own, True)
                n, apart = len(own), len(new) + len(gone)
                linked = (100 + percent) * apart <= (100 - percent) * (n + len(hub))
                if linked:
                    reach = apart - percent * apart // (100 + percent)
                else:
                    reach = min(apart, (100 - percent) * n // percent + 1)
                rows.append((xxh3_64_digest(hub.tobytes()), linked, n,
                             np.concatenate((new, gone)).view(np.int64), reach))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = pa.binary(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.int64()
            yield pa.record_batch([batch["doc_id"], batch["hub"], *map(pa.array, map(list, columns), kinds)],
                                  names=["doc_id", "hub", "hub_set", "linked", "n", "apart", "reach"])

    pairs = chosen.where("doc_id <> hub")
    found = stored(mentioned(docs, pairs))
    return stored(pairs.join(found.withColumnRenamed("text", "x"), "doc_id").join(found.toDF("hub", "y"), "hub")
                  .select("doc_id", "hub", "x", "y")
                  .mapInArrow(compare, "doc_id long, hub long, hub_set binary, linked boolean, n long, "
                                       "apart array<long>, reach long"))


def links_around_hubs(apart: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links between documents of the same hub of which one does not link with the hub."""
    known = (apart.join(families, "doc_id", "left")
             .withColumn("family", F.coalesce("family", "doc_id")))
    missed = known.where("not linked").select("hub_set").distinct()
    known = stored(known.join(missed, "hub_set", "left_semi").withColumn("row", F.xxhash64("doc_id", "apart")))
    tokens = known.select("hub_set", "row", "family", "linked", "n", F.size("apart").alias("size"),
                          F.posexplode(F.slice("apart", F.lit(1), F.col("reach").cast("int"))).alias("place", "token"))

    def needed(n_x: str, n_y: str, size_x: str, size_y: str) -> Column:
        """Twice the number of differences from the hub that two similar sets share."""
        return (F.col(size_x) + F.col(size_y)
                - F.floor((100 - percent) * (F.col(n_x) + F.col(n_y)) / (100 + percent)))

    x = tokens.where("not linked").toDF("hub_set", "a", "family_x", "linked_x", "n_x", "size_x", "place_x", "token")
    y = tokens.toDF("hub_set", "b", "family_y", "linked_y", "n_y", "size_y", "place_y", "token")
    # the first difference that both share leaves room for all others
    room = F.least(F.col("size_x") - F.col("place_x"), F.col("size_y") - F.col("place_y"))
    pairs = stored(x.join(y, ["hub_set", "token"])
                   .where((F.col("family_x") != F.col("family_y")) & (F.col("linked_y") | (F.col("a") < F.col("b")))
                          & (2 * room >= needed("n_x", "n_y", "size_x", "size_y")))
                   .select("a", "b").distinct())
    rows = known.select("row", "doc_id", "n", "apart")
    return stored(pairs.join(rows.toDF("a", "doc_x", "n_x", "x"), "a").join(rows.toDF("b", "doc_y", "n_y", "y"), "b")
                  .withColumns({"size_x": F.size("x"), "size_y": F.size("y")})
                  .where(2 * F.size(F.array_intersect("x", "y")) >= needed("n_x", "n_y", "size_x", "size_y"))
                  .select(F.col("doc_x").alias("a"), F.col("doc_y").alias("b")))


def links_between(single: DataFrame, docs: DataFrame, common: Common, percent: int) -> DataFrame:
    """All links between documents of different ``family`` and different ``hub``."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(
                [prefix(s, 0, *common, percent).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n", "tokens"])

    found = docs.mapInArrow(prefixes, "doc_id long, n long, tokens array<long>")
    entries = (found.select("doc_id", "n", F.posexplode("tokens").alias("place", "token"))
               .withColumn("held", F.count("*").over(Window.partitionBy("token"))).where("held > 1").drop("held"))
    entries = stored(entries.join(single.select("doc_id", "family", "hub").distinct(), "doc_id"))
    mixed = (entries.groupBy("token").agg(F.min("family").alias("low"), F.max("family").alias("high"))
             .where("low < high").select("token"))
    entries = stored(entries.join(mixed, "token"))
    a, b = entries.alias("a"), entries.alias("b")
    # the first token that both share leaves room for all others
    room = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    pairs = stored(a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.family") < F.col("b.family"))
                          & (F.col("a.hub") != F.col("b.hub"))
                          & ((100 + percent) * room >= percent * (F.col("a.n") + F.col("b.n"))))
                   .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())
    return stored(verified(pairs, docs, common, percent))


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    Documents link when ``100 * shared >= percent * union`` over their sets.
    A text shorter than a shingle is one shingle; null and empty texts have
    none and link with nothing.  Rows that share a ``doc_id`` belong together.
    """
    docs = texts(docs)
    described = stored(profiles(docs))
    sets = described.select("doc_id", "set_key", "firsts").where("n_shingles > 0")
    owners = sets.groupBy("set_key").agg(F.min("doc_id").alias("owner"))
    copies = stored(sets.select("doc_id", "set_key").join(owners, "set_key").where("doc_id <> owner")
                    .select(F.col("doc_id").alias("a"), F.col("owner").alias("b"), "set_key"))
    single = stored(sets.join(copies.select(F.col("a").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_anti")
                    .dropDuplicates(["doc_id", "set_key"]))
    copies = copies.select("a", "b")
    common = common_tokens(described)
    chosen = hubs(single)
    apart = differences(chosen, docs, percent)
    near = apart.where("linked").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    around = links_around_hubs(apart, components(near).toDF("doc_id", "family"), percent)
    near = near.union(around)
    families = components(near).toDF("doc_id", "family")
    single = stored(single.select("doc_id").distinct().join(families, "doc_id", "left").join(chosen, "doc_id", "left")
                    .select("doc_id", F.coalesce("family", "doc_id").alias("family"),
                            F.coalesce("hub", "doc_id").alias("hub")))
    far = links_between(single, docs, common, percent)
    groups = components(copies.union(near).union(far)).toDF("doc_id", "component_id")
    return (described.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents: five words, similarity 0.75."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
