"""Phrases whose words occur together more often than apart.

Texts are dealt into shards.  Each shard counts its phrases in sorted order and
stores them as weighted acyclic automata: a path spells a language and the
words of a phrase, the count is its weight, and equal endings share a state.
Phrases are dealt to ranges by a hash of all their words, so a frequent first
word spreads over all ranges.  Each range unites the automata of all shards and
sums the weights.  The counts of a phrase's parts are then looked up among the
frequent phrases, which hold them all: a part is at least as frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.llm.common import read_table, stored
from triagekit.llm.words import PLACE, scrambled, word_hashes

MOST_WORDS, LEAST_COUNT, TOP = 3, 10, 2000
#: Share of a phrase's occurrences inside a longer one that makes the phrase redundant.
INSIDE_PERCENT = 50
#: Bytes of text that a shard counts at once, and that a range holds on average.
SHARD_BYTES, RANGE_BYTES = 8 << 20, 12 << 20
NO_LANGUAGE = "und"
#: All marks that end a piece become full stops; commas then mark the ends of texts.
PIECES = bytes.maketrans(b",;:!?\n\v\f\r", b"." * 9)


def packed(*arrays: np.ndarray) -> bytes:
    """Whole numbers in a compressed string, with as few bytes each as they need."""
    from zstandard import ZstdCompressor
    out = []
    for a in arrays:
        kind = np.min_scalar_type(int(a.max(initial=0)))
        planes = np.ascontiguousarray(a.astype(kind).view(np.uint8).reshape(len(a), -1).T)
        out += [len(a).to_bytes(8, "little"), kind.itemsize.to_bytes(1, "little"), planes.tobytes()]
    return ZstdCompressor(level=1).compress(b"".join(out))


def unpacked(data: bytes) -> list[np.ndarray]:
    from zstandard import ZstdDecompressor
    data, at, out = ZstdDecompressor().decompress(data), 0, []
    while at < len(data):
        n, width = int.from_bytes(data[at:at + 8], "little"), data[at + 8]
        planes = np.frombuffer(data, np.uint8, n * width, at + 9).reshape(width, n)
        out.append(np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.int64))
        at += 9 + n * width
    return out


def automaton(phrases: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """States and arcs of the automaton that maps each of the sorted, distinct rows to its count.

    Every level has three arrays: arcs per state, and the label and target of
    each arc.  The targets of the last level are the counts.  States with one
    arc, nearly all of them, are shared when that arc is equal.
    """
    levels, target = [], counts
    for level in range(phrases.shape[1] - 1, -1, -1):
        label, before = phrases[:, level], phrases[:, :level]
        start = np.flatnonzero(np.concatenate(([True], (before[1:] != before[:-1]).any(1))))
        size = np.diff(np.append(start, len(label)))
        key = np.where(size == 1, label[start].astype(np.int64) << 32 | np.minimum(target[start], (1 << 32) - 1), -1 - start)
        key = np.where(target[start] >> 32 > 0, -1 - start, key)  # too large to share
        _, first, state = np.unique(key, return_index=True, return_inverse=True)
        size = size[first]
        arcs = np.repeat(start[first] - np.cumsum(size) + size, size) + np.arange(size.sum())
        levels = [size, label[arcs], target[arcs], *levels]
        phrases, target = phrases[start], state
    return levels


def paths(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All phrases of an automaton and their counts, in order."""
    columns, state = [], np.zeros(1, np.int64)
    for size, label, target in zip(*[iter(levels)] * 3):
        n = size[state]
        arcs = np.repeat((np.cumsum(size) - size)[state] - np.cumsum(n) + n, n) + np.arange(n.sum())
        columns = [np.repeat(c, n) for c in columns] + [label[arcs]]
        state = target[arcs]
    return np.stack(columns, 1), state


def shard_phrases(text: bytes, languages: list[bytes], most_words: int
                  ) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The words of a shard, sorted, and its phrases by length: rows of word numbers, counts and hashes.

    ``text`` holds one text per language, each ended by a comma, with full
    stops between pieces.  A phrase starts with its language; those of length
    one are languages alone, counted once per word.
    """
    found = pa.array(text.replace(b".", b" . ").replace(b",", b" , ").split(), pa.binary()).dictionary_encode()
    words = pa.concat_arrays([found.dictionary, pa.array(languages, pa.binary())]).dictionary_encode()
    order = pc.array_sort_indices(words.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    names = words.dictionary.take(order)
    number = rank[words.indices.to_numpy()]
    label = number[:len(found.dictionary)][found.indices.to_numpy()]
    comma, stop = (pc.index(names, pa.scalar(x, pa.binary())).as_py() for x in (b",", b"."))
    ends = label == comma
    language = number[len(found.dictionary):][np.cumsum(ends) - ends]
    inside = ~ends & (label != stop)
    hashes = word_hashes(names.to_pylist())
    start, column, code, base = np.flatnonzero(inside), language, 0, len(names)
    rows, mark, out = np.empty((1, 0), np.int32), np.zeros(1, np.uint64), []
    for length in range(most_words + 1):
        if length:
            column = label
            keep = inside[start + length - 1]  # the text ends with a comma
            start, code = start[keep], code[keep]
        if not len(start):
            break
        key, code, count = np.unique(code * base + column[start + max(length - 1, 0)],
                                     return_inverse=True, return_counts=True)
        rows = np.concatenate((rows[key // base], (key % base)[:, None].astype(np.int32)), 1)
        mark = scrambled(mark[key // base] * np.uint64(PLACE) + hashes[key % base])
        out.append((rows, count, mark))
    return names, out


def shard_automata(docs: DataFrame, ranges: int, most_words: int) -> DataFrame:
    """``length, range, words, arcs``: an automaton per shard, phrase length and range of hashes."""
    def pack(text: list[bytes], languages: list[bytes]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdCompressor
        names, found = shard_phrases(b"".join(text), languages, most_words)
        for length, (rows, counts, mark) in enumerate(found):
            part = (mark % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            out = []
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                used, local = np.unique(rows[own], return_inverse=True)
                _, edges, spelled = names.take(pa.array(used)).buffers()
                edges = np.frombuffer(edges, np.int32, len(used) + 1)
                arcs = automaton(local.reshape(-1, length + 1).astype(np.int32), counts[own])
                out.append((length, int(part[own[0]]), ZstdCompressor(level=1).compress(spelled[:edges[-1]]),
                            packed(np.diff(edges), *arcs)))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*out), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                names=["length", "range", "words", "arcs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, languages, size = [], [], 0
        for batch in batches:
            for lang, data in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                data, at = data.encode().lower().translate(PIECES), 0
                while at < len(data):
                    end = at + SHARD_BYTES
                    if end < len(data):  # cut behind a piece, however long that is
                        end = (data.rfind(b".", at, end) + 1) or (data.find(b".", end) + 1) or len(data)
                    text += [data[at:end], b","]
                    languages.append(lang.encode())
                    size, at = size + min(end, len(data)) - at, end
                    if size >= SHARD_BYTES:
                        yield from pack(text, languages)
                        text, languages, size = [], [], 0
        if text:
            yield from pack(text, languages)

    return docs.mapInArrow(count, "length int, range long, words binary, arcs binary")


def united(automata: DataFrame, least: int) -> DataFrame:
    """``length, lang, phrase, n``: the phrases of all shards that occur ``least`` times; all languages."""
    def unite(group: pa.Table) -> pa.Table:
        from zstandard import ZstdDecompressor
        open_ = ZstdDecompressor().decompress
        length = group["length"][0].as_py()
        words, rows, counts, before = [], [], [], 0
        for spelled, arcs in zip(group["words"].to_pylist(), group["arcs"].to_pylist()):
            size, *levels = unpacked(arcs)
            edges = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
            words.append(pa.Array.from_buffers(
                pa.binary(), len(size), [None, pa.py_buffer(edges), pa.py_buffer(open_(spelled))]))
            own, count = paths(levels)
            rows.append((own + before).astype(np.int32))
            counts.append(count)
            before += len(size)
        words = pa.concat_arrays(words).dictionary_encode()
        rows, counts = words.indices.to_numpy()[np.concatenate(rows)], np.concatenate(counts)
        least_here = least if length else 0
        hashes, mark = word_hashes(words.dictionary.to_pylist()), np.zeros(len(rows), np.uint64)
        for column in rows.T:
            mark = scrambled(mark * np.uint64(PLACE) + hashes[column])
        # phrases with equal hashes are at least as frequent together: most rows end here
        order = np.argsort(mark)
        start = np.flatnonzero(np.concatenate(([True], np.diff(mark[order]) != 0)))
        total = np.add.reduceat(counts[order], start)
        frequent = order[np.repeat(total >= least_here, np.diff(np.append(start, len(order))))]
        found, own = np.unique(rows[frequent], axis=0, return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, own.ravel(), counts[frequent])
        found, total = found[total >= least_here], total[total >= least_here]
        spelled = words.dictionary.take(pa.array(found.ravel())).to_pylist()
        spelled = [spelled[k:k + length + 1] for k in range(0, len(spelled), length + 1)]
        return pa.table([pa.array([length] * len(found), pa.int32()),
                         pa.array([s[0].decode() for s in spelled], pa.string()),
                         pa.array([b" ".join(s[1:]).decode() for s in spelled], pa.string()), pa.array(total)],
                        names=["length", "lang", "phrase", "n"])

    return (automata.groupBy("length", "range")
            .applyInArrow(unite, "length int, lang string, phrase string, n long"))


def phrase_counts(docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT) -> DataFrame:
    """How often every phrase of up to ``most_words`` words occurs in each language.

    Returns ``length, lang, phrase, n`` for phrases that occur ``least`` times,
    and one row of length 0 per language with the number of its words.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return united(shard_automata(docs, size // RANGE_BYTES + 1, most_words), least)


def collocations(docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT, top: int = TOP,
                 inside_percent: int = INSIDE_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their parts attract each other.

    ``docs`` has the columns ``lang`` and ``text``; a null language counts as
    ``und``, null and empty texts have no words, and repeated rows count each
    time.  A phrase that occurs ``a`` times is cut in two parts, of ``l`` and
    ``r`` occurrences, where a * a / (l * r) is least; that share in millionths is
    its score.  Phrases mostly seen inside a longer one are left out.
    """
    counts = stored(phrase_counts(docs, most_words, least))
    sizes = counts.where("length = 0").select("lang", F.col("n").alias("words"))
    parts = counts.where("length > 0").select("lang", "phrase", "n")
    split = F.split("phrase", " ")
    phrases = counts.where("length > 1").select("length", "lang", "phrase", F.col("n").alias("a"), split.alias("w"))

    def part(first: F.Column, size: F.Column) -> F.Column:
        return F.array_join(F.slice("w", first, size), " ")

    one = F.lit(1)
    cuts = (phrases.select("lang", "phrase", "a", "length", "w", F.explode(F.sequence(one, F.col("length") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(one, F.col("k")).alias("left"),
                    part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right")))
    cuts = (cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(parts.toDF("lang", "right", "r"), ["lang", "right"]))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}  # products pass 64 bits
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide["a"] * wide["a"], wide["l"] * wide["r"])
    scored = (cuts.withColumn("score", score.cast("long")).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (phrases.where("length > 2").select("lang", "a", "length", "w", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
             .select("lang", "a", "w", "size", F.explode(F.sequence(one, F.col("length") - F.col("size") + 1)).alias("first"))
             .groupBy("lang", part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(F.broadcast(sizes), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                    F.col("words").alias("n"), "cut.score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in every language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
