"""Removing passages that already occur in an earlier document.

A window is a fixed number of neighbouring words.  Neighbouring windows whose
least run of words (the minimiser) is the same travel together as one packed
string, so a text is sent about three times over instead of once per word and
window.  Equal windows have equal minimisers and meet in one bucket, where
sorting brings them together.  Each packed string then learns which document
first holds each of its windows, and documents look up their own strings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.common import free_names, read_table, stored, texts
from triagekit.llm.words import PLACE, run_hashes, scrambled, word_hashes

WINDOW = 13
MINIMISER = 3
#: Documents per bucket, on average.
BUCKET_DOCUMENTS = 2000
#: Bytes of packed strings that a task gathers before it sends them on.
BATCH_BYTES = 16 << 20


def super_kmers(hashes: np.ndarray, window: int, size: int = MINIMISER
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, one past the last word, and minimiser of each packed string.

    ``hashes`` are those of the words of one text.
    """
    size = min(size, window)
    runs = run_hashes(hashes, size)
    n = len(hashes) - window + 1
    if n <= 0:
        none = np.empty(0, np.int64)
        return none, none, none.astype(np.uint64)
    least = runs[:n].copy()
    for k in range(1, window - size + 1):
        np.minimum(least, runs[k:k + n], out=least)
    edge = np.flatnonzero(least[1:] != least[:-1]) + 1
    first = np.concatenate(([0], edge))
    last = np.concatenate((edge, [n])) + window - 1
    return first, last, least[first]


def string_keys(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit key of each packed string, from running sums over its words."""
    n = len(hashes)
    powers = np.full(n + 1, PLACE, np.uint64).cumprod()
    undone = np.full(n + 1, pow(PLACE, -1, 1 << 64), np.uint64).cumprod()
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers[:n])))
    return scrambled((sums[last] - sums[first]) * undone[first])


def packed_strings(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """``bucket, strings, doc_ids``: packed strings by the bucket of their minimiser.

    A row holds those of about ``BATCH_BYTES`` for one bucket, one per line and
    compressed, with the first and last document of each.  Equal
    strings within a batch become one before they travel.
    """
    def batch_rows(keys: list, least: list, ids: list, strings: list[bytes]) -> pa.RecordBatch:
        from zstandard import ZstdCompressor
        press = ZstdCompressor(level=1).compress
        _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        owner = np.concatenate(ids)
        order = np.argsort(place, kind="stable")
        start = np.searchsorted(place[order], np.arange(len(first)))
        owners = np.stack((np.minimum.reduceat(owner[order], start), np.maximum.reduceat(owner[order], start)))
        bucket = (np.concatenate(least)[first] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        groups = np.split(order, cuts)
        return pa.record_batch(
            [pa.array([int(bucket[g[0]]) for g in groups], pa.int64()),
             pa.array([press(b"\n".join([strings[k] for k in first[g].tolist()])) for g in groups], pa.binary()),
             pa.array([press(owners[:, g].tobytes()) for g in groups], pa.binary())],
            names=["bucket", "strings", "doc_ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, least, ids, strings, size = [], [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                words = text.encode().split()
                if len(words) < window:
                    continue
                hashes = word_hashes(words)
                first, last, minimiser = super_kmers(hashes, window)
                line = b" ".join(words)
                edge = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)))
                strings += [line[a:b] for a, b in zip(edge[first].tolist(), (edge[last] - 1).tolist())]
                keys.append(string_keys(hashes, first, last))
                least.append(minimiser)
                ids.append(np.full(len(first), doc, np.int64))
                size += int((edge[last] - edge[first]).sum())
                if size >= BATCH_BYTES:
                    yield batch_rows(keys, least, ids, strings)
                    keys, least, ids, strings, size = [], [], [], [], 0
        if strings:
            yield batch_rows(keys, least, ids, strings)

    return docs.mapInArrow(pack, "bucket long, strings binary, doc_ids binary")


def first_documents(strings: DataFrame, window: int) -> DataFrame:
    """``key, firsts`` of strings holding a window that several documents share.

    ``firsts`` are the smallest ``doc_id`` of each of the string's windows.
    """
    def count(group: pa.Table) -> pa.Table:
        from zstandard import ZstdDecompressor
        open_ = ZstdDecompressor().decompress
        words = b"\n".join(map(open_, group["strings"].to_pylist()))
        sizes = np.fromiter((w.count(b" ") + 1 for w in words.split(b"\n")), np.int64)
        owners = np.concatenate([np.frombuffer(open_(x), np.int64).reshape(2, -1)
                                 for x in group["doc_ids"].to_pylist()], 1)
        own = word_hashes(words.split())
        hashes = run_hashes(own, window)
        ends = np.cumsum(sizes)
        inside = np.ones(len(own), bool)  # windows that do not run into the next string
        for k in range(1, window):
            inside[ends - k] = False
        hashes = hashes[inside[:len(hashes)]]
        amount = sizes - window + 1
        low = np.repeat(owners[0], amount)
        high = np.repeat(owners[1], amount)
        order = np.argsort(hashes)
        ranked = hashes[order]
        start = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
        size = np.diff(np.append(start, len(ranked)))
        least = np.minimum.reduceat(low[order], start)
        most = np.maximum.reduceat(high[order], start)
        firsts, shared = np.empty_like(low), np.empty(len(low), bool)
        firsts[order] = np.repeat(least, size)
        shared[order] = np.repeat(least != most, size)
        stops = np.cumsum(amount)
        useful = np.flatnonzero(np.logical_or.reduceat(shared, stops - amount))
        keys = string_keys(own, (ends - sizes)[useful], ends[useful]).view(np.int64)
        _, once = np.unique(keys, return_index=True)
        return pa.table([pa.array(keys[once]), pa.array(
            [firsts[stops[k] - amount[k]:stops[k]].tobytes() for k in useful[once]], pa.binary())],
            names=["key", "firsts"])

    return strings.groupBy("bucket").applyInArrow(count, "key long, firsts binary")


def repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, spans``: stretches of words that an earlier document already holds.

    ``docs`` has the columns ``doc_id`` and ``text``.  ``spans`` is an array of
    ``start`` and ``length``, which may overlap.
    """
    buckets = docs.count() // BUCKET_DOCUMENTS + 1
    firsts = stored(first_documents(packed_strings(docs, window, buckets), window))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, starts, owners = [], [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                hashes = word_hashes(text.encode().split())
                first, last, _ = super_kmers(hashes, window)
                keys.append(string_keys(hashes, first, last))
                starts.append(first)
                owners.append(np.full(len(first), doc, np.int64))
            if keys:
                yield pa.record_batch(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners)),
                     pa.array(np.concatenate(starts).astype(np.int32))], names=["key", "doc_id", "start"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, start, firsts in zip(*(batch[c].to_pylist() for c in ("doc_id", "start", "firsts"))):
                late = np.flatnonzero(np.frombuffer(firsts, np.int64) < doc)
                if len(late):
                    cut = np.flatnonzero(np.diff(late) > 1) + 1
                    for run in np.split(late, cut):
                        out.append((doc, start + int(run[0]), len(run) + window - 1))
            columns = zip(*out) if out else [()] * 3
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                                  names=["doc_id", "start", "length"])

    own = docs.mapInArrow(locate, "key long, doc_id long, start int").join(firsts, "key")
    return stored(own.mapInArrow(judge, "doc_id long, start int, length int")
                  .groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("spans")))


def remove_repeats(docs: DataFrame, window: int = WINDOW,
                   added: Sequence[str] = ("n_words", "n_removed", "kept_words")) -> DataFrame:
    """``docs`` with ``text`` cut down to what no earlier document holds.

    Adds the number of words, of words removed, and the words left, joined by
    one space, under the names ``added``; columns of these names are replaced.
    In ``text`` a removed word goes with the white space before it; documents
    that lose nothing keep their text as it is.  Null and empty texts have no
    words.  Rows that share a ``doc_id`` count as one document and are all cut
    where any of them repeats an earlier one.
    """
    doc, found_in = free_names(docs, "doc", "spans")
    spans = repeated_words(texts(docs).where("doc_id is not null"), window).toDF(doc, found_in)
    columns = [c for c in docs.columns if c not in added]
    joined = docs.select(*columns).join(spans, F.col("doc_id") == F.col(doc), "left").drop(doc)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_, counts, removed, kept = [], [], [], []
            for text, found in zip(batch["text"].to_pylist(), batch[found_in].to_pylist()):
                data = (text or "").encode()
                words = data.split()
                keep = np.ones(len(words), bool)
                for s in found or ():
                    keep[s["start"]:s["start"] + s["length"]] = False
                left = [words[k] for k in np.flatnonzero(keep)] if found else words
                if found:
                    out, at = [], 0
                    for word, stays in zip(words, keep.tolist()):
                        end = data.index(word, at) + len(word)
                        if stays:
                            out.append(data[at:end])
                        at = end
                    text = b"".join([*out, data[at:]]).decode()
                texts_.append(text)
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            values = {"text": pa.array(texts_, pa.string())}
            yield pa.record_batch(
                [*(values.get(c, batch[c]) for c in columns), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=[*columns, *added])

    kinds = ("long", "long", "string")
    return joined.mapInArrow(cut, ", ".join([schema, *(f"`{n}` {t}" for n, t in zip(added, kinds))]))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one holds the passage."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_words").cast("binary"), 256).alias("kept_sha256"))
