"""Encoding whole documents to token ids and decoding them again.

Short texts are encoded in place.  A text over ``leaf_chars`` is halved again
and again until its leaves are short enough, and the leaves are encoded in
parallel as rows of their own.  A cut may fall inside a word, so neighbours
are then joined up the tree: the text around each join is encoded anew in a
growing window until the window repeats a token of the left side and a token
of the right side exactly.  Between those two tokens the window's ids replace
those of the leaves.  In byte-pair encoding every neighbouring pair of tokens
decides whether a sequence is the encoding of its text, so the joined ids are
those of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.codec import ChunkEncoder
from triagekit.llm.common import read_table, texts, tokenizer_file

LEAF_CHARS = 65_536
FIRST_WINDOW = 64

_ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])


def _same_start(a: list[int], b: list[int]) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _same_end(a: list[int], b: list[int]) -> int:
    return _same_start(a[::-1], b[::-1])


def join_encoded(encode, left: tuple[str, list[int]], right: tuple[str, list[int]]
                 ) -> tuple[str, list[int]]:
    """Text and ids of two encoded neighbours put together.

    ``encode`` gives the ids of a text.  When no window short of both whole
    sides agrees with them, the whole is encoded in one piece.
    """
    (lt, li), (rt, ri) = left, right
    if not lt or not rt:
        return lt + rt, li + ri
    width = FIRST_WINDOW
    while width < max(len(lt), len(rt)):
        a, b = lt[-width:], rt[:width]
        ea, eb, both = encode(a), encode(b), encode(a + b)
        # first token of the left window that the left side also has, and the
        # last one of the right window that the right side also has
        i = len(ea) - _same_end(ea, li[-len(ea):]) if ea else 0
        j = len(eb) - _same_start(eb, ri[:len(eb)]) if eb else 0
        i, j = max(i, 1), max(j, 1)
        if (i < _same_start(ea, both) and j < _same_end(eb, both)
                and i + j < len(both)):
            kept_left = len(li) - (len(ea) - i)
            kept_right = len(eb) - j
            return lt + rt, li[:kept_left] + both[i:len(both) - j] + ri[kept_right:]
        width *= 2
    return lt + rt, encode(lt + rt)


def join_leaves(encode, leaves: list[tuple[str, list[int]]]) -> list[int]:
    """Ids of a whole text from its encoded leaves, joined pairwise up the tree."""
    while len(leaves) > 1:
        joined = [join_encoded(encode, a, b) for a, b in zip(leaves[::2], leaves[1::2])]
        leaves = joined + leaves[len(joined) * 2:]
    return leaves[0][1] if leaves else []


def encode_documents(docs: DataFrame, vocabulary: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``doc_id, ids`` for every document; ids are little-endian 32-bit integers.

    ``vocabulary`` is a tokenizer file with word ends, readable at the same
    path on every machine.  Null and empty texts have no ids.  Repeated rows
    give repeated results unless they are longer than a leaf: rows that share
    ``doc_id`` there are told apart by their text.
    """
    rows = texts(docs)

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(vocabulary, keep_spaces=False)
        for batch in batches:
            ids = [encoder.ids(t) for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary())],
                                  schema=_ENCODED)

    def leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(vocabulary, keep_spaces=False)
        for batch in batches:
            ids = [encoder.ids(t) for t in batch["text"].to_pylist()]
            yield batch.append_column("ids", pa.array(ids, pa.binary()))

    def join(group: pa.Table) -> pa.Table:
        encoder = ChunkEncoder(vocabulary, keep_spaces=False)
        group = group.sort_by("leaf")
        leaves = [(t, np.frombuffer(i, "<u4").tolist())
                  for t, i in zip(group["text"].to_pylist(), group["ids"].to_pylist())]
        ids = np.array(join_leaves(encoder.plain, leaves), "<u4").tobytes()
        return pa.table([group["doc_id"][:1], pa.array([ids], pa.binary())], schema=_ENCODED)

    whole = (rows.where(F.length("text") <= leaf_chars)
             .mapInArrow(short, "doc_id long, ids binary"))
    n = F.length("text")
    depth = F.ceil(F.log2(n / F.lit(leaf_chars)))
    leaves = (rows.where(n > leaf_chars)
              .withColumn("same", F.xxhash64("text"))
              .withColumn("width", F.ceil(n / F.pow(F.lit(2.0), depth)).cast("int"))
              .select("doc_id", "same", "text", "width", F.explode(
                  F.sequence(F.lit(0), F.ceil(n / F.col("width")).cast("int") - 1)).alias("leaf"))
              .select("doc_id", "same", "leaf",
                      F.substring("text", F.col("leaf") * F.col("width") + 1, F.col("width"))
                      .alias("text"))
              .repartition("doc_id", "leaf"))
    encoded = leaves.mapInArrow(leaf, "doc_id long, same long, leaf int, text string, ids binary")
    return whole.unionByName(encoded.groupBy("doc_id", "same")
                             .applyInArrow(join, "doc_id long, ids binary"))


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``: the text of ``ids`` as the vocabulary's own decoding gives it.

    The vocabulary names no decoder, so its tokens stand in the text as they
    are spelled there, with one space between them.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(vocabulary)
        spelled = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        for batch in batches:
            out = [" ".join(map(spelled.__getitem__, np.frombuffer(i, "<u4").tolist()))
                   for i in batch["ids"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["ids"], pa.array(out, pa.string())],
                                  names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids binary, decoded string")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    vocabulary = tokenizer_file("word_bpe_49k.json")
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
