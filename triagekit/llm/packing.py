"""Packing tokenized documents into training sequences of a fixed length.

Pieces are packed by best-fit decreasing: longest first, each into the open
sequence with the least room that still takes it.  What decides the packing is
how many pieces have each length, so the plan is made from that histogram,
which has at most ``capacity`` rows for any corpus.  Sequences of equal room
are handled as runs of consecutive numbers, and a segment tree over the room
left finds the tightest one in logarithmic time.  Pieces then look up their
place by their length and their rank among pieces of that length.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.codec import rank_encoder
from triagekit.llm.common import positions, read_table, stored, texts, tokenizer_file

CAPACITY = 2048
CLOSING_ID = 0


class OpenSequences:
    """Runs of open sequences by the room they have left."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.used[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return ``room, first, count`` of the tightest run that fits."""
        node = length + self.leaves
        while not self.used[node]:
            while node % 2:  # a right child has nothing to its right below its parent
                node //= 2
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.leaves:
            node = 2 * node + (not self.used[2 * node])
        room = node - self.leaves
        first, count = self.runs[room].pop()
        self._mark(room)
        return room, first, count


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Rows are ``length, first_rank, count, first_sequence, offset``: so many
    pieces of that length, from that rank on, go one each to consecutive
    sequences, at the same offset.
    """
    still_open, plan, sequences = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            run = still_open.take_tightest(length)
            if run is None:
                count = math.ceil(left / (capacity // length))
                run = capacity, sequences, count
                sequences += count
            room, first, count = run
            each = room // length
            full = min(count, left // each)
            rest = min(left - full * each, each) if full < count else 0
            for n, at, layers in ((full, first, each), (1, first + full, rest)):
                for layer in range(layers if n else 0):
                    plan.append((length, rank, n, at, capacity - room + layer * length))
                    rank += n
            left -= full * each + rest
            still_open.add(room - each * length, first, full)
            if rest:
                still_open.add(room - rest * length, first + full, 1)
            still_open.add(room, first + full + bool(rest), count - full - bool(rest))
    return plan


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                  closing_id: int = CLOSING_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids``: token ids in pieces of at most ``capacity``.

    Each document ends with ``closing_id``, so null and empty texts give one
    piece of length 1.  Only longer documents are cut; the first piece takes
    what does not fill a whole one.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])
    closing = closing_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = rank_encoder(vocabulary)
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text) + closing
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                out += [(doc, k, a, b - a, ids[4 * a:4 * b])
                        for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = zip(*out) if out else [()] * 5
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return texts(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (``doc_id, piece, length``, others kept)."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_packing(counts, capacity),
        "length long, first_rank long, n long, first_sequence long, offset long")
    ranked = positions(pieces, ["length"], ["doc_id", "piece"]).drop("before")
    rank = F.col("position")
    # the plan's size depends on the capacity, not on the corpus
    return (ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"])
                        & (rank >= F.col("first_rank")) & (rank < F.col("first_rank") + F.col("n")))
            .select(*[ranked[c] for c in pieces.columns],
                    (F.col("first_sequence") + rank - F.col("first_rank")).alias("sequence_id"),
                    "offset"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece of every document, with its token ids."""
    return pack_pieces(stored(cut_documents(docs, vocabulary, capacity)), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; ids are shown as their checksum."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"),
                            tokenizer_file("byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
