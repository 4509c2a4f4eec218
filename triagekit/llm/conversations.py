"""Repairing conversations so that user and assistant take turns.

Every row becomes a letter for its role and fault.  Conversations repeat the
same runs of letters, so Re-Pair turns frequent neighbours into rules, and each
rule gets one matrix: the cheapest edits that lead from each state of the
target pattern to each other one.  A rule's matrix is the min-plus product of
its two parts and serves all conversations that hold it.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from triagekit.llm.common import stored

#: Letters of rows with role system, user, assistant or another one: sound, truncated, and blank or repeated.
SOUND, TRUNCATED, WORTHLESS = "suax", "SUAX", "0123"
LEGAL = {"su", "ua", "au"}
#: Costs of edits: keep, change the role, delete, insert an empty row; and of keeping a truncated row.
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 3, 4, 3, 3
#: Roles written so far: none, a system row, a user row last, an assistant row last.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
STATES, FINAL = 4, (0, 3)
#: Letters that are repaired with one grammar, rules remembered per task, and turns per group of rows.
STRETCH, MOST_RULES, BLOCK_TURNS = 4096, 100_000, 1000
#: Block of rows without a turn; characters that leave a text blank.
BEFORE_ALL, BLANKS = -(1 << 62), " \t\n\v\f\r"

#: A rope: letters of edits, or two ropes one after the other.
Rope = str | tuple
#: Cheapest cost and its edits by state before and state after.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> str:
    out, open_ = [], [rope]
    while open_:
        rope = open_.pop()
        if isinstance(rope, str):
            out.append(rope)
        else:
            open_ += rope[::-1]
    return "".join(out)


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest way through ``a`` and then ``b``; of equally cheap edits the first in ASCII order.

    Equally cheap edits of the same rows never start one another, so that order
    survives whatever follows.
    """
    after = defaultdict(list)
    for (k, j), step in b.items():
        after[k].append((j, step))
    out: Matrix = {}
    for (i, k), (cost, edits) in a.items():
        for j, (more, then) in after[k]:
            total, old = cost + more, out.get((i, j))
            if old is None or total < old[0]:
                out[i, j] = total, (edits, then)
            elif total == old[0]:
                new = letters((edits, then))
                if new < letters(old[1]):
                    out[i, j] = total, new
    return out


def inserted() -> Matrix:
    """Empty user and assistant rows put in at one place, as many as are of use."""
    one = {(i, j): (INSERT, "I") for role in "ua" for i, j in NEXT[role].items()}
    none: Matrix = {(i, i): (0, "") for i in range(STATES)}
    out = none
    for _ in range(STATES - 1):
        longer = product(out, one)
        out = {step: min((x[step] for x in (out, longer) if step in x), key=lambda x: (x[0], letters(x[1])))
               for step in out.keys() | longer.keys()}
    return out


def row_matrix(letter: str) -> Matrix:
    """All edits of one row, with what may be inserted before it."""
    edits: Matrix = {(i, i): (DELETE, "D") for i in range(STATES)}
    if letter not in WORTHLESS:
        more = UNFINISHED if letter in TRUNCATED else 0
        for role in "ua":
            edits |= {(i, j): (REROLE + more, "R") for i, j in NEXT[role].items()}
        edits |= {(i, j): (KEEP + more, "K") for i, j in NEXT.get(letter.lower(), {}).items()}
    return product(inserted(), edits)


class Grammar:
    """Rules over pairs of symbols with the matrix of each; shared by all conversations of a task."""

    def __init__(self):
        self.symbols = {x: k for k, x in enumerate(SOUND + TRUNCATED + WORTHLESS)}
        self.matrices = [row_matrix(x) for x in self.symbols]
        self.rules: dict[tuple[int, int], int] = {}
        self.end = inserted()

    def rule(self, pair: tuple[int, int]) -> int:
        if pair not in self.rules:
            self.rules[pair] = len(self.matrices)
            self.matrices.append(product(*(self.matrices[k] for k in pair)))
        return self.rules[pair]

    def compress(self, texts: list[str]) -> list[list[int]]:
        """Re-Pair: the most frequent pair of neighbours becomes one symbol until none repeats."""
        symbols = [k for text in texts for k in (*(self.symbols[x] for x in text), -1)]
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        places: dict[tuple[int, int], set[int]] = defaultdict(set)

        def pair(k: int) -> tuple[int, int] | None:
            if k < 0 or after[k] >= len(symbols) or symbols[k] < 0 or symbols[after[k]] < 0:
                return None
            return symbols[k], symbols[after[k]]

        for k in range(len(symbols)):
            if pair(k):
                places[pair(k)].add(k)
        queue = [(-len(found), x) for x, found in places.items() if len(found) > 1]
        heapq.heapify(queue)
        while queue:
            count, most = heapq.heappop(queue)
            if len(places[most]) != -count:  # changed since it was queued
                if len(places[most]) > 1:
                    heapq.heappush(queue, (-len(places[most]), most))
                continue
            new, touched = self.rule(most), set()
            for k in sorted(places.pop(most)):
                if pair(k) != most:  # overlaps the pair before it
                    continue
                right = after[k]
                for x in (before[k], right):
                    if pair(x) and pair(x) != most:
                        places[pair(x)].discard(x)
                symbols[k], symbols[right] = new, -2
                after[k] = after[right]
                if after[k] < len(symbols):
                    before[after[k]] = k
                for x in (before[k], k):
                    if pair(x):
                        places[pair(x)].add(x)
                        touched.add(pair(x))
            for x in touched:
                if len(places[x]) > 1:
                    heapq.heappush(queue, (-len(places[x]), x))
        out, own = [], []
        k = 0
        while k < len(symbols):
            if symbols[k] == -1:
                out.append(own)
                own = []
            else:
                own.append(symbols[k])
            k = after[k]
        return out

    def repair(self, texts: list[str]) -> list[tuple[int, str]]:
        """Cost and edits of the cheapest repair of each text."""
        if len(self.rules) > MOST_RULES:
            self.__init__()
        cuts = [[t[k:k + STRETCH] for k in range(0, len(t), STRETCH)] for t in texts]
        own = iter(self.compress([x for c in cuts for x in c]))
        out = []
        for c in cuts:
            found: Matrix = {(0, 0): (0, "")}
            for _ in c:
                for k in next(own):
                    found = product(found, self.matrices[k])
                found = {step: (cost, letters(edits)) for step, (cost, edits) in found.items()}
            found = product(found, self.end)
            out.append(min((found[0, j][0], letters(found[0, j][1])) for j in FINAL if (0, j) in found))
        return out


def new_roles(edits: str) -> Iterator[tuple[str, str]]:
    """Each edit with the role that its row gets.

    The pattern leaves no choice: a system row comes first only where the
    number of rows left is odd.
    """
    place = -((len(edits) - edits.count("D")) % 2)
    for edit in edits:
        yield edit, "system" if place < 0 else ("user", "assistant")[place % 2]
        place += edit != "D"


def marked_rows(turns: DataFrame) -> DataFrame:
    """``conv_id, block, place, turn, role, text, fault, letter``: rows in order, with role and fault as a letter.

    Rows are ordered by ``block`` and ``place``.  A block holds a bounded stretch
    of turns, so that a very long conversation is ordered in parts.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(BEFORE_ALL)))
    order = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("block", "place")
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    initial = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    number = F.when((F.length("role") > 0) & (initial > 0), initial).otherwise(4)
    alphabet = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(WORTHLESS)
    return (turns.withColumn("place", F.row_number().over(order)).withColumn("before", F.row_number().over(same) - 1)
            .withColumn("fault", F.when(last == "", "blank").when(F.col("before") > 0, "duplicate")
                        .when(~last.isin(".", "!", "?"), "truncated"))
            .withColumn("letter", F.substring(alphabet, number, F.lit(1))).drop("before"))


def joined_letters(rows: DataFrame) -> DataFrame:
    """``conv_id, letters``: one letter per row, in order."""
    def together(key: str, value: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda x: x[value]), "")

    blocks = rows.groupBy("conv_id", "block").agg(together("place", "letter").alias("letters"))
    return blocks.groupBy("conv_id").agg(together("block", "letters").alias("letters"))


def cheapest_repairs(found: DataFrame) -> DataFrame:
    """``conv_id, illegal, cost, audit`` for ``conv_id, letters``."""
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar()
        initials = str.maketrans(SOUND + TRUNCATED + WORTHLESS, "suax" * 3)
        for batch in batches:
            texts = batch["letters"].to_pylist()
            distinct = sorted(set(texts))
            known = dict(zip(distinct, grammar.repair(distinct)))
            illegal = [sum(a + b not in LEGAL for a, b in pairwise(t.translate(initials))) for t in texts]
            yield pa.record_batch(
                [batch["conv_id"], pa.array(illegal, pa.int64()),
                 pa.array([known[t][0] for t in texts], pa.int64()), pa.array([known[t][1] for t in texts], pa.string())],
                names=["conv_id", "illegal", "cost", "audit"])

    kind = found.schema["conv_id"].dataType.simpleString()
    return found.mapInArrow(repair, f"conv_id {kind}, illegal long, cost long, audit string")


def repaired_rows(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, edit, role, text`` of the rows left after repair, each conversation in order.

    Deleted rows are left out; inserted ones have empty text.  Conversations
    are streamed through their partition row by row, after their edits, so a
    very long one needs no more memory than one letter per row.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    edits = repairs.select("conv_id", F.lit(None).cast("long").alias("block"), F.lit(0).alias("place"),
                           F.lit("").alias("role"), F.col("audit").alias("text"))
    both = (rows.select("conv_id", "block", "place", "role", "text").unionByName(edits).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("block").asc_nulls_first(), "place"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits = None, iter(())
        for batch in batches:
            out = []
            for name, block, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "block", "role", "text"))):
                if block is None:  # the edits of the next conversation
                    out += [(conv, edit, new, "") for edit, new in edits]
                    conv, edits = name, new_roles(text)
                    continue
                for edit, new in edits:
                    if edit != "I":
                        break
                    out.append((conv, edit, new, ""))
                if edit != "D":
                    out.append((conv, edit, role if edit == "K" else new, text))
            yield rows_of(out)
        yield rows_of([(conv, edit, new, "") for edit, new in edits])

    def rows_of(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out) if out else [()] * 4
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (conv_type, *[pa.string()] * 3))],
                               names=["conv_id", "edit", "role", "text"])

    conv_type = to_arrow_type(rows.schema["conv_id"].dataType)
    return both.mapInArrow(apply, f"conv_id {kind}, edit string, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` over ``role:text`` lines, for conversations in order within a partition."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        for batch in batches:
            done = []
            for name, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                line = f"{role}:{text}".encode()
                if state is None or name != conv:
                    if state is not None:
                        done.append((conv, state.hexdigest()))
                    conv, state = name, hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            yield rows_of(done)
        if state is not None:
            yield rows_of([(conv, state.hexdigest())])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else [()] * 2
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (conv_type, pa.string()))],
                               names=["conv_id", "repaired_sha256"])

    conv_type = to_arrow_type(repaired.schema["conv_id"].dataType)
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair report per conversation, and the repaired rows.

    ``turns`` has ``conv_id, turn, role, text``.  A null role or text counts as
    empty, a null turn comes first, and rows with equal turns are ordered by
    role and text.  The report has the faults found (``gaps`` in the turns,
    ``blank``, ``duplicate`` and ``truncated`` rows, ``illegal`` neighbours), the
    ``cost`` of the cheapest repair and its ``audit``, one letter per edit.  See
    ``repaired_rows`` for the second table.
    """
    rows = stored(marked_rows(turns))
    repairs = stored(cheapest_repairs(joined_letters(rows)))
    per_turn = rows.groupBy("conv_id", "turn").agg(
        *[F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")])
    span = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    faults = per_turn.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps"),
                                             *[F.sum(x).alias(x) for x in ("blank", "duplicate", "truncated")])
    report = faults.join(repairs, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return report, repaired_rows(rows, repairs)
