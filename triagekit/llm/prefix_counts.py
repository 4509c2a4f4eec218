"""Exact token counts of every prefix of a text.

The count of a prefix that ends with a word is the count of the prefix before
that word plus the word's own tokens, so one pass over the words fills the
table for the whole text.  Inside a word the tokens depend on where the prefix
ends; each word met has a small table of its own with the count at every
character.  Truncation and budget questions are then look-ups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.codec import ChunkEncoder
from triagekit.llm.common import read_table, texts, tokenizer_file

TOKEN_LIMIT = 2048
WORD = re.compile(r"[^\x20\x09-\x0D]+")


class PrefixTable:
    """Token counts of the prefixes of one text.

    ``totals[k]`` is the count of the shortest prefix that holds ``k`` words.
    """

    def __init__(self, encoder: ChunkEncoder, text: str):
        self.encoder, self.text = encoder, text
        parts = encoder.chunks(text)
        sizes = np.fromiter(map(len, map(encoder.__getitem__, parts)), np.int64, len(parts))
        self.totals = np.concatenate(([0], np.cumsum(sizes // 4)))

    @property
    def total(self) -> int:
        return int(self.totals[-1])

    def words_within(self, budget: int) -> int:
        """Greatest number of leading words that together fit into ``budget`` tokens."""
        return int(np.searchsorted(self.totals, budget, side="right")) - 1

    def bytes_within(self, budget: int) -> int:
        """UTF-8 length of the longest prefix that fits ``budget``, without white space after it."""
        data, k = self.text.encode(), self.words_within(budget)
        if k == len(self.totals) - 1:
            return len(data)
        rest = data.split(None, k)[-1].lstrip()
        word, left = rest.split(None, 1)[0].decode(), budget - int(self.totals[k])
        counts = self.encoder.characters(word, left)
        chars = max((i for i, n in enumerate(counts, 1) if n <= left), default=0)
        done = data[:len(data) - len(rest)]
        return len(done) + len(word[:chars].encode()) if chars else len(done.rstrip())

    def count_at(self, chars: int) -> int:
        """Tokens of the first ``chars`` characters."""
        done = 0
        for k, word in enumerate(WORD.finditer(self.text)):
            if word.end() > chars:
                part = max(0, chars - word.start())
                return int(self.totals[k]) + (self.inside(word.group())[part - 1] if part else 0)
            done = k + 1
        return int(self.totals[done])

    def inside(self, word: str) -> list[int]:
        """Token count at every character of one word."""
        return self.encoder.characters(word)


def count_tokens(docs: DataFrame, vocabulary: str, budget: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, budget_words, budget_bytes`` per document.

    The last two say how many leading words, and bytes, fit into ``budget``
    tokens; the bytes may end inside a word.  Null and empty texts count 0;
    repeated rows are counted each.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()),
                        ("budget_words", pa.int64()), ("budget_bytes", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(vocabulary, keep_spaces=False)
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                table = PrefixTable(encoder, text)
                found.append((len(text.encode()), table.total, table.words_within(budget),
                              table.bytes_within(budget)))
            columns = zip(*found) if found else [()] * 5
            yield pa.record_batch([batch["doc_id"], *[pa.array(c, pa.int64()) for c in columns]],
                                  schema=schema)

    return texts(docs).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, budget_words long, budget_bytes long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-text token counts, and whether each document exceeds 2,048 tokens."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"),
                          tokenizer_file("word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens",
                         (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                         "budget_words", "budget_bytes")
