import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from triagekit.llm import bpe, prefix_counts
from triagekit.llm.codec import ChunkEncoder, rank_encoder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up for the tests: white space of all kinds, marks, special strings, long runs.
ODD = ["", " ", "a", "don't  stop\n\n now", "é ́x \xa0 y\xa0\nb", "a   b", "\x1c\x1d!\x1c x",
       "x<|endoftext|> y <|endoftext|>", "tab\t\tsp  \r\n end  ", "a\n \nb \n c", "你好世界 123456", "!!!'s '''ll we'll",
       "AİΣ ΣΑΣ.", "\U0001f600\U0001f600 ok", "\x85 next\x85", "  lead"]


def made_up(seed, n, alphabet="abcdest'!1 \né́Σ你"):
    r = random.Random(seed)
    return "".join(r.choice(alphabet) for _ in range(n))


@pytest.mark.parametrize("path,spaces", [(WORDS, False), (BYTES, True)])
def test_chunked_ids_equal_the_library(path, spaces):
    t, e = Tokenizer.from_file(path), ChunkEncoder(path, spaces)
    for text in ODD + [made_up(i, 200) for i in range(300)]:
        assert np.frombuffer(e.ids(text), "<u4").tolist() == t.encode(text, add_special_tokens=False).ids, repr(text)


def test_rank_encoder_equals_the_library():
    t, encode = Tokenizer.from_file(BYTES), rank_encoder(BYTES.replace(".json", ".tiktoken"))
    for text in ODD + [made_up(i, 200) for i in range(300)]:
        assert np.frombuffer(encode(text), "<u4").tolist() == t.encode(text, add_special_tokens=False).ids, repr(text)


def test_joined_leaves_equal_whole_encoding():
    t = Tokenizer.from_file(WORDS)
    encode = lambda x: t.encode(x, add_special_tokens=False).ids
    texts = [made_up(i, 900, a) for i in range(60) for a in
             ("abcdest", "the'!s ", "ab'stre", "é́a", "!'s'll#", "a1 你", "thining<|endoftext|> ")]
    for text in texts:
        for size in (150, 333):
            leaves = [(text[i:i + size], encode(text[i:i + size])) for i in range(0, len(text), size)]
            assert bpe.join_leaves(encode, leaves) == encode(text), repr(text)


def test_documents_encode_and_decode_like_the_library(spark):
    t = Tokenizer.from_file(WORDS)
    rows = ODD + [made_up(i, 1000, "thingaer") for i in range(5)] + [None, "same", "same"]
    docs = spark.createDataFrame([(i, x, "ids") for i, x in enumerate(rows)], "doc_id long, text string, ids string")
    got = bpe.decode_documents(bpe.encode_documents(docs, WORDS, leaf_chars=100), WORDS).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = t.encode(rows[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == t.decode(ids, skip_special_tokens=False)


def test_prefix_counts_answer_every_prefix():
    t, e = Tokenizer.from_file(WORDS), ChunkEncoder(WORDS, False)
    count = lambda x: len(t.encode(x, add_special_tokens=False).ids)
    for text in ODD[:10] + [made_up(i, 60) for i in range(20)]:
        table = prefix_counts.PrefixTable(e, text)
        assert [table.count_at(i) for i in range(len(text) + 1)] == [count(text[:i]) for i in range(len(text) + 1)]
        fit = table.bytes_within(5)
        assert count(text.encode()[:fit].decode()) <= 5


@pytest.mark.parametrize("alphabet", ["你好世界的一是", "abcdefghinopst", "the'!s1rvl", "がe\u0301\u3099か\u3000"])
def test_a_long_text_without_spaces_is_cut_inside(alphabet):
    t, e = Tokenizer.from_file(WORDS), ChunkEncoder(WORDS, False)
    count = lambda x: len(t.encode(x, add_special_tokens=False).ids)
    text = made_up(1, 1500, alphabet)
    fits = max(i for i in range(len(text) + 1) if count(text[:i]) <= 300)
    assert 0 < fits < len(text)
    assert prefix_counts.PrefixTable(e, text).bytes_within(300) == len(text[:fits].encode())


def test_token_counts_cover_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "a b c", 9), (2, "a b c", 9)], "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, prefix_counts.count_tokens(docs, WORDS, budget=2).collect()))
    assert got == [(1, 0, 0, 0, 0), (2, 5, 3, 2, 3), (2, 5, 3, 2, 3)]
    assert prefix_counts.count_tokens(docs.limit(0), WORDS).count() == 0
    assert bpe.encode_documents(docs.limit(0), WORDS).count() == 0
