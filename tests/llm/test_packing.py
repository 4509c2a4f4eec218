import glob
import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from triagekit.llm import packing, resharding
from triagekit.session import table_path

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def best_fit_one_by_one(lengths, capacity):
    bins = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(bins) if room >= n]
        if fits:
            bins[min(fits, key=bins.__getitem__)] -= n
        else:
            bins.append(capacity - n)
    return sorted(bins)


@pytest.mark.parametrize("seed", range(40))
def test_plan_equals_packing_one_by_one(seed):
    r = random.Random(seed)
    capacity = r.choice([7, 16, 50, 64])
    lengths = [r.randint(1, capacity) if r.random() < 0.7 else r.choice([3, 5]) for _ in range(r.randint(0, 300))]
    used, ranks = defaultdict(list), defaultdict(set)
    for length, rank, n, first, offset in packing.plan_packing(dict(Counter(lengths)), capacity):
        for i in range(n):
            used[first + i].append((offset, length))
            ranks[length].add(rank + i)
    assert {k: len(v) for k, v in ranks.items()} == dict(Counter(lengths))
    rooms = []
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        rooms.append(capacity - end)
    assert sorted(rooms) == best_fit_one_by_one(lengths, capacity)


def test_documents_fill_sequences_without_gaps(spark):
    t = Tokenizer.from_file(BYTES)
    r = random.Random(1)
    rows = [(i, " ".join(r.choice(["one", "two", "  three", "\n"]) for _ in range(r.randint(0, 60)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "twin"), (102, "twin")]
    docs = spark.createDataFrame([(*x, 5) for x in rows], "doc_id long, text string, length int")
    got = packing.pack_documents(docs, RANKS, capacity=32).collect()
    tokens, seqs = Counter(), defaultdict(list)
    for g in got:
        tokens[g.doc_id] += g.length
        seqs[g.sequence_id].append((g.offset, g.length))
    want = Counter()
    for i, x in rows:
        want[i] += len(t.encode(x or "", add_special_tokens=False).ids) + 1
    assert tokens == want
    for places in seqs.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
        assert sum(places[-1]) <= 32
    assert packing.pack_documents(docs.limit(0), RANKS).count() == 0


def test_sequences_hold_the_tokens_of_their_documents(spark):
    t = Tokenizer.from_file(BYTES)
    rows = [(i, "one two  three\n" * i) for i in range(20)]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), RANKS, capacity=32).collect()
    ids = defaultdict(list)
    for g in sorted(got, key=lambda g: (g.doc_id, g.piece)):
        assert len(g.ids) == 4 * g.length
        ids[g.doc_id] += [int.from_bytes(g.ids[k:k + 4], "little") for k in range(0, len(g.ids), 4)]
    assert ids == {i: t.encode(x, add_special_tokens=False).ids + [packing.CLOSING_ID] for i, x in rows}


def test_flow_moves_only_the_surplus():
    r = random.Random(3)
    for _ in range(50):
        supply = {k: r.randint(0, 100) for k in range(r.randint(1, 6))}
        shards = r.randint(1, 6)
        total = sum(supply.values())
        room = {k: total // shards + (k < total % shards) for k in range(shards)}
        flow = resharding.cheapest_flow(supply, room)
        for a in supply:
            assert sum(n for (x, _), n in flow.items() if x == a) == supply[a]
        for b in room:
            assert sum(n for (_, y), n in flow.items() if y == b) == room[b]
        stays = sum(min(supply.get(b, 0), room[b]) for b in room)
        assert sum(n for (a, b), n in flow.items() if a != b) == total - stays


def test_shards_are_level_and_slots_gapless(spark, tmp_path):
    r = random.Random(2)
    rows = [(i, "x" * r.randint(0, 50), None if i % 9 == 0 else "big" if i % 3 else f"s{i % 7}", i) for i in range(4000)]
    rows += [(5000, None, "big", 0), (5001, "y", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    placed = resharding.level_documents(docs)
    got = placed.collect()
    sizes, slots = Counter(), defaultdict(list)
    for g in got:
        sizes[g.shard] += g["size"]
        slots[g.shard].append(g.slot)
    assert len(got) == len(rows) and set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) < 8 * 51
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    touched = resharding.rewrite_shards(docs, placed, str(tmp_path / "new"))
    written = spark.read.parquet(str(tmp_path / "new"))
    assert {r.doc_id: r.shard for r in written.collect()} == {g.doc_id: g.shard for g in got if g.shard in touched}
    assert resharding.level_documents(docs.limit(0)).count() == 0


def test_levelled_shards_are_written_with_their_texts(spark, tmp_path):
    rows = [(i, None if i % 50 == 0 else f"text {i} " * (i % 9), "big" if i % 4 else f"s{i % 5}") for i in range(900)]
    rows += [(7, "other text", "big"), (9, "text 9 " * 0, "s1"), (9, "text 9 " * 0, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    before = set(glob.glob(table_path(spark, "document_shards") + "/*"))
    listed = resharding.document_shards(spark, str(tmp_path)).collect()
    folder, = set(glob.glob(table_path(spark, "document_shards") + "/*")) - before
    files = spark.read.parquet(folder).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in files) == Counter(rows)
    assert Counter((r.doc_id, r.shard, r.slot) for r in files) == Counter((r.doc_id, r.shard, r.slot) for r in listed)
    slots = defaultdict(list)
    for r in files:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
