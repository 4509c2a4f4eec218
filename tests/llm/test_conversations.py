import hashlib
import random
from functools import cache
from itertools import pairwise

import pytest

from triagekit.llm import conversations


def cheapest(rows):
    """Tries every edit of every row; ``rows`` are pairs of an initial and a fault."""
    following = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(k, last, inserted=0):
        found = [(0, "")] if k == len(rows) and last in ("", "a") else []
        for new in following[last]:
            if new != "s" and inserted < 3:
                found.append((3, "I", k, new, inserted + 1))
        if k < len(rows):
            role, fault = rows[k]
            found.append((4, "D", k + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                for new in following[last]:
                    if new == role:
                        found.append((more, "K", k + 1, new, 0))
                    if new != "s":
                        found.append((3 + more, "R", k + 1, new, 0))
        out = []
        for cost, edit, *then in found:
            rest = best(*then) if then else (0, "")
            if rest:
                out.append((cost + rest[0], edit + rest[1]))
        return min(out, default=None)

    return best(0, "")


def letter(role, fault):
    kind = {None: conversations.SOUND, "truncated": conversations.TRUNCATED}.get(fault, conversations.WORTHLESS)
    return kind["suax".index(role)]


def test_repairs_equal_a_search_over_all_edits():
    r = random.Random(1)
    rows = [[(r.choice("suuuaaax"), r.choice([None, None, "truncated", "blank", "duplicate"]))
             for _ in range(r.randint(1, 14))] for _ in range(1500)]
    grammar = conversations.Grammar()
    texts = ["".join(letter(*x) for x in row) for row in rows]
    assert grammar.repair(texts) == [cheapest(tuple(row)) for row in rows]
    assert grammar.repair(texts[::-1]) == [cheapest(tuple(row)) for row in rows[::-1]]  # rules known before
    assert len(grammar.rules) > 100 and grammar.repair([]) == []


def test_rules_spell_the_texts_they_stand_for():
    r = random.Random(2)
    texts = ["".join(r.choice("uaUA") for _ in range(r.randint(1, 60))) for _ in range(50)] + ["u" * 37, "ua" * 500]
    grammar = conversations.Grammar()
    found = grammar.compress(texts)
    parts = {k: pair for pair, k in grammar.rules.items()}
    names = {k: x for x, k in grammar.symbols.items()}
    spell = lambda k: names[k] if k in names else "".join(map(spell, parts[k]))
    assert ["".join(map(spell, x)) for x in found] == texts
    pairs = [p for x in found for p in pairwise(x) if p[0] != p[1]]
    assert len(pairs) == len(set(pairs)) and len(found[-1]) < 12


def test_long_conversation_is_repaired_in_stretches(monkeypatch):
    r = random.Random(3)
    row = tuple((r.choice("uax"), r.choice([None, "truncated", "blank"])) for _ in range(150))
    monkeypatch.setattr(conversations, "STRETCH", 7)
    assert conversations.Grammar().repair(["".join(letter(*x) for x in row)]) == [cheapest(row)]


@pytest.mark.parametrize("block_turns", [1000, 3])
def test_report_and_rows(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block_turns)
    rows = [  # chat turns made up for the test
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "Hi?"), (2, 9, "user", "Hi?"), (2, 11, "assistant", " \n"), (2, 12, "assistant", "Yes"),
        (3, None, "tool", "Result."), (3, None, None, None), (3, 4, "User", "What!"),
        (4, 1, "assistant", "First."), (4, 1, "assistant", "First."), (4, 1, "user", "Again."),
        (5, None, "user", ""),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as block", "2 as place")
    report, kept = conversations.repair_conversations(turns.repartition(5))
    found = {x.conv_id: tuple(x)[1:] for x in report.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (4, 1, 1, 1, 2, 11, "KDDK"),
        3: (0, 1, 0, 0, 2, 10, "DRR"),
        4: (0, 0, 1, 0, 1, 10, "IKDKI"),
        5: (0, 1, 0, 0, 0, 4, "D"),
    }
    lines = {}
    for x in kept.collect():
        lines.setdefault(x.conv_id, []).append(f"{x.role}:{x.text}")
    assert lines[1] == ["system:Be kind.", "user:Hi?", "assistant:Hello."]
    assert lines[2] == ["user:Hi?", "assistant:Yes"]
    assert lines[3] == ["user:Result.", "assistant:What!"]
    assert 5 not in lines
    digests = {x.conv_id: x.repaired_sha256 for x in conversations.digests(kept).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}


def test_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    report, kept = conversations.repair_conversations(turns)
    assert report.collect() == kept.collect() == conversations.digests(kept).collect() == []
