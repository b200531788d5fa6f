"""The conversation repair against a plain dynamic programme. All turns are made up for the tests."""

import hashlib
import random

import pytest

from tradewind.llm.conversation_repair import SEGMENT, cheapest, edited, repair_conversations, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, fault string, step int"


def plain_repair(turns):
    """(cost, edits) by trying every edit at every place; ``turns`` are (role, fault)."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def better(ways, role, way):
        if role not in ways or way < ways[role]:
            ways[role] = way

    def with_inserts(ways):
        for _ in range(2):
            for role, (cost, edits) in list(ways.items()):
                better(ways, "a" if role == "u" else "u", (cost + 2, edits + "I"))
        return ways

    for role, fault in turns:
        ways = {}
        for last, (cost, edits) in with_inserts(best).items():
            better(ways, last, (cost + 3, edits + "D"))
            if fault in ("blank", "duplicate"):
                continue
            extra = int(fault == "truncated")
            for to in follow[last]:
                if role[:1] == to:
                    better(ways, to, (cost + extra, edits + "K"))
                elif to != "s":
                    better(ways, to, (cost + 2 + extra, edits + "R"))
        best = ways
    return min(way for last, way in with_inserts(best).items() if last in ("", "a"))


def search(turns):
    rows = [{"conv_id": 1, "turn": i, "role": role, "text": "", "fault": fault} for i, (role, fault) in enumerate(turns)]
    edits = list(edited(rows))
    cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[e["edit"]] + (e["fault"] == "truncated" and e["edit"] != "D") for e in edits)
    roles = "".join(e["role"][:1] for e in edits if e["edit"] != "D")
    return cost, "".join(e["edit"] for e in edits), roles


@pytest.mark.parametrize("length", [0, 1, 2, 3, 5, 8, 13, SEGMENT, SEGMENT + 1, 3 * SEGMENT + 5])
def test_search_finds_the_cheapest_edits(length):
    rng = random.Random(length)
    for trial in range(60):
        wild = trial % 3 == 0
        turns = [(rng.choice(["user", "assistant", "system", "tool", ""]) if wild else ["user", "assistant"][(i + (rng.random() < 0.1)) % 2],
                  rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for i in range(length)]
        cost, edits, roles = search(turns)
        assert (cost, edits) == plain_repair(turns)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"


def test_search_stays_small_on_long_even_conversations():
    cheapest.cache_clear()
    turns = [("tool", None)] * 2001
    assert search(turns)[:2] == plain_repair(turns)


def test_faults_and_reports(spark):
    rows = [
        (1, 2, "assistant", "Fine."), (1, None, "system", "Be kind."), (1, 1, "user", "How are you?"), (1, 5, "user", "Go on"),
        (2, 1, "user", "Hello."), (2, 1, "user", "Hello."), (2, 2, None, None), (2, 3, "assistant", " \n"),
        (None, 1, "assistant", "Alone."), (4, 7, None, "Who?"),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    every = spark.createDataFrame([(i,) for i in (1, 2, None, 4, 5)], "conv_id long")
    found = {r["conv_id"]: r.asDict() for r in repair_reports(turns, every).collect()}
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {i: tuple(r[n] for n in names) for i, r in found.items()} == {
        1: (2, 0, 0, 1, 0, 3, "KKKD"), 2: (0, 2, 1, 0, 3, 11, "KDDDI"),
        None: (0, 0, 0, 0, 0, 2, "IK"), 4: (0, 0, 0, 0, 0, 3, "D"), 5: (0, 0, 0, 0, 0, 0, "")}
    text = "system:Be kind.\nuser:How are you?\nassistant:Fine."
    assert found[1]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert found[5]["repaired_sha256"] == found[4]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()


def test_repaired_turns_come_in_order(spark):
    turns = spark.createDataFrame([(1, 3, "user", "B?", "", 0), (1, 1, "user", "A?", "", 0)], SCHEMA)
    kept = [(r["step"], r["edit"], r["role"], r["text"]) for r in repair_conversations(turns).collect()]
    assert kept == [(0, "K", "user", "A?"), (1, "R", "assistant", "B?")]
    assert repair_conversations(turns.limit(0)).count() == 0
    assert repair_reports(turns.limit(0), turns.limit(0)).count() == 0
