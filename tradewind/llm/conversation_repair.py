"""Repairs conversations so that an optional system turn is followed by user and assistant in turn.

Every turn is kept, given another role or deleted, and empty turns can be inserted. A
depth-first branch-and-bound search finds the cheapest edits. It works on an explicit
stack. A lower bound on what the remaining turns cost, the best repair found so far and
a table of the best way to each (turn, last role) cut off all worse beginnings, until
nothing is left that could still improve the result.

Long conversations are searched a segment at a time, with the cheapest way to each last
role carried along. Edits are given out as soon as all these ways agree on them, so a task
holds a few turns and not a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# The role that must follow each last role; a conversation starts with none.
NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}
FOLLOWS = {"su", "ua", "au"}
# Last roles with which a conversation may end.
COMPLETE = ("", "a")
# From any last role the rest costs at most this much more than from another: a system
# turn deleted instead of kept, and one turn inserted.
ROLE_ADVANTAGE = DELETE_COST + INSERT_COST
SEGMENT = 32
OUT_ROWS = 4096
# Code of a turn that must go.
UNUSABLE = "x"

Way = tuple[str, int, str]  # last role, cost, edits


def turn_code(role: str, fault: str | None) -> str:
    """A turn as the search sees it: its role's initial (``o``: any other), in upper case if truncated."""
    if fault in ("blank", "duplicate"):
        return UNUSABLE
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return initial.upper() if fault == "truncated" else initial


def least_cost(code: str) -> int:
    """What a turn costs at least, whatever comes before it."""
    if code == UNUSABLE:
        return DELETE_COST
    return min(DELETE_COST, TRUNCATED_COST * code.isupper() + REROLE_COST * (code in "oO"))


def edits_of(code: str, last: str) -> Iterator[Way]:
    """(next last role, cost, edit) of everything that can be done with a turn."""
    if code != UNUSABLE:
        role, extra = code.lower(), TRUNCATED_COST * code.isupper()
        if role == NEXT_ROLE[last] or role == "s" and last == "":
            yield role, extra, KEEP
        yield NEXT_ROLE[last], REROLE_COST + extra, REROLE
    yield last, DELETE_COST, DELETE


@lru_cache(maxsize=1 << 14)
def cheapest(codes: str, starts: tuple[Way, ...], final: bool) -> tuple[Way, ...]:
    """The cheapest way through the turns to each last role, equal costs by the least edits in ASCII order.

    With ``final`` only the one best way that completes the conversation is returned.
    Of two ways to one place with equal costs, neither can be the beginning of the other,
    so the lesser stays the lesser whatever follows.
    """
    rest = [0] * (len(codes) + 1)
    for i in range(len(codes) - 1, -1, -1):
        rest[i] = rest[i + 1] + least_cost(codes[i])
    seen: dict[tuple[int, str], tuple[int, str]] = {}
    bound = None
    stack = [(0, *way) for way in sorted(starts, key=lambda w: (-w[1], w[2]))]
    while stack:
        i, last, cost, edits = stack.pop()
        if bound is not None and cost + rest[i] > bound:
            continue
        if (i, last) in seen and seen[i, last] <= (cost, edits):
            continue
        seen[i, last] = cost, edits
        if i == len(codes) and (not final or last in COMPLETE):
            reached = cost if final else cost + ROLE_ADVANTAGE
            bound = reached if bound is None else min(bound, reached)
        following = [(i, NEXT_ROLE[last], cost + INSERT_COST, edits + INSERT)]
        if i < len(codes):
            following += [(i + 1, role, cost + more, edits + edit) for role, more, edit in edits_of(codes[i], last)]
        # the cheapest comes off the stack first, so a good bound is found early
        stack.extend(sorted(following, key=lambda node: (-node[2], node[0])))
    ways = [(last, *seen[len(codes), last]) for last in NEXT_ROLE if (len(codes), last) in seen]
    if final:
        ways = [min((w for w in ways if w[0] in COMPLETE), key=lambda w: w[1:])]
    return tuple(ways)


def edited(turns: Iterable[dict]) -> Iterator[dict]:
    """One conversation's turns with their edits, in order."""
    turns, waiting = iter(turns), deque()
    ways: tuple[Way, ...] = (("", 0, ""),)
    last, step = "", 0
    segment = list(islice(turns, SEGMENT))
    while segment:
        following = list(islice(turns, SEGMENT))
        codes = "".join(turn_code(t["role"], t["fault"]) for t in segment)
        ways = cheapest(codes, ways, not following)
        waiting.extend(segment)
        agreed = commonprefix([edits for _, _, edits in ways])
        for edit in agreed:
            turn = {"turn": None, "old_role": None, "fault": None, "text": ""}
            if edit != INSERT:
                turn = waiting.popleft()
                turn["old_role"] = turn["role"]
            role = turn["old_role"]
            if edit in (REROLE, INSERT):
                role = ROLE_NAMES[NEXT_ROLE[last]]
            if edit != DELETE:
                last = role[:1]
            yield {**turn, "conv_id": segment[0]["conv_id"], "step": step, "edit": edit, "role": role}
            step += 1
        least = min(cost for _, cost, _ in ways)
        ways = tuple((role, cost - least, edits[len(agreed):]) for role, cost, edits in ways)
        segment = following


def report(conv_id: object, edits: Iterable[dict]) -> dict:
    """Counts of one conversation's faults, and its repair as edits and a digest."""
    found = {"blank": 0, "duplicate": 0, "truncated": 0}
    digest, audit = hashlib.sha256(), []
    cost = illegal = distinct = 0
    before = first = last = None
    lines = 0
    for e in edits:
        audit.append(e["edit"])
        cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[e["edit"]]
        if e["edit"] != INSERT:
            if e["fault"]:
                found[e["fault"]] += 1
            cost += TRUNCATED_COST * (e["fault"] == "truncated" and e["edit"] != DELETE)
            illegal += before is not None and before + e["old_role"][:1] not in FOLLOWS
            before = e["old_role"][:1]
            if e["turn"] is not None:
                distinct += e["turn"] != last
                first, last = (e["turn"] if first is None else first), e["turn"]
        if e["edit"] != DELETE:
            digest.update((f"\n{e['role']}:{e['text']}" if lines else f"{e['role']}:{e['text']}").encode("utf-8", "surrogatepass"))
            lines += 1
    gaps = 0 if first is None else last - first + 1 - distinct
    return {"conv_id": conv_id, "gaps": gaps, **found, "illegal": illegal, "cost": cost,
            "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"])


def _in_batches(rows: Iterator[dict], schema: StructType) -> Iterator[pa.RecordBatch]:
    arrow = to_arrow_schema(schema)
    while part := list(islice(rows, OUT_ROWS)):
        yield pa.RecordBatch.from_pylist(part, schema=arrow)


def judged_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation together and in order, with the first ``fault`` of each.

    A turn is ``blank`` without any visible character, a ``duplicate`` if an earlier one
    has its role and text, and ``truncated`` if it doesn't end with ``.``, ``!`` or ``?``.
    """
    order = F.col("turn").asc_nulls_first()
    core = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(order)) > 1
    fault = (
        F.when(core == "", "blank").when(earlier, "duplicate")
        .when(~F.substring(core, -1, 1).isin(".", "!", "?"), "truncated")
    )
    empty = F.lit("")
    return (
        turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
        # one shuffle serves the search for duplicates and the repair
        .repartition("conv_id").withColumn("fault", fault)
        .sortWithinPartitions("conv_id", order, "role", "text")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, step, edit, turn, fault, old_role, role, text): the edits that repair each conversation, in order.

    ``turns`` is (conv_id, turn, role, text). ``edit`` is K (kept), R (given the role in
    ``role``), D (deleted) or I (inserted, with an empty text); the repaired conversation is all
    rows but the deleted ones. A missing turn number comes first, equal ones follow role and text.
    Null roles and texts count as empty, a null ``conv_id`` is a conversation of its own, and
    repeated rows are duplicates. An empty table gives no rows. The rows of a conversation come
    together and in order.
    """
    judged = judged_turns(turns)
    schema = StructType([judged.schema["conv_id"]]).add("step", "long").add("edit", "string")
    schema = schema.add(judged.schema["turn"]).add("fault", "string").add("old_role", "string").add("role", "string").add("text", "string")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((row for _, rows in _by_conversation(batches) for row in edited(rows)), schema)

    return judged.mapInArrow(repair, schema)


def repair_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: its faults, and its repair in short.

    (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256): missing
    turn numbers, turns by their first fault, neighbouring roles that may not follow each other,
    the cost and initials of the edits, and the SHA-256 of the repaired ``role:text`` lines.
    A conversation without turns has zeros, no edits and the digest of an empty text.
    """
    edits = repair_conversations(turns)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = StructType([edits.schema["conv_id"]])
    for name in counts:
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((report(conv_id, rows) for conv_id, rows in _by_conversation(batches)), schema)

    reports = edits.mapInArrow(summarise, schema).withColumnRenamed("conv_id", "_id")
    nothing = {**{name: F.lit(0) for name in counts}, "audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(b""), 256)}
    return (
        conversations.select("conv_id").distinct().join(reports, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
        .select("conv_id", *[F.coalesce(name, other).alias(name) for name, other in nothing.items()])
    )
