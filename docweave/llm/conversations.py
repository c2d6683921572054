"""Repair of chat transcripts whose turns are missing, repeated, cut short or out of order.

The cheapest edits that make the roles a sound conversation come from costs
worked out backwards: what the remaining turns cost from each state of the
conversation.  These cost vectors are stored only at about every square root
of the turns; walking forwards, each block between two of them is worked out
again and the first tight edit in ASCII order is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
_SPACES = " \t\n\x0b\x0c\r"
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.  Roles alternate from the user on.
_NEXT = (2, 2, 3, 2)
_ROLE = ("user", "user", "assistant", "user")
_NEVER = 1 << 40


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


_END = _with_inserts([0, _NEVER, _NEVER, 0])


@cache
def _choices(kind: str, state: int) -> tuple[tuple[int, int, str], ...]:
    """``(cost, next state, initial)`` of the edits that use up a turn of this kind, by initial.

    A kind is the role's initial, in upper case if the turn is truncated, or ``-`` for a turn that must go.
    """
    found = [(DELETE, state, "D")]
    if kind != "-":
        more = TRUNCATED if kind.isupper() else 0
        if state == 0 and kind in "sS":
            found.append((more, 1, "K"))
        elif kind.lower() == _ROLE[state][0]:
            found.append((more, _NEXT[state], "K"))
        found.append((more + REROLE, _NEXT[state], "R"))
    return tuple(found)


@cache
def _before(kind: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The costs before a turn from those after it: the least one, and what each state's is above it."""
    own = _with_inserts([min(cost + after[to] for cost, to, _ in _choices(kind, state)) for state in range(4)])
    return min(own), tuple(cost - min(own) for cost in own)


def repair_edits(kinds: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits (Delete, Insert, Keep, Rerole) for turns of these ``kinds``; ties ASCII-least."""
    size = isqrt(len(kinds)) + 1
    stored, vector, total = {}, _END, 0
    for at in range(len(kinds) - 1, -1, -1):
        if (at + 1) % size == 0 or at + 1 == len(kinds):
            stored[at + 1] = vector
        least, vector = _before(kinds[at], vector)
        total += least
    edits, state = [], 0
    total += vector[0]
    for first in range(0, len(kinds), size):
        last = min(first + size, len(kinds))
        block = [(0, stored[last])]
        for at in range(last - 1, first - 1, -1):
            block.append(_before(kinds[at], block[-1][1]))
        block.reverse()
        for at in range(first, last):
            (least, costs), after = block[at - first], block[at - first + 1][1]
            while True:
                tight = {initial: to for cost, to, initial in _choices(kinds[at], state) if cost + after[to] == least + costs[state]}
                if "D" in tight or costs[state] != INSERT + costs[_NEXT[state]]:
                    break
                edits.append("I")
                state = _NEXT[state]
            edits.append(min(tight))
            state = tight[min(tight)]
    while _END[state]:
        edits.append("I")
        state = _NEXT[state]
    return total, "".join(edits)


def repaired_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[str]:
    """``role:text`` of each turn that the edits of ``audit`` leave or insert."""
    state = 0
    for edit in audit:
        role, text = (_ROLE[state], "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K" and state == 0 and role[:1] == "s":
            state = 1
        else:
            role = role if edit == "K" else _ROLE[state]
            state = _NEXT[state]
        yield f"{role}:{text}"


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str | None, Iterator[tuple]]]:
    """Each conversation with an iterator over its rows, which must be used up before the next one."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    held = next(rows, None)

    def own(conv_id: str | None) -> Iterator[tuple]:
        nonlocal held
        while held is not None and held[0] == conv_id:
            yield held[1:]
            held = next(rows, None)

    while held is not None:
        turns = own(held[0])
        yield held[0], turns
        for _ in turns:
            pass


def _audited(turns: Iterator[tuple]) -> tuple:
    """Gaps, faults, illegal neighbours, cost and edits from ``(turn, role, same, initial, fault, later)`` in order.

    ``later`` marks the repeat of an earlier turn's words; repeats within one turn are neighbours.
    """
    numbers, low, high = 0, None, None
    faults, illegal, kinds, before = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, [], None
    for turn, role, same, initial, fault, later in turns:
        if turn is not None and turn != high:
            numbers, low, high = numbers + 1, turn if low is None else low, turn
        if before and before[0] + initial not in ("su", "ua", "au"):
            illegal += 1
        if fault != "blank" and (later or before and before[1:] == (turn, role, same)):
            fault = "duplicate"
        before = initial, turn, role, same
        if fault:
            faults[fault] += 1
        plain = initial if initial in ("s", "u", "a") else "x"
        kinds.append("-" if fault in ("blank", "duplicate") else plain.upper() if fault else plain)
    cost, edits = repair_edits("".join(kinds))
    return high - low + 1 - numbers if numbers else 0, *faults.values(), illegal, cost, edits


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, size)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_AUDIT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string())])
_REPAIRED = _AUDIT.append(pa.field("repaired_sha256", pa.string()))


def _audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(((conv_id, *_audited(turns)) for conv_id, turns in _groups(batches)), _AUDIT)


def _hash(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hashed() -> Iterator[tuple]:
        for conv_id, rows in _groups(batches):
            *_, found = next(rows)
            digest, between = hashlib.sha256(), b""
            for turn in repaired_turns(found["audit"], ((role, text) for role, text, _ in rows)):
                digest.update(between + turn.encode())
                between = b"\n"
            yield conv_id, *found.values(), digest.hexdigest()

    return _batches(hashed(), _REPAIRED)


def repair(conversations: DataFrame) -> DataFrame:
    """Per conversation of ``conv_id, turn, role, text``: its faults, the cheapest repair and the repaired text's SHA-256.

    A turn's first fault counts: blank, a repeat of an earlier turn's role
    and text, or truncated (no ``.!?`` at its end).  Blank and repeated turns
    must go.  The repaired roles are nothing, or an optional system turn and
    then user and assistant by turns.  Turns are taken in order, null numbers
    first and equal ones by role; null roles and texts are one space.
    Repeated rows are repeats, null ids form one conversation, and an empty
    table gives no rows.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    don't follow each other.  A conversation's texts are only streamed
    through the task that hashes them; finding its edits holds one letter a
    turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"),
                                F.xxhash64(role, text).alias("same"), text.alias("text"))
    order = ["turn", "role", "same"]
    last = F.right(F.rtrim(F.col("text"), F.lit(_SPACES)), F.lit(1))
    fault = F.when(last == "", "blank").when(~last.isin(*".!?"), "truncated")
    short = rows.select("conv_id", *order, F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    repeated = short.groupBy("conv_id", "same").agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first")).where("n > 1")
    repeated = repeated.select(F.col("conv_id").alias("_conv"), F.col("same").alias("_same"), "first")
    known = short.join(repeated, short.conv_id.eqNullSafe(repeated._conv) & (short.same == repeated._same), "left").select(
        *short.columns, F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("later"))
    audits = known.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(
        _audit, f"conv_id long, {' long, '.join(_COUNTS)} long, audit string")
    # The edits of a conversation come before its texts.
    found = audits.select("conv_id", F.struct(*_COUNTS, "audit").alias("found"))
    both = rows.unionByName(found, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("found").isNull(), *order)
    return both.select("conv_id", "role", "text", "found").mapInArrow(
        _hash, f"conv_id long, {' long, '.join(_COUNTS)} long, audit string, repaired_sha256 string")
