"""Repaired conversations against a search through all edits, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from docweave.llm import conversations as C

SOUND = re.compile("(s?(ua)+)?")


def brute_repair(turns):
    """The cheapest edits by Dijkstra's search over (used turns, roles so far); ties by the edits' letters."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        # Only the last role and whether any stands before it matter.
        key = at, roles[-1:], len(roles) > 1
        if key in done:
            continue
        done.add(key)
        more = []
        for role in "ua":
            more.append((C.INSERT, "I", at, roles + role))
        if at < len(turns):
            kind = turns[at]
            more.append((C.DELETE, "D", at + 1, roles))
            if kind != "-":
                extra = C.TRUNCATED if kind.isupper() else 0
                more.append((extra, "K", at + 1, roles + kind.lower()))
                more += [(extra + C.REROLE, "R", at + 1, roles + role) for role in "ua"]
        for price, edit, to, now in more:
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(queue, (cost + price, edits + edit, to, now))


@pytest.mark.parametrize("seed", range(4))
def test_edits_equal_a_search_through_all(seed):
    pick = random.Random(seed)
    for _ in range(400):
        turns = "".join(pick.choices("suaxSUA-", k=pick.randrange(12)))
        assert C.repair_edits(turns) == brute_repair(turns), turns


def test_long_conversations_repair_in_little_memory():
    cost, edits = C.repair_edits("ua" * 50_000 + "u")
    assert (cost, len(edits)) == (3, 100_002)


def test_repair(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Yes"), (1, 4, "user", "Hi?"),
            (2, None, None, None), (2, 5, "user", " \t"), (3, 7, "tool", "Found it. \n"), (3, 8, "assistant", "Good!"),
            (None, 1, "user", "é."), (None, 1, "assistant", "ok.")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, cost int").repartition(4)
    found = {r[0]: tuple(r)[1:] for r in C.repair(frame).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    # Gaps, blank, duplicate, truncated, illegal, cost, edits and text.
    assert found == {
        1: (1, 0, 2, 1, 1, 11, "KKDKD", sha("system:Be kind.\nuser:Hi?\nassistant:Yes")),
        2: (0, 2, 0, 0, 1, 8, "DD", sha("")),
        3: (0, 0, 0, 0, 1, 3, "RK", sha("user:Found it. \n\nassistant:Good!")),
        # Equal turn numbers are taken by role, so the assistant comes first here.
        None: (0, 0, 0, 0, 0, 6, "IKKI", sha("user:\nassistant:ok.\nuser:é.\nassistant:"))}
    assert C.repair(frame.limit(0)).count() == 0
