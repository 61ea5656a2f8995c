"""Conversation repair against plain versions of its rules.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from lakeshore.llm import repair
from lakeshore.llm.stored import Scratch

SOUND = re.compile("(s?(ua)+)?")
ROLES = {"s": "system", "u": "user", "a": "assistant", "": "", "?": "tool"}


def cheapest_by_search(turns):
    """Dijkstra over (turns read, role initials so far), cheapest and then least edits first."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        state = (at, roles[-1:])
        if state in done or not (SOUND.fullmatch(roles) or SOUND.fullmatch(roles + "a") or SOUND.fullmatch(roles + "ua")):
            continue
        done.add(state)
        for role in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", at, roles + role))
        if at < len(turns):
            initial, cut_off = turns[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            if initial != "x":
                heapq.heappush(queue, (cost + 3 * cut_off, edits + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + 3 + 3 * cut_off, edits + "R", at + 1, roles + role))
    raise AssertionError("no repair")


def test_cheapest_edits_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(3000):
        turns = tuple((rng.choice("ssuuuaaax?") if rng.random() > 0.03 else "", rng.random() < 0.2) for _ in range(rng.randint(0, 9)))
        turns = tuple((i, c and i != "x") for i, c in turns)
        assert repair.cheapest_edits(turns) == cheapest_by_search(turns), turns


@pytest.mark.parametrize("initials", ["ua", "uu", "u", "aa"])
def test_long_conversations_take_time_in_proportion(initials):
    turns = tuple((i, False) for i in initials * 3000)
    cost, edits = repair.cheapest_edits(turns)
    assert len(edits) >= len(turns)
    assert cost == {"ua": 0, "uu": 9000, "u": 4500, "aa": 9000}[initials]


def report(spark, rows, every=None):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int, key string")
    found = repair.repair_report(turns, every or turns, Scratch(spark, "test"))
    return {r.conv_id: r.asDict() for r in found.collect()}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_edits_and_repaired_turns(spark):
    x = (0, "x")
    rows = [(1, 0, "system", "Be kind.", *x), (1, 1, "user", "Hello there!", *x), (1, 4, "assistant", "Hi.\n ", *x),
            (2, 0, "user", "One?", *x), (2, 1, "user", "One?", *x), (2, 2, "assistant", "cut", *x), (2, 3, "assistant", " \t\n", *x),
            (3, None, "user", None, *x), (3, None, None, None, *x),
            (4, 1, "user", "Why?", *x), (4, 0, "assistant", "Because.", *x)]
    every = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "conv_id long")
    found = report(spark, rows, every)
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    assert {k: tuple(v[n] for n in names) for k, v in found.items()} == {
        1: (2, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello there!", "assistant:Hi.\n ")),
        2: (0, 1, 1, 1, 2, 11, "KDKD", digest("user:One?", "assistant:cut")),
        3: (0, 2, 0, 0, 1, 8, "DD", digest("")),
        4: (0, 0, 0, 0, 0, 6, "IKKI", digest("user:", "assistant:Because.", "user:Why?", "assistant:")),
        5: (0, 0, 0, 0, 0, 0, "", digest(""))}


def test_no_conversations(spark):
    assert report(spark, []) == {}
