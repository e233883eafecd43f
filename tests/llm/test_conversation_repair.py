"""Conversation repair against an exhaustive search.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from lotflow.llm.conversation_repair import apply_repairs, cheapest_repair, plan_repairs, repaired_digests

SOUND = re.compile(r"(s?(ua)+)?")


def _exhaustive(rows):
    """Every edit in order of cost and letters until the roles are sound."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, edits, i, roles = heapq.heappop(waiting)
        if i == len(rows) and SOUND.fullmatch(roles):
            return cost, edits
        if not any(SOUND.fullmatch(roles + more) for more in ("", "a", "ua")):
            continue
        following = [(5, "I", i, r) for r in "ua"]
        if i < len(rows):
            initial, fault = rows[i]
            following.append((2, "D", i + 1, ""))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                following += [(extra, "K", i + 1, initial or "?"), *((1 + extra, "R", i + 1, r) for r in "ua")]
        for extra, letter, at, role in following:
            heapq.heappush(waiting, (cost + extra, edits + letter, at, roles + role))


def test_search_finds_the_first_of_the_cheapest_repairs():
    rng = random.Random(4)
    for _ in range(400):
        rows = [(rng.choice(["s", "u", "a", "u", "a", ""]), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(6))]
        assert cheapest_repair(rows) == _exhaustive(rows), rows


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Yes?"),
    (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 9, "user", "Two."), (2, None, "assistant", " \n"),
    (3, 0, "user", "no end"), (4, 0, None, "Who?"), (4, 1, "tool", None), (5, 0, "user", ""), (6, 0, "assistant", "A." * 50_000),
    (None, 0, "user", "Lost."),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*t, "x", i) for i, t in enumerate(TURNS)], "conv_id int, turn int, role string, text string, planned string, edits int").repartition(3)


def test_plans_and_repaired_turns(turns):
    plans = plan_repairs(turns)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 0, 2, 5, "DKDR"),
        3: (0, 0, 0, 1, 0, 2, "D"),
        4: (0, 1, 0, 0, 1, 4, "DD"),
        5: (0, 1, 0, 0, 0, 2, "D"),
        6: (0, 0, 0, 0, 0, 2, "D"),
    }
    repaired = apply_repairs(turns, plans)
    rows = sorted(tuple(r) for r in repaired.collect())
    assert rows == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Yes?"),
        (2, 0, "user", "One."), (2, 1, "assistant", "Two."),
    ]
    digests = {r.conv_id: r.sha256 for r in repaired_digests(repaired).collect()}
    assert digests[2] == hashlib.sha256(b"user:One.\nassistant:Two.").hexdigest() and set(digests) == {1, 2}


def test_planned_turns_are_inserted(spark):
    turns = spark.createDataFrame([(1, 0, "user", "One."), (1, 1, "user", "Two."), (2, 0, "assistant", "Three.")], "conv_id long, turn long, role string, text string")
    plans = spark.createDataFrame([(1, "KIKI"), (2, "IK")], "conv_id long, edits string")
    got = sorted(tuple(r) for r in apply_repairs(turns, plans).collect())
    assert got == [(1, 0, "user", "One."), (1, 1, "assistant", ""), (1, 2, "user", "Two."), (1, 3, "assistant", ""), (2, 0, "user", ""), (2, 1, "assistant", "Three.")]


def test_no_turns(turns):
    none = turns.where("false")
    assert plan_repairs(none).collect() == [] and apply_repairs(none, plan_repairs(none)).collect() == []
