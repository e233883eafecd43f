"""The secret scan and its guess costs.  All credentials are made up for the tests."""

from __future__ import annotations

import math
import random
from functools import cache

import pytest

from lotflow.llm.guess_cost import CHARACTER, DATES, REPEAT, STEPS, TURN, WALK, guess_cost, lowered, word_candidates, word_cost
from lotflow.llm.secret_spans import secret_spans

WORDS = {"horse": 3.1, "sun": 2.0, "rose": 2.4, "hors": 6.0, "ass": 1.5}


def _span_cost(span: str) -> float:
    """The cheapest reading of a string as one span."""
    low = lowered(span)
    costs = [len(span) * CHARACTER]
    if low in WORDS:
        costs.append(word_cost(span, WORDS[low]))
    costs += [cost for n, (pattern, cost) in DATES.items() if n == len(span) and pattern.fullmatch(span)]
    costs += [unit * CHARACTER + REPEAT for unit in range(1, min(9, len(span))) if all(a == b for a, b in zip(span, span[unit:]))]
    steps = [STEPS.get(low[i : i + 2]) for i in range(len(low) - 1)]
    if steps and all(steps):
        costs.append(WALK + TURN * sum(a != b for a, b in zip(steps, steps[1:])))
    return min(costs)


def test_cost_is_the_least_of_all_ways_to_cut():
    @cache
    def least(text: str) -> float:
        return min((_span_cost(text[:i]) + least(text[i:]) for i in range(1, len(text) + 1)), default=0.0)

    rng = random.Random(8)
    parts = ["horse", "Sun", "ROSE", "1999", "20240131", "31-12-2023", "aaaa", "xyxyx", "qwert", "zaq1", "x", "7", "é", "İ", "_"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randrange(5)))
        assert math.isclose(guess_cost(text, WORDS), least(text)), text
    assert guess_cost("a" * 20_000, {}) == 2.0


def test_word_candidates():
    assert sorted(word_candidates("aBcd-x1éab")) == ["abc", "abcd", "bcd", "éab"]


RANDOM = "k7#Vq9!tZ2x"
TEXTS = {
    1: f'login with password: "{RANDOM}" today',
    2: "the secret is probably known, the token is missing.",
    3: "API_KEY = 'abcdef' and token=abc and AKIA" + "Z9" * 8 + " AKIA123",
    4: "0" * 23 + " " + "0f" * 12 + "g",
    5: f"😀 Bearer {RANDOM}.",
    6: None,
    7: "",
    8: "pwd: qwertyuiop, passphrase: aaaaaaaaaaaa, passcode: 20240131",
    9: "secret=" + "xy" * 40_000,
    10: "secret:token:abcdefg",
    11: "probably missing known " * 40,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, "row") for i, x in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[0], (None, TEXTS[1], "row")], "doc_id int, text string, row string").repartition(3)


def test_secret_spans(docs):
    rows = secret_spans(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    found = {r.doc_id: [(s.kind, (TEXTS[r.doc_id or 1] or "")[s.start : s.end]) for s in r.spans] for r in rows}
    assert found == {
        1: [("guess", RANDOM)], None: [("guess", RANDOM)], 2: [],
        3: [("assign", "API_KEY = 'abcdef"), ("access", "AKIA" + "Z9" * 8)],
        4: [("hex", "0f" * 12)], 5: [("guess", RANDOM)], 6: [], 7: [], 8: [],
        9: [("assign", TEXTS[9])], 10: [("guess", "token:abcdefg")], 11: [],
    }
    costs = {r.doc_id: [s.cost for s in r.spans] for r in rows}
    assert costs[1] == [11.0] and costs[9] == [3.0] and costs[4] == [None]


def test_no_texts(docs):
    assert secret_spans(docs.where("false")).collect() == []
