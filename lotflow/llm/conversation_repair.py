"""Cheapest repairs of conversations that lost, repeated or mislabelled turns.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in pairs.  Four edits, each named by a letter, make one:

K  keep a row                        costs 0
R  set its role to user or assistant costs 1
D  delete it                         costs 2; blank and duplicate rows must go
I  insert an empty turn              costs 5

A truncated row that stays costs 5 more.  Of the cheapest repairs, the one whose
letters come first in the alphabet is taken.

Rows stream through tasks in the order of their conversation.  The search for a
repair needs a few bytes for each row, and applying it one row at a time, so a
conversation may be longer than a task's memory.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: What a repair has written so far: nothing, a system turn, or a turn of the user or assistant last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = 4
COMPLETE = (EMPTY, ASSISTANT)
#: The user's or assistant's turn that may follow each state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND_PAIRS = ("su", "ua", "au")
FAULTS = ("blank", "duplicate", "truncated")


def _row_edits(state: int, role: str, fault: str) -> list[tuple[str, int, int]]:
    """The edits of one row that may follow ``state``: letter, cost and next state, in order of letters."""
    edits = [("D", DELETE, state)]
    if fault in ("blank", "duplicate"):
        return edits
    extra = TRUNCATED if fault == "truncated" else 0
    own = INITIALS.get(role)
    if own == NEXT[state] or (own == SYSTEM and state == EMPTY):
        edits.append(("K", extra, own))
    return [*edits, ("R", REROLE + extra, NEXT[state])]


#: All edits by state, role initial and fault; the search looks them up for every row.
EDITS = {(role, fault): [_row_edits(s, role, fault) for s in range(STATES)] for role in (*INITIALS, "") for fault in (*FAULTS, "")}


def _suffix_bounds(rows: list[tuple[str, str]]) -> array:
    """The least that the rows from i on can cost in each state, at ``STATES * i + state``."""
    bounds = array("q", bytes(8 * STATES * (len(rows) + 1)))
    after = [0 if s in COMPLETE else INSERT * (2 if s == SYSTEM else 1) for s in range(STATES)]
    bounds[-STATES:] = array("q", after)
    for i in range(len(rows) - 1, -1, -1):
        here = [min(cost + after[state] for _, cost, state in edits) for edits in EDITS[rows[i]]]
        # Up to two turns are worth inserting before a row.
        for _ in range(2):
            here = [min(here[s], INSERT + here[NEXT[s]]) for s in range(STATES)]
        bounds[STATES * i : STATES * i + STATES] = array("q", here)
        after = here
    return bounds


def cheapest_repair(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best repair of rows given as (role initial or "", fault or "").

    Depth-first branch and bound: prefixes of repairs wait on a stack, those
    with the first letters on top.  A prefix is dropped if its cost and the
    bound on the rest exceed the best repair known, or if an earlier prefix
    reached the same row and state at no higher cost: that one's letters come
    first.  When the stack is empty, the best repair is proved.
    """
    bounds = _suffix_bounds(rows)
    best, letters = bounds[EMPTY], None
    reached = array("q", [-1]) * len(bounds)
    stack = [(0, EMPTY, 0, None)]
    while stack:
        i, state, cost, path = stack.pop()
        node = STATES * i + state
        if cost + bounds[node] > best or 0 <= reached[node] <= cost:
            continue
        reached[node] = cost
        if i == len(rows) and state in COMPLETE and (letters is None or cost < best):
            best, letters = cost, path
        stack_next = [] if i == len(rows) else [(i + 1, s, cost + c, (letter, path)) for letter, c, s in EDITS[rows[i]][state]]
        stack_next.append((i, NEXT[state], cost + INSERT, ("I", path)))
        stack.extend(sorted(stack_next, key=lambda x: x[3][0], reverse=True))
    found = []
    while letters:
        letter, letters = letters
        found.append(letter)
    return best, "".join(reversed(found))


def _ordered(turns: DataFrame) -> DataFrame:
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("planned").asc_nulls_last(), F.col("turn").asc_nulls_first(), "role", "text")


def _rows(turns: DataFrame) -> DataFrame:
    """The columns that a repair needs, with empty strings for nulls."""
    texts = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *texts)


class _Conversation:
    """What a repair needs to know of a conversation, gathered row by row."""

    def __init__(self) -> None:
        self.rows: list[tuple[str, str]] = []
        self.seen: set[bytes] = set()
        self.faults = dict.fromkeys(FAULTS, 0)
        self.first = self.last = self.initial = None
        self.turns = self.illegal = 0

    def add(self, turn: int | None, initial: str, key: bytes, blank: bool, truncated: bool) -> None:
        fault = "blank" if blank else "duplicate" if key in self.seen else "truncated" if truncated else ""
        self.seen.add(key)
        if fault:
            self.faults[fault] += 1
        if self.rows and self.initial + initial not in SOUND_PAIRS:
            self.illegal += 1
        self.initial = initial
        self.rows.append((initial if initial in INITIALS else "", fault))
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1

    def plan(self) -> dict:
        cost, edits = cheapest_repair(self.rows)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "edits": edits}


PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, conversation = None, _Conversation()
    for batch in batches:
        done = []
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != current:
                if current is not None:
                    done.append({"conv_id": current, **conversation.plan()})
                current, conversation = conv_id, _Conversation()
            conversation.add(*row)
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if current is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": current, **conversation.plan()}])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the edits that repair it at the least cost.

    ``turns`` has ``conv_id`` (integer), ``turn`` (integer), ``role`` and
    ``text``.  A conversation's rows go by turn, nulls first, then by role and
    text.  A null role or text is empty; rows without a conv_id are left out.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first
    and the last; the rows that are ``blank``, else ``duplicate`` (role and text
    of an earlier row), else ``truncated`` (no full stop, exclamation or
    question mark at the end); ``illegal``, the neighbouring rows whose roles
    can't follow each other; the repair's ``cost`` and its ``edits``.
    """
    visible = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    key = F.unhex(F.md5(F.concat_ws(":", F.char_length("role"), "role", "text")))
    rows = _ordered(_rows(turns).withColumn("planned", F.lit(None).cast("string"))).select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), key.alias("key"),
        (visible == "").alias("blank"), (~F.substring(visible, -1, 1).isin(".", "!", "?")).alias("truncated"),
    )
    return rows.mapInArrow(_plans, PLAN)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits, state, place = iter(""), EMPTY, 0
    for batch in batches:
        out = []

        def write(conv_id: int, role: str, text: str) -> None:
            nonlocal place
            out.append((conv_id, place, role, text))
            place += 1

        def inserted(conv_id: int) -> str:
            """Write the turns to insert here; the letter after them belongs to a row, or is empty at the end."""
            nonlocal state
            while (letter := next(edits, "")) == "I":
                state = NEXT[state]
                write(conv_id, ROLES[state], "")
            return letter

        for conv_id, planned, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "planned", "role", "text"))):
            if planned is not None:
                # The first letters up to a row's own are read when the row before is done.
                edits, state, place = iter(planned), EMPTY, 0
                letter = inserted(conv_id)
                continue
            if letter != "D":
                state = INITIALS[role[0]] if letter == "K" else NEXT[state]
                write(conv_id, role if letter == "K" else ROLES[state], text)
            letter = inserted(conv_id)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["conv_id", "turn", "role", "text"])


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (counted from 0), ``role`` and ``text``.

    ``plans`` is what ``plan_repairs`` returns for ``turns``.  A conversation's
    plan travels ahead of its rows in the same sorted partition.  Its turns
    leave in order, one after the other, in one partition.
    """
    ahead = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.col("edits").alias("planned"))
    rows = _rows(turns).withColumn("planned", F.lit(None).cast("string"))
    return _ordered(ahead.unionByName(rows)).mapInArrow(_apply, "conv_id long, turn long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["conv_id", "sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """A SHA-256 digest of the lines ``role:text`` of each conversation, as ``apply_repairs`` hands them on."""
    return repaired.select("conv_id", "turn", "role", "text").mapInArrow(_digests, "conv_id long, sha256 string")
