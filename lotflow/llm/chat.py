"""Conversations as training text with a loss mask.

A turn becomes ``<turn>role``, a line feed, its text, ``</turn>`` and a line
feed.  A backslash before a character means that character itself; it stands
before every backslash and ``<`` of a text or role, and before a role's line
feeds, so no text can open or close a turn.  The loss mask covers the texts of
the assistant.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from lotflow.llm.words import slices, text_bytes

OPEN, MIDDLE, CLOSE = (np.frombuffer(x, np.uint8) for x in (b"<turn>", b"\n", b"</turn>\n"))
TURN = re.compile(rb"<turn>((?:[^\\\n]|\\.)*)\n((?:[^\\<]+|\\.)*)</turn>\n", re.DOTALL)
ESCAPED = re.compile(rb"\\(.)", re.DOTALL)
#: Characters of a role or text that decide which task formats a row; all rows are sorted by the whole of both.
KEY_CHARS = 32
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _escape_set(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


TEXT_ESCAPES, ROLE_ESCAPES = _escape_set(b"\\<"), _escape_set(b"\\<\n")


class _Column:
    """One column's bytes and the lengths that its values have once escaped."""

    def __init__(self, column: pa.Array, escapes: np.ndarray):
        self.data, self.at = text_bytes(column)
        self.escaped = escapes[self.data]
        self.extra = np.concatenate([[0], np.cumsum(self.escaped)])
        self.lengths = np.diff(self.at) + np.diff(self.extra[self.at])

    def copy(self, out: np.ndarray, begin: np.ndarray) -> None:
        """Scatter value i to ``out`` from begin[i] on."""
        place = np.arange(len(self.data)) + self.extra[1:] + np.repeat(begin - self.at[:-1] - self.extra[self.at[:-1]], np.diff(self.at))
        out[place] = self.data
        out[place[self.escaped] - 1] = ord("\\")


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, piece = TaskContext.get().partitionId(), 0
    for batch in slices(batches):
        roles, texts = _Column(batch.column("role"), ROLE_ESCAPES), _Column(batch.column("text"), TEXT_ESCAPES)
        total = len(OPEN) + roles.lengths + len(MIDDLE) + texts.lengths + len(CLOSE)
        begin = np.concatenate([[0], np.cumsum(total)])
        out = np.empty(begin[-1], np.uint8)
        at = begin[:-1]
        for constant, start in ((OPEN, at), (MIDDLE, at + len(OPEN) + roles.lengths), (CLOSE, begin[1:] - len(CLOSE))):
            out[start[:, None] + np.arange(len(constant))] = constant
        roles.copy(out, at + len(OPEN))
        text_at = at + len(OPEN) + roles.lengths + len(MIDDLE)
        texts.copy(out, text_at)

        ids = batch.column("conv_id").to_numpy(zero_copy_only=False)
        first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        edges = np.append(first, len(ids))
        owner = np.repeat(np.arange(len(first)), np.diff(edges))
        speaks = np.flatnonzero(np.array(batch.column("role").to_pylist(), object) == "assistant")
        start = (text_at - begin[first][owner])[speaks]
        spans = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(start + texts.lengths[speaks], pa.int32())], ["start", "end"])
        masks = pa.ListArray.from_arrays(pa.array(np.searchsorted(speaks, edges), pa.int32()), spans).cast(SPANS)
        formatted = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(begin[edges].astype(np.int32)), pa.py_buffer(out)])
        yield pa.RecordBatch.from_pydict({
            "conv_id": pa.array(ids[first], pa.int64()), "part": pa.array(np.full(len(first), part), pa.int32()), "piece": pa.array(piece + np.arange(len(first)), pa.int64()),
            "n_turns": pa.array(np.diff(edges), pa.int64()), "formatted": formatted, "loss": masks,
        })
        piece += len(first)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training.

    ``turns`` has ``conv_id`` (integer), ``turn``, ``role`` and ``text``.  A
    conversation's rows go by turn, then role, then text, nulls first; repeated
    rows stay.  A null role or text is empty.  Rows without a conv_id are left
    out, as nothing says what they belong to.

    Returns ``conv_id``, ``part``, ``piece``, ``n_turns``, ``formatted`` and
    ``loss``: the spans of ``formatted`` under the loss mask, in UTF-8 bytes,
    the end excluded.  Conversations are dealt out by turn, so a long one comes
    in several rows; put together by part and piece they are the whole text.
    """
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    order = ["conv_id", "turn", "role", "text"]
    # Spark gathers a sample of the range keys on the driver, so they hold only the beginnings of texts.
    ranges = ["conv_id", "turn", *(F.substring(c, 1, KEY_CHARS) for c in ("role", "text"))]
    return rows.repartitionByRange(*ranges).sortWithinPartitions(*order).mapInArrow(_format, "conv_id long, part int, piece long, n_turns long, formatted string, loss array<struct<start: int, end: int>>")


def _plain(value: bytes) -> bytes:
    return ESCAPED.sub(rb"\1", value)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, turns, loss, counts = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

    def row() -> pa.RecordBatch:
        values = (current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])
        return pa.RecordBatch.from_pydict({n: [v] for n, v in zip(("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"), values)})

    for batch in batches:
        for conversation, formatted, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
            if conversation != current:
                if current is not None:
                    yield row()
                current, turns, loss, counts = conversation, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            data = formatted.encode()
            counts[2] += len(formatted)
            for role, text in TURN.findall(data):
                turns.update(_plain(role) + b"\n" + _plain(text) + b"\n")
                counts[0] += 1
            for span in spans:
                text = _plain(data[span["start"] : span["end"]])
                loss.update(text)
                counts[1] += len(text.decode())
    if current is not None:
        yield row()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and give a digest of each, to prove that nothing was lost.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of each turn's role and
    text, with a line feed after either), ``loss_chars`` and ``loss_sha256`` (of
    the text under the loss mask) and ``formatted_chars``.  A conversation's
    pieces stream through one task; none is held longer than its turn.
    """
    pieces = formatted.select("conv_id", "part", "piece", "formatted", "loss")
    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
    return ordered.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
