"""Words of Arrow text columns as numpy arrays, without a Python object per word.

Everything works on the bytes of a column's data buffer.  Callers cut large
batches with ``slices`` first, so the arrays stay a few megabytes long however
many rows Spark puts into a batch; only a single text longer than that makes
them longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Bytes that end a word: the space and the control characters tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Byte spans of the words of some texts; the words of text i are rows first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled one-to-one, so that any of its bits can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _letters() -> np.ndarray:
    codes = np.arange(256)
    lowered = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return mixed((lowered + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


#: A random 64-bit value for each byte; A to Z have those of a to z.
LETTERS = _letters()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets of the texts in them.  A null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64) if len(at) else np.zeros(1, np.int64)
    full = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return full[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces whose texts hold about ``size`` bytes at most, or a single text."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def word_spans(data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray = SPACES) -> Words:
    """Longest runs of bytes that don't end a word; no run crosses from one text into the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~ends_word[data]
    body = inside[1:-1]
    begins, stops = body & ~inside[:-2], body & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = body[edges]
    stops[edges - 1] = body[edges - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(stops) + 1, np.searchsorted(start, offsets))


def _powers(base: int, n: int) -> np.ndarray:
    table = _POWERS[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    _POWERS[base] = table
    return table[:n]


def span_hashes(values: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """A 64-bit hash of each span of an array of random 64-bit values, the same wherever the span stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return mixed((sums[end] - sums[start]) * _powers(_INVERSE, len(values) + 1)[start])


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word that doesn't tell A-Z from a-z."""
    return span_hashes(LETTERS[data], words.start, words.end)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's runs begin.

    A text of fewer words, but not none, has one run of all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    begin = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], runs)
    left = np.minimum(np.repeat(first[1:], runs) - begin, size)
    out = np.zeros(len(begin), np.uint64)
    for k in range(size):
        there = left > k
        word = hashes[np.minimum(begin + k, max(len(hashes) - 1, 0))]
        out = np.where(there, (out ^ word) * np.uint64(_BASE) + np.uint64(k + 1), out)
    return mixed(out), at


def distinct_per_text(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, and where each text's values begin."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((values, owner)) if len(at) > 2 else np.argsort(values)
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(at)))
