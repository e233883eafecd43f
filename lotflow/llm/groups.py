"""Groups of rows in sorted partitions, streamed in few large pieces instead of one call a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Rows that are gathered before complete groups are handed out.
GATHER_ROWS = 20_000
GATHER_BYTES = 32 << 20


def _changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions at which a new group begins, without the first."""
    new = np.zeros(max(table.num_rows - 1, 0), bool)
    for key in keys:
        values = table.column(key).to_numpy()
        new |= values[1:] != values[:-1]
    return np.flatnonzero(new) + 1


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str], most: int = GATHER_BYTES) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups of rows that are equal in the integer columns ``keys``.

    The rows must come sorted by them.  Yields tables of some whole groups, and
    the positions at which each group begins, followed by the number of rows.
    A table holds about ``most`` bytes, or a single larger group.
    """
    held: list[pa.RecordBatch] = []
    rows = size = 0
    for batch in batches:
        held.append(batch)
        rows, size = rows + batch.num_rows, size + batch.nbytes
        if rows >= GATHER_ROWS or size >= most:
            table = pa.Table.from_batches(held).combine_chunks()
            starts = _changes(table, keys)
            if len(starts):
                yield table.slice(0, starts[-1]), np.concatenate([[0], starts])
                table = table.slice(starts[-1])
            held, rows, size = table.to_batches(), 0, 0
    if held and sum(x.num_rows for x in held):
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.concatenate([[0], _changes(table, keys), [table.num_rows]])
