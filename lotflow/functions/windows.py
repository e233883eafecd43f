"""Per-symbol session windows.

A symbol's sessions are its rows in trade_date order.  Windows always count
sessions, never calendar days.  Every window here is partitioned by symbol on
tables that hold at most one row per (symbol, session), so a partition's size
is bounded by the length of the calendar, not by trading activity.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from lotflow.session import stored


def by_symbol(order: str = "trade_date", key: str = "symbol") -> WindowSpec:
    """Rows of one symbol in session order."""
    return Window.partitionBy(key).orderBy(order)


def frame(lo: int, hi: int, order: str = "trade_date", key: str = "symbol") -> WindowSpec:
    """A row frame ``[lo, hi]`` around the current session of a symbol."""
    return by_symbol(order, key).rowsBetween(lo, hi)


def roll(fn, col: str | Column, n: int, order: str = "trade_date", key: str = "symbol") -> Column:
    """``fn(col)`` over the session and the n - 1 before it.

    NULL unless all n rows exist and hold a non-NULL value (the full-window
    rule of the indicators).
    """
    c = F.col(col) if isinstance(col, str) else col
    w = frame(-(n - 1), 0, order, key)
    return F.when(F.count(c).over(w) == n, fn(c).over(w))


def prev_mean(col: str | Column, n: int, order: str = "trade_date", key: str = "symbol") -> Column:
    """Mean of the n sessions before the current one (current excluded); NULL unless all n exist."""
    c = F.col(col) if isinstance(col, str) else col
    w = frame(-n, -1, order, key)
    return F.when(F.count(c).over(w) == n, F.avg(c).over(w))


def seq_index(order: str = "trade_date", key: str = "symbol") -> Column:
    """1-based position of a session within its symbol."""
    return F.row_number().over(by_symbol(order, key))


def global_rank(df, order: list, partitions: int | None = None, col: str = "position"):
    """Consecutive 1-based positions of all rows in ``order``, without moving them to one task.

    The rows are range-partitioned and stored with their partition's number:
    the ranges come from a sample, so a second evaluation could cut them
    elsewhere.  Each partition then numbers its own rows, and a running sum of
    the per-partition counts (one row per partition, so its size is the
    partition count) gives each partition its offset.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()), "ranked")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_pid", "_local", "_offset")
    )
