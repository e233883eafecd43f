"""Daily bars: the session basis of every indicator and screen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICES = ("open", "high", "low", "close")


def clean_daily_bars(daily_bars: DataFrame) -> DataFrame:
    """One usable bar per (symbol, trade_date).

    Rows without all four prices are not sessions.  Repeated fetches of a day
    carry equal values and collapse to one row.  The shuffle is on symbol
    alone so that every later per-symbol window reuses it; a symbol holds at
    most one bar per session, so no partition can outgrow the calendar.
    """
    usable = daily_bars.where(" AND ".join(f"{c} IS NOT NULL" for c in PRICES))
    return (
        usable.repartition("symbol")
        .groupBy("symbol", "trade_date")
        .agg(*[F.min(c).alias(c) for c in PRICES], F.min("volume").alias("volume"))
    )


def with_age(bars: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Sessions on or before ``as_of`` with ``age``: sessions back from the newest (0)."""
    w = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    return bars.where(F.col("trade_date") <= F.lit(as_of).cast("date")).withColumn(
        "age", (F.row_number().over(w) - 1).cast("int")
    )


def newest_sessions(bars: DataFrame, as_of: dt.date | str, n: int = 120) -> DataFrame:
    """Each symbol's newest ``n`` sessions on or before ``as_of``, numbered back from the newest."""
    return (
        with_age(bars, as_of)
        .where(F.col("age") < n)
        .select("symbol", "trade_date", "age", "close", "volume")
    )


def slice_dates(df: DataFrame, start, end, col: str = "trade_date") -> DataFrame:
    """Rows dated in the inclusive range [start, end]."""
    return df.where(F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def slice_sessions(bars: DataFrame, anchors: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """The sessions from ``before`` sessions before to ``after`` sessions after each anchor (symbol, trade_date).

    Each anchor is spread over the session numbers it covers and equi-joined
    to the numbered bars on (symbol, idx), so the cost follows the anchors,
    not the stored history.  Output: the anchor date as ``anchor_date``, the
    offset in sessions and the bar columns.
    """
    seq = bars.withColumn("idx", F.row_number().over(Window.partitionBy("symbol").orderBy("trade_date")))
    placed = anchors.select("symbol", F.col("trade_date").alias("anchor_date")).join(
        seq.select("symbol", F.col("trade_date").alias("anchor_date"), F.col("idx").alias("a_idx")),
        ["symbol", "anchor_date"],
    )
    spread = placed.select(
        "symbol", "anchor_date", "a_idx",
        F.explode(F.sequence(F.greatest(F.col("a_idx") - before, F.lit(1)), F.col("a_idx") + after)).alias("idx"),
    )
    return spread.join(seq, ["symbol", "idx"]).select(
        "symbol", "anchor_date", (F.col("idx") - F.col("a_idx")).cast("int").alias("offset"), *[c for c in bars.columns if c != "symbol"]
    )
