"""The broker trade archive: one record per line of a day's broker report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.text import BROKER_CODE, broker_code, broker_name


def choose_archive_root(trades: DataFrame, preferred: str = "local", fallback: str = "drive") -> DataFrame:
    """Keep, per trade_date, only the rows of one root: ``preferred`` if it holds that date at all.

    The per-date choice is one row per calendar date, so broadcasting it is
    bounded by the length of the calendar whatever the trade volume.
    """
    has_pref = trades.groupBy("trade_date").agg(
        F.max((F.col("archive_root") == preferred).cast("int")).alias("has_pref")
    )
    chosen = has_pref.select(
        "trade_date",
        F.when(F.col("has_pref") == 1, F.lit(preferred)).otherwise(F.lit(fallback)).alias("archive_root"),
    )
    return trades.join(F.broadcast(chosen), ["trade_date", "archive_root"], "left_semi")


def load_broker_archive(trades: DataFrame, by_day: bool = False) -> DataFrame:
    """Clean archived trade records.

    One root per date (local before drive), repeated records once, rows with a
    missing price or share count dropped, and the broker code split from the
    label; labels without a code (totals, blanks, dashes) are dropped.  Cheap
    row filters run before the single de-duplicating shuffle.
    """
    return clean_records(choose_archive_root(trades), by_day)


def usable_records(trades: DataFrame) -> DataFrame:
    """Rows with all figures and a broker code, which is split from the label."""
    label = F.col("broker_label")
    figures = F.col("price").isNotNull() & F.col("buy_shares").isNotNull() & F.col("sell_shares").isNotNull()
    return trades.where(figures & label.rlike(BROKER_CODE)).select(
        *[c for c in trades.columns if c != "broker_label"], broker_code(label).alias("broker_id"), broker_name(label).alias("broker_name")
    )


def clean_records(trades: DataFrame, by_day: bool = False) -> DataFrame:
    """Repeated records once, rows with a missing figure dropped, broker code split from the label.

    Repeats are exact copies, so they collapse in a hash aggregate keyed by
    the record and its broker.  The code is cut from the label first, so a sum
    by broker doesn't shuffle the labels.  With ``by_day`` the records are
    shuffled by (symbol, trade_date), which later joins and sums per day reuse.
    Leave it off where only the list of days is needed: the planner then
    reduces the records to their days before any shuffle.
    """
    usable = usable_records(trades)
    return single_records(usable.repartition("symbol", "trade_date") if by_day else usable)


def single_records(usable: DataFrame) -> DataFrame:
    """Each of the ``usable_records`` once."""
    once = usable.groupBy("symbol", "trade_date", "seq", "broker_id").agg(
        F.max("broker_name").alias("broker_name"),
        F.max("price").alias("price"),
        F.max("buy_shares").alias("buy_shares"),
        F.max("sell_shares").alias("sell_shares"),
        F.max("landed_at").alias("landed_at"),
    )
    return once.select(
        "symbol",
        "trade_date",
        "seq",
        "broker_id",
        "broker_name",
        "price",
        "buy_shares",
        "sell_shares",
        "landed_at",
    )
