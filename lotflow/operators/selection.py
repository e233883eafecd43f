"""What to fetch, net or recompute next: universe choice and gap finding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.windows import global_rank

# A gap of this many months or more is fetched as one bulk history request.
BULK_MONTHS = 15


def tracked_universe(stored_bars: DataFrame, watched: DataFrame, listed: DataFrame) -> DataFrame:
    """(stored or watched) and still listed; least recently updated first, new symbols last.

    ``position`` is a global order computed without moving the universe to one task.
    """
    stored = stored_bars.groupBy("symbol").agg(F.max("trade_date").alias("last_date"))
    candidates = stored.select("symbol").unionByName(watched.select("symbol")).distinct()
    universe = (
        candidates.join(listed.select("symbol").distinct(), "symbol", "left_semi")
        .join(stored, "symbol", "left")
        .withColumn("is_new", F.col("last_date").isNull())
    )
    ranked = global_rank(universe, [F.col("is_new").asc(), F.col("last_date").asc_nulls_last(), F.col("symbol").asc()])
    return ranked.select("symbol", "last_date", "is_new", "position")


def missing_bar_months(universe: DataFrame, bars: DataFrame, as_of, bulk_months: int = BULK_MONTHS) -> DataFrame:
    """Months to fetch per symbol, from the month after its newest bar to as_of, or one bulk request.

    A symbol without bars, or whose gap spans ``bulk_months`` or more, gets
    one row with bulk = true and no month.
    """
    last = bars.groupBy("symbol").agg(F.max("trade_date").alias("_last"))
    due = universe.select("symbol").join(last, "symbol", "left")
    end = F.lit(as_of).cast("date")
    first = F.date_add(F.col("_last"), 1)
    span = (F.year(end) * 12 + F.month(end)) - (F.year(first) * 12 + F.month(first))
    due = due.where(F.col("_last").isNull() | (first <= end)).withColumn(
        "bulk", F.col("_last").isNull() | (span >= bulk_months)
    )
    months = F.sequence(F.trunc(first, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    return due.select(
        "symbol",
        F.explode(F.when(F.col("bulk"), F.array(F.lit(None).cast("date"))).otherwise(months)).alias("month"),
        "bulk",
    )


def pending_broker_days(bars: DataFrame, archive: DataFrame) -> DataFrame:
    """Bar dates after the symbol's newest archived broker day; all its bar dates if it has none."""
    newest = archive.groupBy("symbol").agg(F.max("trade_date").alias("_last"))
    return (
        bars.select("symbol", "trade_date")
        .join(newest, "symbol", "left")
        .where(F.col("_last").isNull() | (F.col("trade_date") > F.col("_last")))
        .select("symbol", "trade_date")
    )


def stale_symbols(bars: DataFrame, derived: DataFrame) -> DataFrame:
    """Symbols whose newest derived date differs from their newest bar date (or who have none)."""
    last_bar = bars.groupBy("symbol").agg(F.max("trade_date").alias("last_bar_date"))
    last_der = derived.groupBy("symbol").agg(F.max("trade_date").alias("last_derived_date"))
    return last_bar.join(last_der, "symbol", "left").where(
        F.col("last_derived_date").isNull() | (F.col("last_derived_date") != F.col("last_bar_date"))
    )


def reconcile_archives(calendar: DataFrame, local: DataFrame, remote: DataFrame) -> DataFrame:
    """Trading dates missing locally are ``fetch``; local dates missing remotely are ``upload``.

    The calendar starts at the oldest local date.  All inputs hold one
    ``trade_date`` column of distinct dates, bounded by the calendar.
    """
    oldest = local.agg(F.min("trade_date").alias("_oldest")).withColumn("_one", F.lit(1))
    cal = (
        calendar.withColumn("_one", F.lit(1))
        .join(F.broadcast(oldest), "_one")
        .where(F.col("trade_date") >= F.col("_oldest"))
        .select("trade_date")
    )
    fetch = cal.join(local, "trade_date", "left_anti").select(F.lit("fetch").alias("action"), "trade_date")
    upload = local.join(remote, "trade_date", "left_anti").select(F.lit("upload").alias("action"), "trade_date")
    return fetch.unionByName(upload)
