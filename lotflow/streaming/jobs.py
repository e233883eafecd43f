"""Incremental Structured Streaming versions of the daily jobs.

Each stream reads a landing folder of Parquet files with a declared
schema, runs with ``trigger(availableNow=True)`` (process what has landed,
then stop) and hands every micro-batch to ``foreachBatch``.  The batch
function writes through the first-write-wins stores, so a micro-batch that
is replayed after a failure adds nothing, and the checkpoint folder makes a
restart resume exactly where the last committed batch ended.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lotflow import schemas
from lotflow.operators import broker_flow as flow
from lotflow.operators import margin as margin_ops
from lotflow.plans import jobs
from lotflow.session import checkpointed, stored
from lotflow.sinks.stores import insert_if_absent, read_store
from lotflow.sources.broker_archive import single_records, usable_records
from lotflow.sources.margin import read_margin_reports


def _run(stream: DataFrame, batch, checkpoint: str, wait: bool = True, mode: str = "append") -> StreamingQuery:
    query = (
        stream.writeStream.foreachBatch(batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def _reader(spark: SparkSession, schema, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


# ---------------------------------------------------------------- broker trades to broker nets
FILE_KEYS = ["symbol", "trade_date", "archive_root", "landed_at"]


def first_landed_files(batch: DataFrame) -> DataFrame:
    """The first landed file of each (symbol, trade_date) in the batch, one row of ``FILE_KEYS`` each.

    A file is the rows sharing (symbol, trade_date, archive_root, landed_at);
    the first is the earliest landed_at, then 'local' before 'drive'.
    """
    files = batch.select(*FILE_KEYS).distinct()
    rank = F.row_number().over(
        Window.partitionBy("symbol", "trade_date").orderBy(
            "landed_at", F.when(F.col("archive_root") == "local", 0).otherwise(1)
        )
    )
    return files.withColumn("_r", rank).where(F.col("_r") == 1).drop("_r")


def rows_of_files(batch: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of ``batch`` that belong to ``files``.

    Joined by (symbol, trade_date) alone: later sums per day then need no
    second shuffle of the rows.
    """
    file = F.struct("archive_root", "landed_at")
    by_day = files.groupBy("symbol", "trade_date").agg(F.collect_list(file).alias("_files"))
    return batch.join(by_day.hint("shuffle_hash"), ["symbol", "trade_date"]).where(F.array_contains("_files", file)).drop("_files")


def stream_broker_daily(
    spark: SparkSession, landing: str, store: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Net each newly landed broker trade file once into the broker_daily store.

    Only the first landed file of a (symbol, trade_date) counts.  The folder
    ``store`` + "_files" remembers it from its arrival on, whether or not the
    file holds a usable row, so later files of a pair are ignored however late.
    A batch that is repeated after a failure finds its own files there.
    """
    arrivals = f"{store}_files"

    def batch(df: DataFrame, batch_id: int) -> None:
        first = stored(first_landed_files(df), "landed-files")
        insert_if_absent(spark, first, arrivals, ["symbol", "trade_date"], schemas.LANDED_PAIRS)
        fresh = first.join(read_store(spark, arrivals, schemas.LANDED_PAIRS), FILE_KEYS, "left_semi")
        net = flow.broker_daily_net(single_records(rows_of_files(usable_records(df), fresh)))
        insert_if_absent(spark, net, store, ["symbol", "trade_date"], schemas.BROKER_DAILY, ["trade_date"], within=first)

    return _run(_reader(spark, schemas.BROKER_TRADES, files_per_batch).parquet(landing), batch, checkpoint)


# ---------------------------------------------------------------- broker nets to concentration
def stream_concentration(
    spark: SparkSession, daily_store: str, bars: DataFrame, store: str, checkpoint: str, periods=(20, 10), top_k: int = 15
) -> StreamingQuery:
    """Compute concentration windows ending on sessions whose broker nets just arrived.

    The stream is the broker_daily store itself; each batch rereads the
    stored nets of the previous period - 1 sessions and adds only windows
    ending on sessions of the batch, late ones included.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        daily = read_store(spark, daily_store, schemas.BROKER_DAILY)
        arrived = checkpointed(df.select("symbol", "trade_date").distinct())
        jobs.update_concentration(spark, daily, bars, store, periods, top_k, arrived)

    stream = spark.readStream.schema(schemas.BROKER_DAILY).parquet(daily_store)
    return _run(stream, batch, checkpoint)


# ---------------------------------------------------------------- margin reports to margin cost
def accept_margin_reports(
    spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Store the margin rows of each report date once, in date order, below ``root``.

    A report date counts at its earliest fetch.  A date older than one already
    stored, or than a later date fetched earlier in the same batch, is skipped
    for all symbols.
    """
    margin_store, dates_store = f"{root}/margin_daily", f"{root}/margin_dates"

    def batch(df: DataFrame, batch_id: int) -> None:
        seen = read_store(spark, dates_store, schemas.REPORT_DATES)
        first = df.groupBy("report_date").agg(F.min("fetched_at").alias("fetched_at"))
        # A repeated batch finds its own dates in the store and takes them again.
        high = seen.where(F.col("batch_id") != batch_id).agg(F.max("report_date").alias("high"))
        newest_first = Window.orderBy(F.col("report_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
        kept = (
            first.withColumn("_later_fetch", F.min("fetched_at").over(newest_first))
            .join(F.broadcast(high), F.col("high").isNull() | (F.col("report_date") > F.col("high")))
            .where(F.col("_later_fetch").isNull() | (F.col("_later_fetch") >= F.col("fetched_at")))
            .select("report_date", "fetched_at", F.lit(batch_id).cast("long").alias("batch_id"))
        )
        kept = checkpointed(kept)
        insert_if_absent(spark, kept, dates_store, ["report_date"], schemas.REPORT_DATES)
        rows = read_margin_reports(df.join(kept, ["report_date", "fetched_at"], "left_semi"))
        insert_if_absent(spark, rows, margin_store, ["symbol", "trade_date"], schemas.MARGIN_DAILY)

    return _run(_reader(spark, schemas.MARGIN_REPORTS, files_per_batch).parquet(landing), batch, checkpoint)


def _continue_cost(key: tuple[str], groups: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    sessions, cost = state.get if state.exists else (0, None)
    rows = pd.concat(groups).sort_values("trade_date", kind="stable")
    out = margin_ops.continue_cost(rows, np.nan if cost is None else cost)
    last = out["cost"].iloc[-1]
    state.update((sessions + len(out), None if np.isnan(last) else float(last)))
    out = out.iloc[max(margin_ops.WARMUP - sessions, 0) :]
    out[["cost", "ratio"]] = out[["cost", "ratio"]].astype(object).where(out[["cost", "ratio"]].notna(), None)
    yield out


def stream_margin_cost(
    spark: SparkSession, landing: str, bars: DataFrame, root: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Extend the margin cost in ``root``/margin_cost as report files arrive.

    One stream accepts report dates (``accept_margin_reports``), a second reads
    what it stored.  Spark's state store keeps the number of sessions and the
    last cost of each symbol, so a batch reads its own rows and no history.  The
    file sink's log makes a restart write each row once.
    """
    accept_margin_reports(spark, landing, root, f"{checkpoint}/reports", files_per_batch)
    accepted = spark.readStream.schema(schemas.MARGIN_DAILY).parquet(f"{root}/margin_daily")
    sessions = accepted.join(bars.select("symbol", "trade_date", F.col("close").cast("double").alias("close")), ["symbol", "trade_date"])
    costs = sessions.groupBy("symbol").applyInPandasWithState(
        _continue_cost, margin_ops.COST_SCHEMA, "sessions long, cost double", "append", GroupStateTimeout.NoTimeout
    )
    rows = costs.withColumn("close", F.col("close").cast("decimal(12,2)"))
    query = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", f"{root}/margin_cost").option("checkpointLocation", f"{checkpoint}/cost")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- recovery signals to alerts
def stream_new_signals(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    report: str = "recovery",
    delay_days: int = 120,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each published (symbol, signal_date) to the alert table once, the first time it is seen.

    A row dated more than ``delay_days`` before the latest signal_date of earlier
    batches is dropped: Spark's watermark on the signal date does that, and ends
    the state of such keys.  The alert keeps the earliest published_at and, among
    its repeats, the smallest close.  It is written with its first batch; what
    Spark reports about its key later finds it stored.
    """
    alerts = os.path.join(root, "signal_alerts")

    def batch(df: DataFrame, batch_id: int) -> None:
        first = df.select("symbol", "signal_date", F.col("m.published_at").alias("first_published_at"), F.col("m.close").alias("close"))
        insert_if_absent(spark, first, alerts, ["symbol", "signal_date"], schemas.SIGNAL_ALERTS)

    rows = _reader(spark, schemas.PUBLISHED_SIGNALS, files_per_batch).parquet(landing).where(F.col("report") == report)
    # Two hours more, as a row on the last day still counts and days may have 23 or 25 hours.
    dated = rows.withColumn("day", F.col("signal_date").cast("timestamp")).withWatermark("day", f"{delay_days} days 2 hours")
    keys = dated.groupBy("day", "symbol", "signal_date").agg(F.min(F.struct("published_at", "close")).alias("m"))
    # By default late rows are measured by the watermark before the newest, as several stateful steps need it.
    # There is one here.  A stream keeps the settings with which it starts.
    setting = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        query = _run(keys, batch, checkpoint, wait=False, mode="update")
    finally:
        spark.conf.set(setting, before)
    query.awaitTermination()
    return query
