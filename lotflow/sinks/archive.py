"""The broker trade archive on disk: gzip CSV files per (trade_date, symbol)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow import schemas
from lotflow.session import checkpointed

RECORD_COLUMNS = ["seq", "broker_label", "price", "buy_shares", "sell_shares"]


def write_broker_archive(records: DataFrame, archived_pairs: DataFrame, path: str) -> DataFrame:
    """Archive the records of (trade_date, symbol) pairs not archived yet; return those records.

    Files are gzip CSV with a header under ``trade_date=.../symbol=...``,
    rows ordered by seq.  Rows are clustered by pair before the write, so
    each pair lands in one file and a busy day spreads over many tasks.
    """
    pairs = archived_pairs.select("trade_date", "symbol").distinct()
    new = checkpointed(records.join(pairs, ["trade_date", "symbol"], "left_anti"))
    (
        new.repartition("trade_date", "symbol")
        .sortWithinPartitions("trade_date", "symbol", "seq")
        .select(*RECORD_COLUMNS, "trade_date", "symbol")
        .write.mode("append")
        .partitionBy("trade_date", "symbol")
        .option("header", True)
        .option("compression", "gzip")
        .csv(path)
    )
    return new


def archived_pairs(spark: SparkSession, path: str) -> DataFrame:
    """The (trade_date, symbol) pairs that ``write_broker_archive`` has stored at ``path``; none if there is no archive."""
    try:
        return spark.read.schema(schemas.ARCHIVE_FILE).option("header", True).csv(path).select("trade_date", "symbol").distinct()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "trade_date date, symbol string")


def read_broker_archive(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Read archive folders written by ``write_broker_archive``; for each date the first root holding it wins.

    The declared schema types the partition folders too, so symbols keep
    their leading zeros.  The per-date root choice is one row per date and
    root, bounded by the calendar.
    """
    parts = None
    for priority, root in enumerate(roots):
        df = (
            spark.read.schema(schemas.ARCHIVE_FILE)
            .option("header", True)
            .csv(root)
            .withColumn("_priority", F.lit(priority))
        )
        parts = df if parts is None else parts.unionByName(df)
    best = parts.groupBy("trade_date").agg(F.min("_priority").alias("_priority"))
    return parts.join(F.broadcast(best), ["trade_date", "_priority"], "left_semi").drop("_priority")
