"""Stored tables: Parquet folders that the daily jobs read, extend and trim.

Plain Parquet has no transactions, so every write here is either an
append of rows whose keys are not stored yet (first write wins, so a
replayed run adds nothing) or a dynamic overwrite of whole partitions
(only the partitions present in the written rows are replaced).  One
writer per table is assumed.

Spark publishes a finished write file by file.  A write that stops in between
leaves whole files behind, so rows that must appear together share a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotflow.session import stored as stored_once

ROWS_PER_FILE = 2_000_000


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table at ``path``, or an empty one with ``schema`` if nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def in_partitions_of(stored: DataFrame, rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The ``stored`` rows whose partition values occur in ``rows``, as literals so that no other folder is read."""
    for column in partition_by:
        values = [value for (value,) in rows.select(column).distinct().collect()]
        stored = stored.where(F.col(column).isin(values))
    return stored


def absent_rows(new: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose key is not stored yet."""
    return new.join(stored.select(*keys).distinct(), list(keys), "left_anti")


def append_together(df: DataFrame, path: str, together: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Append ``df``; rows that agree in ``together`` and ``partition_by`` share a file.

    A partition gets a file for each ``ROWS_PER_FILE`` rows of the largest one,
    so the number of files follows the data, not the number of tasks.
    """
    largest = df.groupBy(*partition_by).count().agg(F.max("count")).first()[0] or 0
    bucket = F.pmod(F.xxhash64(*together), F.lit(-(-largest // ROWS_PER_FILE) or 1))
    writer = df.repartition(*partition_by, bucket).write.mode("append")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def insert_if_absent(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    keys: Sequence[str],
    schema: StructType,
    partition_by: Sequence[str] = (),
    within: DataFrame | None = None,
) -> DataFrame:
    """Append the rows of ``new`` whose ``keys`` are not in the store; return what was appended.

    The appended rows are computed against the store before the write and
    kept as Parquet below the shared checkpoint folder, so the write never reads
    the folder it extends and a rerun over the same input appends nothing.
    All rows of a key share a file, so a key is stored whole or not at all.

    ``partition_by`` must be part of ``keys`` if ``within`` is given: a small table
    with every value of those columns that ``new`` can hold.  Other partitions of
    the store are then not read, so the cost follows the new rows, not the history.
    """
    stored = read_store(spark, path, schema)
    if within is not None:
        stored = in_partitions_of(stored, within, partition_by)
    fresh = stored_once(absent_rows(new.select(*schema.fieldNames()), stored, keys), "new-rows")
    append_together(fresh, path, keys, partition_by)
    return fresh


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def session_cutoff(bars: DataFrame, sessions: int = 120) -> DataFrame:
    """Per symbol, the oldest of its newest ``sessions`` bar dates (its first bar if it has fewer)."""
    return newest_bar_days(bars, sessions).groupBy("symbol").agg(F.min("trade_date").alias("cutoff"))


def newest_bar_days(bars: DataFrame, sessions: int = 120) -> DataFrame:
    """The (symbol, trade_date) pairs of each symbol's newest ``sessions`` bar dates."""
    newest_first = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    aged = bars.select("symbol", "trade_date").withColumn("_age", F.row_number().over(newest_first))
    return aged.where(F.col("_age") <= sessions).drop("_age")


def retain_last_sessions(df: DataFrame, bars: DataFrame, sessions: int = 120) -> DataFrame:
    """Rows dated on or after their symbol's cutoff of the newest ``sessions`` bar dates."""
    return df.join(session_cutoff(bars, sessions), "symbol").where(F.col("trade_date") >= F.col("cutoff")).drop(
        "cutoff"
    )


def newest_dates(df: DataFrame, col: str, n: int) -> DataFrame:
    """The ``n`` newest distinct values of a date column, market-wide.

    The distinct dates are one row per calendar day, so the final top-n runs
    on a table bounded by the calendar.
    """
    return df.select(F.col(col).alias("kept_date")).distinct().orderBy(F.col("kept_date").desc()).limit(n)


def drop_orphan_days(broker_daily: DataFrame, bars: DataFrame) -> DataFrame:
    """Broker days that have a bar; the rest are dropped."""
    return broker_daily.join(bars.select("symbol", "trade_date"), ["symbol", "trade_date"], "left_semi")


def write_report(df: DataFrame, path: str, order: Sequence[str], by: str | None = None) -> None:
    """An ordered CSV report with a header, optionally one folder per value of ``by``.

    The sort range-partitions the rows, so the part files read in name
    order give the report in order without funnelling it through one task.
    """
    if by is None:
        df.orderBy(*order).write.mode("overwrite").option("header", True).csv(path)
    else:
        (
            df.repartition(by)
            .sortWithinPartitions(by, *order)
            .write.mode("overwrite")
            .partitionBy(by)
            .option("header", True)
            .csv(path)
        )
