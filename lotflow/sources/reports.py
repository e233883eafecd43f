"""Broker report text files as landed: preamble, a header line, then two records per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.numbers import parse_decimal, parse_whole
from lotflow.functions.text import strip_all

# The header line of a broker report starts with the column title for the record number.
HEADER_PREFIX = "序號"
FIELDS = 5


def read_report_lines(spark, path: str) -> DataFrame:
    """Text report files below ``path`` as (file_path, line_no, line, landed_at) rows.

    ``wholetext`` keeps a file in one row so line numbers are exact; the file
    is then split into lines on the executors.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "value",
    )
    lines = files.select("file_path", "landed_at", F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    return lines.select(
        "file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "landed_at"
    )


def _record(fields: Column, start: int) -> Column:
    part = [F.try_element_at(fields, F.lit(start + i + 1)) for i in range(FIELDS)]
    return F.struct(
        parse_whole(part[0]).alias("seq"),
        strip_all(part[1]).alias("broker_label"),
        parse_decimal(part[2]).alias("price"),
        parse_whole(part[3]).alias("buy_shares"),
        parse_whole(part[4]).alias("sell_shares"),
    )


def unfold_broker_reports(lines: DataFrame) -> DataFrame:
    """One row per trade record of the landed report lines.

    Each (file_path, line_no) counts once.  Lines up to and including a
    file's first header line are skipped, and a file without one yields
    nothing.  Each later line holds two records separated by an empty field;
    an empty half yields nothing.  trade_date and symbol come from the path
    ``.../YYYY-MM-DD/SYMBOL.csv``.  A file is bounded by one symbol-day's
    report, so the per-file window never grows with the market.
    """
    once = lines.dropDuplicates(["file_path", "line_no"]).withColumn(
        "line", F.regexp_replace(F.col("line"), r"(?U)\s+$", "")
    )
    header = F.min(F.when(F.col("line").startswith(HEADER_PREFIX), F.col("line_no"))).over(
        Window.partitionBy("file_path")
    )
    data = once.withColumn("_header", header).where(F.col("line_no") > F.col("_header"))
    fields = F.split(F.col("line"), ",", -1)
    records = data.select(
        F.regexp_extract("file_path", r"([^/]+)\.[^/.]+$", 1).alias("symbol"),
        F.try_to_date(F.regexp_extract("file_path", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$", 1), "yyyy-MM-dd").alias(
            "trade_date"
        ),
        F.inline(F.array(_record(fields, 0), _record(fields, FIELDS + 1))),
    )
    return records.where(F.col("seq").isNotNull()).select(
        "symbol", "trade_date", "seq", "broker_label", "price", "buy_shares", "sell_shares"
    )


def new_report_pairs(records: DataFrame, archived: DataFrame) -> DataFrame:
    """Records of (trade_date, symbol) pairs that the archive does not hold yet."""
    pairs = archived.select("trade_date", "symbol").distinct()
    return records.join(pairs, ["trade_date", "symbol"], "left_anti")

