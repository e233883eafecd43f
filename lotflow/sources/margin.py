"""Whole-market daily margin-trading reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.numbers import parse_whole
from lotflow.functions.text import strip_all

# Positions of the kept figures within a report row's 16 text fields.
SYMBOL, BUY, SELL, PREV_BALANCE, BALANCE = 0, 2, 3, 5, 6


def first_fetch_per_date(reports: DataFrame) -> DataFrame:
    """Rows of the earliest fetch of each report date; a date fetched twice counts once.

    The per-date minimum has one row per calendar date, so the broadcast is
    bounded by the calendar, not by the number of symbols.
    """
    first = reports.groupBy("report_date").agg(F.min("fetched_at").alias("fetched_at"))
    return reports.join(F.broadcast(first), ["report_date", "fetched_at"], "left_semi")


def read_margin_reports(reports: DataFrame) -> DataFrame:
    """One margin row per (symbol, trade_date): buy, sell, prev_balance and balance in lots.

    Figures lose their thousands commas; a row whose four figures are not all
    whole numbers is dropped.  Report dates without data rows give no rows.
    """
    f = F.col("fields")
    parsed = first_fetch_per_date(reports).select(
        strip_all(F.try_element_at(f, F.lit(SYMBOL + 1))).alias("symbol"),
        F.col("report_date").alias("trade_date"),
        parse_whole(F.try_element_at(f, F.lit(BUY + 1))).alias("buy"),
        parse_whole(F.try_element_at(f, F.lit(SELL + 1))).alias("sell"),
        parse_whole(F.try_element_at(f, F.lit(PREV_BALANCE + 1))).alias("prev_balance"),
        parse_whole(F.try_element_at(f, F.lit(BALANCE + 1))).alias("balance"),
    )
    return parsed.where(
        F.col("symbol").isNotNull()
        & (F.col("symbol") != "")
        & F.col("buy").isNotNull()
        & F.col("sell").isNotNull()
        & F.col("prev_balance").isNotNull()
        & F.col("balance").isNotNull()
    )
