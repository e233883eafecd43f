"""User inputs typed by hand: the watchlist and the watch-rule sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.text import blank_to_null, strip_all

# Blank range and threshold cells of a watch rule default to this value.
RULE_DEFAULT = 10


def read_watchlist(watchlist: DataFrame) -> DataFrame:
    """Distinct symbols of a watchlist file, trimmed of any white space (CR and U+3000 included)."""
    return watchlist.select(blank_to_null(F.col("entry")).alias("symbol")).where(F.col("symbol").isNotNull()).distinct()


def _typed_date(col) -> F.Column:
    s = strip_all(col)
    return F.when(
        s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") | s.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
        F.try_to_date(F.regexp_replace(s, "/", "-"), "yyyy-MM-dd"),
    )


def _whole(s) -> F.Column:
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def _number(s) -> F.Column:
    return F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), s.try_cast("double"))


def _with_default(col, parsed, default: int) -> F.Column:
    s = strip_all(col)
    return F.when(s.isNull() | (s == ""), F.lit(default)).otherwise(parsed(s))


def read_watch_rules(rules: DataFrame) -> DataFrame:
    """Typed watch rules: one row per rule_id.

    Dates are YYYY-MM-DD or YYYY/MM/DD, anything else is NULL.  A blank range
    or threshold becomes 10; other text that is not a number becomes NULL.
    The action keeps its case.
    """
    return rules.select(
        "rule_id",
        blank_to_null(F.col("symbol")).alias("symbol"),
        _typed_date(F.col("start_date")).alias("start_date"),
        _with_default(F.col("range_days"), _whole, RULE_DEFAULT).cast("int").alias("range_days"),
        _with_default(F.col("threshold"), _number, RULE_DEFAULT).cast("double").alias("threshold"),
        strip_all(F.col("action")).alias("action"),
    )
