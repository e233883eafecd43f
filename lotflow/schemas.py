"""Declared schemas of the landed tables and of the tables the jobs store.

Every read uses one of these, so a file with a drifting schema fails loudly
instead of being inferred differently from run to run.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(24, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landed inputs.
BROKER_TRADES = _struct(
    ("symbol", StringType()),
    ("trade_date", DateType()),
    ("seq", LongType()),
    ("broker_label", StringType()),
    ("price", PRICE),
    ("buy_shares", LongType()),
    ("sell_shares", LongType()),
    ("archive_root", StringType()),
    ("landed_at", TimestampType()),
)
REPORT_LINES = _struct(
    ("file_path", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
    ("landed_at", TimestampType()),
)
DAILY_BARS = _struct(
    ("symbol", StringType()),
    ("trade_date", DateType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", LongType()),
    ("source", StringType()),
    ("fetched_at", TimestampType()),
)
MARGIN_REPORTS = _struct(
    ("report_date", DateType()),
    ("row_no", IntegerType()),
    ("fields", ArrayType(StringType())),
    ("fetched_at", TimestampType()),
)
SECURITIES = _struct(
    ("symbol", StringType()),
    ("name", StringType()),
    ("section", StringType()),
    ("industry", StringType()),
    ("listed_on", DateType()),
)
WATCHLIST = _struct(("entry", StringType()), ("line_no", IntegerType()))
WATCH_RULES = _struct(
    ("rule_id", LongType()),
    ("symbol", StringType()),
    ("start_date", StringType()),
    ("range_days", StringType()),
    ("threshold", StringType()),
    ("action", StringType()),
)
LANDED_FILES = _struct(
    ("path", StringType()),
    ("kind", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)
PUBLISHED_SIGNALS = _struct(
    ("report", StringType()),
    ("published_at", TimestampType()),
    ("symbol", StringType()),
    ("signal_date", DateType()),
    ("close", PRICE),
)

MARGIN_ARCHIVE_FILES = _struct(
    ("file_id", LongType()),
    ("archive", StringType()),
    ("path", StringType()),
    ("modified_at", TimestampType()),
)

LANDED = {
    "broker_trades": BROKER_TRADES,
    "report_lines": REPORT_LINES,
    "daily_bars": DAILY_BARS,
    "margin_reports": MARGIN_REPORTS,
    "securities": SECURITIES,
    "watchlist": WATCHLIST,
    "watch_rules": WATCH_RULES,
    "landed_files": LANDED_FILES,
    "published_signals": PUBLISHED_SIGNALS,
    "margin_archive_files": MARGIN_ARCHIVE_FILES,
}

# Tables the jobs derive and store.
BARS = _struct(
    ("symbol", StringType()),
    ("trade_date", DateType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", LongType()),
)
BROKER_DAILY = _struct(
    ("symbol", StringType()),
    ("trade_date", DateType()),
    ("broker_id", StringType()),
    ("net_amount", AMOUNT),
    ("net_shares", LongType()),
    ("buy_avg", DoubleType()),
    ("sell_avg", DoubleType()),
)
CONCENTRATION = _struct(
    ("symbol", StringType()),
    ("trade_date", DateType()),
    ("period", IntegerType()),
    ("top_k", IntegerType()),
    ("conc", DoubleType()),
)
MARGIN_DAILY = _struct(
    ("symbol", StringType()),
    ("trade_date", DateType()),
    ("buy", LongType()),
    ("sell", LongType()),
    ("prev_balance", LongType()),
    ("balance", LongType()),
)
MARGIN_STATE = _struct(
    ("symbol", StringType()),
    ("trade_date", DateType()),
    ("buy", LongType()),
    ("sell", LongType()),
    ("prev_balance", LongType()),
    ("balance", LongType()),
    ("cost", DoubleType()),
    ("ratio", DoubleType()),
)
# The same rows as their store keeps them: a late report adds a row of a higher revision.
MARGIN_REVISIONS = StructType([*MARGIN_STATE.fields, StructField("revision", IntegerType())])
MARGIN_COST = _struct(
    ("symbol", StringType()),
    ("trade_date", DateType()),
    ("buy", LongType()),
    ("sell", LongType()),
    ("prev_balance", LongType()),
    ("balance", LongType()),
    ("close", PRICE),
    ("cost", DoubleType()),
    ("ratio", DoubleType()),
)
ARCHIVE_RECORD = _struct(
    ("seq", LongType()),
    ("broker_label", StringType()),
    ("price", PRICE),
    ("buy_shares", LongType()),
    ("sell_shares", LongType()),
)
# Files of the trade archive: the record columns, then the partition folders trade_date and symbol.
ARCHIVE_FILE = _struct(
    ("seq", LongType()),
    ("broker_label", StringType()),
    ("price", PRICE),
    ("buy_shares", LongType()),
    ("sell_shares", LongType()),
    ("trade_date", DateType()),
    ("symbol", StringType()),
)
ALERTS = _struct(
    ("symbol", StringType()),
    ("signal_date", DateType()),
    ("end_close", PRICE),
)
# What a report showed when it was last published.
SNAPSHOT = _struct(
    ("symbol", StringType()),
    ("signal_date", DateType()),
    ("close", PRICE),
)
REPORT_DATES = _struct(("report_date", DateType()), ("fetched_at", TimestampType()), ("batch_id", LongType()))
LANDED_PAIRS = _struct(
    ("symbol", StringType()),
    ("trade_date", DateType()),
    ("archive_root", StringType()),
    ("landed_at", TimestampType()),
)
SIGNAL_ALERTS = _struct(
    ("symbol", StringType()),
    ("signal_date", DateType()),
    ("first_published_at", TimestampType()),
    ("close", PRICE),
)
TRACE = _struct(
    ("symbol", StringType()),
    ("episode_start", DateType()),
    ("trade_date", DateType()),
    ("conc", DoubleType()),
    ("slope5", DoubleType()),
    ("bw_ma10", DoubleType()),
    ("is_signal", BooleanType()),
)
BOOL = BooleanType()
