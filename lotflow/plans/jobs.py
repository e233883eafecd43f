"""The daily jobs: read the landed data, extend the stored tables, publish reports.

Each job takes DataFrames of its inputs and the folders of the tables it
maintains.  Stored rows are never rewritten by an update (first write
wins), so a rerun or a restart after a stop leaves a table unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow import schemas
from lotflow.functions.windows import global_rank
from lotflow.operators import broker_flow as flow
from lotflow.operators import margin as margin_ops
from lotflow.session import checkpointed
from lotflow.sinks.stores import (
    append_together,
    insert_if_absent,
    newest_bar_days,
    newest_dates,
    overwrite_partitions,
    read_store,
    write_report,
)

SESSIONS = 120
CONC_KEYS = ["symbol", "trade_date", "period", "top_k"]


# ---------------------------------------------------------------- broker flows
def nets_of_days(net: DataFrame, days: DataFrame) -> DataFrame:
    """The nets of the distinct (symbol, trade_date) pairs ``days``.

    An inner join stays above the sums that make ``net`` and reuses their
    shuffle by day; a semi join would move below them and shuffle the records
    once more.
    """
    return net.join(days.hint("shuffle_hash"), ["symbol", "trade_date"])


def update_broker_daily(
    spark: SparkSession, net: DataFrame, bars: DataFrame, store: str, sessions: int = SESSIONS
) -> DataFrame:
    """Store the pending broker days of each symbol among the nets ``net``; return the rows added.

    Pending days are bar dates after the symbol's newest stored broker day,
    on or after the cutoff of its newest ``sessions`` bar dates.  Only
    (symbol, trade_date) pairs not yet stored are written, partitioned by
    trade_date.
    """
    stored = read_store(spark, store, schemas.BROKER_DAILY)
    newest = stored.groupBy("symbol").agg(F.max("trade_date").alias("_last"))
    due = (
        newest_bar_days(bars, sessions)
        .join(newest, "symbol", "left")
        .where(F.col("_last").isNull() | (F.col("trade_date") > F.col("_last")))
        .select("symbol", "trade_date")
        .distinct()
    )
    # The earliest pending date bounds the scan: as a literal filter it reaches the
    # archive's date partitions (or Parquet statistics) before any record is read.
    earliest = due.agg(F.min("trade_date")).first()[0]
    if earliest is None:
        return read_store(spark, store, schemas.BROKER_DAILY).limit(0)
    pending = nets_of_days(net.where(F.col("trade_date") >= F.lit(earliest)), due)
    return insert_if_absent(spark, pending, store, ["symbol", "trade_date"], schemas.BROKER_DAILY, ["trade_date"])


def update_concentration(
    spark: SparkSession,
    daily: DataFrame,
    bars: DataFrame,
    store: str,
    periods=(20, 10),
    top_k: int = 15,
    arrived: DataFrame | None = None,
) -> DataFrame:
    """Add concentration windows ending on sessions newer than each symbol's newest stored row.

    With ``arrived``, the (symbol, trade_date) pairs whose broker data just
    came in, the windows ending on those sessions are added instead, however
    old they are.  Only the ``period - 1`` sessions before the first new one
    are reread, so a daily run costs a few windows per symbol, not the whole
    history.
    """
    stored = read_store(spark, store, schemas.CONCENTRATION)
    # Small, one row per symbol and session, and read several times.
    sess = checkpointed(flow.broker_sessions(daily, bars))
    ends = sess.select("symbol", "trade_date", "idx", F.explode(F.array(*map(F.lit, periods))).alias("period"))
    if arrived is None:
        last = stored.where(F.col("top_k") == top_k).groupBy("symbol", "period").agg(F.max("trade_date").alias("_last"))
        new = ends.join(last, ["symbol", "period"], "left").where(F.col("_last").isNull() | (F.col("trade_date") > F.col("_last")))
    else:
        new = ends.join(arrived, ["symbol", "trade_date"], "left_semi")
    # One row per symbol and period, and one per symbol: small enough to be sent to every task.
    first = checkpointed(new.groupBy("symbol", "period").agg(F.min("idx").alias("_idx"), F.min("trade_date").alias("_first")))
    reread = first.groupBy("symbol").agg(F.min(F.col("_idx") - (F.col("period") - 1)).alias("_from"))
    start = checkpointed(
        sess.join(F.broadcast(reread), "symbol").where(F.col("idx") >= F.col("_from")).groupBy("symbol").agg(F.min("trade_date").alias("_start"))
    )
    earliest = start.agg(F.min("_start")).first()[0]
    if earliest is None:
        return stored.limit(0)
    recent = (
        daily.select(*flow.NET_COLUMNS)
        .where(F.col("trade_date") >= F.lit(earliest))
        .join(F.broadcast(start), "symbol")
        .where(F.col("trade_date") >= F.col("_start"))
    )
    windows = flow.rolling_concentration(recent, bars, periods, top_k)
    added = windows.join(F.broadcast(first), ["symbol", "period"]).where(F.col("trade_date") >= F.col("_first"))
    if arrived is not None:
        added = added.join(arrived, ["symbol", "trade_date"], "left_semi")
    return insert_if_absent(spark, added, store, CONC_KEYS, schemas.CONCENTRATION, ["period", "top_k"])


def current_broker_days(spark: SparkSession, store: str, bars: DataFrame, sessions: int = SESSIONS) -> DataFrame:
    """The stored broker nets that have a bar and lie within their symbol's newest ``sessions`` bar dates.

    Older rows stay in the store's files; every reader of the job's table
    comes through here, so any sequence of runs reads as one run does.
    """
    return read_store(spark, store, schemas.BROKER_DAILY).join(newest_bar_days(bars, sessions), ["symbol", "trade_date"], "left_semi")


def current_concentration(spark: SparkSession, store: str, daily: DataFrame, bars: DataFrame) -> DataFrame:
    """The stored windows all of whose sessions are among the broker days ``daily``."""
    sessions = flow.broker_sessions(daily, bars).select("symbol", "trade_date", "idx")
    rows = read_store(spark, store, schemas.CONCENTRATION).join(sessions, ["symbol", "trade_date"])
    return rows.where(F.col("idx") >= F.col("period")).select(*schemas.CONCENTRATION.fieldNames())


def rebuild_concentration_variant(
    spark: SparkSession, daily: DataFrame, bars: DataFrame, store: str, period: int = 20, top_k: int = 60
) -> DataFrame:
    """Recompute one (period, top_k) variant for all symbols, replacing only its partitions."""
    conc = flow.rolling_concentration(daily, bars, period, top_k)
    overwrite_partitions(conc.select(*schemas.CONCENTRATION.fieldNames()), store, ["period", "top_k"])
    return read_store(spark, store, schemas.CONCENTRATION).where(
        (F.col("period") == period) & (F.col("top_k") == top_k)
    )


# ---------------------------------------------------------------- bars
def choose_parsed_bars(exchange: DataFrame, chart: DataFrame) -> DataFrame:
    """One parsed bar per (symbol, trade_date): exchange before chart, then the earliest fetch.

    Bars without a close are dropped.  The ranking window holds the few
    fetches of one symbol-day.
    """
    parsed = exchange.withColumn("_src", F.lit(0)).unionByName(chart.withColumn("_src", F.lit(1)))
    w = Window.partitionBy("symbol", "trade_date").orderBy("_src", "fetched_at")
    return (
        parsed.where(F.col("close").isNotNull() & F.col("trade_date").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("symbol", "trade_date", "open", "high", "low", "close", "volume")
    )


def bars_to_append(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Parsed bars dated outside each symbol's stored range; all bars of a symbol not stored yet."""
    bounds = stored.groupBy("symbol").agg(F.min("trade_date").alias("_lo"), F.max("trade_date").alias("_hi"))
    return (
        parsed.join(bounds, "symbol", "left")
        .where(F.col("_lo").isNull() | (F.col("trade_date") < F.col("_lo")) | (F.col("trade_date") > F.col("_hi")))
        .drop("_lo", "_hi")
    )


def update_daily_bars(spark: SparkSession, stored: DataFrame, parsed: DataFrame, store: str) -> DataFrame:
    """Append parsed bars outside each symbol's stored range to the bar store; return them.

    ``stored`` holds the bars known before this job ever ran; what it has
    appended since belongs to the stored range too, so inner holes stay open.
    """
    dates = stored.select("symbol", "trade_date").union(read_store(spark, store, schemas.BARS).select("symbol", "trade_date"))
    new = bars_to_append(dates, parsed)
    return insert_if_absent(spark, new, store, ["symbol", "trade_date"], schemas.BARS)


# ---------------------------------------------------------------- margin
def current_margin_state(spark: SparkSession, store: str) -> DataFrame:
    """The stored margin state: of each (symbol, trade_date) the row of the newest revision."""
    rows = read_store(spark, store, schemas.MARGIN_REVISIONS)
    newest = rows.groupBy("symbol", "trade_date").agg(F.max_by(F.struct(*rows.columns), "revision").alias("row"))
    return newest.select(*[f"row.{c}" for c in schemas.MARGIN_STATE.fieldNames()])


def update_margin_state(spark: SparkSession, margin_daily: DataFrame, bars: DataFrame, store: str) -> DataFrame:
    """Extend the stored margin state with new sessions; return the rows added.

    A symbol resumes from its latest stored row dated before its first
    session that has a margin row but no state.  It starts from scratch if it
    has no stored rows, or if a late report gave it a session within the
    warm-up.  A late report changes the cost of every later session: those
    rows are appended again under a higher revision, and readers take the
    newest (``current_margin_state``).  So the files only grow, and any
    sequence of runs reads as one run over all the inputs.
    """
    stored = checkpointed(current_margin_state(spark, store))
    revision = (read_store(spark, store, schemas.MARGIN_REVISIONS).agg(F.max("revision")).first()[0] or 0) + 1
    sess = margin_ops.margin_sessions(margin_daily, bars)
    day, first = F.col("trade_date"), F.col("_first")
    due = (
        sess.select("symbol", "trade_date")
        .join(stored.groupBy("symbol").agg(F.min("trade_date").alias("_first")), "symbol", "left")
        .join(stored.select("symbol", "trade_date", F.lit(True).alias("_held")), ["symbol", "trade_date"], "left")
        .groupBy("symbol")
        .agg(
            F.min(F.when(F.col("_held").isNull() & (day > first), day)).alias("_missing"),
            (F.max("_first").isNull() | (F.count_if(day < first) != margin_ops.WARMUP)).alias("_fresh"),
        )
    )
    seeds = (
        stored.join(due.where(~F.col("_fresh")), "symbol")
        .where(day < F.col("_missing"))
        .groupBy("symbol")
        .agg(F.max_by(F.struct("trade_date", "cost"), "trade_date").alias("s"))
        .select("symbol", F.col("s.trade_date").alias("_seed_date"), F.col("s.cost").alias("_seed_cost"))
    )
    cols = ["symbol", "trade_date", "buy", "sell", "prev_balance", "balance", "close"]
    no_seed = [F.lit(False).alias("is_seed"), F.lit(None).cast("double").alias("seed_cost")]
    from_scratch = sess.join(due.where("_fresh"), "symbol", "left_semi").select(*cols, *no_seed)
    continued = sess.join(seeds, "symbol").where(day > F.col("_seed_date")).select(*cols, *no_seed)
    seed_rows = seeds.select(
        "symbol",
        F.col("_seed_date").alias("trade_date"),
        *[F.lit(None).cast("long").alias(c) for c in ("buy", "sell", "prev_balance", "balance")],
        F.lit(None).cast("decimal(12,2)").alias("close"),
        F.lit(True).alias("is_seed"),
        F.col("_seed_cost").alias("seed_cost"),
    )
    folded = margin_ops.fold_cost(from_scratch.unionByName(continued).unionByName(seed_rows))
    names = schemas.MARGIN_STATE.fieldNames()
    added = checkpointed(folded.select(*names).subtract(stored.select(*names)))
    append_together(added.withColumn("revision", F.lit(revision)), store, ["symbol"])
    return added


# ---------------------------------------------------------------- alerts and reports
def latest_published(published: DataFrame, report: str) -> DataFrame:
    """Rows of the newest run that published ``report``."""
    rows = published.where(F.col("report") == report)
    newest = rows.agg(F.max("published_at").alias("published_at"))
    return rows.join(F.broadcast(newest), "published_at", "left_semi")


def signal_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Keys in exactly one of the new screen and the old snapshot, tagged added or removed.

    ``new`` holds (symbol, end_date, end_close); ``old`` holds (symbol,
    signal_date, close) with possible repeats.  An empty new screen is never
    a change: the result is then empty.
    """
    old_keys = old.groupBy("symbol", F.col("signal_date").alias("end_date")).agg(F.min("close").alias("old_close"))
    n_new = new.agg(F.count(F.lit(1)).alias("_n_new")).withColumn("_one", F.lit(1))
    both = new.select("symbol", "end_date", "end_close").join(old_keys, ["symbol", "end_date"], "full_outer")
    changes = both.where(F.col("end_close").isNull() | F.col("old_close").isNull()).select(
        "symbol",
        "end_date",
        F.coalesce("end_close", "old_close").alias("end_close"),
        F.when(F.col("old_close").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )
    return (
        changes.withColumn("_one", F.lit(1))
        .join(F.broadcast(n_new), "_one")
        .where(F.col("_n_new") > 0)
        .drop("_one", "_n_new")
    )


def last_snapshot(spark: SparkSession, folder: str, published: DataFrame, report: str) -> DataFrame:
    """What the last run reported: the snapshot in ``folder``, or before the first one, the last published rows."""
    own = read_store(spark, folder, schemas.SNAPSHOT)
    return latest_published(published, report).select("symbol", "signal_date", "close") if own.isEmpty() else own


def publish_recovery_alert(spark: SparkSession, screen: DataFrame, published: DataFrame, root: str) -> DataFrame:
    """Compare a screen with the last snapshot below ``root`` and return the changes.

    A non-empty screen then becomes the snapshot, so the next run reports only
    what is new to it.  Each added key goes to the alert table once.
    """
    snapshot = os.path.join(root, "recovery_snapshot")
    screen = checkpointed(screen)
    # Taken before the snapshot that they are compared with is replaced.
    changes = checkpointed(signal_changes(screen, last_snapshot(spark, snapshot, published, "recovery")))
    if not screen.isEmpty():
        rows = screen.select("symbol", F.col("end_date").alias("signal_date"), F.col("end_close").alias("close"))
        rows.write.mode("overwrite").parquet(snapshot)
    added = changes.where(F.col("change") == "added").select("symbol", F.col("end_date").alias("signal_date"), "end_close")
    insert_if_absent(spark, added, os.path.join(root, "recovery_alerts"), ["symbol", "signal_date"], schemas.ALERTS)
    return changes


def ranked_settings(screens: dict[str, DataFrame]) -> DataFrame:
    """The rows of several screens, each ranked within its setting by ratio, symbol and date."""
    rows = None
    for setting, df in screens.items():
        part = df.select(F.lit(setting).alias("setting"), "symbol", "trade_date", "cost", "ratio", "close")
        rows = part if rows is None else rows.unionByName(part)
    ranked = global_rank(rows, ["setting", "ratio", "symbol", "trade_date"], col="_pos")
    first = ranked.groupBy("setting").agg(F.min("_pos").alias("_first"))
    return ranked.join(F.broadcast(first), "setting").select(
        "setting", "symbol", "trade_date", "cost", "ratio", "close", (F.col("_pos") - F.col("_first") + 1).cast("int").alias("rank")
    )


def report_changed(new_keys: DataFrame, old_keys: DataFrame) -> DataFrame:
    """One row, one column ``published``: the key multisets differ, or nothing was published before."""
    diff = new_keys.exceptAll(old_keys).unionByName(old_keys.exceptAll(new_keys))
    n_diff = diff.agg(F.count(F.lit(1)).alias("_d")).withColumn("_one", F.lit(1))
    n_old = old_keys.agg(F.count(F.lit(1)).alias("_o")).withColumn("_one", F.lit(1))
    return n_diff.join(n_old, "_one").select(((F.col("_d") > 0) | (F.col("_o") == 0)).alias("published"))


def margin_stress_report(ranked: DataFrame, last: DataFrame) -> DataFrame:
    """The ranked report rows with the decision whether the report changed since the rows ``last``."""
    old = last.select("symbol", F.col("signal_date").alias("trade_date"))
    flag = report_changed(ranked.select("symbol", "trade_date"), old).withColumn("_one", F.lit(1))
    return ranked.withColumn("_one", F.lit(1)).join(F.broadcast(flag), "_one").drop("_one")


def publish_margin_report(spark: SparkSession, ranked: DataFrame, published: DataFrame, root: str) -> DataFrame:
    """Decide on the ranked report; if it changed, write an ordered CSV per setting and make it the snapshot."""
    snapshot = os.path.join(root, "margin_snapshot")
    report = checkpointed(margin_stress_report(ranked, last_snapshot(spark, snapshot, published, "margin_stress")))
    if not report.where("published").isEmpty():
        write_report(report.drop("published"), os.path.join(root, "margin_stress_report"), ["setting", "rank"], by="setting")
        report.select("symbol", F.col("trade_date").alias("signal_date"), F.col("close").cast("decimal(12,2)").alias("close")).write.mode("overwrite").parquet(snapshot)
    return report


# ---------------------------------------------------------------- retention
def keep_newest(
    spark: SparkSession, trades: DataFrame, margin_reports: DataFrame, broker_daily: DataFrame, concentration: DataFrame,
    folder: str, trade_days: int = 100, margin_days: int = 240,
) -> DataFrame:
    """Write what the job keeps to the new ``folder`` and return the raw dates found there.

    Raw trades and margin reports keep their newest dates and lose all others.
    ``broker_daily`` and ``concentration`` come trimmed already.  Each task
    writes the rows that it reads, so nothing is shuffled and the files keep the
    order in which the rows came.  The tables read stay as they are: once
    readers use the new folder, an older one can go.
    """
    kept = {"raw_trades": (trades, "trade_date", trade_days), "raw_margin": (margin_reports, "report_date", margin_days)}
    dates = None
    for name, (rows, day, n) in kept.items():
        oldest = newest_dates(rows, day, n).agg(F.min("kept_date")).first()[0]
        rows.where(F.col(day) >= F.lit(oldest)).write.mode("append").parquet(f"{folder}/{name}")
        found = read_store(spark, f"{folder}/{name}", rows.schema).select(F.lit(name).alias("dataset"), F.col(day).alias("kept_date")).distinct()
        dates = found if dates is None else dates.unionByName(found)
    broker_daily.write.mode("append").parquet(f"{folder}/broker_daily")
    concentration.write.mode("append").parquet(f"{folder}/concentration")
    return dates


# ---------------------------------------------------------------- episodes
def update_accumulation_trace(spark: SparkSession, trace: DataFrame, store: str) -> DataFrame:
    """Store the episode trace keyed by (symbol, episode_start, trade_date); rows of stored episodes that
    reach new sessions are added, stored rows are never rewritten."""
    return insert_if_absent(spark, trace, store, ["symbol", "episode_start", "trade_date"], schemas.TRACE)
