"""Named queries over a data folder.

Each function takes a Spark session and the folder holding the landed tables
and returns a DataFrame; no fact table is collected.  Parameters default to
the values of the daily job; pass others as keywords.  The daily jobs
(``update_*``, ``rebuild_*``, ``daily_run``) write their stores below a
folder they are given, or a fresh one below the shared checkpoint folder,
and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow import schemas
from lotflow.operators import backtest
from lotflow.operators import bars as bars_ops
from lotflow.operators import broker_flow as flow
from lotflow.operators import indicators as ind
from lotflow.operators import margin as margin_ops
from lotflow.operators import screens, selection
from lotflow.operators import sequences as seq_ops
from lotflow.plans import jobs
from lotflow.session import checkpointed, scratch_dir, stored
from lotflow.sinks import archive as archive_sink
from lotflow.sinks.stores import read_store, write_report
from lotflow.sources import payloads, reports, watch
from lotflow.sources.broker_archive import choose_archive_root, clean_records
from lotflow.sources.broker_archive import load_broker_archive as _load_archive
from lotflow.sources.margin import read_margin_reports as read_margin
from lotflow.sources.tables import Tables

AS_OF = dt.date(2024, 12, 31)


# ---------------------------------------------------------------- shared inputs
def bars_of(spark: SparkSession, base: str) -> DataFrame:
    return bars_ops.clean_daily_bars(Tables(spark, base).daily_bars)


def archive_of(spark: SparkSession, base: str, by_day: bool = False) -> DataFrame:
    return _load_archive(Tables(spark, base).broker_trades, by_day)


def daily_of(spark: SparkSession, base: str) -> DataFrame:
    return flow.broker_daily_net(archive_of(spark, base, by_day=True))


def conc_of(spark: SparkSession, base: str, period: int = 20, top_k=15, lookahead_volume: bool = False) -> DataFrame:
    """Rolling concentration; the nets are written once, as both the sessions and the sums are read from them."""
    daily = stored(daily_of(spark, base).select(*flow.NET_COLUMNS), "broker-nets")
    return flow.rolling_concentration(daily, bars_of(spark, base), period, top_k, lookahead_volume)


# ---------------------------------------------------------------- bars and archive
def clean_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """One usable bar per symbol and session."""
    return bars_of(spark, base)


def newest_sessions(spark: SparkSession, base: str, as_of=AS_OF, n: int = 120) -> DataFrame:
    """Each symbol's newest n sessions on or before as_of, numbered back from the newest."""
    return bars_ops.newest_sessions(bars_of(spark, base), as_of, n)


def load_broker_archive(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned archive records: one root per date, no replays, broker code split from name."""
    return archive_of(spark, base, by_day=True)


# ---------------------------------------------------------------- broker flow
def broker_daily_net(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, day and broker: net shares, net amount and volume-weighted prices, in one shuffle of the records."""
    return daily_of(spark, base)


def rolling_concentration(spark: SparkSession, base: str, period: int = 20, top_k: int = 15) -> DataFrame:
    """20-session top-15 broker concentration for every symbol and session."""
    return conc_of(spark, base, period, top_k)


def concentration_lookahead_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Rolling concentration whose window volume also holds the next session, as backfills computed it."""
    return conc_of(spark, base, lookahead_volume=True).select("symbol", "trade_date", "conc")


def interval_concentration(spark: SparkSession, base: str, start="2024-10-01", end="2024-10-31", top_k=15):
    """Top-k concentration of each symbol over one date range."""
    return flow.interval_concentration(daily_of(spark, base), bars_of(spark, base), start, end, top_k)


def broker_leaders(spark: SparkSession, base: str, start="2024-10-01", end="2024-10-31", top_k=15):
    """The k biggest net buyers and sellers of each symbol over a date range."""
    return flow.broker_leaders(daily_of(spark, base), start, end, top_k)


def concentration_wide(spark: SparkSession, base: str) -> DataFrame:
    """Close, volume and 20-session concentration for top 15, 30 and 60 side by side."""
    ks = (15, 30, 60)
    return flow.concentration_wide(conc_of(spark, base, top_k=ks), bars_of(spark, base), ks)


def daily_top_flow(spark: SparkSession, base: str, top_k: int = 15) -> DataFrame:
    """Per symbol and day, net shares of the k biggest buyers and of the k biggest sellers."""
    return flow.daily_top_flow(daily_of(spark, base), top_k)


def top_flow_ratio(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Daily top-k totals against their means over the previous n days."""
    return flow.top_flow_ratio(flow.daily_top_flow(daily_of(spark, base), 15), n)


# ---------------------------------------------------------------- indicators
def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    return ind.moving_averages(bars_of(spark, base))


def ma_deviation(spark: SparkSession, base: str) -> DataFrame:
    return ind.ma_deviation(ind.with_moving_averages(bars_of(spark, base)))


def price_slopes(spark: SparkSession, base: str) -> DataFrame:
    return ind.price_slopes(ind.with_moving_averages(bars_of(spark, base)))


def bollinger_bands(spark: SparkSession, base: str) -> DataFrame:
    return ind.bollinger_bands(bars_of(spark, base))


def bandwidth_stats(spark: SparkSession, base: str) -> DataFrame:
    return ind.bandwidth_stats(ind.band_columns(bars_of(spark, base)))


def band_position(spark: SparkSession, base: str) -> DataFrame:
    return ind.band_position(ind.band_columns(bars_of(spark, base)))


def volume_ratio(spark: SparkSession, base: str) -> DataFrame:
    return ind.volume_ratio(bars_of(spark, base))


def concentration_slope(spark: SparkSession, base: str) -> DataFrame:
    return ind.concentration_slope(conc_of(spark, base))


def sign_persistence(spark: SparkSession, base: str) -> DataFrame:
    return ind.sign_persistence(conc_of(spark, base))


def symbol_feature_panel(spark: SparkSession, base: str) -> DataFrame:
    bars = bars_of(spark, base)
    return ind.symbol_feature_panel(bars, conc_of(spark, base))



# ---------------------------------------------------------------- margin
def margin_daily_of(spark: SparkSession, base: str) -> DataFrame:
    return read_margin(Tables(spark, base).margin_reports)


def margin_cost_of(spark: SparkSession, base: str) -> DataFrame:
    return margin_ops.margin_cost(margin_daily_of(spark, base), bars_of(spark, base))


def ratio_state_of(spark: SparkSession, base: str) -> DataFrame:
    return margin_ops.ratio_state(margin_cost_of(spark, base))


def read_margin_reports(spark: SparkSession, base: str) -> DataFrame:
    """One margin row per symbol and report date, from the first fetch of each date."""
    return margin_daily_of(spark, base)


def margin_cost(spark: SparkSession, base: str) -> DataFrame:
    """Running margin cost and maintenance ratio after a 120-session warm-up."""
    return margin_cost_of(spark, base)


def margin_dips(spark: SparkSession, base: str, window: int = 10, gap: float = 0.06) -> DataFrame:
    """Sessions whose ratio is more than 6% below its 10-session mean."""
    return margin_ops.margin_dips(margin_cost_of(spark, base), window, gap).select(
        "symbol", "trade_date", "ratio", "cost", "ratio_mean", "cost_mean", "dip"
    )


def margin_dip_ends(spark: SparkSession, base: str, window: int = 10, gap: float = 0.06) -> DataFrame:
    """The last session of each run of consecutive margin dips."""
    dips = margin_ops.margin_dips(margin_cost_of(spark, base), window, gap)
    return margin_ops.margin_dip_ends(dips).select("symbol", "trade_date", "ratio", "cost", "dip")


def margin_dip_ends_legacy(spark: SparkSession, base: str, window: int = 10, gap: float = 0.06) -> DataFrame:
    """Dip run ends with the two edge rules of the long-standing live report."""
    return margin_ops.margin_dip_ends_legacy(margin_ops.margin_dips(margin_cost_of(spark, base), window, gap))


def margin_stress_screen(spark: SparkSession, base: str, as_of=AS_OF, days: int = 10) -> DataFrame:
    """Recent dip-run ends with the ratio between 80 and 130, lowest first."""
    return margin_ops.margin_stress_screen(margin_cost_of(spark, base), as_of, days)


def adaptive_stress_screen(spark: SparkSession, base: str, as_of=AS_OF, target: int = 100) -> DataFrame:
    """The stress screen with the dip gap loosened from 10% to 1% until it reaches the target."""
    return margin_ops.adaptive_stress_screen(margin_cost_of(spark, base), as_of, target)


def ratio_extremes_since(spark: SparkSession, base: str, start="2024-07-01", k: int = 2) -> DataFrame:
    """Each symbol's two lowest ratios dated after start."""
    return margin_ops.ratio_extremes_since(ratio_state_of(spark, base), start, k)


def record_extremes(spark: SparkSession, base: str, after="2024-10-01", k: int = 2) -> DataFrame:
    """Each symbol's two all-time lowest ratios, kept when dated after a date."""
    return margin_ops.record_extremes(ratio_state_of(spark, base), after, None, k)


def market_record_lows(spark: SparkSession, base: str, after="2024-10-01") -> DataFrame:
    """Symbols whose all-time lowest ratio was set after a date."""
    return margin_ops.market_record_lows(ratio_state_of(spark, base), after)


def ratio_threshold_hits(
    spark: SparkSession, base: str, start="2024-09-02", days: int = 30, value: float = 120, action: str = "low"
) -> DataFrame:
    """Sessions within days after start where the ratio is at or below value."""
    return margin_ops.ratio_threshold_hits(ratio_state_of(spark, base), start, days, value, action)


def missing_margin_days(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of margin-tracked symbols without a margin row."""
    return margin_ops.missing_margin_days(bars_of(spark, base), margin_daily_of(spark, base))


def read_watch_rules(spark: SparkSession, base: str) -> DataFrame:
    """Typed watch rules with blank range and threshold defaulted to 10."""
    return watch.read_watch_rules(Tables(spark, base).watch_rules)


def read_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """The watchlist as a clean set of symbols."""
    return watch.read_watchlist(Tables(spark, base).watchlist)


def watch_rule_check(spark: SparkSession, base: str) -> DataFrame:
    """Hits of every watch rule against maintenance ratios; rules without hits stay."""
    return margin_ops.evaluate_watch_rules(read_watch_rules(spark, base), ratio_state_of(spark, base))


# ---------------------------------------------------------------- concentration screens and event studies
def bands_of(spark: SparkSession, base: str) -> DataFrame:
    return ind.band_columns(bars_of(spark, base))


def intervals_of(spark: SparkSession, base: str, lookback: int = 600, as_of=AS_OF) -> DataFrame:
    return seq_ops.recovery_intervals(conc_of(spark, base), as_of, lookback)


def recovery_candidates(spark: SparkSession, base: str, as_of=AS_OF, lookback: int = 300) -> DataFrame:
    """Slightly negative concentration with ten rising 5-row slopes, within a look-back before as_of."""
    seq = seq_ops.concentration_sequence(conc_of(spark, base), as_of, lookback)
    return seq_ops.recovery_candidates(seq, as_of, lookback).select("symbol", "trade_date", "conc", "slope5")


def debounced_candidates(spark: SparkSession, base: str, as_of=AS_OF, lookback: int = 600, gap: int = 5) -> DataFrame:
    """Recovery candidates at least five sessions after the previous candidate."""
    seq = seq_ops.concentration_sequence(conc_of(spark, base), as_of, lookback)
    cands = seq_ops.recovery_candidates(seq, as_of, lookback)
    return seq_ops.debounce(cands, gap).select("symbol", "trade_date", "conc")


def last_regime_cross(spark: SparkSession, base: str, as_of=AS_OF, lookback: int = 600) -> DataFrame:
    """For each debounced candidate, the end of the latest long positive run that turned negative."""
    seq = seq_ops.concentration_sequence(conc_of(spark, base), as_of, lookback)
    return seq_ops.regime_crosses_of_candidates(seq, as_of, lookback)


def recovery_intervals(spark: SparkSession, base: str, as_of=AS_OF, lookback: int = 600) -> DataFrame:
    """Intervals from the end of a long positive run to a later recovery candidate."""
    return intervals_of(spark, base, lookback, as_of)


def forward_outcome(spark: SparkSession, base: str, as_of=AS_OF, lookback: int = 600) -> DataFrame:
    """Gain or loss over the 60 sessions after each recovery signal."""
    ends = intervals_of(spark, base, lookback, as_of).select("symbol", F.col("end_date").alias("signal_date"))
    return seq_ops.forward_outcome(ends, bars_of(spark, base))


def lower_band_breaches(spark: SparkSession, base: str, as_of=AS_OF, lookback: int = 600) -> DataFrame:
    """Closes below the lower band within each recovery interval."""
    return seq_ops.lower_band_breaches(intervals_of(spark, base, lookback, as_of), bands_of(spark, base))


def recovery_event_study(spark: SparkSession, base: str, as_of=AS_OF, lookback: int = 100) -> DataFrame:
    """Scored recovery intervals: outcome and band statistics side by side."""
    bars = bars_of(spark, base)
    return seq_ops.recovery_event_study(intervals_of(spark, base, lookback, as_of), bars, ind.band_columns(bars))


def recovery_screen(spark: SparkSession, base: str, as_of=AS_OF, lookback: int = 100) -> DataFrame:
    """The daily recovery screen: moderate band width and end close above 30."""
    bars = bars_of(spark, base)
    return seq_ops.recovery_screen(intervals_of(spark, base, lookback, as_of), bars, ind.band_columns(bars))


def trend_segments(spark: SparkSession, base: str, as_of=AS_OF, lookback: int = 600) -> DataFrame:
    """Recovery intervals split at flat points of the 20-session average."""
    slopes = ind.slope_columns(ind.with_moving_averages(bars_of(spark, base)))
    return seq_ops.trend_segments(intervals_of(spark, base, lookback, as_of), slopes)


def long_regimes(spark: SparkSession, base: str) -> DataFrame:
    """Long negative concentration runs entered from a positive row, where ma20 fell."""
    seq = seq_ops.concentration_sequence(conc_of(spark, base))
    return seq_ops.long_regimes(seq, ind.with_moving_averages(bars_of(spark, base)))


def regime_history(spark: SparkSession, base: str) -> DataFrame:
    """Every long concentration run of either sign, the price across it and the long run it turned from."""
    seq = seq_ops.concentration_sequence(conc_of(spark, base))
    return seq_ops.regime_history(seq, ind.with_moving_averages(bars_of(spark, base)))


def broker_track_record(spark: SparkSession, base: str) -> DataFrame:
    """How prices moved after the days on which each broker was among a symbol's 15 biggest net buyers."""
    return seq_ops.broker_track_record(daily_of(spark, base), bars_of(spark, base))


def sign_flip_signals(spark: SparkSession, base: str) -> DataFrame:
    """Five positive concentration rows after mostly negative ones."""
    return seq_ops.sign_flip_signals(ind.sign_persistence(conc_of(spark, base)))


def signal_trailing_extremes(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Trailing 20-session close extremes at the first day of each sign-flip run."""
    conc = conc_of(spark, base)
    starts = seq_ops.run_starts(seq_ops.sign_flip_signals(ind.sign_persistence(conc)), seq_ops.concentration_sequence(conc))
    return seq_ops.trailing_extremes(starts, bars_of(spark, base), n)


def accumulation_of(spark: SparkSession, base: str) -> DataFrame:
    conc = conc_of(spark, base)
    bw = ind.bandwidth_columns(bands_of(spark, base))
    return seq_ops.accumulation_signals(ind.concentration_slope(conc), bw)


def accumulation_signals(spark: SparkSession, base: str) -> DataFrame:
    """Low but rising concentration while the band stays narrow."""
    return accumulation_of(spark, base).select("symbol", "trade_date", "conc", "slope5", "bw_ma10")


def signal_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Accumulation signals on consecutive sessions grouped into episodes."""
    return seq_ops.signal_episodes(accumulation_of(spark, base), seq_ops.concentration_sequence(conc_of(spark, base)))


def trace_into(spark: SparkSession, conc: DataFrame, bars: DataFrame, store: str, n: int = 20) -> DataFrame:
    """Store the accumulation trace of a concentration sequence; the features are written once, as the trace reads them several times."""
    slopes = ind.concentration_slope(conc).select("symbol", "trade_date", "conc", "slope5")
    widths = ind.bandwidth_columns(ind.band_columns(bars)).select("symbol", "trade_date", "bw_ma10")
    feats = stored(slopes.join(widths, ["symbol", "trade_date"]), "accumulation-features")
    trace = seq_ops.episode_trace(feats, seq_ops.accumulation_signals(feats, feats), n)
    jobs.update_accumulation_trace(spark, trace, store)
    return read_store(spark, store, schemas.TRACE)


def accumulation_trace(spark: SparkSession, base: str, n: int = 20, store: str | None = None) -> DataFrame:
    """Accumulation episodes extended with the sessions that follow, up to 20 rows each, as stored."""
    store = store or scratch_dir(spark, "accumulation-trace")
    return trace_into(spark, conc_of(spark, base), bars_of(spark, base), store, n)


def recent_episodes(spark: SparkSession, base: str, as_of=AS_OF, days: int = 120) -> DataFrame:
    """Accumulation episodes that started within 120 days before as_of, with the start close."""
    return seq_ops.recent_episodes(signal_episodes(spark, base), bars_of(spark, base), as_of, days)


# ---------------------------------------------------------------- price and volume screens
def screen_features_of(spark: SparkSession, base: str, as_of=AS_OF, n: int = 0) -> DataFrame:
    """Screen indicators over each symbol's newest sessions, enough for a look-back of ``n`` sessions."""
    return screens.screen_features(screens.recent_bars(bars_of(spark, base), as_of, screens.sessions_needed(n)))


def momentum_screen(spark: SparkSession, base: str, as_of=AS_OF, n: int = 20) -> DataFrame:
    """Newest close more than 10% above the close n sessions earlier."""
    return screens.momentum_screen(screen_features_of(spark, base, as_of, n), n)


def volume_surge_screen(spark: SparkSession, base: str, as_of=AS_OF, n: int = 10) -> DataFrame:
    """A volume surge on any of the newest n sessions."""
    return screens.volume_surge_screen(screen_features_of(spark, base, as_of, n), n)


def ma_pullback_screen(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Low-priced dips just below ma10 at a falling ma60."""
    return screens.ma_pullback_screen(screen_features_of(spark, base, as_of))


def ma_convergence_screen(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Averages converging just above a rising ma60."""
    return screens.ma_convergence_screen(screen_features_of(spark, base, as_of))


def falling_ma_touch_screen(spark: SparkSession, base: str, as_of=AS_OF, n: int = 5) -> DataFrame:
    """The latest touch of a falling ma60."""
    return screens.falling_ma_touch_screen(screen_features_of(spark, base, as_of, n), n)


def price_range_screen(spark: SparkSession, base: str, as_of=AS_OF, lo: float = 20, hi: float = 50) -> DataFrame:
    """ma20 in a price band and up at most 2% over 18 sessions."""
    return screens.price_range_screen(screen_features_of(spark, base, as_of), lo, hi)


def sustained_volume_screen(spark: SparkSession, base: str, as_of=AS_OF, n: int = 5, lots: int = 200) -> DataFrame:
    """Volume above a lot threshold on each of the newest n sessions."""
    return screens.sustained_volume_screen(screen_features_of(spark, base, as_of, n), n, lots)


def squeeze_screen(spark: SparkSession, base: str, as_of=AS_OF, n: int = 5) -> DataFrame:
    """Rounded band width below 0.05 on each of the newest n sessions."""
    return screens.squeeze_screen(screen_features_of(spark, base, as_of, n), n)


def squeeze_breakouts(spark: SparkSession, base: str, as_of=AS_OF, n: int = 120, lo: float = 1, hi: float = 5):
    """Breakouts near the top of a narrow 1.2-deviation band on raised volume."""
    return screens.squeeze_breakouts(screen_features_of(spark, base, as_of, n), n, lo, hi)


def breakout_pullback_screen(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """The latest squeeze breakout held."""
    feat = screen_features_of(spark, base, as_of)
    return screens.breakout_pullback_screen(feat, screens.squeeze_breakouts(feat))


def squeeze_length(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Sessions of narrow band before each symbol's latest breakout."""
    feat = screen_features_of(spark, base, as_of)
    return screens.squeeze_length(feat, screens.squeeze_breakouts(feat))


def volume_breakouts(spark: SparkSession, base: str, as_of=AS_OF, n: int = 120, ratio: float = 1.5) -> DataFrame:
    """Closes above the upper band on raised volume."""
    return screens.volume_breakouts(screen_features_of(spark, base, as_of, n), n, ratio)


def market_screen_summary(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Which symbols pass each price and volume screen, and how often.

    The twelve screens share one feature table; it is checkpointed once (each
    symbol's newest sessions only, so it stays small) instead of being
    recomputed by every screen.
    """
    return screens.market_screen_summary(checkpointed(screen_features_of(spark, base, as_of)))


def screen_backtest(spark: SparkSession, base: str) -> DataFrame:
    """What prices did over the 60 sessions after each time that a symbol newly entered a screen."""
    return backtest.screen_backtest(bars_of(spark, base))


def recovery_alert_replay(spark: SparkSession, base: str) -> DataFrame:
    """The changes that the daily recovery alert would have reported on every trading date so far."""
    bars = bars_of(spark, base)
    return backtest.recovery_alert_replay(conc_of(spark, base), bars, ind.band_columns(bars))


# ---------------------------------------------------------------- landed payloads and reports
def read_exchange_bars(spark: SparkSession, base: str) -> DataFrame:
    """Daily bars parsed from monthly exchange payloads."""
    return payloads.read_exchange_bars(Tables(spark, base).landed_files)


def read_chart_bars(spark: SparkSession, base: str) -> DataFrame:
    """Daily bars parsed from chart scripts."""
    return payloads.read_chart_bars(Tables(spark, base).landed_files)


def read_security_listing(spark: SparkSession, base: str) -> DataFrame:
    """Listed stocks between the stock and warrant section rows of the listing pages."""
    return payloads.read_security_listing(Tables(spark, base).landed_files)


def read_broker_trade_json(spark: SparkSession, base: str) -> DataFrame:
    """Broker trade rows from header-named payloads."""
    return payloads.read_broker_trade_json(Tables(spark, base).landed_files)


def read_broker_net_json(spark: SparkSession, base: str) -> DataFrame:
    """Already-netted broker rows from accepted payloads."""
    return payloads.read_broker_net_json(Tables(spark, base).landed_files)


def read_vendor_bars(spark: SparkSession, base: str) -> DataFrame:
    """Vendor bar rows from nested payloads."""
    return payloads.read_vendor_bars(Tables(spark, base).landed_files)


def ingest_broker_reports(spark: SparkSession, base: str, archive: str | None = None) -> DataFrame:
    """Trade records unfolded from landed broker report text; days not archived yet go to the folder ``archive``."""
    archive = archive or scratch_dir(spark, "broker-archive")
    t = Tables(spark, base)
    records = stored(reports.unfold_broker_reports(t.report_lines), "report-records")
    held = t.broker_trades.select("trade_date", "symbol").union(archive_sink.archived_pairs(spark, archive))
    archive_sink.write_broker_archive(records, held, archive)
    return records


# ---------------------------------------------------------------- selection and gap finding
def refresh_universe(spark: SparkSession, base: str) -> DataFrame:
    """Stored or watched symbols that are still listed, least recently updated first."""
    return selection.tracked_universe(bars_of(spark, base), read_watchlist(spark, base), read_security_listing(spark, base))


def missing_bar_months(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Months of bars to fetch per tracked symbol, or one bulk request."""
    return selection.missing_bar_months(refresh_universe(spark, base), bars_of(spark, base), as_of)


def pending_broker_days(spark: SparkSession, base: str) -> DataFrame:
    """Bar dates whose broker flows are not netted yet."""
    return selection.pending_broker_days(bars_of(spark, base), archive_of(spark, base))


def stale_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Symbols whose concentration lags their newest bar."""
    return selection.stale_symbols(bars_of(spark, base), conc_of(spark, base))


def reconcile_margin_archives(spark: SparkSession, base: str) -> DataFrame:
    """Trading dates to fetch into the local margin archive and local dates to upload.

    What each archive holds comes from the listing of its files; only complete
    daily files count, not partial downloads, renamed copies or stray files.
    The trading calendar is the set of bar dates.
    """
    files = Tables(spark, base).margin_archive_files
    day = F.to_date(F.regexp_extract("path", r"^financing/(?:\d{4}/)?(\d{8})\.gz$", 1), "yyyyMMdd")
    held = files.where(F.col("path").rlike(r"^financing/(\d{4}/)?\d{8}\.gz$")).select("archive", day.alias("trade_date")).distinct()
    local, remote = (held.where(F.col("archive") == x).select("trade_date") for x in ("local", "remote"))
    calendar = bars_of(spark, base).select("trade_date").distinct()
    return selection.reconcile_archives(calendar, local, remote)


def retention_cleanup(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Keep the 100 newest dates of raw trades, the 240 newest of raw margin reports and each symbol's newest 120
    sessions of broker nets and concentration in a new folder; the raw dates found there."""
    root = root or scratch_dir(spark, "retention")
    t, bars = Tables(spark, base), bars_of(spark, base)
    jobs.update_broker_daily(spark, daily_of(spark, base), bars, f"{root}/broker_daily")
    daily = stored(jobs.current_broker_days(spark, f"{root}/broker_daily", bars), "broker-days")
    jobs.update_concentration(spark, daily, bars, f"{root}/concentration")
    conc = jobs.current_concentration(spark, f"{root}/concentration", daily, bars)
    return jobs.keep_newest(spark, t.broker_trades, t.margin_reports, daily, conc, f"{root}/kept")


# ---------------------------------------------------------------- daily jobs, each run into a fresh store
def update_broker_daily(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Broker nets of pending days within each symbol's newest 120 sessions, stored without rewriting."""
    store = store or scratch_dir(spark, "broker_daily")
    bars = bars_of(spark, base)
    jobs.update_broker_daily(spark, daily_of(spark, base), bars, store)
    return jobs.current_broker_days(spark, store, bars)


def update_concentration(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Concentration for periods 20 and 10, top 15, over the stored broker days; only new windows."""
    root = root or scratch_dir(spark, "daily")
    bars = bars_of(spark, base)
    daily_store = os.path.join(root, "broker_daily")
    jobs.update_broker_daily(spark, daily_of(spark, base), bars, daily_store)
    conc_store = os.path.join(root, "concentration")
    daily = stored(jobs.current_broker_days(spark, daily_store, bars), "broker-days")
    jobs.update_concentration(spark, daily, bars, conc_store)
    return jobs.current_concentration(spark, conc_store, daily, bars)


def rebuild_concentration_variant(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Concentration with period 20 and top 60, replacing only that variant in the store."""
    store = store or scratch_dir(spark, "concentration")
    return jobs.rebuild_concentration_variant(spark, daily_of(spark, base), bars_of(spark, base), store)


def parsed_bars_of(spark: SparkSession, base: str) -> DataFrame:
    files = Tables(spark, base).landed_files
    return jobs.choose_parsed_bars(payloads.read_exchange_bars(files), payloads.read_chart_bars(files))


def update_daily_bars(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Parsed bars appended outside each symbol's stored date range."""
    store = store or scratch_dir(spark, "bars")
    return jobs.update_daily_bars(spark, Tables(spark, base).daily_bars, parsed_bars_of(spark, base), store)


def update_margin_state(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The stored margin state after a run that resumes each symbol from its stored cost."""
    store = store or scratch_dir(spark, "margin_state")
    jobs.update_margin_state(spark, margin_daily_of(spark, base), bars_of(spark, base), store)
    return jobs.current_margin_state(spark, store)


def recovery_alert(spark: SparkSession, base: str, as_of=AS_OF, root: str | None = None) -> DataFrame:
    """Recovery signals added to or removed from the last snapshot."""
    root = root or scratch_dir(spark, "recovery-alert")
    return jobs.publish_recovery_alert(spark, recovery_screen(spark, base, as_of), Tables(spark, base).published_signals, root)


STRESS_SETTINGS = {"100_10_10": (100, 10, 10), "100_20_30": (100, 20, 30)}


def ranked_stress(cost: DataFrame, as_of) -> DataFrame:
    """The adaptive stress screen in its two daily settings, ranked."""
    return jobs.ranked_settings({
        name: margin_ops.adaptive_stress_screen(cost, as_of, target=target, window=window, days=days)
        for name, (target, window, days) in STRESS_SETTINGS.items()
    })


def margin_stress_report(spark: SparkSession, base: str, as_of=AS_OF, root: str | None = None) -> DataFrame:
    """The adaptive stress screen in its two daily settings, ranked, with the publish decision."""
    root = root or scratch_dir(spark, "margin-report")
    ranked = ranked_stress(stored(margin_cost_of(spark, base), "margin-cost"), as_of)
    return jobs.publish_margin_report(spark, ranked, Tables(spark, base).published_signals, root)


# ---------------------------------------------------------------- the whole daily run
def daily_run(spark: SparkSession, base: str, as_of=AS_OF, root: str | None = None) -> DataFrame:
    """The daily run in dependency order, writing every table below ``root``; one summary row per step.

    Watch rules, margin update, broker report ingest, universe, bars,
    broker nets and concentration, clean-up, screens and alerts.  Newly
    archived reports and appended bars reach the broker nets and the
    concentration of the same run.  Each step writes through the stores, so
    rerunning the whole run adds nothing to them; lists that describe one run
    go to a new folder below ``runs``.
    """
    root = root or scratch_dir(spark, "daily-run")
    run = f"{root}/runs/{uuid.uuid4().hex[:12]}"
    t = Tables(spark, base)
    bars = bars_of(spark, base)
    steps: list[tuple[str, str, int]] = []

    def done(step: str, table: str, df: DataFrame) -> None:
        steps.append((step, table, df.count()))

    hits = stored(watch_rule_check(spark, base), "watch-rule-hits")
    write_report(hits, os.path.join(root, "watch_rule_hits"), ["rule_id", "trade_date"])
    done("watch rules", "watch_rule_hits", hits)

    state_store = os.path.join(root, "margin_state")
    jobs.update_margin_state(spark, margin_daily_of(spark, base), bars, state_store)
    done("margin update", "margin_state", jobs.current_margin_state(spark, state_store))

    archive_root = f"{root}/broker_archive"
    ingest_broker_reports(spark, base, archive_root)
    done("broker ingest", "broker_archive", archive_sink.archived_pairs(spark, archive_root))

    universe = refresh_universe(spark, base)
    universe.write.parquet(f"{run}/universe")
    done("universe", "universe", universe)

    appended = jobs.update_daily_bars(spark, t.daily_bars, parsed_bars_of(spark, base), os.path.join(root, "bars"))
    done("bars", "bars", appended)

    bars = bars.unionByName(read_store(spark, f"{root}/bars", schemas.BARS).select(*bars.columns))
    landed = archive_sink.read_broker_archive(spark, [archive_root]).withColumn("landed_at", F.lit(None).cast("timestamp"))
    trades = choose_archive_root(t.broker_trades).drop("archive_root").unionByName(landed)
    # Netted once for the stored broker days and for the episodes, which need the whole history.
    nets = stored(flow.broker_daily_net(clean_records(trades, by_day=True)), "broker-nets")
    daily_store = os.path.join(root, "broker_daily")
    jobs.update_broker_daily(spark, nets, bars, daily_store)
    daily = stored(jobs.current_broker_days(spark, daily_store, bars), "broker-days")
    done("broker nets", "broker_daily", daily)
    conc_store = os.path.join(root, "concentration")
    jobs.update_concentration(spark, daily, bars, conc_store)
    conc = stored(jobs.current_concentration(spark, conc_store, daily, bars), "concentration")
    done("concentration", "concentration", conc)

    kept = jobs.keep_newest(spark, t.broker_trades, t.margin_reports, daily, conc, f"{run}/kept")
    done("clean-up", "kept", kept)

    # The screens and alerts read what this run has stored, the newest day included.
    bars = stored(bars, "bars")
    whole = flow.rolling_concentration(nets, bars)
    done("screens", "accumulation_trace", trace_into(spark, whole, bars, f"{root}/accumulation_trace"))

    summary = screens.market_screen_summary(checkpointed(screens.screen_features(screens.recent_bars(bars, as_of))))
    write_report(summary, os.path.join(root, "screen_summary"), ["screen", "symbol"])
    done("screens", "screen_summary", summary)

    newest = conc.where("period = 20 and top_k = 15")
    intervals = seq_ops.recovery_intervals(newest, as_of, lookback=100)
    screen = seq_ops.recovery_screen(intervals, bars, ind.band_columns(bars))
    done("alerts", "recovery_changes", jobs.publish_recovery_alert(spark, screen, t.published_signals, root))
    state = jobs.current_margin_state(spark, state_store).join(bars.select("symbol", "trade_date", "close"), ["symbol", "trade_date"])
    report = jobs.publish_margin_report(spark, ranked_stress(stored(state, "margin-cost"), as_of), t.published_signals, root)
    done("alerts", "margin_stress_report", report)

    return spark.createDataFrame(steps, "step string, table string, rows long")
