"""Spark jobs against independent DuckDB SQL over the same landed tables."""

from __future__ import annotations

import pytest

from lotflow.plans import catalog
from lotflow.plans import reference_sql as ref

from .conftest import assert_same_rows, duck_for, duck_rows, sf_dir, spark_rows

CASES = [
    ("clean_daily_bars", ref.CLEAN_DAILY_BARS, 2),
    ("load_broker_archive", ref.LOAD_BROKER_ARCHIVE, 3),
    ("broker_daily_net", ref.BROKER_DAILY_NET, 3),
    ("rolling_concentration", ref.ROLLING_CONCENTRATION, 4),
    ("concentration_lookahead_backfill", ref.CONCENTRATION_LOOKAHEAD_BACKFILL, 2),
    ("read_margin_reports", ref.READ_MARGIN_REPORTS, 2),
    ("margin_cost", ref.MARGIN_COST, 2),
    ("moving_averages", ref.MOVING_AVERAGES, 2),
    ("bollinger_bands", ref.BOLLINGER_BANDS, 2),
    ("volume_ratio", ref.VOLUME_RATIO, 2),
    ("read_watchlist", ref.READ_WATCHLIST, 1),
    ("missing_margin_days", ref.MISSING_MARGIN_DAYS, 2),
    ("pending_broker_days", ref.PENDING_BROKER_DAYS, 2),
    ("retention_cleanup", ref.RETENTION_CLEANUP, 2),
    ("sign_persistence", ref.SIGN_PERSISTENCE, 2),
    ("concentration_slope", ref.CONCENTRATION_SLOPE, 2),
    ("broker_leaders", ref.BROKER_LEADERS, 3),
    ("interval_concentration", ref.INTERVAL_CONCENTRATION, 1),
    ("daily_top_flow", ref.DAILY_TOP_FLOW, 2),
    ("newest_sessions", ref.NEWEST_SESSIONS, 2),
    ("momentum_screen", ref.MOMENTUM_SCREEN, 1),
    ("volume_surge_screen", ref.VOLUME_SURGE_SCREEN, 1),
    ("sustained_volume_screen", ref.SUSTAINED_VOLUME_SCREEN, 1),
    ("read_exchange_bars", ref.READ_EXCHANGE_BARS, 2),
    ("market_record_lows", ref.MARKET_RECORD_LOWS, 1),
    ("ratio_extremes_since", ref.RATIO_EXTREMES_SINCE, 2),
    ("record_extremes", ref.RECORD_EXTREMES, 2),
    ("ratio_threshold_hits", ref.RATIO_THRESHOLD_HITS, 2),
    ("margin_dips", ref.MARGIN_DIPS, 2),
    ("recovery_candidates", ref.RECOVERY_CANDIDATES, 2),
    ("debounced_candidates", ref.DEBOUNCED_CANDIDATES, 2),
    ("recovery_intervals", ref.RECOVERY_INTERVALS, 3),
    ("last_regime_cross", ref.LAST_REGIME_CROSS, 2),
    ("forward_outcome", ref.FORWARD_OUTCOME, 2),
    ("lower_band_breaches", ref.LOWER_BAND_BREACHES, 3),
    ("sign_flip_signals", ref.SIGN_FLIP_SIGNALS, 2),
    ("long_regimes", ref.LONG_REGIMES, 2),
    ("regime_history", ref.REGIME_HISTORY, 2),
    ("broker_track_record", ref.BROKER_TRACK_RECORD, 1),
    ("squeeze_breakouts", ref.SQUEEZE_BREAKOUTS, 2),
    ("squeeze_length", ref.SQUEEZE_LENGTH, 1),
    ("falling_ma_touch_screen", ref.FALLING_MA_TOUCH_SCREEN, 1),
    ("squeeze_screen", ref.SQUEEZE_SCREEN, 1),
    ("price_range_screen", ref.PRICE_RANGE_SCREEN, 1),
    ("volume_breakouts", ref.VOLUME_BREAKOUTS, 2),
    ("signal_trailing_extremes", ref.SIGNAL_TRAILING_EXTREMES, 2),
    ("margin_dip_ends", ref.MARGIN_DIP_ENDS, 2),
    ("price_slopes", ref.PRICE_SLOPES, 2),
    ("ma_deviation", ref.MA_DEVIATION, 2),
    ("band_position", ref.BAND_POSITION, 2),
    ("bandwidth_stats", ref.BANDWIDTH_STATS, 2),
    ("top_flow_ratio", ref.TOP_FLOW_RATIO, 2),
    ("accumulation_signals", ref.ACCUMULATION_SIGNALS, 2),
    ("signal_episodes", ref.SIGNAL_EPISODES, 2),
    ("trend_segments", ref.TREND_SEGMENTS, 4),
    ("read_watch_rules", ref.READ_WATCH_RULES, 1),
    ("adaptive_stress_screen", ref.ADAPTIVE_STRESS_SCREEN, 2),
    ("margin_stress_screen", ref.MARGIN_STRESS_SCREEN, 2),
    ("margin_dip_ends_legacy", ref.MARGIN_DIP_ENDS_LEGACY, 2),
    ("watch_rule_check", ref.WATCH_RULE_CHECK, 4),
    ("concentration_wide", ref.CONCENTRATION_WIDE, 2),
    ("rebuild_concentration_variant", ref.REBUILD_CONCENTRATION_VARIANT, 4),
    ("update_margin_state", ref.UPDATE_MARGIN_STATE, 2),
    ("stale_symbols", ref.STALE_SYMBOLS, 1),
    ("update_broker_daily", ref.UPDATE_BROKER_DAILY, 3),
    ("ingest_broker_reports", ref.INGEST_BROKER_REPORTS, 3),
    ("recovery_event_study", ref.RECOVERY_EVENT_STUDY, 3),
    ("recovery_screen", ref.RECOVERY_SCREEN, 2),
    ("recovery_alert", ref.RECOVERY_ALERT, 2),
    ("breakout_pullback_screen", ref.BREAKOUT_PULLBACK_SCREEN, 1),
    ("ma_pullback_screen", ref.MA_PULLBACK_SCREEN, 2),
    ("ma_convergence_screen", ref.MA_CONVERGENCE_SCREEN, 2),
    ("recent_episodes", ref.RECENT_EPISODES, 2),
    ("read_broker_net_json", ref.READ_BROKER_NET_JSON, 3),
    ("read_security_listing", ref.READ_SECURITY_LISTING, 2),
    ("refresh_universe", ref.REFRESH_UNIVERSE, 1),
    ("missing_bar_months", ref.MISSING_BAR_MONTHS, 2),
    ("read_vendor_bars", ref.READ_VENDOR_BARS, 2),
    ("read_broker_trade_json", ref.READ_BROKER_TRADE_JSON, 3),
    ("update_concentration", ref.UPDATE_CONCENTRATION, 4),
    ("symbol_feature_panel", ref.SYMBOL_FEATURE_PANEL, 2),
    ("read_chart_bars", ref.READ_CHART_BARS, 2),
    ("screen_backtest", ref.SCREEN_BACKTEST, 3),
]

# Queries whose result may be empty on a small folder; equality with the SQL still holds.
MAY_BE_EMPTY = {"missing_bar_months", "ma_pullback_screen", "ma_convergence_screen", "margin_stress_screen", "squeeze_screen", "long_regimes", "momentum_screen", "volume_surge_screen", "ratio_threshold_hits", "market_record_lows",
                "record_extremes", "missing_margin_days"}


# Queries with few or no rows on the small folders are also compared on the larger one.
LARGER = {"read_chart_bars", "recovery_event_study", "recovery_screen", "recovery_alert", "breakout_pullback_screen", "recent_episodes",
          "adaptive_stress_screen", "accumulation_signals", "signal_episodes", "trend_segments", "falling_ma_touch_screen", "recovery_candidates", "debounced_candidates", "recovery_intervals", "last_regime_cross", "forward_outcome",
          "lower_band_breaches", "long_regimes", "regime_history", "margin_cost", "screen_backtest"}
RUNS = [(folder, *case) for case in CASES for folder in ("sf0.01", "odd", "sf0.1")
        if folder != "sf0.1" or case[0] in LARGER]


@pytest.mark.parametrize("folder,name,sql,key_len", RUNS, ids=[f"{r[1]}@{r[0]}" for r in RUNS])
def test_matches_reference_sql(spark, folder, name, sql, key_len):
    base = sf_dir(folder)
    df = getattr(catalog, name)(spark, base)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(duck_for(base), sql, cols)
    # An empty result proves little: each query must return rows on its reference folder.
    reference_folder = "sf0.1" if name in LARGER else "sf0.01"
    if folder == reference_folder and name not in MAY_BE_EMPTY:
        assert got, f"{name} returned no rows"
    assert_same_rows(got, want, key_len, f"{name}@{folder}")
