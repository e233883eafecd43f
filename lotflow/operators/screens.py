"""Price and volume screens for one as_of date.

Every screen looks at a symbol's newest sessions only.  ``recent_bars``
first cuts each symbol to its newest sessions on or before as_of: at least
``RECENT``, enough for the default look-backs (up to 120 sessions) plus the
warm-up of the slowest indicator, and more when a caller asks for a longer
look-back (``sessions_needed``).  The indicator windows therefore run over a
bounded number of rows per symbol however long the stored history grows,
and every screen row is computed exactly as over the whole history.  All
indicators then come from one windowed pass (``screen_features``) that the
screens share.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.windows import by_symbol, frame
from lotflow.operators import indicators as ind
from lotflow.operators.bars import with_age

# Sessions kept per symbol: a 120-session look-back, an 89-session squeeze
# count before it and the 29-session warm-up of the band-width mean.
RECENT = 260
# Sessions of history any screen needs beyond its own look-back of n sessions.
WARMUP_SESSIONS = 150


def sessions_needed(n: int) -> int:
    """Sessions to keep per symbol for a screen that looks back ``n`` sessions."""
    return max(RECENT, n + WARMUP_SESSIONS)


def recent_bars(bars: DataFrame, as_of, sessions: int = RECENT) -> DataFrame:
    """Each symbol's newest ``sessions`` bars on or before as_of, with ``age`` (0 = newest)."""
    return with_age(bars, as_of).where(F.col("age") < sessions)


def _hundredths(col: str) -> Column:
    """A 2-decimal rounded width as a whole number of hundredths, so its means compare exactly."""
    return F.rint(F.col(col) * F.lit(100.0)).cast("long")


def narrow_band_columns(bands: DataFrame) -> DataFrame:
    """The sum of ten rounded 1.2-deviation band widths in hundredths, and their mean."""
    w10 = frame(-9, 0)
    h = _hundredths("bw2_k12")
    full = F.count(h).over(w10) == 10
    return bands.withColumn("_bw2h", h).withColumn("bw2_sum10", F.when(full, F.sum("_bw2h").over(w10))).withColumn(
        "bw2_ma10", F.col("bw2_sum10") / F.lit(1000.0)
    )


def screen_features(recent: DataFrame) -> DataFrame:
    """Averages, deviations, slopes, 2- and 1.2-deviation bands, band positions and volume ratio."""
    f = ind.with_moving_averages(recent)
    f = ind.deviation_columns(f)
    f = ind.slope_columns(f)
    f = ind.band_columns(f)
    f = ind.position_columns(f)
    f = ind.band_columns(f, k=1.2, suffix="_k12")
    f = ind.position_columns(f, suffix="_k12")
    f = ind.volume_columns(f)
    return narrow_band_columns(f)


def _at_age(age: int, col: str) -> Column:
    return F.max(F.when(F.col("age") == age, F.col(col)))


def momentum_screen(feat: DataFrame, n: int = 20, gain: float = 0.1) -> DataFrame:
    """Newest close more than ``gain`` above the close n sessions earlier."""
    agg = feat.where(F.col("age").isin(0, n)).groupBy("symbol").agg(
        _at_age(0, "trade_date").alias("trade_date"), _at_age(0, "close").alias("close"),
        _at_age(n, "close").alias("base_close"),
    )
    factor = F.lit(Decimal(str(1 + gain)))
    return agg.where(F.col("base_close").isNotNull() & (F.col("close") > F.col("base_close") * factor)).select(
        "symbol", "trade_date", "close", "base_close",
        (F.try_divide(F.col("close").cast("double"), F.col("base_close").cast("double")) - 1).alias("change"),
    )


def volume_surge_screen(feat: DataFrame, n: int = 10, ratio: float = 3.0) -> DataFrame:
    """Symbols with vol_ratio >= ratio on any of their newest n sessions."""
    return (
        feat.where((F.col("age") < n) & (F.col("vol_ratio") >= ratio))
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).cast("int").alias("surges"),
            F.max("trade_date").alias("last_surge_date"),
            F.max("vol_ratio").alias("max_ratio"),
        )
    )


def ma_pullback_screen(feat: DataFrame, n: int = 4) -> DataFrame:
    """A low-priced close just below ma10 while at a falling ma60."""
    return feat.where(
        (F.col("age") < n)
        & (F.col("bias10") > -0.02) & (F.col("bias10") < -0.001)
        & (F.col("bias60") > -0.009) & (F.col("bias60") <= 0)
        & (F.col("close") > 10) & (F.col("close") < 30)
        & (F.col("ma20") < F.col("ma60"))
    ).select("symbol", "trade_date", "close", "bias10", "bias60")


def ma_convergence_screen(feat: DataFrame, n: int = 19, min_matches: int = 5) -> DataFrame:
    """Averages converging just above a rising ma60 on more than ``min_matches`` recent sessions."""
    prev_bias = F.lag("bias60").over(by_symbol())
    marked = feat.withColumn("_prev_bias60", prev_bias)
    hits = marked.where(
        (F.col("age") < n)
        & (F.abs(F.col("gap20")) < 0.01)
        & (F.col("bias60") > 0.001) & (F.col("bias60") < 0.02)
        & (F.col("slope60") > 0.0005)
        & (F.col("close") > 12) & (F.col("close") < 35)
        & (F.col("bias60") < F.col("_prev_bias60"))
    )
    counted = hits.withColumn("matches", F.count(F.lit(1)).over(Window.partitionBy("symbol")).cast("int"))
    return counted.where(F.col("matches") > min_matches).select("symbol", "trade_date", "close", "bias60", "matches")


def falling_ma_touch_screen(feat: DataFrame, n: int = 5, max_age: int = 9, min_volume: float = 200_000) -> DataFrame:
    """The latest touch of ma60 by close, after n sessions of falling ma60, on enough volume."""
    falling = F.count_if(F.col("slope60") <= -0.001).over(frame(-n, -1))
    vol5 = F.when(F.count("volume").over(frame(-4, 0)) == 5, F.avg("volume").over(frame(-4, 0)))
    marked = feat.withColumn("_falling", falling).withColumn("_vol5", vol5)
    touches = marked.where((F.col("dist60") > -0.01) & (F.col("dist60") <= 0.01) & (F.col("age") < max_age))
    latest = touches.groupBy("symbol").agg(F.min_by(F.struct("trade_date", "close", "dist60", "_falling", "_vol5"),
                                                    "age").alias("t"))
    return latest.where(
        (F.col("t._falling") == n) & (F.col("t._vol5") > min_volume) & (F.col("t.close") > 10)
    ).select("symbol", "t.trade_date", "t.close", "t.dist60")


def price_range_screen(feat: DataFrame, lo: float = 20, hi: float = 50, back: int = 18, rise: float = 1.02) -> DataFrame:
    """ma20 at age 0 within [lo, hi] and at most ``rise`` times its value ``back`` sessions earlier."""
    agg = feat.where(F.col("age").isin(0, back)).groupBy("symbol").agg(
        _at_age(0, "trade_date").alias("trade_date"), _at_age(0, "ma20").alias("ma20"),
        _at_age(back, "ma20").alias("ma20_base"),
    )
    return agg.where(
        F.col("ma20").between(lo, hi) & (F.col("ma20") <= F.lit(rise) * F.col("ma20_base"))
    ).select("symbol", "trade_date", "ma20", "ma20_base")


def sustained_volume_screen(feat: DataFrame, n: int = 5, lots: int = 200) -> DataFrame:
    """Volume above ``lots`` x 1,000 shares on each of the newest n sessions."""
    agg = feat.where(F.col("age") < n).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("volume") > lots * 1000).alias("_ok"),
        F.min("volume").alias("min_volume"),
    )
    return agg.where((F.col("_n") == n) & (F.col("_ok") == n)).select("symbol", "min_volume")


def squeeze_screen(feat: DataFrame, n: int = 5, limit: float = 0.05) -> DataFrame:
    """Rounded band width below ``limit`` on each of the newest n sessions."""
    agg = feat.where(F.col("age") < n).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("bw2") < limit).alias("_ok"), F.max("bw2").alias("max_bw2"),
    )
    return agg.where((F.col("_n") == n) & (F.col("_ok") == n)).select("symbol", "max_bw2")


def squeeze_breakouts(feat: DataFrame, n: int = 120, lo: float = 1, hi: float = 5, narrow: int = 7) -> DataFrame:
    """Sessions breaking out near the top of a narrow 1.2-deviation band on moderately raised volume.

    ``narrow`` is the band-width mean limit in hundredths (7 = 0.07), compared
    on whole hundredths so that the mean of rounded widths is exact.
    """
    return feat.where(
        (F.col("age") < n - 1)
        & (F.col("pctb_open_k12") < 1)
        & (F.col("pctb_close_k12") > 0.8) & (F.col("pctb_close_k12") <= 1.1)
        & (F.col("vol_ratio") > lo) & (F.col("vol_ratio") < hi)
        & (F.col("bw2_sum10") <= narrow * 10)
    ).select("symbol", "trade_date", "close", F.col("pctb_close_k12").alias("pctb_close"), "vol_ratio", "bw2_ma10")


def _latest_breakout(breakouts: DataFrame) -> DataFrame:
    return breakouts.groupBy("symbol").agg(
        F.max("trade_date").alias("breakout_date"), F.max_by("close", "trade_date").alias("breakout_close")
    )


def breakout_pullback_screen(feat: DataFrame, breakouts: DataFrame, near: float = 0.01) -> DataFrame:
    """The latest breakout held: newest close above the breakout close and bias20 below ``near``."""
    now = feat.where(F.col("age") == 0).select("symbol", "close", "bias20")
    return (
        _latest_breakout(breakouts)
        .join(now, "symbol")
        .where((F.col("bias20") < near) & (F.col("close") > F.col("breakout_close")))
        .select("symbol", "breakout_date", "breakout_close", "close", "bias20")
    )


def squeeze_length(feat: DataFrame, breakouts: DataFrame, narrow: int = 10, cap: int = 89) -> DataFrame:
    """Consecutive sessions right before each symbol's latest breakout with band-width mean <= 0.1, capped."""
    w = by_symbol()
    fail = ~F.coalesce(F.col("bw2_sum10") <= narrow * 10, F.lit(False))
    marked = (
        feat.withColumn("_i", F.row_number().over(w))
        .withColumn("_last_fail", F.max(F.when(fail, F.col("_i"))).over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_run", F.col("_i") - 1 - F.coalesce(F.col("_last_fail"), F.lit(0)))
    )
    latest = _latest_breakout(breakouts)
    return latest.join(
        marked.select("symbol", F.col("trade_date").alias("breakout_date"), "_run"), ["symbol", "breakout_date"]
    ).select("symbol", "breakout_date", F.least(F.col("_run"), F.lit(cap)).cast("int").alias("squeeze_sessions"))


def volume_breakouts(feat: DataFrame, n: int = 120, ratio: float = 1.5) -> DataFrame:
    """Closes above the upper 2-deviation band on volume above ``ratio`` times the previous five-session mean."""
    return feat.where(
        (F.col("age") <= n)
        & (F.col("pctb_close") > 1)
        & (F.col("vol_ratio") > ratio)
        & (F.col("pctb_close") * F.col("vol_ratio") > 1)
    ).select("symbol", "trade_date", "close", "pctb_close", "vol_ratio")


def all_screens(feat: DataFrame) -> dict[str, DataFrame]:
    """Every price and volume screen with its default parameters, by name."""
    breakouts = squeeze_breakouts(feat)
    return {
        "momentum_screen": momentum_screen(feat),
        "volume_surge_screen": volume_surge_screen(feat),
        "ma_pullback_screen": ma_pullback_screen(feat),
        "ma_convergence_screen": ma_convergence_screen(feat),
        "falling_ma_touch_screen": falling_ma_touch_screen(feat),
        "price_range_screen": price_range_screen(feat),
        "sustained_volume_screen": sustained_volume_screen(feat),
        "squeeze_screen": squeeze_screen(feat),
        "squeeze_breakouts": breakouts,
        "breakout_pullback_screen": breakout_pullback_screen(feat, breakouts),
        "squeeze_length": squeeze_length(feat, breakouts),
        "volume_breakouts": volume_breakouts(feat),
    }


def market_screen_summary(feat: DataFrame) -> DataFrame:
    """One row per (screen, symbol) in that screen's result, with the number of result rows."""
    parts = [
        df.groupBy("symbol").agg(F.count(F.lit(1)).cast("int").alias("hits")).select(F.lit(name).alias("screen"), "symbol", "hits")
        for name, df in all_screens(feat).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
