"""Screens and alerts over the whole history at once.

A daily screen looks back from one date.  Here every session is such a date:
what a screen would have said on it follows from running counts over the
symbol's sessions, so one pass over the bars replaces one run for each date.
Likewise the alert replay works out for how long each recovery signal stayed in
the daily screen, instead of running the screen day by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.windows import by_symbol, frame
from lotflow.operators.indicators import band_columns, position_columns
from lotflow.operators.screens import narrow_band_columns
from lotflow.operators.sequences import cross_columns, numbered, rising_dips
from lotflow.session import stored

SCREENS = (
    "momentum_screen", "volume_surge_screen", "ma_pullback_screen", "ma_convergence_screen", "falling_ma_touch_screen",
    "price_range_screen", "sustained_volume_screen", "squeeze_screen", "squeeze_breakouts", "breakout_pullback_screen",
    "squeeze_length", "volume_breakouts",
)


def _so_far(order: str = "trade_date"):
    return by_symbol(order).rowsBetween(Window.unboundedPreceding, 0)


def _within(condition: Column, n: int) -> Column:
    """Whether the condition held on any of the newest ``n`` sessions."""
    last = F.max(F.when(condition, F.col("_i"))).over(_so_far())
    return F.col("_i") - last < n


def _latest(condition: Column, value: Column) -> Column:
    """The value on the latest session on which the condition held."""
    return F.last(F.when(condition, value), ignorenulls=True).over(_so_far())


def screen_memberships(bars: DataFrame) -> DataFrame:
    """Whether the symbol is in each price and volume screen on each of its sessions.

    ``bars`` are clean daily bars.  Adds one boolean column per screen, with the
    screens' default parameters.  Prices are compared as whole cents and
    averages as sums of them, so a value on a threshold never depends on
    rounding; only band widths and positions, which hold a root, are doubles.
    """
    w = by_symbol()
    rows = position_columns(band_columns(bars))
    rows = narrow_band_columns(position_columns(band_columns(rows, k=1.2, suffix="_k12"), suffix="_k12"))
    # Wide enough that products of two prices' sums stay exact.
    rows = rows.withColumn("_i", F.row_number().over(w)).withColumn("c", (F.col("close") * 100).cast("decimal(14,0)"))
    for n in (5, 10, 20, 60):
        full = F.when(F.col("_i") >= n, F.sum("c").over(frame(1 - n, 0)))
        rows = rows.withColumn(f"s{n}", F.when(full > 0, full).cast("decimal(16,0)"))
    rows = rows.withColumn("v5", F.when(F.col("_i") > 5, F.sum("volume").over(frame(-5, -1))))
    rows = rows.withColumn("p60", F.lag("s60").over(w)).withColumn("pc", F.lag("c").over(w))

    breakout = F.expr("""pctb_open_k12 < 1 AND pctb_close_k12 > 0.8 AND pctb_close_k12 <= 1.1
        AND v5 > 0 AND 5 * volume > v5 AND volume < v5 AND bw2_sum10 <= 70""")
    converging = F.expr("""abs(s20 - 4 * s5) * 100 < 4 * s5 AND (60 * c - s60) * 1000 > s60 AND (60 * c - s60) * 50 < s60
        AND (s60 - p60) * 2000 > s60 AND c > 1200 AND c < 3500 AND c * p60 < pc * s60""")
    dipping = F.expr("""1000 * c > 98 * s10 AND 10000 * c < 999 * s10 AND (60 * c - s60) * 1000 > -9 * s60 AND 60 * c <= s60
        AND c > 1000 AND c < 3000 AND 3 * s20 < s60""")
    touching = F.expr("c > 0 AND (s60 - 60 * c) * 100 > -60 * c AND (s60 - 60 * c) * 100 <= 60 * c")
    falling = F.count_if(F.expr("(s60 - p60) * 1000 <= -s60")).over(frame(-5, -1)) == 5
    traded = (F.col("_i") >= 5) & (F.sum("volume").over(frame(-4, 0)) > 1_000_000)

    rows = rows.withColumn("_breakout", F.coalesce(breakout, F.lit(False))).withColumn("_touch", F.coalesce(touching, F.lit(False)))
    rows = rows.withColumn("_touch_ok", falling & traded & (F.col("c") > 1000)).withColumn("_converging", F.coalesce(converging, F.lit(False)))
    broke = _within(F.col("_breakout"), 119)
    held = (F.col("c") > _latest(F.col("_breakout"), F.col("c"))) & F.expr("(20 * c - s20) * 100 < s20")
    found = {
        "momentum_screen": 10 * F.col("c") > 11 * F.lag("c", 20).over(w),
        "volume_surge_screen": _within(F.expr("v5 > 0 AND 5 * volume >= 3 * v5"), 10),
        "ma_pullback_screen": _within(dipping, 4),
        "ma_convergence_screen": F.count_if("_converging").over(frame(-18, 0)) > 5,
        "falling_ma_touch_screen": _within(F.col("_touch"), 9) & _latest(F.col("_touch"), F.col("_touch_ok")),
        "price_range_screen": F.col("s20").between(40_000, 100_000) & (100 * F.col("s20") <= 102 * F.lag("s20", 18).over(w)),
        "sustained_volume_screen": F.count_if(F.col("volume") > 200_000).over(frame(-4, 0)) == 5,
        "squeeze_screen": F.count_if(F.col("bw2") < 0.05).over(frame(-4, 0)) == 5,
        "squeeze_breakouts": broke,
        "breakout_pullback_screen": broke & held,
        "squeeze_length": broke,
        "volume_breakouts": _within(F.expr("pctb_close > 1 AND v5 > 0 AND 10 * volume > 3 * v5"), 121),
    }
    return rows.select(*bars.columns, *(F.coalesce(found[name], F.lit(False)).alias(name) for name in SCREENS))


def screen_backtest(bars: DataFrame, n: int = 60, gain: int = 20, loss: int = 11) -> DataFrame:
    """What prices did after each time that a symbol newly entered a screen.

    An entry is a session on which the symbol is in the screen and was not on
    the session before, if there is one.  The outcome is the rise to the highest
    close of the ``n`` sessions from the entry on, if it exceeds ``gain`` % and
    no close lost ``loss`` % or more; otherwise the fall to the lowest close.
    ``outcome_date`` is the first date of that close.  Both are null after an
    entry at a close of 0.
    """
    w, ahead = by_symbol(), frame(0, n - 1)
    before = {name: F.coalesce(F.lag(name).over(w), F.lit(False)) for name in SCREENS}
    entered = F.filter(F.array(*[F.when(F.col(name) & ~before[name], name) for name in SCREENS]), lambda x: x.isNotNull())
    high = F.min(F.struct(F.negative("close").alias("c"), F.col("trade_date").alias("d"))).over(ahead)
    low = F.min(F.struct(F.col("close").alias("c"), F.col("trade_date").alias("d"))).over(ahead)
    rows = screen_memberships(bars).select("symbol", "trade_date", "close", entered.alias("screens"), high.alias("hi"), low.alias("lo"))
    close, top = F.col("close"), F.negative("hi.c")
    gained = (top * 100 > close * (100 + gain)) & (F.col("lo.c") * 100 > close * (100 - loss))
    reached = F.when(gained, top).otherwise(F.col("lo.c")).cast("double")
    date = F.when(gained, F.col("hi.d")).otherwise(F.col("lo.d"))
    return rows.where(F.size("screens") > 0).select(
        F.explode("screens").alias("screen"), "symbol", F.col("trade_date").alias("entry_date"), close.alias("entry_close"),
        (F.try_divide(reached, close.cast("double")) - 1).alias("outcome"), F.when(close > 0, date).alias("outcome_date"),
    )


def recovery_spells(conc: DataFrame, bands: DataFrame, lookback: int = 100, gap: int = 5, history: int = 90,
                    max_bw: float = 2.0, min_close: float = 30.0) -> DataFrame:
    """For how long each recovery signal stays in the daily screen: ``first_day`` to ``last_day``.

    The screen reads a symbol's newest ``lookback`` concentration rows and
    calendar days.  A signal therefore enters on its own date and leaves once it
    is ``lookback`` days old or fewer than ``history`` of the rows read come
    before it.  One that follows another candidate by less than ``gap`` rows
    enters only when that one is ``lookback`` days old.
    """
    w = by_symbol("idx")
    marked = cross_columns(rising_dips(numbered(conc.select("symbol", "trade_date", "conc"))))
    marked = marked.withColumn("_pushed_out", F.lead("trade_date", lookback - history + 1).over(w))
    previous = F.lag(F.struct("idx", "trade_date")).over(w)
    found = marked.where("is_candidate").withColumn("_prev", previous).where((F.col("idx") >= history) & F.col("_best").isNotNull())
    hidden = F.when(F.col("idx") - F.col("_prev.idx") < gap, F.date_add("_prev.trade_date", lookback))
    spells = found.select(
        "symbol", F.col("trade_date").alias("end_date"), F.greatest("trade_date", hidden).alias("first_day"),
        F.least(F.date_add("trade_date", lookback - 1), F.date_sub("_pushed_out", 1)).alias("last_day"),
    ).where("first_day <= last_day")
    at_end = bands.where((F.col("bw") < max_bw) & (F.col("close") > min_close)).select("symbol", F.col("trade_date").alias("end_date"), F.col("close").alias("end_close"))
    return spells.join(at_end, ["symbol", "end_date"])


def _next_run(runs: DataFrame, day: str, run: str) -> DataFrame:
    """For every calendar day from the first run to the last: the first run on or after it.

    ``runs`` has one row per date, so the single ordered window holds a calendar.
    """
    before = F.lag("run_date").over(Window.orderBy("run_date"))
    start = F.coalesce(F.date_add(before, 1), "run_date")
    return runs.withColumn("_start", start).select(F.explode(F.sequence("_start", "run_date")).alias(day), F.col("run_date").alias(run))


def replay_alerts(spells: DataFrame, calendar: DataFrame) -> DataFrame:
    """The changes that a daily alert would have reported, with one run on each date of ``calendar`` (trade_date).

    Each run compares its screen with the one that the last run left.  A run
    whose screen is empty reports nothing and leaves nothing.
    """
    runs = calendar.select(F.col("trade_date").alias("run_date")).distinct()
    shown = spells.select(F.explode(F.sequence("first_day", "last_day")).alias("run_date")).distinct().join(runs, "run_date", "left_semi")
    entered = spells.join(F.broadcast(_next_run(runs, "first_day", "entered")), "first_day").where("entered <= last_day")
    left = entered.withColumn("_after", F.date_add("last_day", 1)).join(F.broadcast(_next_run(shown, "_after", "left")), "_after")
    keys = ["symbol", "end_date", "end_close"]
    added = entered.select(F.col("entered").alias("run_date"), *keys, F.lit("added").alias("change"))
    return added.unionByName(left.select(F.col("left").alias("run_date"), *keys, F.lit("removed").alias("change")))


def recovery_alert_replay(conc: DataFrame, bars: DataFrame, bands: DataFrame) -> DataFrame:
    """Every change that the daily recovery alert would have reported over the whole history."""
    return replay_alerts(stored(recovery_spells(conc, bands), "recovery-spells"), bars)
