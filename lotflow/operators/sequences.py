"""Concentration screens, signal sequences and event studies.

Everything here runs on two per-symbol sequences:

* the concentration sequence: rows of the 20-session top-15 concentration,
  numbered per symbol by ``idx`` in date order;
* the bar sequence: clean daily bars, numbered the same way.

Look-backs and look-aheads are row frames over these sequences.  Lookups
from a few anchors (signals, intervals) into the bars fan each anchor out
to the session numbers or calendar days it covers and equi-join on
(symbol, idx) or (symbol, trade_date), so their cost follows the number of
anchors, not the length of the bar history.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.windows import by_symbol, frame

# ---------------------------------------------------------------- sequences


def numbered(df: DataFrame, col: str = "idx") -> DataFrame:
    """Rows numbered 1, 2, ... per symbol in date order."""
    return df.withColumn(col, F.row_number().over(by_symbol()))


def concentration_sequence(conc: DataFrame, as_of=None, lookback: int | None = None) -> DataFrame:
    """The concentration rows of each symbol, optionally cut to dates <= as_of and to the newest ``lookback`` rows.

    ``idx`` is the 1-based position within the cut rows, so every window
    computed afterwards sees the cut sequence only.
    """
    rows = conc.select("symbol", "trade_date", "conc")
    if as_of is not None:
        rows = rows.where(F.col("trade_date") <= F.lit(as_of).cast("date"))
    if lookback is None:
        return numbered(rows)
    newest_first = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    age = F.row_number().over(newest_first)
    total = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    cut = rows.withColumn("_age", age).withColumn("_n", total).where(F.col("_age") <= lookback)
    return cut.withColumn("idx", (F.least(F.col("_n"), F.lit(lookback)) - F.col("_age") + 1).cast("int")).drop(
        "_age", "_n"
    )


def debounce(df: DataFrame, gap: int, order: str = "idx", keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Keep a row if it is its group's first or at least ``gap`` positions after the previous row.

    The previous row counts whether or not it was kept.
    """
    prev = F.lag(order).over(Window.partitionBy(*keys).orderBy(order))
    return df.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | (F.col(order) - F.col("_prev") >= gap)
    ).drop("_prev")


def slope(col: str, n: int) -> Column:
    """(x - x n rows earlier) / n."""
    return (F.col(col) - F.lag(col, n).over(by_symbol("idx"))) / F.lit(float(n))


# ---------------------------------------------------------------- recovery screen
def rising_dips(seq: DataFrame, lo: float = -0.1, run: int = 10) -> DataFrame:
    """Add ``slope5`` and ``is_candidate``: -0.1 <= conc < 0, slope5 positive on the row and the 9 before it."""
    w = frame(-(run - 1), 0, order="idx")
    flagged = seq.withColumn("slope5", slope("conc", 5)).withColumn("_pos", F.count_if(F.col("slope5") > 0).over(w))
    cand = (F.col("conc") >= lo) & (F.col("conc") < 0) & (F.col("_pos") == run)
    return flagged.withColumn("is_candidate", F.coalesce(cand, F.lit(False))).drop("_pos")


def candidate_columns(seq: DataFrame, as_of, lookback: int, lo: float = -0.1, run: int = 10) -> DataFrame:
    """``rising_dips`` whose candidates are dated after as_of - lookback calendar days.

    ``seq`` must already be cut to ``lookback`` rows (see concentration_sequence).
    """
    since = F.date_sub(F.lit(as_of).cast("date"), lookback)
    return rising_dips(seq, lo, run).withColumn("is_candidate", F.col("is_candidate") & (F.col("trade_date") > since))


def recovery_candidates(seq: DataFrame, as_of, lookback: int, lo: float = -0.1, run: int = 10) -> DataFrame:
    """Slightly negative concentration whose 5-row slope was positive on the row and the 9 before it."""
    return candidate_columns(seq, as_of, lookback, lo, run).where("is_candidate").select(
        "symbol", "trade_date", "idx", "conc", "slope5"
    )


def cross_columns(
    seq: DataFrame, run: int = 20, reach: int = 87, skip: int = 2, mirrored: bool = False, out: str = "_best"
) -> DataFrame:
    """Add ``out``: for each row t, the latest row j <= t - skip that ends a positive run and turns negative.

    Conditions: conc[j] > 0, conc[j+1] < 0, rows j-run+1..j all positive and
    j - run + 1 >= t - reach.  Zero is neither sign.  One bounded row frame
    finds j for every row.  ``mirrored`` looks for the end of a negative run
    that turns positive instead.
    """
    conc = F.negative("conc") if mirrored else F.col("conc")
    positive = F.count_if(conc > 0).over(frame(-(run - 1), 0, order="idx"))
    cross = (conc > 0) & (F.lead(conc).over(by_symbol("idx")) < 0) & (positive == run)
    marked = seq.withColumn("_cross", F.when(cross, F.struct(F.col("idx").alias("j"), F.col("trade_date").alias("d"))))
    lo = -(reach - run + 1)
    return marked.withColumn(out, F.max("_cross").over(frame(lo, -skip, order="idx"))).drop("_cross")


def _found_cross(rows: DataFrame, history: int) -> DataFrame:
    return rows.where((F.col("idx") >= history) & F.col("_best").isNotNull()).select(
        "symbol",
        "idx",
        "trade_date",
        F.col("_best.d").alias("cross_date"),
        (F.col("idx") - F.col("_best.j")).cast("int").alias("duration"),
    )


def last_regime_cross(
    seq: DataFrame, anchors: DataFrame, history: int = 90, run: int = 20, reach: int = 87, skip: int = 2
) -> DataFrame:
    """For each anchor row t (matched by symbol and idx) with t >= history: its latest regime cross."""
    found = _found_cross(cross_columns(seq, run, reach, skip), history).drop("trade_date")
    return anchors.join(found, ["symbol", "idx"], "inner").select(
        "symbol", F.col("trade_date").alias("anchor_date"), "cross_date", "duration"
    )


def regime_crosses_of_candidates(seq: DataFrame, as_of, lookback: int, gap: int = 5, history: int = 90) -> DataFrame:
    """Debounced recovery candidates with their latest regime cross, in one pass over the sequence.

    Candidate flags and cross lookups are row frames over the same per-symbol
    ordering, so the candidates keep their cross without any join.
    """
    marked = cross_columns(candidate_columns(seq, as_of, lookback))
    anchors = debounce(marked.where("is_candidate"), gap)
    return _found_cross(anchors, history).select(
        "symbol", F.col("trade_date").alias("anchor_date"), "cross_date", "duration"
    )


def recovery_intervals(conc: DataFrame, as_of, lookback: int = 600, gap: int = 5) -> DataFrame:
    """Intervals from the end of a long positive run to a later recovery candidate."""
    seq = concentration_sequence(conc, as_of, lookback)
    return regime_crosses_of_candidates(seq, as_of, lookback, gap).select(
        "symbol", F.col("cross_date").alias("start_date"), F.col("anchor_date").alias("end_date"), "duration"
    )


def forward_outcome(signals: DataFrame, bars: DataFrame, n: int = 60, gain: float = 0.2, loss: float = 0.11) -> DataFrame:
    """Returns to the highest and lowest close over the signal session and the n - 1 after it.

    ``signals`` holds (symbol, signal_date).  If |L| < loss and H > gain the
    outcome is H, else L, each with its earliest date.
    """
    seq = numbered(bars.select("symbol", "trade_date", "close"))
    sig = signals.select("symbol", "signal_date").distinct().join(
        seq.select("symbol", F.col("trade_date").alias("signal_date"), F.col("idx").alias("s_idx"),
                   F.col("close").alias("signal_close")),
        ["symbol", "signal_date"],
    )
    ahead = sig.select("*", F.explode(F.sequence(F.col("s_idx"), F.col("s_idx") + (n - 1))).alias("idx")).join(
        seq, ["symbol", "idx"]
    )
    agg = ahead.groupBy("symbol", "signal_date", "signal_close").agg(
        F.min(F.struct(F.negative("close").alias("c"), F.col("trade_date").alias("d"))).alias("hi"),
        F.min(F.struct(F.col("close").alias("c"), F.col("trade_date").alias("d"))).alias("lo"),
    )
    sc = F.col("signal_close").cast("double")
    h = F.try_divide(F.negative("hi.c").cast("double"), sc) - 1
    low = F.try_divide(F.col("lo.c").cast("double"), sc) - 1
    take_h = (F.abs(low) < loss) & (h > gain)
    return agg.select(
        "symbol",
        "signal_date",
        "signal_close",
        F.when(take_h, h).otherwise(low).alias("outcome"),
        F.when(take_h, F.col("hi.d")).otherwise(F.col("lo.d")).alias("outcome_date"),
    )


def broker_track_record(
    daily: DataFrame, bars: DataFrame, top_k: int = 15, n: int = 60, gain: str = "0.2", loss: str = "0.11"
) -> DataFrame:
    """How prices moved after the days on which a broker was among a symbol's ``top_k`` biggest net buyers.

    Each such pick is scored as ``forward_outcome`` does, over its session and
    the n - 1 after it, and wins if the outcome is the gain.  Prices are
    compared exactly, as decimals.  A pick needs a bar with a close above 0;
    equal buyers rank by broker_id.
    """
    ahead = frame(0, n - 1)
    scored = bars.select("symbol", "trade_date", "close", F.max("close").over(ahead).alias("hi"), F.min("close").over(ahead).alias("lo"))
    held = F.col("lo") > F.col("close") * F.lit(1 - Decimal(loss))
    scored = scored.where("close > 0").withColumn("win", held & (F.col("hi") > F.col("close") * F.lit(1 + Decimal(gain))))
    reached = F.when(F.col("win"), F.col("hi")).otherwise(F.col("lo")).cast("double")
    scored = scored.select("symbol", "trade_date", "win", (reached / F.col("close").cast("double") - 1).alias("outcome"))
    place = F.row_number().over(Window.partitionBy("symbol", "trade_date").orderBy(F.col("net_shares").desc(), "broker_id"))
    picks = daily.where("net_shares > 0").select("symbol", "trade_date", "broker_id", place.alias("place")).where(F.col("place") <= top_k)
    return picks.join(scored, ["symbol", "trade_date"]).groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("picks"),
        F.countDistinct("symbol").alias("symbols"),
        F.count_if("win").alias("wins"),
        F.avg("outcome").alias("mean_outcome"),
    )


def _calendar_days(start: Column, end: Column) -> Column:
    """Every calendar day from start to end, one row each; no row when end is before start."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def lower_band_breaches(intervals: DataFrame, bands: DataFrame) -> DataFrame:
    """Closes below the lower band within each [start_date, end_date], the ma20 direction and the end width.

    Each interval is spread over its calendar days and equi-joined to the
    bands on (symbol, trade_date); days without a session find no row.
    """
    days = intervals.select(
        "symbol", "start_date", "end_date", _calendar_days(F.col("start_date"), F.col("end_date")).alias("trade_date")
    )
    rows = days.join(bands.select("symbol", "trade_date", "close", "lower", "ma20", "bw"), ["symbol", "trade_date"])
    breach = F.coalesce(F.col("close") < F.col("lower"), F.lit(False))
    at_breach = F.when(breach, F.col("trade_date"))
    agg = rows.groupBy("symbol", "start_date", "end_date").agg(
        F.count(F.lit(1)).cast("int").alias("sessions"),
        F.count_if(breach).cast("int").alias("breaches"),
        F.min_by("ma20", at_breach).alias("_first"),
        F.max_by("ma20", at_breach).alias("_last"),
        F.max(F.when(F.col("trade_date") == F.col("end_date"), F.col("bw"))).alias("bw_end"),
    )
    direction = (
        F.when(F.col("breaches") == 0, F.lit(0)).when(F.col("_first") > F.col("_last"), F.lit(1)).otherwise(F.lit(-1))
    )
    return agg.select(
        "symbol",
        "start_date",
        "end_date",
        "sessions",
        "breaches",
        (F.col("breaches") / F.col("sessions")).alias("breach_share"),
        direction.cast("int").alias("direction"),
        "bw_end",
    )


def recovery_event_study(intervals: DataFrame, bars: DataFrame, bands: DataFrame) -> DataFrame:
    """Each interval with its end close, forward outcome and lower-band breach statistics."""
    out = forward_outcome(intervals.select("symbol", F.col("end_date").alias("signal_date")), bars)
    br = lower_band_breaches(intervals, bands)
    return (
        intervals.join(br, ["symbol", "start_date", "end_date"], "left")
        .join(out.withColumnRenamed("signal_date", "end_date"), ["symbol", "end_date"], "left")
        .select(
            "symbol", "start_date", "end_date", "duration", F.col("signal_close").alias("end_close"),
            "outcome", "outcome_date", "sessions", "breaches", "breach_share", "direction", "bw_end",
        )
    )


def recovery_screen(intervals: DataFrame, bars: DataFrame, bands: DataFrame, max_bw: float = 2.0,
                    min_close: float = 30.0) -> DataFrame:
    """Intervals with a moderate end band width and an end close above ``min_close``, by end date.

    Only the end width and the end close decide, so the forward outcome of
    the event study is not computed here.
    """
    study = lower_band_breaches(intervals, bands).join(
        bars.select("symbol", F.col("trade_date").alias("end_date"), F.col("close").alias("end_close")),
        ["symbol", "end_date"],
    )
    return (
        study.where((F.col("bw_end") < max_bw) & (F.col("end_close") > min_close))
        .select("symbol", "end_date", "end_close")
        .orderBy("end_date", "symbol")
    )


def trend_segments(intervals: DataFrame, slopes: DataFrame, flat: float = 0.002, gap: int = 3) -> DataFrame:
    """Split [start_date, end_date) at flat points of ma20 and count rising and other sessions per segment.

    Pivots are the first and last sessions and those with |ma20_slope5| <=
    flat, debounced by ``gap`` sessions; neighbouring pivots bound a segment,
    both included.
    """
    days = intervals.select(
        "symbol", "start_date", "end_date",
        _calendar_days(F.col("start_date"), F.date_sub(F.col("end_date"), 1)).alias("trade_date"),
    )
    rows = days.join(slopes.select("symbol", "trade_date", "ma20_slope5"), ["symbol", "trade_date"])
    keys = ["symbol", "end_date"]
    w = Window.partitionBy(*keys).orderBy("trade_date")
    rising = F.coalesce(F.col("ma20_slope5") > 0, F.lit(False)).cast("int")
    seq = (
        rows.withColumn("s", F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        .withColumn("_up", rising)
        .withColumn("_cum", F.sum("_up").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    pivots = seq.where(
        (F.col("s") == 1) | (F.col("s") == F.col("_n")) | (F.abs(F.col("ma20_slope5")) <= flat)
    )
    pivots = debounce(pivots, gap, order="s", keys=tuple(keys))
    pw = Window.partitionBy(*keys).orderBy("s")
    seg = (
        pivots.withColumn("_next_s", F.lead("s").over(pw))
        .withColumn("segment_end", F.lead("trade_date").over(pw))
        .withColumn("_next_cum", F.lead("_cum").over(pw))
        .where(F.col("_next_s").isNotNull())
    )
    up = F.col("_next_cum") - F.col("_cum") + F.col("_up")
    return seg.select(
        "symbol",
        "start_date",
        "end_date",
        F.col("trade_date").alias("segment_start"),
        "segment_end",
        up.cast("int").alias("rising"),
        (F.col("_next_s") - F.col("s") + 1 - up).cast("int").alias("other"),
    )


# ---------------------------------------------------------------- regimes and signals
def regime_history(seq: DataFrame, ma: DataFrame, min_run: int = 20, later: int = 30, history: int = 90) -> DataFrame:
    """Runs of more than ``min_run`` rows of one sign, entered straight from a row of the other sign.

    ``cross_date`` is the end of the latest long run of the other sign that
    turned, seen from the run's second row; it is null before ``history`` rows
    exist.  Zero and null have no sign.

    One windowed pass gives each row its neighbours' features; the runs are
    then one aggregate per (symbol, run), which the symbol partitioning
    already co-locates.
    """
    w = by_symbol("idx")
    rows = seq.join(ma.select("symbol", "trade_date", "close", "ma20"), ["symbol", "trade_date"])
    # The whole ordered partition as one frame: the symbol's last ma20 is computed once, not once per row.
    whole = Window.partitionBy("symbol").orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last_ma = F.last("ma20").over(whole)
    ahead = F.lead("idx", later).over(w)
    rows = rows.withColumn("_later", F.when(ahead.isNotNull(), F.lead("ma20", later).over(w)).otherwise(last_ma))
    rows = rows.withColumn("_sign", F.coalesce(F.signum("conc"), F.lit(0.0)))
    rows = cross_columns(cross_columns(rows, out="_fell"), mirrored=True, out="_rose")
    cross = F.when(F.col("_sign") < 0, F.col("_fell.d")).otherwise(F.col("_rose.d"))
    rows = (
        rows.withColumn("_cross_date", F.when(F.col("idx") >= history, cross))
        .withColumn("_next_cross", F.lead("_cross_date").over(w))
        .withColumn("_prev_sign", F.coalesce(F.lag("_sign").over(w), F.lit(0.0)))
        .withColumn("_run", F.count_if(F.col("_sign") != F.col("_prev_sign")).over(w))
        .withColumn("p_trade_date", F.lag("trade_date").over(w))
        .withColumn("p_close", F.lag("close").over(w))
        .withColumn("p_ma20", F.lag("ma20").over(w))
        .withColumn("n_trade_date", F.lead("trade_date").over(w))
        .withColumn("n_close", F.lead("close").over(w))
        .withColumn("n_ma20", F.lead("ma20").over(w))
        .withColumn("n_later", F.lead("_later").over(w))
    )
    runs = rows.where(F.col("_sign") != 0).groupBy("symbol", "_run", "_sign").agg(
        F.count(F.lit(1)).alias("length"),
        F.min_by("_next_cross", "idx").alias("cross_date"),
        F.min_by(F.struct(F.col("_prev_sign").alias("ps"), F.col("p_trade_date").alias("d"), F.col("p_close").alias("c"),
                          F.col("p_ma20").alias("m")), "idx").alias("s"),
        F.max_by(F.struct(
            F.coalesce("n_trade_date", "trade_date").alias("d"),
            F.when(F.col("n_trade_date").isNull(), F.col("close")).otherwise(F.col("n_close")).alias("c"),
            F.when(F.col("n_trade_date").isNull(), F.col("ma20")).otherwise(F.col("n_ma20")).alias("m"),
            F.when(F.col("n_trade_date").isNull(), F.col("_later")).otherwise(F.col("n_later")).alias("l"),
        ), "idx").alias("e"),
    )
    return runs.where((F.col("s.ps") == F.negative("_sign")) & (F.col("length") > min_run)).select(
        "symbol",
        F.col("s.d").alias("start_date"),
        F.col("e.d").alias("end_date"),
        F.when(F.col("_sign") < 0, "negative").otherwise("positive").alias("regime"),
        F.col("length").cast("int").alias("length"),
        F.col("s.c").alias("start_close"),
        F.col("e.c").alias("end_close"),
        F.col("s.m").alias("start_ma20"),
        F.col("e.m").alias("end_ma20"),
        F.col("e.l").alias("ma20_later"),
        (F.try_divide(F.col("e.m") - F.col("s.m"), F.col("e.m")) < 0).alias("ma20_fell"),
        "cross_date",
    )


def long_regimes(seq: DataFrame, ma: DataFrame, min_run: int = 20, later: int = 30) -> DataFrame:
    """The negative regimes of ``regime_history`` across which ma20 fell."""
    falling = regime_history(seq, ma, min_run, later).where("regime = 'negative' and ma20_fell")
    return falling.drop("regime", "ma20_fell", "cross_date")


def sign_flip_signals(persistence: DataFrame) -> DataFrame:
    """Five positive rows in a row after mostly negative ones: sign_sum5 = 5 and 0 <= sign_sum10 < 3."""
    return persistence.where(
        (F.col("sign_sum5") == 5) & (F.col("sign_sum10") >= 0) & (F.col("sign_sum10") < 3)
    ).select("symbol", "trade_date", "conc", "sign_sum5", "sign_sum10")


def run_starts(signals: DataFrame, seq: DataFrame) -> DataFrame:
    """Signals that open a run of signals on consecutive rows of ``seq`` (matched by date)."""
    placed = signals.join(seq.select("symbol", "trade_date", "idx"), ["symbol", "trade_date"])
    prev = F.lag("idx").over(by_symbol("idx"))
    return placed.withColumn("_prev", prev).where(F.col("_prev").isNull() | (F.col("idx") - F.col("_prev") != 1)).drop(
        "_prev"
    )


def trailing_extremes(anchors: DataFrame, bars: DataFrame, n: int = 20) -> DataFrame:
    """Highest and lowest close over each anchor session and up to n - 1 before it, latest date on ties."""
    seq = numbered(bars.select("symbol", "trade_date", "close"))
    placed = anchors.select("symbol", F.col("trade_date").alias("anchor")).join(
        seq.select("symbol", F.col("trade_date").alias("anchor"), F.col("idx").alias("a_idx")), ["symbol", "anchor"]
    )
    back = placed.select(
        "symbol", "anchor", F.explode(F.sequence(F.greatest(F.col("a_idx") - (n - 1), F.lit(1)), F.col("a_idx"))).alias("idx")
    ).join(seq, ["symbol", "idx"])
    agg = back.groupBy("symbol", "anchor").agg(
        F.max(F.struct(F.col("close").alias("c"), F.col("trade_date").alias("d"))).alias("hi"),
        F.max(F.struct(F.negative("close").alias("c"), F.col("trade_date").alias("d"))).alias("lo"),
    )
    lo_c = F.negative("lo.c")
    return agg.select(
        "symbol",
        F.col("anchor").alias("trade_date"),
        F.col("hi.c").alias("max_close"),
        F.col("hi.d").alias("max_date"),
        lo_c.alias("min_close"),
        F.col("lo.d").alias("min_date"),
        F.try_divide((F.col("hi.c") - lo_c).cast("double"), lo_c.cast("double")).alias("rise"),
    )


def accumulation_signals(slopes: DataFrame, bw_stats: DataFrame) -> DataFrame:
    """Low but rising concentration with a narrow band: 0 <= conc < 0.05, slope5 >= 0.01, bw_ma10 <= 0.2."""
    joined = slopes.select("symbol", "trade_date", "conc", "slope5").join(
        bw_stats.select("symbol", "trade_date", "bw_ma10"), ["symbol", "trade_date"]
    )
    return joined.where(
        (F.col("conc") >= 0) & (F.col("conc") < 0.05) & (F.col("slope5") >= 0.01) & (F.col("bw_ma10") <= 0.2)
    )


def signal_episodes(signals: DataFrame, seq: DataFrame) -> DataFrame:
    """Signals on consecutive rows of ``seq`` grouped into episodes named by their first date."""
    placed = signals.select("symbol", "trade_date").join(seq.select("symbol", "trade_date", "idx"), ["symbol", "trade_date"])
    g = F.col("idx") - F.row_number().over(by_symbol("idx"))
    return (
        placed.withColumn("_g", g)
        .groupBy("symbol", "_g")
        .agg(
            F.min("trade_date").alias("episode_start"),
            F.max("trade_date").alias("episode_end"),
            F.count(F.lit(1)).cast("int").alias("signals"),
        )
        .drop("_g")
    )


def episode_trace(features: DataFrame, signals: DataFrame, n: int = 20) -> DataFrame:
    """Each episode's signal rows and the following rows until it has ``n`` rows or the data ends.

    ``features`` holds the joined feature rows; episodes are runs of signals
    on consecutive feature rows.  Longer episodes stay whole.
    """
    seq = numbered(features).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("symbol")))
    sig = signals.select("symbol", "trade_date").withColumn("is_signal", F.lit(True))
    rows = seq.join(sig, ["symbol", "trade_date"], "left").withColumn("is_signal", F.coalesce("is_signal", F.lit(False)))
    g = F.col("idx") - F.row_number().over(by_symbol("idx"))
    eps = (
        rows.where("is_signal")
        .withColumn("_g", g)
        .groupBy("symbol", "_g")
        .agg(F.min("trade_date").alias("episode_start"), F.min("idx").alias("a"), F.max("idx").alias("b"),
             F.max("_n").alias("_n"))
    )
    last = F.least(F.greatest(F.col("b"), F.col("a") + (n - 1)), F.col("_n"))
    spread = eps.select("symbol", "episode_start", F.explode(F.sequence(F.col("a"), last)).alias("idx"))
    return spread.join(rows, ["symbol", "idx"]).select(
        "symbol", "episode_start", "trade_date", "conc", "slope5", "bw_ma10", "is_signal"
    )


def recent_episodes(episodes: DataFrame, bars: DataFrame, as_of, days: int = 120) -> DataFrame:
    """Episodes starting in (as_of - days, as_of], with the close on the start date."""
    hi = F.lit(as_of).cast("date")
    recent = episodes.where((F.col("episode_start") > F.date_sub(hi, days)) & (F.col("episode_start") <= hi))
    return recent.join(
        bars.select("symbol", F.col("trade_date").alias("episode_start"), F.col("close").alias("start_close")),
        ["symbol", "episode_start"],
    ).select("symbol", "episode_start", "start_close")
