"""Margin analytics: cost basis of margin buyers, maintenance ratio, dips and record lows.

The cost basis is a running average with rounding at every step, so no
closed-form window can compute it.  It is folded per symbol in one grouped
Pandas step: a group is one symbol's margin history, bounded by the trading
calendar (about 250 rows a year) whatever the market's size, and the groups
spread over the cluster by symbol.  Everything after the fold is windows and
joins on (symbol, trade_date).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.windows import by_symbol

LOAN = 0.6
WARMUP = 120

FOLD_SCHEMA = (
    "symbol string, trade_date date, buy bigint, sell bigint, prev_balance bigint, balance bigint, "
    "close double, cost double, ratio double, seeded boolean"
)
COST_SCHEMA = FOLD_SCHEMA.removesuffix(", seeded boolean")
COST_COLUMNS = ["symbol", "trade_date", "buy", "sell", "prev_balance", "balance", "close", "cost", "ratio"]


def _r4(x: float) -> float:
    return float(np.rint(x * 1e4) / 1e4)


def _next_cost(prev: float, buy: float, close: float, prev_balance: float) -> float:
    """The cost after one session; NaN, which restarts the series at the next close, if nothing is held or bought."""
    if np.isnan(prev):
        return close
    held = buy + prev_balance
    return np.nan if held == 0 else _r4((buy * close + prev * prev_balance) / held)


def _ratio(cost: float, close: float, loan: float = LOAN) -> float:
    owed = cost * loan
    return np.nan if np.isnan(owed) or owed == 0 else _r4(close / owed * 100)


def continue_cost(rows: pd.DataFrame, cost: float) -> pd.DataFrame:
    """One symbol's sessions in date order with ``cost`` and ``ratio``, resuming from the cost before them."""
    costs = []
    for buy, close, prev_balance in rows[["buy", "close", "prev_balance"]].to_numpy(dtype="float64"):
        cost = _next_cost(cost, buy, close, prev_balance)
        costs.append(cost)
    out = rows[["symbol", "trade_date", "buy", "sell", "prev_balance", "balance", "close"]].copy()
    out["cost"] = costs
    out["ratio"] = [_ratio(c, close) for c, close in zip(costs, out["close"])]
    return out


def _fold_group(pdf: pd.DataFrame, loan: float, warmup: int) -> pd.DataFrame:
    """Run the cost recurrence over one symbol's rows in date order.

    A row flagged ``is_seed`` is a stored state to resume from: its
    ``seed_cost`` is the previous cost (NULL restarts at the next close) and
    it is not emitted.  Without a seed the first ``warmup`` rows are computed
    and dropped.
    """
    pdf = pdf.sort_values("trade_date", kind="stable").reset_index(drop=True)
    n = len(pdf)
    close = pdf["close"].to_numpy(dtype="float64")
    buy = pdf["buy"].to_numpy(dtype="float64")
    prev_bal = pdf["prev_balance"].to_numpy(dtype="float64")
    is_seed = pdf["is_seed"].fillna(False).to_numpy(dtype=bool)
    seed = pdf["seed_cost"].to_numpy(dtype="float64")
    cost = np.full(n, np.nan)
    ratio = np.full(n, np.nan)
    prev = np.nan
    for i in range(n):
        if is_seed[i]:
            prev = seed[i]
            continue
        prev = cost[i] = _next_cost(prev, buy[i], close[i], prev_bal[i])
        ratio[i] = _ratio(cost[i], close[i], loan)
    seeded = bool(is_seed.any())
    keep = ~is_seed
    if not seeded:
        keep &= np.arange(n) >= warmup
    out = pdf.loc[keep, ["symbol", "trade_date", "buy", "sell", "prev_balance", "balance", "close"]].copy()
    out["cost"] = cost[keep]
    out["ratio"] = ratio[keep]
    out["seeded"] = seeded
    # NaN never leaves the fold: a missing cost is NULL.
    out[["cost", "ratio"]] = out[["cost", "ratio"]].astype(object).where(out[["cost", "ratio"]].notna(), None)
    return out


def margin_sessions(margin_daily: DataFrame, bars: DataFrame) -> DataFrame:
    """Margin rows with the session's close; days with no margin row or no bar are skipped."""
    return margin_daily.join(bars.select("symbol", "trade_date", "close"), ["symbol", "trade_date"], "inner")


def fold_cost(rows: DataFrame, loan: float = LOAN, warmup: int = WARMUP) -> DataFrame:
    """Apply the per-symbol cost fold to rows with optional ``is_seed`` and ``seed_cost`` columns."""
    if "is_seed" not in rows.columns:
        rows = rows.withColumn("is_seed", F.lit(False)).withColumn("seed_cost", F.lit(None).cast("double"))
    rows = rows.select(
        "symbol",
        "trade_date",
        "buy",
        "sell",
        "prev_balance",
        "balance",
        F.col("close").cast("double").alias("close"),
        F.col("is_seed").cast("boolean").alias("is_seed"),
        F.col("seed_cost").cast("double").alias("seed_cost"),
    )
    folded = rows.groupBy("symbol").applyInPandas(lambda pdf: _fold_group(pdf, loan, warmup), FOLD_SCHEMA)
    return folded.withColumn("close", F.col("close").cast("decimal(12,2)"))


def margin_cost(margin_daily: DataFrame, bars: DataFrame, loan: float = LOAN, warmup: int = WARMUP) -> DataFrame:
    """Running margin cost and maintenance ratio per (symbol, session), after ``warmup`` sessions.

    cost starts at the first close; then cost = r4((buy x close + cost' x
    prev_balance) / (buy + prev_balance)) with cost' the previous rounded
    cost, and ratio = r4(close / (cost x loan) x 100).  A zero denominator
    gives a NULL row and restarts the series at the next close.
    """
    return fold_cost(margin_sessions(margin_daily, bars), loan, warmup).select(*COST_COLUMNS)


def ratio_state(cost: DataFrame) -> DataFrame:
    """Margin rows with a usable maintenance ratio."""
    return cost.where(F.col("ratio").isNotNull())


# ---------------------------------------------------------------- dips
def dip_features(cost: DataFrame, window: int = 10) -> DataFrame:
    """Rolling means of ratio and cost over ``window`` rows, the dip and the row position ``pos``."""
    w = by_symbol().rowsBetween(-(window - 1), 0)
    full = (F.count("ratio").over(w) == window) & (F.count("cost").over(w) == window)
    return (
        cost.withColumn("pos", F.row_number().over(by_symbol()))
        .withColumn("ratio_mean", F.when(full, F.avg("ratio").over(w)))
        .withColumn("cost_mean", F.when(full, F.avg("cost").over(w)))
        .withColumn("dip", F.try_divide(F.col("ratio_mean") - F.col("ratio"), F.col("ratio")))
    )


def margin_dips(cost: DataFrame, window: int = 10, gap: float = 0.06) -> DataFrame:
    """Rows whose ratio is more than ``gap`` below its ``window``-row mean."""
    feats = dip_features(cost, window)
    return feats.where(F.col("dip") > F.lit(gap)).select(
        "symbol", "trade_date", "ratio", "cost", "ratio_mean", "cost_mean", "dip", "pos", "close"
    )


def _run_end(keys: list[str]) -> Column:
    w = Window.partitionBy(*keys).orderBy("pos")
    nxt = F.lead("pos").over(w)
    return nxt.isNull() | (nxt - F.col("pos") > 1)


def margin_dip_ends(dips: DataFrame) -> DataFrame:
    """The last row of every run of dips on consecutive positions."""
    return (
        dips.withColumn("_end", _run_end(["symbol"]))
        .where("_end")
        .select("symbol", "trade_date", "ratio", "cost", "dip", "close")
    )


def margin_dip_ends_legacy(dips: DataFrame) -> DataFrame:
    """Run ends as the long-standing live report shows them.

    A symbol with a single run gives nothing; otherwise every run end, plus
    the symbol's first dip when its second dip ends a run.
    """
    w = Window.partitionBy("symbol").orderBy("pos")
    whole = Window.partitionBy("symbol")
    marked = (
        dips.withColumn("_end", _run_end(["symbol"]))
        .withColumn("_n", F.row_number().over(w))
        .withColumn("_runs", F.sum(F.col("_end").cast("int")).over(whole))
        .withColumn("_second_ends", F.max(F.when(F.col("_n") == 2, F.col("_end"))).over(whole))
    )
    keep = (F.col("_runs") > 1) & (F.col("_end") | ((F.col("_n") == 1) & F.coalesce(F.col("_second_ends"), F.lit(False))))
    return marked.where(keep).select("symbol", "trade_date", "ratio", "cost", "dip")


def _recent(col: str, as_of, days: int) -> Column:
    hi = F.lit(as_of).cast("date")
    return F.col(col).between(F.date_sub(hi, days), hi)


def margin_stress_screen(
    cost: DataFrame, as_of, days: int = 10, gap: float = 0.06, window: int = 10, lo: float = 80, hi: float = 130
) -> DataFrame:
    """Dip-run ends dated in [as_of - days, as_of] with lo <= ratio <= hi, lowest ratio first."""
    ends = margin_dip_ends(margin_dips(cost, window, gap))
    return (
        ends.where(_recent("trade_date", as_of, days) & F.col("ratio").between(lo, hi))
        .select("symbol", "trade_date", "cost", "ratio", "close")
        .orderBy("ratio", "symbol", "trade_date")
    )


def adaptive_stress_screen(
    cost: DataFrame,
    as_of,
    target: int = 100,
    window: int = 10,
    days: int = 10,
    steps: int = 10,
    lo: float = 80,
    hi: float = 130,
) -> DataFrame:
    """Loosen the dip gap from 10% down to 1% until the stress screen reaches ``target`` rows.

    All ten gaps run in one pass: rows are fanned out to the steps, run ends
    are found per (symbol, step), and each surviving row keeps its first step.
    The cut-off step comes from a ten-row running count and meets the rows
    through a one-row broadcast join.  The result is not cut to ``target``.
    """
    feats = dip_features(cost, window).where(F.col("dip").isNotNull())
    step = F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step")
    fanned = feats.select("symbol", "trade_date", "pos", "ratio", "cost", "close", "dip", step).where(
        F.col("dip") > (F.lit(10) - F.col("step")) / F.lit(100.0)
    )
    ends = (
        fanned.withColumn("_end", _run_end(["symbol", "step"]))
        .where(F.col("_end") & _recent("trade_date", as_of, days) & F.col("ratio").between(lo, hi))
    )
    rows = ends.groupBy("symbol", "trade_date").agg(
        F.min("step").alias("step"), F.first("cost").alias("cost"), F.first("ratio").alias("ratio"),
        F.first("close").alias("close"),
    )
    counts = rows.groupBy("step").count()
    running = F.sum("count").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    cut = (
        counts.withColumn("running", running)
        .agg(F.coalesce(F.min(F.when(F.col("running") >= target, F.col("step"))), F.lit(steps - 1)).alias("cut"))
        .withColumn("_one", F.lit(1))
    )
    return (
        rows.withColumn("_one", F.lit(1))
        .join(F.broadcast(cut), "_one")
        .where(F.col("step") <= F.col("cut"))
        .select(
            "symbol", "trade_date", "cost", "ratio", "close",
            ((F.lit(10) - F.col("step")) / F.lit(100.0)).alias("first_gap"),
        )
    )


# ---------------------------------------------------------------- extremes and thresholds
def _ranked(state: DataFrame, keys: list[str], highest: bool) -> Column:
    order = F.col("ratio").desc() if highest else F.col("ratio").asc()
    return F.row_number().over(Window.partitionBy(*keys).orderBy(order, F.col("trade_date").asc()))


def ratio_extremes_since(state: DataFrame, start, k: int = 2, highest: bool = False) -> DataFrame:
    """Filter to rows after ``start``, then each symbol's k lowest (or highest) ratios; ties to the earlier date."""
    after = state.where(F.col("trade_date") > F.lit(start).cast("date"))
    return (
        after.withColumn("rank", _ranked(after, ["symbol"], highest).cast("int"))
        .where(F.col("rank") <= k)
        .select("symbol", "rank", "trade_date", "ratio")
    )


def record_extremes(state: DataFrame, after, until=None, k: int = 2, highest: bool = False) -> DataFrame:
    """Each symbol's k all-time lowest (or highest) ratios, then only those dated in (after, until]."""
    ranked = state.withColumn("rank", _ranked(state, ["symbol"], highest).cast("int")).where(F.col("rank") <= k)
    kept = ranked.where(F.col("trade_date") > F.lit(after).cast("date"))
    if until is not None:
        kept = kept.where(F.col("trade_date") <= F.lit(until).cast("date"))
    return kept.select("symbol", "rank", "trade_date", "ratio")


def all_time_lows(state: DataFrame) -> DataFrame:
    """Each symbol's lowest ratio and its earliest date, as one aggregate (no window sort)."""
    low = state.groupBy("symbol").agg(F.min(F.struct("ratio", "trade_date")).alias("m"))
    return low.select("symbol", F.col("m.trade_date").alias("trade_date"), F.col("m.ratio").alias("ratio"))


def market_record_lows(state: DataFrame, after) -> DataFrame:
    """Every symbol whose all-time lowest ratio was set after ``after``."""
    return all_time_lows(state).where(F.col("trade_date") > F.lit(after).cast("date"))


def ratio_threshold_hits(state: DataFrame, start, days: int, value: float, action: str = "low") -> DataFrame:
    """Rows dated in (start, start + days] with ratio <= value (``low``) or >= value (``high``)."""
    s = F.lit(start).cast("date")
    test = F.col("ratio") <= value if action == "low" else F.col("ratio") >= value
    return state.where((F.col("trade_date") > s) & (F.col("trade_date") <= F.date_add(s, days)) & test).select(
        "symbol", "trade_date", "ratio"
    )


def evaluate_watch_rules(rules: DataFrame, state: DataFrame, k: int = 2) -> DataFrame:
    """Hits of every watch rule; a rule with no hit keeps one row with NULL symbol, date and ratio.

    The rule sheet is small and edited by hand, but its size is not assumed:
    each action is an equi-join of rules and margin rows on symbol, so no
    rule is ever paired with another symbol's rows.
    """
    r = rules.select(
        "rule_id", "action", F.col("symbol").alias("r_symbol"), "start_date", "range_days", "threshold"
    ).where(F.col("start_date").isNotNull())
    s = state.select(F.col("symbol").alias("r_symbol"), "trade_date", "ratio")

    extreme = r.where(F.col("action").isin("lowest", "highest")).join(s, "r_symbol").where(
        F.col("trade_date") > F.col("start_date")
    )
    order_low = Window.partitionBy("rule_id").orderBy(F.col("ratio").asc(), "trade_date")
    order_high = Window.partitionBy("rule_id").orderBy(F.col("ratio").desc(), "trade_date")
    extreme = extreme.withColumn(
        "_rk", F.when(F.col("action") == "lowest", F.row_number().over(order_low)).otherwise(
            F.row_number().over(order_high)
        )
    ).where(F.col("_rk") <= k)

    level = r.where(F.col("action").isin("low", "high")).join(s, "r_symbol").where(
        (F.col("trade_date") > F.col("start_date"))
        & (F.col("trade_date") <= F.date_add(F.col("start_date"), F.col("range_days")))
        & F.when(F.col("action") == "low", F.col("ratio") <= F.col("threshold")).otherwise(
            F.col("ratio") >= F.col("threshold")
        )
    )

    lows = all_time_lows(state).select(F.col("symbol").alias("h_symbol"), "trade_date", "ratio")
    market_rules = r.where(F.col("action") == "find_all_lowest").select("rule_id", "start_date")
    market = _join_market_rules(market_rules, lows)

    cols = ["rule_id", F.col("r_symbol").alias("symbol"), "trade_date", "ratio"]
    hits = (
        extreme.select(*cols)
        .unionByName(level.select(*cols))
        .unionByName(market.select("rule_id", F.col("h_symbol").alias("symbol"), "trade_date", "ratio"))
    )
    return rules.select("rule_id", "action").join(hits, "rule_id", "left").select(
        "rule_id", "action", "symbol", "trade_date", "ratio"
    )


def _join_market_rules(market_rules: DataFrame, lows: DataFrame) -> DataFrame:
    """Pair market-wide rules with the symbols whose record low falls after the rule's start date.

    Each rule is spread over the calendar days after its start date (bounded
    by the calendar, not by the market), then equi-joined to the record lows
    on the date, so no rule meets a row it cannot match.
    """
    last = lows.agg(F.max("trade_date").alias("_last")).withColumn("_one", F.lit(1))
    first = F.date_add(F.col("start_date"), 1)
    days = (
        market_rules.withColumn("_one", F.lit(1))
        .join(F.broadcast(last), "_one")
        .select(
            "rule_id",
            F.explode(F.when(first <= F.col("_last"), F.sequence(first, F.col("_last")))).alias("trade_date"),
        )
    )
    return days.join(lows, "trade_date")


def missing_margin_days(bars: DataFrame, margin_daily: DataFrame) -> DataFrame:
    """Bar dates of margin-tracked symbols that have no margin row."""
    tracked = margin_daily.select("symbol").distinct()
    return (
        bars.select("symbol", "trade_date")
        .join(tracked, "symbol", "left_semi")
        .join(margin_daily.select("symbol", "trade_date"), ["symbol", "trade_date"], "left_anti")
    )

