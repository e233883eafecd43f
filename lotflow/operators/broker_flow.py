"""Broker net flows and buyer concentration.

Concentration is (net buying of the k biggest buyers - |net selling of the k
biggest sellers|) / traded volume.  Brokers are netted over a whole window
before they are ranked, so daily rankings cannot be combined; the rolling
version takes each broker's net of a window from running sums over sessions.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.numbers import quotient_half_even
from lotflow.functions.windows import by_symbol, frame


#: What concentration needs of the broker nets.
NET_COLUMNS = ["symbol", "trade_date", "broker_id", "net_shares"]


def _values(one_or_more: int | Iterable[int]) -> list[int]:
    return [one_or_more] if isinstance(one_or_more, int) else sorted(set(one_or_more))


def broker_daily_net(archive: DataFrame) -> DataFrame:
    """Per (symbol, trade_date, broker_id): net shares, exact net amount and volume-weighted prices.

    Amounts are summed in whole cents as longs, so the result does not depend
    on row order or partitioning; the averages are rounded half to even from
    the exact integer ratio.  Partial aggregation runs before the shuffle, so
    a busy broker costs one row per map task, not one per record.
    """
    cents = (F.col("price") * 100).cast("long")
    sums = archive.groupBy("symbol", "trade_date", "broker_id").agg(
        F.sum("buy_shares").alias("b"),
        F.sum("sell_shares").alias("s"),
        F.sum(F.col("buy_shares") * cents).alias("bc"),
        F.sum(F.col("sell_shares") * cents).alias("sc"),
    )

    def avg(cents_col: str, shares_col: str):
        return F.when(F.col(shares_col) == 0, F.lit(0.0)).otherwise(
            quotient_half_even(F.col(cents_col), F.col(shares_col)) / F.lit(100.0)
        )

    return sums.select(
        "symbol",
        "trade_date",
        "broker_id",
        ((F.col("bc") - F.col("sc")).cast("decimal(24,0)") * F.lit(0.01).cast("decimal(3,2)"))
        .cast("decimal(24,2)")
        .alias("net_amount"),
        (F.col("b") - F.col("s")).alias("net_shares"),
        avg("bc", "b").alias("buy_avg"),
        avg("sc", "s").alias("sell_avg"),
    )


def _rank_sums(netted: DataFrame, keys: list[str], ks: list[int]) -> DataFrame:
    """Sum of the k largest and k smallest ``net`` per ``keys`` group, for every k in ``ks``.

    One ascending sort per group gives both ends: the position from the top
    is the group size minus the position from the bottom, plus one.  The
    window partitions hold one row per broker, so their size is bounded by
    the broker universe rather than by trading volume.  Ties change no sums.
    """
    kmax = max(ks)
    up = Window.partitionBy(*keys).orderBy(F.col("net").asc(), F.col("broker_id"))
    ranked = (
        netted.withColumn("ru", F.row_number().over(up))
        .withColumn("rd", F.count(F.lit(1)).over(Window.partitionBy(*keys)) - F.col("ru") + 1)
        .where((F.col("rd") <= kmax) | (F.col("ru") <= kmax))
    )
    aggs = []
    for k in ks:
        aggs.append(F.sum(F.when(F.col("rd") <= k, F.col("net"))).cast("long").alias(f"top_{k}"))
        aggs.append(F.sum(F.when(F.col("ru") <= k, F.col("net"))).cast("long").alias(f"bottom_{k}"))
    return ranked.groupBy(*keys).agg(*aggs)


def broker_sessions(daily: DataFrame, bars: DataFrame) -> DataFrame:
    """Dates with both a bar and broker rows, numbered per symbol (``idx``), with the symbol's count ``n``."""
    days = daily.select("symbol", "trade_date").distinct()
    sess = days.join(bars.select("symbol", "trade_date", "volume"), ["symbol", "trade_date"], "inner")
    return sess.withColumn("idx", F.row_number().over(by_symbol())).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    )


def _symbol_windows(
    nets: pa.Table, bars: pa.Table, periods: list[int], ks: list[int], size: int, lookahead_volume: bool
) -> pa.Table:
    """Concentration of every full window of one symbol, for each period and k.

    ``size`` sessions at a time form a matrix of sessions by the brokers active
    in them, and the difference of two running sums is a window's net of every
    broker.  Brokers without a row in a window take no part in it.
    """
    bar_days, days = (t["trade_date"].cast(pa.int32()).to_numpy() for t in (bars, nets))
    sessions = np.intersect1d(bar_days, days)
    n, longest = len(sessions), max(periods)
    order = np.argsort(bar_days)
    at = order[np.searchsorted(bar_days[order], sessions)]
    volume = np.append(bars["volume"].fill_null(0).to_numpy()[at], 0)
    volumes = np.concatenate([[0], np.cumsum(volume)])
    known = np.concatenate([[0], np.cumsum(bars["volume"].is_valid().to_numpy()[at])])

    with_bar = np.isin(days, sessions)
    place = np.searchsorted(sessions, days[with_bar])
    by_day = np.argsort(place, kind="stable")
    place = place[by_day]
    codes = nets["broker_id"].combine_chunks().dictionary_encode()
    brokers = codes.indices.to_numpy()[with_bar][by_day]
    shares = nets["net_shares"].to_numpy()[with_bar][by_day]

    parts = []
    for start in range(0, n, size):
        stop, low = min(start + size, n), max(start - longest + 1, 0)
        rows = slice(*np.searchsorted(place, [low, stop]))
        present = np.zeros(len(codes.dictionary), bool)
        present[brokers[rows]] = True
        cell = (place[rows] - low + 1, (np.cumsum(present) - 1)[brokers[rows]])
        shape = (stop - low + 1, int(present.sum()))
        net, active = np.zeros(shape, np.int64), np.zeros(shape, np.int32)
        np.add.at(net, cell, shares[rows])
        active[cell] = 1
        net, active = np.cumsum(net, axis=0), np.cumsum(active, axis=0)
        for period in periods:
            ends = np.arange(max(start + 1, period), stop + 1)
            if not len(ends):
                continue
            last, before = ends - low, ends - low - period
            takes_part = active[last] > active[before]
            window = np.where(takes_part, net[last] - net[before], np.iinfo(np.int64).max)
            window.sort(axis=1)
            there = takes_part.sum(axis=1)
            window[np.arange(shape[1]) >= there[:, None]] = 0
            sums = np.concatenate([np.zeros((len(ends), 1), np.int64), np.cumsum(window, axis=1)], axis=1)
            traded = volumes[ends] - volumes[ends - period]
            if lookahead_volume:
                traded = traded + volume[ends]
            empty = (known[ends] - known[ends - period] < period) | (traded == 0)
            row = np.arange(len(ends))
            for k in ks:
                top = sums[row, there] - sums[row, np.maximum(there - k, 0)]
                bottom = sums[row, np.minimum(there, k)]
                conc = (top - np.abs(bottom)) / np.where(empty, 1, traded)
                parts.append((sessions[ends - 1], period, k, conc, empty))

    def column(i: int, kind) -> np.ndarray:
        return np.concatenate([np.broadcast_to(np.asarray(p[i], kind), len(p[0])) for p in parts] or [np.empty(0, kind)])

    dates = pa.array(column(0, np.int32))
    return pa.table({
        "symbol": pa.repeat((nets if len(nets) else bars)["symbol"][0], len(dates)),
        "trade_date": dates.cast(pa.date32()),
        "period": column(1, np.int32),
        "top_k": column(2, np.int32),
        "conc": pa.array(column(3, np.float64), mask=column(4, bool)),
    })


def rolling_concentration(
    daily: DataFrame,
    bars: DataFrame,
    period: int | Iterable[int] = 20,
    top_k: int | Iterable[int] = 15,
    lookahead_volume: bool = False,
    block: int | None = None,
) -> DataFrame:
    """Concentration of every full trailing window of ``period`` sessions, dated by its last session.

    The nets are shuffled once, by symbol, and meet the symbol's bars there.  A
    symbol's nets are bounded by the calendar and the broker universe, not by
    trading activity.  Its windows come from running sums over ``block``
    sessions at a time (default 4 x the longest period), so the matrix of
    sessions by brokers stays small however long the history is.

    ``period`` and ``top_k`` may list several values, all read from the same
    sums.  With ``lookahead_volume`` each window's volume also includes the next
    session, as historical backfills computed it (the broker sums still cover
    exactly ``period`` sessions).  Output: symbol, trade_date, period, top_k, conc.
    """
    periods, ks = _values(period), _values(top_k)
    size = block or 4 * max(periods)
    if size < max(periods):
        raise ValueError("block must hold at least one period")
    key = ["symbol", "trade_date"]
    nets = daily.select(*NET_COLUMNS).dropna(subset=key).groupBy("symbol")
    sessions = bars.select(*key, F.col("volume").cast("long").alias("volume")).dropna(subset=key).groupBy("symbol")
    return nets.cogroup(sessions).applyInArrow(
        lambda net, bar: _symbol_windows(net, bar, periods, ks, size, lookahead_volume),
        "symbol string, trade_date date, period int, top_k int, conc double",
    )


def interval_concentration(daily: DataFrame, bars: DataFrame, start, end, top_k: int = 15) -> DataFrame:
    """Concentration of each symbol over one inclusive date range, brokers netted over the whole range first."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    netted = (
        daily.where(F.col("trade_date").between(lo, hi))
        .groupBy("symbol", "broker_id")
        .agg(F.sum("net_shares").alias("net"))
    )
    ranked = _rank_sums(netted, ["symbol"], [top_k])
    vol = bars.where(F.col("trade_date").between(lo, hi)).groupBy("symbol").agg(F.sum("volume").alias("volume"))
    return ranked.join(vol, "symbol", "left").select(
        "symbol",
        F.col(f"top_{top_k}").alias("top"),
        F.col(f"bottom_{top_k}").alias("bottom"),
        F.col("volume").cast("long").alias("volume"),
        F.try_divide(
            (F.col(f"top_{top_k}") - F.abs(F.col(f"bottom_{top_k}"))).cast("double"), F.col("volume").cast("double")
        ).alias("conc"),
    )


def broker_leaders(daily: DataFrame, start, end, top_k: int = 15) -> DataFrame:
    """The k biggest net buyers ('buy') and sellers ('sell') of each symbol over a date range.

    Ties go to the lower broker_id.  A symbol with fewer than k brokers lists
    all of them on both sides.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    netted = (
        daily.where(F.col("trade_date").between(lo, hi))
        .groupBy("symbol", "broker_id")
        .agg(F.sum("net_shares").alias("net_shares"))
    )
    down = Window.partitionBy("symbol").orderBy(F.col("net_shares").desc(), "broker_id")
    up = Window.partitionBy("symbol").orderBy(F.col("net_shares").asc(), "broker_id")
    buy = netted.withColumn("rank", F.row_number().over(down)).where(F.col("rank") <= top_k)
    sell = netted.withColumn("rank", F.row_number().over(up)).where(F.col("rank") <= top_k)
    cols = ["symbol", "side", F.col("rank").cast("int").alias("rank"), "broker_id", "net_shares"]
    return buy.withColumn("side", F.lit("buy")).select(*cols).unionByName(
        sell.withColumn("side", F.lit("sell")).select(*cols)
    )


def concentration_wide(conc: DataFrame, bars: DataFrame, ks=(15, 30, 60)) -> DataFrame:
    """One row per (symbol, session) with close, volume and one concentration column per k.

    Sessions missing any k, or with a NULL value, are left out.
    """
    wide = (
        conc.where(F.col("top_k").isin(list(ks)) & F.col("conc").isNotNull())
        .groupBy("symbol", "trade_date")
        .pivot("top_k", list(ks))
        .agg(F.first("conc"))
    )
    for k in ks:
        wide = wide.withColumnRenamed(str(k), f"conc{k}")
    wide = wide.dropna(subset=[f"conc{k}" for k in ks])
    return wide.join(bars.select("symbol", "trade_date", "close", "volume"), ["symbol", "trade_date"], "inner").select(
        "symbol", "trade_date", "close", "volume", *[f"conc{k}" for k in ks]
    )


def daily_top_flow(daily: DataFrame, top_k: int = 15) -> DataFrame:
    """Per (symbol, trade_date): summed net shares of the k biggest net buyers and of the k biggest sellers."""
    ranked = _rank_sums(daily.withColumnRenamed("net_shares", "net"), ["symbol", "trade_date"], [top_k])
    return ranked.select(
        "symbol", "trade_date", F.col(f"top_{top_k}").alias("top_buy"), F.col(f"bottom_{top_k}").alias("top_sell")
    )


def top_flow_ratio(top_flow: DataFrame, n: int = 5) -> DataFrame:
    """Each day's top buying and selling totals against their means over the previous n days."""
    w = frame(-n, -1)

    def prev(c):
        return F.when(F.count(c).over(w) == n, F.avg(c).over(w))

    out = top_flow.withColumn("buy_prev_mean", prev("top_buy")).withColumn("sell_prev_mean", prev("top_sell"))
    return out.select(
        "symbol",
        "trade_date",
        "top_buy",
        "top_sell",
        "buy_prev_mean",
        "sell_prev_mean",
        F.try_divide(F.col("top_buy").cast("double"), F.col("buy_prev_mean")).alias("buy_ratio"),
        F.try_divide(F.col("top_sell").cast("double"), F.col("sell_prev_mean")).alias("sell_ratio"),
    )
