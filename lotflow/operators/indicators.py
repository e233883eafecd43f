"""Window indicators over bars and over the concentration sequence.

All windows are per symbol in session order, on tables with one row per
(symbol, session).  Expressions sharing a window specification are computed
by one Window operator, so a chain of indicators costs one shuffle (on
symbol) and one sort.  Means of prices are taken from exact decimal sums, so
they do not depend on the order in which rows are summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotflow.functions.numbers import r2, r4
from lotflow.functions.windows import by_symbol, frame, prev_mean, roll


def price_mean(col: str, n: int) -> Column:
    """Mean of a decimal column over the session and the n - 1 before it, NULL unless all n exist."""
    w = frame(-(n - 1), 0)
    return F.when(F.count(col).over(w) == n, F.sum(col).over(w).cast("double") / F.lit(float(n)))


def with_moving_averages(bars: DataFrame, ns=(5, 10, 20, 60)) -> DataFrame:
    for n in ns:
        bars = bars.withColumn(f"ma{n}", price_mean("close", n))
    return bars


def moving_averages(bars: DataFrame, ns=(5, 10, 20, 60)) -> DataFrame:
    """``maN``: mean close over N sessions; NULL for a symbol's first N - 1 sessions."""
    return with_moving_averages(bars, ns).select("symbol", "trade_date", "close", *[f"ma{n}" for n in ns])


def deviation_columns(ma: DataFrame) -> DataFrame:
    close = F.col("close").cast("double")
    out = ma
    for n in (5, 10, 20, 60):
        out = out.withColumn(f"bias{n}", F.try_divide(close - F.col(f"ma{n}"), F.col(f"ma{n}")))
    for n in (10, 20, 60):
        out = out.withColumn(f"gap{n}", F.try_divide(F.col(f"ma{n}") - F.col("ma5"), F.col("ma5")))
    return out.withColumn("dist60", F.try_divide(F.col("ma60") - close, close))


def ma_deviation(ma: DataFrame) -> DataFrame:
    """Distance of close from its averages (biasN), of the averages from ma5 (gapN), and dist60."""
    cols = ["bias5", "bias10", "bias20", "bias60", "gap10", "gap20", "gap60", "dist60"]
    return deviation_columns(ma).select("symbol", "trade_date", *cols)


def slope_columns(ma: DataFrame) -> DataFrame:
    w = by_symbol()
    close = F.col("close").cast("double")
    m = F.lag("ma20", 1).over(w)
    m5 = F.lag("ma20", 6).over(w)
    return (
        ma.withColumn("slope60", F.try_divide(F.col("ma60") - F.lag("ma60", 1).over(w), F.col("ma60")))
        .withColumn("close_change", F.try_divide(close - F.lag(close, 1).over(w), close))
        .withColumn("ma20_slope5", r4(F.try_divide(m - m5, m5)))
    )


def price_slopes(ma: DataFrame) -> DataFrame:
    """Session slopes of ma60 and close (over the current value) and the 5-session slope of ma20."""
    return slope_columns(ma).select("symbol", "trade_date", "slope60", "close_change", "ma20_slope5")


def band_columns(bars: DataFrame, n: int = 20, k: float = 2.0, suffix: str = "") -> DataFrame:
    close = F.col("close").cast("double")
    w = frame(-(n - 1), 0)
    ma = price_mean("close", n)
    sd = F.when(F.count(close).over(w) == n, F.stddev_samp(close).over(w))
    s = suffix
    return (
        bars.withColumn(f"ma{n}{s}", ma)
        .withColumn(f"sd{n}{s}", sd)
        .withColumn(f"upper{s}", F.col(f"ma{n}{s}") + F.lit(k) * F.col(f"sd{n}{s}"))
        .withColumn(f"lower{s}", F.col(f"ma{n}{s}") - F.lit(k) * F.col(f"sd{n}{s}"))
        .withColumn(f"bw{s}", F.try_divide(F.col(f"upper{s}") - F.col(f"lower{s}"), F.col(f"ma{n}{s}")))
        .withColumn(f"bw2{s}", r2(F.col(f"bw{s}")))
    )


def bollinger_bands(bars: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Bands of close: ma20 +/- k sample standard deviations, width bw and its 2-decimal rounding bw2."""
    return band_columns(bars, n, k).select(
        "symbol", "trade_date", "close", f"ma{n}", f"sd{n}", "upper", "lower", "bw", "bw2"
    )


def bandwidth_columns(bands: DataFrame) -> DataFrame:
    return (
        bands.withColumn("bw_ma5", roll(F.avg, "bw", 5))
        .withColumn("bw_ma10", roll(F.avg, "bw", 10))
        .withColumn("bw_sd10", r2(roll(F.stddev_samp, "bw", 10)))
    )


def bandwidth_stats(bands: DataFrame) -> DataFrame:
    """5- and 10-session means and the rounded 10-session deviation of the unrounded band width."""
    return bandwidth_columns(bands).select("symbol", "trade_date", "bw_ma5", "bw_ma10", "bw_sd10")


def position_columns(bands: DataFrame, suffix: str = "") -> DataFrame:
    s = suffix
    width = F.col(f"upper{s}") - F.col(f"lower{s}")
    return (
        bands.withColumn(f"pctb_close{s}", F.try_divide(F.col("close").cast("double") - F.col(f"lower{s}"), width))
        .withColumn(f"pctb_open{s}", F.try_divide(F.col("open").cast("double") - F.col(f"lower{s}"), width))
        .withColumn(
            f"upper_slope{s}",
            F.try_divide(F.col(f"upper{s}") - F.lag(f"upper{s}", 1).over(by_symbol()), F.col(f"upper{s}")),
        )
    )


def band_position(bands_with_open: DataFrame) -> DataFrame:
    """%b of close and open within the band, and the session slope of the upper band."""
    return position_columns(bands_with_open).select("symbol", "trade_date", "pctb_close", "pctb_open", "upper_slope")


def volume_columns(bars: DataFrame, n: int = 5, surge: float = 3.0) -> DataFrame:
    ratio = F.try_divide(F.col("volume").cast("double"), prev_mean("volume", n))
    return bars.withColumn("vol_ratio", ratio).withColumn(
        "vol_surge", F.when(F.col("vol_ratio") >= surge, F.col("vol_ratio"))
    )


def volume_ratio(bars: DataFrame, n: int = 5) -> DataFrame:
    """Volume over the mean of the previous n sessions; ``vol_surge`` keeps it only at 3x or more."""
    return volume_columns(bars, n).select("symbol", "trade_date", "volume", "vol_ratio", "vol_surge")


def concentration_slope(conc: DataFrame, ns=(5, 10)) -> DataFrame:
    """``slopeN`` = (conc - conc N rows earlier) / N over a symbol's concentration rows."""
    w = by_symbol()
    out = conc.select("symbol", "trade_date", "conc")
    for n in ns:
        out = out.withColumn(f"slope{n}", (F.col("conc") - F.lag("conc", n).over(w)) / F.lit(float(n)))
    return out


def sign_of(col: str | Column) -> Column:
    """+1 or -1; zero and NULL have no sign."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > 0, F.lit(1)).when(c < 0, F.lit(-1))


def sign_persistence(conc: DataFrame, col: str = "conc", ns=(5, 10)) -> DataFrame:
    """Rolling sums of the sign of ``col``; a frame that holds a zero or NULL is void."""
    out = conc.select("symbol", "trade_date", col).withColumn("_sign", sign_of(col))
    for n in ns:
        out = out.withColumn(f"sign_sum{n}", roll(F.sum, "_sign", n).cast("int"))
    return out.drop("_sign")


def price_features(bars: DataFrame) -> DataFrame:
    """Every bar with the price, band and volume indicators the screens use, in one windowed pass."""
    feats = with_moving_averages(bars)
    feats = deviation_columns(feats)
    feats = slope_columns(feats)
    feats = band_columns(feats)
    feats = bandwidth_columns(feats)
    feats = position_columns(feats)
    return volume_columns(feats)


def symbol_feature_panel(bars: DataFrame, conc: DataFrame) -> DataFrame:
    """One wide row per bar: price indicators, band statistics, volume ratio and concentration features."""
    price = price_features(bars).select(
        "symbol", "trade_date", "close", "volume", "ma5", "ma20", "ma60", "bw", "bw2", "bw_ma10", "vol_ratio"
    )
    flow = concentration_slope(conc, ns=(5,)).withColumn("_sign", sign_of("conc"))
    for n in (5, 10):
        flow = flow.withColumn(f"sign_sum{n}", roll(F.sum, "_sign", n).cast("int"))
    return price.join(flow, ["symbol", "trade_date"], "left").select(
        "symbol", "trade_date", "close", "volume", "ma5", "ma20", "ma60", "bw", "bw2", "bw_ma10",
        "vol_ratio", "conc", "slope5", "sign_sum5", "sign_sum10",
    )
