"""Backtest and alert replay against the daily screens and against a plain replay, day by day."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotflow.operators import backtest
from lotflow.plans import catalog
from lotflow.schemas import LANDED

from .conftest import sf_dir

START = dt.date(2024, 1, 1)


@pytest.mark.parametrize("folder,day", [("sf0.1", dt.date(2024, 9, 3)), ("odd", dt.date(2024, 12, 31))])
def test_entries_equal_the_daily_screens(spark, folder, day):
    """A symbol enters on a day if the twelve screens of that day have it and those of its session before don't."""
    base = sf_dir(folder)
    bars = catalog.bars_of(spark, base)
    entries = {(r.screen, r.symbol) for r in catalog.screen_backtest(spark, base).where(F.col("entry_date") == day).collect()}
    today = {(r.screen, r.symbol) for r in catalog.market_screen_summary(spark, base, day).collect()}
    traded = {r.symbol for r in bars.where(F.col("trade_date") == day).collect()}
    before = {r.symbol: r.d for r in bars.where(F.col("trade_date") < day).groupBy("symbol").agg(F.max("trade_date").alias("d")).collect()}
    earlier = {d: {(r.screen, r.symbol) for r in catalog.market_screen_summary(spark, base, d).collect()} for d in {before[s] for s in traded if s in before}}
    assert entries == {(screen, s) for screen, s in today if s in traded and (s not in before or (screen, s) not in earlier[before[s]])}


def test_outcome_of_an_entry(spark):
    """Made-up closes: 20 flat sessions, a jump that enters the momentum screen, and what follows."""
    closes = [100] * 20 + [111, 105, 134, 134, 90] + [0] * 25
    rows = [("1", START + dt.timedelta(i), *[Decimal(c)] * 4, 1000) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, open decimal(12,2), high decimal(12,2), low decimal(12,2), close decimal(12,2), volume long")

    def outcomes(n: int):
        rows = backtest.screen_backtest(bars, n).where("screen = 'momentum_screen'").collect()
        return {(r.entry_date - START).days: (round(r.outcome, 4), (r.outcome_date - START).days) for r in rows}

    assert outcomes(4) == {20: (0.2072, 22), 22: (-1.0, 25)}
    assert outcomes(5) == {20: (-0.1892, 24), 22: (-1.0, 25)}


def _screen(rows, day, good):
    """The signals of one symbol that the daily screen shows on ``day``; ``rows`` are (date, concentration)."""
    cut = [r for r in rows if r[0] <= day][-100:]
    conc = [c for _, c in cut]
    rising = [i >= 5 and conc[i] > conc[i - 5] for i in range(len(cut))]
    found = [i for i in range(14, len(cut)) if -0.1 <= conc[i] < 0 and all(rising[i - 9 : i + 1]) and cut[i][0] > day - dt.timedelta(100)]
    kept = [i for k, i in enumerate(found) if k == 0 or i - found[k - 1] >= 5]

    def crossed(t: int) -> bool:
        return any(conc[j + 1] < 0 and min(conc[j - 19 : j + 1]) > 0 for j in range(t - 68, t - 1))

    return {cut[i][0] for i in kept if i >= 89 and crossed(i) and cut[i][0] in good}


def test_replay_equals_running_the_screen_every_day(spark):
    """Made-up concentrations of three symbols, one of which stops trading for months."""
    rng = random.Random(5)
    sequences = {}
    for symbol, pause in (("1", 0), ("2", 150), ("3", 10)):
        day, rows, phase = START, [], rng.randrange(40)
        for i in range(420):
            day += dt.timedelta(1 + (i % 5 == 4) * 2 + (pause if i == 205 else 0))
            place = (i + phase) % 65
            rows.append((day, 0.2 if place < 30 else -0.3 + 0.01 * (place - 30) + rng.choice([0, 0, 0.001])))
        sequences[symbol] = rows
    days = sorted({d for rows in sequences.values() for d, _ in rows})
    good = {s: {d for d, _ in rows if rng.random() < 0.8} for s, rows in sequences.items()}

    want, snapshot = set(), set()
    for day in days:
        shown = {(s, d) for s, rows in sequences.items() for d in _screen(rows, day, good[s])}
        if shown:
            want |= {(day, *key, "added" if key in shown else "removed") for key in shown ^ snapshot}
            snapshot = shown

    flat = [(s, d, c) for s, rows in sequences.items() for d, c in rows]
    conc = spark.createDataFrame(flat, "symbol string, trade_date date, conc double")
    bands = spark.createDataFrame([(s, d, Decimal(31 if d in good[s] else 30), 1.0) for s, d, _ in flat], "symbol string, trade_date date, close decimal(12,2), bw double")
    got = {(r.run_date, r.symbol, r.end_date, r.change) for r in backtest.recovery_alert_replay(conc, bands, bands).collect()}
    assert len(want) > 10 and got == want


def test_replay_of_nothing(spark):
    conc = spark.createDataFrame([], "symbol string, trade_date date, conc double")
    bands = spark.createDataFrame([], "symbol string, trade_date date, close decimal(12,2), bw double")
    assert backtest.recovery_alert_replay(conc, bands, bands).collect() == []
    assert backtest.screen_backtest(catalog.bars_ops.clean_daily_bars(spark.createDataFrame([], LANDED["daily_bars"]))).collect() == []


def test_replay_leads_to_the_daily_screen(spark):
    base = sf_dir("sf0.1")
    changes = catalog.recovery_alert_replay(spark, base).collect()
    for day in (dt.date(2024, 8, 20), dt.date(2024, 11, 5), dt.date(2024, 12, 31)):
        left = {}
        for r in sorted(changes, key=lambda r: r.run_date):
            if r.run_date <= day:
                left[r.symbol, r.end_date, r.end_close] = r.change == "added"
        assert {key for key, shown in left.items() if shown} == {tuple(r) for r in catalog.recovery_screen(spark, base, day).collect()}
