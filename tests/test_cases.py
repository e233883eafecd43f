"""Hand-worked cases for formulas, thresholds and edge rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lotflow.operators import broker_flow as flow
from lotflow.operators import margin as margin_ops
from lotflow.operators import sequences as seq_ops
from lotflow.plans import catalog
from lotflow.schemas import BROKER_TRADES
from lotflow.sources import reports, watch
from lotflow.sources.margin import read_margin_reports

D0 = dt.date(2024, 1, 1)


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def bars_df(spark, closes, symbol="A", volume=1000):
    rows = [(symbol, day(i), Decimal(str(c)), Decimal(str(c)), Decimal(str(c)), Decimal(str(c)), volume)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(
        rows, "symbol string, trade_date date, open decimal(12,2), high decimal(12,2), low decimal(12,2), "
              "close decimal(12,2), volume bigint"
    )


def test_margin_cost_worked_example(spark):
    margin = spark.createDataFrame(
        [("A", day(0), 0, 0, 0, 0), ("A", day(1), 100, 0, 300, 0), ("A", day(2), 0, 0, 400, 0),
         ("A", day(3), 200, 0, 350, 0)],
        "symbol string, trade_date date, buy bigint, sell bigint, prev_balance bigint, balance bigint",
    )
    bars = bars_df(spark, [100, 110, 80, 70])
    got = margin_ops.margin_cost(margin, bars, warmup=1).orderBy("trade_date").collect()
    assert [r.cost for r in got] == [102.5, 102.5, 90.6818]
    assert [r.ratio for r in got] == [178.8618, 130.0813, 128.655]


def test_margin_cost_zero_denominator_restarts(spark):
    margin = spark.createDataFrame(
        [("A", day(0), 5, 0, 0, 0), ("A", day(1), 0, 0, 0, 0), ("A", day(2), 10, 0, 10, 0)],
        "symbol string, trade_date date, buy bigint, sell bigint, prev_balance bigint, balance bigint",
    )
    got = margin_ops.margin_cost(margin, bars_df(spark, [10, 20, 30]), warmup=0).orderBy("trade_date").collect()
    assert got[0].cost == 10.0
    assert got[1].cost is None and got[1].ratio is None
    assert got[2].cost == 30.0  # restarts at its own close


def _dips_at(spark, positions):
    rows = [("A", day(p), p, 100.0, 100.0, 0.1) for p in positions]
    return spark.createDataFrame(rows, "symbol string, trade_date date, pos int, ratio double, cost double, dip double")


def test_margin_dip_ends_every_run(spark):
    ends = margin_ops.margin_dip_ends(_dips_at(spark, [3, 4, 9, 10, 11]).withColumn("close", F.lit(1)))
    assert sorted(r.trade_date for r in ends.collect()) == [day(4), day(11)]
    single = margin_ops.margin_dip_ends(_dips_at(spark, [3, 4, 5]).withColumn("close", F.lit(1)))
    assert [r.trade_date for r in single.collect()] == [day(5)]


def test_margin_dip_ends_legacy_rules(spark):
    legacy = margin_ops.margin_dip_ends_legacy(_dips_at(spark, [3, 4, 9, 10, 11]))
    assert sorted(r.trade_date for r in legacy.collect()) == [day(3), day(4), day(11)]
    assert margin_ops.margin_dip_ends_legacy(_dips_at(spark, [3, 4, 5])).count() == 0


def test_debounce_counts_dropped_rows(spark):
    df = spark.createDataFrame([("A", i) for i in (1, 4, 7, 12)], "symbol string, idx int")
    assert sorted(r.idx for r in seq_ops.debounce(df, 5).collect()) == [1, 12]


def _sequence(spark, signs):
    rows = [("A", day(i), float(s) * 0.01, i + 1) for i, s in enumerate(signs)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, conc double, idx int")


def test_last_regime_cross_worked_example(spark):
    signs = [1 if 31 <= i <= 50 else -1 for i in range(1, 91)]
    seq = _sequence(spark, signs)
    anchors = seq.where("idx = 90")
    got = seq_ops.last_regime_cross(seq, anchors).collect()
    assert [(r.cross_date, r.duration) for r in got] == [(day(49), 40)]
    short = [1 if 32 <= i <= 50 else -1 for i in range(1, 91)]
    seq2 = _sequence(spark, short)
    assert seq_ops.last_regime_cross(seq2, seq2.where("idx = 90")).count() == 0


def test_regime_history_mirrors_signs(spark):
    # 65 negative rows, 25 positive, 22 negative, a zero, then 21 positive that no signed row precedes.
    signs = [-1] * 65 + [1] * 25 + [-1] * 22 + [0] + [1] * 21
    seq = _sequence(spark, signs)
    ma = seq.select("symbol", "trade_date", F.lit(Decimal("10.00")).alias("close"), (200.0 - F.col("idx")).alias("ma20"))
    got = {r.start_date: r for r in seq_ops.regime_history(seq, ma).collect()}
    assert {d: (r.regime, r.length, r.end_date, r.cross_date) for d, r in got.items()} == {
        day(64): ("positive", 25, day(90), None),  # its second row is the 67th, too early for a cross
        day(89): ("negative", 22, day(112), day(89)),
    }
    mirrored = seq_ops.regime_history(seq.withColumn("conc", -F.col("conc")), ma).collect()
    swap = {"negative": "positive", "positive": "negative"}
    assert {r.start_date: r for r in mirrored} == {
        d: type(r)(**(r.asDict() | {"regime": swap[r.regime]})) for d, r in got.items()
    }


def test_broker_track_record_exact_thresholds(spark):
    # Made-up trades: a fall of exactly 11 % or a rise of exactly 20 % is no win.
    daily = spark.createDataFrame(
        [(s, day(0), b, n) for s in "ABC" for b, n in (("B1", 5), ("B2", 5), ("B3", -1))],
        "symbol string, trade_date date, broker_id string, net_shares bigint",
    )
    closes = {"A": [100, 89, 130], "B": [100, 90, 120], "C": [100, 90, 121]}
    bars = None
    for symbol, values in closes.items():
        part = bars_df(spark, values, symbol=symbol)
        bars = part if bars is None else bars.union(part)
    got = seq_ops.broker_track_record(daily, bars, top_k=1).collect()
    assert [(r.broker_id, r.picks, r.symbols, r.wins) for r in got] == [("B1", 3, 3, 1)]
    assert abs(got[0].mean_outcome - (-0.11 - 0.10 + 0.21) / 3) < 1e-12


def test_forward_outcome_worked_example(spark):
    signals = spark.createDataFrame([("A", day(0))], "symbol string, signal_date date")
    up = seq_ops.forward_outcome(signals, bars_df(spark, [100, 95, 125, 125])).collect()[0]
    assert abs(up.outcome - 0.25) < 1e-12 and up.outcome_date == day(2)
    down = seq_ops.forward_outcome(signals, bars_df(spark, [100, 88, 125, 125])).collect()[0]
    assert abs(down.outcome + 0.12) < 1e-12 and down.outcome_date == day(1)


def test_sign_flip_needs_nonzero_frames(spark):
    from lotflow.operators.indicators import sign_persistence

    conc = spark.createDataFrame(
        [("A", day(i), float(v)) for i, v in enumerate([-1, -1, -1, -1, -1, 1, 1, 1, 1, 1])],
        "symbol string, trade_date date, conc double",
    )
    got = seq_ops.sign_flip_signals(sign_persistence(conc)).collect()
    assert [r.trade_date for r in got] == [day(9)]
    zero = conc.withColumn("conc", F.when(F.col("trade_date") == day(2), 0.0).otherwise(F.col("conc")))
    assert seq_ops.sign_flip_signals(sign_persistence(zero)).count() == 0


def test_rolling_concentration_by_hand(spark):
    # Two sessions, three brokers, period 2, k 1: nets are summed over the window before ranking.
    daily = spark.createDataFrame(
        [("A", day(0), "B1", 10), ("A", day(0), "B2", -4), ("A", day(1), "B1", -8), ("A", day(1), "B3", 5)],
        "symbol string, trade_date date, broker_id string, net_shares bigint",
    )
    bars = bars_df(spark, [10, 10], volume=50)
    got = flow.rolling_concentration(daily, bars, period=2, top_k=1).collect()
    # window sums: B1 2, B2 -4, B3 5 -> top 5, bottom -4 -> (5 - 4) / 100
    assert len(got) == 1 and got[0].trade_date == day(1) and abs(got[0].conc - 0.01) < 1e-12


def test_watch_rules_parsing(spark):
    rules = spark.createDataFrame(
        [(1, " 1102 ", "2024/06/20", "", " 1.5", " low "), (2, "", "June", "x", "", "lowest")],
        "rule_id bigint, symbol string, start_date string, range_days string, threshold string, action string",
    )
    got = {r.rule_id: r for r in watch.read_watch_rules(rules).collect()}
    assert got[1].symbol == "1102" and got[1].start_date == dt.date(2024, 6, 20)
    assert got[1].range_days == 10 and got[1].threshold == 1.5 and got[1].action == "low"
    assert got[2].symbol is None and got[2].start_date is None and got[2].range_days is None
    assert got[2].threshold == 10.0


def test_watchlist_trims_unicode_space(spark):
    wl = spark.createDataFrame([("0050\r", 1), ("　0050 ", 2), ("  ", 3), ("2330", 4)], "entry string, line_no int")
    assert sorted(r.symbol for r in watch.read_watchlist(wl).collect()) == ["0050", "2330"]


def test_unfold_broker_report(spark):
    # A made-up report file: preamble, header, two records per line, an empty right half at the end.
    path = "landing/broker/2024-11-08/0050.csv"
    lines = [
        "title",
        "序號,券商,價格,買進股數,賣出股數,,序號,券商,價格,買進股數,賣出股數",
        "1,1234ABC,10.50,1000,0,,2,5678　DEF ,,0,2000\r",
        "3,9999G,11.00,0,500,,,,,,",
    ]
    df = spark.createDataFrame(
        [(path, i + 1, line, dt.datetime(2024, 11, 8, 16)) for i, line in enumerate(lines)] + [(path, 4, lines[3], dt.datetime(2024, 11, 8, 16))],
        "file_path string, line_no int, line string, landed_at timestamp",
    )
    got = reports.unfold_broker_reports(df).orderBy("seq").collect()
    assert [r.seq for r in got] == [1, 2, 3]
    assert got[0].symbol == "0050" and got[0].trade_date == dt.date(2024, 11, 8)
    assert got[1].broker_label == "5678　DEF" and got[1].price is None and got[1].sell_shares == 2000
    no_header = df.where("line_no <> 2")
    assert reports.unfold_broker_reports(no_header).count() == 0


def test_margin_reports_first_fetch_only(spark):
    rows = [
        (day(0), 0, ["0050", "n", "1,000", "2", "0", "3", "4", "", "", "", "", "", "", "", "", ""], dt.datetime(2024, 1, 1, 15)),
        (day(0), 0, ["0050", "n", "9", "9", "0", "9", "9", "", "", "", "", "", "", "", "", ""], dt.datetime(2024, 1, 2, 15)),
        (day(0), 1, ["0051", "n", "x", "2", "0", "3", "4", "", "", "", "", "", "", "", "", ""], dt.datetime(2024, 1, 1, 15)),
    ]
    df = spark.createDataFrame(rows, "report_date date, row_no int, fields array<string>, fetched_at timestamp")
    got = read_margin_reports(df).collect()
    assert [(r.symbol, r.buy, r.balance) for r in got] == [("0050", 1000, 4)]


def test_slice_sessions_around_anchor(spark):
    from lotflow.operators.bars import slice_sessions

    bars = bars_df(spark, [10, 11, 12, 13, 14])
    anchors = spark.createDataFrame([("A", day(1))], "symbol string, trade_date date")
    got = slice_sessions(bars, anchors, before=3, after=2).orderBy("offset").collect()
    assert [(r.offset, r.trade_date) for r in got] == [(-1, day(0)), (0, day(1)), (1, day(2)), (2, day(3))]


def test_read_csv_table_keeps_leading_zeros(spark, tmp_path):
    from lotflow.sources.tables import read_csv_table

    path = tmp_path / "watch.csv"
    path.write_text("symbol,line_no\n0050,1\n2330,2\n", encoding="utf-8")
    got = read_csv_table(spark, str(path), "symbol string, line_no int").collect()
    assert [r.symbol for r in got] == ["0050", "2330"]


def test_archive_repeats_and_rows_without_figures(spark, tmp_path):
    """Made-up records: copies that landed twice, one under two names, one without a price, a label without a code."""
    first, later = dt.datetime(2024, 5, 7), dt.datetime(2024, 5, 8)

    def record(seq, label, price, landed, symbol="A"):
        return (symbol, day(0), seq, label, price and Decimal(price), 1000, 0, "drive", landed)

    rows = [record(1, "1020甲", 10, first), record(1, "1020甲", 10, later), record(2, "1020甲", 10, first), record(2, "1020乙", 10, first),
            record(3, "1020甲", None, first), record(4, "--", 10, first), record(1, "1020", 10, first, symbol=None), record(1, "1020", 10, first, symbol=None)]
    spark.createDataFrame(rows, BROKER_TRADES).write.parquet(str(tmp_path / "broker_trades.parquet"))
    got = catalog.load_broker_archive(spark, str(tmp_path)).select("symbol", "seq", "broker_name", "landed_at").collect()
    assert {tuple(r) for r in got} == {("A", 1, "甲", later), ("A", 2, max("甲", "乙"), first), (None, 1, "", first)}
    assert len(got) == 3
