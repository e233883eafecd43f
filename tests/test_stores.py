"""Round trips, reruns and incremental runs of the stored tables and streams."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
import tempfile

from pyspark.sql import functions as F

from lotflow import schemas
from lotflow.functions.windows import global_rank
from lotflow.operators import broker_flow
from lotflow.operators import margin as margin_ops
from lotflow.plans import catalog, jobs
from lotflow.sinks import archive
from lotflow.sinks.stores import in_partitions_of, insert_if_absent, read_store
from lotflow.sources import reports
from lotflow.sources.broker_archive import single_records, usable_records
from lotflow.sources.tables import Tables
from lotflow.streaming import jobs as streams

from .conftest import assert_same_rows, sf_dir, spark_rows

MID = dt.date(2024, 9, 30)


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="lotflow-test-")


def test_margin_state_incremental_equals_one_run(spark):
    base = sf_dir("sf0.01")
    margin = catalog.margin_daily_of(spark, base)
    bars = catalog.bars_of(spark, base)
    store = os.path.join(fresh_dir(), "state")
    jobs.update_margin_state(spark, margin.where(F.col("trade_date") <= MID), bars, store)
    jobs.update_margin_state(spark, margin, bars, store)
    again = jobs.update_margin_state(spark, margin, bars, store)
    assert again.count() == 0
    cols = schemas.MARGIN_STATE.fieldNames()
    got = spark_rows(jobs.current_margin_state(spark, store), cols)
    want = spark_rows(margin_ops.margin_cost(margin, bars).select(*cols), cols)
    assert got
    assert_same_rows(got, want, 2, "margin state")


def test_concentration_incremental_equals_one_run(spark):
    base = sf_dir("sf0.01")
    daily = catalog.daily_of(spark, base)
    bars = catalog.bars_of(spark, base)
    root = fresh_dir()
    two = os.path.join(root, "two")
    jobs.update_concentration(spark, daily.where(F.col("trade_date") <= MID), bars, two)
    jobs.update_concentration(spark, daily, bars, two)
    one = os.path.join(root, "one")
    jobs.update_concentration(spark, daily, bars, one)
    cols = schemas.CONCENTRATION.fieldNames()
    got = spark_rows(read_store(spark, two, schemas.CONCENTRATION), cols)
    want = spark_rows(read_store(spark, one, schemas.CONCENTRATION), cols)
    assert got
    assert_same_rows(got, want, 4, "concentration")


def test_insert_if_absent_rerun_adds_nothing(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 1, 2), 1)], "symbol string, trade_date date, v int")
    schema = df.schema
    path = os.path.join(fresh_dir(), "t")
    assert insert_if_absent(spark, df, path, ["symbol", "trade_date"], schema).count() == 1
    assert insert_if_absent(spark, df, path, ["symbol", "trade_date"], schema).count() == 0
    assert read_store(spark, path, schema).count() == 1


def test_insert_within_given_days_reads_only_their_partitions(spark):
    """Stored days stay as they are, other days are added, and rows without a day, which match nothing, are added each time."""
    schema, path = "symbol string, v int, trade_date date", os.path.join(fresh_dir(), "t")
    first, second, third = (dt.date(2024, 1, d) for d in (2, 3, 4))

    def insert(*rows) -> int:
        new = spark.createDataFrame(rows, schema)
        return insert_if_absent(spark, new, path, ["symbol", "trade_date"], new.schema, ["trade_date"], within=new).count()

    assert insert(("A", 1, first), ("A", 1, second), ("A", 1, None)) == 3
    assert insert(("A", 2, second), ("B", 2, second), ("A", 2, third), ("A", 2, None)) == 3
    stored = read_store(spark, path, spark.createDataFrame([], schema).schema)
    days = spark.createDataFrame([(second,), (second,), (None,)], "trade_date date")
    looked_up = in_partitions_of(stored, days, ["trade_date"])
    assert sorted((r.symbol, r.v) for r in looked_up.collect()) == [("A", 1), ("B", 2)]
    assert "PartitionFilters: []" not in looked_up._jdf.queryExecution().executedPlan().toString()


def test_broker_archive_round_trip(spark):
    base = sf_dir("sf0.01")
    records = reports.unfold_broker_reports(Tables(spark, base).report_lines)
    nothing = spark.createDataFrame([], "trade_date date, symbol string")
    path = os.path.join(fresh_dir(), "archive")
    written = archive.write_broker_archive(records, nothing, path)
    back = archive.read_broker_archive(spark, [path])
    cols = ["symbol", "trade_date", "seq", "broker_label", "price", "buy_shares", "sell_shares"]
    got = spark_rows(back, cols)
    want = spark_rows(written, cols)
    assert got
    assert_same_rows(got, want, 3, "archive")
    again = archive.write_broker_archive(records, back.select("trade_date", "symbol"), path)
    assert again.count() == 0


def test_stream_new_signals_once_and_restart(spark):
    # Made-up publications: a repeat with two closes, a later re-publication and a late old signal.
    rows = [
        ("recovery", dt.datetime(2024, 3, 1, 15), "A", dt.date(2024, 2, 20), 12.5),
        ("recovery", dt.datetime(2024, 3, 1, 15), "A", dt.date(2024, 2, 20), 12.0),
        ("recovery", dt.datetime(2024, 9, 1, 15), "A", dt.date(2024, 2, 20), 13.0),
        ("recovery", dt.datetime(2024, 9, 1, 15), "B", dt.date(2024, 8, 20), 20.0),
        ("recovery", dt.datetime(2024, 10, 1, 15), "C", dt.date(2024, 1, 5), 9.0),
        ("margin_stress", dt.datetime(2024, 10, 1, 15), "D", dt.date(2024, 9, 5), 9.0),
    ]
    df = spark.createDataFrame(rows, "report string, published_at timestamp, symbol string, signal_date date, close double")
    df = df.withColumn("close", F.col("close").cast("decimal(12,2)"))
    root = fresh_dir()
    landing = os.path.join(root, "landing")
    for ts in sorted({r[1] for r in rows}):
        df.where(F.col("published_at") == F.lit(ts)).coalesce(1).write.mode("append").parquet(landing)
    ckpt = os.path.join(root, "ckpt")
    streams.stream_new_signals(spark, landing, root, ckpt, files_per_batch=1)
    streams.stream_new_signals(spark, landing, root, ckpt, files_per_batch=1)
    got = {(r.symbol, r.signal_date): r for r in read_store(spark, os.path.join(root, "signal_alerts"), schemas.SIGNAL_ALERTS).collect()}
    assert set(got) == {("A", dt.date(2024, 2, 20)), ("B", dt.date(2024, 8, 20))}
    a = got[("A", dt.date(2024, 2, 20))]
    assert a.first_published_at == dt.datetime(2024, 3, 1, 15) and float(a.close) == 12.0


def test_broker_stream_remembers_files_without_usable_rows(spark, tmp_path):
    """Made-up records: the first file of A has no broker code, that of B is followed by another one."""
    day, landing, store = dt.date(2024, 5, 6), str(tmp_path / "landing"), str(tmp_path / "daily")

    def land(hour: int, *labels: tuple[str, str]) -> None:
        rows = [(s, day, 1, label, decimal.Decimal(10), 1000, 0, "drive", dt.datetime(2024, 5, 7, hour)) for s, label in labels]
        columns = "symbol string, trade_date date, seq long, broker_label string, price decimal(12,2), buy_shares long, sell_shares long, archive_root string, landed_at timestamp"
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(landing)
        streams.stream_broker_daily(spark, landing, store, str(tmp_path / "offsets"))

    land(1, ("A", "--"), ("B", "1020甲"))
    land(2, ("A", "1020甲"), ("B", "1030乙"), ("C", "1030乙"))
    assert sorted((r.symbol, r.broker_id) for r in read_store(spark, store, schemas.BROKER_DAILY).collect()) == [("B", "1020"), ("C", "1030")]


def test_records_are_shuffled_once_to_be_netted(spark, tmp_path):
    """Made-up records: one file twice, and a later one of the same day."""
    day, first, later = dt.date(2024, 5, 6), dt.datetime(2024, 5, 7), dt.datetime(2024, 5, 8)
    rows = [("A", day, i, "1020甲", decimal.Decimal(10), 1000, 0, "drive", t) for i, t in ((1, first), (2, first), (1, first), (3, later))]
    spark.createDataFrame(rows, schemas.BROKER_TRADES).write.parquet(str(tmp_path / "trades"))
    trades = spark.read.schema(schemas.BROKER_TRADES).parquet(str(tmp_path / "trades"))
    files = spark.createDataFrame([("A", day, "drive", first)], schemas.LANDED_PAIRS)
    kept = streams.rows_of_files(usable_records(trades), files)
    net = broker_flow.broker_daily_net(single_records(kept))
    assert [(r.broker_id, r.net_shares) for r in net.collect()] == [("1020", 2000)]
    plan = net._jdf.queryExecution().executedPlan().initialPlan().toString()
    # One shuffle of the records and one of the files.
    assert plan.count("Exchange hashpartitioning") == 2


def test_margin_stream_equals_batch_when_nothing_lands_late(spark):
    # The fetch times are rewritten (made up for the test) so that every report date lands in date order.
    base = sf_dir("sf0.01")
    from lotflow.sources.margin import first_fetch_per_date

    reports = first_fetch_per_date(Tables(spark, base).margin_reports).withColumn(
        "fetched_at", F.to_timestamp(F.col("report_date")) + F.expr("INTERVAL 16 HOURS")
    )
    root = fresh_dir()
    landing = os.path.join(root, "landing")
    months = [r[0] for r in reports.select(F.trunc("report_date", "month").alias("m")).distinct().orderBy("m").collect()]
    bars = catalog.bars_of(spark, base)
    # Half of the months land before the stream stops, the rest before it starts again.
    for part in (months[:6], months[6:]):
        for m in part:
            reports.where(F.trunc("report_date", "month") == F.lit(m)).coalesce(1).write.mode("append").parquet(landing)
        streams.stream_margin_cost(spark, landing, bars, root, os.path.join(root, "ckpt"), files_per_batch=1)
    cols = schemas.MARGIN_COST.fieldNames()
    got = spark_rows(read_store(spark, os.path.join(root, "margin_cost"), schemas.MARGIN_COST), cols)
    want = spark_rows(margin_ops.margin_cost(catalog.margin_daily_of(spark, base), bars).select(*cols), cols)
    assert got
    assert_same_rows(got, want, 2, "margin stream")


def test_concentration_stream_equals_batch_over_the_same_broker_days(spark):
    base = sf_dir("sf0.01")
    trades = Tables(spark, base).broker_trades
    root = fresh_dir()
    landing = os.path.join(root, "landing")
    months = [r[0] for r in trades.select(F.date_trunc("month", "landed_at").alias("m")).distinct().orderBy("m").collect()]
    for m in months:
        trades.where(F.date_trunc("month", "landed_at") == F.lit(m)).coalesce(1).write.mode("append").parquet(landing)
    daily_store = os.path.join(root, "broker_daily")
    streams.stream_broker_daily(spark, landing, daily_store, os.path.join(root, "ckpt-daily"), files_per_batch=1)
    bars = catalog.bars_of(spark, base)
    conc_store = os.path.join(root, "concentration")
    streams.stream_concentration(spark, daily_store, bars, conc_store, os.path.join(root, "ckpt-conc"))
    daily = read_store(spark, daily_store, schemas.BROKER_DAILY)
    want_df = broker_flow.rolling_concentration(daily, bars, 20, 15).unionByName(
        broker_flow.rolling_concentration(daily, bars, 10, 15)
    )
    cols = schemas.CONCENTRATION.fieldNames()
    got = spark_rows(read_store(spark, conc_store, schemas.CONCENTRATION), cols)
    want = spark_rows(want_df.select(*cols), cols)
    assert got
    assert_same_rows(got, want, 4, "concentration stream")


def test_global_rank_numbers_every_row_once(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("key"), "id", F.lit("x").alias("other"))
    out = global_rank(rows, ["key", "id"], partitions=7)
    got = out.agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (400_000, 1, 400_000)


def test_bar_updates_leave_inner_holes_open(spark, tmp_path):
    store = str(tmp_path / "bars")
    day = "symbol string, trade_date date, open decimal(12,2), high decimal(12,2), low decimal(12,2), close decimal(12,2), volume long"

    def bars(*days):
        return spark.createDataFrame([("1101", dt.date(2024, 1, d), *[decimal.Decimal(9)] * 4, 1000) for d in days], day)

    none = bars(2).limit(0)
    for days, added in (((2, 4), [2, 4]), ((2, 3, 4, 5), [5]), ((3, 5), [])):
        got = jobs.update_daily_bars(spark, none, bars(*days), store)
        assert sorted(r.trade_date.day for r in got.collect()) == added


def test_late_margin_report_ends_like_one_run(spark, tmp_path):
    base = sf_dir("sf0.001")
    margin, bars = catalog.margin_daily_of(spark, base), catalog.bars_of(spark, base)
    days = [r[0] for r in margin.select("trade_date").distinct().orderBy("trade_date").collect()]
    store = str(tmp_path / "state")
    # One day within the warm-up and one after it arrive last.
    late = F.col("trade_date").isin(days[40], days[-30])
    jobs.update_margin_state(spark, margin.where(~late), bars, store)
    assert jobs.update_margin_state(spark, margin, bars, store).count() > 0
    assert jobs.update_margin_state(spark, margin, bars, store).count() == 0
    cols = schemas.MARGIN_STATE.fieldNames()
    got = spark_rows(jobs.current_margin_state(spark, store), cols)
    want = spark_rows(margin_ops.margin_cost(margin, bars), cols)
    assert got
    assert_same_rows(got, want, 2, "late margin report")


def test_rerun_completes_an_interrupted_write(spark, tmp_path):
    rows = spark.range(2000).selectExpr("id % 100 AS day", "id % 10 AS part", "id AS v")
    path = str(tmp_path / "t")
    insert_if_absent(spark, rows, path, ["day"], rows.schema, ["part"])
    files = sorted(glob.glob(f"{path}/part=*/*.parquet"))
    assert len(files) == 10
    # A write that stops while it publishes its files leaves some of them out.
    for name in files[::2]:
        os.remove(name)
    assert read_store(spark, path, rows.schema).count() == 1000
    insert_if_absent(spark, rows, path, ["day"], rows.schema, ["part"])
    assert read_store(spark, path, rows.schema).exceptAll(rows).isEmpty()
    assert read_store(spark, path, rows.schema).count() == 2000


def test_concentration_stream_adds_windows_of_late_sessions(spark, tmp_path):
    base = sf_dir("sf0.001")
    daily, bars = catalog.daily_of(spark, base).cache(), catalog.bars_of(spark, base).cache()
    late = daily.agg(F.max("trade_date")).first()[0] - dt.timedelta(days=30)
    late = daily.where(F.col("trade_date") <= late).agg(F.max("trade_date")).first()[0]
    landed, store = str(tmp_path / "daily"), str(tmp_path / "conc")
    for part in (F.col("trade_date") != late, F.col("trade_date") == late):
        daily.where(part).write.mode("append").partitionBy("trade_date").parquet(landed)
        streams.stream_concentration(spark, landed, bars, store, str(tmp_path / "offsets"), periods=(10,))
    got = read_store(spark, store, schemas.CONCENTRATION).where(F.col("trade_date") == late)
    want = broker_flow.rolling_concentration(daily, bars, 10, 15).where(F.col("trade_date") == late)
    cols = schemas.CONCENTRATION.fieldNames()
    want = spark_rows(want, cols)
    assert want
    assert_same_rows(spark_rows(got, cols), want, 4, "late session")


def test_second_daily_run_adds_nothing(spark, tmp_path):
    base, root = sf_dir("sf0.001"), str(tmp_path / "run")

    def run():
        rows = {(r.step, r.table): r.rows for r in catalog.daily_run(spark, base, root=root).collect()}
        return rows, len(glob.glob(f"{root}/broker_archive/*/*/*.csv.gz"))

    first, files = run()
    assert files and first["broker nets", "broker_daily"] and first["concentration", "concentration"]
    again, files_again = run()
    assert files_again == files
    assert again == first | {("bars", "bars"): 0}


def test_alerts_are_raised_once(spark, tmp_path):
    """Made-up screens of three days; before the first run, A was published."""
    def signals(*symbols):
        return spark.createDataFrame([(s, MID, decimal.Decimal(40)) for s in symbols], "symbol string, end_date date, end_close decimal(12,2)")

    published = signals("A").select(F.lit("recovery").alias("report"), F.current_timestamp().alias("published_at"), "symbol", F.col("end_date").alias("signal_date"), F.col("end_close").alias("close"))
    runs = [({"A", "B"}, {("B", "added")}), ({"A", "B"}, set()), (set(), set()), ({"B", "C"}, {("A", "removed"), ("C", "added")})]
    for screen, changes in runs:
        got = jobs.publish_recovery_alert(spark, signals(*sorted(screen)), published, str(tmp_path))
        assert {(r.symbol, r.change) for r in got.collect()} == changes
    assert sorted(r.symbol for r in read_store(spark, f"{tmp_path}/recovery_alerts", schemas.ALERTS).collect()) == ["B", "C"]


def test_margin_report_is_written_when_it_changes(spark, tmp_path):
    """Made-up report rows of two settings."""
    def ranked(*ratios):
        rows = [("x", f"S{r}", MID, 10.0, float(r), decimal.Decimal(9)) for r in ratios] + [("y", "S1", MID, 10.0, 1.0, decimal.Decimal(9))]
        return jobs.ranked_settings({name: spark.createDataFrame([r[1:] for r in rows if r[0] == name], "symbol string, trade_date date, cost double, ratio double, close decimal(12,2)") for name in ("x", "y")})

    nothing = spark.createDataFrame([], schemas.PUBLISHED_SIGNALS)
    for ratios, changed in (((2, 1, 11), True), ((1, 2, 11), False), ((1, 2), True)):
        report = jobs.publish_margin_report(spark, ranked(*ratios), nothing, str(tmp_path)).collect()
        assert {r.published for r in report} == {changed}
        assert sorted((r.setting, r["rank"], r.symbol) for r in report) == [*(("x", i + 1, f"S{r}") for i, r in enumerate(sorted(ratios))), ("y", 1, "S1")]
    back = spark.read.option("header", True).csv(f"{tmp_path}/margin_stress_report")
    assert sorted((r.setting, r["rank"], r.symbol) for r in back.collect()) == [("x", "1", "S1"), ("x", "2", "S2"), ("y", "1", "S1")]


def test_cleanup_drops_old_dates_from_its_own_copy(spark, tmp_path):
    t = Tables(spark, sf_dir("sf0.001"))
    daily = spark.createDataFrame([("A", MID, "1020", decimal.Decimal(1), 1, 1.0, 1.0)], schemas.BROKER_DAILY)
    conc = spark.createDataFrame([("A", MID, 20, 15, 0.1)], schemas.CONCENTRATION)
    dates = jobs.keep_newest(spark, t.broker_trades, t.margin_reports, daily, conc, str(tmp_path), trade_days=5, margin_days=7).collect()
    for name, rows, day, n in (("raw_trades", t.broker_trades, "trade_date", 5), ("raw_margin", t.margin_reports, "report_date", 7)):
        newest = sorted({r[0] for r in rows.select(day).distinct().collect()})[-n:]
        assert sorted(r.kept_date for r in dates if r.dataset == name) == newest
        copy = read_store(spark, f"{tmp_path}/{name}", rows.schema)
        assert copy.count() == rows.where(F.col(day) >= newest[0]).count() and copy.exceptAll(rows).isEmpty()
    assert read_store(spark, f"{tmp_path}/concentration", schemas.CONCENTRATION).collect() == conc.collect()


def test_cleanup_copies_rows_without_moving_them(spark, tmp_path):
    """Made-up records of two symbols on three days, the oldest of which goes."""
    rows = [(s, MID + dt.timedelta(d), i, "1020甲", decimal.Decimal(10), 1000, 0, "local", None) for d in range(3) for s in "AB" for i in (2, 1)]
    spark.createDataFrame(rows, schemas.BROKER_TRADES).coalesce(1).write.parquet(str(tmp_path / "trades"))
    trades = spark.read.schema(schemas.BROKER_TRADES).parquet(str(tmp_path / "trades"))
    none = [spark.createDataFrame([], s) for s in (schemas.MARGIN_REPORTS, schemas.BROKER_DAILY, schemas.CONCENTRATION)]
    dates = jobs.keep_newest(spark, trades, *none, str(tmp_path / "kept"), trade_days=2).collect()
    assert sorted(r.kept_date for r in dates) == [MID + dt.timedelta(1), MID + dt.timedelta(2)]
    (file,) = glob.glob(f"{tmp_path}/kept/raw_trades/*.parquet")
    assert [tuple(r) for r in spark.read.schema(schemas.BROKER_TRADES).parquet(file).collect()] == rows[4:]


def test_pending_broker_days_are_taken_from_nets(spark, tmp_path):
    """Made-up nets: A has no bar on its first day, and only its newest two bar dates count."""
    def day(i):
        return MID + dt.timedelta(i)

    nets = spark.createDataFrame([("A", day(i), "1020", decimal.Decimal(i), i, 1.0, 1.0) for i in range(5)], schemas.BROKER_DAILY)
    bars = spark.createDataFrame([("A", day(i)) for i in (1, 2, 4)], "symbol string, trade_date date")
    store = str(tmp_path / "daily")
    for known, added in ((bars.where(F.col("trade_date") < day(4)), [1, 2]), (bars, [4]), (bars, [])):
        assert sorted(r.net_shares for r in jobs.update_broker_daily(spark, nets, known, store, sessions=2).collect()) == added
    assert sorted(r.net_shares for r in jobs.current_broker_days(spark, store, bars, sessions=2).collect()) == [2, 4]


def test_pending_broker_days_shuffle_the_records_once(spark, tmp_path):
    """Made-up records, one of them twice."""
    rows = [("A", MID, i, "1020甲", decimal.Decimal(10), 1000, 0, "drive", None) for i in (1, 2, 1)]
    spark.createDataFrame(rows, schemas.BROKER_TRADES).write.parquet(str(tmp_path / "broker_trades.parquet"))
    due = spark.createDataFrame([("A", MID)], "symbol string, trade_date date")
    net = jobs.nets_of_days(catalog.daily_of(spark, str(tmp_path)), due)
    assert [r.net_shares for r in net.collect()] == [2000]
    plan = net._jdf.queryExecution().executedPlan().initialPlan().toString()
    # One shuffle of the records, one of the days and one to choose the archive of each date.
    assert plan.count("Exchange hashpartitioning") == 3


def test_concentration_of_all_periods_shuffles_the_nets_once(spark):
    base = sf_dir("sf0.001")
    nets, bars = catalog.daily_of(spark, base).localCheckpoint(), catalog.bars_of(spark, base).localCheckpoint()
    both = broker_flow.rolling_concentration(nets, bars, (10, 20), (3, 15))
    plan = both._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    cols = schemas.CONCENTRATION.fieldNames()
    want = [r for p in (10, 20) for k in (3, 15) for r in spark_rows(broker_flow.rolling_concentration(nets, bars, p, k, block=p), cols)]
    assert want
    assert_same_rows(spark_rows(both, cols), want, 4, "periods")
