"""Properties: results do not depend on the partition count, and indicators do not change when later rows arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lotflow.operators import indicators as ind
from lotflow.plans import catalog

from .conftest import assert_same_rows, sf_dir, spark_rows

CUT = dt.date(2024, 8, 30)


def _with_partitions(spark, n, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        df = fn()
        return spark_rows(df, df.columns)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_results_do_not_depend_on_partition_count(spark):
    base = sf_dir("sf0.01")
    for name, key_len in [("rolling_concentration", 4), ("margin_cost", 2), ("broker_daily_net", 3)]:
        few = _with_partitions(spark, 3, lambda: getattr(catalog, name)(spark, base))
        many = _with_partitions(spark, 17, lambda: getattr(catalog, name)(spark, base))
        assert few
        assert_same_rows(few, many, key_len, name)


def test_indicators_do_not_change_when_later_rows_arrive(spark):
    bars = catalog.bars_of(spark, sf_dir("sf0.01"))
    cols = ["symbol", "trade_date", "ma5", "ma20", "ma60", "bw", "vol_ratio"]

    def features(df):
        return ind.price_features(df).select(*cols)

    early = spark_rows(features(bars.where(F.col("trade_date") <= F.lit(CUT))), cols)
    full = spark_rows(features(bars).where(F.col("trade_date") <= F.lit(CUT)), cols)
    assert early
    assert_same_rows(early, full, 2, "indicators")
