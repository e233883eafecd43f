"""Plan checks: no row-at-a-time Python, no window or exchange that gathers a fact table into one task,
and column pruning down to the Parquet scans."""

from __future__ import annotations

import pytest

from lotflow.plans import catalog

from .conftest import sf_dir

FACT_QUERIES = ["broker_daily_net", "rolling_concentration", "symbol_feature_panel", "recovery_screen", "margin_cost",
                "concentration_wide", "update_concentration"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_QUERIES)
def test_no_python_rows_and_no_single_partition(spark, name):
    plan = physical_plan(getattr(catalog, name)(spark, sf_dir("sf0.01")))
    assert "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_record_scan_reads_only_needed_columns(spark):
    plan = physical_plan(catalog.broker_daily_net(spark, sf_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "broker_trades" in line]
    assert scans
    for line in scans:
        read_schema = line.split("ReadSchema:")[-1]
        assert "landed_at" not in read_schema
        assert "broker_label" in read_schema or "archive_root" in read_schema


def test_archive_records_are_sorted_only_after_their_shuffle(spark):
    """A scan task holds millions of records, nearly all different, so combining them there only makes it spill."""
    plan = physical_plan(catalog.load_broker_archive(spark, sf_dir("sf0.01")))
    above, below = plan.split("Exchange hashpartitioning(symbol", 1)
    assert "SortAggregate" in above
    assert "Sort" not in below
