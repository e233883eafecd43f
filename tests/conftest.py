"""Shared fixtures: one local Spark session and DuckDB views over the landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from lotflow.schemas import LANDED
from lotflow.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session("lotflow-tests", shuffle_partitions=8)
    yield session


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDED:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def assert_same_rows(got, want, key_len: int, label: str = ""):
    """Multiset equality with a float tolerance; rows are matched on their first ``key_len`` values."""
    assert len(got) == len(want), f"{label}: {len(got)} rows against {len(want)}"

    def sort_key(r):
        return tuple((x is None, str(x)) for x in r[:key_len])

    for g, w in zip(sorted(got, key=sort_key), sorted(want, key=sort_key)):
        assert g[:key_len] == w[:key_len], f"{label}: key {g[:key_len]} against {w[:key_len]}"
        for a, b in zip(g, w):
            assert _close(a, b), f"{label}: {g} against {w}"
