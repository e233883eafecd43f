"""The filter audit against plain counting and against SQL."""

from __future__ import annotations

from itertools import permutations

import duckdb
import pytest

from lotflow.llm.filter_audit import audit_filter_orders, failed_filters
from lotflow.llm.queries import filter_orders
from lotflow.llm.reference_sql import FILTER_ORDERS
from lotflow.llm.term_matrix import clashing_words, dictionary, document_sizes, term_matrix
from ..conftest import duck_rows, sf_dir, spark_rows

MANY = " ".join(f"w{i}" for i in range(60))
TEXTS = [MANY, MANY, MANY.upper(), "one two", None, "", "a " * 80, MANY + " #", "a " * 80, "x" * 100_000, "　", MANY]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts under extra columns named like those of the audit; one row has no id and one is repeated."""
    rows = [(i, x, "s" if i % 2 else None, i, "x") for i, x in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[1], (None, MANY, "s", 0, "x")], "doc_id int, text string, source string, failed int, part string").repartition(3)


@pytest.mark.parametrize("bits", [63, 3])
def test_word_counts_survive_shared_codes(docs, bits):
    assert bool(clashing_words(docs, bits)) == (bits == 3)
    sizes = document_sizes(term_matrix(docs.select("doc_id", "text"), bits))
    got = {r.doc_id: (r.n_words, r.n_distinct) for r in sizes.where("doc_id is not null").collect()}
    words = {i: [w for w in (x or "").split(" ") if w] for i, x in enumerate(TEXTS)}
    assert got == {i: (len(w), len(set(w))) for i, w in words.items()}
    assert {r.word for r in dictionary(docs).collect()} == {w for x in words.values() for w in x}


def test_every_order_of_the_filters(spark, docs):
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, None), (2, None, 1), (2, 1, 0), (99, 1, 1)], "doc_id long, quality int, toxic int")
    failures = failed_filters(docs)
    rows = [(r.doc_id, r.part, {"ABCDE"[i] for i in range(5) if r.failed >> i & 1}) for r in failures.collect()]
    by_id = {i: failed for i, _, failed in rows if i is not None}
    expected = ["", "E", "C", "A", "A", "AE", "B", "D", "BE", "A", "A", "E"]
    assert by_id == {i: set(x) for i, x in enumerate(expected)} and [f for i, _, f in rows if i is None] == [set()]

    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filter_orders(failures, labels).collect()}
    want = {}
    for part in {p for _, p, _ in rows}:
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, p, f in rows if p == part]
            for step, name in enumerate(order, 1):
                here = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                own = [f for _, p, f in rows if p == part and name in f]
                removed_by[name] += len(here)
                want[part, order, step] = (len(left), len(here), len(own) - len(here), sum(len(f) == 1 for f in own), sum(i in (0, 1, 2) for i in here), sum(i == 2 for i in here))
        for key in [k for k in want if k[0] == part]:
            want[key] += (removed_by[key[1][key[2] - 1]],)
    assert got == want


def test_no_documents(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filter_orders(failed_filters(docs.where("false")), labels).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filter_orders_equal_sql(spark, folder):
    base = sf_dir(folder)
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{base}/{name}.parquet'")
    out = filter_orders(spark, base)
    assert sorted(spark_rows(out, out.columns)) == sorted(duck_rows(con, FILTER_ORDERS, out.columns))
