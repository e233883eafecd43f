"""Each stage of the corpus pipeline on small made-up tables with nulls, and on empty ones."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in "bdfglmnprst" for b in "aeiou" for c in "klmnr"]


def _text(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with labels for documents 100 to 299, of which every fourth is poor, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100, 300)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", _text(1, 14)), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _table(spark, texts):
    rows = [(i, t, None, None if k % 2 else "web", None if t is None else len(t)) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _after(stage, spark, texts, folder):
    out = stage(spark, _table(spark, texts), folder)
    assert out.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    rows = out.collect()
    assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_poor_documents_go(spark, folder):
    texts = [(i, _text(i) if i % 4 else "%%% " + " &&& ".join(_text(i).split())) for i in range(100, 340)]
    got = _after(corpus_pipeline.keep_good_documents, spark, texts, folder)
    assert got == [(i, t) for i, t in texts if i % 4]


def test_repeated_lines_go(spark, folder):
    line = "a line that many documents have"
    texts = [(1, f"{line}\none"), (2, f"two\n{line.upper()} "), (3, line), (4, None), (None, line), (5, "")]
    got = _after(corpus_pipeline.drop_lines_seen_before, spark, texts, folder)
    assert [(i, t or "") for i, t in got] == sorted([(1, f"{line}\none"), (2, "two"), (4, ""), (None, line), (5, "")], key=str)


def test_one_near_copy_stays(spark, folder):
    text = _text(7)
    texts = [(4, text), (2, text.replace(text.split()[30], "changed", 1)), (9, text.upper()), (3, _text(8)), (5, None), (None, text)]
    got = _after(corpus_pipeline.keep_one_of_near_copies, spark, texts, folder)
    assert got == sorted([texts[1], texts[3], texts[4], texts[5]], key=str)


def test_benchmark_passages_go(spark, folder):
    texts = [(1, f"before {_text(1, 14)} after"), (2, _text(2)), (3, None), (None, f"{_text(1, 14)} end")]
    got = _after(corpus_pipeline.remove_benchmark_passages, spark, texts, folder)
    assert [(i, " ".join((t or "").split())) for i, t in got] == sorted([(1, "before after"), (2, _text(2)), (3, ""), (None, "end")], key=str)


def test_mix_takes_whole_rows(spark, folder):
    texts = [(i, _text(i, 20)) for i in range(40)]
    got = _after(corpus_pipeline.mix_to_weights, spark, texts, folder)
    assert got and set(got) <= set(texts)


def test_stages_of_empty_tables(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, _table(spark, []), folder).collect() == []
