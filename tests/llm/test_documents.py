"""Document operators against brute-force versions on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotflow.llm.benchmark_overlap import benchmark_overlap, cut_benchmark_text
from lotflow.llm.components import components
from lotflow.llm.line_duplicates import drop_repeated_lines
from lotflow.llm.mixing import mix_sources, source_targets, take_mix
from lotflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from lotflow.llm.quality import _indicators, fit_quality, score_quality
from lotflow.llm.repeated_passages import cut_repeated_passages

WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "E", "io", "ü")]


def _texts() -> list[str | None]:
    rng = random.Random(3)
    base = [" ".join(rng.choices(WORDS, k=n)) for n in (3, 40, 80, 300)]
    near = []
    for text in base[1:]:
        for edits in (1, 3, 8):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            near.append(" ".join(words))
    lined = ["\n".join([base[1][:60], "short", base[2][:50].upper() + "  ", "", base[1][:60]]), "\n".join(["\t" + base[2][:50], "own line of this text", "short"])]
    passage = base[3][40:400]
    return [None, "", "  \n ", "one", "One", *base, *near, *lined, "before " + passage + " after", passage * 2, base[3], "x" * 5000, None]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts(), start=5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Texts under clashing extra columns, with one row repeated."""
    rows = [(i, x, None if i % 3 else "s", i) for i, x in texts.items()]
    return spark.createDataFrame([*rows, rows[8]], "doc_id long, text string, source string, first long").repartition(3)


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(docs, texts, words):
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", _lower(text or ""))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(len(found) - words + 1, min(len(found), 1)))}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, words).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_rows_without_id_join_no_group(spark):
    rows = [(None, "the same text"), (1, "the same text"), (2, "the same text"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(table, 2).collect()}
    assert got == {(None, 2, None, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True)}


def test_components_of_chains_and_repeats(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(3, 2), (2, 3), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, 2: 2, 3: 2}


def test_repeated_lines(docs, texts):
    def key(line: str) -> str:
        return _lower(line.strip(" \t\n\x0b\x0c\r"))

    first: dict[str, int] = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    want = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    clashing = {c: F.lit(-1) for c in ("words", "doc", "lines", "line.no", "n_lines")}
    out = drop_repeated_lines(docs.withColumns(clashing))
    assert out.columns == [*docs.columns, "words", "doc", "lines", "line.no", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out.collect()} == want
    assert {r.words for r in out.collect()} == {-1}


def _without_repeats(texts: dict[int, str | None]) -> dict[int, tuple[int, int, bytes]]:
    """Bytes, removed bytes and the rest of each text, string by string."""
    seen: set[bytes] = set()
    want = {}
    for i, text in texts.items():
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        want[i] = (len(data), len(gone), bytes(x for k, x in enumerate(data) if k not in gone))
    return want


def test_repeated_passages(docs, texts):
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in cut_repeated_passages(docs).collect()}
    assert got == _without_repeats(texts)


def test_short_patterns_that_go_on(spark):
    rng = random.Random(2)
    parts = ["-" * 130, "abc" * 60, "=-" * 99, "0123456789abcdef" * 12, "0123456789abcdefg" * 12, "x" * 99, "word and word "]
    texts = {i: "".join(rng.choices(parts, k=rng.randrange(1, 7))) for i in range(40)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in cut_repeated_passages(table).collect()}
    assert got == _without_repeats(texts)


def test_repeated_passages_of_texts_that_share_an_id(spark):
    rng = random.Random(8)
    passage, *own = (" ".join(rng.choices(WORDS, k=n)) for n in (60, 40, 90, 200, 70))
    rows = [(None, own[0] + passage), (None, own[1]), (None, None), (None, "short"), (4, own[2] + passage + own[1]), (4, passage + own[3]), (5, own[3])]
    got = cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = {(r.doc_id, r.n_bytes): bytes(r.kept).decode() for r in got}
    size = {text: len((text or "").encode()) for _, text in rows}
    assert len(got) == len(rows) == len(kept)
    assert kept == {(i, size[text]): want for (i, text), want in zip(rows, [own[0] + passage, own[1], "", "short", own[2], own[3], ""])}


def test_benchmark_overlap(spark, docs, texts):
    items = [("b", texts[8][3:300]), ("a", "one"), ("c", None), (None, texts[7]), ("b", "nothing of it"), ("d", " .. ")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def words(text: str | None) -> list[str]:
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", _lower(text or ""))

    want = {}
    for i, text in texts.items():
        own, hit, found = words(text), set(), set()
        for name, item in items:
            item = words(item)
            size = min(len(item), 10)
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
            for k in range(len(own) - size + 1):
                if size and tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= {name} - {None}
        want[i] = (len(own), len(hit), sorted(found))
    rows = benchmark_overlap(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == want
    assert all(words(" ".join(texts[r.doc_id][s.start : s.end] for s in r.spans)) == [] or r.n_hit for r in rows if r.spans)
    left = {r.doc_id: r.text for r in cut_benchmark_text(docs, benchmark).collect()}
    assert left == {i: left.get(i) if n_hit else texts[i] for i, (n, n_hit, _) in want.items() if not n_hit or n_hit < n}


def test_mix_reaches_targets(spark, docs):
    rows = [(i, "w " * (i % 7), None if i % 50 == 0 else "abc"[i % 3 and (1 + i % 2)]) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(table).toPandas()
    again = mix_sources(table.repartition(5)).toPandas()
    assert got.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))
    assert (got["size"] == got.doc_id % 7).all() and (got.taken <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(target=("target", "first"), size=("source_size", "first"), taken=("taken", "sum"))
    assert ((by.taken - by.target).abs() <= 3).all() and abs(by.target.sum() - by["size"].sum()) < 1e-6
    assert len(mix_sources(docs).collect()) == docs.count()


def test_mix_takes_documents_without_id(spark):
    rows = [(None if i % 2 else i // 4, f"text{i % 40} " * (1 + i % 5), None if i % 3 else "a", i) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mix, taken = mix_sources(table).toPandas(), take_mix(table)
    got = taken.collect()
    assert taken.columns == [*table.columns, "copies"]
    assert len({r["size"] for r in got}) == len(got) and all(tuple(r)[:4] == rows[r["size"]] for r in got)
    for source in ("a", None):
        want = mix[mix.source.isna() if source is None else mix.source == source].taken.sum()
        assert want and sum(len(r.text.split()) * r.copies for r in got if r.source == source) == want


def test_benchmark_text_is_cut_without_id(spark):
    passage = " ".join(WORDS[:12])
    rows = [(None, f"one {passage} two"), (None, "other text"), (None, passage), (3, f"{passage} three"), (3, "four"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = cut_benchmark_text(docs, spark.createDataFrame([("a", passage)], "item_id string, text string")).collect()
    cut = sorted((r.doc_id or 0, " ".join((r.text or "").split())) for r in out)
    assert cut == [(0, ""), (0, "one two"), (0, "other text"), (3, "four"), (3, "three")]


def test_targets_stop_at_the_cap(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 90), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 800.0, "b": 30.0, "c": 270.0, None: 0.0})


def test_quality_on_unseen_rows(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randint(5, 60)) if i % 4 else [w + "%%%" for w in rng.choices(WORDS, k=20)]), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "quality"))
    got = score_quality(table.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.3) == bool(r.quality) for r in got) >= 97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a"), (4, "é" * 9000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())


def test_short_texts_take_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": [f"text {i}" for i in range(20_000)]})
    tracemalloc.start()
    features, at = _indicators(batch)
    assert tracemalloc.get_traced_memory()[1] < 64 << 20
    tracemalloc.stop()
    assert len(at) == 20_001 and all(len(set(x)) == len(x) > 0 for x in np.split(features, at[1:-1]))


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    for out in (near_duplicate_groups(none), drop_repeated_lines(none), cut_repeated_passages(none), benchmark_overlap(none, benchmark), mix_sources(none), drop_near_duplicates(none)):
        assert out.collect() == []
    model = fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in score_quality(docs, model).collect()} == {0.5}
