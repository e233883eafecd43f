"""Near-duplicate documents: banded MinHash candidates, odd sketches, exact confirmation.

1. Each text becomes the set of its word shingles.  Equal sets form a class,
   and only one document of a class goes on.
2. MinHash samples of the set give band keys.  Documents that share a band key
   are candidates.
3. The same samples, folded into a parity bitmap (an odd sketch), tell a
   candidate pair's similarity from the population count of the two bitmaps'
   XOR.  That drops pairs far below the threshold without reading a text.
4. What is left falls into small candidate groups.  Each group's full sets meet
   once and every link in it is confirmed exactly.
5. Connected components of the confirmed links are the groups of duplicates.

Any set of rows that could outgrow a task (a band key, a candidate group) is
cut into blocks, and each pair of blocks is a separate piece of work, so that
memory stays bounded and no pair is left out.  Tasks return spanning links
instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.llm.components import components
from lotflow.llm.groups import sorted_groups
from lotflow.llm.words import distinct_per_text, mixed, shingle_hashes, slices, text_bytes, word_hashes, word_spans
from lotflow.session import stored

#: Four samples in each of 32 bands: a pair at similarity 0.8 shares no band with a chance of 5e-8.
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
#: A sketch estimate this far below the threshold (over five standard errors) rules a pair out.
SLACK = 0.2
#: Rows of one band key, and shingles of one candidate group, that a task compares at once.
BLOCK_ROWS = 4096
BLOCK_SHINGLES = 4_000_000

_SEEDS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64))
_FACTORS = mixed(np.arange(1001, SAMPLES + 1001, dtype=np.uint64)) | np.uint64(1)


def _sets(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    data, at = text_bytes(batch.column("text"))
    spans = word_spans(data, at)
    return distinct_per_text(*shingle_hashes(word_hashes(data, spans), spans.first, words))


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a 2-d array as a binary value."""
    width = rows.shape[1] * rows.itemsize
    offsets = pa.py_buffer((np.arange(len(rows) + 1) * width).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(np.ascontiguousarray(rows))])


def _samples(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    out = np.empty((len(begin), SAMPLES), np.uint64)
    for k in range(SAMPLES):
        out[:, k] = np.minimum.reduceat((values ^ _SEEDS[k]) * _FACTORS[k], begin)
    return out


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    """One bitmap a row; each sample flips the bit that it hashes to."""
    bit = mixed(samples + _SEEDS) % np.uint64(SKETCH_BITS)
    cell = np.arange(len(samples))[:, None] * SKETCH_BITS + bit.astype(np.int64)
    flips = np.bincount(cell.ravel(), minlength=len(samples) * SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(flips.reshape(-1, SKETCH_BITS), axis=1)


def _signatures(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, at = _sets(batch, words)
            sizes = np.diff(at)
            full = np.flatnonzero(sizes)
            keys = np.zeros((len(sizes), 2), np.uint64)
            bands = np.zeros((len(sizes), BANDS), np.uint64)
            sketches = np.zeros((len(sizes), SKETCH_BITS // 8), np.uint8)
            if len(full):
                begin = at[full]
                keys[full, 0] = np.add.reduceat(mixed(values), begin)
                keys[full, 1] = np.add.reduceat(mixed(values ^ _SEEDS[0]), begin)
                samples = _samples(values, begin)
                sketches[full] = _odd_sketches(samples)
                key = np.arange(1, BANDS + 1, dtype=np.uint64) * np.ones((len(full), 1), np.uint64)
                for k in range(ROWS):
                    key = mixed(key ^ samples[:, k::ROWS])
                bands[full] = key
            offsets = pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32())
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), _binary(keys), pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel())), _binary(sketches)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return run


def _spanning(nodes: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each node with the first node of its component.

    ``linked(i, others)`` tells which of the later positions ``others`` are
    linked with position i; it is asked only about those not joined with i yet.
    """
    label = np.arange(len(nodes))
    for i in range(len(nodes) - 1):
        others = np.flatnonzero(label[i + 1 :] != label[i]) + i + 1
        if len(others):
            hit = others[linked(i, others)]
            if len(hit):
                merged = np.unique(np.append(label[hit], label[i]))
                label[np.isin(label, merged)] = merged[0]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _link_batch(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([x[k] for x in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _likely_links(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spanning links of each cell, by the sketches' estimate."""
    apart = 2 * SAMPLES * (1 - max(similarity - SLACK, 0))
    most = SKETCH_BITS / 2 * (1 - np.exp(-2 * apart / SKETCH_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_groups(batches, ["band", "low", "high"]):
            nodes = table.column("node").to_numpy()
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(nodes), -1)
            sizes = np.diff(starts)
            pair = starts[:-1][sizes == 2]
            near = np.bitwise_count(sketches[pair] ^ sketches[pair + 1]).sum(axis=1) <= most
            found = [(nodes[pair[near] + 1], nodes[pair[near]])]
            for begin, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
                own = sketches[begin : begin + size]
                found.append(_spanning(nodes[begin : begin + size], lambda i, others: np.bitwise_count(own[others] ^ own[i]).sum(axis=1) <= most))
            yield _link_batch(found)

    return run


def _full_sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, at = _sets(batch, words)
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((at * 8).astype(np.int32)), pa.py_buffer(values)])
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("cells"), packed], ["node", "cells", "shingles"])

    return run


def _confirmed_links(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spanning links of each cell, by the full sets."""
    percent = round(similarity * 100)

    def of(nodes: np.ndarray, sets: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(x) // 8 for x in sets])
        at = np.concatenate([[0], np.cumsum(sizes)])
        kinds, values = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
        here = np.zeros(len(kinds), np.uint8)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            out = np.zeros(len(others), bool)
            fits = np.flatnonzero(100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))
            if len(fits):
                own, n = values[at[i] : at[i + 1]], sizes[others[fits]]
                begin = np.concatenate([[0], np.cumsum(n)[:-1]])
                here[own] = 1
                both = np.add.reduceat(here[values[np.arange(n.sum()) + np.repeat(at[others[fits]] - begin, n)]], begin, dtype=np.int64)
                here[own] = 0
                out[fits] = 100 * both >= percent * (n + sizes[i] - both)
            return out

        return _spanning(nodes, linked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_groups(batches, ["candidate", "low", "high"]):
            nodes, sets = table.column("node").to_numpy(), table.column("shingles")
            yield _link_batch([of(nodes[a:b], sets.slice(a, b - a).to_pylist()) for a, b in zip(starts[:-1], starts[1:]) if b > a + 1])

    return run


def _cells(blocks: str, node: str) -> F.Column:
    """The pairs of blocks that a row belongs to, when its group has ``blocks`` blocks."""
    own = F.pmod(F.xxhash64(node), F.col(blocks))
    return F.transform(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1), lambda k: F.struct(F.least(own, k).alias("low"), F.greatest(own, k).alias("high")))


def near_duplicate_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group the documents whose texts are nearly equal.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Words are runs without white space, A-Z lower-cased.  Two documents are
    linked if the Jaccard similarity of their sets of distinct ``words``-word
    shingles is at least ``similarity`` (two digits count).  A text of fewer
    words is one shingle; an empty or null text, or one of white space only,
    has none and is linked with nothing.

    Returns for each row ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id reachable over links, itself included) and ``kept``
    (whether it is that one).  Rows that repeat a doc_id count as one document.
    A row without a doc_id joins no group: its component_id is null and it is
    kept.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signatures(words), "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"), "signatures")
    usable = signed.where("doc_id is not null and n_shingles > 0")
    classes = stored(usable.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "classes")
    members = signed.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    members = members.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")).alias("node"))

    repeats = classes.select("set_key", F.col("first").alias("doc_id")).withColumn("leads", F.lit(True))
    copies = usable.select("doc_id", "set_key").join(classes.select("set_key"), "set_key", "left_semi")
    copies = copies.join(repeats.select("doc_id"), "doc_id", "left_anti").select("doc_id").distinct()
    nodes = usable.join(copies, "doc_id", "left_anti").select(F.col("doc_id").alias("node"), "n_shingles", "bands", "sketch")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").count().where("count > 1"), "shared-bands")
    cells = banded.join(shared, "band").withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS))
    cells = cells.select("node", "band", F.explode(_cells("blocks", "node")).alias("cell")).select("node", "band", "cell.*")
    cells = cells.join(nodes.select("node", "sketch"), "node").repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "node")
    candidates = stored(components(cells.mapInArrow(_likely_links(similarity), "a long, b long")), "candidates")

    sized = candidates.join(nodes.select("node", "n_shingles"), "node")
    groups = stored(sized.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")), "candidate-groups")
    work = candidates.join(groups, "root").select("node", F.struct(F.col("root").alias("candidate"), _cells("blocks", "node").alias("pairs")).alias("cells"))
    full = texts.join(work, texts.doc_id == work.node).select("node", "cells", "text")
    kind = "candidate: bigint, pairs: array<struct<low: bigint, high: bigint>>"
    full = full.mapInArrow(_full_sets(words), f"node long, cells struct<{kind}>, shingles binary")
    full = full.select("node", "shingles", F.col("cells.candidate").alias("candidate"), F.explode("cells.pairs").alias("cell")).select("node", "shingles", "candidate", "cell.*")
    full = full.repartition("candidate", "low", "high").sortWithinPartitions("candidate", "low", "high", "node")
    linked = stored(components(full.mapInArrow(_confirmed_links(similarity), "a long, b long")), "components")

    out = members.join(linked, "node", "left").select("doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents without those whose group has a document with a smaller doc_id; all columns stay."""
    dropped = near_duplicate_groups(docs, words, similarity).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
