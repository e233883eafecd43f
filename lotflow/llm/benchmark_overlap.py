"""Benchmark passages in training documents, found with an index of each shard of documents.

The benchmark is the bounded side: it goes to all tasks in blocks of limited
size.  A task indexes the documents of a shard and searches all windows of the
benchmark backwards at once.  Only stretches of text whose neighbouring words
are neighbours in the benchmark too can hold a window, so only they are indexed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotflow.llm.fm_index import FmIndex
from lotflow.llm.words import slices, text_bytes, word_hashes, word_spans
from lotflow.session import stored

#: Characters of benchmark text that go to the tasks at once; a larger benchmark is searched in several passes.
BLOCK_CHARS = 8_000_000
SHARD_BYTES = 2 << 20

#: Bytes between words: ASCII characters that are neither letters nor digits.
BETWEEN = np.zeros(256, bool)
BETWEEN[:128] = True
for _low, _high in ("09", "az", "AZ"):
    BETWEEN[ord(_low) : ord(_high) + 1] = False

FOUND = "items array<string>, spans array<struct<start: int, end: int>>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class Phrases:
    """The windows of some benchmark items, as numbers of their words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        data, at = text_bytes(pa.array([text for _, text in items], pa.string()))
        spans = word_spans(data, at, BETWEEN)
        self.vocabulary, word = np.unique(word_hashes(data, spans), return_inverse=True)
        word = word + 1
        counts = np.diff(spans.first)
        runs = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
        item = np.repeat(np.arange(len(items)), runs)
        begin = np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs) + spans.first[item]
        length = np.minimum(counts[item], window)
        place = np.arange(window)
        rows = np.where(place < length[:, None], word[np.minimum(begin[:, None] + place, max(len(word) - 1, 0))] if len(word) else 0, 0)
        self.rows, which = np.unique(rows.reshape(-1, window), axis=0, return_inverse=True)
        self.lengths = (self.rows > 0).sum(axis=1)
        self.of_item = np.unique(np.stack([which.ravel(), item], axis=1), axis=0)
        self.first_item = np.searchsorted(self.of_item[:, 0], np.arange(len(self.rows) + 1))
        self.names = [name for name, _ in items]
        owner = np.repeat(np.arange(len(items)), counts)
        self.pairs = np.unique((word[:-1] * (len(self.vocabulary) + 1) + word[1:])[owner[:-1] == owner[1:]])
        self.shortest = int(self.lengths.min(initial=window))


def _member(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[place] == values, place


def _candidates(phrases: Phrases, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words that could be in a window, in order, and their numbers; each run of words ends with position -1 and number 0."""
    there, place = _member(phrases.vocabulary, hashes)
    number = np.where(there, place + 1, 0)
    joined = np.zeros(len(hashes), bool)  # with the next word
    near = np.flatnonzero(there[:-1] & there[1:])
    if len(near) and len(phrases.pairs):
        joined[near], _ = _member(phrases.pairs, number[near] * (len(phrases.vocabulary) + 1) + number[near + 1])
    joined[first[1:-1][first[1:-1] > 0] - 1] = False
    starts = np.flatnonzero(there & ~np.concatenate([[False], joined[:-1]]))
    ends = np.flatnonzero(there & ~joined) + 1
    long = ends - starts >= phrases.shortest
    starts, size = starts[long], ends[long] - starts[long] + 1
    position = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(starts, size)
    last = np.cumsum(size) - 1
    position[last] = -1
    symbols = number[position]
    symbols[last] = 0
    return position, symbols


def _search(phrases: Phrases, last: bool, carried: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over the documents, whose columns ``carried`` go on.  Until the last one, spans count words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SHARD_BYTES):
            data, at = text_bytes(batch.column("text"))
            words = word_spans(data, at, BETWEEN)
            hit = np.zeros(len(words.start) + 1, np.int64)
            items = [set(x) for x in batch.column("items").to_pylist()]
            for first, spans in zip(words.first, batch.column("spans").to_pylist()):
                for span in spans:
                    hit[first + span["start"]] += 1
                    hit[first + span["end"]] -= 1
            if len(phrases.vocabulary) and len(words.start):
                position, symbols = _candidates(phrases, word_hashes(data, words), words.first)
                if len(symbols):
                    phrase, found = FmIndex(symbols).find(phrases.rows, phrases.lengths)
                    begin = position[found]
                    np.add.at(hit, begin, 1)
                    np.add.at(hit, begin + phrases.lengths[phrase], -1)
                    doc = np.searchsorted(words.first, begin, "right") - 1
                    for d, p in np.unique(np.stack([doc, phrase], axis=1), axis=0):
                        names = (phrases.names[i] for i in phrases.of_item[phrases.first_item[p] : phrases.first_item[p + 1], 1])
                        items[d].update(x for x in names if x is not None)
            inside = np.cumsum(hit[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(inside)])
            n_hit = total[words.first[1:]] - total[words.first[:-1]]
            spans = [[] for _ in range(batch.num_rows)]
            for d in np.flatnonzero(n_hit):
                begin = words.first[d]
                edge = np.flatnonzero(np.diff(np.concatenate([[0], inside[begin : words.first[d + 1]].view(np.int8), [0]])))
                start, end = edge[::2], edge[1::2]
                if last:
                    chars = np.concatenate([[0], np.cumsum((data[at[d] : at[d + 1]] & 0xC0) != 0x80)])
                    start, end = chars[words.start[begin + start] - at[d]], chars[words.end[begin + end - 1] - at[d]]
                spans[d] = [{"start": int(x), "end": int(y)} for x, y in zip(start, end)]
            found = {"items": pa.array([sorted(x) for x in items], pa.list_(pa.string())), "spans": pa.array(spans, SPANS)}
            counts = {"n_words": pa.array(np.diff(words.first), pa.int64()), "n_hit": pa.array(n_hit, pa.int64())}
            kept = {c: batch.column(c) for c in carried}
            yield pa.RecordBatch.from_pydict(kept | counts | found if last else kept | found)

    return run


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """What each document shares with the items of a benchmark.

    ``docs`` has ``doc_id`` (integer) and ``text``, ``benchmark`` has
    ``item_id`` and ``text``.  Words are runs of ASCII letters and digits and of
    all characters beyond ASCII, A-Z lower-cased.  A window is ``window``
    consecutive words of an item; an item of fewer words is one window, and one
    without words has none.  A document's word is hit if it lies in an
    occurrence of any window.

    Returns a row for each document: ``doc_id``, ``n_words``, ``n_hit``,
    ``items`` (the ids, as sorted strings, of items with an occurring window)
    and ``spans`` (the parts of the text that are hit, in characters, the end
    excluded).  A null text has no words.  Repeated rows of either table change
    nothing but the number of rows; an item without an id still hits words.  A
    benchmark of more than 8 million characters takes several passes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _overlap(texts, benchmark, window, ["doc_id"])


def _overlap(texts: DataFrame, benchmark: DataFrame, window: int, carried: list[str]) -> DataFrame:
    """What ``benchmark_overlap`` finds in each row's ``text``, beside the columns ``carried``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = texts.selectExpr("*", "cast(array() as array<string>) items", "cast(array() as array<struct<start: int, end: int>>) spans")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        last = block == blocks - 1
        columns = carried if last else texts.columns
        schema = StructType([*(texts.schema[c] for c in columns), *StructType.fromDDL(f"n_words long, n_hit long, {FOUND}" if last else FOUND)])
        found = found.mapInArrow(_search(Phrases([tuple(x) for x in rows], window), last, columns), schema)
        found = found if last else stored(found, "overlap")
    return found


def cut_spans(text: Column, spans: Column) -> Column:
    """``text`` without the ascending ``spans``; what they separated is joined by a space."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def part(begin: Column, end: Column) -> Column:
        return F.substring(text, begin + 1, end - begin)

    cut = F.aggregate(spans, start, lambda x, s: F.struct(s["end"].alias("at"), F.concat(x["out"], part(x["at"], s["start"])).alias("out")))
    return F.concat(cut["out"], part(cut["at"], F.char_length(text)))


def cut_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without the passages that ``benchmark_overlap`` finds.

    All columns stay; only ``text`` changes, and only in documents with a hit.
    A document whose text has no word left is dropped.
    """
    # The other columns travel in a struct, so that none can clash with what the search adds.
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("rest"), F.col("text").cast("string").alias("text"))
    found = _overlap(rows, benchmark, window, rows.columns).where("n_hit = 0 or n_hit < n_words")
    text = F.when(F.col("n_hit") == 0, F.col("text")).otherwise(cut_spans(F.col("text"), F.col("spans")))
    return found.select(*((text if c == "text" else F.col("rest")[c]).alias(c) for c in docs.columns))
