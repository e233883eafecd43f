"""Byte strings that occur more than once, removed wherever they occur again.

Sorting all suffixes of a corpus takes many times its size on disk.  Only the
places where a repeat can begin need to be ordered, and they are found without
loss: every string of the wanted length holds one anchor, the place of its
least short hash, which is the same in every copy of the string.

1. Whole copies of a text are set aside; all their strings start earlier.
   Each other text gives its anchors, about one in 43 bytes, each with the run of
   string starts that it stands for.
2. An external sort by anchor hash brings equal anchors together; those that
   stand alone can't be part of a repeat.
3. The others are sorted again with the bytes around them.  Strings that share
   an anchor are compared at all their starts, which settles each string from
   its anchor's neighbours, and all but the first copy are marked.

Both sorts run in Spark, spill to disk and are dealt over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotflow.llm.groups import sorted_groups
from lotflow.llm.words import mixed, slices, span_hashes, text_bytes
from lotflow.session import stored

ANCHOR_BYTES = 16
#: Patterns of up to so many bytes are followed without anchors.
LONGEST_PERIOD = 16
#: String starts that are looked at together; their places need 20 bits.
CHUNK = (1 << 20) - 4096
#: Copies of one anchor that a task compares at once.
SHARD_COPIES = 10_000
CONTEXT_BYTES = 2 << 20
#: What tells documents apart, in their order.
DOCUMENT = ["doc_id", "version"]

BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
LOW = np.uint64((1 << 20) - 1)


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every start of a string of ``length`` bytes: its anchor's place, and the hashes at all places."""
    hashes = span_hashes(BYTES[data], slice(0, len(data) - ANCHOR_BYTES + 1), slice(ANCHOR_BYTES, None))
    least = hashes & ~LOW | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, length - ANCHOR_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & LOW).astype(np.int64), hashes


def _self_repeats(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Starts of strings that also start up to ``LONGEST_PERIOD`` bytes earlier in the same text.

    Rulers, padding and other short patterns that go on for long have an anchor
    at every turn.  These starts are known to repeat without any anchor.
    """
    found = np.zeros(len(data), bool)
    for period in range(1, LONGEST_PERIOD + 1):
        same = data[period:] == data[:-period]
        # Most texts have no eight aligned groups of eight equal bytes in a row, and need no closer look.
        eights = same[: len(same) // 8 * 8].view(np.uint64) == 0x0101010101010101
        for step in (1, 2, 4):
            eights = eights[:-step] & eights[step:]
        if eights.any():
            breaks = np.concatenate([[-1], np.flatnonzero(~same), [len(same)]])
            for i in np.flatnonzero(np.diff(breaks) > length):
                start = np.arange(breaks[i] + 1, breaks[i + 1] - length + 1) + period
                text = np.searchsorted(at, start, "right") - 1
                found[start[(start - period >= at[text]) & (start + length <= at[text + 1])]] = True
    return np.flatnonzero(found)


def _anchor_rows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``anchor`` hash, ``doc_id``, ``version`` and ``place``: the first string start times 256, plus how many more follow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = text_bytes(batch.column("text"))
            ids, versions = (batch.column(x).to_numpy() for x in DOCUMENT)
            known = np.zeros(len(data), bool)
            known[_self_repeats(data, at, length)] = True
            for begin in range(0, len(data) - length + 1, CHUNK):
                anchor, hashes = _anchors(data[begin : begin + CHUNK + length - 1], length)
                start = begin + np.arange(len(anchor))
                doc = np.repeat(np.arange(len(ids)), np.diff(at))[start]
                whole = (start + length <= at[doc + 1]) & ~known[start]
                start, doc, anchor = start[whole], doc[whole], anchor[whole]
                if len(start):
                    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)]))
                    more = np.diff(np.append(first, len(start))) - 1
                    place = (start[first] - at[doc[first]]) << 8 | more
                    yield pa.RecordBatch.from_pydict({"anchor": pa.array(hashes[anchor[first]].view(np.int64)), "doc_id": pa.array(ids[doc[first]]), "version": pa.array(versions[doc[first]]), "place": pa.array(place)})

    return run


def _contexts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bytes of the strings that each repeated anchor stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = text_bytes(batch.column("text"))
            found = batch.column("found")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(found.offsets.to_numpy()))
            anchor, shards, place = (found.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("anchor", "shards", "place"))
            size = (place & 255) + length
            for a in range(0, len(place), 20_000):
                part = slice(a, a + 20_000)
                ends = np.cumsum(size[part])
                source = np.arange(ends[-1]) + np.repeat(at[owner[part]] + (place[part] >> 8) - ends + size[part], size[part])
                offsets = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32))
                context = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(data[source])])
                document = {x: pa.array(batch.column(x).to_numpy()[owner[part]]) for x in DOCUMENT}
                yield pa.RecordBatch.from_pydict({"anchor": pa.array(anchor[part]), "shards": pa.array(shards[part]), **document, "place": pa.array(place[part]), "context": context})

    return run


def _repeats(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of string starts that have an earlier copy.

    If an anchor's copies are spread over several shards, a shard's first copies
    come back too, each with its ``string`` hash, to be compared with those of
    the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_groups(batches, ["anchor", "shard"], CONTEXT_BYTES):
            data, at = text_bytes(table.column("context"))
            doc_id, version, place, anchor, shards = (table.column(x).to_numpy() for x in (*DOCUMENT, "place", "anchor", "shards"))
            count = (place & 255) + 1
            first = np.cumsum(count) - count
            row = np.repeat(np.arange(len(count)), count)
            offset = np.arange(len(row)) - first[row]
            begin = at[row] + offset
            string = span_hashes(BYTES[data], begin, begin + length)
            group = np.repeat(np.arange(len(starts) - 1), np.diff(starts)).astype(np.uint64)
            order = np.argsort(mixed(string + group[row]), kind="stable")
            new = np.concatenate([[True], (string[order[1:]] != string[order[:-1]]) | (group[row[order[1:]]] != group[row[order[:-1]]])])
            earliest = np.empty(len(order), np.int64)
            earliest[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
            start = (place >> 8)[row] + offset
            later = (doc_id[row] != doc_id[row[earliest]]) | (version[row] != version[row[earliest]]) | (start != start[earliest])

            runs = later & ~np.concatenate([[False], later[:-1] & (row[1:] == row[:-1])])
            ends = later & ~np.concatenate([later[1:] & (row[1:] == row[:-1]), [False]])
            open_ = np.flatnonzero(~later & (shards[row] > 1))
            a, b = np.flatnonzero(runs), np.flatnonzero(ends)
            known = {"doc_id": doc_id[row[a]], "version": version[row[a]], "start": start[a], "end": start[b] + length, "anchor": anchor[row[a]], "string": np.zeros(len(a), np.int64), "open": np.zeros(len(a), bool)}
            left = {"doc_id": doc_id[row[open_]], "version": version[row[open_]], "start": start[open_], "end": start[open_] + length, "anchor": anchor[row[open_]], "string": string[open_].view(np.int64), "open": np.ones(len(open_), bool)}
            yield pa.RecordBatch.from_pydict({k: pa.array(np.concatenate([known[k], left[k]])) for k in known})

    return run


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, at = text_bytes(batch.column("text"))
        kept, removed, spans = [], [], []
        known = _self_repeats(data, at, length)
        part = np.searchsorted(known, at)
        for i, found in enumerate(batch.column("removed").to_pylist()):
            own = data[at[i] : at[i + 1]]
            repeats = known[part[i] : part[i + 1]] - at[i]
            if not found and not len(repeats):
                kept.append(own.tobytes())
                removed.append(0)
                spans.append([])
                continue
            cover = np.zeros(len(own) + 1, np.int64)
            for x in found or ():
                cover[x["start"]] += 1
                cover[x["end"]] -= 1
            cover[repeats] += 1
            cover[repeats + length] -= 1
            gone = np.cumsum(cover[:-1]) > 0
            edge = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
            kept.append(own[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edge[::2], edge[1::2])])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(np.diff(at)), "n_removed": pa.array(removed, pa.int64()), "spans": pa.array(spans, kind), "kept": pa.array(kept, pa.binary())})


def cut_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes that also starts earlier.

    ``docs`` has ``doc_id`` (integer) and ``text``, taken as UTF-8.  Earlier
    means in a document with a smaller doc_id or further ahead in the same one,
    overlaps included; strings don't cross documents, and they are compared as
    the texts came, not as they are after cutting.  ``length`` can be from 17 to
    271.  Null and empty texts have no bytes, and texts shorter than ``length``
    stay whole.  Rows that repeat a doc_id and its text are one document; rows
    that share a doc_id but not the text are several, in an order that depends
    on their texts alone.  Rows without a doc_id share one that comes before all
    others.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the removed
    parts, the end excluded) and ``kept``, the bytes that stay.
    """
    absent = -(1 << 63)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(absent)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Few documents need their text's hash to be told apart; for all others the version is 0, which takes no room in a shuffle.
    digest = F.xxhash64("text")
    shared_ids = stored(texts.groupBy("doc_id").agg(F.min(digest).alias("least"), F.max(digest).alias("most")).where("least < most").select("doc_id", F.lit(True).alias("several")), "shared-ids")
    texts = texts.join(shared_ids, "doc_id", "left").select("doc_id", F.when(F.col("several"), digest).otherwise(F.lit(0)).cast("long").alias("version"), "text")

    # Equal texts under one doc_id are one document, so the doc_id alone orders whole copies.
    whole = texts.select(*DOCUMENT, F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"), F.octet_length("text").cast("long").alias("end")).where(F.col("end") >= length)
    first = stored(whole.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last"), "copied-texts")
    copies = stored(whole.join(first, ["a", "b"]).where("doc_id > first").select(*DOCUMENT, F.lit(0).cast("long").alias("start"), "end").distinct(), "copies")
    originals = texts.join(copies, DOCUMENT, "left_anti")

    anchors = originals.mapInArrow(_anchor_rows(length), "anchor long, doc_id long, version long, place long").repartition("anchor")
    shared = anchors.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1")
    found = shared.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("anchor", F.ceil(F.col("n") / SHARD_COPIES).alias("shards"), "place")).alias("found"))

    around = texts.join(found, DOCUMENT, "left").where("found is not null").mapInArrow(_contexts(length), "anchor long, shards long, doc_id long, version long, place long, context binary")
    around = around.withColumn("shard", F.pmod(F.xxhash64(*DOCUMENT), "shards")).repartition("anchor", "shard").sortWithinPartitions("anchor", "shard", *DOCUMENT, "place")
    marked = around.mapInArrow(_repeats(length), "doc_id long, version long, start long, end long, anchor long, string long, open boolean")
    copy = F.struct(*DOCUMENT, "start")
    between = marked.where("open").withColumn("first", F.min(copy).over(Window.partitionBy("anchor", "string"))).where(copy > F.col("first")).drop("first")
    removed = marked.where("not open").union(between).select(*DOCUMENT, "start", "end").union(copies).groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "end")).alias("removed"))

    cut = texts.join(removed, DOCUMENT, "left").mapInArrow(lambda batches: _cut(batches, length), "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(absent)))
