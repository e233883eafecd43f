"""Approximate nearest neighbours with a forest of hash-prefix trees.

The rows are dealt to shards of a fixed size.  A shard's tree is a sorted array
of long hash strings, one bit for each random plane; a prefix of a string is a
range of the array.  A query descends to its longest matching prefix in every
tree and then ascends in all trees at once, a bit at a time, until enough
candidates are found.  Their true distances decide.  Shards of a fixed size
keep the recall the same however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotflow.llm.groups import sorted_groups

TREES = 48
BITS = 24
SHARD_ROWS = 4096
#: Rows that a query's ranges hold, over all trees of a shard, before it stops ascending.
CANDIDATES = 3_000
BLOCK_QUERIES = 4096


def _forest(vectors: np.ndarray, center: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """A hash string of BITS bits for each tree and vector."""
    bits = (vectors - center) @ planes > 0
    return bits.reshape(len(vectors), TREES, BITS) @ (1 << np.arange(BITS - 1, -1, -1))


def _nearest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions of its nearest candidates, and their distances."""
    planes = np.random.default_rng(7).normal(size=(vectors.shape[1], TREES * BITS))
    center = vectors.mean(axis=0)
    strings, wanted = _forest(vectors, center, planes).T, _forest(queries, center, planes).T
    order = np.argsort(strings, axis=1, kind="stable")
    strings = np.take_along_axis(strings, order, axis=1)
    low, high = np.zeros(wanted.shape, np.int64), np.zeros(wanted.shape, np.int64)
    active = np.arange(len(queries))
    for cut in range(BITS + 1):
        prefix = wanted[:, active] >> cut << cut
        for tree in range(TREES):
            low[tree, active] = np.searchsorted(strings[tree], prefix[tree])
            high[tree, active] = np.searchsorted(strings[tree], prefix[tree] + (1 << cut))
        active = active[(high - low)[:, active].sum(axis=0) < min(CANDIDATES, TREES * len(vectors))]
        if not len(active):
            break
    near = np.zeros(len(vectors), bool)
    for i, query in enumerate(queries):
        near[:] = False
        for tree in range(TREES):
            near[order[tree, low[tree, i] : high[tree, i]]] = True
        rows = np.flatnonzero(near & (ids != query_ids[i]))
        distance = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[rows], distance))[:k]
        yield rows[best], distance[best]


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return np.stack([np.asarray(x, np.float64) for x in column.to_numpy()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_groups(batches, ["dims", "shard", "block"]):
            for begin, end in zip(starts[:-1], starts[1:]):
                cell = table.slice(begin, end - begin)
                asks = cell.column("asks").to_numpy()
                if asks.all() or not asks.any():
                    continue
                ids, vectors = cell.column("vec_id").to_numpy(), matrix(cell.column("vector"))
                rows, own = ids[~asks], ids[asks]
                found = list(_nearest(vectors[~asks], rows, vectors[asks], own, k))
                query = np.repeat(own, [len(x) for x, _ in found])
                near, distance = (np.concatenate([x[j] for x in found]) for j in (0, 1))
                yield pa.RecordBatch.from_pydict({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(rows[near.astype(np.int64)], pa.int64()), "score": pa.array(distance, pa.float64())})

    return run


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` rows nearest to each query row by Euclidean distance.

    ``vectors`` has ``vec_id`` (integer) and ``embedding`` (an array of
    numbers); ``is_query`` is an SQL condition that picks the query rows.  All
    rows are searched, but for the query's own id.  Rows without an id, and
    vectors that are null, all zero, or hold a null or a number that isn't
    finite, take no part; vectors of different lengths never meet.  About 19 of
    20 true neighbours are found; the distances of those found are exact.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    distance; ties go to the smaller vec_id.  Rows that repeat an id and vector
    count once.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.expr(is_query).alias("asks"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = usable.where("vec_id is not null").where(finite & F.exists("vector", lambda x: x != 0)).withColumn("dims", F.size("vector"))

    # Of rows with one vector, only the k + 1 smallest ids can be among any query's k nearest.
    same = Window.partitionBy("vector").orderBy("vec_id")
    rows = usable.select("dims", "vec_id", "vector").distinct().withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).drop("place")
    queries = usable.where("asks").select("dims", "vec_id", "vector").distinct()
    counts = queries.groupBy("dims").agg(F.count("*").alias("asking"))
    counts = usable.groupBy("dims").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards")).join(counts, "dims")
    counts = counts.select("dims", "shards", F.ceil(F.col("asking") / BLOCK_QUERIES).alias("blocks"))

    def cells(side: DataFrame, own: str, own_count: str, other: str, other_count: str, asks: bool) -> DataFrame:
        placed = side.join(F.broadcast(counts), "dims").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own_count)))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1))
        return placed.withColumn(other, every).select("dims", "shard", "block", F.lit(asks).alias("asks"), "vec_id", "vector")

    work = cells(rows, "shard", "shards", "block", "blocks", False).union(cells(queries, "block", "blocks", "shard", "shards", True))
    work = work.repartition("dims", "shard", "block").sortWithinPartitions("dims", "shard", "block", "vec_id")
    found = work.mapInArrow(_search(k), "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
