"""Text quality classifier: a naive Bayes weighted support vector machine.

A text is the set of its byte n-grams, hashed to a fixed number of features,
and of the n-grams of a second sequence: whether each word repeats the one
before it.
Each feature is scaled by the log ratio of its frequencies in good and poor
texts, and a linear hinge-loss model is fitted to the scaled indicators by dual
coordinate descent.  The distance from its plane, passed through a fitted
logistic curve, is the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.llm.words import mixed, slices, text_bytes, word_hashes, word_spans

FEATURES = 1 << 16
GRAM_BYTES = 3
GRAM_REPEATS = 4
#: Labelled documents that the model is fitted to, at most; more hardly change it.
SAMPLE_ROWS = 10_000
EPOCHS = 12
COST = 1.0


class QualityModel(NamedTuple):
    """Log-count ratio and plane for each feature, and the logistic curve from distance to score."""

    ratio: np.ndarray
    plane: np.ndarray
    slope: float
    offset: float


def _repeat_grams(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Cells of the runs of word pairs that hold equal words; they use the features below 2 ** GRAM_REPEATS."""
    words = word_spans(data, at)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(words.first))
    if len(owner) <= GRAM_REPEATS:
        return np.zeros(0, np.int64)
    hashes = word_hashes(data, words)
    same = (hashes[1:] == hashes[:-1]).astype(np.int64)
    runs = len(same) - GRAM_REPEATS + 1
    gram = sum(same[k : k + runs] << k for k in range(GRAM_REPEATS))
    whole = (owner[:runs] == owner[GRAM_REPEATS:]) & (gram > 0)
    return owner[:runs][whole] * FEATURES + gram[whole]


def _indicators(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The features that each text has, in order, and where each text's features begin."""
    data, at = text_bytes(batch.column("text"))
    n = len(at) - 1
    if len(data) < GRAM_BYTES:
        return np.zeros(0, np.int64), np.zeros(n + 1, np.int64)
    code = np.zeros(len(data) - GRAM_BYTES + 1, np.uint64)
    for k in range(GRAM_BYTES):
        code = code << np.uint64(8) | data[k : len(code) + k]
    owner = np.repeat(np.arange(n), np.diff(at))
    whole = owner[: len(code)] == owner[GRAM_BYTES - 1 :]
    cell = owner[: len(code)][whole] * FEATURES + (mixed(code[whole]) % np.uint64(FEATURES)).astype(np.int64)
    cell = np.sort(np.concatenate([cell, _repeat_grams(data, at)]))
    cell = cell[np.diff(cell, prepend=-1) > 0]
    return cell % FEATURES, np.searchsorted(cell, np.arange(n + 1) * FEATURES)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        feature, at = _indicators(batch)
        rows = [feature[a:b].astype(np.uint16).tobytes() for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("good"), pa.array(rows, pa.binary())], ["doc_id", "good", "features"])


def _descend(rows: list[np.ndarray], sign: np.ndarray, ratio: np.ndarray, seed: int = 0) -> np.ndarray:
    """The plane that separates the scaled rows with the least hinge loss; the rarer class costs as much as the other."""
    share = np.where(sign > 0, (sign > 0).mean(), (sign < 0).mean())
    upper = COST * 0.5 / share
    norm = np.array([max(float(ratio[x] @ ratio[x]), 1e-12) for x in rows])
    values = [ratio[x] / np.sqrt(n) for x, n in zip(rows, norm)]
    plane, dual, order = np.zeros(FEATURES), np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            if len(rows[i]):
                change = np.clip(dual[i] + 1 - sign[i] * (plane[rows[i]] @ values[i]), 0, upper[i]) - dual[i]
                if change:
                    dual[i] += change
                    plane[rows[i]] += change * sign[i] * values[i]
    return plane


def _logistic(distance: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve that gives the labels the highest likelihood, by Newton steps."""
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * distance + b, -30, 30)))
        w = p * (1 - p) + 1e-9
        x = np.stack([distance, np.ones(len(distance))])
        step = np.linalg.solve((x * w) @ x.T + 1e-3 * np.eye(2), x @ (good - p) - 1e-3 * np.array([a, b]))
        a, b = a + np.clip(step[0], -5, 5), b + np.clip(step[1], -5, 5)
    return float(a), float(b)


def _distances(features: np.ndarray, at: np.ndarray, plane: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Each text's distance, with its scaled indicators brought to length 1.  Texts without features get 0."""
    total = np.concatenate([[0.0], np.cumsum(plane[features] * ratio[features])])
    length = np.concatenate([[0.0], np.cumsum(ratio[features] ** 2)])
    return (total[at[1:]] - total[at[:-1]]) / np.sqrt(np.maximum(length[at[1:]] - length[at[:-1]], 1e-12))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches), pa.schema([("doc_id", pa.int64()), ("good", pa.bool_()), ("features", pa.binary())])).sort_by("doc_id")
    rows = [np.frombuffer(x, np.uint16) for x in table.column("features").to_pylist()]
    good = np.array(table.column("good").to_pylist(), bool)
    ratio, plane, slope, offset = np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0
    if good.any() and not good.all():
        count = [np.bincount(np.concatenate([x for x, g in zip(rows, good) if g == side]), minlength=FEATURES) + 1.0 for side in (False, True)]
        ratio = np.log(count[1] / count[1].sum()) - np.log(count[0] / count[0].sum())
        sign = np.where(good, 1.0, -1.0)
        # The curve is fitted to distances of rows that the plane hasn't seen.
        fold, rng = np.zeros(len(rows), bool), np.random.default_rng(1)
        for side in (False, True):
            fold[rng.permutation(np.flatnonzero(good == side))[::4]] = True
        unseen = [x for x, f in zip(rows, fold) if f]
        part = _descend([x for x, f in zip(rows, fold) if not f], sign[~fold], ratio)
        at = np.concatenate([[0], np.cumsum([len(x) for x in unseen])]).astype(np.int64)
        slope, offset = _logistic(_distances(np.concatenate([*unseen, np.zeros(0, np.uint16)]).astype(np.int64), at, part, ratio), good[fold].astype(float))
        plane = _descend(rows, sign, ratio)
    elif len(good):
        offset = 30.0 if good.all() else -30.0
    yield pa.RecordBatch.from_pydict({"ratio": pa.array([ratio.tobytes()], pa.binary()), "plane": pa.array([plane.tobytes()], pa.binary()), "slope": pa.array([slope]), "offset": pa.array([offset])})


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the classifier to labelled documents.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 poor; others are ignored).  At most ``rows`` labels,
    chosen by a hash of the id, take part, so the table of chosen labels is
    small enough for every task and the fit for one.  Only the text is an input
    of the model.  Without labels of both kinds all texts score alike.
    """
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select(F.col("doc_id").cast("long").alias("_id"), (F.col("quality") == 1).alias("good")).dropDuplicates(["_id"])
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(rows)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labelled = texts.join(F.broadcast(chosen), texts.doc_id == chosen["_id"]).select("doc_id", "good", "text")
    examples = labelled.mapInArrow(_examples, "doc_id long, good boolean, features binary").repartition(1)
    fitted = examples.mapInArrow(_fit, "ratio binary, plane binary, slope double, offset double").first()
    return QualityModel(np.frombuffer(fitted["ratio"]), np.frombuffer(fitted["plane"]), fitted["slope"], fitted["offset"])


def _scores(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            distance = _distances(*_indicators(batch), model.plane, model.ratio)
            score = 1 / (1 + np.exp(-np.clip(model.slope * distance + model.offset, -30, 30)))
            yield batch.append_column("_score", pa.array(score))

    return run


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the chance, from 0 to 1, that a text is good.

    Needs ``text``; all other columns stay, but for one of the score's name.  A
    null text counts as empty; an empty text scores what the model gives a text
    without features.
    """
    rest = docs.drop(column)
    schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in rest.schema)
    return rest.mapInArrow(_scores(model), f"{schema}, _score double").withColumnRenamed("_score", column)
