"""Turn raw documents into a training mix: filter, remove repeats and benchmark text, balance the sources.

Each stage takes (spark, docs, folder) and returns the documents that go on.
``folder`` holds the tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.benchmark_overlap import cut_benchmark_text
from lotflow.llm.line_duplicates import drop_repeated_lines
from lotflow.llm.mixing import take_mix
from lotflow.llm.near_duplicates import drop_near_duplicates
from lotflow.llm.quality import fit_quality, score_quality
from lotflow.session import stored

GOOD_FROM = 0.3


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= GOOD_FROM).select(*docs.columns)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents that lose all their words with them."""
    thinned = drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _recounted(thinned.select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its word pairs.

    One changed word alters two pairs but five runs of five words, so pairs also
    find copies with scattered edits.
    """
    return drop_near_duplicates(docs, words=2)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of ten words or more that a benchmark item has too."""
    return _recounted(cut_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often as its weight asks for; ``copies`` tells how often a document occurs."""
    return take_mix(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_lines_seen_before),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each stage is written before the next one starts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
