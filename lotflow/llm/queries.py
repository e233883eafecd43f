"""The corpus operators over a folder of Parquet tables, one query each."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.benchmark_overlap import benchmark_overlap
from lotflow.llm.filter_audit import audit_filter_orders, failed_filters
from lotflow.llm.line_duplicates import drop_repeated_lines
from lotflow.llm.mixing import mix_sources
from lotflow.llm.near_duplicates import near_duplicate_groups
from lotflow.llm.nearest import nearest_vectors
from lotflow.llm.pages import main_text
from lotflow.llm.quality import fit_quality, score_quality
from lotflow.llm.repeated_passages import cut_repeated_passages
from lotflow.llm.secret_spans import secret_spans
from lotflow.llm.token_counts import apply_edits, count_tokens, find_redactions

#: A document is predicted to be good from this score on.
GOOD_FROM = 0.3


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their distinct word pairs."""
    return near_duplicate_groups(_table(spark, base, "documents"), words=2)


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a digest of the text that stays."""
    out = drop_repeated_lines(_table(spark, base, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    out = mix_sources(_table(spark, base, "documents"))
    return out.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in passages of ten words that a benchmark item has too."""
    out = benchmark_overlap(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is of good quality, learnt from four fifths of the labels."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, _table(spark, base, "labels").where(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, searched among all."""
    return nearest_vectors(_table(spark, base, "embeddings"), "vec_id % 100 = 0")


def page_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each web page."""
    return main_text(_table(spark, base, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def token_counts_after_redaction(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each document before and after its personal data is masked; only edited parts are encoded twice."""
    counted = count_tokens(_table(spark, base, "documents").select("doc_id", "text")).withColumn("n_tokens_before", F.col("n_tokens"))
    edited = apply_edits(find_redactions(counted))
    return edited.select("doc_id", "n_tokens_before", F.size("edits").cast("long").alias("n_edits"), "encoded_chars", "n_tokens")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many bytes of each document lie in strings of 100 bytes that start earlier too, and a digest of the rest."""
    out = cut_repeated_passages(_table(spark, base, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def filter_orders(spark: SparkSession, base: str) -> DataFrame:
    """What each of five corpus filters removes from each source, in every order of the filters."""
    return audit_filter_orders(failed_filters(_table(spark, base, "documents")), _table(spark, base, "labels"))


def _kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Where the secrets of each document stand: those of known forms, and passwords that are hard to guess."""
    found = secret_spans(_table(spark, base, "documents"))
    counts = (F.size(F.filter("spans", _kind(kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex"))
    known = F.filter("spans", lambda x: x["kind"] != "guess")
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
