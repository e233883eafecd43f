"""Lines that many documents share, kept only in the first document that has them.

The work is done on line hashes, never on text: lines are range-partitioned by
hash, sorted by document and position, and the first document of each hash is
found while streaming over them.  Each document gets a sparse bitmap of the
lines it loses, which is then applied to its text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.session import stored

SPACES = " \t\n\x0b\x0c\r"
#: A line that every document has is first searched in so many separate groups of documents.
SHARDS = 64
LINE_KEY = ["hash_a", "hash_b"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_drop_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Which lines each document loses: ``doc_id``, ``text_hash`` and ``words``.

    ``words`` is a compressed bitmap: (word, bits) for every run of 64 lines
    that loses one; bit i of word w stands for line 64 * w + i, counted from 0.
    Documents that lose nothing have no row.  See ``drop_repeated_lines`` for
    the rule.
    """
    rows = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("line_no", "line"))
    key = F.translate(F.btrim("line", F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)
    keyed = rows.select("doc_id", "text_hash", "line_no", key.alias("key")).where(F.char_length("key") >= min_chars)
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS))
    hashed = keyed.select("doc_id", "text_hash", "line_no", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"), shard.alias("shard"))
    # Range partitioning reads its input twice; the second time it finds hashes instead of texts.
    hashed = stored(hashed, "line-hashes")

    # A document after the first of its shard can't be the first of all, so only the shards' first ones go on.
    in_shard = Window.partitionBy(*LINE_KEY, "shard").orderBy("doc_id", "line_no")
    seen = hashed.repartitionByRange(*LINE_KEY, "shard").withColumn("first", F.first("doc_id").over(in_shard))
    in_all = Window.partitionBy(*LINE_KEY).orderBy("doc_id", "line_no")
    leading = seen.withColumn("late", F.col("doc_id") > F.col("first"))
    known = leading.where("late").select("doc_id", "text_hash", "line_no")
    open_ = leading.where("not late").withColumn("first", F.first("doc_id").over(in_all)).where("doc_id > first")

    dropped = known.union(open_.select("doc_id", "text_hash", "line_no"))
    bit = F.expr("shiftleft(1L, line_no % 64)")
    words = dropped.groupBy("doc_id", "text_hash", F.expr("line_no div 64").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("word", "bits")).alias("words"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove lines that an earlier document already has.

    ``docs`` has ``doc_id`` (integer), ``text`` and any other columns.  Lines
    end at a line feed.  Two lines are equal if they are so after white space
    at both ends is stripped and A-Z is lower-cased.  A line of at least
    ``min_chars`` characters then that occurs in several documents stays only
    in the one with the smallest doc_id, there as often as it occurs.  Shorter
    lines always stay.

    Returns all columns with ``text`` made of the lines that stay, plus
    ``n_lines`` (before) and ``n_dropped`` (long), which replace columns of
    these names.  A null text counts as one
    empty line and becomes an empty text.  Rows that repeat a doc_id are one
    document; a row without a doc_id keeps all its lines.
    """
    # The document's own columns travel in a struct, so that none can clash with those joined to it.
    rows = docs.select(F.struct("*").alias("doc"))
    doc, bitmaps = F.col("doc"), line_drop_bitmaps(docs, min_chars)
    joined = rows.join(bitmaps, (doc["doc_id"] == F.col("doc_id")) & (F.xxhash64(doc["text"]) == F.col("text_hash")), "left")
    last = F.array_max(F.transform("words", lambda x: x["word"]))
    full = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda w: F.coalesce(F.try_element_at(F.map_from_entries("words"), w), F.lit(0).cast("long")))
    dense = joined.withColumn("full", full).withColumn("lines", _lines(doc["text"]))

    def stays(line: Column, i: Column) -> Column:
        word = F.try_element_at("full", (F.floor(i / 64) + 1).cast("int"))
        return F.coalesce(F.getbit(word, i % 64), F.lit(0)) == 0

    kept = F.when(F.col("words").isNull(), F.coalesce(doc["text"], F.lit(""))).otherwise(F.array_join(F.filter("lines", stays), "\n"))
    lost = F.aggregate("words", F.lit(0).cast("long"), lambda n, x: n + F.bit_count(x["bits"]))
    columns = [(kept if c == "text" else doc[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return dense.select(*columns, F.size("lines").cast("long").alias("n_lines"), F.coalesce(lost, F.lit(0)).cast("long").alias("n_dropped"))
