"""How corpus filters interact: what each removes in every possible order.

Filter names and conditions, for a text of words (runs of characters other than
the space and tab to carriage return):

A  fewer than 50 words
B  fewer than 65 distinct words per 100 words
C  more than 5 capital letters A-Z per 100 characters
D  one of the characters #$%&*|
E  the same text as a document with a smaller doc_id
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.llm.term_matrix import document_sizes, term_matrix
from lotflow.session import stored

FILTERS = "ABCDE"


def failed_filters(docs: DataFrame) -> DataFrame:
    """Which filters each document fails: ``doc_id``, ``part`` and ``failed``.

    ``docs`` has ``doc_id`` (integer), ``text`` and ``source``.  ``part`` is the
    source; a null source or text counts as empty.  Bit i of ``failed`` stands
    for filter i.  Rows that repeat a doc_id are no copies of each other, and a
    row without one is never a copy nor the original of one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (100 * capitals.cast("long") > 5 * F.char_length(text).cast("long")).alias("loud"),
        text.rlike("[#$%&*|]").alias("symbols"),
        text.alias("text"),
    )
    sized = stored(document_sizes(term_matrix(rows)), "document-sizes")
    first = sized.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    joined = sized.join(first.select("digest", "first"), "digest", "left")
    conditions = [F.col("n_words") < 50, 100 * F.col("n_distinct") < 65 * F.col("n_words"), F.col("loud"), F.col("symbols"), F.col("doc_id") > F.col("first")]
    failed = sum(F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(conditions))
    return joined.select("doc_id", "part", failed.alias("failed"))


def _total(cells: str, rule: str, count: str) -> Column:
    return F.expr(f"aggregate({cells}, 0L, (n, x) -> n + if({rule}, x.{count}, 0L))")


def audit_filter_orders(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from each part, at each step of every order of the filters.

    ``failures`` is as ``failed_filters`` returns it; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``, where 1 means yes.

    Returns for each ``part``, ``filter_order`` and ``step`` (from 1) the number
    of documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (they fail its filter too, but were removed before), ``unique_fails`` (they
    fail no other filter), ``good_lost`` and ``toxic_lost`` (removed here), and
    ``shapley``: what its filter removes, summed over all orders.

    Documents are counted once by the set of filters that they fail; the orders
    are worked out from these at most 32 counts of a part.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counted = failures.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))

    spark = failures.sparkSession
    steps = [("".join(order), i + 1, 1 << FILTERS.index(name), sum(1 << FILTERS.index(x) for x in order[:i])) for order in permutations(FILTERS) for i, name in enumerate(order)]
    # An order's step depends on its filter and the set of filters before it alone.
    states = sorted({(own, before) for _, _, own, before in steps})
    each = parts.select("part", "cells", F.explode(F.array(*[F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in states])).alias("s")).select("part", "cells", "s.*")
    here = "x.failed & own != 0 AND x.failed & before = 0"
    each = each.select(
        "part", "own", "before",
        _total("cells", "x.failed & (own | before) = 0", "n").alias("kept"),
        _total("cells", here, "n").alias("removed"),
        _total("cells", "x.failed & own != 0 AND x.failed & before != 0", "n").alias("redundant"),
        _total("cells", "x.failed = own", "n").alias("unique_fails"),
        _total("cells", here, "good").alias("good_lost"),
        _total("cells", here, "toxic").alias("toxic_lost"),
    )
    last = len(FILTERS) - 1
    orders = F.element_at(F.array(*[F.lit(factorial(k) * factorial(last - k)) for k in range(last + 1)]), F.bit_count("before") + 1)
    each = each.withColumn("shapley", F.sum(F.col("removed") * orders).over(Window.partitionBy("part", "own")))
    every_step = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, own int, before int"))
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return each.join(every_step, ["own", "before"]).select("part", "filter_order", "step", *counts)
