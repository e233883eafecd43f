"""Mix the sources of a corpus to target shares by weighted sampling without replacement.

Each document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis): taking documents by ascending key is a weighted
sample without replacement.  A source gives as many complete epochs as fit its
target and then the first documents in key order that fill what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a key range; a source's last, partly taken range is the only one that gets sorted.
RANGE_ROWS = 10_000
SYMBOLS = "!#$%&*+/<=>@[\\]^_{|}~"


def plain_text_share(text: Column) -> Column:
    """A quality weight from the text alone: the share of characters that aren't symbols, from 0.01 to 1."""
    plain = F.char_length(F.translate(text, SYMBOLS, "")) / F.greatest(F.char_length(text), F.lit(1))
    return F.greatest(F.coalesce(plain, F.lit(0.0)), F.lit(0.01))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = 3.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has a row for each ``source`` with its ``source_size``.  Sources
    in code-point order, a null last, get the weights in turn, over and over.
    Targets share the total size by weight; none exceeds ``most`` times its
    source's size, and what that leaves over is shared by weight again.  Adds
    ``target``.  One task handles all sources, a row each.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int"))).withColumn("cap", F.col("source_size") * F.lit(most))
    # In the order in which sources reach their cap, each level assumes that all before are at theirs.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after)).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, quality: Column | None = None, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: int = 3, seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``quality`` is a positive
    column of it (``plain_text_share`` of the text by default).  A document's
    size is its number of words, 0 for a null text.  Targets are those of
    ``source_targets``.  A document whose words lie mostly within the part that
    is left after complete epochs is taken once more, so a source misses its
    target by half a document at most.  The same rows and seed give the same
    mix, however they are partitioned.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies`` and ``taken`` (size times copies) for each row.  Rows that repeat
    a doc_id are drawn together unless their texts differ.  Documents without
    words have no words to give; they count as part of each complete epoch.
    """
    mix = _mixed(docs, [], quality, weights, most, seed)
    return mix.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def _mixed(docs: DataFrame, kept: list[Column], quality: Column | None = None, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: int = 3, seed: int = 1) -> DataFrame:
    """``mix_sources`` without ``taken``, but with the columns ``kept`` of each row."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    weight = F.greatest(F.coalesce(quality if quality is not None else plain_text_share(F.col("text")), F.lit(0.0)), F.lit(1e-6))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text")), 11) + 0.5) / float(1 << 53)
    drawn = docs.select("doc_id", "source", size.alias("size"), weight.cast("double").alias("weight"), chance.alias("chance"), F.xxhash64("text").alias("tie"), *kept)
    drawn = stored(drawn.withColumn("key", -F.log("chance") / F.col("weight")).drop("chance"), "drawn")

    sums = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"), F.avg("weight").alias("mean_weight"))
    sums = stored(sums, "source-sizes")
    ranges = sums.select("source", F.ceil(F.col("n") / RANGE_ROWS).alias("ranges"), "mean_weight")
    targets = source_targets(sums.select("source", "source_size"), weights, float(most))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    # The keys' own distribution cuts them into ranges of about equal size; any rising function would be right.
    place = F.floor(F.col("ranges") * (1 - F.exp(-F.col("key") * F.col("mean_weight"))))
    placed = _beside(drawn, ranges).withColumn("range", F.least(place, F.col("ranges") - 1)).drop("ranges", "mean_weight")
    parts = placed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    parts = parts.withColumn("before", F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size"))
    cut = _beside(parts, targets.select("source", "rest")).where("before <= rest").groupBy("source").agg(F.max(F.struct("range", "before")).alias("cut"))
    plan = stored(_beside(targets, cut), "source-plan")

    rows = _beside(placed, plan)
    last = F.col("range") == F.col("cut.range")
    within = Window.partitionBy("source").orderBy("key", "doc_id", "tie")
    sorted_ = rows.where(last).withColumn("up_to", F.col("cut.before") + F.sum("size").over(within))
    sorted_ = sorted_.withColumn("more", (F.col("up_to") - F.col("size") / 2 <= F.col("rest")) & (F.col("rest") > 0)).drop("up_to")
    others = rows.where(~F.coalesce(last, F.lit(False))).withColumn("more", F.coalesce(F.col("range") < F.col("cut.range"), F.lit(False)))
    copies = (F.col("epochs") + F.col("more").cast("long")).cast("long")
    return sorted_.union(others).withColumn("copies", copies)


def _beside(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """``rows`` with the columns of the source's row in ``by_source``; a null source is a source too."""
    other = by_source.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents that ``mix_sources`` takes, with their columns and ``copies``: how often each occurs in the mix.

    Each row is taken for itself, whether or not others share its doc_id or it has none.
    """
    row = F.struct(*docs.drop("copies").columns).alias("row")
    return _mixed(docs, [row], **options).where("copies > 0").select("row.*", "copies")
