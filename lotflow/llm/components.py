"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.session import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the nodes ``a`` and ``b``, in any order; repeats and links of
    a node with itself are allowed.  Returns ``node`` and ``root``, a row for
    each node that has a link to another.  Every round hangs each node below
    its smallest neighbour's neighbour and keeps only the links between
    different trees, so few rounds are needed and the links shrink with each;
    no round gathers a node's neighbours.  Links without nodes give no rows.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    found = None
    while found is None or not links.isEmpty():
        sides = links.union(links.select("b", "a"))
        above = sides.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
        above = stored(above.select("node", F.least("node", "up").alias("up")), "above")
        roots = stored(above.join(above.select(F.col("node").alias("up"), F.col("up").alias("root")), "up").select("node", "root"), "roots")
        left = roots.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = roots.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        moved = links.join(left, "a").join(right, "b").where("ra != rb")
        links = stored(moved.select(F.greatest("ra", "rb").alias("a"), F.least("ra", "rb").alias("b")).distinct(), "links")
        if found is None:
            found = roots
        else:
            later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
            found = found.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found
