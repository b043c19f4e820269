"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.columnar import stored


def _with_least(pairs: DataFrame) -> DataFrame:
    """Each (node, other) with the least of the node and all its others."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least, "node").withColumn("least", F.least("node", "least"))


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from every node that has a link.

    ``links`` has two long columns, ``a`` and ``b``, in either order, repeats and loops
    allowed. Alternates two steps that hang neighbours on their least neighbour, first the
    greater ones and then the lesser ones, until nothing changes; the number of links
    never grows and the number of rounds is logarithmic. Each round is a written table.
    """
    held = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    before = None
    while True:
        both = held.unionByName(held.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).where("node <> other").distinct()
        small = _with_least(large)
        turned = small.select(F.col("other").alias("node"), F.col("least").alias("other"))
        own = small.select("node", F.col("least").alias("other"))
        held = stored(turned.unionByName(own).where("node <> other").distinct(), "components")
        state = held.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = held.select("node", F.col("other").alias("component"))
    return nodes.unionByName(held.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
