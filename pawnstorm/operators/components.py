"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Links ``(u, v)`` with the smallest neighbour ``low`` of ``u`` or ``u`` itself.

    The join is by merging: stored links take little room, so Spark would broadcast too many.
    """
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    return links.join(lowest.hint("merge"), "u").withColumn("low", F.least("u", "low"))


def connected_components(links: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``(node, root)`` for every node of ``links(u, v)`` that is not itself a root.

    The root is the smallest node reachable. Links with a null end and links
    of a node to itself connect nothing. Each pass hangs larger neighbours,
    then smaller ones, under a node's minimum, which only ever needs a
    minimum per node and a join, so a node with very many links is summed
    before the shuffle and split in the join. Passes end when nothing changes.
    ``save(df, name)`` stores the links between passes and reads them back.
    """
    links = links.select("u", "v").where("u != v")
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _toward_minimum(large)
        hung = small.select("u", F.col("low").alias("v")).union(small.where("v != low").select("v", "low")).distinct()
        links = save(hung, "components")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(pmod(xxhash64(v, u), 1000003))")).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
