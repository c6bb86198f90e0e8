"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_least(links: DataFrame) -> DataFrame:
    """Every neighbour of a node, and the node itself, linked to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes in ``links`` (two columns): the least node each can reach.

    Each round links every node to the least neighbour of its larger and then of
    its smaller neighbours, so distances shrink geometrically; it ends when
    nothing changes. Only a count and a checksum reach the driver. Links with a
    null end are ignored; directions and repeats do not matter.
    """
    links = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = links.select("a").union(links.select("b")).distinct()
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _to_least(larger.distinct()).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return nodes.join(links, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))
