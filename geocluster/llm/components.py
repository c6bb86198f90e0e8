"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocluster.session import release_finished_steps


def _pairs(links: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """(a, b): for each row, the given pairs of its columns."""
    return links.select(F.inline(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in pairs])))


def _least(links: DataFrame) -> DataFrame:
    """(a, least): each node that begins a link, with the least of itself and its neighbours there."""
    return links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other neighbour."""
    sides = _pairs(links, ("a", "b"), ("b", "a")).groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
    return sides.where("least < a and n > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes in ``links`` (two columns): the least node each can reach.

    Each round links every node to the least neighbour of its larger and then of
    its smaller neighbours, so distances shrink geometrically; it ends when all
    links lead straight to the least node of a component. Only that answer reaches
    the driver. Links with a null end are ignored; directions and repeats do not matter.
    """
    links = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    while not _are_stars(links):
        both = _pairs(links, ("a", "b"), ("b", "a"))
        larger = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _pairs(larger.join(_least(larger), "a"), ("b", "least"), ("a", "least")).where("a <> b").distinct().checkpoint()
        release_finished_steps(links.sparkSession)
    return links.union(links.select(F.col("b").alias("a"), "b").distinct()).toDF("node", "component")
