"""Map layers of clusters: label and color per cluster, joined to its points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Layer colors, cycled by cluster id: id mod 5 picks one.
PALETTE = ("blue", "red", "green", "black", "orange")


def color_of(cluster_id: Column) -> Column:
    """Color of a cluster: position (id mod 5, non-negative) of the palette."""
    palette = F.array(*[F.lit(c) for c in PALETTE])
    return F.get(palette, F.pmod(cluster_id, F.lit(len(PALETTE))))


def cluster_layers(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Points labelled with their cluster's center, label and color.

    ``centers`` has one row per cluster (at most k), so it is broadcast.
    """
    c = centers.select(
        "cluster_id", F.col("lat").alias("center_lat"), F.col("lon").alias("center_lon")
    )
    return points.join(F.broadcast(c), "cluster_id", "left").withColumns(
        {"label": F.col("cluster_id").cast("string"), "color": color_of(F.col("cluster_id"))}
    )
