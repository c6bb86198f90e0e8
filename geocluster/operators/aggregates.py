"""Cluster aggregates, extents and density grids.

All are single ``groupBy().agg()`` jobs, so Spark combines partial results on
the map side before the shuffle: a hot key (one cluster or cell holding a
third of all points) costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocluster.functions.geometry import vector_to_latlon, with_cartesian


def cluster_sizes(df: DataFrame, keys: Sequence[str] = ("cluster_id",)) -> DataFrame:
    """Points per cluster; clusters without points have no row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_points"))


def cluster_vector_sums(df: DataFrame, keys: Sequence[str] = ("cluster_id",)) -> DataFrame:
    """Count and summed 3-D vectors per cluster: the partial state of a k-means pass."""
    if "x" not in df.columns:
        df = with_cartesian(df)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum("x").alias("sum_x"),
        F.sum("y").alias("sum_y"),
        F.sum("z").alias("sum_z"),
    )


def cluster_centroids(df: DataFrame, keys: Sequence[str] = ("cluster_id",), centroid: str = "mean_z") -> DataFrame:
    """Each cluster's mean 3-D vector read back to (lat, lon), with ``n_points``."""
    sums = cluster_vector_sums(df, keys)
    n = F.col("n_points")
    lat, lon = vector_to_latlon(F.col("sum_x") / n, F.col("sum_y") / n, F.col("sum_z") / n, centroid)
    return sums.select(*keys, "n_points", lat.alias("lat"), lon.alias("lon"))


def bounding_box(df: DataFrame, margin: float = 2.0, by: Sequence[str] = ()) -> DataFrame:
    """Extent of (lat, lon) padded by ``margin`` degrees, with ``n_points``.

    Not clamped to the globe, and the antimeridian is ignored: that is the
    plain extent a cylindrical map needs.
    """
    m = F.lit(float(margin))
    aggs = [
        (F.min("lat") - m).alias("lat_min"),
        (F.max("lat") + m).alias("lat_max"),
        (F.min("lon") - m).alias("lon_min"),
        (F.max("lon") + m).alias("lon_max"),
        F.count(F.lit(1)).alias("n_points"),
    ]
    return df.groupBy(*by).agg(*aggs)


def with_cell(df: DataFrame, cells_per_degree: int = 1, names=("cell_lat", "cell_lon")) -> DataFrame:
    """Append grid cell ids floor(lat * n) and floor(lon * n) as integers."""
    n = F.lit(int(cells_per_degree))
    scale = (lambda c: F.col(c)) if cells_per_degree == 1 else (lambda c: F.col(c) * n)
    return df.withColumns(
        {
            names[0]: F.floor(scale("lat")).cast("int"),
            names[1]: F.floor(scale("lon")).cast("int"),
        }
    )


def point_density(df: DataFrame, cells_per_degree: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """Points per grid cell (optionally per group ``by``); empty cells have no row."""
    return (
        with_cell(df, cells_per_degree)
        .groupBy(*by, "cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("n_points"))
    )
