"""Regions found in the data: dense areas, and how devices move between regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.operators.density_regions import dense_regions as find_dense_regions
from geocluster.operators.nearest import assign_nearest
from geocluster.operators.tracks import track_segments
from geocluster.plans.devices import timed_reports
from geocluster.plans.points import all_points
from geocluster.plans.reference_sql import DEVICE_LOCATIONS, center_set as center_set_sql, chord
from geocluster.session import fresh_dir
from geocluster.sources.center_sets import center_set
from geocluster.sources.tables import CENTER_SETS, read_table


def dense_regions(spark: SparkSession, data_dir: str, radius_km: float = 10.0, min_points: int = 5, output_dir: str | None = None) -> DataFrame:
    """Hot spots of any shape and number among the points of all coordinate files.

    Every point is saved with its regions, noise with none, under a fresh folder of
    the checkpoint root unless ``output_dir`` is given.
    """
    regions, points = find_dense_regions(all_points(spark, data_dir), radius_km, min_points)
    points.write.mode("overwrite").parquet(output_dir or fresh_dir(spark, "dense_regions"))
    return regions


def region_flows(spark: SparkSession, data_dir: str, set_name: str = "world_12") -> DataFrame:
    """How often devices moved from each region to each other one, and how many devices did.

    A region is the part of the Earth nearest to one center of the set. A move is two
    consecutive reports of a device in different regions, however far apart in time.
    """
    centers = center_set(read_table(spark, data_dir, CENTER_SETS), set_name)
    placed = assign_nearest(timed_reports(spark, data_dir), centers, "chord", "region", distance_col=None)
    moves = track_segments(placed, tie_cols=("lat", "lon", "region"), keep=lambda a, b: a["region"] != b["region"])
    each = moves.groupBy(F.col("from_region").alias("from_id"), F.col("to_region").alias("to_id"), "device_id").agg(F.count(F.lit(1)).alias("n"))
    return each.groupBy("from_id", "to_id").agg(F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_devices"))


# Reference SQL (DuckDB) stating what a job returns; used by the tests.
REGION_FLOWS_SQL = f"""
WITH places AS (SELECT DISTINCT lat, lon FROM {DEVICE_LOCATIONS}),
placed AS (SELECT p.lat, p.lon, arg_min(c.cluster_id, [{chord('p.lat', 'p.lon', 'c.lat', 'c.lon')}, c.cluster_id]) AS region
           FROM places p, {center_set_sql('world_12')} c WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL GROUP BY p.lat, p.lon),
steps AS (SELECT device_id, region AS from_id, lead(region) OVER (PARTITION BY device_id ORDER BY ts, lat, lon) AS to_id
          FROM {DEVICE_LOCATIONS} JOIN placed USING (lat, lon) WHERE ts IS NOT NULL)
SELECT from_id, to_id, count(*) AS n_moves, count(DISTINCT device_id) AS n_devices
FROM steps WHERE from_id <> to_id GROUP BY 1, 2
"""

REFERENCE_SQL = {"region_flows": REGION_FLOWS_SQL}
