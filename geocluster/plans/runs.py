"""Jobs over the labelled points and centers saved by earlier clustering runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geocluster.functions.geometry import chord_km, haversine_km, with_cartesian
from geocluster.operators.aggregates import bounding_box, cluster_centroids as centroids, cluster_vector_sums as vector_sums, point_density
from geocluster.operators.layers import color_of
from geocluster.operators.nearest import assign_nearest_by_group
from geocluster.plans.reference_sql import SAVED_CENTERS as _SC, SAVED_POINTS as _SP, UNIQUE_CENTERS as _UC, chord as _chord, haversine as _hav, xyz as _xyz
from geocluster.session import fresh_dir
from geocluster.sources.keyed_table import merge_into
from geocluster.sources.runs import read_run_assignments as typed_assignments
from geocluster.sources.runs import read_run_centers as typed_centers
from geocluster.sources.runs import unique_run_centers, with_parsed_line
from geocluster.sources.tables import RUN_ASSIGNMENTS, RUN_CENTERS, read_table

RUN_KEYS = ["run_id", "cluster_id"]


def saved_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_assignments(read_table(spark, data_dir, RUN_ASSIGNMENTS, spread=True))


def saved_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_centers(read_table(spark, data_dir, RUN_CENTERS))


def centers_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One center per run and id (first saved line wins), as center_lat, center_lon."""
    return unique_run_centers(saved_centers(spark, data_dir)).select(
        *RUN_KEYS, F.col("lat").alias("center_lat"), F.col("lon").alias("center_lon")
    )


def read_run_assignments(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed labelled points of all runs, also written as a table partitioned by run.

    The write uses dynamic partition overwrite: rewriting one run replaces
    only that run's folder. Rows are gathered by run; adaptive execution splits
    a very large run over several tasks and files.
    """
    typed = saved_points(spark, data_dir)
    target = output_dir or fresh_dir(spark, "run_assignments_typed")
    (
        typed.hint("rebalance", F.col("run_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(target)
    )
    return typed


def read_run_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed saved centers, ordered by run and ascending cluster id (ids as saved)."""
    return saved_centers(spark, data_dir).orderBy("run_id", "cluster_id", "line_no")


def cluster_vector_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and cluster: point count and summed 3-D vectors."""
    return vector_sums(saved_points(spark, data_dir), RUN_KEYS)


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and cluster: the mean 3-D vector of its points read back to (lat, lon)."""
    return centroids(saved_points(spark, data_dir), RUN_KEYS).select(*RUN_KEYS, "n_points", "lat", "lon")


def cluster_sizes_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per run and cluster, and whether the run saved a center with that id."""
    sizes = saved_points(spark, data_dir).groupBy(*RUN_KEYS).agg(F.count(F.lit(1)).alias("n_points"))
    ids = saved_centers(spark, data_dir).select(*RUN_KEYS).distinct().withColumn("has_center", F.lit(True))
    return sizes.join(ids, RUN_KEYS, "left").select(
        *RUN_KEYS, "n_points", F.coalesce("has_center", F.lit(False)).alias("has_center")
    )


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved points with their own center (null center when it has none)."""
    return saved_points(spark, data_dir).join(centers_by_id(spark, data_dir), RUN_KEYS, "left")


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: sum of squared chord distances from points to their labelled centers."""
    m = _matched(spark, data_dir)
    d = chord_km("lat", "lon", "center_lat", "center_lon")
    m = m.withColumn("d", F.when(F.col("center_lat").isNotNull(), d))
    return m.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count(F.when(F.col("d").isNull(), 1)).alias("n_orphans"),
        F.coalesce(F.sum(F.col("d") * F.col("d")), F.lit(0.0)).alias("cost_km2"),
        F.max("d").alias("max_km"),
    )


#: Mean squared distances below this (km2) are rounding noise between equal places.
SAME_PLACE_KM2 = 1e-18


def run_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of each saved run's labelled points, by squared chord distance.

    The mean squared distance of a point to a cluster is its squared distance to the
    cluster's mean vector plus the cluster's variance. So one pass over the points sums up
    the clusters and a second one scores each point against them; points never meet.
    """
    points = with_cartesian(saved_points(spark, data_dir).select(*RUN_KEYS, "lat", "lon"))
    # The mean of equal numbers is that number, without the rounding of a sum.
    means = [F.when(F.min(a) == F.max(a), F.min(a)).otherwise(F.avg(a)).alias(a) for a in "xyz"]
    spread = (F.var_pop("x") + F.var_pop("y") + F.var_pop("z")).alias("spread")
    clusters = points.groupBy(*RUN_KEYS).agg(F.count(F.lit(1)).alias("n"), *means, spread)
    runs = clusters.groupBy("run_id").agg(
        F.sum("n").alias("n_points"), F.count(F.lit(1)).cast("int").alias("n_clusters"), F.collect_list(F.struct("cluster_id", "n", *"xyz", "spread")).alias("clusters")
    )

    def mean_distance(c: Column) -> Column:
        gaps = [F.col(a) - c[a] for a in "xyz"]
        d = gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2] + c["spread"]
        return F.when(d >= SAME_PLACE_KM2, d).otherwise(0.0)

    own = F.filter("clusters", lambda c: c["cluster_id"] == F.col("cluster_id"))[0]
    others = F.transform(F.filter("clusters", lambda c: c["cluster_id"] != F.col("cluster_id")), mean_distance)
    scored = points.join(runs, "run_id").select("run_id", "n_points", "n_clusters", own["n"].alias("n"), mean_distance(own).alias("to_own"), F.array_min(others).alias("b"))
    a = F.col("to_own") * F.col("n") / (F.col("n") - 1)  # the point itself does not count
    largest = F.greatest("a", "b")
    score = F.when((F.col("n") == 1) | (largest == 0), 0.0).otherwise((F.col("b") - F.col("a")) / largest)
    scored = scored.withColumn("a", F.when(F.col("n") > 1, a).otherwise(0.0)).withColumn("score", score)
    return scored.groupBy("run_id", "n_points", "n_clusters").agg(F.when(F.col("n_clusters") > 1, F.avg("score")).alias("silhouette"))


def cluster_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and cluster: mean and largest great-circle distance to its center."""
    m = saved_points(spark, data_dir).join(centers_by_id(spark, data_dir), RUN_KEYS, "inner")
    m = m.withColumn("d", haversine_km("lat", "lon", "center_lat", "center_lon"))
    return m.groupBy(*RUN_KEYS).agg(
        F.first("center_lat").alias("center_lat"),
        F.first("center_lon").alias("center_lon"),
        F.count(F.lit(1)).alias("n_points"),
        F.avg("d").alias("mean_km"),
        F.max("d").alias("max_km"),
    )


def filter_cluster(spark: SparkSession, data_dir: str, cluster_id: int = 0) -> DataFrame:
    """Members of one cluster id in every saved run."""
    return saved_points(spark, data_dir).where(F.col("cluster_id") == cluster_id).select("run_id", "line_no", "lat", "lon")


def orphan_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved points whose cluster id has no center in the same run."""
    ids = saved_centers(spark, data_dir).select(*RUN_KEYS)
    return saved_points(spark, data_dir).join(ids, RUN_KEYS, "left_anti").select(
        "run_id", "line_no", "cluster_id", "lat", "lon"
    )


def assignment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved points whose label is not their nearest saved center (chord)."""
    centers = unique_run_centers(saved_centers(spark, data_dir))
    pts = saved_points(spark, data_dir).withColumnRenamed("cluster_id", "saved_id")
    near = assign_nearest_by_group(
        pts, centers, ["run_id"], "chord", id_col="nearest_id", distance_col="nearest_km", keep_centers=True
    )
    near = near.where(F.col("saved_id") != F.col("nearest_id"))
    saved = F.filter("_centers", lambda c: c["id"] == F.col("saved_id"))
    saved_c = F.get(saved, 0)
    saved_km = F.when(
        saved_c.isNotNull(), chord_km(F.col("lat"), F.col("lon"), saved_c["lat"], saved_c["lon"])
    )
    return near.select(
        "run_id", "line_no", "lat", "lon", "saved_id", "nearest_id", saved_km.alias("saved_km"), "nearest_km"
    )


def run_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: bounding box of its labelled points padded by two degrees."""
    return bounding_box(saved_points(spark, data_dir), 2.0, by=["run_id"])


def point_density_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and cluster: points per one-degree cell."""
    return point_density(saved_points(spark, data_dir), 1, by=RUN_KEYS)


def cluster_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and cluster: center, label, color and size, one map layer each."""
    sizes = saved_points(spark, data_dir).groupBy(*RUN_KEYS).agg(F.count(F.lit(1)).alias("n_points"))
    layers = centers_by_id(spark, data_dir).join(sizes, RUN_KEYS, "full_outer")
    return layers.select(
        *RUN_KEYS,
        F.col("cluster_id").cast("string").alias("label"),
        color_of(F.col("cluster_id")).alias("color"),
        "center_lat",
        "center_lon",
        F.coalesce("n_points", F.lit(0)).alias("n_points"),
    )


def layer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved points of every layer with their cluster's color."""
    return saved_points(spark, data_dir).withColumn("color", color_of(F.col("cluster_id")))


def center_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the ids in 0..max id that have no saved center.

    Gaps are found between consecutive distinct ids, so the work grows with
    the number of missing ids, not with the size of the largest id.
    """
    ids = saved_centers(spark, data_dir).select(*RUN_KEYS).distinct()
    w = Window.partitionBy("run_id").orderBy("cluster_id")
    prev = F.coalesce(F.lag("cluster_id").over(w), F.lit(-1))
    gaps = ids.withColumn("prev", prev).where(F.col("cluster_id") > F.col("prev") + 1)
    gaps = gaps.where(F.col("cluster_id") > 0)
    start = F.greatest(F.col("prev") + 1, F.lit(0))
    return gaps.select("run_id", F.explode(F.sequence(start, F.col("cluster_id") - 1)).alias("missing_id"))


def run_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalog row per run seen in either table."""
    lines = with_parsed_line(read_table(spark, data_dir, RUN_ASSIGNMENTS))
    centers = saved_centers(spark, data_dir)
    ids = centers.select(*RUN_KEYS).distinct().withColumn("_has", F.lit(True))
    pts = lines.join(ids, RUN_KEYS, "left")
    per_run_points = pts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("valid"), 1)).alias("n_points"),
        F.countDistinct(F.when(F.col("valid"), F.col("cluster_id"))).cast("int").alias("n_clusters"),
        F.count(F.when(F.col("valid") & F.col("_has").isNull(), 1)).alias("n_orphans"),
    )
    per_run_centers = centers.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_centers"),
        F.countDistinct("cluster_id").alias("_distinct"),
        F.min("cluster_id").alias("_min"),
        F.max("cluster_id").alias("_max"),
    )
    run_ids = (
        read_table(spark, data_dir, RUN_ASSIGNMENTS).select("run_id")
        .unionByName(read_table(spark, data_dir, RUN_CENTERS).select("run_id"))
        .distinct()
    )
    j = run_ids.join(per_run_points, "run_id", "left").join(per_run_centers, "run_id", "left")
    n_centers = F.coalesce("n_centers", F.lit(0))
    exact = (F.col("_distinct") == F.col("n_centers")) & (F.col("_min") == 0) & (F.col("_max") == F.col("n_centers") - 1)
    return j.select(
        "run_id",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("n_points", F.lit(0)).alias("n_points"),
        (F.coalesce("n_lines", F.lit(0)) - F.coalesce("n_points", F.lit(0))).alias("n_bad_lines"),
        n_centers.alias("n_centers"),
        F.when(n_centers == 0, F.lit(False)).otherwise(~exact).alias("id_gap"),
        F.coalesce("n_clusters", F.lit(0)).alias("n_clusters"),
        F.coalesce("n_orphans", F.lit(0)).alias("n_orphans"),
    )


def run_summary(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Catalog of saved runs, merged into a table keyed by run_id.

    Runs seen again replace their row; new runs are inserted.
    """
    path = catalog_path or fresh_dir(spark, "run_catalog")
    return merge_into(spark, path, run_summary_rows(spark, data_dir), ["run_id"])



# Reference SQL (DuckDB) stating what each job returns; used by the tests.
_X, _Y, _Z = _xyz("lat", "lon")
SAVED_POINTS_SQL = f"SELECT run_id, part_file, line_no, cluster_id, lat, lon FROM {_SP}"
SAVED_CENTERS_SQL = f"SELECT run_id, line_no, cluster_id, lat, lon FROM {_SC}"
VECTOR_SUMS_SQL = (
    f"SELECT run_id, cluster_id, count(*) AS n_points, sum({_X}) AS sum_x, sum({_Y}) AS sum_y, sum({_Z}) AS sum_z "
    f"FROM {_SP} GROUP BY 1, 2"
)
CENTROIDS_SQL = f"""
SELECT run_id, cluster_id, n_points,
  degrees(asin(CASE WHEN mz / 6371.0 > 1 THEN 1.0 WHEN mz / 6371.0 < -1 THEN -1.0 ELSE mz / 6371.0 END)) AS lat,
  degrees(atan2(my, mx)) AS lon
FROM (SELECT run_id, cluster_id, count(*) AS n_points, avg({_X}) AS mx, avg({_Y}) AS my, avg({_Z}) AS mz FROM {_SP} GROUP BY 1, 2)
"""
SIZES_SAVED_SQL = f"""
SELECT p.run_id, p.cluster_id, p.n_points, c.run_id IS NOT NULL AS has_center
FROM (SELECT run_id, cluster_id, count(*) AS n_points FROM {_SP} GROUP BY 1, 2) p
LEFT JOIN (SELECT DISTINCT run_id, cluster_id FROM {_SC}) c USING (run_id, cluster_id)
"""
_MATCHED = f"(SELECT p.*, c.center_lat, c.center_lon FROM {_SP} p LEFT JOIN {_UC} c USING (run_id, cluster_id))"
COST_SQL = f"""
SELECT run_id, count(*) AS n_points, count(*) FILTER (WHERE center_lat IS NULL) AS n_orphans,
       coalesce(sum(d * d), 0.0) AS cost_km2, max(d) AS max_km
FROM (SELECT *, CASE WHEN center_lat IS NOT NULL THEN {_chord('lat', 'lon', 'center_lat', 'center_lon')} END AS d FROM {_MATCHED})
GROUP BY run_id
"""
SILHOUETTE_SQL = f"""
WITH p AS (SELECT *, row_number() OVER () AS rid, {_X} AS x, {_Y} AS y, {_Z} AS z FROM {_SP}),
sizes AS (SELECT run_id, cluster_id, count(*) AS n FROM p GROUP BY 1, 2),
d AS (SELECT p.run_id, p.rid, p.cluster_id, q.cluster_id AS other, sum(pow(p.x - q.x, 2) + pow(p.y - q.y, 2) + pow(p.z - q.z, 2)) AS d
      FROM p JOIN p q ON p.run_id = q.run_id GROUP BY ALL),
ab AS (SELECT d.run_id, d.rid, min(d.d / (s.n - 1)) FILTER (WHERE d.other = d.cluster_id AND s.n > 1) AS a, min(d.d / s.n) FILTER (WHERE d.other <> d.cluster_id) AS b
       FROM d JOIN sizes s ON d.run_id = s.run_id AND d.other = s.cluster_id GROUP BY ALL)
SELECT run_id, count(*) AS n_points, any_value(k) AS n_clusters,
       CASE WHEN any_value(k) > 1 THEN avg(CASE WHEN a IS NULL OR greatest(a, b) < 1e-18 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
FROM ab JOIN (SELECT run_id, CAST(count(*) AS INTEGER) AS k FROM sizes GROUP BY 1) USING (run_id) GROUP BY run_id
"""
RADIUS_SQL = f"""
SELECT run_id, cluster_id, any_value(center_lat) AS center_lat, any_value(center_lon) AS center_lon, count(*) AS n_points,
       avg(d) AS mean_km, max(d) AS max_km
FROM (SELECT *, {_hav('lat', 'lon', 'center_lat', 'center_lon')} AS d FROM {_MATCHED} WHERE center_lat IS NOT NULL)
GROUP BY 1, 2
"""
FILTER_CLUSTER_SQL = f"SELECT run_id, line_no, lat, lon FROM {_SP} WHERE cluster_id = 0"
ORPHANS_SQL = f"""
SELECT run_id, line_no, cluster_id, lat, lon FROM {_SP} p
WHERE NOT EXISTS (SELECT 1 FROM {_SC} c WHERE c.run_id = p.run_id AND c.cluster_id = p.cluster_id)
"""
_CX, _CY, _CZ = _xyz("c.center_lat", "c.center_lon")
_PX, _PY, _PZ = _xyz("p.lat", "p.lon")
DRIFT_SQL = f"""
WITH p AS (SELECT *, row_number() OVER () AS rid FROM {_SP}),
d AS (SELECT p.rid, c.cluster_id AS cid,
             sqrt(pow({_PX} - {_CX}, 2) + pow({_PY} - {_CY}, 2) + pow({_PZ} - {_CZ}, 2)) AS d
      FROM p JOIN {_UC} c ON p.run_id = c.run_id),
n AS (SELECT rid, arg_min(cid, [d, cid]) AS nearest_id, min(d) AS nearest_km FROM d GROUP BY rid)
SELECT p.run_id, p.line_no, p.lat, p.lon, p.cluster_id AS saved_id, n.nearest_id,
       (SELECT d.d FROM d WHERE d.rid = p.rid AND d.cid = p.cluster_id) AS saved_km, n.nearest_km
FROM p JOIN n USING (rid) WHERE p.cluster_id <> n.nearest_id
"""
RUN_EXTENT_SQL = (
    f"SELECT run_id, min(lat) - 2 AS lat_min, max(lat) + 2 AS lat_max, min(lon) - 2 AS lon_min, max(lon) + 2 AS lon_max, "
    f"count(*) AS n_points FROM {_SP} GROUP BY run_id"
)
DENSITY_BY_CLUSTER_SQL = (
    f"SELECT run_id, cluster_id, CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon, "
    f"count(*) AS n_points FROM {_SP} GROUP BY 1, 2, 3, 4"
)
MAP_LAYERS_SQL = f"""
SELECT run_id, cluster_id, CAST(cluster_id AS VARCHAR) AS label,
       ['blue', 'red', 'green', 'black', 'orange'][((cluster_id % 5) + 5) % 5 + 1] AS color,
       center_lat, center_lon, coalesce(n_points, 0) AS n_points
FROM {_UC} FULL OUTER JOIN (SELECT run_id, cluster_id, count(*) AS n_points FROM {_SP} GROUP BY 1, 2) USING (run_id, cluster_id)
"""
ID_GAPS_SQL = f"""
SELECT run_id, CAST(missing_id AS INTEGER) AS missing_id
FROM (SELECT run_id, unnest(range(0, max(cluster_id) + 1)) AS missing_id FROM {_SC} GROUP BY run_id)
WHERE (run_id, missing_id) NOT IN (SELECT run_id, cluster_id FROM {_SC})
"""
RUN_SUMMARY_SQL = f"""
WITH ids AS (SELECT DISTINCT run_id, cluster_id FROM {_SC}),
runs AS (SELECT run_id FROM run_assignments UNION SELECT run_id FROM run_centers),
lines AS (SELECT run_id, count(*) AS n_lines FROM run_assignments GROUP BY 1),
pts AS (SELECT p.run_id, count(*) AS n_points, count(DISTINCT p.cluster_id) AS n_clusters,
               count(*) FILTER (WHERE i.run_id IS NULL) AS n_orphans
        FROM {_SP} p LEFT JOIN ids i USING (run_id, cluster_id) GROUP BY 1),
cs AS (SELECT run_id, count(*) AS n_centers, count(DISTINCT cluster_id) AS nd, min(cluster_id) AS mn, max(cluster_id) AS mx
       FROM {_SC} GROUP BY 1)
SELECT run_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_points, 0) AS n_points,
       coalesce(n_lines, 0) - coalesce(n_points, 0) AS n_bad_lines, CAST(coalesce(n_centers, 0) AS INTEGER) AS n_centers,
       CASE WHEN n_centers IS NULL THEN FALSE ELSE NOT (nd = n_centers AND mn = 0 AND mx = n_centers - 1) END AS id_gap,
       CAST(coalesce(n_clusters, 0) AS INTEGER) AS n_clusters, coalesce(n_orphans, 0) AS n_orphans
FROM runs LEFT JOIN lines USING (run_id) LEFT JOIN pts USING (run_id) LEFT JOIN cs USING (run_id)
"""

REFERENCE_SQL = {
    "read_run_assignments": SAVED_POINTS_SQL,
    "read_run_centers": SAVED_CENTERS_SQL,
    "cluster_vector_sums": VECTOR_SUMS_SQL,
    "cluster_centroids": CENTROIDS_SQL,
    "cluster_sizes_saved": SIZES_SAVED_SQL,
    "kmeans_cost": COST_SQL,
    "run_silhouette": SILHOUETTE_SQL,
    "cluster_radius": RADIUS_SQL,
    "filter_cluster": FILTER_CLUSTER_SQL,
    "orphan_assignments": ORPHANS_SQL,
    "assignment_drift": DRIFT_SQL,
    "run_extent": RUN_EXTENT_SQL,
    "point_density_by_cluster": DENSITY_BY_CLUSTER_SQL,
    "cluster_map_layers": MAP_LAYERS_SQL,
    "center_id_gaps": ID_GAPS_SQL,
    "run_summary": RUN_SUMMARY_SQL,
}
