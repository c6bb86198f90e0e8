"""Jobs that relate points and center sets (table ``center_sets``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.functions.geometry import chord_km, haversine_km
from geocluster.operators.kmeans import center_shift as shift_between
from geocluster.operators.nearest import assign_nearest
from geocluster.plans.points import all_points, comma_points
from geocluster.plans.reference_sql import center_set as _cs, chord as _chord, haversine as _hav, points_cte as _pts, ALL_POINTS as _ALL
from geocluster.sources.center_sets import center_set
from geocluster.sources.tables import CENTER_SETS, read_table


def center_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CENTER_SETS)


def assign_nearest_chord(spark: SparkSession, data_dir: str, set_name: str = "west_5") -> DataFrame:
    """Comma-file points labelled with their nearest center of a set, by chord."""
    centers = center_set(center_sets(spark, data_dir), set_name)
    return assign_nearest(comma_points(spark, data_dir), centers, "chord")


def assign_nearest_great_circle(spark: SparkSession, data_dir: str, set_name: str = "world_12") -> DataFrame:
    """Points of all coordinate files labelled with their nearest center, by great circle."""
    centers = center_set(center_sets(spark, data_dir), set_name)
    return assign_nearest(all_points(spark, data_dir), centers, "great_circle")


def center_shift(spark: SparkSession, data_dir: str, old: str = "west_5", new: str = "west_5_moved") -> DataFrame:
    """How far each center moved between two sets, by chord and by great circle."""
    cs = center_sets(spark, data_dir)
    return shift_between(center_set(cs, old), center_set(cs, new))


def total_center_shift(spark: SparkSession, data_dir: str, base: str = "west_5") -> DataFrame:
    """Every other set compared with a base set: total move over matching ids.

    Ids are matched when both sets have them with non-null coordinates;
    ``n_unmatched`` counts the other ids of either set (each id once), and the
    sets are ``comparable`` when there are none. The base set is at most k
    rows and is broadcast to every other set.
    """
    cs = center_sets(spark, data_dir)
    b = center_set(cs, base).select(
        "cluster_id", F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), F.lit(True).alias("_in_base")
    )
    n_base = b.agg(F.count(F.lit(1))).scalar()
    others = cs.where(F.col("set_name") != base).select("set_name", "cluster_id", "lat", "lon")
    j = others.join(F.broadcast(b), "cluster_id", "left")
    usable = (
        F.col("_in_base").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("b_lat").isNotNull()
        & F.col("b_lon").isNotNull()
    )
    j = j.withColumn("_m", usable)

    def over_matched(c):
        return F.coalesce(F.sum(F.when(F.col("_m"), c)), F.lit(0.0))

    per = j.groupBy("set_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("_in_base").isNotNull(), 1)).alias("_common"),
        F.count(F.when(F.col("_m"), 1)).cast("int").alias("n_matched"),
        over_matched(chord_km("b_lat", "b_lon", "lat", "lon")).alias("total_chord_km"),
        over_matched(haversine_km("b_lat", "b_lon", "lat", "lon")).alias("total_arc_km"),
    )
    unmatched = (F.col("_n") + n_base - F.col("_common") - F.col("n_matched")).cast("int")
    return per.select(
        "set_name",
        "n_matched",
        unmatched.alias("n_unmatched"),
        "total_chord_km",
        "total_arc_km",
        (unmatched == 0).alias("comparable"),
    )


def total_center_shift_strict(spark: SparkSession, data_dir: str, base: str = "west_5") -> DataFrame:
    """As :func:`total_center_shift`, but the query fails when any set is not comparable."""
    out = total_center_shift(spark, data_dir, base)
    message = F.concat(F.lit("center set not comparable with the base set: "), F.col("set_name"))
    return out.where(F.when(~F.col("comparable"), F.raise_error(message)).otherwise(F.lit(True)))


def center_set_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chord and great-circle distance between every two centers of each set.

    A center set has at most k rows, so the pairs of a set are its output,
    not a blow-up: the self-join is on the set name.
    """
    cs = center_sets(spark, data_dir).select("set_name", "cluster_id", "lat", "lon")
    a = cs.select("set_name", F.col("cluster_id").alias("from_id"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    b = cs.select("set_name", F.col("cluster_id").alias("to_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    j = a.join(b, "set_name").where(F.col("from_id") < F.col("to_id"))
    return j.select(
        "set_name",
        "from_id",
        "to_id",
        chord_km("lat1", "lon1", "lat2", "lon2").alias("chord_km"),
        haversine_km("lat1", "lon1", "lat2", "lon2").alias("arc_km"),
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_distance_percentiles(
    spark: SparkSession, data_dir: str, set_name: str = "west_5", accuracy: int = 10_000
) -> DataFrame:
    """Estimated quantiles of the chord distance from comma-file points to their nearest center.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so
    nothing but the summaries is shuffled; rank error is at most 1/accuracy.
    """
    centers = center_set(center_sets(spark, data_dir), set_name)
    d = assign_nearest(comma_points(spark, data_dir), centers, "chord")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = d.agg(
        F.percentile_approx("distance_km", qs, accuracy).alias("est"), F.count(F.lit(1)).alias("n_points")
    )
    return agg.select(
        F.posexplode("est").alias("i", "d_km"), "n_points"
    ).select(F.get(qs, F.col("i")).alias("q"), "d_km", "n_points")


# Reference SQL (DuckDB) stating what each job returns; used by the tests.
def _nearest_sql(points: str, set_name: str, dist) -> str:
    d = dist("p.lat", "p.lon", "c.lat", "c.lon")
    return f"""
SELECT any_value(source_file) AS source_file, any_value(line_no) AS line_no, any_value(lat) AS lat, any_value(lon) AS lon,
       arg_min(cid, [d, cid]) AS cluster_id, min(d) AS distance_km
FROM (SELECT p.*, c.cluster_id AS cid, {d} AS d
      FROM (SELECT *, row_number() OVER () AS rid FROM {points}) p, {_cs(set_name)} c
      WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL)
GROUP BY rid
"""


NEAREST_WEST5_CHORD_SQL = _nearest_sql(_pts("comma"), "west_5", _chord)
NEAREST_WORLD12_ARC_SQL = _nearest_sql(_ALL, "world_12", _hav)
WEST5_SHIFT_SQL = f"""
SELECT o.cluster_id, o.lat AS old_lat, o.lon AS old_lon, n.lat AS new_lat, n.lon AS new_lon,
       {_chord('o.lat', 'o.lon', 'n.lat', 'n.lon')} AS chord_km, {_hav('o.lat', 'o.lon', 'n.lat', 'n.lon')} AS arc_km
FROM {_cs('west_5')} o JOIN {_cs('west_5_moved')} n USING (cluster_id)
"""
TOTAL_SHIFT_SQL = f"""
WITH b AS {_cs('west_5')},
s AS (SELECT set_name, cluster_id, lat, lon FROM center_sets WHERE set_name <> 'west_5'),
names AS (SELECT DISTINCT set_name FROM s),
j AS (SELECT coalesce(n.set_name, x.set_name) AS set_name, coalesce(x.cluster_id, b.cluster_id) AS cluster_id, x.lat, x.lon, b.lat AS b_lat, b.lon AS b_lon,
             x.cluster_id IS NOT NULL AND b.cluster_id IS NOT NULL AND x.lat IS NOT NULL AND x.lon IS NOT NULL
             AND b.lat IS NOT NULL AND b.lon IS NOT NULL AS m
      FROM names n CROSS JOIN b FULL OUTER JOIN s x ON x.set_name = n.set_name AND x.cluster_id = b.cluster_id)
SELECT set_name, CAST(count(*) FILTER (WHERE m) AS INTEGER) AS n_matched,
       CAST(count(*) FILTER (WHERE NOT m) AS INTEGER) AS n_unmatched,
       coalesce(sum(CASE WHEN m THEN {_chord('b_lat', 'b_lon', 'lat', 'lon')} END), 0.0) AS total_chord_km,
       coalesce(sum(CASE WHEN m THEN {_hav('b_lat', 'b_lon', 'lat', 'lon')} END), 0.0) AS total_arc_km,
       count(*) FILTER (WHERE NOT m) = 0 AS comparable
FROM j GROUP BY set_name
"""
SET_DISTANCES_SQL = f"""
SELECT a.set_name, a.cluster_id AS from_id, b.cluster_id AS to_id,
       {_chord('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS chord_km, {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS arc_km
FROM center_sets a JOIN center_sets b ON a.set_name = b.set_name AND a.cluster_id < b.cluster_id
"""

REFERENCE_SQL = {
    "assign_nearest_chord": NEAREST_WEST5_CHORD_SQL,
    "assign_nearest_great_circle": NEAREST_WORLD12_ARC_SQL,
    "center_shift": WEST5_SHIFT_SQL,
    "total_center_shift": TOTAL_SHIFT_SQL,
    "center_set_distances": SET_DISTANCES_SQL,
}
