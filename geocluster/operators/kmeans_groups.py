"""K-means for many groups at once, with the centers kept in Spark.

Each group, such as a saved run or a day, has its own centers and stops on its own. The
centers are a table of one row per group, saved after every pass; only the number of
unfinished groups reaches the driver. A pass labels the points of unfinished groups and
averages them per cluster, combined on the map side.

Groups may also share all points, as when several starts are compared. Then the points
are stored once, and a pass copies them only for the groups that still run. Such groups are
few; with ``cubes`` (see :class:`geocluster.operators.kmeans.PointCubes`), their centers go
through the driver, and a pass copies only the points that can still change cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocluster.functions.geometry import cartesian, chord_from_vectors, vector_to_latlon
from geocluster.operators.kmeans import PointCubes, run_passes
from geocluster.operators.nearest import BROADCAST_MAX, Center, pack_centers
from geocluster.session import checkpoint_root

XYZ = ("x", "y", "z")


def nearest_id(centers: Column) -> Column:
    """Id of the center nearest to the row's x, y, z, the lowest on ties."""
    distance = lambda c: chord_from_vectors(*XYZ, *[c[a] for a in XYZ])
    return F.array_min(F.transform(centers, lambda c: F.struct(distance(c).alias("d"), c["id"].alias("id"))))["id"]


def with_all_groups(points: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Each point with ``_groups``: every group and its centers, in group order."""
    row = groups.agg(F.array_sort(F.collect_list(F.struct(group, "_centers"))).alias("_groups")).withColumn("_one", F.lit(0))
    return points.withColumn("_one", F.lit(0)).join(F.broadcast(row), "_one").drop("_one")


def label_groups(points: DataFrame, groups: DataFrame, group: str, shared: bool = False) -> DataFrame:
    """The points (with x, y, z) of all ``groups`` with ``cluster_id``, their nearest center there."""
    if shared:
        own = with_all_groups(points, groups, group).withColumn("_group", F.explode("_groups")).drop("_groups")
        own = own.withColumns({group: F.col("_group")[group], "_centers": F.col("_group._centers")}).drop("_group")
    else:
        few = (groups.agg(F.sum(F.size("_centers"))).first()[0] or 0) <= BROADCAST_MAX
        own = points.join(F.broadcast(groups.select(group, "_centers")) if few else groups.select(group, "_centers"), group)
    return own.withColumn("cluster_id", nearest_id(F.col("_centers"))).drop("_centers")


def sums_of_groups(cubes: PointCubes, points: DataFrame, groups: DataFrame, group: str, sums: list[Column]) -> DataFrame:
    """(group, cluster_id) with ``sums`` over the points of each center, all groups sharing the points."""
    rows = groups.select(group, "_centers").collect()
    sets = [[Center(*c) for c in r["_centers"]] for r in rows]
    owners = [(r[group], c.cluster_id) for r, centers in zip(rows, sets) for c in centers]
    schema = T.StructType([T.StructField("_at", T.IntegerType()), groups.schema[group], T.StructField("cluster_id", T.IntegerType())])
    owners = points.sparkSession.createDataFrame([(i, *owner) for i, owner in enumerate(owners)], schema)
    found = cubes.sums(points, *sets).groupBy(F.col("cluster_id").alias("_at")).agg(*sums)
    return found.join(F.broadcast(owners), "_at").drop("_at")


def kmeans_by_group(
    points: DataFrame, init: DataFrame, group: str, shared: bool = False, keep_ids: bool = False, tol_km: float = 0.1, cubes: PointCubes | None = None
) -> DataFrame:
    """Final centers of every group: (group, _centers, iterations), ``_centers`` being (id, lat, lon, x, y, z).

    ``points`` have lat, lon, x, y, z and, unless ``shared``, the group; ``init`` has the group,
    cluster_id, lat and lon. Distances are chords, centers mean vectors read back by their z. A
    group stops after the first pass in which its centers move ``tol_km`` or less together. Centers
    without points vanish; the others are renumbered from 0 unless ``keep_ids``. Groups
    without points keep their centers.
    """
    checkpoint_root(points.sparkSession)

    def numbered(centers: Column) -> Column:
        return centers if keep_ids else F.transform(centers, lambda c, i: c.withField("id", i.cast("int")))

    state = pack_centers(init, [group]).select(group, numbered(F.col("_centers")).alias("_centers"), F.lit(0).alias("iterations"), F.lit(False).alias("done")).checkpoint()
    if cubes:
        groups = state.select(group, "_centers").collect()
        runs = run_passes(points, [[Center(*c) for c in g["_centers"]] for g in groups], cubes, tol_km=tol_km)
        rows = [(g[group], [(c.cluster_id, c.lat, c.lon, c.x, c.y, c.z) for c in r.centers], r.passes) for g, r in zip(groups, runs)]
        return points.sparkSession.createDataFrame(rows, state.drop("done").schema)
    lat, lon = vector_to_latlon("mx", "my", "mz")
    moved = lambda old, c: chord_from_vectors(*[F.filter(old, lambda o: o["id"] == c["id"])[0][a] for a in XYZ], *[c[a] for a in XYZ])
    while not state.where("not done").isEmpty():
        running = state.where("not done")
        means = label_groups(points, running, group, shared).groupBy(group, "cluster_id").agg(*[F.avg(a).alias(f"m{a}") for a in XYZ])
        means = means.select(group, F.col("cluster_id").alias("id"), lat.alias("lat"), lon.alias("lon"))
        means = means.withColumns(dict(zip(XYZ, cartesian("lat", "lon")))).groupBy(group).agg(F.array_sort(F.collect_list(F.struct("id", "lat", "lon", *XYZ))).alias("_new"))
        shift = F.aggregate("_new", F.lit(0.0), lambda total, c: total + moved(F.col("_centers"), c))
        both = running.join(means, group, "left").withColumn("_shift", shift)  # before _centers gets its new meaning
        both = both.select(group, numbered(F.coalesce("_new", "_centers")).alias("_centers"), (F.col("iterations") + 1).alias("iterations"), F.coalesce(F.col("_shift") <= tol_km, F.lit(True)).alias("done"))
        state = state.where("done").union(both).coalesce(8).checkpoint()
    return state.drop("done")


def centers_of(groups: DataFrame, labelled: DataFrame, group: str, sums: dict[str, Column] | None = None) -> DataFrame:
    """(group, cluster_id, lat, lon, n_points, iterations) with further sums over each center's points."""
    sizes = labelled.groupBy(group, "cluster_id").agg(F.count(F.lit(1)).alias("n_points"), *[F.sum(c).alias(name) for name, c in (sums or {}).items()])
    return with_sizes(groups, sizes, group)


def with_sizes(groups: DataFrame, sizes: DataFrame, group: str) -> DataFrame:
    """One row per center with its columns of ``sizes``, which has (group, cluster_id, n_points) and may have more sums."""
    rows = groups.select(group, "iterations", F.explode("_centers").alias("c")).select(group, F.col("c.id").alias("cluster_id"), "c.lat", "c.lon", "iterations")
    further = [c for c in sizes.columns if c not in (group, "cluster_id", "n_points")]
    return rows.join(sizes, [group, "cluster_id"], "left").fillna({"n_points": 0, **dict.fromkeys(further, 0.0)})
