"""Nearest-center assignment of points, as a join without a shuffle.

A center set is small (k rows), so it is collected once and written into the
plan as literals: for small k the distances are unrolled into one
``array_min(array(struct(distance, id), ...))`` expression that stays inside
whole-stage code generation; for larger k a single folded literal array is
scanned with ``transform``. Points never move. Ties go to the lowest id
because structs compare field by field.

When every group of points has its own centers (one set per saved run, or per
candidate k), the sets are packed into one array per group and joined to the
points on the group key, broadcast when the number of centers is within a
checked bound and shuffled otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocluster.functions.geometry import (
    cartesian,
    chord_from_vectors,
    check_method,
    haversine_km,
    with_cartesian,
)
from geocluster.functions.parsing import valid_location

# Up to this many centers the distance expressions are unrolled.
UNROLL_MAX = 24
# Largest total number of centers broadcast for per-group assignment.
BROADCAST_MAX = 2_000_000


@dataclass(frozen=True)
class Center:
    cluster_id: int
    lat: float
    lon: float
    x: float
    y: float
    z: float


def collect_centers(centers: DataFrame, id_col: str = "cluster_id") -> list[Center]:
    """Collect a center set (id, lat, lon) as literals, in id order.

    Centers with a null or invalid coordinate cannot be nearest to anything and
    are left out. Their vectors are computed by Spark, so they match the
    vectors of points bit for bit. Raises if the set
    repeats an id.
    """
    x, y, z = cartesian("lat", "lon")
    rows = (
        centers.where(valid_location(F.col("lat"), F.col("lon")))
        .select(F.col(id_col).cast("int").alias("cid"), "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))
        .orderBy("cid")
        .collect()
    )
    ids = [r.cid for r in rows]
    if len(set(ids)) != len(ids):
        raise ValueError("center set repeats a cluster id")
    return [Center(r.cid, r.lat, r.lon, r.x, r.y, r.z) for r in rows]


def _distance_to(method: str, c, lat: Column, lon: Column, px: Column, py: Column, pz: Column) -> Column:
    """Distance from the point columns to center ``c`` (literal or struct column)."""
    get = (lambda n: F.lit(getattr(c, n))) if isinstance(c, Center) else (lambda n: c[n])
    if method == "chord":
        return chord_from_vectors(px, py, pz, get("x"), get("y"), get("z"))
    return haversine_km(lat, lon, get("lat"), get("lon"))


def nearest_center(
    centers: list[Center],
    method: str = "chord",
    lat: str = "lat",
    lon: str = "lon",
    xyz: tuple[str, str, str] | None = None,
) -> Column:
    """``struct(d, id)`` of the nearest literal center; null when there are none.

    ``xyz`` names precomputed vector columns of the points (for chord distance);
    without it the vector is computed inline.
    """
    check_method(method)
    if not centers:
        return F.lit(None).cast("struct<d:double,id:int>")
    plat, plon = F.col(lat), F.col(lon)
    px, py, pz = (F.col(n) for n in xyz) if xyz else cartesian(plat, plon)
    if len(centers) <= UNROLL_MAX:
        items = [
            F.struct(_distance_to(method, c, plat, plon, px, py, pz).alias("d"), F.lit(c.cluster_id).alias("id"))
            for c in centers
        ]
        return F.array_min(F.array(*items))
    table = F.array(
        *[
            F.struct(
                F.lit(c.cluster_id).alias("id"),
                F.lit(c.lat).alias("lat"),
                F.lit(c.lon).alias("lon"),
                F.lit(c.x).alias("x"),
                F.lit(c.y).alias("y"),
                F.lit(c.z).alias("z"),
            )
            for c in centers
        ]
    )
    return F.array_min(
        F.transform(
            table,
            lambda c: F.struct(_distance_to(method, c, plat, plon, px, py, pz).alias("d"), c["id"].alias("id")),
        )
    )


def _center_struct_type() -> str:
    return "array<struct<id:int,lat:double,lon:double,x:double,y:double,z:double>>"


def assign_nearest(
    points: DataFrame,
    centers: DataFrame | list[Center],
    method: str = "chord",
    id_col: str = "cluster_id",
    distance_col: str | None = "distance_km",
    xyz: tuple[str, str, str] | None = None,
) -> DataFrame:
    """Label each point with its nearest center (lowest id on ties).

    Appends ``id_col`` and, unless ``distance_col`` is None, the distance in km
    by ``method`` (``"chord"`` or ``"great_circle"``). Narrow: no shuffle.

    Up to ``UNROLL_MAX`` centers are unrolled into the generated code. Larger
    sets travel as data: one row holding the array of centers is broadcast
    and joined on a constant key, so the plan stays the same size whatever k
    is, and repeated runs with new centers reuse the compiled code.
    """
    check_method(method)
    if isinstance(centers, DataFrame):
        centers = collect_centers(centers)
    if len(centers) <= UNROLL_MAX:
        best = nearest_center(centers, method, xyz=xyz)
        out = points.withColumn("_nearest", best)
    else:
        table = points.sparkSession.createDataFrame(
            [(0, [(c.cluster_id, c.lat, c.lon, c.x, c.y, c.z) for c in centers])],
            f"_one int, _centers {_center_struct_type()}",
        )
        out = (
            points.withColumn("_one", F.lit(0))
            .join(F.broadcast(table), "_one")
            .withColumn("_nearest", nearest_in_array("_centers", method, xyz=xyz))
            .drop("_one", "_centers")
        )
    out = out.withColumn(id_col, F.col("_nearest.id"))
    if distance_col:
        out = out.withColumn(distance_col, F.col("_nearest.d"))
    return out.drop("_nearest")


def pack_centers(centers: DataFrame, group_cols: list[str], id_col: str = "cluster_id") -> DataFrame:
    """One row per group with ``_centers``, the group's valid centers as an array."""
    cx = with_cartesian(centers.where(valid_location(F.col("lat"), F.col("lon"))))
    item = F.struct(
        F.col(id_col).cast("int").alias("id"),
        "lat",
        "lon",
        "x",
        "y",
        "z",
    )
    return cx.groupBy(*group_cols).agg(F.array_sort(F.collect_list(item)).alias("_centers"))


def nearest_in_array(array_col: str, method: str, lat: str = "lat", lon: str = "lon", xyz=None) -> Column:
    """``struct(d, id)`` of the nearest center in an array column of centers."""
    check_method(method)
    plat, plon = F.col(lat), F.col(lon)
    px, py, pz = (F.col(n) for n in xyz) if xyz else cartesian(plat, plon)
    return F.array_min(
        F.transform(
            F.col(array_col),
            lambda c: F.struct(_distance_to(method, c, plat, plon, px, py, pz).alias("d"), c["id"].alias("id")),
        )
    )


def assign_nearest_by_group(
    points: DataFrame,
    centers: DataFrame,
    group_cols: list[str],
    method: str = "chord",
    id_col: str = "cluster_id",
    distance_col: str | None = "distance_km",
    n_centers: int | None = None,
    xyz: tuple[str, str, str] | None = None,
    keep_centers: bool = False,
) -> DataFrame:
    """Label each point with the nearest center of its own group.

    Points whose group has no valid center are dropped (inner join). The
    packed center arrays are broadcast when the total number of centers is
    at most ``BROADCAST_MAX`` (counted unless ``n_centers`` is given).
    """
    check_method(method)
    packed = pack_centers(centers, group_cols)
    if n_centers is None:
        n_centers = centers.count()
    if n_centers <= BROADCAST_MAX:
        packed = F.broadcast(packed)
    out = points.join(packed, group_cols, "inner")
    out = out.withColumn("_nearest", nearest_in_array("_centers", method, xyz=xyz))
    out = out.withColumn(id_col, F.col("_nearest.id"))
    if distance_col:
        out = out.withColumn(distance_col, F.col("_nearest.d"))
    out = out.drop("_nearest")
    return out if keep_centers else out.drop("_centers")

