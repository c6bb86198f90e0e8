"""Regions of densely packed points on the Earth, of any shape and number.

A core point has at least ``min_points`` points within ``radius_km`` (chord
distance, itself and its copies included). Core points within that distance of
each other belong to one region, link by link; other points count in each region
that has a core point near them.

Space is cut into cubes so small that all points of a cube are neighbours. A cube
with ``min_points`` points or more is crowded: its points are all core and all in one
region, so they are never compared with each other. Only the few points of the
other cubes look at their surroundings point by point. Whether two crowded cubes
touch is decided by boxes around ever smaller parts of them, until a pair of boxes
lies within the radius or all are too far apart; points are compared only where
few are left.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocluster.functions.geometry import EARTH_RADIUS_KM, cartesian, chord_from_vectors, with_cartesian
from geocluster.operators.components import connected_components
from geocluster.session import checkpoint_root

#: A cube's three coordinates take 21 bits each in its number.
BITS = 21
#: Boxes are split until comparing their points takes at most this many comparisons a point.
PAIRS_PER_POINT = 16


def _cube_number(x: Column, y: Column, z: Column) -> Column:
    half, span = F.lit(1 << (BITS - 1)), F.lit(1 << BITS)
    return ((x + half) * span + (y + half)) * span + (z + half)


def _part(side: float, level: int) -> Column:
    """The part of space that a spot lies in when cubes are halved ``level`` times on each axis."""
    return F.struct(*[F.floor(F.col(a) * (2.0**level / side)).alias(a) for a in "xyz"])


def _boxes(spots: DataFrame, part: Column, above: Column) -> DataFrame:
    """The box around the spots of each part of each cube; ``above`` is the larger part it belongs to."""
    ends = [f(a).alias(f"{a}{end}") for a in "xyz" for f, end in ((F.min, 0), (F.max, 1))]
    rows = spots.groupBy("cube", part.alias("part"), above.alias("above")).agg(F.count("*").alias("spots"), *ends)
    return rows.select("cube", "above", F.struct("part", "spots", *[f"{a}{end}" for a in "xyz" for end in (0, 1)]).alias("box"))


def _least_and_greatest(a: str, b: str) -> tuple[Column, Column]:
    """Bounds of the distance between a point of box ``a`` and one of box ``b``; equal for single points."""
    gaps, spans = [], []
    for axis in "xyz":
        a0, a1, b0, b1 = (F.col(f"{box}.{axis}{end}") for box in (a, b) for end in (0, 1))
        gaps.append(F.greatest(a0 - b1, b0 - a1, F.lit(0.0)))
        spans.append(F.greatest(a1 - b0, b1 - a0))
    return tuple(F.sqrt(d[0] * d[0] + d[1] * d[1] + d[2] * d[2]) for d in (gaps, spans))


def _touching_cubes(spots: DataFrame, side: float, radius: float) -> DataFrame:
    """(a, b) for cubes that hold two spots within the radius of each other."""
    n_spots = spots.count()
    cubes = _boxes(spots, _part(side, 0), F.lit(0))
    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)]  # each pair from one side
    ahead = F.explode(F.array(*[F.col("cube") + ((x << 2 * BITS) + (y << BITS) + z) for x, y, z in steps]))
    pairs = cubes.select(F.col("cube").alias("a"), F.col("box").alias("one"), ahead.alias("b"))
    pairs = pairs.join(cubes.select(F.col("cube").alias("b"), F.col("box").alias("two")), "b")
    least, greatest = _least_and_greatest("one", "two")
    found, level = None, 0
    while True:
        pairs = pairs.where(least <= radius).withColumn("linked", greatest <= radius).checkpoint()
        linked = pairs.where("linked").select("a", "b").distinct()
        found = linked if found is None else found.union(linked)
        pairs = pairs.join(linked, ["a", "b"], "left_anti")
        work = pairs.agg(F.sum(F.col("one.spots").cast("double") * F.col("two.spots"))).first()[0]
        if not work:
            return found
        alone = work <= PAIRS_PER_POINT * n_spots or level == BITS
        part = F.struct(*"xyz") if alone else _part(side, level + 1)
        open_cubes = pairs.select(F.explode(F.array("a", "b")).alias("cube")).distinct()
        boxes = _boxes(spots.join(open_cubes, "cube", "left_semi"), part, _part(side, level))
        pairs = pairs.select("a", "b", F.col("one.part").alias("part_a"), F.col("two.part").alias("part_b"))
        for c, name in (("a", "one"), ("b", "two")):
            pairs = pairs.join(boxes.select(F.col("cube").alias(c), F.col("above").alias(f"part_{c}"), F.col("box").alias(name)), [c, f"part_{c}"])
        level += 1


def _surroundings(spots: DataFrame, side: float, radius: float, min_points: int) -> DataFrame:
    """What lies within the radius of each spot outside crowded cubes, its own place included.

    (lat, lon, n, cube, other, lat_q, lon_q, near): ``near`` points of cube ``other``; spots outside crowded
    cubes are told apart by lat_q and lon_q, those of a crowded one are counted together.
    """
    scale = F.lit(1.0 / side)
    touched = {a: F.sequence(F.floor((F.col(a) - radius) * scale), F.floor((F.col(a) + radius) * scale)) for a in "xyz"}
    asks = spots.where(F.col("in_cube") < min_points).select("lat", "lon", "n", "cube", *"xyz", *[c.alias(f"c{a}") for a, c in touched.items()])
    for a in "xyz":
        asks = asks.withColumn(f"c{a}", F.explode(f"c{a}"))
    # Only cubes that the surface passes through hold points.
    lows, highs = [], []
    for a in "xyz":
        low, high = F.col(f"c{a}") * side, (F.col(f"c{a}") + 1) * side
        lows.append(F.greatest(low, -high, F.lit(0.0)))
        highs.append(F.greatest(F.abs(low), F.abs(high)))
    inner, outer = (F.sqrt(d[0] * d[0] + d[1] * d[1] + d[2] * d[2]) for d in (lows, highs))
    asks = asks.where((inner <= EARTH_RADIUS_KM + 1e-3) & (outer >= EARTH_RADIUS_KM - 1e-3))
    asks = asks.withColumn("other", _cube_number(F.col("cx"), F.col("cy"), F.col("cz"))).drop("cx", "cy", "cz")
    single = F.col("in_cube") < min_points
    around = spots.select(
        F.col("cube").alias("other"), *[F.col(a).alias(f"{a}_q") for a in "xyz"], F.col("n").alias("n_q"), *[F.when(single, F.col(c)).alias(f"{c}_q") for c in ("lat", "lon")]
    )
    met = asks.join(around, "other").where(chord_from_vectors("x", "y", "z", "x_q", "y_q", "z_q") <= radius)
    return met.groupBy("lat", "lon", "n", "cube", "other", "lat_q", "lon_q").agg(F.sum("n_q").alias("near"))


def dense_regions(points: DataFrame, radius_km: float = 10.0, min_points: int = 5) -> tuple[DataFrame, DataFrame]:
    """The regions of ``points`` (columns lat and lon, in range), and the points with their regions.

    Regions are (seed_lat, seed_lon, n_core, n_points): the core point of least latitude,
    then longitude; the region's core points; and all points near any of them. The second
    table repeats the columns of ``points`` and adds seed_lat, seed_lon and is_core: one row
    for each region that a point counts in, nulls and false where it is near none.
    """
    if not 0.05 <= radius_km <= EARTH_RADIUS_KM:
        raise ValueError("the radius must be between 50 m and the Earth's radius")
    checkpoint_root(points.sparkSession)
    side = radius_km / 3**0.5 * (1 - 1e-9)
    spots = with_cartesian(points.groupBy("lat", "lon").agg(F.count("*").alias("n")))
    spots = spots.withColumn("cube", _cube_number(*[F.floor(F.col(a) * (1.0 / side)) for a in "xyz"]))
    spots = spots.join(spots.groupBy("cube").agg(F.sum("n").alias("in_cube")), "cube").checkpoint()
    crowded = spots.where(F.col("in_cube") >= min_points)

    around = _surroundings(spots, side, radius_km, min_points).checkpoint()
    core = around.groupBy("lat", "lon", "n", "cube").agg(F.sum("near").alias("near")).where(F.col("near") >= min_points).drop("near").checkpoint()
    known = core.select(F.col("lat").alias("lat_q"), F.col("lon").alias("lon_q"), F.lit(True).alias("core_q"))
    contacts = around.join(known, ["lat_q", "lon_q"], "left").where("lat_q is null or core_q")
    contacts = contacts.join(core.select("lat", "lon", F.lit(True).alias("core")), ["lat", "lon"], "left")
    contacts = contacts.select("lat", "lon", "n", "cube", "other", F.coalesce("core", F.lit(False)).alias("core")).checkpoint()

    links = contacts.where("core and cube <> other").select("cube", "other").union(_touching_cubes(crowded, side, radius_km))
    region = connected_components(links).select(F.col("node").alias("cube"), F.col("component").alias("region"))
    cores = crowded.select("lat", "lon", "n", "cube").union(core.select("lat", "lon", "n", "cube"))
    cores = cores.groupBy("cube").agg(F.min(F.struct("lat", "lon")).alias("seed"), F.sum("n").alias("n"))
    cores = cores.join(region, "cube", "left").withColumn("region", F.coalesce("region", "cube")).checkpoint()
    regions = cores.groupBy("region").agg(F.min("seed").alias("seed"), F.sum("n").alias("n_core"))
    cores = cores.join(regions.select("region", F.col("seed").alias("region_seed")), "region").select("cube", "region_seed").checkpoint()

    edge = contacts.where("not core").select("lat", "lon", "n", F.col("other").alias("cube")).join(cores, "cube").select("lat", "lon", "n", "region_seed").distinct().checkpoint()
    beside = edge.groupBy(F.col("region_seed").alias("seed")).agg(F.sum("n").alias("beside"))
    regions = regions.join(beside, "seed", "left").select(
        F.col("seed.lat").alias("seed_lat"), F.col("seed.lon").alias("seed_lon"), "n_core", (F.col("n_core") + F.coalesce("beside", F.lit(0))).alias("n_points")
    )

    # Most points find their region by their cube; only those outside crowded cubes by their place.
    by_cube = cores.join(crowded.select("cube").distinct(), "cube", "left_semi").select(F.col("cube").alias("_cube"), F.col("region_seed").alias("_of_cube"))
    alone = core.join(cores, "cube").select("lat", "lon", F.col("region_seed").alias("_of_place"), F.lit(True).alias("_core"))
    alone = alone.union(edge.select("lat", "lon", "region_seed", F.lit(False)))
    cube = _cube_number(*[F.floor(c * (1.0 / side)) for c in cartesian("lat", "lon")])
    labelled = points.withColumn("_cube", cube).join(by_cube, "_cube", "left").join(alone, ["lat", "lon"], "left")
    seed = F.coalesce("_of_cube", "_of_place")
    is_core = F.col("_of_cube").isNotNull() | F.coalesce("_core", F.lit(False))
    return regions, labelled.select(*points.columns, seed["lat"].alias("seed_lat"), seed["lon"].alias("seed_lon"), is_core.alias("is_core"))
