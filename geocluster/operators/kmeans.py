"""K-means on the sphere with DataFrames.

A pass assigns every point to its nearest center (chord or great-circle
distance, lowest id on ties), then replaces each center by its members' mean
3-D vector read back to latitude and longitude. Centers that receive no
points vanish and the survivors are renumbered 0.. in their old order. Passes
repeat until the summed move of the centers is at most ``tol_km``.

Execution model: the points, with their vectors, are persisted once. Each pass
is a single aggregate query (one action) built from the persisted points and
the current centers as literals, so the plan does not grow with the number of
passes and only k rows reach the driver. The per-cluster sums are
combined on the map side, so a cluster holding most of the points costs no
more than a small one.

Several runs that advance together are in :mod:`geocluster.operators.kmeans_groups`.

For many points, cubes of space that lie within one cluster are counted as a
whole, and only the points of other cubes are compared with centers (see
``PointCubes``). Once centers move little, passes read only the points that can still change
cluster (see ``UnsettledPoints``). The result is the same as comparing every point with every center.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from geocluster.session import checkpoint_root, spread
from geocluster.functions.geometry import (
    CENTROIDS,
    EARTH_RADIUS_KM,
    cartesian,
    check_method,
    haversine_km,
    chord_from_vectors,
    vector_to_latlon,
    with_cartesian,
)
from geocluster.functions.parsing import valid_location
from geocluster.operators.nearest import (
    Center,
    assign_nearest,
)

# Rows sampled per requested center before falling back to a larger sample.
SAMPLE_TARGET = 20_000


def _md5_order(seed: int, key: Column) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def sample_distinct(
    df: DataFrame,
    key: Column,
    k: int,
    seed: int = 1,
    columns: Sequence[str] = ("lat", "lon"),
    n_rows: int | None = None,
) -> list[Row]:
    """The ``k`` distinct keys with the smallest ``md5("<seed>:" || key)``, in that order.

    Rows sharing a key count once. Repeatable and independent of partitioning.
    To avoid a full distinct over all rows, only rows whose hash falls below a
    threshold are deduplicated and sorted; the threshold starts so that about
    ``SAMPLE_TARGET`` rows pass, and grows until at least k distinct keys pass.
    Since every key above the threshold hashes higher than every key below it,
    the answer is exact.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if n_rows is None:
        n_rows = df.count()
    frac = 1.0 if n_rows <= SAMPLE_TARGET else max(SAMPLE_TARGET * max(k, 1) / n_rows, 1e-9)
    frac = min(frac, 1.0)
    base = df.select(_md5_order(seed, key).alias("_h"), key.alias("_key"), *columns)
    while True:
        cand = base
        if frac < 1.0:
            threshold = f"{min(int(frac * 16**8), 16**8 - 1):08x}"
            cand = cand.where(F.substring("_h", 1, 8) < F.lit(threshold))
        rows = cand.dropDuplicates(["_key"]).orderBy("_h", "_key").limit(k).collect()
        if len(rows) >= k or frac >= 1.0:
            return rows
        frac = min(1.0, frac * 64)


def location_key(lat: str = "lat", lon: str = "lon") -> Column:
    """Text key of a location; adding 0.0 makes -0.0 and 0.0 the same location."""
    def text(c: str) -> Column:
        return (F.col(c) + F.lit(0.0)).cast("string")

    return F.concat(text(lat), F.lit(","), text(lon))


def sample_locations(points: DataFrame, k: int, seed: int = 1, n_rows: int | None = None) -> list[Row]:
    """``k`` distinct point locations, drawn repeatably by seed (all, if fewer)."""
    return sample_distinct(points, location_key(), k, seed, ("lat", "lon"), n_rows)


def sort_centers(centers: DataFrame, id_col: str = "cluster_id") -> DataFrame:
    """Centers in ascending id order."""
    return centers.orderBy(id_col)


@dataclass
class KMeansResult:
    """Outcome of a k-means run.

    ``centers`` holds one row per final center (cluster_id,
    lat, lon, n_points, iterations, converged); ``assignments`` is the input
    labelled with its nearest final center (lazy). ``iterations``,
    ``shift_km`` and ``converged`` hold the run's figures under the empty tuple.
    """

    centers: DataFrame
    assignments: DataFrame
    iterations: dict = field(default_factory=dict)
    shift_km: dict = field(default_factory=dict)
    converged: dict = field(default_factory=dict)

    @property
    def n_iterations(self) -> int:
        return max(self.iterations.values()) if self.iterations else 0


def _move_km(method: str, a: Center, b: Center) -> float:
    if method == "chord":
        return math.sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2)
    p1, p2 = math.radians(a.lat), math.radians(b.lat)
    s1 = math.sin((p2 - p1) / 2)
    s2 = math.sin((math.radians(b.lon) - math.radians(a.lon)) / 2)
    h = min(max(s1 * s1 + math.cos(p1) * math.cos(p2) * s2 * s2, 0.0), 1.0)
    return 2 * EARTH_RADIUS_KM * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def _double_array(values) -> Column:
    """A literal ARRAY<DOUBLE>, built by one SQL expression; ``repr`` round-trips doubles."""
    return F.expr("array(" + ",".join(f"{v!r}D" for v in values) + ")")


def nearest_position(method: str, first: Column, second: Column, third: Column | None = None) -> Column:
    """0-based position of the nearest center, given its coordinates as parallel arrays.

    ``first, second, third`` are the centers' x, y, z arrays (chord) or their
    lat, lon arrays (great circle). The distances form one array of doubles;
    ``array_position`` of its minimum is the first, so the lowest id wins ties.
    """
    if method == "chord":
        px, py, pz = F.col("x"), F.col("y"), F.col("z")

        def d(x, i):
            dx, dy, dz = px - x, py - F.get(second, i), pz - F.get(third, i)
            return F.sqrt(dx * dx + dy * dy + dz * dz)
    else:

        def d(la, i):
            return haversine_km(F.col("lat"), F.col("lon"), la, F.get(second, i))

    dist = F.transform(first, d)
    return (F.array_position(dist, F.array_min(dist)) - 1).cast("int")


def _coordinates(method: str, centers: list[Center]) -> dict[str, Column]:
    """The centers' coordinates as literal arrays: x, y, z for chords, else lat, lon."""
    names = ("x", "y", "z") if method == "chord" else ("lat", "lon")
    arrays = [[getattr(c, n) for c in centers] for n in names]
    return {f"_c{i + 1}": _double_array(v) for i, v in enumerate([*arrays, [0.0]][:3])}


#: Sums of points that do not depend on their order: a count and, per axis, whole km and parts of one.
SUMS = ["n", *[f"{a}_{unit}" for a in "xyz" for unit in ("km", "part")]]
PARTS_PER_KM = 2.0**30


def as_sums() -> list[Column]:
    """A point's x, y, z as the integers named by ``SUMS``."""
    out = [F.lit(1).cast("bigint")]
    for a in "xyz":
        out += [F.floor(a), F.floor((F.col(a) - F.floor(a)) * PARTS_PER_KM + 0.5)]
    return [c.alias(name) for name, c in zip(SUMS, out)]


def mean_vector() -> list[Column]:
    """The mean x, y, z of aggregated ``SUMS``, as mx, my, mz."""
    return [((F.sum(f"{a}_km") + F.sum(f"{a}_part") / PARTS_PER_KM) / F.sum("n")).alias(f"m{a}") for a in "xyz"]


class _Assigner:
    """Nearest-center labelling for every pass of one run.

    The labelling expression has the same shape every pass, so Spark reuses
    its compiled code. The centers are literal arrays folded into the plan
    (complex literals are referenced, not spelled out in the generated code).
    Center ids are their positions, 0..k-1, in every pass.
    """

    def __init__(self, method):
        self.method = method
        self.nearest = nearest_position(method, F.col("_c1"), F.col("_c2"), F.col("_c3"))

    def label(self, points: DataFrame, centers: list[Center]) -> DataFrame:
        """``points`` with ``cluster_id``, the nearest center."""
        out = points.withColumns(_coordinates(self.method, centers))
        return out.withColumn("cluster_id", self.nearest).drop("_c1", "_c2", "_c3")

    def sums(self, points: DataFrame, centers: list[Center]) -> DataFrame:
        """(cluster_id, ``SUMS``): rows that add up to the sums of each center's points."""
        return self.label(points, centers).select("cluster_id", *as_sums())


# Passes go by cubes of space when points times centers reaches this much work.
PRUNE_MIN_WORK = 5_000_000
# Pairs of cubes and centers that a pass may compare, and the sides of cubes (km) to choose from.
CUBE_WORK = 20_000_000
CUBE_SIDES = [2.0**i for i in range(8)]
# Points by which the side is chosen: a cube should hold 16 of them or more on average.
CUBE_TRIAL = 1_000_000
# Points that can change cluster are kept apart for as long as no center moves this many times as far as in the last
# pass, if their cubes hold at most this share of all points.
REACH, MOST_UNSETTLED = 5, 0.5


def cube_id(side: float) -> Column:
    """Number of the cube of 3-D space that holds x, y, z."""
    gx, gy, gz = (F.floor(F.col(a) / side) + 8192 for a in "xyz")
    return (gx * 16384 + gy) * 16384 + gz


def point_cubes(points: DataFrame, method: str, n_points: int, n_centers: int) -> PointCubes | None:
    """The cubes for k-means passes over ``points``; None where comparing all with all is less work."""
    return PointCubes(points, method, n_points, n_centers) if n_points * n_centers >= PRUNE_MIN_WORK else None


class PointCubes:
    """Exact k-means passes that compare only the points near a border between clusters.

    The points are summed once per cube of space, with the box they fill. In a pass, a center
    stays a candidate of a cube unless every corner of the box is nearer to the center that is
    nearest to the box's middle. A cube with one candidate joins that cluster
    by its sums. Only the points of other cubes are read, and each is compared with its cube's
    candidates in ascending id order, so the lowest id still wins ties. Great-circle distance grows
    with chord, so the candidates are the same; a small slack covers rounding.

    Cubes are as small as the work of comparing them allows, which does not grow with the points.
    """

    def __init__(self, points: DataFrame, method: str, n_points: int, n_centers: int):
        checkpoint_root(points.sparkSession)
        self.method = method
        # The side changes only the speed, so some of the points are enough to choose it.
        tried = min(n_points, CUBE_TRIAL)
        most = min(CUBE_WORK // n_centers, tried // 16)
        trial = points.sample(tried / n_points, seed=1) if tried < n_points else points
        counts = trial.agg(*[F.approx_count_distinct(cube_id(side)) for side in CUBE_SIDES]).first()
        self.side = next((side for side, n in zip(CUBE_SIDES, counts) if n <= most), CUBE_SIDES[-1])
        self.few = counts[CUBE_SIDES.index(self.side)] * n_centers <= 2 * CUBE_WORK
        box = [f(a).alias(f"{name}_{a}") for name, f in (("low", F.min), ("high", F.max), ("mean", F.avg)) for a in "xyz"]
        spread_km2 = sum(F.var_pop(a) for a in "xyz") * F.count("*")
        sums = [F.sum(name).alias(name) for name in SUMS]
        numbered = points.select("x", "y", "z", cube_id(self.side).alias("_cube"), *as_sums())
        self.cubes = numbered.groupBy("_cube").agg(*box, spread_km2.alias("spread"), *sums).checkpoint()
        cand = F.col("_cand")
        if method == "chord":
            d = lambda i: chord_from_vectors("x", "y", "z", *[F.get(F.col(c), i) for c in ("_c1", "_c2", "_c3")])
        else:
            d = lambda i: haversine_km(F.col("lat"), F.col("lon"), F.get(F.col("_c1"), i), F.get(F.col("_c2"), i))
        self.distances = F.transform(cand, d)
        self.nearest = F.get(cand, F.array_position("_distances", F.array_min("_distances")) - 1)

    def _candidates(self, sets: list[list[Center]], reach: list[float] | None = None) -> DataFrame:
        """Each cube, once per set, with ``_cand``: positions in the joined sets of the centers that can be nearest in it.

        With ``reach``, also those that can become nearest while no center of the set moves farther than that (km).
        ``cost_km2`` is the sum of squared chords from the cube's points to the first of them.
        """
        import numpy as np
        import pyarrow as pa

        every = [np.array([(c.x, c.y, c.z) for c in centers]) for centers in sets]
        starts = np.cumsum([0, *map(len, every)])
        reach = reach or [0.0] * len(sets)

        def run(batches):
            for batch in batches:
                for at, start, move in zip(every, starts, reach):
                    rows = max(1, 200_000 // len(at))  # cubes compared at once
                    for part in (batch.slice(i, rows) for i in range(0, len(batch), rows)):
                        low, high, mean = (np.stack([part[f"{name}_{a}"].to_numpy() for a in "xyz"]) for name in ("low", "high", "mean"))
                        middle = (low + high) / 2
                        squares = sum((middle[a][:, None] - at[:, a]) ** 2 for a in range(3))
                        near = at[squares.argmin(1)]
                        lead = 0.0  # by how much the squared distance of ``near`` is less, at the corner that favours the other most
                        for a in range(3):
                            apart = at[:, a] - near[:, a, None]
                            corner = np.where(apart > 0, high[a][:, None], low[a][:, None])
                            lead = lead + apart * (at[:, a] + near[:, a, None] - 2 * corner)
                        # Distances differ by the difference of their squares over their sum, and by 2 * move less once centers moved.
                        farthest = np.sqrt(squares) + np.sqrt(squares.min(1))[:, None] + np.sqrt(((high - low) ** 2).sum(0))[:, None] if move else 0.0
                        cube, center = np.nonzero(lead <= 1e-5 + 2 * move * farthest)
                        ends = np.searchsorted(cube, np.arange(len(part) + 1))
                        cost = part["spread"].to_numpy() + part["n"].to_numpy() * ((mean.T - at[center[ends[:-1]]]) ** 2).sum(1)
                        cand = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array((center + start).astype(np.int32)))
                        yield pa.RecordBatch.from_arrays([part["_cube"], cand, *[part[c] for c in SUMS], pa.array(cost)], names=["_cube", "_cand", *SUMS, "cost_km2"])

        return self.cubes.mapInArrow(run, "_cube bigint, _cand array<int>, " + ", ".join(f"{c} bigint" for c in SUMS) + ", cost_km2 double")

    def _nearest(self, points: DataFrame, candidates: DataFrame, centers: list[Center], keep: bool = False) -> DataFrame:
        """``points`` with ``cluster_id`` and ``_distances``, for each row of ``candidates`` of their cube; ``_cand`` stays with ``keep``."""
        candidates = candidates.select("_cube", "_cand")
        out = points.withColumn("_cube", cube_id(self.side)).join(F.broadcast(candidates) if self.few else candidates, "_cube")
        out = out.withColumns(_coordinates(self.method, centers)).withColumn("_distances", self.distances)
        return out.withColumn("cluster_id", self.nearest).drop("_cube", "_c1", "_c2", "_c3", *([] if keep else ["_cand"]))

    def label(self, points: DataFrame, centers: list[Center]) -> DataFrame:
        """``points`` with ``cluster_id``, the nearest center."""
        return self._nearest(points, self._candidates([centers]), centers).drop("_distances")

    def sums(self, points: DataFrame, *sets: list[Center]) -> DataFrame:
        """(cluster_id, ``SUMS``, cost_km2): rows that add up to the sums of each center's points.

        Each set of centers labels all points; ``cluster_id`` is a center's position in the joined
        sets. ``cost_km2`` is the sum of squared distances, for chords only.
        """
        cubes = self._candidates(list(sets))
        whole = cubes.where(F.size("_cand") == 1).select(F.col("_cand")[0].alias("cluster_id"), *SUMS, "cost_km2")
        near_border = self._nearest(points, cubes.where(F.size("_cand") > 1), [c for centers in sets for c in centers])
        return whole.union(near_border.select("cluster_id", *as_sums(), F.pow(F.array_min("_distances"), 2)))

    def unsettled(self, points: DataFrame, sets: list[list[Center]], reach: list[float]) -> UnsettledPoints | None:
        """The points whose nearest center can change while no center moves farther than its set's ``reach``; None if they are many."""
        cubes = self._candidates(sets, reach)
        shared = F.size("_cand") > 1
        share = cubes.agg(F.sum(F.when(shared, F.col("n")).otherwise(0)) / F.sum("n")).first()[0]
        if share > MOST_UNSETTLED:
            return None
        slack = _double_array([2 * r + 0.001 for centers, r in zip(sets, reach) for _ in centers])
        near = self._nearest(points.select("lat", "lon", "x", "y", "z"), cubes.where(shared), [c for centers in sets for c in centers], keep=True)
        most = F.array_min("_distances") + F.get(slack, F.col("_cand")[0])
        near = near.withColumn("_most", most).withColumn("_cand", F.filter("_cand", lambda c, i: F.get("_distances", i) <= F.col("_most")))
        return UnsettledPoints(self, near.where(F.size("_cand") > 1).select("lat", "lon", "x", "y", "z", "_cand"), sets, reach)


class UnsettledPoints:
    """The few points that passes still have to read once centers move little.

    All other points keep their nearest center until some center is farther than ``reach`` from
    where it was, so their sums stay as they are.
    """

    def __init__(self, cubes: PointCubes, points: DataFrame, sets: list[list[Center]], reach: list[float]):
        self.cubes, self.sets, self.reach = cubes, sets, reach
        self.points = points.persist(StorageLevel.MEMORY_AND_DISK)
        self.settled = None

    def settle(self, totals: dict[int, list[int]]) -> None:
        """Take the sums of all points by center, as they are for the centers given at first."""
        own = {r[0]: r[1:] for r in self._own(self.sets).groupBy("cluster_id").agg(*[F.sum(c) for c in SUMS]).collect()}
        rows = [(i, *[a - b for a, b in zip(total, own.get(i, [0] * len(SUMS)))]) for i, total in totals.items()]
        self.settled = self.points.sparkSession.createDataFrame([r for r in rows if r[1]], "cluster_id int, " + ", ".join(f"{c} bigint" for c in SUMS)).coalesce(1)

    def hold_for(self, sets: list[list[Center]]) -> bool:
        """Whether no center vanished or moved too far."""
        if list(map(len, sets)) != list(map(len, self.sets)):
            return False
        return all(_move_km(self.cubes.method, a, b) <= r for old, new, r in zip(self.sets, sets, self.reach) for a, b in zip(old, new))

    def _own(self, sets: list[list[Center]]) -> DataFrame:
        out = self.points.withColumns(_coordinates(self.cubes.method, [c for centers in sets for c in centers]))
        return out.withColumn("_distances", self.cubes.distances).select(self.cubes.nearest.alias("cluster_id"), *as_sums())

    def sums(self, sets: list[list[Center]]) -> DataFrame:
        """(cluster_id, ``SUMS``) as :meth:`PointCubes.sums` has them."""
        return self._own(sets).union(self.settled)


@dataclass
class Run:
    """Centers of a k-means run, its passes so far and the summed move of the last one."""

    centers: list[Center]
    passes: int = 0
    moved_km: float = math.inf


def run_passes(points: DataFrame, starts: list[list[Center]], assigner, centroid: str = "mean_z", tol_km: float = 0.1, max_iter: int | None = None) -> list[Run]:
    """Runs over the same ``points`` from several sets of centers, each until it moves ``tol_km`` or less or made ``max_iter`` passes.

    ``assigner`` is a :class:`PointCubes`; for a single run, it may be one that compares all points with all centers.
    """
    lat, lon = vector_to_latlon("mx", "my", "mz", centroid)
    vector = [c.alias(a) for a, c in zip("xyz", cartesian(lat, lon))]
    runs, unsettled, covered = [Run(centers) for centers in starts], None, []
    try:
        while running := [r for r in runs if r.moved_km > tol_km and (max_iter is None or r.passes < max_iter)]:
            if unsettled and not unsettled.hold_for([r.centers for r in covered]):
                unsettled.points.unpersist()
                unsettled = None
            every = unsettled is None
            covered = running if every else covered
            sets = [r.centers for r in covered]
            rows = assigner.sums(points, *sets) if every else unsettled.sums(sets)
            sums = rows.groupBy("cluster_id").agg(*[F.sum(c).alias(c) for c in SUMS], *mean_vector())
            found = {r.cluster_id: r for r in sums.select("cluster_id", *SUMS, lat.alias("lat"), lon.alias("lon"), *vector).collect()}
            start, reach = 0, []
            for run, old in zip(covered, sets):
                both = [(c, found[start + i]) for i, c in enumerate(old) if start + i in found]
                start += len(old)
                if not any(run is r for r in running):
                    continue
                new = [Center(i, r.lat, r.lon, r.x, r.y, r.z) for i, (_, r) in enumerate(both)]
                moves = [_move_km(assigner.method, c, n) for (c, _), n in zip(both, new)]
                run.centers, run.passes, run.moved_km = new, run.passes + 1, sum(moves)
                reach.append(REACH * max(moves))
            if every and isinstance(assigner, PointCubes) and any(r.moved_km > tol_km for r in running):
                unsettled = assigner.unsettled(points, sets, reach)
                if unsettled:
                    unsettled.settle({i: [r[c] for c in SUMS] for i, r in found.items()})
        return runs
    finally:
        if unsettled:
            unsettled.points.unpersist()


def kmeans(
    points: DataFrame,
    k: int | None = None,
    *,
    method: str = "chord",
    centroid: str = "mean_z",
    tol_km: float = 0.1,
    max_iter: int | None = None,
    seed: int = 1,
    init: DataFrame | None = None,
    persist: bool = True,
    id_col: str | None = None,
) -> KMeansResult:
    """Cluster ``points`` (columns lat, lon, plus any others) with k-means.

    Start from ``init`` (columns cluster_id, lat, lon; taken in
    cluster_id order and renumbered 0..) or, when ``init`` is
    None, from ``k`` points drawn with ``seed``: the k distinct locations with
    the smallest ``md5("<seed>:<lat>,<lon>")``, or, with ``id_col``, the k
    distinct ids with the smallest ``md5("<seed>:<id>")``. Stops after the first pass whose summed move (by ``method``) is at most
    ``tol_km``, or after ``max_iter`` passes if that is given (``converged`` then false). At
    least one pass is made. Labels in ``assignments`` and ``n_points`` refer
    to the returned centers.
    """
    check_method(method)
    if centroid not in CENTROIDS:
        raise ValueError(f"unknown centroid rule {centroid!r}; expected one of {CENTROIDS}")
    if init is None and (k is None or k < 1):
        raise ValueError("k must be at least 1")
    if max_iter is not None and max_iter < 1:
        raise ValueError("max_iter must be at least 1")

    spark = points.sparkSession
    pts = points if "x" in points.columns else with_cartesian(points)
    if persist:
        used = dict.fromkeys(["lat", "lon", "x", "y", "z", *([id_col] if id_col else [])])
        pts = spread(pts.select(*used)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_rows = pts.count()
        if n_rows == 0:
            raise ValueError("no points to cluster")
        if init is None:
            if id_col is None:
                rows = sample_locations(pts, k, seed, n_rows)
            else:
                rows = sample_distinct(pts, F.col(id_col).cast("string"), k, seed, ("lat", "lon"), n_rows)
            init = spark.createDataFrame(
                [(i, r.lat, r.lon) for i, r in enumerate(rows)], "cluster_id int, lat double, lon double"
            )
        first = init.where(valid_location(F.col("lat"), F.col("lon"))).select("cluster_id", "lat", "lon", *[c.alias(a) for a, c in zip("xyz", cartesian("lat", "lon"))])
        current = [Center(i, r.lat, r.lon, r.x, r.y, r.z) for i, r in enumerate(first.orderBy("cluster_id").collect())]
        if not current:
            raise ValueError("no initial centers")
        assigner = point_cubes(pts, method, n_rows, len(current)) or _Assigner(method)
        run = run_passes(pts, [current], assigner, centroid, tol_km, max_iter)[0]
        current, passes, moved = run.centers, run.passes, run.moved_km
        converged = moved <= tol_km

        sizes = {r.cluster_id: r.n for r in assigner.sums(pts, current).groupBy("cluster_id").agg(F.sum("n").alias("n")).collect()}
        rows = [(c.cluster_id, c.lat, c.lon, sizes.get(c.cluster_id, 0), passes, converged) for c in current]
        centers = spark.createDataFrame(rows, "cluster_id int, lat double, lon double, n_points bigint, iterations int, converged boolean")
        source = points if "x" in points.columns else with_cartesian(points)
        labelled = assigner.label(source, current)
        if "x" not in points.columns:
            labelled = labelled.drop("x", "y", "z")
        return KMeansResult(centers, labelled, {(): passes}, {(): moved}, {(): converged})
    finally:
        if persist:
            pts.unpersist()


def kmeans_step(points: DataFrame, centers: DataFrame, method: str = "chord", centroid: str = "mean_z") -> DataFrame:
    """One pass from ``centers``: new center, size and move of each center that gets points.

    Ids are kept as given (no renumbering). ``shift_km`` is measured by ``method``.
    """
    check_method(method)
    pts = with_cartesian(points)
    assigned = assign_nearest(pts, centers, method, distance_col=None, xyz=("x", "y", "z"))
    sums = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("x").alias("mx"), F.avg("y").alias("my"), F.avg("z").alias("mz")
    )
    lat, lon = vector_to_latlon("mx", "my", "mz", centroid)
    new = sums.select("cluster_id", "n_points", lat.alias("lat"), lon.alias("lon"))
    old = F.broadcast(centers.select("cluster_id", F.col("lat").alias("old_lat"), F.col("lon").alias("old_lon")))
    joined = new.join(old, "cluster_id")
    shift = center_distance(method, "old_lat", "old_lon", "lat", "lon")
    return joined.select("cluster_id", "lat", "lon", "n_points", shift.alias("shift_km"))


def center_distance(method: str, lat1, lon1, lat2, lon2) -> Column:
    if method == "chord":
        return chord_from_vectors(*cartesian(lat1, lon1), *cartesian(lat2, lon2))
    return haversine_km(lat1, lon1, lat2, lon2)


def center_shift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pair two center sets by id; chord and great-circle move of each center.

    Ids present in only one set give no row. Both sets are at most k rows, so
    the join is a broadcast hash join.
    """
    o = old.select("cluster_id", F.col("lat").alias("old_lat"), F.col("lon").alias("old_lon"))
    n = new.select("cluster_id", F.col("lat").alias("new_lat"), F.col("lon").alias("new_lon"))
    j = o.join(F.broadcast(n), "cluster_id")
    return j.select(
        "cluster_id",
        "old_lat",
        "old_lon",
        "new_lat",
        "new_lon",
        center_distance("chord", "old_lat", "old_lon", "new_lat", "new_lon").alias("chord_km"),
        center_distance("great_circle", "old_lat", "old_lon", "new_lat", "new_lon").alias("arc_km"),
    )
