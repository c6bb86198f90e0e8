"""Clustering jobs: seeding, single passes and whole k-means runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.functions.geometry import check_method, chord_from_vectors, chord_km, with_cartesian
from geocluster.operators.kmeans import KMeansResult, kmeans, kmeans_step as one_pass, point_cubes, sample_distinct, sample_locations
from geocluster.operators.kmeans_groups import centers_of, kmeans_by_group, label_groups, nearest_id, sums_of_groups, with_all_groups, with_sizes
from geocluster.operators.nearest import assign_nearest
from geocluster.plans.devices import device_locations, timed_reports
from geocluster.plans.points import all_points, comma_points
from geocluster.plans.reference_sql import center_set as _cs, chord as _chord, points_cte as _pts, xyz as _xyz
from geocluster.session import fresh_dir, spread
from geocluster.sources.center_sets import center_set
from geocluster.sources.runs import read_run_assignments as typed_assignments
from geocluster.sources.runs import read_run_centers as typed_centers
from geocluster.sources.sinks import read_centers, write_assignments, write_centers
from geocluster.sources.tables import CENTER_SETS, RUN_ASSIGNMENTS, RUN_CENTERS, read_table

CENTER_COLUMNS = ["cluster_id", "lat", "lon", "n_points"]


def sample_centers(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Five starting centers drawn from the comma-file points, repeatable by seed.

    A point's id is ``source_file:line_no``; copies of a line count once. Ids
    are ordered by ``md5("<seed>:" || id)``, then id, and the first k kept.
    """
    pts = comma_points(spark, data_dir)
    key = F.concat(F.col("source_file"), F.lit(":"), F.col("line_no").cast("string"))
    rows = sample_distinct(pts, key, k, seed, ("source_file", "line_no", "lat", "lon"))
    return spark.createDataFrame(
        [(i, r.source_file, r.line_no, r.lat, r.lon) for i, r in enumerate(rows)],
        "cluster_id int, source_file string, line_no bigint, lat double, lon double",
    )


def check_job_arguments(k: int | None, method: str) -> None:
    """Reject an unknown distance method or k < 1, before any data is read."""
    check_method(method)
    if k is None or k < 1:
        raise ValueError("k must be at least 1")


def run_kmeans_job(
    points: DataFrame,
    k: int = 5,
    method: str = "chord",
    output_dir: str | None = None,
    **options,
) -> KMeansResult:
    """Run k-means and, when ``output_dir`` is given, save labels and centers there.

    Labels go to ``<output_dir>/assignments`` (one ``cluster_id,lat,lon`` line
    per point, written in parallel) and centers to ``<output_dir>/centers``
    (one file, ascending id). The method and k are checked before any data is
    read.
    """
    check_method(method)
    if options.get("init") is None and (k is None or k < 1):
        raise ValueError("k must be at least 1")
    result = kmeans(points, k, method=method, **options)
    if output_dir is not None:
        write_assignments(result.assignments, f"{output_dir}/assignments")
        write_centers(result.centers, f"{output_dir}/centers")
    return result


def kmeans_chord(spark: SparkSession, data_dir: str, k: int = 5, output_dir: str | None = None) -> DataFrame:
    """k-means (k = 5, chord distance) on the comma-file points; centers with sizes.

    Labels and centers are saved under a fresh folder of the checkpoint root
    unless ``output_dir`` is given.
    """
    check_job_arguments(k, "chord")
    out = output_dir or fresh_dir(spark, "kmeans_chord")
    r = run_kmeans_job(comma_points(spark, data_dir), k, "chord", out)
    return r.centers.select(*CENTER_COLUMNS)


def kmeans_chord_assignments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Every comma-file point labelled with its nearest final center of the chord run."""
    r = kmeans(comma_points(spark, data_dir), k, method="chord")
    return r.assignments.select("source_file", "line_no", "lat", "lon", "cluster_id")


def kmeans_great_circle(spark: SparkSession, data_dir: str, k: int = 5, output_dir: str | None = None) -> DataFrame:
    """k-means (k = 5) with great-circle distance for assignment and the stop test."""
    check_job_arguments(k, "great_circle")
    out = output_dir or fresh_dir(spark, "kmeans_great_circle")
    r = run_kmeans_job(comma_points(spark, data_dir), k, "great_circle", out)
    return r.centers.select(*CENTER_COLUMNS)


def kmeans_device_locations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Clean telemetry, cluster all device reports into k regions, size them."""
    reports = device_locations(spark, data_dir).select("lat", "lon", "device_id")
    r = kmeans(reports, k, method="chord")
    devices = r.assignments.groupBy("cluster_id").agg(F.countDistinct("device_id").alias("n_devices"))
    return (
        r.centers.select(*CENTER_COLUMNS)
        .join(devices, "cluster_id", "left")
        .select(*CENTER_COLUMNS, F.coalesce("n_devices", F.lit(0)).alias("n_devices"))
    )


def _from_center_set(spark, data_dir, points, set_name, method, centroid="mean_z") -> DataFrame:
    init = center_set(read_table(spark, data_dir, CENTER_SETS), set_name)
    r = kmeans(points, method=method, centroid=centroid, init=init)
    return r.centers.select(*CENTER_COLUMNS, "iterations")


def kmeans_from_center_set(spark: SparkSession, data_dir: str, set_name: str = "west_5") -> DataFrame:
    """Reproducible chord k-means on comma-file points started from a named center set."""
    return _from_center_set(spark, data_dir, comma_points(spark, data_dir), set_name, "chord")


def kmeans_spherical_centroids(spark: SparkSession, data_dir: str, set_name: str = "west_5") -> DataFrame:
    """As :func:`kmeans_from_center_set`, with centers projected onto the sphere."""
    return _from_center_set(spark, data_dir, comma_points(spark, data_dir), set_name, "chord", "spherical")


def kmeans_great_circle_from_center_set(spark: SparkSession, data_dir: str, set_name: str = "world_12") -> DataFrame:
    """Great-circle k-means over all coordinate files from a world-wide center set."""
    return _from_center_set(spark, data_dir, all_points(spark, data_dir), set_name, "great_circle")


def kmeans_large_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Fine-grained chord k-means (k = 100) over the points of all coordinate files."""
    r = kmeans(all_points(spark, data_dir), k, method="chord")
    return r.centers.select(*CENTER_COLUMNS)


def kmeans_step(spark: SparkSession, data_dir: str, set_name: str = "west_5") -> DataFrame:
    """One chord pass from a named center set: new centers, sizes and moves."""
    centers = center_set(read_table(spark, data_dir, CENTER_SETS), set_name)
    return one_pass(comma_points(spark, data_dir), centers, "chord")


def save_grouped_centers(centers: DataFrame, group: str, target: str) -> None:
    """Write ``cluster_id,lat,lon`` lines into one folder per run, replacing only those runs' folders."""
    line = F.concat_ws(",", *[F.col(c).cast("string") for c in ("cluster_id", "lat", "lon")])
    (
        centers.repartition(group)
        .sortWithinPartitions(group, "cluster_id")
        .select(group, line.alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(group)
        .text(target)
    )


@contextmanager
def stored(points: DataFrame) -> Iterator[DataFrame]:
    """The points with their vectors, kept in memory or on disk while they are used."""
    pts = spread(with_cartesian(points)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield pts
    finally:
        pts.unpersist()


def elbow_runs(spark: SparkSession, data_dir: str, k_max: int, target: str) -> DataFrame:
    """Final centers of chord k-means for every k in 1..k_max, with their sizes and costs.

    The points are read once; every pass labels each point for all still
    running k at once, so the ten runs cost one scan per pass rather than ten.
    Each k starts from the first k of one seeded draw of distinct locations.
    The centers are saved under ``target``, one folder per k.
    """
    with stored(comma_points(spark, data_dir)) as pts:
        n = pts.count()
        if n == 0:
            raise ValueError("no points to cluster")
        seeds = sample_locations(pts, k_max, 1, n)
        init = spark.createDataFrame(
            [(k, i, r.lat, r.lon) for k in range(1, k_max + 1) for i, r in enumerate(seeds[:k])],
            "k int, cluster_id int, lat double, lon double",
        )
        cubes = point_cubes(pts, "chord", n, sum(range(1, k_max + 1)))
        runs = kmeans_by_group(pts, init, "k", shared=True, cubes=cubes)
        if cubes:
            sizes = sums_of_groups(cubes, pts, runs, "k", [F.sum("n").alias("n_points"), F.sum("cost_km2").alias("cost_km2")])
            out = with_sizes(runs, sizes, "k").checkpoint()
        else:
            chosen = F.filter("_centers", lambda c: c["id"] == F.col("cluster_id"))[0]
            labelled = label_groups(pts, runs, "k", shared=True).join(F.broadcast(runs.select("k", "_centers")), "k")
            d = chord_from_vectors("x", "y", "z", chosen["x"], chosen["y"], chosen["z"])
            out = centers_of(runs, labelled, "k", {"cost_km2": d * d}).checkpoint()
        save_grouped_centers(out, "k", target)
        return out


def kmeans_elbow(spark: SparkSession, data_dir: str, k_max: int = 10, output_dir: str | None = None) -> DataFrame:
    """Cost of chord k-means for every k in 1..k_max, to choose k; the centers are saved per k."""
    runs = elbow_runs(spark, data_dir, k_max, output_dir or fresh_dir(spark, "kmeans_elbow"))
    return runs.groupBy("k").agg(
        F.count(F.lit(1)).cast("int").alias("n_clusters"), F.sum("cost_km2").alias("cost_km2"), F.max("iterations").alias("iterations")
    )


def kmeans_elbow_centers(spark: SparkSession, data_dir: str, k_max: int = 10, output_dir: str | None = None) -> DataFrame:
    """The centers behind :func:`kmeans_elbow`, each with its size and its share of the cost."""
    runs = elbow_runs(spark, data_dir, k_max, output_dir or fresh_dir(spark, "kmeans_elbow_centers"))
    return runs.select("k", *CENTER_COLUMNS, "cost_km2")


def kmeans_resume_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Continue every saved run from its saved centers until it converges.

    All runs advance together: each pass is one query over all runs' points,
    joined to their own centers. New centers are written per run next to the
    old ones (``<output_dir>/run_id=<id>``), replacing only that run's folder.
    """
    centers = typed_centers(read_table(spark, data_dir, RUN_CENTERS))
    with stored(typed_assignments(read_table(spark, data_dir, RUN_ASSIGNMENTS)).select("run_id", "lat", "lon")) as pts:
        init = centers.join(pts.select("run_id").distinct(), "run_id", "left_semi").select("run_id", F.col("line_no").alias("cluster_id"), "lat", "lon")
        runs = kmeans_by_group(pts, init, "run_id")
        out = centers_of(runs, label_groups(pts, runs, "run_id"), "run_id").select("run_id", *CENTER_COLUMNS, "iterations").checkpoint()
    save_grouped_centers(out, "run_id", output_dir or fresh_dir(spark, "kmeans_resume_run"))
    return out


def fewest_changed(table: dict[tuple[int, int], int]) -> int:
    """Points outside the best one-to-one pairing of two labellings, given the points of each pair of clusters."""
    rows, columns = sorted({a for a, _ in table}), sorted({b for _, b in table})
    best = {frozenset(): 0}  # most points that stay, by the columns taken so far
    for a in rows:
        further = dict(best)
        for taken, n in best.items():
            for b in columns:
                if b not in taken:
                    key = taken | {b}
                    further[key] = max(further.get(key, 0), n + table.get((a, b), 0))
        best = further
    return sum(table.values()) - max(best.values())


def kmeans_stability(spark: SparkSession, data_dir: str, k: int = 5, seeds: int = 5, output_dir: str | None = None) -> DataFrame:
    """How many comma-file points change cluster between k-means runs from different seeds.

    The runs share their passes over the points. One more pass counts the points of each
    combination of labels, from which the clusters of every two runs are paired. Each run's
    final centers are saved under ``output_dir``, one folder per seed.
    """
    key = F.concat(F.col("source_file"), F.lit(":"), F.col("line_no").cast("string"))
    with stored(comma_points(spark, data_dir)) as pts:
        n = pts.count()
        if n == 0:
            raise ValueError("no points to cluster")
        starts = [(s, i, r.lat, r.lon) for s in range(1, seeds + 1) for i, r in enumerate(sample_distinct(pts, key, k, s, ("source_file", "line_no", "lat", "lon"), n))]
        runs = kmeans_by_group(pts, spark.createDataFrame(starts, "seed int, cluster_id int, lat double, lon double"), "seed", shared=True, cubes=point_cubes(pts, "chord", n, k * seeds))
        save_grouped_centers(runs.select("seed", F.inline("_centers")).withColumnRenamed("id", "cluster_id"), "seed", output_dir or fresh_dir(spark, "kmeans_stability"))
        labels = F.transform("_groups", lambda g: nearest_id(g["_centers"]))
        counts = with_all_groups(pts, runs, "seed").groupBy(labels.alias("labels")).count()
        pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in range(seeds) for b in range(a + 1, seeds)])
        tables = counts.select("labels", "count", F.explode(pairs).alias("pair")).groupBy("pair.a", "pair.b", F.get("labels", F.col("pair.a")).alias("one"), F.get("labels", F.col("pair.b")).alias("two"))
        found: dict = {}
        for r in tables.agg(F.sum("count").alias("n")).collect():  # at most k * k rows for two seeds
            found.setdefault((r.a, r.b), {})[r.one, r.two] = r.n
    rows = [(a + 1, b + 1, n, fewest_changed(table)) for (a, b), table in sorted(found.items())]
    return spark.createDataFrame(rows, "seed_a int, seed_b int, n_points bigint, n_changed bigint")


def daily_region_drift(spark: SparkSession, data_dir: str, set_name: str = "west_5", output_dir: str | None = None) -> DataFrame:
    """How far the fleet's regions move from day to day.

    All cleaned reports are clustered from a given center set; the final centers are the
    regions. Each day's reports alone are then clustered from the regions, all days in the
    same passes. The regions are saved as ``<output_dir>/regions`` and the labelled reports as
    ``<output_dir>/reports``, one folder per day.
    """
    target = output_dir or fresh_dir(spark, "daily_region_drift")
    reports = timed_reports(spark, data_dir).select("device_id", "ts", "lat", "lon", F.to_date("ts").alias("report_day"))
    with stored(reports) as pts:
        regions = kmeans(pts, init=center_set(read_table(spark, data_dir, CENTER_SETS), set_name), persist=False).centers
        write_centers(regions, f"{target}/regions")
        each = F.array(*[F.struct(F.lit(r.cluster_id).alias("cluster_id"), F.lit(r.lat).alias("lat"), F.lit(r.lon).alias("lon")) for r in regions.collect()])
        days = kmeans_by_group(pts, pts.select("report_day").distinct().select("report_day", F.inline(each)), "report_day", keep_ids=True)
        labelled = label_groups(pts, days, "report_day").drop("x", "y", "z")
        labelled.hint("rebalance", F.col("report_day")).write.mode("overwrite").partitionBy("report_day").parquet(f"{target}/reports")
        centers = centers_of(days, labelled, "report_day").checkpoint()
    old = F.filter(each, lambda r: r["cluster_id"] == F.col("cluster_id"))[0]
    return centers.select("report_day", "cluster_id", "lat", "lon", F.col("n_points").alias("n_reports"), chord_km("lat", "lon", old["lat"], old["lon"]).alias("shift_km"))


def kmeans_model_apply(spark: SparkSession, data_dir: str, k: int = 5, model_dir: str | None = None) -> DataFrame:
    """Train chord k-means on the comma-file points, save the centers, then label
    every cleaned device report with the saved model (read back, not retrained)."""
    check_job_arguments(k, "chord")
    model_dir = model_dir or fresh_dir(spark, "kmeans_model")
    r = run_kmeans_job(comma_points(spark, data_dir), k, "chord", model_dir)
    model = read_centers(spark, f"{model_dir}/centers")
    reports = assign_nearest(device_locations(spark, data_dir), model, "chord", distance_col=None)
    n_reports = reports.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_reports"))
    return (
        r.centers.select("cluster_id", "lat", "lon", F.col("n_points").alias("n_train"))
        .join(n_reports, "cluster_id", "left")
        .select("cluster_id", "lat", "lon", "n_train", F.coalesce("n_reports", F.lit(0)).alias("n_reports"))
    )


# Reference SQL (DuckDB) stating what each job returns; used by the tests.
SAMPLE_FIVE_CENTERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY h, id) - 1 AS INTEGER) AS cluster_id, source_file, line_no, lat, lon
FROM (SELECT DISTINCT source_file, line_no, lat, lon, source_file || ':' || CAST(line_no AS VARCHAR) AS id,
             md5('1:' || source_file || ':' || CAST(line_no AS VARCHAR)) AS h FROM {_pts('comma')})
ORDER BY h, id LIMIT 5
"""
_PX, _PY, _PZ = _xyz("p.lat", "p.lon")
ONE_PASS_WEST5_SQL = f"""
WITH p AS (SELECT *, row_number() OVER () AS rid, {_PX} AS px, {_PY} AS py, {_PZ} AS pz FROM {_pts('comma')} p),
a AS (SELECT rid, any_value(px) AS px, any_value(py) AS py, any_value(pz) AS pz, arg_min(c.cluster_id, [d, c.cluster_id]) AS cid
      FROM (SELECT p.*, c.cluster_id, {_chord('p.lat', 'p.lon', 'c.lat', 'c.lon')} AS d FROM p, {_cs('west_5')} c) c
      GROUP BY rid),
m AS (SELECT cid, count(*) AS n_points, avg(px) AS mx, avg(py) AS my, avg(pz) AS mz FROM a GROUP BY cid),
n AS (SELECT cid AS cluster_id, n_points,
             degrees(asin(greatest(-1.0, least(1.0, mz / 6371.0)))) AS lat, degrees(atan2(my, mx)) AS lon FROM m)
SELECT n.cluster_id, n.lat, n.lon, n.n_points, {_chord('o.lat', 'o.lon', 'n.lat', 'n.lon')} AS shift_km
FROM n JOIN {_cs('west_5')} o USING (cluster_id)
"""

REFERENCE_SQL = {
    "sample_centers": SAMPLE_FIVE_CENTERS_SQL,
    "kmeans_step": ONE_PASS_WEST5_SQL,
}
