"""K-means against a brute-force NumPy version, and the decisions around it."""

import math

import numpy as np
import pytest

from geocluster.operators.kmeans import kmeans, kmeans_step, sample_distinct
from geocluster.operators.nearest import assign_nearest
from pyspark.sql import functions as F

R = 6371.0


def vec(lat, lon):
    p, l = np.radians(lat), np.radians(lon)
    return np.stack([R * np.cos(p) * np.cos(l), R * np.cos(p) * np.sin(l), R * np.sin(p)], axis=-1)


def brute_force(points, centers, tol=0.1, max_iter=1000):
    """Plain Lloyd iterations with the same rules, for comparison."""
    pv = vec(points[:, 0], points[:, 1])
    cs = [tuple(c) for c in centers]
    for it in range(1, max_iter + 1):
        cv = vec(np.array([c[0] for c in cs]), np.array([c[1] for c in cs]))
        d = np.sqrt(((pv[:, None, :] - cv[None, :, :]) ** 2).sum(-1))
        label = d.argmin(1)
        new, moved = [], 0.0
        for j in range(len(cs)):
            m = pv[label == j]
            if len(m) == 0:
                continue
            mx, my, mz = m.mean(0)
            lat = math.degrees(math.asin(max(-1.0, min(1.0, mz / R))))
            lon = math.degrees(math.atan2(my, mx))
            moved += float(np.sqrt(((vec(np.array(lat), np.array(lon)) - cv[j]) ** 2).sum()))
            new.append((lat, lon))
        cs = new
        if moved <= tol:
            break
    cv = vec(np.array([c[0] for c in cs]), np.array([c[1] for c in cs]))
    label = np.sqrt(((pv[:, None, :] - cv[None, :, :]) ** 2).sum(-1)).argmin(1)
    return cs, np.bincount(label, minlength=len(cs)), it


def synthetic(n=600, seed=7):
    rng = np.random.default_rng(seed)
    hubs = np.array([[34.05, -118.25], [37.77, -122.42], [33.45, -112.07], [45.52, -122.68], [39.53, -119.81]])
    pick = rng.integers(0, len(hubs), n)
    return hubs[pick] + rng.normal(0, 0.8, (n, 2))


def test_matches_brute_force(spark):
    pts = synthetic()
    init = [(34.0, -118.0), (38.0, -122.0), (33.0, -112.0), (45.0, -123.0), (40.0, -120.0)]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "lat double, lon double")
    init_df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(init)], "cluster_id int, lat double, lon double")
    r = kmeans(df, init=init_df)
    want, counts, iters = brute_force(pts, init)
    got = r.centers.orderBy("cluster_id").collect()
    assert r.iterations[()] == iters
    assert len(got) == len(want)
    for g, w, n in zip(got, want, counts):
        assert g.lat == pytest.approx(w[0], abs=1e-7) and g.lon == pytest.approx(w[1], abs=1e-7)
        assert g.n_points == n
    assert r.assignments.count() == len(pts)


def test_unused_center_vanishes_and_ids_renumber(spark):
    df = spark.createDataFrame([(34.0, -118.0), (34.1, -118.1), (45.5, -122.7)], "lat double, lon double")
    init = spark.createDataFrame([(0, 34.0, -118.0), (1, 0.0, -30.0), (2, 45.5, -122.7)], "cluster_id int, lat double, lon double")
    got = kmeans(df, init=init).centers.orderBy("cluster_id").collect()
    assert [r.cluster_id for r in got] == [0, 1]
    assert [r.n_points for r in got] == [2, 1]


def test_max_iter_labels_match_returned_centers(spark):
    pts = synthetic(400, seed=3)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "lat double, lon double")
    r = kmeans(df, 5, max_iter=1)
    assert r.converged[()] is False
    relabel = assign_nearest(df, r.centers.select("cluster_id", "lat", "lon"), distance_col=None)
    a = {row.cluster_id: row["count"] for row in relabel.groupBy("cluster_id").count().collect()}
    b = {row.cluster_id: row.n_points for row in r.centers.collect() if row.n_points}
    assert a == b


def test_k_one_and_k_above_row_count(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0), (1.0, 2.0)], "lat double, lon double")
    assert kmeans(df, 1).centers.count() == 1
    assert kmeans(df, 10).centers.count() <= 2


@pytest.mark.parametrize("kwargs", [{"k": 0}, {"k": 3, "method": "manhattan"}])
def test_bad_arguments(spark, kwargs):
    df = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double")
    with pytest.raises(ValueError):
        kmeans(df, **kwargs)


def test_no_points(spark):
    df = spark.createDataFrame([], "lat double, lon double")
    with pytest.raises(ValueError):
        kmeans(df, 3)


def test_great_circle_picks_same_clusters_as_chord(spark):
    pts = synthetic(300, seed=11)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "lat double, lon double")
    a = kmeans(df, 4, method="chord").centers.orderBy("cluster_id").collect()
    b = kmeans(df, 4, method="great_circle").centers.orderBy("cluster_id").collect()
    assert [r.n_points for r in a] == [r.n_points for r in b]


def test_tie_goes_to_lowest_id(spark):
    df = spark.createDataFrame([(0.0, 0.0)], "lat double, lon double")
    centers = spark.createDataFrame([(0, 0.0, 1.0), (1, 0.0, -1.0)], "cluster_id int, lat double, lon double")
    assert assign_nearest(df, centers).first().cluster_id == 0
    centers = spark.createDataFrame([(3, 0.0, -1.0), (2, 0.0, 1.0)], "cluster_id int, lat double, lon double")
    assert assign_nearest(df, centers, "great_circle").first().cluster_id == 2


def test_large_center_set_path_matches_small_path(spark):
    pts = synthetic(300, seed=5)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "lat double, lon double")
    centers = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts[:60])], "cluster_id int, lat double, lon double")
    big = assign_nearest(df, centers).select("cluster_id").collect()
    pv, cv = vec(pts[:, 0], pts[:, 1]), vec(pts[:60, 0], pts[:60, 1])
    want = np.sqrt(((pv[:, None, :] - cv[None, :, :]) ** 2).sum(-1)).argmin(1)
    assert [r.cluster_id for r in big] == list(want)


def test_sampler_is_exact_under_threshold(spark, monkeypatch):
    import geocluster.operators.kmeans as km

    df = spark.range(5000).select(F.col("id").cast("string").alias("key"), F.lit(1.0).alias("lat"), F.lit(2.0).alias("lon"))
    df = df.unionByName(df)
    full = [r._key for r in sample_distinct(df, F.col("key"), 7, 1)]
    monkeypatch.setattr(km, "SAMPLE_TARGET", 10)
    sampled = [r._key for r in sample_distinct(df, F.col("key"), 7, 1)]
    assert full == sampled and len(set(full)) == 7


def test_step_keeps_ids(spark):
    df = spark.createDataFrame([(34.0, -118.0), (45.5, -122.7)], "lat double, lon double")
    centers = spark.createDataFrame([(7, 34.0, -118.0), (9, 45.0, -122.0), (11, 0.0, 0.0)], "cluster_id int, lat double, lon double")
    got = {r.cluster_id: r for r in kmeans_step(df, centers).collect()}
    assert set(got) == {7, 9}
    assert got[7].shift_km == pytest.approx(0.0, abs=1e-9)


def test_center_set_job_matches_brute_force(spark, data_root):
    from compare import duckdb_for
    from geocluster.plans.clustering import kmeans_from_center_set
    from geocluster.plans.points import COMMA_POINTS_SQL

    d = f"{data_root}/sf0.01"
    con = duckdb_for(d)
    pts = np.array([(r[2], r[3]) for r in con.execute(COMMA_POINTS_SQL).fetchall()])
    init = [(r[0], r[1]) for r in con.execute("SELECT lat, lon FROM center_sets WHERE set_name = 'west_5' ORDER BY cluster_id").fetchall()]
    want, counts, iters = brute_force(pts, init)
    got = kmeans_from_center_set(spark, d).orderBy("cluster_id").collect()
    assert [r.iterations for r in got] == [iters] * len(got)
    for g, w, n in zip(got, want, counts):
        assert g.lat == pytest.approx(w[0], abs=1e-6) and g.lon == pytest.approx(w[1], abs=1e-6)
        assert g.n_points == n


def test_open_start_job_passes_its_check(spark, data_root):
    from geocluster.plans.clustering import kmeans_chord
    from geocluster.plans.points import comma_points

    d = f"{data_root}/sf0.01"
    got = kmeans_chord(spark, d).collect()
    assert sorted(r.cluster_id for r in got) == list(range(len(got))) and len(got) <= 5
    pts = comma_points(spark, d)
    assert sum(r.n_points for r in got) == pts.count()
    centers = spark.createDataFrame([(r.cluster_id, r.lat, r.lon) for r in got], "cluster_id int, lat double, lon double")
    step = kmeans_step(pts, centers).collect()
    assert {r.cluster_id: r.n_points for r in step} == {r.cluster_id: r.n_points for r in got if r.n_points}
    assert sum(r.shift_km for r in step) <= 1.0


def test_resumed_runs_match_brute_force_per_run(spark, data_root):
    from compare import duckdb_for
    from geocluster.plans.clustering import kmeans_resume_run
    from geocluster.plans.runs import SAVED_CENTERS_SQL, SAVED_POINTS_SQL

    d = f"{data_root}/odd"
    con = duckdb_for(d)
    points, starts = {}, {}
    for run_id, _, _, _, lat, lon in con.execute(SAVED_POINTS_SQL).fetchall():
        points.setdefault(run_id, []).append((lat, lon))
    for run_id, line_no, _, lat, lon in sorted(con.execute(SAVED_CENTERS_SQL).fetchall(), key=lambda r: (r[0], r[1])):
        starts.setdefault(run_id, []).append((lat, lon))
    got = {}
    for r in kmeans_resume_run(spark, d).collect():
        got.setdefault(r.run_id, []).append(r)
    expected_runs = {run for run in points if run in starts}
    assert set(got) == expected_runs
    for run in expected_runs:
        want, counts, iters = brute_force(np.array(points[run]), starts[run])
        rows = sorted(got[run], key=lambda r: r.cluster_id)
        assert len(rows) == len(want)
        for g, w, n in zip(rows, want, counts):
            assert g.iterations == iters
            assert g.lat == pytest.approx(w[0], abs=1e-6) and g.lon == pytest.approx(w[1], abs=1e-6)
            assert g.n_points == n


def test_elbow_k1_is_the_single_centroid(spark, data_root):
    from compare import duckdb_for
    from geocluster.plans.clustering import kmeans_elbow
    from geocluster.plans.points import COMMA_POINTS_SQL

    d = f"{data_root}/sf0.001"
    pts = np.array([(r[2], r[3]) for r in duckdb_for(d).execute(COMMA_POINTS_SQL).fetchall()])
    rows = {r.k: r for r in kmeans_elbow(spark, d).collect()}
    assert sorted(rows) == list(range(1, 11))
    want, _, _ = brute_force(pts, [tuple(pts[0])])
    cv = vec(np.array([want[0][0]]), np.array([want[0][1]]))
    cost = float((((vec(pts[:, 0], pts[:, 1]) - cv) ** 2).sum(-1)).sum())
    assert rows[1].n_clusters == 1
    assert rows[1].cost_km2 == pytest.approx(cost, rel=1e-9)
    assert all(rows[k].n_clusters <= k for k in rows)


def test_elbow_centers_hold_the_points_nearest_to_them(spark, data_root, tmp_path):
    from compare import duckdb_for
    from geocluster.plans.clustering import kmeans_elbow_centers
    from geocluster.plans.points import COMMA_POINTS_SQL

    d = f"{data_root}/sf0.001"
    pts = np.array([(r[2], r[3]) for r in duckdb_for(d).execute(COMMA_POINTS_SQL).fetchall()])
    found = kmeans_elbow_centers(spark, d, output_dir=str(tmp_path / "centers")).collect()
    for k in range(1, 11):
        rows = sorted((r for r in found if r.k == k), key=lambda r: r.cluster_id)
        assert [r.cluster_id for r in rows] == list(range(len(rows))) and 1 <= len(rows) <= k
        centers = vec(np.array([r.lat for r in rows]), np.array([r.lon for r in rows]))
        squares = ((vec(pts[:, 0], pts[:, 1])[:, None] - centers[None]) ** 2).sum(-1)
        nearest = squares.argmin(1)
        assert [r.n_points for r in rows] == np.bincount(nearest, minlength=len(rows)).tolist()
        assert [r.cost_km2 for r in rows] == pytest.approx(np.bincount(nearest, squares.min(1), len(rows)).tolist(), rel=1e-6, abs=1e-6)
        assert spark.read.text(str(tmp_path / "centers" / f"k={k}")).count() == len(rows)


@pytest.mark.parametrize("method", ["chord", "great_circle"])
def test_a_pass_reads_only_points_near_borders(spark, method):
    from geocluster.functions.geometry import with_cartesian
    from geocluster.operators.kmeans import PointCubes
    from geocluster.operators.nearest import collect_centers

    rng = np.random.default_rng(5)
    pts = np.stack([rng.uniform(30, 40, 20_000), rng.uniform(-120, -110, 20_000)], 1)
    df = with_cartesian(spark.createDataFrame([(float(a), float(b)) for a, b in pts], "lat double, lon double")).cache()
    places = [(0, 32.0, -118.0), (1, 38.0, -112.0), (2, 33.0, -111.0)]
    centers = collect_centers(spark.createDataFrame(places, "cluster_id int, lat double, lon double"))
    rows = PointCubes(df, method, len(pts), len(centers)).sums(df, centers)
    assert rows.count() < len(pts) / 3
    counts = {r.cluster_id: r.n for r in rows.groupBy("cluster_id").agg(F.sum("n").alias("n")).collect()}
    squares = ((vec(pts[:, 0], pts[:, 1])[:, None] - np.array([(c.x, c.y, c.z) for c in centers])) ** 2).sum(-1)
    assert counts == dict(enumerate(np.bincount(squares.argmin(1)).tolist()))


def test_later_passes_read_only_points_that_can_change_cluster(spark, monkeypatch):
    import geocluster.operators.kmeans as km
    from geocluster.functions.geometry import with_cartesian
    from geocluster.operators.nearest import collect_centers

    rng = np.random.default_rng(5)
    pts = np.stack([rng.uniform(30, 40, 20_000), rng.uniform(-120, -110, 20_000)], 1)
    df = with_cartesian(spark.createDataFrame([(float(a), float(b)) for a, b in pts], "lat double, lon double")).cache()
    places = [(0, 32.0, -118.0), (1, 38.0, -112.0), (2, 33.0, -111.0)]
    starts = [collect_centers(spark.createDataFrame(places[:k], "cluster_id int, lat double, lon double")) for k in (2, 3)]
    whole, short, sums = [], [], km.UnsettledPoints.sums
    by_cubes = km.PointCubes(df, "great_circle", len(pts), 5)
    all_sums = by_cubes.sums
    by_cubes.sums = lambda *args: whole.append(1) or all_sums(*args)
    monkeypatch.setattr(km.UnsettledPoints, "sums", lambda self, sets: short.append(self.points.count()) or sums(self, sets))
    found = km.run_passes(df, starts, by_cubes, max_iter=12)
    assert short and max(short) < len(pts) and len(whole) + len(short) == max(r.passes for r in found)
    assert found == [km.run_passes(df, [start], km._Assigner("great_circle"), max_iter=12)[0] for start in starts]


def test_runs_over_shared_points_are_the_same_by_cubes(spark, data_root, monkeypatch):
    import geocluster.operators.kmeans as km
    from geocluster.plans.clustering import kmeans_elbow_centers

    def centers():
        return sorted(map(tuple, kmeans_elbow_centers(spark, f"{data_root}/sf0.001", k_max=5).collect()))

    plain = centers()
    monkeypatch.setattr(km, "PRUNE_MIN_WORK", 0)
    by_cubes = centers()
    assert [(r[0], r[1], r[4]) for r in by_cubes] == [(r[0], r[1], r[4]) for r in plain]
    for got, want in zip(by_cubes, plain):
        assert got == pytest.approx(want, rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("method", ["chord", "great_circle"])
def test_pruned_candidates_give_the_same_run(spark, monkeypatch, method):
    import geocluster.operators.kmeans as km

    rng = np.random.default_rng(21)
    hubs = np.array([[34.05, -118.25], [37.77, -122.42], [64.8, -147.7], [-17.0, 178.5], [10.0, 179.9], [89.5, 0.0]])
    pts = hubs[rng.integers(0, len(hubs), 3000)] + rng.normal(0, 1.5, (3000, 2))
    pts[:, 0] = np.clip(pts[:, 0], -90, 90)
    pts[:, 1] = (pts[:, 1] + 180) % 360 - 180
    pts = np.vstack([pts, pts[:50]])  # repeated points count too
    init = [(float(p[0]), float(p[1])) for p in pts[:40]]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "lat double, lon double")
    init_df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(init)], "cluster_id int, lat double, lon double")
    full = kmeans(df, init=init_df, method=method)
    monkeypatch.setattr(km, "PRUNE_MIN_WORK", 0)
    pruned = kmeans(df, init=init_df, method=method)
    a = [(r.cluster_id, r.lat, r.lon, r.n_points) for r in full.centers.orderBy("cluster_id").collect()]
    b = [(r.cluster_id, r.lat, r.lon, r.n_points) for r in pruned.centers.orderBy("cluster_id").collect()]
    assert full.iterations == pruned.iterations
    assert a == b
    labels_a = sorted(map(tuple, full.assignments.select("lat", "lon", "cluster_id").collect()))
    labels_b = sorted(map(tuple, pruned.assignments.select("lat", "lon", "cluster_id").collect()))
    assert labels_a == labels_b
    if method == "chord":
        want, counts, iters = brute_force(pts, init)
        assert pruned.iterations[()] == iters
        assert [r[3] for r in b] == list(counts)


@pytest.mark.parametrize("k,method", [(0, "chord"), (5, "EuclideanDistance")])
def test_job_arguments_checked_before_reading(spark, k, method):
    from geocluster.plans.clustering import check_job_arguments, kmeans_chord

    with pytest.raises(ValueError):
        check_job_arguments(k, method)
    if method == "chord":
        with pytest.raises(ValueError):
            kmeans_chord(spark, "/nonexistent-folder", k=k)


def test_fewest_changed_tries_all_pairings():
    from itertools import permutations

    from geocluster.plans.clustering import fewest_changed

    rng = np.random.default_rng(2)
    for rows, columns in ((5, 5), (3, 5), (5, 2)):
        table = rng.integers(0, 50, (rows, columns))
        size = max(rows, columns)
        square = np.pad(table, ((0, size - rows), (0, size - columns)))
        stays = max(sum(square[i, p[i]] for i in range(size)) for p in permutations(range(size)))
        assert fewest_changed({(i, j): int(table[i, j]) for i in range(rows) for j in range(columns) if table[i, j]}) == table.sum() - stays


def test_stability_compares_runs_from_different_seeds(spark, data_root, tmp_path):
    from geocluster.plans.clustering import fewest_changed, kmeans_stability
    from geocluster.plans.points import comma_points

    d = f"{data_root}/sf0.001"
    got = {(r.seed_a, r.seed_b): r for r in kmeans_stability(spark, d, output_dir=str(tmp_path)).collect()}
    assert sorted(got) == [(a, b) for a in range(1, 6) for b in range(a + 1, 6)]
    pts = comma_points(spark, d).withColumn("key", F.concat("source_file", F.lit(":"), F.col("line_no").cast("string")))
    points = np.array([(r.lat, r.lon) for r in pts.collect()])
    labels = {}
    for seed in (1, 4):
        starts = [(r.lat, r.lon) for r in sample_distinct(pts, F.col("key"), 5, seed)]
        centers, _, _ = brute_force(points, starts)
        saved = sorted(tuple(map(float, r.value.split(","))) for r in spark.read.text(f"{tmp_path}/seed={seed}").collect())
        assert [c[1:] for c in saved] == [pytest.approx(c, abs=1e-7) for c in centers]
        gaps = vec(points[:, 0], points[:, 1])[:, None] - vec(*np.array(centers).T)[None]
        labels[seed] = (gaps**2).sum(-1).argmin(1).tolist()
    pairs = list(zip(labels[1], labels[4]))
    assert got[1, 4].n_points == len(points)
    assert got[1, 4].n_changed == fewest_changed({p: pairs.count(p) for p in set(pairs)}) <= 0.8 * len(points)


def test_daily_drift_matches_brute_force_per_day(spark, data_root, tmp_path):
    from geocluster.plans.clustering import daily_region_drift
    from geocluster.plans.devices import timed_reports

    d = f"{data_root}/sf0.001"
    rows = daily_region_drift(spark, d, output_dir=str(tmp_path)).collect()
    regions = {int(i): (float(a), float(b)) for i, a, b in (r.value.split(",") for r in spark.read.text(f"{tmp_path}/regions").collect())}
    days = {}
    for r in timed_reports(spark, d).collect():
        days.setdefault(r.ts.date(), []).append((r.lat, r.lon))
    assert {r.report_day for r in rows} == set(days)
    for day, points in days.items():
        mine = sorted((r for r in rows if r.report_day == day), key=lambda r: r.cluster_id)
        centers, sizes, _ = brute_force(np.array(points), [regions[i] for i in sorted(regions)])
        assert [(r.lat, r.lon) for r in mine] == [pytest.approx(c, abs=1e-6) for c in centers]
        assert [r.n_reports for r in mine] == list(sizes) and sum(sizes) == len(points)
        for r in mine:
            assert r.shift_km == pytest.approx(float(np.linalg.norm(vec(r.lat, r.lon) - vec(*regions[r.cluster_id]))), abs=1e-5)
    saved = spark.read.parquet(f"{tmp_path}/reports")
    assert {(r.report_day, r.cluster_id): r["count"] for r in saved.groupBy("report_day", "cluster_id").count().collect()} == {(r.report_day, r.cluster_id): r.n_reports for r in rows if r.n_reports}
