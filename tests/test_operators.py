"""Small table operators, the approximate jobs and the state fields."""

import pytest
from pyspark.sql import functions as F

from compare import duckdb_for
from geocluster.functions.geometry import chord_distance, great_circle_distance, to_cartesian, to_latlon
from geocluster.plans import centers, devices
from geocluster.sources.points import project_coordinates
from geocluster.sources.sinks import format_records
from geocluster.sources.tables import drop_blank_lines


def test_table_geometry(spark):
    df = spark.createDataFrame([(34.05, -118.25, 37.77, -122.42)], "lat double, lon double, lat2 double, lon2 double")
    r = great_circle_distance(chord_distance(df, output="c"), output="g").first()
    assert r.c == pytest.approx(558.386128, abs=1e-6) and r.g == pytest.approx(558.565005, abs=1e-6)
    back = to_latlon(to_cartesian(df), names=("a", "b")).first()
    assert back.a == pytest.approx(34.05) and back.b == pytest.approx(-118.25)


def test_blank_lines_and_coordinates(spark):
    df = spark.createDataFrame([("",), (" ",), ("1 2",), ("3  4",)], "value string")
    assert drop_blank_lines(df).count() == 3
    got = [(r.lat, r.lon) for r in project_coordinates(df, "space").collect()]
    assert got == [(1.0, 2.0)]


def test_format_records_keeps_field_count(spark):
    df = spark.createDataFrame([(1, None, "a")], "a int, b string, c string")
    assert format_records(df, ["a", "b", "c"]).first().value == "1,,a"


def test_distinct_devices_estimate_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.report_day: r for r in devices.approx_distinct_devices_per_day(spark, d).collect()}
    exact = duckdb_for(d).execute(devices.DISTINCT_DEVICES_PER_DAY_SQL).fetchall()
    assert len(got) == len(exact)
    for day, n, reports in exact:
        assert abs(got[day].est_devices - n) <= 0.05 * n
        assert got[day].n_reports == reports


def test_distance_percentiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    dist = sorted(r.distance_km for r in centers.assign_nearest_chord(spark, d).collect())
    n = len(dist)

    def exact(r):
        import math

        return dist[max(0, min(n - 1, math.ceil(r * n) - 1))]

    for row in centers.approx_distance_percentiles(spark, d).collect():
        assert row.n_points == n
        assert exact(row.q - 0.01) - 1e-9 <= row.d_km <= exact(row.q + 0.01) + 1e-9


def test_hot_cells_meet_the_bounds(spark, data_root):
    d = f"{data_root}/odd"
    reports = devices.device_locations(spark, d)
    n = reports.count()
    cells = reports.groupBy(F.floor(F.col("lat") * 10).alias("a"), F.floor(F.col("lon") * 10).alias("b")).count().collect()
    exact = {(int(r.a), int(r.b)): r["count"] for r in cells}
    got = {(r.cell_lat, r.cell_lon): r.est_reports for r in devices.approx_hot_cells(spark, d).collect()}
    for cell, count in exact.items():
        if count >= 0.01 * n:
            assert cell in got
    for cell, est in got.items():
        assert exact[cell] >= 0.005 * n and abs(est - exact[cell]) <= 0.001 * n


def test_state_fields_find_the_states(spark, data_root):
    rows = devices.device_state_fields(spark, f"{data_root}/sf0.001").collect()
    typed = [r for r in rows if r.state_start is not None]
    assert len(typed) >= 0.9 * len(rows)
    for r in typed[:200]:
        assert {r.state_1, r.state_2, r.state_3} <= {"enabled", "disabled", "connected"}


def test_strict_center_shift_fails_on_differing_ids(spark, data_root):
    from pyspark.errors import PySparkException

    from geocluster.plans.centers import total_center_shift, total_center_shift_strict

    d = f"{data_root}/sf0.001"
    rows = {r.set_name: r for r in total_center_shift(spark, d).collect()}
    assert rows["west_5_moved"].comparable and rows["west_5_moved"].n_matched == 5
    assert not rows["west_5_shifted_ids"].comparable
    with pytest.raises(PySparkException):
        total_center_shift_strict(spark, d).collect()


def test_colors_cycle_by_id(spark):
    from geocluster.operators.layers import PALETTE, color_of

    df = spark.createDataFrame([(i,) for i in [-1, 0, 1, 2, 3, 4, 5, 6]], "cluster_id int")
    got = [r.c for r in df.select(color_of(F.col("cluster_id")).alias("c")).collect()]
    assert got == ["orange", *PALETTE, "blue", "red"]


def test_extent_is_not_clamped(spark):
    from geocluster.operators.aggregates import bounding_box

    df = spark.createDataFrame([(89.0, 179.0), (10.0, -179.5)], "lat double, lon double")
    r = bounding_box(df, 2.0).first()
    assert (r.lat_min, r.lat_max, r.lon_min, r.lon_max, r.n_points) == (8.0, 91.0, -181.5, 181.0, 2)


def test_cluster_layers_join_centers(spark):
    from geocluster.operators.layers import cluster_layers

    pts = spark.createDataFrame([(0, 1.0, 2.0), (7, 3.0, 4.0)], "cluster_id int, lat double, lon double")
    centers = spark.createDataFrame([(0, 1.5, 2.5)], "cluster_id int, lat double, lon double")
    got = {r.cluster_id: r for r in cluster_layers(pts, centers).collect()}
    assert got[0].center_lat == 1.5 and got[0].color == "blue" and got[0].label == "0"
    assert got[7].center_lat is None and got[7].color == "green"


@pytest.mark.parametrize("crowd", [2000, 7])
def test_co_location_matches_all_pairs(spark, monkeypatch, crowd):
    import datetime
    import math
    import random

    from geocluster.operators import colocation
    from geocluster.operators.colocation import co_located_pairs

    monkeypatch.setattr(colocation, "CROWD", crowd)  # 7: every cube of the crowd is split
    rnd = random.Random(4)
    t0 = datetime.datetime(2026, 3, 1, 12, 0)
    rows = []
    for i in range(600):
        # Made-up reports: 40 devices crowded into a few square kilometres over three minutes.
        rows.append((f"dev-{rnd.randrange(40):02d}", t0 + datetime.timedelta(minutes=rnd.randrange(3)),
                     34.0 + rnd.random() * 0.02, -118.0 + rnd.random() * 0.02))
    rows += rows[:30]
    df = spark.createDataFrame(rows, "device_id string, slot timestamp, lat double, lon double")
    got = {}
    found = co_located_pairs(df).collect()
    assert len(found) == len(set(found))
    for r in found:
        k = (r.device_a, r.device_b, r.slot)
        got[k] = min(got.get(k, math.inf), r.distance_km)

    def vec(lat, lon):
        p, l = math.radians(lat), math.radians(lon)
        return (6371 * math.cos(p) * math.cos(l), 6371 * math.cos(p) * math.sin(l), 6371 * math.sin(p))

    want = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] == b[1]:
                d = math.dist(vec(a[2], a[3]), vec(b[2], b[3]))
                if d <= 0.5:
                    k = (a[0], b[0], a[1])
                    want[k] = min(want.get(k, math.inf), d)
    assert len(want) > 50
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_dwell_cells_match_a_sorted_walk(spark):
    import datetime
    import math
    import random

    from geocluster.plans.devices import dwell_cells

    rnd = random.Random(9)
    t0 = datetime.datetime(2026, 3, 1)
    rows = []
    for i in range(400):
        # Made-up reports of three devices wandering over a few cells for two hours.
        rows.append((f"dev-{rnd.randrange(3)}", t0 + datetime.timedelta(seconds=rnd.randrange(7200)),
                     34.0 + rnd.random() * 2, -118.0 + rnd.random() * 2))
    rows += rows[:20]
    df = spark.createDataFrame(rows, "device_id string, ts timestamp_ntz, lat double, lon double")
    want = {}
    for dev in {r[0] for r in rows}:
        track = sorted((r[1], r[2], r[3]) for r in rows if r[0] == dev)
        for a, b in zip(track, track[1:]):
            ca, cb = (math.floor(a[1]), math.floor(a[2])), (math.floor(b[1]), math.floor(b[2]))
            if ca == cb:
                k = (dev, *ca)
                s, n = want.get(k, (0, 0))
                want[k] = (s + int((b[0] - a[0]).total_seconds()), n + 1)
    got = {(r.device_id, r.cell_lat, r.cell_lon): (r.dwell_s, r.n_gaps) for r in dwell_cells(df).collect()}
    assert got == want
