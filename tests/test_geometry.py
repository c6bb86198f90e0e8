"""Known distances and centroids, and the laws between the two metrics."""

import math

import pytest
from pyspark.sql import functions as F

from geocluster.functions.geometry import chord_km, haversine_km, vector_to_latlon, with_cartesian
from geocluster.operators.aggregates import cluster_centroids

# (from, to, chord km, great-circle km), computed from the formulas.
KNOWN = [
    ((0, 0), (0, 1), 111.193515, 111.194927),
    ((0, 0), (0, 90), 9009.954606, 10007.543398),
    ((0, 0), (0, 180), 12742.000000, 20015.086796),
    ((0, 179), (0, -179), 222.378563, 222.389853),
    ((34.05, -118.25), (37.77, -122.42), 558.386128, 558.565005),
]


def test_known_distances(spark):
    rows = [(a[0] * 1.0, a[1] * 1.0, b[0] * 1.0, b[1] * 1.0) for a, b, _, _ in KNOWN]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    got = df.select(
        chord_km("lat1", "lon1", "lat2", "lon2").alias("c"), haversine_km("lat1", "lon1", "lat2", "lon2").alias("h")
    ).collect()
    for (_, _, c, h), r in zip(KNOWN, got):
        assert r.c == pytest.approx(c, abs=1e-6)
        assert r.h == pytest.approx(h, abs=1e-6)


def test_poles_and_antipodes_are_finite(spark):
    df = spark.createDataFrame(
        [(90.0, 0.0, -90.0, 0.0), (0.0, 0.0, 0.0, 180.0), (89.99, 0.0, -89.99, 180.0), (45.0, 10.0, -45.0, -170.0)],
        "lat1 double, lon1 double, lat2 double, lon2 double",
    )
    for r in df.select(haversine_km("lat1", "lon1", "lat2", "lon2").alias("h")).collect():
        assert math.isfinite(r.h) and r.h <= math.pi * 6371.0 + 1e-6


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "lat1 double, lon1 double, lat2 double, lon2 double")
    r = df.select(haversine_km("lat1", "lon1", "lat2", "lon2").alias("h"), chord_km("lat1", "lon1", "lat2", "lon2").alias("c")).first()
    assert r.h is None and r.c is None


def test_chord_never_exceeds_arc_and_both_are_symmetric(spark):
    df = spark.range(500).select(
        (F.rand(1) * 180 - 90).alias("lat1"), (F.rand(2) * 360 - 180).alias("lon1"),
        (F.rand(3) * 180 - 90).alias("lat2"), (F.rand(4) * 360 - 180).alias("lon2"),
    )
    out = df.select(
        chord_km("lat1", "lon1", "lat2", "lon2").alias("c"),
        haversine_km("lat1", "lon1", "lat2", "lon2").alias("h"),
        haversine_km("lat2", "lon2", "lat1", "lon1").alias("h2"),
        chord_km("lat2", "lon2", "lat1", "lon1").alias("c2"),
    ).collect()
    for r in out:
        assert r.c <= r.h + 1e-9
        assert r.h == pytest.approx(r.h2, abs=1e-9)
        assert r.c == pytest.approx(r.c2, abs=1e-9)


def test_vector_round_trip(spark):
    df = spark.range(300).select((F.rand(5) * 178 - 89).alias("lat"), (F.rand(6) * 358 - 179).alias("lon"))
    lat, lon = vector_to_latlon("x", "y", "z")
    for r in with_cartesian(df).select("lat", "lon", lat.alias("lat2"), lon.alias("lon2")).collect():
        assert r.lat2 == pytest.approx(r.lat, abs=1e-9)
        assert r.lon2 == pytest.approx(r.lon, abs=1e-9)


# Members and their centroid under the mean_z and spherical rules.
CENTROIDS = [
    ([(0, 0), (0, 2)], (0, 1), (0, 1)),
    ([(30, 10), (50, 10)], (39.273450, 10), (40, 10)),
    ([(60, 0), (60, 90)], (60, 45), (67.792346, 45)),
]


@pytest.mark.parametrize("members,mean_z,spherical", CENTROIDS)
def test_centroid_rules(spark, members, mean_z, spherical):
    df = spark.createDataFrame([(0, float(a), float(b)) for a, b in members], "cluster_id int, lat double, lon double")
    for rule, want in (("mean_z", mean_z), ("spherical", spherical)):
        r = cluster_centroids(df, centroid=rule).first()
        assert r.lat == pytest.approx(want[0], abs=1e-6)
        assert r.lon == pytest.approx(want[1], abs=1e-6)


def test_centroid_across_antimeridian(spark):
    df = spark.createDataFrame([(0, 10.0, 179.0), (0, 10.0, -179.0)], "cluster_id int, lat double, lon double")
    r = cluster_centroids(df).first()
    assert r.lat == pytest.approx(10.0, abs=1e-6)
    assert abs(r.lon) == pytest.approx(180.0, abs=1e-6)
