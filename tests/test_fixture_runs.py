"""Whole k-means runs on a point set derived from the events table.

Five hubs in the western United States with about two degrees of jitter; the
expected seeds, pass counts and centers were computed independently from the
same formulas (NumPy, and a recursive SQL query at the middle scale).
"""

import pytest

from geocluster.operators.kmeans import kmeans, sample_distinct
from pyspark.sql import functions as F

# Integer hub centers (degrees times 10,000) and the jitter rule, per hub = user_id mod 5.
GEO_POINTS_SQL = """
SELECT event_id AS point_id,
       CAST(CASE user_id % 5 WHEN 0 THEN 340500 WHEN 1 THEN 377700 WHEN 2 THEN 334500
                             WHEN 3 THEN 455200 ELSE 395300 END
            + (event_id * 7919) % 40001 - 20000 AS DOUBLE) / 10000 AS lat,
       CAST(CASE user_id % 5 WHEN 0 THEN -1182500 WHEN 1 THEN -1224200 WHEN 2 THEN -1120700
                             WHEN 3 THEN -1226800 ELSE -1198100 END
            + (event_id * 104729) % 39989 - 19994 AS DOUBLE) / 10000 AS lon
FROM events
"""

SEEDS = {
    "sf0.001": [514, 342, 716, 14, 239],
    "sf0.01": [2999, 6492, 9377, 5414, 3174],
    "sf0.1": [27788, 31865, 47439, 34061, 47204],
}
ITERATIONS = {"sf0.001": 6, "sf0.01": 13, "sf0.1": 12}
CENTERS = {
    "sf0.001": [
        (38.795115, -120.993654, 392),
        (33.385774, -112.042157, 216),
        (35.293202, -118.623268, 99),
        (45.608626, -122.750876, 186),
        (33.126984, -118.100740, 107),
    ],
    "sf0.01": [
        (33.459329, -112.046575, 2063),
        (34.016692, -118.236470, 2021),
        (37.613499, -122.401139, 1940),
        (45.495646, -122.731833, 1965),
        (39.664350, -119.828412, 2011),
    ],
}


def geo_points(spark, data_root, scale):
    spark.read.parquet(f"{data_root}/{scale}/events.parquet").createOrReplaceTempView("events")
    return spark.sql(GEO_POINTS_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_seeds(spark, data_root, scale):
    pts = geo_points(spark, data_root, scale)
    rows = sample_distinct(pts, F.col("point_id").cast("string"), 5, 1, ("point_id",))
    assert [r.point_id for r in rows] == SEEDS[scale]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_whole_run(spark, data_root, scale):
    r = kmeans(geo_points(spark, data_root, scale), 5, id_col="point_id")
    assert r.iterations[()] == ITERATIONS[scale]
    got = [(row.lat, row.lon, row.n_points) for row in r.centers.orderBy("cluster_id").collect()]
    for (lat, lon, n), (wlat, wlon, wn) in zip(got, CENTERS[scale]):
        assert lat == pytest.approx(wlat, abs=1e-6)
        assert lon == pytest.approx(wlon, abs=1e-6)
        assert n == wn


def test_largest_scale_pass_count_and_sizes(spark, data_root):
    pts = geo_points(spark, data_root, "sf0.1")
    r = kmeans(pts, 5, id_col="point_id")
    assert r.iterations[()] == ITERATIONS["sf0.1"]
    assert sum(row.n_points for row in r.centers.collect()) == pts.count()
