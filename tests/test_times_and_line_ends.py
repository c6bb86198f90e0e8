"""Results that must not depend on the session time zone or on stray line ends."""

import pytest
from pyspark.sql import functions as F

from geocluster.functions.parsing import parse_decimal, parse_int32, parse_report_time, strip_cr
from geocluster.functions.times import micros_between, minute_of, plus_micros, seconds_between
from geocluster.plans import clustering, devices, points
from geocluster.streaming import device_stream

ZONES = ("UTC", "America/Los_Angeles")


@pytest.fixture
def in_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda zone: spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_inside_a_daylight_saving_gap(spark, in_zone):
    times = "timestamp_ntz'2026-03-08 01:59:58.5' as a, timestamp_ntz'2026-03-08 02:30:01.25' as b"
    for zone in ZONES:
        in_zone(zone)
        a, b = F.col("a"), F.col("b")
        row = spark.sql(f"select {times}").select(seconds_between(a, b), micros_between(b, a), minute_of(b).cast("string"), plus_micros(a, F.lit(1_500_001)).cast("string")).first()
        assert tuple(row) == (1802, -1_802_750_000, "2026-03-08 02:30:00", "2026-03-08 02:00:00.000001")


@pytest.mark.parametrize(
    "job",
    [devices.device_track_length, devices.device_speed_alerts, devices.device_dwell_cells, devices.co_located_devices, devices.device_status_late_lines, device_stream.stream_window_counts],
)
def test_jobs_give_equal_rows_in_any_zone(spark, data_root, in_zone, job):
    found = []
    for zone in ZONES:
        in_zone(zone)
        df = job(spark, f"{data_root}/sf0.001")
        text = [F.round(c, 6).cast("string") if t == "double" else F.col(c).cast("string") for c, t in df.dtypes]
        found.append(sorted(map(str, df.select(*text).collect())))
    assert found[0] == found[1]


def test_values_followed_by_a_line_end_are_no_numbers(spark):
    rows = spark.createDataFrame([("1",), ("1\n",), ("1\r",)], "v string")
    assert [tuple(r) for r in rows.select(parse_decimal(F.col("v")), parse_int32(F.col("v"))).collect()] == [(1.0, 1), (None, None), (None, None)]
    late = spark.createDataFrame([("2026-03-01:10:00:00\n",)], "v string")
    assert late.select(parse_report_time(F.col("v"))).first()[0] is None
    assert spark.createDataFrame([("1,2\r\r",)], "v string").select(strip_cr(F.col("v"))).first()[0] == "1,2\r"


def test_point_file_report_is_saved(spark, data_root, scratch):
    report = points.point_file_report(spark, f"{data_root}/odd", f"{scratch}/report")
    assert sorted(map(str, report.collect())) == sorted(map(str, spark.read.parquet(f"{scratch}/report").collect()))


def test_both_distances_cluster_alike(spark, data_root):
    """Arc length rises with the chord, so runs by either give the same sizes from the same start."""
    data_dir = f"{data_root}/sf0.001"
    chord, arc = (job(spark, data_dir).orderBy("cluster_id").collect() for job in (clustering.kmeans_chord, clustering.kmeans_great_circle))
    assert [r["n_points"] for r in chord] == [r["n_points"] for r in arc]
    assert clustering.kmeans_chord_assignments(spark, data_dir).groupBy("cluster_id").count().orderBy("cluster_id").toPandas()["count"].tolist() == [r["n_points"] for r in chord]
