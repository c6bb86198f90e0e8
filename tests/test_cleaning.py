"""Cleaning and reading rules on hand-made lines.

All device lines, names and ids below are made up for the tests.
"""

import datetime

import pytest

from geocluster.sources.device_status import device_etl, format_device_location, quarantine
from geocluster.sources.points import line_status, read_points
from geocluster.sources.runs import read_run_assignments

RAW = "source_file string, line_no bigint, received_at timestamp_ntz, value string"
T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)


def line(name="Alder A10", dev="dev-1", lat="34.5", lon="-118.25", ts="2026-03-01:11:59:58", sep=","):
    fields = [ts, name, dev, "1", "20", "30", "enabled", "disabled", "connected", "40", "50", "60", lat, lon]
    return sep.join(fields)


def raw(spark, values):
    return spark.createDataFrame([("f", i, T0, v) for i, v in enumerate(values)], RAW)


def test_all_delimiters_and_mixed_lines(spark):
    values = [line(), line(sep="|"), line(sep="/"), line().replace(",", "|", 3)]
    out = device_etl(raw(spark, values)).collect()
    assert len(out) == 4
    assert {(r.lat, r.lon, r.manufacturer, r.model) for r in out} == {(34.5, -118.25, "Alder", "A10")}


def test_field_count_rejects(spark):
    values = [
        line()[: line().rindex(",")],  # 13 fields
        line() + ",",  # trailing delimiter: 15 fields
        line(name="Cedar/Field Tab 3"),  # slash inside a name
        line(lat="N/A"),  # the slash of N/A is a delimiter too
    ]
    assert device_etl(raw(spark, values)).count() == 0
    reasons = [r.reason for r in quarantine(raw(spark, values)).collect()]
    assert reasons == ["field_count"] * 4


def test_model_rules(spark):
    values = [line(name="Cedar Field Tab 3"), line(name="Cedar"), line(name="Cedar  Two")]
    rows = {r.device_name: r for r in device_etl(raw(spark, values)).collect()}
    assert rows["Cedar Field Tab 3"].model == "Field"
    assert rows["Cedar"].model is None and rows["Cedar"].manufacturer == "Cedar"
    assert rows["Cedar  Two"].model == ""
    full = {r.device_name: r.model for r in device_etl(raw(spark, values), full_model=True).collect()}
    assert full["Cedar Field Tab 3"] == "Field Tab 3"


def test_one_word_name_still_writes_six_fields(spark):
    text = format_device_location(device_etl(raw(spark, [line(name="Cedar")]))).first().value
    assert text.split(",") == ["34.5", "-118.25", "2026-03-01:11:59:58", "manufacture Cedar", "model ", "dev-1"]


def test_zero_locations(spark):
    values = [line(lat="0", lon="0"), line(lat="0.0", lon="0.0"), line(lat="0", lon="10"), line(lat="10", lon="0")]
    kept = device_etl(raw(spark, values)).collect()
    assert sorted((r.lat, r.lon) for r in kept) == [(0.0, 10.0), (10.0, 0.0)]
    assert device_etl(raw(spark, values), drop_zero=False).count() == 4
    assert [r.reason for r in quarantine(raw(spark, values)).collect()] == ["zero_location"] * 2


@pytest.mark.parametrize("lat,lon", [("nan", "1"), ("NA", "1"), ("", "1"), ("91", "1"), ("1", "180.5"), ("Infinity", "1"), ("1e999", "1"), ("1d", "2")])
def test_bad_coordinates(spark, lat, lon):
    r = raw(spark, [line(lat=lat, lon=lon)])
    assert device_etl(r).count() == 0
    assert quarantine(r).first().reason == "bad_coordinate"


def test_padded_coordinates_and_signs(spark):
    out = device_etl(raw(spark, [line(lat=" 34.5 ", lon="+1.5e1")])).first()
    assert (out.lat, out.lon) == (34.5, 15.0)


@pytest.mark.parametrize("ts", ["2026-02-30:01:00:00", "2026-03-01 11:00:00", "2026-3-1:1:00:00", "", "2026-03-01:24:00:00"])
def test_bad_time_gives_null_but_keeps_row(spark, ts):
    out = device_etl(raw(spark, [line(ts=ts)])).collect()
    assert len(out) == 1 and out[0].ts is None


def test_time_in_daylight_saving_gap_is_kept_as_written(spark):
    out = device_etl(raw(spark, [line(ts="2026-03-08:02:30:00")])).first()
    assert out.ts == datetime.datetime(2026, 3, 8, 2, 30)


def test_blank_lines(spark):
    rows = quarantine(raw(spark, ["", "   ", "\t"])).collect()
    assert [r.reason for r in rows] == ["blank"] * 3
    assert rows[0].n_fields == 1


POINTS = "source_file string, line_no bigint, layout string, value string"


def points(spark, layout, values):
    return spark.createDataFrame([("p", i, layout, v) for i, v in enumerate(values)], POINTS)


def test_comma_points(spark):
    values = ["lat,lon", "34.5,-118.25", "34.5,-118.25,2026-03-01:00:00:00,manufacture A,model B,x", "", "  ",
              "nan,1", "91,0", "0,0", " 1.5\t, 2 ", "34.5,-118.25\r", "1e1,+2", "7"]
    got = [(r.lat, r.lon) for r in read_points(points(spark, "comma", values), "comma").orderBy("line_no").collect()]
    assert got == [(34.5, -118.25), (34.5, -118.25), (0.0, 0.0), (1.5, 2.0), (34.5, -118.25), (10.0, 2.0)]


def test_space_points_split_on_single_spaces(spark):
    values = ["34.5 -118.25", "34.5  -118.25", "34.5 -118.25 extra", "", " "]
    got = [(r.lat, r.lon) for r in read_points(points(spark, "space", values), "space").orderBy("line_no").collect()]
    assert got == [(34.5, -118.25), (34.5, -118.25)]


def test_tab_points_and_status(spark):
    values = ["34.5\t-118.25", "34.5\t-118.25\t9", "header\tx", "\r", " \t", "1\t2\r"]
    df = points(spark, "tab", values)
    assert read_points(df, "tab").count() == 3
    status = [r.status for r in line_status(df).orderBy("line_no").collect()]
    assert status == ["accepted", "accepted", "invalid", "blank", "blank", "accepted"]


def test_saved_lines(spark):
    rows = [(1, "part", i, v) for i, v in enumerate(["0,1,2", "00,1,2", "-0,1,2", " 3 , 4 , 5 ", "x,1,2", "1,2", "1,2,3,4", "", "9999999999,1,2", "1,91,2"])]
    df = spark.createDataFrame(rows, "run_id bigint, part_file string, line_no bigint, value string")
    got = [(r.cluster_id, r.lat, r.lon) for r in read_run_assignments(df).orderBy("line_no").collect()]
    assert got == [(0, 1.0, 2.0), (0, 1.0, 2.0), (0, 1.0, 2.0), (3, 4.0, 5.0)]


def test_invalid_lines_can_stop_the_job(spark):
    from pyspark.errors import PySparkException

    ok = raw(spark, [line(), "", line(lat="0", lon="0")])
    assert device_etl(ok, on_invalid="error").count() == 1
    for lat, lon in (("nan", "1"), ("1", "nan"), ("", "")):
        with pytest.raises(PySparkException):
            device_etl(raw(spark, [line(), line(lat=lat, lon=lon)]), on_invalid="error").collect()
    df = points(spark, "comma", ["1,2", "", "  "])
    assert read_points(df, "comma", on_invalid="error").count() == 1
    for bad in ("lat,lon", "1,x", "x,1", "7"):
        with pytest.raises(PySparkException):
            read_points(points(spark, "comma", ["1,2", bad]), "comma", on_invalid="error").collect()


def test_reading_text_files(spark, scratch):
    from geocluster.sources.device_status import read_device_files
    from geocluster.sources.points import read_point_files

    spark.createDataFrame([("1.5\t2.5",), ("x",)], "value string").coalesce(1).write.text(f"{scratch}/tab")
    got = read_point_files(spark, f"{scratch}/tab", "tab").collect()
    assert [(r.lat, r.lon) for r in got] == [(1.5, 2.5)] and got[0].source_file.startswith("file:")
    spark.createDataFrame([(line(),), (line(sep="|"),)], "value string").coalesce(1).write.text(f"{scratch}/dev")
    clean = device_etl(read_device_files(spark, f"{scratch}/dev")).collect()
    assert len(clean) == 2 and clean[0].device_id == "dev-1"
