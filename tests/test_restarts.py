"""Streams and loads that stop and restart give the same rows as one batch run."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_equal
from geocluster.functions.parsing import parse_report_time
from geocluster.operators.nearest import Center, assign_nearest
from geocluster.plans.devices import LATEST_ORDER, device_latest_location, latest_locations
from geocluster.plans.runs import run_summary
from geocluster.sources.device_status import N_FIELDS, device_etl, with_fields
from geocluster.sources.keyed_table import merge_into, read_current
from geocluster.sources.tables import read_table
from geocluster.streaming import device_stream as ds
from geocluster.streaming import keyed_stream_table
from geocluster.streaming.incremental import load_new_files, read_loaded

COLUMNS = ds.STREAM_COLUMNS


def split_source(spark, data_dir, target, parts=4):
    """Copy the raw table into several files in order of arrival, as if delivered one by one."""
    raw = read_table(spark, data_dir, "device_status_raw")
    part = F.ntile(parts).over(Window.orderBy("received_at", "source_file", "line_no"))
    rows = raw.withColumn("part", part).persist()
    for i in range(parts):
        rows.where(F.col("part") == i + 1).drop("part").coalesce(1).write.parquet(f"{target}/drop-{i}")
    return raw


def stream_source(spark, folder):
    return ds.raw_stream(spark, folder + "/*", max_files_per_trigger=1)


def cleaned(raw):
    return device_etl(raw).where("ts is not null")


def late_lines(raw):
    """The late-line report in one batch."""
    timed = with_fields(raw).withColumn("t", F.when(F.col("n_fields") == N_FIELDS, parse_report_time(F.get("fields", 0))))
    delay = F.floor(F.expr("timestampdiff(microsecond, t, received_at)") / 1_000_000)
    late = F.count(F.when(F.col("d") > 3600, 1))
    return timed.withColumn("d", delay).groupBy("source_file").agg(F.count("*"), F.count("d"), late, F.max("d"))


def windows(raw):
    slot = F.date_trunc("hour", "ts") + F.expr("make_dt_interval(0, 0, 10 * cast(floor(minute(ts) / 10) as int))")
    return cleaned(raw).groupBy(slot.alias("w"), "manufacturer").agg(F.count("*"), F.countDistinct("device_id"))


CENTERS = [Center(0, 0.0, 0.0, 6371.0, 0.0, 0.0), Center(1, 90.0, 0.0, 0.0, 0.0, 6371.0), Center(2, 0.0, -90.0, 0.0, -6371.0, 0.0)]
STREAMS = {
    "cleaning": (ds.start_stream_etl, lambda s, out, cp: s.read.parquet(out).select(*COLUMNS), lambda raw: device_etl(raw).select(*COLUMNS)),
    "latest location": (
        ds.start_latest_location_stream,
        lambda s, out, cp: ds.read_latest_locations(s, out),
        lambda raw: latest_locations(device_etl(raw)).select("device_id", *LATEST_ORDER, "n_reports"),
    ),
    "density grid": (
        ds.start_density_stream,
        lambda s, out, cp: ds.read_density_grid(s, out),
        lambda raw: cleaned(raw).groupBy(F.to_date("ts"), F.expr("int(floor(lat))"), F.expr("int(floor(lon))")).count(),
    ),
    "late lines": (ds.start_late_line_stream, lambda s, out, cp: ds.read_late_lines(s, out), late_lines),
    "windows": (
        ds.start_window_counts_stream,
        lambda s, out, cp: ds.read_final_windows(s, out).unionByName(ds.read_open_windows(s, cp)),
        windows,
    ),
    "nearest center": (
        lambda lines, out, cp, **kw: ds.start_assign_stream(lines, CENTERS, out, cp, **kw),
        lambda s, out, cp: ds.center_counts(s.read.parquet(out)),
        lambda raw: ds.center_counts(assign_nearest(device_etl(raw), CENTERS, "chord")),
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_stopped_and_restarted_equals_one_batch(spark, data_root, scratch, monkeypatch, name):
    monkeypatch.setattr(keyed_stream_table, "SNAPSHOT_EVERY", 2)
    start, read, at_once = STREAMS[name]
    raw = split_source(spark, f"{data_root}/odd", f"{scratch}/in")
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    q = start(stream_source(spark, f"{scratch}/in"), out, cp, available_now=False)
    while q.lastProgress is None:
        q.awaitTermination(0.5)
    q.stop()
    ds._finish(start(stream_source(spark, f"{scratch}/in"), out, cp))
    ds._finish(start(stream_source(spark, f"{scratch}/in"), out, cp))
    got = read(spark, out, cp)
    ok, msg = rows_equal(got.collect(), [tuple(r) for r in at_once(raw).collect()], got.columns)
    assert ok, msg


def test_stream_table_takes_replayed_and_half_written_batches_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_stream_table, "SNAPSHOT_EVERY", 3)
    total = lambda parts: parts.groupBy("k").agg(F.sum("n").alias("n"))
    path = f"{scratch}/table"
    half_written(f"{path}/batch-00000001-0")
    half_written(f"{path}/table-00000002-0")
    for batch in (0, 1, 1, 2, 2, 3, 3):
        keyed_stream_table.add_batch(spark.createDataFrame([("a", 1), ("b", batch)], "k string, n long"), path, batch, total)
    parts = keyed_stream_table.read_parts(spark, path)
    assert {tuple(r) for r in total(parts).collect()} == {("a", 4), ("b", 6)}
    assert parts.count() == 4  # the snapshot of batches 0 to 2, and batch 3


def test_incremental_load_after_a_stopped_run(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/odd", "device_status_raw")
    target = f"{scratch}/load"
    first_files = raw.select("source_file").distinct().orderBy("source_file").limit(5)
    part = raw.join(first_files, "source_file", "left_semi")
    assert load_new_files(spark, part, target) == 1
    assert load_new_files(spark, raw, target, stop_before_ledger=True) == 2
    assert load_new_files(spark, raw, target) == 3
    assert load_new_files(spark, raw, target) is None
    got = read_loaded(spark, target)
    want = device_etl(raw).select(*COLUMNS)
    ok, msg = rows_equal(got.collect(), [tuple(r) for r in want.collect()], COLUMNS)
    assert ok, msg


def half_written(folder):
    """What a run leaves that is killed while it writes."""
    os.makedirs(f"{folder}/_temporary/0")


def test_incremental_load_after_a_crash_while_writing(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/odd", "device_status_raw")
    target = f"{scratch}/load"
    half_written(f"{target}/data/load_id=1")
    assert load_new_files(spark, raw, target) == 2
    half_written(f"{target}/data/load_id=3")
    assert load_new_files(spark, raw, target) is None
    assert read_loaded(spark, target).count() == device_etl(raw).count()


def test_incremental_load_after_a_crash_while_committing_the_ledger(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/odd", "device_status_raw")
    target = f"{scratch}/load"
    files = raw.select("source_file").distinct().orderBy("source_file")
    assert load_new_files(spark, raw.join(files.limit(3), "source_file", "left_semi"), target) == 1
    assert load_new_files(spark, raw, target, stop_before_ledger=True) == 2
    unmarked = files.limit(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unmarked.parquet(f"{target}/ledger/load_id=2")  # only some of the files, and no success marker
    assert load_new_files(spark, raw, target) == 3
    got = read_loaded(spark, target)
    ok, msg = rows_equal(got.collect(), [tuple(r) for r in device_etl(raw).select(*COLUMNS).collect()], COLUMNS)
    assert ok, msg


def test_merge_after_a_crash_while_writing(spark, scratch):
    path = f"{scratch}/table"
    rows = lambda *x: spark.createDataFrame(x, "id int, v string")
    half_written(f"{path}/version=00000001")
    merge_into(spark, path, rows((1, "a"), (2, "b")), ["id"])
    half_written(f"{path}/version=00000003")
    merged = merge_into(spark, path, rows((2, "c")), ["id"])
    assert {tuple(r) for r in merged.collect()} == {(1, "a"), (2, "c")} == {tuple(r) for r in read_current(spark, path).collect()}


def test_keyed_merges_are_idempotent(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    path = f"{scratch}/latest"
    first = sorted(map(tuple, device_latest_location(spark, data_dir, path).collect()))
    second = sorted(map(tuple, device_latest_location(spark, data_dir, path).collect()))
    assert first == second
    catalog = f"{scratch}/catalog"
    a = sorted(map(tuple, run_summary(spark, data_dir, catalog).collect()))
    b = sorted(map(tuple, run_summary(spark, data_dir, catalog).collect()))
    assert a == b
    assert len(os.listdir(catalog)) >= 2


def test_stream_jobs_read_a_table_stored_as_a_folder(spark, data_root, scratch):
    data_dir = f"{scratch}/tables"
    raw = read_table(spark, f"{data_root}/sf0.001", "device_status_raw")
    raw.repartition(3).write.parquet(f"{data_dir}/device_status_raw.parquet")
    got = ds.device_status_stream_etl(spark, data_dir, work_dir=f"{scratch}/work").select(*COLUMNS)
    want = device_etl(raw).select(*COLUMNS)
    ok, msg = rows_equal(got.collect(), [tuple(r) for r in want.collect()], COLUMNS)
    assert ok, msg
