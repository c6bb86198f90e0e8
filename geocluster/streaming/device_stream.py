"""Structured Streaming jobs over arriving telemetry lines.

The source is a folder of Parquet files with the raw-line schema; files are
taken in arrival order and each trigger cleans what arrived. Progress lives in
a checkpoint folder, so a stopped job resumes where it stopped:

- cleaning and labelling are stateless and write through Spark's file sink,
  which commits each batch exactly once;
- the per-device latest location, the density grid and the late-line report merge
  each batch into a keyed table (see :mod:`keyed_stream_table`), so arrival order
  and replays never matter;
- the ten-minute window counts use Spark's watermarked state, which drops
  only rows later than the allowed lateness, and write each window once it is final.

A backlog is worked off in batches of at most ``BATCH_BYTES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geocluster.functions.parsing import parse_report_time
from geocluster.functions.times import micros_between, plus_micros
from geocluster.operators.nearest import Center, assign_nearest, collect_centers
from geocluster.plans.devices import LATEST_ORDER
from geocluster.session import fresh_dir
from geocluster.sources.center_sets import center_set
from geocluster.sources.device_status import ETL_COLUMNS, N_FIELDS, device_etl, with_fields
from geocluster.sources.tables import CENTER_SETS, DEVICE_STATUS_RAW, DEVICE_STATUS_RAW_SCHEMA, read_table, table_path
from geocluster.streaming.keyed_stream_table import add_batch, append_once, read_appended, read_parts

STREAM_COLUMNS = ["source_file", "line_no", *ETL_COLUMNS]
#: Size of the files that one batch takes at most (but always one file).
BATCH_BYTES = 256 * 2**30


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def raw_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of raw telemetry lines from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(DEVICE_STATUS_RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    limit = ("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else ("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.option(*limit).parquet(source_dir)


def _table_stream(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """The raw table of a data folder, read as a stream.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as a single file is picked out of the data folder by name.
    """
    path = table_path(data_dir, DEVICE_STATUS_RAW)
    files = spark.read.parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{DEVICE_STATUS_RAW}.parquet")
    if single:
        return raw_stream(spark, data_dir, f"{DEVICE_STATUS_RAW}.parquet", **kw)
    return raw_stream(spark, path, **kw)


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


# Cleaning -------------------------------------------------------------------


def start_stream_etl(lines: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean arriving lines and append them, with their file and line, to ``output_dir``."""
    clean = device_etl(lines).select(*STREAM_COLUMNS)
    return _run(clean.writeStream.format("parquet").outputMode("append").option("path", output_dir), checkpoint, available_now)


def device_status_stream_etl(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The cleaning job as a stream over the raw table; returns the output table."""
    work = work_dir or fresh_dir(spark, "device_status_stream_etl")
    _finish(start_stream_etl(_table_stream(spark, data_dir), f"{work}/output", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/output")


# Latest location ------------------------------------------------------------


def _latest_partial(batch: DataFrame) -> DataFrame:
    r = device_etl(batch).where(F.col("ts").isNotNull()).withColumnRenamed("ts", "last_ts")
    return r.select("device_id", F.struct(*LATEST_ORDER).alias("best"), F.lit(1).cast("bigint").alias("n"))


def _latest_combined(parts: DataFrame) -> DataFrame:
    return parts.groupBy("device_id").agg(F.max("best").alias("best"), F.sum("n").alias("n"))


def start_latest_location_stream(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch's newest report per device into the keyed table."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        add_batch(_latest_partial(batch), table, batch_id, _latest_combined)

    return _run(lines.writeStream.foreachBatch(upsert), checkpoint, available_now)


def read_latest_locations(spark: SparkSession, table: str) -> DataFrame:
    """Current location per device: its greatest report, and how many it sent."""
    parts = read_parts(spark, table)
    if parts is None:
        return spark.createDataFrame([], "device_id string, last_ts timestamp_ntz, lat double, lon double, manufacturer string, model string, n_reports bigint")
    return _latest_combined(parts).select("device_id", *[F.col(f"best.{c}").alias(c) for c in LATEST_ORDER], F.col("n").alias("n_reports"))


def device_latest_location_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep the per-device current location up to date from the telemetry stream."""
    work = work_dir or fresh_dir(spark, "device_latest_location_stream")
    _finish(start_latest_location_stream(_table_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint"))
    return read_latest_locations(spark, f"{work}/table")


# Window counts --------------------------------------------------------------


def as_instant(ts_ntz) -> F.Column:
    """The instant whose UTC reading is the given zone-less time."""
    return F.timestamp_micros(micros_between(_epoch(), ts_ntz))


def as_local(instant) -> F.Column:
    """The zone-less time that reads like the UTC reading of an instant."""
    return plus_micros(_epoch(), F.unix_micros(instant))


def _per_maker(counts: DataFrame) -> DataFrame:
    """Counts per window and maker from those per device."""
    per_device = counts.select(as_local(F.col("w.start")).alias("window_start"), "manufacturer", "n")
    return per_device.groupBy("window_start", "manufacturer").agg(F.sum("n").alias("n_reports"), F.count(F.lit(1)).alias("n_devices"))


def start_window_counts_stream(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    lateness: str = "3 days",
    window: str = "10 minutes",
    available_now: bool = True,
) -> StreamingQuery:
    """Counts per ten-minute report window and maker, with a watermark.

    Spark keeps the running count of each (window, maker, device) in its state
    store. A window is final once the watermark (greatest report time minus
    ``lateness``) passes its end: then its counts are added to ``table``, once, and its
    state goes. Rows arriving after that are dropped.
    """
    clean = device_etl(lines).where(F.col("ts").isNotNull()).withColumn("event_time", as_instant(F.col("ts")))
    counts = (
        clean.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window).alias("w"), "manufacturer", "device_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        append_once(_per_maker(batch), table, batch_id)

    return _run(counts.writeStream.outputMode("append").foreachBatch(add), checkpoint, available_now)


def read_final_windows(spark: SparkSession, table: str) -> DataFrame:
    """The windows that no later line can change."""
    final = read_appended(spark, table)
    return spark.createDataFrame([], "window_start timestamp_ntz, manufacturer string, n_reports bigint, n_devices bigint") if final is None else final


def read_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts so far of windows that are not final, from the state of a stopped stream."""
    state = spark.read.format("statestore").load(checkpoint)
    return _per_maker(state.select(F.col("key.window").alias("w"), "key.manufacturer", F.col("value.count").alias("n")))


def stream_window_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming counts of cleaned reports per maker in ten-minute windows: final ones, and open ones so far."""
    work = work_dir or fresh_dir(spark, "stream_window_counts")
    _finish(start_window_counts_stream(_table_stream(spark, data_dir), f"{work}/final", f"{work}/checkpoint"))
    return read_final_windows(spark, f"{work}/final").unionByName(read_open_windows(spark, f"{work}/checkpoint"))


# Labelling against fixed centers --------------------------------------------


def start_assign_stream(
    lines: DataFrame, centers: list[Center], output_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Label each arriving report with its nearest center (chord) and append it."""
    labelled = assign_nearest(device_etl(lines), centers, "chord").select(*STREAM_COLUMNS, "cluster_id", "distance_km")
    return _run(labelled.writeStream.format("parquet").outputMode("append").option("path", output_dir), checkpoint, available_now)


def center_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_reports"), F.countDistinct("device_id").alias("n_devices")
    )


def stream_assign_to_centers(spark: SparkSession, data_dir: str, set_name: str = "west_5", work_dir: str | None = None) -> DataFrame:
    """Label arriving reports with their nearest center of a fixed set; counts per center."""
    work = work_dir or fresh_dir(spark, "stream_assign_to_centers")
    centers = collect_centers(center_set(read_table(spark, data_dir, CENTER_SETS), set_name))
    _finish(start_assign_stream(_table_stream(spark, data_dir), centers, f"{work}/output", f"{work}/checkpoint"))
    return center_counts(spark.read.parquet(f"{work}/output"))


# Density grid ---------------------------------------------------------------


def _grid_partial(batch: DataFrame) -> DataFrame:
    r = device_etl(batch).where(F.col("ts").isNotNull())
    return r.select(
        F.to_date("ts").alias("report_day"),
        F.floor("lat").cast("int").alias("cell_lat"),
        F.floor("lon").cast("int").alias("cell_lon"),
        F.lit(1).cast("bigint").alias("n_reports"),
    )


def _grid_combined(parts: DataFrame) -> DataFrame:
    return parts.groupBy("report_day", "cell_lat", "cell_lon").agg(F.sum("n_reports").alias("n_reports"))


def start_density_stream(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add each batch's report counts per day and one-degree cell to the grid table."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch(_grid_partial(batch), table, batch_id, _grid_combined)

    return _run(lines.writeStream.foreachBatch(add), checkpoint, available_now)


def read_density_grid(spark: SparkSession, table: str) -> DataFrame:
    parts = read_parts(spark, table)
    if parts is None:
        return spark.createDataFrame([], "report_day date, cell_lat int, cell_lon int, n_reports bigint")
    return _grid_combined(parts)


def stream_density_grid(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running density grid of reports per day and one-degree cell."""
    work = work_dir or fresh_dir(spark, "stream_density_grid")
    _finish(start_density_stream(_table_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint"))
    return read_density_grid(spark, f"{work}/table")


# Late lines -----------------------------------------------------------------


def _late_partial(batch: DataFrame, late_s: int) -> DataFrame:
    timed = F.when(F.col("n_fields") == N_FIELDS, parse_report_time(F.get("fields", 0)))
    delay = F.floor(micros_between(timed, F.col("received_at")) / F.lit(1_000_000)).cast("bigint")
    return with_fields(batch).withColumn("delay_s", delay).select(
        "source_file",
        F.lit(1).cast("bigint").alias("n_lines"),
        F.col("delay_s").isNotNull().cast("bigint").alias("n_timed"),
        F.coalesce((F.col("delay_s") > late_s).cast("bigint"), F.lit(0)).alias("n_late"),
        F.col("delay_s").alias("max_delay_s"),
    )


def _late_combined(parts: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("n_lines", "n_timed", "n_late")]
    return parts.groupBy("source_file").agg(*sums, F.max("max_delay_s").alias("max_delay_s"))


def start_late_line_stream(lines: DataFrame, table: str, checkpoint: str, late_s: int = 3600, available_now: bool = True) -> StreamingQuery:
    """Add each batch's counts of timed and late lines per telemetry file to the report table."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch(_late_partial(batch, late_s), table, batch_id, _late_combined)

    return _run(lines.writeStream.foreachBatch(add), checkpoint, available_now)


def read_late_lines(spark: SparkSession, table: str) -> DataFrame:
    """Per telemetry file: lines, those with a report time, late ones and the largest delay so far."""
    parts = read_parts(spark, table)
    if parts is None:
        return spark.createDataFrame([], "source_file string, n_lines bigint, n_timed bigint, n_late bigint, max_delay_s bigint")
    return _late_combined(parts)


def stream_late_line_report(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running count per telemetry file of lines received over an hour after their report time."""
    work = work_dir or fresh_dir(spark, "stream_late_line_report")
    _finish(start_late_line_stream(_table_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint"))
    return read_late_lines(spark, f"{work}/table")
