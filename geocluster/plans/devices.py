"""Jobs over raw device telemetry lines (table ``device_status_raw``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geocluster.functions.geometry import haversine_km
from geocluster.functions.parsing import parse_int32
from geocluster.operators.aggregates import bounding_box, with_cell
from geocluster.operators.colocation import co_located_pairs
from geocluster.operators.nearest import assign_nearest
from geocluster.operators.tracks import track_segments
from geocluster.session import fresh_dir
from geocluster.sources.center_sets import center_set
from geocluster.sources.device_status import (
    ETL_COLUMNS,
    N_FIELDS,
    device_etl,
    filter_field_count,
    format_device_location,
    full_model_of,
    line_reason,
    manufacturer_of,
    model_of,
    parse_report_time,
    quarantine,
    with_fields,
)
from geocluster.plans.reference_sql import DEVICE_LOCATIONS as _DL, DEVICE_SPLIT as _DS, center_set as _cs_sql, chord as _chord, haversine as _hav, report_time as _rt, xyz as _xyz
from geocluster.functions.times import micros_between, minute_of, seconds_between
from geocluster.sources.keyed_table import merge_into
from geocluster.sources.sinks import write_device_locations
from geocluster.sources.tables import CENTER_SETS, DEVICE_STATUS_RAW, read_table

# The three device state words found in fields 3-11.
STATE_WORDS = ("enabled", "disabled", "connected")
# Positions at which the three states may start, depending on the maker.
STATE_STARTS = (6, 7, 9)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEVICE_STATUS_RAW, spread=True)


def device_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned device locations with their source file and line."""
    return device_etl(raw_lines(spark, data_dir))


def timed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_locations(spark, data_dir).where(F.col("ts").isNotNull())


def device_status_etl(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole cleaning job: raw lines to typed device locations, also saved as text.

    The six-field text lines go to ``output_dir`` (a fresh folder under the
    checkpoint root by default), replaced on rerun.
    """
    clean = device_locations(spark, data_dir)
    write_device_locations(format_device_location(clean), output_dir or fresh_dir(spark, "device_status_etl"))
    return clean.select(*ETL_COLUMNS)


def device_status_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent of all cleaned device locations, padded by ten degrees."""
    return bounding_box(device_locations(spark, data_dir), 10.0)


def device_status_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rejected lines with their first failed check, written to a quarantine table."""
    path = output_dir or fresh_dir(spark, "device_status_quarantine")
    quarantine(raw_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def device_status_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines accepted and lines rejected per reason."""
    s = line_reason(raw_lines(spark, data_dir)).withColumn("status", F.coalesce("reason", F.lit("accepted")))

    def n(status: str):
        return F.count(F.when(F.col("status") == status, 1)).alias(f"n_{status}")

    return s.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n("accepted"),
        n("blank"),
        n("field_count"),
        n("bad_coordinate"),
        n("zero_location"),
        F.count(F.when((F.col("status") == "accepted") & F.col("bad_time"), 1)).alias("n_bad_time"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def device_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned reports with the number of copies of each."""
    keys = ["device_id", "ts", "lat", "lon", "manufacturer", "model"]
    return device_locations(spark, data_dir).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_copies"))


def fourteen_field_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_field_count(with_fields(raw_lines(spark, data_dir)), N_FIELDS)


def device_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct device name split into maker, short model and full model."""
    names = fourteen_field_lines(spark, data_dir).select(F.get("fields", 1).alias("device_name"))
    counted = names.groupBy("device_name").agg(F.count(F.lit(1)).alias("n_lines"))
    n = F.col("device_name")
    return counted.select(
        "device_name",
        manufacturer_of(n).alias("manufacturer"),
        model_of(n).alias("model"),
        full_model_of(n).alias("full_model"),
        "n_lines",
    )


def device_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices reporting under more than one device name, with the names."""
    lines = fourteen_field_lines(spark, data_dir).select(
        F.get("fields", 2).alias("device_id"), F.get("fields", 1).alias("device_name")
    )
    per_name = lines.groupBy("device_id", "device_name").agg(F.count(F.lit(1)).alias("n"))
    per_device = per_name.groupBy("device_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_names"),
        F.sort_array(F.collect_list("device_name")).alias("names"),
        F.sum("n").alias("n_lines"),
    )
    return per_device.where(F.col("n_names") >= 2)


def device_status_late_lines(spark: SparkSession, data_dir: str, late_s: int = 3600) -> DataFrame:
    """Per report day: lines, late lines (over an hour after report time) and largest delay."""
    lines = fourteen_field_lines(spark, data_dir).withColumn("ts", parse_report_time(F.get("fields", 0)))
    lines = lines.where(F.col("ts").isNotNull())
    micros = micros_between(F.col("ts"), F.col("received_at"))
    delay = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return (
        lines.withColumns({"report_day": F.to_date("ts"), "delay_s": delay})
        .groupBy("report_day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("delay_s") > late_s, 1)).alias("n_late"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )


def device_state_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed device states and counters from fields 3-11 of each 14-field line.

    The three state words sit at fields 6-8, 7-9 or 9-11 depending on the
    maker; ``state_start`` tells which (null when the line fits none). The six
    other fields are the counters, in order, as integers (null if not one).
    """
    lines = fourteen_field_lines(spark, data_dir)
    f = F.col("fields")
    words = F.array(*[F.lit(w) for w in STATE_WORDS])

    def is_state(i: int):
        return F.array_contains(words, F.lower(F.get(f, i)))

    start = None
    for s in STATE_STARTS:
        cond = is_state(s) & is_state(s + 1) & is_state(s + 2)
        start = F.when(cond, F.lit(s)) if start is None else start.when(cond, F.lit(s))
    lines = lines.withColumn("state_start", start)

    def counter(j: int):
        expr = None
        for s in STATE_STARTS:
            positions = [i for i in range(3, 12) if not s <= i < s + 3]
            c = parse_int32(F.btrim(F.get(f, positions[j]), F.lit(" ")))
            expr = F.when(F.col("state_start") == s, c) if expr is None else expr.when(F.col("state_start") == s, c)
        return expr

    def state(j: int):
        expr = None
        for s in STATE_STARTS:
            c = F.lower(F.get(f, s + j))
            expr = F.when(F.col("state_start") == s, c) if expr is None else expr.when(F.col("state_start") == s, c)
        return expr

    name = F.get(f, 1)
    return lines.select(
        "source_file",
        "line_no",
        F.get(f, 2).alias("device_id"),
        parse_report_time(F.get(f, 0)).alias("ts"),
        manufacturer_of(name).alias("manufacturer"),
        F.col("state_start").cast("int").alias("state_start"),
        *[state(j).alias(f"state_{j + 1}") for j in range(3)],
        *[counter(j).alias(f"counter_{j + 1}") for j in range(6)],
    )


def device_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and distinct devices per report day and maker."""
    return (
        timed_reports(spark, data_dir)
        .withColumn("report_day", F.to_date("ts"))
        .groupBy("report_day", "manufacturer")
        .agg(F.count(F.lit(1)).alias("n_reports"), F.countDistinct("device_id").alias("n_devices"))
    )


def maker_model_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and reports per maker and model (a null model is its own group)."""
    return device_locations(spark, data_dir).groupBy("manufacturer", "model").agg(
        F.countDistinct("device_id").alias("n_devices"), F.count(F.lit(1)).alias("n_reports")
    )


def devices_within_radius(
    spark: SparkSession, data_dir: str, lat: float = 37.77, lon: float = -122.42, radius_km: float = 50.0
) -> DataFrame:
    """Devices that came within ``radius_km`` of a place, and how close they got."""
    d = haversine_km(F.col("lat"), F.col("lon"), lat, lon)
    # A cheap latitude band first: no point further than radius_km in latitude can be inside.
    band = radius_km / 111.0 + 0.01
    inside = (
        device_locations(spark, data_dir)
        .where(F.col("lat").between(lat - band, lat + band))
        .withColumn("d", d)
        .where(F.col("d") <= radius_km)
    )
    return inside.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_inside"), F.min("d").alias("min_km"))


def device_home_cluster(spark: SparkSession, data_dir: str, set_name: str = "west_5") -> DataFrame:
    """Each device's home: the center most of its reports are nearest to (chord)."""
    centers = center_set(read_table(spark, data_dir, CENTER_SETS), set_name)
    labelled = assign_nearest(device_locations(spark, data_dir), centers, "chord", distance_col=None)
    per = labelled.groupBy("device_id", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("n"), (-F.col("cluster_id")).alias("neg_id")))
    return per.groupBy("device_id").agg(best.alias("b"), F.sum("n").alias("n_reports")).select(
        "device_id", (-F.col("b.neg_id")).cast("int").alias("home_id"), "n_reports", F.col("b.n").alias("n_home")
    )


def co_located_devices(spark: SparkSession, data_dir: str, max_km: float = 0.5) -> DataFrame:
    """Pairs of devices that reported within half a kilometre in the same minute."""
    reports = timed_reports(spark, data_dir).withColumn("slot", minute_of(F.col("ts")))
    pairs = co_located_pairs(reports, max_km)
    return pairs.groupBy("device_a", "device_b").agg(
        F.countDistinct("slot").alias("n_minutes"), F.min("distance_km").alias("min_km")
    )


def hot_cells_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest one-degree cells by reports, with distinct devices."""
    cells = (
        with_cell(device_locations(spark, data_dir), 1)
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("n_reports"), F.countDistinct("device_id").alias("n_devices"))
    )
    order = [F.col("n_reports").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()]
    top = cells.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cell_lat",
        "cell_lon",
        "n_reports",
        "n_devices",
    )


def device_track_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle length of each device's track through its reports in time order."""
    seg = track_segments(timed_reports(spark, data_dir), with_last=True)
    return seg.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min("from_ts").alias("first_ts"),
        F.max("from_ts").alias("last_ts"),
        F.coalesce(F.sum(haversine_km("from_lat", "from_lon", "to_lat", "to_lon")), F.lit(0.0)).alias("track_km"),
    )


def device_speed_alerts(spark: SparkSession, data_dir: str, max_kmh: float = 300.0) -> DataFrame:
    """Consecutive reports of a device implying more than ``max_kmh``."""
    seg = track_segments(timed_reports(spark, data_dir))
    elapsed = seconds_between(F.col("from_ts"), F.col("to_ts"))
    d = haversine_km("from_lat", "from_lon", "to_lat", "to_lon")
    out = seg.withColumns({"elapsed_s": elapsed, "distance_km": d}).where(F.col("elapsed_s") > 0)
    out = out.withColumn("speed_kmh", F.col("distance_km") / F.col("elapsed_s") * F.lit(3600.0))
    return out.where(F.col("speed_kmh") > max_kmh).select(
        "device_id", "from_ts", "to_ts", "from_lat", "from_lon", "to_lat", "to_lon", "distance_km", "speed_kmh"
    )


def dwell_cells(reports: DataFrame) -> DataFrame:
    """Seconds each device spent per one-degree cell, from consecutive reports in time order.

    A gap between two consecutive reports counts for a cell when both lie in
    it; a gap that crosses cells counts for neither.
    """
    seg = track_segments(reports)
    cell = [F.floor(F.col(f"{end}_{c}")).cast("int") for end in ("from", "to") for c in ("lat", "lon")]
    same = (cell[0] == cell[2]) & (cell[1] == cell[3])
    seconds = seconds_between(F.col("from_ts"), F.col("to_ts"))
    return (
        seg.where(same)
        .groupBy("device_id", cell[0].alias("cell_lat"), cell[1].alias("cell_lon"))
        .agg(F.sum(seconds).alias("dwell_s"), F.count(F.lit(1)).alias("n_gaps"))
    )


def device_dwell_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each device spent in each one-degree cell, for coverage and stop maps."""
    return dwell_cells(timed_reports(spark, data_dir))


LATEST_ORDER = ("last_ts", "lat", "lon", "manufacturer", "model")


def latest_locations(reports: DataFrame) -> DataFrame:
    """Latest report per device (ties: greater lat, lon, maker, model; nulls lowest)."""
    r = reports.where(F.col("ts").isNotNull()).withColumnRenamed("ts", "last_ts")
    best = F.max(F.struct(*LATEST_ORDER)).alias("b")
    return r.groupBy("device_id").agg(best, F.count(F.lit(1)).alias("n_reports")).select(
        "device_id", *[F.col(f"b.{c}").alias(c) for c in LATEST_ORDER], "n_reports"
    )


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Keep the newer row per device; ``n_reports`` comes from the update when present."""
    cols = ["device_id", *LATEST_ORDER, "n_reports"]
    both = current.select(*cols, F.lit(0).alias("_src")).unionByName(updates.select(*cols, F.lit(1).alias("_src")))
    agg = both.groupBy("device_id").agg(
        F.max(F.struct(*LATEST_ORDER)).alias("b"), F.max(F.struct("_src", "n_reports")).alias("n")
    )
    return agg.select("device_id", *[F.col(f"b.{c}").alias(c) for c in LATEST_ORDER], F.col("n.n_reports").alias("n_reports"))


def device_latest_location(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Latest cleaned report of each device, merged into a table keyed by device id.

    Rerunning on the same input changes nothing: newer rows win, equal rows
    stay.
    """
    updates = latest_locations(device_locations(spark, data_dir))
    path = table_path or fresh_dir(spark, "device_latest_location")
    return merge_into(spark, path, updates, ["device_id"], merge_latest)


def approx_distinct_devices_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per report day (HyperLogLog++), exact report counts."""
    return (
        timed_reports(spark, data_dir)
        .withColumn("report_day", F.to_date("ts"))
        .groupBy("report_day")
        .agg(F.approx_count_distinct("device_id", rsd).alias("est_devices"), F.count(F.lit(1)).alias("n_reports"))
    )


def approx_hot_cells(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Tenth-of-a-degree cells holding at least ``share`` of all reports.

    Cell counts are combined on the map side, so only one partial count per
    cell and task is shuffled; the total is a scalar subquery over the same
    scan. Counts are exact, which is within any allowed error.
    """
    reports = device_locations(spark, data_dir).select("lat", "lon")
    cells = with_cell(reports, 10).groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("est_reports"))
    total = reports.agg(F.count(F.lit(1))).scalar()
    return cells.where(F.col("est_reports") >= total * F.lit(share))


# Reference SQL (DuckDB) stating what each job returns; used by the tests.
DEVICE_LOCATIONS_SQL = f"SELECT lat, lon, ts, manufacturer, model, device_id FROM {_DL}"
DEVICE_EXTENT_SQL = (
    f"SELECT min(lat) - 10 AS lat_min, max(lat) + 10 AS lat_max, min(lon) - 10 AS lon_min, "
    f"max(lon) + 10 AS lon_max, count(*) AS n_points FROM {_DL}"
)
_REASON = f"""
  SELECT *, CASE WHEN regexp_matches(value, '^\\s*$') THEN 'blank'
                 WHEN len(f) <> 14 THEN 'field_count'
                 WHEN NOT (lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180) THEN 'bad_coordinate'
                 WHEN lat = 0 AND lon = 0 THEN 'zero_location' END AS reason
  FROM (SELECT *,
          CASE WHEN regexp_matches(trim(f[13], ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
               THEN TRY_CAST(trim(f[13], ' ') AS DOUBLE) END AS lat,
          CASE WHEN regexp_matches(trim(f[14], ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
               THEN TRY_CAST(trim(f[14], ' ') AS DOUBLE) END AS lon
        FROM {_DS})"""
QUARANTINE_SQL = f"""
SELECT source_file, line_no, received_at, value, reason, CAST(len(f) AS INTEGER) AS n_fields
FROM ({_REASON}) WHERE reason IS NOT NULL
"""
FILE_REPORT_SQL = f"""
SELECT source_file, count(*) AS n_lines,
  count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
  count(*) FILTER (WHERE reason = 'blank') AS n_blank,
  count(*) FILTER (WHERE reason = 'field_count') AS n_field_count,
  count(*) FILTER (WHERE reason = 'bad_coordinate') AS n_bad_coordinate,
  count(*) FILTER (WHERE reason = 'zero_location') AS n_zero_location,
  count(*) FILTER (WHERE reason IS NULL AND {_rt('f[1]')} IS NULL) AS n_bad_time,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM ({_REASON}) GROUP BY source_file
"""
REPORT_DEDUP_SQL = (
    f"SELECT device_id, ts, lat, lon, manufacturer, model, count(*) AS n_copies FROM {_DL} "
    f"GROUP BY device_id, ts, lat, lon, manufacturer, model"
)
_FOURTEEN = f"(SELECT * FROM {_DS} WHERE len(f) = 14)"
NAME_PARTS_SQL = f"""
SELECT device_name,
  CASE WHEN strpos(device_name, ' ') > 0 THEN substr(device_name, 1, strpos(device_name, ' ') - 1) ELSE device_name END AS manufacturer,
  CASE WHEN strpos(device_name, ' ') > 0 THEN string_split(device_name, ' ')[2] END AS model,
  CASE WHEN strpos(device_name, ' ') > 0 THEN substr(device_name, strpos(device_name, ' ') + 1) END AS full_model,
  n_lines
FROM (SELECT f[2] AS device_name, count(*) AS n_lines FROM {_FOURTEEN} GROUP BY 1)
"""
NAME_CONFLICTS_SQL = f"""
SELECT f[3] AS device_id, CAST(count(DISTINCT f[2]) AS INTEGER) AS n_names, list_sort(list(DISTINCT f[2])) AS names,
       count(*) AS n_lines
FROM {_FOURTEEN} GROUP BY 1 HAVING count(DISTINCT f[2]) >= 2
"""
LATE_LINES_SQL = f"""
SELECT CAST(ts AS DATE) AS report_day, count(*) AS n_rows, count(*) FILTER (WHERE delay_s > 3600) AS n_late,
       max(delay_s) AS max_delay_s
FROM (SELECT ts, CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS delay_s
      FROM (SELECT received_at, {_rt('f[1]')} AS ts FROM {_FOURTEEN}) WHERE ts IS NOT NULL)
GROUP BY 1
"""
DAILY_ACTIVITY_SQL = (
    f"SELECT CAST(ts AS DATE) AS report_day, manufacturer, count(*) AS n_reports, count(DISTINCT device_id) AS n_devices "
    f"FROM {_DL} WHERE ts IS NOT NULL GROUP BY 1, 2"
)
MAKER_MODEL_SQL = (
    f"SELECT manufacturer, model, count(DISTINCT device_id) AS n_devices, count(*) AS n_reports FROM {_DL} GROUP BY 1, 2"
)
WITHIN_RADIUS_SQL = f"""
SELECT device_id, count(*) AS n_inside, min(d) AS min_km
FROM (SELECT device_id, {_hav('lat', 'lon', '37.77', '-122.42')} AS d FROM {_DL}) WHERE d <= 50 GROUP BY 1
"""
_CX, _CY, _CZ = _xyz("c.lat", "c.lon")
_PX, _PY, _PZ = _xyz("p.lat", "p.lon")
_NEAREST_WEST5 = f"""
(SELECT p.*, arg_min(c.cluster_id, [sqrt(pow({_PX} - {_CX}, 2) + pow({_PY} - {_CY}, 2) + pow({_PZ} - {_CZ}, 2)), c.cluster_id]) AS cluster_id
 FROM (SELECT *, row_number() OVER () AS rid FROM {_DL}) p, {_cs_sql('west_5')} c
 WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL
 GROUP BY ALL)
"""
HOME_CLUSTER_SQL = f"""
WITH per AS (SELECT device_id, cluster_id, count(*) AS n FROM {_NEAREST_WEST5} GROUP BY 1, 2)
SELECT device_id, CAST(arg_max(cluster_id, [n, -cluster_id]) AS INTEGER) AS home_id, sum(n)::BIGINT AS n_reports, max(n) AS n_home
FROM per GROUP BY device_id
"""
CO_LOCATED_SQL = f"""
WITH r AS (SELECT DISTINCT device_id, date_trunc('minute', ts) AS slot, lat, lon FROM {_DL} WHERE ts IS NOT NULL)
SELECT a.device_id AS device_a, b.device_id AS device_b, count(DISTINCT a.slot) AS n_minutes,
       min({_chord('a.lat', 'a.lon', 'b.lat', 'b.lon')}) AS min_km
FROM r a JOIN r b ON a.slot = b.slot AND a.device_id < b.device_id
WHERE {_chord('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 0.5
GROUP BY 1, 2
"""
HOT_CELLS_TOPK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_reports DESC, cell_lat, cell_lon) AS INTEGER) AS rank, cell_lat, cell_lon, n_reports, n_devices
FROM (SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon, count(*) AS n_reports,
             count(DISTINCT device_id) AS n_devices FROM {_DL} GROUP BY 1, 2)
ORDER BY n_reports DESC, cell_lat, cell_lon LIMIT 10
"""
_SEGMENTS = f"""
(SELECT device_id, ts AS from_ts, lat AS from_lat, lon AS from_lon,
        lead(ts) OVER w AS to_ts, lead(lat) OVER w AS to_lat, lead(lon) OVER w AS to_lon
 FROM {_DL} WHERE ts IS NOT NULL
 WINDOW w AS (PARTITION BY device_id ORDER BY ts, lat, lon))
"""
TRACK_LENGTH_SQL = f"""
SELECT device_id, count(*) AS n_reports, min(from_ts) AS first_ts, max(from_ts) AS last_ts,
       coalesce(sum({_hav('from_lat', 'from_lon', 'to_lat', 'to_lon')}), 0.0) AS track_km
FROM {_SEGMENTS} GROUP BY device_id
"""
SPEED_ALERTS_SQL = f"""
SELECT device_id, from_ts, to_ts, from_lat, from_lon, to_lat, to_lon, distance_km, distance_km / elapsed_s * 3600 AS speed_kmh
FROM (SELECT *, {_hav('from_lat', 'from_lon', 'to_lat', 'to_lon')} AS distance_km,
             (epoch_us(to_ts) - epoch_us(from_ts)) // 1000000 AS elapsed_s
      FROM {_SEGMENTS} WHERE to_ts IS NOT NULL)
WHERE elapsed_s > 0 AND distance_km / elapsed_s * 3600 > 300
"""
DWELL_CELLS_SQL = f"""
SELECT device_id, CAST(floor(from_lat) AS INTEGER) AS cell_lat, CAST(floor(from_lon) AS INTEGER) AS cell_lon,
       CAST(sum(epoch(to_ts) - epoch(from_ts)) AS BIGINT) AS dwell_s, count(*) AS n_gaps
FROM {_SEGMENTS}
WHERE to_ts IS NOT NULL AND floor(from_lat) = floor(to_lat) AND floor(from_lon) = floor(to_lon)
GROUP BY 1, 2, 3
"""
LATEST_LOCATION_SQL = f"""
SELECT device_id, b.ts AS last_ts, b.lat, b.lon, b.manufacturer, b.model, n_reports
FROM (SELECT device_id,
             arg_max({{'ts': ts, 'lat': lat, 'lon': lon, 'manufacturer': manufacturer, 'model': model}},
                     (epoch_us(ts), lat, lon, manufacturer IS NOT NULL, coalesce(manufacturer, ''),
                      model IS NOT NULL, coalesce(model, ''))) AS b,
             count(*) AS n_reports
      FROM {_DL} WHERE ts IS NOT NULL GROUP BY device_id)
"""
DISTINCT_DEVICES_PER_DAY_SQL = (
    f"SELECT CAST(ts AS DATE) AS report_day, count(DISTINCT device_id) AS est_devices, count(*) AS n_reports "
    f"FROM {_DL} WHERE ts IS NOT NULL GROUP BY 1"
)
STREAM_ETL_SQL = f"SELECT source_file, line_no, lat, lon, ts, manufacturer, model, device_id FROM {_DL}"
WEST5_CENTER_COUNTS_SQL = f"SELECT CAST(cluster_id AS INTEGER) AS cluster_id, count(*) AS n_reports, count(DISTINCT device_id) AS n_devices FROM {_NEAREST_WEST5} GROUP BY 1"
DAILY_DENSITY_SQL = (
    f"SELECT CAST(ts AS DATE) AS report_day, CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon, "
    f"count(*) AS n_reports FROM {_DL} WHERE ts IS NOT NULL GROUP BY 1, 2, 3"
)
WINDOW_COUNTS_SQL = (
    f"SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, manufacturer, count(*) AS n_reports, "
    f"count(DISTINCT device_id) AS n_devices FROM {_DL} WHERE ts IS NOT NULL GROUP BY 1, 2"
)
LATE_LINES_PER_FILE_SQL = f"""
SELECT source_file, count(*) AS n_lines, count(delay_s) AS n_timed, count(*) FILTER (WHERE delay_s > 3600) AS n_late,
       max(delay_s) AS max_delay_s
FROM (SELECT source_file, CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS delay_s
      FROM (SELECT source_file, received_at, CASE WHEN len(f) = 14 THEN {_rt('f[1]')} END AS ts FROM {_DS}))
GROUP BY 1
"""

REFERENCE_SQL = {
    "device_status_etl": DEVICE_LOCATIONS_SQL,
    "device_status_extent": DEVICE_EXTENT_SQL,
    "device_status_quarantine": QUARANTINE_SQL,
    "device_status_file_report": FILE_REPORT_SQL,
    "device_report_dedup": REPORT_DEDUP_SQL,
    "device_name_parts": NAME_PARTS_SQL,
    "device_name_conflicts": NAME_CONFLICTS_SQL,
    "device_status_late_lines": LATE_LINES_SQL,
    "device_daily_activity": DAILY_ACTIVITY_SQL,
    "maker_model_devices": MAKER_MODEL_SQL,
    "devices_within_radius": WITHIN_RADIUS_SQL,
    "device_home_cluster": HOME_CLUSTER_SQL,
    "co_located_devices": CO_LOCATED_SQL,
    "hot_cells_topk": HOT_CELLS_TOPK_SQL,
    "device_track_length": TRACK_LENGTH_SQL,
    "device_speed_alerts": SPEED_ALERTS_SQL,
    "device_dwell_cells": DWELL_CELLS_SQL,
    "device_latest_location": LATEST_LOCATION_SQL,
}
