"""Building blocks of the DuckDB reference SQL that tests compare the jobs with.

The reference queries restate each job's definition in plain SQL over the raw
tables (registered as views under their table names). They are used only as
an independent check of the Spark jobs, at test scale.
"""

from __future__ import annotations

R_KM = "6371.0"
TAB = "chr(9)"
# Decimal number pattern, the same rule the Spark readers apply.
DECIMAL_RE = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
INTEGER_RE = "'^[+-]?[0-9]+$'"
REPORT_TIME_RE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{2}$'"


def dec(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {DECIMAL_RE}) THEN TRY_CAST({x} AS DOUBLE) + 0.0 END)"


def int32(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {INTEGER_RE}) THEN TRY_CAST({x} AS INTEGER) END)"


def report_time(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, {REPORT_TIME_RE}) "
        f"THEN TRY_CAST(substr({x}, 1, 10) || ' ' || substr({x}, 12, 8) AS TIMESTAMP) END)"
    )


def in_range(lat: str, lon: str) -> str:
    return f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND abs({lat}) <= 90 AND abs({lon}) <= 180)"


def xyz(lat: str, lon: str) -> tuple[str, str, str]:
    return (
        f"({R_KM} * cos(radians({lat})) * cos(radians({lon})))",
        f"({R_KM} * cos(radians({lat})) * sin(radians({lon})))",
        f"({R_KM} * sin(radians({lat})))",
    )


def chord(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a, b = xyz(lat1, lon1), xyz(lat2, lon2)
    return f"sqrt(pow({a[0]} - {b[0]}, 2) + pow({a[1]} - {b[1]}, 2) + pow({a[2]} - {b[2]}, 2))"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    h = f"(CASE WHEN {a} < 0 THEN 0.0 WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"(2 * {R_KM} * atan2(sqrt({h}), sqrt(1 - {h})))"


def points_cte(layout: str) -> str:
    """Typed points of one layout: source_file, line_no, lat, lon."""
    sep = {"comma": "','", "tab": TAB, "space": "' '"}[layout]
    trim = {"comma": f"' ' || {TAB}", "tab": "' '", "space": None}[layout]

    def field(i: int) -> str:
        return f"trim(f[{i}], {trim})" if trim else f"f[{i}]"

    return (
        f"(SELECT source_file, line_no, lat, lon FROM ("
        f"SELECT source_file, line_no, len(f) AS n, {dec(field(1))} AS lat, {dec(field(2))} AS lon FROM ("
        f"SELECT source_file, line_no, string_split(regexp_replace(value, '\\r$', ''), {sep}) AS f "
        f"FROM point_lines WHERE layout = '{layout}')) WHERE n >= 2 AND {in_range('lat', 'lon')})"
    )


ALL_POINTS = f"({points_cte('comma')} UNION ALL {points_cte('tab')} UNION ALL {points_cte('space')})"

DEVICE_SPLIT = "(SELECT *, string_split(translate(value, '|/', ',,'), ',') AS f FROM device_status_raw)"

DEVICE_LOCATIONS = (
    "(SELECT source_file, line_no, received_at, ts_text, device_name, device_id, lat, lon, ts, "
    "CASE WHEN strpos(device_name, ' ') > 0 THEN substr(device_name, 1, strpos(device_name, ' ') - 1) "
    "ELSE device_name END AS manufacturer, "
    "CASE WHEN strpos(device_name, ' ') > 0 THEN string_split(device_name, ' ')[2] END AS model FROM ("
    f"SELECT source_file, line_no, received_at, f[1] AS ts_text, f[2] AS device_name, f[3] AS device_id, "
    f"{dec('trim(f[13], chr(32))')} AS lat, {dec('trim(f[14], chr(32))')} AS lon, {report_time('f[1]')} AS ts "
    f"FROM {DEVICE_SPLIT} WHERE len(f) = 14) WHERE {in_range('lat', 'lon')} AND NOT (lat = 0 AND lon = 0))"
)


def saved_lines(table: str) -> str:
    """Valid ``cluster_id,lat,lon`` lines of a saved-run table, with its other columns."""
    return (
        f"(SELECT * EXCLUDE (f) FROM (SELECT *, {int32('trim(f[1], chr(32))')} AS cluster_id, "
        f"{dec('trim(f[2], chr(32))')} AS lat, {dec('trim(f[3], chr(32))')} AS lon, len(f) AS n_f FROM "
        f"(SELECT *, string_split(value, ',') AS f FROM {table})) "
        f"WHERE n_f = 3 AND cluster_id IS NOT NULL AND {in_range('lat', 'lon')})"
    )


SAVED_POINTS = saved_lines("run_assignments")
SAVED_CENTERS = saved_lines("run_centers")
UNIQUE_CENTERS = (
    f"(SELECT run_id, cluster_id, arg_min(lat, line_no) AS center_lat, arg_min(lon, line_no) AS center_lon "
    f"FROM {SAVED_CENTERS} GROUP BY run_id, cluster_id)"
)


def center_set(name: str) -> str:
    return f"(SELECT cluster_id, lat, lon FROM center_sets WHERE set_name = '{name}')"
