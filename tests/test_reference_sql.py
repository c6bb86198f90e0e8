"""Every job that has reference SQL returns the same rows as that SQL.

Run on the smallest scale and on the copy of the tables with nulls, repeated
rows and repeated keys.
"""

import pytest

from compare import compare, duckdb_for
from geocluster.plans import centers, clustering, devices, points, regions, runs
from geocluster.streaming import device_stream, incremental

JOBS = {}
for module in (points, devices, runs, centers, clustering, regions):
    for name, sql in module.REFERENCE_SQL.items():
        JOBS[name] = (getattr(module, name), sql)
JOBS["device_status_stream_etl"] = (device_stream.device_status_stream_etl, devices.STREAM_ETL_SQL)
JOBS["device_latest_location_stream"] = (device_stream.device_latest_location_stream, devices.LATEST_LOCATION_SQL)
JOBS["stream_assign_to_centers"] = (device_stream.stream_assign_to_centers, devices.WEST5_CENTER_COUNTS_SQL)
JOBS["stream_density_grid"] = (device_stream.stream_density_grid, devices.DAILY_DENSITY_SQL)
JOBS["stream_window_counts"] = (device_stream.stream_window_counts, devices.WINDOW_COUNTS_SQL)
JOBS["stream_late_line_report"] = (device_stream.stream_late_line_report, devices.LATE_LINES_PER_FILE_SQL)
JOBS["device_status_incremental_load"] = (incremental.device_status_incremental_load, devices.STREAM_ETL_SQL)

_CONNECTIONS = {}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    con = _CONNECTIONS.setdefault(data_dir, duckdb_for(data_dir))
    job, sql = JOBS[name]
    ok, message = compare(job(spark, data_dir), con, sql)
    assert ok, message
