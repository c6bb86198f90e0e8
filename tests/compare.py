"""Comparison of a Spark result with a DuckDB result, as bags of rows."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("device_status_raw", "point_lines", "run_assignments", "run_centers", "center_sets")


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_equal(spark_rows, duck_rows, columns) -> tuple[bool, str]:
    """True when both results hold the same rows (floats to 1e-6), in any order."""
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: spark {a} vs sql {b}"
    return True, ""


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    columns = spark_df.columns
    duck = con.execute(sql)
    names = [d[0] for d in duck.description]
    if names != columns:
        return False, f"columns differ: spark {columns} vs sql {names}"
    return rows_equal(spark_df.collect(), duck.fetchall(), columns)
