"""Access to the raw input tables, one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from geocluster.session import spread as spread_rows

DEVICE_STATUS_RAW = "device_status_raw"
POINT_LINES = "point_lines"
RUN_ASSIGNMENTS = "run_assignments"
RUN_CENTERS = "run_centers"
CENTER_SETS = "center_sets"

DEVICE_STATUS_RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``).

    With ``spread``, the rows are dealt over as many partitions as the session
    asks for (see ``geocluster.session.spread``).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread_rows(df) if spread else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files as lines: one row per line, column ``value``.

    Works for any URI Spark can read (local, HDFS, object stores); a folder
    is read file by file in parallel.
    """
    return spark.read.text(path)


def drop_blank_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Drop zero-length lines; lines of only white space stay."""
    from pyspark.sql import functions as F

    return lines.where(F.length(column) > 0)
