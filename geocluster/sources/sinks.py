"""Text sinks and their readers for clustering output.

Labelled points and centers are written as headerless ``cluster_id,lat,lon``
lines with full double precision. Labelled points are written in parallel by
default; centers always go to a single file in ascending id order, which is
cheap because there are at most k of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.sources.runs import parse_labelled_line
from geocluster.sources.tables import read_lines


def format_records(df: DataFrame, columns, sep: str = ",") -> DataFrame:
    """Join each row's fields with ``sep``, unquoted; a null field is written empty."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def format_labelled(df: DataFrame, id_col: str = "cluster_id") -> DataFrame:
    parts = [F.col(id_col).cast("string"), F.col("lat").cast("string"), F.col("lon").cast("string")]
    return df.select(F.concat_ws(",", *parts).alias("value"))


def write_assignments(df: DataFrame, path: str, single_file: bool = False, id_col: str = "cluster_id") -> None:
    """Write one ``cluster_id,lat,lon`` line per point, replacing ``path``."""
    out = format_labelled(df, id_col)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def write_centers(centers: DataFrame, path: str, id_col: str = "cluster_id") -> None:
    """Write centers to one part file in ascending id order, replacing ``path``."""
    ordered = centers.coalesce(1).sortWithinPartitions(id_col)
    format_labelled(ordered, id_col).write.mode("overwrite").text(path)


def write_device_locations(formatted: DataFrame, path: str) -> None:
    """Write formatted device-location lines (one folder per run, replaced on rerun)."""
    formatted.write.mode("overwrite").text(path)


def _read_labelled(spark: SparkSession, path: str) -> DataFrame:
    ok, cid, lat, lon = parse_labelled_line(F.col("value"))
    return (
        read_lines(spark, path)
        .where(F.length("value") > 0)
        .select(ok.alias("_ok"), cid.alias("cluster_id"), lat.alias("lat"), lon.alias("lon"))
        .where("_ok")
        .drop("_ok")
    )


def read_assignments(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled points written by :func:`write_assignments`."""
    return _read_labelled(spark, path)


def read_centers(spark: SparkSession, path: str) -> DataFrame:
    """Read centers written by :func:`write_centers`, ordered by id."""
    return _read_labelled(spark, path).orderBy("cluster_id")
