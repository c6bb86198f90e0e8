"""Typed views of the text saved by earlier clustering runs.

Both labelled points and centers are saved as ``cluster_id,lat,lon`` lines. A
line is valid when it splits on ``,`` into exactly three fields: an integer
that fits in 32 bits, then a finite latitude and longitude within range (each
field trimmed of spaces). Numbers are read as written, whatever their
precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocluster.functions.parsing import evaluate_once, parse_decimal, parse_int32, trim_chars, valid_location


def parse_labelled_line(value: Column) -> tuple[Column, Column, Column, Column]:
    """(valid, cluster_id, lat, lon) of a saved ``cluster_id,lat,lon`` line."""
    fields = F.split(value, ",", -1)

    def part(i: int) -> Column:
        return trim_chars(F.get(fields, i), " ")

    cid = parse_int32(part(0))
    lat = parse_decimal(part(1))
    lon = parse_decimal(part(2))
    ok = (F.size(fields) == 3) & cid.isNotNull() & valid_location(lat, lon)
    return ok, cid, lat, lon


def with_parsed_line(df: DataFrame) -> DataFrame:
    """Append ``valid``, ``cluster_id``, ``lat``, ``lon`` (null unless valid); each line parsed once."""
    ok, cid, lat, lon = parse_labelled_line(F.col("value"))
    parsed = evaluate_once(df, df.columns, {"valid": ok, "_cid": cid, "_lat": lat, "_lon": lon})
    return parsed.withColumns(
        {
            "cluster_id": F.when(F.col("valid"), F.col("_cid")),
            "lat": F.when(F.col("valid"), F.col("_lat")),
            "lon": F.when(F.col("valid"), F.col("_lon")),
        }
    ).drop("_cid", "_lat", "_lon")


def read_run_assignments(run_assignments: DataFrame) -> DataFrame:
    """Valid labelled points: run_id, part_file, line_no, cluster_id, lat, lon."""
    return (
        with_parsed_line(run_assignments)
        .where("valid")
        .select("run_id", "part_file", "line_no", "cluster_id", "lat", "lon")
    )


def read_run_centers(run_centers: DataFrame) -> DataFrame:
    """Valid saved centers: run_id, line_no, cluster_id, lat, lon (ids as saved)."""
    return (
        with_parsed_line(run_centers)
        .where("valid")
        .select("run_id", "line_no", "cluster_id", "lat", "lon")
    )


def unique_run_centers(centers: DataFrame) -> DataFrame:
    """One center per (run_id, cluster_id): the first saved line wins."""
    first = F.min(F.struct("line_no", "lat", "lon")).alias("c")
    return centers.groupBy("run_id", "cluster_id").agg(first).select(
        "run_id", "cluster_id", F.col("c.lat").alias("lat"), F.col("c.lon").alias("lon")
    )
