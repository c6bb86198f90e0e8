"""Jobs over coordinate-file lines (table ``point_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.functions.geometry import with_cartesian
from geocluster.operators.aggregates import bounding_box, point_density as density_grid
from geocluster.plans.reference_sql import ALL_POINTS, points_cte, xyz
from geocluster.session import fresh_dir
from geocluster.sources.points import line_status, read_points
from geocluster.sources.tables import POINT_LINES, read_table


def point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POINT_LINES, spread=True)


def comma_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_points(point_lines(spark, data_dir), "comma")


def all_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of every coordinate file, each line read by its own layout, in one scan."""
    return read_points(point_lines(spark, data_dir))


def read_points_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed points of the comma files (including saved device locations)."""
    return comma_points(spark, data_dir)


def read_points_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed points of the tab-separated files."""
    return read_points(point_lines(spark, data_dir), "tab")


def read_points_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed points of the space-separated files (split on single spaces)."""
    return read_points(point_lines(spark, data_dir), "space")


def to_cartesian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-file points with their 3-D vectors in km (R = 6371)."""
    return with_cartesian(comma_points(spark, data_dir))


def points_in_box(
    spark: SparkSession,
    data_dir: str,
    lat_min: float = 32.0,
    lat_max: float = 42.0,
    lon_min: float = -125.0,
    lon_max: float = -114.0,
) -> DataFrame:
    """Points of all files inside a lat/lon box, bounds included."""
    p = all_points(spark, data_dir)
    return p.where(F.col("lat").between(lat_min, lat_max) & F.col("lon").between(lon_min, lon_max))


def point_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of all files per one-degree cell."""
    return density_grid(all_points(spark, data_dir), 1)


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (lat, lon) of all files, with its copies and number of files."""
    return all_points(spark, data_dir).groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("n_copies"), F.countDistinct("source_file").alias("n_files")
    )


def points_tab_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent of the tab-file points padded by two degrees."""
    return bounding_box(read_points_tab(spark, data_dir), 2.0)


def points_space_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent of the space-file points padded by two degrees."""
    return bounding_box(read_points_space(spark, data_dir), 2.0)


def point_file_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per coordinate file: accepted, blank and invalid lines, and carriage-return use; saved as a table."""
    path = output_dir or fresh_dir(spark, "point_file_report")
    s = line_status(point_lines(spark, data_dir))

    def n(status: str):
        return F.count(F.when(F.col("status") == status, 1)).alias(f"n_{status}")

    report = s.groupBy("source_file").agg(
        F.min("layout").alias("layout"),
        F.count(F.lit(1)).alias("n_lines"),
        n("accepted"),
        n("blank"),
        n("invalid"),
        F.bool_or("has_cr").alias("has_cr"),
    )
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def point_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files stored more than once: lines repeated under the same file and line number."""
    per_line = point_lines(spark, data_dir).groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    per_file = per_line.groupBy("source_file").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max("copies").alias("max_copies"),
    )
    return per_file.where(F.col("max_copies") > 1).select(
        "source_file", "n_rows", "n_lines", (F.col("n_rows") - F.col("n_lines")).alias("n_extra"), "max_copies"
    )


# Reference SQL (DuckDB) stating what each job returns; used by the tests.

COMMA_POINTS_SQL = f"SELECT * FROM {points_cte('comma')}"
TAB_POINTS_SQL = f"SELECT * FROM {points_cte('tab')}"
SPACE_POINTS_SQL = f"SELECT * FROM {points_cte('space')}"
_X, _Y, _Z = xyz("lat", "lon")
COMMA_POINT_VECTORS_SQL = f"SELECT *, {_X} AS x, {_Y} AS y, {_Z} AS z FROM {points_cte('comma')}"
POINTS_IN_WEST_BOX_SQL = f"SELECT * FROM {ALL_POINTS} WHERE lat BETWEEN 32 AND 42 AND lon BETWEEN -125 AND -114"
ONE_DEGREE_DENSITY_SQL = (
    f"SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon, count(*) AS n_points "
    f"FROM {ALL_POINTS} GROUP BY 1, 2"
)
DISTINCT_LOCATIONS_SQL = (
    f"SELECT lat, lon, count(*) AS n_copies, count(DISTINCT source_file) AS n_files FROM {ALL_POINTS} GROUP BY lat, lon"
)


def _extent_sql(src: str, margin: float) -> str:
    return (
        f"SELECT min(lat) - {margin} AS lat_min, max(lat) + {margin} AS lat_max, min(lon) - {margin} AS lon_min, "
        f"max(lon) + {margin} AS lon_max, count(*) AS n_points FROM {src}"
    )


TAB_EXTENT_SQL = _extent_sql(points_cte("tab"), 2.0)
SPACE_EXTENT_SQL = _extent_sql(points_cte("space"), 2.0)
POINT_FILE_REPORT_SQL = f"""
WITH s AS (
  SELECT p.source_file, p.layout, p.value,
         CASE WHEN regexp_matches(regexp_replace(p.value, '\\r$', ''), '^[ \\t]*$') THEN 'blank'
              WHEN a.ok THEN 'accepted' ELSE 'invalid' END AS status
  FROM point_lines p
  LEFT JOIN (SELECT DISTINCT source_file, line_no, TRUE AS ok FROM {ALL_POINTS}) a
    ON p.source_file = a.source_file AND p.line_no = a.line_no)
SELECT source_file, min(layout) AS layout, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'accepted') AS n_accepted,
       count(*) FILTER (WHERE status = 'blank') AS n_blank,
       count(*) FILTER (WHERE status = 'invalid') AS n_invalid,
       bool_or(suffix(value, chr(13))) AS has_cr
FROM s GROUP BY source_file
"""
POINT_LINE_REPEATS_SQL = """
WITH l AS (SELECT source_file, line_no, count(*) AS copies FROM point_lines GROUP BY 1, 2)
SELECT source_file, sum(copies)::BIGINT AS n_rows, count(*) AS n_lines, (sum(copies) - count(*))::BIGINT AS n_extra,
       max(copies) AS max_copies
FROM l GROUP BY source_file HAVING max(copies) > 1
"""

REFERENCE_SQL = {
    "read_points_comma": COMMA_POINTS_SQL,
    "read_points_tab": TAB_POINTS_SQL,
    "read_points_space": SPACE_POINTS_SQL,
    "to_cartesian": COMMA_POINT_VECTORS_SQL,
    "points_in_box": POINTS_IN_WEST_BOX_SQL,
    "point_density": ONE_DEGREE_DENSITY_SQL,
    "distinct_locations": DISTINCT_LOCATIONS_SQL,
    "points_tab_extent": TAB_EXTENT_SQL,
    "points_space_extent": SPACE_EXTENT_SQL,
    "point_file_report": POINT_FILE_REPORT_SQL,
    "point_line_repeats": POINT_LINE_REPEATS_SQL,
}
