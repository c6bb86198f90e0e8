"""Typed points from coordinate-file lines.

Each file has one layout: ``comma`` (which also covers saved device locations,
whose first two fields are the coordinates), ``tab`` or ``space``. Latitude is
field 0 and longitude field 1; later fields are ignored. A line is kept only
when both numbers are finite and in range, so headers, blank lines and junk
drop out. All three layouts are parsed in a single pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocluster.functions.parsing import evaluate_once, parse_decimal, strip_cr, trim_chars

LAYOUTS = ("comma", "tab", "space")
# Field separator of each layout.
SEPARATORS = {"comma": ",", "tab": "\t", "space": " "}
# Characters trimmed from each coordinate field, per layout.
TRIMMED = {"comma": " \t", "tab": " ", "space": ""}


def _layout_fields(value: Column, layout: str) -> tuple[Column, Column]:
    """(lat, lon) of a line already stripped of its carriage return; null when absent or unreadable.

    Fields 0 and 1 are cut with ``substring_index`` rather than by splitting
    the whole line; a line without a separator has no field 1.
    """
    sep = SEPARATORS[layout]
    chars = TRIMMED[layout]
    first = F.substring_index(value, sep, 1)
    second = F.when(F.instr(value, sep) > 0, F.substring_index(F.substring_index(value, sep, 2), sep, -1))

    def number(c: Column) -> Column:
        return parse_decimal(trim_chars(c, chars) if chars else c)

    return number(first), number(second)


def parse_point(value: Column, layout: Column | str) -> tuple[Column, Column]:
    """(lat, lon) of a raw line under ``layout`` (a name, or a column holding it per row).

    Unreadable numbers are null; range checks are left to :func:`read_points`.
    """
    line = strip_cr(value)
    if isinstance(layout, str):
        return _layout_fields(line, layout)
    lats, lons = [], []
    for name in LAYOUTS:
        lat, lon = _layout_fields(line, name)
        lats.append((name, lat))
        lons.append((name, lon))

    def pick(pairs):
        expr = None
        for name, c in pairs:
            expr = F.when(layout == name, c) if expr is None else expr.when(layout == name, c)
        return expr

    return pick(lats), pick(lons)


def in_range() -> Column:
    return (F.abs("lat") <= 90.0) & (F.abs("lon") <= 180.0)


def read_points(point_lines: DataFrame, layout: str | None = None, on_invalid: str = "drop") -> DataFrame:
    """Typed points (source_file, line_no, lat, lon) of one layout, or of all.

    Repeated rows and repeated locations are kept: every accepted line is one
    point. Blank lines are always skipped; other lines that do not hold two
    finite in-range numbers are dropped, or, with ``on_invalid="error"``, make
    the query fail.
    """
    if on_invalid not in ("drop", "error"):
        raise ValueError("on_invalid must be 'drop' or 'error'")
    df = point_lines
    if layout is not None:
        if layout not in LAYOUTS:
            raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
        df = df.where(F.col("layout") == layout)
        lat, lon = parse_point(F.col("value"), layout)
    else:
        lat, lon = parse_point(F.col("value"), F.col("layout"))
    columns = {"lat": lat, "lon": lon}
    if on_invalid == "error":
        columns["_blank"] = strip_cr(F.col("value")).rlike("^[ \t]*$")
        columns["_value"] = F.col("value")
    parsed = evaluate_once(df, ["source_file", "line_no"], columns)
    if on_invalid == "error":
        # The check is part of both values, so the range filter below runs it first.
        bad = ~F.coalesce(in_range(), F.lit(False)) & ~F.col("_blank")
        message = F.concat(F.lit("invalid coordinate line: "), F.col("_value"))
        parsed = parsed.withColumns({c: F.when(bad, F.raise_error(message)).otherwise(F.col(c)) for c in ("lat", "lon")})
        parsed = parsed.drop("_blank", "_value")
    return parsed.where(in_range())


def read_point_files(spark, path: str, layout: str = "comma", on_invalid: str = "drop") -> DataFrame:
    """Typed points read straight from text files of one layout (any URI Spark reads).

    ``source_file`` is each file's path; text sources carry no line numbers,
    so ``line_no`` is null.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(layout).alias("layout"),
        "value",
    )
    return read_points(lines, layout, on_invalid)


def line_status(point_lines: DataFrame) -> DataFrame:
    """Each line with ``status``: ``blank``, ``accepted`` or ``invalid``, and ``has_cr``."""
    line = strip_cr(F.col("value"))
    lat, lon = parse_point(F.col("value"), F.col("layout"))
    ok = (F.abs(lat) <= 90.0) & (F.abs(lon) <= 180.0)
    status = (
        F.when(line.rlike("^[ \t]*$"), F.lit("blank"))
        .when(F.coalesce(ok, F.lit(False)), F.lit("accepted"))
        .otherwise(F.lit("invalid"))
    )
    return point_lines.withColumns(
        {"status": status, "has_cr": F.col("value").endswith("\r")}
    )


def project_coordinates(lines: DataFrame, layout: str = "comma", column: str = "value") -> DataFrame:
    """Lines of one layout to (lat, lon) numbers, keeping the other columns; invalid lines dropped."""
    lat, lon = parse_point(F.col(column), layout)
    parsed = evaluate_once(lines, lines.columns, {"lat": lat, "lon": lon})
    return parsed.where(in_range())
