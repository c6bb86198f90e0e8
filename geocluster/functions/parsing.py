"""Strict text-to-value parsing as Spark column expressions.

Spark's own string casts accept more than plain decimal text (``NaN``,
``Infinity``, Java suffixes such as ``1d``), so each value is first checked
against an explicit pattern and only then cast. The patterns are evaluated by
the JVM regex engine inside the generated code, never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z: $ would also match before a final line end.
# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# An optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Report time as yyyy-MM-dd:HH:mm:ss with exactly these widths.
REPORT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_cr(col: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(col, r"\r\z", "")


def trim_chars(col: Column, chars: str) -> Column:
    """Trim any of ``chars`` from both ends."""
    return F.btrim(col, F.lit(chars))


def parse_decimal(col: Column) -> Column:
    """Decimal text to DOUBLE; anything else (including NaN/inf words) to null.

    Adding 0.0 turns a parsed -0.0 into 0.0, so equal locations group together.
    """
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double") + F.lit(0.0))


def parse_int32(col: Column) -> Column:
    """Integer text that fits in 32 bits to INT; anything else to null."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def parse_report_time(col: Column) -> Column:
    """``yyyy-MM-dd:HH:mm:ss`` to TIMESTAMP_NTZ; other text or impossible dates to null.

    The cast to TIMESTAMP_NTZ does not depend on the session time zone, so a
    report time inside a daylight-saving gap is kept as written.
    """
    iso = F.concat(F.substring(col, 1, 10), F.lit(" "), F.substring(col, 12, 8))
    return F.when(col.rlike(REPORT_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def valid_lat(col: Column) -> Column:
    """Non-null, finite and within [-90, 90] (NaN compares above every number)."""
    return col.isNotNull() & (F.abs(col) <= 90.0)


def valid_lon(col: Column) -> Column:
    return col.isNotNull() & (F.abs(col) <= 180.0)


def valid_location(lat: Column, lon: Column) -> Column:
    return valid_lat(lat) & valid_lon(lon)


def evaluate_once(df, keep, columns: dict):
    """``keep`` columns plus ``columns`` (name -> expression), each evaluated once per row.

    Catalyst moves a row filter below the projection that computes the
    columns it tests and substitutes their expressions, so a filter on several
    parsed fields would parse the line again for each field. Computing the
    fields as one record inside a generator (``inline`` of a one-element
    array) keeps a single evaluation: filters on its output stay above it.
    """
    record = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(record)))
