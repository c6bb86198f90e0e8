"""Cleaning of raw device telemetry lines into typed device locations.

A good line has 14 fields separated by ``,``, ``|`` or ``/``. Field 0 is the
report time ``yyyy-MM-dd:HH:mm:ss``, field 1 the device name (maker, a space,
then the model), field 2 the device id, fields 3-11 counters and states, and
fields 12 and 13 latitude and longitude. The whole cleaning is one narrow,
codegen-friendly projection and filter: no shuffle, no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocluster.functions.parsing import evaluate_once, parse_decimal, parse_report_time, trim_chars, valid_location

N_FIELDS = 14
LAT_FIELD = 12
LON_FIELD = 13

# Rejection reasons, in the order lines are checked.
REASONS = ("blank", "field_count", "bad_coordinate", "zero_location")


def split_mixed_delimiters(value: Column) -> Column:
    """Treat every comma, pipe and slash as a separator; empty fields stay."""
    return F.split(value, "[,|/]", -1)


def field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def coordinate(fields: Column, i: int) -> Column:
    return parse_decimal(trim_chars(field(fields, i), " "))


def manufacturer_of(name: Column) -> Column:
    """Text before the first space; the whole name when it has none."""
    return F.substring_index(name, " ", 1)


def model_of(name: Column) -> Column:
    """Text between the first and second space (or to the end); null without a space."""
    return F.when(F.instr(name, " ") > 0, F.get(F.split(name, " ", -1), 1))


def full_model_of(name: Column) -> Column:
    """All text after the first space; null without a space."""
    pos = F.instr(name, " ")
    return F.when(pos > 0, F.substr(name, pos + 1))


def split_device_name(df: DataFrame, name: str = "device_name", full_model: bool = False) -> DataFrame:
    """Append ``manufacturer`` and ``model`` (the full model when asked)."""
    c = F.col(name)
    return df.withColumns(
        {
            "manufacturer": manufacturer_of(c),
            "model": full_model_of(c) if full_model else model_of(c),
        }
    )


def with_fields(raw: DataFrame) -> DataFrame:
    """Append ``fields`` (the split line) and ``n_fields``; the line is split once."""
    split = raw.withColumn("_fields", split_mixed_delimiters(F.col("value")))
    return evaluate_once(split, raw.columns, {"fields": F.col("_fields"), "n_fields": F.size("_fields")})


def filter_field_count(df: DataFrame, n: int = N_FIELDS) -> DataFrame:
    return df.where(F.col("n_fields") == n)


def parse_device_lines(raw: DataFrame, keep_value: bool = False) -> DataFrame:
    """Every raw line split once into the fields the cleaning checks.

    Adds ``n_fields``, ``lat`` and ``lon`` (parsed fields 12 and 13, null if
    unreadable), ``ts_text``, ``device_name`` and ``device_id`` (fields 0-2).
    """
    split = raw.withColumn("_fields", split_mixed_delimiters(F.col("value")))
    f = F.col("_fields")
    keep = [c for c in raw.columns if keep_value or c != "value"]
    return evaluate_once(
        split,
        keep,
        {
            "n_fields": F.size(f),
            "lat": coordinate(f, LAT_FIELD),
            "lon": coordinate(f, LON_FIELD),
            "ts_text": field(f, 0),
            "device_name": field(f, 1),
            "device_id": field(f, 2),
        },
    )


def project_device_fields(df: DataFrame) -> DataFrame:
    """Parsed device fields of lines already split into ``fields`` (other columns kept)."""
    f = F.col("fields")
    return df.withColumns(
        {
            "ts_text": field(f, 0),
            "device_name": field(f, 1),
            "device_id": field(f, 2),
            "lat": coordinate(f, LAT_FIELD),
            "lon": coordinate(f, LON_FIELD),
        }
    ).withColumn("ts", parse_report_time(F.col("ts_text")))


def drop_invalid_locations(df: DataFrame) -> DataFrame:
    return df.where(valid_location(F.col("lat"), F.col("lon")))


def drop_zero_locations(df: DataFrame) -> DataFrame:
    """Drop rows where both latitude and longitude are 0."""
    return df.where(~((F.col("lat") == 0.0) & (F.col("lon") == 0.0)))


ETL_COLUMNS = ("lat", "lon", "ts", "manufacturer", "model", "device_id")


def read_device_files(spark, path: str) -> DataFrame:
    """Raw telemetry lines read straight from text files, shaped like the raw table.

    ``source_file`` is each file's path and ``received_at`` the file's
    modification time; text sources carry no line numbers, so ``line_no`` is
    null.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        "value",
    )


def device_etl(raw: DataFrame, drop_zero: bool = True, full_model: bool = False, on_invalid: str = "drop") -> DataFrame:
    """Raw telemetry lines to device locations.

    Keeps lines of exactly 14 fields whose coordinates are finite and in range
    (and, by default, not both zero). Output columns: the raw table's columns
    except ``value``, then ``ts_text``, ``device_name`` and the cleaned
    ``lat, lon, ts, manufacturer, model, device_id``. One row per kept line:
    repeated lines stay repeated. Each line is split and parsed once, in one
    narrow stage. Lines of 14 fields with an unreadable or out-of-range
    coordinate are dropped, or, with ``on_invalid="error"``, make the query
    fail.
    """
    if on_invalid not in ("drop", "error"):
        raise ValueError("on_invalid must be 'drop' or 'error'")
    df = filter_field_count(parse_device_lines(raw, keep_value=on_invalid == "error"))
    if on_invalid == "error":
        # The check is part of both values, so any filter reading them runs it first.
        bad = ~F.coalesce(valid_location(F.col("lat"), F.col("lon")), F.lit(False))
        message = F.concat(F.lit("invalid coordinates in line: "), F.col("value"))
        df = df.withColumns({c: F.when(bad, F.raise_error(message)).otherwise(F.col(c)) for c in ("lat", "lon")})
    df = drop_invalid_locations(df)
    if drop_zero:
        df = drop_zero_locations(df)
    df = split_device_name(df.withColumn("ts", parse_report_time(F.col("ts_text"))), full_model=full_model)
    keep = [c for c in raw.columns if c != "value"]
    return df.select(*keep, "ts_text", "device_name", *ETL_COLUMNS)


def line_reason(raw: DataFrame) -> DataFrame:
    """Each raw line with ``reason``: the first failed check, or null when accepted.

    Also adds ``n_fields`` and ``bad_time`` (field 0 is not a valid report time).
    """
    df = parse_device_lines(raw, keep_value=True)
    lat, lon = F.col("lat"), F.col("lon")
    reason = (
        F.when(F.col("value").rlike(r"^\s*$"), F.lit("blank"))
        .when(F.col("n_fields") != N_FIELDS, F.lit("field_count"))
        .when(~valid_location(lat, lon), F.lit("bad_coordinate"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("zero_location"))
    )
    return df.withColumns(
        {"reason": reason, "bad_time": parse_report_time(F.col("ts_text")).isNull()}
    ).drop("lat", "lon", "ts_text", "device_name", "device_id")


def quarantine(raw: DataFrame) -> DataFrame:
    """Lines the cleaning rejects, unchanged, with ``reason`` and ``n_fields``."""
    return (
        line_reason(raw)
        .where(F.col("reason").isNotNull())
        .select(*raw.columns, "reason", F.col("n_fields").cast("int").alias("n_fields"))
    )


def format_device_location(df: DataFrame) -> DataFrame:
    """One text line per row: ``lat,lon,ts,manufacture <maker>,model <model>,device_id``.

    ``ts`` is written in its original text form and a null model as empty, so
    every line has six fields.
    """
    parts = [
        F.col("lat").cast("string"),
        F.col("lon").cast("string"),
        F.coalesce(F.col("ts_text"), F.lit("")),
        F.concat(F.lit("manufacture "), F.coalesce(F.col("manufacturer"), F.lit(""))),
        F.concat(F.lit("model "), F.coalesce(F.col("model"), F.lit(""))),
        F.coalesce(F.col("device_id"), F.lit("")),
    ]
    return df.select(F.concat_ws(",", *parts).alias("value"))
