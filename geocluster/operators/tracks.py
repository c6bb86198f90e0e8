"""Consecutive report pairs of each device track, without one task per device.

A plain window partitioned by device puts all of a device's reports in one
task, and one device may send a large share of all lines. Instead the track is
cut into minutes: the reports of a device and minute become one record, which holds
the pairs inside the minute and its first and last report. The pair that bridges
two records comes from a window over one record per minute. The reports are read and
shuffled once, and pairs that the caller doesn't want end before the second shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocluster.functions.times import minute_of


def track_segments(
    reports: DataFrame,
    key: str = "device_id",
    time_col: str = "ts",
    tie_cols: Sequence[str] = ("lat", "lon"),
    keep: Callable[[Column, Column], Column] | None = None,
    with_last: bool = False,
) -> DataFrame:
    """Every pair of consecutive reports per ``key``, ordered by time then ``tie_cols``.

    Output columns: key, from_<c> and to_<c> for the time column and each tie
    column. Rows with a null time are ignored. ``keep(from, to)``, given the two reports
    as structs, selects pairs. ``with_last`` adds each track's last report, paired with
    nulls, so that every report is the start of one row.
    """
    cols = [time_col, *tie_cols]
    path = F.col("_path")
    pairs = F.transform(F.slice(path, 2, F.size(path) - 1), lambda to, i: F.struct(F.get(path, i).alias("a"), to.alias("b")))
    if keep:
        pairs = F.filter(pairs, lambda p: keep(p["a"], p["b"]))
    minutes = (
        reports.where(F.col(time_col).isNotNull())
        .groupBy(key, minute_of(F.col(time_col)).alias("_minute"))
        .agg(F.array_sort(F.collect_list(F.struct(*cols))).alias("_path"))
        .select(key, "_minute", pairs.alias("_pairs"), F.get(path, 0).alias("_first"), F.element_at(path, -1).alias("_last"))
    )
    following = F.lead("_first").over(Window.partitionBy(key).orderBy("_minute"))
    bridge = F.struct(F.col("_last").alias("a"), following.alias("b"))
    rows = minutes.withColumn("_bridge", bridge).select(key, F.explode(F.concat("_pairs", F.array("_bridge"))).alias("_pair"))
    a, b = F.col("_pair.a"), F.col("_pair.b")
    if keep:
        rows = rows.where(b.isNull() | keep(a, b))
    if not with_last:
        rows = rows.where(b.isNotNull())
    return rows.select(key, *[a[c].alias(f"from_{c}") for c in cols], *[b[c].alias(f"to_{c}") for c in cols])
