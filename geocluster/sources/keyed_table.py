"""A table keyed by some columns, updated by merging new rows into it.

Each merge writes a complete new snapshot as a new numbered version folder
(``<path>/version=<n>``) and never touches earlier versions, so a merge that
stops midway leaves the previous version intact. Spark marks a version as
complete when its write job commits; readers take the highest complete one, and
the next merge takes a number above all folders, half-written ones included.
Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.sources.folders import entries, numbered


def version_path(path: str, version: int) -> str:
    return f"{path}/version={version:08d}"


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The highest complete version, or None."""
    versions = reversed(numbered(spark, path, "version="))
    return next((v for v in versions if "_SUCCESS" in entries(spark, version_path(path, v))), None)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest snapshot, or None if the table has none yet."""
    v = latest_version(spark, path)
    return None if v is None else spark.read.parquet(version_path(path, v))


def replace_by_key(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace rows with the same key; other rows stay."""
    kept = current.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def merge_into(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge ``updates`` into the keyed table at ``path`` and return the new snapshot.

    ``resolve(current, updates)`` computes the new snapshot; the default
    replaces rows by key and inserts new keys.
    """
    current = read_current(spark, path)
    if current is None:
        merged = updates
    else:
        merged = (resolve or (lambda c, u: replace_by_key(c, u, keys)))(current, updates)
    target = version_path(path, max(numbered(spark, path, "version="), default=0) + 1)
    merged.repartition(*[F.col(k) for k in keys]).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
