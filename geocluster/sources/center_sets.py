"""Named sets of hand-made centers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def center_set(center_sets: DataFrame, name: str) -> DataFrame:
    """Centers (cluster_id, lat, lon) of the set called ``name``."""
    return center_sets.where(F.col("set_name") == name).select("cluster_id", "lat", "lon")
