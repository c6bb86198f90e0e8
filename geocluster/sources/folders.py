"""Which folders exist, on any file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def entries(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []


def numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers n of all folders ``<prefix>n`` in ``path``, finished or not, ascending."""
    return sorted(int(name.removeprefix(prefix)) for name in entries(spark, path) if name.startswith(prefix))
