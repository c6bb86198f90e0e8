"""A keyed table that a stream updates batch by batch.

Each micro-batch adds one folder of partial results, one row per key it touched.
Every few batches, the table so far and the batches since are combined into a new
snapshot, so a reader takes the last snapshot and at most ``SNAPSHOT_EVERY``
batches, however long the stream has run.

A folder counts once Spark has marked its write as complete. A batch that is replayed
after a restart holds the same rows, so it is skipped if it was written, and
written to a new folder if its first attempt was cut short. Nothing is overwritten
or deleted; folders older than the last snapshot may go whenever their owner likes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geocluster.sources.folders import entries

SNAPSHOT_EVERY = 10


def _folders(spark: SparkSession, path: str, kind: str) -> dict[int, list[str]]:
    """Batch id -> folders of that kind (``batch`` or ``table``), unfinished ones included."""
    found: dict[int, list[str]] = {}
    for name in entries(spark, path):
        if name.startswith(f"{kind}-"):
            found.setdefault(int(name.split("-")[1]), []).append(f"{path}/{name}")
    return found


def _complete(spark: SparkSession, folders: list[str]) -> str | None:
    return next((f for f in folders if "_SUCCESS" in entries(spark, f)), None)


def _write_once(rows: DataFrame, path: str, kind: str, batch_id: int) -> None:
    tried = _folders(rows.sparkSession, path, kind).get(batch_id, [])
    if _complete(rows.sparkSession, tried) is None:
        rows.write.parquet(f"{path}/{kind}-{batch_id:08d}-{len(tried)}")


def read_parts(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the last snapshot and of all batches since, several per key; None before the first batch."""
    snapshots = _folders(spark, path, "table")
    last = next((n for n in sorted(snapshots, reverse=True) if _complete(spark, snapshots[n])), -1)
    parts = [_complete(spark, snapshots[last])] if last >= 0 else []
    parts += [_complete(spark, folders) for n, folders in _folders(spark, path, "batch").items() if n > last]
    parts = [p for p in parts if p]
    return spark.read.parquet(*parts) if parts else None


def add_batch(batch: DataFrame, path: str, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge a micro-batch into the table.

    ``combine`` reduces rows to one per key, keeps their columns, and may be applied in any grouping.
    """
    _write_once(combine(batch), path, "batch", batch_id)
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        _write_once(combine(read_parts(batch.sparkSession, path)), path, "table", batch_id)


def append_once(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch's rows to a table whose rows never change."""
    _write_once(rows, path, "rows", batch_id)


def read_appended(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows added with :func:`append_once`; None before the first batch."""
    parts = [p for p in (_complete(spark, folders) for folders in _folders(spark, path, "rows").values()) if p]
    return spark.read.parquet(*parts) if parts else None
