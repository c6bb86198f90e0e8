"""Scheduled batch load of telemetry files that were not loaded before.

Layout under the target folder:

- ``data/load_id=<n>/``: cleaned rows of one load;
- ``ledger/load_id=<n>/``: the files that load covered, written after its data.

A load counts only once its ledger partition is complete. A run stopped before
that leaves data nobody reads, and the next run loads the same files again
under an id above all folders, half-written ones included, so reruns neither
skip nor repeat files. A write that stops while it commits may leave some of its
files behind; only folders with Spark's success marker are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocluster.session import checkpoint_root, fresh_dir
from geocluster.sources.device_status import device_etl
from geocluster.sources.folders import entries, numbered
from geocluster.sources.tables import DEVICE_STATUS_RAW, read_table
from geocluster.streaming.device_stream import STREAM_COLUMNS


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of every load whose write to ``path`` has committed, or None while there is none.

    A folder without its success marker may hold only some of the write's files.
    """
    complete = [f"{path}/{load}" for load in entries(spark, path) if "_SUCCESS" in entries(spark, f"{path}/{load}")]
    return spark.read.option("basePath", path).parquet(*complete) if complete else None


def _last_load_id(spark: SparkSession, path: str) -> int:
    """Highest load id that has a folder under ``path`` (0 when none), committed or not."""
    return max(numbered(spark, path, "load_id="), default=0)


def loaded_files(spark: SparkSession, target: str) -> DataFrame | None:
    return _read(spark, f"{target}/ledger")


def load_new_files(spark: SparkSession, raw: DataFrame, target: str, stop_before_ledger: bool = False) -> int | None:
    """Clean and append the rows of every file not yet in the ledger.

    Returns the new load id, or None when there was nothing new.
    ``stop_before_ledger`` ends the run after the data write, as a crash would.
    """
    checkpoint_root(spark)
    files = raw.select("source_file").distinct()
    ledger = loaded_files(spark, target)
    if ledger is not None:
        files = files.join(ledger.select("source_file"), "source_file", "left_anti")
    files = files.checkpoint()
    if files.isEmpty():
        return None
    load_id = max((_last_load_id(spark, f"{target}/{part}") for part in ("data", "ledger")), default=0) + 1
    rows = device_etl(raw.join(files, "source_file", "left_semi")).select(*STREAM_COLUMNS)
    rows.write.mode("errorifexists").parquet(f"{target}/data/load_id={load_id}")
    if stop_before_ledger:
        return load_id
    files.write.mode("errorifexists").parquet(f"{target}/ledger/load_id={load_id}")
    return load_id


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """Rows of every committed load (loads without a ledger entry are ignored)."""
    data = _read(spark, f"{target}/data")
    ledger = loaded_files(spark, target)
    if data is None or ledger is None:
        return spark.createDataFrame([], "source_file string, line_no bigint, lat double, lon double, ts timestamp_ntz, manufacturer string, model string, device_id string")
    committed = ledger.select("load_id").distinct()
    return data.join(committed, "load_id", "left_semi").select(*STREAM_COLUMNS)


def device_status_incremental_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the load until nothing is new (a rerun adds nothing) and return the loaded rows."""
    target = target or fresh_dir(spark, "device_status_incremental_load")
    raw = read_table(spark, data_dir, DEVICE_STATUS_RAW)
    load_new_files(spark, raw, target)
    load_new_files(spark, raw, target)
    return read_loaded(spark, target)
