"""Session set-up and the shared work folder for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session setting: how many partitions small inputs are dealt over before they are parsed.
INPUT_PARTITIONS = "spark.geocluster.inputPartitions"


def build_session(master: str = "local[*]", app: str = "geocluster", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if master.startswith("local") and spark.conf.get(INPUT_PARTITIONS, None) is None:
        spark.conf.set(INPUT_PARTITIONS, str(spark.sparkContext.defaultParallelism))
    return spark


def spread(df: DataFrame) -> DataFrame:
    """Deal ``df`` round-robin over the partitions that the session asks for; as it is by default.

    On one machine, small files often load as a single partition, and one core
    would do all the work; ``build_session`` turns this on there. A cluster's
    inputs have many partitions and need no such shuffle.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a folder every executor can reach). In
    local mode an unset folder is replaced by a fresh temporary one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="geocluster-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def release_finished_steps(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files that no DataFrame or running stage refers to any more.

    Spark does so when the driver collects its garbage, which may take half an hour
    to happen by itself; jobs of many steps fill the disks meanwhile. Checkpoints go
    too if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    spark.sparkContext._jvm.System.gc()
