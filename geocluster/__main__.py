"""Run one job from the command line and save its result as Parquet.

    python -m geocluster JOB DATA_DIR OUTPUT_DIR [--master URL] [--shuffle-partitions N]

JOB is the name of a job function in ``geocluster.plans`` or
``geocluster.streaming`` (for example ``device_status_etl`` or
``kmeans_chord``); DATA_DIR holds one Parquet dataset per input table.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = (
    "geocluster.plans.points",
    "geocluster.plans.devices",
    "geocluster.plans.runs",
    "geocluster.plans.centers",
    "geocluster.plans.clustering",
    "geocluster.streaming.device_stream",
    "geocluster.streaming.incremental",
)


def find_job(name: str):
    """The job function called ``name``: public, taking (spark, data_dir, ...)."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        fn = getattr(module, name, None)
        if fn is None or name.startswith("_") or getattr(fn, "__module__", None) != module_name:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            return fn
    raise SystemExit(f"no job called {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m geocluster", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    job = find_job(args.job)
    builder = SparkSession.builder.appName(f"geocluster-{args.job}").config("spark.sql.adaptive.enabled", "true")
    if args.master:
        builder = builder.master(args.master)
    if args.shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(args.shuffle_partitions))
    spark = builder.getOrCreate()
    job(spark, args.data_dir).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
