"""Text sinks round-trip, and the physical plans have the intended shape."""

import glob

from pyspark.sql import functions as F

from geocluster.operators.kmeans import kmeans
from geocluster.plans import devices, points, runs
from geocluster.sources.sinks import read_assignments, read_centers, write_assignments, write_centers


def test_assignments_and_centers_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(0, 34.0744340237, -117.3197508258), (1, 1e-4, -0.0), (12, -89.99, 180.0)], "cluster_id int, lat double, lon double"
    )
    write_assignments(df, f"{scratch}/a")
    write_centers(df, f"{scratch}/c")
    back = sorted(map(tuple, read_assignments(spark, f"{scratch}/a").collect()))
    assert back == sorted(map(tuple, df.collect()))
    assert [r.cluster_id for r in read_centers(spark, f"{scratch}/c").collect()] == [0, 1, 12]
    files = [f for f in spark.read.text(f"{scratch}/c").inputFiles()]
    assert len(files) == 1


def test_kmeans_job_writes_outputs(spark, data_root, scratch):
    from geocluster.plans.clustering import kmeans_chord

    centers = kmeans_chord(spark, f"{data_root}/sf0.001", output_dir=f"{scratch}/run").collect()
    lines = spark.read.text(f"{scratch}/run/assignments").count()
    assert lines == sum(r.n_points for r in centers)
    saved = [r.value for r in spark.read.text(f"{scratch}/run/centers").collect()]
    assert [int(v.split(",")[0]) for v in saved] == sorted(r.cluster_id for r in centers)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_narrow_stage(spark, data_root):
    from geocluster.sources.device_status import device_etl
    from geocluster.sources.tables import read_table

    plan = plan_text(device_etl(read_table(spark, f"{data_root}/sf0.001", "device_status_raw")))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_point_scan_prunes_columns_and_pushes_layout(spark, data_root):
    from geocluster.sources.points import read_points
    from geocluster.sources.tables import read_table

    plan = plan_text(read_points(read_table(spark, f"{data_root}/sf0.001", "point_lines"), "tab"))
    assert "PushedFilters: [IsNotNull(layout), EqualTo(layout,tab)]" in plan
    assert "ReadSchema: struct<source_file:string,line_no:bigint,layout:string,value:string>" in plan


def test_no_python_evaluation_anywhere(spark, data_root):
    d = f"{data_root}/sf0.001"
    for df in (devices.device_track_length(spark, d), devices.co_located_devices(spark, d), points.point_density(spark, d)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_assignment_does_not_shuffle_points(spark, data_root):
    pts = points.comma_points(spark, f"{data_root}/sf0.001")
    r = kmeans(pts, 3)
    assert plan_text(r.assignments).count("Exchange") == plan_text(pts).count("Exchange")


def test_density_results_survive_repartitioning(spark, data_root):
    pts = points.all_points(spark, f"{data_root}/sf0.001")
    from geocluster.operators.aggregates import point_density

    a = sorted(map(tuple, point_density(pts).collect()))
    b = sorted(map(tuple, point_density(pts.repartition(7, F.rand(3))).collect()))
    assert a == b


def test_a_very_large_run_is_written_by_several_tasks(spark, data_root, scratch):
    """Limits are set low, so that a small run counts as a large one."""
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    lines = spark.range(0, 40_000, 1, 8).selectExpr("1 AS run_id", "'part-0' AS part_file", "id AS line_no", "concat('0,', id % 90, '.5,', id % 180) AS value")
    lines.write.parquet(f"{scratch}/tables/run_assignments.parquet")
    spark.conf.set(size, "20k")
    try:
        typed = runs.read_run_assignments(spark, f"{scratch}/tables", f"{scratch}/out")
    finally:
        spark.conf.set(size, before)
    assert typed.count() == spark.read.parquet(f"{scratch}/out").count() == 40_000
    assert len(glob.glob(f"{scratch}/out/run_id=1/*.parquet")) > 1
