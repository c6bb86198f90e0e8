"""Dense regions against brute force on a few hundred points."""

import math
import random

import pytest

from geocluster.operators import density_regions
from geocluster.plans import regions as jobs


def vector(lat, lon):
    p, l = math.radians(lat), math.radians(lon)
    return 6371.0 * math.cos(p) * math.cos(l), 6371.0 * math.cos(p) * math.sin(l), 6371.0 * math.sin(p)


def brute_force(points, radius, least):
    """{seed: (core points, points)} and each point's seeds."""
    at = [vector(*p) for p in points]
    near = [[j for j, b in enumerate(at) if math.dist(a, b) <= radius] for a in at]
    core = [len(x) >= least for x in near]
    group = list(range(len(points)))
    for i in range(len(points)):
        stack = [i] if core[i] and group[i] == i else []
        while stack:
            for j in near[stack.pop()]:
                if core[j] and group[j] != i:
                    group[j] = i
                    stack.append(j)
    seeds = {g: min(points[i] for i in range(len(points)) if core[i] and group[i] == g) for g in {g for g, c in zip(group, core) if c}}
    of = [{seeds[group[j]] for j in x if core[j]} for x in near]
    return {s: (sum(c and seeds[g] == s for c, g in zip(core, group)), sum(s in x for x in of)) for s in seeds.values()}, of


def scattered(seed):
    """Points made up for the test: across the antimeridian, at both poles, crowded places, two near ones and noise."""
    rng = random.Random(seed)
    around = lambda lat, lon, km, n: [(lat + rng.uniform(-km, km) / 111, lon + rng.uniform(-km, km) / 111 / max(math.cos(math.radians(lat)), 0.01)) for _ in range(n)]
    points = around(10, 179.9, 25, 60) + around(40, -100, 2, 80) + around(40.09, -100, 2, 80) + around(-30, 20, 30, 60) + around(0, 0, 200, 30)
    points += [(90.0 - rng.uniform(0, 0.2), rng.uniform(-180, 180)) for _ in range(40)] + [(-90.0, 10.0 * i) for i in range(6)]
    points += [(50.0, 50.0)] * 5 + [(50.05, 50.0)] + [(60.0, 50.0)] * 4
    return [(lat, (lon + 180) % 360 - 180) for lat, lon in points]


@pytest.mark.parametrize("pairs_per_point", [0, 16])
def test_regions_equal_brute_force(spark, monkeypatch, pairs_per_point):
    monkeypatch.setattr(density_regions, "PAIRS_PER_POINT", pairs_per_point)
    points = scattered(3)
    table = spark.createDataFrame([(*p, i, 0) for i, p in enumerate(points)], "lat double, lon double, id int, cube int")
    regions, labelled = density_regions.dense_regions(table)
    want, of = brute_force(points, 10.0, 5)
    assert {(r.seed_lat, r.seed_lon): (r.n_core, r.n_points) for r in regions.collect()} == want
    found = {i: set() for i in range(len(points))}
    for r in labelled.collect():
        found[r.id] |= {(r.seed_lat, r.seed_lon)} if r.seed_lat is not None else set()
    assert list(found.values()) == of
    assert labelled.columns == [*table.columns, "seed_lat", "seed_lon", "is_core"]


def test_no_regions_among_few_points(spark):
    few = spark.createDataFrame([(1.0, 1.0)] * 4, "lat double, lon double")
    for table in (few, few.limit(0)):
        regions, labelled = density_regions.dense_regions(table)
        assert regions.count() == 0
        assert labelled.where("seed_lat is null and not is_core").count() == table.count()


def test_saved_points_add_up_to_the_regions(spark, data_root, scratch):
    found = jobs.dense_regions(spark, f"{data_root}/odd", output_dir=f"{scratch}/points").collect()
    saved = spark.read.parquet(f"{scratch}/points").where("seed_lat is not null")
    sizes = saved.groupBy("seed_lat", "seed_lon").agg({"is_core": "count"}).collect()
    assert found and {tuple(r) for r in sizes} == {(r.seed_lat, r.seed_lon, r.n_points) for r in found}
