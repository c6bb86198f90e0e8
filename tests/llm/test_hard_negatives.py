"""Mined negatives equal brute force, whatever the tree looks like."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from geocluster.llm import hard_negatives


def brute_force(rows, anchors):
    """The answer for {id: (label, integer vector)}."""
    out, ids = set(), sorted(rows)
    for a in anchors:
        scored = sorted((-int(rows[a][1] @ rows[i][1]), i) for i in ids if i != a)
        for p, positive in [x for x in scored if rows[x[1]][0] == rows[a][0]][:5]:
            fits = [x for x in scored if rows[x[1]][0] != rows[a][0] and 30 * -p <= 100 * -x[0] <= 90 * -p][:10]
            out |= {(a, positive, rank + 1, i, -p, -s) for rank, (s, i) in enumerate(fits)}
    return out


@pytest.mark.parametrize("clustered", [False, True])
def test_equals_brute_force(spark, monkeypatch, clustered):
    for name, value in (("SAMPLE_ROWS", 60), ("BLOCK_ROWS", 16), ("BLOCK_ASKS", 8)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 8)) * 0.3
    if clustered:
        vectors = vectors[rng.integers(0, 12, 600)] + rng.normal(size=(600, 8)) * 0.05
    vectors[50:80] = vectors[0]  # ties and copies
    labels = rng.integers(0, 4, 600).tolist()
    table = [(i, v.tolist(), label, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(700, None, 1, "x"), (800, [None] * 8, 1, "x"), (900, [float("nan")] * 8, 1, "x"), (1000, [0.1] * 8, None, "x"), (None, [0.1] * 8, 1, "x"), (1100, [], 1, "x"), (1200, [1.0], 1, "x")]
    df = spark.createDataFrame(table + table[:9] + odd, "vec_id long, embedding array<double>, label int, top string")
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 20 == 0)
    rows = {i: (label, np.floor(np.array(v) * 256)) for i, v, label, _ in table} | {1200: (1, np.array([256.0] + [0.0] * 7))}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, [i for i in rows if i % 20 == 0])


def test_far_subtrees_are_left_out():
    rng = np.random.default_rng(1)
    vectors = np.floor((np.repeat(np.eye(8), 50, 0) + rng.normal(size=(400, 8)) * 0.02) * 256)
    tree = hard_negatives.Tree(np.sqrt((vectors**2).sum(1).max()), [])
    points = tree.lifted(vectors)
    tree.splits = [points[hard_negatives.far_apart(points, 8)]]
    home = hard_negatives.distances(points, tree.splits[0]).argmin(1)
    tree.splits += [points[home == i][:1] for i in range(8)]
    top, sub = tree.leaves(vectors)
    tree.ranges = [np.tile([np.inf, -np.inf], (len(s), len(s), 1)) for s in tree.splits]
    for split, point, child, least, greatest in tree.measured(vectors, top, sub):
        tree.ranges[split][point, child] = least, greatest
    best = np.full(1, 50_000.0)
    assert len(list(tree.reached(vectors[:1], best, best * 2))) == 1


def test_empty_and_tiny_tables(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.0], 2)], "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in hard_negatives.mine_hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(df, F.lit(False)).count() == 0
