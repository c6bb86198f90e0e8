"""Vector operators and connected components against brute force."""

import numpy as np
import pytest

from geocluster.llm import components, embedding_dedup, hamming_search


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 3), (20, 21), (5, 5), (None, 1), (21, 20)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {**dict.fromkeys([1, 2, 3, 7, 8, 9], 1), 20: 20, 21: 20}
    chain = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert components.connected_components(chain).where("component = 0").count() == 201


def test_nearest_codes_are_exact(spark):
    rng = np.random.default_rng(1)
    codes = rng.integers(-(2**63), 2**63 - 1, 300).tolist()
    codes[50:90] = [codes[3]] * 40  # more copies than neighbours asked for
    rows = list(enumerate(codes)) + [(1000, None), (None, 5)]
    table = spark.createDataFrame(rows, "id long, code long")
    found = {}
    for r in hamming_search.nearest_codes(table, table.where("id % 50 = 0"), 7).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["distance"], r["neighbour_id"]))
    distance = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    for q in range(0, 300, 50):
        best = sorted((distance(codes[q], c), i) for i, c in enumerate(codes) if i != q)[:7]
        assert sorted(found[q]) == [(k + 1, *x) for k, x in enumerate(best)]
    few = hamming_search.nearest_codes(table.where("id < 3"), table.where("id < 3"), 7)
    assert few.count() == 6
    assert hamming_search.nearest_codes(table.limit(0), table.limit(0)).count() == 0


def test_sign_codes_refuse_wider_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, -1.0, 2.0]), (1, None), (2, [1.0] * 64), (3, [1.0] * 65)], "id long, v array<double>")
    codes = table.select("id", hamming_search.sign_code("v").alias("code"))
    assert [r["code"] for r in codes.where("id < 3").orderBy("id").collect()] == [5, None, -1]
    with pytest.raises(Exception, match="at most 64 components"):
        codes.collect()


def test_similar_vectors_meet_in_any_number_of_lists():
    rng = np.random.default_rng(8)
    base = rng.normal(size=(1500, 24))
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * 0.37])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    one, two = np.nonzero(np.triu(vectors @ vectors.T >= 0.93, 1))
    assert len(one) > 500
    for lists in (1, 30, 1024):
        home, away, near = embedding_dedup.fit_quantiser(vectors, lists).visits(vectors, 0.14**0.5)
        asks, asked = np.where(away[one] >= away[two], (one, two), (two, one))
        assert near[asks, home[asked]].all()


def test_scattered_vectors_equal_brute_force(spark, monkeypatch):
    """Pairs just above the threshold, without clusters, in many lists."""
    monkeypatch.setattr(embedding_dedup, "BLOCK", 64)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(1000, 24))
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * 0.37])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r["vec_id"]: r["n_links"] for r in found.collect()} == dict(enumerate(((unit @ unit.T >= 0.93).sum(1) - 1).tolist()))


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)  # crowded lists take several blocks
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:1] + rng.normal(size=(70, 16)) * 0.05, base[1:20] * 2])
    labels = [i % 2 if i < 60 else 0 for i in range(len(vectors))]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [None] * 16, 0), (903, [float("nan")] * 16, 0), (904, vectors[0].tolist(), None), (905, [1.0], 0), (906, vectors[5].tolist(), 1)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"))
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()}
    ids, labels, vectors = [*range(len(rows)), 906], np.array([*labels, 1]), np.vstack([vectors, vectors[5]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    group = np.arange(len(ids))
    for _ in ids:
        group = np.where(linked, group, len(ids)).min(1)
    assert found == {i: (int(linked[k].sum()) - 1, ids[group[k]], k == group[k]) for k, i in enumerate(ids)} | {i: (0, i, True) for i in range(900, 906)}
