"""Near-duplicate vectors by product quantisation.

Vectors are indexed under the nearest of some coarse centroids, with a short code
for the residual: per subspace, the number of the nearest codeword. A vector
visits every list that can hold a similar one, by its distances from the centroids;
dot products with a list's members are first read from tables of its products with
the codewords. A member whose table value cannot reach the threshold, given how far
its code is off, is passed over, and the rest are compared exactly in double
precision. So no link is missed, however many lists there are.

The centroids and codewords are fitted on a bounded sample; every vector is indexed.
Lists are compared in blocks of bounded size, so a crowded list is spread over many
tasks, and a block returns counts and one link per vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocluster.llm.components import connected_components

#: Vectors of a list that one task compares with as many others.
BLOCK = 2048


def _kmeans(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centers = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centers)[:, 0]
        for i in np.unique(nearest):
            centers[i] = points[nearest == i].mean(0)
    return centers


def _nearest(points: np.ndarray, centers: np.ndarray, n: int = 1) -> np.ndarray:
    return np.argsort((centers**2).sum(1) - 2 * points @ centers.T, axis=1, kind="stable")[:, :n]


@dataclass(frozen=True)
class Quantiser:
    centroids: np.ndarray  # lists x dimensions
    codewords: list[np.ndarray]  # per subspace: words x its dimensions

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.array_split(vectors, len(self.codewords), axis=1)

    def encode(self, vectors: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and how far the decoded vectors are off."""
        parts = self.split(vectors - self.centroids[home])
        codes = np.hstack([_nearest(p, words) for p, words in zip(parts, self.codewords)])
        off = sum(((p - words[codes[:, i]]) ** 2).sum(1) for i, (p, words) in enumerate(zip(parts, self.codewords)))
        return codes.astype(np.uint8), np.sqrt(off)

    def visits(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's own list, its distance from that centroid, and which lists it has to visit.

        Of two vectors at most ``reach`` apart, the one farther from its own centroid
        visits the other's list: it is at most ``reach`` farther from that centroid
        than from its own, and at most ``reach`` beyond the plane between the two.
        """
        home = _nearest(vectors, self.centroids)[:, 0]
        squares = (vectors**2).sum(1)[:, None] + (self.centroids**2).sum(1) - 2 * vectors @ self.centroids.T
        away = np.sqrt(np.maximum(squares, 0))
        own = away[np.arange(len(home)), home]
        apart = np.sqrt(np.maximum((self.centroids**2).sum(1)[:, None] + (self.centroids**2).sum(1) - 2 * self.centroids @ self.centroids.T, 0))
        near = (away <= own[:, None] + reach + 1e-6) & (squares - own[:, None] ** 2 <= 2 * reach * apart[home] + 1e-6)
        return home, own, near

    def products(self, queries: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Dot products of queries with a list's decoded members, by table lookup."""
        out = np.repeat((queries @ self.centroids[home])[:, None], len(codes), axis=1)
        for i, (part, words) in enumerate(zip(self.split(queries), self.codewords)):
            out += np.take(part @ words.T, codes[:, i], axis=1)
        return out


def fit_quantiser(sample: np.ndarray, lists: int, subspaces: int = 8, words: int = 64) -> Quantiser:
    centroids = _kmeans(sample, lists)
    residuals = sample - centroids[_nearest(sample, centroids)[:, 0]]
    return Quantiser(centroids, [_kmeans(p, words) for p in np.array_split(residuals, min(subspaces, sample.shape[1]), axis=1)])


def _least_reachable(linked: np.ndarray) -> np.ndarray:
    """The least row that each row of a symmetric 0/1 matrix reaches."""
    label = np.arange(len(linked))
    while True:
        low = np.minimum(label, np.where(linked, label, len(linked)).min(1, initial=len(linked)))
        low = low[low]
        if (low == label).all():
            return label
        label = low


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", sample_rows: int = 5000) -> DataFrame:
    """(id, n_links, component_id, kept) per row; vectors link when their labels are equal and their cosine reaches ``threshold``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the least
    id that links reach, and ``kept`` marks the row with that id. Rows whose label or
    vector is null, or whose vector is zero, has null or non-finite components or
    another length than most of the sample, link with nothing. Repeated rows link
    with each other. Other columns are ignored. The quantiser is fitted on at most
    ``sample_rows`` vectors.
    """
    spark = vectors.sparkSession
    keys = ["_key1", "_key2"]
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite, F.lit(False))
    rows = rows.withColumn("usable", usable).withColumns({"_key1": F.xxhash64("label", "vector"), "_key2": F.xxhash64("vector", F.lit(1), "label")})
    classes = rows.where("usable").groupBy(*keys).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")).checkpoint()
    sample = [r[0] for r in classes.select("vector", "id").orderBy(F.xxhash64("id"), "id").limit(sample_rows).collect()]
    if not sample:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    lengths = np.array([len(v) for v in sample])
    width = int(np.bincount(lengths).argmax())
    points = np.array([v for v in sample if len(v) == width])
    # Lists of about one block for each label: smaller ones would only be visited more often.
    crowd = classes.groupBy("label").count().agg(F.max("count")).first()[0]
    model = spark.sparkContext.broadcast(fit_quantiser(points / np.linalg.norm(points, axis=1, keepdims=True), lists=min(1024, -(-crowd // BLOCK))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, BLOCK) for whole in batches for at in range(0, whole.num_rows, BLOCK)):
            units = np.array(batch.column(3).to_pylist(), np.float64).reshape(-1, width)
            units /= np.abs(units).max(1, keepdims=True, initial=1e-300)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            home, away, near = model.value.visits(units, max(0, 2 - 2 * threshold) ** 0.5)
            codes, off = model.value.encode(units, home)
            binary = [pa.array([x.tobytes() for x in a], pa.binary()) for a in (units, codes)]
            lists = pa.array([np.flatnonzero(n).astype(np.int32) for n in near], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(home.astype(np.int32)), pa.array(away), lists, *binary, pa.array(off)], names=names)

    kinds = {f.name: f.dataType.simpleString() for f in classes.schema}
    schema = f"id {kinds['id']}, copies long, label {kinds['label']}, home int, away double, lists array<int>, unit binary, codes binary, off double"
    names = ["id", "copies", "label", "home", "away", "lists", "unit", "codes", "off"]
    placed = classes.where(F.size("vector") == width).select("id", "copies", "label", "vector").mapInArrow(place, schema).checkpoint()

    visits = placed.withColumn("cell", F.explode("lists")).drop("home", "lists")
    members = placed.withColumn("cell", F.col("home")).drop("home", "lists")
    blocks = lambda df, name: df.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    cells = blocks(visits, "query_blocks").join(blocks(members, "member_blocks"), ["label", "cell"]).checkpoint()
    own = F.xxhash64("id")
    asked = visits.join(cells, ["label", "cell"]).withColumns({"query": F.pmod(own, "query_blocks"), "member": F.explode(F.sequence(F.lit(0), F.col("member_blocks") - 1)), "asks": F.lit(True)})
    asked_of = members.join(cells, ["label", "cell"]).withColumns({"member": F.pmod(own, "member_blocks"), "query": F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)), "asks": F.lit(False)})
    columns = ["label", "cell", "query", "member", "asks", "id", "copies", "away", "unit", "codes", "off"]

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        cell, queries, members = block["cell"].iloc[0], block[block["asks"]], block[~block["asks"]]
        nothing = pd.DataFrame({"id": block["id"][:0], "links": np.zeros(0, np.int64), "peer": block["id"][:0]})
        if queries.empty or members.empty:
            return nothing
        q, m = (np.frombuffer(b"".join(x["unit"]), np.float64).reshape(-1, width) for x in (queries, members))
        codes = np.frombuffer(b"".join(members["codes"]), np.uint8).reshape(len(m), -1)
        likely = model.value.products(q, cell, codes) + members["off"].to_numpy() >= threshold - 1e-9
        if not likely.any():
            return nothing
        some_q, some_m = np.flatnonzero(likely.any(1)), np.flatnonzero(likely.any(0))
        linked = likely[np.ix_(some_q, some_m)] & (q[some_q] @ m[some_m].T >= threshold)
        queries, members = queries.iloc[some_q], members.iloc[some_m]
        # Each pair counts once: in the list of the one nearer to its centroid, or with the smaller id.
        (q_away, q_id), (m_away, m_id) = ([x[c].to_numpy() for c in ("away", "id")] for x in (queries, members))
        i, j = np.nonzero(linked)
        linked[i, j] = (m_away[j] < q_away[i]) | ((m_away[j] == q_away[i]) & (m_id[j] < q_id[i]))
        some_q, some_m = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        linked, queries, members = linked[np.ix_(some_q, some_m)], queries.iloc[some_q], members.iloc[some_m]
        ids, place = np.unique(np.concatenate([queries["id"], members["id"]]), return_inverse=True)
        at_q, at_m = place[: len(queries)], place[len(queries) :]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, at_q, linked @ members["copies"].to_numpy())
        np.add.at(links, at_m, linked.T @ queries["copies"].to_numpy())
        graph = np.zeros((len(ids), len(ids)), bool)
        i, j = np.nonzero(linked)
        graph[at_q[i], at_m[j]] = graph[at_m[j], at_q[i]] = True
        out = pd.DataFrame({"id": ids, "links": links, "peer": ids[_least_reachable(graph)]})
        return out[out["links"] > 0]

    met = asked.select(*columns).unionByName(asked_of.select(*columns)).groupBy("label", "cell", "query", "member")
    met = met.applyInPandas(compare, f"id {kinds['id']}, links long, peer {kinds['id']}").checkpoint()
    found = classes.select(*keys, "id", "copies").join(met.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
    found = found.join(connected_components(met.select("id", "peer")), F.col("id") == F.col("node"), "left")
    found = found.select(*keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"), F.coalesce("component", "id").alias("_component"))
    out = rows.drop("label", "vector").join(found, keys, "left")
    links, component = F.when(F.col("usable"), F.col("_links")).otherwise(F.lit(0)), F.when(F.col("usable"), F.col("_component")).otherwise(F.col("id"))
    out = out.select(F.col("id").alias(id_col), links.cast("long").alias("n_links"), component.alias("component_id"))
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
