"""Hard negatives for contrastive training, by exact search in a tree of hyperplanes.

The tree is a geometric near-neighbour access tree: each split holds several points, each
vector goes to the nearest of them, and for every split point the range of its distances
to each sibling subtree is stored. A search for scores in a window is a search in an
annulus, the space between two distances. A subtree is left out as soon as its range
around some split point doesn't meet the annulus. In the leaves left, every score is
computed.

Scores are inner products. One more component gives all vectors the same length, so
that a score says exactly how far a vector is away. The split points come from a sample of
bounded size; all vectors are in the tree. The best scores within the sample also narrow
the annulus from the start. Leaves are searched in blocks of bounded size, so a crowded
leaf is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocluster.llm.batches import maybe_broadcast

#: Rows that the split points are chosen from, split points per node, vectors and searches per block.
SAMPLE_ROWS, MAX_SPLITS, BLOCK_ROWS, BLOCK_ASKS = 4096, 32, 2048, 512
ASK = "anchor_id long, positive_id long, label int, vector array<double>, low double, high double"


def far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """Numbers of up to ``n`` different points, each far from those before it."""
    chosen = [0]
    gaps = ((points - points[0]) ** 2).sum(1)
    while len(chosen) < n and gaps.max() > 0:
        chosen.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, ((points - points[chosen[-1]]) ** 2).sum(1))
    return np.array(chosen)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


@dataclass
class Tree:
    """Split points of both levels, and the ranges of their distances to each subtree.

    ``splits[0]`` are those of the root and ``splits[1 + i]`` those of its i-th subtree. In
    ``ranges[s]``, entry (i, j) holds the least and greatest distance from point i to subtree j.
    """

    length: float
    splits: list[np.ndarray]
    ranges: list[np.ndarray] | None = None

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """With one more component, by which all have the same length."""
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = self.lifted(vectors)
        top = distances(points, self.splits[0]).argmin(1)
        sub = np.zeros(len(points), np.int64)
        for i in np.unique(top):
            sub[top == i] = distances(points[top == i], self.splits[1 + i]).argmin(1)
        return top, sub

    def measured(self, vectors: np.ndarray, top: np.ndarray, sub: np.ndarray) -> Iterator[tuple[int, int, int, float, float]]:
        """(split, point, subtree, least, greatest distance) for these vectors."""
        points = self.lifted(vectors)
        for split, within, child in [(0, np.ones(len(top), bool), top), *[(1 + i, top == i, sub) for i in np.unique(top)]]:
            gaps, child = distances(points[within], self.splits[split]), child[within]
            for j in np.unique(child):
                least, greatest = gaps[child == j].min(0), gaps[child == j].max(0)
                yield from ((int(split), i, int(j), float(a), float(b)) for i, (a, b) in enumerate(zip(least, greatest)))

    def reached(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(top, sub, searches) for each leaf that may hold a score from ``low`` to ``high``."""
        asks = np.column_stack([vectors, np.zeros(len(vectors))])
        total = (vectors**2).sum(1) + self.length**2
        slack = 1e-6 * (1 + np.sqrt(total))  # for rounding
        near, far = np.sqrt(np.maximum(total - 2 * high, 0)) - slack, np.sqrt(np.maximum(total - 2 * low, 0)) + slack

        def alive(split: int, some: np.ndarray) -> np.ndarray:
            gaps = distances(asks[some], self.splits[split])
            out = np.ones((len(some), len(self.splits[split])), bool)
            for i, (least, greatest) in enumerate(self.ranges[split].transpose(0, 2, 1)):
                d = gaps[:, i : i + 1]
                out &= (least <= d + far[some, None]) & (greatest >= np.maximum(d - far[some, None], near[some, None] - d))
            return out

        first = alive(0, np.arange(len(vectors)))
        for i in range(first.shape[1]):
            some = np.flatnonzero(first[:, i])
            if len(some):
                second = alive(1 + i, some)
                yield from ((i, j, some[second[:, j]]) for j in np.flatnonzero(second.any(0)).tolist())


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest fitting scores of each row, ties by smaller id."""
    row, column = np.nonzero(fits)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def _fitting(scores, asks: dict, ids, labels, same_label: bool) -> np.ndarray:
    fits = (asks["label"][:, None] == labels) == same_label
    return fits & (scores >= asks["low"][:, None]) & (scores <= asks["high"][:, None]) & (asks["anchor_id"][:, None] != ids)


def _columns(batch: pa.RecordBatch | pa.StructArray) -> dict:
    get = batch.field if isinstance(batch, pa.StructArray) else batch.column
    return {name: _matrix(get(name)) if name == "vector" else get(name).to_numpy(zero_copy_only=False) for name in ("anchor_id", "positive_id", "label", "vector", "low", "high")}


class HyperplaneTree:
    """The tree over a table (id, label, vector) of integral vectors of one length."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        longest, n = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)), F.count("*")).first()
        # The rows of least hash, so that the sample is the same in every run.
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
        self.sample = [sample["id"].to_numpy(), sample["label"].to_numpy(), _matrix(sample["vector"].combine_chunks())]
        splits = min(MAX_SPLITS, max(1, round((n / BLOCK_ROWS) ** 0.5) * 2))
        tree = Tree(longest**0.5, [])
        points = tree.lifted(self.sample[2])
        tree.splits.append(points[far_apart(points, splits)])
        home = distances(points, tree.splits[0]).argmin(1)
        tree.splits += [points[home == i][far_apart(points[home == i], splits)] for i in range(len(tree.splits[0]))]
        self.tree = tree

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    yield pa.RecordBatch.from_arrays([*map(pa.array, tree.leaves(_matrix(batch.column("vector")))), *batch.columns], names=["top", "sub", *batch.schema.names])

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    found = tree.measured(_matrix(batch.column("vector")), batch.column("top").to_numpy(), batch.column("sub").to_numpy())
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], names=["split", "point", "child", "least", "greatest"])

        placed = rows.mapInArrow(assign, "top long, sub long, id long, label int, vector array<double>").checkpoint()
        ranges = placed.mapInArrow(measure, "split long, point long, child long, least double, greatest double")
        ranges = ranges.groupBy("split", "point", "child").agg(F.min("least"), F.max("greatest")).collect()  # at most MAX_SPLITS ** 3 rows
        tree.ranges = [np.tile([np.inf, -np.inf], (len(s), len(s), 1)) for s in tree.splits]
        for split, point, child, least, greatest in ranges:
            tree.ranges[split][point, child] = least, greatest
        sizes = placed.groupBy("top", "sub").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))  # one row per leaf
        self.sizes = F.broadcast(sizes)
        block = F.pmod(F.xxhash64("id"), "blocks")
        leaf = placed.join(self.sizes, ["top", "sub"]).groupBy("top", "sub", block.alias("block"))
        self.blocks = leaf.agg(F.collect_list(F.struct("id", "label", "vector")).alias("rows")).checkpoint()

    def search(self, asks: DataFrame, k: int, same_label: bool) -> DataFrame:
        """(anchor_id, positive_id, id, score, rank) of the ``k`` highest scores from ``low`` to ``high``.

        Only rows of the same label as the search count, or only others. Ties go to the smaller id.
        """
        tree, (ids, labels, vectors) = self.tree, self.sample

        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), BLOCK_ASKS):
                    part = batch.slice(start, BLOCK_ASKS)
                    found = _columns(part)
                    scores = found["vector"] @ vectors.T
                    fits = _fitting(scores, found, ids, labels, same_label)
                    # The kth best score within the sample is a lower bound.
                    bound = np.partition(np.where(fits, scores, -np.inf), -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(part), -np.inf)
                    low = np.maximum(found["low"], bound)
                    part = part.set_column(part.schema.get_field_index("low"), "low", pa.array(low))
                    packed = pa.StructArray.from_arrays(part.columns, part.schema.names)
                    for top, sub, some in tree.reached(found["vector"], np.maximum(low, -tree.length**2), np.minimum(found["high"], tree.length**2)):
                        chosen = pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), packed.take(pa.array(some)))
                        yield pa.RecordBatch.from_arrays([pa.array([top]), pa.array([sub]), chosen], names=["top", "sub", "asks"])

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    found, rows = _columns(batch.column("asks")[i].values), batch.column("rows")[i].values
                    ids, labels = rows.field("id").to_numpy(), rows.field("label").to_numpy()
                    scores = found["vector"] @ _matrix(rows.field("vector")).T
                    ask, row = _best(scores, _fitting(scores, found, ids, labels, same_label), ids, k)
                    out = [found["anchor_id"][ask], found["positive_id"][ask], ids[row], scores[ask, row].astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, out)], names=["anchor_id", "positive_id", "id", "score"])

        fields = ASK.replace(" array<double>", ":array<double>").replace(" long", ":long").replace(" int", ":int").replace(" double", ":double")
        asked = asks.mapInArrow(visits, f"top long, sub long, asks array<struct<{fields}>>")
        asked = asked.join(self.sizes, ["top", "sub"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
        found = asked.join(self.blocks, ["top", "sub", "block"]).select("asks", "rows").mapInArrow(scan, "anchor_id long, positive_id long, id long, score long")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _usable(vector: Column) -> Column:
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components count as floor(``scale`` * x), and scores are inner products; higher ones come
    first, ties by smaller id. Each anchor is paired with its first ``positives`` other rows of
    its label, and each pair with the first ``negatives`` rows of other labels whose score is
    within ``window`` percent of the positive's. Rows with a null id or label, or a null,
    empty or not finite vector, take no part. Of rows with the same id, the least (label,
    vector) counts. Shorter vectors count as if zeros followed. Other columns are ignored.
    """
    rows = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & _usable(F.col(vector_col)))
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"), vector.alias("vector"), is_anchor.alias("anchor"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*").checkpoint()
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if longest is None:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if shortest < longest:
        rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))))
    tree = HyperplaneTree(rows.select("id", "label", "vector"))

    anchors = rows.where("anchor").select(F.col("id").alias("anchor_id"), "label", "vector")
    everything = [F.col("anchor_id").alias("positive_id"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    order = ["anchor_id", "positive_id", "label", "vector", "low", "high"]
    found = tree.search(anchors.select("*", *everything).select(*order), positives, True)
    pairs = found.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    low, high = F.ceil(F.col("positive_score") * window[0] / 100), F.floor(F.col("positive_score") * window[1] / 100)
    asks = anchors.join(maybe_broadcast(pairs), "anchor_id").select("*", low.cast("double").alias("low"), high.cast("double").alias("high"))
    found = tree.search(asks.where("low <= high").select(*order), negatives, False)
    out = found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return out.join(maybe_broadcast(pairs), ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
