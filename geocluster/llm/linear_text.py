"""Hashed features of texts and the sparse sums that linear models over them need."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geocluster.llm.batches import NOT_ALPHANUMERIC, by_bytes, maybe_broadcast, sample_ids, word_hashes

FEATURES = 1 << 18
BATCH_CHARS = 250_000

#: Byte classes of a text's shape: A-Z, a-z with all non-ASCII letters, digits, white space; the rest stand for themselves.
_SHAPE = np.array([65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else 32 if b <= 32 else b for b in range(256)], np.uint32)

#: (text number, feature number, value) of the features that texts have.
Sparse = tuple[np.ndarray, np.ndarray, np.ndarray]


def _counted(owner: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(owner.astype(np.int64) * FEATURES + feature.astype(np.int64), return_counts=True)
    return pairs // FEATURES, pairs % FEATURES, counts


def word_presence(texts: list[str]) -> Sparse:
    """1 for every word (letters and digits, lower case) that a text has, and for their first 4 and 6 bytes.

    The beginnings stand for word stems, so inflected forms count together.
    """
    parts = []
    for salt, prefix in enumerate((None, 4, 6)):
        hashes, owner = word_hashes(texts, NOT_ALPHANUMERIC, prefix)
        parts.append((owner, (hashes + np.uint64(salt)) % np.uint64(FEATURES)))
    owner, feature, counts = _counted(*(np.concatenate(x) for x in zip(*parts)))
    return owner, feature, np.ones(len(counts), np.float32)


def shapes_and_words(texts: list[str]) -> Sparse:
    """Square roots of the shares of three-byte shapes, and of words, in a text."""
    data = [t.encode("utf-8", "replace") + b"\0\0" for t in texts]
    classes = _SHAPE[np.frombuffer(b"".join(data), np.uint8)]
    owner = np.repeat(np.arange(len(texts)), [len(d) for d in data])[:-2]
    shape = (classes[:-2] * np.uint32(31 * 31) + classes[1:-1] * np.uint32(31) + classes[2:]) * np.uint32(2654435761) >> np.uint32(18)
    inside = owner == np.repeat(np.arange(len(texts)), [len(d) for d in data])[2:]
    hashes, word_owner = word_hashes(texts, NOT_ALPHANUMERIC)
    words = hashes % np.uint64(FEATURES - (1 << 14)) + np.uint64(1 << 14)
    parts = []
    for who, feature in ((owner[inside], shape[inside]), (word_owner, words)):
        who, feature, counts = _counted(who, feature)
        totals = np.bincount(who, counts, len(texts))
        parts.append((who, feature, np.sqrt(counts / totals[who]).astype(np.float32)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def scores(weights: np.ndarray, rows: Sparse, n: int) -> np.ndarray:
    owner, feature, value = rows
    return np.bincount(owner, weights[feature] * value, n)


def gradient(errors: np.ndarray, rows: Sparse) -> np.ndarray:
    owner, feature, value = rows
    return np.bincount(feature, errors[owner] * value, FEATURES)


def descend(loss_gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 200, rate: float = 0.05) -> np.ndarray:
    """Adam from ``start`` along ``loss_gradient``."""
    x, mean, square = start.astype(np.float64), np.zeros(len(start)), np.zeros(len(start))
    for t in range(1, steps + 1):
        g = loss_gradient(x)
        mean += 0.1 * (g - mean)
        square += 0.001 * (g * g - square)
        x -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return x


def labelled_features(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, features: Callable[[list[str]], Sparse], id_col: str, text_col: str
) -> tuple[np.ndarray, Sparse]:
    """Labels and features of at most ``per_class`` labelled documents of each label.

    The features are computed where the texts are; only they reach the driver.
    """
    ids = sample_ids(labels, id_col, label_col, per_class)
    rows = docs.select(id_col, text_col).join(maybe_broadcast(ids), id_col).select(text_col, ids[label_col].cast("double").alias("label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in by_bytes(batch.column(0), BATCH_CHARS):
                owner, feature, value = features(texts)
                order = np.argsort(owner, kind="stable")
                edges = pa.array(np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(edges, pa.array(x[order].astype(t))) for x, t in ((feature, np.int32), (value, np.float32))]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(texts)), *lists], names=["label", "feature", "value"])

    found = rows.mapInArrow(run, "label double, feature array<int>, value array<float>").toArrow()
    lengths = np.array([len(x) for x in found["feature"]], np.int64)
    flat = [np.concatenate([x.flatten().to_numpy() for x in found[c].chunks] or [np.zeros(0)]) for c in ("feature", "value")]
    return found["label"].to_numpy(), (np.repeat(np.arange(len(lengths)), lengths), flat[0].astype(np.int64), flat[1].astype(np.float64))
