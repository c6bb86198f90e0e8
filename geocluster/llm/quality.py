"""Document quality as an ordered grade: a cumulative-link regression on hashed text.

One weight per hashed feature gives a text its score; ordered thresholds cut the
score's line into grades, so P(grade >= k) = sigmoid(score - threshold k). Grades
share the weights, and their order is part of the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from geocluster.llm.batches import by_bytes
from geocluster.llm.linear_text import BATCH_CHARS, FEATURES, Sparse, descend, gradient, labelled_features, scores, shapes_and_words


@dataclass(frozen=True)
class OrdinalModel:
    grades: np.ndarray  # ascending
    weights: np.ndarray
    thresholds: np.ndarray  # of the grades after the first, ascending

    def tails(self, rows: Sparse, n: int) -> np.ndarray:
        """P(grade >= k) of n texts for every grade k; 1 for the lowest."""
        upper = 1 / (1 + np.exp(np.clip(self.thresholds - scores(self.weights, rows, n)[:, None], -50, 50)))
        return np.hstack([np.ones((n, 1)), upper])


def fit_ordinal(grades: np.ndarray, rows: Sparse, ridge: float = 1e-3) -> OrdinalModel:
    """Maximum likelihood of the labelled grades with a ridge on the weights.

    Each grade counts as much as any other, however many examples it has.
    """
    levels, grade, counts = np.unique(grades, return_inverse=True, return_counts=True)
    k, n = len(levels) - 1, len(grades)
    if k < 1:
        return OrdinalModel(levels, np.zeros(FEATURES), np.zeros(0))
    share = 1 / (counts[grade] * len(levels))

    def slope(x: np.ndarray) -> np.ndarray:
        weights, cuts = x[:FEATURES], np.maximum.accumulate(x[FEATURES:])
        upper = 1 / (1 + np.exp(np.clip(cuts - scores(weights, rows, n)[:, None], -50, 50)))
        tails = np.hstack([np.ones((n, 1)), upper, np.zeros((n, 1))])
        at, above = tails[np.arange(n), grade], tails[np.arange(n), grade + 1]
        p = np.maximum(at - above, 1e-9)
        by_cut = np.bincount(grade, share * at * (1 - at) / p, k + 1)[1:] - np.bincount(grade + 1, share * above * (1 - above) / p, k + 2)[1:-1]
        return np.concatenate([gradient(share * (at + above - 1), rows) + ridge * weights, by_cut])

    x = descend(slope, np.concatenate([np.zeros(FEATURES), np.linspace(-1, 1, k + 2)[1:-1]]))
    return OrdinalModel(levels, x[:FEATURES], np.maximum.accumulate(x[FEATURES:]))


def learn_quality(docs: DataFrame, labels: DataFrame, grade_col: str = "quality", per_grade: int = 1000, id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel:
    """Fit on at most ``per_grade`` labelled documents of each grade; null labels and ids are skipped."""
    return fit_ordinal(*labelled_features(docs, labels, grade_col, per_grade, shapes_and_words, id_col, text_col))


def grade_quality(docs: DataFrame, model: OrdinalModel, least: float | None = None, cutoff: float = 0.4, id_col: str = "doc_id", text_col: str = "text", with_row: bool = False) -> DataFrame:
    """(id, expected_grade, tail_probability, selected) of every row's whole text.

    ``tail_probability`` is that of a grade of ``least`` (the highest by default)
    or more, and ``selected`` says whether it reaches ``cutoff``, which is below one
    half so that short good texts stay. A null or
    blank text has nothing of worth and is never selected: lowest grade, 0.
    If no label was learned, grades are null and all other rows selected.
    With ``with_row``, the input columns come first and those of the same
    names are replaced.
    """
    added = ["expected_grade", "tail_probability", "selected"]
    kept = [c for c in docs.columns if c.lower() not in added] if with_row else [id_col]
    schema = T.StructType([docs.schema[c] for c in kept]).add("expected_grade", "double").add("tail_probability", "double").add("selected", "boolean")
    steps = np.diff(model.grades, prepend=0) if len(model.grades) else np.zeros(1)
    at = len(model.grades) - 1 if least is None else int(np.searchsorted(model.grades, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in by_bytes(batch.column(batch.num_columns - 1), BATCH_CHARS):
                n, blank = len(texts), np.array([not t.strip() for t in texts])
                if len(model.grades):
                    tails = np.hstack([model.tails(shapes_and_words(texts), n), np.zeros((n, 1))])
                    tails[blank, 1:] = 0
                    grade, tail = pa.array(tails[:, :-1] @ steps), np.where(blank, 0, tails[:, at])
                    values = [grade, pa.array(tail), pa.array((tail >= cutoff) & ~blank)]
                else:
                    values = [pa.nulls(n, pa.float64()), pa.nulls(n, pa.float64()), pa.array(~blank)]
                yield pa.RecordBatch.from_arrays([*(c.slice(first, n) for c in batch.columns[:-1]), *values], names=schema.names)

    return docs.select(*kept, docs[text_col].alias("_text")).mapInArrow(run, schema)
