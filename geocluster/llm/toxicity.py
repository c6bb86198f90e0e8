"""Toxicity scores that do not depend on which group a text mentions.

A logistic regression on the words of labelled texts. Each training text is also
scored with its identity terms swapped for others of the same kind, and the fit
is penalised for any difference, so a group's name earns no weight of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from geocluster.llm.batches import by_bytes
from geocluster.llm.linear_text import BATCH_CHARS, FEATURES, Sparse, descend, gradient, labelled_features, scores, word_presence

#: Terms that name a group of people; each is swapped for the next of its kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino"),
    ("african", "european", "american", "mexican", "chinese", "indian", "arab"),
    ("immigrants", "refugees", "citizens"),
    ("old", "young"),
    ("blind", "deaf", "disabled"),
)


def swap_terms(text: str, kinds: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """The text in lower case with every identity term replaced by the next of its kind."""
    following = {term: kind[(i + 1) % len(kind)] for kind in kinds for i, term in enumerate(kind)}
    return re.sub(r"[^\W_]+", lambda m: following.get(m[0], m[0]), text.lower())


def words_and_swapped(kinds: tuple[tuple[str, ...], ...]):
    """Features of texts, followed by those that differ once terms are swapped, numbered from ``FEATURES``.

    The second part holds +1 for words that only the text has and -1 for words
    that only its swapped form has.
    """

    def features(texts: list[str]) -> Sparse:
        owner, feature, value = word_presence(texts)
        other_owner, other, _ = word_presence([swap_terms(t, kinds) for t in texts])
        own, swapped = owner * FEATURES + feature, other_owner * FEATURES + other
        lost, gained = np.setdiff1d(own, swapped), np.setdiff1d(swapped, own)
        changed = np.concatenate([lost, gained])
        signs = np.concatenate([np.ones(len(lost)), -np.ones(len(gained))])
        return np.concatenate([owner, changed // FEATURES]), np.concatenate([feature, changed % FEATURES + FEATURES]), np.concatenate([value, signs])

    return features


def fit_toxicity(labels: np.ndarray, rows: Sparse, counterfactual: float = 10.0, ridge: float = 1e-3) -> np.ndarray:
    """Word weights and, last, the bias. Both labels count the same, however rare one is.

    Each word is scaled by the log ratio of its shares among the texts of either
    label, so words seen in many texts of one label lead, and chance words of
    few texts stay weak.
    """
    n, toxic = len(labels), labels > 0
    if toxic.all() or not toxic.any():
        return np.append(np.zeros(FEATURES), 0.0 if not n else 5.0 if toxic.all() else -5.0)
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    plain = rows[1] < FEATURES
    words, changes = tuple(x[plain] for x in rows), tuple(x[~plain] for x in rows)
    present = [np.bincount(words[1], toxic[words[0]] == label, FEATURES) + 1 for label in (True, False)]
    ratio = np.log(present[0] / (toxic.sum() + 2)) - np.log(present[1] / ((~toxic).sum() + 2))
    ratio[present[0] + present[1] < 4] = 0  # seen once
    words = (words[0], words[1], words[2] * ratio[words[1]])
    changes = (changes[0], changes[1] - FEATURES, changes[2] * ratio[changes[1] - FEATURES])

    def slope(x: np.ndarray) -> np.ndarray:
        weights = x[:-1]
        error = share * (1 / (1 + np.exp(np.clip(-scores(weights, words, n) - x[-1], -50, 50))) - toxic)
        drift = counterfactual * share * scores(weights, changes, n)
        return np.append(gradient(error, words) + gradient(drift, changes) + ridge * weights, error.sum())

    fitted = descend(slope, np.zeros(FEATURES + 1))
    return np.append(fitted[:-1] * ratio, fitted[-1])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", per_label: int = 1000, kinds: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, id_col: str = "doc_id", text_col: str = "text"
) -> np.ndarray:
    """Fit on at most ``per_label`` labelled documents of each label; null labels and ids are skipped."""
    return fit_toxicity(*labelled_features(docs, labels, label_col, per_label, words_and_swapped(kinds), id_col, text_col))


def score_toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted) of every row's whole text: probability of label 1, and whether it is at least one half.

    A null text is scored as an empty one, which has only the bias. Rows are
    judged by their text alone; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in by_bytes(batch.column(1), BATCH_CHARS):
                score = 1 / (1 + np.exp(np.clip(-scores(weights[:-1], word_presence(texts), len(texts)) - weights[-1], -50, 50)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=schema.names)

    schema = T.StructType([docs.schema[id_col]]).add("score", "double").add("predicted", "integer")
    return docs.select(id_col, text_col).mapInArrow(run, schema)
