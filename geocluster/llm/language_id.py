"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector (each permuted by its place, then multiplied), the vectors of a
text are bundled by adding them, and a text's language is the prototype, the sum
over that language's sample, with the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocluster.llm.batches import by_bytes, maybe_broadcast, sample_ids

DIMENSIONS = 1024
#: Characters handled at once, and letter triples whose vectors are held at once.
BATCH_CHARS, BATCH_TRIPLES = 500_000, 2048
UNDETERMINED = "und"

_LETTER: list[np.ndarray] = []
_VECTORS: dict[int, np.ndarray] = {}


def _is_letter() -> np.ndarray:
    if not _LETTER:
        _LETTER.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTER[0]


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """The random +1/-1 vectors of code points (0 stands for a word border)."""
    for c in letters.tolist():
        if c not in _VECTORS:
            _VECTORS[c] = (np.random.default_rng(c).integers(0, 2, 4096, np.int8) * 2 - 1).astype(np.float32)
    return np.stack([_VECTORS[c][:dimensions] for c in letters.tolist()])


def bundle(texts: list[str], dimensions: int = DIMENSIONS) -> np.ndarray:
    """One vector per text: the sum of its bound letter triples; zero without a letter."""
    out = np.zeros((len(texts), dimensions), np.float32)
    lowered = [f" {t.lower()} " for t in texts]  # every letter is in the middle of one triple
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    codes = np.where(_is_letter()[codes], codes, 0)
    kept = (codes != 0) | (np.concatenate(([1], codes[:-1])) != 0)  # one border between words
    kept[1:] |= owner[1:] != owner[:-1]
    codes, owner = codes[kept], owner[kept]
    if len(codes) < 3:
        codes, owner = np.concatenate((codes, [0, 0])), np.concatenate((owner, owner[-1:], owner[-1:]))
    letters = np.flatnonzero(np.bincount(codes))
    index = np.zeros(letters[-1] + 1, np.int64)
    index[letters] = np.arange(len(letters))
    ranks, size = index[codes], len(letters)
    triple = (ranks[:-2] * size + ranks[1:-1]) * size + ranks[2:]
    whole = (owner[:-2] == owner[2:]) & (codes[1:-1] != 0)
    triple, owner = triple[whole], owner[:-2][whole]
    if not len(triple):
        return out
    if size**3 <= 1 << 20:
        found = np.flatnonzero(np.bincount(triple, minlength=size**3))
        place = np.zeros(size**3, np.int64)
        place[found] = np.arange(len(found))
        place = place[triple]
    else:
        found, place = np.unique(triple, return_inverse=True)
    vectors = letter_vectors(letters, dimensions)
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    for start in range(0, len(found), BATCH_TRIPLES):
        part = found[start : start + BATCH_TRIPLES]
        inside = (place >= start) & (place < start + len(part)) if len(found) > BATCH_TRIPLES else slice(None)
        counts = np.bincount(owner[inside] * len(part) + place[inside] - start, minlength=len(texts) * len(part))
        bound = first[part // size**2]
        bound *= second[part // size % size]
        bound *= vectors[part % size]
        out += counts.reshape(len(texts), -1).astype(np.float32) @ bound
    return out


def _bundles(column: pa.Array, dimensions: int) -> Iterator[tuple[int, np.ndarray]]:
    for first, texts in by_bytes(column, BATCH_CHARS):
        for i in range(0, len(texts), 256):
            yield first + i, bundle(texts[i : i + 256], dimensions)


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 1000, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Unit prototype vectors by language, from at most ``per_language`` documents of each.

    Rows without an id, text or language teach nothing. The sample of a language
    depends only on its document ids, so it is the same for any partitioning.
    """
    ids = sample_ids(docs, id_col, lang_col, per_language)
    rows = docs.select(id_col, text_col).join(maybe_broadcast(ids), id_col).select(text_col, lang_col)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for first, vectors in _bundles(batch.column(0), dimensions):
                norms = np.linalg.norm(vectors, axis=1, keepdims=True)
                vectors = vectors / np.where(norms == 0, 1, norms)
                for lang in set(langs[first : first + len(vectors)]):
                    sums[lang] = sums.get(lang, 0) + vectors[langs[first : first + len(vectors)] == lang].sum(0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()), "vector": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})

    parts = rows.mapInArrow(partial, "lang string, vector array<double>").select("lang", F.posexplode("vector"))
    table = parts.groupBy("lang", "pos").agg(F.sum("col").alias("value")).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("vector"))
    prototypes = {r["lang"]: np.array([x["value"] for x in r["vector"]]) for r in table.collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(prototypes.items()) if v.any()}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text", with_row: bool = False) -> DataFrame:
    """(id, lang_pred, score) per row: the nearest prototype and its cosine, cut to 0..1.

    A text that is null or has no letter gets ``und`` and 0, as does every row
    when no language was learned. Equal cosines go to the first language by name.
    Rows are judged by their text alone; other columns are ignored. With ``with_row``,
    the input columns come first and those of the same names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")] if with_row else [id_col]
    names = np.array([*prototypes, UNDETERMINED], object)
    matrix = np.array(list(prototypes.values()), np.float32) if prototypes else np.zeros((0, 1), np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.full(batch.num_rows, len(matrix)), np.zeros(batch.num_rows)
            for first, vectors in _bundles(batch.column(batch.num_columns - 1), matrix.shape[1]):
                norms = np.linalg.norm(vectors, axis=1)
                known = np.flatnonzero(norms) if len(matrix) else []
                if len(known):
                    cosines = vectors[known] @ matrix.T / norms[known, None]
                    best[first + known], score[first + known] = cosines.argmax(1), cosines.max(1).clip(0, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)], names=schema.names)

    schema = T.StructType([docs.schema[c] for c in kept]).add("lang_pred", "string").add("score", "double")
    return docs.select(*kept, docs[text_col].alias("_text")).mapInArrow(run, schema)
