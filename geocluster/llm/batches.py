"""Shared steps of the text operators: batches of bounded size, word hashes, samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes of text that a task works on at once.
BATCH_BYTES = 2_000_000
#: Bytes of text whose words are hashed at once; each takes about 50 bytes of memory meanwhile.
HASH_BYTES = 250_000
#: Largest row count that is sent to every executor; larger tables are joined with a shuffle.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``; null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def by_bytes(column: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) of runs of rows with about ``limit`` characters each; nulls become empty."""
    start, texts, size = 0, [], 0
    for i, value in enumerate(column):
        text = value.as_py() or ""
        texts.append(text)
        size += len(text)
        if size >= limit:
            yield start, texts
            start, texts, size = i + 1, [], 0
    if texts:
        yield start, texts


def maybe_broadcast(df: DataFrame) -> DataFrame:
    """Hint a broadcast when a count shows that ``df`` is small enough for it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def sample_ids(rows: DataFrame, id_col: str, class_col: str, per_class: int) -> DataFrame:
    """At most ``per_class`` (id, class) rows of each class, chosen by the hashes of their ids.

    Every class keeps its own quota, so a rare one is not crowded out. The ids
    are dealt into slots by hash and each slot gives its share, so a class with
    most of the rows is no large group, and each task forwards no more than the
    shares.
    """
    slots = -(-per_class // 250)
    rows = rows.select(id_col, class_col).dropna().groupBy(id_col).agg(F.max(class_col).alias(class_col))
    rows = rows.withColumn("_hash", F.xxhash64(id_col)).withColumn("_slot", F.pmod("_hash", F.lit(slots)))
    order = Window.partitionBy(class_col, "_slot").orderBy("_hash", id_col)
    return rows.withColumn("_row", F.row_number().over(order)).where(F.col("_row") <= per_class // slots).select(id_col, class_col)


# --- word hashes -----------------------------------------------------------------------------

_RNG = np.random.default_rng(20_231)
_BYTE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: Bytes that end a word: ASCII white space, or everything in ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if len(_POWERS["up"]) < n:
        size = max(n, 2 * HASH_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_words(data: bytes, ends_word: np.ndarray, prefix: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word (or its first bytes) of ``data``, whose last byte ends a word."""
    codes = np.frombuffer(data, np.uint8)
    gap = ends_word[codes]
    before = np.concatenate(([True], gap[:-1]))
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(gap & ~before)
    if prefix:
        ends = np.minimum(ends, starts + prefix)
    up, down = _powers(len(codes))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[codes] * up)))
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts


def word_hashes(texts: list[str], ends_word: np.ndarray = WHITE_SPACE, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z in lower case, and the number of each word's text.

    With ``prefix``, only that many first bytes of each word count.
    A rolling sum gives every word's hash without a Python step per word.
    Texts beyond ``HASH_BYTES`` are hashed in parts that end between words.
    """
    hashes, owners, group, first = [], [], [], 0

    def flush(upto: int) -> None:
        if group:
            found, starts = _hash_words(b"\n".join(group) + b"\n", ends_word, prefix)
            edges = np.cumsum([len(x) + 1 for x in group])
            hashes.append(found)
            owners.append(np.searchsorted(edges, starts, "right") + first)
            group.clear()

    size = 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace").lower()
        if len(data) > HASH_BYTES:
            flush(i)
            at = 0
            while at < len(data):
                end = min(at + HASH_BYTES, len(data))
                while end < len(data) and not ends_word[data[end]]:
                    end += 1
                first = i
                group.append(data[at:end])
                flush(i)
                at = end
            first, size = i + 1, 0
            continue
        if not group:
            first, size = i, 0
        group.append(data)
        size += len(data)
        if size > HASH_BYTES:
            flush(i + 1)
    flush(len(texts))
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(owners)
