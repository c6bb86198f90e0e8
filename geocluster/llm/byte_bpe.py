"""Byte-level BPE: whole texts to token ids with character offsets, and back to bytes."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from geocluster.llm.batches import by_bytes
from geocluster.llm.token_cache import WITH_SPACE, WordEncoder, worker_encoder

#: Splits a text into the parts that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(content: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 token and rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def tokenizer_of_ranks(content: str):
    """A ``tokenizers`` tokenizer that merges by the ranks of a rank file.

    Two neighbours merge when their joined bytes are a token, lowest rank
    first, so each token contributes every split into two tokens as a merge.
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks, characters = read_ranks(content), byte_characters()
    name = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (name[token[:i]], name[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({name[t]: rank for t, rank in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer


def rank_encoder(content: str) -> WordEncoder:
    return WordEncoder(tokenizer_of_ranks(content), lower=False)


def character_starts(text: str, token_lengths: np.ndarray) -> np.ndarray:
    """The character in which each token begins, from the tokens' lengths in bytes.

    Tokens that split a character between them begin in the same character.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return character[np.cumsum(token_lengths) - token_lengths]


def token_lengths(content: str) -> np.ndarray:
    """Bytes of each token id."""
    ranks = read_ranks(content)
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return lengths


def _encoded(batches: Iterator[pa.RecordBatch], content: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Batches of (id, text) as batches of (id, ids), with ``starts`` if named, each of bounded size."""
    encoder = worker_encoder(content, rank_encoder)
    lengths = token_lengths(content) if "starts" in names else None
    for batch in batches:
        for first, texts in by_bytes(batch.column(1)):
            found = [b"".join(x) for x in encoder.values(map(WITH_SPACE.findall, texts))]
            edges = pa.array(np.cumsum([0] + [len(x) // 4 for x in found]), pa.int32())
            ids = np.frombuffer(b"".join(found), "<u4").astype(np.int32)
            columns = [batch.column(0).slice(first, len(texts)), pa.ListArray.from_arrays(edges, pa.array(ids))]
            if lengths is not None:
                each = [character_starts(t, lengths[np.frombuffer(x, "<u4")]) for t, x in zip(texts, found)]
                columns.append(pa.ListArray.from_arrays(edges, pa.array(np.concatenate(each).astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=names)


def _decoded(batches: Iterator[pa.RecordBatch], content: str, at: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The batches with the bytes that the ids in column ``at`` stand for."""
    tokens = {rank: data for data, rank in read_ranks(content).items()}
    table = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(max(tokens) + 1)), np.uint8)
    lengths = token_lengths(content)
    begins = np.cumsum(lengths) - lengths
    for batch in batches:
        ids, parts, edges = batch.column(at).flatten().to_numpy(), [], [np.zeros(1, np.int64)]
        for start in range(0, len(ids), 1 << 20):
            some = ids[start : start + (1 << 20)]
            n = lengths[some]
            if not n.all() or some.min() < 0:
                raise ValueError("an id is not in the rank file")
            ends = np.cumsum(n)
            parts.append(table[np.repeat(begins[some] - ends + n, n) + np.arange(ends[-1])].tobytes())
            edges.append(ends + edges[-1][-1])
        data, edges = b"".join(parts), np.concatenate(edges)
        counts = pc.list_value_length(batch.column(at))
        stops = edges[np.cumsum(pc.fill_null(counts, 0).to_numpy())].tolist()
        decoded = [data[a:b] if there else None for a, b, there in zip([0, *stops], stops, counts.is_valid().to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=names)


def _shared(df: DataFrame, ranks_file: str):
    """The rank file's content, sent to each executor once."""
    with open(ranks_file, encoding="ascii") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", offsets: bool = False) -> DataFrame:
    """(id, ids) of every row's whole text, with ``starts`` when ``offsets`` is set.

    ``ids`` are the token ids; ``starts`` the character in which each token
    begins. Special tokens do not exist: their strings are ordinary text. A null
    or empty text gives an empty array. Each row counts for itself, repeated or
    null ids included; other columns are ignored; an empty table gives an
    empty result.
    """
    content, numbers = _shared(docs, ranks_file), T.ArrayType(T.IntegerType())
    schema = T.StructType([docs.schema[id_col], T.StructField("ids", numbers)] + [T.StructField("starts", numbers)] * offsets)
    names = schema.names
    return docs.select(id_col, text_col).mapInArrow(lambda batches: _encoded(batches, content.value, names), schema)


def decode(encoded: DataFrame, ranks_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that the ids stand for.

    A token may hold part of a character, so the ids of a whole text are joined
    as bytes; cast to string for text. A null array gives null, an empty one
    no bytes, an unknown id an error. An existing column ``decoded`` is replaced.
    """
    content = _shared(encoded, ranks_file)
    kept = [c for c in encoded.columns if c.lower() != "decoded"]
    schema = T.StructType([encoded.schema[c] for c in kept] + [T.StructField("decoded", T.BinaryType())])
    at, names = kept.index(ids_col), schema.names
    return encoded.select(*kept).mapInArrow(lambda batches: _decoded(batches, content.value, at, names), schema)


def round_trip(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded) of every row's whole text: ``encode`` and ``decode`` in one Python worker per task."""
    content = _shared(docs, ranks_file)
    schema = T.StructType([docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(_encoded(batches, content.value, names[:2]), content.value, 1, names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
