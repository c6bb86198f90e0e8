"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from geocluster.llm.batches import by_bytes
from geocluster.llm.token_cache import WITH_SPACE, PieceEncoder, worker_encoder

#: Characters of a text that are encoded at once; longer texts are cut before white space.
SEGMENT_CHARS = 500_000


def segments(text: str, limit: int = SEGMENT_CHARS) -> Iterator[str]:
    """Parts of a text of about ``limit`` characters, cut where no token can span."""
    at = 0
    while len(text) - at > limit:
        cut = WITH_SPACE.search(text, at + limit)
        # The match may begin inside a word; its end lies before white space or at the text's end.
        end = cut.end() if cut else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def length_encoder(content: str) -> PieceEncoder:
    from tokenizers import Tokenizer

    return PieceEncoder(Tokenizer.from_str(content), as_counts=True)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row's whole text.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the calling program can
    read; its content (a few MB) is sent to the executors. No begin, end or
    padding tokens are counted, and nothing is truncated. A null text counts as
    empty: 0 bytes, 0 tokens. Rows with repeated or null ids are counted each;
    other columns are ignored. An empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(content.value, length_encoder)
        for batch in batches:
            n_tokens = np.zeros(batch.num_rows, np.int64)
            for first, texts in by_bytes(batch.column(1)):
                parts = [(first + i, s) for i, text in enumerate(texts) for s in segments(text)]
                for (row, _), counts in zip(parts, encoder.values(WITH_SPACE.findall(s) for _, s in parts)):
                    n_tokens[row] += sum(counts)
            n_bytes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(n_tokens)], names=[id_col, "n_bytes", "n_tokens"])

    schema = T.StructType([docs.schema[id_col], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(count, schema)
