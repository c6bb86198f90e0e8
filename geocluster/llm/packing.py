"""Pack documents into training sequences of a fixed token count with little left empty.

How full the sequences get depends only on how many pieces there are of each
length, a table of at most ``capacity`` rows at any corpus size. The packing plan
is made from that table; the pieces themselves stay distributed and look up
their place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocluster.llm.batches import by_bytes
from geocluster.llm.token_cache import WordEncoder, worker_encoder

#: Bytes of text whose words are looked up at once.
TEXT_BYTES = 1_000_000


def word_encoder(content: str) -> WordEncoder:
    from tokenizers import Tokenizer

    return WordEncoder(Tokenizer.from_str(content), lower=True)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32) of the documents' token sequences.

    A document's ids are those of its text (null: none) and ``end_id``. Only
    documents longer than ``capacity`` are cut, into pieces of that length and a
    rest. ``tokenizer_file`` must describe a tokenizer that drops white space.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(content.value, word_encoder)
        for batch in batches:
            for first, texts in by_bytes(batch.column(1), TEXT_BYTES):
                rows, (ids, stops) = [], encoder.text_ids(texts)
                for i, found in enumerate(np.split(ids, stops[:-1])):
                    data = found.tobytes() + end
                    for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[at : at + 4 * capacity]
                        rows.append((first + i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                row, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)], names=schema.names
                )

    schema = T.StructType([docs.schema[id_col]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long")
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def fullest_bin(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill one bin best, the longest piece included.

    A number whose bit t is set when some combination has total t grows by one
    shift per length (and per power of two of its count); it stops once the bin
    can be filled exactly. Going back over the steps names the combination.
    """
    lengths = sorted((n for n, count in counts.items() if count), reverse=True)
    chosen = {lengths[0]: 1}
    room = capacity - lengths[0]
    sums, steps, mask = 1, [], (1 << (room + 1)) - 1
    for n in lengths:
        left = min(counts[n] - chosen.get(n, 0), room // n)
        times = 1
        while left > 0:
            times = min(times, left)
            steps.append((n, times, sums))
            sums |= (sums << (n * times)) & mask
            left -= times
            times *= 2
        if sums >> room & 1:
            break
    total = sums.bit_length() - 1
    for n, times, before in reversed(steps):
        if not before >> total & 1:
            total -= n * times
            chosen[n] = chosen.get(n, 0) + times
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, times per bin, first bin, offset) that place every piece.

    The fullest combination is removed as often as the counts allow, so the plan
    has a few thousand rows however many pieces there are.
    """
    counts = {n: c for n, c in counts.items() if c}
    used, plan, bins = dict.fromkeys(counts, 0), [], 0
    while counts:
        chosen = fullest_bin(counts, capacity)
        copies = min(counts[n] // times for n, times in chosen.items())
        offset = 0
        for n, times in chosen.items():
            plan.append((n, used[n], times, bins, offset))
            offset += n * times
            used[n] += copies * times
            counts[n] -= copies * times
            if not counts[n]:
                del counts[n]
        bins += copies
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each piece's place in a sequence.

    ``pieces`` has the id, ``piece``, ``length`` (1 to ``capacity``) and any more columns.
    Sequences have no gaps. Pieces of one length are interchangeable, so ties
    and repeated rows each get a place of their own. An empty table stays empty.
    Existing columns ``sequence_id`` and ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.drop("sequence_id", "offset")
    # Pieces of one length are numbered within slots, so a length shared by most pieces is no large group.
    slot = F.pmod(F.xxhash64(*pieces.columns), slots).alias("_slot")
    pieces = pieces.select("length", slot, F.struct(*pieces.columns).alias("_piece")).checkpoint()
    sizes = pieces.groupBy("length", "_slot").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_slot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(packing_plan(counts, capacity))
    order = Window.partitionBy("length", "_slot").orderBy("_piece")
    ranked = pieces.withColumn("_row", F.row_number().over(order) - 1).join(starts, ["length", "_slot"])
    ranked = ranked.select("_piece", F.col("length").cast("long"), (F.col("_row") + F.col("_before")).alias("_rank"))
    schema = T.StructType([ranked.schema["_piece"]]).add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, times, bins, offset = plan.value.T
        keys = length * (1 << 48) + first
        for batch in batches:
            n, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            row = np.searchsorted(keys, n * (1 << 48) + rank, "right") - 1
            copy, slot = np.divmod(rank - first[row], times[row])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bins[row] + copy), pa.array(offset[row] + slot * n)], names=schema.names)

    return ranked.mapInArrow(place, schema).select("_piece.*", "sequence_id", "offset")
