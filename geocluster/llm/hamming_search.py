"""Exact nearest neighbours of 64-bit codes by Hamming distance, with multi-index hashing.

A code is cut into four segments of 16 bits, each an index of its own. Codes
within distance 4 * (r + 1) - 1 of a query differ from it by at most r bits in some
segment, so probing every segment at radius r finds them all. The radius grows
until a query's k-th verified neighbour lies within the distance that is covered;
finished queries leave the search.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, BITS = 4, 16


def sign_code(vector: str) -> Column:
    """The signs of a vector's components as the bits of a long; null for a null vector, an error for more than 64."""
    positive = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    code = F.aggregate(positive, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    return F.when(F.size(vector) > SEGMENTS * BITS, F.raise_error(F.lit("sign codes hold at most 64 components")).cast("long")).otherwise(code)


def _segments(code: str) -> Column:
    parts = [F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned(code, s * BITS).bitwiseAND(F.lit((1 << BITS) - 1)).alias("value")) for s in range(SEGMENTS)]
    return F.inline(F.array(*parts))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "id", code_col: str = "code") -> DataFrame:
    """(query_id, neighbour_id, distance, rank): the k nearest rows of ``codes`` for each row of ``queries``.

    Both tables have an id and a code (long). Ties go to the smaller id, so the
    result is unique. A row is no neighbour of its own id. Rows with a null id or
    code are left out; repeated ids count once, by their least code. With fewer
    than k other rows, all of them are returned. Other columns are ignored.
    """
    spark = codes.sparkSession
    codes, queries = (t.select(F.col(id_col).alias("id"), F.col(code_col).alias("code")).dropna().groupBy("id").agg(F.min("code").alias("code")) for t in (codes, queries))
    # Rows with equal codes are equally far from everything: only the first k + 1 of them can be among the k nearest.
    first = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    rows = codes.withColumn("_row", first).where(F.col("_row") <= k + 1).select("id", "code").checkpoint()
    index = rows.select("code").distinct().select("code", _segments("code"))
    queries = queries.toDF("query_id", "query").checkpoint()
    wanted = queries.select("query").distinct().checkpoint()
    found, radius, done = None, 0, None
    by_rank = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    while not wanted.isEmpty():
        masks = [sum(1 << b for b in bits) for bits in combinations(range(BITS), radius)]
        probes = wanted.select("query", _segments("query")).withColumn("mask", F.explode(F.lit(masks)))
        probes = probes.select("query", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
        met = probes.join(index, ["segment", "value"]).select("query", "code").distinct()
        met = met.withColumn("distance", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))))
        found = (met if found is None else found.join(wanted, "query", "left_semi").union(met).distinct()).checkpoint()
        pairs = queries.join(found, "query")
        pairs = pairs.join(rows.withColumnRenamed("id", "neighbour_id"), "code").where("query_id <> neighbour_id")
        best = pairs.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k).checkpoint()
        covered = SEGMENTS * (radius + 1) - 1
        if radius < BITS:
            complete = best.where((F.col("rank") == k) & (F.col("distance") <= covered)).select("query_id")
            open_ = queries.join(complete, "query_id", "left_anti").select("query")
            still = wanted.join(open_, "query", "left_semi").checkpoint()
        else:
            still = wanted.limit(0)
        ready = best.join(still, "query", "left_anti").select("query_id", "neighbour_id", "distance", "rank").checkpoint()
        done = ready if done is None else done.union(ready)
        wanted, radius = still, radius + 1
    if done is None:
        kind = codes.schema["id"].dataType.simpleString()
        return spark.createDataFrame([], f"query_id {kind}, neighbour_id {kind}, distance int, rank int")
    return done
