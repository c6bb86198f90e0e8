"""Delete later copies of line runs that repeat within or across documents.

Documents are sequences of line ids. Prefix doubling ranks every suffix by its
first 1, 2, 4, ... lines: the rank of twice the depth is the rank of the pair
(this suffix, the one that many lines on). Suffixes whose prefix occurs once are
dropped on the way, so later rounds see only repeated text. The suffixes that share
a prefix of n lines are an interval of the suffix order, the one whose common prefix
is n or longer. For a power of two, the rank itself names it; for other n, the ranks of
the prefix's first and last 2^k lines do, since together they cover it. So no range
of neighbours is scanned. Of each interval whose prefix has enough words, the first
suffix in document order stays and the others are copies. Overlapping copies are
joined into maximal runs, which are cut from the text.

A prefix is long enough once it holds ``min_words`` words. As every line counted
here has a word, that takes at most ``min_words`` lines, so the number of rounds
depends on ``min_words`` alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocluster.session import release_finished_steps

#: Columns that name a document: two hashes of its id and text.
DOC = ["_doc1", "_doc2"]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.withColumn("_doc1", F.xxhash64(id_col, text_col)).withColumn("_doc2", F.xxhash64(text_col, F.lit(1), id_col))


def _line_id(line: Column) -> list[Column]:
    return [F.xxhash64(line).alias("line1"), F.xxhash64(F.lit(1), line).alias("line2")]


def _ranked(keys: DataFrame) -> DataFrame:
    """The keys that occur more than once, with ``rank`` in their sort order."""
    repeated = keys.groupBy(*keys.columns).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return repeated.orderBy(*keys.columns).withColumn("rank", F.monotonically_increasing_id()).checkpoint()


def _reach(lines: Column, min_words: int) -> Column:
    """How many lines of an array, from the first on, hold ``min_words`` words; 0 if all are too few."""
    return F.aggregate(
        lines,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("n")),
        lambda a, x: F.when(a["words"] < min_words, F.struct((a["words"] + x["words"]).alias("words"), (a["n"] + 1).alias("n"))).otherwise(a),
        lambda a: F.when(a["words"] >= min_words, a["n"]).otherwise(0),
    )


def suffixes(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """One row per line with a word: its place, and the shortest runs of enough words that begin and end there.

    ``pos`` counts lines with a word; ``line``, ``end_line`` and ``begin_line`` count all
    lines. ``ahead`` and ``back`` are the numbers of lines in those runs (0: none).
    """
    split = F.transform(F.split(text_col, "\n"), lambda x, i: F.struct(i.alias("line"), *_line_id(x), F.regexp_count(x, F.lit(r"\S+")).alias("words")))
    lines = _keyed(docs, id_col, text_col).select(F.col(id_col).alias("_id"), *DOC, split.alias("lines"))
    lines = lines.withColumn("lines", F.filter("lines", lambda x: x["words"] > 0))

    def placed(x: Column, i: Column) -> Column:
        ahead = _reach(F.slice("lines", i + 1, min_words), min_words)
        back = _reach(F.reverse(F.slice("lines", F.greatest(i + 2 - min_words, F.lit(1)), F.least(i + 1, F.lit(min_words)))), min_words)
        return F.struct(i.alias("pos"), x["line1"].alias("line1"), x["line2"].alias("line2"), x["line"].alias("line"), ahead.alias("ahead"), back.alias("back"))

    rows = lines.select("_id", *DOC, "lines", F.inline(F.transform("lines", placed)))
    end, begin = F.get("lines", F.col("pos") + F.col("ahead") - 1)["line"], F.get("lines", F.col("pos") + 1 - F.col("back"))["line"]
    return rows.select(*[c for c in rows.columns if c != "lines"], end.alias("end_line"), begin.alias("begin_line"))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """(_doc1, _doc2, _runs): per document, the maximal line ranges [first, last] that are later copies."""
    ids = _ranked(docs.select(F.explode(F.split(text_col, "\n")).alias("x")).where(F.trim("x") != "").select(*_line_id(F.col("x"))))
    rows = suffixes(docs, id_col, text_col, min_words).join(ids, ["line1", "line2"]).drop("line1", "line2").checkpoint()
    ranks, depth, copies = rows.select(*DOC, "pos", "rank"), 1, None
    # A run of n lines with depth <= n < 2 * depth is named by the ranks of its first and its last `depth` lines.
    ahead = rows.where("ahead > 0").selectExpr("_id", *DOC, "pos", "ahead as n", "line as begin_line", "end_line")
    back = rows.where("back > 0").selectExpr("_id", *DOC, "pos + 1 - back as pos", "back as n", "begin_line", "line as end_line")
    runs = ahead.union(back).distinct()
    while True:
        here = runs.where((F.col("n") >= depth) & (F.col("n") < 2 * depth))
        here = here.join(ranks.withColumnRenamed("rank", "head"), [*DOC, "pos"])
        tails = ranks.select(*DOC, F.col("pos").alias("_tail"), F.col("rank").alias("tail"))
        here = here.withColumn("_tail", F.col("pos") + F.col("n") - depth).join(tails, [*DOC, "_tail"])
        place = F.struct("_id", *DOC, "pos")
        intervals = here.groupBy("n", "head", "tail").agg(F.min(place).alias("first"), F.count("*").alias("_n")).where("_n > 1")
        # Dealt out anew, the intervals are a shuffle of their own, and Spark can then split the copies of a very common run.
        later = here.join(intervals.repartition("first"), ["n", "head", "tail"]).where(place > F.col("first")).select(*DOC, "begin_line", "end_line").checkpoint()
        copies = later if copies is None else copies.union(later)
        release_finished_steps(docs.sparkSession)
        if 2 * depth > min_words:
            break
        further = Window.partitionBy(*DOC).orderBy("pos").rangeBetween(depth, depth)
        pairs = ranks.withColumnRenamed("rank", "head").withColumn("next", F.first("head").over(further)).where("next is not null")
        ranks = pairs.join(_ranked(pairs.select("head", "next")), ["head", "next"]).select(*DOC, "pos", "rank").checkpoint()
        depth *= 2
        if ranks.isEmpty():
            break
    in_order = Window.partitionBy(*DOC).orderBy("begin_line", "end_line")
    reached = F.max("end_line").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    islands = copies.withColumn("new", F.when(F.col("begin_line") <= reached + 1, 0).otherwise(1)).withColumn("run", F.sum("new").over(in_order))
    merged = islands.groupBy(*DOC, "run").agg(F.min("begin_line").alias("first"), F.max("end_line").alias("last"))
    return merged.groupBy(*DOC).agg(F.collect_list(F.struct("first", "last")).alias("_runs"))


def remove_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from the text, and ``removed_lines``.

    A run is one or more whole lines with at least ``min_words`` words together
    (lines of white space in between do not count and go with the run). Its first
    copy, by document id and then place, stays. Texts without such copies are
    returned as they are, null and empty ones included. Rows equal in id and text
    are one document: they are treated alike. A null id sorts first. An existing
    column ``removed_lines`` is replaced.
    """
    runs = repeated_runs(docs.select(id_col, text_col), id_col, text_col, min_words)
    others = [c for c in docs.columns if c not in (text_col, "removed_lines")]
    rows = docs.select(id_col, text_col, F.struct(*others).alias("_row"))  # other columns may have any names
    rows = _keyed(rows, id_col, text_col).join(runs, DOC, "left")
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists("_runs", lambda r: i.between(r["first"], r["last"])))
    removed = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    text = F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")).alias(text_col)
    columns = [text if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return rows.select(*columns, F.coalesce(removed, F.lit(0)).alias("removed_lines"))
