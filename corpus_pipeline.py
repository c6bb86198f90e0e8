"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, as ``(spark, docs, data_dir)``, and
its result is saved as Parquet before the next one reads it, so a lost executor
or a stopped run costs one stage at most. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.llm import jobs, language_id, line_dedup, packing, quality, similarity_join
from geocluster.session import fresh_dir


def _packed(docs: DataFrame) -> DataFrame:
    """Id, text and a record of all columns but the text, whose names can't clash with results."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _unpacked(judged: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs``, some of them changed."""
    return judged.select(*[changed.get(c, F.col("text") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text resembles a language seen in the corpus; a missing language is filled in.

    Only texts without letters or next to no resemblance go.
    """
    judged = language_id.predict_language(_packed(docs), language_id.learn_languages(docs), with_row=True)
    known = judged.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.1))
    return _unpacked(known, docs, lang=F.coalesce("row.lang", "lang_pred"))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = quality.learn_quality(docs, jobs.table(spark, data_dir, "labels"))
    return _unpacked(quality.grade_quality(_packed(docs), model, with_row=True).where("selected"), docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without later copies of long line runs; documents of which nothing is left go."""
    lean = line_dedup.remove_repeated_runs(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return lean.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id; repeated rows count once."""
    groups = similarity_join.similar_groups(docs).checkpoint()
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, placed in sequences of at most 4096."""
    return packing.pack(packing.tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("repeated lines", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents`` of ``sf_dir``; each leaves its result in a new shared folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
