"""The operators applied to whole tables, one job each: ``job(spark, data_dir)`` returns a DataFrame.

``tokenizers`` names the folder of tokenizer files and defaults to the one in the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import geocluster
from geocluster.llm import byte_bpe, embedding_dedup, hamming_search, language_id, line_dedup, packing, quality, similarity_join, token_counts, toxicity, url_filters
from geocluster.llm.batches import id_remainder, read_table
from geocluster.session import checkpoint_root

#: Which URLs are wanted: (verdict, host, beginning of the path); the longest fitting rule counts.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table, in a session whose Python workers find this package where the calling program did."""
    checkpoint_root(spark)
    home = os.path.dirname(os.path.dirname(os.path.abspath(geocluster.__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", home)
    return read_table(spark, data_dir, name)


def _file(tokenizers: str | None, name: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"), _file(tokenizers, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without later copies of line runs of 50 words or more."""
    docs = line_dedup.remove_repeated_runs(table(spark, data_dir, "documents"))
    return docs.select("doc_id", "removed_lines", "text")


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 4096."""
    return packing.pack(packing.tokenized_pieces(table(spark, data_dir, "documents"), _file(tokenizers, "word_bpe_49k.json")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: 80 % of five-word shingles shared, link by link."""
    return similarity_join.similar_groups(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k rows nearest by sign bits to every hundredth row of ``embeddings``."""
    rows = table(spark, data_dir, "embeddings").select("vec_id", hamming_search.sign_code("embedding").alias("code"))
    return hamming_search.nearest_codes(rows, rows.where("vec_id % 100 = 0"), k, "vec_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's group of near copies within its label, at a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs, part = table(spark, data_dir, "documents"), id_remainder("doc_id", 4)
    prototypes = language_id.learn_languages(docs.where(part != 2))
    return language_id.predict_language(docs, prototypes).select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is good enough to train on."""
    docs = table(spark, data_dir, "documents")
    return quality.grade_quality(docs, quality.learn_quality(docs, table(spark, data_dir, "labels")))


def documents_encoded_and_decoded(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    rows = byte_bpe.round_trip(table(spark, data_dir, "documents"), _file(tokenizers, "byte_bpe_50k.tiktoken"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    docs, part = table(spark, data_dir, "documents"), id_remainder("doc_id", 5)
    weights = toxicity.learn_toxicity(docs, table(spark, data_dir, "labels").where(part != 0), per_label=2000)
    return toxicity.score_toxicity(docs, weights).select("doc_id", F.coalesce(part == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by its URL: the rules, and elsewhere what they say about similar URLs."""
    return url_filters.judge_urls(table(spark, data_dir, "pages"), URL_RULES)
