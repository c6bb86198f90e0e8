"""Each stage of the corpus pipeline on a few documents with columns of clashing names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
CLASHING = ["_lang", "lang_pred", "score", "selected", "row", "removed", "_copy", "component_id"]


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, small):
    found = spark.read.parquet(f"{small}/documents.parquet")
    return found.withColumns({c: F.lit("mine") for c in CLASHING}).checkpoint()


def kept(stage, spark, docs, small):
    out = stage(spark, docs, small)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r[c] == "mine" for r in rows for c in CLASHING)
    return {r.doc_id: r for r in rows}


def test_language_stage(spark, docs, small):
    odd = docs.limit(1).select(*[F.lit(9_000_001).cast("long").alias(c) if c == "doc_id" else F.lit("12 34 --").alias(c) if c == "text" else F.col(c) for c in docs.columns])
    unnamed = docs.where("length(text) > 400").limit(1).withColumns({"lang": F.lit(None).cast("string"), "doc_id": F.lit(9_000_002).cast("long")})
    found = kept(pipeline.known_language, spark, docs.union(odd).union(unnamed), small)
    assert 9_000_001 not in found and found[9_000_002].lang is not None
    assert len(found) > 0.95 * docs.count()


def test_quality_stage(spark, docs, small):
    labels = spark.read.parquet(f"{small}/labels.parquet").where("quality = 1").join(docs, "doc_id")
    good = {r.doc_id for r in labels.collect()}
    found = kept(pipeline.good_quality, spark, docs, small)
    assert len(good - set(found)) <= 0.02 * len(good)


def test_repeated_lines_stage(spark, docs, small):
    found = kept(pipeline.without_repeated_lines, spark, docs, small)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(len(r.text or "") <= len(texts[i] or "") for i, r in found.items())


def test_near_copies_stage(spark, docs, small):
    copies = docs.where("length(text) > 100").limit(5).withColumn("doc_id", F.col("doc_id") + 1_000_000)
    both = docs.union(copies).checkpoint()
    found = kept(pipeline.one_of_each_group, spark, both, small)
    assert not [i for i in found if i >= 1_000_000]
    assert set(found) == set(kept(pipeline.one_of_each_group, spark, docs, small))


@needs_tokenizers
def test_whole_pipeline(spark, small):
    packed = pipeline.run(spark, small)
    rows = packed.collect()
    assert rows and {r.doc_id for r in rows} <= {r.doc_id for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert max(r.offset + r.length for r in rows) <= 4096
