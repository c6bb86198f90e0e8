"""The jobs over whole tables: what they add to their operators."""

import hashlib
import os
import zlib

import numpy as np
import pytest

from geocluster.llm import byte_bpe, jobs

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r.doc_id: r.text or "" for r in jobs.table(spark, small, "documents").collect()}


@needs_tokenizers
def test_token_limit(spark, small, texts):
    rows = jobs.document_token_counts(spark, small, limit=100).collect()
    assert {r.doc_id: r.n_bytes for r in rows} == {i: len(t.encode()) for i, t in texts.items()}
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows) and {r.over_limit for r in rows} == {True, False}


@needs_tokenizers
def test_digests_of_ids_and_bytes(spark, small, texts):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as f:
        library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(f.read()), special_tokens={})
    rows = jobs.documents_encoded_and_decoded(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        digests = [hashlib.sha256(x).hexdigest() for x in (" ".join(map(str, ids)).encode(), texts[r.doc_id].encode())]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]


def test_held_out_documents(spark, small, texts):
    remainder = lambda i, n: zlib.crc32(str(i).encode()) % n
    assert {r.doc_id: r.held_out for r in jobs.document_languages(spark, small).collect()} == {i: remainder(i, 4) == 2 for i in texts}
    rows = jobs.document_toxicity(spark, small).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: remainder(i, 5) == 0 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_nearest_vectors_by_sign_bits(spark, small):
    rows = jobs.table(spark, small, "embeddings").collect()
    signs = np.array([np.array(r.embedding) > 0 for r in rows])
    ids = np.array([r.vec_id for r in rows])
    found = {}
    for r in jobs.nearest_vectors(spark, small, k=3).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.distance, r.neighbour_id))
    assert set(found) == {i for i in ids.tolist() if i % 100 == 0}
    for q, rows in found.items():
        gaps = (signs != signs[ids == q]).sum(1)
        assert sorted(rows) == [(k + 1, *x) for k, x in enumerate(sorted((int(d), int(i)) for d, i in zip(gaps, ids) if i != q)[:3])]


def test_every_document_keeps_its_row(spark, small, texts):
    for job in (jobs.documents_without_repeated_lines, jobs.near_duplicate_documents, jobs.document_quality):
        assert sorted(r.doc_id for r in job(spark, small).collect()) == sorted(texts)
    vectors = jobs.table(spark, small, "embeddings").count()
    assert jobs.near_duplicate_embeddings(spark, small).count() == vectors


@needs_tokenizers
def test_packed_documents_fill_few_sequences(spark, small, texts):
    rows = jobs.packed_documents(spark, small).collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert len({r.sequence_id for r in rows}) <= -(-sum(r.length for r in rows) // 4096) + 1


def test_judged_urls(spark, small):
    rows = jobs.judged_urls(spark, small).collect()
    assert len(rows) == jobs.table(spark, small, "pages").count()
    assert all(r.verdict == "allow" for r in rows if r.rule in ("com/", "www.example.com/en/"))
    assert all(r.verdict == "block" for r in rows if r.rule in ("example.com/en/", "net/es/", "net/fr/"))
