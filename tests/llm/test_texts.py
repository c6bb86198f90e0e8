"""Text operators against the libraries, brute force and round trips. All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from geocluster.llm import byte_bpe, language_id, line_dedup, packing, quality, similarity_join, token_counts, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
TEXTS = [None, "", " \n\t", "Plain words, here.", "Élève à l'école　straße İ ſ", "a\x1cb  c\r\nd", "日本語😀", "<|endoftext|> x", "x" * 3000, "long text. " * 2000, "Plain words, here."]
#: Other columns carry names that the operators use themselves.
ROWS = [(i if i != 3 else None, t, "n", 1, -1) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "n", 1, -1)]
SCHEMA = "doc_id long, text string, n_tokens string, length int, runs int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def by_text(df, docs, *columns):
    """Values by id; ids repeat with equal texts only."""
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


@needs_tokenizers
def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    found = by_text(token_counts.count_tokens(docs, path), docs, "n_bytes", "n_tokens")
    assert found == {i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in ROWS}
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_segments_join_to_the_text():
    text = "ab  cd\n ef gh" * 5
    parts = list(token_counts.segments(text, 4))
    assert "".join(parts) == text and len(parts) > 5
    assert all(p[0].isspace() for p in parts[1:])


@needs_tokenizers
def test_bpe_equals_tiktoken_and_decodes(docs):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    with open(path) as f:
        ranks = byte_bpe.read_ranks(f.read())
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(docs, path, offsets=True)
    rows = byte_bpe.decode(encoded, path).collect()
    texts = {i: t or "" for i, t, *_ in ROWS}
    assert len(rows) == len(ROWS)
    for r in rows:
        text = texts[r["doc_id"]]
        assert r["ids"] == reference.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
        if r["ids"]:
            assert r["starts"] == reference.decode_with_offsets(r["ids"])[1]


@needs_tokenizers
def test_packing_places_every_piece_without_gaps(docs):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    pieces = packing.tokenized_pieces(docs, path, capacity=64)
    packed = packing.pack(pieces, capacity=64).collect()
    wanted = []
    for i, t, *_ in ROWS:
        ids = np.array([*whole.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        wanted += [(i, k // 64, k, len(ids[k : k + 64]), zlib.crc32(ids[k : k + 64].tobytes())) for k in range(0, len(ids), 64)]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted((tuple(r)[:5] for r in packed), key=key) == sorted(wanted, key=key)
    bins = {}
    for r in packed:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in bins.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert packing.pack(pieces.limit(0)).count() == 0


@needs_tokenizers
def test_a_word_is_encoded_once_however_it_is_written():
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = packing.word_encoder(f.read())
    # Made-up text, special strings included.
    parts = ["Harbour", "harbour,", "HARBOUR!?", "harbour's", "É", "é.", "H\u0331", "=\u0338", "7", "×.", "海", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "\n", "\xa0", "\x1c"]
    rng = random.Random(5)
    texts = ["Harbour harbour, HARBOUR! harbour.", "", *("".join(rng.choices(parts, k=12)) for _ in range(2000))]
    encoder.text_ids(texts[:1])
    assert set(encoder.known) == {"harbour", ",", "!", "."}
    ids, ends = encoder.text_ids(texts)
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_packing_plan_is_full_where_lengths_allow():
    counts = {40: 1000, 24: 1000, 60: 500, 4: 500, 3: 7}
    plan = packing.packing_plan(counts, 64)
    assert plan[:, 3].max() + 1 <= -(-sum(n * c for n, c in counts.items()) // 64) + 1
    assert packing.fullest_bin({50: 1, 9: 1, 5: 3}, 64) == {50: 1, 9: 1, 5: 1}


def lines_removed(docs, least):
    """Brute force: cut every run of enough words that was seen before, in id order."""
    seen, out = set(), {}
    for i, text in sorted(docs):
        lines = text.split("\n")
        places = [j for j, x in enumerate(lines) if x.split()]
        gone = set()
        for a in range(len(places)):
            for b in range(a, len(places)):
                run = tuple(lines[j] for j in places[a : b + 1])
                if sum(len(x.split()) for x in run) >= least:
                    if run in seen:
                        gone |= {*range(places[a], places[b] + 1)}
                    seen.add(run)
        out[i] = "\n".join(x for j, x in enumerate(lines) if j not in gone)
    return out


def test_line_dedup_equals_brute_force(spark, docs):
    rng = random.Random(4)
    choices = ["a", "b b", "c c c", "d d d d", " ", "e", ""]
    rows = [(i, "\n".join(rng.choice(choices) for _ in range(rng.randrange(14)))) for i in range(50)]
    found = line_dedup.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_words=7)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == lines_removed(rows, 7)
    same = line_dedup.remove_repeated_runs(docs, min_words=5000)
    assert by_text(same, docs, "text") == {i: (t,) for i, t, *_ in ROWS}


def test_other_columns_may_have_any_names(spark):
    names = ["_doc1", "_doc2", "_runs", "_row", "_slot", "_piece", "_rank", "removed_lines", "sequence_id", "offset"]
    rows = [(i, "a b\nc d", 4, *range(len(names))) for i in (1, 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length int, " + ", ".join(f"{n} long" for n in names))
    lean = line_dedup.remove_repeated_runs(table, min_words=4)
    assert {(r["doc_id"], r["text"], r["removed_lines"]) for r in lean.collect()} == {(1, "a b\nc d", 0), (2, "", 2)}
    placed = packing.pack(table, 8)
    assert sorted((r["sequence_id"], r["offset"]) for r in placed.collect()) == [(0, 0), (0, 4)]
    for found, replaced in ((lean, {"removed_lines"}), (placed, {"sequence_id", "offset"})):
        assert sorted(found.columns) == sorted(table.columns)
        assert all(r[n] == i for r in found.collect() for i, n in enumerate(names) if n not in replaced)
    empty = table.limit(0)
    assert line_dedup.remove_repeated_runs(empty).count() == packing.pack(empty).count() == 0


def test_copies_reduced_to_line_ends_go(spark):
    paragraphs = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"]
    rows = [(1, "\n\n".join(paragraphs)), (2, "\n\n".join(paragraphs)), (3, "\n"), (4, "\n\n".join([*paragraphs, "more"]))]
    table = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars int")
    assert {r["doc_id"] for r in corpus_pipeline.without_repeated_lines(spark, table, "").collect()} == {1, 3, 4}


def test_similar_groups_equal_brute_force(spark, docs):
    rng = random.Random(9)
    rows = []
    for _ in range(8):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 6, 40, 120]))]
        for _ in range(rng.randrange(1, 9)):
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 15)):
                words[rng.randrange(len(words))] = f"u{rng.randrange(10**6)}"
            rows.append((len(rows) * 7 % 101, " ".join(words)))
    rows += [(200, None), (201, " \n"), (202, "A b"), (203, "a B"), (204, "É"), (205, "é")]
    sets = {}
    for i, t in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * shared >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = similarity_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similarity_join.similar_groups(docs).count() == len(ROWS)


def least_reachable(sets, percent=80):
    """Component of every set, by comparing all with all."""
    found = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= percent * len(one | sets[j]) and found[i] != found[j]:
                old, new = max(found[i], found[j]), min(found[i], found[j])
                found = [new if c == old else c for c in found]
    return found


@pytest.mark.parametrize("with_original", [True, False])
def test_variants_of_one_text_equal_brute_force(spark, with_original):
    """Many variants of a text, some too different from it or from each other to link."""
    rng = random.Random(3)
    original = [f"w{i}" for i in range(60)]
    texts = [original] if with_original else []
    for _ in range(250):
        words = list(original)
        for _ in range(rng.randint(0 if with_original else 1, 4)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 2)] = [f"x{rng.randrange(40)}"] * rng.randint(0, 2)
        texts.append(words)
    rng.shuffle(texts)
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in texts]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = similarity_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    components = {r.doc_id: r.component_id for r in found}
    assert [components[i] for i in range(len(rows))] == least_reachable(sets)
    assert 1 < len(set(components.values())) < len(rows)


def test_chains_that_meet_in_lists_of_both_ends(spark):
    """The middle two of a chain share one rare word with each end, and only these two words bring them together."""
    texts = []
    for chain in range(12):
        common, more = ([f"{kind}{chain}x{i}" for i in range(n)] for kind, n in (("c", 38), ("d", 10)))
        one, two = f"one{chain}", f"two{chain}"
        texts += [[one, *common], [two, *common, *more], [one, two, *common], [one, two, *common, *more]]
    found = similarity_join.similar_groups(spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string"), width=1)
    components = {r.doc_id: r.component_id for r in found.collect()}
    assert [components[i] for i in range(len(texts))] == least_reachable([set(words) for words in texts])


def made_up(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 8))) for _ in range(n))


def test_languages_of_held_out_texts(spark, docs):
    rng = random.Random(2)
    kinds = {"xa": "aeioulmnr", "xb": "äöüßschtz", "xc": "бвгдежзик"}
    rows = [(i, made_up(rng, kinds[lang], 30), lang) for i in range(120) for lang in [list(kinds)[i % 3]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language_id.learn_languages(table.where("doc_id < 60"))
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_language(table.where("doc_id >= 60"), prototypes).collect()}
    assert found == {i: lang for i, _, lang in rows if i >= 60}
    odd = by_text(language_id.predict_language(docs, prototypes), docs, "lang_pred", "score")
    assert odd[0] == odd[1] == odd[2] == ("und", 0.0)
    assert language_id.learn_languages(table.limit(0)) == {}
    short = spark.createDataFrame([(0, "A."), (1, "a"), (2, ".")], "doc_id long, text string").coalesce(1)
    short = by_text(language_id.predict_language(short, prototypes), docs, "lang_pred")
    assert short == {0: ("xa",), 1: ("xa",), 2: ("und",)}
    assert {r["lang_pred"] for r in language_id.predict_language(docs, {}).collect()} == {"und"}


def test_letters_count_alike_wherever_a_text_stands():
    texts = ["A.", "", "...", "b", "-b c", "b c"]
    together = language_id.bundle(texts)
    assert [bool(v.any()) for v in together] == [True, False, False, True, True, True]
    assert all((v == language_id.bundle([t])[0]).all() for v, t in zip(together, texts))
    assert (together[4] == together[5]).all()


def test_quality_grades_follow_their_order(spark, docs):
    rng = random.Random(3)
    styles = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | "), lambda t: t]
    rows = [(i, styles[i % 3](made_up(rng, "aeiounrst", 60)), i % 3) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.learn_quality(table.select("doc_id", "text"), table.where("doc_id < 120").select("doc_id", "grade"), "grade")
    assert (np.diff(model.thresholds) >= 0).all()
    found = quality.grade_quality(table.where("doc_id >= 120"), model).collect()
    assert np.mean([round(r["expected_grade"]) == r["doc_id"] % 3 for r in found]) > 0.95
    odd = by_text(quality.grade_quality(docs, model, with_row=True), docs, "selected", "runs")
    assert odd[0] == odd[1] == odd[2] == (False, -1)


def test_toxicity_ignores_group_names(spark, docs):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        words = made_up(rng, "aeiounrst", 30).split()
        toxic = i % 2
        words[rng.randrange(30)] = rng.choice(["gribbler", "snarfhead"]) if toxic else "pleasant"
        if rng.random() < (0.8 if toxic else 0.1):  # one group is mostly named in toxic examples
            words[rng.randrange(30)] = "women"
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.learn_toxicity(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(table.where("doc_id >= 300"), weights).collect()
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in found]) > 0.9
    pair = spark.createDataFrame([(1, "women walk here"), (2, "men walk here")], "doc_id long, text string")
    a, b = (r["score"] for r in toxicity.score_toxicity(pair, weights).collect())
    assert abs(a - b) < 0.1
    assert toxicity.score_toxicity(docs, weights).count() == len(ROWS)


def test_working_memory_for_long_texts_is_small():
    import tracemalloc

    from geocluster.llm import batches, language_id

    rng = np.random.default_rng(3)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyzäöüéèñ "))
    texts = ["".join(rng.choice(letters, 2000)) for _ in range(1000)]  # random letters made up for the test
    batches._POWERS.update(up=np.ones(1, np.uint64), down=np.ones(1, np.uint64))
    for work, most_mb in ((lambda: batches.word_hashes(texts), 60), (lambda: language_id.bundle(texts[:100]), 60)):
        tracemalloc.start()
        work()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < most_mb * 1e6
