"""Groups of documents whose sets of word shingles have a high Jaccard similarity.

Under a common order of shingles, two similar sets share one shingle within
their first few, their prefixes; with prefixes longer by m - 1 they share m. The
join uses this twice:

1. Whole corpus, shingles in hash order: a document stays only if enough shingles
   of its prefix occur in another document's prefix. Most documents end here.
2. The rest, rarest shingles first: each document's prefix is lengthened by what
   its shingles' lists would cost, and a pair is verified only if it shares as
   many prefix shingles as the shorter extension demands.

Documents with equal sets count as one. Within a list, documents are first
compared with its head, the one with the fewest shingles of its own, and after that
only documents that are not yet known to be connected. Where more than a few of these are left,
they are found by how they differ from the head: two similar documents differ from it
in much the same shingles, and few others share those. So neither near copies nor
half-similar variants of one text are compared all with all. No list or group is cut short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocluster.llm.batches import by_bytes, maybe_broadcast, mixed, word_hashes
from geocluster.llm.components import connected_components
from geocluster.session import release_finished_steps

#: Prefix shingles that meet in one slot, about, and the least number of slots.
SLOT_SHINGLES, LEAST_SLOTS = 1_000_000, 64
#: In a list with at most so many documents outside the head's group, each is compared with all members.
FEW_OUTSIDERS = 8


def shingle_sets(texts: list[str], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending within each, and where each text's begin (and end).

    A text with fewer than ``width`` words has its whole word sequence as one
    shingle; one without words has none.
    """
    words, owner = word_hashes(texts)
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    counts = np.diff(starts)
    state = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width if len(state) else 0):
        state = mixed(state * np.uint64(3) + words[k : k + len(state)])
    whole = owner[: len(state)] == owner[width - 1 :] if len(state) else np.zeros(0, bool)
    hashes, who = [state[whole]], [owner[: len(state)][whole]]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        short = np.zeros(1, np.uint64)
        for word in words[starts[i] : starts[i + 1]]:
            short = mixed(short * np.uint64(5) + word)
        hashes.append(short)
        who.append(np.array([i]))
    hash_, who_ = np.concatenate(hashes), np.concatenate(who)
    order = np.lexsort((hash_, who_))
    hash_, who_ = hash_[order], who_[order]
    new = np.ones(len(hash_), bool)
    new[1:] = (hash_[1:] != hash_[:-1]) | (who_[1:] != who_[:-1])
    return hash_[new], np.searchsorted(who_[new], np.arange(len(texts) + 1))


def _least_overlap(n, percent: int):
    """Shingles that a set of n shares at least with a similar one (integers, so that ties are exact)."""
    return -(-percent * n // 100)


def _extension(n, percent: int):
    """By how much hash-order prefixes are longer than one shared shingle needs, and one."""
    return np.maximum(1, n // 10)


def _profiles(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """(id, n, set1, set2, prefix): size and two hashes of each set, and its prefix in hash order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in by_bytes(batch.column(1)):
                hashes, edges = shingle_sets(texts, width)
                n = np.diff(edges)
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(salt))))) for salt in (1, 2)]
                sets = [mixed(s[edges[1:]] - s[edges[:-1]]).view(np.int64) for s in sums]
                ends = edges[:-1] + np.where(n, n - _least_overlap(n, percent) + _extension(n, percent), 0)
                prefix = [hashes[a:b].tobytes() for a, b in zip(edges, np.minimum(ends, edges[1:]))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *map(pa.array, (n, *sets)), pa.array(prefix, pa.binary())], names=schema.names)

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)]).add("n", "long").add("set1", "long").add("set2", "long").add("prefix", "binary")
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _repeated_in_prefixes(profiles: DataFrame, slots: int) -> DataFrame:
    """(set1, hits): how many shingles of a set's prefix occur in the prefix of another set.

    Shingles are dealt by hash into slots, packed as arrays. One found in several
    sets of a batch is settled there and sent on once, so a very common shingle
    adds one entry per batch to its slot, not one per document.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch.column(1).to_pylist()
            tokens = np.frombuffer(b"".join(prefixes), np.uint64)
            owner = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(p) // 8 for p in prefixes])
            order = np.lexsort((owner, tokens))
            tokens, owner = tokens[order], owner[order]
            new = np.ones(len(tokens), bool)
            new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
            tokens, owner = tokens[new], owner[new]
            first = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1]))) if len(tokens) else np.zeros(0, np.int64)
            times = np.diff(np.append(first, len(tokens)))
            shared = np.repeat(times > 1, times)
            known, hits = np.unique(owner[shared], return_counts=True)
            kept = first  # the first of each shingle; owner 0 marks one that is settled
            tokens, owner = tokens[kept], np.where(times > 1, 0, owner[kept])
            slot = (tokens % np.uint64(slots)).astype(np.int64)
            order = np.argsort(slot, kind="stable")
            edges = np.searchsorted(slot[order], np.arange(slots + 1))
            short = (tokens >> np.uint64(32)).astype(np.uint32)[order]
            owner = owner[order]
            some = [s for s in range(slots) if edges[s] < edges[s + 1]]
            settled = np.array_split(np.arange(len(known)), max(1, len(some)))
            yield pa.RecordBatch.from_pydict(
                {
                    "slot": pa.array(some, pa.int32()),
                    "tokens": pa.array([short[edges[s] : edges[s + 1]].tobytes() for s in some], pa.binary()),
                    "owners": pa.array([owner[edges[s] : edges[s + 1]].tobytes() for s in some], pa.binary()),
                    "known": pa.array([known[i].tobytes() for i in settled[: len(some)]], pa.binary()),
                    "hits": pa.array([hits[i].astype(np.int64).tobytes() for i in settled[: len(some)]], pa.binary()),
                }
            )

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        tokens, owners, known, hits = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("tokens", np.uint32), ("owners", np.int64), ("known", np.int64), ("hits", np.int64)))
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], owners[order]
        same = tokens[1:] == tokens[:-1]
        repeated = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(tokens) else np.zeros(0, bool)
        met = owners[repeated & (owners != 0)]
        return pd.DataFrame({"set1": np.concatenate((known, met)), "hits": np.concatenate((hits, np.ones(len(met), np.int64)))}).groupby("set1", as_index=False).sum()

    dealt = profiles.select("set1", "prefix").mapInArrow(deal, "slot int, tokens binary, owners binary, known binary, hits binary")
    return dealt.groupBy("slot").applyInPandas(meet, "set1 long, hits long").groupBy("set1").agg(F.sum("hits").alias("hits"))


def _sets(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in by_bytes(batch.column(1)):
                hashes, edges = shingle_sets(texts, width)
                tokens = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), tokens], names=["id", "tokens"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)]).add("tokens", T.ArrayType(T.LongType()))
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (x, y) that are similar, by their full overlap."""
    left, right = (sets.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("tokens.token").alias(f"tokens_{c}")) for c in "xy")
    shared = F.size(F.array_intersect("tokens_x", "tokens_y"))
    return pairs.join(left, "x").join(right, "y").where(100 * shared >= percent * (F.col("n_x") + F.col("n_y") - shared)).select("x", "y")


def _fits(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar, by their sizes and how many shingles of each occur elsewhere."""
    return (100 + percent) * F.least(f"met_{a}", f"met_{b}") >= percent * (F.col(f"n_{a}") + F.col(f"n_{b}"))


def _differing_alike(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (x, y) of different groups among the members of each head.

    ``members`` has (head, main, id, group); ``main`` is the head's group. With A
    and B the shingles in which two sets differ from the head's, similar sets share
    at least (excess_x + excess_y) / scale of them, where excess grows with the size of A.
    If that is not above 0 for a pair, both are similar to the member of least excess.
    Otherwise prefixes of A and B meet. One of the two is outside the main group, which
    allows the many members near the head short prefixes.
    """
    scale = 2 * (100 + percent)
    heads = sets.select(F.col("id").alias("head"), F.col("tokens.token").alias("of_head"))
    own = F.col("tokens.token")
    apart = F.concat(F.array_except(own, "of_head"), F.reverse(F.array_except("of_head", own)))
    gaps = members.join(sets.select("id", "n", "tokens"), "id").join(heads, "head")
    gaps = gaps.select("head", "main", "id", "group", "n", F.size("tokens").alias("met"), apart.alias("apart"))
    gaps = gaps.withColumn("far", F.col("n") - F.col("met") + F.size("apart"))
    gaps = gaps.withColumn("excess", (100 + percent) * F.col("far") - (100 - percent) * F.col("n")).checkpoint()
    outside = F.col("group") != F.col("main")
    bounds = gaps.groupBy("head").agg(F.min(F.struct("excess", "id")).alias("near"), F.min(F.when(outside, F.col("excess"))).alias("outer"))
    gaps = gaps.join(bounds.where("outer is not null"), "head")

    def prefix(rows: DataFrame, partner: Column, side: str) -> DataFrame:
        shared = F.greatest(F.lit(1), F.ceil((F.col("excess") + partner) / scale))
        length = F.greatest(F.lit(0), F.size("apart") - shared + 1).cast("int")
        rows = rows.select("head", "main", "id", "group", "n", "met", "excess", F.size("apart").alias("size"), F.posexplode(F.slice("apart", 1, length)).alias("at", "token"))
        # What can still be shared from here on, this shingle included.
        rows = rows.withColumn("rest", F.col("size") - F.col("at")).drop("size", "at")
        return rows.select("head", "token", *[F.col(c).alias(f"{c}_{side}") for c in ("main", "id", "group", "n", "met", "excess", "rest")])

    met = prefix(gaps.where(outside), F.col("near.excess"), "x").join(prefix(gaps, F.col("outer"), "y"), ["head", "token"])
    enough = scale * F.least("rest_x", "rest_y") >= F.col("excess_x") + F.col("excess_y")
    once = (F.col("group_y") == F.col("main_y")) | (F.col("id_x") < F.col("id_y"))
    met = met.where((F.col("group_x") != F.col("group_y")) & once & enough & _fits("x", "y", percent))
    sure = gaps.where((F.col("excess") + F.col("near.excess") <= 0) & (F.col("id") != F.col("near.id")))
    return met.select(F.col("id_x").alias("x"), F.col("id_y").alias("y")).union(sure.select("id", "near.id")).distinct()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5) -> DataFrame:
    """(id, n_shingles, component_id) per row.

    Words end at ASCII white space and A-Z count as a-z. Documents link when
    100 * shared >= ``percent`` * union of their distinct ``width``-word shingles;
    ``component_id`` is the least id that links reach. A null or blank text has no
    shingles and links with nothing, nor does a row with a null id. Rows with the
    same id are one document for the links of either. Other columns are ignored.
    """
    profiles = _profiles(docs, id_col, text_col, width, percent).checkpoint()
    sized = profiles.where("n > 0 and id is not null")
    slots = max(LEAST_SLOTS, (sized.agg(F.sum(F.length("prefix"))).first()[0] or 0) // (8 * SLOT_SHINGLES))
    classes = sized.groupBy("set1", "set2").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    smallest = F.ceil(F.col("n") * percent / 100)  # a similar set has at least so many shingles
    wanted = F.greatest(F.lit(1), F.floor(smallest / 10))
    alive = classes.join(_repeated_in_prefixes(sized, slots), "set1").where(F.col("hits") >= wanted).select("id", "n").checkpoint()

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(maybe_broadcast(alive.select("id")), "id")
    tokens = _sets(texts, "id", "text", width).checkpoint().select("id", F.explode("tokens").alias("token"))
    lists = tokens.groupBy("token").agg(F.count("*").alias("docs")).where("docs > 1")
    sets = tokens.join(lists, "token").groupBy("id").agg(F.array_sort(F.collect_set(F.struct("docs", "token"))).alias("tokens")).join(alive, "id")
    # Shingles without a second document come first in the order but find nobody.
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100) - (F.col("n") - F.size("tokens"))
    sets = sets.withColumn("spare", spare.cast("int")).where("spare >= 0")
    cost = F.aggregate(F.slice("tokens", 1, F.col("spare") + 1), F.lit(0).cast("long"), lambda a, t: a + t["docs"]) / (F.col("spare") + 1)
    sets = sets.withColumn("matches", F.least(1 + F.floor(F.log2(cost)), F.size("tokens") - F.col("spare")).cast("int")).checkpoint()
    release_finished_steps(docs.sparkSession)

    def prefix(extra: Column) -> DataFrame:
        return sets.select("id", "n", "matches", F.size("tokens").alias("met"), F.explode(F.slice("tokens", 1, F.col("spare") + extra)["token"]).alias("token"))

    alone = F.col("n") - F.col("met")  # shingles that no other document has
    heads = prefix(F.lit(1)).groupBy("token").agg(F.min(F.struct(alone, "id"))["id"].alias("y"))
    first = prefix(F.lit(1)).join(heads, "token").where("id <> y").select(F.col("id").alias("x"), "y").distinct()
    links = _similar(first, sets, percent).checkpoint()
    known = connected_components(links).checkpoint()

    members = prefix(F.col("matches")).join(known, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "id")).drop("node", "component").checkpoint()
    mixed_lists = members.groupBy("token").agg(F.min(F.struct(alone.alias("alone"), "id", "group")).alias("head"), F.min("group").alias("_a"), F.max("group").alias("_b"))
    mixed_lists = mixed_lists.where("_a <> _b").select("token", F.col("head.id").alias("head"), F.col("head.group").alias("main"))
    members = members.join(mixed_lists, "token").checkpoint()
    outsiders = members.where("group <> main").groupBy("token").agg((F.count("*") > FEW_OUTSIDERS).alias("long"))
    members = members.join(outsiders, "token").checkpoint()
    release_finished_steps(docs.sparkSession)
    far_pairs = _differing_alike(members.where("long").select("head", "main", "id", "group").distinct(), sets, percent)

    x, y = (members.where("not long").select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "met", "matches", "group", "main")]) for side in "xy")
    # A pair outside the main group is met from both sides; one is enough.
    once = (F.col("group_y") == F.col("main_y")) | (F.col("id_x") < F.col("id_y"))
    pairs = x.where("group_x <> main_x").join(y, "token").where((F.col("group_x") != F.col("group_y")) & once & _fits("x", "y", percent))
    # Lists with different main groups meet a pair in different directions.
    pairs = pairs.groupBy(F.least("id_x", "id_y").alias("x"), F.greatest("id_x", "id_y").alias("y")).agg(F.count("*").alias("shared"), F.first(F.least("matches_x", "matches_y")).alias("least"))
    release_finished_steps(docs.sparkSession)
    links = links.union(_similar(pairs.where("shared >= least").select("x", "y").union(far_pairs).distinct(), sets, percent))
    found = connected_components(links)

    classes = classes.join(found, F.col("id") == F.col("node"), "left").select("set1", "set2", F.coalesce("component", "id").alias("_component"))
    out = profiles.drop("prefix").join(classes, ["set1", "set2"], "left")
    component = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("_component")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
