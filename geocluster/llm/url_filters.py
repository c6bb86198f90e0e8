"""Which URLs to keep: by fixed rules, and elsewhere by what the rules say about similar URLs.

For URLs without a rule, the paths of each host form a tree of templates:

- A path segment that makes up a fair share of its place in the host's paths stands for
  itself; all others, such as numbers and titles, become a wildcard.
- Templates of a host with wildcards in the same places are sibling branches. Those whose
  URLs look alike (shares of numbered pages and of files) are merged, unless the rules
  treat them differently.
- A merged template is rejected when too few of its URLs with a rule are allowed ones.
  Some allowed URLs are assumed beforehand, so templates without rules are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"
#: Tasks that the URLs of one host are dealt over when they look up what is known of the host.
SALTS = 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z only) and the path; both empty for null or without ``://``."""
    there = F.coalesce(F.contains(url, F.lit("://")), F.lit(False))
    rest = F.substr(url, F.instr(url, "://") + 3)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(there, F.translate(host, upper, upper.lower())).otherwise(""), F.when(there, path).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """struct(rule, verdict) of the longest rule (verdict, host, path) that fits, or null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    found = [
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, h, p in rules
    ]
    best = F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.when(best.isNotNull(), F.struct(best["rule"].alias("rule"), best["verdict"].alias("verdict")))


def _look_up(urls: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Left join to a small table; the URLs of one host go to several tasks, by their salt."""
    return urls.join(known.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), [*keys, "salt"], "left")


def _templates(urls: DataFrame, least_share: float, least_urls: int) -> DataFrame:
    """``urls`` with ``template``: the path's segments, variable ones as wildcards."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    urls = urls.withColumn("segments", segments)
    each = urls.select("host", F.posexplode("segments").alias("place", "segment")).groupBy("host", "place", "segment").agg(F.count("*").alias("n"))
    places = each.groupBy("host", "place").agg(F.sum("n").alias("of"))
    fixed = each.where(F.col("n") >= least_urls).join(places, ["host", "place"]).where(F.col("n") >= least_share * F.col("of"))
    fixed = fixed.groupBy("host").agg(F.collect_set(F.struct("place", "segment")).alias("fixed"))
    known = lambda s, i: F.coalesce(F.array_contains("fixed", F.struct(i.alias("place"), s.alias("segment"))), F.lit(False))
    template = F.transform("segments", lambda s, i: F.when(known(s, i), s).otherwise(WILDCARD))
    return _look_up(urls, fixed, ["host"]).withColumn("template", template).drop("fixed")


def _rejected(urls: DataFrame, assumed: int, least_purity: float) -> DataFrame:
    """(host, template) of the templates to reject."""
    last = F.get("segments", F.size("segments") - 1)
    looks = {"numbered": last.rlike(r"^[0-9]+$"), "files": last.rlike(r"\.[a-z0-9]+$")}
    share = lambda c: F.coalesce(c, F.lit(False)).cast("int")
    branches = urls.where("host <> ''").groupBy("host", "template").agg(
        F.count("*").alias("n"),
        F.count(F.when(F.col("match.verdict") == ALLOW, 1)).alias("allowed"),
        F.count(F.when(F.col("match.verdict") == BLOCK, 1)).alias("blocked"),
        *[F.sum(share(c)).alias(name) for name, c in looks.items()],
    )
    shape = F.transform("template", lambda s: s == WILDCARD)
    branches = branches.withColumn("shape", shape).withColumn("leaning", F.when(F.col("allowed") + F.col("blocked") > 0, F.col("allowed") >= F.col("blocked")))
    family = branches.groupBy("host", "shape").agg(
        *[(F.sum(name) / F.sum("n")).alias(f"all_{name}") for name in looks], F.min("leaning").alias("one"), F.max("leaning").alias("two")
    )
    branches = branches.join(family, ["host", "shape"])
    # Within three standard deviations of the family's share, as a sample of it would be.
    alike = F.lit(True)
    for name in looks:
        p = F.col(f"all_{name}")
        alike &= F.abs(F.col(name) - F.col("n") * p) <= 3 * F.sqrt(F.col("n") * p * (1 - p)) + 1
    branches = branches.withColumn("leaning", F.coalesce("leaning", F.when(F.col("one") == F.col("two"), F.col("one"))))
    # A branch that is unlike its family, or between siblings that the rules treat differently, stays alone.
    alone = F.when(~alike | F.col("leaning").isNull(), F.col("template"))
    merged = branches.withColumn("alone", alone)
    purity = (F.sum("allowed") + assumed) / (F.sum("allowed") + F.sum("blocked") + assumed)
    bad = merged.groupBy("host", "shape", "leaning", "alone").agg(purity.alias("purity"), F.collect_list("template").alias("templates"))
    return bad.where(F.col("purity") < least_purity).select("host", F.explode("templates").alias("template"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    least_share: float = 0.02,
    least_urls: int = 5,
    assumed: int = 5,
    least_purity: float = 0.5,
) -> DataFrame:
    """(id, host, path, rule, verdict) per row, verdict being ``allow`` or ``block``.

    ``rules`` are a few (verdict, host, path). A segment stands for itself in a template if it
    occurs ``least_urls`` times and in ``least_share`` of the host's paths that reach its place.
    A template is rejected when less than ``least_purity`` of its URLs with a rule are allowed,
    ``assumed`` allowed ones added. Repeated rows and ids each count and stay; a null id stays
    null; other columns are ignored. URLs without a host are allowed.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.pmod(F.xxhash64(id_col, url_col), F.lit(SALTS)).cast("int").alias("salt"))
    urls = urls.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    urls = _templates(urls, least_share, least_urls)
    rejected = _rejected(urls, assumed, least_purity).withColumn("rejected", F.lit(True))
    judged = _look_up(urls, rejected, ["host", "template"])
    verdict = F.coalesce("match.verdict", F.when(F.col("rejected"), BLOCK).otherwise(ALLOW))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"))
