"""URL rules against a plain version, and templates on small hosts."""

import re

from geocluster.llm.url_filters import judge_urls

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]


def plain(url):
    """Host, path and (rule, verdict) by string operations."""
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(h + p, v) for v, h, p in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *max(fits, key=lambda x: len(x[0]), default=(None, None)))


def test_rules_and_odd_urls(spark):
    urls = [None, "", "no host", "http://", "x://COM", "http://com/", "HTTP://A.Example.COM/en/1?x=/y", "http://www.example.com/en/", "http://m.www.example.com/en/b#c/d",
            "http://notexample.com/en/1", "ftp://ÄB.net/es/ü", "a://b.net/fr?q", "a://b.net/fr/?q", "http://x.org//a//b", "http://x.org?/en/", "http://y.com/http://z.net/es/", "http://q.org/" + "a/" * 5000, "http://a.com/line\nend"]
    table = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls + urls[:5])] + [(None, urls[5], "x", 1)], "page_id long, url string, host string, template int")
    rows = judge_urls(table, RULES).collect()
    assert len(rows) == len(urls) + 6
    for r in rows:
        host, path, rule, verdict = plain(urls[5] if r.page_id is None else urls[r.page_id % len(urls)])
        assert (r.host, r.path, r.rule) == (host, path, rule), r
        assert r.verdict == (verdict or "allow")
    assert judge_urls(table.limit(0), RULES).count() == 0


def test_templates_take_over_the_verdicts_of_similar_branches(spark):
    """Made-up hosts: one whose known sections are blocked, one with mixed sections, one that no rule knows."""
    urls = [f"http://a.net/{part}/{i}" for part in ("es", "fr", "de") for i in range(40)]
    urls += [f"http://a.net/docs/guide/{i}.html" for i in range(40)]
    urls += [f"http://b.org/{part}/{i}" for part in ("good", "bad", "new") for i in range(40)]
    urls += [f"http://c.org/{i}" for i in range(40)]
    rules = RULES + [("allow", "b.org", "/good/"), ("block", "b.org", "/bad/")]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    verdicts = {}
    for r in rows:
        verdicts.setdefault((r.host, r.path.split("/")[1] if r.host != "c.org" else ""), set()).add(r.verdict)
    assert verdicts == {
        ("a.net", "es"): {"block"}, ("a.net", "fr"): {"block"}, ("a.net", "de"): {"block"}, ("a.net", "docs"): {"allow"},
        ("b.org", "good"): {"allow"}, ("b.org", "bad"): {"block"}, ("b.org", "new"): {"allow"}, ("c.org", ""): {"allow"},
    }
