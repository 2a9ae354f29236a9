"""URL rules and the spread of trust against plain Python versions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixtab.llm import jobs
from mixtab.llm.link_trust import RULES, host_links, judged_pages, spread

PAGES = "page_id long, url string, html string"


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = rest[: min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
    path = rest[len(host) :]
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    return "".join(c.lower() if c.isascii() else c for c in host), path


def rule_of(host, path):
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


def test_rules_and_parts(spark):
    urls = [
        "http://Shop.Example.COM/en/x?q#f", "https://www.example.com/en/", "http://a.www.example.com/en/1", "http://example.com",
        "http://example.com?x=/en/", "http://x.net/es/1", "http://x.net/de/1", "http://notnet/es/", "//x.com/", "mailto:x", "", None,
        "http://É.com/EN/", "http://a.com/b://c.net/fr/", "https://example.com#/en/", "http:///en/", "x\ny://b.com/\n1",
    ]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], PAGES)
    for r in judged_pages(pages).collect():
        host, path = parts(urls[r["page_id"]])
        rule, says = rule_of(host, path)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert says is None or r["verdict"] == says


def test_links_of_pages(spark):
    html = """<a href="https://B.org/x">1</a> <A HREF='//c.org?y'>2</A> <a href=http://b.org>3</a> <a href="/own">4</a>
    <a class="x" href = "http://a.org/">own</a> <a data-href2="http://no.org">5</a> href href=   http:/no"""
    pages = spark.createDataFrame([(1, "http://a.org/1", html), (2, "http://A.org/2", html), (3, None, html), (4, "http://a.org", None)], PAGES)
    assert {tuple(r) for r in host_links(pages).collect()} == {("a.org", "b.org", 4), ("a.org", "c.org", 2)}


def test_spread_solves_the_linear_equations(spark):
    draw = random.Random(3)
    hosts = [f"h{i}" for i in range(40)]
    links = Counter((draw.choice(hosts[:30]), draw.choice(hosts)) for _ in range(150))
    seeds = {h: draw.random() for h in hosts[::7]}
    table = spark.createDataFrame([(*k, n) for k, n in links.items()], "source string, target string, n long")
    got = {r["host"]: r["rank"] for r in spread(spark.createDataFrame(list(seeds.items()), "host string, seed double"), table, 0.5, 1e-8).collect()}
    moves = np.zeros((40, 40))
    for (a, b), n in links.items():
        moves[hosts.index(b), hosts.index(a)] = 0.5 * n / sum(m for (c, _), m in links.items() if c == a)
    want = np.linalg.solve(np.eye(40) - moves, [0.5 * seeds.get(h, 0) for h in hosts])
    assert [got.get(h, 0) for h in hosts] == pytest.approx(list(want), abs=1e-7)


def test_verdicts_follow_links(spark):
    """A host that links to a blocked one is distrusted, and one that an allowed host links to is trusted."""
    link = '<a href="http://{}/">x</a>'
    rows = [
        (1, "http://bad.net/fr/1", None), (2, "http://farm.org/1", link.format("bad.net")), (3, "http://fan.org/", link.format("farm.org")),
        (4, "http://good.com/", link.format("friend.org") + link.format("both.org")), (5, "http://friend.org/", None),
        (6, "http://both.org/", link.format("good.com") + link.format("bad.net") * 2), (7, "http://alone.org/", None),
        (8, "http://bad.net/de/", None), (9, None, link.format("bad.net")), (9, None, None),
    ]
    pages = spark.createDataFrame(rows, PAGES).withColumns({"host": F.lit("h"), "rule": F.lit("r"), "seed": F.lit(1)})
    got = judged_pages(pages).collect()
    assert {r["page_id"] for r in got if r["verdict"] == "block"} == {1, 2, 3, 6, 8}
    assert len(got) == len(rows)


def test_no_pages(spark):
    assert judged_pages(spark.createDataFrame([], PAGES)).count() == 0


def test_pages_of_a_folder(spark, sf001):
    from mixtab.sources.tables import read_table

    urls = {r["page_id"]: r["url"] for r in read_table(spark, sf001, "pages").collect()}
    rows = jobs.judged_urls(spark, sf001).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path = parts(urls[r["page_id"]])
        rule, says = rule_of(host, path)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and r["verdict"] in ((says,) if says else ("allow", "block"))
