"""URL filters: rules for hosts and paths, and trust that spreads along links for the hosts without a rule."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtab.llm.staging import staged

#: Verdict, host and path of each rule.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Share of a host's rank that goes on along its links.
DAMPING = 0.85
#: Ranks are final when they change by less than this share of all seeds in a step.
TOLERANCE = 1e-3
#: A host is blocked if its distrust is more than this many times its trust.
THRESHOLD = 1.0
#: The host of an absolute link in HTML.
LINK = r"""(?i)\bhref\s*+=\s*+["']?+\s*+(?:[a-z][a-z0-9+.-]*+:)?+//([^/?#"'\s<>]++)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for null and without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return lower_ascii(part(1)), part(2)


def ruled(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, and the ``rule`` that fits the URL best, with what it says; null without one.

    A rule fits its host and all subdomains where the path starts with the rule's.  The longest rule wins, and of
    equally long ones that with the longer host.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = F.lit(None).cast("string")
    says = F.lit(None).cast("string")
    for verdict, of_host, of_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((F.col("host") == of_host) | F.col("host").endswith("." + of_host)) & F.col("path").startswith(of_path)
        rule, says = F.when(fits, of_host + of_path).otherwise(rule), F.when(fits, verdict).otherwise(says)
    return parts.select("*", rule.alias("rule"), says.alias("ruled"))


def host_links(pages: DataFrame) -> DataFrame:
    """How often pages of one host link to another: ``source``, ``target``, ``n``.  Links within a host don't count."""
    source, _ = url_parts(F.col("url"))
    links = pages.select(source.alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    links = links.withColumn("target", lower_ascii(F.col("target"))).where("source <> '' and source <> target")
    return links.groupBy("source", "target").agg(F.count("*").alias("n"))


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank: ``host`` and ``rank`` of every host that seeds reach along links.

    ``seeds`` has a ``seed`` for each of its hosts.  In each step a host keeps ``1 - damping`` of its seed and passes
    ``damping`` of its rank on, in proportion to the links.  Rank that reaches a host without links ends there.  A step
    joins one row per host with the links and adds up, so popular hosts are added up before they are shuffled.
    """
    out = links.groupBy("source").agg(F.sum("n").alias("all"))
    shares = staged(links.join(out, "source").select("source", "target", (damping * F.col("n") / F.col("all")).alias("share")), "link-shares")
    start = staged(seeds.select("host", ((1 - damping) * F.col("seed")).alias("rank")), "seeds")
    total = start.agg(F.sum("rank")).first()[0] or 0.0
    # The rank is the sum of what arrives after 0, 1, 2, ... links.
    arrived, left = [start], total
    while left > tolerance * total:
        moved = arrived[-1].join(shares, F.col("host") == F.col("source")).groupBy("target").agg(F.sum(F.col("rank") * F.col("share")).alias("rank"))
        arrived.append(staged(moved.withColumnRenamed("target", "host"), "ranks"))
        left = arrived[-1].agg(F.sum("rank")).first()[0] or 0.0
    return staged(reduce(DataFrame.unionByName, arrived).groupBy("host").agg(F.sum("rank").alias("rank")), "ranks")


def blocked_hosts(judged: DataFrame, links: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Hosts that are distrusted more than trusted, with both ranks.

    Of the pages of a host that have a rule, the share allowed is its seed of trust and the share blocked its seed of
    distrust.  Trust spreads along links, since good hosts link to good ones; distrust spreads against them, to the
    hosts that link to bad ones.  Hosts that neither reaches are not blocked.
    """
    seeds = judged.where("ruled is not null").groupBy("host").agg(F.avg(F.expr("int(ruled = 'allow')")).alias("allowed"))
    seeds = staged(seeds, "host-seeds")
    links = staged(links, "host-links")
    trust = spread(seeds.where("allowed > 0").select("host", F.col("allowed").alias("seed")), links)
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "n")
    distrust = spread(seeds.where("allowed < 1").select("host", (1 - F.col("allowed")).alias("seed")), back)
    both = distrust.withColumnRenamed("rank", "distrust").join(trust.withColumnRenamed("rank", "trust"), "host", "left")
    return both.withColumn("trust", F.coalesce("trust", F.lit(0.0))).where(F.col("distrust") > threshold * F.col("trust"))


def judged_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Every page with ``host``, ``path``, ``rule`` and a ``verdict``: that of its rule, else that of its host.

    Pages without a usable URL have no host and are allowed; null HTML has no links; repeated rows stay and count
    each time.
    """
    judged = ruled(pages, rules)
    blocked = staged(blocked_hosts(judged, host_links(pages)), "blocked-hosts").select(F.col("host").alias("blocked"))
    # One row per blocked host: Spark broadcasts the table by its size or deals out large hosts.
    verdict = F.coalesce("ruled", F.when(F.col("blocked").isNull(), "allow").otherwise("block"))
    return judged.join(blocked, F.col("host") == F.col("blocked"), "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
