"""Verdicts on page addresses: host and path rules, then trust that travels over links.

An address that a rule fits gets the rule's verdict.  All others are judged by
their host: trust starts at hosts with allowed pages and follows links
(personalised PageRank); distrust starts at hosts with blocked pages and goes
back to the hosts that link to them.  A host that ends with more distrust than
trust is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.text import read_table
from shopflow.session import materialize

#: Share of a host's score that travels on over its links in each round, and the number of rounds.
TRAVELS, ROUNDS = 0.85, 12


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first "://" and the next "/", "?" or "#", A-Z in lower case; "" without "://"."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to "?" or "#"; "" without "://"."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits the host or a domain above it and begins the path."""
    name = verdict = None
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name = F.when(fits, rule.name) if name is None else name.when(fits, rule.name)
        verdict = F.when(fits, rule.verdict) if verdict is None else verdict.when(fits, rule.verdict)
    return (name, verdict) if rules else (F.lit(None).cast("string"), F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target and how many pages have one.

    Absolute and protocol-relative addresses in ``href`` count.  A subdomain
    and the domain right above it belong to one site, so each also links to
    the other.
    """
    address = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""), F.lit(1)))
    linked = pages.filter(F.col("host") != "").select("page_id", "host", address.alias("address"))
    target = host_of(F.when(F.col("address").startswith("//"), F.concat(F.lit("http:"), "address")).otherwise(F.col("address")))
    linked = linked.select("page_id", F.col("host").alias("source"), target.alias("target")).distinct()
    hosts = pages.select("host").distinct()
    above = hosts.select("host", F.regexp_extract("host", r"^[^.]+\.([^.]+\.[^.]+\..+)$", 1).alias("domain")).filter("domain != ''")
    site = above.select(F.col("host").alias("source"), F.col("domain").alias("target")).union(above.select("domain", "host"))
    return (linked.select("source", "target").union(site).filter((F.col("source") != F.col("target")) & (F.col("target") != ""))
                  .groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight")))


def spread(seeds: DataFrame, links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Trust and distrust of every host that a seed reaches: host, trust, distrust.

    ``seeds`` has host, trust and distrust, each adding up to 1.  Both kinds
    travel in one join per round: trust along the links, distrust against them.
    """
    both = links.select("source", "target", "weight", F.lit("trust").alias("kind")).union(
        links.select("target", "source", "weight", F.lit("distrust")))
    total = both.groupBy("source", "kind").agg(F.sum("weight").alias("total"))
    moves = materialize(both.join(total, ["source", "kind"]).select(
        "source", "target", "kind", (TRAVELS * F.col("weight") / F.col("total")).alias("share")))
    start = materialize(seeds.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) as (kind, score)")).filter("score > 0"))
    score = start
    for number in range(1, rounds + 1):
        moved = (score.withColumnRenamed("host", "source").join(moves, ["source", "kind"])
                      .select(F.col("target").alias("host"), "kind", (F.col("score") * F.col("share")).alias("score")))
        kept = start.withColumn("score", F.col("score") * (1 - TRAVELS))
        score = moved.union(kept).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        if number % 4 == 0 or number == rounds:
            score = materialize(score)
    return score.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k)
                                       for k in ("trust", "distrust")])


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Verdict of every page: page_id, host, path, rule, verdict, trust, distrust.

    Takes page_id, url and html.  A url that is null or has no "://" has an
    empty host, fits no rule and no link, and is allowed, as is every host
    that no distrust reaches.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = pages.withColumns({"rule": rule, "ruled": verdict})
    counts = judged.filter("host != ''").groupBy("host").agg(
        F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    counts = materialize(counts)
    allowed, blocked = counts.agg(F.sum("allowed"), F.sum("blocked")).first()
    seeds = counts.select("host", (F.col("allowed") / F.lit(float(allowed or 1))).alias("trust"),
                          (F.col("blocked") / F.lit(float(blocked or 1))).alias("distrust"))
    scores = spread(seeds, host_links(pages))
    by_host = F.when(F.coalesce("distrust", F.lit(0.0)) > F.coalesce("trust", F.lit(0.0)), "block").otherwise("allow")
    return (judged.drop("html").join(scores, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return judge_pages(read_table(spark, data_dir, "pages"))
