"""Judges urls by rules, and the urls that no rule covers by how far their host is trusted.

Trust starts at hosts whose pages the rules allow and follows links; distrust
starts at hosts whose pages the rules block and follows links backwards, as who
links to bad hosts is bad itself.  Both are personalised PageRanks over the
graph of hosts, where a host is also linked both ways with the domain above it,
unless that is open to anyone, as ``co.uk`` is.
A host with more than ``ratio`` times as much distrust as trust is blocked.

A url that is null or has no ``://`` has an empty host and path, fits no rule and
is allowed.  Rows are judged one by one: repeated rows give equal rows.  Columns
other than ``page_id``, ``url`` and ``html`` are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.sinks.stage import stage

#: (host and path, verdict); a rule holds for the host and its subdomains.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'>\s]+)"""
#: Domains of countries under which anyone may have a host.
OPEN_DOMAIN = r"^(ac|co|com|edu|gob|gov|gouv|mil|ne|net|nom|or|org)\.[a-z]{2}$"
DAMPING, STEPS, STEPS_A_STAGE = 0.85, 15, 5


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        fit = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct (source, target) pairs of hosts: links in the pages, and each host with the domain above it."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(
        F.transform(F.regexp_extract_all("html", F.lit(LINK), 1), lambda h: F.translate(h, UPPER, LOWER)))).alias("target"))
    above = pages.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("target")).distinct()
    above = above.where(~F.col("target").rlike(OPEN_DOMAIN))
    both = above.union(above.select("target", "source"))
    return links.union(both).where("source != target and source != '' and target != ''").distinct()


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(kind, host, score) after steps of ``DAMPING`` along (kind, source, target, share) from seeds (kind, host, seed)."""
    scores = seeds.withColumnRenamed("seed", "score")
    for step in range(1, STEPS + 1):
        sent = scores.withColumnRenamed("host", "source").join(links, ["kind", "source"]).select(
            "kind", F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
        kept = seeds.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("score"))
        scores = sent.union(kept).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % STEPS_A_STAGE == 0:
            scores = stage(scores, "scores")
    return scores


def judge_pages(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, ratio: float = 1.0) -> DataFrame:
    """Per page: host, path, the rule that fits, the trust and distrust of its host, and the verdict."""
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    judged = split.drop("html").withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    seeds = stage(judged.where("fit is not null").groupBy("host", F.col("fit.verdict").alias("kind")).agg(
        F.count(F.lit(1)).cast("double").alias("pages")), "seeds")
    total = seeds.groupBy("kind").agg(F.sum("pages").alias("all"))  # two rows
    seeds = seeds.join(F.broadcast(total), "kind").select("kind", "host", (F.col("pages") / F.col("all")).alias("seed"))
    links = stage(host_links(split), "links")
    ways = [links.withColumn("kind", F.lit("allow")),
            links.select(F.col("target").alias("source"), F.col("source").alias("target"), F.lit("block").alias("kind"))]
    ways = reduce(DataFrame.unionByName, ways)
    degree = ways.groupBy("kind", "source").agg((1 / F.count(F.lit(1))).alias("share"))
    scores = spread(seeds, stage(ways.join(degree, ["kind", "source"]), "ways"))
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    hosts = scores.groupBy("host").agg(score("allow").alias("trust"), score("block").alias("distrust"))
    trusted = F.when(F.col("distrust") > ratio * F.col("trust"), "block").otherwise("allow")
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce(F.col("fit.verdict"), trusted).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every page's url."""
    return judge_pages(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
