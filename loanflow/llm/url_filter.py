"""URL verdicts from rules, and for hosts without a rule from trust over the link graph.

Pages that rules allow give their host trust, pages that rules block give it
distrust. Trust spreads along links by personalised PageRank, as good hosts
rarely link to bad ones; distrust spreads against them, as mostly bad hosts link
to bad ones. A rank by itself says more about how many links a host has than
about what they are worth. So each is taken as a share of the rank that reaches
the host when every host is a start, which is between 0 and 1 for hosts of all sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.llm.membership import broadcast_if_small
from loanflow.session import checkpoint_root, scratch_path

# Rules: host (with all subdomains) and beginning of the path.
BLOCK = ("net/", "example.com/de/")
ALLOW = ("example.net/en/", "org/fr/")

DAMPING = 0.85
STEPS = 6  # links that are followed before looking whether the ranks have settled
SETTLED = 0.001  # share by which all ranks together may still grow
THRESHOLD = 0.5

AUTHORITY = r"://([^/?#]*)"
LINKED_HOST = r"""(?i)(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, AUTHORITY, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[str, ...]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, begin = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{begin}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: host, linked, and which share of the host's links to others goes there."""
    links = pages.where("host <> ''").select("host", F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1)).alias("linked"))
    counts = links.select("host", ascii_lower(F.col("linked")).alias("linked")).where("host <> linked").groupBy("host", "linked").agg(F.count("*").alias("links"))
    return _shares(counts, "links", "host")


def _shares(rows: DataFrame, amount: str, *keys: str) -> DataFrame:
    """``rows`` with the column share, an amount's part of the sum over its keys, in its place."""
    whole = rows.groupBy(*keys).agg(F.sum(amount).alias("whole"))
    return rows.join(whole, list(keys)).withColumn("share", F.col(amount) / F.col("whole")).drop(amount, "whole")


def propagated(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """(kind, host, share): which part of the rank that links bring to a host started at judged hosts.

    ``seeds`` (host, trust, distrust) has a row for every host. Personalised
    PageRank spreads ``trust`` along ``links`` and ``distrust`` against them,
    each next to the rank that starts at all hosts alike. Hosts that links bring
    nothing have no row.
    """
    forth = links.select(F.lit("trust").alias("kind"), "host", F.col("linked").alias("next"), F.col("share").alias("part"))
    back = links.select(F.lit("distrust").alias("kind"), F.col("linked").alias("host"), F.col("host").alias("next"), F.col("share").alias("part"))
    moves = _shares(forth.union(back), "part", "kind", "host").checkpoint()
    kinds = F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "judged")
    start = seeds.select("host", kinds).select("kind", "host", "judged", (F.lit(1.0) * (1 - damping)).alias("any"))
    start = start.withColumn("judged", F.col("judged") * (1 - damping)).checkpoint()
    brought, total, before = start.limit(0), 0.0, None
    while before is None or total - before > settled * total:
        for _ in range(STEPS):
            moved = start.union(brought).join(moves, ["kind", "host"])
            sums = [F.sum(damping * F.col("share") * F.col(c)).alias(c) for c in ("judged", "any")]
            brought = moved.groupBy("kind", F.col("next").alias("host")).agg(*sums)
        brought = brought.checkpoint()
        before, total = total, brought.agg(F.sum("any")).first()[0] or 0.0
    return brought.select("kind", "host", (F.col("judged") / F.col("any")).alias("share"))


def judge_pages(pages: DataFrame, block: tuple[str, ...] = BLOCK, allow: tuple[str, ...] = ALLOW, threshold: float = THRESHOLD) -> DataFrame:
    """page_id, host, path, rule and verdict of every page, and its host's distrust.

    The longest fitting rule decides. Without one the page is blocked if its
    host's distrust exceeds its trust by ``threshold``; the column distrust holds
    this difference. Linked hosts without pages here count as judged if a rule
    covers their front page. Pages without a host, and those whose host has no
    links with others, are allowed.
    """
    checkpoint_root(pages.sparkSession)
    rule_of = lambda host, path: matching_rule(host, path, (*block, *allow))
    verdict_of = lambda rule: F.when(rule.isin(*block), "block").when(rule.isNotNull(), "allow")
    url = F.col("url").cast("string")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), "html")
    judged = parts.withColumn("rule", rule_of(F.col("host"), F.col("path"))).withColumn("ruled", verdict_of(F.col("rule")))

    path = scratch_path(pages.sparkSession, "host-links")
    host_links(parts).write.parquet(path)
    links = pages.sparkSession.read.parquet(path)
    linked = links.select("host").union(links.select("linked")).distinct()  # only these can pass anything on
    part = lambda verdict: F.count_if(F.col("ruled") == verdict) / F.count("*")
    own = judged.groupBy("host").agg(part("allow").alias("trust"), part("block").alias("distrust"))
    front = verdict_of(rule_of(F.col("host"), F.lit("/")))
    seed = lambda column, verdict: F.coalesce(F.col(column), (front == verdict).cast("double"), F.lit(0.0)).alias(column)
    seeds = linked.join(own, "host", "left").select("host", seed("trust", "allow"), seed("distrust", "block"))

    signed = F.when(F.col("kind") == "distrust", F.col("share")).otherwise(-F.col("share"))
    hosts = propagated(seeds, links).groupBy("host").agg(F.sum(signed).alias("distrust")).where("distrust <> 0").checkpoint()
    found = judged.drop("html").join(broadcast_if_small(hosts), "host", "left").withColumn("distrust", F.coalesce("distrust", F.lit(0.0)))
    verdict = F.coalesce("ruled", F.when(F.col("distrust") >= threshold, "block").otherwise("allow"))
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "distrust")
