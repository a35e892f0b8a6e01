"""Allow or block pages by rules and by what their hosts are linked with.

Rules decide the pages they fit. Trust then starts at hosts with allowed pages
and follows links, as personalised PageRank; distrust starts at hosts with
blocked pages and follows links backwards, to the hosts that point there. Other
pages are blocked when their host is clearly more distrusted than trusted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import attach_groups, stage

Rule = tuple[str, str]  # ("example.net/en/", "allow"): host, then the start of the path

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
FOLLOW = 0.85
STEPS_STORED = 8
MARGIN = 0.001  # by how much of an average blocked host's start distrust has to exceed trust


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule whose host is the url's or a parent of it and whose
    path starts the url's, as a struct (rule, verdict); null when none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        own, slash, rest = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges (source, target, weight) between hosts: one per link in a
    page, and one each way between a host and its parent domain, since whoever
    runs the domain answers for both. Links within a host say nothing."""
    host = ascii_lower(F.regexp_extract("url", URL, 1))
    links = pages.select(
        host.alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target")
    ).select("source", ascii_lower(F.col("target")).alias("target"))
    labels = F.split("source", r"\.")
    # a.b.c has the parent b.c; a domain of two labels has none.
    above = F.sequence(F.lit(1), F.size(labels) - 2)
    domains = (
        pages.select(host.alias("source")).distinct().filter(F.size(labels) > 2)
        .select("source", labels.alias("labels"), F.explode(above).alias("i"))
        .select(
            F.array_join(F.slice("labels", F.col("i"), F.size("labels")), ".").alias("source"),
            F.array_join(F.slice("labels", F.col("i") + 1, F.size("labels")), ".").alias("target"),
        ).distinct()
    )
    return (
        links.unionByName(domains).unionByName(domains.select(F.col("target").alias("source"), F.col("source").alias("target")))
        .filter("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("weight"))
    )


def spread(edges: DataFrame, seeds: DataFrame, least: float) -> DataFrame:
    """Personalised PageRank over several graphs at once: rows (graph, host,
    rank) that sum to at most 1 in each graph. ``edges`` has (graph, source,
    target, weight), and ``seeds`` (graph, host, start) with starts that sum to 1.
    Rank that reaches a host without links ends there.

    Ranks only grow, by ever less, and rounds end when ``STEPS_STORED`` of them
    added less than ``least`` to all ranks together. Later rounds would then
    add less than that too.
    """
    out = edges.groupBy("graph", "source").agg(F.sum("weight").alias("all"))
    shares = stage(edges.join(out, ["graph", "source"]).select(
        "graph", F.col("source").alias("host"), "target", (F.col("weight") / F.col("all") * FOLLOW).alias("share")
    ), "shares")
    restart = stage(seeds.select("graph", "host", (F.col("start") * (1 - FOLLOW)).alias("rank")), "seeds")
    ranks, total = restart, 0.0
    while True:
        for _ in range(STEPS_STORED):
            passed = ranks.join(shares, ["graph", "host"]).select(
                "graph", F.col("target").alias("host"), (F.col("rank") * F.col("share")).alias("rank")
            )
            ranks = passed.unionByName(restart).groupBy("graph", "host").agg(F.sum("rank").alias("rank"))
        ranks = stage(ranks, "ranks")
        before, total = total, ranks.agg(F.sum("rank")).first()[0] or 0.0
        if total - before < least:
            return ranks


def judge_pages(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, host, path,
    rule, verdict, trust and distrust.

    A null url or one without ``://`` has an empty host and path, fits no rule
    and is allowed, as is a host that neither trust nor distrust reaches. Over a
    chain of single links distrust reaches about 30 hosts before it falls below
    the margin. Repeated rows count each time; an empty table gives no rows.
    """
    known = F.coalesce("url", F.lit(""))
    parts = pages.select(
        "page_id", ascii_lower(F.regexp_extract(known, URL, 1)).alias("host"), F.regexp_extract(known, URL, 2).alias("path")
    )
    fitting = fitting_rule(rules, F.col("host"), F.col("path"))
    rows = stage(parts.withColumn("fit", fitting).select("page_id", "host", "path", "fit.rule", "fit.verdict"), "pages")
    hosts = stage(rows.groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("verdict") == "allow").alias("allowed"),
        F.count_if(F.col("verdict") == "block").alias("blocked"),
    ), "hosts")
    edges = stage(host_edges(pages), "host-edges")
    both_ways = edges.withColumn("graph", F.lit("trust")).unionByName(
        edges.select(F.lit("distrust").alias("graph"), F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    )
    named = F.col("host") != ""
    total, allowed, blocked, blocked_hosts = hosts.agg(
        F.sum("pages"), F.sum(F.when(named, F.col("allowed"))), F.sum(F.when(named, F.col("blocked"))),
        F.count_if(named & (F.col("blocked") > 0)),
    ).first()
    starts = F.array(
        F.struct(F.lit("trust").alias("graph"), (F.col("allowed") / F.lit(allowed or 1)).alias("start")),
        F.struct(F.lit("distrust").alias("graph"), (F.col("blocked") / F.lit(blocked or 1)).alias("start")),
    )
    seeds = hosts.filter(named).select("host", F.inline(starts)).filter("start > 0")
    margin = MARGIN / max(blocked_hosts, 1)
    ranks = spread(both_ways, seeds, margin).groupBy("host").agg(*[
        F.sum(F.when(F.col("graph") == graph, F.col("rank"))).alias(graph) for graph in ("trust", "distrust")
    ])
    scored = hosts.select("host", "pages").join(ranks, "host", "left").fillna(0.0, ["trust", "distrust"])
    doubted = F.col("distrust") - F.col("trust") > margin
    return attach_groups(rows, scored, ["host"], "pages", total or 0).select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(doubted, "block").otherwise("allow")).alias("verdict"), "trust", "distrust",
    )
