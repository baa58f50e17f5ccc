"""URL filters: rules for known hosts and paths, link-graph trust for the rest.

Trust starts at hosts that the rules allow and follows links (personalised
PageRank); distrust starts at hosts that they block and follows links
backwards, to those who link there. A host whose distrust outweighs its trust
is blocked, unless a rule decides.

NULL urls and urls without ``://`` have an empty host and path, which no rule
fits and no link reaches; they are allowed. Links with such an end are left
out. Repeated pages count as often as they occur. Other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.runtime import cut_lineage

DAMPING = 0.7
STEPS = 10  # what is left to spread after them is DAMPING ** STEPS, under 3 %
DISTRUST_LIMIT = 1.0  # a host is blocked when its distrust is more than this many times its trust

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with all its subdomains, below ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(rules: Sequence[Rule], value: str) -> Column:
    """``name`` or ``verdict`` of the longest rule that fits ``host`` and ``path``; NULL if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        out = F.when(fits, F.lit(getattr(rule, value))).otherwise(out)
    return out


def page_links(pages: DataFrame) -> DataFrame:
    """Links of every page: its ``url`` and the ``target`` as written."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']([^"']*)["']"""), 1)
    return pages.select("url", F.explode_outer(targets).alias("target")).filter("target IS NOT NULL")


def host_edges(links: DataFrame) -> DataFrame:
    """Number of links between each two different hosts."""
    hosts = links.select(url_host(F.col("url")).alias("source"), url_host(F.col("target")).alias("target"))
    return hosts.filter("source <> '' AND target <> '' AND source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """``trust`` and ``distrust`` of every host reached from the seeds.

    ``seeds`` holds ``host``, ``kind`` ("trust" or "distrust") and ``seed``,
    whose sum is 1 for each kind. Both kinds spread in the same pass; distrust
    takes each link backwards.
    """
    forward = edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links")
    backward = edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "links")
    flows = forward.union(backward)
    totals = flows.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    flows = cut_lineage(flows.join(totals, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("all_links")).alias("share")), "host-links")
    start = seeds.select("kind", "host", ((1 - damping) * F.col("seed")).alias("score"))
    scores = seeds.select("kind", "host", F.col("seed").alias("score"))
    for _ in range(steps):
        passed = scores.join(flows, ["kind", "host"]).select("kind", F.col("to").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
        scores = cut_lineage(passed.union(start).groupBy("kind", "host").agg(F.sum("score").alias("score")), "host-scores")
    by_kind = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")]
    return scores.groupBy("host").agg(*by_kind)


def judged_pages(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES, limit: float = DISTRUST_LIMIT) -> DataFrame:
    """``verdict`` (allow or block) of every page, the ``rule`` that gave it, and its host's scores."""
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = cut_lineage(parts.select("*", matching_rule(rules, "name").alias("rule"), matching_rule(rules, "verdict").alias("ruled")), "ruled-pages")
    kind = F.when(F.col("ruled") == "allow", "trust").otherwise("distrust").alias("kind")
    counts = ruled.filter("rule IS NOT NULL").groupBy("host", kind).agg(F.count("*").alias("pages"))
    totals = counts.groupBy("kind").agg(F.sum("pages").alias("all_pages"))
    seeds = cut_lineage(counts.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("pages") / F.col("all_pages")).alias("seed")), "seeds")
    scores = spread(host_edges(links), seeds)
    blocked = F.coalesce(F.col("distrust") > limit * F.col("trust"), F.lit(False))
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust"
    )
