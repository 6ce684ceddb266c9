"""Classify page URLs with explicit rules, falling back to host scores from the link graph.

Trust is a personalised PageRank propagated from trusted hosts along links (Gyongyi et al.,
"Combating Web Spam with TrustRank", 2004). Distrust propagates backwards from blocked hosts,
because a host controls its outbound links to spam but not its inbound links from it (Krishnan and
Raj, "Web Spam Detection with Anti-Trust Rank", 2006).

Distrust is split among the hosts that link to a seed, so it is diluted in a large link farm.
Exposure is not: it averages over a host's link targets, regardless of their in-degree.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    when,
)

from wardline.llm.frames import settled, text_of
from wardline.operators.graphs import build_adjacency_list, personalized_page_rank
from wardline.operators.lookups import lookup_join, with_group_totals

# Hostname keywords that indicate gambling, adult, pharmacy, spam and tracking sites.
BLOCKED_WORDS = (
    "adult",
    "ads",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_MIRROR_PREFIX_PATTERN = r"^(?:www\d*|m|mobile|amp)\.(?=.+\.)"
_WALKS = ("trust", "distrust", "exposure")


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    min_distrust: float = 0.01,
    damping: float = 0.85,
    steps: int = 20,
    listed_hosts: DataFrame | None = None,
) -> DataFrame:
    """Classify `pages` (page_id, url, html) as allowed or blocked.

    Returns (page_id, host, path, rule, verdict) and the host scores.

    The longest matching rule applies, with block rules winning ties. If none matches, a page is
    blocked when its host's `distrust` exceeds its `trust` and either `distrust` or `exposure` is at
    least `min_distrust`. Blocked seeds are hosts with one of `blocked_words` in their name, or with
    most of their pages blocked by rules. Trusted seeds are the remaining hosts with most of their
    pages allowed by rules. `listed_hosts` (host, trusted) adds seeds from curated lists of any
    size, overriding the derived seeds. A host listed as both trusted and blocked is blocked.

    A URL that is null or lacks `://` gets an empty host and path, is excluded from the graph and is
    allowed. Null html has no links. All rows are returned, including duplicates and those with a
    null id; other columns are ignored.
    """
    host, path = (
        regexp_extract(text_of("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    linked_hosts = regexp_extract_all(text_of("html"), lit(_LINKED_HOST_PATTERN), 1)
    parsed_pages = settled(
        pages.select(
            "page_id",
            _ascii_lower(host).alias("host"),
            path.alias("path"),
            array_distinct(transform(linked_hosts, _ascii_lower)).alias("links"),
        ).withColumn("ruling", _match_rule(rules))
    )
    pages_with_host = parsed_pages.filter("host <> ''")
    seeds = _select_seed_hosts(pages_with_host, blocked_words)
    if listed_hosts is not None:
        seeds = _apply_seed_overrides(seeds, listed_hosts)
    scores = score_hosts(
        extract_host_links(pages_with_host), seeds, damping, steps, _WALKS
    )
    scored_pages = lookup_join(parsed_pages.drop("links"), scores, ["host"]).fillna(
        0.0, _WALKS
    )
    meets_threshold = greatest("distrust", "exposure") >= min_distrust
    is_distrusted = meets_threshold & (col("distrust") > col("trust"))
    verdict = coalesce(
        "ruling.verdict", when(is_distrusted, "block").otherwise("allow")
    )
    return scored_pages.select(
        "page_id", "host", "path", "ruling.rule", verdict.alias("verdict"), *_WALKS
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (source, target) host edges from `pages` (host, links).

    A mirror such as `www.` or `m.` and its canonical host are linked in both directions.
    """
    canonical_host = regexp_replace("host", _MIRROR_PREFIX_PATTERN, "")
    mirrors = pages.select("host").distinct().withColumn("site", canonical_host)
    return (
        pages.select(col("host").alias("source"), explode("links").alias("target"))
        .unionByName(
            mirrors.selectExpr("stack(2, host, site, site, host) AS (source, target)")
        )
        .filter("source <> target")
        .distinct()
    )


def score_hosts(
    links: DataFrame,
    seeds: DataFrame,
    damping: float,
    steps: int,
    walks: Sequence[str] = ("trust", "distrust"),
) -> DataFrame:
    """Return (host, *walks) scores for hosts within `steps` hops of `seeds` (host, trusted).

    `walks` may include trust, distrust and exposure. Each seed contributes its own unit of mass,
    so scores do not shrink as the crawl grows. All walks run together, each on its own copy of the
    graph, with edges reversed for every walk except trust.
    """
    walk = explode(lit(list(walks)))
    is_forward = col("walk") == "trust"

    def build_node(forward_col: str, reverse_col: str) -> Column:
        host = when(is_forward, col(forward_col)).otherwise(col(reverse_col))
        return struct("walk", host.alias("host")).alias(forward_col)

    with_out_degree = with_group_totals(
        settled(links), ["source"], {"linked": count("*")}
    )
    edges = with_out_degree.withColumn("walk", walk).select(
        build_node("source", "target"),
        build_node("target", "source"),
        "linked",
        lit(1).alias("weight"),
    )
    restarts = (
        seeds.withColumn("walk", walk)
        .filter(col("trusted") == is_forward)
        .select(struct("walk", "host").alias("node"), lit(1 - damping).alias("score"))
    )
    transition_expr = "weight / if(source.walk = 'exposure', linked, outflow)"
    scores = personalized_page_rank(
        build_adjacency_list(edges, transition_expr), restarts, damping, steps
    )
    return scores.groupBy("node.host").agg(
        *(
            expr(f"sum(if(node.walk = '{name}', score, 0))").alias(name)
            for name in walks
        )
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the highest-priority matching rule, or null."""
    host = concat(lit("."), "host")
    path = col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    match_exprs = [
        when(
            host.endswith(f".{domain}") & path.startswith(prefix),
            struct(lit(domain + prefix).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, domain, prefix in sorted_rules
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _select_seed_hosts(pages: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("ruling.verdict") == verdict) > count("*")

    words = lit(list(blocked_words)).cast("array<string>")
    has_blocked_word = arrays_overlap(split("host", "[^a-z]+"), words)
    hosts = pages.groupBy("host").agg(
        (has_majority("block") | has_blocked_word).alias("blocked"),
        has_majority("allow").alias("allowed"),
    )
    return hosts.filter("blocked OR allowed").select(
        "host", expr("NOT blocked AS trusted")
    )


def _apply_seed_overrides(seeds: DataFrame, listed_hosts: DataFrame) -> DataFrame:
    overrides = (
        listed_hosts.filter("host <> '' AND trusted IS NOT NULL")
        .groupBy(_ascii_lower(col("host")).alias("host"))
        .agg(bool_and("trusted").alias("trusted"))
    )
    return overrides.unionByName(seeds.join(overrides, "host", "left_anti"))
