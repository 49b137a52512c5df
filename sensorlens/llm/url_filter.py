"""URL filtering with allow/block rules, falling back to link-graph scores for pages that match no rule.

Trust propagates along links from allowed hosts (Gyöngyi, Garcia-Molina and Pedersen, "Combating Web
Spam with TrustRank", 2004). Distrust propagates along reversed links from blocked hosts, since a host
controls its outbound links but not its inbound links.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.columns import evaluate_once
from sensorlens.llm.columns import stash_columns, restore_columns
from sensorlens.llm.staging import stage_checkpoint
from sensorlens.operators.skew import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#\s"'<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches a lowercase host, including its subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"A rule needs a host and the verdict {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(
            self.path
        )


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, and the matching ``rule`` and its ``verdict``, to every row.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or fragment. Both are
    empty if the URL is null or has no ``://``. The longest matching rule takes precedence, with ties broken by rule
    order. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    rule_name = verdict = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        is_match = rule.fits(F.col("host"), F.col("path"))
        rule_name = rule_name.when(is_match, rule.name)
        verdict = verdict.when(is_match, rule.verdict)
    parsed_df = stash_columns(pages, evaluate_once(host=_ascii_lower(host), path=path))
    return restore_columns(
        parsed_df.withColumns({"rule": rule_name, "verdict": verdict}),
        "host",
        "path",
        "rule",
        "verdict",
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract cross-host links from the anchor tags in ``html`` as ``host``, ``target`` and ``n_pages``."""
    targets = F.array_distinct(
        F.transform(
            F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1), _ascii_lower
        )
    )
    return (
        apply_url_rules(pages.select("url", "html"), [])
        .select("host", F.explode_outer(targets).alias("target"))
        .filter((F.col("host") != "") & (F.col("host") != F.col("target")))
        .groupBy("host", "target")
        .agg(F.count("*").alias("n_pages"))
    )


def propagate_trust(
    seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Run personalised PageRank from the seeds, for ``trust`` along links and ``distrust`` along reversed links.

    Returns both scores for each ``host`` that is a seed or is reached from one. A score is
    ``seed + damping * inflow``, where a host splits its score across its links weighted by ``n_pages``. This is
    PageRank scaled by a constant, which makes thresholds independent of graph size.

    Iteration stops once all remaining iterations could add at most ``tolerance``, summed over all hosts. This bounds
    the per-host error even when many small contributions later converge on one host.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("Need 0 <= damping < 1 and a positive tolerance")
    both_directions = F.stack(
        F.lit(2), F.lit(True), "host", "target", F.lit(False), "target", "host"
    )
    edges = stage_checkpoint(
        links.select("n_pages", both_directions.alias("trusting", "host", "receiver"))
    )
    out_weights = edges.groupBy("trusting", "host").agg(F.sum("n_pages").alias("total"))
    edge_weight = (damping * F.col("n_pages") / F.col("total")).alias("share")
    edges = stage_checkpoint(
        join_lookup(edges, out_weights, ["trusting", "host"]).select(
            "trusting", "host", "receiver", edge_weight
        )
    )

    seed_scores = F.stack(
        F.lit(2), F.lit(True), "trust", F.lit(False), "distrust"
    ).alias("trusting", "score")
    score_deltas = [
        stage_checkpoint(seeds.select("host", seed_scores).filter(F.col("score") > 0))
    ]
    # Each iteration propagates at most ``damping`` times the previous delta, so a geometric series bounds the residual.
    residual_bound = F.coalesce(F.sum("score"), F.lit(0.0)) * (damping / (1 - damping))
    while score_deltas[-1].agg(residual_bound).first()[0] > tolerance:
        contributions = edges.join(score_deltas[-1], ["trusting", "host"]).groupBy(
            "trusting", F.col("receiver").alias("host")
        )
        score_deltas.append(
            stage_checkpoint(
                contributions.agg(F.sum(F.col("score") * F.col("share")).alias("score"))
            )
        )
    is_trust = F.col("trusting")
    score = F.col("score")
    return (
        reduce(DataFrame.unionByName, score_deltas)
        .groupBy("host")
        .agg(
            F.sum(F.when(is_trust, score).otherwise(0.0)).alias("trust"),
            F.sum(F.when(is_trust, 0.0).otherwise(score)).alias("distrust"),
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Run ``apply_url_rules``, add each host's ``trust`` and ``distrust``, and assign a ``verdict`` to every row.

    A host's seed trust is the fraction of its pages that the rules allow, and its seed distrust is the fraction they
    block. A page that matches no rule is blocked if its host's distrust exceeds its trust by more than ``threshold``.
    Unknown hosts and pages without a host are therefore allowed. Null HTML contributes no links, and duplicate rows
    count as separate pages.
    """
    rule_results = apply_url_rules(stash_columns(pages, "url"), rules)
    seeds = rule_results.groupBy("host").agg(
        F.avg(F.col("verdict").eqNullSafe(ALLOW).cast("double")).alias("trust"),
        F.avg(F.col("verdict").eqNullSafe(BLOCK).cast("double")).alias("distrust"),
    )
    scored_df = join_lookup(
        rule_results,
        propagate_trust(seeds, extract_host_links(pages), damping, tolerance),
        ["host"],
        "left",
    )
    scored_df = scored_df.withColumns(
        {name: F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust")}
    )
    fallback_verdict = F.when(
        F.col("distrust") - F.col("trust") > threshold, BLOCK
    ).otherwise(ALLOW)
    classified_df = scored_df.withColumn(
        "verdict", F.coalesce("verdict", fallback_verdict)
    )
    return restore_columns(
        classified_df, "host", "path", "rule", "verdict", "trust", "distrust"
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
