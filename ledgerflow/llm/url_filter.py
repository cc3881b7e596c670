"""Allow or block pages by URL rule, falling back to host reputation from the link graph."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import null_to_empty
from ledgerflow.llm.link_graph import (
    extract_host_links,
    extract_host,
    compute_host_reputation,
    normalize_host,
)
from ledgerflow.operators.joins import join_lookup

MAX_DISTRUST = 0.1


class Rule(NamedTuple):
    """Matches URLs on a lowercase host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    max_distrust: float = MAX_DISTRUST,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, `rule`, `verdict` and three host scores.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked when its host's `distrust` exceeds its `trust` and either `distrust` or `exposure`
    exceeds `max_distrust`. See `compute_host_reputation` for `seeds`, which by default is derived
    from the rule verdicts for each host's pages.

    A URL that is null or lacks `://` gets an empty host and path and is allowed. Null HTML has no
    links. Every row gets a verdict, including rows with null or duplicate IDs; duplicate links
    count once. Empty input produces an empty result.
    """
    matched = apply_rules(pages, rules).withColumn("site", normalize_host("host"))
    seeds = _derive_seeds_from_rules(matched) if seeds is None else seeds
    reputation = compute_host_reputation(extract_host_links(pages), seeds)
    score_cols = ["trust", "distrust", "exposure"]
    scored = join_lookup(matched, reputation, ["site"], "left").fillna(0.0, score_cols)
    exceeds_threshold = F.greatest("distrust", "exposure") > max_distrust
    is_suspect = exceeds_threshold & (F.col("distrust") > F.col("trust"))
    verdict = F.coalesce("verdict", F.when(is_suspect, "block").otherwise("allow"))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), *score_cols
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each page's `page_id`, `host` and `path`, with its matching `rule` and `verdict`."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    path = F.regexp_extract(null_to_empty("url"), "://[^/?#]*([^?#]*)", 1)
    parsed = pages.select(
        "page_id", extract_host("url").alias("host"), path.alias("path")
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    best_match = F.coalesce(*map(_match_rule, sorted_rules), no_match)
    return parsed.withColumn("best", best_match).select(*parsed.columns, "best.*")


def _match_rule(rule: Rule) -> Column:
    in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
    outcome = F.struct(
        F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
    )
    return F.when(in_domain & F.col("path").startswith(rule.path), outcome)


def _derive_seeds_from_rules(pages: DataFrame) -> DataFrame:
    """Distrust a host if most pages are blocked; trust it if some are allowed and none blocked."""
    blocked, allowed = (
        F.count_if(F.col("verdict") == verdict) for verdict in ("block", "allow")
    )
    trusted = F.when(2 * blocked > F.count("*"), False).when(
        (allowed > 0) & (blocked == 0), True
    )
    return (
        pages.filter(F.col("site") != "")
        .groupBy("site")
        .agg(trusted.alias("trusted"))
        .dropna()
    )
