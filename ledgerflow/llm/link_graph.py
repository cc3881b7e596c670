"""Host trust and distrust scores, computed by personalised PageRank over the host link graph.

Trust propagates from trusted seeds along links, since good sites rarely link to bad ones (Gyongyi
et al., 2004). Distrust propagates from blocked seeds along reversed links, to the hosts that link
to bad sites (Krishnan and Raj, 2006).

A seed's distrust is split among all hosts that link to it, so each host in a large link farm gets
almost none. Exposure is not split: it is the probability that a damped random walk from a host
reaches a blocked seed, regardless of how many other hosts link to that seed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import ascii_lower, null_to_empty
from ledgerflow.operators.joins import SPLITS_PER_TASK, get_shuffle_partitions
from ledgerflow.scratch import checkpoint_reliably

DAMPING_FACTOR = 0.85
TOLERANCE = 1e-3

# Each host is a node in two random walks: forward for trust and reversed for distrust.
_NODE_KEY = ["trusted", "site"]
# Each running total is followed by its delta from the last iteration.
_STATE_VALUE_COLUMNS = ["visits", "moving", "exposure", "rising"]
_NON_RENDERED_HTML_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
)
_LINK_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased text from the first `://` to `/`, `?` or `#`; empty if none."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def normalize_host(host: Column | str) -> Column:
    """Strip the user info, port and trailing dot from a host to get its graph node id."""
    return F.regexp_replace(host, r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct cross-host links (`origin`, `target`) from (`url`, `html`) pages."""
    rendered_html = F.regexp_replace("html", _NON_RENDERED_HTML_PATTERN, " ")
    target_hosts = F.array_distinct(
        F.regexp_extract_all(rendered_html, F.lit(_LINK_HOST_PATTERN))
    )
    links = pages.select(
        normalize_host(extract_host("url")).alias("origin"),
        F.explode(target_hosts).alias("target"),
    )
    links = links.withColumn("target", normalize_host(ascii_lower("target")))
    return links.filter("origin != target AND origin != '' AND target != ''").distinct()


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING_FACTOR,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return checkpointed `trust`, `distrust` and `exposure` for each `site` reachable from a seed.

    `seeds` has columns `site` and `trusted` (boolean). Trust and distrust each sum to their seed
    count, so scores are comparable across graph sizes: 1 is the total mass of one seed. Both walks
    run in the same jobs. They converge when the residual visit mass of each is at most `tolerance`
    in that unit, regardless of the seed count, and no exposure can grow by more than `tolerance`.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be from 0 to below 1, and the tolerance positive"
        )
    seed_nodes = seeds.select(*_NODE_KEY).dropna().distinct()
    one = F.lit(1.0)
    is_blocked = (~F.col("trusted")).cast("double")
    state = checkpoint_reliably(
        seed_nodes.select(*_NODE_KEY, one, one, is_blocked, is_blocked).toDF(
            *_NODE_KEY, *_STATE_VALUE_COLUMNS
        )
    )
    transitions, hubs = _build_transitions(
        links, state.filter(~F.col("trusted")).select("site"), damping
    )
    totals = _collect_state_totals(state)
    seed_counts = {trusted: total.visits for trusted, total in totals.items()}
    residual_factor = damping / (1 - damping)
    while any(
        max(total.moving, total.rising) * residual_factor > tolerance
        for total in totals.values()
    ):
        visit_delta = F.col("moving") * F.col("chance")
        exposure_delta = F.col("rising") * F.col("chance_back")
        frontier = state.filter(F.col("moving") > 0).join(hubs, _NODE_KEY, "left")
        salts = F.explode(F.sequence(F.lit(0), F.coalesce("ways", F.lit(1)) - 1))
        frontier = frontier.withColumn("part", salts).join(
            transitions, [*_NODE_KEY, "part"]
        )
        contributions = frontier.select(
            "trusted", "next", visit_delta, visit_delta, exposure_delta, exposure_delta
        )
        combined = state.withColumns(
            {"moving": F.lit(0.0), "rising": F.lit(0.0)}
        ).union(contributions)
        state = checkpoint_reliably(
            combined.groupBy(*_NODE_KEY).agg(*_sums(*_STATE_VALUE_COLUMNS))
        )
        totals = _collect_state_totals(state)
    transitions.unpersist()

    # A walk that ends, by damping or at a dangling node, restarts at a seed. Restarts only scale
    # the visits, so normalising by their total gives the stationary distribution.
    def normalized_score(trusted: bool) -> Column:
        scale = (
            seed_counts[trusted] / totals[trusted].visits if trusted in totals else 0.0
        )
        return F.sum(
            F.when(F.col("trusted") == trusted, F.col("visits") * scale).otherwise(0.0)
        )

    scores = normalized_score(True).alias("trust"), normalized_score(False).alias(
        "distrust"
    )
    return checkpoint_reliably(state.groupBy("site").agg(*scores, *_sums("exposure")))


def _build_transitions(
    links: DataFrame, blocked_seeds: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return the transition probabilities (`chance`) to `next` and each hub's salt count (`ways`).

    Reversed edges also have `chance_back`, the probability that `next` follows the original link.
    It is zero if `next` is in `blocked_seeds`, whose exposure is fixed at its initial value.

    Transitions are checkpointed, partitioned once and cached, so each iteration shuffles only the
    frontier. A hub is a node with more than one split's share of all edges, which bounds the
    number of hubs.
    """
    forward_edges = checkpoint_reliably(
        links.select(F.lit(True), "origin", "target").toDF(*_NODE_KEY, "next")
    )
    edges = forward_edges.union(forward_edges.select(F.lit(False), "next", "site"))
    num_partitions = get_shuffle_partitions(links)
    num_salts = F.ceil(
        F.count("*") / (1 + edges.count() // (SPLITS_PER_TASK * num_partitions))
    ).alias("ways")
    nodes = checkpoint_reliably(
        edges.groupBy(*_NODE_KEY).agg(
            (damping / F.count("*")).alias("chance"), num_salts
        )
    )
    salt = F.pmod(F.xxhash64("next"), F.col("ways")).alias("part")
    unblocked_origins = nodes.filter("trusted").join(blocked_seeds, "site", "left_anti")
    back_probs = unblocked_origins.select(F.lit(False), "site", "chance").toDF(
        "trusted", "next", "chance_back"
    )
    salted_edges = edges.join(nodes, _NODE_KEY).select(
        *_NODE_KEY, salt, "next", "chance"
    )
    transitions = checkpoint_reliably(
        salted_edges.join(back_probs, ["trusted", "next"], "left").fillna(
            0.0, "chance_back"
        )
    )
    partitioned = transitions.repartition(
        num_partitions, *_NODE_KEY, "part"
    ).sortWithinPartitions(*_NODE_KEY, "part")
    return partitioned.persist(), F.broadcast(
        nodes.filter(F.col("ways") > 1).drop("chance")
    )


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _collect_state_totals(state: DataFrame) -> dict:
    aggregates = *_sums("visits", "moving"), F.max("rising").alias("rising")
    return {
        row.trusted: row for row in state.groupBy("trusted").agg(*aggregates).collect()
    }
