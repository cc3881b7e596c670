"""Join return tasks to their evidence and apply the decision rules.

`tasks` is always the output of `filter_runnable_tasks`. Line items are resolved independently, so
one failed item never blocks the rest of its order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.cells import folded, null_to_empty, parse_price
from ledgerflow.functions.page_text import SUCCESS_PHRASES
from ledgerflow.operators.bloom import bloom_prefilter
from ledgerflow.operators.joins import fits_broadcast, join_lookup
from ledgerflow.operators.returns import rules
from ledgerflow.operators.returns.pages import (
    get_latest_attempts,
    listed_orders,
    match_orders,
)
from ledgerflow.operators.returns.rules import (
    RESULT_TYPES,
    DecisionRule,
    evaluate_rules,
)
from ledgerflow.operators.returns.tasks import platform_name
from ledgerflow.scratch import checkpoint_reliably
from ledgerflow.sources.tables import ROW_KEY, read_table


@dataclass(frozen=True, eq=False)
class Evidence:
    """The three tables of platform data written by the upstream process that visits the shops."""

    platforms: DataFrame
    order_pages: DataFrame
    observations: DataFrame
    success_phrases: Sequence[str] = SUCCESS_PHRASES

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Evidence":
        table_names = "platforms", "order_pages", "observations"
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    def about_order(self, order_id: str, tasks: DataFrame) -> "Evidence":
        """Return a copy prefiltered to the pages that may match one order and its `tasks`."""
        return Evidence(
            self.platforms,
            self.order_pages.filter(F.col("page_text").contains(order_id)),
            bloom_prefilter(self.observations, tasks.select(*ROW_KEY)),
            self.success_phrases,
        )

    def orders(self) -> DataFrame:
        return listed_orders(self.order_pages)

    def attempts(self) -> DataFrame:
        return get_latest_attempts(self.observations, self.success_phrases)


def route_platforms(tasks: DataFrame, platforms: DataFrame) -> DataFrame:
    """Mark each task as `routed`, or resolve it if its platform is unsupported or unavailable."""
    evaluated = evaluate_rules(
        with_platform_availability(tasks, platforms), rules.routing_rules()
    )
    return evaluated.select(
        *ROW_KEY,
        platform_name().alias("platform"),
        (~F.col("decided")).alias("routed"),
        "return_status",
        "log_message",
    )


def triage_tasks(tasks: DataFrame) -> DataFrame:
    """Resolve tasks from their previous outcome, and mark the rest as `needs_attempt`."""
    needs_attempt = (~F.col("decided")).alias("needs_attempt")
    return evaluate_rules(tasks, rules.triage_rules()).select(
        *ROW_KEY, needs_attempt, *RESULT_TYPES
    )


def classify_outcomes(tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Classify the outcome of each attempted task, using only the attempt rules."""
    return build_task_results(tasks.join(attempts, ROW_KEY), rules.attempt_rules())


def compute_effective_refunds(tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the price, `shown_refund` and `effective_refund` for each attempted task."""
    price = parse_price("amount")
    shown_refund = F.col("attempt.refund_amount")
    return tasks.join(attempts, ROW_KEY).select(
        *ROW_KEY,
        price.alias("amount"),
        shown_refund.alias("shown_refund"),
        rules.effective_refund(shown_refund, price).alias("effective_refund"),
    )


def plan_returns(tasks: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return one dry-run result per task, describing what a live run would do."""
    return build_task_results(
        with_platform_availability(tasks, platforms), rules.preview_rules()
    )


def resolve_tasks(
    tasks: DataFrame, platforms: DataFrame, orders: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Apply all live-run rules. Tasks that need an attempt but have none are omitted."""
    enriched = with_screening_columns(tasks, platforms, orders).join(
        attempts, ROW_KEY, "left"
    )
    return build_task_results(enriched, rules.live_run_rules())


def resolve_returns(tasks: DataFrame, evidence: Evidence) -> DataFrame:
    """Run `resolve_tasks` directly on the captured pages, using each task's latest attempt."""
    orders = checkpoint_reliably(evidence.orders())
    return resolve_tasks(tasks, evidence.platforms, orders, evidence.attempts())


def join_evidence(tasks: DataFrame, evidence: Evidence) -> DataFrame:
    """Add all columns required by the rules, shuffling the full task rows at most once.

    If the orders are too large to broadcast, only the key columns go through the extra shuffle.
    """
    orders = checkpoint_reliably(evidence.orders())
    if fits_broadcast(orders):
        enriched = with_screening_columns(tasks, evidence.platforms, orders)
    else:
        keys = tasks.select(*ROW_KEY, "platform", "order_id")
        flags = with_screening_columns(keys, evidence.platforms, orders).drop(
            "platform", "order_id"
        )
        enriched = tasks.join(flags, ROW_KEY)
    return enriched.join(evidence.attempts(), ROW_KEY, "left")


def with_screening_columns(
    tasks: DataFrame, platforms: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add `available` and `order_found`, which the screening rules require.

    `orders` must be the stored or checkpointed output of `listed_orders`.
    """
    return match_orders(with_platform_availability(tasks, platforms), orders)


def with_platform_availability(tasks: DataFrame, platforms: DataFrame) -> DataFrame:
    """Add the platform's `available` flag, which is null if the platform is not supported."""
    keyed = tasks.withColumn("platform_key", folded("platform"))
    return join_lookup(keyed, platforms, ["platform_key"], "left").drop("platform_key")


def build_task_results(
    tasks: DataFrame, decision_table: Sequence[DecisionRule]
) -> DataFrame:
    """Return the item details and result columns for each task that matches a rule."""
    resolved = evaluate_rules(tasks, decision_table).filter("decided")
    return resolved.select(
        *ROW_KEY,
        platform_name().alias("platform"),
        null_to_empty("order_id").alias("order_id"),
        parse_price("amount").alias("amount"),
        *RESULT_TYPES,
    )
