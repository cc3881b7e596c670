"""Decision tables for resolving return tasks. The first matching rule wins.

    routing    the platform is unsupported, or login failed
    triage     the task's previous outcome determines the result
    listing    the order is missing from the platform's order listing
    attempt    the return attempt determines the result

Each table compiles to one CASE expression per result column, so all tasks are resolved in a single
pass, and Spark can prune unused result columns along with their inputs.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.cells import (
    is_empty,
    null_to_empty,
    empty_to_null,
    parse_amount,
    parse_price,
)
from ledgerflow.functions.numeric import MONEY_TYPE
from ledgerflow.operators.returns.tasks import platform_name

RESULT_TYPES = {
    "success": "boolean",
    "return_status": "string",
    "return_id": "string",
    "refund_amount": MONEY_TYPE,
    "log_message": "string",
}

# Outcome values written to the sheet's return_status column.
UNSUPPORTED = "Platform not supported"
LOGIN_FAILED = "Login failed"
CANCELLED = "Already Cancelled & Refunded"
UNDELIVERED = "Not yet delivered"
SUPPORT_NEEDED = "Support Needed"
ORDER_NOT_FOUND = "Order Not Found"
FAILED = "Failed"
PLACED = "Return Placed"
UNVERIFIED = "Needs human review"
SIMULATED = "Simulated — Would initiate return"


@dataclass(frozen=True, eq=False)
class DecisionRule:
    """A condition on a task's columns and evidence, and the result to assign when it matches."""

    applies: Column
    return_status: str
    log_message: Column | str
    success: bool = False
    return_id: Column | None = None
    refund_amount: Column | None = None


def evaluate_rules(tasks: DataFrame, rules: Sequence[DecisionRule]) -> DataFrame:
    """Set the result columns from the first matching rule. They are null if `decided` is false.

    Overwrites the task's existing `return_status` and `refund_amount` columns.
    """
    match_conditions = [F.col("_rule") == index for index in range(len(rules))]

    def build_result_column(field: str) -> Column:
        case_expr = F.when(F.lit(False), None)
        for is_match, rule in zip(match_conditions, rules):
            if getattr(rule, field) is not None:
                case_expr = case_expr.when(is_match, getattr(rule, field))
        return case_expr.cast(RESULT_TYPES[field])

    results = {field: build_result_column(field) for field in RESULT_TYPES}
    results["decided"] = F.isnotnull("_rule")
    return (
        tasks.withColumn("_rule", _first_matching_rule_index(rules))
        .withColumns(results)
        .drop("_rule")
    )


def filter_undecided(tasks: DataFrame, rules: Sequence[DecisionRule]) -> DataFrame:
    """Return the tasks that match no rule, with their columns unchanged."""
    return tasks.filter(_first_matching_rule_index(rules).isNull())


def routing_rules() -> list[DecisionRule]:
    """Return the platform rules. Requires `available`, which is null for unsupported platforms."""
    available = F.col("available")
    platform = platform_name()
    return [
        DecisionRule(
            available.isNull(),
            UNSUPPORTED,
            _text("Platform '", platform, "' automation not implemented"),
        ),
        DecisionRule(~available, LOGIN_FAILED, _text("Could not login to ", platform)),
    ]


def triage_rules() -> list[DecisionRule]:
    """The earlier outcome is searched as plain text: 'Platform not supported' holds 'support'."""
    previous_status = F.lower("return_status")
    return [
        DecisionRule(
            previous_status.contains("cancelled"),
            CANCELLED,
            _text("Skipped: ", F.col("return_status")),
            success=True,
            return_id=null_to_empty("refund_id"),
            refund_amount=parse_amount("refund_amount"),
        ),
        DecisionRule(
            previous_status.contains("not yet delivered"),
            UNDELIVERED,
            "Order not yet delivered",
        ),
        DecisionRule(
            previous_status.contains("support"),
            SUPPORT_NEEDED,
            F.coalesce(empty_to_null("log_text"), F.lit("Manual support needed")),
        ),
    ]


def screening_rules() -> list[DecisionRule]:
    """Return all rules that apply before an attempt. Requires `available` and `order_found`."""
    message = _text(
        "Could not find order ", null_to_empty("order_id"), " on ", platform_name()
    )
    listing_rule = DecisionRule(~F.col("order_found"), ORDER_NOT_FOUND, message)
    return [*routing_rules(), *triage_rules(), listing_rule]


def attempt_rules() -> list[DecisionRule]:
    """Return the rules that classify a return attempt.

    Requires `attempt`; no rule matches when it is null. Ambiguous outcomes never count as success.
    """
    attempt = F.col("attempt")
    error = attempt.error_text
    return_id = attempt.return_id
    shown_refund = attempt.refund_amount
    return [
        DecisionRule(error.isNotNull(), FAILED, _text("Error: ", error)),
        DecisionRule(
            ~attempt.return_offered,
            SUPPORT_NEEDED,
            "The shop offered no return; the return window may have passed",
        ),
        DecisionRule(
            attempt.looks_successful & ~attempt.amount_unparseable,
            PLACED,
            _text(
                "Return successfully initiated for order ", null_to_empty("order_id")
            ),
            success=True,
            return_id=return_id,
            refund_amount=effective_refund(shown_refund, parse_price("amount")),
        ),
        DecisionRule(
            attempt.isNotNull(),
            UNVERIFIED,
            "The return was submitted, but the page does not confirm it",
            return_id=return_id,
            refund_amount=shown_refund,
        ),
    ]


def live_run_rules() -> list[DecisionRule]:
    """Return the full decision table for a live run."""
    return [*screening_rules(), *attempt_rules()]


def preview_rules() -> list[DecisionRule]:
    """Return the dry-run rules, which do not depend on login status or captured pages."""
    unsupported, _ = routing_rules()
    cancelled, undelivered, support = triage_rules()
    order_suffix = F.when(
        is_empty("return_status"), _text(" for order ", null_to_empty("order_id"))
    )
    message = _text(
        "Would navigate to ",
        platform_name(),
        " and initiate return",
        null_to_empty(order_suffix),
    )
    previews = [
        replace(cancelled, log_message="Skipped — already cancelled"),
        replace(undelivered, log_message="Cannot return — not yet delivered"),
        replace(
            support,
            log_message=_text("Needs manual support: ", null_to_empty("log_text")),
        ),
        DecisionRule(F.lit(True), SIMULATED, message),
    ]
    prefixed = [
        replace(rule, log_message=_text("[DRY RUN] ", rule.log_message))
        for rule in previews
    ]
    return [unsupported, *prefixed]


def effective_refund(shown_refund: Column, price: Column) -> Column:
    """Return the refund shown on the page, falling back to the price paid if null or zero."""
    return F.when(shown_refund != 0, shown_refund).otherwise(price)


def _first_matching_rule_index(rules: Sequence[DecisionRule]) -> Column:
    return F.coalesce(
        *(F.when(rule.applies, index) for index, rule in enumerate(rules))
    )


def _text(*parts: Column | str) -> Column:
    return F.concat(*map(F.lit, parts))
