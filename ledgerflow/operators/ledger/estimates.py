"""Approximate aggregates using mergeable sketches, whose size is independent of the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import MONEY_TYPE, decimal_lit
from ledgerflow.operators.ledger.bookings import (
    transaction_month,
    filter_debits_and_credits,
    filter_not_null,
)
from ledgerflow.operators.ledger.cohorts import filter_cohort_debits
from ledgerflow.operators.ledger.net import user_net_amounts
from ledgerflow.operators.sketches import estimate_quantiles, build_group_sketches
from ledgerflow.scratch import checkpoint_reliably

REPORTED_PERCENTILES = (1, 25, 50, 75, 90, 99)

# A KLL sketch of this size has a normalized rank error below 0.02% with 99% confidence.
KLL_SKETCH_SIZE = 16384
# A HyperLogLog sketch with 2^15 registers has a standard error of 0.6%.
HLL_REGISTER_BITS = 15


def approx_amount_quantiles(
    txns: DataFrame, percentiles: Sequence[int] = REPORTED_PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles separately for debits and credits in a single pass.

    The sketch stores integer cents rather than doubles, so every result is an actual amount from
    the input, with no precision loss for large values.
    """
    cents = (F.col("amount") * 100).cast("bigint")
    sketches = build_group_sketches(
        filter_debits_and_credits(txns),
        ["txn_type"],
        F.kll_sketch_agg_bigint(cents, KLL_SKETCH_SIZE),
        lambda partial_sketches: F.kll_merge_agg_bigint(
            partial_sketches, KLL_SKETCH_SIZE
        ),
    ).withColumnRenamed("rows", "n")
    probabilities = F.lit([percent / 100 for percent in percentiles])
    quantile_map = F.map_from_arrays(
        F.lit(list(percentiles)),
        F.kll_sketch_get_quantile_bigint("sketch", probabilities),
    )
    return sketches.select(
        "txn_type", "n", F.explode(quantile_map).alias("pct", "cents")
    ).select(
        "txn_type",
        "pct",
        "n",
        (F.col("cents") * decimal_lit(0.01)).cast(MONEY_TYPE).alias("amount"),
    )


def approx_active_users(txns: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct paying users per channel.

    The cumulative count merges the monthly sketches, so user IDs are never shuffled.
    """
    user_sketch = F.hll_sketch_agg("user_id", HLL_REGISTER_BITS)
    debits = filter_not_null(filter_cohort_debits(txns), "channel").withColumn(
        "active_month", transaction_month()
    )
    monthly = build_group_sketches(
        debits, ["channel", "active_month"], user_sketch, F.hll_union_agg
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("channel").orderBy("active_month")
    )
    return monthly.select(
        "channel",
        "active_month",
        F.col("rows").alias("debits"),
        F.hll_sketch_estimate("sketch").alias("month_users"),
        F.hll_sketch_estimate(cumulative_sketch).alias("users_to_date"),
    )


def approx_top_percentile_users(txns: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Return users at or above the estimated net amount `quantile` (`cutoff`), including ties."""
    net_amounts = user_net_amounts(txns).select("user_id", "net_amount")
    users = checkpoint_reliably(filter_not_null(net_amounts, "net_amount"))
    net_amount = F.col("net_amount")
    # The estimate is a double, so report the smallest net amount at or above it as the cutoff.
    (estimate,) = estimate_quantiles(
        users, "net_amount", [quantile], KLL_SKETCH_SIZE
    ) or [None]
    top_users = users.filter(net_amount.cast("double") >= estimate)
    return top_users.withColumn("cutoff", top_users.agg(F.min(net_amount)).scalar())
