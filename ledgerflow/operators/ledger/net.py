"""Net amount (debits minus credits) per user, and user rankings by net amount.

Functions that take `users` read it several times, so pass a stored or checkpointed table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import (
    MONEY_TOTAL_TYPE,
    decimal_lit,
    divide_round_half_up,
)
from ledgerflow.operators.ledger.bookings import (
    transaction_month,
    is_credit,
    is_debit,
    filter_debits_and_credits,
    filter_not_null,
)
from ledgerflow.operators.ranks import (
    ntile_from_row_number,
    with_count_below,
    with_row_number,
)
from ledgerflow.scratch import checkpoint_reliably


def net_amount_aggregates() -> list[Column]:
    """Return the aggregate expressions for `total_debit`, `total_credit` and `net_amount`.

    Transactions of other types contribute 0, so a total is null only if every transaction in the
    group is of that type and has a null amount.
    """
    total_debit = F.sum(F.when(is_debit(), F.col("amount")).otherwise(0))
    total_credit = F.sum(F.when(is_credit(), F.col("amount")).otherwise(0))
    return [
        total_debit.alias("total_debit"),
        total_credit.alias("total_credit"),
        (total_debit - total_credit).cast(MONEY_TOTAL_TYPE).alias("net_amount"),
    ]


def user_net_amounts(txns: DataFrame) -> DataFrame:
    """Aggregate totals per user for batch or streaming input. Null user IDs form one group."""
    return txns.groupBy("user_id").agg(*net_amount_aggregates())


def net_leaderboard(txns: DataFrame) -> DataFrame:
    """Return each user's totals, sorted by net amount descending."""
    return user_net_amounts(txns).orderBy(*_leaderboard_order())


def top_tile_users(txns: DataFrame, tiles: int = 10) -> DataFrame:
    """Return users in the first NTILE bucket by descending net amount. Ties may be split."""
    top_users = _with_tile(user_net_amounts(txns), tiles).filter(F.col("decile") == 1)
    return top_users.orderBy(*_leaderboard_order())


def summarize_net_tiles(txns: DataFrame, tiles: int = 10) -> DataFrame:
    """Return the user count and the min, max and total net amount for each NTILE bucket."""
    users = user_net_amounts(txns).select("user_id", "net_amount")
    return (
        _with_tile(users, tiles)
        .groupBy("decile")
        .agg(
            F.count("*").alias("users"),
            F.min("net_amount").alias("min_net"),
            F.max("net_amount").alias("max_net"),
            F.sum("net_amount").cast(MONEY_TOTAL_TYPE).alias("total_net"),
        )
    )


def top_percentile_users(users: DataFrame, cutoff: float = 0.9) -> DataFrame:
    """Return users whose percent rank by net amount is at least `cutoff`, highest first.

    Follows SQL's PERCENT_RANK: tied users are included or excluded together, and an input with
    a single user returns no rows.
    """
    percentile_rank = divide_round_half_up(
        100 * F.col("below"), F.col("total") - 1
    ).cast("double")
    top_users = filter_top_percentile(users, cutoff).select(
        *users.columns, percentile_rank.alias("percentile_rank")
    )
    return top_users.orderBy(*_leaderboard_order())


def get_monthly_top_percentile_users(txns: DataFrame, cutoff: float = 0.9) -> DataFrame:
    """Return the top-percentile users for each month, based on that month's net amount."""
    signed_amount = F.when(is_debit(), F.col("amount")).otherwise(-F.col("amount"))
    users = checkpoint_reliably(
        filter_not_null(filter_debits_and_credits(txns), "user_id", "txn_time")
        .groupBy(transaction_month().alias("txn_month"), "user_id")
        .agg(F.sum(signed_amount).alias("net_amount"))
    )
    percent_rank = F.try_divide("below", F.col("total") - 1).alias("standing")
    return filter_top_percentile(users, cutoff, by=["txn_month"]).select(
        *users.columns, percent_rank
    )


def filter_top_percentile(
    users: DataFrame, cutoff: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top-percentile rows, unordered, with `below` and `total` columns."""

    def meets_cutoff(count_below: Column, total: Column) -> Column:
        return (total > 1) & (count_below >= decimal_lit(cutoff) * (total - 1))

    ranked = with_count_below(
        users, "net_amount", by, wanted=lambda _, last, total: meets_cutoff(last, total)
    )
    return ranked.filter(meets_cutoff(F.col("below"), F.col("total")))


def _with_tile(users: DataFrame, tiles: int) -> DataFrame:
    tile = ntile_from_row_number(F.col("position"), F.col("total"), tiles)
    return with_row_number(users, _leaderboard_order()).select(
        *users.columns, tile.alias("decile")
    )


def _leaderboard_order() -> list[Column]:
    """Break ties by user ID, so the order is deterministic and large ties can span partitions."""
    return [F.desc_nulls_last("net_amount"), F.asc_nulls_last("user_id")]
