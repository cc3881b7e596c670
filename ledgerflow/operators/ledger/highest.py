"""Top-N queries on transaction amounts. Use `filter_ledger` first to select the input.

With ties, "n-th highest" can mean either the n-th row or the n-th distinct amount.
Null amounts rank last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ledger.bookings import transaction_month, filter_not_null

_OUTPUT_COLUMNS = ["amount", "user_id", "txn_time", "txn_id"]


def get_nth_highest_row(txns: DataFrame, n: int = 7) -> DataFrame:
    """Return the n-th transaction by descending amount, counting tied rows separately."""
    return _sort_by_amount_desc(txns).offset(n - 1).limit(1)


def get_nth_highest_amount(txns: DataFrame, n: int = 7) -> DataFrame:
    """Return the n-th highest distinct amount as one row, or no rows if there are fewer than n."""
    amounts = txns.select("amount").distinct()
    return amounts.orderBy(F.desc_nulls_last("amount")).offset(n - 1).limit(1)


def get_nth_highest_dense(txns: DataFrame, n: int = 7) -> DataFrame:
    """Return all transactions with the n-th highest distinct amount.

    Large amounts often tie, for example at a channel's limit. A window would move all tied rows
    to one task, so this finds the amount first and filters with a broadcast semi join.
    """
    nth_amount = F.broadcast(get_nth_highest_amount(txns, n).toDF("target"))
    matching_txns = txns.join(
        nth_amount, F.col("amount").eqNullSafe(F.col("target")), "left_semi"
    )
    return matching_txns.select(*_OUTPUT_COLUMNS, F.lit(n).alias("rnk"))


def top_ranked(txns: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k transactions with their dense rank by amount, windowing over only k rows."""
    rank = F.dense_rank().over(Window.orderBy(F.desc_nulls_last("amount")))
    return _sort_by_amount_desc(txns).limit(k).withColumn("rnk", rank)


def get_top_n_amounts(
    amount_counts: DataFrame, by: Sequence[str], n: int = 7
) -> DataFrame:
    """Return each group's top n distinct amounts with their rank (`rnk`) and summed `tied_rows`.

    Spark limits each partition to n amounts per group before the window shuffle, so a large
    group is never collected in one task.
    """
    per_amount = amount_counts.groupBy(*by, "amount").agg(
        F.sum("tied_rows").alias("tied_rows")
    )
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("amount")))
    return per_amount.select(*by, rank.alias("rnk"), "amount", "tied_rows").filter(
        F.col("rnk") <= n
    )


def nth_highest_by_channel_month(txns: DataFrame, n: int = 7) -> DataFrame:
    """Return the n-th highest distinct amount per channel and month, with row counts at and above it."""
    group_cols = ["channel", "txn_month"]
    amount_counts = filter_not_null(txns, "channel", "txn_time", "amount").withColumns(
        {"txn_month": transaction_month(), "tied_rows": F.lit(1)}
    )
    is_nth = F.col("rnk") == n
    row_count = F.col("tied_rows")
    summary = (
        get_top_n_amounts(amount_counts, group_cols, n)
        .groupBy(*group_cols)
        .agg(
            F.min("amount").alias("amount"),
            F.sum(F.when(is_nth, row_count)).alias("tied_rows"),
            F.sum(F.when(is_nth, 0).otherwise(row_count)).alias("higher_rows"),
        )
    )
    return summary.filter(F.isnotnull("tied_rows"))


def _sort_by_amount_desc(txns: DataFrame) -> DataFrame:
    tiebreakers = [F.asc_nulls_last(name) for name in ("txn_id", "txn_time", "user_id")]
    return txns.select(*_OUTPUT_COLUMNS).orderBy(
        F.desc_nulls_last("amount"), *tiebreakers
    )
