"""Transaction volume and turnover per payment channel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import MONEY_TOTAL_TYPE, divide_round_half_up
from ledgerflow.operators.ledger.bookings import (
    transaction_month,
    filter_ledger,
    is_credit,
    is_debit,
    filter_not_null,
)
from ledgerflow.scratch import checkpoint_reliably

# Payment channels included in the report by default.
MAIN_CHANNELS = ("UPI", "IMPS", "RTGS", "NEFT")


def channel_counts(
    txns: DataFrame, channels: Sequence[str] = MAIN_CHANNELS
) -> DataFrame:
    """Return total, debit and credit counts for the `channels` present, highest total first."""
    counts = (
        filter_ledger(txns, channels=channels)
        .groupBy("channel")
        .agg(*_txn_count_aggregates())
    )
    return _sort_by_txn_count_desc(counts)


def channel_totals(txns: DataFrame) -> DataFrame:
    """Return counts, mean amount and turnover per channel. Debits and credits are not netted."""
    totals = txns.groupBy("channel").agg(
        *_txn_count_aggregates(),
        divide_round_half_up(F.sum("amount"), F.count("amount")).alias("avg_amount"),
        F.sum("amount").alias("total_amount"),
    )
    return _sort_by_txn_count_desc(totals)


def channel_counts_from_totals(
    totals: DataFrame, channels: Sequence[str] = MAIN_CHANNELS
) -> DataFrame:
    """Derive `channel_counts` from the output of `channel_totals`, avoiding another scan."""
    filtered = totals.filter(F.col("channel").isin(list(channels)))
    return _sort_by_txn_count_desc(filtered.drop("avg_amount", "total_amount"))


def channel_day_totals(txns: DataFrame) -> DataFrame:
    """Aggregate counts and turnover by date and channel. Accepts batch or streaming input."""
    by_day = txns.groupBy(F.col("txn_time").cast("date").alias("txn_date"), "channel")
    return by_day.agg(*_txn_count_aggregates(), F.sum("amount").alias("total_amount"))


def compute_channel_month_trend(txns: DataFrame) -> DataFrame:
    """Compute each channel's monthly volume, share of transactions and month-over-month change."""

    def sum_amount_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast(
            MONEY_TOTAL_TYPE
        )

    monthly = checkpoint_reliably(
        filter_not_null(txns, "txn_time")
        .groupBy("channel", transaction_month().alias("txn_month"))
        .agg(
            F.count("*").alias("txns"),
            sum_amount_if(is_debit()).alias("debit_total"),
            sum_amount_if(is_credit()).alias("credit_total"),
        )
    )
    # The broadcast table and each window partition hold at most one row per calendar month.
    month_totals = monthly.groupBy("txn_month").agg(F.sum("txns").alias("month_txns"))
    window = Window.partitionBy("channel").orderBy("txn_month")
    is_consecutive = F.lag("txn_month").over(window) == F.add_months("txn_month", -1)
    prev_month_txns = F.when(is_consecutive, F.lag("txns").over(window)).otherwise(0)
    return monthly.join(F.broadcast(month_totals), "txn_month").select(
        *monthly.columns,
        (F.col("txns") / F.col("month_txns")).alias("txn_share"),
        (F.col("txns") - prev_month_txns).alias("txn_change"),
    )


def _txn_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_transactions"),
        F.count_if(is_debit()).alias("debit_count"),
        F.count_if(is_credit()).alias("credit_count"),
    ]


def _sort_by_txn_count_desc(per_channel: DataFrame) -> DataFrame:
    return per_channel.orderBy(F.desc("total_transactions"), "channel")
