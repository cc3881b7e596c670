"""Box plot statistics and outlier detection using the interquartile range (IQR).

The fences are Q1 - `iqr_factor` * IQR and Q3 + `iqr_factor` * IQR, and outliers fall strictly
outside them. Fences are exact decimals, so an amount equal to a fence is never misclassified.
"""

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.concurrency import run_concurrently
from ledgerflow.functions.numeric import decimal_lit
from ledgerflow.operators.joins import join_lookup, join_null_safe
from ledgerflow.operators.ledger.bookings import (
    CREDIT,
    DEBIT,
    filter_debits_and_credits,
)
from ledgerflow.operators.ledger.distribution import (
    QUARTILES,
    Distribution,
    count_by_amount,
    quartiles,
)
from ledgerflow.operators.ranks import with_count_below
from ledgerflow.scratch import checkpoint_reliably, written
from ledgerflow.sources.tables import create_small_dataframe

_TRIM_SCHEMA = "txn_type string, round_no int, n bigint, fence_lo double, fence_hi double, removed bigint"


def with_iqr_fences(stats: DataFrame, iqr_factor: float = 1.5) -> DataFrame:
    """Add `fence_lo` and `fence_hi` to a DataFrame of quartiles."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = decimal_lit(iqr_factor) * (q3 - q1)
    return stats.withColumns({"fence_lo": q1 - margin, "fence_hi": q3 + margin})


def box_summary(dist: Distribution, iqr_factor: float = 1.5) -> DataFrame:
    """Return the min, max, quartiles and whiskers (the most extreme amounts within the fences)."""
    with_fences = with_iqr_fences(dist.counts.withColumns(dist.quartiles), iqr_factor)
    amount = F.col("amount")
    min_inlier = F.min(F.when(amount >= F.col("fence_lo"), amount))
    max_inlier = F.max(F.when(amount <= F.col("fence_hi"), amount))
    return with_fences.agg(
        F.min(amount).alias("min_amount"),
        *(F.max(name).cast("double").alias(name) for name in QUARTILES),
        F.max(amount).alias("max_amount"),
        F.least(min_inlier, F.max("q1")).cast("double").alias("whisker_lo"),
        F.greatest(max_inlier, F.max("q3")).cast("double").alias("whisker_hi"),
    )


def box_outliers(dist: Distribution, iqr_factor: float = 1.5) -> DataFrame:
    """Return the rows whose amount is outside the fences, with `side` set to 'low' or 'high'.

    The fences are collected as literals, so the second scan can skip row groups with no outliers.
    """
    fences = with_iqr_fences(dist.as_row(dist.quartiles), iqr_factor).first()
    too_low = dist.amount < fences.fence_lo
    too_high = dist.amount > fences.fence_hi
    side = F.when(too_low, "low").otherwise("high")
    return dist.rows.filter(too_low | too_high).withColumn("side", side)


def compute_grouped_box_stats(
    txns: DataFrame, by: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Compute quartiles and count outliers and their distinct users, using per-group fences."""
    stats = checkpoint_reliably(
        with_iqr_fences(quartiles(count_by_amount(txns, by=by), by), iqr_factor)
    )
    fences = stats.select(*by, "fence_lo", "fence_hi")
    rows = join_lookup(txns.select(*by, "amount", "user_id"), fences, by)
    outliers = rows.filter(
        ~F.col("amount").between(F.col("fence_lo"), F.col("fence_hi"))
    )
    counts = outliers.groupBy(*by).agg(
        F.count("*").alias("outliers"),
        F.count_distinct("user_id").alias("outlier_users"),
    )
    summaries = stats.select(
        *by, "n", *(F.col(name).cast("double") for name in QUARTILES)
    )
    return join_null_safe(summaries, counts, by, "left").fillna(
        0, ["outliers", "outlier_users"]
    )


def trim_outliers_iteratively(txns: DataFrame, iqr_factor: float = 1.5) -> DataFrame:
    """Trim debit and credit outliers separately until none remain, returning one row per pass.

    Trimming only removes values from the ends of the sorted amounts, so they are ranked once.
    Each pass reads only the current min, max and quartiles, plus the amounts that it removes.
    """
    spark, by = txns.sparkSession, ["txn_type"]
    ranked = with_count_below(
        count_by_amount(filter_debits_and_credits(txns), by=by), "amount", by, "copies"
    )
    ranked = ranked.withColumn("up_to", F.col("below") + F.col("copies"))
    ranked = written(ranked.orderBy(*by, "amount"), "ranked-amounts")

    def trim(txn_type: str) -> list[tuple]:
        passes = _iter_trim_passes(
            ranked.filter(F.col("txn_type") == txn_type), Decimal(str(iqr_factor))
        )
        return [
            (txn_type, round_no, *row) for round_no, row in enumerate(passes, start=1)
        ]

    debits, credits = run_concurrently(
        spark, partial(trim, DEBIT), partial(trim, CREDIT)
    )
    return create_small_dataframe(spark, debits + credits, _TRIM_SCHEMA)


def _iter_trim_passes(
    ranked: DataFrame, iqr_factor: Decimal
) -> Iterator[tuple[int, float, float, int]]:
    """Yield each pass's size, fences and removed count. Positions in [start, stop) remain."""
    amount = F.col("amount")
    min_rows = ranked.filter("below = 0").collect()
    start, stop = 0, min_rows[0].total if min_rows else 0
    while size := stop - start:
        positions = [
            start + Decimal(quartile * (size - 1)) / 4 for quartile in (0, 1, 3, 4)
        ]
        min_amount, q1, q3, max_amount = _interpolate(ranked, positions)
        fence_lo = q1 - iqr_factor * (q3 - q1)
        fence_hi = q3 + iqr_factor * (q3 - q1)
        if min_amount < fence_lo or max_amount > fence_hi:
            too_low = (amount >= min_amount) & (amount < fence_lo)
            too_high = (amount > fence_hi) & (amount <= max_amount)
            counts = [
                F.sum(cond.cast("int") * F.col("copies"))
                for cond in (too_low, too_high)
            ]
            low_count, high_count = (
                ranked.filter(too_low | too_high).agg(*counts).first()
            )
            start, stop = start + low_count, stop - high_count
        yield size, float(fence_lo), float(fence_hi), size - (stop - start)
        if stop - start == size:
            return


def _interpolate(ranked: DataFrame, positions: list[Decimal]) -> list[Decimal]:
    """Linearly interpolate the amount at each fractional position from at most two rows."""
    filters = [
        f"below <= {math.ceil(pos)} AND up_to > {math.floor(pos)}" for pos in positions
    ]
    rows = ranked.filter(" OR ".join(filters)).collect()

    def amount_at(position: int) -> Decimal:
        return next(row.amount for row in rows if row.below <= position < row.up_to)

    bounds = [
        (amount_at(math.floor(pos)), amount_at(math.ceil(pos)), pos % 1)
        for pos in positions
    ]
    return [lower + (upper - lower) * fraction for lower, upper, fraction in bounds]
