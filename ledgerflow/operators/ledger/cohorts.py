"""Monthly cohort analysis. A user's cohort is the calendar month of their first debit.

Months are represented by their first day. Reports are derived from `cells`, the output of
`cohort_active_users`, which has one row per cohort and active month regardless of transaction
volume. They read `cells` more than once, so pass a stored or checkpointed table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import MONEY_TOTAL_TYPE, decimal_lit
from ledgerflow.operators.joins import join_lookup
from ledgerflow.operators.ledger.bookings import (
    transaction_month,
    is_debit,
    filter_not_null,
)
from ledgerflow.operators.ledger.net import net_amount_aggregates, filter_top_percentile
from ledgerflow.scratch import checkpoint_reliably

CELL_KEY = ["cohort_month", "active_month"]


def filter_cohort_debits(txns: DataFrame) -> DataFrame:
    """Return the debits eligible for a cohort: those with a non-null user ID and timestamp."""
    debits = filter_not_null(txns.filter(is_debit()), "user_id", "txn_time")
    return debits.select("txn_id", "txn_time", "user_id", "amount", "channel")


def assign_user_cohorts(txns: DataFrame) -> DataFrame:
    """Return the cohort month of each user with at least one debit."""
    return (
        filter_cohort_debits(txns)
        .groupBy("user_id")
        .agg(F.min(transaction_month()).alias("cohort_month"))
    )


def compute_user_month_activity(txns: DataFrame) -> DataFrame:
    """Count debits per user and month and add the cohort, windowing over one row per month."""
    monthly = (
        filter_cohort_debits(txns)
        .groupBy("user_id", transaction_month().alias("active_month"))
        .count()
    )
    cohort = F.min("active_month").over(Window.partitionBy("user_id"))
    return monthly.select(
        "user_id",
        "active_month",
        cohort.alias("cohort_month"),
        F.col("count").alias("txn_count"),
    )


def attach_cohort(txns: DataFrame) -> DataFrame:
    """Enrich each debit with its transaction month and the user's cohort month."""
    debits = filter_cohort_debits(txns).withColumn("txn_month", transaction_month())
    return join_lookup(
        debits, checkpoint_reliably(assign_user_cohorts(txns)), ["user_id"]
    )


def cohort_transactions(
    txns: DataFrame, cohort_month: date, active_month: date | None = None
) -> DataFrame:
    """Return the debits of one cohort's members, optionally restricted to `active_month`."""
    txn_time = F.col("txn_time")
    # Later transactions cannot affect cohort membership, so the scan can skip them.
    cohorts = assign_user_cohorts(txns.filter(txn_time < _month_start(cohort_month, 1)))
    members = cohorts.filter(
        F.col("cohort_month") == cohort_month.replace(day=1)
    ).select("user_id")
    debits = filter_cohort_debits(txns).filter(txn_time >= _month_start(cohort_month))
    if active_month:
        start = _month_start(active_month)
        end = _month_start(active_month, 1)
        debits = debits.filter((txn_time >= start) & (txn_time < end))
    return join_lookup(debits, checkpoint_reliably(members), ["user_id"], "left_semi")


def collect_user_active_months(txns: DataFrame) -> DataFrame:
    """Collect each user's distinct debit `months`. The array size is bounded by the date range."""
    return (
        filter_cohort_debits(txns)
        .groupBy("user_id")
        .agg(F.collect_set(transaction_month()).alias("months"))
    )


def count_cohort_cells(users: DataFrame, months_col: str = "months") -> DataFrame:
    """Count users per cohort and active month, given each user's set of active months."""
    key_cols = F.array_min(months_col).alias("cohort_month"), F.explode(
        months_col
    ).alias("active_month")
    return (
        users.select(*key_cols)
        .groupBy(*CELL_KEY)
        .agg(F.count("*").alias("active_users"))
    )


def cohort_active_users(txns: DataFrame) -> DataFrame:
    """Count active users per cohort and month in a single scan, without a join."""
    return count_cohort_cells(collect_user_active_months(txns))


def cohort_sizes(txns: DataFrame) -> DataFrame:
    """Count the users in each cohort."""
    return (
        assign_user_cohorts(txns)
        .groupBy("cohort_month")
        .agg(F.count("*").alias("users"))
    )


def cohort_sizes_from_cells(cells: DataFrame) -> DataFrame:
    """Derive `cohort_sizes` without another scan, as every user is active in their cohort month."""
    diagonal = cells.filter(F.col("cohort_month") == F.col("active_month"))
    return diagonal.select("cohort_month", F.col("active_users").alias("users"))


def get_cohort_axes(cells: DataFrame) -> DataFrame:
    """Return the months with debits in ascending order, flagging those that start a cohort."""
    starts_cohort = F.bool_or(F.col("cohort_month") == F.col("active_month")).alias(
        "starts_cohort"
    )
    return cells.groupBy("active_month").agg(starts_cohort).orderBy("active_month")


def cohort_heat_cells(cells: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Flag cells as `is_hot` when `active_users` strictly exceeds `threshold` times the maximum."""
    max_active_users = cells.agg(F.max("active_users")).scalar()
    return cells.withColumn(
        "is_hot", F.col("active_users") > decimal_lit(threshold) * max_active_users
    )


def cohort_grid(cells: DataFrame) -> DataFrame:
    """Return a row per cohort and month with debits: 0 if inactive, null before the cohort starts."""
    grid = _group_cells_by_cohort(cells).withColumn("active_month", F.explode("months"))
    return grid.select(
        *CELL_KEY, _active_users_in_month(F.col("active_month")).alias("active_users")
    )


def cohort_matrix(cells: DataFrame) -> DataFrame:
    """Return a row per cohort with parallel arrays of yyyy-MM `months` and `active_users`."""

    def format_month(month: Column) -> Column:
        return F.date_format(month, "yyyy-MM")

    return _group_cells_by_cohort(cells).select(
        format_month(F.col("cohort_month")).alias("cohort_month"),
        F.transform("months", format_month).alias("months"),
        F.transform("months", _active_users_in_month).alias("active_users"),
    )


def pivot_cohort_matrix(matrix: DataFrame) -> DataFrame:
    """Pivot the cohort matrix to wide format for reporting, with one yyyy-MM column per month."""
    first_row = matrix.select("months").first()
    months = first_row.months if first_row else []
    month_cols = [
        F.col("active_users")[index].alias(month) for index, month in enumerate(months)
    ]
    return matrix.select("cohort_month", *month_cols).orderBy("cohort_month")


def compute_cohort_retention(cells: DataFrame) -> DataFrame:
    """Compute each cohort's retention rate by calendar months since its first debit."""
    cohort = F.col("cohort_month")
    month = F.col("active_month")
    grid = _group_cells_by_cohort(cells).withColumn("active_month", F.explode("months"))
    months_since = (
        12 * (F.year(month) - F.year(cohort)) + F.month(month) - F.month(cohort)
    )
    return grid.filter(month >= cohort).select(
        cohort,
        months_since.alias("months_since"),
        _active_users_in_month(cohort).alias("cohort_users"),
        _active_users_in_month(month).alias("active_users"),
        (_active_users_in_month(month) / _active_users_in_month(cohort)).alias(
            "retention"
        ),
    )


def compute_cohort_net_value(txns: DataFrame, cutoff: float = 0.9) -> DataFrame:
    """Compute each cohort's net amount and top-percentile user count in one ledger scan.

    Users without a cohort count toward the percentile ranking but are excluded from the output.
    """
    first_debit_month = F.min(
        F.when(is_debit() & F.isnotnull("user_id"), transaction_month())
    )
    per_user = txns.groupBy("user_id").agg(
        first_debit_month.alias("cohort_month"), *net_amount_aggregates()
    )
    users = checkpoint_reliably(per_user.select("cohort_month", "net_amount"))
    net_threshold = (
        filter_top_percentile(users, cutoff).agg(F.min("net_amount")).scalar()
    )
    return (
        filter_not_null(users, "cohort_month")
        .withColumn("is_top", F.col("net_amount") >= net_threshold)
        .groupBy("cohort_month")
        .agg(
            F.count("*").alias("users"),
            F.count_if("is_top").alias("top_users"),
            F.coalesce(F.sum("net_amount"), F.lit(0))
            .cast(MONEY_TOTAL_TYPE)
            .alias("total_net"),
        )
    )


def _group_cells_by_cohort(cells: DataFrame) -> DataFrame:
    """Return a row per cohort with an `activity` map (month to users) and all debit `months`."""
    all_months = cells.agg(F.array_sort(F.collect_set("active_month"))).scalar()
    activity = F.map_from_entries(
        F.collect_list(F.struct("active_month", "active_users"))
    )
    cohorts = cells.groupBy("cohort_month").agg(activity.alias("activity"))
    return cohorts.withColumn("months", all_months)


def _active_users_in_month(month: Column) -> Column:
    active_users = F.coalesce(F.try_element_at("activity", month), F.lit(0))
    return F.when(month >= F.col("cohort_month"), active_users)


def _month_start(month: date, month_offset: int = 0) -> Column:
    return F.add_months(F.lit(month.replace(day=1)), month_offset).cast("timestamp_ntz")
