"""Parse, filter and profile ledger transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import cells
from ledgerflow.functions.numeric import MONEY_TOTAL_TYPE
from ledgerflow.sources.tables import LEDGER_COLUMNS, ROW_KEY

DEBIT = "DEBIT"
CREDIT = "CREDIT"


def is_debit() -> Column:
    return F.col("txn_type") == DEBIT


def is_credit() -> Column:
    return F.col("txn_type") == CREDIT


def transaction_month() -> Column:
    """Return the first day of the transaction's calendar month, independent of time zone."""
    return F.trunc("txn_time", "month")


def normalize_ledger(
    sheet_rows: DataFrame, time_format: str | None = None
) -> DataFrame:
    """Parse the six positional `cells` of each sheet row into named, typed columns.

    For an invalid row, `problem` is 'width', 'blank', 'time', 'user' or 'amount' and all six
    values are null. An individual empty cell is valid. The raw `cells` column is kept for the
    quarantine table. `time_format` is an additional accepted format; see `parse_timestamp`.
    """
    raw_values = {
        name: F.get("cells", index) for index, name in enumerate(LEDGER_COLUMNS)
    }
    parsed = sheet_rows.withColumns(
        {
            "txn_time": cells.parse_timestamp(raw_values["txn_time"], time_format),
            "user_id": cells.parse_account_id(raw_values["user_id"]),
            "amount": cells.parse_amount(raw_values["amount"]),
            **{
                name: cells.empty_to_null(raw_values[name])
                for name in ("channel", "txn_type", "txn_id")
            },
        }
    )

    def is_malformed(name: str) -> Column:
        return F.col(name).isNull() & ~cells.is_empty(
            cells.trim_whitespace(raw_values[name])
        )

    reject_reason = (
        F.when(F.size("cells") != len(LEDGER_COLUMNS), "width")
        .when(F.concat_ws("", "cells") == "", "blank")
        .when(is_malformed("txn_time"), "time")
        .when(is_malformed("user_id"), "user")
        .when(is_malformed("amount"), "amount")
    )
    value_cols = [
        F.when(F.isnull("problem"), F.col(name)).alias(name) for name in LEDGER_COLUMNS
    ]
    return parsed.withColumn("problem", reject_reason).select(
        *ROW_KEY, *value_cols, "problem", "cells"
    )


def filter_ledger(
    txns: DataFrame, txn_type: str | None = None, channels: Sequence[str] | None = None
) -> DataFrame:
    """Filter transactions by exact match on type and channel. None disables that filter."""
    if txn_type is not None:
        txns = txns.filter(F.col("txn_type") == txn_type)
    if channels is not None:
        txns = txns.filter(F.col("channel").isin(list(channels)))
    return txns


def filter_debits_and_credits(txns: DataFrame) -> DataFrame:
    """Return the debits and credits with a non-null amount."""
    return txns.filter(F.col("txn_type").isin(DEBIT, CREDIT) & F.isnotnull("amount"))


def filter_not_null(txns: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in `columns`. Unlike `dropna`, this allows Parquet filter pushdown."""
    for column in columns:
        txns = txns.filter(F.col(column).isNotNull())
    return txns


def ledger_profile(txns: DataFrame) -> DataFrame:
    """Return a single row with the ledger's row count, column count and date range."""
    return txns.agg(
        F.count("*").alias("row_count"),
        F.lit(len(txns.columns)).alias("column_count"),
        F.min("txn_time").cast("date").alias("first_date"),
        F.max("txn_time").cast("date").alias("last_date"),
    )


def get_distinct_users(txns: DataFrame) -> DataFrame:
    """Return the distinct user IDs in ascending order, nulls last."""
    return txns.select("user_id").distinct().orderBy(F.asc_nulls_last("user_id"))


def run_ledger_sql(
    txns: DataFrame, statement: str, args: dict | None = None
) -> DataFrame:
    """Run Spark SQL with `txns` as the `transactions` view. `args` binds `:name` parameters."""
    txns.createOrReplaceTempView("transactions")
    return txns.sparkSession.sql(statement, args)


def find_duplicate_ids(txns: DataFrame) -> DataFrame:
    """Return duplicate transaction IDs and the amount by which exact duplicates inflate turnover.

    Exact duplicates are grouped first, so both steps benefit from map-side partial aggregation.
    """
    versions = txns.groupBy(*LEDGER_COLUMNS).agg(F.count("*").alias("copies"))
    duplicate_amount = F.sum(F.coalesce("amount", F.lit(0)) * (F.col("copies") - 1))
    per_id = versions.groupBy("txn_id").agg(
        F.sum("copies").alias("bookings"),
        F.count("*").alias("versions"),
        duplicate_amount.cast(MONEY_TOTAL_TYPE).alias("repeated_amount"),
        ((F.count_if(is_debit()) > 0) & (F.count_if(is_credit()) > 0)).alias(
            "both_directions"
        ),
    )
    return per_id.filter(F.col("bookings") > 1)
