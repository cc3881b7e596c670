"""Filter, validate and cast the rows of a task table, whose raw cells are all strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import cells
from ledgerflow.operators.joins import join_lookup
from ledgerflow.operators.ranks import with_row_number
from ledgerflow.scratch import checkpoint_reliably
from ledgerflow.sources.tables import ROW_KEY, TASK_COLUMNS

# Task statuses as written by a run. Manually entered values may differ in case or whitespace.
PENDING = "Pending"
DONE = "Done"
NEEDS_REVIEW = "Needs Review"

# A valid sheet has all columns up to and including platform. Later result columns are optional.
MIN_COLUMNS = TASK_COLUMNS.index("platform") + 1


def has_status(*statuses: str) -> Column:
    """Check whether the task has any of `statuses`, ignoring case and padding. Never null."""
    return cells.folded("status").isin([status.lower() for status in statuses])


def drop_short_rows(tasks: DataFrame, min_columns: int = MIN_COLUMNS) -> DataFrame:
    """Drop rows from sheets with too few columns, by default those with no platform column."""
    return tasks.filter(F.col("n_cols") >= min_columns)


def tasks_for_order(tasks: DataFrame, order_id: str | None) -> DataFrame:
    """Filter tasks by exact match on `order_id`. Return all tasks if it is None or ''."""
    return tasks.filter(F.col("order_id") == order_id) if order_id else tasks


def filter_runnable_tasks(tasks: DataFrame) -> DataFrame:
    """Return the pending rows that `find_rejected_tasks` does not reject, with values unchanged."""
    return tasks.filter(_is_runnable())


def filter_non_runnable_tasks(tasks: DataFrame) -> DataFrame:
    """Return the rows excluded by `filter_runnable_tasks`."""
    return tasks.filter(~_is_runnable().eqNullSafe(True))


def find_rejected_tasks(tasks: DataFrame) -> DataFrame:
    """Find rows that fail validation: 'short_row', or pending with 'bad_amount' or 'bad_count'."""

    def reject(problem: str, value: Column) -> Column:
        return F.struct(
            F.lit(problem).alias("problem"), value.cast("string").alias("bad_value")
        )

    first_problem = (
        F.when(F.col("n_cols") < MIN_COLUMNS, reject("short_row", F.lit(None)))
        .when(~has_status(PENDING), None)
        .when(_is_invalid_number("amount"), reject("bad_amount", F.col("amount")))
        .when(
            _is_invalid_number("num_products"),
            reject("bad_count", F.col("num_products")),
        )
    )
    validated = tasks.select(*ROW_KEY, first_problem.alias("reject"))
    return validated.filter(F.isnotnull("reject")).select(*ROW_KEY, "reject.*")


def coerce_tasks(tasks: DataFrame) -> DataFrame:
    """Cast task columns to their types and fill defaults: '' for text, 0 for price and count.

    Columns missing from the row's sheet are null, as are non-numeric refund amounts.
    """
    typed_columns = {name: cells.null_to_empty(name) for name in TASK_COLUMNS} | {
        "amount": cells.parse_price("amount"),
        "num_products": cells.parse_count("num_products"),
        "status": cells.trim_whitespace(cells.null_to_empty("status")),
        "refund_amount": cells.parse_amount("refund_amount"),
    }
    columns = [
        F.when(F.col("n_cols") >= position, typed_columns[name]).alias(name)
        for position, name in enumerate(TASK_COLUMNS, start=1)
    ]
    return tasks.select(*ROW_KEY, *columns)


def try_cast_amount(df: DataFrame, column: str) -> DataFrame:
    """Cast a string column to a monetary amount, with null for non-numeric values."""
    return df.withColumn(column, cells.parse_amount(column))


def platform_name() -> Column:
    """Return the platform name as spelled in the sheet, with surrounding whitespace trimmed."""
    return cells.trim_whitespace(cells.null_to_empty("platform"))


def count_tasks_by_platform(tasks: DataFrame) -> DataFrame:
    """Count tasks by platform name, treating each spelling as a separate group."""
    return tasks.groupBy(platform_name().alias("platform")).agg(
        F.count("*").alias("tasks")
    )


def task_order(tasks: DataFrame) -> DataFrame:
    """Number platforms by first appearance, and tasks as i of n within each platform."""
    task_keys = tasks.select(*ROW_KEY, platform_name().alias("platform"))
    numbered = with_row_number(task_keys, ROW_KEY, by=["platform"])
    first_tasks = numbered.filter(F.col("position") == 1).select(*task_keys.columns)
    platforms = with_row_number(first_tasks, ROW_KEY).select(
        "platform", F.col("position").alias("platform_position")
    )
    return join_lookup(numbered, checkpoint_reliably(platforms), ["platform"]).select(
        *task_keys.columns,
        "platform_position",
        F.col("position").alias("task_position"),
        F.col("total").alias("platform_tasks"),
    )


def _is_runnable() -> Column:
    has_valid_numbers = ~_is_invalid_number("amount") & ~_is_invalid_number(
        "num_products"
    )
    return (F.col("n_cols") >= MIN_COLUMNS) & has_status(PENDING) & has_valid_numbers


def _is_invalid_number(column: str) -> Column:
    return ~cells.is_empty(column) & ~cells.is_number(column)
