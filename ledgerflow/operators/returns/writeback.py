"""Write return results back to the task table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.cells import folded, null_to_empty
from ledgerflow.operators.bloom import join_few
from ledgerflow.operators.returns.rules import (
    RESULT_TYPES,
    DecisionRule,
    evaluate_rules,
)
from ledgerflow.operators.returns.tasks import (
    DONE,
    MIN_COLUMNS,
    NEEDS_REVIEW,
    filter_non_runnable_tasks,
)
from ledgerflow.sources.tables import ROW_KEY, TASK_COLUMNS

_TASK_COLUMN_COUNT = len(TASK_COLUMNS)


def with_new_status(results: DataFrame) -> DataFrame:
    """Add `new_status`, the task's status after the result, or null if the status is unchanged."""
    needs_review = F.lower("return_status").contains("human review")
    new_status = F.when(F.col("success"), DONE).when(needs_review, NEEDS_REVIEW)
    return results.withColumn("new_status", new_status)


def merge_results_per_task(reported_results: DataFrame) -> DataFrame:
    """Merge each task's results into one row, equivalent to applying them in `result_id` order.

    Each column takes its value from the latest result that sets it. Arrival order and duplicates
    do not affect the output, so the same aggregation works for batch and streaming.
    """
    overwritten_fields = F.struct(
        "success", "return_status", "return_id", "log_message"
    )

    def get_latest_non_null(column: str) -> Column:
        return F.max_by(column, F.when(F.isnotnull(column), F.col("result_id"))).alias(
            column
        )

    per_task = (
        with_new_status(reported_results)
        .groupBy(*ROW_KEY)
        .agg(
            F.max_by(overwritten_fields, "result_id").alias("last"),
            get_latest_non_null("refund_amount"),
            get_latest_non_null("new_status"),
        )
    )
    return per_task.select(*ROW_KEY, "last.*", "refund_amount", "new_status")


def apply_results(
    tasks: DataFrame, results: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the full task table with results applied, plus `success` (null without a result).

    `results` is read more than once and must have `new_status` and at most one row per task. Rows
    without a result are not shuffled. Updated rows are timestamped with `run_time` rather than the
    current time, so retries are idempotent.
    """
    return _update_task_columns(
        join_few(tasks, _pack_result_struct(results, *ROW_KEY), ROW_KEY, "left"),
        run_time,
    )


def get_updated_tasks(
    tasks: DataFrame, results: DataFrame, run_time: datetime
) -> DataFrame:
    """Return only the tasks that have a result, with that result applied."""
    return _update_task_columns(
        tasks.join(_pack_result_struct(results, *ROW_KEY), ROW_KEY), run_time
    ).drop("success")


def apply_rules(
    tasks: DataFrame,
    enriched_tasks: DataFrame,
    rules: Sequence[DecisionRule],
    run_time: datetime,
) -> DataFrame:
    """Like `apply_results`, but with no join. `enriched_tasks` holds runnable tasks and rule inputs."""
    evaluated_tasks = _update_task_columns(
        _pack_result_struct(
            with_new_status(_with_rule_results(enriched_tasks, rules)), "task.*"
        ),
        run_time,
    )
    return evaluated_tasks.unionByName(
        filter_non_runnable_tasks(tasks), allowMissingColumns=True
    )


def get_tasks_updated_by_rules(
    enriched_tasks: DataFrame, rules: Sequence[DecisionRule], run_time: datetime
) -> DataFrame:
    """Like `get_updated_tasks`, but with no join. Expects full task rows with the rule inputs."""
    results = with_new_status(
        _with_rule_results(enriched_tasks, rules).filter("decided")
    )
    return _update_task_columns(_pack_result_struct(results, "task.*"), run_time).drop(
        "success"
    )


def count_status_transitions(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Count tasks by their status before and after the results are applied."""
    status_updates = results.select(
        *ROW_KEY, "new_status", F.lit(True).alias("has_result")
    )
    return (
        tasks.join(status_updates, ROW_KEY, "left")
        .groupBy(
            folded("status").alias("old_status"),
            folded(F.coalesce("new_status", "status")).alias("new_status"),
        )
        .agg(F.count("*").alias("tasks"), F.count("has_result").alias("with_result"))
    )


def _with_rule_results(
    enriched_tasks: DataFrame, rules: Sequence[DecisionRule]
) -> DataFrame:
    """Add the rule result columns, preserving the original row in a `task` struct."""
    return evaluate_rules(
        enriched_tasks.withColumn("task", F.struct(*ROW_KEY, "n_cols", *TASK_COLUMNS)),
        rules,
    )


def _pack_result_struct(results: DataFrame, *passthrough_columns: str) -> DataFrame:
    return results.select(
        *passthrough_columns, F.struct(*RESULT_TYPES, "new_status").alias("result")
    )


def _update_task_columns(tasks: DataFrame, run_time: datetime) -> DataFrame:
    """Update each task's columns from its `result`, if any, then replace `result` with `success`."""
    result, n_cols = F.col("result"), F.col("n_cols")
    new_values = {
        # Extend valid rows to cover the result columns. Short rows lack a platform and keep their width.
        "n_cols": F.when(
            n_cols.between(MIN_COLUMNS, _TASK_COLUMN_COUNT), _TASK_COLUMN_COUNT
        ).otherwise(n_cols),
        "status": F.coalesce(result.new_status, "status"),
        "refund_id": null_to_empty(result.return_id),
        "return_status": result.return_status,
        "refund_amount": F.coalesce(
            result.refund_amount.cast("string"), "refund_amount"
        ),
        "processed_at": F.lit(run_time.isoformat()),
        "log_text": result.log_message,
    }
    updated_columns = {
        name: F.when(result.success.isNotNull(), value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    return tasks.withColumns(updated_columns | {"success": result.success}).drop(
        "result"
    )
