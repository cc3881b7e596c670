"""Queries that run the returns job or merge reported outcomes, and return the results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.returns import resolution, summaries, writeback
from ledgerflow.operators.returns.resolution import Evidence
from ledgerflow.operators.returns.rules import RESULT_TYPES, live_run_rules
from ledgerflow.plans import returns_run
from ledgerflow.queries import _sql
from ledgerflow.queries._inputs import (
    BULK_ORDER_ID,
    RESULT_COLUMNS,
    RUN_TIME,
    open_task_store,
    read_runnable_tasks,
    read_tasks,
)
from ledgerflow.sources.tables import ROW_KEY, read_table

_RESULTS_CTE = (
    f"{_sql.build_outcomes_cte()}, results AS (FROM outcomes WHERE outcome IS NOT NULL)"
)


def resolve_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all rules and return the full result for each resolvable pending task."""
    tasks = read_runnable_tasks(spark, data_dir)
    evidence = Evidence.read(spark, data_dir)
    return resolution.resolve_returns(tasks, evidence).select(*ROW_KEY, *RESULT_TYPES)


RESOLVE_RETURNS_SQL = f"WITH {_sql.build_outcomes_cte()}, {_sql.FULL_RESULTS_CTE} SELECT * FROM full_results"


def apply_results(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the full task table with live-run results applied, without writing it."""
    tasks = read_tasks(spark, data_dir)
    evidence = Evidence.read(spark, data_dir)
    joined_df = resolution.join_evidence(read_runnable_tasks(spark, data_dir), evidence)
    return writeback.apply_rules(tasks, joined_df, live_run_rules(), run_time).drop(
        "success"
    )


APPLY_RESULTS_SQL = f"WITH {_sql.build_outcomes_cte()}, {_sql.FULL_RESULTS_CTE} {_sql.TASKS_WITH_RESULTS_SELECT}"


def returns_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, successful and failed task counts for a full run."""
    return summaries.summarize_run(resolve_returns(spark, data_dir))


RETURNS_RUN_SUMMARY_SQL = f"""
WITH {_RESULTS_CTE}
SELECT count(*) AS total, count(*) FILTER (success) AS successful,
       count(*) FILTER (NOT success) AS failed
FROM results"""


def platform_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tasks by platform and outcome for a full run."""
    tasks = read_runnable_tasks(spark, data_dir)
    evidence = Evidence.read(spark, data_dir)
    return summaries.count_platform_outcomes(
        resolution.resolve_returns(tasks, evidence)
    )


PLATFORM_OUTCOME_COUNTS_SQL = f"""
WITH {_RESULTS_CTE}
SELECT lower(shop) AS platform, outcome AS return_status, count(*) AS tasks
FROM results GROUP BY ALL"""


def returns_dry_run(
    spark: SparkSession, data_dir: str, order_id: str | None = None
) -> DataFrame:
    """Preview the action for each pending task without writing anything."""
    platforms = read_table(spark, data_dir, "platforms")
    preview = returns_run.preview_returns(
        read_tasks(spark, data_dir), platforms, order_id
    )
    return preview.results.select(*ROW_KEY, "success", "return_status", "log_message")


RETURNS_DRY_RUN_SQL = f"""
WITH {_sql.RUNNABLE_TASKS_CTE},
sorted AS (
    SELECT *, CASE WHEN lower(shop) NOT IN (SELECT platform_key FROM platforms) THEN 1
                   WHEN contains(earlier, 'cancelled') THEN 2
                   WHEN contains(earlier, 'not yet delivered') THEN 3
                   WHEN contains(earlier, 'support') THEN 4 ELSE 5 END AS kind
    FROM tasks)
SELECT source_file, sheet_row, kind = 2 AS success,
       ['Platform not supported', 'Already Cancelled & Refunded', 'Not yet delivered',
        'Support Needed', 'Simulated — Would initiate return'][kind] AS return_status,
       if(kind > 1, '[DRY RUN] ', '') || [
           'Platform ''' || shop || ''' automation not implemented',
           'Skipped — already cancelled',
           'Cannot return — not yet delivered',
           concat('Needs manual support: ', log_text),
           concat('Would navigate to ', shop, ' and initiate return',
                  if(earlier = '', concat(' for order ', order_id), ''))][kind] AS log_message
FROM sorted"""


def plan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dry-run results for manual review, with each item's platform, order ID and price."""
    platforms = read_table(spark, data_dir, "platforms")
    preview = resolution.plan_returns(read_runnable_tasks(spark, data_dir), platforms)
    return preview.drop("return_id", "refund_amount")


PLAN_RETURNS_SQL = f"""
WITH {_sql.RUNNABLE_TASKS_CTE}
SELECT source_file, sheet_row, shop AS platform, coalesce(order_id, '') AS order_id,
       price AS amount, success, preview.return_status, log_message
FROM tasks JOIN ({RETURNS_DRY_RUN_SQL}) AS preview USING (source_file, sheet_row)"""


def returns_live_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Resolve pending tasks, commit the outcomes and return the resolved rows as stored."""
    store = open_task_store(spark, data_dir, out_dir)
    run = returns_run.run_returns(store, Evidence.read(spark, data_dir), run_time)
    return run.stored.filter("success IS NOT NULL").select(
        *ROW_KEY, "return_status", "status"
    )


RETURNS_LIVE_RUN_SQL = f"""
WITH {_RESULTS_CTE}
SELECT source_file, sheet_row, outcome AS return_status, status_after AS status FROM results"""


def returns_single_order_run(
    spark: SparkSession,
    data_dir: str,
    order_id: str | None = BULK_ORDER_ID,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the job for one order, resolving each line item independently."""
    store = open_task_store(spark, data_dir, out_dir)
    run = returns_run.run_returns(
        store, Evidence.read(spark, data_dir), run_time, order_id
    )
    return run.results.select(*ROW_KEY, "success", "return_status")


RETURNS_SINGLE_ORDER_RUN_SQL = f"""
WITH {_RESULTS_CTE}
SELECT source_file, sheet_row, success, outcome AS return_status
FROM results WHERE order_id = '{BULK_ORDER_ID}'"""


def returns_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    steps: int = 2,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Test recovery by stopping a run halfway and resuming it; return each task's final status."""
    store = open_task_store(spark, data_dir, out_dir)
    evidence = Evidence.read(spark, data_dir)
    returns_run.run_returns_in_steps(
        store, evidence, run_time, steps, stop_after=steps // 2
    )
    returns_run.run_returns_in_steps(store, evidence, run_time, steps)
    return store.latest().read("tasks").select(*ROW_KEY, "status", "return_status")


RETURNS_RESUME_AFTER_STOP_SQL = f"""
WITH {_RESULTS_CTE}
SELECT source_file, sheet_row, coalesce(status_after, t.status) AS status,
       coalesce(outcome, t.return_status) AS return_status
FROM return_tasks t LEFT JOIN results USING (source_file, sheet_row)"""


def returns_rerun_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate retrying failed attempts until none remain, and return outcome counts per run."""
    tasks = read_runnable_tasks(spark, data_dir)
    evidence = Evidence.read(spark, data_dir)
    return summaries.simulate_reruns(tasks, evidence)


RETURNS_RERUN_UNTIL_SETTLED_SQL = f"""
WITH RECURSIVE {_sql.build_outcomes_cte()},
tries AS (
    SELECT source_file, sheet_row, error_text, return_offered,
           row_number() OVER (PARTITION BY source_file, sheet_row ORDER BY obs_id) AS run_no
    FROM read_pages
    SEMI JOIN (FROM outcomes WHERE screened IS NULL) USING (source_file, sheet_row)),
runs AS (
    SELECT * FROM tries WHERE run_no = 1
    UNION ALL
    SELECT t.* FROM runs r JOIN tries t
        ON (t.source_file, t.sheet_row, t.run_no) = (r.source_file, r.sheet_row, r.run_no + 1)
    WHERE r.error_text IS NOT NULL)
SELECT CAST(run_no AS INTEGER) AS run_no, count(*) AS tried, count(error_text) AS failed,
       count(*) FILTER (error_text IS NULL AND return_offered IS NOT TRUE) AS no_offer,
       tried - failed - no_offer AS finished
FROM runs GROUP BY run_no"""


def commit_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge support desk results into a new task snapshot and read it back."""
    store = open_task_store(spark, data_dir, out_dir)
    desk_results = read_table(spark, data_dir, "desk_results")
    merged_df = returns_run.commit_results(store, desk_results, run_time)
    return merged_df.select(*ROW_KEY, "updated", *RESULT_COLUMNS)


COMMIT_RESULTS_SQL = f"""
WITH {_sql.MERGED_DESK_RESULTS_CTE} SELECT * EXCLUDE (status_before) FROM merged"""


def task_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the task status transitions that result from merging support desk results."""
    results = writeback.merge_results_per_task(
        read_table(spark, data_dir, "desk_results")
    )
    return writeback.count_status_transitions(read_tasks(spark, data_dir), results)


TASK_SNAPSHOT_CHANGES_SQL = f"""
WITH {_sql.MERGED_DESK_RESULTS_CTE}
SELECT {_sql.normalize_text("status_before")} AS old_status, {_sql.normalize_text("status")} AS new_status,
       count(*) AS tasks, count(*) FILTER (updated) AS with_result
FROM merged GROUP BY ALL"""


def run_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit record per support desk result: order ID, amount, outcome and message."""
    desk_results = read_table(spark, data_dir, "desk_results")
    return summaries.build_run_detail(read_tasks(spark, data_dir), desk_results)


RUN_DETAIL_SQL = f"""
SELECT DISTINCT result_id, source_file, sheet_row, success, coalesce(order_id, '') AS order_id,
       {_sql.price("amount")} AS amount, d.return_status, nullif(log_message, '') AS message
FROM desk_results d JOIN return_tasks USING (source_file, sheet_row)"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, successful and failed counts for deduplicated support desk results."""
    desk_results = read_table(spark, data_dir, "desk_results")
    return summaries.summarize_run(
        desk_results.select("result_id", "success").distinct()
    )


RUN_SUMMARY_SQL = """
SELECT count(DISTINCT result_id) AS total, count(DISTINCT result_id) FILTER (success) AS successful,
       total - successful AS failed
FROM desk_results"""


def next_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new task status for each support desk result, or null if it sets none."""
    transitions = writeback.with_new_status(read_table(spark, data_dir, "desk_results"))
    return transitions.select("result_id", *ROW_KEY, "new_status").distinct()


NEXT_STATUS_SQL = """
SELECT DISTINCT result_id, source_file, sheet_row,
       CASE WHEN success THEN 'Done' WHEN return_status ILIKE '%human review%' THEN 'Needs Review'
       END AS new_status
FROM desk_results"""
