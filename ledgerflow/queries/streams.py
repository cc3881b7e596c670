"""Queries that backfill a streaming job from a stored table and return the table it maintains.

When rerun with the same `out_dir`, a stopped query resumes after its last batch and processes any
files added to the source table since then.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.returns.resolution import Evidence
from ledgerflow.queries import _sql
from ledgerflow.queries._inputs import (
    RESULT_COLUMNS,
    RUN_TIME,
    open_store,
    open_task_store,
)
from ledgerflow.sources.snapshots import Snapshot
from ledgerflow.sources.tables import ROW_KEY
from ledgerflow.streaming import ledger, returns
from ledgerflow.streaming.arrivals import backfill
from ledgerflow.streaming.sink import run_available_now


def stream_channel_day_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain daily transaction counts and total amounts per channel."""
    store = open_store(spark, out_dir, "daily-totals")
    run_available_now(
        ledger.maintain_channel_day_totals(
            backfill(store, data_dir, "ledger_txns"), store
        )
    )
    return store.latest().read("channel_day_totals")


STREAM_CHANNEL_DAY_TOTALS_SQL = f"""
SELECT CAST(txn_time AS DATE) AS txn_date, channel, {_sql.TXN_COUNT_AGGREGATES},
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM ledger_txns GROUP BY ALL"""


def stream_user_net_amounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain debit, credit and net totals per user."""
    store = open_store(spark, out_dir, "net-amounts")
    run_available_now(
        ledger.maintain_user_net_amounts(
            backfill(store, data_dir, "ledger_txns"), store
        )
    )
    return store.latest().read("user_net_amounts")


STREAM_USER_NET_AMOUNTS_SQL = f"WITH {_sql.USER_NETS_CTE} SELECT * FROM user_nets"


def stream_cohort_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain active users per cohort cell, including arbitrarily late data."""
    store = open_store(spark, out_dir, "cohorts")
    run_available_now(
        ledger.maintain_cohort_cells(backfill(store, data_dir, "ledger_txns"), store)
    )
    return store.latest().read("cohort_cells")


STREAM_COHORT_ACTIVE_USERS_SQL = f"WITH {_sql.COHORT_CELLS_CTE} SELECT * FROM cells"


def stream_highest_debits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain the top seven distinct debit amounts per channel."""
    store = open_store(spark, out_dir, "highest-debits")
    run_available_now(
        ledger.maintain_highest_debits(backfill(store, data_dir, "ledger_txns"), store)
    )
    return store.latest().read("highest_debits")


STREAM_HIGHEST_DEBITS_SQL = """
SELECT channel, CAST(rank() OVER (PARTITION BY channel ORDER BY amount DESC) AS INTEGER) AS rnk,
       amount, count(*) AS tied_rows
FROM ledger_txns WHERE txn_type = 'DEBIT' AND channel IS NOT NULL AND amount IS NOT NULL
GROUP BY channel, amount QUALIFY rnk <= 7"""


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest XLSX task lists as they are uploaded and return the file register."""
    store = open_store(spark, out_dir, "tasks")
    run_available_now(
        returns.ingest_workbooks(backfill(store, data_dir, "task_workbooks"), store)
    )
    return store.latest().read("file_register").drop("detail")


def stream_commit_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert desk results into the task table as they arrive and return the updated rows."""
    store = open_task_store(spark, data_dir, out_dir)
    results_stream = backfill(store, data_dir, "desk_results")
    run_available_now(returns.commit_reported_results(results_stream, store, run_time))
    snapshot = store.latest()
    updated_df = snapshot.look_up(
        "tasks", snapshot.read("reported_results").select(*ROW_KEY)
    )
    return updated_df.select(*ROW_KEY, *RESULT_COLUMNS)


STREAM_COMMIT_RESULTS_SQL = f"""
WITH {_sql.MERGED_DESK_RESULTS_CTE}
SELECT * EXCLUDE (updated, status_before) FROM merged WHERE updated"""


def _run_resolution_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None, run_time: datetime
) -> Snapshot:
    store = open_task_store(spark, data_dir, out_dir)
    observations_stream = backfill(store, data_dir, "observations")
    evidence = replace(Evidence.read(spark, data_dir), observations=observations_stream)
    run_available_now(returns.resolve_incrementally(evidence, store, run_time))
    return store.latest()


_FIRST_ATTEMPT_RESULTS_CTE = f"""
{_sql.build_outcomes_cte("error_text IS NOT NULL, obs_id")}, {_sql.FULL_RESULTS_CTE}"""


def stream_resolve_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Commit outcomes as observations arrive, using each task's first completed attempt."""
    results_df = _run_resolution_stream(spark, data_dir, out_dir, run_time).read(
        "results"
    )
    return results_df.select(*ROW_KEY, "success", "return_status")


STREAM_RESOLVE_RETURNS_SQL = f"""
WITH {_FIRST_ATTEMPT_RESULTS_CTE}
SELECT source_file, sheet_row, success, return_status FROM full_results"""


def resolve_incrementally(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Process the observation stream and return the full task table with all its columns."""
    return _run_resolution_stream(spark, data_dir, out_dir, run_time).read("tasks")


RESOLVE_INCREMENTALLY_SQL = (
    f"WITH {_FIRST_ATTEMPT_RESULTS_CTE} {_sql.TASKS_WITH_RESULTS_SELECT}"
)
