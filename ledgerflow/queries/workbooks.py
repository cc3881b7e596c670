"""Queries over XLSX inputs: bank statements and task lists."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.returns.resolution import Evidence
from ledgerflow.plans.ledger_load import LEDGER_SHEET, load_ledger
from ledgerflow.plans.ledger_report import analyse_workbooks
from ledgerflow.plans.returns_run import preview_workbooks, run_returns
from ledgerflow.plans.task_load import export_tasks, file_register, load_tasks
from ledgerflow.queries import _sql
from ledgerflow.queries._inputs import (
    RESULT_COLUMNS,
    RUN_TIME,
    open_store,
    open_task_store,
)
from ledgerflow.scratch import checkpoint_reliably, new_scratch_path
from ledgerflow.sources import workbooks as sheets
from ledgerflow.sources.tables import ROW_KEY, TASK_COLUMNS, read_table


def scan_sheet(
    spark: SparkSession, data_dir: str, sheet_name: str = LEDGER_SHEET
) -> DataFrame:
    """Read the data rows of one sheet from every XLSX statement as unvalidated string cells."""
    workbooks_df = read_table(spark, data_dir, "ledger_workbooks")
    return sheets.data_rows(sheets.scan_sheet(workbooks_df, sheet_name))


def scan_task_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every XLSX task list into task rows without storing them."""
    return sheets.extract_task_rows(
        sheets.scan_sheet(read_table(spark, data_dir, "task_workbooks"))
    )


def ledger_workbook_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the XLSX statements into one typed ledger table, and read it back."""
    workbooks_df = read_table(spark, data_dir, "ledger_workbooks")
    return load_ledger(workbooks_df, open_store(spark, out_dir, "ledger")).read(
        "ledger"
    )


def ledger_workbook_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the XLSX statements and return the quarantined files and rows, each with its reason."""
    workbooks_df = read_table(spark, data_dir, "ledger_workbooks")
    return load_ledger(workbooks_df, open_store(spark, out_dir, "ledger")).read(
        "quarantine"
    )


def ledger_workbook_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the XLSX statements, write the full report, and return its summary results."""
    workbooks_df = read_table(spark, data_dir, "ledger_workbooks")
    return analyse_workbooks(
        workbooks_df, out_dir or new_scratch_path(spark, "analysis")
    )


def task_workbook_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the XLSX task lists as the first task snapshot, and read it back."""
    workbooks_df = read_table(spark, data_dir, "task_workbooks")
    return load_tasks(workbooks_df, open_store(spark, out_dir, "tasks")).read("tasks")


def task_workbook_dry_run(
    spark: SparkSession, data_dir: str, order_id: str | None = None
) -> DataFrame:
    """Preview a returns run directly from the XLSX task lists."""
    workbooks_df = read_table(spark, data_dir, "task_workbooks")
    preview = preview_workbooks(
        workbooks_df, read_table(spark, data_dir, "platforms"), order_id
    )
    return preview.results.select(*ROW_KEY, "success", "return_status")


def task_workbook_live_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the XLSX task lists, resolve the tasks, and return every row of the updated table.

    `success` is null for rows without a result. The run logs its counts.
    """
    store = open_store(spark, out_dir, "tasks")
    load_tasks(read_table(spark, data_dir, "task_workbooks"), store)
    run = run_returns(store, Evidence.read(spark, data_dir), run_time)
    return run.stored.select(
        *ROW_KEY, "order_id", "platform", *RESULT_COLUMNS, "success"
    )


def task_workbook_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Resolve the tasks, export them as XLSX task lists, and return the file register.

    The files are written to the store's `workbooks` table. If `out_dir` already holds loaded task
    lists, those are resolved and exported in full, preserving their headers and extra columns.
    """
    store = open_task_store(spark, data_dir, out_dir)
    run_returns(store, Evidence.read(spark, data_dir), run_time)
    with store.commit() as transaction:
        exported_df = transaction.write("workbooks", export_tasks(transaction))
    return file_register(checkpoint_reliably(sheets.scan_sheet(exported_df))).drop(
        "detail"
    )


TASK_WORKBOOK_EXPORT_SQL = f"""
WITH {_sql.build_outcomes_cte()}, {_sql.FULL_RESULTS_CTE},
files AS (
    SELECT source_file, max(n_cols) > 10 OR bool_or(concat({", ".join(TASK_COLUMNS[10:])}) <> '')
               AS wide,
           count(*) FILTER (concat({", ".join(TASK_COLUMNS)}) <> '') AS filled,
           count(*) FILTER ({_sql.normalize_text("status")} = 'pending') AS pending
    FROM ({_sql.TASKS_WITH_RESULTS_SELECT}) GROUP BY source_file)
SELECT source_file, if(wide, 'loaded', 'narrow') AS file_state, if(wide, filled, 0) AS data_rows,
       if(wide, pending, 0) AS pending_rows
FROM files"""
