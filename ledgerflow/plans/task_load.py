"""Jobs that load return tasks into a store's `tasks` table and export them from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.concurrency import run_concurrently
from ledgerflow.operators.returns.tasks import MIN_COLUMNS, PENDING, has_status
from ledgerflow.scratch import checkpoint_reliably
from ledgerflow.sources.snapshots import SnapshotTransaction, Snapshot, Store
from ledgerflow.sources.tables import ROW_KEY, SCHEMAS
from ledgerflow.sources.workbook_export import export_task_lists
from ledgerflow.sources.workbooks import (
    scan_sheet,
    extract_file_metadata,
    sheet_extras,
    extract_task_rows,
)

# Key in a snapshot's `progress` that holds the state of an unfinished run.
OPEN_RUN_TABLE = "open_run"
# State tables in which streaming jobs track the tasks they manage.
AWAITING_ATTEMPT_TABLE = "awaiting_attempt"
FILE_REGISTER_TABLE = "file_register"
# Table holding the task lists' headers and extra columns, which are only needed for export.
SHEET_EXTRAS_TABLE = "sheet_extras"


def load_tasks(workbooks: DataFrame, store: Store) -> Snapshot:
    """Load the active sheet of each XLSX task list, preserving all rows and raw cell values.

    This overwrites the store's tasks and discards any unfinished run. Unreadable files are
    recorded in the `unreadable_files` table with the reason.
    """
    scan = checkpoint_reliably(scan_sheet(workbooks))
    unreadable_files = (
        extract_file_metadata(scan).filter(F.isnotnull("problem")).drop("n_cols")
    )
    with store.commit() as transaction:
        _prepare_task_reload(transaction)
        run_concurrently(
            store.spark,
            lambda: transaction.write("tasks", extract_task_rows(scan)),
            lambda: transaction.write(SHEET_EXTRAS_TABLE, sheet_extras(scan)),
            lambda: transaction.write("unreadable_files", unreadable_files),
        )
    return transaction


def adopt_tasks(path: str, store: Store) -> Snapshot:
    """Register a Parquet task table as the store's `tasks`. It is never copied or modified."""
    with store.commit() as transaction:
        _prepare_task_reload(transaction)
        transaction.adopt("tasks", path, SCHEMAS["return_tasks"])
    return transaction


def export_tasks(snapshot: Snapshot) -> DataFrame:
    """Export a snapshot's tasks as workbooks, with their original headers and extra columns."""
    extras = (
        snapshot.read(SHEET_EXTRAS_TABLE)
        if SHEET_EXTRAS_TABLE in snapshot.tables
        else None
    )
    return export_task_lists(snapshot.read("tasks"), extras)


def refresh_awaiting_tasks(
    transaction: SnapshotTransaction, updated_tasks: DataFrame
) -> None:
    """Sync the stream's copies of the already stored `updated_tasks` in the same commit.

    Otherwise, a late-arriving observation would be applied to a stale copy and revert the update.
    """
    if AWAITING_ATTEMPT_TABLE in transaction.tables:
        awaiting_tasks = transaction.look_up(
            AWAITING_ATTEMPT_TABLE, updated_tasks.select(*ROW_KEY)
        )
        transaction.upsert(
            AWAITING_ATTEMPT_TABLE,
            updated_tasks.select(*awaiting_tasks.columns).join(
                awaiting_tasks, ROW_KEY, "semi"
            ),
            ROW_KEY,
        )


def get_file_states(scan: DataFrame) -> DataFrame:
    """Return each task list's `file_state`: 'loaded', 'narrow' or 'unreadable' (with `detail`)."""
    file_state = F.coalesce("problem", _file_state_from_width(F.col("n_cols"))).alias(
        "file_state"
    )
    return extract_file_metadata(scan).select("source_file", file_state, "detail")


def file_register(scan: DataFrame) -> DataFrame:
    """Return the output of `get_file_states` with each file's data and pending row counts."""
    counts = build_file_register(extract_task_rows(scan)).drop("file_state", "detail")
    return get_file_states(scan).join(counts, "source_file", "left").fillna(0)


def build_file_register(tasks: DataFrame) -> DataFrame:
    """Build the `file_register` for the source files present in a task table."""
    has_min_columns = F.col("n_cols") >= MIN_COLUMNS
    return tasks.groupBy("source_file").agg(
        _file_state_from_width(F.max("n_cols")).alias("file_state"),
        F.lit(None).cast("string").alias("detail"),
        F.count_if(has_min_columns).alias("data_rows"),
        F.count_if(has_min_columns & has_status(PENDING)).alias("pending_rows"),
    )


def _file_state_from_width(width: Column) -> Column:
    return F.when(width < MIN_COLUMNS, "narrow").otherwise("loaded")


def _prepare_task_reload(transaction: SnapshotTransaction) -> None:
    """Discard any unfinished run and sheet extras before the tasks are reloaded.

    Raises if a stream manages the tasks, since it cannot reset and would mix old and new tasks.
    """
    if {AWAITING_ATTEMPT_TABLE, FILE_REGISTER_TABLE} & set(transaction.tables):
        raise RuntimeError(
            "a stream maintains this store's tasks; load into a new store"
        )
    transaction.progress.pop(OPEN_RUN_TABLE, None)
    transaction.tables.pop(SHEET_EXTRAS_TABLE, None)
