"""Incrementally maintain the task table from streams of task lists, observations and desk results.

Each micro-batch looks up the affected rows and commits a snapshot that rewrites only those rows.
Without a `run_time`, results are timestamped with the batch's processing time. Each job returns a
writer; see `sink.run_available_now`.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerflow.concurrency import run_concurrently
from ledgerflow.operators.bloom import join_few
from ledgerflow.operators.returns.pages import get_first_completed_attempts
from ledgerflow.operators.returns.resolution import (
    Evidence,
    build_task_results,
    with_screening_columns,
)
from ledgerflow.operators.returns.rules import (
    attempt_rules,
    screening_rules,
    filter_undecided,
)
from ledgerflow.operators.returns.tasks import (
    drop_short_rows,
    filter_runnable_tasks,
    find_rejected_tasks,
)
from ledgerflow.operators.returns.writeback import (
    merge_results_per_task,
    with_new_status,
    get_tasks_updated_by_rules,
    get_updated_tasks,
)
from ledgerflow.plans.task_load import (
    AWAITING_ATTEMPT_TABLE,
    SHEET_EXTRAS_TABLE,
    FILE_REGISTER_TABLE,
    file_register,
    refresh_awaiting_tasks,
    build_file_register,
)
from ledgerflow.scratch import checkpoint_reliably
from ledgerflow.sources.snapshots import SnapshotTransaction, Store
from ledgerflow.sources.tables import ROW_KEY
from ledgerflow.sources.workbooks import (
    UploadFolder,
    decode_sheet,
    sheet_extras,
    repartition_files,
    extract_task_rows,
)
from ledgerflow.streaming.sink import commit_each_batch

_FILE_KEY = ["source_file"]


def ingest_workbooks(
    uploads: DataFrame | UploadFolder, store: Store
) -> DataStreamWriter:
    """Append the rows of uploaded task lists to `tasks`, and record each file in `file_register`.

    Files already ingested, by this stream or an earlier load, are skipped. Files that are
    unreadable or have too few columns are registered as such and add no rows; an unreadable file
    is retried if it is delivered again.
    """
    tables = store.latest().tables
    if "tasks" in tables and FILE_REGISTER_TABLE not in tables:
        with store.commit() as txn:
            txn.upsert(
                FILE_REGISTER_TABLE, build_file_register(txn.read("tasks")), _FILE_KEY
            )
    if isinstance(uploads, DataFrame):
        return commit_each_batch(uploads, store, "workbook_intake", _ingest_files)

    def ingest_with_skipped_files(txn: SnapshotTransaction, batch: DataFrame) -> None:
        _ingest_files(txn, batch.unionByName(uploads.overlooked()))

    # Hidden files never trigger a micro-batch, so ingest them up front.
    if not (skipped_files := uploads.overlooked()).isEmpty():
        with store.commit() as txn:
            _ingest_files(txn, skipped_files)
    return commit_each_batch(
        uploads.stream, store, "workbook_intake", ingest_with_skipped_files
    )


def commit_reported_results(
    reported_results: DataFrame, store: Store, run_time: datetime | None = None
) -> DataStreamWriter:
    """Upsert desk results into `tasks` as they are reported.

    The streaming state holds one merged result per task, so late or duplicate results produce the
    same values as exactly-once, in-order delivery. After a job rewrites the whole task table, the
    next batch clusters it for lookups.
    """

    def apply_results(txn: SnapshotTransaction, batch: DataFrame) -> None:
        results, _ = run_concurrently(
            store.spark,
            lambda: txn.upsert("reported_results", batch, ROW_KEY),
            lambda: txn.cluster("tasks", ROW_KEY),
        )
        tasks = txn.look_up("tasks", results.select(*ROW_KEY))
        updated_tasks = get_updated_tasks(
            tasks, results, _assign_batch_time(txn, run_time)
        )
        refresh_awaiting_tasks(txn, txn.upsert("tasks", updated_tasks, ROW_KEY))

    return commit_each_batch(
        merge_results_per_task(reported_results),
        store,
        "reported_results",
        apply_results,
    )


def resolve_incrementally(
    evidence: Evidence, store: Store, run_time: datetime | None = None
) -> DataStreamWriter:
    """Resolve the store's pending tasks from the `evidence.observations` stream.

    The first run resolves the tasks that need no attempt and saves a copy of the rest in
    `awaiting_attempt`. A task's first completed attempt determines its result. If that attempt
    arrives late, it is applied to the saved row, fully replacing the superseded result. Other jobs
    that change a task also update the saved row, so tasks they complete are not overwritten.
    """
    if AWAITING_ATTEMPT_TABLE not in store.latest().tables:
        with store.commit() as txn:
            _resolve_without_attempts(txn, evidence, _assign_batch_time(txn, run_time))

    def resolve_batch(txn: SnapshotTransaction, batch: DataFrame) -> None:
        attempts = checkpoint_reliably(batch)
        rules = attempt_rules()
        batch_time = _assign_batch_time(txn, run_time)
        awaiting_tasks = filter_runnable_tasks(
            txn.look_up(AWAITING_ATTEMPT_TABLE, attempts.select(*ROW_KEY))
        )
        attempted_tasks = checkpoint_reliably(awaiting_tasks.join(attempts, ROW_KEY))
        run_concurrently(
            store.spark,
            lambda: txn.upsert(
                "results",
                with_new_status(build_task_results(attempted_tasks, rules)),
                ROW_KEY,
            ),
            lambda: txn.upsert(
                "tasks",
                get_tasks_updated_by_rules(attempted_tasks, rules, batch_time),
                ROW_KEY,
            ),
        )

    first_attempts = get_first_completed_attempts(
        evidence.observations, evidence.success_phrases
    )
    return commit_each_batch(first_attempts, store, "return_attempts", resolve_batch)


def _assign_batch_time(txn: SnapshotTransaction, run_time: datetime | None) -> datetime:
    """Return a single timestamp for all rows in the batch and record it in the transaction."""
    batch_time = run_time or datetime.now()
    txn.progress["batch_time"] = batch_time.isoformat()
    return batch_time


def _ingest_files(txn: SnapshotTransaction, files: DataFrame) -> None:
    scan = checkpoint_reliably(
        decode_sheet(_filter_new_files(txn, repartition_files(files)))
    )
    valid_rows = drop_short_rows(scan)
    run_concurrently(
        txn.store.spark,
        lambda: txn.append("tasks", extract_task_rows(valid_rows)),
        lambda: txn.append(SHEET_EXTRAS_TABLE, sheet_extras(valid_rows)),
        lambda: txn.upsert(FILE_REGISTER_TABLE, file_register(scan), _FILE_KEY),
    )


def _filter_new_files(txn: SnapshotTransaction, files: DataFrame) -> DataFrame:
    """Drop already ingested files and deduplicate the rest, comparing file names only."""
    file_names = files.select("source_file", F.lit(False).alias("is_known"))
    if FILE_REGISTER_TABLE in txn.tables:
        registered_files = txn.look_up(FILE_REGISTER_TABLE, files.select("source_file"))
        readable_files = registered_files.filter(F.col("file_state") != "unreadable")
        file_names = file_names.union(readable_files.select("source_file", F.lit(True)))
    aggregations = F.bool_or("is_known").alias("is_known"), F.count("*").alias("copies")
    duplicates = checkpoint_reliably(
        file_names.groupBy("source_file").agg(*aggregations).filter(F.col("copies") > 1)
    )
    if duplicates.isEmpty():
        return files
    new_duplicate_files = join_few(
        files, duplicates.filter(~F.col("is_known")), _FILE_KEY, "left_semi"
    )
    new_unique_files = join_few(files, duplicates, _FILE_KEY, "left_anti")
    return new_unique_files.unionByName(new_duplicate_files.dropDuplicates(_FILE_KEY))


def _resolve_without_attempts(
    txn: SnapshotTransaction, evidence: Evidence, run_time: datetime
) -> None:
    tasks = txn.read("tasks")
    orders = checkpoint_reliably(evidence.orders())
    enriched_tasks = checkpoint_reliably(
        with_screening_columns(filter_runnable_tasks(tasks), evidence.platforms, orders)
    )
    rules = screening_rules()
    run_concurrently(
        txn.store.spark,
        lambda: txn.upsert(
            "tasks",
            get_tasks_updated_by_rules(enriched_tasks, rules, run_time),
            ROW_KEY,
        ),
        lambda: txn.write(
            "results", with_new_status(build_task_results(enriched_tasks, rules))
        ),
        lambda: txn.upsert(
            AWAITING_ATTEMPT_TABLE,
            filter_undecided(enriched_tasks, rules).select(*tasks.columns),
            ROW_KEY,
        ),
        lambda: txn.write("quarantine", find_rejected_tasks(tasks)),
    )
