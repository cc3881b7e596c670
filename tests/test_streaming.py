"""Test that streaming jobs match batch results regardless of row order, batching and failures."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerflow.operators.returns.resolution import Evidence
from ledgerflow.plans.task_load import adopt_tasks
from ledgerflow.queries import runs, streams
from ledgerflow.queries.tasks import TASK_REJECTS_SQL
from ledgerflow.sources.files import Folder
from ledgerflow.sources.tables import table_path
from ledgerflow.sources.workbooks import stream_workbook_folder
from ledgerflow.streaming import ledger, returns
from ledgerflow.streaming.arrivals import backfill, read_parquet_stream
from ledgerflow.streaming.sink import run_available_now
from tests import builders
from tests.builders import RUN_TIME, make_transaction
from tests.comparison import (
    QUERIES,
    SQL_STATEMENTS,
    assert_matches_sql,
    collect_sorted_rows,
)


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def feed_with_crashes(spark, awkward_dir, inbox, monkeypatch):
    """Stream a table as three files, crashing just after one commit and just before the next."""
    original_publish = Folder.publish_text

    def crash(*_):
        raise OSError("machine lost")

    def commit_and_crash(*args):
        original_publish(*args)
        crash()

    def stream_table(table_name: str, build_writer) -> None:
        arrow_table = pq.read_table(table_path(awkward_dir, table_name))
        for part, failing_publish in enumerate([commit_and_crash, crash]):
            pq.write_table(arrow_table[part::3], inbox / f"{part}.parquet")
            writer = build_writer(read_parquet_stream(spark, inbox, table_name, 1))
            with monkeypatch.context() as patch:
                patch.setattr(Folder, "publish_text", failing_publish)
                with pytest.raises(StreamingQueryException, match="machine lost"):
                    run_available_now(writer)
        pq.write_table(arrow_table[2::3], inbox / "2.parquet")
        run_available_now(
            build_writer(read_parquet_stream(spark, inbox, table_name, 1))
        )

    return stream_table


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        ("channel_day_totals", streams.STREAM_CHANNEL_DAY_TOTALS_SQL),
        ("user_net_amounts", streams.STREAM_USER_NET_AMOUNTS_SQL),
        ("highest_debits", streams.STREAM_HIGHEST_DEBITS_SQL),
        ("cohort_cells", streams.STREAM_COHORT_ACTIVE_USERS_SQL),
    ],
    ids=["days", "users", "debits", "cohorts"],
)
def test_ledger_aggregates_recover_from_crashes(
    store, awkward_dir, feed_with_crashes, table, expected
):
    maintain_table = getattr(ledger, f"maintain_{table}")
    feed_with_crashes(
        "ledger_txns", lambda transactions_df: maintain_table(transactions_df, store)
    )
    assert store.versions() == [1, 2, 3]
    assert_matches_sql(store.latest().read(table), awkward_dir, expected)


def test_reported_results_stream_recovers_from_crashes(
    store, awkward_dir, feed_with_crashes
):
    adopt_tasks(table_path(awkward_dir, "return_tasks"), store)
    feed_with_crashes(
        "desk_results",
        lambda results_df: returns.commit_reported_results(results_df, store, RUN_TIME),
    )
    expected_sql = f"SELECT * EXCLUDE (updated) FROM ({runs.COMMIT_RESULTS_SQL})"
    columns = (
        "status",
        "refund_id",
        "return_status",
        "refund_amount",
        "processed_at",
        "log_text",
    )
    tasks_df = store.latest().read("tasks").select("source_file", "sheet_row", *columns)
    assert_matches_sql(tasks_df, awkward_dir, expected_sql)


def test_incremental_resolution_recovers_from_crashes(
    spark, store, awkward_dir, feed_with_crashes
):
    adopt_tasks(table_path(awkward_dir, "return_tasks"), store)
    static_evidence = Evidence.read(spark, awkward_dir)

    def build_writer(stream_df):
        return returns.resolve_incrementally(
            replace(static_evidence, observations=stream_df), store, RUN_TIME
        )

    feed_with_crashes("observations", build_writer)
    assert_matches_sql(
        store.latest().read("tasks"), awkward_dir, streams.RESOLVE_INCREMENTALLY_SQL
    )
    assert_matches_sql(store.latest().read("quarantine"), awkward_dir, TASK_REJECTS_SQL)


def test_workbook_ingestion_recovers_from_crashes(store, feed_with_crashes):
    feed_with_crashes(
        "task_workbooks", lambda uploads_df: returns.ingest_workbooks(uploads_df, store)
    )
    assert store.latest().read("file_register").count() == 5
    file_counts_df = store.latest().read("tasks").groupBy("source_file").count()
    assert collect_sorted_rows(file_counts_df) == [("Z.xlsx", 80), ("a.xlsx", 80)]


def test_redelivered_file_is_deduplicated(spark, store, inbox):
    content = builders.make_workbook(
        {"S": builders.make_task_sheet([builders.task(2)])}
    )
    arrow_table = builders.make_arrow_table(
        "task_workbooks", builders.make_file_rows({"a.xlsx": content}) * 2
    )
    for name in ("first", "second"):
        pq.write_table(arrow_table, inbox / f"{name}.parquet")
    run_available_now(
        returns.ingest_workbooks(
            read_parquet_stream(spark, inbox, "task_workbooks", 1), store
        )
    )
    assert collect_sorted_rows(store.latest().read("file_register")) == [
        ("a.xlsx", "loaded", None, 1, 1)
    ]
    assert store.latest().read("tasks").count() == 1


def test_workbooks_added_to_directory_are_ingested(spark, store, inbox):
    content = builders.make_workbook(
        {"S": builders.make_task_sheet([builders.task(2)])}
    )
    for name in ("a.xlsx", "b.xlsx"):
        (inbox / name).write_bytes(content)
        run_available_now(
            returns.ingest_workbooks(stream_workbook_folder(spark, str(inbox)), store)
        )
    assert collect_sorted_rows(store.latest().read("tasks"), "source_file") == [
        ("a.xlsx",),
        ("b.xlsx",),
    ]
    with pytest.raises(RuntimeError, match="a stream maintains"):
        adopt_tasks(str(inbox), store)


def test_late_arriving_debit_reassigns_user_and_removes_empty_cohort(
    spark, store, inbox
):
    for txn_time in ("2024-03-05", "2024-01-20"):
        arrow_table = builders.make_arrow_table(
            "ledger_txns", [make_transaction("t", txn_time, 1, 5)]
        )
        pq.write_table(arrow_table, inbox / f"{txn_time}.parquet")
        run_available_now(
            ledger.maintain_cohort_cells(
                read_parquet_stream(spark, inbox, "ledger_txns"), store
            )
        )
    cohort_cells = collect_sorted_rows(store.latest().read("cohort_cells"))
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    assert cohort_cells == [(january, january, 1), (january, march, 1)]


@pytest.mark.parametrize("files", [1, 9])
def test_backfill_streams_all_rows_in_multiple_micro_batches(store, tmp_path, files):
    table_dir = tmp_path / "ledger_txns.parquet"
    table_dir.mkdir()
    for file_index in range(files):
        rows = [make_transaction("t", None, file_index, 1)] * (90 // files)
        pq.write_table(
            builders.make_arrow_table("ledger_txns", rows),
            table_dir / f"{file_index}.parquet",
        )
    batch_sizes = []
    writer = backfill(store, str(tmp_path), "ledger_txns").writeStream
    writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
    run_available_now(
        writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    )
    assert batch_sizes == [30, 30, 30]


@pytest.mark.parametrize("name", ["stream_user_net_amounts", "stream_resolve_returns"])
def test_interrupted_backfill_resumes_in_same_store(
    spark, store, awkward_dir, monkeypatch, name
):
    original_publish = Folder.publish_text

    def fail_after_first_batch(*args):
        if any(key.startswith("last_batch") for key in store.latest().progress):
            raise OSError("machine lost")
        original_publish(*args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish_text", fail_after_first_batch)
        QUERIES[name](spark, awkward_dir, store.root)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir, store.root), awkward_dir, SQL_STATEMENTS[name]
    )
