"""Test jobs that run sequentially on a shared store, and inputs that change between runs."""

import os
import time
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ledgerflow.operators.returns.resolution import Evidence
from ledgerflow.plans.returns_run import (
    commit_results,
    run_returns,
    run_returns_in_steps,
)
from ledgerflow.plans.task_load import load_tasks
from ledgerflow.queries import streams
from ledgerflow.sources.workbooks import stream_workbook_folder, read_workbook_folder
from ledgerflow.streaming import returns
from ledgerflow.streaming.arrivals import read_parquet_stream
from ledgerflow.streaming.sink import run_available_now
from tests import builders
from tests.builders import (
    ORDER_ID,
    RUN_TIME,
    make_transaction,
    make_desk_result,
    make_observation,
    table,
    task,
)
from tests.comparison import collect_sorted_rows

TASK_WORKBOOK = builders.make_workbook({"S": builders.make_task_sheet([task(2)])})


@pytest.fixture
def inbox(tmp_path_factory):
    return tmp_path_factory.mktemp("inbox")


@pytest.fixture
def evidence(spark) -> Evidence:
    # The page text is synthetic test data.
    page_text = "Return placed. Refund #DK1 Amount: 5.00"
    return Evidence(
        table(spark, "platforms", builders.PLATFORMS),
        table(spark, "order_pages", [builders.make_order_page(1, ORDER_ID)]),
        table(spark, "observations", [make_observation(9, 2, page_text)]),
    )


def write_tasks(store, tasks: list[dict]) -> None:
    with store.commit() as draft:
        draft.write("tasks", table(store.spark, "return_tasks", tasks))


def backdate_mtime(path) -> None:
    backdated_time = time.time() - 60 * 86_400
    os.utime(path, (backdated_time, backdated_time))


@pytest.mark.parametrize("files", [1, 2, 3])
def test_restart_ingests_backdated_file_exactly_once(spark, store, inbox, files):
    def write_input_file(file_name: str, row_count: int) -> None:
        arrow_table = builders.make_arrow_table(
            "ledger_txns", [make_transaction("t", None, n, 1) for n in range(row_count)]
        )
        pq.write_table(arrow_table, inbox / "ledger_txns.parquet" / file_name)

    def run_and_get_total() -> int:
        (daily_totals,) = streams.stream_channel_day_totals(
            spark, inbox, store.root
        ).collect()
        return daily_totals.total_transactions

    (inbox / "ledger_txns.parquet").mkdir()
    row_counts = {1: [600], 2: [500, 100], 3: [200] * 3}[files]
    for file_index, row_count in enumerate(row_counts):
        write_input_file(f"part {file_index}.parquet", row_count)
    assert run_and_get_total() == 600
    write_input_file("late.parquet", 400)
    backdate_mtime(inbox / "ledger_txns.parquet" / "late.parquet")
    assert [run_and_get_total(), run_and_get_total()] == [1000, 1000]


def test_every_workbook_is_loaded_or_reported_unreadable(spark, store, inbox):
    (inbox / "_held").mkdir()
    for file_name in ("a.xlsx", "b.Xlsx", "_c.xlsx", "_held/d.xlsx", "_SUCCESS"):
        (inbox / file_name).write_bytes(TASK_WORKBOOK)
    (inbox / "empty.xlsx").touch()
    snapshot = load_tasks(read_workbook_folder(spark, str(inbox)), store)
    assert collect_sorted_rows(snapshot.read("tasks"), "source_file") == [
        ("a.xlsx",),
        ("b.Xlsx",),
    ]
    unreadable_files = collect_sorted_rows(
        snapshot.read("unreadable_files"), "source_file"
    )
    assert unreadable_files == [("_c.xlsx",), ("_held/d.xlsx",), ("empty.xlsx",)]


def test_uploads_are_registered_once_regardless_of_name_size_or_mtime(
    spark, store, inbox
):
    def ingest_and_get_file_states() -> list[tuple]:
        run_available_now(
            returns.ingest_workbooks(stream_workbook_folder(spark, str(inbox)), store)
        )
        return collect_sorted_rows(
            store.latest().read("file_register"), "source_file", "file_state"
        )

    (inbox / "a.xlsx").write_bytes(TASK_WORKBOOK)
    (inbox / "empty.xlsx").touch()
    initial_states = [("a.xlsx", "loaded"), ("empty.xlsx", "unreadable")]
    assert ingest_and_get_file_states() == initial_states
    (inbox / "_c.xlsx").write_bytes(TASK_WORKBOOK)
    assert ingest_and_get_file_states() == [("_c.xlsx", "unreadable"), *initial_states]
    (inbox / "old.Xlsx").write_bytes(TASK_WORKBOOK)
    backdate_mtime(inbox / "old.Xlsx")
    assert ingest_and_get_file_states() == [
        ("_c.xlsx", "unreadable"),
        *initial_states,
        ("old.Xlsx", "loaded"),
    ]
    assert store.latest().read("tasks").count() == 2


def test_streaming_ingest_after_batch_load_keeps_task_keys_unique(
    spark, store, inbox, evidence
):
    (inbox / "tasks.xlsx").write_bytes(TASK_WORKBOOK)
    load_tasks(read_workbook_folder(spark, str(inbox)), store)
    (inbox / "more.xlsx").write_bytes(TASK_WORKBOOK)
    run_available_now(
        returns.ingest_workbooks(stream_workbook_folder(spark, str(inbox)), store)
    )
    run_returns(store, evidence, RUN_TIME)
    task_rows = collect_sorted_rows(
        store.latest().read("tasks"), "source_file", "sheet_row", "status"
    )
    assert task_rows == [("more.xlsx", 2, "Pending"), ("tasks.xlsx", 2, "Done")]
    assert collect_sorted_rows(store.latest().read("file_register"), "data_rows") == [
        (1,),
        (1,),
    ]


@pytest.mark.parametrize("job", ["desk", "desk stream", "run", "one order", "steps"])
def test_stream_does_not_overwrite_task_finished_by_another_job(
    spark, store, inbox, evidence, job
):
    def make_input_stream(table_name: str, rows: list[dict]):
        (inbox / table_name).mkdir(exist_ok=True)
        pq.write_table(
            builders.make_arrow_table(table_name, rows),
            inbox / table_name / f"{len(rows)}.parquet",
        )
        return read_parquet_stream(spark, inbox / table_name, table_name)

    def process_observations(rows: list[dict]) -> None:
        streaming_evidence = replace(
            evidence, observations=make_input_stream("observations", rows)
        )
        run_available_now(
            returns.resolve_incrementally(streaming_evidence, store, RUN_TIME)
        )

    write_tasks(store, [task(2), task(3)])
    process_observations([])
    desk_results = [make_desk_result(1, 2, True, "Return Placed", 5, return_id="DK1")]
    if job == "desk":
        commit_results(store, table(spark, "desk_results", desk_results), RUN_TIME)
    elif job == "desk stream":
        run_available_now(
            returns.commit_reported_results(
                make_input_stream("desk_results", desk_results), store, RUN_TIME
            )
        )
    elif job == "steps":
        run_returns_in_steps(store, evidence, RUN_TIME, steps=1)
    else:
        run_returns(store, evidence, RUN_TIME, ORDER_ID if job == "one order" else None)
    process_observations(
        [
            make_observation(sheet_row, sheet_row, error_text="timed out")
            for sheet_row in (2, 3)
        ]
    )

    columns = "status", "refund_id", "return_status", "refund_amount"
    assert collect_sorted_rows(store.latest().read("tasks"), *columns) == [
        ("Done", "DK1", "Return Placed", "5.00"),
        ("Pending", "", "Failed", None),
    ]


def test_run_preserves_desk_result_on_quarantined_short_row(spark, store, evidence):
    write_tasks(store, [task(2, n_cols=10, platform=None)])
    desk_results_df = table(
        spark, "desk_results", [make_desk_result(1, 2, False, "Asked")]
    )
    commit_results(store, desk_results_df, RUN_TIME)
    result = run_returns(store, evidence, RUN_TIME)
    assert collect_sorted_rows(
        store.latest().read("tasks"), "n_cols", "return_status"
    ) == [(10, "Asked")]
    assert collect_sorted_rows(result.quarantine, "problem") == [("short_row",)]


def test_each_micro_batch_sets_its_own_processed_at(spark, store, inbox):
    write_tasks(store, [task(2), task(3)])
    for sheet_row in (2, 3):
        arrow_table = builders.make_arrow_table(
            "desk_results",
            [make_desk_result(sheet_row, sheet_row, True, "Return Placed")],
        )
        pq.write_table(arrow_table, inbox / f"{sheet_row}.parquet")
    start_time = datetime.now().isoformat()
    run_available_now(
        returns.commit_reported_results(
            read_parquet_stream(spark, inbox, "desk_results", 1), store
        )
    )
    (first_batch_time,), (second_batch_time,) = collect_sorted_rows(
        store.latest().read("tasks"), "processed_at"
    )
    assert (
        start_time
        < first_batch_time
        < second_batch_time
        == store.latest().progress["batch_time"]
    )
