"""Check end-to-end scan and shuffle volumes on the code paths used for large tables."""

from dataclasses import replace
from secrets import token_hex

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.returns.resolution import Evidence
from ledgerflow.plans.ledger_load import merge_exports
from ledgerflow.plans.returns_run import commit_results, run_returns
from ledgerflow.streaming import ledger, returns
from ledgerflow.streaming.arrivals import read_parquet_stream
from ledgerflow.streaming.sink import run_available_now
from tests import builders
from tests.activity import watching
from tests.builders import (
    ORDER_ID,
    RUN_TIME,
    make_transaction,
    make_desk_result,
    make_observation,
    table,
    task,
)
from tests.comparison import QUERIES, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("without_broadcasts")

LARGE_TASK_COUNT = 100_000


@pytest.fixture
def watch(spark, configure, tmp_path_factory):
    configure({"spark.sql.ui.explainMode": "formatted"})
    return lambda: watching(spark, tmp_path_factory.mktemp("events"))


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a helper that writes rows to a new input file and runs a streaming job on the available data."""
    input_dir = tmp_path_factory.mktemp("inbox")

    def write_and_process(job, table_name: str, rows: list[dict]) -> None:
        path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(builders.make_arrow_table(table_name, rows), path)
        run_available_now(job(read_parquet_stream(spark, input_dir, table_name)))

    return write_and_process


@pytest.fixture
def evidence(spark) -> Evidence:
    return Evidence(
        table(spark, "platforms", builders.PLATFORMS),
        table(spark, "order_pages", [builders.make_order_page(1, ORDER_ID)]),
        table(spark, "observations", [make_observation(1, 2, "Return placed")]),
    )


def write_many_tasks(store, **column_exprs) -> None:
    template_df = table(store.spark, "return_tasks", [task(0)])
    tasks_df = template_df.withColumn(
        "sheet_row", F.explode(F.sequence("sheet_row", F.lit(LARGE_TASK_COUNT)))
    )
    with store.commit() as draft:
        draft.write(
            "tasks",
            tasks_df.withColumns(
                {name: F.expr(expr) for name, expr in column_exprs.items()}
            ),
        )


def get_finished_sheet_rows(store) -> list[int]:
    finished_df = store.latest().read("tasks").filter("status = 'Done'")
    return sorted(row.sheet_row for row in finished_df.collect())


def test_live_run_does_not_shuffle_finished_tasks(store, evidence, watch):
    write_many_tasks(store, status="if(sheet_row < 10, 'Pending', 'Done')")
    with watch() as metrics:
        result = run_returns(store, evidence, RUN_TIME)
        assert collect_sorted_rows(
            result.stored.filter("success"), "sheet_row", "status"
        ) == [(2, "Done")]
    assert 0 < metrics.rows_shuffled < 200
    assert store.latest().read("tasks").count() == LARGE_TASK_COUNT + 1


def test_tasks_without_desk_result_are_not_shuffled(spark, store, watch):
    write_many_tasks(store)
    desk_results_df = table(
        spark, "desk_results", [make_desk_result(1, 2, True, "Return Placed")]
    )
    with watch() as metrics:
        merged_df = commit_results(store, desk_results_df, RUN_TIME)
        assert collect_sorted_rows(merged_df.groupBy("updated").count()) == [
            (False, LARGE_TASK_COUNT),
            (True, 1),
        ]
    assert 0 < metrics.rows_shuffled < 200


def test_single_order_run_writes_only_that_order(spark, store, evidence):
    write_many_tasks(store, order_id=f"if(sheet_row = 2, '{ORDER_ID}', 'other')")
    run_returns(store, evidence, RUN_TIME, ORDER_ID)
    table_files = store.latest().tables["tasks"]
    assert table_files.parts == store.at(1).tables["tasks"].parts
    assert (
        spark.read.parquet(*map(store.folder.resolve, table_files.changes)).count() == 1
    )


def test_single_desk_result_batch_avoids_full_task_scan(store, deliver, watch):
    def job(stream_df):
        return returns.commit_reported_results(stream_df, store, RUN_TIME)

    write_many_tasks(store)
    deliver(job, "desk_results", [make_desk_result(1, 2, True, "Return Placed")])
    with watch() as metrics:
        deliver(job, "desk_results", [make_desk_result(2, 77, True, "Return Placed")])
    assert 0 < metrics.rows_read < LARGE_TASK_COUNT / 20
    assert get_finished_sheet_rows(store) == [2, 77]


def test_single_observation_batch_avoids_full_task_scan(
    store, evidence, deliver, watch
):
    def job(stream_df):
        return returns.resolve_incrementally(
            replace(evidence, observations=stream_df), store, RUN_TIME
        )

    write_many_tasks(store)
    deliver(job, "observations", [])
    with watch() as metrics:
        deliver(job, "observations", [make_observation(1, 77, "Return placed")])
    assert 0 < metrics.rows_read < LARGE_TASK_COUNT / 20
    assert get_finished_sheet_rows(store) == [77]


def test_single_transaction_batch_avoids_full_user_scan(store, deliver, watch):
    def job(stream_df):
        return ledger.maintain_cohort_cells(stream_df, store)

    deliver(
        job,
        "ledger_txns",
        [
            make_transaction("t", "2024-01-05", user, 1)
            for user in range(LARGE_TASK_COUNT)
        ],
    )
    with watch() as metrics:
        deliver(job, "ledger_txns", [make_transaction("t", "2024-02-05", 77, 1)])
    assert 0 < metrics.rows_read < LARGE_TASK_COUNT / 20
    assert collect_sorted_rows(store.latest().read("cohort_cells"), "active_users") == [
        (1,),
        (LARGE_TASK_COUNT,),
    ]


def test_workbook_deduplication_does_not_shuffle_file_content(
    spark, store, tmp_path_factory, watch
):
    input_dir = tmp_path_factory.mktemp("inbox")
    num_files = spark.sparkContext.defaultParallelism
    content = builders.make_workbook(
        {"S": builders.make_task_sheet([task(2, address=token_hex(50_000))])}
    )
    with watch() as metrics:
        for start_index in (0, num_files - 1):
            for file_index in range(start_index, start_index + num_files):
                file_rows = builders.make_file_rows({f"{file_index}.xlsx": content})
                arrow_table = builders.make_arrow_table("task_workbooks", file_rows)
                pq.write_table(
                    arrow_table, input_dir / f"{start_index}-{file_index}.parquet"
                )
            run_available_now(
                returns.ingest_workbooks(
                    read_parquet_stream(spark, input_dir, "task_workbooks"), store
                )
            )
    assert 0 < metrics.bytes_shuffled < 1.5 * len(content)
    assert store.latest().read("tasks").count() == 2 * num_files - 1


def test_confirmation_classifier_does_not_exchange_page_text(spark, sample_dir, watch):
    with watch() as metrics:
        QUERIES["confirmation_classifier"](spark, sample_dir).collect()
    exchanged_columns = metrics.moved_columns()
    assert "features" in exchanged_columns and not exchanged_columns & {
        "page_text",
        "words",
        "pairs",
        "terms",
    }


def test_merge_exports_scans_ledger_twice_with_minimal_shuffle(spark, store, watch):
    with store.commit() as draft:
        transactions = [
            make_transaction(f"t{i}", None, 1, 5) for i in range(LARGE_TASK_COUNT)
        ]
        draft.write("ledger", table(spark, "ledger_txns", transactions))
    export_row = {
        "source_file": "a",
        "sheet_row": 2,
        "cells": ["", "1", "6", "IMPS", "DEBIT", "t7"],
    }
    with watch() as metrics:
        snapshot = merge_exports(table(spark, "ledger_sheet_rows", [export_row]), store)
    assert (
        2 * LARGE_TASK_COUNT <= metrics.rows_read < 2.01 * LARGE_TASK_COUNT
        and metrics.rows_shuffled < 200
    )
    assert collect_sorted_rows(snapshot.read("ledger").groupBy("amount").count()) == [
        (5, LARGE_TASK_COUNT - 1),
        (6, 1),
    ]
