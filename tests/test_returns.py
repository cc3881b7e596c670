"""Tests for the returns rules and jobs, using handcrafted tasks and synthetic page text."""

from dataclasses import replace
from datetime import datetime

import pytest

from ledgerflow.operators.returns import summaries
from ledgerflow.operators.returns.resolution import Evidence, resolve_returns
from ledgerflow.operators.returns.tasks import filter_runnable_tasks
from ledgerflow.plans.returns_run import (
    commit_results,
    run_returns,
    run_returns_in_steps,
)
from ledgerflow.plans.task_load import adopt_tasks
from ledgerflow.queries.runs import APPLY_RESULTS_SQL, RETURNS_RUN_SUMMARY_SQL
from ledgerflow.queries.tasks import TASK_REJECTS_SQL
from ledgerflow.sources.snapshots import SnapshotTransaction, Store
from ledgerflow.sources.tables import table_path
from tests import builders
from tests.builders import (
    ORDER_ID,
    RUN_TIME,
    UNLISTED_ORDER_ID,
    make_desk_result,
    make_observation,
    table,
    task,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows, run_sql


def make_evidence(spark, observations: list[dict]) -> Evidence:
    return Evidence(
        table(spark, "platforms", builders.PLATFORMS),
        table(
            spark,
            "order_pages",
            [builders.make_order_page(1, f"Order {ORDER_ID} delivered")],
        ),
        table(spark, "observations", observations),
    )


def resolve(spark, tasks: list[dict], evidence: Evidence, *columns: str) -> list[tuple]:
    results_df = resolve_returns(
        filter_runnable_tasks(table(spark, "return_tasks", tasks)), evidence
    )
    return [row[1:] for row in collect_sorted_rows(results_df, "sheet_row", *columns)]


def write_tasks(store: Store, tasks: list[dict]) -> None:
    with store.commit() as txn:
        txn.write("tasks", table(store.spark, "return_tasks", tasks))


@pytest.fixture
def awkward_evidence(spark, store, awkward_dir) -> Evidence:
    """Register the edge-case tasks in `store` and return the corresponding evidence."""
    adopt_tasks(table_path(awkward_dir, "return_tasks"), store)
    return Evidence.read(spark, awkward_dir)


def test_first_matching_rule_takes_precedence(spark):
    cases = [
        (
            {"platform": "ShopC", "return_status": "Order CANCELLED"},
            "Platform not supported",
        ),
        ({"platform": "ShopB", "return_status": "Order CANCELLED"}, "Login failed"),
        ({"return_status": "Cancelled by support"}, "Already Cancelled & Refunded"),
        ({"return_status": "not yet delivered, ask support"}, "Not yet delivered"),
        ({"return_status": "Platform not supported"}, "Support Needed"),
        ({"order_id": UNLISTED_ORDER_ID}, "Order Not Found"),
        ({"order_id": ORDER_ID[:-1]}, "Order Not Found"),
        ({"return_status": "canceled", "status": "\tPENDING "}, "Return Placed"),
    ]
    tasks = [task(row, **overrides) for row, (overrides, _) in enumerate(cases)]
    evidence = make_evidence(
        spark, [make_observation(row, row, "Return placed") for row in range(8)]
    )
    tasks_without_result = [task(20), task(21, status="Done", platform="ShopC")]
    outcomes = resolve(spark, tasks + tasks_without_result, evidence, "return_status")
    assert outcomes == [(outcome,) for _, outcome in cases]


def test_confirmation_page_determines_status_return_id_and_refund(spark):
    placed = "Return Placed"
    needs_review = "Needs human review"
    cases = {
        "Return initiated. Return ID: RT42 Refund: ₹2,499.75": (
            placed,
            "RT42",
            2499.75,
        ),
        "Refund #Q7 Amount: 640": (needs_review, "Q7", 640),
        "Pickup scheduled. Refund: 0.00": (placed, None, 999),
        "Return placed. Refund: Rs. 500": (placed, None, 999),
        "Return request rejected": (placed, None, 999),
        "Return placed. Your refund, if any, follows.": (needs_review, None, None),
        None: (needs_review, None, None),
    }
    evidence = make_evidence(
        spark, [make_observation(row, row, text) for row, text in enumerate(cases)]
    )
    tasks = [task(row) for row in range(len(cases))]
    columns = "return_status", "return_id", "refund_amount"
    assert resolve(spark, tasks, evidence, *columns) == list(cases.values())

    strict_evidence = replace(evidence, success_phrases=["Return Initiated"])
    assert (
        resolve(spark, tasks, strict_evidence, "success") == [(True,)] + [(False,)] * 6
    )


def test_live_run_commits_tasks_results_and_quarantine(
    store, awkward_dir, awkward_evidence
):
    run = run_returns(store, awkward_evidence, RUN_TIME)
    counts = run.total, run.successful, run.failed
    assert [counts] == run_sql(awkward_dir, RETURNS_RUN_SUMMARY_SQL)[1]
    assert store.latest().read("results").count() == run.total
    assert_matches_sql(store.latest().read("tasks"), awkward_dir, APPLY_RESULTS_SQL)
    assert_matches_sql(store.latest().read("quarantine"), awkward_dir, TASK_REJECTS_SQL)
    assert_matches_sql(store.at(1).read("tasks"), awkward_dir, "FROM return_tasks")


def test_rerun_skips_completed_tasks(spark, store):
    write_tasks(store, [task(2), task(3, platform="ShopB")])
    evidence = make_evidence(spark, [make_observation(1, 2, "Return placed")])
    run_returns(store, evidence, RUN_TIME)
    run_returns(store, evidence, datetime(2025, 1, 2))
    assert collect_sorted_rows(
        store.latest().read("tasks"), "status", "processed_at"
    ) == [
        ("Done", "2025-01-01T00:00:00"),
        ("Pending", "2025-01-02T00:00:00"),
    ]


def test_single_order_run_does_not_modify_other_orders(spark, store):
    other_order = {"order_id": UNLISTED_ORDER_ID}
    write_tasks(
        store,
        [
            task(2),
            task(3, amount="x"),
            task(4, **other_order),
            task(5, amount="x", **other_order),
        ],
    )
    evidence = make_evidence(spark, [make_observation(1, 2, error_text="timed out")])
    run = run_returns(store, evidence, RUN_TIME, ORDER_ID)
    changed_df = store.latest().read("tasks").exceptAll(store.at(1).read("tasks"))
    assert collect_sorted_rows(changed_df, "sheet_row", "log_text") == [
        (2, "Error: timed out")
    ]
    assert collect_sorted_rows(run.quarantine, "sheet_row") == [(3,)]
    assert run_returns(store, evidence, RUN_TIME, "").total == 2


def test_dry_runs_write_nothing(spark, store, tmp_path):
    write_tasks(
        store, [task(2), task(3, return_status="Cancelled"), task(4, platform="ShopB")]
    )
    files_before = set(tmp_path.rglob("*"))
    preview = run_returns(store, make_evidence(spark, []), RUN_TIME, dry_run=True)
    desk_results_df = table(
        spark, "desk_results", [make_desk_result(1, 2, True, "Return Placed")]
    )
    merged_df = commit_results(store, desk_results_df, RUN_TIME, dry_run=True)

    assert (preview.total, preview.successful, preview.failed) == (3, 1, 2)
    assert collect_sorted_rows(merged_df.filter("updated"), "status") == [("Done",)]
    assert set(tmp_path.rglob("*")) == files_before


def test_failed_write_leaves_tasks_unchanged(store, awkward_evidence, monkeypatch):
    original_write = SnapshotTransaction.write

    def fail_on_tasks_write(txn, name, df):
        if name == "tasks":
            raise OSError("disk full")
        return original_write(txn, name, df)

    monkeypatch.setattr(SnapshotTransaction, "write", fail_on_tasks_write)
    with pytest.raises(OSError, match="disk full"):
        run_returns(store, awkward_evidence, RUN_TIME)
    assert store.versions() == [1]


def test_run_resumed_after_stop_and_crash_matches_uninterrupted_run(
    spark, store, awkward_dir, awkward_evidence, monkeypatch
):
    ((total, _, _),) = run_sql(awkward_dir, RETURNS_RUN_SUMMARY_SQL)[1]
    stopped_run = run_returns_in_steps(
        store, awkward_evidence, RUN_TIME, steps=3, stop_after=1
    )
    processed_df = store.latest().read("tasks").filter("processed_at IS NOT NULL")
    assert 0 < stopped_run.total == processed_df.count() < total
    with pytest.raises(RuntimeError, match="stopped run"):
        run_returns(store, awkward_evidence, RUN_TIME)

    def crash(*_):
        raise OSError("machine lost")

    resume_args = make_evidence(spark, []), datetime(2025, 6, 1), 7
    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(SnapshotTransaction, "upsert", crash)
        run_returns_in_steps(store, *resume_args)

    reopened_store = Store(spark, store.root)
    assert run_returns_in_steps(reopened_store, *resume_args).total == total
    assert_matches_sql(
        reopened_store.latest().read("tasks"), awkward_dir, APPLY_RESULTS_SQL
    )
    assert reopened_store.latest().progress == {}


def test_loading_new_tasks_clears_stopped_run_progress(
    store, awkward_dir, awkward_evidence
):
    with pytest.raises(ValueError, match="at least one step"):
        run_returns_in_steps(store, awkward_evidence, RUN_TIME, steps=2, stop_after=0)
    run_returns_in_steps(store, awkward_evidence, RUN_TIME, steps=2, stop_after=1)
    assert adopt_tasks(table_path(awkward_dir, "return_tasks"), store).progress == {}


def test_desk_results_are_applied_idempotently_in_id_order(spark, store):
    write_tasks(
        store,
        [task(2, refund_id="OLD", refund_amount="N/A"), task(3, refund_amount="N/A")],
    )
    results = [
        make_desk_result(3, 2, False, "Failed"),
        make_desk_result(1, 2, True, "Return Placed", 5, return_id="DK1"),
        make_desk_result(2, 2, False, "Needs HUMAN review"),
        make_desk_result(4, 3, False, "Failed"),
        make_desk_result(5, 99, True, "Return Placed"),
    ]
    for _ in range(2):
        merged_df = commit_results(
            store, table(spark, "desk_results", results), RUN_TIME
        )
        assert collect_sorted_rows(
            merged_df, "status", "refund_id", "refund_amount", "log_text"
        ) == [
            ("Needs Review", "", "5.00", "note 3"),
            ("Pending", "", "N/A", "note 4"),
        ]


def test_task_is_retried_until_it_stops_failing(spark, monkeypatch):
    monkeypatch.setattr(summaries, "_RUNS_PER_BLOCK", 7)
    failures = [make_observation(obs_id, 2, error_text="") for obs_id in range(29)]
    evidence = make_evidence(
        spark, [*failures, *failures, make_observation(50, 2), make_observation(51, 2)]
    )
    history_df = summaries.simulate_reruns(
        table(spark, "return_tasks", [task(2)]), evidence
    )
    assert collect_sorted_rows(history_df) == [
        (run, 1, 1, 0, 0) for run in range(1, 30)
    ] + [(30, 1, 0, 0, 1)]
