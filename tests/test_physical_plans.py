"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from tests.comparison import QUERIES


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("filter_ledger", "In(channel"),
        ("top_ranked", "EqualTo(channel,IMPS)"),
        ("cohort_active_users", "EqualTo(txn_type,DEBIT)"),
        ("cohort_transactions", "GreaterThanOrEqual(txn_time"),
        ("box_outliers", "GreaterThan(amount"),
        ("pending_tasks", "GreaterThanOrEqual(n_cols,11)"),
        ("tasks_for_order", "EqualTo(order_id"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in re.search(r"PushedFilters: (.*)", plan_of(name))[1]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("channel_counts", ["channel", "txn_type"]),
        ("cohort_active_users", ["txn_time", "user_id", "txn_type"]),
        ("net_leaderboard", ["user_id", "amount", "txn_type"]),
        ("detect_success", ["obs_id", "page_text"]),
    ],
)
def test_query_uses_single_scan_with_column_pruning(plan_of, name, columns):
    (schema,) = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert re.findall(r"(\w+):", schema) == columns


def test_run_summary_prunes_free_text_task_columns(plan_of):
    assert not re.search(
        "address|product_link|log_text", plan_of("returns_run_summary")
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "resolve_returns",
        "refund_reconciliation",
        "success_phrase_audit",
        "detect_success",
    ],
)
def test_page_text_is_never_sorted_or_shuffled(plan_of, name):
    shuffle_and_sort_inputs = re.findall(
        r"\) (?:Exchange|Sort)\b.*\nInput (.*)", plan_of(name)
    )
    assert shuffle_and_sort_inputs and not re.search(
        "page_text#|lower_text#", " ".join(shuffle_and_sort_inputs)
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*Partial", plan_of("nth_highest_by_channel_month")
    )
    assert "TakeOrderedAndProject" in plan_of("top_ranked")


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "top_percentile_users",
        "top_tile_users",
        "task_order",
        "manual_review_queue",
        "cohort_grid",
    ],
)
def test_rankings_avoid_nested_loops_and_partition_windows_by_slice(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    window_specs = re.findall(r"windowspecdefinition\((.*?)frame", plan)
    assert all(re.search(r"_slice#\d+,", window_spec) for window_spec in window_specs)
