"""Test ledger analyses on small datasets whose results can be verified by hand."""

from datetime import date, datetime

import pytest

from ledgerflow.operators.ledger import bookings, channels, cohorts, highest, net
from ledgerflow.plans.ledger_load import merge_exports
from ledgerflow.plans.ledger_report import publish_report
from ledgerflow.sources.tables import read_table
from tests.builders import make_transaction, table
from tests.comparison import SQL_STATEMENTS, assert_matches_sql, collect_sorted_rows

LEDGER_ROWS = [
    make_transaction("t01", "2024-01-05", 1, 900),
    make_transaction("t02", "2024-01-20", 2, 900),
    make_transaction("t03", "2024-01-31 23:59:59", 1, 800),
    make_transaction("t04", "2024-02-01", 1, 700),
    make_transaction("t05", "2024-02-10", 3, 600),
    make_transaction("t06", "2024-02-11", 3, 500),
    make_transaction("t07", "2024-04-02", 2, 400),
    make_transaction("t08", "2024-04-03", 1, 300),
    make_transaction("t09", "2024-04-04", 4, 300),
    make_transaction("t10", "2024-01-02", 3, 100, "UPI", "CREDIT"),
    make_transaction("t11", "2024-03-03", 1, 200, "UPI", "CREDIT"),
    make_transaction("t12", "2024-03-04", 2, 300, "NEFT", "CREDIT"),
    make_transaction("t13", "2024-03-05", 4, 400, "RTGS", "CREDIT"),
    make_transaction("t14", "2024-03-06", 5, 5000, "IFT", "CREDIT"),
]


@pytest.fixture
def ledger(spark):
    return table(spark, "ledger_txns", LEDGER_ROWS)


def make_debits_df(spark, amounts):
    return table(
        spark,
        "ledger_txns",
        [make_transaction("t", None, *pair) for pair in enumerate(amounts)],
    )


def test_nth_highest_by_row_number_and_dense_rank_differ_on_ties(ledger):
    debits_df = bookings.filter_ledger(ledger, "DEBIT", ["IMPS"])
    assert collect_sorted_rows(highest.get_nth_highest_row(debits_df), "txn_id") == [
        ("t07",)
    ]
    assert collect_sorted_rows(highest.get_nth_highest_dense(debits_df), "txn_id") == [
        ("t08",),
        ("t09",),
    ]
    assert [row.rnk for row in highest.top_ranked(debits_df).collect()] == [
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
    ]
    assert highest.get_nth_highest_dense(debits_df, 8).isEmpty()


def test_dense_rank_orders_null_amounts_last(spark):
    result_df = highest.get_nth_highest_dense(
        make_debits_df(spark, [None, 5, None, -5]), 3
    )
    assert collect_sorted_rows(result_df, "user_id", "amount") == [(0, None), (2, None)]


def test_filters_are_optional(ledger):
    assert bookings.filter_ledger(ledger).count() == 14
    assert bookings.filter_ledger(ledger, channels=["UPI", "IFT"]).count() == 3
    assert bookings.filter_ledger(ledger, channels=[]).count() == 0


def test_custom_sql_accepts_named_parameters(ledger):
    statement = """
    WITH big AS (SELECT * FROM transactions WHERE amount > :floor) SELECT count(*) FROM big"""
    assert bookings.run_ledger_sql(ledger, statement, {"floor": 800}).first()[0] == 3


def test_results_have_expected_sort_order(spark):
    ledger_df = table(
        spark, "ledger_txns", [*LEDGER_ROWS, make_transaction("t15", None, None, None)]
    )
    user_ids = [row.user_id for row in bookings.get_distinct_users(ledger_df).collect()]
    assert user_ids == [1, 2, 3, 4, 5, None]
    net_amounts = [row.net_amount for row in net.net_leaderboard(ledger_df).collect()]
    assert net_amounts == [2500, 1000, 1000, -100, -5000, None]
    assert channels.channel_counts(ledger_df).collect() == [
        ("IMPS", 10, 10, 0),
        ("UPI", 2, 0, 2),
        ("NEFT", 1, 0, 1),
        ("RTGS", 1, 0, 1),
    ]
    assert channels.channel_totals(ledger_df).first() == ("IMPS", 10, 10, 0, 600, 5400)


@pytest.mark.parametrize(
    ("nets", "by_percentile", "by_head_count"),
    [
        ([5], [], [0]),
        ([5] * 20, [], [0, 1]),
        (range(11), [9, 10], [9, 10]),
        ([*range(8), 99, 99], [], [8]),
        ([None] * 9 + [-1], [9], [9]),
    ],
)
def test_percentile_keeps_ties_together_and_ntile_splits_them(
    spark, nets, by_percentile, by_head_count
):
    ledger_df = make_debits_df(spark, nets)
    top_users_df = net.top_percentile_users(net.user_net_amounts(ledger_df))
    assert sorted(row.user_id for row in top_users_df.collect()) == by_percentile
    assert (
        sorted(row.user_id for row in net.top_tile_users(ledger_df).collect())
        == by_head_count
    )


def test_cohort_matrix_is_zero_when_inactive_and_null_before_cohort_month(ledger):
    pivoted_df = cohorts.pivot_cohort_matrix(
        cohorts.cohort_matrix(cohorts.cohort_active_users(ledger))
    )
    assert pivoted_df.columns == ["cohort_month", "2024-01", "2024-02", "2024-04"]
    assert pivoted_df.collect() == [
        ("2024-01", 2, 1, 2),
        ("2024-02", None, 1, 0),
        ("2024-04", None, None, 1),
    ]


def test_cohort_transactions_filters_by_cohort_and_activity_month(ledger):
    april_df = cohorts.cohort_transactions(ledger, date(2024, 1, 15), date(2024, 4, 1))
    assert collect_sorted_rows(april_df, "txn_id") == [("t07",), ("t08",)]
    assert cohorts.cohort_transactions(ledger, date(2024, 3, 1)).isEmpty()


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_report_tables_contain_full_results(spark, store, awkward_dir, file_format):
    ledger_df = read_table(spark, awkward_dir, "ledger_txns")
    manifest_df = publish_report(ledger_df, store.root, file_format)
    assert manifest_df.count() == 8
    for table_name, row_count in manifest_df.collect():
        published_df = store.latest().read(table_name)
        assert published_df.count() == row_count
        if table_name != "cohort_matrix":
            assert_matches_sql(published_df, awkward_dir, SQL_STATEMENTS[table_name])


def test_republishing_report_drops_stale_tables(ledger, store):
    publish_report(ledger, store.root, charts=True)
    publish_report(ledger.filter("user_id = 1"), store.root)
    assert (
        "normal_fit" in store.at(1).tables and "normal_fit" not in store.latest().tables
    )
    assert collect_sorted_rows(store.latest().read("net_leaderboard"), "user_id") == [
        (1,)
    ]


def test_merge_exports_upserts_transactions_idempotently(spark, store):
    txn_ids = "same", "twice", "twice", "new-amount"
    existing_rows = [
        make_transaction(txn_id, "2024-01-01", 1, 10) for txn_id in txn_ids
    ]
    existing_rows.append(
        make_transaction("new-amount", "2024-01-01", 1, 10, txn_type="CREDIT")
    )
    with store.commit() as draft:
        draft.write("ledger", table(spark, "ledger_txns", existing_rows))
    export_records = [
        ("b", "new-amount", "30"),
        ("a", "new-amount", "20"),
        ("c", "new-amount", "lots"),
    ]
    export_records += [
        ("a", "same", "10"),
        ("a", "twice", "10"),
        ("a", "fresh", "5"),
        ("a", "", "5"),
    ]
    sheet_rows = [
        {
            "source_file": source_file,
            "sheet_row": sheet_row,
            "cells": ["2024-01-01", "1", amount, "IMPS", "DEBIT", txn_id],
        }
        for sheet_row, (source_file, txn_id, amount) in enumerate(
            export_records, start=2
        )
    ]
    exports_df = table(spark, "ledger_sheet_rows", sheet_rows)

    first_snapshot = merge_exports(exports_df, store)
    assert dict(
        collect_sorted_rows(first_snapshot.read("merge_actions"), "txn_id", "action")
    ) == {
        "same": "unchanged",
        "twice": "update",
        "new-amount": "update",
        "fresh": "insert",
    }
    assert collect_sorted_rows(first_snapshot.read("quarantine"), "problem") == [
        ("amount",),
        ("id",),
    ]
    assert collect_sorted_rows(
        first_snapshot.read("ledger"), "txn_id", "txn_type", "amount"
    ) == [
        ("fresh", "DEBIT", 5),
        ("new-amount", "CREDIT", 10),
        ("new-amount", "DEBIT", 30),
        ("same", "DEBIT", 10),
        ("twice", "DEBIT", 10),
    ]

    second_snapshot = merge_exports(exports_df, store)
    assert (
        collect_sorted_rows(second_snapshot.read("merge_actions"), "action")
        == [("unchanged",)] * 4
    )
    assert second_snapshot.tables["ledger"] == first_snapshot.tables["ledger"]


def test_top_users_are_sorted_by_net_descending_before_and_after_publishing(
    spark, store
):
    ledger_df = table(
        spark,
        "ledger_txns",
        [make_transaction("t", None, n, n * 37 % 100) for n in range(100)],
    )
    publish_report(ledger_df, store.root)
    for top_users_df in (
        net.top_tile_users(ledger_df),
        store.latest().read("top_percentile_users"),
    ):
        assert [row.net_amount for row in top_users_df.collect()] == list(
            range(99, 89, -1)
        )


def test_normalize_ledger_accepts_additional_timestamp_format(spark):
    cases = {
        " 10/03/2024 02:30 ": datetime(2024, 3, 10, 2, 30),
        "2024-01-05": datetime(2024, 1, 5),
        "31/02/2024 10:00": None,
        "10/03/2024 02:30 or so": None,
    }
    rows = [
        {"sheet_row": i, "cells": [raw_time, *"1111", "t"]}
        for i, raw_time in enumerate(cases)
    ]
    normalized_df = bookings.normalize_ledger(
        table(spark, "ledger_sheet_rows", rows), "dd/MM/yyyy HH:mm"
    )
    expected = [
        (i, txn_time, None if txn_time else "time")
        for i, txn_time in enumerate(cases.values())
    ]
    assert (
        collect_sorted_rows(normalized_df, "sheet_row", "txn_time", "problem")
        == expected
    )
