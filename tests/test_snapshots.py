import shutil

import pytest
from pyspark.sql import functions as F

from ledgerflow.sources import snapshots
from ledgerflow.sources.snapshots import FORMAT_OPTIONS, Store
from ledgerflow.sources.tables import create_small_dataframe
from tests.builders import make_transaction, table
from tests.comparison import collect_sorted_rows


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "key int, value string")


def test_commit_creates_version_and_retains_unmodified_tables(spark, store):
    with store.commit() as txn:
        txn.write("changing", pairs(spark, (1, "old")))
        txn.write("constant", pairs(spark, (9, "kept")))
    with store.commit() as txn:
        txn.write("changing", pairs(spark, (1, "new")))
        assert store.latest().version == 1

    assert store.versions() == [1, 2]
    assert collect_sorted_rows(store.at(1).read("changing")) == [(1, "old")]
    assert collect_sorted_rows(store.latest().read("changing")) == [(1, "new")]
    assert collect_sorted_rows(store.latest().read("constant")) == [(9, "kept")]


def test_failed_write_raises_and_commits_no_tables(spark, store):
    failing_df = spark.range(10).select(
        F.raise_error("disk full").cast("int").alias("value")
    )
    with pytest.raises(Exception, match="disk full"), store.commit() as txn:
        txn.write("first", pairs(spark, (1, "fine")))
        txn.write("second", failing_df)

    assert store.versions() == []
    with pytest.raises(LookupError, match="no table 'first'"):
        store.latest().read("first")
    with store.commit() as txn:
        txn.write("first", pairs(spark, (1, "retried")))
    assert collect_sorted_rows(store.at(1).read("first")) == [(1, "retried")]


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.commit() as slow_txn:
        slow_txn.write("rows", pairs(spark, (1, "slow")))
        with Store(spark, store.root).commit() as fast_txn:
            fast_txn.write("rows", pairs(spark, (1, "fast")))
    assert collect_sorted_rows(store.latest().read("rows")) == [(1, "fast")]


def test_compaction_preserves_upserted_and_appended_rows(spark, store, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_CHANGE_SETS", 2)
    expected = {}
    for step in range(6):
        upserts = {None: f"n{step}", step % 3: f"v{step}"}
        appends = {100 + step: "added"}
        with store.commit() as txn:
            txn.upsert("rows", pairs(spark, *upserts.items()), ["key"])
        with store.commit() as txn:
            txn.append("rows", pairs(spark, *appends.items()))
        expected |= upserts | appends
        stored_rows = store.latest().read("rows").collect()
        assert dict(stored_rows) == expected and len(stored_rows) == len(expected)
        assert len(store.latest().tables["rows"].changes) <= 2

    compacted = store.compact("rows")
    assert dict(compacted.read("rows").collect()) == expected
    assert (len(compacted.tables["rows"].parts), compacted.tables["rows"].changes) == (
        1,
        [],
    )


def test_lookup_returns_latest_rows_before_and_after_clustering(spark, store):
    keys_df = pairs(spark, (1, ""), (None, ""), (7, "")).select(
        F.col("key").cast("bigint")
    )
    with store.commit() as txn:
        txn.write("rows", pairs(spark, (None, "a"), (1, "a"), (2, "a")))
        assert collect_sorted_rows(txn.look_up("rows", keys_df)) == [
            (None, "a"),
            (1, "a"),
        ]
    with store.commit() as txn:
        txn.upsert("rows", pairs(spark, (1, "b"), (3, "b")), ["key"])
        assert collect_sorted_rows(txn.look_up("rows", keys_df)) == [
            (None, "a"),
            (1, "b"),
        ]
        txn.cluster("rows", ["key"])
        assert collect_sorted_rows(txn.look_up("rows", keys_df)) == [
            (None, "a"),
            (1, "b"),
        ]


def test_small_upserts_merge_without_rewriting_large_table(spark, store, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_CHANGE_SETS", 2)
    with store.commit() as txn:
        txn.write("rows", pairs(spark, *((key, str(key)) for key in range(20_000))))
    for step in range(4):
        with store.commit() as txn:
            txn.upsert(
                "rows", pairs(spark, (0, f"v{step}"), (step + 1, "new")), ["key"]
            )
    assert store.latest().tables["rows"].parts == store.at(1).tables["rows"].parts
    values = [
        value
        for _, value in collect_sorted_rows(
            store.latest().read("rows").filter("key < 6")
        )
    ]
    assert values == ["v3", "new", "new", "new", "new", "5"]


def test_only_superseded_directories_are_eligible_for_cleanup(spark, store):
    for table_name in ("carried over", "replaced", "replaced"):
        with store.commit() as txn:
            txn.write(table_name, pairs(spark, (1, "a")))
    (superseded_part,) = store.at(2).tables["replaced"].parts
    with store.commit() as open_txn:
        open_txn.write("replaced", pairs(spark, (1, "b")))
        assert store.unneeded_folders(keep=2) == []
        assert store.unneeded_folders(keep=1) == [
            store.folder.resolve(superseded_part.split("/")[0])
        ]


def test_append_rejects_schema_mismatch(spark, store):
    with store.commit() as txn:
        txn.write("rows", pairs(spark, (1, "a")))
    with pytest.raises(ValueError, match="columns"), store.commit() as txn:
        txn.append("rows", pairs(spark, (2, "b")).drop("value"))


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_data_round_trips_in_every_file_format(spark, store, file_format):
    channels = [None, "", " padded ", 'two\nlines, "quoted"', "वापसी"]
    rows = [
        make_transaction("t", "2024-03-10 02:30:00.000001", 1, -0.5, channel)
        for channel in channels
    ]
    ledger_df = table(spark, "ledger_txns", rows)
    with store.commit() as txn:
        txn.write("ledger", ledger_df, file_format)
    assert collect_sorted_rows(store.latest().read("ledger")) == collect_sorted_rows(
        ledger_df
    )


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    with store.commit() as txn:
        txn.write("rows", pairs(spark, (1, "a")))
    copy_path = shutil.copytree(tmp_path / "store", tmp_path / "copy of store")
    df = Store(spark, str(copy_path)).latest().read("rows")
    assert collect_sorted_rows(df) == [(1, "a")]
    assert all("/copy" in path for path in df.inputFiles())
