"""Jobs that ingest transactions into a stored ledger.

They commit the `ledger` table together with `quarantine`, which holds the input rejected by the
latest load or merge and the reason. Invalid input never fails a job and is never dropped silently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.concurrency import run_concurrently
from ledgerflow.operators.bloom import KeyBloomFilter
from ledgerflow.operators.ledger import restatements
from ledgerflow.operators.ledger.bookings import normalize_ledger
from ledgerflow.operators.ledger.restatements import TXN_KEY
from ledgerflow.scratch import checkpoint_reliably
from ledgerflow.sources.snapshots import SnapshotTransaction, Snapshot, Store
from ledgerflow.sources.tables import LEDGER_COLUMNS, ROW_KEY, SCHEMAS
from ledgerflow.sources.workbooks import data_rows, scan_sheet, extract_file_metadata

LEDGER_SHEET = "Table 1"


def load_ledger(
    workbooks: DataFrame,
    store: Store,
    sheet_name: str = LEDGER_SHEET,
    time_format: str | None = None,
) -> Snapshot:
    """Load XLSX statements into the store's ledger, overwriting any previous load."""
    with store.commit() as transaction:
        write_ledger(transaction, workbooks, sheet_name, time_format)
    return transaction


def adopt_ledger(path: str, store: Store) -> Snapshot:
    """Register a typed Parquet ledger as the store's `ledger`. It is never copied or modified."""
    with store.commit() as transaction:
        transaction.adopt("ledger", path, SCHEMAS["ledger_txns"])
    return transaction


def write_ledger(
    transaction: SnapshotTransaction,
    workbooks: DataFrame,
    sheet_name: str,
    time_format: str | None = None,
) -> DataFrame:
    """Parse each statement once, write `ledger` and `quarantine`, and return the ledger.

    An entire file is quarantined, with a null `sheet_row`, if it is unreadable, lacks the sheet or
    does not have six columns. For all other files, only the invalid rows are quarantined.
    """
    scan = checkpoint_reliably(scan_sheet(workbooks, sheet_name))
    has_expected_width = F.col("n_cols") == len(LEDGER_COLUMNS)
    skipped_files = extract_file_metadata(scan).filter(~has_expected_width)
    normalized_rows = normalize_ledger(
        data_rows(scan).filter(has_expected_width), time_format
    )
    file_errors = skipped_files.select(
        "source_file",
        F.lit(None).cast("bigint").alias("sheet_row"),
        F.coalesce("problem", F.lit("width")).alias("problem"),
        F.coalesce(
            "detail", F.format_string("the sheet has %d columns", "n_cols")
        ).alias("detail"),
    )
    valid_rows = normalized_rows.filter(F.isnull("problem")).select(
        *ROW_KEY, *LEDGER_COLUMNS
    )
    ledger, _ = run_concurrently(
        workbooks.sparkSession,
        lambda: transaction.write("ledger", valid_rows),
        lambda: transaction.write(
            "quarantine",
            file_errors.unionByName(_build_quarantine_rows(normalized_rows)),
        ),
    )
    return ledger


def merge_exports(sheet_rows: DataFrame, store: Store) -> Snapshot:
    """Upsert export rows into the ledger, recording the action for each key in `merge_actions`.

    The first scan uses a Bloom filter to find the ledger rows that may be restated, and only those
    are joined. A second scan copies the remaining rows. It is skipped if nothing changes, such as
    when the same exports are merged twice.
    """
    exports = restatements.normalize_exports(sheet_rows)
    latest_restatements = checkpoint_reliably(
        restatements.get_latest_restatements(exports)
    )
    with store.commit() as transaction:
        candidate_rows, unmatched_rows = KeyBloomFilter(
            latest_restatements.select(*TXN_KEY)
        ).split(transaction.read("ledger"))
        candidate_rows = checkpoint_reliably(candidate_rows)
        actions, _ = run_concurrently(
            store.spark,
            lambda: transaction.write(
                "merge_actions",
                restatements.with_merge_action(latest_restatements, candidate_rows),
            ),
            lambda: transaction.write("quarantine", _build_quarantine_rows(exports)),
        )
        if not actions.filter(F.col("action") != "unchanged").isEmpty():
            merged_rows = restatements.upsert_restatements(candidate_rows, actions)
            transaction.write("ledger", unmatched_rows.unionByName(merged_rows))
    return transaction


def _build_quarantine_rows(normalized_rows: DataFrame) -> DataFrame:
    invalid_rows = normalized_rows.filter(F.isnotnull("problem"))
    return invalid_rows.select(*ROW_KEY, "problem", F.to_json("cells").alias("detail"))
