"""Upsert corrections from later spreadsheet exports into a ledger.

Transactions are keyed by id and type, since a reversal reuses the id of its debit.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_lookup, join_null_safe
from ledgerflow.operators.ledger.bookings import normalize_ledger
from ledgerflow.sources.tables import LEDGER_COLUMNS, ROW_KEY

TXN_KEY = ["txn_id", "txn_type"]
_VALUE_COLUMNS = [name for name in LEDGER_COLUMNS if name not in TXN_KEY]


def normalize_exports(sheet_rows: DataFrame) -> DataFrame:
    """Apply `normalize_ledger`, and set `problem` to 'id' on otherwise valid rows with no id."""
    problem = F.coalesce("problem", F.when(F.isnull("txn_id"), "id"))
    return normalize_ledger(sheet_rows).withColumn("problem", problem)


def get_latest_restatements(exports: DataFrame) -> DataFrame:
    """Return the latest valid export row for each transaction, ordered by file and sheet row."""
    latest = F.max(F.struct(*ROW_KEY, *_VALUE_COLUMNS)).alias("latest")
    latest_per_txn = exports.filter(F.isnull("problem")).groupBy(*TXN_KEY).agg(latest)
    return latest_per_txn.select(*TXN_KEY, "latest.*").select(*ROW_KEY, *LEDGER_COLUMNS)


def with_merge_action(restatements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add an `action` of 'insert', 'update' or 'unchanged' to each restatement.

    `restatements` must be stored or checkpointed. A transaction is unchanged only if it appears
    in the ledger exactly once, with the same values.
    """
    new_values = [F.col(name).alias(f"new_{name}") for name in _VALUE_COLUMNS]
    matched = join_lookup(
        ledger.select(*LEDGER_COLUMNS),
        restatements.select(*TXN_KEY, *new_values),
        TXN_KEY,
    )
    is_same = reduce(
        and_, [F.col(name).eqNullSafe(F.col(f"new_{name}")) for name in _VALUE_COLUMNS]
    )
    action = F.when((F.count("*") == 1) & F.bool_and(is_same), "unchanged").otherwise(
        "update"
    )
    actions = matched.groupBy(*TXN_KEY).agg(action.alias("action"))
    return join_null_safe(restatements, actions, TXN_KEY, "left").fillna(
        {"action": "insert"}
    )


def upsert_restatements(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert new transactions and replace all rows of each updated one with a single new row."""
    action = F.col("action")
    updated_keys = changes.filter(action == "update").select(*TXN_KEY)
    new_rows = changes.filter(action != "unchanged").select(*ledger.columns)
    return join_lookup(ledger, updated_keys, TXN_KEY, "left_anti").unionByName(new_rows)
