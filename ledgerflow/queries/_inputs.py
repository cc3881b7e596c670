"""Input readers and store helpers shared by the queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.returns.tasks import filter_runnable_tasks
from ledgerflow.plans.task_load import adopt_tasks
from ledgerflow.scratch import new_scratch_path
from ledgerflow.sources.snapshots import Store
from ledgerflow.sources.tables import read_table, table_path

# Queries default to a fixed run time so their results are deterministic.
RUN_TIME = datetime(2025, 1, 1)

# Default order ID for single-order queries.
BULK_ORDER_ID = "OD900000000000000417"

# Task columns that a result can update.
RESULT_COLUMNS = [
    "status",
    "refund_id",
    "return_status",
    "refund_amount",
    "processed_at",
    "log_text",
]


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_txns")


def read_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "return_tasks")


def read_runnable_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_runnable_tasks(read_tasks(spark, data_dir))


def open_store(spark: SparkSession, out_dir: str | None, label: str) -> Store:
    """Open the store at `out_dir`, or a new one in the shared scratch directory."""
    return Store(spark, out_dir or new_scratch_path(spark, label))


def open_task_store(spark: SparkSession, data_dir: str, out_dir: str | None) -> Store:
    """Open a task store, initializing it from `data_dir` if it has no `tasks` table yet."""
    store = open_store(spark, out_dir, "tasks")
    if "tasks" not in store.latest().tables:
        adopt_tasks(table_path(data_dir, "return_tasks"), store)
    return store
