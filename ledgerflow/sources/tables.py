"""Input table schemas and readers. Each table is a `<name>.parquet` file or directory."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Composite key of a sheet row, and therefore of a return task: source file and row number.
ROW_KEY = ["source_file", "sheet_row"]

# Columns A to F of a ledger sheet.
LEDGER_COLUMNS = ["txn_time", "user_id", "amount", "channel", "txn_type", "txn_id"]

# Columns A to P of a task sheet.
TASK_COLUMNS = [
    "address",
    "contact",
    "product_link",
    "amount",
    "num_products",
    "order_date",
    "order_id",
    "delivery_date",
    "return_window",
    "status",
    "platform",
    "refund_id",
    "return_status",
    "refund_amount",
    "processed_at",
    "log_text",
]

SCHEMAS = {
    "ledger_txns": (
        "txn_id string, txn_time timestamp_ntz, user_id bigint, amount decimal(18,2), "
        "channel string, txn_type string"
    ),
    "ledger_sheet_rows": "source_file string, sheet_row bigint, cells array<string>",
    "ledger_workbooks": "source_file string, file_bytes binary",
    "task_workbooks": "source_file string, file_bytes binary",
    "return_tasks": "source_file string, sheet_row bigint, n_cols int, "
    + ", ".join(f"{name} string" for name in TASK_COLUMNS),
    "platforms": "platform_key string, available boolean",
    "order_pages": "page_id bigint, captured_at timestamp_ntz, page_text string",
    "observations": (
        "obs_id bigint, source_file string, sheet_row bigint, observed_at timestamp_ntz, "
        "return_offered boolean, page_text string, error_text string"
    ),
    "page_verdicts": "obs_id bigint, confirmed boolean",
    "desk_results": (
        "result_id bigint, source_file string, sheet_row bigint, reported_at timestamp_ntz, "
        "success boolean, return_id string, return_status string, refund_amount decimal(18,2), "
        "log_message string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
