"""Builders for small test tables and workbooks. All names, orders and page texts are synthetic."""

import io
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.tables import SCHEMAS, TASK_COLUMNS

ORDER_ID = "OD000000000000000001"
UNLISTED_ORDER_ID = "OD000000000000000002"
DEFAULT_TIMESTAMP = datetime(2024, 12, 1)
RUN_TIME = datetime(2025, 1, 1)
PLATFORMS = [
    {"platform_key": "shopa", "available": True},
    {"platform_key": "shopb", "available": False},
    {"platform_key": "café", "available": True},
]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_data_folder(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_decimal(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_transaction(
    txn_id, txn_time, user_id, amount, channel="IMPS", txn_type="DEBIT"
) -> dict:
    return {
        "txn_id": txn_id,
        "txn_time": txn_time and datetime.fromisoformat(txn_time),
        "user_id": user_id,
        "amount": to_decimal(amount),
        "channel": channel,
        "txn_type": txn_type,
    }


def task(row_number: int, **cells) -> dict:
    defaults = {
        "amount": "999",
        "order_id": ORDER_ID,
        "status": "Pending",
        "platform": "ShopA",
    }
    return {
        "source_file": "tasks.xlsx",
        "sheet_row": row_number,
        "n_cols": 16,
        **defaults,
        **cells,
    }


def make_order_page(page_id: int, text: str | None) -> dict:
    return {"page_id": page_id, "captured_at": DEFAULT_TIMESTAMP, "page_text": text}


def make_observation(
    obs_id: int, row_number: int, text: str | None = None, **fields
) -> dict:
    key = {"obs_id": obs_id, "source_file": "tasks.xlsx", "sheet_row": row_number}
    return {
        **key,
        "observed_at": DEFAULT_TIMESTAMP,
        "return_offered": True,
        "page_text": text,
        **fields,
    }


def make_desk_result(
    result_id: int, row_number: int, success: bool, outcome: str, refund=None, **fields
):
    key = {"result_id": result_id, "source_file": "tasks.xlsx", "sheet_row": row_number}
    result = {
        "success": success,
        "return_status": outcome,
        "refund_amount": to_decimal(refund),
    }
    return {
        **key,
        "reported_at": DEFAULT_TIMESTAMP,
        **result,
        "log_message": f"note {result_id}",
        **fields,
    }


class RawCell(str):
    """The attributes and content of a cell as XML, such as 't="b"><v>1</v>'."""


def make_task_sheet(tasks: list[dict], num_columns: int = 16) -> dict[int, list]:
    """Return the rows of a task sheet keyed by row number, including the header."""
    rows = {
        row["sheet_row"]: [row.get(name) for name in TASK_COLUMNS[:num_columns]]
        for row in tasks
    }
    return {1: [f"column {index}" for index in range(num_columns)], **rows}


def make_workbook(
    sheets: dict[str, dict[int, list]],
    active: int = 0,
    shared: bool = True,
    is_1904: bool = False,
) -> bytes:
    """Build an XLSX file from a mapping of sheet names to rows keyed by row number.

    Style 1 is a built-in date format, 2 is a custom date format, and 3 is a number format with
    literal text. Worksheet parts are numbered in reverse so that readers cannot infer a part's
    name from its tab position.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: list[str] = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, datetime):
            return f's="1"><v>{(value - datetime(1899, 12, 30)).total_seconds() / 86400}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f't="inlineStr"><is>{text}</is>'
        shared_strings.append(f"<si>{text}</si>")
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def render_row(row_number: int, values: list) -> str:
        non_null_cells = [
            (chr(ord("A") + i), value)
            for i, value in enumerate(values)
            if value is not None
        ]
        cells = "".join(
            f'<c r="{column}{row_number}" {render_cell(value)}</c>'
            for column, value in non_null_cells
        )
        return f'<row r="{row_number}">{cells}</row>'

    def render_relationships(relationships: list[tuple[str, str]]) -> str:
        elements = "".join(
            f'<Relationship Id="rId{index}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(relationships)
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{elements}</Relationships>'

    parts, sheets_xml, relationships = {}, "", []
    for index, (name, rows) in enumerate(sheets.items()):
        part_name = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            render_row(row_number, values)
            for row_number, values in sorted(rows.items())
        )
        parts[f"xl/{part_name}"] = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="rId{index}"/>'
        )
        relationships.append(("worksheet", part_name))
    relationships.append(("styles", "/xl/styles.xml"))
    if shared:
        parts["xl/strings.xml"] = f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
        relationships.append(("sharedStrings", "strings.xml"))
    parts["xl/styles.xml"] = (
        f'<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="dd\\/mm\\/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
        "</cellXfs></styleSheet>"
    )
    parts["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><workbookPr date1904="{int(is_1904)}"/><bookViews>'
        f'<workbookView activeTab="{active}"/></bookViews><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(relationships)
    parts["_rels/.rels"] = render_relationships([("officeDocument", "xl/workbook.xml")])
    return zip_parts(parts)


def zip_parts(parts: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def unzip_parts(content: bytes) -> dict[str, str]:
    with ZipFile(io.BytesIO(content)) as archive:
        return {name: archive.read(name).decode() for name in archive.namelist()}


def make_file_rows(contents: dict[str, bytes]) -> list[dict]:
    return [
        {"source_file": name, "file_bytes": content}
        for name, content in contents.items()
    ]
