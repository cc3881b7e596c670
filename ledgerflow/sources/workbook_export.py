"""Export a task table to XLSX files, so senders get results in the format they submitted.

Spark renders and sorts the rows; Python only zips them. The files contain values, not formatting.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sources import xlsx_package
from ledgerflow.sources.files import Folder
from ledgerflow.sources.tables import ROW_KEY, SCHEMAS, TASK_COLUMNS

cloudpickle.register_pickle_by_value(xlsx_package)

# Maximum rows per sheet, excluding the header. This also bounds the work per Spark task.
ROWS_PER_SHEET = 1_048_575

_NUMERIC_COLUMNS = ("amount", "num_products", "refund_amount")
_PLAIN_NUMBER = r"\A-?(0|[1-9][0-9]{0,12})(\.[0-9]{1,2})?\z"
# Characters that are illegal in XML, plus the carriage return, which XML parsers normalize.
_UNSAFE_CODES = [
    *(code for code in range(32) if chr(code) not in "\t\n"),
    0xFFFE,
    0xFFFF,
]


def export_task_lists(tasks: DataFrame, extras: DataFrame | None = None) -> DataFrame:
    """Build one workbook per `source_file`, with each task in its original sheet row.

    `extras`, from `sheet_extras`, restores the original header and the cells beyond column P. Files
    without a header use the column names. Rows past the sheet limit overflow into additional files
    named `<source_file>.<n>.xlsx`.
    """
    row_index = F.col("sheet_row") - 2
    file_number = F.floor(row_index / ROWS_PER_SHEET) + 1
    overflow_name = F.when(
        file_number != 1, F.format_string("%s.%d.xlsx", "source_file", file_number)
    )
    rows = tasks.withColumns(
        {
            "source_file": F.coalesce(overflow_name, "source_file"),
            "sheet_row": F.pmod(row_index, F.lit(ROWS_PER_SHEET)) + 2,
            "cells": F.lit(None).cast("array<string>"),
        }
    )
    if extras is not None:
        rows = rows.unionByName(extras, allowMissingColumns=True)

    # Sort each row's extra cells directly after its task to avoid a join.
    row_number = F.col("sheet_row")
    is_extra = F.isnotnull("cells")
    file_window = Window.partitionBy("source_file")
    row_window = file_window.orderBy(row_number, "is_extra")
    prev_row = F.lag(row_number).over(row_window)
    next_row = F.lead(row_number).over(row_window)
    flagged_rows = rows.withColumn("is_extra", is_extra).withColumns(
        {
            "header_width": F.when(
                prev_row.isNull() & (row_number > 1), F.max("n_cols").over(file_window)
            ),
            "opens": ~prev_row.eqNullSafe(row_number),
            "closes": ~next_row.eqNullSafe(row_number),
        }
    )

    header_names = F.slice(F.lit(TASK_COLUMNS), 1, F.col("header_width"))
    extras_offset = F.when(row_number > 1, len(TASK_COLUMNS)).otherwise(0)
    task_cells = [
        _placed(F.lit(i), row_number, _cell_xml(name))
        for i, name in enumerate(TASK_COLUMNS)
    ]
    xml = F.concat_ws(
        "",
        F.concat(
            F.lit('<row r="1">'),
            _text_cells_xml(header_names, F.lit(0), F.lit(1)),
            F.lit("</row>"),
        ),
        F.when(F.col("opens"), F.format_string('<row r="%d">', row_number)),
        F.when(is_extra, _text_cells_xml(F.col("cells"), extras_offset, row_number)),
        *task_cells,
        F.when(F.col("closes"), "</row>"),
    ).alias("xml")
    xml_rows = flagged_rows.sortWithinPartitions(*ROW_KEY, "is_extra").select(
        "source_file", xml
    )
    return xml_rows.mapInArrow(xlsx_package.pack_files, SCHEMAS["task_workbooks"])


def save_workbook_folder(workbooks: DataFrame, folder: str) -> None:
    """Write workbooks to an empty folder from the executors, then write the `_SUCCESS` marker."""
    target = Folder(workbooks.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target.uri} is not empty")
    save_partition = partial(xlsx_package.save_files, folder_uri=target.encoded_uri)
    workbooks.select("source_file", "file_bytes").foreachPartition(save_partition)
    target.publish_text("_SUCCESS", "")


def _placed(column_index: Column, row_number: Column, content: Column) -> Column:
    """Build the cell element at a zero-based column index, or null if `content` is null."""

    def column_letter(position: int, offset: int) -> Column:
        digit = F.floor((column_index - offset) / 26**position) % 26
        return F.when(column_index >= offset, F.char(digit + ord("A"))).otherwise("")

    cell_ref = (
        column_letter(2, 26 + 26**2),
        column_letter(1, 26),
        column_letter(0, 0),
        row_number.cast("string"),
    )
    return F.concat(F.lit('<c r="'), *cell_ref, F.lit('"'), content, F.lit("</c>"))


def _text_cells_xml(values: Column, start_column: Column, row_number: Column) -> Column:
    def render_cell(text: Column, index: Column) -> Column:
        return _placed(
            start_column + index, row_number, _inline_string_xml(_escape_xml(text))
        )

    return F.array_join(F.transform(values, render_cell), "")


def _cell_xml(name: str) -> Column:
    """Render amounts and counts as numbers when that is lossless, and everything else as text."""
    value = F.col(name)
    text_xml = _inline_string_xml(_escape_xml(value))
    if name not in _NUMERIC_COLUMNS:
        return text_xml
    number_xml = F.concat(F.lit("><v>"), value, F.lit("</v>"))
    return F.when(value.rlike(_PLAIN_NUMBER), number_xml).otherwise(text_xml)


def _inline_string_xml(escaped_text: Column) -> Column:
    prefix = ' t="inlineStr"><is><t xml:space="preserve">'
    return F.concat(F.lit(prefix), escaped_text, F.lit("</t></is>"))


def _escape_xml(text: Column) -> Column:
    """Escape markup as XML entities and unsafe characters as XLSX `_xHHHH_` sequences."""
    replacements = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
    replacements |= {chr(code): f"_x{code:04X}_" for code in _UNSAFE_CODES}
    # Each entry is a character followed by its replacement.
    entries = F.split(F.lit(" ".join(map("".join, replacements.items()))), " ")

    def apply_replacement(acc: Column, entry: Column) -> Column:
        return F.replace(acc, F.left(entry, F.lit(1)), F.substr(entry, F.lit(2)))

    pre_escaped = F.regexp_replace(text, "_(?=x[0-9A-Fa-f]{4})", "_x005F_")
    needs_escaping = text.rlike(f"[{''.join(replacements)}]|_x")
    return F.when(
        needs_escaping, F.aggregate(entries, pre_escaped, apply_replacement)
    ).otherwise(text)
