"""Decode one sheet of an XLSX file (ECMA-376) into string cells. Runs on executors.

Spark cannot unzip files, so this step runs in Python. It only converts cells to strings;
validation and casting are left to Spark.
"""

import io
import math
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import islice
from string import digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "n_cols": pa.int32(),
        "problem": pa.string(),
        "detail": pa.string(),
        "sheet_row": pa.int64(),
        "cells": pa.list_(pa.string()),
    }
)
ROWS_PER_BATCH = 10_000
_BLOCK_BYTES = 16 * 1024

# IDs of the built-in ECMA-376 date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Matches quoted text, escaped or padding characters and [bracketed] settings in a format code.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
# Matches an `_xHHHH_` escape. Surrogates are not valid characters, so they stay escaped.
_ESCAPED_CHARACTER = re.compile(r"_x(?i:(?!d[89a-f])([0-9a-f]{4}))_")
_COLUMN_LETTERS = re.compile(r"[A-Z]{1,3}")
# Exceptions the zip and XML readers raise on truncated, encrypted or otherwise corrupt files.
_DAMAGE = (
    ArithmeticError,
    BadZipFile,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    SyntaxError,
    ValueError,
    zlib.error,
)


class MissingSheetError(Exception):
    """The workbook is valid but has no sheet with the requested name."""


def decode_files(
    batches: Iterator[pa.RecordBatch], sheet_name: str | None
) -> Iterator[pa.RecordBatch]:
    """Decode batches of (source_file, file_bytes) into records, batching small files together."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for name, content in zip(batch["source_file"], batch["file_bytes"]):
            for records in _decode_file(name.as_py(), content.as_py(), sheet_name):
                buffer.append(records)
                buffered_rows += len(records)
                if buffered_rows >= ROWS_PER_BATCH:
                    yield from pa.Table.from_batches(
                        buffer
                    ).combine_chunks().to_batches()
                    buffer, buffered_rows = [], 0
    yield from pa.Table.from_batches(
        buffer, RECORD_SCHEMA
    ).combine_chunks().to_batches()


def _decode_file(
    name: str, content: bytes, sheet_name: str | None
) -> Iterator[pa.RecordBatch]:
    """Yield a file metadata record with a null `sheet_row`, then one record per non-empty row.

    Rows are buffered in compact Arrow arrays until the whole sheet is read: its width is not known
    before then, and a file that fails partway through must produce no rows.
    """
    chunks, width, problem, detail = [], 0, None, None
    try:
        if content is None:
            raise OSError(
                "not opened; rename any part of the path that starts with '_' or '.'"
            )
        rows = Sheet(content, sheet_name).rows()
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            row_numbers, cells = zip(*chunk)
            chunks.append(
                (
                    pa.array(row_numbers, pa.int64()),
                    pa.array(cells, pa.list_(pa.string())),
                )
            )
            width = max(width, *map(len, cells))
    except MissingSheetError:
        problem, detail = "missing_sheet", f"no sheet is named '{sheet_name}'"
    except _DAMAGE as error:
        chunks, width, problem, detail = [], 0, "unreadable", ascii(error)

    for row_numbers, cells in [([None], [None]), *chunks]:
        metadata_columns = [
            [value] * len(row_numbers) for value in (name, width, problem, detail)
        ]
        yield pa.record_batch(
            [*metadata_columns, row_numbers, cells], schema=RECORD_SCHEMA
        )


class Sheet:
    """Reader for the named sheet of a workbook, or its active sheet if `name` is None."""

    def __init__(self, content: bytes, name: str | None):
        self._zip = ZipFile(io.BytesIO(content))
        workbook_part = self._related_parts("")["officeDocument"]
        workbook = self._parse(workbook_part)
        parts = self._related_parts(workbook_part)
        sheet = _find_sheet(workbook, name)
        self._part = parts[
            {_local_name(key): value for key, value in sheet.items()}["id"]
        ]
        self._is_1904 = _get_attribute(workbook, "{*}workbookPr", "date1904") in (
            "1",
            "true",
        )
        self._date_styles = (
            _date_styles(self._parse(parts["styles"])) if "styles" in parts else ()
        )
        string_items = (
            self._stream(parts["sharedStrings"], "*")
            if "sharedStrings" in parts
            else ()
        )
        self._shared_strings = [_parse_rich_text(item) for item in string_items]

    def rows(self) -> Iterator[tuple[int, list[str | None]]]:
        """Yield (row number, cells) for each non-empty row, omitting trailing empty cells."""
        row_number = 0
        seen_rows = set()
        column_numbers = _ColumnNumberCache()
        for row in self._stream(self._part, "*/{*}sheetData"):
            row_number = int(row.get("r", row_number + 1))
            if row_number in seen_rows:
                raise ValueError(f"row {row_number} occurs twice")
            seen_rows.add(row_number)
            namespace = row.tag.removesuffix("row")
            values, column = {}, 0
            for cell in row.findall(namespace + "c"):
                cell_ref = cell.get("r")
                column = (
                    column_numbers[cell_ref.rstrip(digits)] if cell_ref else column + 1
                )
                if text := self._text(cell, namespace):
                    values[column] = text
            if values:
                yield row_number, [
                    values.get(column) for column in range(1, max(values) + 1)
                ]

    def _text(self, cell: Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell.findall(namespace + "is")))
        if not raw_value:
            return None
        if cell_type == "s":
            return self._shared_strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return _format_date_serial(raw_value, self._is_1904)
        return raw_value

    def _related_parts(self, part: str) -> dict[str, str]:
        """Return the parts that `part` references, keyed by both relationship ID and type."""
        folder, file_name = posixpath.split(part)
        parts = {}
        for rel in self._parse(posixpath.join(folder, "_rels", f"{file_name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = (
                target
            )
        return parts

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._zip.read(part))

    def _stream(self, part: str, parent_path: str) -> Iterator[Element]:
        """Yield an element's children incrementally, discarding them once read to bound memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._zip.open(part) as stream:
            while block := stream.read(_BLOCK_BYTES):
                parser.feed(block)
                for parent in document.findall(parent_path):
                    # The last child may continue in the next block.
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        for parent in document.findall(parent_path):
            yield from parent


def _find_sheet(workbook: Element, name: str | None) -> Element:
    sheets = workbook.findall("{*}sheets/{*}sheet")
    if name is None:
        return sheets[
            int(
                _get_attribute(workbook, "{*}bookViews/{*}workbookView", "activeTab")
                or 0
            )
        ]
    for sheet in sheets:
        if sheet.get("name") == name:
            return sheet
    raise MissingSheetError(name)


def _date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that use a date or time number format."""
    is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[custom_format.get("numFmtId")] = any(
            letter in format_code for letter in "ymdhs"
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(style.get("numFmtId"))
    }


def _format_date_serial(stored: str, is_1904: bool) -> str:
    """Format an Excel date serial as yyyy-MM-dd HH:mm:ss, or return it unchanged if invalid."""
    try:
        days = float(stored)
        # The 1900 date system treats 1900 as a leap year: day 60 is the nonexistent 29 February.
        epoch = (
            datetime(1904, 1, 1)
            if is_1904
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        return (epoch + timedelta(seconds=math.floor(days * 86400 + 0.5))).isoformat(
            " "
        )
    except (OverflowError, ValueError):
        return stored


def _parse_rich_text(item: Element) -> str:
    """Return a string item's text, concatenating rich text runs and skipping phonetic hints."""
    text = ""
    for child in item:
        for node in child if child.tag.endswith("}r") else (child,):
            if node.text and node.tag.endswith("}t"):
                text += node.text
    if "_x" in text:
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return text


class _ColumnNumberCache(dict):
    """Lazily computed mapping from column letters such as 'AB' to one-based column numbers."""

    def __missing__(self, letters: str) -> int:
        if not _COLUMN_LETTERS.fullmatch(letters):
            raise ValueError(f"{letters!r} is no column")
        indexed_letters = enumerate(reversed(letters))
        self[letters] = sum(
            (ord(letter) - ord("A") + 1) * 26**i for i, letter in indexed_letters
        )
        return self[letters]


def _get_attribute(parent: Element, path: str, name: str) -> str | None:
    element = parent.find(path)
    return None if element is None else element.get(name)


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
