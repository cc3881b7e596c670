"""Tests for XLSX workbook decoding. The corrupt files are synthetic test data."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.sources import xlsx
from tests.builders import (
    RawCell,
    make_arrow_table,
    make_file_rows,
    unzip_parts,
    make_workbook,
    zip_parts,
)

SHEET_PART = "xl/worksheets/sheet1.xml"
SMALL_WORKBOOK = make_workbook(
    {"S": {1: ["head"], 2: ["a", 1.5, datetime(2024, 1, 1)]}}
)
property_test = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def read_cells(content: bytes, sheet_name: str | None = None) -> dict[int, list]:
    return dict(xlsx.Sheet(content, sheet_name).rows())


def decode_records(
    files: dict[str, bytes], sheet_name: str | None = None
) -> list[dict]:
    batches = make_arrow_table("task_workbooks", make_file_rows(files)).to_batches()
    return [
        row
        for batch in xlsx.decode_files(iter(batches), sheet_name)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("><v>0</v>", "0"),
        ("><v>1.2300000000000001E-5</v>", "1.2300000000000001E-5"),
        ('s="1"><v>45292.999999</v>', "2024-01-02 00:00:00"),
        ('s="2"><v>45351.5</v>', "2024-02-29 12:00:00"),
        ('s="1"><v>59</v>', "1900-02-28 00:00:00"),
        ('s="1"><v>61</v>', "1900-03-01 00:00:00"),
        ('s="1"><v>5000007919</v>', "5000007919"),
        ('s="3"><v>45292</v>', "45292"),
        ('t="b"><v>1</v>', "TRUE"),
        ('t="e"><v>#N/A</v>', "#N/A"),
        ('t="str" s="1"><f>A2</f><v>45292</v>', "45292"),
        ('t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is>', "a\rb_x000D_"),
        (
            't="inlineStr"><is><r><rPr><b/></rPr><t>Pen</t></r><r><t>ding </t></r>'
            "<rPh><t>hint</t></rPh></is>",
            "Pending ",
        ),
    ],
)
def test_decodes_cell_as_text(cell, text):
    assert read_cells(make_workbook({"S": {1: [RawCell(cell)]}})) == {1: [text]}


def test_supports_1904_date_system():
    content = make_workbook({"S": {1: [RawCell('s="1"><v>1.25</v>')]}}, is_1904=True)
    assert read_cells(content) == {1: ["1904-01-02 06:00:00"]}


def test_preserves_sparse_cell_positions_and_treats_empty_strings_as_null():
    rows = {2: [None, "b", None, "d", ""], 3: ["", RawCell('s="1">')], 7: ["a"]}
    assert read_cells(make_workbook({"S": rows})) == {
        2: [None, "b", None, "d"],
        7: ["a"],
    }


def test_rows_and_cells_without_references_are_numbered_sequentially():
    parts = unzip_parts(SMALL_WORKBOOK)
    parts[SHEET_PART] = (
        '<x:worksheet xmlns:x="urn:sheet"><x:sheetData><x:row><x:c><x:v>1</x:v></x:c></x:row>'
        '<x:row><x:c r="AA2"><x:v>2</x:v></x:c><x:c><x:v>3</x:v></x:c></x:row>'
        "</x:sheetData></x:worksheet>"
    )
    assert read_cells(zip_parts(parts)) == {1: ["1"], 2: [None] * 26 + ["2", "3"]}


def test_selects_sheet_by_exact_name_or_defaults_to_active_sheet():
    content = make_workbook(
        {name: {1: [name]} for name in ("first", "second", "third")}, active=2
    )
    assert read_cells(content) == {1: ["third"]}
    assert read_cells(content, "first") == {1: ["first"]}
    (file_record,) = decode_records({"f": content}, "First")
    assert file_record["problem"] == "missing_sheet"


def test_all_rows_of_multi_batch_sheet_have_final_column_count():
    last_row = 2 * xlsx.ROWS_PER_BATCH + 5
    rows = {row_num: [f"row {row_num}"] for row_num in range(1, last_row)} | {
        last_row: ["x", None, "z"]
    }
    file_record, *records = decode_records({"long": make_workbook({"S": rows})})
    assert (file_record["sheet_row"], file_record["n_cols"]) == (None, 3)
    assert {record["sheet_row"]: record["cells"] for record in records} == rows
    assert {record["n_cols"] for record in records} == {3}


def test_truncated_sheet_yields_no_rows_and_does_not_affect_other_files():
    parts = unzip_parts(
        make_workbook({"S": {row: [row] for row in range(1, 2 * xlsx.ROWS_PER_BATCH)}})
    )
    parts[SHEET_PART] = parts[SHEET_PART][:-100]
    corrupt_files = {
        "broken": zip_parts(parts),
        "text": b"upload failed",
        "zip": zip_parts({"a.txt": "a"}),
    }
    records = decode_records({**corrupt_files, "sound": SMALL_WORKBOOK})
    assert [(record["source_file"], record["problem"]) for record in records] == [
        *((name, "unreadable") for name in corrupt_files),
        *[("sound", None)] * 3,
    ]


def test_sheet_with_duplicate_row_number_is_unreadable():
    parts = unzip_parts(SMALL_WORKBOOK)
    parts[SHEET_PART] = parts[SHEET_PART].replace('<row r="1">', '<row r="2">')
    assert [
        record["problem"] for record in decode_records({"f": zip_parts(parts)})
    ] == ["unreadable"]


@property_test
@given(
    st.lists(
        st.text(st.characters(categories=["L", "N", "P", "S", "Zs"]), min_size=1),
        max_size=9,
    ),
    st.booleans(),
)
def test_text_round_trips_through_workbook(texts, use_shared_strings):
    assert (
        read_cells(make_workbook({"S": {3: texts}}, shared=use_shared_strings)).get(
            3, []
        )
        == texts
    )


@property_test
@given(st.integers(0, len(SMALL_WORKBOOK) - 1), st.binary(min_size=1, max_size=4))
def test_decoding_corrupt_file_never_raises(offset, random_bytes):
    corrupt_content = (
        SMALL_WORKBOOK[:offset]
        + random_bytes
        + SMALL_WORKBOOK[offset + len(random_bytes) :]
    )
    file_record, *rows = decode_records({"f": corrupt_content})
    assert file_record["problem"] is None or rows == []
