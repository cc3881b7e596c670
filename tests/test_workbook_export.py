"""Round-trip tests for task list exports. The adversarial cell values and file names are synthetic."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.returns.resolution import Evidence
from ledgerflow.plans.returns_run import run_returns
from ledgerflow.plans.task_load import export_tasks, load_tasks
from ledgerflow.sources import workbook_export
from ledgerflow.sources.tables import (
    ROW_KEY,
    TASK_COLUMNS,
    read_table,
    create_small_dataframe,
)
from ledgerflow.sources.workbook_export import export_task_lists, save_workbook_folder
from ledgerflow.sources.workbooks import (
    read_workbook_folder,
    scan_sheet,
    extract_task_rows,
)
from tests.builders import RUN_TIME, table, task, unzip_parts
from tests.comparison import collect_sorted_rows


def assert_same_cells(workbooks_df, tasks_df) -> None:
    """Assert that the workbooks match the tasks, treating '' as null since sheets conflate the two."""
    normalized_cols = [F.nullif(name, F.lit("")) for name in TASK_COLUMNS]
    actual_df = extract_task_rows(scan_sheet(workbooks_df)).drop("n_cols")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        tasks_df.select(*ROW_KEY, *normalized_cols)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_task_table_round_trips_through_workbook_files(
    spark, request, tmp_path, folder
):
    tasks_df = read_table(spark, request.getfixturevalue(folder), "return_tasks")
    output_dir = str(tmp_path / "out box")
    save_workbook_folder(export_task_lists(tasks_df), output_dir)
    assert_same_cells(read_workbook_folder(spark, output_dir), tasks_df)
    with pytest.raises(FileExistsError):
        save_workbook_folder(export_task_lists(tasks_df), output_dir)


def test_export_preserves_headers_and_passthrough_cells(spark, store, large_sample_dir):
    def collect_passthrough_cells(workbooks_df) -> dict:
        rows = scan_sheet(workbooks_df).filter("sheet_row IS NOT NULL").collect()
        return {
            (row.source_file, row.sheet_row, column): cell
            for row in rows
            for column, cell in enumerate(row.cells)
            if cell and (row.sheet_row == 1 or column not in (9, *range(11, 16)))
        }

    source_df = read_table(spark, large_sample_dir, "task_workbooks")
    load_tasks(source_df, store)
    assert run_returns(store, Evidence.read(spark, large_sample_dir), RUN_TIME).total
    expected = collect_passthrough_cells(source_df)
    assert any(column >= 16 and row > 1 for _, row, column in expected)
    assert collect_passthrough_cells(export_tasks(store.latest())) == expected


def test_extra_cells_keep_positions_up_to_three_letter_columns(spark):
    cells = [f"<{number}>" if number % 3 else None for number in range(1, 801)]
    schema = "source_file string, sheet_row bigint, cells array<string>"
    extra_cells_df = create_small_dataframe(
        spark, [("tasks.xlsx", 1, cells), ("tasks.xlsx", 3, cells)], schema
    )
    exported_df = export_task_lists(
        table(spark, "return_tasks", [task(2), task(3)]), extra_cells_df
    )
    cells_by_row = dict(scan_sheet(exported_df).select("sheet_row", "cells").collect())
    assert (
        cells_by_row[1] == cells_by_row[3][16:] == cells
        and cells_by_row[2] == cells_by_row[3][:11]
    )


def test_special_characters_round_trip(spark):
    texts = [
        "</t>&amp;]]>",
        "a\r\nb\x00\x1f\uffff",
        "_x000D_ _x005F_ _x0041\x01",
        "=1",
        " ",
        "007",
    ]
    rows = [
        task(row, log_text=text, amount=text) for row, text in enumerate(texts, start=2)
    ]
    tasks_df = table(spark, "return_tasks", rows)
    assert_same_cells(export_task_lists(tasks_df), tasks_df)


def test_header_spans_widest_row_and_amounts_are_numeric(spark):
    tasks_df = table(spark, "return_tasks", [task(2, n_cols=11), task(9, n_cols=13)])
    (workbook,) = export_task_lists(tasks_df).collect()
    sheet_xml = unzip_parts(workbook.file_bytes)["xl/worksheets/sheet1.xml"]
    assert 'r="M1"' in sheet_xml and 'r="N1"' not in sheet_xml
    assert '<c r="D9"><v>999</v></c>' in sheet_xml
    assert export_task_lists(tasks_df).collect() == [workbook]


def test_rows_beyond_sheet_limit_overflow_to_additional_files(spark, monkeypatch):
    monkeypatch.setattr(workbook_export, "ROWS_PER_SHEET", 2)
    tasks_df = table(
        spark, "return_tasks", [task(row, amount=str(row)) for row in (2, 3, 4, 7)]
    )
    assert collect_sorted_rows(
        extract_task_rows(scan_sheet(export_task_lists(tasks_df))), *ROW_KEY, "amount"
    ) == [
        ("tasks.xlsx", 2, "2"),
        ("tasks.xlsx", 3, "3"),
        ("tasks.xlsx.2.xlsx", 2, "4"),
        ("tasks.xlsx.3.xlsx", 3, "7"),
    ]


def test_path_traversal_in_file_name_is_rejected(spark, tmp_path):
    tasks_df = table(spark, "return_tasks", [task(2, source_file="../elsewhere.xlsx")])
    with pytest.raises(Exception, match="no plain relative path"):
        save_workbook_folder(export_task_lists(tasks_df), str(tmp_path / "out"))
    assert list(tmp_path.rglob("*.xlsx")) == []
