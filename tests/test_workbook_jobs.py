"""Check the XLSX jobs against a naive reference parser and the reference SQL for plain tables."""

import html
import re
from datetime import datetime, timedelta
from pathlib import Path
from zipfile import BadZipFile

import pyarrow.parquet as pq
import pytest

from ledgerflow.plans.ledger_report import analyse_workbooks
from ledgerflow.plans.returns_run import preview_workbooks
from ledgerflow.plans.task_load import load_tasks
from ledgerflow.queries import ledger, runs, streams, workbooks
from ledgerflow.sources.tables import SCHEMAS, TASK_COLUMNS, read_table, table_path
from ledgerflow.sources.workbooks import read_workbook_folder
from tests import builders
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows


def reference_parse_sheet(
    content: bytes, sheet_name: str | None
) -> dict[int, list] | str:
    """Parse a sheet with regexes and return its padded rows, or an error code if it cannot be read."""
    try:
        parts = builders.unzip_parts(content)
    except BadZipFile:
        return "unreadable"
    workbook_xml = parts["xl/workbook.xml"]
    rel_ids = dict(re.findall(r'<sheet name="(.*?)".*?r:id="(.*?)"', workbook_xml))
    rel_id = rel_ids.get(
        sheet_name
        or list(rel_ids)[int(re.search(r'activeTab="(\d+)"', workbook_xml)[1])]
    )
    if not rel_id:
        return "missing_sheet"

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub(r"<.*?>", "", xml))

    shared_strings = [
        extract_text(item)
        for item in re.findall(r"<si>.*?</si>", "".join(parts.values()), re.S)
    ]
    sheet_path = re.search(
        rf'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    values = {}
    cell_pattern = r'<c r="([A-Z])(\d+)"(.*?)>(.*?)</c>'
    for column_letter, row, attributes, xml in re.findall(
        cell_pattern, parts[f"xl/{sheet_path}"], re.S
    ):
        value = (
            shared_strings[int(extract_text(xml))]
            if 't="s"' in attributes
            else extract_text(xml)
        )
        if re.search(r's="[123]"', attributes):
            value = str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86400))
            )
        if value:
            values[int(row), ord(column_letter) - ord("A")] = value
    width = max((column + 1 for _, column in values), default=0)
    return {
        row: [values.get((row, column)) for column in range(width)] for row, _ in values
    }


class ParsedWorkbookData:
    """Sheets parsed from a data directory, plus a copy of the directory with their rows as tables."""

    def __init__(self, data_dir: str, output_dir: Path):
        tables = {
            name: pq.read_table(table_path(data_dir, name)).to_pylist()
            for name in SCHEMAS
        }

        def parse_sheets(table_name: str, sheet_name: str | None) -> dict:
            files = tables[table_name]
            return {
                file["source_file"]: reference_parse_sheet(
                    file["file_bytes"], sheet_name
                )
                for file in files
            }

        self.data_dir = data_dir
        self.statements = parse_sheets("ledger_workbooks", "Table 1")
        self.task_lists = parse_sheets("task_workbooks", None)
        tables["ledger_sheet_rows"] = [
            row for row in self.data_rows(self.statements) if row["n_cols"] == 6
        ]
        tables["return_tasks"] = [
            row | dict(zip(TASK_COLUMNS, row["cells"]))
            for row in self.data_rows(self.task_lists)
        ]
        self.plain_dir = builders.write_data_folder(output_dir, tables)

    @staticmethod
    def data_rows(sheets: dict) -> list[dict]:
        return [
            {
                "source_file": file,
                "sheet_row": row,
                "n_cols": len(cells),
                "cells": cells,
            }
            for file, sheet in sheets.items()
            if isinstance(sheet, dict)
            for row, cells in sheet.items()
            if row > 1
        ]


@pytest.fixture(scope="module", params=["large_sample_dir", "awkward_dir"])
def unpacked(request, tmp_path_factory) -> ParsedWorkbookData:
    return ParsedWorkbookData(
        request.getfixturevalue(request.param), tmp_path_factory.mktemp("plain")
    )


def get_sheet_width(sheet: dict) -> int:
    return max(map(len, sheet.values()), default=0)


def test_scan_returns_all_data_rows(spark, unpacked):
    expected = [tuple(row.values()) for row in unpacked.data_rows(unpacked.statements)]
    assert_same_rows(
        collect_sorted_rows(workbooks.scan_sheet(spark, unpacked.data_dir)), expected
    )


def test_each_statement_row_is_loaded_or_quarantined(spark, unpacked):
    normalized_sql = f"({ledger.NORMALIZE_LEDGER_SQL})"
    loaded_df = workbooks.ledger_workbook_load(spark, unpacked.data_dir)
    valid_sql = (
        f"SELECT * EXCLUDE (problem) FROM {normalized_sql} WHERE problem IS NULL"
    )
    assert_matches_sql(loaded_df, unpacked.plain_dir, valid_sql)

    quarantine_df = workbooks.ledger_workbook_quarantine(spark, unpacked.data_dir)
    assert quarantine_df.filter("detail IS NULL").isEmpty()
    invalid_sql = f"SELECT source_file, sheet_row, problem FROM {normalized_sql} WHERE problem IS NOT NULL"
    invalid_df = quarantine_df.filter("sheet_row > 1").drop("detail")
    assert_matches_sql(invalid_df, unpacked.plain_dir, invalid_sql)
    assert dict(
        collect_sorted_rows(
            quarantine_df.filter("sheet_row IS NULL"), "source_file", "problem"
        )
    ) == {
        file: sheet if isinstance(sheet, str) else "width"
        for file, sheet in unpacked.statements.items()
        if isinstance(sheet, str) or get_sheet_width(sheet) != 6
    }


def test_summary_metrics_match_sql(spark, unpacked):
    expected_sql = f"""
    WITH t AS (FROM ({ledger.NORMALIZE_LEDGER_SQL}) WHERE problem IS NULL),
    users AS (
        SELECT coalesce(sum(amount) FILTER (txn_type = 'DEBIT'), 0)
                   - coalesce(sum(amount) FILTER (txn_type = 'CREDIT'), 0) AS net,
               min(txn_time) FILTER (txn_type = 'DEBIT' AND user_id IS NOT NULL) AS joined,
               percent_rank() OVER (ORDER BY net) AS standing
        FROM t GROUP BY user_id)
    SELECT count(*) AS txn_count,
           (SELECT DISTINCT amount FROM t WHERE channel = 'IMPS' AND txn_type = 'DEBIT'
            ORDER BY amount DESC LIMIT 1 OFFSET 6) AS seventh_imps_debit,
           count(*) FILTER (channel IN ('UPI', 'IMPS', 'RTGS', 'NEFT')) AS listed_txns,
           median(amount::DOUBLE) FILTER (txn_type = 'CREDIT') AS credit_median,
           (SELECT count(DISTINCT date_trunc('month', joined)) FROM users) AS cohorts,
           (SELECT count(*) FROM users WHERE standing >= 0.9) AS top_users
    FROM t"""
    metrics_df = workbooks.ledger_workbook_analysis(spark, unpacked.data_dir)
    assert_matches_sql(metrics_df, unpacked.plain_dir, expected_sql)


@pytest.mark.parametrize(
    "query", [workbooks.task_workbook_load, workbooks.scan_task_rows]
)
def test_task_workbooks_load_into_task_table(spark, unpacked, query):
    assert_matches_sql(
        query(spark, unpacked.data_dir), unpacked.plain_dir, "FROM return_tasks"
    )


def test_dry_run_from_workbooks(spark, unpacked):
    expected_sql = f"SELECT * EXCLUDE (log_message) FROM ({runs.RETURNS_DRY_RUN_SQL})"
    preview_df = workbooks.task_workbook_dry_run(spark, unpacked.data_dir)
    assert_matches_sql(preview_df, unpacked.plain_dir, expected_sql)


def test_live_run_from_workbooks(spark, unpacked):
    updated_df = workbooks.task_workbook_live_run(spark, unpacked.data_dir)
    expected_sql = f"""
    SELECT {", ".join(updated_df.columns)} FROM ({runs.APPLY_RESULTS_SQL})
    LEFT JOIN (SELECT source_file, sheet_row, success FROM ({runs.RESOLVE_RETURNS_SQL}))
    USING (source_file, sheet_row)"""
    assert_matches_sql(updated_df, unpacked.plain_dir, expected_sql)


def test_ingestion_registers_every_file(spark, unpacked):
    def build_expected_entry(sheet: dict | str) -> tuple:
        if isinstance(sheet, str) or get_sheet_width(sheet) <= 10:
            return (sheet if isinstance(sheet, str) else "narrow"), 0, 0
        statuses = [
            (cells[9] or "").strip().lower() for row, cells in sheet.items() if row > 1
        ]
        return "loaded", len(statuses), statuses.count("pending")

    expected = [
        (file, *build_expected_entry(sheet))
        for file, sheet in unpacked.task_lists.items()
    ]
    assert_same_rows(
        collect_sorted_rows(streams.stream_workbook_intake(spark, unpacked.data_dir)),
        expected,
    )


def test_preview_reports_skipped_files_and_invalid_rows(spark):
    tasks = [builders.task(2), builders.task(3, amount="free")]
    files = {
        "good": builders.make_workbook({"S": builders.make_task_sheet(tasks)}),
        "narrow": builders.make_workbook({"S": builders.make_task_sheet(tasks, 10)}),
        "empty": b"",
    }
    preview = preview_workbooks(
        builders.table(spark, "task_workbooks", builders.make_file_rows(files)),
        builders.table(spark, "platforms", builders.PLATFORMS),
    )
    assert (preview.total, preview.successful, preview.failed) == (1, 0, 1)
    assert collect_sorted_rows(
        preview.quarantine, "source_file", "sheet_row", "problem"
    ) == [
        ("empty", None, "unreadable"),
        ("good", 3, "bad_amount"),
        ("narrow", None, "narrow"),
    ]


def test_directory_load_uses_relative_paths_as_source_file(spark, store, tmp_path):
    office_dir = tmp_path / "in box" / "office é"
    office_dir.mkdir(parents=True)
    content = builders.make_workbook(
        {"S": builders.make_task_sheet([builders.task(5)])}
    )
    (office_dir / "week 1.xlsx").write_bytes(content)
    (office_dir / "cut.xlsx").write_bytes(content[:100])
    (office_dir / "notes.txt").write_text("not a workbook")

    snapshot = load_tasks(read_workbook_folder(spark, str(office_dir.parent)), store)
    keys = collect_sorted_rows(snapshot.read("tasks"), "source_file", "sheet_row")
    assert keys == [("office é/week 1.xlsx", 5)]
    assert collect_sorted_rows(snapshot.read("unreadable_files"), "source_file") == [
        ("office é/cut.xlsx",)
    ]


def test_rerunning_analysis_overwrites_previous_results(spark, store, awkward_dir):
    statements_df = read_table(spark, awkward_dir, "ledger_workbooks")
    all_files_metrics = analyse_workbooks(statements_df, store.root).first()
    single_file_metrics = analyse_workbooks(
        statements_df.filter("source_file = 'inline.xlsx'"), store.root
    ).first()

    snapshot = store.latest()
    assert (
        snapshot.read("ledger").count()
        == single_file_metrics.txn_count
        == all_files_metrics.txn_count / 2
    )
    assert set(snapshot.tables) == {
        *("ledger", "quarantine", "top_ranked", "channel_counts", "channel_totals"),
        *(
            "distribution_stats",
            "density_histogram",
            "normal_fit",
            "box_summary",
            "box_outliers",
        ),
        *("cohort_matrix", "cohort_sizes", "cohort_heat_cells"),
        *("net_leaderboard", "top_percentile_users", "headline_answers"),
    }
    assert snapshot.read("headline_answers").collect() == [single_file_metrics]


def test_seventh_highest_debit_is_stored_when_ties_fill_top_ten(spark, store):
    amounts = [900] * 12 + [800, 700, 600, 500, 400, 300, 200]
    rows = [["05/01/2024", 1, amount, "IMPS", "DEBIT", "t"] for amount in amounts]
    content = builders.make_workbook({"Table 1": dict(enumerate(rows, start=2))})
    statements_df = builders.table(
        spark, "ledger_workbooks", builders.make_file_rows({"a.xlsx": content})
    )
    analyse_workbooks(statements_df, store.root, time_format="dd/MM/yyyy")
    assert collect_sorted_rows(
        store.latest().read("headline_answers"), "seventh_imps_debit"
    ) == [(300,)]
