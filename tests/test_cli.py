"""End-to-end CLI tests covering typical operator workflows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerflow.cli import main
from ledgerflow.sources.tables import table_path
from tests.comparison import QUERIES


@pytest.fixture
def run(spark, store, capsys):
    def run_cli(*args) -> str:
        main([*map(str, args), "--store", store.root])
        return capsys.readouterr().out

    return run_cli


def extract_workbooks(data_dir: str, table: str, output_dir: Path) -> Path:
    output_dir.mkdir()
    for row in pq.read_table(table_path(data_dir, table)).to_pylist():
        (output_dir / row["source_file"]).write_bytes(row["file_bytes"])
    return output_dir


def test_loads_statements_and_generates_report(run, store, awkward_dir, tmp_path):
    statements_dir = extract_workbooks(
        awkward_dir, "ledger_workbooks", tmp_path / "statements"
    )
    assert "missing_sheet" in run("load-ledger", statements_dir)
    assert "insert" in run("merge-exports", "--data", awkward_dir)
    assert "net_leaderboard" in run("report", "--format", "csv")
    assert "Kurtosis" in run("show", "distribution_stats")
    transaction_count = store.latest().read("ledger").count()
    assert f"{transaction_count}|" in run("sql", "SELECT count(*) FROM transactions")


def test_loads_tasks_processes_returns_and_exports_results(
    run, store, awkward_dir, tmp_path
):
    load_output = run(
        "load-tasks",
        extract_workbooks(awkward_dir, "task_workbooks", tmp_path / "lists"),
    )
    assert "empty.xlsx" in load_output
    assert "[DRY RUN]" in run("run-returns", "--data", awkward_dir, "--dry-run")
    assert store.versions() == [1]
    run("run-in-steps", "--data", awkward_dir, "--steps", 1, "--run-time", "2025-02-03")
    assert (
        not store.latest()
        .read("tasks")
        .filter("processed_at = '2025-02-03T00:00:00'")
        .isEmpty()
    )
    run("commit-results", "--data", awkward_dir)
    run("show", "tasks", "--version", 1, "--out", tmp_path / "copy")
    assert (
        pq.read_table(tmp_path / "copy").num_rows
        == store.latest().read("tasks").count()
    )
    run("export-tasks", tmp_path / "answers")
    loaded_files = {row.source_file for row in store.latest().read("tasks").collect()}
    assert {file.name for file in (tmp_path / "answers").glob("*.xlsx")} == loaded_files


def test_streams_observations_from_directory(run, store, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        pq.read_table(table_path(awkward_dir, "observations")), input_dir / "1.parquet"
    )
    run("adopt", "tasks", table_path(awkward_dir, "return_tasks"))
    with pytest.raises(SystemExit, match="--evidence"):
        run("follow", "observations", input_dir)
    run("follow", "observations", input_dir, "--evidence", awkward_dir)
    run("compact", "results")
    assert "Return Placed" in run("show", "results", "--rows", 500)
    run("compact", "tasks")
    assert "v000003-" in run("unneeded", "--keep", 1)


def test_runs_query_by_name(spark, awkward_dir, capsys):
    main(["query", "ledger_profile", "--data", awkward_dir])
    assert "2024-12-31" in capsys.readouterr().out


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
