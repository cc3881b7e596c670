"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same Parquet data."""

import math
import sys
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerflow.queries import all_queries

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB on `data_dir` and return its (name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                parquet_glob = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{parquet_glob}')"
                )
        result = connection.sql(statement)
        return (
            list(zip(result.columns, map(_to_spark_type, result.types))),
            result.fetchall(),
        )


def _to_spark_type(duckdb_type) -> str:
    type_name = str(duckdb_type).lower()
    if type_name.endswith("[]"):
        return f"array<{_to_spark_type(type_name.removesuffix('[]'))}>"
    return {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}.get(
        type_name, type_name
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order, with nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float columns first, so that rounding errors do not reorder them."""

    def value_sort_key(value):
        if isinstance(value, list | tuple):
            return (1, [value_sort_key(item) for item in value])
        return (0, 0) if value is None else (1, value)

    rows = list(rows)
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def row_sort_key(row):
        return [
            value_sort_key(row[i])
            for i in sorted(range(len(row)), key=float_indices.__contains__)
        ]

    return sorted(rows, key=row_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a small tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-300)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, statement)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(collect_sorted_rows(df), expected_rows)
