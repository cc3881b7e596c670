"""Compare queries with their reference SQL on sample data, edge cases and empty tables."""

import pytest

from tests.comparison import QUERIES, SQL_STATEMENTS, assert_matches_sql


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), sample_dir, SQL_STATEMENTS[name]
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    single_row_results = {
        "normal_fit_distance": [(0, None, None)],
        "ledger_workbook_analysis": [(0, None, 0, None, 0, 0)],
    }
    result_df = QUERIES[name](spark, empty_dir)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result_df, empty_dir, SQL_STATEMENTS[name])
    else:
        assert result_df.collect() == single_row_results.get(name, [])
