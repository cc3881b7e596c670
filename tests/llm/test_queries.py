import re

import pytest

import corpus_pipeline
from ledgerflow.llm import queries
from ledgerflow.llm.__main__ import main
from ledgerflow.llm.corpus import SCHEMAS, read_corpus
from ledgerflow.sources.tables import create_small_dataframe, table_path
from tests.activity import watching
from tests.comparison import assert_matches_sql

QUERIES = queries.ALL_QUERIES | {"pipeline": corpus_pipeline.run}


@pytest.fixture(scope="module", params=[0, 2], ids=["no rows", "only nulls"])
def blank_corpus(spark, tmp_path_factory, request):
    """Return a directory of empty or all-null tables and the row count per table."""
    data_dir = str(tmp_path_factory.mktemp("blank-corpus"))
    for name, schema in SCHEMAS.items():
        rows = [(None,) * len(schema.split(","))] * request.param
        create_small_dataframe(spark, rows, schema).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir, request.param


@pytest.mark.parametrize("name", QUERIES)
def test_output_row_count_for_empty_and_all_null_tables(spark, blank_corpus, name):
    data_dir, row_count = blank_corpus
    assert len(QUERIES[name](spark, data_dir).collect()) == (
        0 if name == "pipeline" else row_count
    )


def test_passage_dedup_matches_reference_sql_on_sample(spark, sample_dir):
    result_df = queries.passage_dedup(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries.PASSAGE_DEDUP_SQL)


@pytest.mark.parametrize(
    "query", [queries.curriculum_mix, queries.document_fingerprints]
)
def test_mix_and_fingerprint_plans_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, tmp_path, query
):
    with watching(spark, tmp_path) as activity:
        assert (
            len(query(spark, sample_dir).collect())
            == read_corpus(spark, sample_dir).count()
        )
    assert activity.plans
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(activity.plans)
    )


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(["url_verdicts", "--data", sample_dir, "--out", str(tmp_path / "verdicts")])
    output_df = spark.read.parquet(str(tmp_path / "verdicts"))
    assert output_df.count() == read_corpus(spark, sample_dir, "pages").count()
