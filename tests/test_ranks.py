"""Compare the distributed ranking operators with Spark's single-task window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators.ranks import (
    ntile_from_row_number,
    with_count_below,
    with_row_number,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def values(spark):
    """Return skewed data with nulls and large decimals that are indistinguishable as doubles."""
    return spark.range(0, 6000, 1, 12).selectExpr(
        "id",
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 'small' ELSE 'large' END AS team",
        """CAST(CASE WHEN id % 3 = 0 THEN 50 WHEN id % 17 = 0 THEN NULL
                     WHEN id % 7 = 0 THEN 100000000000000000000 + id % 4 * 0.01
                     ELSE pmod(hash(id), 20000) * 0.01 - 60 END AS DECIMAL(28,2)) AS value""",
    )


@pytest.mark.parametrize("partitions", ["1", "13"])
@pytest.mark.parametrize("by", [[], ["team"]])
def test_count_below_equals_rank_minus_one(configure, values, by, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    window = Window.partitionBy(*by)
    rank = F.rank().over(window.orderBy("value"))
    expected_df = values.select("*", rank - 1, F.count("*").over(window))
    assert collect_sorted_rows(
        with_count_below(values, "value", by)
    ) == collect_sorted_rows(expected_df)


def test_weights_are_equivalent_to_repeated_rows(values):
    weighted_df = with_count_below(
        values.groupBy("value").count(), "value", weight="count"
    )
    unweighted_df = (
        with_count_below(values, "value").select("value", "below", "total").distinct()
    )
    assert collect_sorted_rows(weighted_df.drop("count")) == collect_sorted_rows(
        unweighted_df
    )


def test_pruned_slices_are_excluded_but_still_counted(values):
    top_df = with_count_below(
        values, "value", wanted=lambda _, last, total: last >= 0.8 * total
    )
    full_df = with_count_below(values, "value")
    assert top_df.count() < 2000
    assert collect_sorted_rows(top_df.filter("below >= 4800")) == collect_sorted_rows(
        full_df.filter("below >= 4800")
    )


def test_skewed_value_is_ranked_across_multiple_partitions(configure, values):
    configure({"spark.sql.adaptive.enabled": "false"})
    ranked_df = with_count_below(values, "value").withColumn(
        "task", F.spark_partition_id()
    )
    tied_rows = ranked_df.filter("value = 50").collect()
    assert len({row.task for row in tied_rows}) >= 4
    assert len({row.below for row in tied_rows}) == 1


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_number_matches_builtin_across_partitions(configure, values, by):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order_by = [F.desc_nulls_last("value"), "id"]
    window = Window.partitionBy(*by)
    row_number = F.row_number().over(window.orderBy(order_by))
    expected_df = values.select("*", row_number, F.count("*").over(window))
    assert collect_sorted_rows(
        with_row_number(values, order_by, by)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("tiles", [1, 3, 10])
def test_ntile_from_row_number_matches_builtin(spark, tiles):
    df = spark.range(1, 61).selectExpr(
        "id AS total", "explode(sequence(1, id)) AS position"
    )
    expected = F.ntile(tiles).over(Window.partitionBy("total").orderBy("position"))
    actual = ntile_from_row_number(F.col("position"), F.col("total"), tiles)
    assert collect_sorted_rows(df.select("*", actual)) == collect_sorted_rows(
        df.select("*", expected)
    )
