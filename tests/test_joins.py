import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import bloom, joins
from ledgerflow.scratch import written
from tests.comparison import collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Return skewed data: a third of the rows are exact duplicates, and a tenth of the rest have a null key."""
    is_hot_key = F.col("id") % 3 == 0
    key = F.when(is_hot_key, 0).when(F.col("id") % 10 != 1, F.col("id"))
    return spark.range(0, 6000, 1, 16).select(
        key.alias("key"), F.when(~is_hot_key, F.col("id")).alias("payload")
    )


@pytest.fixture
def lookup(spark):
    key = F.when(F.col("id") != 2, F.col("id")).cast("int")
    name = F.col("id").cast("string")
    return spark.range(0, 6000, 2).select(key.alias("key"), name.alias("name"))


@pytest.mark.parametrize("limit", ["0", "1000000"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [joins.join_lookup, bloom.join_few])
def test_lookup_matches_null_safe_join_at_any_broadcast_limit(
    configure, rows, lookup, join, how, limit
):
    configure({joins.BROADCAST_LIMIT_CONF_KEY: limit})
    right_df = lookup.withColumnRenamed("key", "other")
    expected_df = rows.join(right_df, F.expr("key <=> other"), how).drop("other")
    actual_df = join(rows, lookup, ["key"], how)
    assert actual_df.columns == expected_df.columns
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("without_broadcasts")
def test_salting_spreads_exact_duplicates_across_partitions(configure, rows, lookup):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = joins.join_salted(rows, lookup, ["key"], "left")
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter("key = 0")
    partition_sizes = [
        row["count"] for row in hot_key_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 2000
    assert len(partition_sizes) >= 4 and max(partition_sizes) < 1000


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_join_partitioning_is_deterministic(configure, rows, lookup):
    configure({"spark.sql.adaptive.enabled": "false"})

    def collect_partition_assignments() -> list[tuple]:
        joined_df = joins.join_salted(rows, lookup, ["key"], "left")
        return collect_sorted_rows(joined_df.withColumn("task", F.spark_partition_id()))

    assert collect_partition_assignments() == collect_partition_assignments()


def test_large_table_that_compresses_well_is_not_broadcast(spark, configure, capsys):
    configure({joins.BROADCAST_LIMIT_CONF_KEY: "1000000"})
    compressible_df = written(
        spark.range(1000).withColumn("text", F.lit("x" * 10_000)), "texts"
    )
    spark.range(10**9).join(joins.broadcast_if_small(compressible_df), "id").explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_fits_broadcast_counts_string_bytes_and_rejects_nested_types(spark, configure):
    configure({joins.BROADCAST_LIMIT_CONF_KEY: "10000"})
    assert joins.fits_broadcast(spark.range(3).select(F.lit("short").alias("text")))
    assert not joins.fits_broadcast(
        spark.range(3).select(F.lit("long" * 1000).alias("text"))
    )
    with pytest.raises(TypeError, match="nested"):
        joins.fits_broadcast(spark.range(3).select(F.array("id").alias("ids")))


def test_bloom_prefilter_prunes_rows_when_keys_exceed_broadcast_limit(spark, configure):
    df = spark.range(100_000)
    keys_df = spark.range(5000)
    assert bloom.bloom_prefilter(df, keys_df).count() == 5000
    configure({joins.BROADCAST_LIMIT_CONF_KEY: "100"})
    filtered_df = bloom.bloom_prefilter(df, keys_df)
    assert (
        filtered_df.filter("id < 5000").count() == 5000 and filtered_df.count() < 6500
    )


def test_saturated_bloom_filter_has_no_false_negatives(spark):
    candidates_df, unmatched_df = bloom.KeyBloomFilter(
        spark.range(5000), max_bytes=512
    ).split(spark.range(9000))
    assert (
        unmatched_df.filter("id < 5000").isEmpty()
        and candidates_df.count() + unmatched_df.count() == 9000
    )
