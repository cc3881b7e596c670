"""Skew-resistant joins that check a table's size before broadcasting it.

The data is heavily skewed: one shop has most of the tasks, and one account or order may make up
a third of a table. A plain shuffle join would send all of those rows to a single Spark task.
All joins in this module are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from ledgerflow.scratch import checkpoint_reliably

BROADCAST_LIMIT_CONF_KEY = "spark.ledgerflow.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# A salted join divides a hot key into splits a quarter the size of an average task. Keys are
# counted in hash buckets much smaller than a split, so few non-skewed keys get salted with it.
SPLITS_PER_TASK = 4
BUCKETS_PER_SPLIT = 16

# Conservative estimates, in bytes, of the hash table overhead per row and the fixed size per field.
_ROW_BYTES = 32
_FIELD_BYTES = 16


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `lookup` table with unique join keys; `how` is inner or any left join.

    Uses a broadcast join if the lookup fits the broadcast limit and a salted join otherwise.
    The size check means the lookup is read twice, so pass a stored or checkpointed table.
    """
    if fits_broadcast(lookup):
        return join_null_safe(rows, F.broadcast(lookup), on, how)
    return join_salted(rows, lookup, on, how)


def join_salted(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each hot key in `rows` in proportion to its row count.

    Rows are first counted by hash bucket of the join key, which needs very little shuffling, and
    only lookup rows in skewed buckets are replicated. The salt is derived from the input partition
    ID: unlike a row hash it spreads exact duplicates, and unlike a random number it is
    deterministic across task retries.
    """
    num_splits = SPLITS_PER_TASK * get_shuffle_partitions(rows)
    bucket = F.pmod(F.xxhash64(*on), F.lit(BUCKETS_PER_SPLIT * num_splits))
    skewed_buckets = F.broadcast(
        _find_skewed_buckets(rows.select(bucket.alias("_bucket")), num_splits)
    )
    salt_factor = F.coalesce("_ways", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.withColumn("_bucket", bucket).join(
            skewed_buckets, "_bucket", "left"
        )
        return bucketed.select(*df.columns, salt.alias("_salt"))

    # Align the join key types, since equal values of different types can hash differently.
    lookup = lookup.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in on}
    )
    salted_rows = add_salt(rows, F.spark_partition_id() % salt_factor)
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), salt_factor - 1))
    )
    return join_null_safe(salted_rows, replicated_lookup, [*on, "_salt"], how).drop(
        "_salt"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe equi-join on the named columns, keeping the key columns from `left`."""
    aliases = {key: f"_right_{key}" for key in on}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` fits the broadcast limit, or a sort-merge join otherwise.

    Intended for stored tables in joins without key skew. By default Spark decides by file size,
    and keys compress so well that it would broadcast tables that are many times larger in memory.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def with_scalar_columns(rows: DataFrame, aggregate_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row using a scalar subquery."""
    with_struct = rows.withColumn(
        "_single", aggregate_df.select(F.struct("*")).scalar()
    )
    return with_struct.select(*rows.columns, "_single.*")


def collect_as_literals(aggregate_df: DataFrame) -> dict[str, Column]:
    """Eagerly collect a single-row aggregate and return a typed literal for each column."""
    field_values = zip(aggregate_df.schema, aggregate_df.first())
    return {
        field.name: F.lit(value).cast(field.dataType) for field, value in field_values
    }


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated in-memory size of `df` is within the broadcast limit."""
    limit = get_broadcast_limit(df)
    if limit <= 0:
        return False
    field_sizes = (
        _estimate_size_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    row_bytes = sum(field_sizes, F.lit(_ROW_BYTES).cast("bigint"))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the session's broadcast size limit in bytes."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
        return sum(field_sizes, _FIELD_BYTES)
    if isinstance(data_type, StringType | BinaryType):
        return _FIELD_BYTES + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, AtomicType):
        return _FIELD_BYTES
    raise TypeError(f"cannot measure a nested {data_type.typeName()}; flatten it first")


def _find_skewed_buckets(buckets: DataFrame, num_splits: int) -> DataFrame:
    """Return the buckets larger than one split, each with its salt factor in `_ways`.

    The result always has fewer than `num_splits` rows, regardless of the data.
    """
    counts = buckets.groupBy("_bucket").count()
    split_size = counts.agg(F.sum("count") / num_splits).scalar()
    salt_factor = F.ceil(F.col("count") / split_size).cast("int")
    return checkpoint_reliably(
        counts.select("_bucket", salt_factor.alias("_ways")).filter(F.col("_ways") > 1)
    )
