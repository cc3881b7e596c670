"""Exact ranks and row numbers without processing a whole table or group in a single task.

Spark's ranking functions process each window partition in one task. This module range-partitions
the sort order into slices instead. Rows are ranked within their slice, then offset by the total
size of the preceding slices, which comes from a small lookup table.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import integer_divide
from ledgerflow.operators.joins import join_lookup, get_shuffle_partitions
from ledgerflow.operators.sketches import estimate_quantiles
from ledgerflow.scratch import checkpoint_reliably

# Use several slices per task to balance task sizes.
SLICES_PER_TASK = 8

PositionFilter = Callable[[Column, Column, Column], Column]


def with_count_below(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    wanted: PositionFilter | None = None,
) -> DataFrame:
    """Add `below`, the count of rows in the group with a strictly lower value, and `total`.

    `total` is the group's row count. `value_col` must be numeric, and nulls sort first. `df` is
    scanned three times, so checkpoint it first. If `weight` is given, values must be distinct
    within a group, and that column holds the number of rows that each one represents.

    `wanted(first, last, total)` returns whether the caller needs any zero-based position from
    `first` to `last`. Slices that fail this predicate are counted, but not sorted or returned.
    """
    sliced = _with_range_slices(df, value_col)
    sizes = sliced.groupBy(*by, "_slice").agg(
        F.sum(weight or F.lit(1)).alias("_size"),
        F.min(value_col).eqNullSafe(F.max(value_col)).alias("_all_tied"),
    )
    slices = _with_offsets(sizes, by)
    if wanted:
        first = F.col("_offset")
        slices = slices.filter(
            wanted(first, first + F.col("_size") - 1, F.col("total"))
        )

    # A frequent value gets its own slice. Its rows all have the same rank, so the slice can be
    # salted across any number of tasks to avoid skew.
    salt = F.when(F.col("_all_tied"), F.spark_partition_id())
    rows = _join_slices(sliced, slices, by).withColumn("_spread", salt)
    slice_window = Window.partitionBy(*by, "_slice", "_spread").orderBy(value_col)
    if weight:
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        below_in_slice = F.sum(weight).over(running_window) - F.col(weight)
    else:
        below_in_slice = F.rank().over(slice_window) - 1
    return rows.select(
        *df.columns, (F.col("_offset") + below_in_slice).alias("below"), "total"
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number within the group, and `total`, the group size.

    `order` should have no ties. The slices are the partitions of a distributed sort, which is
    checkpointed because Spark may choose different range boundaries each time it sorts.
    """
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    rows = checkpoint_reliably(df.orderBy(*by, *order).withColumns(id_columns))
    sizes = rows.groupBy(*by, "_slice").agg(
        F.count("*").alias("_size"), F.min("_serial").alias("_first_serial")
    )
    position = F.col("_offset") + F.col("_serial") - F.col("_first_serial") + 1
    numbered = _join_slices(rows, _with_offsets(sizes, by), by)
    return numbered.select(*df.columns, position.alias("position"), "total")


def ntile_from_row_number(position: Column, total: Column, num_tiles: int) -> Column:
    """Compute SQL NTILE from a row number. Tile sizes differ by at most one, larger tiles first."""
    size = integer_divide(total, F.lit(num_tiles))
    num_larger_tiles = total % num_tiles
    in_larger_tile = position <= num_larger_tiles * (size + 1)
    index = F.when(in_larger_tile, integer_divide(position - 1, size + 1)).otherwise(
        integer_divide(position - 1 - num_larger_tiles, size)
    )
    return (index + 1).cast("int")


def _with_range_slices(df: DataFrame, value_col: str) -> DataFrame:
    """Add `_slice`, a range bucket of `value_col`. Null and each cut point get their own slice.

    The cut points are approximate quantiles. They only affect how balanced the slices are, and
    any frequent value will be one of them.
    """
    slices = SLICES_PER_TASK * get_shuffle_partitions(df)
    probabilities = [index / slices for index in range(1, slices)]
    cuts = estimate_quantiles(df, value_col, probabilities, sketch_size=8 * slices) or [
        0.0
    ]
    splits = sorted(
        {-math.inf, *cuts, *(math.nextafter(cut, math.inf) for cut in cuts), math.inf}
    )
    bucketed = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="_slice"
    ).transform(df)
    return bucketed.withColumn(
        "_slice", F.coalesce(F.col("_slice").cast("int"), F.lit(-1))
    )


def _with_offsets(sizes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each slice's `_offset` and its group's `total`.

    The number of slices per group is bounded by the shuffle partition count, regardless of group
    size. Only the number of groups can grow with the data.
    """
    if by:
        running_window = Window.partitionBy(*by).orderBy("_slice")
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offset = F.sum("_size").over(running_window) - F.col("_size")
        return sizes.withColumns(
            {"_offset": offset, "total": F.sum("_size").over(full_window)}
        )
    slices = sizes.toArrow().sort_by("_slice")
    counts = slices["_size"].to_numpy()
    slices = slices.append_column("_offset", pa.array(counts.cumsum() - counts))
    slices = slices.append_column("total", pa.repeat(counts.sum(), len(counts)))
    return sizes.sparkSession.createDataFrame(slices)


def _join_slices(rows: DataFrame, slices: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join rows to their slice metadata.

    Ungrouped slices are bounded in number and safe to broadcast. Grouped slices need a size check.
    """
    if by:
        return join_lookup(rows, checkpoint_reliably(slices), [*by, "_slice"])
    return rows.join(F.broadcast(slices), "_slice")
