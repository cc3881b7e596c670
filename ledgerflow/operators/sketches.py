"""Mergeable sketches of large tables.

Each input partition produces a sketch of up to a few hundred kilobytes, and a plain aggregation
would merge them all in one task. That does not scale to a million partitions, so the sketches are
merged in two stages.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of partial sketches per group in the final merge.
FAN_IN = 512
LARGEST_KLL_SIZE = 65535


def build_group_sketches(
    df: DataFrame,
    by: Sequence[str],
    sketch_agg: Column,
    merge_agg: Callable[[str], Column],
) -> DataFrame:
    """Return the exact row count (`rows`) and the merged `sketch` for each group."""
    salted_groups = df.withColumn("_lane", F.spark_partition_id() % FAN_IN).groupBy(
        *by, "_lane"
    )
    partial_sketches = salted_groups.agg(
        F.count("*").alias("rows"), sketch_agg.alias("sketch")
    )
    return partial_sketches.groupBy(*by).agg(
        F.sum("rows").alias("rows"), merge_agg("sketch").alias("sketch")
    )


def estimate_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], sketch_size: int
) -> list[float]:
    """Return approximate quantiles of `column` as doubles, or an empty list if it has no values.

    KLL sketches are non-deterministic, so the quantiles are collected once rather than left in a
    lazy plan.
    """
    size = min(sketch_size, LARGEST_KLL_SIZE)
    sketch_agg = F.kll_sketch_agg_double(F.col(column).cast("double"), size)
    global_sketch = build_group_sketches(
        df.filter(F.isnotnull(column)),
        [],
        sketch_agg,
        lambda sketch_col: F.kll_merge_agg_double(sketch_col, size),
    )
    # Use a single string literal, because `lit` on a list builds one expression per element.
    probability_array = F.split(F.lit(" ".join(map(str, probabilities))), " ").cast(
        "array<double>"
    )
    quantiles = F.when(
        F.col("rows") > 0, F.kll_sketch_get_quantile_double("sketch", probability_array)
    )
    return global_sketch.select(quantiles).first()[0] or []
