"""Bottom-k MinHash sketches of documents, built with DataFrame functions only.

A sketch is the sorted array of the k smallest distinct hashes of a text's word shingles: a
uniform sample that is consistent across texts containing those shingles (Broder, 1997). Partial
sketches can be merged into the sketch of their union. Below k shingles all estimates are exact.

A text shorter than the shingle size has a single shingle containing all its words. A null or blank
text has an empty sketch, whose resemblance is 1 to another empty sketch and 0 to any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import bind_once, null_to_empty, split_words

SKETCH_SIZE = 64
SHINGLE_WORDS = 5

# Long texts are sketched in chunks of this many shingles to keep the sorted arrays small.
_SHINGLES_PER_CHUNK = 4096
_HASH_RANGE = 2.0**63


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text column."""
    empty = F.array().cast("array<bigint>")

    def build_sketch(word_hashes: Column) -> Column:
        last_start = F.greatest(F.size(word_hashes) - shingle_size + 1, F.lit(1))

        def hash_shingle(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(F.slice(word_hashes, start, shingle_size)), 1
            )

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + _SHINGLES_PER_CHUNK - 1, last_start)
            )
            return merge(acc, F.transform(starts, hash_shingle), k)

        chunk_starts = F.sequence(F.lit(1), last_start, F.lit(_SHINGLES_PER_CHUNK))
        return F.when(
            F.size(word_hashes) > 0, F.aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    return bind_once(
        F.transform(split_words(text), lambda word: F.xxhash64(word)), build_sketch
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_group(
    df: DataFrame, group_cols: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Aggregate the `sketch` column into one sketch per group, such as a source's documents.

    Spark applies the rank limit before the shuffle, so each task sends at most k hashes per group.
    """
    hashes_df = df.select(
        *group_cols, F.explode_outer("sketch").alias("_hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.asc_nulls_last("_hash"))
    )
    bottom_k_df = hashes_df.withColumn("_rank", rank).filter(F.col("_rank") <= k)
    return bottom_k_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list("_hash")).alias("sketch")
    )


def resemblance(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets from their sketches."""

    def estimate_jaccard(union: Column) -> Column:
        intersection = F.array_intersect(F.array_intersect(left, right), union)
        return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))

    return bind_once(merge(left, right, k), estimate_jaccard)


def containment(inner: Column, outer: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of `inner`'s shingles that also occur in `outer`.

    Returns null if `outer` is so much larger that all of `inner`'s hashes exceed its k-th hash.
    """
    comparable = F.filter(
        inner, lambda value: (F.size(outer) < k) | (value <= F.get(outer, k - 1))
    )
    fraction = F.try_divide(F.size(F.array_intersect(inner, outer)), F.size(comparable))
    return F.when(F.size(inner) == 0, 1.0).otherwise(fraction)


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (KMV estimator)."""
    estimate = (k - 1) * _HASH_RANGE / F.get(hashes, k - 1)
    return F.when(F.size(hashes) < k, F.size(hashes)).otherwise(estimate)


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def compare_texts(
    docs_df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    k: int = SKETCH_SIZE,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Compare `text_col` with each of `other_cols` in the same row, such as its later revisions.

    Returns the input row as `document`, the `sketch` and `distinct_shingles` of `text_col`, and an
    `others` struct. The struct has one field per other column, holding its `sketch`, its
    `resemblance` to `text_col` and the `containment` of `text_col` in it. Rows are processed
    independently, without a shuffle, so ids, ties and duplicate rows need no special handling.
    Empty input produces an empty result.
    """
    sketches = F.array(
        *(sketch(name, k, shingle_size) for name in (text_col, *other_cols))
    )
    sketched_df = docs_df.select(
        F.struct("*").alias("document"), sketches.alias("sketches")
    )
    base_sketch = F.col("sketches")[0]

    def compare_to_base(other_sketch: Column) -> Column:
        return F.struct(
            other_sketch.alias("sketch"),
            resemblance(base_sketch, other_sketch, k).alias("resemblance"),
            containment(base_sketch, other_sketch, k).alias("containment"),
        )

    fields = (
        compare_to_base(F.col("sketches")[i]).alias(name)
        for i, name in enumerate(other_cols, 1)
    )
    return sketched_df.select(
        "document",
        base_sketch.alias("sketch"),
        distinct_shingles(base_sketch, k).alias("distinct_shingles"),
        F.struct(*fields).alias("others"),
    )
