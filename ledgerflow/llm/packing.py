"""Bin-pack document pieces into training sequences without splitting them further.

Spark computes a histogram of piece lengths, which has at most one row per possible length, and
`plan_packing` converts it to slot ranges. Spark then ranks the pieces within each length and
derives each piece's sequence id and offset arithmetically from its rank.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import integer_divide
from ledgerflow.llm.packing_plan import (
    NUM_LENGTH_GROUPS,
    SMALL_PIECE_FRACTION,
    SlotRange,
    plan_packing,
)
from ledgerflow.llm.tokenization import SEQUENCE_TOKENS
from ledgerflow.operators.joins import join_lookup, get_shuffle_partitions
from ledgerflow.operators.ranks import with_row_number
from ledgerflow.scratch import checkpoint_reliably, written
from ledgerflow.sources.tables import create_small_dataframe

# Frequent lengths are salted into slices for ranking, with this many slices per task on average.
_SLICES_PER_TASK = 16
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def pack_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    num_groups: int = NUM_LENGTH_GROUPS,
    small_fraction: float = SMALL_PIECE_FRACTION,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with at least `doc_id`, `piece` and `length`.

    Sequence ids start at 0, and pieces are contiguous from offset 0. Existing columns with either
    name are replaced. Duplicate rows each get a slot, and ties are broken by `doc_id` and `piece`.
    A length that is null or outside 1 to `capacity` raises an error. Empty input gives empty output.
    """
    spark = pieces.sparkSession
    input_df = pieces.drop("sequence_id", "offset")
    materialized = written(
        input_df.select("length", F.struct("*").alias("row")), "pieces"
    )
    # Lengths above the capacity are rejected later; clamping keeps the histogram bounded until then.
    clamped_length = F.least(F.greatest("length", F.lit(0)), F.lit(capacity + 1))
    histogram = dict(materialized.groupBy(clamped_length).count().collect())
    plan = plan_packing(histogram, capacity, num_groups, small_fraction)
    slots = create_small_dataframe(
        spark, plan, ", ".join(f"{name} bigint" for name in SlotRange._fields)
    )

    rank = F.col("rank")
    assigned = _with_rank_by_length(materialized, histogram).join(
        F.broadcast(slots), "length"
    )
    assigned = assigned.filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    )
    slot_index = rank - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    return assigned.select(
        "row.*",
        (F.col("first_sequence") + integer_divide(slot_index, per_sequence)).alias(
            "sequence_id"
        ),
        (F.col("offset") + slot_index % per_sequence * F.col("length")).alias("offset"),
    )


def pack_sequences_in_order(
    pieces: DataFrame, order: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack into as many sequences as `pack_sequences`, with ids that follow the `order` column.

    Pieces of equal length are interchangeable. Sequences are renumbered to spread each length's
    slots across the id range, and pieces of that length fill them in order, nulls first, with ties
    broken by `doc_id` and `piece`. Ordering is therefore exact within a length. Across lengths it
    is approximate and improves with more pieces, if each length is evenly distributed over `order`.
    """
    input_df = pieces.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id()
    materialized = written(
        input_df.select(row_id.alias("entry"), F.struct("*").alias("row")), "ordered"
    )
    piece_lengths = materialized.select("row.doc_id", "row.piece", "row.length")
    slots = _permute_sequence_ids(
        checkpoint_reliably(
            pack_sequences(piece_lengths, capacity).drop("doc_id", "piece")
        )
    )
    slots = with_row_number(slots, ["sequence_id", "offset"], ["length"])

    sort_key = F.struct(
        F.col("row")[order].alias("order"), "row.doc_id", "row.piece"
    ).alias("turn")
    ranked = with_row_number(
        materialized.select("entry", "row.length", sort_key),
        ["turn", "entry"],
        ["length"],
    )
    assigned = ranked.join(slots.hint("merge"), ["length", "position"])
    return materialized.join(assigned.hint("merge"), "entry").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _permute_sequence_ids(slots: DataFrame) -> DataFrame:
    """Permute sequence ids with a golden-ratio stride, which spreads consecutive ids evenly."""
    num_sequences = (slots.agg(F.max("sequence_id")).first()[0] or 0) + 1
    stride = round(_INVERSE_GOLDEN_RATIO * num_sequences)
    while math.gcd(stride, num_sequences) > 1:
        stride += 1
    permuted_id = F.col("sequence_id").cast("decimal(19,0)") * stride % num_sequences
    return slots.withColumn("sequence_id", permuted_id.cast("bigint"))


def _with_rank_by_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a 0-based `rank` within each length, salting lengths in proportion to their token count."""
    total_tokens = sum(length * count for length, count in histogram.items())
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(pieces)
    salt_counts = [
        (length, 1 + num_slices * length * count // total_tokens)
        for length, count in histogram.items()
    ]
    salt_counts = create_small_dataframe(
        pieces.sparkSession, salt_counts, "length bigint, ways bigint"
    )
    salt = F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.col("ways"))
    sliced = pieces.join(F.broadcast(salt_counts), "length").select(
        "length", "row", salt.alias("slice")
    )

    slice_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    slice_counts = sliced.groupBy("length", "slice").count()
    offsets = checkpoint_reliably(
        slice_counts.select("length", "slice", slice_offset.alias("before"))
    )
    slice_window = Window.partitionBy("length", "slice").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("before") + F.row_number().over(slice_window) - 1
    return join_lookup(sliced, offsets, ["length", "slice"]).withColumn("rank", rank)
