"""Mix data sources to target weights following a curriculum, using only DataFrame functions.

A source's *schedule* is a piecewise linear function, given as weights at evenly spaced points in
training. Its integral sets the source's target word count, and its cumulative integral gives the
words required from the source by each point in time. Each source cycles through its documents in a
seeded shuffle order. Inverting the cumulative integral at a document's word offset gives its
scheduled time, and a range sort on that time gives the training order.

A null source is treated like any other. Null text has size 0, and documents without words are
never scheduled. Rows are not deduplicated by id, and ties are broken by row content, so results
are deterministic. Empty input gives empty output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import bind_once, split_words
from ledgerflow.operators.joins import join_null_safe, get_shuffle_partitions
from ledgerflow.operators.ranks import with_row_number
from ledgerflow.scratch import checkpoint_reliably

# Split each source into this many slices per task to avoid skew from large sources.
_SLICES_PER_TASK = 4


def build_round_robin_schedules(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Build a `schedule` per `source`, assigning `weights` round-robin by code point, nulls last.

    All sources start with equal weight, and the mix shifts linearly towards the higher-weighted
    ones so that each schedule averages its assigned weight.
    """
    ranked = _with_global_position(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
    initial_weight = F.lit(2.0 * min(weights))
    return ranked.select(
        "source", F.array(initial_weight, 2 * weight - initial_weight).alias("schedule")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    word_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Schedule each document, returning a checkpointed plan with one row per input row and no text.

    A budget of `word_fraction` of all words is allocated to sources by weight. Each target is
    capped at `max_epochs` times the source's size, and the excess is redistributed. Each source
    ends up within half a document of its target. `schedules` has one row per source, with at least
    two non-negative weights; sources without a schedule are excluded from the mix.

    Returns `entry` (a unique id), `row_key`, `doc_id`, `source`, `size`, `source_size`,
    `target` and `due`, the times from 0 to 1 at which the document is sampled.
    """
    word_count = F.size(split_words("text")).cast("bigint")
    doc_sizes = checkpoint_reliably(
        docs.select(_row_key(), "source", word_count.alias("size"))
    )
    sources = _with_targets(doc_sizes, schedules, word_fraction, max_epochs)
    joined = join_null_safe(
        _with_cumulative_words(doc_sizes, seed), sources, ["source"], "inner"
    )

    midpoint = F.col("words_before") + F.col("size") / 2
    epoch_offsets = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size") + midpoint,
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    scheduled_times = F.transform(
        sampled_offsets, lambda offset: _solve_schedule_time(offset / F.col("target"))
    )
    return checkpoint_reliably(
        joined.select(
            F.monotonically_increasing_id().alias("entry"),
            "row_key",
            "row_key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            scheduled_times.alias("due"),
        )
    )


def compute_training_order(plan: DataFrame) -> DataFrame:
    """Return one row per document occurrence, with its `epoch`, `moment` and 1-based `position`."""
    occurrences = plan.select(
        "entry",
        "row_key",
        "doc_id",
        "source",
        "size",
        F.posexplode("due").alias("epoch", "moment"),
    )
    return _with_global_position(occurrences, ["moment", "row_key", "epoch"])


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mix as `position`, `epoch`, `moment` and `document`, range-sorted by position."""
    unique_docs = docs.select(
        _row_key(), F.struct("*").alias("document")
    ).dropDuplicates(["row_key"])
    joined = compute_training_order(plan).join(unique_docs, "row_key")
    return joined.select("position", "epoch", "moment", "document").orderBy("position")


def _row_key() -> Column:
    content_hash = F.xxhash64(F.to_json(F.struct("*")))
    return F.struct("doc_id", content_hash.alias("content")).alias("row_key")


def _with_global_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `position` via a range sort. A constant group key keeps the range offsets in Spark."""
    return with_row_number(df.withColumn("_all", F.lit(0)), order, ["_all"]).drop(
        "_all", "total"
    )


def _with_targets(
    doc_sizes: DataFrame, schedules: DataFrame, word_fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, schedule and cumulative schedule integral at each knot."""
    schedule = F.col("schedule")
    is_valid = (F.size(schedule) > 1) & F.forall(schedule, lambda weight: weight >= 0)
    validation_error = F.raise_error(
        F.lit("a schedule needs two or more weights that are not negative")
    )
    validated = F.when(is_valid, schedule.cast("array<double>")).otherwise(
        validation_error
    )
    schedules = schedules.select("source", validated.alias("schedule"))

    num_segments = F.size(schedule) - 1
    cumulative_areas = F.aggregate(
        F.sequence(F.lit(0), num_segments - 1),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(
            acc, acc[i] + (schedule[i] + schedule[i + 1]) / 2
        ),
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = join_null_safe(source_sizes, schedules, ["source"], "left").withColumn(
        "areas", cumulative_areas
    )
    weight = F.coalesce(F.element_at("areas", -1) / num_segments, F.lit(0.0))
    max_words = F.col("source_size") * float(max_epochs)
    sources = checkpoint_reliably(
        sources.withColumns({"weight": weight, "ceiling": max_words})
    )
    words_per_weight = _solve_words_per_weight(sources, word_fraction)
    return sources.withColumn(
        "target", F.least("ceiling", words_per_weight * F.col("weight"))
    )


def _solve_words_per_weight(sources: DataFrame, word_fraction: float) -> float:
    """Solve for words per unit weight by water-filling, until no more sources hit their cap."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = words_per_weight * F.col("weight") >= F.col("ceiling")
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("ceiling")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (word_fraction * total_words - capped_words) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _with_cumulative_words(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add `words_before`, each document's word offset in its source, via per-slice prefix sums."""
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(doc_sizes)
    shuffle_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key"), 1)
    sliced = doc_sizes.withColumns(
        {"draw": shuffle_key, "slice": F.floor(shuffle_key * (num_slices / 2.0**63))}
    )

    slice_totals = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    slice_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("slice")
    ) - F.col("words")
    offsets = slice_totals.select("source", "slice", slice_offset.alias("offset"))

    slice_window = Window.partitionBy("source", "slice").orderBy("draw", "row_key")
    running_total = F.sum("size").over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = join_null_safe(sliced, offsets, ["source", "slice"], "inner")
    words_before = F.col("offset") + running_total - F.col("size")
    return joined.select(*doc_sizes.columns, words_before.alias("words_before"))


def _solve_schedule_time(target_fraction: Column) -> Column:
    """Return the time when a source reaches this fraction of its target, by solving a quadratic."""
    areas = F.col("areas")
    schedule = F.col("schedule")
    target_area = target_fraction * F.element_at(areas, -1)

    def solve_in_segment(segment: Column) -> Column:
        weight = schedule[segment]
        remaining_area = target_area - areas[segment]
        slope = schedule[segment + 1] - weight
        root = F.sqrt(
            F.greatest(weight * weight + 2 * slope * remaining_area, F.lit(0.0))
        )
        return (segment + 2 * remaining_area / (weight + root)) / (F.size(schedule) - 1)

    return bind_once(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_in_segment
    )
