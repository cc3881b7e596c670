"""Column expressions for arrays of zero-based, half-open spans (`start`, `end`)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import bind_once


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def null_to_empty_spans(spans: Column | str) -> Column:
    return F.coalesce(spans, F.array().cast("array<struct<start: int, end: int>>"))


def merge_spans(start: Column, end: Column) -> Column:
    """Aggregate one text's spans into a sorted array, merging overlapping or adjacent spans."""
    spans = F.collect_set(span(start, end))

    # With starts and ends sorted separately, there is a gap wherever a start exceeds the previous end.
    def merge_endpoints(endpoints: Column) -> Column:
        starts, ends = endpoints[0], endpoints[1]
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return bind_once(
        F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"])),
        merge_endpoints,
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in [0, `length`) around sorted, disjoint `spans`. Some gaps may be empty."""
    return F.zip_with(
        F.concat(F.array(F.lit(0)), spans["end"]),
        F.concat(spans["start"], F.array(length)),
        span,
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, zero, lambda acc, x: acc + x.end - x.start)
