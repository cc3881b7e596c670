"""Exact substring deduplication using sharded suffix arrays.

Spark partitions the data so that equal substrings always land in the same shard. Regions with
unique anchors cannot repeat and are filtered out. The remaining regions become candidate
*passages*, grouped so that each group holds all occurrences of its anchors. Identical passages are
stored once per shard, with a copy count. Each task builds the suffix array of one shard at a time
by external induced sorting, and adjacent suffixes with a long common prefix identify the repeats.
Anchor hashes only select candidates; they never decide a match.

A long sequence of short words can fall below the byte threshold. The same algorithm finds these
repeats by using words as symbols.

Null text is treated as empty. Matches never cross document boundaries, but may occur within one
document and overlap. Every row counts as a document regardless of its id, so duplicate rows match
each other. Empty input produces an empty result.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.anchors import compute_anchor_runs
from ledgerflow.llm.blocks import (
    TokenizedBlock,
    iter_blocks,
    compute_run_lengths,
    find_run_starts,
)
from ledgerflow.llm.corpus import (
    TEXT_KEY,
    document_text,
    with_text_key,
    bind_once,
    estimate_num_tasks,
)
from ledgerflow.llm.induced_sort import (
    AppendOnlyArray,
    Workspace,
    build_suffix_and_lcp_arrays,
)
from ledgerflow.llm.spans import (
    total_span_length,
    complement_spans,
    null_to_empty_spans,
    span,
    merge_spans,
)
from ledgerflow.llm.units import ByteUnit, Unit, WordUnit
from ledgerflow.operators.bloom import join_sparse
from ledgerflow.operators.joins import get_shuffle_partitions
from ledgerflow.scratch import checkpoint_reliably, shared_folder, written
from ledgerflow.sources.files import Folder

MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 50
SHARD_BYTES = 2 * 1024**2

# An infrequent anchor is assigned to the group of one text block that contains it, so the anchors
# of a duplicated region share a group and merge into one passage. A hot anchor gets its own group.
_HOME_BLOCK_UNITS = 8192
_HOT_KEY_THRESHOLD = 128

_SPANS_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int"
_PASSAGE_KEY = [f"passage_{name}" for name in TEXT_KEY]
_SEPARATOR, _FIRST_SYMBOL = 1, 2
_EQUALS_NEXT, _EQUALS_PREVIOUS = 1, 2


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    space: Workspace | None = None,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every occurrence of each repeated substring of at least `min_bytes` bytes.

    If `min_words` is set, also remove repeated sequences of at least that many words, regardless of
    byte length or spacing, along with the whitespace between adjacent sequences. Both kinds of
    repeat are detected on the original input.

    Returns each row's `doc_id`, `n_bytes`, `n_removed`, `spans` (the maximal removed ranges),
    `kept_bytes`, `kept_text` (excluding partially removed characters) and `document`. With
    `min_words`, also returns `n_removed_by_bytes`, `spans_by_bytes` and `kept_by_bytes`, which hold
    the result of applying `min_bytes` alone.

    By default, the sort's scratch files go in the session's shared folder. If that is not a mounted
    path, they cannot be memory-mapped, and each shard uses about 25 times `shard_bytes` of memory
    instead.
    """
    keyed_docs = with_text_key(docs)
    content = document_text().cast("binary")
    texts = keyed_docs.select(
        *TEXT_KEY, content.alias("content"), F.lit(1).alias("copies")
    )
    space = space or Workspace(_get_local_shared_path(docs.sparkSession))
    repeats = _find_repeated_spans(
        texts,
        ByteUnit(),
        min_bytes,
        _choose_anchor_lengths(min_bytes),
        shard_bytes,
        space,
    )
    byte_only_columns = []
    if min_words is not None:
        word_repeats = _find_repeated_spans(
            texts,
            WordUnit(),
            min_words,
            _choose_anchor_lengths(min_words),
            shard_bytes,
            space,
        )
        repeats = _merge_word_spans(repeats, join_sparse(texts, word_repeats, TEXT_KEY))
        byte_spans = null_to_empty_spans("spans_by_bytes")
        byte_only_columns = [
            total_span_length(byte_spans).alias("n_removed_by_bytes"),
            byte_spans.alias("spans_by_bytes"),
            _remove_spans(content, byte_spans).alias("kept_by_bytes"),
        ]

    spans = null_to_empty_spans("spans")
    kept_spans = complement_spans(spans, F.length(content))
    return join_sparse(keyed_docs, repeats, TEXT_KEY, "left").select(
        "doc_id",
        F.length(content).cast("bigint").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        spans.alias("spans"),
        _remove_spans(content, spans).alias("kept_bytes"),
        bind_once(
            content,
            lambda data: _concat_spans(
                data, _align_to_utf8_boundaries(data, kept_spans)
            ),
        ).alias("kept_text"),
        "document",
        *byte_only_columns,
    )


def _choose_anchor_lengths(length: int) -> list[int]:
    """Return the anchor n-gram length for each successive grouping pass."""
    return sorted({max(1, length // 4), length - length // 25, length})


def _merge_word_spans(byte_repeats: DataFrame, word_repeats: DataFrame) -> DataFrame:
    """Merge the byte-level `spans` of `byte_repeats` with the word-level `spans` of `word_repeats`.

    The original byte-level spans are also returned, as `spans_by_bytes`.
    """
    word_spans = word_repeats.mapInArrow(
        _word_spans_to_byte_spans, _SPANS_SCHEMA
    ).withColumn("by_bytes", F.lit(False))
    all_spans = byte_repeats.select(
        *TEXT_KEY, F.inline("spans"), F.lit(True).alias("by_bytes")
    ).union(word_spans)
    start, end = F.col("start"), F.col("end")
    byte_spans = F.sort_array(
        F.collect_list(F.when(F.col("by_bytes"), span(start, end)))
    )
    aggregations = merge_spans(start, end).alias("spans"), byte_spans.alias(
        "spans_by_bytes"
    )
    return checkpoint_reliably(all_spans.groupBy(*TEXT_KEY).agg(*aggregations))


def _word_spans_to_byte_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert word spans to byte spans, from the start of the first word to the end of the last."""
    for block in iter_blocks(batches, "content"):
        words = TokenizedBlock(block["content"])
        row_indices = np.repeat(np.arange(len(block)), block["spans"].value_lengths())
        start, end = (
            words.firsts[row_indices] + offset
            for offset in block["spans"].flatten().flatten()
        )
        byte_offsets = (
            np.array([words.starts[start], words.ends[end - 1]])
            - words.bounds[row_indices]
        )
        keys = block.select(TEXT_KEY).take(row_indices).columns
        yield pa.record_batch(
            [*keys, *byte_offsets.astype(np.int32)], [*TEXT_KEY, "start", "end"]
        )


def _find_repeated_spans(
    texts: DataFrame,
    unit: Unit,
    length: int,
    anchor_lengths: Sequence[int],
    shard_bytes: int,
    space: Workspace,
) -> DataFrame:
    """Return the repeated `spans` of each text that has any, given its key, `content` and `copies`.

    A phrase shared by many distinct texts can skew a group beyond the shard size. Such a group is
    salted into parts that are sorted separately, which finds all repeats within each part. One
    occurrence of each substring per part stays unresolved (`is_open`), because another part may
    also contain it. Unresolved spans are processed recursively as standalone texts, using the next
    anchor length. The last anchor length covers the whole substring, so the passages in a group are
    then duplicates of each other.
    """
    passages = written(
        _find_candidate_passages(texts, unit, length, anchor_lengths[0]), "passages"
    )
    by_passage = passages.groupBy("group", *_PASSAGE_KEY, "content")
    distinct_passages = by_passage.agg(F.sum("copies")).toDF(
        "group", *TEXT_KEY, "content", "copies"
    )
    group_sizes = (
        passages.select("group", *_PASSAGE_KEY, "bytes").distinct().groupBy("group")
    )
    group_sizes = checkpoint_reliably(group_sizes.agg(F.sum("bytes").alias("bytes")))
    total_bytes, max_group_bytes = group_sizes.agg(
        F.sum("bytes"), F.max("bytes")
    ).first()

    num_tasks = min(
        estimate_num_tasks(texts, total_bytes, shard_bytes),
        get_shuffle_partitions(texts),
    )
    shard_id = F.pmod(
        "group", F.lit(1 + (total_bytes or 0) // (num_tasks * shard_bytes))
    )

    def find_spans_by_shard(df: DataFrame, in_parts: bool = False) -> DataFrame:
        shards = df.repartition(num_tasks, "group").withColumn("shard", shard_id)
        return shards.sortWithinPartitions("shard").mapInArrow(
            partial(
                _process_shards,
                unit=unit,
                length=length,
                space=space,
                in_parts=in_parts,
            ),
            f"{_SPANS_SCHEMA}, is_open boolean",
        )

    if len(anchor_lengths) > 1 and (max_group_bytes or 0) > shard_bytes:
        skewed_groups = checkpoint_reliably(
            group_sizes.filter(F.col("bytes") > shard_bytes)
        )
        salted_key = F.xxhash64(
            "group", F.pmod("text_hash", F.ceil(F.col("bytes") / shard_bytes))
        )
        salted = written(
            distinct_passages.join(skewed_groups, "group").withColumn(
                "group", salted_key
            ),
            "crowded",
        )
        salted_spans = checkpoint_reliably(find_spans_by_shard(salted, in_parts=True))
        unresolved = written(
            _spans_to_passages(salted, unit, salted_spans.filter("is_open")),
            "stretches",
        )
        next_texts = unresolved.select(*_PASSAGE_KEY, "content", F.lit(1))
        next_texts = next_texts.toDF(*TEXT_KEY, "content", "copies")
        refined = _find_repeated_spans(
            next_texts, unit, length, anchor_lengths[1:], shard_bytes, space
        )
        refined = _placed(unresolved, refined.select(*TEXT_KEY, F.inline("spans")))
        repeats = find_spans_by_shard(
            distinct_passages.join(skewed_groups, "group", "left_anti")
        )
        repeats = repeats.union(salted_spans.filter(~F.col("is_open"))).drop("is_open")
        repeats = repeats.union(refined.select(*TEXT_KEY, F.inline("spans")))
    else:
        repeats = find_spans_by_shard(distinct_passages).drop("is_open")
    return _placed(passages, repeats)


def _spans_to_passages(texts: DataFrame, unit: Unit, spans: DataFrame) -> DataFrame:
    """Extract each span as a passage, with its `offset` in the text and a passage key."""
    start, end = F.col("start"), F.col("end")
    passage_key = F.xxhash64("doc_id", "start"), F.col("text_hash")
    content = unit.piece(unit.split(F.col("content")), start, end - start)
    columns = {"offset": start, "content": content}
    return texts.join(spans, TEXT_KEY).withColumns(
        dict(zip(_PASSAGE_KEY, passage_key)) | columns
    )


def _placed(passages: DataFrame, passage_spans: DataFrame) -> DataFrame:
    """Map passage-relative (key, start, end) rows to merged `spans` in their source texts."""
    passage_spans = checkpoint_reliably(
        passage_spans.toDF(*_PASSAGE_KEY, "start", "end")
    )
    joined = passages.select(*TEXT_KEY, "offset", *_PASSAGE_KEY).join(
        passage_spans, _PASSAGE_KEY
    )
    merged_spans = merge_spans(
        F.col("offset") + F.col("start"), F.col("offset") + F.col("end")
    )
    return checkpoint_reliably(
        joined.groupBy(*TEXT_KEY).agg(merged_spans.alias("spans"))
    )


def _find_candidate_passages(
    texts: DataFrame, unit: Unit, length: int, gram: int
) -> DataFrame:
    """Return the passages that may repeat, each with its `group`, `offset` and passage key."""
    anchor_runs = written(
        compute_anchor_runs(texts, unit.hashes, length, gram), "anchors"
    )
    block_index = F.floor(F.col("start") / _HOME_BLOCK_UNITS)
    block_key = F.xxhash64("text_hash", block_index)
    anchor_stats = anchor_runs.groupBy("anchor").agg(
        F.sum(F.col("uses") * F.col("copies")).alias("total"),
        F.min(block_key).alias("home"),
    )
    group = F.when(F.col("total") > _HOT_KEY_THRESHOLD, F.col("anchor")).otherwise(
        F.col("home")
    )
    repeated_anchors = checkpoint_reliably(
        anchor_stats.filter(F.col("total") > 1).select("anchor", group.alias("group"))
    )

    # Splitting passages by block bounds their size and turns long periodic text into duplicates.
    candidates = join_sparse(anchor_runs, repeated_anchors, ["anchor"]).groupBy(
        *TEXT_KEY, "group", block_index
    )
    merged = candidates.agg(merge_spans(F.col("start"), F.col("end")).alias("runs"))
    by_text = merged.select(*TEXT_KEY, "group", F.inline("runs")).groupBy(*TEXT_KEY)
    candidate_spans = by_text.agg(
        F.collect_list(F.struct("group", "start", "end")).alias("stretches")
    )

    def extract_passage(data: Column, region: Column) -> Column:
        content = unit.piece(data, region.start, region.end - region.start + length - 1)
        return F.struct(region.group, region.start, content)

    units = unit.split(F.col("content"))
    passage_array = bind_once(
        units, lambda data: F.transform("stretches", lambda s: extract_passage(data, s))
    )
    passages = join_sparse(texts, checkpoint_reliably(candidate_spans), TEXT_KEY)
    passages = passages.select(
        *TEXT_KEY, "copies", F.inline(passage_array).alias("group", "offset", "content")
    )
    passage_key = F.xxhash64("group", "content"), F.xxhash64("content")
    return passages.withColumns(
        dict(zip(_PASSAGE_KEY, passage_key)) | {"bytes": F.length("content")}
    )


def _process_shards(
    batches: Iterator[pa.RecordBatch],
    unit: Unit,
    length: int,
    space: Workspace,
    in_parts: bool,
) -> Iterator[pa.RecordBatch]:
    def split_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_starts = find_run_starts(batch["shard"].to_numpy())
            yield from map(
                batch.slice, run_starts, compute_run_lengths(run_starts, len(batch))
            )

    for _, shard_batches in groupby(split_by_shard(), lambda batch: batch["shard"][0]):
        yield from _find_shard_repeats(shard_batches, unit, length, space, in_parts)


def _find_shard_repeats(
    batches: Iterator[pa.RecordBatch],
    unit: Unit,
    length: int,
    space: Workspace,
    in_parts: bool,
) -> Iterator[pa.RecordBatch]:
    """Sort one shard's suffixes and yield its repeated spans, plus unresolved ones if `in_parts`."""
    text, passages = _concat_passages(batches, unit, space)
    suffix_array, lcp = build_suffix_and_lcp_arrays(text, length, space)
    match_flags = space.zeros(len(text), np.uint8)
    for block in space.blocks(len(text), 1):
        ranks = block.start + np.flatnonzero(lcp[block] >= length)
        match_flags[suffix_array[ranks]] |= _EQUALS_PREVIOUS
        match_flags[suffix_array[ranks - 1]] |= _EQUALS_NEXT

    for block in space.blocks(len(text) - 1):
        positions = np.arange(block.start, block.stop)
        passage_indices = np.searchsorted(passages["start"], positions, "right") - 1
        in_bounds = positions + length <= passages["end"][passage_indices]
        is_repeat = in_bounds & (
            (match_flags[block] > 0) | (passages["copies"][passage_indices] > 1)
        )
        yield _build_span_batch(
            passages,
            positions[is_repeat],
            passage_indices[is_repeat],
            length,
            is_open=False,
        )
        if in_parts:
            is_first = in_bounds & (match_flags[block] & _EQUALS_PREVIOUS == 0)
            yield _build_span_batch(
                passages,
                positions[is_first],
                passage_indices[is_first],
                length,
                is_open=True,
            )


def _build_span_batch(
    passages: dict,
    positions: np.ndarray,
    passage_indices: np.ndarray,
    length: int,
    is_open: bool,
) -> pa.RecordBatch:
    """Build a passage-relative span covering the substrings at each run of consecutive `positions`."""
    run_starts = find_run_starts(positions - np.arange(len(positions)))
    passage_indices = passage_indices[run_starts]
    starts = positions[run_starts] - passages["start"][passage_indices]
    ends = starts + compute_run_lengths(run_starts, len(positions)) + length - 1
    spans = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    keys = {name: passages[name][passage_indices] for name in TEXT_KEY}
    return pa.record_batch(
        keys | spans | {"is_open": np.full(len(run_starts), is_open)}
    )


def _concat_passages(
    batches: Iterator[pa.RecordBatch], unit: Unit, space: Workspace
) -> tuple[np.ndarray, dict]:
    """Return a shard's passages as one text with a separator after each, plus their metadata."""
    text = AppendOnlyArray(space, unit.symbol_type)
    encode_symbols = unit.alphabet()
    columns = {
        name: AppendOnlyArray(space, np.int64)
        for name in (*TEXT_KEY, "copies", "start", "end")
    }
    for block in iter_blocks(batches, "content"):
        symbols, offsets = encode_symbols(block["content"])
        positions = len(text.values) + offsets + np.arange(len(offsets))
        text.append(
            np.insert(
                symbols.astype(unit.symbol_type) + _FIRST_SYMBOL,
                offsets[1:],
                _SEPARATOR,
            )
        )
        columns["start"].append(positions[:-1])
        columns["end"].append(positions[1:] - 1)
        for name in (*TEXT_KEY, "copies"):
            columns[name].append(block[name].to_numpy())
    text.append(np.zeros(1))
    return text.values, {name: column.values for name, column in columns.items()}


def _remove_spans(content: Column, spans: Column) -> Column:
    kept_spans = complement_spans(spans, F.length(content))
    return bind_once(content, lambda data: _concat_spans(data, kept_spans)).cast(
        "binary"
    )


def _concat_spans(data: Column, spans: Column) -> Column:
    def extract_substring(s: Column) -> Column:
        return F.substring(data, s.start + 1, s.end - s.start).cast("string")

    return F.array_join(F.transform(spans, extract_substring), "")


def _align_to_utf8_boundaries(data: Column, spans: Column) -> Column:
    """Shrink spans so that both ends fall on UTF-8 character boundaries."""

    def align(offset: Column, step: int) -> Column:
        def skip_continuation_byte(position: Column, _: Column) -> Column:
            is_continuation = F.substring(data, position + 1, F.lit(1)).between(
                b"\x80", b"\xbf"
            )
            return F.when(is_continuation, position + step).otherwise(position)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(3)), offset, skip_continuation_byte
        )

    return F.transform(spans, lambda s: span(align(s.start, 1), align(s.end, -1)))


def _get_local_shared_path(spark: SparkSession) -> str | None:
    uri = urlsplit(Folder(spark, shared_folder(spark)).encoded_uri)
    return unquote(uri.path) if uri.scheme == "file" else None
