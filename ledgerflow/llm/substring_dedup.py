"""Remove passages that appear in an earlier document, using de Bruijn graph compaction.

Every k-word window is an edge from the node for its first k - 1 words to the node for its last
k - 1, so a text is a walk. Only spans whose anchors occur in at least two documents are added to
the graph. A node is a *junction* if a walk starts or ends there, or if walks enter or leave it by
different edges. Joining the walks to the junctions splits them into maximal nonbranching paths
(Minkin, Pham and Medvedev, 2017), which needs no iteration regardless of path length.

All edges of a path occur at the same positions, so they are deduplicated as a unit. A path's
*source* is its first occurrence, and another occurrence is removed only if the words at both
positions have the same SHA-256. A node hash collision can therefore never remove a word.

A null text has no words. A row with a null id is never deduplicated or used as a source, and rows
with the same id do not affect each other. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.anchors import compute_anchor_runs
from ledgerflow.llm.blocks import word_hashes
from ledgerflow.llm.corpus import (
    TEXT_KEY,
    document_text,
    with_text_key,
    bind_once,
    split_words,
)
from ledgerflow.llm.spans import (
    total_span_length,
    complement_spans,
    null_to_empty_spans,
    merge_spans,
)
from ledgerflow.operators.bloom import join_sparse
from ledgerflow.scratch import checkpoint_reliably, written

WINDOW_WORDS = 50

_WALK_KEY = [*TEXT_KEY, "offset"]
_WALK_END_SENTINEL = 0
_DIGEST_BYTES = 16


def remove_repeated_passages(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word in a `k`-word window that also occurs in a document with a smaller id.

    Returns each row's `doc_id`, `n_words`, `spans` (the removed spans, as word offsets),
    `n_removed`, `kept_text` (the remaining words, joined by single spaces) and `document`.
    """
    repeats_by_text = find_repeated_paths(docs, k).groupBy(*TEXT_KEY)
    removed_spans = checkpoint_reliably(
        repeats_by_text.agg(merge_spans(F.col("start"), F.col("end")).alias("spans"))
    )
    docs_with_spans = join_sparse(
        with_text_key(docs), removed_spans, TEXT_KEY, "left"
    ).withColumns(
        {"words": split_words(document_text()), "spans": null_to_empty_spans("spans")}
    )
    retained_slices = _slice_by_spans(
        F.col("words"), complement_spans(F.col("spans"), F.size("words"))
    )
    return docs_with_spans.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        "spans",
        total_span_length(F.col("spans")).alias("n_removed"),
        F.array_join(F.flatten(retained_slices), " ").alias("kept_text"),
        "document",
    )


def find_repeated_paths(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Return each verified repeat of a path, with its `start` and `end` word offsets and `source`."""
    if k < 2:
        raise ValueError("an edge needs at least two words")
    walks = written(
        _find_candidate_walks(with_text_key(docs).filter(F.isnotnull("doc_id")), k),
        "walks",
    )
    occurrences = written(_compact_paths(walks, k), "paths")
    first_occurrence = F.min(F.struct("doc_id", "start")).alias("source")
    sources = checkpoint_reliably(occurrences.groupBy("digest").agg(first_occurrence))
    repeats = occurrences.join(sources, "digest").filter(
        F.col("doc_id") > F.col("source.doc_id")
    )
    return repeats.select(*TEXT_KEY, "start", "end", "source")


def _find_candidate_walks(keyed_docs: DataFrame, k: int) -> DataFrame:
    """Return each `passage` that may occur in multiple documents, with its starting word `offset`."""
    texts = keyed_docs.select(*TEXT_KEY, document_text().alias("content"))
    anchor_runs = written(
        compute_anchor_runs(texts, word_hashes, k, max(1, k // 4)), "anchors"
    )
    in_multiple_docs = (F.min("doc_id") < F.max("doc_id")).alias("crosses")
    shared_anchors = checkpoint_reliably(
        anchor_runs.groupBy("anchor")
        .agg(in_multiple_docs)
        .filter("crosses")
        .select("anchor")
    )
    runs_by_text = join_sparse(anchor_runs, shared_anchors, ["anchor"]).groupBy(
        *TEXT_KEY
    )
    candidate_spans = runs_by_text.agg(
        merge_spans(F.col("start"), F.col("end") + k - 1).alias("stretches")
    )

    def extract_passages(words: Column) -> Column:
        passages = F.transform(
            _slice_by_spans(words, F.col("stretches")), lambda w: F.array_join(w, " ")
        )
        return F.arrays_zip(F.col("stretches.start"), passages)

    exploded_passages = F.inline(
        bind_once(split_words("content"), extract_passages)
    ).alias("offset", "passage")
    return join_sparse(texts, checkpoint_reliably(candidate_spans), TEXT_KEY).select(
        *TEXT_KEY, exploded_passages
    )


def _explode_walk_steps(walks: DataFrame, k: int) -> DataFrame:
    """Return one row per walk `step`, with its `node` and a hash of its in and out `edges`."""
    hashes = F.transform(F.split("passage", " "), lambda word: F.xxhash64(word))
    hashed = walks.select(*_WALK_KEY, hashes.alias("words"))
    words, step = F.col("words"), F.col("step")
    last_step = F.size(words) - k + 1
    is_endpoint = (step == 0) | (step == last_step)
    edges = F.when(is_endpoint, _WALK_END_SENTINEL).otherwise(
        F.xxhash64(words[step - 1], words[step + k - 1])
    )
    return hashed.withColumn("step", F.explode(F.sequence(F.lit(0), last_step))).select(
        *_WALK_KEY,
        "step",
        F.xxhash64(F.slice(words, step + 1, k - 1)).alias("node"),
        edges.alias("edges"),
    )


def _compact_paths(walks: DataFrame, k: int) -> DataFrame:
    """Return each occurrence of a nonbranching path, with its word offsets and content `digest`."""
    steps = _explode_walk_steps(walks, k)
    is_junction = (F.min("edges") != F.max("edges")) | (
        F.min("edges") == _WALK_END_SENTINEL
    )
    nodes = steps.groupBy("node").agg(is_junction.alias("is_junction"))
    junctions = checkpoint_reliably(nodes.filter("is_junction").select("node"))
    junctions_by_walk = join_sparse(steps.drop("edges"), junctions, ["node"]).groupBy(
        *_WALK_KEY
    )
    split_points = junctions_by_walk.agg(
        F.sort_array(F.collect_set("step")).alias("cuts")
    )

    def split_into_paths(words: Column) -> Column:
        def build_path(end_step: Column, index: Column) -> Column:
            start = F.col("cuts")[index]
            end = end_step + k - 1
            digest = F.unhex(
                F.sha2(F.array_join(F.slice(words, start + 1, end - start), " "), 256)
            )
            offset = F.col("offset")
            return F.struct(
                offset + start, offset + end, F.substring(digest, 1, _DIGEST_BYTES)
            )

        return F.transform(F.slice("cuts", 2, F.size("cuts")), build_path)

    exploded_paths = F.inline(
        bind_once(F.split("passage", " "), split_into_paths)
    ).alias("start", "end", "digest")
    return walks.join(split_points, _WALK_KEY).select(*TEXT_KEY, exploded_paths)


def _slice_by_spans(words: Column, spans: Column) -> Column:
    return F.transform(
        spans, lambda span: F.slice(words, span.start + 1, span.end - span.start)
    )
