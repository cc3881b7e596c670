"""Quality filtering: length and repetition checks, followed by n-gram perplexity thresholds.

Text with unusually high perplexity for its language is noise, and text with unusually low
perplexity is lists, markup or spam. Each language's bounds are centered on its own median, so no
fixed fraction of a clean corpus is dropped. Exact and near duplicates share the weight of one text
in both the model and the bounds, so a heavily duplicated text neither gets an artificially low
perplexity nor widens its language's bounds.

Each text is scored by two models. Its form model perplexity must lie within the bounds. The word
model uses the full vocabulary, which separates gibberish and garbled spelling from prose of the
same form. That model would memorize its training data, so texts are split into two folds by hash
and each fold is scored with the other's counts. Word perplexity has only an upper bound, because
good prose also has low perplexity if another text quotes it.

A null text has no words and fails the length check. A null language is treated as its own language.
Each row is evaluated on its text and language alone, so null ids, duplicate rows and ties need no
special handling. Empty input produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import (
    SpanHasher,
    TokenizedBlock,
    lengths_to_offsets,
    sort_and_group_hashes,
    hash_rows,
    iter_blocks,
    compute_run_lengths,
    find_run_starts,
    mix64,
    translate_bytes,
)
from ledgerflow.llm.corpus import (
    TEXT_KEY,
    WORD_PATTERN,
    document_text,
    limit_arrow_batch_size,
    with_text_key,
    bind_once,
)
from ledgerflow.llm.held_out import compute_held_out_perplexities
from ledgerflow.llm.kneser_ney import NgramModel
from ledgerflow.llm.vocabulary import FULL_WEIGHT, count_words, build_form_vocabulary
from ledgerflow.operators.bloom import join_sparse
from ledgerflow.operators.joins import fits_broadcast, join_lookup
from ledgerflow.scratch import checkpoint_reliably, freeing_shuffles, written

SYMBOLS = "#*$%&|<>"
STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

_CONTENT_KEY = ["language", "text_hash"]
_IQR_TO_STDDEV_RATIO = 1.349
_SHINGLE_WORDS = 5
_NUM_MINHASHES = 7


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The perplexity bounds extend `deviations` robust standard deviations of
    log perplexity on each side of the median, and at least a factor of `min_factor`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 6.0
    min_factor: float = 2.0


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
    word_model: NgramModel | None = None,
) -> DataFrame:
    """Return `doc_id`, `STATISTIC_COLUMNS`, `base_failed`, perplexities, bounds and `kept` per row.

    `perplexity`, `lower` and `upper` come from the form model (`model`), and `word_perplexity` and
    `word_upper` from `word_model`. Each model is fitted on `docs` unless provided, and rejects
    nothing in a language it does not cover.
    """
    texts = to_model_input(docs)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    with freeing_shuffles(docs.sparkSession):
        text_stats = written(
            _compute_text_statistics(texts).withColumn("base_failed", base_failed),
            "statistics",
        )
        duplicates = checkpoint_reliably(_find_duplicate_texts(text_stats))
        perplexities = _compute_perplexities(
            _with_dedup_weights(texts, duplicates), model, word_model
        )
    scored = checkpoint_reliably(
        text_stats.drop("marks").join(perplexities, _CONTENT_KEY)
    )
    bounds = checkpoint_reliably(
        _compute_language_bounds(_with_dedup_weights(scored, duplicates), rules)
    )
    with_bounds = join_lookup(scored, bounds, ["language"], "left")
    in_bounds = F.coalesce(
        F.col("perplexity").between(F.col("lower"), F.col("upper")), F.lit(True)
    )
    is_garbled = F.coalesce(
        F.col("word_perplexity") > F.col("word_upper"), F.lit(False)
    )
    return with_bounds.withColumn(
        "kept", ~F.col("base_failed") & in_bounds & ~is_garbled
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
    word_model: NgramModel | None = None,
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`. Most rows avoid a shuffle."""
    evaluated = evaluate_quality(docs, rules, model, word_model)
    rejected = evaluated.filter(~F.col("kept")).select(*_CONTENT_KEY)
    keyed_docs = _with_language(docs)
    accepted = join_sparse(
        keyed_docs, checkpoint_reliably(rejected.distinct()), _CONTENT_KEY, "left_anti"
    )
    return accepted.select("document.*")


def to_model_input(docs: DataFrame) -> DataFrame:
    """Convert documents to the `NgramModel` input schema, giving each row the full weight."""
    keyed_docs = limit_arrow_batch_size(_with_language(docs))
    weight = F.lit(FULL_WEIGHT).cast("bigint").alias("weight")
    return keyed_docs.select(
        *TEXT_KEY, "language", document_text().alias("text"), weight
    )


def _with_language(docs: DataFrame) -> DataFrame:
    return with_text_key(docs).withColumn("language", F.xxhash64("document.lang"))


def _find_duplicate_texts(text_stats: DataFrame) -> DataFrame:
    """Return texts with exact or near duplicates, with the `first` id and per-row weight `share`.

    A text's version count is the median, over its MinHashes (`marks`), of the number of distinct
    texts with that MinHash. Edits and shared boilerplate each affect only a few MinHashes, so
    neither shifts the median.
    """
    row_counts = text_stats.groupBy(*_CONTENT_KEY, "marks", "doc_id").agg(
        F.count("*").alias("rows")
    )
    first = F.min(F.struct("doc_id", "rows")).alias("first")
    distinct_texts = written(
        row_counts.groupBy(*_CONTENT_KEY, "marks").agg(
            first, F.sum("rows").alias("rows")
        ),
        "marks",
    )
    minhashes = distinct_texts.select(
        *_CONTENT_KEY, "first", "rows", F.explode("marks").alias("mark")
    )
    shared_minhashes = checkpoint_reliably(
        minhashes.groupBy("language", "mark").count().filter(F.col("count") > 1)
    )
    sorted_counts = F.sort_array(F.collect_list(F.coalesce("count", F.lit(1))))
    versions = sorted_counts[_NUM_MINHASHES // 2].alias("versions")
    minhash_counts = join_lookup(
        minhashes, shared_minhashes, ["language", "mark"], "left"
    )
    texts = minhash_counts.groupBy(*_CONTENT_KEY, "first", "rows").agg(versions)
    row_weight = F.greatest(
        F.floor(FULL_WEIGHT / (F.col("versions") * F.col("first.rows"))), F.lit(1)
    )
    return texts.filter((F.col("rows") > 1) | (F.col("versions") > 1)).select(
        *_CONTENT_KEY, F.col("first.doc_id").alias("first"), row_weight.alias("share")
    )


def _with_dedup_weights(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add `weight` to `df`. Among exact duplicates, keep only the rows with the text's first id."""
    if fits_broadcast(duplicates):
        joined = df.join(F.broadcast(duplicates), _CONTENT_KEY, "left")
    else:
        joined = join_sparse(df, duplicates, _CONTENT_KEY, "left")
    representatives = joined.filter(
        F.isnull("share") | F.col("doc_id").eqNullSafe(F.col("first"))
    )
    weight = F.coalesce("share", F.lit(FULL_WEIGHT))
    return representatives.withColumn("weight", weight).drop("first", "share")


def _compute_perplexities(
    texts: DataFrame, model: NgramModel | None, word_model: NgramModel | None
) -> DataFrame:
    """Compute `perplexity` and `word_perplexity` per distinct text. `texts` must have `weight`."""
    word_counts = None if model and word_model else count_words(texts)
    # The word model needs the most disk, so run it before the form model's tables are written.
    word_scores = (
        word_model.perplexities(texts)
        if word_model
        else compute_held_out_perplexities(texts, word_counts)
    )
    word_scores = written(
        word_scores.withColumnRenamed("perplexity", "word_perplexity"), "perplexities"
    )
    model = model or NgramModel.fit(
        texts, vocabulary=build_form_vocabulary(word_counts)
    )
    form_scores = written(model.perplexities(texts), "perplexities")
    return written(form_scores.join(word_scores, _CONTENT_KEY), "perplexities")


def _compute_language_bounds(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-language perplexity bounds from the rows that pass the base checks."""
    base_passed = scored.filter(~F.col("base_failed"))
    lower, upper = _perplexity_bounds("perplexity", rules)
    _, word_upper = _perplexity_bounds("word_perplexity", rules)
    return base_passed.groupBy("language").agg(
        lower.alias("lower"), upper.alias("upper"), word_upper.alias("word_upper")
    )


def _perplexity_bounds(
    perplexity_col: str, rules: QualityRules
) -> tuple[Column, Column]:
    """Return the lower and upper bounds. Rounding caps the cardinality for the exact quartiles."""
    quartiles = F.percentile(
        F.round(F.log(perplexity_col), 3), [0.25, 0.5, 0.75], F.col("weight")
    )
    robust_stddev = (quartiles[2] - quartiles[0]) / _IQR_TO_STDDEV_RATIO
    half_width = F.greatest(
        rules.deviations * robust_stddev, F.lit(math.log(rules.min_factor))
    )
    return F.exp(quartiles[1] - half_width), F.exp(quartiles[1] + half_width)


def _compute_text_statistics(texts: DataFrame) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = bind_once(
        lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )
    schema = ", ".join(
        f"{name} bigint" for name in (*TEXT_KEY, "language", *STATISTIC_COLUMNS)
    )
    with_dup_lines = texts.withColumn("n_dup_lines", n_dup_lines.cast("bigint"))
    return with_dup_lines.mapInArrow(
        _compute_batch_statistics, f"{schema}, marks array<bigint>"
    )


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    for block in iter_blocks(batches, "text"):
        words = TokenizedBlock(block["text"])
        symbol_offsets = np.flatnonzero(translate_bytes(words.data, is_symbol))
        continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
        word_bytes = np.diff(
            lengths_to_offsets(words.ends - words.starts)[words.firsts]
        )
        statistics = [
            words.counts,
            word_bytes - np.diff(np.searchsorted(continuation_offsets, words.bounds)),
            np.diff(np.searchsorted(symbol_offsets, words.bounds)),
            block["n_dup_lines"],
            np.diff(np.searchsorted(_find_repeated_trigram_words(words), words.firsts)),
        ]
        keys = {name: block[name] for name in (*TEXT_KEY, "language")}
        minhashes = _compute_minhashes(words, block["text_hash"].to_numpy())
        yield pa.record_batch(
            keys | dict(zip(STATISTIC_COLUMNS, statistics)) | {"marks": minhashes}
        )


def _compute_minhashes(words: TokenizedBlock, text_hashes: np.ndarray) -> pa.ListArray:
    """Compute each text's MinHash signature. A text with no shingles falls back to its own hash."""
    last_word_offset = _SHINGLE_WORDS - 1
    is_within_row = words.rows[:-last_word_offset] == words.rows[last_word_offset:]
    shingle_bounds = slice(None, -_SHINGLE_WORDS), slice(_SHINGLE_WORDS, None)
    hashes = SpanHasher(words.hashes)(*shingle_bounds)[is_within_row]
    rows = words.rows[last_word_offset:][is_within_row]
    row_starts = find_run_starts(rows)
    minhashes = np.tile(text_hashes[:, None], _NUM_MINHASHES)
    shingled_rows = rows[row_starts]
    for hash_index in range(_NUM_MINHASHES):
        hashes = mix64(hashes)
        minhashes[shingled_rows, hash_index] = np.minimum.reduceat(
            hashes.view(np.int64), row_starts
        )
    offsets = pa.array(np.arange(0, minhashes.size + 1, _NUM_MINHASHES), pa.int32())
    return pa.ListArray.from_arrays(offsets, minhashes.ravel())


def _find_repeated_trigram_words(words: TokenizedBlock) -> np.ndarray:
    """Return the indices of words in a trigram that occurs more than once in the same text.

    Candidates are found by hash, and only their words are then compared as strings.
    """
    rows = words.rows.view(np.uint64)
    hashes = words.hashes

    def get_covered_indices(starts: np.ndarray) -> np.ndarray:
        is_covered = np.zeros(len(rows), bool)
        for offset in range(3):
            is_covered[starts + offset] = True
        return np.flatnonzero(is_covered)

    starts = _find_duplicate_hash_indices(
        hash_rows(rows[2:], hashes[:-2], hashes[1:-1], hashes[2:])
    )
    starts = starts[rows[starts] == rows[starts + 2]]
    candidate_indices = get_covered_indices(starts)
    word_ids = np.zeros(len(rows), np.uint64)
    word_ids[candidate_indices] = (
        words.spelled(candidate_indices).dictionary_encode().indices.to_numpy()
    )
    first, second, third = (word_ids[starts + offset] for offset in range(3))
    trigram_hashes = hash_rows(
        mix64((rows[starts] << 32) | first), (second << 32) | third
    )
    return get_covered_indices(starts[_find_duplicate_hash_indices(trigram_hashes)])


def _find_duplicate_hash_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that occur more than once."""
    order, group_starts = sort_and_group_hashes(hashes)
    return np.delete(
        order, group_starts[compute_run_lengths(group_starts, len(order)) == 1]
    )
