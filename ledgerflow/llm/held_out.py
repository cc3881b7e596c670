"""Held-out perplexity of each text under a Kneser-Ney word trigram model of the opposite fold.

The corpus is split into two folds. The model is the one in `kneser_ney`, with a full vocabulary and
no pruning. It would be several times the size of the corpus, so it is never materialised. Instead,
Spark partitions the trigrams of both folds into shards by middle word, which co-locates nearly all
the counts a trigram needs. This takes two passes:

1. Each shard counts its n-grams and emits the *stats* that other shards need: its partial counts
   for words split across shards, the counts of words in both folds, and the counts of counts. Spark
   aggregates the stats by word and routes each total to the shards that need it.
2. Each shard recomputes its counts and scores its trigrams. Spark sums the scores by text.

A shard does not know the unigram probability of a last word that never follows the middle word in
the opposite fold. In that case the probability is only a multiplicative factor, so it is deferred
to the shard that has that word as its middle word.

The driver collects only the ranked words and a few aggregates per language and split word.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import (
    lengths_to_offsets,
    distinct,
    hash_rows,
    find_run_starts,
    mix64,
)
from ledgerflow.llm.corpus import share
from ledgerflow.llm.kneser_ney import FALLBACK_DISCOUNTS
from ledgerflow.llm.packed import (
    PACKED_SCHEMA,
    to_binary_array,
    encode_varints,
    decode_varints,
    from_binary_array,
)
from ledgerflow.llm.trigram_shards import (
    BOUNDARY_TOKEN,
    MAX_RANKED_WORDS,
    TOKENS_PER_SHARD,
    Layout,
    NumberedCorpus,
    TrigramOccurrences,
    argsort_and_group,
)
from ledgerflow.llm.vocabulary import FULL_WEIGHT, OPEN_VOCABULARY_SIZE
from ledgerflow.scratch import freeing_shuffles, written

_SHARD_KEY = ["language", "shard"]
_CHUNK_KEY = ["language", "chunk"]
_STATS_SCHEMA = f"language bigint, shard bigint, sender bigint, {PACKED_SCHEMA}"
_CHUNK_SUMS_SCHEMA = "language bigint, chunk bigint, sums binary"
_TEXT_SCORES_SCHEMA = (
    "language bigint, text_hash bigint, log_probability double, tokens bigint"
)

# A stat is a key, a token and one count per fold. The key encodes one of these kinds, plus the
# preceding split token where there is one. The last three kinds are histograms: of the trigrams with
# a two-token context, of the bigrams with a one-token context, and of all n-grams of a given order,
# which is stored in the token field.
_STAT_KINDS = _WORD, _PAIR, _AFTER_TWO, _AFTER_ONE, _ORDER = range(5)

# Bin 0 holds the sum of the counts. The others hold how many counts are 1, 2, 3, 4 and 5 or more.
_HISTOGRAM_BINS = 6


def compute_held_out_perplexities(
    texts_df: DataFrame,
    word_counts_df: DataFrame,
    shard_tokens: int = TOKENS_PER_SHARD,
    max_ranked_words: int = MAX_RANKED_WORDS,
) -> DataFrame:
    """Compute the `perplexity` of each distinct (`language`, `text_hash`).

    The end of a text counts as a token. Rows of `texts_df` are weighted by `weight`, and
    `word_counts_df` is their `count_words` output. A text's fold is the lowest bit of its hash, and
    its perplexity is null if the opposite fold of its language is empty. The scores do not depend
    on `shard_tokens` or `max_ranked_words`.
    """
    with freeing_shuffles(texts_df.sparkSession):
        corpus = NumberedCorpus.of(
            texts_df, word_counts_df, shard_tokens, max_ranked_words
        )
        stats_df = _aggregate_shard_stats(corpus)
        global_partials = stats_df.filter(F.col("shard") < 0).groupBy(*_SHARD_KEY)
        global_stats = _group_stats_by_language(
            global_partials.applyInArrow(_merge_partial_stats, _STATS_SCHEMA).toArrow()
        )
        global_stats = share(texts_df.sparkSession, global_stats)
        score_dfs = [
            _score_slice(corpus, part, stats_df, global_stats)
            for part in range(corpus.slices)
        ]

    grouped_chunks = corpus.chunks.select(
        *_CHUNK_KEY, "text_hashes", "lengths"
    ).groupBy(*_CHUNK_KEY)
    cogrouped = grouped_chunks.cogroup(
        reduce(DataFrame.union, score_dfs).groupBy(*_CHUNK_KEY)
    )
    scores_by_text = cogrouped.applyInArrow(
        _sum_scores_by_text, _TEXT_SCORES_SCHEMA
    ).groupBy("language", "text_hash")
    return scores_by_text.agg(
        F.exp(-F.sum("log_probability") / F.sum("tokens")).alias("perplexity")
    )


def _aggregate_shard_stats(corpus: NumberedCorpus) -> DataFrame:
    """Aggregate the stats each `shard` needs. Negative shard ids hold partial global stats."""
    layouts = corpus.layouts

    def emit_stats(rows: pa.Table) -> pa.Table:
        return _emit_shard_stats(rows, layouts.value[_get_language(rows)])

    def aggregate_stats(rows: pa.Table) -> pa.Table:
        return _aggregate_token_stats(
            rows, len(layouts.value[_get_language(rows)].pieces)
        )

    slices = (
        corpus.trigrams(part).groupBy(*_SHARD_KEY) for part in range(corpus.slices)
    )
    partial_dfs = [
        written(shards.applyInArrow(emit_stats, _STATS_SCHEMA), "counts")
        for shards in slices
    ]
    stats_by_token = reduce(DataFrame.union, partial_dfs).groupBy(*_SHARD_KEY)
    return written(
        stats_by_token.applyInArrow(aggregate_stats, _STATS_SCHEMA), "summed-counts"
    )


def _score_slice(
    corpus: NumberedCorpus, part: int, stats_df: DataFrame, global_stats: Broadcast
) -> DataFrame:
    """Score one slice and return each chunk's per-text log-probability `sums`."""
    layouts = corpus.layouts

    def score(rows: pa.Table, shard_stats: pa.Table) -> pa.Table:
        language = _get_language(rows)
        return _score_shard(
            rows, shard_stats, layouts.value[language], global_stats.value[language]
        )

    slice_stats_df = stats_df.filter(
        (F.col("shard") >= 0) & (F.col("shard") % corpus.slices == part)
    )
    cogrouped = (
        corpus.trigrams(part)
        .groupBy(*_SHARD_KEY)
        .cogroup(slice_stats_df.groupBy(*_SHARD_KEY))
    )
    scores_df = cogrouped.applyInArrow(score, f"{_CHUNK_SUMS_SCHEMA}, {PACKED_SCHEMA}")
    return written(
        scores_df.groupBy(*_CHUNK_KEY).applyInArrow(
            _sum_scores_by_chunk, _CHUNK_SUMS_SCHEMA
        ),
        "scores",
    )


class _ShardCounts:
    """Counts for a shard's distinct trigrams, trailing bigrams (`pairs`) and middle words.

    Count arrays have one row per fold. `pairs` and `middles` are continuation counts (the number of
    distinct preceding tokens), except at the start of a text, where no token precedes. They are
    partial if the middle word is split across shards.
    """

    def __init__(self, occurrences: TrigramOccurrences, layout: Layout):
        self.split = len(layout.pieces)
        self.trigram_of, unique_idx = _factorize_rows(
            occurrences.w2, occurrences.w1, occurrences.w0
        )
        weights = np.bincount(
            occurrences.folds * len(unique_idx) + self.trigram_of,
            occurrences.weights,
            2 * len(unique_idx),
        )
        weights /= FULL_WEIGHT
        self.trigrams = np.ceil(weights, out=weights).reshape(2, -1)
        w2 = occurrences.w2.take(unique_idx)
        w1 = occurrences.w1.take(unique_idx)
        w0 = occurrences.w0.take(unique_idx)

        self.pair_of, unique_idx = _factorize_rows(w1, w0)
        self.pair_w1 = w1.take(unique_idx)
        self.pair_w0 = w0.take(unique_idx)
        continuations = np.minimum(self.trigrams, 1)
        text_starts = np.flatnonzero(w1 == BOUNDARY_TOKEN)
        continuations[:, text_starts] = self.trigrams[:, text_starts]
        self.pairs = _sums(self.pair_of, continuations)
        # Cardinality is low here, so a hash table is faster than a sort.
        encoded_middles = pa.array(self.pair_w1).dictionary_encode()
        self.middle_of = encoded_middles.indices.to_numpy().astype(np.int64)
        self.middle_w1 = encoded_middles.dictionary.to_numpy()

        self.context_of, unique_idx = _factorize_rows(w1, w2)
        self.is_spread = (np.maximum(w2, w1) < self.split).take(unique_idx)
        self.spread_w2, self.spread_w1 = (
            w2[unique_idx[self.is_spread]],
            w1[unique_idx[self.is_spread]],
        )
        middle_of_context = self.middle_of.take(self.pair_of.take(unique_idx))
        self.middles = _sums(
            middle_of_context, _sums(self.context_of, continuations) > 0
        )


class _StatsLookup:
    """A lookup table of aggregated stats. Missing entries have counts of zero."""

    def __init__(self, stats: np.ndarray):
        self._keys = pa.array(_combine_keys(stats[:, 0], stats[:, 1]))
        self._counts = np.vstack([stats[:, 2:], np.zeros(2)]).T

    def counts(self, stat_keys: np.ndarray | int, tokens: np.ndarray) -> np.ndarray:
        keys = _combine_keys(np.array(stat_keys, np.uint64, ndmin=1), tokens)
        indices = (
            pc.index_in(pa.array(keys.ravel()), self._keys).fill_null(-1).to_numpy()
        )
        return self._counts.take(indices.reshape(keys.shape), 1)

    def tallies(
        self, kind: int, tokens: np.ndarray, prev_tokens: np.ndarray | int = 0
    ) -> np.ndarray:
        return self.counts(_encode_histogram_keys(kind, prev_tokens), tokens[:, None])


def _emit_shard_stats(rows: pa.Table, layout: Layout) -> pa.Table:
    """Emit a shard's stats, hash-partitioned by token.

    A shard requests the counts of a word by emitting a stat with zero counts for it.
    """
    local = _ShardCounts(TrigramOccurrences(rows), layout)
    is_partial = local.pair_w1 < local.split
    is_last_split = local.pair_w0 < local.split
    is_complete = local.middle_w1 >= local.split
    should_emit = is_complete & local.middles.all(0)
    requested = np.sort(
        local.pair_w0.compress(~is_partial & ~is_last_split & local.pairs.all(0))
    )
    requested = requested[find_run_starts(requested)]
    partial_idx = np.flatnonzero(is_partial)
    last_split_idx = np.flatnonzero(~is_partial & is_last_split)
    split_counts = _sums(
        local.pair_w0.take(last_split_idx).view(np.int64),
        local.pairs.take(last_split_idx, 1) > 0,
    )
    split_tokens = np.flatnonzero(split_counts.any(0))
    cross_shard_idx = np.flatnonzero(local.is_spread.take(local.context_of))
    context_ids = np.searchsorted(
        np.flatnonzero(local.is_spread), local.context_of.take(cross_shard_idx)
    )
    trigram_histograms = _compute_count_histograms(
        context_ids, local.trigrams.take(cross_shard_idx, 1), len(local.spread_w1)
    )
    stat_keys = _encode_stat_key(_PAIR, local.pair_w1.take(partial_idx))
    stats = np.vstack(
        [
            _build_stats(
                stat_keys,
                local.pair_w0.take(partial_idx),
                local.pairs.take(partial_idx, 1),
            ),
            _build_stats(
                _WORD, local.middle_w1[should_emit], local.middles[:, should_emit]
            ),
            _build_stats(_WORD, requested, np.zeros((2, len(requested)))),
            _build_stats(_WORD, split_tokens, split_counts[:, split_tokens]),
            _build_histogram_stats(
                _AFTER_TWO, local.spread_w1, trigram_histograms, local.spread_w2
            ),
            _build_ngram_order_stats(1, local.middles * is_complete),
            _build_ngram_order_stats(2, local.pairs * ~is_partial),
            _build_ngram_order_stats(3, local.trigrams),
        ]
    )
    partition_ids = mix64(stats[:, 1]) % (1 + layout.shards.sum() // 2)
    return _pack_stats_by_shard(stats, partition_ids.view(np.int64), rows)


def _aggregate_token_stats(rows: pa.Table, num_split_tokens: int) -> pa.Table:
    """Sum the stats for a partition of tokens and route the totals to the shards that need them.

    A shard that sent a bigram also receives the counts of its last word.
    """
    values, offsets = decode_varints(rows)
    senders = np.repeat(rows["sender"].to_numpy(), np.diff(offsets) // 4)
    group_ids, totals = _sum_stats_by_key(values.reshape(-1, 4))
    (prev_tokens, kinds), tokens, counts = (
        np.divmod(totals[:, 0], len(_STAT_KINDS)),
        totals[:, 1],
        totals[:, 2:].T,
    )

    is_pair = kinds == _PAIR
    is_word = kinds == _WORD
    in_both_folds = counts.all(0)
    needs_total = ((kinds == _AFTER_TWO) | (is_pair & in_both_folds))[group_ids]
    request_idx = np.flatnonzero(
        ((is_pair | is_word) & in_both_folds & (tokens >= num_split_tokens))[group_ids]
    )
    request_idx = request_idx[
        _factorize_rows(senders[request_idx], tokens[group_ids[request_idx]])[1]
    ]
    requested = tokens[group_ids[request_idx]]
    responses = _build_stats(
        _WORD, requested, _StatsLookup(totals[is_word]).counts(_WORD, requested)
    )

    is_last_split = (is_pair | is_word) & (tokens < num_split_tokens)
    split_tokens, split_token_idx = np.unique(
        tokens[is_last_split], return_inverse=True
    )
    split_counts = _sums(
        split_token_idx, np.where(is_pair, counts > 0, counts)[:, is_last_split]
    )
    bigram_histograms = _compute_count_histograms(
        prev_tokens[is_pair].view(np.int64), counts[:, is_pair], num_split_tokens
    )
    global_stats = np.vstack(
        [
            _build_stats(_WORD, split_tokens, split_counts),
            _build_histogram_stats(
                _AFTER_ONE, np.arange(num_split_tokens), bigram_histograms
            ),
            totals[kinds == _ORDER],
            _build_ngram_order_stats(1, split_counts),
            _build_ngram_order_stats(2, counts[:, is_pair]),
        ]
    )
    shards = np.concatenate(
        [senders[needs_total], senders[request_idx], ~global_stats[:, 1].view(np.int64)]
    )
    return _pack_stats_by_shard(
        np.vstack([totals[group_ids[needs_total]], responses, global_stats]),
        shards,
        rows,
    )


def _merge_partial_stats(rows: pa.Table) -> pa.Table:
    _, totals = _sum_stats_by_key(_unpack_stats(rows))
    return _pack_stats_by_shard(totals, np.zeros(len(totals), np.int64), rows)


def _group_stats_by_language(rows: pa.Table) -> dict[int, np.ndarray]:
    rows = rows.sort_by("language")
    runs = np.unique(rows["language"].to_numpy(), return_index=True, return_counts=True)
    return {
        int(language): _unpack_stats(rows.slice(*run)) for language, *run in zip(*runs)
    }


def _score_shard(
    rows: pa.Table, shard_stats: pa.Table, layout: Layout, global_stats: np.ndarray
) -> pa.Table:
    """Return delta-encoded text indices and per-text score `sums` for each row of trigrams."""
    occurrences = TrigramOccurrences(rows)
    local = _ShardCounts(occurrences, layout)
    factors = _compute_trigram_factors(
        local, _StatsLookup(_unpack_stats(shard_stats)), _StatsLookup(global_stats)
    )
    scores = np.log(
        factors.take((1 - occurrences.folds) * factors.shape[1] + local.trigram_of)
    )

    is_text_start = occurrences.steps > 0
    is_text_start[occurrences.bounds[:-1]] = True
    text_starts = np.flatnonzero(is_text_start)
    offsets = np.searchsorted(text_starts, occurrences.bounds)
    sums = to_binary_array(np.add.reduceat(scores, text_starts).astype("<f4"), offsets)
    deltas = encode_varints(occurrences.steps[text_starts].view(np.uint64), offsets)
    return pa.table({name: rows[name] for name in _CHUNK_KEY} | {"sums": sums} | deltas)


def _compute_trigram_factors(
    local: _ShardCounts, shard_stats: _StatsLookup, global_stats: _StatsLookup
) -> np.ndarray:
    """Compute each trigram's factor in the probability of a text under each fold's model."""
    order_histograms = global_stats.tallies(_ORDER, np.arange(1, 4, dtype=np.uint64))
    discounts = [_estimate_discounts(order_histograms[:, order]) for order in range(3)]
    total = np.where(order_histograms[:, 0, :1] > 0, order_histograms[:, 0, :1], np.nan)
    uniform_mass = (order_histograms[:, 0] * discounts[0]).sum(
        1, keepdims=True
    ) / OPEN_VOCABULARY_SIZE

    def compute_unigram_probs(counts: np.ndarray) -> np.ndarray:
        return (counts - _lookup_discounts(counts, discounts[0]) + uniform_mass) / total

    pair_counts = local.pairs
    indices = np.flatnonzero(local.pair_w1 < local.split)
    pair_counts[:, indices] = shard_stats.counts(
        _encode_stat_key(_PAIR, local.pair_w1[indices]), local.pair_w0[indices]
    )
    word_counts = np.zeros_like(pair_counts)
    is_last_split = local.pair_w0 < local.split
    for lookup, mask in (
        (global_stats, is_last_split),
        (shard_stats, ~is_last_split & pair_counts.all(0)),
    ):
        indices = np.flatnonzero(mask)
        word_counts[:, indices] = lookup.counts(_WORD, local.pair_w0[indices])
    unigram_probs = compute_unigram_probs(word_counts)

    is_split = local.middle_w1 < local.split
    histograms = global_stats.tallies(_AFTER_ONE, local.middle_w1[is_split])
    bigram_probs = _interpolate_probabilities(
        pair_counts, local.middle_of, unigram_probs, discounts[1], is_split, histograms
    )
    backoff_probs = bigram_probs.take(local.pair_of, 1)
    histograms = shard_stats.tallies(_AFTER_TWO, local.spread_w1, local.spread_w2)
    trigram_probs = _interpolate_probabilities(
        local.trigrams,
        local.context_of,
        backoff_probs,
        discounts[2],
        local.is_spread,
        histograms,
    )
    middle_probs = np.where(is_split, 1.0, compute_unigram_probs(local.middles)).take(
        local.middle_of, 1
    )
    return trigram_probs * (
        middle_probs / np.where(is_last_split, 1.0, unigram_probs)
    ).take(local.pair_of, 1)


def _interpolate_probabilities(
    counts: np.ndarray,
    context_ids: np.ndarray,
    backoff_probs: np.ndarray,
    discounts: np.ndarray,
    is_cross_shard: np.ndarray,
    histograms: np.ndarray,
) -> np.ndarray:
    """Compute each n-gram's interpolated probability.

    `histograms` holds the aggregated counts of the contexts that span multiple shards.
    """
    discount = _lookup_discounts(counts, discounts)
    total = _sums(context_ids, counts)
    backoff_mass = _sums(context_ids, discount)
    total[:, is_cross_shard] = histograms[:, :, 0]
    backoff_mass[:, is_cross_shard] = (histograms * discounts[:, None]).sum(2)
    is_unseen = total == 0
    total += is_unseen
    backoff_mass += is_unseen
    probs = backoff_mass.take(context_ids, 1)
    probs *= backoff_probs
    probs += np.subtract(counts, discount, out=discount)
    probs /= total.take(context_ids, 1)
    return probs


def _estimate_discounts(histograms: np.ndarray) -> np.ndarray:
    """Estimate the discount for each fold and histogram bin from the fold's counts of counts."""
    discounts = np.zeros((2, _HISTOGRAM_BINS))
    for fold, histogram in enumerate(histograms):
        for n, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
            estimate = 0
            if histogram[1] and histogram[n]:
                ratio = histogram[1] / (histogram[1] + 2 * histogram[2])
                estimate = n - (n + 1) * ratio * (histogram[n + 1] / histogram[n])
            discounts[fold, n:] = estimate if 0 < estimate < n else fallback
    return discounts


def _lookup_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    bins = _bin_counts(counts)
    bins[1] += _HISTOGRAM_BINS
    return discounts.take(bins)


def _sum_scores_by_chunk(rows: pa.Table) -> pa.Table:
    deltas, offsets = decode_varints(rows)
    prefix_sums = lengths_to_offsets(deltas.view(np.int64))
    text_idx = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    sums = np.bincount(text_idx, from_binary_array(rows["sums"], "<f4"))
    return rows.select(_CHUNK_KEY)[:1].append_column(
        "sums", to_binary_array(sums, lengths_to_offsets([len(sums)]))
    )


def _sum_scores_by_text(chunk: pa.Table, slices: pa.Table) -> pa.Table:
    lengths = from_binary_array(chunk["lengths"], "<i8")
    log_probs = np.zeros(len(lengths))
    for row in range(len(slices)):
        sums = from_binary_array(slices["sums"].slice(row, 1), "<f8")
        log_probs[: len(sums)] += sums
    return pa.table(
        {
            "language": pa.repeat(chunk["language"][0], len(lengths)),
            "text_hash": from_binary_array(chunk["text_hashes"], "<i8"),
            "log_probability": pa.array(log_probs, mask=np.isnan(log_probs)),
            "tokens": lengths,
        }
    )


def _get_language(rows: pa.Table) -> int:
    return rows["language"][0].as_py()


def _combine_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first) + second


def _factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the group id of each row and the index of one representative row per group."""
    return distinct(hash_rows(*columns))


def _sums(group_ids: np.ndarray, counts: np.ndarray, min_groups: int = 0) -> np.ndarray:
    return np.array(
        [np.bincount(group_ids, fold, min_groups) for fold in counts], np.float64
    )


def _bin_counts(counts: np.ndarray) -> np.ndarray:
    bins = counts.astype(np.int64)
    return np.minimum(bins, _HISTOGRAM_BINS - 1, out=bins)


def _compute_count_histograms(
    group_ids: np.ndarray, counts: np.ndarray, num_groups: int
) -> np.ndarray:
    """Compute a counts-of-counts histogram for each fold and group."""
    flat_bins = group_ids * _HISTOGRAM_BINS + _bin_counts(counts)
    histograms = np.array(
        [
            np.bincount(fold, minlength=num_groups * _HISTOGRAM_BINS)
            for fold in flat_bins
        ]
    )
    histograms[:, ::_HISTOGRAM_BINS] = _sums(group_ids, counts, num_groups)
    return histograms.reshape(2, num_groups, _HISTOGRAM_BINS)


def _encode_stat_key(kind: int, prefix: np.ndarray) -> np.ndarray:
    return prefix * len(_STAT_KINDS) + kind


def _encode_histogram_keys(kind: int, prev_tokens: np.ndarray | int) -> np.ndarray:
    prev_tokens = np.array(prev_tokens, np.uint64).reshape(-1, 1)
    return _encode_stat_key(
        kind,
        prev_tokens * _HISTOGRAM_BINS + np.arange(_HISTOGRAM_BINS, dtype=np.uint64),
    )


def _build_stats(
    stat_keys: np.ndarray | int, tokens: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    stats = np.empty((len(tokens), 4), np.uint64)
    stats[:, 0], stats[:, 1], stats[:, 2:] = stat_keys, tokens, counts.T
    return stats


def _build_histogram_stats(
    kind: int,
    tokens: np.ndarray,
    histograms: np.ndarray,
    prev_tokens: np.ndarray | int = 0,
) -> np.ndarray:
    stat_keys = np.broadcast_to(
        _encode_histogram_keys(kind, prev_tokens), histograms.shape[1:]
    )
    return _build_stats(
        stat_keys.ravel(), np.repeat(tokens, _HISTOGRAM_BINS), histograms.reshape(2, -1)
    )


def _build_ngram_order_stats(order: int, counts: np.ndarray) -> np.ndarray:
    exact_bins = [
        [np.count_nonzero(fold == n) for n in range(1, _HISTOGRAM_BINS - 1)]
        for fold in counts
    ]
    overflow_bin = [np.count_nonzero(fold >= _HISTOGRAM_BINS - 1) for fold in counts]
    histograms = np.column_stack([counts.sum(1), exact_bins, overflow_bin])
    return _build_histogram_stats(_ORDER, np.array([order]), histograms[:, None])


def _sum_stats_by_key(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group stats by key and token, and return each stat's group id and the group totals."""
    group_ids, unique_idx = _factorize_rows(stats[:, 0], stats[:, 1])
    return group_ids, _build_stats(
        stats[unique_idx, 0], stats[unique_idx, 1], _sums(group_ids, stats[:, 2:].T)
    )


def _unpack_stats(rows: pa.Table) -> np.ndarray:
    return decode_varints(rows)[0].reshape(-1, 4)


def _pack_stats_by_shard(
    stats: np.ndarray, shards: np.ndarray, input_rows: pa.Table
) -> pa.Table:
    """Pack stats into one row per destination shard, with the shard of `input_rows` as `sender`."""
    sort_idx, offsets = argsort_and_group(shards)
    columns = {
        "language": pa.repeat(input_rows["language"][0], len(offsets) - 1),
        "shard": shards[sort_idx[offsets[:-1]]],
        "sender": pa.repeat(input_rows["shard"][0], len(offsets) - 1),
    }
    return pa.table(
        columns | encode_varints(stats.take(sort_idx, 0).ravel(), 4 * offsets)
    )
