"""Per-language interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Spark counts every n-gram in the corpus and estimates the model without pruning. The model is
stored as shards of two arrays: sorted n-gram hashes and their weights. An n-gram's *weight* is the
log ratio of its probability to its backed-off probability, plus the log of its own backoff weight
as the next token's context. The log-probability of a text is then the sum of the weights of its
n-grams of every order, so shards can be queried independently.

The most frequent n-grams are broadcast, up to the broadcast limit. Only hashes missing from the
broadcast table are shuffled to the shards holding the rest, so the model can exceed executor
memory. Scores do not depend on the broadcast limit.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import (
    HashTable,
    TokenizedBlock,
    lengths_to_offsets,
    distinct,
    hash_rows,
    iter_blocks,
    find_run_starts,
    partial_sum_by_key,
)
from ledgerflow.llm.corpus import share
from ledgerflow.llm.vocabulary import (
    MIN_WORD_SHARE,
    TEXT_END,
    TEXT_START,
    Vocabulary,
    fit_vocabulary,
    weighted_count,
)
from ledgerflow.operators.joins import (
    get_broadcast_limit,
    join_lookup,
    get_shuffle_partitions,
)
from ledgerflow.scratch import checkpoint_reliably, written

NGRAM_ORDER = 3
ENTRIES_PER_SHARD = 250_000
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_ENTRY_BYTES = 12
_SHARDS_PER_TASK = 4
_TEXT_SCORES_SCHEMA = (
    "language bigint, text_hash bigint, log_probability double, tokens bigint"
)
_REQUEST_SCHEMA = f"{_TEXT_SCORES_SCHEMA}, shard bigint, keys array<bigint>"

# The five XXH64 prime constants.
_XXHASH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class NgramModel:
    """N-gram model over (`language`, `text_hash`, `text`) rows, where `language` is a numeric id.

    `shards` holds key and weight arrays per `shard` and `tier` (floor of log2 of the n-gram count).
    """

    vocabulary: Vocabulary
    order: int
    shards: DataFrame
    shard_count: int
    entries_by_tier: dict[int, int]

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        order: int = NGRAM_ORDER,
        min_word_share: float = MIN_WORD_SHARE,
        shard_entries: int = ENTRIES_PER_SHARD,
        vocabulary: Vocabulary | None = None,
    ) -> "NgramModel":
        """Fit the model on all `texts`, weighted by `weight`, and checkpoint it to shared storage.

        If no `vocabulary` is given, fit one that captures the form of the texts, using
        `min_word_share` as the frequency threshold for function words.
        """
        vocabulary = vocabulary or fit_vocabulary(texts, min_word_share)
        ngram_cols = _ngram_columns(order)
        schema = ", ".join(f"{name} bigint" for name in (*ngram_cols, "weight"))
        partial_counts = texts.mapInArrow(
            partial(_count, vocabulary=vocabulary, order=order), schema
        )
        counts = written(
            partial_counts.groupBy(*ngram_cols).agg(weighted_count()), "ngram-counts"
        )
        weights = written(
            _compute_ngram_weights(counts, order, vocabulary), "ngram-weights"
        )

        entries_by_tier = dict(weights.groupBy("tier").count().collect())
        shard_count = max(1, math.ceil(sum(entries_by_tier.values()) / shard_entries))
        sharded = weights.withColumn("shard", F.pmod("key", F.lit(shard_count)))
        shard_arrays = sharded.groupBy("shard").applyInArrow(
            _to_sorted_arrays, "shard bigint, tier bigint, keys binary, weights binary"
        )
        return cls(
            vocabulary,
            order,
            checkpoint_reliably(shard_arrays),
            shard_count,
            entries_by_tier,
        )

    def perplexities(self, texts: DataFrame) -> DataFrame:
        """Compute the `perplexity` of each distinct (`language`, `text_hash`).

        The end-of-text marker counts as a token. Languages missing from the model yield null.
        """
        remote_tiers = self._tiers_beyond(get_broadcast_limit(texts))
        is_remote = F.col("tier").isin(remote_tiers)
        resident = share(
            texts.sparkSession,
            _build_weight_table(self.shards.filter(~is_remote).toArrow()),
        )
        score_batches = partial(
            _score_and_request_lookups,
            vocabulary=self.vocabulary,
            order=self.order,
            resident=resident,
            shards=self.shard_count,
        )
        partial_scores = texts.mapInArrow(score_batches, _REQUEST_SCHEMA)
        if remote_tiers:
            partial_scores = self._answered(
                partial_scores, self.shards.filter(is_remote)
            )
        mean_log_prob = F.nullif(F.sum("log_probability"), F.lit(0.0)) / F.sum("tokens")
        return partial_scores.groupBy("language", "text_hash").agg(
            F.exp(-mean_log_prob).alias("perplexity")
        )

    def _tiers_beyond(self, limit_bytes: int) -> list[int]:
        """Return the tiers that do not fit in `limit_bytes` when loading the most frequent first."""
        tiers = sorted(self.entries_by_tier, reverse=True)
        cumulative_bytes = accumulate(
            _ENTRY_BYTES * self.entries_by_tier[tier] for tier in tiers
        )
        return [
            tier for tier, size in zip(tiers, cumulative_bytes) if size > limit_bytes
        ]

    def _answered(self, requests: DataFrame, shards: DataFrame) -> DataFrame:
        """Resolve lookup requests by cogrouping them with their shards.

        Shards are replicated so that each task gets several, and each replica serves a subset of
        the input partitions.
        """
        num_replicas = math.ceil(
            _SHARDS_PER_TASK * get_shuffle_partitions(requests) / self.shard_count
        )
        requests = requests.withColumn(
            "copy", F.pmod(F.spark_partition_id(), F.lit(num_replicas))
        )
        shards = shards.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        cogrouped = requests.groupBy("shard", "copy").cogroup(
            shards.groupBy("shard", "copy")
        )
        return cogrouped.applyInArrow(_resolve_lookups, _TEXT_SCORES_SCHEMA)


def _ngram_columns(order: int) -> list[str]:
    """Return the n-gram column names. `w0` is the predicted token and `w1` the preceding one."""
    return ["language", *(f"w{lag}" for lag in range(order))]


def _compute_ngram_weights(
    highest_order_counts: DataFrame, order: int, vocabulary: Vocabulary
) -> DataFrame:
    """Compute each n-gram's `key`, `weight` and `tier`, summing its event and context terms."""
    counts = {order: highest_order_counts}
    for n in range(order - 1, 0, -1):
        # Lower orders use continuation counts (distinct preceding tokens), except at the start of
        # a text, where there is no preceding token and the raw count is used.
        increment = F.when(F.col(f"w{n - 1}") == TEXT_START, F.col("n")).otherwise(1)
        continuation_counts = (
            counts[n + 1].groupBy(*_ngram_columns(n)).agg(F.sum(increment).alias("n"))
        )
        counts[n] = written(continuation_counts, "ngram-counts")

    num_outcomes = vocabulary.outcomes()
    lower_order = checkpoint_reliably(
        counts[1].groupBy("language").agg((1 / num_outcomes).alias("lower"))
    )
    terms = [lower_order.select(F.xxhash64("language"), F.log("lower"), F.lit(1))]
    for n in range(1, order + 1):
        ngram_cols = _ngram_columns(n)
        context_cols = [name for name in ngram_cols if name != "w0"]
        discounted = _with_discounts(counts[n])
        aggregates = F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias(
            "backoff"
        )
        contexts = written(
            discounted.groupBy(*context_cols).agg(*aggregates), "ngram-contexts"
        )
        ngrams = join_lookup(
            join_lookup(discounted, contexts, context_cols),
            lower_order,
            ngram_cols[:-1],
        )
        backoff_prob = F.col("backoff") * F.col("lower")
        probability = (F.col("n") - F.col("discount")) / F.col("total") + backoff_prob
        terms.append(
            contexts.select(F.xxhash64(*context_cols), F.log("backoff"), "total")
        )
        terms.append(
            ngrams.select(
                F.xxhash64(*ngram_cols), F.log(probability / backoff_prob), "n"
            )
        )
        if n < order:
            lower_order = written(
                ngrams.select(*ngram_cols, probability.alias("lower")),
                "ngram-estimates",
            )

    # Highest-order n-grams make up most of the model and are never contexts, so skip aggregating them.
    *other_terms, highest_order = (term.toDF("key", "weight", "n") for term in terms)
    summed = (
        reduce(DataFrame.union, other_terms)
        .groupBy("key")
        .agg(F.sum("weight"), F.max("n"))
    )
    tier = F.floor(F.log2("n")).alias("tier")
    return highest_order.union(summed).select(
        "key", F.col("weight").cast("float"), tier
    )


def _with_discounts(counts: DataFrame) -> DataFrame:
    """Add the `discount` for counts of 1, 2 and 3+, estimated from per-language counts of counts."""
    count_of_counts = {n: F.count_if(F.col("n") == n) for n in (1, 2, 3, 4)}
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    discount_cols = []
    for n, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        estimate = n - (n + 1) * ratio * F.try_divide(
            count_of_counts[n + 1], count_of_counts[n]
        )
        is_valid = (estimate > 0) & (estimate < n)
        discount_cols.append(
            F.when(is_valid, estimate).otherwise(fallback).alias(f"discount{n}")
        )
    discounts = checkpoint_reliably(counts.groupBy("language").agg(*discount_cols))
    discount_index = F.least("n", F.lit(3)).cast("int")
    discount = F.element_at(
        F.array("discount1", "discount2", "discount3"), discount_index
    )
    joined = join_lookup(counts, discounts, ["language"])
    return joined.select(*counts.columns, discount.alias("discount"))


def _build_weight_table(shards: pa.Table) -> HashTable:
    """Build a key-to-weight hash table from `shards`. Missing keys map to NaN."""
    keys = np.frombuffer(b"".join(shards["keys"].to_pylist()), np.int64)
    weights = np.frombuffer(b"".join(shards["weights"].to_pylist()), np.float32)
    return HashTable(keys, weights, np.nan)


def _to_sorted_arrays(entries: pa.Table) -> pa.Table:
    sorted_entries = entries.sort_by([("tier", "ascending"), ("key", "ascending")])
    tier_starts = find_run_starts(sorted_entries["tier"].to_numpy())
    result = sorted_entries.select(["shard", "tier"]).take(tier_starts)
    for name in ("key", "weight"):
        tier_arrays = np.split(sorted_entries[name].to_numpy(), tier_starts[1:])
        result = result.append_column(
            f"{name}s", pa.array([array.tobytes() for array in tier_arrays])
        )
    return result


class _Ngrams:
    """The n-grams of a block: one ending at each token, including each text's start and end markers.

    `tokens[i]` holds the tokens at lag i. Text t has `sizes[t]` n-grams, starting at `bounds[t]`.
    """

    def __init__(self, block: pa.RecordBatch, vocabulary: Vocabulary, order: int):
        words = TokenizedBlock(block["text"])
        languages = block["language"].to_numpy()
        self.sizes = words.counts + 2
        self.bounds = offsets = lengths_to_offsets(self.sizes)
        self.languages = np.repeat(languages, self.sizes)

        current = np.full(offsets[-1], TEXT_END)
        current[offsets[:-1]] = TEXT_START
        word_indices = np.arange(len(words.rows)) + 2 * words.rows + 1
        current[word_indices] = vocabulary.tokens(words, languages)
        self.tokens = [current]
        for _ in range(order - 1):
            lagged = np.roll(self.tokens[-1], 1)
            lagged[offsets[:-1]] = TEXT_START
            self.tokens.append(lagged)

    def keys(self, indices: np.ndarray) -> np.ndarray:
        """Return the model keys of the n-grams at `indices`. Row i hashes their last i tokens."""
        keys = [np.full(len(indices), _SPARK_HASH_SEED)]
        for column in (self.languages, *self.tokens):
            keys.append(_xxhash64(column[indices], keys[-1]))
        return np.array(keys[1:])


def _xxhash64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Hash one bigint column exactly as Spark's `xxhash64` does, so NumPy and Spark keys match."""
    prime1, prime2, prime3, prime4, prime5 = _XXHASH64_PRIMES
    lane = values.view(np.uint64) * prime2
    state = (seeds.view(np.uint64) + (prime5 + 8)) ^ (
        ((lane << 31) | (lane >> 33)) * prime1
    )
    state = ((state << 27) | (state >> 37)) * prime1 + prime4
    state = (state ^ (state >> 33)) * prime2
    state = (state ^ (state >> 29)) * prime3
    return (state ^ (state >> 32)).view(np.int64)


def _count(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, order: int
) -> Iterator[pa.RecordBatch]:
    def extract_ngrams(block: pa.RecordBatch) -> list[np.ndarray]:
        ngrams = _Ngrams(block, vocabulary, order)
        return [
            ngrams.languages,
            *ngrams.tokens,
            np.repeat(block["weight"].to_numpy(), ngrams.sizes),
        ]

    for columns in partial_sum_by_key(
        map(extract_ngrams, iter_blocks(batches, "text")), keys=order + 1
    ):
        counts = pa.record_batch(columns, [*_ngram_columns(order), "weight"])
        yield counts.filter(counts["w0"].to_numpy() != TEXT_START)


def _score_and_request_lookups(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    order: int,
    resident: Broadcast,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    """Score texts against the broadcast table and emit lookup requests for the missing keys.

    There is one request per text and shard. Each text's first request carries its partial score.
    """
    for block in iter_blocks(batches, "text"):
        ngrams = _Ngrams(block, vocabulary, order)
        inverse, unique_indices = distinct(hash_rows(ngrams.languages, *ngrams.tokens))
        keys = ngrams.keys(unique_indices)
        weights = np.array([resident.value.look_up(row) for row in keys])
        # The start marker is only a context, so it gets no mass from the uniform distribution.
        weights[0, ngrams.tokens[0][unique_indices] == TEXT_START] = 0
        is_missing = np.isnan(weights)
        partial_scores = np.add.reduceat(
            np.nansum(weights, 0, np.float64)[inverse], ngrams.bounds[:-1]
        )

        unresolved = np.flatnonzero(is_missing.any(0)[inverse])
        key_orders, unresolved_indices = np.nonzero(is_missing[:, inverse[unresolved]])
        rows = np.searchsorted(ngrams.bounds, unresolved, "right") - 1
        # Add a sentinel key that is absent from the model so every text emits at least one request.
        rows = np.append(rows[unresolved_indices], np.arange(len(block)))
        keys = np.append(
            keys[key_orders, inverse[unresolved[unresolved_indices]]],
            ~block["text_hash"].to_numpy(),
        )
        request_ids = rows * shards + keys % shards
        sort_indices = np.argsort(request_ids)
        request_starts = find_run_starts(request_ids[sort_indices])
        request_rows, shard_ids = np.divmod(
            request_ids[sort_indices[request_starts]], shards
        )
        is_first = np.diff(request_rows, prepend=-1) > 0
        offsets = pa.array(np.append(request_starts, len(request_ids)), pa.int32())
        yield pa.record_batch(
            {
                "language": block["language"].take(request_rows),
                "text_hash": block["text_hash"].take(request_rows),
                "log_probability": partial_scores[request_rows] * is_first,
                "tokens": (ngrams.sizes[request_rows] - 1) * is_first,
                "shard": shard_ids,
                "keys": pa.ListArray.from_arrays(offsets, keys[sort_indices]),
            }
        )


def _resolve_lookups(requests: pa.Table, shard: pa.Table) -> pa.Table:
    keys = requests["keys"].combine_chunks()
    weights = np.nan_to_num(
        _build_weight_table(shard).look_up(keys.flatten().to_numpy())
    )
    weight_sums = np.bincount(
        keys.value_parent_indices().to_numpy(), weights, len(requests)
    )
    log_probs = pa.array(requests["log_probability"].to_numpy() + weight_sums)
    return requests.drop_columns(["shard", "copy", "keys"]).set_column(
        2, "log_probability", log_probs
    )
