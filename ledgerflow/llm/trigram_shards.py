"""Store a corpus once as token ids and partition its trigrams into shards by middle word.

A frequent word's id is its frequency rank within its language; any other word's id is its 64-bit
hash. Ranks only reduce storage, and every word keeps its own id. Each shard holds about
`shard_tokens` trigrams of one language. To limit skew, a hot word that would fill half a shard is
salted across several shards by the preceding word and, if that word is also hot, by the following
word as well.

Shards are grouped into a few *slices*. Only one slice's trigrams are materialized at a time.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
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
    iter_blocks,
    find_run_starts,
    mix64,
)
from ledgerflow.llm.corpus import share
from ledgerflow.llm.packed import (
    PACKED_SCHEMA,
    to_binary_array,
    encode_varints,
    decode_varints,
    from_binary_array,
)
from ledgerflow.llm.vocabulary import FULL_WEIGHT
from ledgerflow.scratch import written

TOKENS_PER_SHARD = 400_000
MAX_RANKED_WORDS = 2**19

# Marks the start and end of every text. Always treated as a hot token.
BOUNDARY_TOKEN = 0

# Each slice rescans the whole corpus, but only one slice's trigrams are on disk at a time.
_MAX_SLICES = 4
_SHARDS_PER_SLICE = 24
_TOKENS_PER_CHUNK = 2_000_000
_CHUNK_SCHEMA = f"language bigint, text_hashes binary, weights binary, lengths binary, {PACKED_SCHEMA}"
_TRIGRAMS_SCHEMA = (
    f"language bigint, shard bigint, chunk bigint, weights binary, {PACKED_SCHEMA}"
)


@dataclass(frozen=True)
class Layout:
    """The shard layout for one language.

    `shards` holds the shard count per slice, and `pieces` the salt bucket count per hot token. Hot
    tokens have ids below `len(pieces)`: the boundary token and the most frequent words.
    """

    shards: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(
        cls, word_counts: np.ndarray, total_words: int, slices: int, shard_tokens: int
    ) -> "Layout":
        """Build a layout from the ranked words' counts, in rank order, and the total word count."""
        salt_buckets = np.ceil(
            2 * word_counts[2 * word_counts > shard_tokens] / shard_tokens
        )
        slice_sizes = np.bincount(
            np.arange(1, len(word_counts) + 1) % slices, word_counts, slices
        )
        shard_counts = (
            1
            + (slice_sizes + (total_words - word_counts.sum()) / slices) // shard_tokens
        )
        salt_buckets = np.insert(
            salt_buckets, BOUNDARY_TOKEN, salt_buckets.max(initial=1)
        )
        return cls(shard_counts.astype(np.uint64), salt_buckets.astype(np.uint64))

    def shard_of(
        self, w2: np.ndarray, w1: np.ndarray, w0: np.ndarray, part: int
    ) -> np.ndarray:
        """Return the shard id of each trigram in slice `part`. `w0` is the trigram's last token."""
        buckets = mix64(w1) >> 1
        hot_indices = np.flatnonzero(w1 < len(self.pieces))
        prev_tokens = w2.take(hot_indices)
        salt_buckets = self.pieces.take(w1.take(hot_indices).view(np.int64))
        clipped_prev_tokens = np.minimum(prev_tokens, len(self.pieces)).view(np.int64)
        prev_salt_buckets = np.append(self.pieces, np.uint64(1)).take(
            clipped_prev_tokens
        )
        salt = mix64(w0.take(hot_indices)) % np.minimum(prev_salt_buckets, salt_buckets)
        buckets[hot_indices] += (mix64(prev_tokens) + salt) % salt_buckets
        # Equivalent to modulo, but NumPy's floor division by a scalar is several times faster.
        buckets -= buckets // self.shards[part] * self.shards[part]
        return buckets.view(np.int64) * len(self.shards) + part


@dataclass(frozen=True)
class NumberedCorpus:
    """A corpus encoded as token ids.

    `chunks` has one row per batch of same-language texts; `layouts` is keyed by language.
    """

    chunks: DataFrame
    layouts: Broadcast
    slices: int

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        word_counts: DataFrame,
        shard_tokens: int,
        max_ranked_words: int,
    ) -> "NumberedCorpus":
        """Encode and store (`language`, `text_hash`, `text`, `weight`), given `count_words` output."""
        language_totals = dict(
            word_counts.groupBy("language").agg(F.sum("uses")).collect()
        )
        target_slices = sum(language_totals.values()) / (
            _SHARDS_PER_SLICE * shard_tokens
        )
        slices = min(_MAX_SLICES, 2 ** int(math.log2(max(1, target_slices))))

        languages, keys, counts = _collect_top_words(word_counts, max_ranked_words)
        ranks = np.arange(1, len(keys) + 1) - np.searchsorted(languages, languages)
        build_layout = partial(Layout.of, slices=slices, shard_tokens=shard_tokens)
        layouts = defaultdict(partial(build_layout, np.zeros(0), 0))
        for language, total in language_totals.items():
            start, end = (
                np.searchsorted(languages, language, side) for side in ("left", "right")
            )
            layouts[language] = build_layout(counts[start:end], total)

        spark = texts.sparkSession
        ranking = share(spark, HashTable(keys, ranks.astype(np.uint32), missing=0))
        chunks = texts.mapInArrow(
            partial(_encode_chunks, ranking=ranking), _CHUNK_SCHEMA
        )
        chunks = written(
            chunks.withColumn("chunk", F.monotonically_increasing_id()), "tokens"
        )
        return cls(chunks, share(spark, layouts), slices)

    def trigrams(self, part: int) -> DataFrame:
        """Return the trigrams of slice `part`, with one row per `language`, `shard` and `chunk`."""
        partition_trigrams = partial(
            _partition_trigrams, layouts=self.layouts, part=part
        )
        return self.chunks.mapInArrow(partition_trigrams, _TRIGRAMS_SCHEMA)


class TrigramOccurrences:
    """The decoded trigrams of one shard, with the `folds` and `weights` of their source texts.

    Input row i covers trigrams `bounds[i]` to `bounds[i + 1]`. `steps` is delta-encoded: within a
    row, its cumulative sum gives the index of each trigram's text in its chunk.
    """

    def __init__(self, rows: pa.Table):
        values, offsets = decode_varints(rows)
        self.w2, self.w1, self.w0, metadata = values.reshape(-1, 4).T.copy()
        metadata = metadata.view(np.int64)
        self.bounds = offsets // 4
        self.steps = metadata >> 2
        self.folds = metadata & 1
        self.weights = np.full(len(metadata), float(FULL_WEIGHT))
        self.weights[(metadata & 2) > 0] = from_binary_array(rows["weights"], "<u4")


def _collect_top_words(word_counts: DataFrame, limit: int) -> list[np.ndarray]:
    """Collect `language`, `word` and `uses` for up to `limit` top words, sorted by language and rank."""
    histogram = sorted(
        word_counts.filter(F.col("uses") > 1).groupBy("uses").count().collect(),
        reverse=True,
    )
    cumulative_sizes = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            frequency
            for (frequency, _), size in zip(histogram, cumulative_sizes)
            if size > limit
        ),
        1,
    )
    table = (
        word_counts.filter(F.col("uses") > cutoff)
        .select("language", "word", "uses")
        .toArrow()
    )
    sort_keys = [
        ("language", "ascending"),
        ("uses", "descending"),
        ("word", "ascending"),
    ]
    return [column.to_numpy() for column in table.sort_by(sort_keys).columns]


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], ranking: Broadcast
) -> Iterator[pa.RecordBatch]:
    buffers, buffered_tokens = defaultdict(list), 0
    for block in iter_blocks(batches, "text"):
        languages = block["language"].to_numpy()
        for language in np.unique(languages):
            texts = block.filter(languages == language)
            words = TokenizedBlock(texts["text"])
            token_ids = _lookup_token_ids(
                words.hashes ^ language.view(np.uint64), ranking
            )
            tokens = np.full(len(token_ids) + len(texts), BOUNDARY_TOKEN, np.uint64)
            tokens[np.arange(len(token_ids)) + words.rows + 1] = token_ids
            columns = (
                texts["text_hash"].to_numpy(),
                texts["weight"].to_numpy(),
                words.counts + 1,
            )
            buffers[language].append((*map(np.copy, columns), tokens))
            buffered_tokens += len(tokens)
        if buffered_tokens >= _TOKENS_PER_CHUNK:
            yield from map(_build_chunk, buffers, buffers.values())
            buffers, buffered_tokens = defaultdict(list), 0
    yield from map(_build_chunk, buffers, buffers.values())


def _lookup_token_ids(keys: np.ndarray, ranking: Broadcast) -> np.ndarray:
    ranks = ranking.value.look_up(keys)
    return np.where(ranks > 0, ranks, keys)


def _build_chunk(language: int, blocks: list[tuple]) -> pa.RecordBatch:
    *columns, tokens = map(np.concatenate, zip(*blocks))
    row = {"language": [language]}
    for name, column in zip(("text_hashes", "weights", "lengths"), columns):
        row[name] = to_binary_array(column, lengths_to_offsets([len(column)]))
    return pa.record_batch(
        row | encode_varints(tokens, lengths_to_offsets([len(tokens)]))
    )


def _partition_trigrams(
    batches: Iterator[pa.RecordBatch], layouts: Broadcast, part: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        layout = layouts.value[chunk["language"][0].as_py()]
        tokens, _ = decode_varints(chunk)
        positions = np.flatnonzero(
            tokens.astype(np.uint8) & (len(layout.shards) - 1) == part
        )
        trigram_counts = np.diff(
            np.searchsorted(
                positions,
                lengths_to_offsets(from_binary_array(chunk["lengths"], "<i8")),
            )
        )
        w2, w1, w0 = (
            tokens.take(positions + shift, mode="wrap") for shift in (-1, 0, 1)
        )
        w2[w1 == BOUNDARY_TOKEN] = BOUNDARY_TOKEN

        shard_ids = layout.shard_of(w2, w1, w0, part)
        shard_order, offsets = argsort_and_group(shard_ids)
        shard_starts = offsets[:-1]
        text_indices = np.repeat(np.arange(len(trigram_counts)), trigram_counts).take(
            shard_order
        )
        text_deltas = np.diff(text_indices, prepend=0)
        text_deltas[shard_starts] = text_indices[shard_starts]
        weights = from_binary_array(chunk["weights"], "<i8")
        flags = (
            2 * (weights != FULL_WEIGHT)
            + from_binary_array(chunk["text_hashes"], "<i8") % 2
        )[text_indices]
        metadata = (4 * text_deltas + flags).view(np.uint64)
        downweighted_indices = np.flatnonzero(flags > 1)
        values = np.column_stack(
            [*(words.take(shard_order) for words in (w2, w1, w0)), metadata]
        )
        weights = weights[text_indices[downweighted_indices]].astype("<u4")
        columns = {
            "language": pa.repeat(chunk["language"][0], len(shard_starts)),
            "shard": shard_ids[shard_order[shard_starts]],
            "chunk": pa.repeat(chunk["chunk"][0], len(shard_starts)),
            "weights": to_binary_array(
                weights, np.searchsorted(downweighted_indices, offsets)
            ),
        }
        yield pa.record_batch(columns | encode_varints(values.ravel(), 4 * offsets))


def argsort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of small integer keys and the offsets of each group of equal keys."""
    shifted_keys = keys - keys.min(initial=0)
    order = np.argsort(
        shifted_keys.astype(np.min_scalar_type(shifted_keys.max(initial=0))),
        kind="stable",
    )
    return order, np.append(find_run_starts(keys[order]), len(keys))
