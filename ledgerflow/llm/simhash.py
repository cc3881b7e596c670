"""Near-duplicate detection with SimHash, using an exact tiled comparison of fingerprints.

Fingerprints are deduplicated first. A *tile* holds distinct fingerprints with the same popcount,
and numpy compares two tiles using XOR and bit counts. Tile pairs whose popcounts differ by more
than the Hamming radius cannot contain a match and are never generated.

That pruning alone would leave a constant fraction of all pairs, so tiles are built within LSH
buckets of bounded size (the `lane` column). Matching fingerprints agree on at least one of
radius + 1 bit blocks, and each block is hashed to a bucket. No match is missed, and the work scales
linearly with the corpus.

A null or blank text has fingerprint zero and is matched like any other. Every row is returned,
including rows with null or duplicate ids. Empty input produces empty output.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.corpus import (
    TEXT_KEY,
    ascii_lower,
    document_text,
    limit_arrow_batch_size,
    with_text_key,
    bind_once,
    split_words,
)
from ledgerflow.operators.bloom import KeyBloomFilter
from ledgerflow.operators.joins import join_null_safe
from ledgerflow.scratch import checkpoint_reliably

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
TILE_SIZE = 1024
LSH_BUCKET_SIZE = 16_384

_HASHES_PER_CHUNK = 65_536
_CELL_KEY = ["block", "lane", "ones"]


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's `doc_id`, `text_hash` and SimHash `fingerprint`.

    A fingerprint bit is set if it is set in more than half of the word shingles' XXH64 hashes.
    ASCII letters are lowercased. A text shorter than a shingle yields one shingle of all its words.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                F.concat_ws(" ", F.slice(words, start, shingle_words))
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    hashes = bind_once(split_words(ascii_lower(document_text())), hash_shingles)
    hashed = limit_arrow_batch_size(
        with_text_key(docs).select(*TEXT_KEY, hashes.alias("hashes"))
    )
    return hashed.mapInArrow(
        _fingerprint_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `fingerprint`, `group` and `component_id`.

    Fingerprints match when their Hamming distance is at most `radius`. `group` is the smallest
    fingerprint in the connected component and `component_id` the smallest id, which is null only
    if every id in the component is null.
    """
    simhashes = checkpoint_reliably(compute_simhashes(docs, shingle_words))
    roots = connected_components(
        find_near_duplicate_pairs(simhashes, radius)
    ).withColumnRenamed("node", "fingerprint")
    group = F.coalesce("root", "fingerprint").alias("group")
    grouped = checkpoint_reliably(
        simhashes.join(roots, "fingerprint", "left").select(*simhashes.columns, group)
    )
    component_ids = checkpoint_reliably(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return grouped.join(component_ids, "group").select(*grouped.columns, "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Documents without a near duplicate avoid a shuffle.
    """
    grouped = checkpoint_reliably(
        find_near_duplicate_groups(docs, shingle_words, radius)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *TEXT_KEY)
    group_stats = grouped.groupBy("group").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("size")
    )
    duplicates = grouped.join(
        checkpoint_reliably(group_stats.filter(F.col("size") > 1)), "group"
    )
    is_representative = (sort_key == F.col("best")).alias("stays")
    keep_flags = checkpoint_reliably(
        duplicates.select(*TEXT_KEY, is_representative).distinct()
    )

    candidates, unique_docs = KeyBloomFilter(keep_flags.select(*TEXT_KEY)).split(
        with_text_key(docs)
    )
    false_positives = join_null_safe(candidates, keep_flags, TEXT_KEY, "left_anti")
    representatives = join_null_safe(
        candidates, keep_flags.filter("stays"), TEXT_KEY, "left_semi"
    )
    return (
        unique_docs.union(false_positives)
        .union(representatives.dropDuplicates(TEXT_KEY))
        .select("document.*")
    )


def find_near_duplicate_pairs(
    simhashes: DataFrame,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
    lane_size: int = LSH_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs (`left`, `right`) of distinct `fingerprint` values within `radius` bits.

    A pair may be emitted once per bit block. `tile_size` and `lane_size` (the target LSH bucket
    size) affect how the work is partitioned, never the set of pairs.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    fingerprints = checkpoint_reliably(simhashes.select("fingerprint").distinct())
    buckets = _assign_lsh_buckets(
        radius, max(1, math.ceil(fingerprints.count() / lane_size))
    )
    bucketed = fingerprints.select(
        "fingerprint",
        F.posexplode(buckets).alias("block", "lane"),
        F.bit_count("fingerprint").alias("ones"),
    )
    tile_count = F.ceil(F.count("*") / tile_size).alias("tiles")
    cells = checkpoint_reliably(bucketed.groupBy(*_CELL_KEY).agg(tile_count))
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).alias("tile")
    members = F.collect_list("fingerprint").alias("right")
    # Repartition, or the groupBy would reuse the join's partitioning and put a whole cell in one task.
    partitioned = (
        bucketed.join(cells, _CELL_KEY)
        .select("*", tile)
        .repartition(*_CELL_KEY, "tile")
    )
    tiles = checkpoint_reliably(partitioned.groupBy(*_CELL_KEY, "tile").agg(members))

    # Pair each tile with the tiles in its bucket whose popcount is equal or up to `radius` higher.
    probe_tiles = tiles.select(
        "block",
        "lane",
        F.struct("ones", "tile").alias("origin"),
        F.col("right").alias("left"),
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
    )
    probes = probe_tiles.join(cells, _CELL_KEY).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    tile_pairs = probes.filter(F.col("origin") <= F.struct("ones", "tile")).join(
        tiles, [*_CELL_KEY, "tile"]
    )
    is_diagonal = (F.col("origin") == F.struct("ones", "tile")).alias("is_diagonal")
    return tile_pairs.select("left", "right", is_diagonal).mapInArrow(
        partial(_compare_tiles, radius=radius), "left bigint, right bigint"
    )


def _assign_lsh_buckets(radius: int, num_buckets: int) -> Column:
    """Return one LSH bucket per bit block. Block b holds every (radius + 1)-th bit from bit b."""
    masks = [
        sum(1 << bit for bit in range(block, 64, radius + 1))
        for block in range(radius + 1)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    blocks = [F.col("fingerprint").bitwiseAND(mask) for mask in signed_masks]
    return F.array(*(F.pmod(F.xxhash64(block), F.lit(num_buckets)) for block in blocks))


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.select(TEXT_KEY).append_column(
            "fingerprint", _majority_bits(batch["hashes"])
        )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    hash_bytes = hashes.values.to_numpy().view(np.uint8).reshape(-1, 8)
    offsets = hashes.offsets.to_numpy()
    bit_counts = np.zeros((len(hashes), 64), np.int64)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        for chunk_start in range(start, end, _HASHES_PER_CHUNK):
            chunk = hash_bytes[chunk_start : min(chunk_start + _HASHES_PER_CHUNK, end)]
            bit_counts[row] += (
                np.unpackbits(chunk).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
            )
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, is_diagonal in zip(*batch.columns):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_idx, right_idx = np.divmod(
                np.flatnonzero(distances <= radius), len(right)
            )
            if is_diagonal.as_py():
                left_idx, right_idx = (
                    left_idx[left_idx < right_idx],
                    right_idx[left_idx < right_idx],
                )
            if len(left_idx):
                yield pa.record_batch(
                    {"left": left[left_idx], "right": right[right_idx]}
                )
