"""Bloom filter joins that shuffle only the rows of a large table that might match.

A Bloom filter uses two bytes per key, compared with sixty or more for a broadcast hash table, and
its size is capped. Beyond the cap, more false positives reach the exact join, so the filter never
affects the result.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import fits_broadcast, join_null_safe
from ledgerflow.scratch import checkpoint_reliably

MAX_FILTER_BYTES = 128 * 1024 * 1024

_BYTES_PER_KEY = 2
_BITS_SET_PER_KEY = 4
_WORDS_PER_ROW = 64


class KeyBloomFilter:
    """A Bloom filter over the rows of `keys`, which is scanned twice. Null is a regular key value.

    All bits for a key are in one 64-bit word, so a membership test takes a single lookup.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES):
        size_bytes = min(_BYTES_PER_KEY * keys.count(), max_bytes)
        num_rows = max(1, math.ceil(size_bytes / (8 * _WORDS_PER_ROW)))
        # Cast to the key schema: equal values only hash the same if their types match.
        key_hash = F.xxhash64(
            *(F.col(field.name).cast(field.dataType) for field in keys.schema)
        )

        def hash_chunk(index: int) -> Column:
            return F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")

        one = F.lit(1).cast("bigint")
        bits = [
            F.call_function("shiftleft", one, hash_chunk(i))
            for i in range(_BITS_SET_PER_KEY)
        ]
        self._mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
        self._word = hash_chunk(_BITS_SET_PER_KEY)
        self._row = (
            F.shiftrightunsigned(key_hash, 6 * (_BITS_SET_PER_KEY + 1)) % num_rows
        )

        by_word = keys.groupBy(self._row.alias("_filter_row"), self._word.alias("word"))
        entries = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
            "entries"
        )
        sparse = (
            by_word.agg(F.bit_or(self._mask).alias("bits"))
            .groupBy("_filter_row")
            .agg(entries)
        )
        dense = F.transform(
            F.sequence(F.lit(0), F.lit(_WORDS_PER_ROW - 1)),
            lambda word_index: F.try_element_at("entries", word_index),
        )
        self._table = checkpoint_reliably(
            sparse.select("_filter_row", dense.alias("_filter_words"))
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches, without a shuffle."""
        joined = rows.join(
            F.broadcast(self._table), self._row == F.col("_filter_row"), "left"
        )
        is_hit = (
            F.get("_filter_words", self._word)
            .bitwiseAND(self._mask)
            .eqNullSafe(self._mask)
        )
        return tuple(
            joined.filter(cond).drop(*self._table.columns) for cond in (is_hit, ~is_hit)
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Return the rows that might match a key."""
        return self.split(rows)[0]


def join_sparse(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a materialised `lookup` that matches few of them, using a Bloom filter.

    `how` can be inner or any left join. Joins that keep unmatched rows scan `rows` twice so that
    most rows bypass the shuffle.
    """
    candidates, unmatched = KeyBloomFilter(lookup.select(*on)).split(rows)
    joined = join_null_safe(candidates, lookup.hint("merge"), on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def join_few(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Use a broadcast join if `lookup` is small enough; otherwise fall back to `join_sparse`."""
    if fits_broadcast(lookup):
        return join_null_safe(rows, F.broadcast(lookup), on, how)
    return join_sparse(rows, lookup, on, how)


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop all or most of the rows that cannot match `keys`, without a shuffle.

    Apply this before a join to avoid parsing and shuffling a large table for only a few keys.
    """
    if fits_broadcast(keys):
        return join_null_safe(rows, F.broadcast(keys), keys.columns, "left_semi")
    return KeyBloomFilter(keys).narrow(rows)
