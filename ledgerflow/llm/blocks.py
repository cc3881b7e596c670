"""NumPy views of Arrow strings, for vectorized processing of text blocks without per-word loops."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1024**2

_HASH_BASE = 0x9E3779B97F4A7C15
_POWERS_PER_ROW = 1024
_BYTES_PER_CHUNK = 32_768
_WAITING_ROWS = 800_000


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks with about `BLOCK_BYTES` of data in `column`."""
    for batch in batches:
        _, offsets = byte_view(batch[column])
        block_starts = find_run_starts(offsets[:-1] // BLOCK_BYTES)
        yield from map(
            batch.slice, block_starts, compute_run_lengths(block_starts, len(batch))
        )
        # Workers are reused across tasks and would otherwise retain Arrow's peak memory allocation.
        pa.default_memory_pool().release_unused()


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and the n + 1 offsets of an array of n non-null strings or binaries."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n contiguous items to their n + 1 boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start.nonzero()[0]


def compute_run_lengths(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the lengths of the runs that begin at `starts` in an array of size `length`."""
    return np.concatenate([starts, [length]])[1:] - starts


def sort_and_group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of uint64 values, and where each group of equal values starts.

    Sorting values is much faster than an argsort, so each value's index is packed into its low
    bits. A second sort is needed only if the replaced bits affect the order, which is rare for
    hashes.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    return order, find_run_starts(sorted_hashes)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based dense rank of each hash, and the first index of each distinct hash."""
    order, group_starts = sort_and_group_hashes(hashes)
    increments = np.zeros(len(order), np.int64)
    ranks = np.empty(len(order), np.int64)
    increments[group_starts[1:]] = 1
    ranks[order] = np.cumsum(increments, out=increments)
    return ranks, order.take(group_starts)


def partial_sum_by_key(
    batches: Iterable[list[np.ndarray]], keys: int
) -> Iterator[list[np.ndarray]]:
    """Group rows by their first `keys` columns and sum the remaining columns, in bounded memory.

    This is a partial aggregation: a key may be emitted more than once, but far less often than
    once per batch.
    """

    def aggregate(columns: list[np.ndarray]) -> list[np.ndarray]:
        order, group_starts = sort_and_group_hashes(hash_rows(*columns[:keys]))
        first_indexes = order.take(group_starts)
        sums = [
            np.add.reduceat(column.take(order), group_starts)
            for column in columns[keys:]
        ]
        return [column.take(first_indexes) for column in columns[:keys]] + sums

    buffered, num_rows = [], 0
    for batch in map(aggregate, batches):
        buffered.append(batch)
        num_rows += len(batch[0])
        if num_rows >= _WAITING_ROWS:
            yield aggregate(list(map(np.concatenate, zip(*buffered))))
            buffered, num_rows = [], 0
    if buffered:
        yield aggregate(list(map(np.concatenate, zip(*buffered))))


def translate_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute `table[data]` for a 256-byte lookup table, without upcasting `data` to indexes."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class TokenizedBlock:
    """A block of texts split into words on ASCII whitespace.

    Word i spans `data[starts[i]:ends[i]]`, belongs to text `rows[i]` and has the string value
    `spellings[ids[i]]`. Text t contains the words in the range [`firsts[t]`, `firsts[t + 1]`).
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = byte_view(texts)
        is_word_byte = ~is_ascii_whitespace(self.data)
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[self.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.firsts)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def ids(self) -> np.ndarray:
        return self._encoded.indices.to_numpy()

    @cached_property
    def spellings(self) -> pa.Array:
        return self._encoded.dictionary.view(pa.large_string())

    @cached_property
    def hashes(self) -> np.ndarray:
        """Per-word hashes matching `hash_strings`, computed in chunks that fit in the CPU cache."""
        hashes = np.empty(len(self.starts), np.uint64)
        chunk_starts = find_run_starts(self.starts // _BYTES_PER_CHUNK)
        chunk_ends = chunk_starts + compute_run_lengths(chunk_starts, len(hashes))
        powers = _compute_hash_powers(
            (self.ends[chunk_ends - 1] - self.starts[chunk_starts]).max(initial=0) + 1
        )
        for chunk in map(slice, chunk_starts, chunk_ends):
            starts = self.starts[chunk]
            ends = self.ends[chunk]
            hasher = SpanHasher(self.data[starts[0] : ends[-1]], powers)
            hashes[chunk] = hasher(starts - starts[0], ends - starts[0])
        return hashes

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.spelled(slice(None)).dictionary_encode()

    def spelled(self, indexes: np.ndarray | slice) -> pa.Array:
        """Return the bytes of the words at `indexes`, which must be in ascending order."""
        offsets = np.column_stack([self.starts[indexes], self.ends[indexes]]).ravel()
        return bytes_to_binary_array(self.data, np.append(0, offsets)).take(
            np.arange(1, len(offsets), 2)
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.rows, word_values, len(self.counts)).astype(np.float64)


class SpanHasher:
    """Computes 64-bit polynomial hashes of arbitrary spans of a sequence using prefix sums."""

    def __init__(self, symbols: np.ndarray, powers: list[np.ndarray] | None = None):
        base_powers, self._inverses = powers or _compute_hash_powers(len(symbols) + 1)
        terms = np.zeros(len(symbols) + 1, np.uint64)
        terms[1:] = symbols
        terms += 1
        terms *= base_powers[: len(terms)]
        self._sums = np.cumsum(terms, out=terms)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


class HashTable:
    """Lookup table from distinct 64-bit hashes to `values`. Unknown hashes map to `missing`."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, missing: float):
        order = np.argsort(hashes.view(np.uint64))
        self._hashes = np.append(hashes.view(np.uint64)[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], values.dtype.type(missing))
        self._shift = 64 - len(self._hashes).bit_length()

    @cached_property
    def _firsts(self) -> np.ndarray:
        """The index at which probing starts for each bucket, keyed by a hash's high bits."""
        buckets = (self._hashes >> self._shift).view(np.int64)
        return np.repeat(
            np.arange(len(buckets), dtype=np.int32), np.diff(buckets, prepend=-1)
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.uint64)
        slots = self._firsts.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes.take(slots) < hashes)
        while len(pending):
            slots[pending] = next_slots = slots.take(pending) + 1
            pending = pending.compress(
                self._hashes.take(next_slots) < hashes.take(pending)
            )
        slots[self._hashes.take(slots) != hashes] = -1
        return self._values.take(slots)


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = byte_view(strings)
    return SpanHasher(data)(offsets[:-1], offsets[1:])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, and the offsets of each text within that array."""
    words = TokenizedBlock(texts)
    return words.hashes, words.firsts


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each row of 64-bit columns. Collision-free for one column."""
    hashes = columns[0].view(np.uint64) * _HASH_BASE
    for column in columns[1:]:
        hashes += column.view(np.uint64)
        hashes *= _HASH_BASE
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values uniformly."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def _compute_hash_powers(count: int) -> list[np.ndarray]:
    """Return the first `count` powers of the hash base and of its modular inverse."""
    return [
        _compute_powers(base, count)
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


def _compute_powers(base: int, count: int) -> np.ndarray:
    low_powers = np.uint64(base) ** np.arange(_POWERS_PER_ROW, dtype=np.uint64)
    high_powers = np.uint64(base) ** np.arange(
        0, count, _POWERS_PER_ROW, dtype=np.uint64
    )
    return np.outer(high_powers, low_powers).ravel()[:count]
