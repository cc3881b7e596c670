"""External-memory induced sorting (SA-IS) of one shard into its suffix array and LCP array.

A suffix is *S-type* (rising) if it is smaller than the next one and *L-type* otherwise; an *LMS*
suffix (valley) is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted, one
pass through a priority queue sorts the L-type suffixes, and a second pass sorts the S-type ones.
The LMS suffixes are sorted by recursing on a text of at most half the length (Nong, Zhang and Chan,
2009). The queues store each suffix with its longest common prefix (LCP) length (Fischer, 2011;
Bingmann, Fischer and Osipov, 2013).

Every array that grows with the shard is memory-mapped and processed in blocks, so memory usage does
not depend on the shard's size. The queues are read and written sequentially, but symbol lookups are
random access, so sorting is fastest when the symbols fit in the page cache.
"""

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerflow.llm.blocks import compute_run_lengths, find_run_starts

# Below this many elements, the overhead of a numpy call outweighs the work it does.
_SMALL_INPUT_SIZE = 4096
_MAX_RUN_STEPS = 128


@dataclass(frozen=True)
class Workspace:
    """An array allocator that spills arrays larger than `memory_bytes` to `folder`, if it is set.

    The backing files are anonymous, so they are freed with their arrays, even if the task is killed.
    """

    folder: str | None = None
    memory_bytes: int = 2 * 1024**2
    block: int = 65_536

    def zeros(self, length: int, dtype: np.dtype | type) -> np.ndarray:
        if (
            self.folder is None
            or length * np.dtype(dtype).itemsize <= self.memory_bytes
        ):
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def blocks(self, length: int, start: int = 0) -> list[slice]:
        return [
            slice(i, min(i + self.block, length))
            for i in range(start, length, self.block)
        ]


class AppendOnlyArray:
    """A growable, append-only array allocated in a workspace."""

    def __init__(self, space: Workspace, dtype: np.dtype | type):
        self._space = space
        self._store = np.zeros(0, dtype)
        self._length = 0

    def append(self, values: np.ndarray) -> None:
        end = self._length + len(values)
        if end > len(self._store):
            resized = self._space.zeros(end + end // 2, self._store.dtype)
            resized[: self._length] = self.values
            self._store = resized
        self._store[self._length : end] = values
        self._length = end

    @property
    def values(self) -> np.ndarray:
        return self._store[: self._length]


class SuffixQueue:
    """A disk-backed monotone priority queue of (position, LCP) tuples.

    The number of tuples per priority is known in advance, so each priority has a contiguous bucket
    in the files. A push appends to its bucket, which keeps equal priorities in FIFO order, and pops
    read the files sequentially from the start. Both operations are batched.
    """

    def __init__(
        self, capacities: np.ndarray, index_type: type, space: Workspace, rising: bool
    ):
        self._block = space.block
        self.tails = space.zeros(len(capacities), np.int64)
        direction = 1 if rising else -1
        np.cumsum(capacities[::direction][:-1], out=self.tails[::direction][1:])
        self.positions = space.zeros(int(capacities.sum()), index_type)
        self.positions.fill(-1)
        self.prefixes = space.zeros(len(self.positions), np.uint16)

    def push(
        self, priorities: np.ndarray, positions: np.ndarray, lcps: np.ndarray | None
    ):
        """Append a batch of tuples. Tuples with equal priority must be contiguous."""
        run_starts = find_run_starts(priorities)
        buckets = priorities[run_starts]
        run_lengths = compute_run_lengths(run_starts, len(priorities))
        slots = (self.tails[buckets] - run_starts).repeat(run_lengths) + np.arange(
            len(priorities)
        )
        self.tails[buckets] += run_lengths
        self.positions[slots] = positions
        if lcps is not None:
            self.prefixes[slots] = lcps

    def ready_after(self, prev_batch: slice) -> slice:
        """Return the next slots to pop, stopping before any slot that a later push will fill."""
        look_ahead = min(4 * (prev_batch.stop - prev_batch.start) + 4096, self._block)
        is_empty = self.positions[prev_batch.stop : prev_batch.stop + look_ahead] < 0
        return slice(
            prev_batch.stop, prev_batch.stop + (int(is_empty.argmax()) or len(is_empty))
        )


def build_suffix_and_lcp_arrays(
    text: np.ndarray, cap: int, space: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with its predecessor, limited to `cap`.

    `text` must consist of small integers and end with a unique 0 sentinel.
    """
    index_type = np.int32 if len(text) < 2**30 else np.int64
    if len(text) == 1:
        return np.zeros(1, index_type), np.zeros(1, np.uint16)
    level = _RecursionLevel(text, index_type, space)
    reduced_text, all_unique = level.name_valleys()
    if all_unique:
        order = space.zeros(len(reduced_text), index_type)
        reduced_lcps = space.zeros(len(reduced_text), np.uint16)
        for block in space.blocks(len(reduced_text)):
            order[reduced_text[block]] = np.arange(block.start, block.stop)
    else:
        # Each reduced symbol represents at least two original symbols, so half the cap is enough.
        order, reduced_lcps = build_suffix_and_lcp_arrays(
            reduced_text, (cap + 1) // 2, space
        )
    return level.induce(level.sorted_valleys(order, reduced_lcps, cap), cap)


class _RecursionLevel:
    """One SA-IS recursion level. A suffix's priority is twice its symbol, plus one if S-type."""

    def __init__(self, text: np.ndarray, index_type: type, space: Workspace):
        self._text = text
        self._index_type = index_type
        self._space = space
        num_priorities = 2 * int(text.max()) + 2
        self._keys = keys = space.zeros(len(text), np.min_scalar_type(num_priorities))
        for block in reversed(space.blocks(len(text) - 1)):
            symbols = text[block]
            next_symbols = text[block.start + 1 : block.stop + 1]
            run_ends = np.append(np.flatnonzero(symbols != next_symbols), len(symbols))
            is_s_run = np.append(symbols < next_symbols, keys[block.stop] % 2 == 1)[
                run_ends
            ]
            is_s_type = np.repeat(is_s_run, np.diff(run_ends, prepend=-1))[:-1]
            keys[block] = 2 * symbols.astype(keys.dtype) + is_s_type

        lms_positions = AppendOnlyArray(space, index_type)
        for block in space.blocks(len(text), 1):
            is_lms = (keys[block] & 1) > (keys[block.start - 1 : block.stop - 1] & 1)
            lms_positions.append(block.start + np.flatnonzero(is_lms))
        lms_positions.append(np.array([len(text) - 1]))
        self._valleys = lms_positions.values

        # Bucket sizes: the first pass holds the L-type and LMS suffixes, the second all suffixes.
        self._first_sizes, self._second_sizes = (
            space.zeros(num_priorities, np.int64) for _ in "12"
        )
        for block in space.blocks(len(text)):
            np.add.at(self._second_sizes, keys[block], 1)
        self._first_sizes[::2] = self._second_sizes[::2]
        for block in space.blocks(len(self._valleys) - 1):
            np.add.at(self._first_sizes, keys[self._valleys[block]], 1)

    def name_valleys(self) -> tuple[np.ndarray, bool]:
        """Return the reduced text (the rank of each LMS substring) and whether all ranks are unique.

        Inducing from the LMS suffixes in any order sorts them by their LMS substrings.
        """
        keys = self._keys
        lms_positions = self._valleys
        space = self._space
        lms_index = space.zeros(len(keys) // 2 + 1, self._index_type)
        for block in space.blocks(len(lms_positions)):
            lms_index[lms_positions[block] // 2] = np.arange(block.start, block.stop)
        unsorted_batches = (
            lms_positions[block] for block in space.blocks(len(lms_positions))
        )
        seeds = (
            (batch[np.argsort(keys[batch], kind="stable")], None)
            for batch in unsorted_batches
        )
        order, _ = self.induce(seeds, cap=0)

        reduced_text = space.zeros(len(lms_positions), self._index_type)
        last_rank = 0
        last_position = order[0]
        for block in space.blocks(len(order), 1):
            positions = order[block].astype(np.int64)
            positions = positions[
                ((keys[positions] & 1) > (keys[positions - 1] & 1)) & (positions > 0)
            ]
            if len(positions):
                indices = lms_index[positions // 2]
                lengths = lms_positions[indices + 1] - positions + 1
                lcps = _compute_lcp_lengths(
                    keys, np.append(last_position, positions[:-1]), positions, lengths
                )
                reduced_text[indices] = ranks = last_rank + np.cumsum(lcps < lengths)
                last_rank = ranks[-1]
                last_position = positions[-1]
        return reduced_text, last_rank + 1 == len(lms_positions)

    def sorted_valleys(
        self, order: np.ndarray, reduced_lcps: np.ndarray, cap: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Map the reduced text's suffix and LCP arrays back to this level's positions and LCPs."""
        lms_positions = self._valleys
        yield lms_positions[-1:], np.zeros(1, np.uint16)
        for block in self._space.blocks(len(order), 1):
            current = lms_positions[order[block]]
            previous = lms_positions[order[block.start - 1 : block.stop - 1]]
            base_lcps = np.minimum(
                lms_positions[order[block] + reduced_lcps[block]] - current, cap
            )
            extra_lcps = _compute_lcp_lengths(
                self._text, previous + base_lcps, current + base_lcps, cap - base_lcps
            )
            yield current, base_lcps + extra_lcps

    def induce(self, seeds: Iterator[tuple], cap: int) -> tuple[np.ndarray, np.ndarray]:
        """Induce the order of all suffixes from the LMS `seeds`. A `cap` of 0 skips the LCPs."""
        keys, space = self._keys, self._space
        asc_queue = SuffixQueue(self._first_sizes, self._index_type, space, rising=True)
        for positions, lcps in seeds:
            asc_queue.push(keys[positions], positions, lcps)
        self._sweep(asc_queue, 0, cap)

        # In the descending pass, each tuple stores its LCP with the next larger suffix instead.
        desc_queue = SuffixQueue(
            self._second_sizes, self._index_type, space, rising=False
        )
        for block in reversed(space.blocks(len(asc_queue.positions))):
            priorities = keys.take(asc_queue.positions[block])
            l_type_idx = np.flatnonzero((priorities & 1) == 0)[::-1]
            slots = block.start + l_type_idx
            lcps = asc_queue.prefixes.take(slots + 1, mode="clip") if cap else None
            desc_queue.push(priorities[l_type_idx], asc_queue.positions[slots], lcps)
        self._sweep(desc_queue, 1, cap)
        return desc_queue.positions[::-1], _shift_values(
            desc_queue.prefixes[::-1], space
        )

    def _sweep(self, queue: SuffixQueue, suffix_type: int, cap: int) -> None:
        """Drain the queue, pushing each suffix's predecessor in the text if it has `suffix_type`.

        `suffix_type` is 0 for L-type and 1 for S-type.
        """
        range_minima = (
            _LcpRangeMinima(len(self._second_sizes), self._space) if cap else None
        )
        batch = slice(0, 0)
        while batch.stop < len(queue.positions):
            batch = self._with_runs(queue, queue.ready_after(batch), suffix_type, cap)
            prev_positions = queue.positions[batch] - np.int64(1)
            prev_keys = self._keys.take(prev_positions)
            sources = (
                ((prev_keys & 1) == suffix_type) & (prev_positions >= 0)
            ).nonzero()[0]
            sources = sources.take(_stable_argsort(prev_keys.take(sources)))
            priorities = prev_keys.take(sources).astype(np.int64)
            induced_lcps = None
            if range_minima:
                self._mend_seams(queue, batch, cap)
                min_lcps = range_minima.minima(
                    queue.prefixes[batch], sources, priorities
                )
                induced_lcps = np.minimum(min_lcps + 1, cap)
            queue.push(priorities, prev_positions.take(sources), induced_lcps)

    def _with_runs(
        self, queue: SuffixQueue, batch: slice, suffix_type: int, cap: int
    ) -> slice:
        """Extend a batch with the tuples it would transitively push into its own bucket.

        Otherwise, a run of one repeated symbol would need a separate batch for each position.
        """
        positions = queue.positions[batch]
        key = int(self._keys[positions[0]])
        depth = min(_MAX_RUN_STEPS, _SMALL_INPUT_SIZE // len(positions))
        if depth < 2 or key % 2 != suffix_type or queue.tails[key] != batch.stop:
            return batch
        candidates = positions - np.arange(1, depth + 1)[:, None]
        in_run = (candidates >= 0) & (self._keys.take(candidates, mode="clip") == key)
        run_positions = candidates[np.logical_and.accumulate(in_run)]
        slots = slice(batch.stop, batch.stop + len(run_positions))
        queue.positions[slots] = run_positions
        self._compare_with_previous(queue, np.arange(slots.start, slots.stop), cap)
        return slice(batch.start, slots.stop)

    def _mend_seams(self, queue: SuffixQueue, batch: slice, cap: int) -> None:
        """Fix the LCP of each bucket's first tuple, which had no neighbour when it was pushed."""
        start = max(batch.start, 1)
        keys = self._keys.take(queue.positions[start - 1 : batch.stop])
        key_diffs = keys[1:] ^ keys[:-1]
        queue.prefixes[start : batch.stop] *= key_diffs == 0
        self._compare_with_previous(queue, start + (key_diffs == 1).nonzero()[0], cap)

    def _compare_with_previous(
        self, queue: SuffixQueue, slots: np.ndarray, cap: int
    ) -> None:
        if cap and len(slots):
            pairs = queue.positions[slots - 1], queue.positions[slots]
            queue.prefixes[slots] = _compute_lcp_lengths(
                self._text, *pairs, np.full(len(slots), cap)
            )


class _LcpRangeMinima:
    """Range minimum queries over the LCP values popped so far.

    Two suffixes pushed consecutively into one bucket share their first symbol, followed by the
    common prefix of their source suffixes, whose length is the minimum LCP popped between the two.
    From earlier batches, only entries smaller than all later ones can matter (a monotonic stack),
    and the LCP cap bounds their number.
    """

    def __init__(self, num_priorities: int, space: Workspace):
        self._last_source = space.zeros(num_priorities, np.int64)
        self._times = np.zeros(0, np.int64)
        self._values = np.zeros(0, np.uint16)
        self._now = 0

    def minima(self, lcps: np.ndarray, sources: np.ndarray, priorities: np.ndarray):
        """For each source in a batch, return the minimum LCP since its bucket's previous source."""
        times = np.concatenate(
            [self._times, np.arange(self._now, self._now + len(lcps))]
        )
        values = np.concatenate([self._values, lcps])
        highs = sources + len(self._values)
        lows = np.empty_like(highs)
        run_starts = find_run_starts(priorities)
        lows[1:] = highs[:-1] + 1
        buckets = priorities[run_starts]
        run_ends = run_starts + compute_run_lengths(run_starts, len(sources)) - 1
        lows[run_starts] = self._times.searchsorted(self._last_source[buckets], "right")
        self._last_source[buckets] = self._now + sources[run_ends]

        stack_idx = (
            len(values) - 1 - find_run_starts(np.minimum.accumulate(values[::-1]))[::-1]
        )
        self._times, self._values, self._now = (
            times[stack_idx],
            values[stack_idx],
            self._now + len(lcps),
        )
        return _query_range_minima(values, lows, highs)


def _query_range_minima(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range, using a sparse table."""
    levels = np.frexp(highs - lows + 1)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + lows),
        table.take(row_offsets + highs + 1 - (1 << levels)),
    )


def _compute_lcp_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
):
    """Compute the LCP length of each pair of distinct suffixes, up to its limit.

    When few pairs remain, each iteration compares multiple symbols.
    """
    lengths, active_pairs, depth = np.zeros(len(left), np.int64), limits.nonzero()[0], 0
    while len(active_pairs):
        offsets = np.arange(
            depth,
            depth + (1 if len(active_pairs) > _SMALL_INPUT_SIZE // 16 else 16 + depth),
        )
        left_symbols, right_symbols = (
            text.take(offsets[:, None] + side[active_pairs], mode="clip")
            for side in (left, right)
        )
        is_match = left_symbols == right_symbols
        num_matched = (
            np.logical_and.accumulate(is_match).sum(axis=0)
            if len(offsets) > 1
            else is_match[0]
        )
        lengths[active_pairs] += num_matched
        depth += len(offsets)
        active_pairs = active_pairs[
            (num_matched == len(offsets)) & (limits[active_pairs] > depth)
        ]
    return np.minimum(lengths, limits)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort`, with a fast path for 32-bit keys.

    numpy's own stable sort is fast only for keys of up to 16 bits.
    """
    if keys.itemsize != 4:
        return np.argsort(keys, kind="stable")
    packed = (keys.astype(np.uint64) << 32) | np.arange(len(keys), dtype=np.uint64)
    return np.sort(packed).view(np.int64) & 0xFFFFFFFF


def _shift_values(values: np.ndarray, space: Workspace) -> np.ndarray:
    result = space.zeros(len(values), values.dtype)
    result[1:] = values[:-1]
    return result
