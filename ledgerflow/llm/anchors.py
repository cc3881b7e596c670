"""Find candidate duplicate spans by winnowing, without shuffling one row per text position.

A window's *anchor* (minimizer) is the minimum hash of the n-grams it contains (Schleimer et al.,
2003). Identical windows have the same anchor, so a window whose anchor occurs once in the corpus
is guaranteed to be unique. Adjacent windows usually share an anchor, so one row represents a whole
run of them. Hash collisions only add false-positive candidates.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerflow.llm.blocks import SpanHasher, iter_blocks, find_run_starts
from ledgerflow.llm.corpus import limit_arrow_batch_size

# Converts a block of texts to a flat symbol array and the offsets of each text within it.
Symbolizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_WINDOWS_PER_CHUNK = 32_768
_POSITION_MASK = np.uint64(2**20 - 1)
_LONGEST_PERIODIC_RUN = 1024


def compute_anchor_runs(
    texts: DataFrame, symbolize: Symbolizer, window: int, gram: int
) -> DataFrame:
    """Explode `content` into one row per run of windows sharing an anchor, keeping other columns.

    A run covers the windows that begin in [`start`, `end`). `anchor` is their shared hash, and
    `uses` is the number of positions at which it was selected, which exceeds 1 only in periodic
    text.
    """
    if not 0 < gram <= window <= _WINDOWS_PER_CHUNK:
        raise ValueError(f"need 0 < gram <= window <= {_WINDOWS_PER_CHUNK}")
    run_schema = StructType.fromDDL("start int, end int, anchor bigint, uses int")
    schema = StructType(texts.drop("content").schema.fields + run_schema.fields)
    scan = partial(_scan_anchor_runs, symbolize=symbolize, window=window, gram=gram)
    return limit_arrow_batch_size(texts).mapInArrow(scan, schema)


def _scan_anchor_runs(
    batches: Iterator[pa.RecordBatch], symbolize: Symbolizer, window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "content"):
        symbols, offsets = symbolize(block["content"])
        if np.diff(offsets).max() < window:
            continue
        change_points, anchors = _find_anchor_changes(symbols, window, gram)

        # Also start a run at each text boundary, and exclude windows that extend past a text's end.
        starts = np.union1d(change_points, offsets[offsets < len(symbols)])
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(symbols)), offsets[rows + 1] - window + 1
        )
        starts, ends, rows = (column[starts < ends] for column in (starts, ends, rows))
        anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
        starts, ends = starts - offsets[rows], ends - offsets[rows]

        run_starts = find_run_starts(rows, anchors, starts // _LONGEST_PERIODIC_RUN)
        use_counts = np.diff(run_starts, append=len(rows))
        run_columns = {
            "start": starts[run_starts].astype(np.int32),
            "end": ends[run_starts + use_counts - 1].astype(np.int32),
            "anchor": anchors[run_starts].view(np.int64),
            "uses": use_counts.astype(np.int32),
        }
        passthrough = block.drop_columns("content").take(rows[run_starts])
        yield pa.record_batch(
            dict(zip(passthrough.column_names, passthrough.columns)) | run_columns
        )


def _find_anchor_changes(
    symbols: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indexes where the leftmost minimum-hash n-gram moves, and its hashes."""
    chunk_results = []
    for offset in range(0, len(symbols) - window + 1, _WINDOWS_PER_CHUNK):
        chunk = symbols[offset : offset + _WINDOWS_PER_CHUNK + window - 1]
        hashes = SpanHasher(chunk)(slice(None, -gram), slice(gram, None))
        packed = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minimum(packed, window - gram + 1)
        change_points = find_run_starts(minima)
        positions = (minima[change_points] & _POSITION_MASK).astype(np.int64)
        chunk_results.append(
            (offset + change_points, offset + positions, hashes[positions])
        )
    change_points, positions, anchors = map(np.concatenate, zip(*chunk_results))
    run_starts = find_run_starts(positions)
    return change_points[run_starts], anchors[run_starts]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
