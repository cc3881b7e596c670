"""Variable-length (varint) encoding of unsigned integer lists into a few binary columns.

Each value has one *head* byte. Values of 128 or more store their low bits in a *tail* of 1, 2 or 8
bytes. Each row holds a whole list, which amortises Spark's per-row overhead over thousands of values.
"""

import numpy as np
import pyarrow as pa

from ledgerflow.llm.blocks import byte_view, bytes_to_binary_array

PACKED_SCHEMA = "heads binary, tails1 binary, tails2 binary, tails8 binary"

# The smallest head bytes for 1-, 2- and 8-byte tails, and the smallest value with an 8-byte tail.
_HEAD1, _HEAD2, _HEAD8 = 128, 224, 255
_MIN_8_BYTE_TAIL_VALUE = (_HEAD8 - _HEAD2) << 16

# Small enough for a chunk to stay in the CPU cache between operations.
_VALUES_PER_CHUNK = 32_768


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode `values` as `PACKED_SCHEMA` columns, with one row per pair of consecutive `offsets`."""
    heads = np.empty(len(values), np.uint8)
    for chunk in _chunk_slices(len(values)):
        clamped = np.minimum(values[chunk], _MIN_8_BYTE_TAIL_VALUE).astype(np.uint32)
        # Each of the three candidate heads is the minimum over the value range where it applies.
        heads[chunk] = np.minimum(
            np.minimum(clamped, _HEAD1 + (clamped >> 8)), _HEAD2 + (clamped >> 16)
        )
    columns = {"heads": to_binary_array(heads, offsets)}
    for width, indices in _find_tail_indices(heads).items():
        tails = values.take(indices).astype(f"<u{width}", copy=False)
        columns[f"tails{width}"] = to_binary_array(
            tails, np.searchsorted(indices, offsets)
        )
    return columns


def decode_varints(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode `rows` into flat values and row offsets. Inverse of `encode_varints`."""
    heads, offsets = byte_view(_combine_chunks(rows["heads"]))
    unread_tails = {
        width: from_binary_array(rows[f"tails{width}"], f"<u{width}")
        for width in (1, 2, 8)
    }
    values = np.empty(len(heads), np.uint64)
    for chunk in _chunk_slices(len(heads)):
        values[chunk] = chunk_heads = heads[chunk]
        for width, indices in _find_tail_indices(chunk_heads).items():
            decoded, unread_tails[width] = (
                unread_tails[width][: len(indices)],
                unread_tails[width][len(indices) :],
            )
            if width < 8:
                high_bits = chunk_heads.take(indices) - (
                    _HEAD1 if width == 1 else _HEAD2
                )
                decoded = (high_bits.astype(np.uint32) << 8 * width) | decoded
            values[chunk][indices] = decoded.astype(np.uint64)
    return values, offsets


def _chunk_slices(length: int) -> list[slice]:
    return [
        slice(start, start + _VALUES_PER_CHUNK)
        for start in range(0, length, _VALUES_PER_CHUNK)
    ]


def _find_tail_indices(heads: np.ndarray) -> dict[int, np.ndarray]:
    """Map each tail width to the indices of the values with a tail of that width."""
    at_least_1, at_least_2, at_least_8 = (
        heads >= min_head for min_head in (_HEAD1, _HEAD2, _HEAD8)
    )
    return {
        1: (at_least_1 ^ at_least_2).nonzero()[0],
        2: (at_least_2 ^ at_least_8).nonzero()[0],
        8: at_least_8.nonzero()[0],
    }


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert `values` to an Arrow binary array, with one row per pair of consecutive `offsets`."""
    return bytes_to_binary_array(values.view(np.uint8), offsets * values.itemsize).cast(
        pa.binary()
    )


def from_binary_array(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Read a binary column as a flat array of `dtype`. Inverse of `to_binary_array`."""
    return byte_view(_combine_chunks(column))[0].view(dtype)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
