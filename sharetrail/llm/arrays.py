"""Array helpers shared by operator tasks. *Offsets* (or ``bounds``) list each segment's start, then the final end."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def encode_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Encode each sliding window of ``width`` symbols as an integer, without hashing.

    Two codes are equal if and only if their windows are equal.
    """
    codes = symbols.astype(np.uint64)
    encoded_width = 1
    while encoded_width < width:
        if codes.max(initial=0) >= 2**32:
            codes = np.unique(codes, return_inverse=True)[1].astype(np.uint64)
        step = min(encoded_width, width - encoded_width)
        codes = codes[:-step] * (codes.max(initial=0) + 1) + codes[step:]
        encoded_width += step
    return codes


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(
        column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
    )
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column by splitting a contiguous array at ``bounds`` along its first axis."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = pa.array(bounds * row_bytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )
