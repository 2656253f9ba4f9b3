"""Ragged array helpers for executors. Rows are stored as flat `values` and start `offsets`, plus a final end offset."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def iter_row_blocks(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices containing at most `max_values` values each. A row over the limit gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string array. The array must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, values = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(values or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `get_string_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_list(strings: pa.Array) -> list:
    """Convert an Arrow string or binary array to a Python list, many times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
