"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always marked."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open intervals. Intervals that are only adjacent are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_group_start], max_ends[np.roll(is_group_start, -1)]


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, row_count: int
) -> pa.ListArray:
    """Group `values` into one list per row. The values must be sorted by `row_indices`."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(row_indices, minlength=row_count)).astype(
            np.int32
        ),
        values,
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from a byte buffer and its offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Copy the byte spans `[start, end)` into an Arrow binary array."""
    return to_binary_array(
        data[concat_ranges(starts, ends - starts)], sizes_to_offsets(ends - starts)
    )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
