"""Serialise unsigned integer columns for a shuffle, as one packed row per sender and receiver.

One Spark row per suffix or n-gram would cost several times the size of its data. Values are stored in byte planes
so that the high-order bytes, which vary little within a message, compress well.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from rentlens.llm.arrays import sizes_to_offsets, run_start_mask

MESSAGE_SCHEMA = "receiver long, sender long, payload binary"


def min_byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store values up to `max_value`."""
    return max(1, (int(max_value).bit_length() + 7) // 8)


def _unsigned_dtype(width: int) -> np.dtype:
    return np.dtype(f"<u{1 << (width - 1).bit_length()}")


def _to_byte_planes(columns: Sequence[np.ndarray], widths: Sequence[int]) -> np.ndarray:
    planes = np.empty((sum(widths), len(columns[0])), np.uint8)
    for column, width, offset in zip(columns, widths, sizes_to_offsets(widths)):
        values = np.ascontiguousarray(column.astype(_unsigned_dtype(width), copy=False))
        for byte in range(width):
            planes[offset + byte] = values.view(np.uint8)[byte :: values.itemsize]
    return planes


def pack_columns(columns: Sequence[np.ndarray], widths: Sequence[int]) -> bytes:
    """Serialise equal-length columns into one payload. `widths` gives each column's bytes per value."""
    return _to_byte_planes(columns, widths).tobytes()


def unpack_columns(
    payloads: Iterable[pa.BinaryScalar], widths: Sequence[int]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Deserialise payloads, returning the concatenated columns and the row count of each payload."""
    parts = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(sum(widths), -1)
        for payload in payloads
    ]
    planes = np.concatenate([np.empty((sum(widths), 0), np.uint8), *parts], axis=1)
    columns = []
    for width, offset in zip(widths, sizes_to_offsets(widths)):
        column = np.zeros(planes.shape[1], _unsigned_dtype(width))
        for byte in range(width):
            column.view(np.uint8)[byte :: column.itemsize] = planes[offset + byte]
        columns.append(column)
    return columns, np.array([part.shape[1] for part in parts], np.int64)


def build_messages(
    sender: int,
    receivers: np.ndarray,
    columns: Sequence[np.ndarray],
    widths: Sequence[int],
) -> pa.Table:
    """Build one `MESSAGE_SCHEMA` row for each run of consecutive equal `receivers`."""
    planes = _to_byte_planes(columns, widths)
    run_starts = np.flatnonzero(run_start_mask(receivers))
    payloads = [
        part.copy().tobytes() for part in np.split(planes, run_starts, axis=1)[1:]
    ]
    return pa.table(
        {
            "receiver": receivers[run_starts].astype(np.int64),
            "sender": np.full(len(run_starts), sender, np.int64),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def build_replies(
    requests: pa.Table,
    row_counts: np.ndarray,
    columns: Sequence[np.ndarray],
    widths: Sequence[int],
) -> pa.Table:
    """Build the replies to one receiver's `requests`. `row_counts` gives the number of rows in each reply."""
    return build_messages(
        requests["receiver"][0].as_py(),
        np.repeat(requests["sender"].to_numpy(), row_counts),
        columns,
        widths,
    )
