"""Split the corpus into blocks of bounded size, each stored as one row holding many document chunks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rentlens.llm.arrays import (
    iter_bounded_slices,
    flatten_bytes,
    sizes_to_offsets,
    owners,
    concat_ranges,
)

_CHUNK_FIELDS = ("ids", "text_keys", "starts", "sizes")
BLOCK_SCHEMA = "block long, data binary, " + ", ".join(
    f"{name} array<bigint>" for name in _CHUNK_FIELDS
)

_BLOCKS_PER_PARTITION = 1 << 32


@dataclass(frozen=True)
class Block:
    """Text chunks concatenated in `data`.

    `ids` and `text_keys` identify each chunk's source text, and `starts` holds its byte offset in that text.
    """

    number: int
    data: np.ndarray
    ids: np.ndarray
    text_keys: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table) -> "Block":
        data = np.frombuffer(row["data"][0].as_buffer(), np.uint8)
        return cls(
            row["block"][0].as_py(),
            data,
            *(row[name][0].values.to_numpy() for name in _CHUNK_FIELDS),
        )

    def row(self) -> pa.RecordBatch:
        chunk_columns = {
            name: pa.array([getattr(self, name)], pa.list_(pa.int64()))
            for name in _CHUNK_FIELDS
        }
        return pa.record_batch(
            {"block": [self.number], "data": [self.data.tobytes()], **chunk_columns}
        )

    @property
    def offsets(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the positions where a window of `width` bytes stays within its chunk.

        Assumes every chunk is at least `width` bytes long.
        """
        run_lengths = np.column_stack(
            [self.sizes - width + 1, np.full(len(self.sizes), width - 1)]
        )
        return np.repeat(np.tile([True, False], len(self.sizes)), run_lengths.ravel())

    def origins(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map each block position to its id, text key and byte offset in the source text."""
        chunk_idx = np.searchsorted(self.offsets, positions, "right") - 1
        return (
            self.ids[chunk_idx],
            self.text_keys[chunk_idx],
            self.starts[chunk_idx] + positions - self.offsets[chunk_idx],
        )

    def excerpts(
        self,
        span_starts: np.ndarray,
        span_ends: np.ndarray,
        max_bytes: int,
        block_numbers: Iterator[int],
    ) -> Iterator["Block"]:
        """Yield new blocks of up to `max_bytes` bytes whose chunks are the given spans, sorted by id."""
        order = np.argsort(self.origins(span_starts)[0], kind="stable")
        for block_slice in iter_bounded_slices(
            (span_ends - span_starts)[order], max_bytes
        ):
            starts, ends = (
                span_starts[order[block_slice]],
                span_ends[order[block_slice]],
            )
            data = np.concatenate(
                [
                    self.data[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
                ]
            )
            yield Block(next(block_numbers), data, *self.origins(starts), ends - starts)


def iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(row_idx, 1) for batch in batches for row_idx in range(len(batch))
    )


def split_into_blocks(
    texts: DataFrame, width: int, block_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Convert rows of `id`, `text_key` and `text` to `BLOCK_SCHEMA` rows.

    Chunks overlap so that each window of `width` bytes lies in exactly one chunk.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_numbers = count(TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION)
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            sizes = np.diff(offsets)
            zeros = np.zeros(len(batch), np.int64)
            source_block = Block(
                -1,
                data,
                batch["id"].to_numpy(),
                batch["text_key"].to_numpy(),
                zeros,
                sizes,
            )
            chunk_counts = -(-np.maximum(sizes - width + 1, 0) // chunk_bytes)
            starts = offsets[owners(chunk_counts)] + chunk_bytes * concat_ranges(
                zeros, chunk_counts
            )
            ends = np.minimum(
                starts + chunk_bytes + width - 1, offsets[owners(chunk_counts) + 1]
            )
            yield from (
                block.row()
                for block in source_block.excerpts(
                    starts, ends, block_bytes, block_numbers
                )
            )

    return texts.mapInArrow(build_blocks, BLOCK_SCHEMA)
