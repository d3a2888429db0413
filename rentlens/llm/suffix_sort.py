"""Distributed suffix sort over a table of text blocks, used to find windows that occur in an earlier document.

Every sort in the difference-cover recursion is a sample sort. Blocks send their window keys through an `Exchange`
to buckets, which are ranges of the suffix array. Each bucket is sorted in one task and returns its responses in
request order. Each step is materialized, and is deleted once the next step has been written.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, monotonically_increasing_id

from rentlens.llm.arrays import to_binary_array, merge_intervals, sizes_to_offsets
from rentlens.llm.difference_cover import Windows
from rentlens.llm.exchange import (
    RequestHandler,
    Exchange,
    Requests,
    select_responses,
    decode_responses,
    compute_hop_group_sizes,
    collect_bucket_counts,
)
from rentlens.llm.hashing import sliding_uint64
from rentlens.llm.messages import min_byte_width, pack_columns, unpack_columns
from rentlens.llm.text_blocks import Block, iter_single_row_batches
from rentlens.sources.scratch import TempTable

# The driver holds one splitter and one count per bucket. Beyond this limit, the bucket size grows instead.
MAX_BUCKETS = 1 << 22
# Buckets are sorted in waves to cap the keys on disk at roughly this multiple of the text size.
MAX_KEY_BYTES_PER_BYTE = 8

_WINDOW_BATCH_SIZE = 1 << 14
_SAMPLES_PER_BUCKET = 64


@dataclass(frozen=True)
class _BucketAssignment:
    """The bucket assignment of a block's windows.

    `sent` holds the positions sent to `buckets`, in order. `spared` holds the positions skipped as duplicates, and
    `stand_ins` holds the index in `sent` of each duplicate's representative.
    """

    sent: np.ndarray
    buckets: np.ndarray
    spared: np.ndarray
    stand_ins: np.ndarray


def _slots(splitter_prefixes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """Return twice the number of splitter prefixes below each prefix, plus one if the next splitter prefix equals it.

    The binary search is vectorized over all prefixes, which avoids branch mispredictions.
    """
    lower_bound = np.zeros(len(prefixes), np.int64)
    step = len(splitter_prefixes)
    while step := step // 2:
        lower_bound += step * (
            splitter_prefixes[step - 1 :].take(lower_bound) < prefixes
        )
    return 2 * lower_bound + (splitter_prefixes.take(lower_bound) == prefixes)


def _assign_buckets(
    block: Block, windows: Windows, splitters: np.ndarray, wave: range
) -> _BucketAssignment:
    """Assign windows to buckets, keeping only those in `wave`. Splitter b is the inclusive upper bound of bucket b.

    A window frequent enough to skew a bucket is itself a splitter, and each block sends it only once.
    """
    width, positions, uint64_view = (
        windows.byte_width,
        np.flatnonzero(windows.starts(block)),
        sliding_uint64(block.data),
    )
    bounds = splitters.astype(f"S{width}")
    unused_bits = 8 * max(0, 8 - width)
    splitter_prefixes = np.full(1 << len(bounds).bit_length(), ~np.uint64(0))
    splitter_prefixes[: len(bounds)] = bounds.astype("S8").view(">u8") >> unused_bits
    slots = np.empty(len(positions), np.min_scalar_type(2 * len(bounds) + 2))
    for batch in (
        slice(start, start + _WINDOW_BATCH_SIZE)
        for start in range(0, len(positions), _WINDOW_BATCH_SIZE)
    ):
        slots[batch] = _slots(
            splitter_prefixes, uint64_view[positions[batch]].byteswap() >> unused_bits
        )

    tied_idx = np.flatnonzero(slots & 1 == 1)
    tied_windows = (
        sliding_window_view(block.data, width)[positions[tied_idx]]
        .view(bounds.dtype)
        .ravel()
    )
    lower_bound = np.searchsorted(bounds, tied_windows)
    slots[tied_idx] = 2 * lower_bound + (
        (lower_bound < len(bounds))
        & (np.append(bounds, b"")[lower_bound] == tied_windows)
    )

    position_bits = len(block.data).bit_length()
    key_dtype = np.promote_types(
        np.min_scalar_type(2 * wave.stop << position_bits), np.uint32
    )
    in_wave = (slots >= 2 * wave.start) & (slots < 2 * wave.stop)
    sorted_keys = np.sort(
        (
            slots.astype(key_dtype) << position_bits | positions.astype(key_dtype)
        ).compress(in_wave)
    )
    positions, slots = (sorted_keys & (1 << position_bits) - 1).astype(
        np.int64
    ), sorted_keys >> position_bits
    is_duplicate = np.zeros(len(positions), bool)
    is_duplicate[1:] = (slots[1:] == slots[:-1]) & (slots[1:] & 1 == 1)
    duplicate_idx = np.flatnonzero(is_duplicate)
    return _BucketAssignment(
        positions[~is_duplicate],
        slots[~is_duplicate] >> 1,
        positions[duplicate_idx],
        duplicate_idx - np.arange(1, len(duplicate_idx) + 1),
    )


def _sample_splitters(
    blocks: DataFrame, width: int, bytes_per_bucket: int
) -> np.ndarray:
    """Sample sorted splitter windows that range-partition the suffixes into buckets of about `bytes_per_bucket`."""

    def sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(Block.of, iter_single_row_batches(batches)):
            rng = np.random.default_rng(block.number)
            num_samples = rng.poisson(
                len(block.data) * _SAMPLES_PER_BUCKET / bytes_per_bucket
            )
            windows = sliding_window_view(np.pad(block.data, (0, width)), width)
            samples = windows[rng.integers(len(block.data), size=num_samples)]
            yield pa.record_batch(
                {
                    "window": to_binary_array(
                        samples, width * np.arange(num_samples + 1)
                    ).cast(pa.binary())
                }
            )

    sampled = blocks.mapInArrow(sample_windows, "window binary")
    sorted_samples = sampled.orderBy("window").withColumn(
        "n", monotonically_increasing_id()
    )
    splitters = (
        sorted_samples.filter(col("n") % _SAMPLES_PER_BUCKET == 0)
        .select("window")
        .toArrow()
    )
    return np.unique(np.array(splitters["window"].to_pylist(), f"S{width}"))[1:]


class _SuffixSorter:
    """Runs the distributed sorts and stores the resulting lexicographic names (ranks) with the blocks."""

    def __init__(self, blocks: TempTable, width: int, bucket_bytes: int, fan_out: int):
        sc = blocks.rows.sparkSession.sparkContext
        chunks = blocks.rows.select(inline(arrays_zip("ids", "sizes")))
        total_bytes, self.first_id, last_id = (
            x or 0
            for x in chunks.agg(F.sum("sizes"), F.min("ids"), F.max("ids")).first()
        )
        bucket_bytes = max(
            min(bucket_bytes, total_bytes // sc.defaultParallelism),
            total_bytes // MAX_BUCKETS,
            width,
        )
        splitters = _sample_splitters(blocks.rows, width, bucket_bytes)
        self.blocks = blocks
        self.splitters = sc.broadcast(splitters)
        self.buckets = range(len(splitters) + 1)
        self.name_bytes, self.id_bytes = min_byte_width(total_bytes), min_byte_width(
            last_id - self.first_id
        )
        self.least_wave = 2 * sc.defaultParallelism
        self.fan_out = fan_out

    def _waves(self, windows: Windows, key_bytes: int) -> list[range]:
        num_hops = len(compute_hop_group_sizes(len(self.buckets), self.fan_out))
        num_waves = math.ceil(
            (2 / 3) ** windows.sampled * num_hops * key_bytes / MAX_KEY_BYTES_PER_BYTE
        )
        wave_size = max(math.ceil(len(self.buckets) / num_waves), self.least_wave)
        return [
            self.buckets[start : start + wave_size]
            for start in self.buckets[::wave_size]
        ]

    def _ask(
        self, windows: Windows, handler: RequestHandler, response_width: int, ids: bool
    ) -> TempTable:
        """Send the window keys to their buckets, with document ids if `ids` is set, and materialize the responses."""
        splitters = self.splitters
        name_bytes = self.name_bytes
        first_id = self.first_id
        widths = windows.key_widths(name_bytes) + [self.id_bytes] * ids

        def build_requests(row: pa.RecordBatch, wave: range) -> Requests:
            def load_names(named_windows: Windows) -> np.ndarray:
                [names], _ = unpack_columns(row[named_windows.column], [name_bytes])
                names_by_position = np.zeros(len(block.data), names.dtype)
                names_by_position[named_windows.starts(block)] = names
                return names_by_position

            block = Block.of(row)
            assignment = _assign_buckets(block, windows, splitters.value, wave)
            id_columns = (
                [np.repeat(block.ids - first_id, block.sizes)[assignment.sent]]
                if ids
                else []
            )
            keys = windows.keys(block, assignment.sent, load_names, name_bytes)
            return Requests(block.number, assignment.buckets, keys + id_columns)

        def run_wave(wave: range) -> DataFrame:
            exchange = Exchange(wave, widths, response_width, self.fan_out)
            return exchange.run(
                self.blocks.rows, lambda row: build_requests(row, wave), handler
            )

        first_wave, *remaining_waves = self._waves(windows, sum(widths))
        responses = TempTable(run_wave(first_wave), "suffix-answers")
        for wave in remaining_waves:
            responses.append(run_wave(wave))
        return responses

    def _deliver(
        self,
        windows: Windows,
        responses: TempTable,
        width: int,
        transform: Callable,
        schema: str,
    ) -> None:
        """Replace each block with the result of `transform` on its row, bucket assignment and responses."""
        splitters, buckets = self.splitters, self.buckets

        def apply_responses(row: pa.Table, block_responses: pa.Table) -> pa.Table:
            return transform(
                row,
                _assign_buckets(Block.of(row), windows, splitters.value, buckets),
                decode_responses(block_responses, width),
            )

        cogrouped = self.blocks.rows.groupBy("block").cogroup(
            select_responses(responses.rows).groupBy("receiver")
        )
        previous, self.blocks = self.blocks, TempTable(
            cogrouped.applyInArrow(apply_responses, schema), "suffix-blocks"
        )
        previous.discard()
        responses.discard()

    def _name(self, windows: Windows, spent: Sequence[Windows | None] = ()) -> None:
        """Name each window by its global dense rank, and drop the name columns of the windows in `spent`."""
        name_bytes = self.name_bytes

        def rank_bucket(keys: list[np.ndarray]) -> tuple[np.ndarray, int]:
            order, is_run_start = windows.sort(keys, name_bytes)
            ranks = np.empty_like(order)
            ranks[order] = np.cumsum(is_run_start) - 1
            return ranks, np.count_nonzero(is_run_start)

        responses = self._ask(windows, rank_bucket, name_bytes, ids=False)
        bucket_counts = collect_bucket_counts(responses.rows, len(self.buckets))
        bucket_offsets = self.blocks.rows.sparkSession.sparkContext.broadcast(
            sizes_to_offsets(bucket_counts)
        )
        retained_schema = self.blocks.rows.drop(
            *[obsolete.column for obsolete in spent if obsolete]
        ).schema

        def append_names(
            row: pa.Table, assignment: _BucketAssignment, ranks: np.ndarray
        ) -> pa.Table:
            block = Block.of(row)
            names = bucket_offsets.value[assignment.buckets] + ranks.astype(np.int64)
            names_by_position = np.empty(len(block.data), np.int64)
            names_by_position[assignment.sent], names_by_position[assignment.spared] = (
                names,
                names[assignment.stand_ins],
            )
            column = [
                [pack_columns([names_by_position[windows.starts(block)]], [name_bytes])]
            ]
            return row.select(retained_schema.names).append_column(
                windows.column, column
            )

        self._deliver(
            windows,
            responses,
            name_bytes,
            append_names,
            f"{retained_schema.toDDL()}, {windows.column} binary",
        )

    def rank_sample(self, windows: Windows) -> None:
        """Sort the sampled triples, recurse on their names, and store the sample ranks in the blocks."""
        if inner := windows.inner:
            if inner.symbols:
                self._name(inner.symbols)
            self.rank_sample(inner)
            self._name(inner, spent=[inner.symbols, inner.inner])

    def later_occurrences(self, windows: Windows) -> DataFrame:
        """Merge all suffixes and return the spans of windows that also occur in a document with a smaller id."""
        name_bytes = self.name_bytes

        def flag_repeats(columns: list[np.ndarray]) -> tuple[np.ndarray, int]:
            *keys, ids = columns
            order, is_run_start = windows.sort(keys, name_bytes)
            ids = ids[order]
            is_repeat = np.empty(len(order), bool)
            is_repeat[order] = (
                ids
                > np.minimum.reduceat(ids, np.flatnonzero(is_run_start))[
                    np.cumsum(is_run_start) - 1
                ]
            )
            return is_repeat, np.count_nonzero(is_run_start)

        def build_spans(
            row: pa.Table, assignment: _BucketAssignment, is_repeat: np.ndarray
        ) -> pa.Table:
            block = Block.of(row)
            is_repeat = is_repeat.astype(bool)
            # Chunks are sorted by id, so a representative has the smallest id among its duplicates.
            in_later_doc = (
                block.origins(assignment.spared)[0]
                > block.origins(assignment.sent[assignment.stand_ins])[0]
            )
            repeat_mask = np.zeros(len(block.data), bool)
            repeat_mask[assignment.sent], repeat_mask[assignment.spared] = (
                is_repeat,
                is_repeat[assignment.stand_ins] | in_later_doc,
            )
            run_starts, run_ends = (
                np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
                .reshape(-1, 2)
                .T
            )
            span_starts, span_ends = merge_intervals(
                run_starts, run_ends + windows.width - 1
            )
            ids, text_keys, text_starts = block.origins(span_starts)
            return pa.table(
                {
                    "id": ids,
                    "text_key": text_keys,
                    "start": text_starts,
                    "end": text_starts + span_ends - span_starts,
                }
            )

        responses = self._ask(windows, flag_repeats, 1, ids=True)
        self._deliver(
            windows,
            responses,
            1,
            build_spans,
            "id long, text_key long, start long, end long",
        )
        return self.blocks.rows


def find_repeated_spans(
    blocks: TempTable, width: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    """Return `id`, `text_key`, `start` and `end` of the spans covered by windows that also occur under a smaller id.

    Spans within a text may overlap. The `blocks` table is discarded and cannot be reused.
    """
    sorter = _SuffixSorter(blocks, width, bucket_bytes, fan_out)
    windows = Windows.plan(width)
    sorter.rank_sample(windows)
    return sorter.later_occurrences(windows)
