"""Prefilter that skips suffix sorting for text that provably occurs in no other document.

The anchor (minimizer) of a window is the minimum hash of its k-grams (Schleimer et al., 2003). Identical windows
have identical anchors, so a window whose anchor occurs in no other document is not duplicated in one either.
Adjacent windows usually share an anchor, which makes the check cheap. Windows that pass are only candidates.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentlens.llm.arrays import merge_intervals, run_start_mask
from rentlens.llm.difference_cover import sort_rows
from rentlens.llm.exchange import Exchange, Requests, select_responses, decode_responses
from rentlens.llm.hashing import sliding_uint64, mix64
from rentlens.llm.text_blocks import BLOCK_SCHEMA, Block, split_into_blocks
from rentlens.sources.scratch import TempTable

# Only about one byte in six starts an anchor, so a task can process this many times the text it could suffix-sort.
_BLOCK_SIZE_FACTOR = 4
_EXCERPTS_PER_BLOCK = 1 << 8
_WINDOW_BATCH_SIZE = 1 << 15
# Hash bits shuffled per anchor, in addition to its bucket and one flag bit. Collisions only add false positives.
_TRANSMITTED_BITS = 31


def _compute_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum k-gram hash of each `width`-byte window, where k is about 80% of `width`."""
    gram_size = max(min(width, 8), round(0.8 * width))
    words = sliding_uint64(data) << 8 * max(0, 8 - gram_size)
    num_grams = len(data) - gram_size + 1
    offsets = [*range(0, gram_size - 8, 8), max(0, gram_size - 8)]
    min_hashes = np.zeros(num_grams, np.uint64)
    for offset, factor in zip(
        offsets, mix64(np.arange(1, len(offsets) + 1, dtype=np.uint64)) | 1, strict=True
    ):
        min_hashes += words[offset : offset + num_grams] * factor
    covered = 1
    while step := min(covered, width - gram_size + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _find_anchor_runs(
    block: Block, width: int, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket-prefixed anchor and start and end byte offsets of each run of windows sharing an anchor."""
    window_fits, runs = block.fits(width), []
    for offset in range(0, len(block.data) - width + 1, _WINDOW_BATCH_SIZE):
        minimizers = _compute_minimizers(
            block.data[offset : offset + _WINDOW_BATCH_SIZE + width - 1], width
        )
        run_starts = np.flatnonzero(
            run_start_mask(minimizers, window_fits[offset : offset + len(minimizers)])
        )
        run_ends = np.append(run_starts[1:], len(minimizers))
        valid = window_fits[offset + run_starts]
        runs.append(
            (
                mix64(minimizers[run_starts[valid]]),
                offset + run_starts[valid],
                offset + run_ends[valid] + width - 1,
            )
        )
    anchors, starts, ends = map(np.concatenate, zip(*runs, strict=True))
    return anchors % (num_buckets << _TRANSMITTED_BITS), starts, ends


def _find_shared_anchors(keys: list[np.ndarray]) -> tuple[np.ndarray, int]:
    """Return a mask of a bucket's anchors that occur in multiple blocks or documents, and its distinct anchor count."""
    [flagged_anchors] = keys
    is_shared, (order, is_group_start) = flagged_anchors & 1 == 1, sort_rows(
        [flagged_anchors >> 1]
    )
    is_shared[order[~(is_group_start & np.roll(is_group_start, -1))]] = True
    return is_shared, np.count_nonzero(is_group_start)


def find_repeat_candidates(
    texts: DataFrame, width: int, block_bytes: int, fan_out: int
) -> TempTable:
    """Return excerpts, as `BLOCK_SCHEMA` rows, covering every `width`-byte window shared by two ids in `texts`."""
    blocks = TempTable(
        split_into_blocks(
            texts, width, _BLOCK_SIZE_FACTOR * block_bytes, block_bytes // 2
        ),
        "text-blocks",
    )
    num_buckets = max(1, blocks.rows.count())

    def build_requests(row: pa.RecordBatch) -> Requests:
        block = Block.of(row)
        anchors, starts, _ = _find_anchor_runs(block, width, num_buckets)
        order, is_group_start = sort_rows([anchors])
        ids = np.repeat(
            block.ids, np.diff(np.searchsorted(starts, block.offsets))
        ).take(order)
        group_starts = np.flatnonzero(is_group_start)
        distinct_anchors = anchors[order[group_starts]]
        flagged_anchors = distinct_anchors << 1 | (
            np.minimum.reduceat(ids, group_starts)
            < np.maximum.reduceat(ids, group_starts)
        )
        return Requests(
            block.number, distinct_anchors >> _TRANSMITTED_BITS, [flagged_anchors]
        )

    def extract_excerpts(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = Block.of(row)
        is_shared = decode_responses(block_responses, 1).astype(bool)
        anchors, starts, ends = _find_anchor_runs(block, width, num_buckets)
        order, is_group_start = sort_rows([anchors])
        candidate_runs = np.sort(order[is_shared[np.cumsum(is_group_start) - 1]])
        regions = merge_intervals(starts[candidate_runs], ends[candidate_runs])
        rows = [
            part.row()
            for part in block.excerpts(
                *regions, block_bytes, count(block.number * _EXCERPTS_PER_BLOCK)
            )
        ]
        return pa.Table.from_batches(rows) if rows else row.slice(0, 0)

    exchange = Exchange(
        range(num_buckets), key_widths=[4], answer_width=1, fan_out=fan_out
    )
    responses = TempTable(
        exchange.run(blocks.rows, build_requests, _find_shared_anchors),
        "shared-anchors",
    )
    cogrouped = blocks.rows.groupBy("block").cogroup(
        select_responses(responses.rows).groupBy("receiver")
    )
    excerpts = TempTable(
        cogrouped.applyInArrow(extract_excerpts, BLOCK_SCHEMA), "excerpts"
    )
    blocks.discard()
    responses.discard()
    return excerpts
