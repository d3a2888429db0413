"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 comparisons at a time.

Fingerprints are transposed in blocks of 64: bit plane b of a block is one word holding bit b of each fingerprint.
Comparing a query with a plane takes one XOR. The 64 distance counters are also bit-sliced, one word per counter bit.
"""

from collections.abc import Iterator

import numpy as np

from rentlens.llm.arrays import iter_bounded_slices, owners, concat_ranges

LANES = 64

_ALL_LANES_MASK = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8
_BLOCK_BATCH_SIZE = 1 << 16


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, LANES
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit `lane` of `planes[b, block]` is bit b of fingerprint `64 * block + lane`."""
    blocks = _unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    ).reshape(-1, LANES, 64)
    packed = np.packbits(
        np.ascontiguousarray(blocks.transpose(2, 0, 1)), axis=2, bitorder="little"
    )
    return packed.view("<u8")[..., 0]


def _low_lane_mask(counts: np.ndarray) -> np.ndarray:
    return np.where(
        counts > 0,
        _ALL_LANES_MASK >> (LANES - np.clip(counts, 1, LANES)).astype(np.uint64),
        np.uint64(0),
    )


def _match_lanes(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    active: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the `active` lanes of its block and return the query index and lane of each match."""
    # Initialise the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    initial = (1 << counter_bits) - 1 - radius
    counter = [
        np.full(len(blocks), _ALL_LANES_MASK if initial >> i & 1 else 0, np.uint64)
        for i in range(counter_bits)
    ]
    indices, signed = np.arange(len(blocks)), queries.view(np.int64)
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ (signed << (63 - bit) >> 63).view(np.uint64)
            for bit in (plane, plane + 1)
        )
        # Add two planes at once with a carry-save adder, then propagate the carry through the higher bits.
        partial_sum = diff_a ^ diff_b
        counter[0], carry = counter[0] ^ partial_sum, (diff_a & diff_b) | (
            counter[0] & partial_sum
        )
        for i in range(1, counter_bits):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        active = active & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(active)
            indices, signed, blocks, active, *counter = (
                x[remaining] for x in (indices, signed, blocks, active, *counter)
            )
    match, lane = np.nonzero(_unpack_bits(active))
    return indices[match], lane


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-bounded batches of all index pairs i < j < stops[i] within Hamming distance `radius`."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(
        stops > starts, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    for batch in iter_bounded_slices(block_counts, _BLOCK_BATCH_SIZE):
        query = batch.start + owners(block_counts[batch])
        block = concat_ranges(starts[batch] // LANES, block_counts[batch])
        lane_mask = _low_lane_mask(stops[query] - block * LANES) & ~_low_lane_mask(
            starts[query] - block * LANES
        )
        match, lane = _match_lanes(
            planes, fingerprints[query], block, lane_mask, radius
        )
        yield query[match], block[match] * LANES + lane
