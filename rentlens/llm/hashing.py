"""Vectorised 64-bit hashing of byte spans."""

import numpy as np
import xxhash

from rentlens.llm.arrays import concat_ranges

# Matches the seed of Spark's `xxhash64`.
SEED = 42

# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE_BYTES = 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit avalanche mix, so every output bit depends on every input bit."""
    values = (values ^ (values >> 33)) * _P2
    values = (values ^ (values >> 29)) * _P3
    return values ^ (values >> 32)


def combine_hashes(prefix_hashes: np.ndarray, suffix_hashes: np.ndarray) -> np.ndarray:
    """Combine prefix and suffix hashes into order-dependent sequence hashes."""
    return _rotate_left(prefix_hashes, 23) * _P1 + suffix_hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including the end offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the XXH64 of each span. Short spans are vectorised, since per-call overhead would dominate."""
    sizes = ends - starts
    uint64_view = sliding_uint64(data)
    state = sizes.astype(np.uint64) + (_P5 + np.uint64(SEED))
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        active = np.flatnonzero(sizes >= offset + 8)
        lane = _rotate_left(uint64_view[starts[active] + offset] * _P2, 31) * _P1
        state[active] = _rotate_left(state[active] ^ lane, 27) * _P1 + _P4
    active = np.flatnonzero(sizes & 4)
    state[active] = (
        _rotate_left(
            state[active]
            ^ (uint64_view[ends[active] - (sizes[active] & 7)] & 0xFFFFFFFF) * _P1,
            23,
        )
        * _P2
        + _P3
    )
    for remaining in (3, 2, 1):
        active = np.flatnonzero(sizes & 3 >= remaining)
        state[active] = (
            _rotate_left(state[active] ^ data[ends[active] - remaining] * _P5, 11) * _P1
        )
    hashes = mix64(state)
    long_indices = np.flatnonzero(sizes >= _STRIPE_BYTES)
    byte_view = memoryview(data)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist(), strict=True)
    hashes[long_indices] = np.fromiter(
        (xxhash.xxh64_intdigest(byte_view[start:end], SEED) for start, end in spans),
        np.uint64,
        len(long_indices),
    )
    return hashes


class HashSet:
    """Sorted 64-bit hashes with a bitmap prefilter that rejects most misses without a binary search."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.ordered = sorted_hashes
        self.flags = np.zeros(1 << (16 * len(sorted_hashes) + 4096).bit_length(), bool)
        self.flags[self._slots(sorted_hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.flags) - 1)

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into `hashes` and into the set for every pair of equal hashes."""
        candidates = np.flatnonzero(self.flags[self._slots(hashes)])
        starts, stops = (
            np.searchsorted(self.ordered, hashes[candidates], side)
            for side in ("left", "right")
        )
        return np.repeat(candidates, stops - starts), concat_ranges(
            starts, stops - starts
        )
