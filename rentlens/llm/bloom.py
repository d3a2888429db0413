"""Log-frequency Bloom filter (Talbot and Osborne, 2007), which stores approximate counts without their keys.

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level up to that level.
Lookups probe successive levels until the first miss, so they can only overestimate. The filter is range-partitioned
by key into independently built segments. All bits of an entry share one word, so a probe is a single read.
"""

from dataclasses import dataclass

import numpy as np

from rentlens.llm.arrays import owners, concat_ranges
from rentlens.llm.hashing import mix64

_BITS_SET_PER_ENTRY = 5
_LEVEL_HASH_INCREMENT = 0x9E3779B97F4A7C15


def level_lower_bounds(base: float) -> np.ndarray:
    """Return the minimum count of each level, starting at level 0. Each is about `base` times the previous one."""
    lower_bounds = [0, 1]
    while lower_bounds[-1] < 2**56:
        lower_bounds.append(max(lower_bounds[-1] + 1, round(lower_bounds[-1] * base)))
    return np.array(lower_bounds, np.float64)


def quantise(counts: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(lower_bounds, counts, "right") - 1


def dequantise(levels: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each level's minimum and maximum count."""
    return np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1))[levels]


def assign_segments(keys: np.ndarray, num_segments: int) -> np.ndarray:
    """Assign each 64-bit key to one of `num_segments` equal-width key ranges."""
    return ((keys >> 32) * num_segments >> 32).view(np.int64)


def _locate_bits(
    keys: np.ndarray, levels: np.ndarray, word_counts: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's word index within its segment and its bitmask within that word."""
    hashes = mix64(keys + levels.astype(np.uint64) * _LEVEL_HASH_INCREMENT)
    masks = np.zeros_like(hashes)
    for shift in range(0, 6 * _BITS_SET_PER_ENTRY, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) * word_counts >> 32).view(np.int64), masks


def build_segment(
    keys: np.ndarray, levels: np.ndarray, bits_per_entry: float
) -> np.ndarray:
    """Build a segment's bit array, as 64-bit words, from the given keys and their levels."""
    words = np.zeros(int(levels.sum() * bits_per_entry / 64) + 1, np.uint64)
    np.bitwise_or.at(
        words,
        *_locate_bits(
            keys[owners(levels)],
            concat_ranges(np.ones_like(levels), levels),
            len(words),
        )
    )
    return words


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A filter stored as the concatenated `words` of its segments, delimited by `offsets`."""

    words: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray, max_level: int) -> np.ndarray:
        """Look up each key's level, capped at `max_level`. Absent keys return 0, except for rare false positives."""
        segment = assign_segments(keys, len(self.offsets) - 1)
        starts = self.offsets[segment]
        word_counts = np.diff(self.offsets).astype(np.uint64)[segment]
        levels = np.zeros(len(keys), np.int64)
        active_indices = np.arange(len(keys))
        for level in range(1, max_level + 1):
            word_indices, masks = _locate_bits(
                keys[active_indices], np.array([level]), word_counts[active_indices]
            )
            active_indices = active_indices[
                self.words[starts[active_indices] + word_indices] & masks == masks
            ]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels
