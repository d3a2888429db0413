"""Find words at edit distance 1 using a trie over their letter frequency vectors.

A word's frequency vector counts its letters per letter group, and level n of the trie branches on the nth count.
A single edit increments at most one count and decrements at most one count. A search therefore follows the query's
counts, with a budget of one +1 deviation and one -1 deviation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentlens.llm.arrays import (
    iter_bounded_slices,
    find_sorted_indices,
    flatten_bytes,
    sizes_to_offsets,
    owners,
    concat_ranges,
)
from rentlens.llm.hashing import combine_hashes, mix64

# Letters are grouped by code point modulo this value.
LETTER_GROUPS = 16

_COUNT_BITS = 32
_LETTER_BATCH_SIZE = 1 << 20


class EncodedWords:
    """Words stored as a flat array of code points."""

    def __init__(self, words: pa.Array):
        self.letters = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = sizes_to_offsets(self.lengths)[:-1]

    def frequency_vectors(self) -> np.ndarray:
        flat_indices = (
            owners(self.lengths) * LETTER_GROUPS + self.letters % LETTER_GROUPS
        )
        return np.bincount(
            flat_indices, minlength=len(self.lengths) * LETTER_GROUPS
        ).reshape(-1, LETTER_GROUPS)

    def end_hashes(
        self, words: np.ndarray, sizes: np.ndarray, is_prefix: bool
    ) -> np.ndarray:
        """Hash the first or last `sizes` letters of the words at indices `words`, capped at each word's length."""
        sizes = np.minimum(sizes, self.lengths[words])
        positions = concat_ranges(np.zeros_like(sizes), sizes)
        span_starts = self.starts[words] + (
            0 if is_prefix else self.lengths[words] - sizes
        )
        letter_hashes = mix64(
            (
                positions << 21
                | self.letters[np.repeat(span_starts, sizes) + positions]
            ).astype(np.uint64)
        )
        return np.diff(
            np.append(np.uint64(0), np.cumsum(letter_hashes))[sizes_to_offsets(sizes)]
        )


def _is_one_edit_apart(
    left: EncodedWords, left_ids: np.ndarray, right: EncodedWords, right_ids: np.ndarray
) -> np.ndarray:
    """Check whether each pair's common prefix and suffix leave exactly one letter. Lengths must differ by at most 1."""
    min_lengths, max_lengths = np.sort(
        [left.lengths[left_ids], right.lengths[right_ids]], axis=0
    )
    pair_ids = owners(min_lengths)
    positions = concat_ranges(np.zeros_like(min_lengths), min_lengths)

    def count_matching_letters(
        left_starts: np.ndarray, right_starts: np.ndarray, step: int
    ) -> np.ndarray:
        is_mismatch = (
            left.letters[left_starts[pair_ids] + step * positions]
            != right.letters[right_starts[pair_ids] + step * positions]
        )
        match_lengths = min_lengths.copy()
        np.minimum.at(match_lengths, pair_ids[is_mismatch], positions[is_mismatch])
        return match_lengths

    prefix_lengths = count_matching_letters(
        left.starts[left_ids], right.starts[right_ids], 1
    )
    suffix_lengths = count_matching_letters(
        left.starts[left_ids] + left.lengths[left_ids] - 1,
        right.starts[right_ids] + right.lengths[right_ids] - 1,
        -1,
    )
    return (prefix_lengths < max_lengths) & (
        prefix_lengths + suffix_lengths >= max_lengths - 1
    )


class Trie:
    """A trie over a prefix-free set of count paths. `leaves` maps each path to its leaf id."""

    def __init__(self, paths: np.ndarray, depths: np.ndarray):
        self.leaves = np.zeros(len(paths), np.int64)
        # Per level: the sorted (parent, count) node keys and each node's leaf id, or -1 for internal nodes.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        active_paths = np.arange(len(paths))
        nodes = np.zeros(len(paths), np.int64)
        for level in range(depths.max(initial=0)):
            keys = (nodes << _COUNT_BITS) + paths[active_paths, level]
            keys, first_indices, nodes = np.unique(
                keys, return_index=True, return_inverse=True
            )
            is_leaf = depths[active_paths] == level + 1
            leaves = np.where(is_leaf[first_indices], active_paths[first_indices], -1)
            self._levels.append((keys, leaves))
            self.leaves[active_paths[is_leaf]] = leaves[nodes[is_leaf]]
            active_paths = active_paths[~is_leaf]
            nodes = nodes[~is_leaf]

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vector index, leaf id and exact-match flag for every leaf within a vector's deviation budget.

        The search is depth-first, and vectors that deviate at the same levels are processed as one batch.
        The +1 deviation must precede the -1, so of two different vectors only the lexicographically smaller finds
        the other.
        """
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))]
        stack = (
            [(0, np.arange(len(vectors)), np.zeros(len(vectors), np.int64), (1, -1))]
            if self._levels
            else []
        )
        while stack:
            level, query_ids, nodes, budget = stack.pop()
            keys, leaves = self._levels[level]
            exact_keys = (nodes << _COUNT_BITS) + vectors[query_ids, level]
            for delta, remaining_budget in [
                (0, budget),
                *([(budget[0], budget[1:])] if budget else []),
            ]:
                children = find_sorted_indices(keys, exact_keys + delta)
                matched_ids = query_ids[children >= 0]
                children = children[children >= 0]
                is_leaf = leaves[children] >= 0
                matches.append(
                    (
                        matched_ids[is_leaf],
                        leaves[children[is_leaf]],
                        np.full(is_leaf.sum(), len(remaining_budget) == 2),
                    )
                )
                if not is_leaf.all():
                    stack.append(
                        (
                            level + 1,
                            matched_ids[~is_leaf],
                            children[~is_leaf],
                            remaining_budget,
                        )
                    )
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


class Lexicon:
    """Distinct words indexed by a trie of their frequency vectors."""

    def __init__(self, words: pa.Array):
        self._words = words
        self._spellings = EncodedWords(words)
        self._trie = Trie(
            self._spellings.frequency_vectors(), np.full(len(words), LETTER_GROUPS)
        )
        keys = self._half_keys(
            self._spellings, np.arange(len(words)), self._trie.leaves
        )
        self._halves = np.sort(keys)
        self._half_owners = np.argsort(keys) % max(len(words), 1)

    def _half_keys(
        self, encoded: EncodedWords, words: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Build a blocking key per word half. One half survives any edit, so anagram-heavy leaves need no full scan."""
        lengths = self._spellings.lengths[leaves]
        half_hashes = (
            encoded.end_hashes(words, lengths // 2, True),
            ~encoded.end_hashes(words, -(-lengths // 2), False),
        )
        return np.concatenate(
            [combine_hashes(leaves.astype(np.uint64), half) for half in half_hashes]
        )

    def near(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of query and lexicon words at edit distance 1. Each pair matches in one direction only."""
        encoded = EncodedWords(words)
        leaf_matches = self._trie.search(encoded.frequency_vectors())
        for batch in iter_bounded_slices(
            encoded.lengths[leaf_matches[0]], _LETTER_BATCH_SIZE
        ):
            query_ids, leaves, is_exact_leaf = (
                column[batch] for column in leaf_matches
            )
            keys = self._half_keys(encoded, query_ids, leaves).reshape(2, -1).T
            starts, stops = (
                np.searchsorted(self._halves, keys, side) for side in ("left", "right")
            )
            candidate_counts = (stops - starts).sum(axis=1)
            for chunk in iter_bounded_slices(
                candidate_counts * encoded.lengths[query_ids], _LETTER_BATCH_SIZE
            ):
                candidate_ids = self._half_owners[
                    concat_ranges(
                        starts[chunk].ravel(), (stops[chunk] - starts[chunk]).ravel()
                    )
                ]
                match_ids, candidate_ids = np.divmod(
                    np.unique(
                        (chunk.start + owners(candidate_counts[chunk])) << 32
                        | candidate_ids
                    ),
                    1 << 32,
                )
                pair_query_ids = query_ids[match_ids]
                is_ordered = pc.less(
                    words.take(pair_query_ids), self._words.take(candidate_ids)
                ).to_numpy(zero_copy_only=False)
                is_verified = _is_one_edit_apart(
                    encoded, pair_query_ids, self._spellings, candidate_ids
                ) & (is_ordered | ~is_exact_leaf[match_ids])
                yield pair_query_ids[is_verified], candidate_ids[is_verified]
