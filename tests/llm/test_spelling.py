"""Tests for spelling variant detection, checked against an all-pairs comparison. All words are synthetic test data."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.llm.frequency_trie import LETTER_GROUPS, Lexicon, EncodedWords, Trie
from rentlens.llm.spelling import group_variants, extract_words, find_one_edit_pairs
from rentlens.operators.lookups import create_local_table
from tests.llm.corpus import documents, to_sorted_tuples, with_conflicting_columns


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_near_pairs(words) -> list[tuple[str, str]]:
    return [pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)]


def expected_groups(counts: dict[str, int], ratio: float) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return to_sorted_tuples(
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    )


# The letters a, q and á map to the same letter group.
@settings(deadline=None, max_examples=100, derandomize=True)
@given(st.sets(st.text("abqáz😀", max_size=5), min_size=1, max_size=60))
def test_lexicon_finds_each_one_edit_pair_once(words):
    word_list = list(words)
    index_pairs = [
        pair
        for batch in Lexicon(pa.array(word_list)).near(pa.array(word_list))
        for pair in zip(*batch, strict=True)
    ]
    assert sorted(
        tuple(sorted((word_list[a], word_list[b]))) for a, b in index_pairs
    ) == all_near_pairs(words)


def test_trie_search_returns_exactly_the_leaves_within_edit_budget():
    rng = random.Random(1)
    words = pa.array(
        ["".join(rng.choices("abcdefg", k=rng.randint(3, 6))) for _ in range(400)]
    )
    vectors = np.unique(EncodedWords(words).frequency_vectors(), axis=0)
    query_indices, leaf_indices, is_exact_match = Trie(
        vectors, np.full(len(vectors), LETTER_GROUPS)
    ).search(vectors)
    deltas = vectors[None] - vectors[:, None]
    within_budget = np.triu(
        (deltas.clip(min=0).sum(axis=2) <= 1) & (deltas.clip(max=0).sum(axis=2) >= -1)
    )
    assert sorted(zip(query_indices, leaf_indices, strict=True)) == list(
        map(tuple, np.argwhere(within_budget))
    )
    assert (is_exact_match == (query_indices == leaf_indices)).all()


@pytest.mark.parametrize("block_words", [100, 10_000])
def test_pairs_are_independent_of_trie_partitioning_with_skewed_leaf(
    spark, block_words
):
    rng = random.Random(2)
    anagrams = {
        "".join(letters)
        for word in ("abcdef", "qbcdef")
        for letters in permutations(word)
    }
    words = set(rng.sample(sorted(anagrams), 700)) | {
        "".join(rng.choices("abcdef", k=5)) for _ in range(500)
    }
    pairs_df = find_one_edit_pairs(
        create_local_table(spark, [(word, 1) for word in words], "word string, n int"),
        block_words,
    )
    assert sorted(
        tuple(sorted(pair)) for pair in pairs_df.select("word", "other").collect()
    ) == all_near_pairs(words)


def test_forms_and_roots_match_brute_force_with_ties_and_long_chains(spark):
    rng = random.Random(3)
    counts = {
        "".join(rng.choices("abé", k=rng.randint(3, 6))): rng.choice((2, 2, 4, 9, 40))
        for _ in range(300)
    }
    counts |= {"x" * (3 + step): 2 << step for step in range(10)}
    occurrences = [*Counter(counts).elements(), "once", "ab", "ab", None, None]
    groups_df = group_variants(
        create_local_table(spark, zip(occurrences), "word string"),
        3,
        2,
        ratio=2,
        block_words=40,
    )
    assert to_sorted_tuples(groups_df) == expected_groups(counts, 2)
    assert groups_df.filter("word = 'xxx'").first().root == "x" * 12


def test_groups_variants_in_edge_case_documents(spark):
    long_word = "ab" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (None, "GARDEN " * 25),
        *[(3, "gardén,gardens2ÉCOLES short")] * 5,
    ]
    rows.append((4, f"{long_word} " * 25 + f"{long_word}c " * 5))
    docs = with_conflicting_columns(documents(spark, rows), "word", "n", "form")
    assert to_sorted_tuples(group_variants(extract_words(docs))) == to_sorted_tuples(
        [
            ("garden", None, "garden", 25, 2, None),
            ("gardens", "garden", "garden", 5, 1, 25),
            ("gardén", "garden", "garden", 5, 1, 25),
            ("Écoles", None, "Écoles", 5, 0, None),
            (long_word, None, long_word, 25, 1, None),
            (f"{long_word}c", long_word, long_word, 5, 1, 25),
        ]
    )
    assert group_variants(extract_words(documents(spark, []))).collect() == []
