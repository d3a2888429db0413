"""Tests for SimHash grouping, checked against brute-force fingerprints and connected components."""

import random
from itertools import combinations

import xxhash

from rentlens.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from rentlens.operators.lookups import create_local_table
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_groups(fingerprints: dict[int, int]) -> list[tuple]:
    components = {node: {node} for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3 and components[
            a
        ] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[a], components[a])
    return to_sorted_tuples(
        (node, to_signed_int64(value), min(components[node]))
        for node, value in fingerprints.items()
    )


def test_edge_case_text_groups_match_brute_force(spark):
    long_text = generate_text(1, 6000)
    texts = [None, "", " \t", "One", "one\ntwo", "ONE two", "É b c", "é b c", "a b c d"]
    texts += [long_text, long_text + " more", "x " * 900]
    expected = expected_groups({i: fingerprint(text) for i, text in enumerate(texts)})
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "component")
    assert (
        to_sorted_tuples(find_near_duplicate_groups(docs)) == expected
        and (10, to_signed_int64(fingerprint(texts[10])), 9) in expected
    )


def test_clusters_match_brute_force_with_transitive_chain_and_skewed_bucket(spark):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64)]
    for _ in range(12):
        fingerprints.append(
            fingerprints[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        )
    fingerprints += [rng.getrandbits(20) for _ in range(300)] + [fingerprints[0]] * 150
    fingerprint_by_id = dict(
        zip(rng.sample(range(-500, 500), len(fingerprints)), fingerprints, strict=True)
    )
    df = create_local_table(
        spark,
        [(node, to_signed_int64(value)) for node, value in fingerprint_by_id.items()],
        "id long, fingerprint long",
    )
    clustered_df = cluster_fingerprints(df, tile_size=40).select(
        "id", "fingerprint", "component"
    )
    assert to_sorted_tuples(clustered_df) == expected_groups(fingerprint_by_id)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (3, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (2, text_b),
        (None, text_c),
        (9, None),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    expected_df = documents(spark, [(2, text_a), (2, text_b), (None, text_c), (8, "")])
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        with_conflicting_columns(expected_df)
    )
