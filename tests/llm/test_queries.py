"""Tests comparing every column of the deduplication and decontamination queries with pure-Python references."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from rentlens.llm import queries
from rentlens.operators.lookups import create_local_table
from tests.llm.corpus import documents, to_sorted_tuples, generate_text
from tests.llm.test_repeats import find_repeats_brute_force
from tests.llm.test_simhash import expected_groups, fingerprint

BENCHMARK_ITEMS = [
    (9, generate_text(1, 14)),
    (10, generate_text(1, 30)),
    (11, "Émile, two"),
    (12, None),
]
TEXTS = [
    None,
    "",
    " \n",
    "a b",
    "ab",
    "A\tB ",
    generate_text(1, 900),
    f"{generate_text(1, 900)} more",
    f"{generate_text(2, 9)} Émile TWO!",
]
ROWS = list(enumerate([*TEXTS, *TEXTS[3:7]]))


def exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    for normalized_text, members in groups.items():
        for _, doc_id in members:
            yield doc_id, min(members)[1], len(members), doc_id == min(members)[
                1
            ], sha256(normalized_text).hexdigest()


def benchmark_overlap(rows):
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    items = [
        (str(item_id), tokenize(text))
        for item_id, text in BENCHMARK_ITEMS
        if tokenize(text)
    ]
    ngrams = [
        (item_id, tokens[i : i + 10])
        for item_id, tokens in items
        for i in range(max(1, len(tokens) - 9))
    ]
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matches = [
            (item_id, i, len(ngram))
            for item_id, ngram in ngrams
            for i in range(len(tokens))
            if tokens[i : i + len(ngram)] == ngram
        ]
        matched_positions = {
            i + offset for _, i, size in matches for offset in range(size)
        }
        item_ids = sorted({match[0] for match in matches})
        yield doc_id, len(tokens), len(matched_positions), len(item_ids), sha256(
            ",".join(item_ids).encode()
        ).hexdigest(), bool(matched_positions)


def simhash_groups(rows):
    for doc_id, value, component in expected_groups(
        {doc_id: fingerprint(text) for doc_id, text in rows}
    ):
        yield doc_id, f"{value % 2**64:016x}", component


def repeated_passages(rows):
    for doc_id, span_count, kept_bytes in find_repeats_brute_force(rows, 50):
        size = len((dict(rows)[doc_id] or "").encode())
        yield doc_id, size, size - len(kept_bytes), span_count, sha256(
            kept_bytes
        ).hexdigest()


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
@pytest.mark.parametrize(
    "plainly", [exact_duplicates, benchmark_overlap, simhash_groups, repeated_passages]
)
def test_query_matches_python_reference(spark, tmp_path, plainly, rows):
    documents(spark, rows).coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_table(spark, BENCHMARK_ITEMS, "item_id long, text string").coalesce(
        1
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert to_sorted_tuples(
        getattr(queries, plainly.__name__)(spark, str(tmp_path))
    ) == to_sorted_tuples(plainly(rows))
