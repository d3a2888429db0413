"""Tests for benchmark decontamination."""

import numpy as np
import pyarrow as pa
import pytest

from rentlens.llm import decontamination, queries, queries_sql
from rentlens.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from rentlens.llm.words import LOWER_ALPHANUMERIC_SPLIT_TABLE, Words
from rentlens.operators.lookups import create_local_table
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

BENCHMARK_ITEMS = [
    (2, "one two three four"),
    *[(10, "Three, FOUR five")] * 2,
    (3, "Émile"),
    (4, "?"),
    (5, None),
]
DOCS = [
    (1, "é: ONE two-three four five!"),
    (2, "one two"),
    (3, "three four"),
    (4, "émile and Émile Émile"),
    (4, "émile and Émile Émile"),
    (5, None),
    (6, ""),
    (None, "nameless item"),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_local_table(
        spark, [*BENCHMARK_ITEMS, (None, "nameless item")], "item_id long, text string"
    )


def test_benchmark_overlap_matches_reference_sql(spark, tables, duck):
    assert_matches_sql(
        queries.benchmark_overlap(spark, tables),
        duck,
        queries_sql.BENCHMARK_OVERLAP_SQL,
    )


@pytest.mark.parametrize("limit", [1 << 20, 150], ids=["one pass", "several passes"])
def test_find_contamination_handles_edge_cases(spark, benchmark, limit):
    docs = with_conflicting_columns(
        documents(spark, [*DOCS, (7, generate_text(1, 200_000) + " two three four")]),
        "n_words",
    )
    result_df = find_contamination(docs, benchmark, 3, limit).select(
        "doc_id", "n_words", "hit_words", "item_ids"
    )
    assert to_sorted_tuples(
        (*row[:2], [tuple(span) for span in row.hit_words], row.item_ids)
        for row in result_df.collect()
    ) == [
        (1, 6, [(1, 6)], ["10", "2"]),
        (2, 2, [], []),
        (3, 2, [], []),
        *[(4, 4, [(2, 4)], ["3"])] * 2,
        (5, 0, [], []),
        (6, 0, [], []),
        (7, 200_003, [(200_000, 200_003)], ["2"]),
        (None, 2, [(0, 2)], []),
    ]


def test_hash_collision_is_not_a_match():
    texts = pa.array(["innocent"])
    colliding_hashes = (
        Words.of(texts, LOWER_ALPHANUMERIC_SPLIT_TABLE).hashes().view(np.int64)
    )
    ngrams = pa.table(
        {
            "hash": colliding_hashes,
            "width": [1],
            "gram": [b"guilty"],
            "item_ids": [["1"]],
        }
    )
    assert decontamination._GramSet.of(ngrams).scan(texts)[-1].to_pylist() == [[]]


def test_removes_contaminated_spans_or_documents(spark, benchmark):
    docs = with_conflicting_columns(
        documents(spark, [DOCS[0], DOCS[1], DOCS[5]]), "hit_words"
    )
    cleaned_df = remove_contaminated_spans(docs, benchmark, 3)
    assert cleaned_df.columns == docs.columns and to_sorted_tuples(
        cleaned_df.select("doc_id", "text")
    ) == [(1, "é: !"), DOCS[1], DOCS[5]]
    assert to_sorted_tuples(drop_contaminated(docs, benchmark, 3)) == to_sorted_tuples(
        docs.filter("doc_id > 1")
    )


def test_empty_benchmark_keeps_all_documents(spark, benchmark):
    assert drop_contaminated(documents(spark, DOCS), benchmark.limit(0)).count() == len(
        DOCS
    )
