"""Tests for suffix-array deduplication, checked against a brute-force index of all byte windows."""

from itertools import groupby

import pytest

from rentlens.llm.exchange import FAN_OUT
from rentlens.llm.repeats import remove_repeats
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


def find_repeats_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    ranked_docs = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window, expected = {}, []
    for rank, data in sorted(ranked_docs, reverse=True):
        min_rank_by_window |= {
            data[i : i + width]: rank for i in range(len(data) - width + 1)
        }
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs, strict=True):
        removed_mask = [False] * len(data)
        for i in range(len(data) - width + 1):
            if min_rank_by_window[data[i : i + width]] < rank:
                removed_mask[i : i + width] = [True] * width
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        expected.append(
            (
                doc_id,
                sum(is_removed for is_removed, _ in groupby(removed_mask)),
                kept_bytes,
            )
        )
    return to_sorted_tuples(expected)


def build_edge_case_corpus() -> list[tuple]:
    passage = generate_text(1, 60)
    long_text = generate_text(2, 4000)
    rows = [
        (-5, f"{generate_text(3, 20)} {passage}"),
        (1, f"{passage}é{generate_text(4, 9)}"),
        (2, f"{passage}è{passage}"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, "x" * 49),
        (6, "x" * 49),
        (7, "y" * 50),
        (8, "y" * 50),
        (9, "\0" * 3000),
    ]
    rows += [
        (10, "ab" + "\0" * 70),
        (11, long_text),
        (12, long_text[100:9000].replace("anan", "ana")),
        (13, generate_text(5, 30) * 3),
    ]
    rows += [
        (14, generate_text(6, 30)),
        (14, generate_text(6, 30)),
        (14, generate_text(6, 40)),
        (None, generate_text(6, 50)),
        (None, generate_text(7, 20)),
    ]
    rows += [
        (15, generate_text(8, 20)[:30]),
        (16, generate_text(8, 20)[30:60]),
        (17, generate_text(8, 20)),
    ]
    return rows + [
        (100 + i, f"{generate_text(100 + i, 5)} {passage[:80]}{i}") for i in range(40)
    ]


@pytest.mark.parametrize(
    ("width", "block_bytes", "fan_out"),
    [(50, 1500, FAN_OUT), (11, 1 << 20, FAN_OUT), (50, 3000, 4)],
    ids=["small blocks", "short repeats", "through relays"],
)
def test_removed_bytes_match_brute_force(spark, width, block_bytes, fan_out):
    docs = with_conflicting_columns(
        documents(spark, build_edge_case_corpus()), "removed"
    )
    deduplicated_df = remove_repeats(docs, width, block_bytes, fan_out)
    assert deduplicated_df.columns == [*docs.columns, "kept_bytes"]
    assert to_sorted_tuples(
        deduplicated_df.selectExpr("doc_id", "size(removed)", "kept_bytes")
    ) == find_repeats_brute_force(build_edge_case_corpus(), width)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
