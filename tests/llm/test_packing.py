"""Tests for sequence packing, checked by an exact round trip back to each document's token ids."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from rentlens.llm import queries
from rentlens.llm.packing import assemble_sequences, pack_documents
from rentlens.sources.tables import read_input_table
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def encode_texts(texts) -> list[bytes]:
    encodings = Tokenizer.from_file(TOKENIZER_PATH).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def test_chunks_cover_documents_and_sequences_without_gaps_or_overlaps(spark, tables):
    docs = read_input_table(spark, tables, "documents").toPandas()
    token_bytes_by_doc = dict(zip(docs.doc_id, encode_texts(docs.text), strict=True))
    chunks = queries.packing_plan(spark, tables).toPandas()
    for chunk in chunks.itertuples():
        assert (
            zlib.crc32(
                token_bytes_by_doc[chunk.doc_id][
                    4 * chunk.start : 4 * (chunk.start + chunk.length)
                ]
            )
            == chunk.ids_crc32
        )
    assert chunks.groupby("doc_id").doc_tokens.max().to_dict() == {
        doc_id: len(token_bytes) // 4
        for doc_id, token_bytes in token_bytes_by_doc.items()
    }
    for group_col, offset_col, size_col in (
        ("doc_id", "start", "doc_tokens"),
        ("sequence_id", "offset", "window"),
    ):
        ordered = chunks.sort_values([group_col, offset_col])
        assert (
            ordered.groupby(group_col).length.cumsum() - ordered.length
            == ordered[offset_col]
        ).all()
        assert (
            ordered.groupby(group_col).length.transform("sum") == ordered[size_col]
        ).all()
    assert (
        {512, 1024, 2048, 4096} <= set(chunks.window) <= {1 << bit for bit in range(13)}
    )
    assert chunks.groupby(["step_id", "rank"]).length.sum().max() == 4096


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "No id."),
        (4, generate_text(1, 20_000)),
        (5, generate_text(2, 70)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "start").coalesce(2)
    chunks_df = pack_documents(
        docs, TOKENIZER_PATH, 2, tiers=(8, 64), ranks=2, pool_bytes=300
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(chunks_df).collect()
    }
    actual = [
        (
            chunk.doc_id,
            chunk.start + i,
            sequences[chunk.sequence_id][4 * (chunk.offset + i) :][:4],
        )
        for chunk in chunks_df.collect()
        for i in range(chunk.length)
    ]
    encoded_rows = zip(rows, encode_texts(text for _, text in rows), strict=True)
    expected = [
        (doc_id, i // 4, token_bytes[i : i + 4])
        for (doc_id, _), token_bytes in encoded_rows
        for i in range(0, len(token_bytes), 4)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_only_final_steps_of_task_leave_ranks_idle(spark):
    docs = documents(
        spark, {i: generate_text(i, 5 + i % 90) for i in range(600)}
    ).coalesce(1)
    chunks = pack_documents(
        docs, TOKENIZER_PATH, 2, tiers=(32, 128), ranks=4, pool_bytes=8000
    ).toPandas()
    is_full = chunks.groupby("step_id").length.sum() == 4 * 128
    assert len(is_full) > 100 and is_full[:-7].all()
