"""Tests that each corpus pipeline stage drops exactly the expected documents."""

import pytest

import corpus_pipeline
from rentlens.llm.frames import materialise
from rentlens.sources.tables import read_input_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def test_each_stage_drops_expected_documents(spark, tables):
    benchmark_text = read_input_table(spark, tables, "benchmark").first().text
    long_text = generate_text(1, 20_000)
    # The abusive text is synthetic test data.
    abusive_text = "idiot moron loser scum clown trash stupid"
    rows = [
        (1, long_text),
        (2, abusive_text),
        (3, "a b"),
        (4, "ab"),
        (5, long_text + " more"),
        (6, f"{generate_text(2, 30)} {benchmark_text}"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*rows, (3, "a b"), (7, None), (8, ""), (None, generate_text(3, 30))]
        )
    )
    input_columns = docs.columns
    remaining_ids = {*range(1, 9), None}
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialise(stage(spark, docs, tables), name)
        dropped_by_stage[name] = remaining_ids - {
            row.doc_id for row in docs.select("doc_id").collect()
        }
        remaining_ids -= dropped_by_stage[name]
    assert list(dropped_by_stage.values()) == [{2}, {4, 8}, {5}, {6}, set()]
    assert docs.filter("start = 0").count() == len(remaining_ids)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, tables, name, stage):
    assert stage(spark, documents(spark, []), tables).collect() == []
