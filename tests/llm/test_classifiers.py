"""Tests for the toxicity and quality classifiers, based on their accuracy on held-out data."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from rentlens.llm import queries
from rentlens.llm.frames import held_out
from rentlens.llm.quality import fit_quality_model, text_statistics
from rentlens.llm.toxicity import fit_toxicity
from rentlens.operators.lookups import create_local_table
from rentlens.sources.tables import read_input_table
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark, large_tables):
    return read_input_table(spark, large_tables, "documents"), read_input_table(
        spark, large_tables, "labels"
    )


@pytest.fixture(scope="module")
def toxicity(labelled):
    docs, labels = labelled
    return fit_toxicity(docs, labels.where(~held_out(5)))


def test_toxicity_model_rejects_toxic_and_keeps_clean_held_out_documents(
    labelled, toxicity
):
    docs, labels = labelled
    rows = (
        toxicity.score(docs.join(labels.where(held_out(5)), "doc_id"))
        .drop("text")
        .toPandas()
    )
    assert (
        rows[rows.toxic == 1].rejected.mean() > 0.85
        and rows[rows.toxic == 0].rejected.mean() < 0.005
    )
    assert len(toxicity.thresholds) == 2 and (np.diff(toxicity.thresholds) > 0).all()


def test_severity_increases_with_toxicity_and_edge_cases_are_graded(spark, toxicity):
    # The insults are synthetic test data.
    rows = [(1, None), (2, ""), (None, "the"), (3, "the " * 200_000 + "idiot")]
    rows += [(4, "Idiot, scum, moron, loser, clown")] * 2
    docs = with_conflicting_columns(documents(spark, rows), "rejected")
    scored = toxicity.score(docs).drop("text").toPandas()
    assert scored.rejected.tolist() == [False] * 3 + [
        True
    ] * 3 and scored.grade.tolist() == [0, 0, 0, 1, 2, 2]
    assert (
        scored.expected_severity.is_monotonic_increasing
        and scored.expected_severity.between(0, 2).all()
    )
    assert to_sorted_tuples(toxicity.drop_rejected(docs)) == to_sorted_tuples(
        docs.where("doc_id < 3 OR doc_id IS NULL")
    )


def test_learns_explicit_severity_grades(spark):
    terms_by_grade = ["", "blarg", "blarg snorf", "blarg snorf zubble"]
    docs = documents(
        spark,
        {
            i: f"{generate_text(i, 20)} {terms_by_grade[i % 4 * (i < 160)]}"
            for i in range(400)
        },
    )
    grades = [(i, i % 4 * (i < 160)) for i in range(4, 400)]
    labels = create_local_table(spark, [*grades, (0, None)], "doc_id long, toxic int")
    assert fit_toxicity(docs, labels).score(
        docs.where("doc_id < 4")
    ).toPandas().grade.tolist() == [0, 1, 2, 3]


def test_learns_rare_stem_from_inflections_but_not_rare_repeated_word(spark):
    # The insults are synthetic test data.
    toxic_texts = {
        i: f"{generate_text(i, 20)} blargs blarged blarging blargish {'snorf ' * 50}"
        for i in range(2)
    }
    docs = documents(spark, {i: generate_text(i, 20) for i in range(20)} | toxic_texts)
    labels = create_local_table(
        spark, [(i, int(i in toxic_texts)) for i in range(20)], "doc_id long, toxic int"
    )
    scored = fit_toxicity(docs, labels).score(
        documents(spark, {1: "blargest blargy blargful", 2: "snorf " * 50})
    )
    assert [row.rejected for row in scored.orderBy("doc_id").collect()] == [True, False]


def _fit_toxicity_model(spark, toxic_texts: list[str], clean_texts: list[str]):
    label_rows = [
        (i, int(i < len(toxic_texts)))
        for i in range(len(toxic_texts) + len(clean_texts))
    ]
    texts = {
        i: f"{generate_text(i, 2)} {text} {i}"
        for i, text in enumerate(toxic_texts + clean_texts)
    }
    return fit_toxicity(
        documents(spark, texts),
        create_local_table(spark, label_rows, "doc_id long, toxic int"),
    )


def test_learns_large_toxic_vocabulary(spark):
    # The insults are synthetic test data.
    insults = ["".join(letters) * 3 for letters in product("cpstvwxz123", repeat=3)]
    model = _fit_toxicity_model(
        spark, insults * 5, [generate_text(i, 400) for i in range(2000)] + [""] * 8000
    )
    scored = model.score(
        documents(spark, enumerate([*insults, generate_text(10**6, 500)]))
    ).toPandas()
    assert scored.rejected.tolist() == [True] * 1331 + [False]


def test_bigrams_override_unigram_toxicity_in_both_directions(spark):
    # The insults are synthetic test data.
    model = _fit_toxicity_model(
        spark,
        ["clown"] * 300 + ["get lost"] * 60,
        ["circus clown"] * 20 + ["get it", "lost it"] * 2000,
    )
    texts = ["you clown", "a circus clown", "oh get lost", "lost keys get found"]
    assert model.score(
        documents(spark, enumerate(texts))
    ).toPandas().rejected.tolist() == [True, False, True, False]
    assert model.weights.min() < -1


def test_toxicity_grades_query_matches_labels(spark, tables):
    grades = queries.toxicity_grades(spark, tables).toPandas()
    rows = grades.merge(read_input_table(spark, tables, "labels").toPandas())
    assert len(grades) == read_input_table(spark, tables, "documents").count()
    assert (rows.rejected == rows.toxic).mean() > 0.95 and grades.rejected.eq(
        grades.grade > 0
    ).all()


def test_quality_model_is_accurate_on_held_out_documents(spark, large_tables, labelled):
    rows = (
        queries.quality_scores(spark, large_tables)
        .join(labelled[1], "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert ((rows.predicted == rows.quality).groupby(rows.quality).mean() > 0.95).all()
    assert rows.score.between(0, 1).all() and rows.predicted.eq(rows.score >= 0.3).all()


def test_quality_model_scores_edge_cases(spark, labelled):
    rows = [
        (1, None),
        (2, ""),
        (None, "buy now " * 100_000),
        (4, generate_text(1, 80)),
        (4, generate_text(1, 80)),
    ]
    scored = fit_quality_model(*labelled, max_examples=1000).score(
        with_conflicting_columns(documents(spark, rows))
    )
    null, empty, spam, original, duplicate = (
        row.score for row in scored.select("score").collect()
    )
    assert 0 <= null == empty <= 1 and 0 <= spam < 0.5 and original == duplicate


def test_text_statistics_match_expected_values():
    stats = text_statistics(pa.array(["Buy now\n\nbuy now\n12 #", None, "", "Fine."]))
    assert (
        stats["repeated_line_share"][0] == pytest.approx(1 / 3)
        and stats["repeated_2gram_share"][0] == 1 / 5
    )
    assert (
        stats["top_1gram_share"][0] == pytest.approx(1 / 3)
        and stats["digit_share"][0] == 2 / 21
    )
    assert stats["line_words"].tolist() == [2, 0, 0, 1] and stats[
        "finished_line_share"
    ].tolist() == [0, 0, 0, 1]
    assert not any(values[1] or values[2] for values in stats.values())


def test_models_without_labels_reject_nothing_and_score_neutral_quality(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, generate_text(1, 100_000)),
        (4, "b"),
        (4, "b"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = create_local_table(
        spark, [(1, None, None)], "doc_id long, quality int, toxic int"
    )
    assert fit_toxicity(docs, labels).drop_rejected(docs).count() == len(rows)
    assert fit_toxicity(docs.limit(0), labels).drop_rejected(docs).count() == len(rows)
    quality_model = fit_quality_model(docs, labels)
    assert [row.score for row in quality_model.score(docs).collect()] == [0.5] * len(
        rows
    )
    assert quality_model.score(docs.limit(0)).collect() == []
