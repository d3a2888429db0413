"""Tests for n-gram scoring, checked against a reference model with exact counts."""

import math
from collections import Counter

import numpy as np
import pytest

from rentlens.llm import queries
from rentlens.llm.language_model import (
    ModelSettings,
    build_count_messages,
    fit_language_model,
)
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

END = b"\n"
TRAIN_DOCS = [(i, generate_text(i % 30, 200)) for i in range(40)] + [
    (40, None),
    (40, None),
    (None, "An an\tAN"),
]
DOCS_TO_SCORE = [
    (1, None),
    (2, ""),
    (3, generate_text(3, 200)),
    (4, "unseen ÉÉ an"),
    (5, generate_text(99, 90_000)),
]
DOCS_TO_SCORE += [(6, "an an"), (6, "an an"), (None, "an")]


def grams(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    tokens = [END, *(text or "").encode().lower().split(), END]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(min(order, i + 1))]
        for i in range(1, len(tokens))
    ]


def compute_exact_scores(settings: ModelSettings) -> list[list[float]]:
    counts = Counter(
        ngram
        for _, text in TRAIN_DOCS
        for ngrams in grams(text, settings.order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    scores = []
    for _, text in DOCS_TO_SCORE:
        totals = np.zeros(4)
        for unigram, *higher_order_ngrams in grams(text, settings.order):
            base_prob = prob = (counts[unigram] + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
            for ngram in higher_order_ngrams:
                count_weight = settings.max_share / (
                    counts[ngram[:-1]] + settings.half_trust
                )
                prob = (
                    count_weight * counts[ngram]
                    + (1 - count_weight * counts[ngram[:-1]]) * prob
                )
            totals += 1, counts[unigram] > 0, math.log10(base_prob), math.log10(prob)
        scores.append(totals)
    return scores


def test_scores_approximate_exact_model_with_single_or_multiple_broadcasts(spark):
    settings = ModelSettings(order=3)
    model = fit_language_model(
        with_conflicting_columns(documents(spark, TRAIN_DOCS)),
        settings,
        block_bytes=4000,
    )
    docs = with_conflicting_columns(documents(spark, DOCS_TO_SCORE), "block")
    expected = np.array(compute_exact_scores(settings))
    single_broadcast, multi_broadcast = (
        model.score(docs, limit).toPandas().sort_values("doc_id").to_numpy()[:, 1:]
        for limit in (1 << 30, 0)
    )
    np.testing.assert_allclose(single_broadcast[:, :3], expected[:, :3], rtol=1e-9)
    np.testing.assert_allclose(single_broadcast[:, 3], expected[:, 3], rtol=0.06)
    np.testing.assert_allclose(multi_broadcast, single_broadcast, rtol=1e-12)


def test_direct_and_relayed_shuffles_build_same_filter(spark):
    direct, relayed = (
        fit_language_model(documents(spark, TRAIN_DOCS), block_bytes=2000, fan_out=n)
        for n in (1000, 3)
    )
    assert direct.segment_count > 9 and to_sorted_tuples(
        direct.segments
    ) == to_sorted_tuples(relayed.segments)


def test_shuffle_row_counts_scale_linearly_with_corpus_size(spark):
    for num_blocks in (8, 32, 128):
        texts_df = documents(
            spark, {i: generate_text(i, 500) for i in range(num_blocks)}
        ).select("text")
        assert (
            max(
                stage_df.count()
                for stage_df in build_count_messages(
                    texts_df, 1, num_blocks, 4000, fan_out=8
                )
            )
            <= 8 * num_blocks
        )


def test_context_improves_held_out_scores(spark, tables):
    scores = queries.language_model_scores(spark, tables).toPandas()
    train = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert (scores.train_tokens == train.n_tokens.sum()).all() and train.n_known.equals(
        train.n_tokens
    )
    assert held_out.base_score.sum() < held_out.score.sum() < 0


@pytest.mark.parametrize("limit", [1 << 30, -1])
def test_model_fit_on_empty_input_has_no_known_tokens(spark, limit):
    model = fit_language_model(documents(spark, []))
    assert [
        tuple(row) for row in model.score(documents(spark, {1: "a b"}), limit).collect()
    ] == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(documents(spark, []), limit).collect() == []
