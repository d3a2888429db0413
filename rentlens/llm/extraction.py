"""Extract the main text of web pages as a maximum-scoring subsequence, following Pasternack and Roth (2009).

Words have positive scores and tags have negative scores. The magnitude depends on the block type and is learned
from labelled pages: Spark counts the words and tags inside and outside the content per block type, and two small
logistic models are fitted to those counts. A linear scan then finds the contiguous blocks with the highest total.
"""

import math
from bisect import bisect
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from rentlens.llm.html_blocks import Block, ContentHint, Element, find_container
from rentlens.llm.ordinal import sigmoid
from rentlens.llm.page_cues import parse_page
from rentlens.llm.words import with_text_columns
from rentlens.sources.tables import read_json_document, write_json_document

MAX_LABELLED_PAGES = 10_000
# One tag that is certainly outside the content offsets this many words that are certainly inside it.
TAG_COST = 3.25

# Block features, with each value's prior contribution to the log-odds that the block is content.
_PRIOR_WEIGHTS = {
    "standing": {
        "marked": 6,
        "core": 3,
        "named": 1,
        "fringe": -4,
        "beside": -6,
        "inset": -8,
        "furniture": -8,
    },
    "element": {"paragraph": 0.5, "heading": 1.5, "item": 0, "other": 0},
    "links": {"few": 0, "half": -1.5, "nearly all": -5},
    "length": {"label": -0.5, "line": 0, "passage": 0.5},
    "ending": {"open": -0.5, "sentence": 0.5},
}
_FEATURES = [[name, *values] for name, values in _PRIOR_WEIGHTS.items()]
_FEATURE_SHAPE = tuple(map(len, _PRIOR_WEIGHTS.values()))
_MARKED, _CORE, _NAMED, _FRINGE, _BESIDE, _INSET, _FURNITURE = range(_FEATURE_SHAPE[0])
_ELEMENT_TYPE_INDEX = {
    name: i
    for i, names in enumerate(("p pre blockquote", "h1 h2 h3 h4 h5 h6", "li dd dt"))
    for name in names.split()
}
_LINK_SHARES, _LENGTHS = (0.4, 0.8), (5, 20)
# L2 regularisation towards the prior, relative to the mean loss. Keeps weights sensible for layouts unseen in training.
_PRIOR_STRENGTH = 0.003
_NEWTON_STEPS = 50


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the maximum-sum slice, empty if no score is positive. Ties go to the earliest end, then the shortest."""
    best = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for i, score in enumerate(scores):
        if total <= 0:
            start, total = i, 0.0
        total += score
        if total > best_total:
            best, best_total = slice(start, i + 1), total
    return best


def _find_top_candidate(
    blocks: list[Block], votes: Iterable[tuple[int, Hashable, float]]
) -> Hashable:
    """Return the candidate with the highest weighted count of non-link words. A headline triples its score."""
    word_counts, with_headline = Counter(), set()
    for i, candidate, weight in votes:
        word_counts[candidate] += weight * (blocks[i].words - blocks[i].linked_words)
        # A site title is followed by navigation links, whereas a headline is followed by prose.
        if (
            weight == 1
            and blocks[i].element.name == "h1"
            and not any(x.linked_words for x in blocks[i : i + 2])
        ):
            with_headline.add(candidate)
    return max(
        word_counts,
        key=lambda candidate: word_counts[candidate]
        * (3 if candidate in with_headline else 1),
        default=None,
    )


def _find_core_blocks(blocks: list[Block], eligible: list[int]) -> range:
    """Return the block range of the element with the most prose in its own paragraphs. Subsections count half."""

    @cache
    def find_outer_container(section: Element) -> Element:
        return find_container(
            section, len(blocks), (section.stop or len(blocks)) - section.first
        )

    direct_votes = [
        (i, find_container(blocks[i].element, len(blocks), 1), 1) for i in eligible
    ]
    container = _find_top_candidate(
        blocks,
        direct_votes
        + [
            (i, find_outer_container(section), 0.5)
            for i, section, _ in direct_votes
            if find_outer_container(section).parent
        ],
    )
    return (
        range(container.first, container.stop or len(blocks)) if container else range(0)
    )


def _classify_block_regions(
    blocks: list[Block], hints: list[ContentHint]
) -> Iterator[int]:
    """Yield each block's region relative to the page's strongest content hint. Only one article counts as primary."""
    best_hint = max([*hints, ContentHint.NONE])
    eligible = [i for i, hint in enumerate(hints) if hint == best_hint]
    if best_hint == ContentHint.ARTICLE:
        primary_article = _find_top_candidate(
            blocks, ((i, blocks[i].element.article, 1) for i in eligible)
        )
        core_indices = {
            i for i in eligible if blocks[i].element.article == primary_article
        }
    else:
        core_indices = _find_core_blocks(blocks, eligible)
    for i, (block, hint) in enumerate(zip(blocks, hints, strict=True)):
        if hint < ContentHint.NONE:
            yield _INSET if block.element.inset or i in core_indices else _FURNITURE
        elif i in core_indices:
            yield _MARKED if hint >= ContentHint.MAIN else _CORE
        elif (
            block.element.name == "h1"
            or ContentHint.NONE < hint == best_hint < ContentHint.ARTICLE
        ):
            yield _NAMED
        else:
            yield _FRINGE if best_hint == ContentHint.NONE else _BESIDE


def _encode_block_features(blocks: list[Block], with_cues: bool = True) -> np.ndarray:
    """Encode each block's feature combination as a single integer, its block type."""
    regions = _classify_block_regions(
        blocks,
        [block.element.cue if with_cues else ContentHint.NONE for block in blocks],
    )
    features = [
        (
            region,
            _ELEMENT_TYPE_INDEX.get(block.element.name, _FEATURE_SHAPE[1] - 1),
            bisect(_LINK_SHARES, block.linked_words / block.words),
            bisect(_LENGTHS, block.words),
            block.text[-1] in '.!?…。！？”"',
        )
        for block, region in zip(blocks, regions, strict=True)
    ]
    return np.ravel_multi_index(
        np.array(features, int).reshape(-1, len(_FEATURE_SHAPE)).T, _FEATURE_SHAPE
    )


@dataclass(frozen=True)
class Extractor:
    """Main-text extraction model with a positive word score and a negative tag score per block type."""

    word_scores: np.ndarray
    tag_scores: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scores so that later crawls can be extracted consistently."""
        scores = {"words": self.word_scores.tolist(), "tags": self.tag_scores.tolist()}
        write_json_document(spark, path, {"features": _FEATURES, **scores})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Extractor":
        """Load the extractor most recently saved at `path`."""
        saved = read_json_document(spark, path)
        if saved["features"] != _FEATURES:
            raise ValueError(
                f"The scores at {path} belong to other kinds of block; fit them again."
            )
        return cls(np.array(saved["words"]), np.array(saved["tags"]))

    def main_text(self, html: str | None) -> str:
        """Return the highest-scoring span of blocks, one per line, excluding embedded ads and other boilerplate."""
        blocks = parse_page(html or "")
        block_types = _encode_block_features(blocks)
        word_counts = [block.words for block in blocks]
        tag_counts = [block.tags for block in blocks]
        best_span = find_max_subarray(
            (
                self.word_scores[block_types] * word_counts
                + self.tag_scores[block_types] * tag_counts
            ).tolist()
        )
        return "\n".join(
            block.text
            for block in blocks[best_span]
            if block.element.cue >= ContentHint.NONE
        )

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add or replace the `text` column with the main text of each page's full `html`, without a shuffle.

        Null, empty and boilerplate-only pages produce an empty string. Pages of any length are parsed in full,
        even if their markup is truncated. Rows are processed independently, so duplicates are preserved and an
        empty input gives an empty output. If several spans have the same score, the first is used.
        """

        def extract_batch(htmls: pa.Array) -> list[pa.Array]:
            return [pa.array(map(self.main_text, htmls.to_pylist()), pa.string())]

        return with_text_columns(pages_df, extract_batch, "text string", source="html")


def _sample_pages(pages_df: DataFrame, max_pages: int) -> DataFrame:
    """Return one row for each of the `max_pages` distinct pages with the lowest hashes, shuffling only those pages."""
    hashed_df = pages_df.filter(col("html").isNotNull()).withColumn(
        "ticket", xxhash64("html")
    )
    [max_hash] = (
        hashed_df.select("ticket")
        .distinct()
        .orderBy("ticket")
        .limit(max_pages)
        .agg(F.max("ticket"))
        .first()
    )
    grouped = hashed_df.filter(col("ticket") <= lit(max_hash)).groupBy("ticket")
    return grouped.agg(F.max(struct(*pages_df.columns)).alias("page")).select("page.*")


def build_weak_labels(
    pages_df: DataFrame, max_pages: int = MAX_LABELLED_PAGES
) -> DataFrame:
    """Return `html` and `text` for up to `max_pages` pages whose markup identifies an article or main content."""

    def extract_marked_text(html: str) -> str | None:
        blocks = parse_page(html)
        block_regions = zip(
            blocks,
            _classify_block_regions(blocks, [block.element.cue for block in blocks]),
            strict=True,
        )
        marked_blocks = (
            block
            for block, region in block_regions
            if block.element.cue >= ContentHint.MAIN and region != _BESIDE
        )
        return "\n".join(block.text for block in marked_blocks) or None

    def label_batch(htmls: pa.Array) -> list[pa.Array]:
        return [pa.array(map(extract_marked_text, htmls.to_pylist()), pa.string())]

    candidates_df = pages_df.select("html").filter(
        col("html").rlike(r"(?i)<article|<main|role=.?main|articleBody")
    )
    return with_text_columns(
        _sample_pages(candidates_df, max_pages),
        label_batch,
        "text string",
        source="html",
    ).dropna()


def _aggregate_block_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the words and tags outside and inside the content, per block type.

    Each page is counted a second time with its content hints masked, to train the weights for sites without hints.
    """
    word_counts, tag_counts = np.zeros((2, 2, math.prod(_FEATURE_SHAPE)), np.int64)
    for page in (page for batch in batches for page in batch.to_pylist()):
        blocks, content_lines = parse_page(page["html"]), {
            " ".join(line.split()) for line in page["text"].split("\n")
        }
        is_content = np.array(
            [
                block.text in content_lines and block.element.cue >= ContentHint.NONE
                for block in blocks
            ],
            int,
        )
        in_content_span = (
            np.maximum.accumulate(is_content)
            & np.maximum.accumulate(is_content[::-1])[::-1]
        )
        for block_types in (
            _encode_block_features(blocks),
            _encode_block_features(blocks, with_cues=False),
        ):
            np.add.at(
                word_counts,
                (is_content, block_types),
                np.array([block.words for block in blocks], int),
            )
            np.add.at(
                tag_counts,
                (in_content_span, block_types),
                np.array([block.tags for block in blocks], int),
            )
    inside, block_type = np.nonzero(word_counts + tag_counts)
    yield pa.record_batch(
        {
            "inside": inside,
            "kind": block_type,
            "words": word_counts[inside, block_type],
            "tags": tag_counts[inside, block_type],
        }
    )


def _fit_content_probabilities(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Fit a logistic model to the outside and inside `counts` and return each block type's content probability."""
    feature_values = np.unravel_index(np.arange(counts.shape[1]), _FEATURE_SHAPE)
    design = np.hstack(
        [
            np.eye(size)[value]
            for size, value in zip(_FEATURE_SHAPE, feature_values, strict=True)
        ]
    )
    frequencies = counts / max(counts.sum(), 1)
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (
            frequencies[1] - frequencies.sum(axis=0) * probs
        ) - _PRIOR_STRENGTH * (weights - prior)
        hessian = design.T * (
            frequencies.sum(axis=0) * probs * (1 - probs)
        ) @ design + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return sigmoid(design @ weights)


def fit_extractor(labelled_df: DataFrame) -> Extractor:
    """Fit an extractor on pages with `html` and ground-truth main `text`, one block per line.

    Rows with a null in either column are dropped. With no training rows, the scores come from the prior.
    """
    pages_df = labelled_df.select("html", "text").dropna()
    counts_df = pages_df.mapInArrow(
        _aggregate_block_counts, "inside long, kind long, words long, tags long"
    )
    word_counts, tag_counts = np.zeros((2, 2, math.prod(_FEATURE_SHAPE)))
    for inside, block_type, *totals in (
        counts_df.groupBy("inside", "kind").sum("words", "tags").collect()
    ):
        word_counts[inside, block_type], tag_counts[inside, block_type] = totals
    word_prior = np.array(
        [
            log_odds
            for values in _PRIOR_WEIGHTS.values()
            for log_odds in values.values()
        ],
        float,
    )
    # Words in embedded boilerplate are not content, but its tags lie within the content span and must not split it.
    tag_prior = np.where(np.arange(len(word_prior)) == _INSET, -word_prior, word_prior)
    return Extractor(
        _fit_content_probabilities(word_counts, word_prior),
        -TAG_COST * (1 - _fit_content_probabilities(tag_counts, tag_prior)),
    )
