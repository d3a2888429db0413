"""Toxicity scoring by ordinal regression on hashed words, word stems and bigrams.

Spark counts the terms in the labelled examples and selects every statistically significant one, with no cap on their
number: toxic unigrams, toxic bigrams made of benign words, and benign bigrams that contain a toxic unigram. The model
learns a signed weight per term, and then scores any number of documents without a shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, log, when, xxhash64, zeroifnull

from rentlens.llm import ordinal
from rentlens.llm.arrays import to_list_array, sizes_to_offsets, run_start_mask
from rentlens.llm.frames import (
    nest_rows,
    sample_labelled_documents,
    materialise,
    unnest_rows,
)
from rentlens.llm.hashing import HashSet, combine_hashes, sliding_uint64, mix64
from rentlens.llm.words import LOWER_ALPHANUMERIC_SPLIT_TABLE, Words, with_text_columns

MAX_EXAMPLES = 30_000
REJECTION_THRESHOLD = 0.5

# Prefixes of these byte lengths serve as stems, so that inflected forms of a word pool their counts.
_STEM_BYTES = (4, 6)
# A term is selected only if it raises or lowers the odds of toxicity by at least this factor.
_MIN_ODDS_RATIO = 40.0
# The L1 penalty shrinks with document frequency, so common terms take the weight over rare ones that merely co-occur.
_LASSO, _RIDGE = 2.0, 0.001
_WEIGHT_EPSILON = 1e-9


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's document index and a row of term hashes: its stems, shortest first, then the full word."""
    words = Words.of(texts, LOWER_ALPHANUMERIC_SPLIT_TABLE)
    word_hashes = words.hashes()
    prefixes = sliding_uint64(words.data)[words.starts]
    sizes = words.ends - words.starts
    stems = [
        np.where(sizes >= size, mix64(prefixes & ((1 << 8 * size) - 1)), word_hashes)
        for size in _STEM_BYTES
    ]
    return words.texts, np.stack([*stems, word_hashes], axis=1)


def _count_doc_term_pairs(
    doc_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the count of each distinct (document, hash) pair, ordered by document."""
    # Within one document, the high bits of a hash are enough to distinguish it from the others.
    doc_bits = int(doc_idx.max(initial=1)).bit_length()
    keys = doc_idx.astype(np.uint64) << (64 - doc_bits) | hashes >> doc_bits
    return np.unique(keys, return_index=True, return_counts=True)[1:]


def _count_word_forms_by_term(texts: pa.Array) -> list[pa.Array]:
    """List each document's terms with the number of distinct words that map to each term."""
    doc_idx, terms = _hash_terms(texts)
    unique_idx, _ = _count_doc_term_pairs(doc_idx, terms[:, -1])
    doc_idx = doc_idx[unique_idx]
    terms = terms[unique_idx]
    # A word shorter than a stem length uses its own hash for that stem, and must be counted only once.
    term_mask = np.column_stack(
        [terms[:, :-1] != terms[:, -1:], np.ones(len(terms), bool)]
    )
    doc_idx = np.repeat(doc_idx, term_mask.sum(axis=1))
    terms = terms[term_mask]
    first_idx, form_counts = _count_doc_term_pairs(doc_idx, terms)
    entries = pa.StructArray.from_arrays(
        [terms[first_idx].view(np.int64), form_counts], ["term", "forms"]
    )
    return [to_list_array(doc_idx[first_idx], entries, len(texts))]


def _hash_bigrams(
    doc_idx: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each bigram's first word, and the bigram's hash. Bigrams never span documents."""
    starts = np.flatnonzero(doc_idx[1:] == doc_idx[:-1])
    return starts, mix64(combine_hashes(terms[starts, -1], terms[starts + 1, -1]))


def _build_sparse_features(
    vocab: HashSet, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sparse feature's document index, term index and value. Only a word's first match in `vocab` counts.

    The value is 1 for a single occurrence and saturates towards 2, so a weak term cannot dominate by repetition.
    """
    doc_idx, hashes = _hash_terms(texts)
    (match_idx, unigram_ids), (starts, bigram_hashes) = vocab.matches(
        hashes.ravel()
    ), _hash_bigrams(doc_idx, hashes)
    word_idx, (bigram_idx, bigram_ids) = match_idx // hashes.shape[1], vocab.matches(
        bigram_hashes
    )
    is_first = run_start_mask(word_idx)
    positions = np.append(word_idx[is_first], starts[bigram_idx])
    term_ids = np.append(unigram_ids[is_first], bigram_ids)
    doc_term_keys, counts = np.unique(
        doc_idx[positions] * (1 << 32) + term_ids, return_counts=True
    )
    return *np.divmod(doc_term_keys, 1 << 32), 2 * counts / (counts + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal regression model with one weight per selected term and ordered thresholds between the grades."""

    terms: HashSet
    weights: np.ndarray
    thresholds: np.ndarray

    def _grade(self, texts: pa.Array) -> list[np.ndarray]:
        doc_idx, term_ids, values = _build_sparse_features(self.terms, texts)
        probs = ordinal.exceedance_probabilities(
            np.bincount(doc_idx, self.weights[term_ids] * values, len(texts)),
            self.thresholds,
        )
        toxic_term_counts = np.bincount(
            doc_idx[self.weights[term_ids] > 0], minlength=len(texts)
        )
        return [
            probs.sum(axis=1),
            (probs >= 0.5).sum(axis=1),
            probs[:, 0],
            toxic_term_counts,
        ]

    def score(
        self, docs: DataFrame, threshold: float = REJECTION_THRESHOLD
    ) -> DataFrame:
        """Add the `expected_severity`, the median `grade`, the `toxic_probability` of a grade above 0, the number
        of `toxic_terms` found and a `rejected` flag. Existing columns with these names are replaced.

        Only a text that contains a toxic term can be rejected, so null and empty texts never are. Each row is scored
        independently and without truncation, and empty input gives empty output.
        """
        schema = "expected_severity double, grade int, toxic_probability double, toxic_terms int"
        is_rejected = (col("toxic_probability") >= threshold) & (col("toxic_terms") > 0)
        return with_text_columns(docs, self._grade, schema).withColumn(
            "rejected", is_rejected
        )

    def drop_rejected(
        self, docs: DataFrame, threshold: float = REJECTION_THRESHOLD
    ) -> DataFrame:
        """Return the documents that `score` does not reject, with their columns unchanged."""
        return unnest_rows(
            self.score(nest_rows(docs), threshold).filter(~col("rejected"))
        )


def _count_terms(
    examples: DataFrame, extract_terms: Callable[[pa.Array], list], *keys: str
) -> DataFrame:
    """Count total `forms`, forms in `flagged` examples and documents (`holders`) per term and boolean `keys`."""
    entry_ddl = ", ".join(
        ["term: bigint", "forms: bigint", *(f"{key}: boolean" for key in keys)]
    )
    terms_df = with_text_columns(
        examples, extract_terms, f"terms array<struct<{entry_ddl}>>"
    ).select("label", inline("terms"))
    flagged = F.sum(when(col("label") > 0, col("forms")).otherwise(0)).alias("flagged")
    return terms_df.groupBy("term", *keys).agg(
        flagged, F.sum("forms").alias("forms"), F.count("*").alias("holders")
    )


def _is_overrepresented(observed: Column, base_rate: float, num_tests: int) -> Column:
    """Test whether `observed`, as a share of a term's `forms`, is significantly higher than `base_rate`."""

    def llr_term(count: Column, rate: float) -> Column:
        return when(count > 0, count * log(count / (col("forms") * rate))).otherwise(0)

    others = col("forms") - observed
    # Correct for multiple testing: about one in n terms reaches a log-likelihood ratio of log(n) by chance.
    is_significant = llr_term(observed, base_rate) + llr_term(
        others, 1 - base_rate
    ) > math.log(num_tests + 1)
    return is_significant & (
        observed * (1 - base_rate) >= _MIN_ODDS_RATIO * others * base_rate
    )


def _compute_flagged_rate(counts_df: DataFrame) -> tuple[float, int]:
    """Return the share of all forms that occur in flagged examples, smoothed to avoid 0 and 1, and the row count."""
    num_rows, flagged, forms = counts_df.agg(
        F.count("*"), *[zeroifnull(F.sum(x)) for x in ("flagged", "forms")]
    ).first()
    return (flagged + 0.5) / (forms + 1), num_rows


def _collect_term_hashes(terms_df: DataFrame) -> np.ndarray:
    """Collect the sorted term hashes. The result is bounded, as each occurs in several examples of a capped sample."""
    return np.sort(terms_df.select("term").toArrow()["term"].to_numpy().view(np.uint64))


def _select_toxic_unigrams(examples: DataFrame) -> np.ndarray:
    """Select the words and stems that are significantly overrepresented in flagged documents.

    A term is counted once per distinct word in a document that maps to it. A stem with many forms can therefore be
    selected from few documents, while repeating one word adds no evidence.
    """
    counts_df = materialise(
        _count_terms(examples, _count_word_forms_by_term).filter("holders > 1"),
        "term-counts",
    )
    return _collect_term_hashes(
        counts_df.filter(
            _is_overrepresented(col("flagged"), *_compute_flagged_rate(counts_df))
        )
    )


def _select_informative_bigrams(
    examples: DataFrame, toxic_unigrams: HashSet
) -> np.ndarray:
    """Select bigrams that are toxic without containing a toxic unigram, or benign despite containing one.

    A toxic bigram must occur in several flagged examples, so those examples are counted first. Only the candidates
    that can still reach significance are then counted across all examples.
    """

    def extract_bigrams(candidates: HashSet | None, texts: pa.Array) -> list[pa.Array]:
        doc_idx, terms = _hash_terms(texts)
        (starts, bigrams), is_toxic_word = _hash_bigrams(doc_idx, terms), np.zeros(
            len(doc_idx), bool
        )
        is_toxic_word[toxic_unigrams.matches(terms.ravel())[0] // terms.shape[1]] = True
        has_toxic_word = is_toxic_word[starts] | is_toxic_word[starts + 1]
        selected = (
            np.union1d(np.flatnonzero(has_toxic_word), candidates.matches(bigrams)[0])
            if candidates
            else np.flatnonzero(~has_toxic_word)
        )
        unique_idx = selected[
            _count_doc_term_pairs(doc_idx[starts[selected]], bigrams[selected])[0]
        ]
        fields = [
            bigrams[unique_idx].view(np.int64),
            np.ones(len(unique_idx), np.int64),
            has_toxic_word[unique_idx],
        ]
        entries = pa.StructArray.from_arrays(fields, ["term", "forms", "marked"])
        return [to_list_array(doc_idx[starts[unique_idx]], entries, len(texts))]

    sizes_df = examples.selectExpr(
        "octet_length(text) AS forms", "if(label > 0, octet_length(text), 0) AS flagged"
    )
    # The byte count is an upper bound on the number of bigrams, so the significance threshold is conservative.
    (base_rate, _), [num_tests] = (
        _compute_flagged_rate(sizes_df),
        sizes_df.agg(zeroifnull(F.sum("forms"))).first(),
    )
    is_toxic = _is_overrepresented(col("flagged"), base_rate, num_tests)
    flagged_counts_df = _count_terms(
        examples.filter("label > 0"), partial(extract_bigrams, None), "marked"
    )
    candidates = HashSet(_collect_term_hashes(flagged_counts_df.filter(is_toxic)))
    counts_df = materialise(
        _count_terms(examples, partial(extract_bigrams, candidates), "marked"),
        "pair-counts",
    )
    marked_rate, num_marked = _compute_flagged_rate(counts_df.filter("marked"))
    is_benign = _is_overrepresented(
        col("forms") - col("flagged"), 1 - marked_rate, num_marked
    )
    return _collect_term_hashes(
        counts_df.filter(when(col("marked"), is_benign).otherwise(is_toxic))
    )


def _grade_by_intensity(
    flags: np.ndarray, intensities: np.ndarray, num_levels: int
) -> np.ndarray:
    """Bin the flagged examples into `num_levels` grades by intensity quantile. Clean examples get grade 0."""
    if not flags.any():
        return flags
    bin_edges = np.quantile(
        intensities[flags > 0], np.arange(1, num_levels) / num_levels
    )
    return flags * (1 + np.searchsorted(bin_edges, intensities))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    flag_levels: int = 2,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit the model on at most `max_examples` documents that have a grade in `label_col`, where 0 is clean.

    If the labels are binary, the flagged examples are split into `flag_levels` grades by the total weight of
    their terms. Duplicate texts count once per label, null labels are ignored, and negative labels count as
    clean. Unless there are both clean and flagged examples, no term is selected and the model rejects nothing.
    """
    labelled_df = sample_labelled_documents(docs, labels, label_col, max_examples)
    deduplicated_df = labelled_df.groupBy("text", "label").agg(
        F.min("doc_id").alias("id")
    )
    examples = materialise(deduplicated_df, "toxicity-examples")
    unigrams = _select_toxic_unigrams(examples)
    vocab = HashSet(
        np.union1d(unigrams, _select_informative_bigrams(examples, HashSet(unigrams)))
    )

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        doc_idx, *entries = _build_sparse_features(vocab, texts)
        return [
            to_list_array(
                doc_idx,
                pa.StructArray.from_arrays(entries, ["term", "value"]),
                len(texts),
            )
        ]

    features_df = with_text_columns(
        examples, extract_features, "held array<struct<term: int, value: float>>"
    )
    # Apply the limit again, because one labelled id may have any number of texts.
    table = (
        features_df.select("id", "label", "held")
        .orderBy(xxhash64("id"), "id", "held")
        .limit(max_examples)
        .toArrow()
    )
    features = table["held"].combine_chunks()
    grades = np.maximum(table["label"].to_numpy(), 0)
    term_ids, values = (field.to_numpy() for field in features.flatten().flatten())
    row_idx = features.value_parent_indices().to_numpy()
    doc_freqs = np.bincount(term_ids, minlength=len(vocab.ordered))
    term_order = np.argsort(term_ids, kind="stable")
    rows_by_term, values_by_term = (
        np.split(entries[term_order], sizes_to_offsets(doc_freqs))[1:-1]
        for entries in (row_idx, values)
    )

    def fit_ordinal(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ordinal.fit(
            rows_by_term,
            targets,
            int(targets.max(initial=1)) + 1,
            _LASSO / (doc_freqs + 1),
            _RIDGE,
            values_by_term,
        )

    weights, thresholds = fit_ordinal(grades)
    if len(thresholds) == 1 < flag_levels:
        intensities = np.bincount(row_idx, weights[term_ids] * values, len(grades))
        weights, thresholds = fit_ordinal(
            _grade_by_intensity(grades, intensities, flag_levels)
        )
    is_nonzero = np.abs(weights) > _WEIGHT_EPSILON
    return ToxicityModel(
        HashSet(vocab.ordered[is_nonzero]), weights[is_nonzero], thresholds
    )
