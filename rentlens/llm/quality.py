"""Document quality scoring with gradient-boosted trees over full-text statistics."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentlens.llm.arrays import flatten_bytes, owners, run_start_mask
from rentlens.llm.forest import BoostingParams, GradientBoostedTrees, fit_boosted_trees
from rentlens.llm.frames import sample_labelled_documents
from rentlens.llm.hashing import combine_hashes, xxh64
from rentlens.llm.words import LOWER_WHITESPACE_SPLIT_TABLE, Words, with_text_columns

MAX_EXAMPLES = 60_000

# Byte classes whose frequencies distinguish prose from tables, menus, markup, all-caps text and noise.
_BYTE_CLASSES = {
    "letter": string.ascii_letters.encode() + bytes(range(128, 256)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".!?",
    "pause": b",;:",
    "bracket": b"()[]{}<>",
    "symbol": b"#$%&*+=@\\^_|~",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = {
    byte_class: np.isin(np.arange(256), list(members))
    for byte_class, members in _BYTE_CLASSES.items()
}
_SHORT_WORD = 3
_LONG_WORD = 15
_SHORT_LINE_WORDS = 4


def _shares(text_indices: np.ndarray, values: np.ndarray, num_texts: int) -> np.ndarray:
    """Return the mean of each text's values, or 0 for a text that has none."""
    return np.bincount(text_indices, values, num_texts) / np.maximum(
        np.bincount(text_indices, minlength=num_texts), 1
    )


def _repetition_ratios(
    text_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of hashes that repeat an earlier one and the share of the most frequent hash."""
    text_bits = num_texts.bit_length()
    is_run_start = run_start_mask(
        np.sort(
            text_indices.astype(np.uint64) << (64 - text_bits) | hashes >> text_bits
        )
    )
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(
        max_counts,
        text_indices[is_run_start],
        np.diff(np.append(np.flatnonzero(is_run_start), len(is_run_start))),
    )
    return _shares(text_indices, ~is_run_start, num_texts), max_counts / np.maximum(
        np.bincount(text_indices, minlength=num_texts), 1
    )


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    histograms = np.bincount(
        owners(sizes) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    shares = {
        f"{byte_class}_share": histograms @ mask / np.maximum(sizes, 1)
        for byte_class, mask in _BYTE_CLASS_MASKS.items()
    }
    return {"log_bytes": np.log1p(sizes), **shares}


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    text_indices = words.texts
    word_lengths = words.ends - words.starts
    num_texts = len(words.counts)
    features = {
        "log_words": np.log1p(words.counts),
        "word_bytes": _shares(text_indices, word_lengths, num_texts),
        "short_word_share": _shares(
            text_indices, word_lengths <= _SHORT_WORD, num_texts
        ),
        "long_word_share": _shares(text_indices, word_lengths >= _LONG_WORD, num_texts),
        "lettered_word_share": _shares(
            text_indices,
            _BYTE_CLASS_MASKS["letter"][words.data[words.starts]],
            num_texts,
        ),
    }
    word_hashes = ngram_hashes = words.hashes()
    for n in (1, 2, 3):
        within_text = text_indices[: len(ngram_hashes)] == text_indices[n - 1 :]
        repeated_share, top_share = _repetition_ratios(
            text_indices[: len(ngram_hashes)][within_text],
            ngram_hashes[within_text],
            num_texts,
        )
        features |= {
            f"repeated_{n}gram_share": repeated_share,
            f"top_{n}gram_share": top_share,
        }
        ngram_hashes = combine_hashes(ngram_hashes[:-1], word_hashes[n:])
    return features


def _line_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    data, _ = flatten_bytes(texts)
    line_indices = np.searchsorted(
        np.flatnonzero(data == ord("\n")), words.source_starts - words.texts
    )
    is_line_start = run_start_mask(words.texts, line_indices)
    first_words = np.flatnonzero(is_line_start)
    last_words = np.flatnonzero(np.roll(is_line_start, -1))
    text_indices = words.texts[first_words]
    num_texts = len(texts)
    repeated_share, _ = _repetition_ratios(
        text_indices,
        xxh64(words.data, words.starts[first_words], words.ends[last_words]),
        num_texts,
    )
    return {
        "line_words": _shares(text_indices, last_words - first_words + 1, num_texts),
        "short_line_share": _shares(
            text_indices, last_words - first_words < _SHORT_LINE_WORDS, num_texts
        ),
        "finished_line_share": _shares(
            text_indices,
            _BYTE_CLASS_MASKS["stop"][words.data[words.ends[last_words] - 1]],
            num_texts,
        ),
        "repeated_line_share": repeated_share,
    }


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute byte, word and line features for each text, keyed by name. All are 0 for a null or empty text."""
    words = Words.of(texts, LOWER_WHITESPACE_SPLIT_TABLE)
    return (
        _byte_statistics(texts)
        | _word_statistics(words)
        | _line_statistics(texts, words)
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


FEATURE_NAMES = list(text_statistics(pa.array([""])))


@dataclass(frozen=True)
class QualityModel:
    """A gradient-boosted tree classifier over the features in `FEATURE_NAMES`."""

    forest: GradientBoostedTrees

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability that the document is high quality, based only on its text.

        Null text is treated as empty. Every row, including duplicates, is scored independently and without
        truncation. Empty input produces empty output.
        """
        return with_text_columns(
            docs,
            lambda texts: [self.forest.probabilities(_build_feature_matrix(texts))],
            "score double",
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    boosting_params: BoostingParams = BoostingParams(),
) -> QualityModel:
    """Fit the model on at most `max_examples` labelled documents, where `label_col` above 0 means high quality.

    Features are computed on the executors, so no text is collected to the driver. Null labels are ignored. With
    no training examples, every document scores 0.5.
    """
    schema = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    features_df = with_text_columns(
        sample_labelled_documents(docs, labels, label_col, max_examples),
        lambda texts: _build_feature_matrix(texts).T,
        schema,
    )
    training_table = (
        features_df.drop("text")
        .distinct()
        .orderBy("doc_id", *FEATURE_NAMES)
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = np.column_stack(
        [training_table[name].to_numpy() for name in FEATURE_NAMES]
    )
    return QualityModel(
        fit_boosted_trees(
            feature_matrix, training_table["label"].to_numpy() > 0, boosting_params
        )
    )
