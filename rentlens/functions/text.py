"""Text cleaning for listing descriptions. Whitespace matching is Unicode-aware and includes no-break spaces."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    split,
    substring_index,
    when,
)

from rentlens.functions.binding import evaluate_once

# Sentences containing any of these substrings, even inside a word, are sales boilerplate rather than property details.
BOILERPLATE_PHRASES = (
    "contact",
    "for more info",
    "call",
    "viewings",
    "visit",
    "arrange",
    "available now",
    "great investment",
    "schedule",
    "agent",
    "short let",
    "long let",
    "terms",
    "income",
    "photo",
    "please note",
)

# Use a single character class with no repeated group, so that a very long URL cannot overflow the regex stack.
_URL_PATTERN = r"https?://[!$-_a-z]+"
_REFERENCE_REQUEST_PATTERN = r"(?U)Please use the reference\s++[A-Za-z0-9][^\n]*"
_SENTENCE_BOUNDARY_PATTERN = r"(?U)(?<=[.!?])\s+"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"


def last_word(text: Column | str) -> Column:
    """Return the text after the last space, or the whole text if there is none: `2/3` for `Zone 2/3`."""
    return substring_index(text, " ", -1)


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(r"(?U)\S+"))


def strip_urls(text: Column | str) -> Column:
    """Remove HTTP and HTTPS URLs."""
    return regexp_replace(text, _URL_PATTERN, "")


def add_space_after_periods(text: Column | str) -> Column:
    """Separate sentences that run together: `Big.Bright` becomes `Big. Bright`."""
    return regexp_replace(text, r"(?U)\.(\S)", ". $1")


def split_sentences(text: Column | str) -> Column:
    """Split text into non-empty sentences on whitespace that follows `.`, `!` or `?`."""
    return array_remove(split(text, _SENTENCE_BOUNDARY_PATTERN), "")


def drop_boilerplate(
    sentences: Column | str, phrases: Sequence[str] = BOILERPLATE_PHRASES
) -> Column:
    """Filter out sentences that contain any of `phrases` (case-insensitive)."""

    def is_content(lowercased: Column) -> Column:
        return ~reduce(
            or_, [lowercased.contains(phrase.lower()) for phrase in phrases], lit(False)
        )

    return F.filter(
        sentences, lambda sentence: evaluate_once(lower(sentence), is_content)
    )


def clean_description(
    text: Column | str,
    phrases: Sequence[str] = BOILERPLATE_PHRASES,
    splitter: Callable[[Column], Column] = split_sentences,
) -> Column:
    """Remove URLs and boilerplate sentences. If no sentence remains, fall back to the preprocessed text."""

    def keep_content(preprocessed: Column) -> Column:
        return join_content_sentences(splitter(preprocessed), preprocessed, phrases)

    return evaluate_once(preprocess_description(text), keep_content)


def preprocess_description(text: Column | str) -> Column:
    """Prepare text for sentence splitting by removing URLs and adding missing spaces after periods."""
    return add_space_after_periods(strip_urls(text))


def join_content_sentences(
    sentences: Column, fallback: Column, phrases: Sequence[str] = BOILERPLATE_PHRASES
) -> Column:
    """Concatenate the non-boilerplate sentences, or return `fallback` if there are none."""
    joined = array_join(drop_boilerplate(sentences, phrases), " ")
    return evaluate_once(
        joined, lambda content: when(content != "", content).otherwise(fallback)
    )


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def strip_reference_requests(text: Column | str) -> Column:
    """Remove each request to quote an agent's reference code, up to the end of its line, and trim the result."""
    return trim_whitespace(regexp_replace(text, _REFERENCE_REQUEST_PATTERN, ""))


def count_reference_requests(text: Column | str) -> Column:
    """Count the matches that `strip_reference_requests` removes."""
    return regexp_count(text, lit(_REFERENCE_REQUEST_PATTERN))
