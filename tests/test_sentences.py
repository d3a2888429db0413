"""Tests comparing learned sentence boundaries with hand-annotated text. The listing texts here are synthetic."""

import random
import re

import pytest

from rentlens.functions.text import preprocess_description, split_sentences
from rentlens.operators.lookups import create_local_table
from rentlens.plans import descriptions

TEMPLATES = [
    "The {room} faces St. {name}'s Church.",
    "It lies approx. {n} minutes from the {place}.",
    "A {place} is {n}. {n} miles away.",
    "Call Dr. {name} or Mrs. {name} about the {room}.",
    "There are {n} sq. ft. of space in the {room}.",
    "The {room} was redone in 20{n}.",
    "You enter from {name} St.",
    "There is no step at No. {n}.",
    "What a {room}!",
    "You will like the {place}.",
    *[
        "It has a {room}.",
        "A {room} overlooks the {place}.",
        "The {place} is near {name} Park.",
    ]
    * 4,
]
# Each "|" marks a ground-truth sentence boundary.
ANNOTATED_TEXTS = [
    "The hall faces St. Mary's.|It is approx. 5 metres long.",
    "Call Dr. Watt today!|There are 60 sq. ft. in all.",
    "We are on Mill St.|The park is 0. 4 miles off.|Zebras graze there.",
    "Built in 1990.|A gem at No. 7.|It has a den.|12 steps lead up.",
    "it has a study.|the park is near... or so they say?|Yes.",
]


def _create_texts_df(spark, texts):
    return create_local_table(spark, zip(texts), "text string")


def test_sentence_splitting_preserves_abbreviations_and_decimals(spark, tables):
    rows = [
        row
        for row in descriptions.learn_sentence_borders(spark, tables).collect()
        if row.edited
    ]
    assert all(
        " ".join(row.sentences).split() == row.edited.split() and row.clean_description
        for row in rows
    )
    unsplit_text = "\0".join(row.edited for row in rows)
    split_text = "\0".join(sentence for row in rows for sentence in row.sentences)

    def compute_unsplit_ratio(pattern: str) -> float:
        return len(re.findall(pattern, split_text)) / len(
            re.findall(pattern, unsplit_text)
        )

    assert (
        min(map(compute_unsplit_ratio, (r"\bSt\. \w+'s", r"approx\. \d", r"\d\. \d")))
        > 0.99
    )
    assert compute_unsplit_ratio(r"(?<!\bSt)[.!?]\s+[A-Z]") < 0.01
