"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rentlens.operators.lookups import create_local_table

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "document",
    "text_key",
    "file",
    "row",
    "digest",
    "score",
    "label",
    "fingerprint",
    "_salt",
    "_result",
)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` from pairs or a dict."""
    return create_local_table(
        spark,
        rows.items() if isinstance(rows, dict) else rows,
        "doc_id long, text string",
    )


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: lit(f"own {name}") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text from a synthetic vocabulary of a few thousand words."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ble",
        "ción",
        "der",
        "eu",
        "fo",
        "Gra",
        "hi",
        "jé",
        "ku",
        "ly",
        "mo",
        "nd",
        "öp",
        "qui",
        "rs",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows or a DataFrame to a list of tuples, sorted in a null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
