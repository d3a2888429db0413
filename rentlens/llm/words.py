"""Vectorized word tokenization, and helpers for applying batch text functions to a DataFrame."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentlens.llm.arrays import iter_bounded_slices, flatten_bytes, owners
from rentlens.llm.frames import unique_column_name
from rentlens.llm.hashing import xxh64
from rentlens.session import default_settings

# Tasks process about this much text at a time, which keeps their arrays in the CPU cache.
CHUNK_BYTES = 1 << 19
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SMALL_BATCH_BYTES = str(8 * CHUNK_BYTES)
_SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def _build_translation_table(separators: bytes, lower: bool) -> bytes:
    table = bytes(_SPACE if code in separators else code for code in range(256))
    return table.lower() if lower else table


# Tokenization rules, as byte translation tables that map separators to spaces. Non-ASCII bytes are never changed.
WHITESPACE_SPLIT_TABLE = _build_translation_table(_WHITE_SPACE, lower=False)
LOWER_WHITESPACE_SPLIT_TABLE = _build_translation_table(_WHITE_SPACE, lower=True)
LOWER_ALPHANUMERIC_SPLIT_TABLE = _build_translation_table(_NOT_ALPHANUMERIC, lower=True)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. `data` stores each word followed by one space, so any n-gram is a contiguous span."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    source_starts: np.ndarray
    text_offsets: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_table: bytes) -> "Words":
        raw, offsets = flatten_bytes(texts)
        translated = np.insert(
            np.frombuffer(raw.tobytes().translate(split_table), np.uint8),
            offsets[1:],
            _SPACE,
        )
        offsets = offsets + np.arange(len(offsets))
        in_word = translated != _SPACE
        prev_in_word = np.roll(in_word, 1)
        source_starts, source_ends = (
            np.flatnonzero(in_word != prev_in_word).reshape(-1, 2).T
        )
        sizes = source_ends - source_starts
        ends = np.cumsum(sizes + 1) - 1
        first_words = np.searchsorted(source_starts, offsets)
        return cls(
            translated[in_word | prev_in_word],
            ends - sizes,
            ends,
            source_starts,
            offsets,
            first_words,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_words)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return owners(self.counts)

    def hashes(self) -> np.ndarray:
        return xxh64(self.data, self.starts, self.ends)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about `chunk_bytes` bytes each, without splitting any text."""
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, chunk_bytes
    )


def configure_small_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With text columns, each batch uses several times 64 MB of off-heap memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _SMALL_BATCH_BYTES)


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily limit Arrow batches to about `size` bytes, unless the session has a custom limit."""
    if (
        had_small_batches := spark.conf.get(BATCH_BYTES_SETTING, None)
        == _SMALL_BATCH_BYTES
    ):
        spark.conf.unset(BATCH_BYTES_SETTING)
    try:
        with default_settings(spark, {BATCH_BYTES_SETTING: str(size)}):
            yield
    finally:
        if had_small_batches:
            configure_small_arrow_batches(spark)


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    source: str = "text",
) -> DataFrame:
    """Add the columns that `compute` derives from each chunk of texts, replacing any with the same names.

    Only the `source` column is sent to Python. All other columns pass through unchanged.
    """
    configure_small_arrow_batches(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [
                pa.record_batch(list(compute(texts[chunk])), arrow_schema.names)
                for chunk in iter_text_chunks(texts)
            ]
            yield pa.concat_arrays(
                [part.cast(arrow_schema).to_struct_array() for part in parts]
            )

    # Mark the UDF nondeterministic so that the optimizer does not inline it into a later filter and evaluate it twice.
    compute_udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_col = unique_column_name(docs, "result")
    result_df = docs.withColumn(result_col, compute_udf(col(source).cast("string")))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)
