"""Read directories into DataFrames with one row per file.

Parsers accept these DataFrames, so they work on both individual files and files bundled into Parquet. Spark's built-in
file sources skip empty files and names that start with a dot or an underscore, and fail on names with a colon. To avoid
this, the executors list the paths and read the bytes directly.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, xxhash64
from pyspark.sql.streaming import DataStreamReader

from rentlens.sources import storage
from rentlens.sources.listing import list_files

MAX_BATCH_BYTES = 16 << 30

_BYTES_PER_TASK = 128 << 20
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 64 << 10
_ARROW_BATCH_BYTES = 16 << 20


def measure(listing_df: DataFrame) -> tuple[int, int]:
    """Return the number of partitions to use for reading the listed files, and the largest file size in bytes."""
    cost_bytes, max_size = listing_df.agg(
        F.sum(col("length") + _FILE_OPEN_COST_BYTES), F.max("length")
    ).first()
    return (
        max(
            listing_df.sparkSession.sparkContext.defaultParallelism,
            (cost_bytes or 0) // _BYTES_PER_TASK,
        ),
        max_size or 0,
    )


def whole_file(entry: dict) -> bytes | None:
    """Read a listed file, or return None if it no longer exists. Other errors propagate so the read can be retried."""
    filesystem, file_path = storage.arrow_location(entry["path"])
    try:
        with filesystem.open_input_stream(file_path, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def with_file_bytes(
    df: DataFrame, keep_cols: Sequence[str], fetch: Callable[[dict], bytes | None]
) -> DataFrame:
    """Select `keep_cols` and add `file_bytes` by calling `fetch` on each row. Tasks buffer only a few files at a time."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for rows_read, row in enumerate(batch.to_pylist(), 1):
                buffer.append(fetch(row))
                buffered_bytes += len(buffer[-1] or b"")
                if buffered_bytes >= _ARROW_BATCH_BYTES or rows_read == len(batch):
                    chunk = batch[rows_read - len(buffer) : rows_read].select(keep_cols)
                    yield chunk.append_column(
                        "file_bytes", pa.array(buffer, pa.binary())
                    )
                    buffer, buffered_bytes = [], 0

    return df.mapInArrow(
        read_batches, f"{df.select(*keep_cols).schema.toDDL()}, file_bytes binary"
    )


def read_file_contents(listing_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return `file_name` and `file_bytes` for a batch or streaming listing. Deleted files have null `file_bytes`."""
    return with_file_bytes(
        listing_df.repartition(num_partitions, "path"), ["file_name"], whole_file
    )


def read_files(
    spark: SparkSession, path: str, pattern: str = "*", recursive: bool = True
) -> DataFrame:
    """Return `file_name` (relative to `path`) and `file_bytes` for each file that matches `pattern`."""
    listing_df = list_files(spark, path, pattern, recursive=recursive)
    return read_file_contents(listing_df, measure(listing_df)[0])


def create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Create a file stream reader with a bounded micro-batch size."""
    # A copied file may keep its original modification time and must not be skipped as too old.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of the files under `path`, without reading their contents."""
    digest = bit_xor(xxhash64("path", "length", "modified"))
    return (
        list_files(spark, path, "*").agg(concat_ws(":", count("*"), digest)).first()[0]
    )
