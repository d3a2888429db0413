"""Streaming I/O for archive files inside Spark tasks.

An archives DataFrame has a `file_name` column and either `file_bytes` or a `path` accessible to every executor.
"""

import io
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentlens.llm.frames import materialise
from rentlens.sources.storage import arrow_location

# Exceptions raised by a corrupt gzip stream. Storage errors are not included, so they fail the task.
DECOMPRESSION_ERRORS = (EOFError, zlib.error)
MAX_LINE_BYTES = 1 << 24

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_INFLATED_AT_ONCE = 8 << 10
_BATCH_BYTES, _ROW_BYTES = 8 << 20, 1024


def select_archive_columns(archives: DataFrame) -> DataFrame:
    return archives.select(
        "file_name", "file_bytes" if "file_bytes" in archives.columns else "path"
    )


class _MultiMemberGzipReader(io.RawIOBase):
    """Reader for many small gzip members. Avoids `gzip.GzipFile`, which copies its input buffer after each member."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._member = None
        self._waiting = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            compressed := self._waiting or self._source.read(_INFLATED_AT_ONCE)
        ) or self._member:
            member = self._member or zlib.decompressobj(_GZIP_WBITS)
            content = member.decompress(compressed, len(buffer))
            self._member, self._waiting = (
                (None, member.unused_data)
                if member.eof
                else (member, member.unconsumed_tail)
            )
            if content:
                buffer[: len(content)] = content
                return len(content)
            if not compressed and self._member:
                raise EOFError("the file ends within a gzip member")
        return 0


@contextmanager
def opened(archive: dict) -> Iterator[BinaryIO]:
    """Open an archive row as a binary stream, decompressing it if gzipped. Null content is treated as empty."""
    if archive.get("path"):
        filesystem, location = arrow_location(archive["path"])
        raw = filesystem.open_input_stream(location, compression=None)
    else:
        raw = io.BytesIO(archive.get("file_bytes") or b"")
    with io.BufferedReader(raw, _BUFFER_BYTES) as stream:
        is_gzipped = stream.peek(2).startswith(_GZIP_MAGIC)
        yield (
            io.BufferedReader(_MultiMemberGzipReader(stream), _BUFFER_BYTES)
            if is_gzipped
            else stream
        )


@contextmanager
def created(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to `path` on completion, so that a task can safely run twice."""
    filesystem, location = arrow_location(path)
    filesystem.create_dir(location.rpartition("/")[0])
    temp_path = f"{location}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, location)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so that a corrupt length header cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BUFFER_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def compress_gzip_member(content: bytes) -> bytes:
    """Compress a record as its own gzip member, so that readers can seek to any record."""
    return zlib.compress(content, level=1, wbits=_GZIP_WBITS)


def map_archives(
    archives: DataFrame, extract_rows: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `extract_rows` to each archive and emit the resulting rows in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for archive in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            for row in extract_rows(archive):
                buffered_rows.append(row)
                buffered_bytes += _ROW_BYTES + len(row.get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                    buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    if "path" in archives.columns:
        # The file listing is tiny, so Spark underestimates the work per row. Use as many partitions as files.
        listing_df = materialise(archives, "archive-listing")
        archives = listing_df.repartition(max(1, listing_df.count()))
    return archives.mapInArrow(process_partition, schema)
