"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from rentlens.llm import archive_files
from rentlens.llm.frames import materialise, with_group_aggregates

# The header fields that `read_warc` exposes as columns.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = (
    f"file_name string, {', '.join(f'{name} string' for name in _COLUMN_TO_HEADER)}, "
    "http_headers string, payload binary, payload_bytes long, payload_sha1 string, problem string"
)
_HTTP_HEADER_PATTERN = re.compile(rb"HTTP/\d.*?(?:\r?\n\r?\n|\Z)", re.DOTALL)
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. A non-HTTP block is all payload."""
    header_end = match.end() if (match := _HTTP_HEADER_PATTERN.match(block)) else 0
    return block[:header_end], block[header_end:]


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting empty `fields` and adding the block digest and content length."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": str(len(block)),
    }
    raw_lines = (f"{name}: {value}" for name, value in fields.items() if value)
    escaped_lines = (
        (
            line
            if line.isprintable()
            else _CONTROL_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", line)
        )
        for line in raw_lines
    )
    return (
        "\r\n".join(["WARC/1.1", *escaped_lines, "", ""]).encode() + block + b"\r\n\r\n"
    )


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline(archive_files.MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no record starts here")
        fields = {}
        while line := stream.readline(archive_files.MAX_LINE_BYTES).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        block = archive_files.read_up_to(stream, max(length, 0))
        if len(block) != length:
            raise ValueError("the block is not of its stated length")
        yield fields, block


def read_warc(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Parse a table of archives into one row per record, with the size and SHA-1 computed from the actual payload.

    `problem` flags a block that does not match its SHA-1 digest. A truncated or corrupt file ends with one error row.
    """

    def parse_archive(archive: dict) -> Iterator[dict]:
        base_row = {"file_name": archive["file_name"]}
        with archive_files.opened(archive) as stream:
            try:
                for fields, block in _iter_records(stream):
                    is_http = fields.get("content-type", "").startswith(
                        "application/http"
                    )
                    http_headers, payload = (
                        split_http(block) if is_http else (b"", block)
                    )
                    expected_digest = fields.get("warc-block-digest", "")
                    digest_mismatch = expected_digest.startswith(
                        "sha1:"
                    ) and expected_digest != compute_warc_digest(block)
                    yield base_row | {
                        column: fields.get(name)
                        for column, name in _COLUMN_TO_HEADER.items()
                    } | {
                        "http_headers": http_headers.decode("latin-1"),
                        "payload": payload if with_payload else None,
                        "payload_bytes": len(payload),
                        "payload_sha1": hashlib.sha1(payload).hexdigest(),
                        "problem": "wrong digest" if digest_mismatch else None,
                    }
            except (ValueError, *archive_files.DECOMPRESSION_ERRORS) as error:
                yield base_row | {"problem": f"unreadable: {error}"}

    return archive_files.map_archives(
        archive_files.select_archive_columns(archives), parse_archive, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add `original`, a struct of `columns` taken from the record that stores each record's payload.

    A revisit resolves to the record it refers to, or to null if that is missing. Other records resolve to themselves.
    """
    original_id = coalesce(
        when(col("record_type") == "revisit", col("refers_to")), "record_id", lit("")
    )
    original = F.max(when(col("holder") == col("record_id"), struct(*columns))).alias(
        "original"
    )
    keyed_df = materialise(records.withColumn("holder", original_id), "warc-records")
    return with_group_aggregates(
        keyed_df, ["holder"], [original], spread_by=["record_id"]
    ).drop("holder")
