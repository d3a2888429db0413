"""Parser for versions 1 and 2 of the ARC format, the predecessor of WARC.

Each record starts with a header line whose last field is the length of the content that follows. The first record,
`filedesc://`, declares the version, which determines the remaining header fields.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO

from rentlens.llm.archive_files import DECOMPRESSION_ERRORS, MAX_LINE_BYTES, read_up_to

# Header patterns for both versions. They allow spaces in URLs and content types, which old crawlers left unescaped.
_COMMON_FIELDS = (
    r"(?P<url>.+?) (?P<ip>[\da-fA-F.:]+|-) (?P<date>\d{8,17}) (?P<content_type>.*)"
)
_V2_FIELDS = r" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<filename>\S+)"
_HEADER_PATTERNS = {
    2: re.compile(_COMMON_FIELDS + _V2_FIELDS + r" (?P<length>\d{1,18})\r?\n"),
    1: re.compile(_COMMON_FIELDS + r" (?P<length>\d{1,18})\r?\n"),
}
_FILEDESC_PREFIX = "filedesc://"
_FALLBACK_TIMESTAMP = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class ArcRecord:
    """The header `fields` and `content` of the record at `offset` in the uncompressed file."""

    offset: int
    fields: dict[str, str]
    content: bytes

    @property
    def is_description(self) -> bool:
        return self.fields["url"].startswith(_FILEDESC_PREFIX)

    @property
    def captured_at(self) -> datetime:
        """The capture timestamp in UTC. Missing digits are zero-padded, and invalid dates fall back to 1970-01-01."""
        digits = self.fields["date"].ljust(14, "0")
        try:
            return datetime(
                int(digits[:4]),
                *(int(digits[i : i + 2]) for i in range(4, 14, 2)),
                tzinfo=UTC,
            )
        except ValueError:
            return _FALLBACK_TIMESTAMP


@dataclass(frozen=True)
class CorruptRecord:
    """A byte range starting at `offset` that could not be parsed as a record."""

    offset: int
    problem: str


def _parse_header(line: bytes, version: int | None) -> dict[str, str] | None:
    text = line.decode("utf-8", "replace")
    versions = (
        _HEADER_PATTERNS
        if text.startswith(_FILEDESC_PREFIX)
        else _HEADER_PATTERNS.keys() & {version}
    )
    return next(
        (
            match.groupdict()
            for v in versions
            if (match := _HEADER_PATTERNS[v].fullmatch(text))
        ),
        None,
    )


def read_records(stream: BinaryIO) -> Iterator[ArcRecord | CorruptRecord]:
    """Yield records from one or more concatenated ARC files, resuming at the next header line after corrupt data."""
    version, offset, is_resyncing = None, 0, False
    try:
        while line := stream.readline(MAX_LINE_BYTES):
            start, offset = offset, offset + len(line)
            if fields := _parse_header(line, version):
                record, is_resyncing = (
                    ArcRecord(start, fields, read_up_to(stream, int(fields["length"]))),
                    False,
                )
                offset += len(record.content)
                if record.is_description:
                    version = (
                        int(match[0])
                        if (match := re.match(rb"\d{1,3}(?= )", record.content))
                        else None
                    )
                yield (
                    record
                    if len(record.content) == int(fields["length"])
                    else CorruptRecord(start, "cut off")
                )
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield CorruptRecord(
                    start,
                    (
                        "bad header line"
                        if version in _HEADER_PATTERNS
                        else "unknown version"
                    ),
                )
    except DECOMPRESSION_ERRORS:
        yield CorruptRecord(offset, "broken compression")
