"""Round-trip tests for ARC to WARC conversion. All captures, including the corrupt ones, are synthetic."""

import gzip
import io
from pathlib import Path

import pytest

from rentlens.llm import arc
from rentlens.llm.conversion import convert_archives
from rentlens.llm.warc import (
    compute_warc_digest,
    read_warc,
    serialize_record,
    resolve_revisits,
)
from rentlens.operators.lookups import create_local_table
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
LARGE_PAYLOAD = (
    b"\r\n\r\nhttp://fake/ 1.1.1.1 20000101000000 text/html 5\nWARC/1.1\r\n\xff"
    * 40_000
)


def record(
    version: int,
    url: str,
    content: bytes,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = " 200 - - 0 a.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def build_archive(version: int, *captures: tuple) -> bytes:
    description = record(
        version,
        "filedesc://a.arc",
        f"{version} 0 Test\nURL IP-address\n".encode(),
        kind="text/plain",
    )
    return description + b"".join(record(version, *capture) for capture in captures)


def create_files_df(spark, rows):
    return create_local_table(spark, rows, "file_name string, file_bytes binary")


@pytest.mark.parametrize("version", [1, 2])
def test_parses_arc_v1_and_v2_headers(version):
    capture_with_spaces = (
        "http://a/b c",
        b"x\n\ny",
        "199611041421",
        "text/html; charset=utf-8",
    )
    content = build_archive(version, capture_with_spaces, ("dns:a", b"", "20011399"))
    description, with_spaces, with_invalid_date = arc.read_records(io.BytesIO(content))
    assert description.is_description and ("checksum" in with_spaces.fields) == (
        version == 2
    )
    assert (with_spaces.fields["url"], with_spaces.fields["content_type"]) == (
        "http://a/b c",
        "text/html; charset=utf-8",
    )
    assert (with_spaces.content, str(with_spaces.captured_at)) == (
        b"x\n\ny",
        "1996-11-04 14:21:00+00:00",
    )
    assert with_invalid_date.captured_at.year == 1970


def test_arc_reader_recovers_after_corrupt_records():
    valid_record = record(1, "http://a/", b"whole")
    record_to_truncate = record(1, "http://b/", b"lost")
    content = (
        build_archive(1)
        + b"noise\nmore noise\n"
        + valid_record
        + record_to_truncate[:-3]
    )
    results = [
        getattr(entry, "problem", None) or entry.content
        for entry in arc.read_records(io.BytesIO(content))
    ]
    assert results[1:] == ["bad header line", b"whole", "cut off"]
    assert list(arc.read_records(io.BytesIO(record(1, "http://a/", b"")))) == [
        arc.CorruptRecord(0, "unknown version")
    ]


def test_round_trip_deduplicates_large_payloads(spark, tmp_path):
    late_capture = ("http://late/", HTTP_HEADER + LARGE_PAYLOAD, "20050101000000")
    early_capture = ("http://early/ x", HTTP_HEADER + LARGE_PAYLOAD)
    v1_archive = build_archive(
        1, late_capture, ("http://small/1", HTTP_HEADER + b"hi"), ("dns:a", b"A")
    )
    v2_archive = gzip.compress(
        build_archive(
            2,
            early_capture,
            ("http://small/2", HTTP_HEADER + b"hi"),
            ("http://none/", HTTP_HEADER),
        )
    )
    rows = [
        ("a/old.arc", v1_archive),
        ("a/old.arc", v1_archive),
        (None, v2_archive),
        ("null.arc", None),
        ("cut.arc.gz", v2_archive[:20]),
    ]
    manifest = convert_archives(
        with_conflicting_columns(create_files_df(spark, rows), "revisits"),
        str(tmp_path),
    )
    assert to_sorted_tuples(
        manifest.select("source", "records", "revisits", "problems")
    ) == [
        ("", 4, 0, []),
        ("a/old.arc", 4, 1, []),
        ("cut.arc.gz", 0, 0, ["broken compression at byte 0"]),
        ("null.arc", 0, 0, []),
    ]
    warc_records = resolve_revisits(read_warc(manifest), ["url", "payload"]).collect()
    captures = {row.url: row for row in warc_records if row.record_type != "warcinfo"}
    assert {
        url: (row.record_type, row.original.url, row.original.payload)
        for url, row in captures.items()
    } == {
        "http://early/%20x": ("response", "http://early/%20x", LARGE_PAYLOAD),
        "http://late/": ("revisit", "http://early/%20x", LARGE_PAYLOAD),
        "http://small/1": ("response", "http://small/1", b"hi"),
        "http://small/2": ("response", "http://small/2", b"hi"),
        "http://none/": ("response", "http://none/", b""),
        "dns:a": ("resource", "dns:a", b"A"),
    }
    assert all(
        row.stated_digest == compute_warc_digest(row.original.payload)
        for row in captures.values()
    )
    assert (
        captures["http://none/"].stated_digest
        == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    )
    assert (captures["http://late/"].date, captures["http://late/"].payload) == (
        "2005-01-01T00:00:00Z",
        b"",
    )
    assert len({row.record_id for row in warc_records}) == 8 and not any(
        row.problem for row in warc_records
    )
    [output_file] = Path(tmp_path).glob("*/a-old-*.warc.gz")
    assert gzip.decompress(output_file.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )


def test_warc_reader_reports_digest_mismatch_and_truncation(spark):
    valid_record = serialize_record({"WARC-Type": "resource"}, b"content")
    records_df = read_warc(
        create_files_df(
            spark,
            [("a", valid_record.replace(b"content", b"CONTENT") + valid_record[:-8])],
        )
    )
    altered, truncated = records_df.collect()
    assert (altered.problem, truncated.problem) == (
        "wrong digest",
        "unreadable: the block is not of its stated length",
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_warc(convert_archives(create_files_df(spark, []), str(tmp_path))).collect()
        == []
    )
