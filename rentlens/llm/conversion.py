"""Convert legacy ARC files to WARC, deduplicating large payloads.

The first pass lists the records with their payload digests, and Spark identifies the duplicates. The second pass
writes one WARC file per ARC file. When archives are given by path, no payloads are shuffled.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from rentlens.llm import arc, archive_files, warc
from rentlens.llm.frames import materialise, with_group_aggregates
from rentlens.sources import storage, tables

MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE_SCHEMA = (
    "file_name string, offset long, record_id string, url string, date string, http_headers string, "
    "payload_bytes long, payload_sha256 binary"
)
_MANIFEST_SCHEMA = "file_name string, path string, source string, records long, revisits long, problems array<string>"


def _make_record_id(file_name: str, offset: int) -> str:
    """Return a deterministic record ID that is stable across conversions of the same file."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'arc:{file_name}#{offset}')}>"


def _format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat().replace("+00:00", "Z")


def _get_target_uri(record: arc.ArcRecord) -> str:
    return record.fields["url"].replace(" ", "%20")


def _read_http_captures(archive: dict) -> Iterator[dict]:
    with archive_files.opened(archive) as stream:
        for record in arc.read_records(stream):
            http_headers, payload = (
                warc.split_http(record.content)
                if isinstance(record, arc.ArcRecord)
                else (b"", b"")
            )
            if http_headers:
                yield {
                    "file_name": archive["file_name"],
                    "offset": record.offset,
                    "record_id": _make_record_id(archive["file_name"], record.offset),
                    "url": _get_target_uri(record),
                    "date": _format_timestamp(record.captured_at),
                    "http_headers": http_headers.decode("latin-1"),
                    "payload_bytes": len(payload),
                    # SHA-1 is vulnerable to collision attacks, so use SHA-256 as the deduplication key.
                    "payload_sha256": hashlib.sha256(payload).digest(),
                }


def _find_revisits_by_file(
    archives: DataFrame, precedence: Column, min_bytes: int
) -> DataFrame:
    captures = archive_files.map_archives(
        archives, _read_http_captures, _CAPTURE_SCHEMA
    ).filter(f"payload_bytes >= {min_bytes}")
    sort_key = struct(
        precedence.alias("precedence"),
        "file_name",
        "offset",
        "record_id",
        "url",
        "date",
    ).alias("claim")
    candidates = materialise(captures.select("payload_sha256", sort_key), "captures")
    grouped = with_group_aggregates(
        candidates,
        ["payload_sha256"],
        [F.min("claim").alias("first")],
        ["claim.record_id"],
    )
    revisit = struct("claim.offset", "first.record_id", "first.url", "first.date")
    return (
        grouped.filter("claim != first")
        .groupBy("claim.file_name")
        .agg(collect_set(revisit).alias("revisits"))
    )


def _to_warc_record(
    record: arc.ArcRecord, source: str, file_name: str, original: dict | None
) -> bytes:
    """Serialise an ARC record as the equivalent WARC record."""
    fields = {
        "WARC-Record-ID": _make_record_id(source, record.offset),
        "WARC-Date": _format_timestamp(record.captured_at),
    }
    if record.is_description:
        version = record.content.split(b"\n")[0].decode("utf-8", "replace").strip()
        warcinfo_body = f"format: WARC File Format 1.1\r\ndescription: converted from {source} (ARC {version})\r\n"
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return warc.serialize_record(warcinfo_fields | fields, warcinfo_body.encode())
    http_headers, payload = warc.split_http(record.content)
    fields |= {
        "WARC-Target-URI": _get_target_uri(record),
        "WARC-IP-Address": (
            None
            if record.fields["ip"] in ("-", "0", "0.0.0.0")
            else record.fields["ip"]
        ),
        "WARC-Payload-Digest": warc.compute_warc_digest(payload),
        "Content-Type": (
            "application/http;msgtype=response"
            if http_headers
            else record.fields["content_type"]
        ),
    }
    if original is None:
        return warc.serialize_record(
            {"WARC-Type": "response" if http_headers else "resource"} | fields,
            record.content,
        )
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return warc.serialize_record(
        {"WARC-Type": "revisit"} | fields | revisit_fields, http_headers
    )


def _make_warc_filename(source: str) -> str:
    """Return a file name that is unique to `source` and has no directory components."""
    stem = re.sub(r"[^\w-]+", "-", re.sub(r"\.arc(\.gz)?$", "", source)).strip("_-")[
        -120:
    ]
    return f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}.warc.gz"


def convert_archives(
    archives: DataFrame,
    output: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert a table of ARC files to WARC in a new directory under `output`, then publish and return the manifest.

    Among HTTP captures with identical payloads of at least `min_revisit_bytes`, the one with the lowest
    `precedence` is written as a response and the rest as revisits of it. `precedence` is an expression over `url`,
    `date` and `http_headers` and defaults to the date; ties are broken by file name and offset. Non-HTTP captures
    become resource records.

    The manifest is an archive table that `warc.read_warc` accepts. It holds each file's `records` and `revisits`
    counts and the `problems` found in its `source`, whose valid records are still converted. Input rows are
    deduplicated by file name, a null name is treated as an empty string, and null or empty content produces a file
    with no records. Records are never truncated, extra columns are ignored, and empty input gives an empty manifest.
    """
    output_dir = (
        f"{storage.qualify_path(archives.sparkSession, output)}/warc-{uuid.uuid4().hex}"
    )
    archives = (
        archive_files.select_archive_columns(archives)
        .fillna("", "file_name")
        .dropDuplicates(["file_name"])
    )

    def convert_archive(archive: dict) -> Iterator[dict]:
        source = archive["file_name"]
        warc_name = _make_warc_filename(archive["file_name"])
        originals_by_offset = {
            revisit["offset"]: revisit for revisit in archive["revisits"] or []
        }
        entry = {
            "file_name": warc_name,
            "path": f"{output_dir}/{warc_name}",
            "source": source,
            "records": 0,
            "problems": [],
        }
        with archive_files.opened(archive) as stream, archive_files.created(
            entry["path"]
        ) as sink:
            for record in arc.read_records(stream):
                if isinstance(record, arc.CorruptRecord):
                    entry["problems"].append(
                        f"{record.problem} at byte {record.offset}"
                    )
                else:
                    warc_record = _to_warc_record(
                        record,
                        source,
                        warc_name,
                        originals_by_offset.get(record.offset),
                    )
                    sink.write(archive_files.compress_gzip_member(warc_record))
                    entry["records"] += 1
        yield entry | {"revisits": len(originals_by_offset)}

    revisits = _find_revisits_by_file(
        archives, col("date") if precedence is None else precedence, min_revisit_bytes
    )
    manifest = archive_files.map_archives(
        archives.join(revisits, "file_name", "left"), convert_archive, _MANIFEST_SCHEMA
    )
    return tables.write_table(manifest, output)
