"""A streaming source that discovers new files under a directory, regardless of their name, size or age.

Each offset is a scan (sweep) ID. During a scan, each task lists its shard of the top-level paths and everything below
them, and skips files already in its seen-files log (ledger). It logs new files before emitting them, so a retried task
or a replayed batch returns the same files. The driver never lists the directory; it only checks its modification time
to decide whether a scan is due.

If a stream restarts with a different shard layout, each new shard inherits its entries from the previous logs.
"""

import json
import math
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from rentlens.sources import storage
from rentlens.sources.listing import (
    LISTING,
    LISTING_LAYOUT,
    Entry,
    as_batches,
    entries,
    is_in_share,
)

DEFAULT_NUM_SHARDS = 8
RESCAN_INTERVAL_SECONDS = 60

_PAGE_SCHEMA = LISTING_LAYOUT.append(pa.field("sweep", pa.int64()))
# Maps each file name to its most recently logged size and modification time.
_FileVersions = Mapping[str, tuple[int, int]]


def _create_marker_file(path: str) -> None:
    filesystem, marker_path = storage.arrow_location(path)
    if not filesystem.get_file_info(marker_path).is_file:
        filesystem.create_dir(marker_path.rpartition("/")[0])
        filesystem.open_output_stream(marker_path).close()


def _get_latest_versions(pages: Iterable[pa.Table]) -> _FileVersions:
    columns = (
        page.select(["file_name", "length", "modified"]).to_pydict().values()
        for page in pages
    )
    return {
        name: (length, modified)
        for page in columns
        for name, length, modified in zip(*page, strict=True)
    }


@dataclass(frozen=True)
class _SeenFilesLog:
    """Log of the files seen by one shard, stored as one Parquet page per scan.

    Each new page compacts earlier pages that are not much larger and references the rest in its metadata. A few pages
    therefore cover the whole log, and each row is rewritten only a logarithmic number of times.
    """

    folder: str

    def page(self, scan_id: int) -> pa.Table | None:
        filesystem, page_path = storage.arrow_location(
            f"{self.folder}/{scan_id}.parquet"
        )
        if not filesystem.get_file_info(page_path).is_file:
            return None
        with filesystem.open_input_file(page_path) as file:
            return pq.ParquetFile(file).read(use_threads=False)

    def pages_until(self, scan_id: int) -> dict[int, pa.Table]:
        """Return the pages covering all files up to `scan_id`, oldest first. A batch that was never read has no page."""
        if (last_page := self.page(scan_id)) is not None:
            earlier_ids = json.loads(last_page.schema.metadata[b"earlier"])
            return {page_id: self.page(page_id) for page_id in earlier_ids} | {
                scan_id: last_page
            }
        pages = entries(self.folder, "", lambda name: name.endswith(".parquet"))
        prior_ids = [
            page_id
            for page in pages
            if (page_id := int(page.file_name.removesuffix(".parquet"))) < scan_id
        ]
        return self.pages_until(max(prior_ids)) if prior_ids else {}

    def enter(self, scan_id: int, rows: pa.Table, pages: dict[int, pa.Table]) -> None:
        """Write the page for a scan, unless another task attempt has already written it."""
        pages = dict(pages)
        while pages and len(pages[max(pages)]) <= 2 * len(rows):
            rows = pa.concat_tables([pages.pop(max(pages)), rows])
        filesystem, log_dir = storage.arrow_location(self.folder)
        filesystem.create_dir(log_dir)
        temp_path = f"{log_dir}/{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as sink:
            pq.write_table(
                rows.replace_schema_metadata({"earlier": json.dumps(list(pages))}), sink
            )
        if not filesystem.get_file_info(f"{log_dir}/{scan_id}.parquet").is_file:
            filesystem.move(temp_path, f"{log_dir}/{scan_id}.parquet")


@dataclass
class _ShardPartition(InputPartition):
    number: int
    previous_sweep: int
    sweep: int


class _DropFolderStreamReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        self._root = options["folder"]
        self._pattern = options["pattern"]
        self._ledger = options["ledger"]
        self._shares = int(options["shares"])
        self._rescan_seconds = float(options["rescanSeconds"])
        self._shared_levels = int(options.get("sharedLevels", 0))
        self._share_bytes = float(options.get("batchBytes") or math.inf) / self._shares
        self._settle_seconds = float(options.get("settleSeconds", 0))
        self._follows_changes = str(options.get("followChanges")).lower() == "true"
        # Each shard layout has its own logs, because a shard only tracks the files assigned to it.
        self._division = f"-of-{self._shares}" + (
            f"-to-level-{self._shared_levels}" if self._shared_levels else ""
        )
        self._offered = self._planned = self._folder_time = 0

    def initialOffset(self) -> dict:
        return {"sweep": 0}

    def latestOffset(self) -> dict:
        """Return the latest scan ID. IDs are timestamps because Spark does not give a restarted source its last offset."""
        now = time.time_ns()
        dir_mtime = storage.get_file_info(self._root).mtime_ns
        is_due = (
            dir_mtime != self._folder_time
            or now - self._offered >= self._rescan_seconds * 1e9
        )
        if is_due or storage.get_file_info(self._backlog_flag(self._offered)).is_file:
            self._offered, self._folder_time = max(now, self._planned + 1), dir_mtime
        return {"sweep": self._offered}

    def partitions(self, start: dict, end: dict) -> list[_ShardPartition]:
        self._planned = end["sweep"]
        return [
            _ShardPartition(shard_id, start["sweep"], end["sweep"])
            for shard_id in range(self._shares)
        ]

    def read(self, partition: _ShardPartition) -> Iterator[pa.RecordBatch]:
        log = _SeenFilesLog(f"{self._ledger}/share-{partition.number}{self._division}")
        scan_id = partition.sweep
        if scan_id == partition.previous_sweep:
            return iter(())
        if (page := log.page(scan_id)) is None:
            self._sweep(partition, log)
            page = log.page(scan_id)
        new_files = page.filter(pc.equal(page["sweep"], scan_id)).drop_columns("sweep")
        return iter(new_files.replace_schema_metadata().to_batches())

    def _sweep(self, shard: _ShardPartition, ledger: _SeenFilesLog) -> None:
        pages = ledger.pages_until(shard.previous_sweep)
        rows, last_scan_id = self._inherited(shard, max(pages, default=0))
        # When replaying a scan that ran under another shard layout, do not add new files to it.
        if last_scan_id < shard.sweep:
            unseen = self._unknown_files(
                "", shard.number, _get_latest_versions([*pages.values(), rows])
            )
            new_files = pa.Table.from_batches(
                as_batches(self._admitted(unseen, shard.sweep)), LISTING_LAYOUT
            )
            rows = pa.concat_tables(
                [
                    rows,
                    new_files.append_column(
                        "sweep", pa.repeat(shard.sweep, len(new_files))
                    ),
                ]
            )
        ledger.enter(shard.sweep, rows, pages)

    def _inherited(self, shard: _ShardPartition, since: int) -> tuple[pa.Table, int]:
        """Return this shard's entries that other layouts logged after scan `since`, and their latest scan ID."""
        parts = [_PAGE_SCHEMA.empty_table()]
        last_scan_id = since
        # Around a layout change, both layouts hold the previous scan, and either may have started this one.
        handover_markers = [
            f"{self._ledger}/handovers/{scan_id}"
            for scan_id in (shard.previous_sweep, shard.sweep)
        ]
        if 0 < since == shard.previous_sweep and not any(
            storage.get_file_info(path).is_file for path in handover_markers
        ):
            return parts[0], last_scan_id
        for other_log in entries(
            self._ledger,
            "",
            lambda name: "-of-" in name and not name.endswith(self._division),
        ):
            for page_id, page in (
                _SeenFilesLog(other_log.path).pages_until(shard.sweep).items()
            ):
                new_rows, last_scan_id = page.filter(
                    pc.greater(page["sweep"], since)
                ), max(last_scan_id, page_id)
                shard_mask = [
                    self._owns(shard.number, name)
                    for name in new_rows["file_name"].to_pylist()
                ]
                parts.append(new_rows.filter(pa.array(shard_mask, pa.bool_())))
        if last_scan_id > since:
            _create_marker_file(handover_markers[-1])
        return (
            pa.concat_tables(parts)
            .group_by(_PAGE_SCHEMA.names)
            .aggregate([])
            .sort_by("sweep"),
            last_scan_id,
        )

    def _owns(self, shard_id: int, name: str) -> bool:
        return is_in_share(
            "/".join(name.split("/")[: self._shared_levels + 1]), shard_id, self._shares
        )

    def _unknown_files(
        self, prefix: str, shard_id: int, seen: _FileVersions
    ) -> Iterator[Entry]:
        def should_include(name: str) -> bool:
            return (self._follows_changes or name not in seen) and self._owns(
                shard_id, name
            )

        for entry in entries(
            self._root,
            prefix,
            should_include,
            all_folders=prefix.count("/") < self._shared_levels,
        ):
            if entry.length is None:
                yield from self._unknown_files(entry.file_name, shard_id, seen)
            elif entry.matches([self._pattern]) and seen.get(entry.file_name) != (
                entry.length,
                entry.modified,
            ):
                yield entry

    def _admitted(self, candidates: Iterator[Entry], scan_id: int) -> Iterator[Entry]:
        """Yield files past the settle delay, up to the shard's byte limit. If any remain, request another scan."""
        total_bytes, has_backlog = 0, False
        for entry in candidates:
            if total_bytes >= self._share_bytes:
                has_backlog = True
                break
            # A modification time far in the future indicates clock skew and must not delay the file.
            if (
                self._settle_seconds
                and abs(time.time_ns() - entry.modified) < self._settle_seconds * 1e9
            ):
                has_backlog = True
            else:
                total_bytes += entry.length
                yield entry
        if has_backlog:
            _create_marker_file(self._backlog_flag(scan_id))

    def _backlog_flag(self, scan_id: int) -> str:
        return f"{self._ledger}/backlog/{scan_id}"


class DropFolderSource(DataSource):
    """The `drop_folder` data source. See `watch_files` for its options."""

    @classmethod
    def name(cls) -> str:
        return "drop_folder"

    def schema(self) -> str:
        return LISTING

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _DropFolderStreamReader(self.options)


def watch_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    ledger: str,
    shares: int = DEFAULT_NUM_SHARDS,
    rescan_seconds: float = RESCAN_INTERVAL_SECONDS,
    batch_bytes: int | None = None,
    shared_levels: int = 0,
    settle_seconds: float = 0,
    follow_changes: bool = False,
) -> DataFrame:
    """Return a stream with one `listing.list_files` row for each new file under `folder` that matches `pattern`.

    A trigger runs a scan when the directory's modification time changes, and at least every `rescan_seconds` to pick
    up files in subdirectories and on object stores. `ledger` is the directory for the seen-files logs and must be
    retained as long as the stream's checkpoint.

    Producers should write to a non-matching name and then rename. If they write in place, `settle_seconds` delays each
    file until it has been unmodified for that long. With `follow_changes`, a file is emitted again whenever its size
    or modification time changes, such as when a failed upload is retried. Every scan then has to stat every file.

    `shares` is the number of shards, each scanned by one task that holds its seen file names in memory. Use about one
    per million files. `batch_bytes` lets a long-running stream process a backlog in batches of about that size. Omit
    it for a stream that catches up and then stops, because such a stream scans only once.

    By default, each subdirectory is assigned to a single shard. If that causes skew, as with one directory per portal
    or per day, set `shared_levels` so that all tasks descend that many levels and shard the contents instead. Every
    task then lists all names on those levels. Both `shares` and `shared_levels` can change across restarts without
    producing duplicates.
    """
    storage.require_path_exists(spark, folder)
    spark.dataSource.register(DropFolderSource)
    paths = {
        "folder": storage.qualify_path(spark, folder),
        "ledger": storage.qualify_path(spark, ledger),
    }
    sharding = {"shares": shares, "sharedLevels": shared_levels}
    limits = {"rescanSeconds": rescan_seconds, "batchBytes": batch_bytes or ""}
    filters = {
        "pattern": pattern,
        "settleSeconds": settle_seconds,
        "followChanges": follow_changes,
    }
    return spark.readStream.format(DropFolderSource.name()).load(
        **paths, **sharding, **limits, **filters
    )
