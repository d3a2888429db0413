"""Tests for executor-side file listing and the streaming source built on it. All test files are synthetic."""

import os
import random
import time
from pathlib import Path

import pytest
from pyarrow import fs

from rentlens.sources import files, storage
from rentlens.sources.drop_folder import DropFolderSource, _SeenFilesLog, watch_files
from rentlens.streaming.batches import start_foreach_batch


def drop(folder: Path, *names: str, content: str = "0123456789") -> None:
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (temp_file := folder / f"{name}.part").write_text(content)
        temp_file.rename(folder / name)


class Source:
    """Test harness that calls the source's stream reader the same way Spark does."""

    def __init__(self, root: Path, **options: object):
        (root / "drop").mkdir(exist_ok=True)
        path_options = {
            "folder": f"file:{root}/drop",
            "ledger": f"file:{root}/ledger",
            "pattern": "*.json",
        }
        self.reader = DropFolderSource(
            {**path_options, "shares": 3, "rescanSeconds": 0, **options}
        ).streamReader(None)
        self.offsets = [self.reader.initialOffset()]

    def restarted(self, root: Path, **options: object) -> "Source":
        new_source = Source(root, **options)
        new_source.offsets = list(self.offsets)
        return new_source

    def batch(self, batch_id: int) -> list[str]:
        outputs = (
            self.reader.read(partition)
            for partition in self.reader.partitions(
                *self.offsets[batch_id : batch_id + 2]
            )
        )
        return sorted(
            name
            for output in outputs
            for record_batch in output
            for name in record_batch["file_name"].to_pylist()
        )

    def sweep(self) -> list[str]:
        self.offsets.append(self.reader.latestOffset())
        return self.batch(len(self.offsets) - 2)


def test_permission_error_is_not_treated_as_missing_file(monkeypatch):
    class PermissionDeniedFileSystem:
        def open_input_stream(self, *_, **__):
            raise PermissionError

    monkeypatch.setattr(
        storage, "arrow_location", lambda path: (PermissionDeniedFileSystem(), path)
    )
    with pytest.raises(PermissionError):
        files.whole_file({"path": "a.json"})


def test_files_are_emitted_once_and_replay_returns_original_batch(tmp_path):
    source = Source(tmp_path)
    drop(tmp_path / "drop", "a.json", "b.json", "old/c.json", "d.tmp")
    assert source.sweep() == ["a.json", "b.json", "old/c.json"]
    drop(tmp_path / "drop", "a.json", "old/deep/e.json")
    os.utime(tmp_path / "drop/old/deep/e.json", (0, 0))
    assert source.batch(0) == ["a.json", "b.json", "old/c.json"]
    assert [source.sweep(), source.sweep()] == [["old/deep/e.json"], []]


@pytest.mark.parametrize("is_mounted", [True, False], ids=["mounted", "object store"])
@pytest.mark.parametrize(("crowded", "levels"), [("portal", 1), ("portal/monday", 2)])
def test_large_subfolder_is_balanced_across_partitions(
    tmp_path, monkeypatch, crowded, levels, is_mounted
):
    if not is_mounted:
        store = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(
            storage, "arrow_location", lambda path: (store, path.removeprefix("file:/"))
        )
    source = Source(tmp_path, shares=4, sharedLevels=levels)
    names = [
        *(f"{crowded}/{i}.json" for i in range(200)),
        "top.json",
        "a/b.json",
        f"{crowded}/c/d/e.json",
    ]
    drop(tmp_path / "drop", *names)
    assert source.sweep() == sorted(names)
    partition_sizes = [
        sum(map(len, source.reader.read(partition)))
        for partition in source.reader.partitions(*source.offsets)
    ]
    assert max(partition_sizes) <= 70
    drop(tmp_path / "drop", f"{crowded}/7.json", f"{crowded}/late.json")
    assert [source.sweep(), source.sweep()] == [[f"{crowded}/late.json"], []]


def test_in_progress_file_is_deferred_and_triggers_rescan(tmp_path):
    source = Source(tmp_path, rescanSeconds=3600, settleSeconds=600)
    now = time.time()
    drop(tmp_path / "drop", "growing.json", "settled.json", "wrong clock.json")
    os.utime(tmp_path / "drop/settled.json", (0, now - 601))
    os.utime(tmp_path / "drop/wrong clock.json", (0, now + 86_400))
    assert [source.sweep(), source.sweep()] == [
        ["settled.json", "wrong clock.json"],
        [],
    ]
    os.utime(tmp_path / "drop/growing.json", (0, now - 601))
    assert [source.sweep(), source.sweep()] == [["growing.json"], []]
    assert source.offsets[-1] == source.offsets[-2]


def test_follow_changes_emits_file_once_per_change_including_reverts(tmp_path):
    source = Source(tmp_path, followChanges=True)
    drop(tmp_path / "drop", "steady.json")
    source.sweep()
    for content, mtime in [("[", 1), ("[]", 1), ("{}", 2), ("[", 1)]:
        drop(tmp_path / "drop", "a/b.json", content=content)
        os.utime(tmp_path / "drop/a/b.json", (0, mtime))
        assert [source.sweep(), source.sweep()] == [["a/b.json"], []]


@pytest.mark.parametrize("seed", range(5))
def test_repartitioning_does_not_duplicate_files_or_change_replays(tmp_path, seed):
    rng = random.Random(seed)
    source = Source(tmp_path, followChanges=True)
    for length in range(1, 16):
        names = {
            f"{rng.choice(['', 'a/', 'a/b/', 'c/d/e/'])}{rng.randrange(20)}.json"
            for _ in range(8)
        }
        previous_batch = source.batch(len(source.offsets) - 2) if length > 1 else None
        drop(tmp_path / "drop", *names, content="x" * length)
        partition_options = {
            "shares": rng.choice([1, 2, 12]),
            "sharedLevels": rng.randrange(3),
        }
        source = source.restarted(tmp_path, followChanges=True, **partition_options)
        if previous_batch and rng.random() < 0.5:
            assert source.batch(len(source.offsets) - 2) == previous_batch
        assert source.sweep() == sorted(names)


def test_interrupted_scan_loses_no_files_after_repartitioning(tmp_path):
    source = Source(tmp_path)
    names = [f"{i:02d}.json" for i in range(30)]
    drop(tmp_path / "drop", *names)
    source.offsets.append(source.reader.latestOffset())
    source.reader.read(source.reader.partitions(*source.offsets)[0])
    source = source.restarted(tmp_path, shares=5)
    replayed = source.batch(0)
    assert 0 < len(replayed) < 30 and sorted(replayed + source.sweep()) == names


def test_files_from_unread_batch_are_emitted_in_next_batch(tmp_path):
    source = Source(tmp_path)
    drop(tmp_path / "drop", "a.json")
    source.sweep()
    drop(tmp_path / "drop", "b.json")
    source.offsets.append(source.reader.latestOffset())
    assert source.sweep() == ["b.json"]


def test_scans_until_backlog_is_drained_then_idles(tmp_path):
    source = Source(tmp_path, rescanSeconds=3600, batchBytes=60)
    names = [f"{i:02d}.json" for i in range(30)]
    drop(tmp_path / "drop", *names)
    batches = list(iter(source.sweep, []))
    assert sorted(sum(batches, [])) == names and max(map(len, batches)) == 6
    assert source.offsets[-1] == source.offsets[-2]


def test_scan_reads_few_pages_of_long_seen_files_log(tmp_path):
    source = Source(tmp_path, shares=1)
    for i in range(100):
        drop(tmp_path / "drop", f"{i}.json")
        assert [source.sweep(), source.sweep()] == [[f"{i}.json"], []]
    pages = _SeenFilesLog(f"file:{tmp_path}/ledger/share-0-of-1").pages_until(
        source.offsets[-1]["sweep"]
    )
    assert len(pages) <= 8 and sum(map(len, pages.values())) == 100


@pytest.mark.parametrize("levels", [0, 1])
def test_stream_discovers_new_files_and_restarts_without_duplicates(
    spark, tmp_path, levels
):
    folder, collected_rows = tmp_path / "drop", []
    folder.mkdir()

    def start_query(interval: str | None):
        options = {"shares": 2, "rescan_seconds": 1, "shared_levels": levels}
        stream_df = watch_files(
            spark, str(folder), "*.json", str(tmp_path / "ledger"), **options
        )
        return start_foreach_batch(
            stream_df,
            lambda batch_df, _: collected_rows.extend(batch_df.collect()),
            f"{tmp_path}/progress",
            interval,
        )

    query = start_query("100 milliseconds")
    for count, name in enumerate(["1.json", "old/2.json", "old/3.json"], 1):
        drop(folder, name)
        deadline = time.monotonic() + 120
        while len(collected_rows) < count and time.monotonic() < deadline:
            query.awaitTermination(0.1)
    while (
        not query.lastProgress
        or query.lastProgress.numInputRows
        or query.status["isTriggerActive"]
    ):
        query.awaitTermination(0.05)
    query.stop()
    drop(folder, "4.json")
    start_query(None).awaitTermination()
    assert [row.file_name for row in collected_rows] == [
        "1.json",
        "old/2.json",
        "old/3.json",
        "4.json",
    ]
