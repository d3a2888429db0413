"""Atomic, versioned publishing of results, so that readers never see a partial write.

Each result is written to a new data directory under its path. A small numbered commit file in `_commits`
then points to that directory, and the highest number is the current version. Nothing is overwritten or
deleted, so an interrupted job leaves the previous version intact, and a job can read the table it is replacing.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentlens.sources import storage


@dataclass(frozen=True)
class TableVersion:
    """A committed version of a result: its data directories and commit metadata (`note`)."""

    path: str
    number: int
    folders: Sequence[str]
    note: Mapping[str, Any]

    @property
    def locations(self) -> list[str]:
        return [f"{self.path}/{data_dir}" for data_dir in self.folders]


def get_current_version(spark: SparkSession, path: str) -> TableVersion | None:
    """Return the latest committed version under `path`, or None if there is none."""
    commit_file = storage.get_last_file_name(spark, f"{path}/_commits", "*.json")
    if commit_file is None:
        return None
    entry = json.loads(storage.read_text(spark, f"{path}/_commits/{commit_file}"))
    return TableVersion(
        path, int(commit_file.removesuffix(".json")), entry["folders"], entry["note"]
    )


def require_current_version(spark: SparkSession, path: str) -> TableVersion:
    """Return the latest committed version under `path`, or raise `FileNotFoundError`."""
    version = get_current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published under {path}")
    return version


def generate_data_dir_name() -> str:
    """Generate a unique data directory name for a new version."""
    return f"data-{uuid.uuid4().hex}"


def commit(
    spark: SparkSession,
    path: str,
    previous: TableVersion | None,
    folders: Sequence[str],
    note: Mapping[str, Any],
) -> TableVersion:
    """Commit `folders` as the version after `previous`. Fails if a concurrent writer has committed first."""
    version_number = previous.number + 1 if previous else 1
    entry = json.dumps({"folders": list(folders), "note": dict(note)})
    storage.create_text_file(
        spark, f"{path}/_commits/{version_number:012d}.json", entry
    )
    return TableVersion(path, version_number, folders, note)


def publish_version(
    spark: SparkSession, path: str, write: Callable[[str], None], **note: Any
) -> TableVersion:
    """Call `write` with a new data directory, then commit it as the current version under `path`."""
    previous = get_current_version(spark, path)
    data_dir = generate_data_dir_name()
    write(f"{path}/{data_dir}")
    return commit(spark, path, previous, [data_dir], note)


def list_unreferenced_dirs(spark: SparkSession, path: str) -> list[str]:
    """List the data directories under `path` that the current version does not use, for a retention policy to expire."""
    active_dirs = require_current_version(spark, path).folders
    return [
        f"{path}/{name}"
        for name in storage.names(spark, path, "data-*")
        if name not in active_dirs
    ]


def read_version(
    spark: SparkSession, version: TableVersion, folders: slice = slice(None)
) -> DataFrame:
    """Read a table version, optionally limited to a slice of its data directories."""
    return spark.read.schema(StructType.fromJson(version.note["schema"])).parquet(
        *version.locations[folders]
    )


def write_table(rows: DataFrame, path: str, **note: Any) -> DataFrame:
    """Publish `rows` as Parquet, replacing any existing table at `path`, and read the new version back."""
    spark = rows.sparkSession
    return read_version(
        spark,
        publish_version(
            spark, path, rows.write.parquet, schema=rows.schema.jsonValue(), **note
        ),
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table published by `write_table`, falling back to plain Parquet."""
    version = get_current_version(spark, path)
    return read_version(spark, version) if version else spark.read.parquet(path)


def get_input_path(tables: str, name: str) -> str:
    """Return the path of the input table `name` in the directory `tables`."""
    return f"{tables}/{name}.parquet"


def read_input_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the input table `name` from the directory `tables`."""
    return spark.read.parquet(get_input_path(tables, name))


def write_json_document(
    spark: SparkSession, path: str, document: Mapping[str, Any], **note: Any
) -> None:
    """Publish a small JSON document, such as model settings."""
    text = json.dumps(document, indent=2)
    publish_version(
        spark,
        path,
        lambda location: storage.create_text_file(
            spark, f"{location}/document.json", text
        ),
        **note,
    )


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the latest document published by `write_json_document`."""
    return json.loads(
        storage.read_text(
            spark, f"{require_current_version(spark, path).locations[0]}/document.json"
        )
    )
