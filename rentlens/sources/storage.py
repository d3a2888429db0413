"""Small-file utilities for any file system Spark is configured for: local, HDFS or an object store."""

import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` if `path` does not exist."""
    filesystem, hadoop_path = locate(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"There is nothing at {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as reported by file scans."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def arrow_location(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a path from `qualify_path` to an Arrow file system and path, for tasks, which cannot call the JVM."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def get_file_info(path: str) -> fs.FileInfo:
    """Return file metadata for a path from `qualify_path`, without calling the JVM."""
    filesystem, arrow_path = arrow_location(path)
    return filesystem.get_file_info(arrow_path)


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in `folder` that match a glob pattern."""
    filesystem, glob_path = locate(spark, f"{folder}/{pattern}")
    return [
        match.getPath().getName() for match in filesystem.globStatus(glob_path) or []
    ]


def get_last_file_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last matching name in sort order, if any, without fetching the others from the JVM."""
    filesystem, glob_path = locate(spark, f"{folder}/{pattern}")
    matches = filesystem.globStatus(glob_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    require_path_exists(spark, path)
    filesystem, hadoop_path = locate(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise `FileExistsError` if `path` already exists."""
    filesystem, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
