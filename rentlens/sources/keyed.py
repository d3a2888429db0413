"""Upserts into a Parquet table that holds one row per key."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rentlens.operators.dedupe import first_per_key, last_per_key
from rentlens.operators.lookups import Lookup, prepare_lookup_side
from rentlens.sources import storage, tables
from rentlens.sources.tables import TableVersion

_LOAD = "_load"
_WRITER = "_writer"
_BUCKET = "bucket_of_key"
# Above this average number of rows per key, deduplicating before repartitioning is worth the extra shuffle.
_FEW_COPIES = 4
MAX_PENDING_LOADS = 64
MAX_BUCKETS = 1 << 16


def _parts(rows: int, rows_per_partition: int) -> int:
    """Return a power-of-two partition count, so that finer hash partitions nest within coarser ones."""
    return min(1 << (rows // rows_per_partition).bit_length(), MAX_BUCKETS)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the last row by `order` per non-null key, or the first if `keep_first`.

    Ties on `order` are broken by load order. An upsert writes only its own rows, which are merged with
    the base at read time, so frequent small loads do not rewrite a large table.
    Pending loads are compacted into one at `MAX_PENDING_LOADS`, and into a new base once they reach its size.
    A base or load larger than `bucket_rows` is bucketed by key hash, so lookups can prune buckets.
    Each task then ranks and writes at most about `task_rows` rows, regardless of the shuffle partition count.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order: Sequence[str] = ()
    keep_first: bool = False
    bucket_rows: int = 1 << 18
    task_rows: int = 1 << 16

    def exists(self) -> bool:
        return tables.get_current_version(self.spark, self.path) is not None

    def create(self, rows: DataFrame) -> None:
        """Create the table from `rows` if it does not exist. Keys must be unique."""
        if not self.exists():
            size = rows.count()
            self._write(
                None,
                self._divided(rows.withColumn(_LOAD, lit(0)), size),
                size,
                kept=0,
                batches={},
            )

    def read(self) -> DataFrame:
        """Return the current row for every key. The base's value columns are scanned once and never ranked."""
        version = tables.require_current_version(self.spark, self.path)
        base_df = self._stored(version, slice(1))
        pending_df = self._stored(version, slice(1, None))
        if len(version.folders) == 1:
            return base_df.drop(_LOAD)
        changed_keys_df = self._changed_keys(version)
        keys = list(self.keys)
        updates_df = self._winners(pending_df.join(changed_keys_df, keys, "left_semi"))
        return (
            base_df.join(changed_keys_df, keys, "left_anti")
            .unionByName(updates_df)
            .select(base_df.columns)
            .drop(_LOAD)
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`."""
        version = tables.require_current_version(self.spark, self.path)
        lookup_df = prepare_lookup_side(keys_df.select(*self.keys).distinct())
        return self._winners(self._rows_of(version, slice(None), lookup_df)).drop(_LOAD)

    def upsert(self, rows: DataFrame, *, batch: tuple[str, int] | None = None) -> None:
        """Upsert `rows` atomically.

        `batch` is a (stream name, batch ID) pair. Batches that are empty or already applied are skipped.
        """
        version = tables.get_current_version(self.spark, self.path)
        last_batch_ids = dict(version.note["batches"]) if version else {}
        if batch:
            stream_name, batch_id = batch
            if batch_id <= last_batch_ids.get(stream_name, -1):
                return
            last_batch_ids[stream_name] = batch_id
        load_df = rows.withColumn(_LOAD, lit(version.number if version else 0))
        num_retained_dirs = self._folders_to_keep(version) if version else 0
        if version:
            load_df = self._stored(version, slice(num_retained_dirs, None)).unionByName(
                load_df
            )
        # Counting reads only the key columns, and avoids having to rewrite a large load to bucket it.
        key_counts_df = load_df.groupBy(*self.keys).agg(count("*").alias("_copies"))
        num_keys, num_rows, max_rows_per_key = key_counts_df.agg(
            count("*"), F.sum("_copies"), F.max("_copies")
        ).first()
        if version and batch and not num_keys:
            return
        if (
            num_keys > self.bucket_rows
            and num_rows <= _FEW_COPIES * num_keys
            and max_rows_per_key <= self.task_rows
        ):
            deduped_df = self._winners(self._divided(load_df, num_rows), _WRITER)
        else:
            deduped_df = self._divided(self._winners(load_df), num_keys)
        self._write(version, deduped_df, num_keys, num_retained_dirs, last_batch_ids)

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(buckets)).alias(_BUCKET)

    def _stored(
        self,
        version: TableVersion,
        folders: slice,
        bucket_ids: Collection[int] | None = None,
    ) -> DataFrame:
        """Read `folders`, optionally pruned to the buckets that cover `bucket_ids` (key hashes modulo `MAX_BUCKETS`)."""
        paths = []
        for data_dir in version.folders[folders]:
            if data_dir not in version.note.get("buckets", {}):
                paths.append(f"{self.path}/{data_dir}")
                continue
            num_buckets, non_empty = version.note["buckets"][data_dir]
            to_read = (
                non_empty
                if bucket_ids is None
                else {bucket % num_buckets for bucket in bucket_ids}.intersection(
                    non_empty
                )
            )
            paths += [
                f"{self.path}/{data_dir}/{_BUCKET}={bucket}" for bucket in to_read
            ]
        return self.spark.read.schema(
            StructType.fromJson(version.note["schema"])
        ).parquet(*paths)

    def _changed_keys(self, version: TableVersion) -> DataFrame:
        """Return the keys whose current row is in a pending load, ready to join. Reads only key and ordering columns."""
        rank_cols = [*self.keys, *self.order, _LOAD]
        pending_df = self._stored(version, slice(1, None))
        pending_keys = Lookup.of(pending_df.select(*self.keys).distinct())
        if not self.order and not self.keep_first:
            return pending_keys.side
        base_df = self._rows_of(version, slice(1), pending_keys.side).select(
            *rank_cols, lit(False).alias("_pending")
        )
        deduped_df = self._winners(
            base_df.union(pending_df.select(*rank_cols, lit(True)))
        )
        # This is a subset of the pending keys, so their measured size is a valid upper bound.
        return replace(
            pending_keys, rows=deduped_df.filter("_pending").select(*self.keys)
        ).side

    def _rows_of(
        self, version: TableVersion, folders: slice, keys_df: DataFrame
    ) -> DataFrame:
        bucket_ids = None
        if version.note.get("buckets"):
            cast_keys_df = keys_df.to(
                self._stored(version, slice(0)).select(*self.keys).schema
            )
            bucket_ids = [
                bucket
                for (bucket,) in cast_keys_df.select(self._bucket(MAX_BUCKETS))
                .distinct()
                .collect()
            ]
        return self._stored(version, folders, bucket_ids).join(
            keys_df, list(self.keys), "left_semi"
        )

    def _winners(self, rows: DataFrame, *within: str) -> DataFrame:
        deduplicate = first_per_key if self.keep_first else last_per_key
        return deduplicate(rows, [*self.keys, *within], [*self.order, _LOAD])

    def _divided(self, rows: DataFrame, size: int) -> DataFrame:
        """Repartition by writer task if `size` exceeds one bucket. Ranking within a writer needs no further shuffle."""
        if size <= self.bucket_rows:
            return rows
        # Partitioning more finely on the same hash gives each task part of a single bucket. Hashing the bucket IDs
        # would give some tasks several whole buckets.
        num_writers = _parts(size, min(self.bucket_rows, self.task_rows))
        return rows.withColumn(
            _WRITER, self._bucket(num_writers).cast("int")
        ).repartitionById(num_writers, _WRITER)

    @staticmethod
    def _folders_to_keep(version: TableVersion) -> int:
        base_count, *pending_counts = version.note["rows"]
        if sum(pending_counts) >= base_count:
            return 0
        return 1 if len(pending_counts) >= MAX_PENDING_LOADS else len(version.folders)

    def _write(
        self,
        previous: TableVersion | None,
        rows: DataFrame,
        size: int,
        kept: int,
        batches: dict[str, int],
    ) -> None:
        retained_dirs, row_counts = (
            (previous.folders[:kept], previous.note["rows"][:kept])
            if kept
            else ([], [])
        )
        buckets = {
            name: layout
            for name in retained_dirs
            if (layout := previous.note.get("buckets", {}).get(name))
        }
        data_dir = tables.generate_data_dir_name()
        rows = rows.drop(_WRITER)
        location = f"{self.path}/{data_dir}"
        if size <= self.bucket_rows:
            rows.write.parquet(location)
        else:
            num_buckets = _parts(size, self.bucket_rows)
            rows.select("*", self._bucket(num_buckets)).write.partitionBy(
                _BUCKET
            ).parquet(location)
            bucket_dirs = storage.names(self.spark, location, f"{_BUCKET}=*")
            buckets[data_dir] = num_buckets, [
                int(name.partition("=")[2]) for name in bucket_dirs
            ]
        metadata = {
            "schema": rows.schema.jsonValue(),
            "rows": [*row_counts, size],
            "buckets": buckets,
            "batches": batches,
        }
        tables.commit(
            self.spark, self.path, previous, [*retained_dirs, data_dir], metadata
        )
