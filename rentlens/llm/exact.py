"""Exact deduplication as a stateful streaming query, in pure Spark SQL.

Two texts are duplicates if they are identical after removing ASCII whitespace. State is stored in RocksDB and never
expires. For each digest it holds the row count and the ID and locator of the retained row, but no text. The state
is an aggregation, so each task pre-aggregates its own duplicates and a heavily skewed key costs one row per task.

Whenever digests match, the texts are fetched by locator and compared in full. A digest that this check cannot
verify is flagged as `disputed`, and its rows are grouped by full text instead.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rentlens.llm.frames import (
    ROW_STRUCT_COLUMN,
    doc_id_sort_key,
    salted_join,
    unnest_rows,
    with_group_aggregates,
)
from rentlens.operators.lookups import prepare_lookup_side
from rentlens.session import default_settings, make_temp_path
from rentlens.sources import files, tables
from rentlens.sources.scratch import TempTable
from rentlens.streaming.batches import BatchId, start_foreach_batch

_WHITESPACE = " \t\n\v\f\r"
_LOCATOR_COLUMNS = ["file", "row"]
# RocksDB would otherwise preallocate megabytes of disk per partition, regardless of its key count.
_STATE_STORE_CONF = {"spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}


def normalise_text(text: Column) -> Column:
    """Remove all ASCII whitespace, treating null as an empty string."""
    text = coalesce(text, lit(""))
    for char in _WHITESPACE:
        text = replace(text, lit(char))
    return text


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _with_row_locator(source_df: DataFrame) -> DataFrame:
    """Select `doc_id`, `text`, the full row as a struct, and its locator (file path hash and row index)."""
    metadata = source_df.metadataColumn("_metadata")
    file_hash = xxhash64(metadata["file_path"]).alias("file")
    row_index = metadata["row_index"].alias("row")
    return source_df.select(
        "doc_id", "text", struct("*").alias(ROW_STRUCT_COLUMN), file_hash, row_index
    )


def _dedup_sort_key() -> Column:
    """Build the key whose minimum is retained in each group: most code points, then smallest ID, then locator."""
    negated_length = -zeroifnull(length("text"))
    return struct(
        negated_length.alias("shortness"),
        doc_id_sort_key().alias("id"),
        *_LOCATOR_COLUMNS,
        "doc_id",
    )


def _dedup_aggregates() -> list[Column]:
    return [F.min("claim").alias("keeper"), count("*").alias("group_size")]


@dataclass(frozen=True)
class ExactDeduplicator:
    """Incrementally deduplicate the Parquet files at `source`, which must not be moved, modified or deleted.

    The stream's checkpoint, state and results are stored under `path`. `digest` maps a normalised text to its
    state key; results are exact even if digests collide.
    """

    spark: SparkSession
    source: str
    schema: StructType
    path: str
    digest: Callable[[Column], Column] = sha256

    @classmethod
    def run_over(cls, spark: SparkSession, source: str) -> "ExactDeduplicator":
        """Process all files currently at `source`, with fresh state in the shared temp directory."""
        deduplicator = cls(
            spark,
            source,
            spark.read.parquet(source).schema,
            make_temp_path(spark, "exact-dedup"),
        )
        deduplicator.start().awaitTermination()
        return deduplicator

    def start(
        self, interval: str | None = None, batch_bytes: int = files.MAX_BATCH_BYTES
    ) -> StreamingQuery:
        """Start or resume the stream. Without an `interval`, it stops after processing all available data."""
        # A file stream source only accepts a single file as a glob pattern.
        glob_pattern = re.sub(r"([^/]+)/*$", r"{\1}", self.source)
        new_rows = self._arrivals(
            files.create_stream_reader(self.spark, batch_bytes)
            .schema(self.schema)
            .parquet(glob_pattern)
        )
        with default_settings(self.spark, _STATE_STORE_CONF):
            return start_foreach_batch(
                self._with_state(new_rows),
                self._record,
                f"{self.path}/progress",
                interval,
            )

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and the locator for every processed row.

        Each duplicate group retains the row with the most code points, with ties broken by smallest ID (nulls
        last). If rows tie on both, exactly one is `kept`. Null, empty and whitespace-only texts form one group.
        Texts are compared in full regardless of length, and an empty source gives an empty result.
        """
        results = self._findings()
        state_updates = results.filter("keeper IS NOT NULL").groupBy("digest")
        latest_state = state_updates.agg(
            F.min("keeper").alias("keeper"),
            *[F.max(name).alias(name) for name in ("group_size", "disputed")],
        )
        rows = salted_join(
            results.filter("claim IS NOT NULL").select("digest", "claim"),
            latest_state,
            ["digest"],
            ["claim"],
        )
        resolved = rows.filter("NOT disputed").drop("disputed")
        if not results.filter("disputed").isEmpty():
            texts = self._fetch(rows.filter("disputed").select("digest", "claim"))
            resolved = resolved.unionByName(
                with_group_aggregates(
                    texts, ["normal"], _dedup_aggregates(), ["claim"]
                ).drop("normal")
            )
        keep_id = col("keeper.doc_id").alias("keep_id")
        is_kept = (col("claim") == col("keeper")).alias("kept")
        return resolved.select(
            "claim.doc_id",
            keep_id,
            "group_size",
            is_kept,
            "digest",
            "claim.file",
            "claim.row",
        )

    def kept_rows(self) -> DataFrame:
        """Return the deduplicated rows with all their original columns."""
        kept_locators = prepare_lookup_side(
            self.decisions().filter("kept").select(_LOCATOR_COLUMNS)
        )
        return unnest_rows(
            _with_row_locator(self._scan()).join(
                kept_locators, _LOCATOR_COLUMNS, "left_semi"
            )
        )

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.source)

    def _arrivals(self, source_df: DataFrame) -> DataFrame:
        return _with_row_locator(source_df).select(
            self.digest(normalise_text(col("text"))).alias("digest"),
            _dedup_sort_key().alias("claim"),
        )

    @staticmethod
    def _with_state(new_rows: DataFrame) -> DataFrame:
        """Union the new rows with the updated state of each of their digests."""
        return new_rows.unionByName(
            new_rows.groupBy("digest").agg(*_dedup_aggregates()),
            allowMissingColumns=True,
        )

    def _findings(self) -> DataFrame:
        if version := tables.get_current_version(self.spark, self.path):
            return tables.read_version(self.spark, version)
        return (
            self._with_state(self._arrivals(self._scan()))
            .limit(0)
            .withColumn("disputed", lit(False))
        )

    def _fetch(self, candidates: DataFrame) -> DataFrame:
        """Look up each row's normalised text by locator and add it as `normal`. Only referenced files are read."""
        lookup = prepare_lookup_side(candidates.select("*", "claim.file", "claim.row"))
        # Safe to collect: one number per file is less than Spark's own file index holds for the source.
        file_hash_literals = [
            f"{file_hash}L"
            for (file_hash,) in lookup.select("file").distinct().collect()
        ]
        # A predicate on the file path alone prunes the file listing before any task starts.
        source_rows = _with_row_locator(self._scan()).filter(
            f"file IN ({', '.join(file_hash_literals) or 'NULL'})"
        )
        return source_rows.join(lookup, _LOCATOR_COLUMNS).select(
            *candidates.columns, normalise_text(col("text")).alias("normal")
        )

    def _disputed(self, batch: DataFrame) -> DataFrame:
        """Return digests with a hash collision, or whose retained row was replaced by a new one without comparison."""
        new_rows = batch.filter("claim IS NOT NULL").select("digest", "claim")
        duplicate_groups = batch.filter("group_size > 1").select(
            "digest", "keeper", "group_size"
        )
        candidates = salted_join(
            new_rows, duplicate_groups.select("digest"), ["digest"], ["claim"]
        )
        texts = self._fetch(
            candidates.union(duplicate_groups.select("digest", "keeper")).distinct()
        )
        collisions = (
            texts.select("digest", "normal")
            .distinct()
            .groupBy("digest")
            .count()
            .filter("count > 1")
        )
        batch_stats = new_rows.groupBy("digest").agg(
            F.min("claim").alias("best"), count("*").alias("new")
        )
        replaced = duplicate_groups.join(batch_stats, "digest").filter(
            "best = keeper AND new < group_size"
        )
        return collisions.select("digest").union(replaced.select("digest")).distinct()

    def _record(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Verify a micro-batch's digest matches and commit its results. Idempotent if the batch is replayed."""
        batch = TempTable(batch_df, "exact-dedup-batch")
        version = tables.get_current_version(self.spark, self.path)
        if not version or tuple(version.note["batch"]) != batch_id:
            disputed_digests = self._disputed(batch.rows).withColumn(
                "disputed", lit(True)
            )
            state_updates = batch.rows.filter("keeper IS NOT NULL").join(
                disputed_digests, "digest", "left"
            )
            results = state_updates.unionByName(
                batch.rows.filter("keeper IS NULL"), allowMissingColumns=True
            ).fillna(False)
            data_dir = tables.generate_data_dir_name()
            results.write.parquet(f"{self.path}/{data_dir}")
            existing_dirs = version.folders if version else []
            commit_metadata = {"schema": results.schema.jsonValue(), "batch": batch_id}
            tables.commit(
                self.spark,
                self.path,
                version,
                [*existing_dirs, data_dir],
                commit_metadata,
            )
        batch.discard()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows `ExactDeduplicator` retains, unchanged. Stages `docs` in the shared temp directory first."""
    staging_path = make_temp_path(docs.sparkSession, "exact-dedup-input")
    docs.write.parquet(staging_path)
    return ExactDeduplicator.run_over(docs.sparkSession, staging_path).kept_rows()
