"""Helpers for starting streaming queries and making their micro-batches idempotent.

Every job takes a trigger `interval` such as '1 minute'. Without one it processes the available data and stops,
and the next run resumes from its checkpoint.
"""

import json
import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rentlens.schemas import SIGHTING_SCHEMA
from rentlens.session import default_settings, is_local_mode
from rentlens.sources import files, storage, tables

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Without this, a Python source with an availableNow trigger would stop after replaying a failed batch.
_AVAILABLE_NOW_CONF = {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"}

# The streaming query ID, which is stable for the lifetime of the checkpoint, and the micro-batch number.
BatchId = tuple[str, int]


def read_sightings_stream(
    spark: SparkSession, input_dir: str, batch_bytes: int = files.MAX_BATCH_BYTES
) -> DataFrame:
    """Read scraped records from the Parquet files in `input_dir` as a stream."""
    return (
        files.create_stream_reader(spark, batch_bytes)
        .schema(SIGHTING_SCHEMA)
        .parquet(input_dir)
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query. There is no watermark, so state is unbounded and stored off-heap by default."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # Spark cannot coalesce a stateful stream's shuffle partitions, and the default of 200 overloads one machine.
    local_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(
        spark,
        _STATE_STORE_CONF
        | _AVAILABLE_NOW_CONF
        | (local_conf if is_local_mode(spark) else {}),
    ):
        query = writer.option("checkpointLocation", checkpoint_dir).start()
        # The query thread reads some settings from this session, so wait for it to initialize before restoring them.
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(0.01)
    return query


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, BatchId], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `handler` at least once with the new or updated rows of each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = json.loads(
            storage.read_text(batch_df.sparkSession, f"{checkpoint_dir}/metadata")
        )["id"]
        handler(batch_df, (query_id, batch_number))

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(stream.sparkSession, writer, checkpoint_dir, interval)


def start_deduplicated_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, BatchId], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Like `start_foreach_batch`, but pass each distinct row to `handler` only in the batch where it first appears.

    A row is new if its count in the batch equals its cumulative count. Unlike `dropDuplicates`, counting
    is an aggregation, so each task combines its duplicates before the shuffle.
    """
    columns = stream.columns

    def process_new_rows(counts_df: DataFrame, batch: BatchId) -> None:
        prior_counts = counts_df.groupBy(columns).agg(
            F.sum("_copies").alias("_earlier")
        )
        handler(prior_counts.filter("_earlier = 0").select(columns), batch)

    total_counts = stream.groupBy(columns).agg(count("*").alias("_copies"))
    return start_foreach_batch(
        total_counts.union(stream.withColumn("_copies", lit(-1))),
        process_new_rows,
        checkpoint_dir,
        interval,
    )


def merge_into_summary(
    increments: DataFrame,
    keys: Sequence[str],
    path: str,
    batch: BatchId,
    derived_columns: dict[str, Column] | None = None,
) -> None:
    """Add a batch's increments to the summary table at `path`, unless the batch is already committed.

    All columns except `keys` are summed. Groups whose totals are all 0 are dropped, and `derived_columns` are added.
    """
    spark = increments.sparkSession
    version = tables.get_current_version(increments.sparkSession, path)
    if version and version.note["batch"][0] != batch[0]:
        raise RuntimeError(
            f"The totals at {path} come from other saved progress; adding to them would count twice."
        )
    if version and version.note["batch"][1] == batch[1]:
        # Spark commits a batch's state only after all of its rows have been consumed.
        increments.write.format("noop").mode("append").save()
        return
    if version:
        increments = increments.unionByName(
            tables.read_version(spark, version).select(increments.columns)
        )
    measures = [name for name in increments.columns if name not in keys]
    totals = increments.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    nonzero_totals = totals.filter(" OR ".join(f"{name} != 0" for name in measures))
    tables.write_table(
        nonzero_totals.withColumns(derived_columns or {}), path, batch=batch
    )
