"""Tests for distributing an archive file listing across tasks."""

from pyspark.sql.functions import spark_partition_id

from rentlens.llm.archive_files import map_archives


def test_file_listing_is_evaluated_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    files_df = spark.range(3, numPartitions=1).selectExpr(
        "string(id) AS file_name", "string(id) AS path"
    )
    listing = files_df.mapInArrow(count_rows, files_df.schema)
    result_df = map_archives(
        listing, lambda archive: [{"name": archive["file_name"]}], "name string"
    )
    partition_by_file = dict(result_df.select("name", spark_partition_id()).collect())
    assert (
        sorted(partition_by_file) == ["0", "1", "2"]
        and len(set(partition_by_file.values())) == 3
    )
    assert row_counter.value == 3
