"""Temporary tables for iterative jobs, which must not accumulate every iteration's data on disk."""

from pyspark.sql import DataFrame

from rentlens.session import default_settings, make_temp_path
from rentlens.sources import storage

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A row may hold megabytes of packed arrays, so keep row groups small and check their size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


class TempTable:
    """A temporary Parquet table in its own subdirectory of the checkpoint directory, so it survives executor loss."""

    def __init__(self, rows: DataFrame, label: str):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = make_temp_path(self._spark, label)
        self.append(rows)

    @property
    def rows(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folder)

    def append(self, rows: DataFrame) -> None:
        """Append `rows` and clean up the shuffle files used to compute them."""
        with default_settings(self._spark, SHUFFLE_CLEANUP_CONF):
            rows.write.options(**_LARGE_ROW_PARQUET_OPTIONS).mode("append").parquet(
                self._folder
            )

    def discard(self) -> None:
        """Delete the table's directory. Any DataFrame derived from it must already be materialized."""
        filesystem, hadoop_path = storage.locate(self._spark, self._folder)
        filesystem.delete(hadoop_path, True)
