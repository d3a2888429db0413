"""Pass tables between jobs as JSON Lines, preserving values and types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, to_json
from pyspark.sql.types import StructType

from rentlens.sources import tables


def write_json_records(df: DataFrame, path: str) -> None:
    """Publish one JSON object per row. Null fields are omitted; the schema is stored in the commit metadata."""
    lines_df = df.select(to_json(struct("*")))
    tables.publish_version(
        df.sparkSession, path, lines_df.write.text, schema=df.schema.jsonValue()
    )


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the published rows using the stored schema, with each row's raw JSON in the `record` column."""
    version = tables.require_current_version(spark, path)
    parsed = from_json(
        "value", StructType.fromJson(version.note["schema"]), {"mode": "FAILFAST"}
    )
    lines_df = spark.read.text(version.locations)
    return lines_df.select(parsed.alias("row"), col("value").alias("record")).select(
        "row.*", "record"
    )
