"""DataFrame helpers that keep partitions balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    crc32,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rentlens.session import make_temp_path

# Maximum number of salted join keys per original key.
NUM_SALTS = 1024

ROW_STRUCT_COLUMN = "document"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def nest_rows(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and the full row as a struct, so columns added later cannot collide with its fields."""
    return docs_df.select("doc_id", "text", struct("*").alias(ROW_STRUCT_COLUMN))


def unnest_rows(df: DataFrame) -> DataFrame:
    """Restore the original rows from the struct created by `nest_rows`."""
    return df.select(f"{ROW_STRUCT_COLUMN}.*")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to Parquet in shared storage and read it back, so it is computed once and survives executor loss."""
    path = make_temp_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> tuple[DataFrame, str]:
    salt_col = unique_column_name(df, "salt")
    return df.withColumn(salt_col, pmod(F.hash(*spread_by), lit(NUM_SALTS))), salt_col


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    The keys must not be null. Each group's aggregates are replicated only to the salts present in that group.
    """
    salted_df, salt_col = _with_salt(df, spread_by)
    aggregated_df = salted_df.groupBy(*keys).agg(
        *aggregates, collect_set(salt_col).alias(salt_col)
    )
    return salted_df.join(
        aggregated_df.withColumn(salt_col, explode(salt_col)), [*keys, salt_col]
    ).drop(salt_col)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting the join key with a hash of the `spread_by` columns."""
    salted_df, salt_col = _with_salt(skewed_df, spread_by)
    replicated_df = (
        salted_df.select(*keys, salt_col).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def doc_id_sort_key() -> Column:
    """Return `doc_id` as a non-null long, with null ids sorting last."""
    return coalesce(col("doc_id").cast("long"), lit(2**63 - 1))


def held_out(num_folds: int) -> Column:
    """Flag holdout rows, where `doc_id` is null or the CRC-32 of its string form is a multiple of `num_folds`."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0, lit(True)
    )


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_examples` labelled documents, sampled by id hash.

    Null labels and ids are dropped, and an id with several labels keeps the highest. Only the sampled labels
    are broadcast, so no text is shuffled.
    """
    deduplicated_df = (
        labels_df.groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias("label"))
        .dropna()
    )
    matched_df = deduplicated_df.join(
        docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_df = materialise(
        matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples), "labels"
    )
    return docs_df.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
