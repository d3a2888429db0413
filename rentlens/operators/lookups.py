"""Lookup joins and helpers for small tables. Every broadcast and collect is guarded by a size check."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from rentlens.session import checkpoint_dataframe

BROADCAST_LIMIT_SETTING = "spark.rentlens.broadcastLimitBytes"
HOT_KEY_ROWS_SETTING = "spark.rentlens.hotKeyRows"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
_DEFAULT_HOT_KEY_ROWS = 100_000
_HASH_ENTRY_BYTES = 64


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def _estimate_size_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build a SQL expression that estimates the size in bytes of `expr` in Spark's row format."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + zeroifnull(octet_length({expr}))"
    if isinstance(data_type, StructType):
        field_sizes = [
            _estimate_size_sql(f"{expr}.`{field.name}`", field.dataType, depth)
            for field in data_type
        ]
        return " + ".join(["16L", *field_sizes])
    if isinstance(data_type, ArrayType):
        item_size = _estimate_size_sql(f"item{depth}", data_type.elementType, depth + 1)
        return f"24L + zeroifnull(aggregate({expr}, 0L, (size{depth}, item{depth}) -> size{depth} + {item_size}))"
    if isinstance(data_type, MapType):
        entries_type = ArrayType(
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_size_sql(f"map_entries({expr})", entries_type, depth)
    return "8L"


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, checkpointed and measured, together with its join keys.

    It is broadcast if it fits within `spark.rentlens.broadcastLimitBytes`, which avoids shuffling the large side.
    Spark's own size estimate is unreliable here, because it cannot predict the row count of an explode or aggregate.
    """

    rows: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str] = ()) -> "Lookup":
        """Checkpoint `df` and check whether it is small enough to broadcast."""
        df = checkpoint_dataframe(df)
        row_size_sql = " + ".join(
            _estimate_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
        )
        [(size_bytes,)] = df.selectExpr(
            f"zeroifnull(sum({_HASH_ENTRY_BYTES} + {row_size_sql}))"
        ).collect()
        return cls(df, keys, size_bytes <= broadcast_limit(df.sparkSession))

    @property
    def side(self) -> DataFrame:
        """The lookup table with a broadcast hint if it is small, or a sort-merge join hint otherwise."""
        return broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join `df` to the lookup table, matching its `on` columns to the keys and adding the non-key columns.

        `condition` is an extra join predicate. If the lookup table is too large to broadcast, hot keys are salted
        to reduce skew. Salting needs a row count per key, so it applies to a stream only inside `foreachBatch`.
        """
        key_aliases = [f"_key{i}" for i in range(len(self.keys))]
        predicates = [
            col(left_key) == col(right_key)
            for left_key, right_key in zip(on, key_aliases, strict=True)
        ]
        rename_map = dict(zip(self.keys, key_aliases, strict=True))
        if self.is_small or df.isStreaming:
            lookup_df = self.side.withColumnsRenamed(rename_map)
        else:
            df, lookup_df = _salt_hot_keys(
                df, on, self.rows.withColumnsRenamed(rename_map), key_aliases
            )
            predicates.append(col("_salt") == col("_copy"))
        if condition is not None:
            predicates.append(condition)
        return df.join(lookup_df, predicates, how).drop(*key_aliases, "_salt", "_copy")


def _salt_hot_keys(
    df: DataFrame, on: Sequence[str], lookup_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` to `df`, and replicate each lookup row once per salt of its key, numbered by `_copy`.

    Each key, including null, gets one salt per `spark.rentlens.hotKeyRows` rows, so only hot keys are replicated.
    The salt is a hash of the row's join keys and numeric columns, which are cheap to read and stable on task retries.
    """
    rows_per_salt = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    salt_counts_df = (
        df.groupBy(*on).agg(ceil(count("*") / rows_per_salt)).toDF(*keys, "_salts")
    )
    hot_keys_df = prepare_lookup_side(salt_counts_df.where("_salts > 1"))
    num_salts = coalesce("_salts", lit(1))
    keys_match = [
        col(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in zip(on, keys, strict=True)
    ]
    numeric_cols = [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    ]
    salted_df = df.join(hot_keys_df, keys_match, "left").withColumn(
        "_salt", pmod(xxhash64(*on, *numeric_cols), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_copy", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.drop(*keys, "_salts"), replicated_df.drop("_salts").hint("merge")


def prepare_lookup_side(df: DataFrame) -> DataFrame:
    """Checkpoint and hint `df` for a custom join. Above the broadcast limit, adaptive execution handles skewed keys."""
    return Lookup.of(df).side


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a result that must be small, such as category levels. Raise rather than truncate above `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return rows


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. They are embedded in the plan, so reading starts no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
