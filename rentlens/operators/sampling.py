"""Deterministic shuffling, stratified splits and fold assignment.

Randomness comes from a seeded hash of each row's key, so results are independent of input order and
partitioning, and task retries produce the same output. Keys must uniquely identify rows.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from rentlens.operators.lookups import collect_bounded, create_local_table
from rentlens.operators.ranking import with_row_index
from rentlens.session import checkpoint_dataframe

MAX_STRATA = 100_000
MAX_RANKED_ROWS = 4096
_BITS_PER_PASS = 8


def luck(keys: Sequence[str], seed: int, namespace: str) -> Column:
    """Return a seeded, uniformly distributed 64-bit hash of `keys`. Hashes in different namespaces are independent."""
    return xxhash64(lit(f"{namespace}:{seed}"), *keys)


def shuffled(rows: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Randomize row order across and within partitions, using a single hash shuffle."""
    key_hash = luck(keys, seed, "shuffle")
    return rows.repartition(key_hash).sortWithinPartitions(key_hash)


def with_shuffle_index(rows: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Sort the rows into a global random order and add a 0-based `shuffle_index`."""
    return with_row_index(rows, [luck(keys, seed, "shuffle"), *keys], "shuffle_index")


def with_fold(rows: DataFrame, keys: Sequence[str], folds: int, seed: int) -> DataFrame:
    """Randomly assign rows to evenly sized folds as a 1-based `fold`. Lower-numbered folds take the remainder."""
    indexed = with_row_index(rows, [luck(keys, seed, "fold"), *keys], "fold")
    return indexed.withColumn("fold", (col("fold") % folds + 1).cast("int"))


def allocate_stratum_quotas(sizes: Sequence[int], fraction: float) -> list[int]:
    """Allocate `fraction` of all rows, rounded up, to strata by largest remainder. Ties go to the earlier stratum."""
    total = sum(sizes)
    if not total:
        return [0] * len(sizes)
    sample_size = math.ceil(Fraction(str(fraction)) * total)
    quotas = [sample_size * size // total for size in sizes]
    by_remainder = sorted(
        range(len(sizes)), key=lambda i: -(sample_size * sizes[i] % total)
    )
    for i in by_remainder[: sample_size - sum(quotas)]:
        quotas[i] += 1
    return quotas


def with_split(
    rows: DataFrame,
    keys: Sequence[str],
    stratum_col: str,
    holdouts: Mapping[str, float],
    seed: int,
) -> DataFrame:
    """Add a stratified `split`. Each holdout in turn takes its exact fraction of remaining rows; the rest is 'train'.

    Each stratum contributes its rows with the lowest hashes, in proportion to its size. The full table is neither
    sorted nor shuffled: successive hash histograms narrow down the bucket containing each cutoff until it is small
    enough to rank, and each row's hash is then compared with its stratum's cutoffs.
    """
    hashed = rows.withColumns(
        {
            "_stratum": to_json(array(stratum_col)),
            "_ticket": struct(luck(keys, seed, "split").alias("_luck"), *keys),
        }
    )
    strata = collect_bounded(
        hashed.groupBy(stratum_col, "_stratum").count(), MAX_STRATA, "strata"
    )
    strata.sort(key=lambda row: (row[stratum_col] is None, row[stratum_col]))
    sizes = [row["count"] for row in strata]
    remaining, quotas = sizes, []
    for fraction in holdouts.values():
        quotas.append(allocate_stratum_quotas(remaining, fraction))
        remaining = [
            size - quota for size, quota in zip(remaining, quotas[-1], strict=True)
        ]
    cutoff_ranks = [
        (row["_stratum"], list(accumulate(stratum_quotas)))
        for row, *stratum_quotas in zip(strata, *quotas, strict=True)
    ]
    # The broadcasts below are bounded: at most one row per stratum and holdout, with at most MAX_STRATA strata.
    target_ranks = create_local_table(
        rows.sparkSession, cutoff_ranks, "_stratum string, _last_ranks array<bigint>"
    )
    cutoffs = _find_split_cutoffs(
        hashed.select("_stratum", "_ticket"),
        target_ranks,
        len(holdouts),
        max(sizes, default=0),
    )
    holdout_labels = [
        when(col("_ticket") <= col("_cuts")[i], name) for i, name in enumerate(holdouts)
    ]
    split = coalesce(*holdout_labels, lit("train")).alias("split")
    return hashed.join(
        broadcast(checkpoint_dataframe(cutoffs)), "_stratum", "left"
    ).select(*rows.columns, split)


def _find_split_cutoffs(
    sort_keys: DataFrame,
    target_ranks: DataFrame,
    num_cutoffs: int,
    max_stratum_size: int,
) -> DataFrame:
    """Return the sort key (`_ticket`) at each rank in `_last_ranks`, per stratum."""
    candidates = sort_keys.join(broadcast(target_ranks), "_stratum").selectExpr(
        "*", "0L AS _bucket", "0L AS _before"
    )
    prefix_bits = 0
    while max_stratum_size >> prefix_bits > MAX_RANKED_ROWS:
        prefix_bits += _BITS_PER_PASS
        candidates = _filter_to_cutoff_buckets(candidates, prefix_bits)
    rank = col("_before") + row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy("_ticket")
    )
    cutoff_exprs = [
        F.max(when(col("_rank") == col("_last_ranks")[i], col("_ticket")))
        for i in range(num_cutoffs)
    ]
    return (
        candidates.withColumn("_rank", rank)
        .groupBy("_stratum")
        .agg(array(*cutoff_exprs).alias("_cuts"))
    )


def _filter_to_cutoff_buckets(candidates: DataFrame, prefix_bits: int) -> DataFrame:
    """Subdivide buckets by the top `prefix_bits` of the hash, and keep the rows in buckets that contain a cutoff."""
    rebucketed = candidates.withColumn(
        "_finer", shiftright("_ticket._luck", 64 - prefix_bits)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_stratum", "_bucket").orderBy("_finer")
    )
    cutoff_buckets = (
        rebucketed.groupBy("_stratum", "_last_ranks", "_bucket", "_before", "_finer")
        .count()
        .withColumn("_before", col("_before") + cumulative_count - col("count"))
        .filter(
            "exists(_last_ranks, rank -> _before < rank AND rank <= _before + count)"
        )
        .select("_stratum", "_finer", "_before")
    )
    filtered = rebucketed.drop("_bucket", "_before").join(
        broadcast(cutoff_buckets), ["_stratum", "_finer"]
    )
    return checkpoint_dataframe(filtered.withColumnRenamed("_finer", "_bucket"))
