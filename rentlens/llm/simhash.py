"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Only distinct fingerprints are searched, so a large group of duplicates costs the same as one document. Similar
fingerprints match on some of their bit blocks (Manku et al., 2007); those candidates are compared using bit slicing.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from rentlens.llm.arrays import sizes_to_offsets, owners, concat_ranges
from rentlens.llm.bit_slices import find_hamming_pairs
from rentlens.llm.components import connected_components, union_edges
from rentlens.llm.frames import (
    ROW_STRUCT_COLUMN,
    nest_rows,
    doc_id_sort_key,
    salted_join,
    materialise,
    unnest_rows,
    with_group_aggregates,
)
from rentlens.llm.hashing import xxh64
from rentlens.llm.words import LOWER_WHITESPACE_SPLIT_TABLE, Words, with_text_columns
from rentlens.operators.lookups import prepare_lookup_side

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIZE = 4096

_MAX_KEY_BLOCKS = 4
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each consecutive group of hashes, the bits that are set in more than half of the group."""
    # Eight one-byte counters are packed into each 64-bit word, so sum in chunks of 255 hashes to avoid overflow.
    chunk_counts = -(-counts // 255)
    chunk_starts = np.repeat(
        sizes_to_offsets(counts)[:-1], chunk_counts
    ) + 255 * concat_ranges(np.zeros_like(counts), chunk_counts)
    packed_sums = np.stack(
        [
            np.add.reduceat(hashes >> bit & _LOW_BIT_OF_EACH_BYTE, chunk_starts)
            for bit in range(8)
        ],
        axis=1,
    )
    prefix_sums = np.zeros((len(chunk_starts) + 1, 64), np.int64)
    prefix_sums[1:] = (
        packed_sums.view(np.uint8)
        .reshape(-1, 8, 8)
        .transpose(0, 2, 1)
        .reshape(-1, 64)
        .cumsum(axis=0)
    )
    set_bit_counts = np.diff(prefix_sums[sizes_to_offsets(chunk_counts)], axis=0)
    return (
        np.packbits(2 * set_bit_counts > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace `fingerprint`, the bitwise majority of the XXH64 hashes of the text's shingles.

    Text is split on ASCII whitespace with A-Z lowercased, and each shingle is `shingle_words` words joined by
    spaces. A text with fewer words forms a single shingle. A null text, or one with no words, has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts, LOWER_WHITESPACE_SPLIT_TABLE)
        shingle_widths = np.minimum(words.counts, shingle_words)
        shingle_counts = np.where(
            shingle_widths > 0, words.counts - shingle_widths + 1, 0
        )
        first_words = concat_ranges(words.first_words[:-1], shingle_counts)
        last_words = first_words + np.repeat(shingle_widths - 1, shingle_counts)
        return [
            _majority_bits(
                xxh64(words.data, words.starts[first_words], words.ends[last_words]),
                shingle_counts,
            )
        ]

    return with_text_columns(docs, compute_fingerprints, "fingerprint long")


def _build_key_masks(
    num_fingerprints: int, max_distance: int, tile_size: int
) -> list[int]:
    """Build blocking key masks such that any two fingerprints within `max_distance` are equal under at least one.

    Larger inputs get more and wider masks.
    """
    target_key_bits = math.log2(max(1, 4 * num_fingerprints / tile_size))
    valid_block_counts = (
        k
        for k in range(1, _MAX_KEY_BLOCKS)
        if 64 * k / (k + max_distance) >= target_key_bits
    )
    num_key_blocks = next(valid_block_counts, _MAX_KEY_BLOCKS)
    boundaries = [
        64 * block // (num_key_blocks + max_distance)
        for block in range(num_key_blocks + max_distance + 1)
    ]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return (
        np.array(
            [
                sum(combination)
                for combination in combinations(block_masks, num_key_blocks)
            ],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _build_candidate_lists(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Build bounded-size `members` lists such that any two fingerprints within `max_distance` share a list.

    A skewed bucket is split into tiles, and each pair of its tiles forms one list.
    """
    masks = _build_key_masks(fingerprints_df.count(), max_distance, tile_size)
    blocking_keys = array(
        *[col("fingerprint").bitwiseAND(lit(mask).cast("long")) for mask in masks]
    )
    keyed_df = fingerprints_df.select(
        "fingerprint", posexplode(blocking_keys).alias("mask", "key")
    )
    skewed_buckets_df = (
        keyed_df.groupBy("mask", "key")
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .filter("tiles > 2")
    )
    num_tiles = coalesce("tiles", lit(2))
    tile_id = pmod(xxhash64("fingerprint"), num_tiles)
    return (
        keyed_df.join(prepare_lookup_side(skewed_buckets_df), ["mask", "key"], "left")
        .withColumn(
            "partner", explode(array_remove(sequence(lit(0), num_tiles - 1), tile_id))
        )
        .groupBy("mask", "key", least(tile_id, "partner"), greatest(tile_id, "partner"))
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )


def _find_spanning_edges(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    """Return a spanning forest per candidate list: fewer edges than members, connecting the same as all close pairs."""

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            fingerprints = batch["members"].flatten().to_numpy()
            roots = np.arange(len(fingerprints))
            list_ends = np.cumsum(sizes)[owners(sizes)]
            for left, right in find_hamming_pairs(
                fingerprints.view(np.uint64), list_ends, max_distance
            ):
                union_edges(roots, left, right)
            is_non_root = fingerprints[roots] != fingerprints
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints[is_non_root],
                    "lowest": fingerprints[roots[is_non_root]],
                }
            )

    return candidates_df.mapInArrow(compute_edges, "fingerprint long, lowest long")


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Cluster rows of `id` and `fingerprint` into connected components, linking those within `max_distance` bits.

    Adds `component`, the smallest id in the cluster, and `group`, its smallest fingerprint, which identifies the
    cluster even when ids are not unique. The result is exact for any `tile_size`, which only bounds the work per task.
    """
    fingerprints_df = materialise(
        df.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprints"
    )
    edges_df = _find_spanning_edges(
        _build_candidate_lists(fingerprints_df, max_distance, tile_size), max_distance
    )
    joined_df = fingerprints_df.join(
        connected_components(edges_df).toDF("fingerprint", "group"),
        "fingerprint",
        "left",
    )
    grouped_df = joined_df.withColumn("group", coalesce("group", "fingerprint"))
    components_df = with_group_aggregates(
        grouped_df,
        ["group"],
        [F.min("id").alias("component")],
        spread_by=["fingerprint"],
    )
    return salted_join(df, components_df.drop("id"), ["fingerprint"], spread_by=["id"])


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprinted_df = with_fingerprint(
        docs.select("doc_id", "text", xxhash64("text").alias("text_key")), shingle_words
    )
    simhashes_df = materialise(
        fingerprinted_df.drop("text").withColumn("id", doc_id_sort_key()), "simhashes"
    )
    return cluster_fingerprints(simhashes_df, max_distance)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its near-duplicate group.

    Fingerprints are linked if they differ in at most `max_distance` bits, and links are transitive. Null and empty
    texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved. A null id is treated as
    the maximum long value, and other columns are ignored. Texts are never truncated. Empty input produces empty output.
    """
    return _cluster_documents(docs, shingle_words, max_distance).selectExpr(
        "doc_id", "fingerprint", "component AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group of `find_near_duplicate_groups`.

    If several rows share that id, the tie is broken by a hash of the text.
    """
    row_key = struct("id", "text_key")
    aggregates = [
        F.min(row_key).alias("first"),
        count_if(col("id") == col("component")).alias("rivals"),
    ]
    groups_df = materialise(
        _cluster_documents(docs, shingle_words, max_distance), "simhash-groups"
    )
    group_stats_df = with_group_aggregates(
        groups_df, ["group"], aggregates, spread_by=["id"]
    )
    duplicates_df = group_stats_df.filter(
        (row_key != col("first")) | (col("rivals") > 1)
    )
    duplicate_keys_df = prepare_lookup_side(
        duplicates_df.select(
            "id", "text_key", (row_key == col("first")).alias("tied")
        ).distinct()
    )
    keyed_df = nest_rows(docs).withColumns(
        {"id": doc_id_sort_key(), "text_key": xxhash64("text")}
    )
    retained_df = keyed_df.join(
        duplicate_keys_df, ["id", "text_key"], "left_anti"
    ).select(ROW_STRUCT_COLUMN)
    if duplicate_keys_df.filter("tied").isEmpty():
        return unnest_rows(retained_df)
    tied_df = keyed_df.join(
        duplicate_keys_df.filter("tied"), ["id", "text_key"], "left_semi"
    )
    return unnest_rows(
        retained_df.union(
            tied_df.groupBy("id")
            .agg(
                min_by(ROW_STRUCT_COLUMN, to_json(ROW_STRUCT_COLUMN)).alias(
                    ROW_STRUCT_COLUMN
                )
            )
            .select(ROW_STRUCT_COLUMN)
        )
    )
