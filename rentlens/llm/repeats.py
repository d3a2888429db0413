"""Substring deduplication: remove passages found in an earlier document, using a distributed suffix array.

Two steps reduce the text to be sorted without changing the result: identical texts are deduplicated, and ranges
that `anchors` proves unique are skipped. The suffix array then checks every remaining byte.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from rentlens.llm import spans
from rentlens.llm.anchors import find_repeat_candidates
from rentlens.llm.exchange import FAN_OUT
from rentlens.llm.frames import (
    ROW_STRUCT_COLUMN,
    nest_rows,
    doc_id_sort_key,
    materialise,
    with_group_aggregates,
)
from rentlens.llm.suffix_sort import find_repeated_spans
from rentlens.operators.lookups import prepare_lookup_side

MIN_REPEAT_BYTES = 50
BLOCK_BYTES = 3 << 19

# Several small buckets sort faster than one large bucket and are distributed more evenly across tasks.
_BUCKETS_PER_BLOCK = 2
_TEXT_KEY_COLUMNS = ["id", "text_key"]


def _find_exact_duplicate_spans(texts_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return a full-length span for each text that exactly duplicates one with a smaller id."""
    digests_df = texts_df.select(
        *_TEXT_KEY_COLUMNS,
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("end"),
    )
    eligible_df = materialise(
        digests_df.filter(col("end") >= min_bytes), "text-digests"
    )
    grouped_df = with_group_aggregates(
        eligible_df, ["digest"], [F.min("id").alias("first")], spread_by=["id"]
    )
    return materialise(
        grouped_df.filter("id > first").select(
            *_TEXT_KEY_COLUMNS, lit(0).alias("start"), "end"
        ),
        "copies",
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that also occurs in a document with a smaller `doc_id`.

    Adds or replaces `removed`, the merged byte spans removed from the UTF-8 text, and `kept_bytes`, the remainder.
    A span boundary may split a multi-byte character. Matches never cross document boundaries and are evaluated
    against the original input.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Rows that share an id are all
    returned and are not deduplicated against each other. Null ids sort last. `block_bytes` is the approximate number
    of suffixes a task holds at once, even for longer texts, and `fan_out` is the maximum number of shuffle rows they
    are sent in. Neither affects the result. Empty input produces empty output.
    """
    if min_bytes < 2:
        raise ValueError("A repeat must have at least two bytes.")
    keyed_df = nest_rows(docs).withColumns(
        {"id": doc_id_sort_key(), "text_key": xxhash64("text")}
    )
    texts_df = keyed_df.select(*_TEXT_KEY_COLUMNS, "text")
    duplicate_spans_df = _find_exact_duplicate_spans(texts_df, min_bytes)
    deduplicated_df = texts_df.join(
        prepare_lookup_side(duplicate_spans_df.select(_TEXT_KEY_COLUMNS)),
        _TEXT_KEY_COLUMNS,
        "left_anti",
    )
    candidates_df = find_repeat_candidates(
        deduplicated_df, min_bytes, block_bytes, fan_out
    )
    repeated_spans_df = find_repeated_spans(
        candidates_df, min_bytes, block_bytes // _BUCKETS_PER_BLOCK, fan_out
    )

    spans_agg = collect_set(spans.span(col("start"), col("end"))).alias("removed")
    merged_spans_df = (
        repeated_spans_df.union(duplicate_spans_df)
        .groupBy(_TEXT_KEY_COLUMNS)
        .agg(spans_agg)
        .withColumn("removed", spans.merge_spans(col("removed")))
    )
    removed_spans = coalesce("removed", array().cast(spans.SPANS_TYPE))
    output_row = (
        col(ROW_STRUCT_COLUMN)
        .withField("removed", removed_spans)
        .withField("kept_bytes", spans.remove_byte_spans(col("text"), removed_spans))
    )
    return (
        keyed_df.join(prepare_lookup_side(merged_spans_df), _TEXT_KEY_COLUMNS, "left")
        .select(output_row.alias(ROW_STRUCT_COLUMN))
        .select(f"{ROW_STRUCT_COLUMN}.*")
    )
