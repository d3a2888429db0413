"""Column expressions for arrays of zero-based, half-open spans."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    substr,
    zip_with,
)

from rentlens.functions.binding import evaluate_once

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, returning them sorted by start."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
        )
        return zip_with(merged_starts, merged_ends, span)

    sorted_bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return evaluate_once(sorted_bounds, merge_sorted_bounds)


def total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of `text` with the given byte spans removed. The spans must already be merged."""

    def concat_gaps(text_bytes: Column) -> Column:
        gap_starts = array_prepend(spans["end"], lit(0).cast("long"))
        gap_ends = array_append(spans["start"], length(text_bytes).cast("long"))
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: substr(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(gaps, "").cast("binary")

    return evaluate_once(coalesce(text, lit("")).cast("binary"), concat_gaps)
