"""Detect and remove evaluation benchmark contamination in training documents.

The benchmark's normalised n-grams are broadcast as a hash set. Each document is scanned once with a rolling
hash, and every match is verified byte for byte, so the documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    concat,
    length,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from rentlens.llm import spans
from rentlens.llm.arrays import (
    extract_byte_spans,
    to_list_array,
    merge_intervals,
    concat_ranges,
)
from rentlens.llm.frames import (
    ROW_STRUCT_COLUMN,
    nest_rows,
    unique_column_name,
    materialise,
    unnest_rows,
)
from rentlens.llm.hashing import HashSet, combine_hashes
from rentlens.llm.words import (
    LOWER_ALPHANUMERIC_SPLIT_TABLE,
    Words,
    iter_text_chunks,
    with_text_columns,
)
from rentlens.session import broadcast_object

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 128 << 20

_BYTES_PER_NGRAM = 64
_MATCH_COLUMNS = {
    "hit_words": spans.SPANS_TYPE,
    "hit_bytes": spans.SPANS_TYPE,
    "item_ids": "array<string>",
}


def _hash_windows(words: Words, widths: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the rolling hashes of the windows starting at each word."""
    word_hashes = hashes = words.hashes()
    for width in range(1, max(widths, default=0) + 1):
        if width in widths:
            yield width, hashes
        hashes = combine_hashes(hashes[:-1], word_hashes[width:])


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct benchmark n-gram with its hash and the IDs of the items that contain it."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["text"])
        ):
            words = Words.of(items["text"], LOWER_ALPHANUMERIC_SPLIT_TABLE)
            widths = np.minimum(words.counts, window)
            for width, hashes in _hash_windows(words, set(widths.tolist())):
                starts = concat_ranges(
                    words.first_words[:-1],
                    np.where(widths == width, words.counts - width + 1, 0),
                )
                yield pa.record_batch(
                    {
                        "hash": hashes[starts].view(np.int64),
                        "width": np.full(len(starts), width),
                        "gram": extract_byte_spans(
                            words.data,
                            words.starts[starts],
                            words.ends[starts + width - 1],
                        ).cast("binary"),
                        "item_id": items["item_id"].take(words.texts[starts]),
                    }
                )

    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    ngrams = items.mapInArrow(
        extract_ngrams, "hash long, width long, gram binary, item_id string"
    )
    return ngrams.groupBy("hash", "width", "gram").agg(
        collect_set("item_id").alias("item_ids")
    )


@dataclass(frozen=True)
class _GramSet:
    hashes: HashSet
    widths: set[int]
    grams: pa.Array
    item_ids: pa.ListArray

    @classmethod
    def of(cls, table: pa.Table) -> "_GramSet":
        hashes = table["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        ngrams, item_ids = (
            table[name].combine_chunks().take(order) for name in ("gram", "item_ids")
        )
        return cls(
            HashSet(hashes[order]),
            set(pc.unique(table["width"]).to_pylist()),
            ngrams,
            item_ids,
        )

    def _occurrences(self, words: Words) -> np.ndarray:
        """Return the verified matches as three rows: start word, exclusive end word and n-gram index."""
        matches = [np.empty((3, 0), np.int64)]
        doc_indices = words.texts
        for width, hashes in _hash_windows(words, self.widths):
            first, ngram_indices = self.hashes.matches(hashes)
            last = first + width - 1
            bytes_equal = pc.equal(
                extract_byte_spans(words.data, words.starts[first], words.ends[last]),
                self.grams.take(ngram_indices),
            )
            is_verified = bytes_equal.to_numpy(zero_copy_only=False) & (
                doc_indices[first] == doc_indices[last]
            )
            matches.append(np.stack([first, last + 1, ngram_indices])[:, is_verified])
        return np.concatenate(matches, axis=1)

    def scan(self, texts: pa.Array) -> list[pa.Array]:
        words = Words.of(texts, LOWER_ALPHANUMERIC_SPLIT_TABLE)
        starts, ends, ngram_indices = self._occurrences(words)
        doc_indices, matched_ngrams = np.divmod(
            np.unique(words.texts[starts] * (1 << 32) + ngram_indices), 1 << 32
        )
        matched_items = self.item_ids.take(matched_ngrams)
        item_ids = to_list_array(
            doc_indices[matched_items.value_parent_indices().to_numpy()],
            matched_items.flatten(),
            len(texts),
        )
        starts, ends = merge_intervals(starts, ends)
        doc_indices = words.texts[starts]
        source_ends = words.source_starts + words.ends - words.starts
        word_spans = np.stack([starts, ends]) - words.first_words[doc_indices]
        byte_spans = (
            np.stack([words.source_starts[starts], source_ends[ends - 1]])
            - words.text_offsets[doc_indices]
        )
        span_arrays = [
            pa.StructArray.from_arrays(bounds, ["start", "end"])
            for bounds in (word_spans, byte_spans)
        ]
        return [
            words.counts,
            *(
                to_list_array(doc_indices, span_array, len(texts))
                for span_array in span_arrays
            ),
            item_ids,
        ]


def _with_matches(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    broadcast_ngrams = broadcast_object(
        docs.sparkSession.sparkContext, _GramSet.of(ngrams.toArrow())
    )
    schema = "n_words long, " + ", ".join(
        f"{name} {data_type}" for name, data_type in _MATCH_COLUMNS.items()
    )
    return with_text_columns(
        docs, lambda texts: broadcast_ngrams.value.scan(texts), schema
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with the spans that match a benchmark item's `text`, and each matching `item_id`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is `window`
    consecutive words of an item, or the whole item if it is shorter. Adds `n_words`, `hit_words` and `hit_bytes`
    (the maximal spans covered by matching n-grams) and `item_ids` (sorted strings), replacing any existing columns
    with those names.

    Null and empty texts have no words, in both inputs. Rows are evaluated independently, including duplicates.
    Benchmark rows that share an item ID count as one item, and items with a null ID are matched but not listed. An
    empty benchmark matches nothing. If the n-grams exceed `max_broadcast_bytes`, they are applied in several passes
    with the same result. Texts are scanned in full regardless of length, and empty input gives an empty result.
    """
    ngrams = materialise(_build_benchmark_ngrams(benchmark, window), "benchmark-grams")
    ngram_bytes = (
        _BYTES_PER_NGRAM + length("gram") + octet_length(array_join("item_ids", "    "))
    )
    num_passes = (
        ngrams.agg(F.sum(ngram_bytes)).first()[0] or 0
    ) // max_broadcast_bytes + 1
    first_shard, *other_shards = [
        ngrams.filter(pmod("hash", lit(num_passes)) == index)
        for index in range(num_passes)
    ]
    annotated = _with_matches(docs, first_shard)
    previous_col = unique_column_name(docs, "earlier")
    for shard in other_shards:
        # Materialise each pass so that a worker never holds more than one shard.
        annotated = _with_matches(
            materialise(annotated, "benchmark-hits").withColumn(
                previous_col, struct(*_MATCH_COLUMNS)
            ),
            shard,
        )
        annotated = annotated.withColumns(
            {name: concat(col(previous_col)[name], name) for name in _MATCH_COLUMNS}
        ).drop(previous_col)
    return annotated.withColumns(
        {
            "hit_words": spans.merge_spans(col("hit_words")),
            "hit_bytes": spans.merge_spans(col("hit_bytes")),
            "item_ids": sort_array(array_distinct("item_ids")),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents with no `find_contamination` matches, unchanged."""
    return unnest_rows(
        find_contamination(nest_rows(docs), benchmark, window).filter(
            size("hit_words") == 0
        )
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return all documents with the spans from `find_contamination` removed from `text`. Null texts stay null."""
    annotated = find_contamination(nest_rows(docs), benchmark, window)
    clean_text = spans.remove_byte_spans(col("text"), col("hit_bytes")).cast("string")
    return unnest_rows(
        annotated.withColumn(
            ROW_STRUCT_COLUMN,
            col(ROW_STRUCT_COLUMN).withField(
                "text", when(col("text").isNotNull(), clean_text)
            ),
        )
    )
