"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted, with no pruning. Tasks pre-aggregate their counts before the
shuffle, and each n-gram hash range becomes one segment of the filter. The filter is broadcast to the workers.
If it exceeds the broadcast limit, it is broadcast one shard at a time and each shard is probed only for the n-grams
in its hash range, so the texts are read twice regardless of the number of shards.

Texts are split on ASCII whitespace, with A-Z lowercased, and followed by one end token, which also serves as the
context of a text's first word. Tokens and n-grams are identified by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from rentlens.llm import bloom
from rentlens.llm.arrays import (
    iter_bounded_slices,
    find_sorted_indices,
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
)
from rentlens.llm.frames import materialise
from rentlens.llm.hashing import combine_hashes
from rentlens.llm.messages import (
    MESSAGE_SCHEMA,
    build_messages,
    build_replies,
    unpack_columns,
)
from rentlens.llm.words import (
    LOWER_WHITESPACE_SPLIT_TABLE,
    Words,
    batches_of,
    iter_text_chunks,
    with_text_columns,
)
from rentlens.sources.scratch import TempTable

MAX_BROADCAST_BYTES = 256 << 20
# Bytes of text that a task counts or looks up at once. Also the training text size that yields one segment per order.
BLOCK_BYTES = 8 << 20
# Maximum number of receivers that a block of counts is sent to in one shuffle.
FAN_OUT = 1024

_END_TOKEN_HASH = np.uint64(0x5BD1E9955BD1E995)
_BASE_PRIOR = 0.1
_SCORING_BATCH_BYTES = 2 << 20
_SCORE_COLUMNS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
_SCORE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _SCORE_COLUMNS.items())
# Field widths in bytes: key, order and count for count messages; level and exact count for lookup responses.
_COUNTED, _ANSWERED = [8, 1, 4], [1, 8]
_MAX_TRANSMITTED_COUNT = 2**32 - 1

# Maps sorted distinct keys to their quantised levels, or to their exact unigram counts.
Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ModelSettings:
    """Maximum n-gram order, filter precision and smoothing parameters.

    Each order is interpolated with the next lower one. For a context seen c times, its interpolation weight is
    `max_share * c / (c + half_trust)`.
    """

    order: int = 2
    count_base: float = 1.5
    bits_per_entry: float = 12.0
    max_share: float = 0.6
    half_trust: float = 100.0


@dataclass(frozen=True)
class _Grams:
    """Per-token arrays: text index, position in the text and, for each order, the key of the n-gram ending there."""

    texts: np.ndarray
    places: np.ndarray
    keys: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "_Grams":
        words = Words.of(texts, LOWER_WHITESPACE_SPLIT_TABLE)
        keys = [np.insert(words.hashes(), words.first_words[1:], _END_TOKEN_HASH)]
        lengths = words.counts + 1
        while len(keys) < order:
            keys.append(combine_hashes(np.roll(keys[-1], 1), keys[0]))
        return cls(
            owners(lengths), concat_ranges(np.zeros_like(lengths), lengths), keys
        )

    def within_text(self, order: int) -> np.ndarray:
        """Return a mask of the n-grams of this order that start no earlier than the end token before their text."""
        return self.places >= order - 2


def _count_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Return each order with its sorted distinct n-gram keys and their counts."""
    keys_by_order = [[] for _ in range(order)]
    for chunk in iter_text_chunks(texts):
        ngrams = _Grams.of(texts[chunk], order)
        for n, keys in enumerate(ngrams.keys, 1):
            keys_by_order[n - 1].append(keys[ngrams.within_text(n)])
    return (
        (n, *np.unique(np.concatenate(keys), return_counts=True))
        for n, keys in enumerate(keys_by_order, 1)
    )


class _CountStore(NamedTuple):
    """In-memory segments: the 64-bit words of their Bloom filter, and their sorted tokens with exact counts."""

    words: np.ndarray
    word_offsets: np.ndarray
    tokens: np.ndarray
    token_counts: np.ndarray

    @property
    def filter(self) -> bloom.LogFrequencyFilter:
        return bloom.LogFrequencyFilter(self.words, self.word_offsets)

    def exact(self, keys: np.ndarray) -> np.ndarray:
        indices = find_sorted_indices(self.tokens, keys)
        counts = np.zeros(len(keys), np.int64)
        counts[indices >= 0] = self.token_counts[indices[indices >= 0]]
        return counts


@dataclass(frozen=True)
class _Scorer:
    settings: ModelSettings
    floors: np.ndarray
    train_tokens: int
    vocabulary: int

    @property
    def highest_level(self) -> int:
        return int(bloom.quantise(self.train_tokens, self.floors))

    def _unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + _BASE_PRIOR) / (
            self.train_tokens + _BASE_PRIOR * (self.vocabulary + 1)
        )

    def scores(
        self, texts: pa.Array, lookup_levels: Lookup, lookup_exact_counts: Lookup
    ) -> list[np.ndarray]:
        ngrams = _Grams.of(texts, self.settings.order)
        unique_keys, inverse = np.unique(ngrams.keys[0], return_inverse=True)
        exact_counts = lookup_exact_counts(unique_keys)[inverse]
        levels = lookup_levels(unique_keys)[inverse] * (exact_counts > 0)
        probs = self._unigram(
            np.minimum(bloom.dequantise(levels, self.floors), self.train_tokens)
        )
        for n, keys in enumerate(ngrams.keys[1:], 2):
            # An n-gram is never more frequent than its prefix or suffix. This saves probes and removes most false positives.
            context_levels = np.roll(levels, 1) * ngrams.within_text(n)
            levels = np.minimum(levels, context_levels)
            candidates = np.flatnonzero(levels)
            unique_keys, inverse = np.unique(keys[candidates], return_inverse=True)
            levels[candidates] = np.minimum(
                levels[candidates], lookup_levels(unique_keys)[inverse]
            )
            ngram_counts, context_counts = (
                bloom.dequantise(x, self.floors) for x in (levels, context_levels)
            )
            weight_per_count = self.settings.max_share / (
                context_counts + self.settings.half_trust
            )
            probs = (
                weight_per_count * ngram_counts
                + (1 - weight_per_count * context_counts) * probs
            )
        per_token = (
            None,
            exact_counts > 0,
            np.log10(self._unigram(exact_counts)),
            np.log10(probs),
        )
        per_text = [np.bincount(ngrams.texts, values) for values in per_token]
        return [per_text[0], per_text[1].astype(np.int64), *per_text[2:]]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: a persisted table of `segment_count` filter segments, plus training corpus totals."""

    segments: DataFrame
    segment_count: int
    settings: ModelSettings
    train_tokens: int
    vocabulary: int
    filter_words: int

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities for each row.

        `score` uses the filter's smoothed n-gram counts. `base_score` is a baseline using exact unigram counts with
        add-0.1 smoothing. A null or empty text is scored as a single end token. Rows with duplicate or null ids are
        scored normally, and extra columns are ignored. Texts are never truncated, and empty input gives empty output.
        The model is broadcast in shards of `max_broadcast_bytes`; the number of shards does not affect the scores.
        """
        level_bounds = bloom.level_lower_bounds(self.settings.count_base)
        scorer = _Scorer(
            self.settings, level_bounds, self.train_tokens, self.vocabulary
        )
        texts = docs.select(col("doc_id").cast("long"), "text")
        segment_sizes = np.zeros((2, self.segment_count), np.int64)
        for segment, *size in self.segments.select(
            "segment", "filter_words", "vocabulary"
        ).collect():
            segment_sizes[:, segment] = size
        shards = list(
            iter_bounded_slices(
                8 * segment_sizes[0] + 16 * segment_sizes[1], max_broadcast_bytes
            )
        )
        if len(shards) > 1:
            return self._score_in_parts(texts, scorer, segment_sizes, shards)
        broadcast = self._broadcast(segment_sizes, shards[0])

        def score_chunk(chunk: pa.Array) -> list[np.ndarray]:
            store = _CountStore(*broadcast.value)
            return scorer.scores(
                chunk,
                lambda keys: store.filter.levels(keys, scorer.highest_level),
                store.exact,
            )

        # Materialise the scores eagerly so that the executors can release the broadcast model.
        with batches_of(docs.sparkSession, _SCORING_BATCH_BYTES):
            scores = materialise(
                with_text_columns(texts, score_chunk, _SCORE_SCHEMA).drop("text"),
                "text-scores",
            )
        broadcast.destroy()
        return scores

    def _broadcast(self, segment_sizes: np.ndarray, shard: slice) -> Broadcast:
        """Broadcast a shard's `_CountStore` arrays, loaded one segment at a time. Other segments get one zero word."""
        shard_sizes = np.zeros_like(segment_sizes)
        shard_sizes[:, shard] = segment_sizes[:, shard]
        word_offsets = sizes_to_offsets(np.maximum(shard_sizes[0], 1))
        token_offsets = sizes_to_offsets(shard_sizes[1])
        words = np.zeros(word_offsets[-1], np.uint64)
        tokens = np.zeros(token_offsets[-1], np.uint64)
        token_counts = np.zeros(len(tokens), np.min_scalar_type(self.train_tokens))
        for row in self.segments.filter(
            col("segment").between(shard.start, shard.stop - 1)
        ).toLocalIterator():
            words[word_offsets[row.segment] : word_offsets[row.segment + 1]] = (
                np.frombuffer(row.words, np.uint64)
            )
            token_slice = slice(
                token_offsets[row.segment], token_offsets[row.segment + 1]
            )
            tokens[token_slice], token_counts[token_slice] = (
                np.frombuffer(x, np.uint64) for x in (row.tokens, row.token_counts)
            )
        return self.segments.sparkSession.sparkContext.broadcast(
            (words, word_offsets, tokens, token_counts)
        )

    def _score_in_parts(
        self,
        texts: DataFrame,
        scorer: _Scorer,
        segment_sizes: np.ndarray,
        shards: list[slice],
    ) -> DataFrame:
        """Route each text block's distinct n-grams to their shards, then score the block from the lookup responses."""
        order = self.settings.order
        segment_count = self.segment_count
        shard_ends = [shard.stop for shard in shards]
        block_id = pmod(
            xxhash64("doc_id", "text"), lit(_total_text_bytes(texts) // BLOCK_BYTES + 1)
        )
        # Deduplicate before scoring so that duplicate rows cannot skew one block.
        blocks = TempTable(
            texts.groupBy("doc_id", "text").count().withColumn("block", block_id),
            "scored-texts",
        )

        def build_requests(rows: pa.Table) -> pa.Table:
            keys = np.sort(
                np.concatenate(
                    [
                        keys
                        for _, keys, _ in _count_ngrams(
                            rows["text"].combine_chunks(), order
                        )
                    ]
                )
            )
            receivers = np.searchsorted(
                shard_ends, bloom.assign_segments(keys, segment_count), "right"
            )
            return build_messages(rows["block"][0].as_py(), receivers, [keys], [8])

        def serve_requests(
            broadcast: Broadcast, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                store, ([keys], request_sizes) = _CountStore(
                    *broadcast.value
                ), unpack_columns(batch["payload"], [8])
                levels = store.filter.levels(keys, scorer.highest_level)
                hits = np.flatnonzero(levels)
                request_indices = owners(request_sizes)[hits]
                columns = [keys[hits], levels[hits], store.exact(keys[hits])]
                yield from build_replies(
                    batch,
                    np.bincount(request_indices, None, len(request_sizes)),
                    columns,
                    [8, *_ANSWERED],
                ).to_batches()

        def score_block(rows: pa.Table, messages: pa.Table) -> pa.Table:
            (keys, *values), _ = unpack_columns(
                messages.sort_by("sender")["payload"], [8, *_ANSWERED]
            )
            levels, exact_counts = (
                np.append(column.astype(np.int64), 0) for column in values
            )
            lookups = (
                lambda query: levels[find_sorted_indices(keys, query)],
                lambda query: exact_counts[find_sorted_indices(keys, query)],
            )
            block_texts = rows["text"].combine_chunks()
            scores = zip(
                *(
                    scorer.scores(block_texts[chunk], *lookups)
                    for chunk in iter_text_chunks(block_texts)
                ),
                strict=True,
            )
            return pa.table(
                [rows["doc_id"], rows["count"], *map(np.concatenate, scores)],
                ["doc_id", "n", *_SCORE_COLUMNS],
            )

        # Cluster by receiver so that file statistics let each shard skip the other shards' requests.
        requests_df = (
            blocks.rows.groupBy("block")
            .applyInArrow(build_requests, MESSAGE_SCHEMA)
            .hint("rebalance", "receiver")
        )
        requests = TempTable(
            requests_df.sortWithinPartitions("receiver"), "ngram-questions"
        )
        responses = TempTable(requests.rows.limit(0), "ngram-answers")
        for shard_id, shard in enumerate(shards):
            broadcast, shard_requests = self._broadcast(
                segment_sizes, shard
            ), requests.rows.filter(col("receiver") == shard_id)
            with batches_of(texts.sparkSession, _SCORING_BATCH_BYTES):
                responses.append(
                    shard_requests.mapInArrow(
                        partial(serve_requests, broadcast), MESSAGE_SCHEMA
                    )
                )
            broadcast.destroy()
        requests.discard()
        cogrouped = blocks.rows.groupBy("block").cogroup(
            responses.rows.groupBy("receiver")
        )
        scored = materialise(
            cogrouped.applyInArrow(
                score_block, f"doc_id long, n long, {_SCORE_SCHEMA}"
            ),
            "text-scores",
        )
        blocks.discard()
        responses.discard()
        return scored.withColumn("n", explode(sequence(lit(1), "n"))).drop("n")


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(zeroifnull(octet_length("text")) + 8)).first()[0] or 0


def _merge_counts(payloads: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate count payloads by key, returning the sorted distinct keys, their orders and their total counts."""
    (keys, orders, counts), _ = unpack_columns(payloads, _COUNTED)
    sort_indices = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[sort_indices]))
    return (
        keys[sort_indices[run_starts]],
        orders[sort_indices[run_starts]],
        np.add.reduceat(counts[sort_indices], run_starts, dtype=np.uint64),
    )


def build_count_messages(
    texts: DataFrame, order: int, segment_count: int, block_bytes: int, fan_out: int
) -> list[DataFrame]:
    """Return the n-gram count messages of each shuffle stage. Those of the last stage are addressed to segments.

    If every block wrote to every segment, the row count would grow quadratically with the corpus. Instead, a block
    writes to at most `fan_out` segment groups, where messages are merged and repartitioned among the subgroups.
    """

    def route_counts(
        group_size: int, keys: np.ndarray, orders: np.ndarray, counts: np.ndarray
    ) -> list[pa.RecordBatch]:
        # Split any count that would overflow its field into several entries.
        entries_per_key = 1 + (counts.astype(np.int64) - 1) // _MAX_TRANSMITTED_COUNT
        if len(keys) < entries_per_key.sum():
            indices = owners(entries_per_key)
            already_sent = (
                concat_ranges(np.zeros_like(entries_per_key), entries_per_key)
                * _MAX_TRANSMITTED_COUNT
            )
            keys = keys[indices]
            orders = orders[indices]
            counts = np.minimum(
                counts[indices].astype(np.int64) - already_sent, _MAX_TRANSMITTED_COUNT
            )
        return build_messages(
            0,
            bloom.assign_segments(keys, segment_count) // group_size,
            [keys, orders, counts],
            _COUNTED,
        ).to_batches()

    def count_partition(
        group_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block_texts in (
            batch["text"][block]
            for batch in batches
            for block in iter_text_chunks(batch["text"], block_bytes)
        ):
            for n, keys, counts in _count_ngrams(block_texts, order):
                yield from route_counts(group_size, keys, np.full(len(keys), n), counts)

    def make_combiner(group_size: int) -> Callable[[pa.Table], pa.Table]:
        return lambda messages: pa.Table.from_batches(
            route_counts(group_size, *_merge_counts(messages["payload"]))
        )

    group_size = 1
    while group_size * fan_out < segment_count:
        group_size *= fan_out
    stages = [texts.mapInArrow(partial(count_partition, group_size), MESSAGE_SCHEMA)]
    while group_size > 1:
        # Salt each group into as many buckets as it has segments, so each combiner gets about one segment's input.
        salted = (
            stages[-1]
            .withColumn("sender", pmod(xxhash64("payload"), lit(group_size)))
            .groupBy("receiver", "sender")
        )
        stages.append(
            salted.applyInArrow(
                make_combiner(group_size := group_size // fan_out), MESSAGE_SCHEMA
            )
        )
    return stages


def fit_language_model(
    docs: DataFrame,
    settings: ModelSettings = ModelSettings(),
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Count the n-grams in every row's `text`, including duplicate rows, and store them in a filter sized to fit.

    A null text counts as one end token. A model fitted on no rows has an empty vocabulary and gives every token probability 1.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    segment_count = max(
        parallelism, _total_text_bytes(docs) * max(1, settings.order - 1) // block_bytes
    )
    level_bounds = bloom.level_lower_bounds(settings.count_base)

    def build_segment_row(messages: pa.Table) -> pa.Table:
        keys, orders, counts = _merge_counts(messages["payload"])
        is_unigram = orders == 1
        words = bloom.build_segment(
            keys, bloom.quantise(counts, level_bounds), settings.bits_per_entry
        )
        arrays = {
            "words": words,
            "tokens": keys[is_unigram],
            "token_counts": counts[is_unigram],
        }
        totals = {
            "train_tokens": counts[is_unigram].sum(),
            "vocabulary": is_unigram.sum(),
            "filter_words": len(words),
        }
        row = {name: array.tobytes() for name, array in arrays.items()} | {
            name: int(n) for name, n in totals.items()
        }
        return pa.Table.from_pylist(
            [{"segment": messages["receiver"][0].as_py(), **row}]
        )

    total_columns = ["train_tokens", "vocabulary", "filter_words"]
    schema = (
        "segment long, words binary, tokens binary, token_counts binary, "
        + ", ".join(f"{x} long" for x in total_columns)
    )
    count_messages = build_count_messages(
        docs.select("text"), settings.order, segment_count, block_bytes, fan_out
    )[-1]
    with batches_of(docs.sparkSession, block_bytes * 3 // 4):
        segments = TempTable(
            count_messages.groupBy("receiver").applyInArrow(build_segment_row, schema),
            "ngram-filter",
        ).rows
    sums = segments.agg(*[zeroifnull(F.sum(name)) for name in total_columns]).first()
    return LanguageModel(segments, segment_count, settings, *sums)
