"""Pack tokenised documents into unpadded training sequences of several context lengths.

Each task tokenises its own partition and packs it in pools of bounded size. A pool holds thousands of
documents, which is enough to fill every context window, so neither texts nor tokens need a shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from rentlens.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets
from rentlens.llm.tiers import pack_sequences, schedule_training_steps
from rentlens.llm.tokens import Encoder
from rentlens.llm.words import configure_small_arrow_batches, iter_text_chunks
from rentlens.session import broadcast_object

SEQUENCE_LENGTH_TIERS = (512, 1024, 2048, 4096)
POOL_BYTES = 12 << 20

_CHUNK_COLUMNS = ["doc_id", "doc_tokens", "start", "length", "token_ids"]
_PLACEMENT_COLUMNS = ["sequence_id", "offset", "window", "step_id", "rank"]
_SCHEMA = f"{', '.join(f'{name} long' for name in _CHUNK_COLUMNS[:-1] + _PLACEMENT_COLUMNS)}, token_ids binary"
_TOKEN_BYTES = 4
# Number of low bits in sequence and step ids that hold the per-partition counter.
_LOCAL_ID_BITS = 36
_BYTES_PER_PLANNED_ROW = 128


def _rebatch_into_pools(
    batches: Iterator[pa.RecordBatch], pool_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into batches of about `pool_bytes` of text."""
    buffer, buffered_bytes = [], 0
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in iter_text_chunks(batch["text"], pool_bytes // 16)
    ):
        buffer.append(rows)
        buffered_bytes += rows.nbytes + _BYTES_PER_PLANNED_ROW * len(rows)
        if buffered_bytes >= pool_bytes:
            pool = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield pool
    if buffer:
        yield pa.concat_batches(buffer)


def _tokenise_pool(
    pool: pa.RecordBatch, encoder: Encoder, eos_id: int
) -> pa.RecordBatch:
    """Tokenise each document into a single chunk ending with `eos_id`."""
    encoded = encoder.encode(pool["text"])
    lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    tokens = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths - 1), eos_id)
    columns = [
        pool["doc_id"],
        lengths,
        np.zeros_like(lengths),
        lengths,
        _split_token_bytes(tokens.view(np.uint8), lengths),
    ]
    return pa.record_batch(columns, _CHUNK_COLUMNS)


def _split_token_bytes(token_bytes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return to_binary_array(token_bytes, _TOKEN_BYTES * sizes_to_offsets(lengths)).cast(
        pa.binary()
    )


class _Packer:
    """Packs pools sequentially. Chunks whose step would leave a rank idle are deferred to the next pool."""

    def __init__(self, tiers: Sequence[int], ranks: int, first_id: int):
        self._tiers = tiers
        self._ranks = ranks
        self._waiting = []
        self._sequence_ids = count(first_id)
        self._step_ids = count(first_id)

    def place(
        self, *pools: pa.RecordBatch, is_last: bool = False
    ) -> Iterator[pa.RecordBatch]:
        if not pools and not self._waiting:
            return
        inputs = pa.concat_batches([*self._waiting, *pools])
        source_index, start, length, *placement = np.array(
            sorted(self._plan(inputs["length"].to_pylist(), is_last)), np.int64
        ).T
        source_rows = inputs.select(["doc_id", "doc_tokens", "start"]).take(
            source_index
        )
        token_ids = _split_token_bytes(flatten_bytes(inputs["token_ids"])[0], length)
        columns = [
            source_rows["doc_id"],
            source_rows["doc_tokens"],
            source_rows["start"].to_numpy() + start,
            length,
            token_ids,
            *placement,
        ]
        chunks = pa.record_batch(columns, [*_CHUNK_COLUMNS, *_PLACEMENT_COLUMNS])
        is_deferred = placement[0] < 0
        self._waiting = (
            [chunks.filter(is_deferred).select(_CHUNK_COLUMNS)]
            if is_deferred.any()
            else []
        )
        yield chunks.filter(~is_deferred).select(
            [*_CHUNK_COLUMNS[:-1], *_PLACEMENT_COLUMNS, "token_ids"]
        )

    def _plan(self, lengths: list[int], is_last: bool) -> Iterator[tuple[int, ...]]:
        """Yield each chunk's source index, start, length and placement. Deferred chunks get sequence id -1."""
        tokens_per_rank = max(self._tiers)
        for step in schedule_training_steps(
            pack_sequences(lengths, self._tiers), self._ranks, tokens_per_rank
        ):
            should_emit = is_last or len(step) == self._ranks * (
                tokens_per_rank // step[0][1].size
            )
            step_id = next(self._step_ids) if should_emit else -1
            for rank, window in step:
                sequence_id = next(self._sequence_ids) if should_emit else -1
                offset = 0
                for length, source_index, start in window.pieces:
                    yield source_index, start, length, sequence_id, offset, window.size, step_id, rank
                    offset += length


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    tiers: Sequence[int] = SEQUENCE_LENGTH_TIERS,
    ranks: int = 8,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenise each document, append `eos_id` and pack the tokens into sequences, returning one row per chunk.

    A chunk has `doc_id`, `doc_tokens`, its `start` and `length` in the document, and `token_ids` as
    little-endian 32-bit integers. It is placed at `offset` in sequence `sequence_id` of exactly `window` tokens,
    which device `rank` of `ranks` trains on in step `step_id`. Window sizes come from `tiers`, except for a few
    smaller powers of two at the end of each task, so no padding is needed. Only a task's last steps may leave ranks idle.

    A null or empty text becomes a single EOS token, and a long text spans several sequences. Every row is packed,
    including those with duplicate or null ids. Extra columns are ignored, and empty input gives empty output.
    """
    encoder = broadcast_object(
        docs.sparkSession.sparkContext, Encoder(Path(tokenizer_file).read_text("utf-8"))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(
            tiers, ranks, TaskContext.get().partitionId() << _LOCAL_ID_BITS
        )
        for pool in _rebatch_into_pools(batches, pool_bytes):
            yield from packer.place(_tokenise_pool(pool, encoder.value, eos_id))
        yield from packer.place(is_last=True)

    configure_small_arrow_batches(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    # Sort within partitions so that a retried task produces the same sequences.
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _SCHEMA
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence, with `token_ids` and chunk start `boundaries`."""
    sorted_parts = sort_array(collect_list(struct("offset", "token_ids"))).alias(
        "parts"
    )
    sequences = chunks.groupBy("sequence_id", "window", "step_id", "rank").agg(
        sorted_parts
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.withColumns(
        {"boundaries": col("parts.offset"), "token_ids": token_ids}
    ).drop("parts")
