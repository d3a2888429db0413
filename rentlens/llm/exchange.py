"""Request/response exchange between blocks and buckets, with a shuffle row count linear in the corpus size.

One row per (block, bucket) pair would grow quadratically, until each row held only a key or two. With more than
`fan_out` buckets, keys are therefore routed through a butterfly network of relays. A block sends to a few bucket
groups, and each relay merges its input and repartitions it among its subgroups. A group has one relay per bucket,
with the same IDs, so a relay holds about as much data as a bucket.

Each relay emits routing records of the branch each key took and uses them to return responses in request order, so
no positions are shuffled. Every inbox is read in sender order, so a task retried after executor loss stays
consistent with the routing records from its first attempt.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rentlens.llm.hashing import mix64
from rentlens.llm.messages import (
    MESSAGE_SCHEMA,
    build_messages,
    min_byte_width,
    unpack_columns,
)
from rentlens.llm.text_blocks import iter_single_row_batches

FAN_OUT = 1 << 10

_EXCHANGE_SCHEMA = f"{MESSAGE_SCHEMA}, kind long, tally long"
_EXCHANGE_ARROW_SCHEMA = pa.schema(
    {
        "receiver": "int64",
        "sender": "int64",
        "payload": "binary",
        "kind": "int64",
        "tally": "int64",
    }
)
# Any larger `kind` marks a routing record, and equals the number of buckets in the relay's group.
_MESSAGE, _TALLY = 0, 1

# Maps the key columns that a bucket received to one response per key, plus a count reported for the bucket.
RequestHandler = Callable[[list[np.ndarray]], tuple[np.ndarray, int]]


class Requests(NamedTuple):
    """The key columns that a block requests, sorted by `buckets` in ascending order."""

    sender: int
    buckets: np.ndarray
    keys: Sequence[np.ndarray]


def compute_hop_group_sizes(buckets: int, fan_out: int) -> list[int]:
    """Return the buckets per group at each hop, using the fewest hops `fan_out` allows and uniform branching."""
    if fan_out < 2:
        raise ValueError("The fan-out must be at least two.")
    num_hops = next(n for n in count(1) if fan_out**n >= buckets)
    branching_factor = next(n for n in count(1) if n**num_hops >= buckets)
    return [branching_factor**hop for hop in reversed(range(num_hops))]


def _tag_messages(messages: pa.Table, kind: int, bucket_count: int = 0) -> pa.Table:
    tag_columns = [
        np.full(len(messages), value, np.int64) for value in (kind, bucket_count)
    ]
    return pa.table(
        [messages["receiver"], messages["sender"], messages["payload"], *tag_columns],
        _EXCHANGE_ARROW_SCHEMA,
    )


def _decode_messages(
    inbox: pa.Table, kind: int, widths: Sequence[int]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode the rows of one `kind` in sender order, returning the payload columns and the sender of each value."""
    senders, rows = inbox["sender"].to_numpy(), np.flatnonzero(
        inbox["kind"].to_numpy() == kind
    )
    rows, payloads = rows[np.argsort(senders[rows])], inbox["payload"]
    columns, sizes = unpack_columns([payloads[row] for row in rows.tolist()], widths)
    return columns, np.repeat(senders[rows], sizes)


def _get_remaining_messages(inbox: pa.Table, *consumed_kinds: int) -> pa.Table:
    """Return the unconsumed rows, which are passed through to a later stage."""
    return inbox.filter(~np.isin(inbox["kind"].to_numpy(), consumed_kinds)).cast(
        _EXCHANGE_ARROW_SCHEMA
    )


@dataclass(frozen=True)
class Exchange:
    """One request/response round trip to `buckets`. `key_widths` and `answer_width` are encoded sizes in bytes."""

    buckets: range
    key_widths: Sequence[int]
    answer_width: int
    fan_out: int = FAN_OUT

    def run(
        self,
        blocks: DataFrame,
        build_requests: Callable[[pa.RecordBatch], Requests],
        handler: RequestHandler,
    ) -> DataFrame:
        """Run the exchange, calling `build_requests` on one block at a time.

        Materialise the result, then read it with `select_responses` and `collect_bucket_counts`.
        """
        return self.legs(blocks, build_requests, handler)[-1]

    def legs(
        self,
        blocks: DataFrame,
        build_requests: Callable[[pa.RecordBatch], Requests],
        handler: RequestHandler,
    ) -> list[DataFrame]:
        """Return the input DataFrame of each shuffle in the round trip."""
        group_sizes = compute_hop_group_sizes(len(self.buckets), self.fan_out)

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for requests in map(build_requests, iter_single_row_batches(batches)):
                relay_offset = int(
                    mix64(np.array([requests.sender], np.uint64))[0] >> 1
                )
                yield from self._messages(
                    requests, relay_offset, group_sizes[0]
                ).to_batches()

        def add_stage(func: Callable[..., pa.Table], *args) -> None:
            stages.append(
                stages[-1]
                .groupBy("receiver")
                .applyInArrow(lambda inbox: func(inbox, *args), _EXCHANGE_SCHEMA)
            )

        stages = [blocks.mapInArrow(send_requests, _EXCHANGE_SCHEMA)]
        for group_size, subgroup_size in pairwise(group_sizes):
            add_stage(self._pass_on, group_size, subgroup_size)
        add_stage(self._answer, handler)
        for group_size in reversed(group_sizes[:-1]):
            add_stage(self._pass_back, group_size)
        return stages

    def _messages(
        self, requests: Requests, relay_offset: int, group_size: int
    ) -> pa.Table:
        """Build one message per bucket group, addressed to the relay at `relay_offset` modulo the group's size."""
        sender, buckets, keys = requests
        if group_size == 1:
            return _tag_messages(
                build_messages(sender, buckets, keys, self.key_widths), _MESSAGE
            )
        buckets = buckets.astype(np.int64)
        bucket_offsets = (buckets - self.buckets.start) % group_size
        group_starts = buckets - bucket_offsets
        relays = group_starts + relay_offset % np.minimum(
            group_size, self.buckets.stop - group_starts
        )
        return _tag_messages(
            build_messages(
                sender,
                relays,
                [bucket_offsets, *keys],
                [min_byte_width(group_size - 1), *self.key_widths],
            ),
            _MESSAGE,
        )

    def _pass_on(
        self, inbox: pa.Table, group_size: int, subgroup_size: int
    ) -> pa.Table:
        (bucket_offsets, *keys), senders = _decode_messages(
            inbox, _MESSAGE, [min_byte_width(group_size - 1), *self.key_widths]
        )
        relay = inbox["receiver"][0].as_py()
        branches = bucket_offsets // subgroup_size
        relay_offset = (relay - self.buckets.start) % group_size
        order = np.argsort(branches, kind="stable")
        forwarded = Requests(
            relay,
            relay - relay_offset + bucket_offsets[order].astype(np.int64),
            [key[order] for key in keys],
        )
        routing_records = build_messages(
            relay, senders, [branches], [min_byte_width(self.fan_out - 1)]
        )
        routing_records = _tag_messages(
            routing_records.rename_columns(["sender", "receiver", "payload"]),
            group_size,
        )
        return pa.concat_tables(
            [
                self._messages(forwarded, relay_offset, subgroup_size),
                routing_records,
                _get_remaining_messages(inbox, _MESSAGE),
            ]
        )

    def _answer(self, inbox: pa.Table, handler: RequestHandler) -> pa.Table:
        bucket, (keys, senders) = inbox["receiver"][0].as_py(), _decode_messages(
            inbox, _MESSAGE, self.key_widths
        )
        values, bucket_count = handler(keys) if len(senders) else (senders, 0)
        responses = _tag_messages(
            build_messages(bucket, senders, [values], [self.answer_width]), _MESSAGE
        )
        count_row = _tag_messages(
            pa.table({"receiver": [bucket], "sender": [bucket], "payload": [b""]}),
            _TALLY,
            bucket_count,
        )
        return pa.concat_tables(
            [responses, count_row, _get_remaining_messages(inbox, _MESSAGE)]
        )

    def _pass_back(self, inbox: pa.Table, group_size: int) -> pa.Table:
        [branches], senders = _decode_messages(
            inbox, group_size, [min_byte_width(self.fan_out - 1)]
        )
        values = decode_responses(inbox, self.answer_width)
        in_request_order = np.empty_like(values)
        in_request_order[np.argsort(branches, kind="stable")] = values
        responses = build_messages(
            inbox["receiver"][0].as_py(),
            senders,
            [in_request_order],
            [self.answer_width],
        )
        return pa.concat_tables(
            [
                _tag_messages(responses, _MESSAGE),
                _get_remaining_messages(inbox, _MESSAGE, group_size),
            ]
        )


def select_responses(exchange_df: DataFrame) -> DataFrame:
    """Select the response rows from exchanges with disjoint buckets. Their `receiver` is the requesting block."""
    return exchange_df.filter(col("kind") == _MESSAGE)


def decode_responses(inbox: pa.Table, response_width: int) -> np.ndarray:
    """Decode one receiver's responses, in request order."""
    [values], _ = _decode_messages(inbox, _MESSAGE, [response_width])
    return values


def collect_bucket_counts(exchange_df: DataFrame, num_buckets: int) -> np.ndarray:
    """Collect the count reported by each bucket, with 0 for buckets that received no requests."""
    count_rows = (
        exchange_df.filter(col("kind") == _TALLY).select("sender", "tally").toArrow()
    )
    counts = np.zeros(num_buckets, int)
    counts[count_rows["sender"].to_numpy()] = count_rows["tally"].to_numpy()
    return counts
