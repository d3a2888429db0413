"""Tests for the multi-hop exchange: keys reach their buckets, responses keep their order, and row counts scale linearly."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from rentlens.llm.exchange import (
    Exchange,
    Requests,
    select_responses,
    decode_responses,
    compute_hop_group_sizes,
    collect_bucket_counts,
)


def generate_random_requests(num_buckets: int, num_keys: int):
    """Return a request builder for (bucket, random number) keys. Block 0 sends no requests and bucket 1 receives none."""

    def build_requests(
        row: pa.RecordBatch, wave: range = range(num_buckets)
    ) -> Requests:
        block_id = row["id"][0].as_py()
        rng = np.random.default_rng(block_id)
        bucket_ids = np.sort(rng.integers(num_buckets, size=num_keys))
        values = rng.integers(1 << 20, size=num_keys)
        mask = (
            (bucket_ids != 1)
            & (bucket_ids >= wave.start)
            & (bucket_ids < wave.stop)
            & (block_id > 0)
        )
        return Requests(
            block_id << 32, bucket_ids[mask], [bucket_ids[mask], values[mask]]
        )

    return build_requests


def make_add_bucket_handler():
    """Return a handler that adds the lowest bucket ID it receives to each value, which exposes misrouted keys.

    A key from a lower bucket would corrupt the other responses, and one from a higher bucket its own response.
    """
    return lambda keys: (keys[1] + keys[0].min(), len(keys[0]))


@pytest.mark.parametrize(
    ("waves", "fan_out"),
    [([range(30)], 30), ([range(7), range(7, 30)], 3), ([range(600)], 9)],
    ids=["direct", "two waves with ragged groups", "three hops"],
)
def test_responses_preserve_request_order(spark, waves, fan_out):
    num_buckets = waves[-1].stop
    blocks_df = spark.range(12, numPartitions=3)
    build_requests = generate_random_requests(num_buckets, 200)
    expected_counts = np.zeros(num_buckets, int)
    exchanges = [Exchange(wave, [2, 3], 3, fan_out) for wave in waves]
    wave_results = [
        exchange.run(
            blocks_df,
            partial(build_requests, wave=exchange.buckets),
            make_add_bucket_handler(),
        )
        for exchange in exchanges
    ]
    result_df = reduce(DataFrame.union, wave_results)
    responses = select_responses(result_df).toArrow()
    for block_id in range(12):
        sender, bucket_ids, (_, values) = build_requests(
            pa.record_batch({"id": [block_id]})
        )
        assert (
            decode_responses(
                responses.filter(pc.field("receiver") == sender), 3
            ).tolist()
            == (values + bucket_ids).tolist()
        )
        expected_counts += np.bincount(bucket_ids, minlength=num_buckets)
    assert (
        collect_bucket_counts(result_df, num_buckets).tolist()
        == expected_counts.tolist()
    )


@pytest.mark.parametrize("blocks", [8, 64, 512])
def test_messages_per_block_and_relay_load_stay_bounded_as_corpus_grows(spark, blocks):
    exchange = Exchange(range(blocks), [2, 3], 3, fan_out=8)
    num_keys = 2000
    for hop_df in exchange.legs(
        spark.range(blocks, numPartitions=4),
        generate_random_requests(blocks, num_keys),
        make_add_bucket_handler(),
    ):
        messages = (
            select_responses(hop_df)
            .selectExpr("receiver", "length(payload) AS size")
            .toPandas()
        )
        assert len(messages) <= 8 * blocks
        assert messages.groupby("receiver")["size"].sum().max() <= 3 * 6 * num_keys


def test_group_sizes_minimize_hops_and_balance_fan_out():
    assert [
        compute_hop_group_sizes(num_buckets, 1024) for num_buckets in (1, 1024, 1025)
    ] == [[1], [1], [33, 1]]
    assert compute_hop_group_sizes(1 << 22, 1024) == [162**2, 162, 1]
    with pytest.raises(ValueError, match="fan-out"):
        compute_hop_group_sizes(5, 1)
