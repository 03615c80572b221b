"""Tests for butterfly network aggregation, checked against a single in-memory counter."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import get_executed_plan
from tillhouse.llm.butterfly import ButterflyNetwork, distinct_keys, unpack_integers


def make_indexed_blocks(num_blocks: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Build `(keys, counts)` blocks that all contain key 0.

    Block IDs match `monotonically_increasing_id` for the first row of each partition.
    """
    rng = np.random.default_rng(num_blocks)
    keys_per_block = (
        np.unique([0, *rng.integers(0, 300, n % 40) << 50]) for n in range(num_blocks)
    )
    return {
        n << 33: (keys, rng.integers(0, 1 << 35, (len(keys), 3)))
        for n, keys in enumerate(keys_per_block)
    }


@pytest.mark.parametrize(
    "network",
    [ButterflyNetwork(1, 1), ButterflyNetwork(300, 1), ButterflyNetwork(3, 3)],
)
def test_each_block_receives_global_totals_for_its_keys(spark, network):
    blocks = make_indexed_blocks(60)
    expected = defaultdict(int)
    for keys, counts in blocks.values():
        for key, row in zip(keys, counts):
            expected[key] = expected[key] + row

    requests = pa.Table.from_batches(
        network.requests(block_id, *block) for block_id, block in blocks.items()
    )
    responses_df = network.answers(spark.createDataFrame(requests))
    responses = dict(responses_df.collect())
    for block_id, (keys, _) in blocks.items():
        assert np.array_equal(
            network.totals(keys, responses[block_id]), [expected[key] for key in keys]
        )
    assert get_executed_plan(responses_df).count("ReusedExchange") == network.levels - 1


@pytest.mark.parametrize("shift", [0, 30, 60])
def test_distinct_keys_handles_composite_keys_with_large_values(shift):
    keys = np.random.default_rng(shift).integers(0, 8, (3, 2000)) << shift
    distinct, inverse = distinct_keys(keys)
    assert np.array_equal(distinct, np.unique(keys, axis=1))
    assert np.array_equal(distinct[:, inverse], keys)


def test_hot_key_has_bounded_fan_in_per_node():
    network = ButterflyNetwork.with_nodes(512, max_fan_out=8)
    key = np.array([7])
    senders = [partition << 33 for partition in range(2000)]
    for level in range(network.levels):
        messages = [
            network.requests(sender, key, key[:, None], level) for sender in senders
        ]
        senders = Counter(message["node"][0].as_py() for message in messages)
        assert max(senders.values()) < 64
    assert len(senders) == 1
    assert unpack_integers(messages[0]["keys"][0].as_py()) == key


@pytest.mark.parametrize(
    ("nodes", "fan_out", "levels"),
    [(1, 1, 1), (512, 512, 1), (513, 23, 2), (20_000_000, 272, 3)],
)
def test_levels_grow_logarithmically_with_node_count(nodes, fan_out, levels):
    assert ButterflyNetwork.with_nodes(nodes, max_fan_out=512) == ButterflyNetwork(
        fan_out, levels
    )
