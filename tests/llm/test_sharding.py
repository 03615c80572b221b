"""Tests for jump consistent hashing and row numbering within shards."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, edge_case_texts
from tests.support import collect_rows
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, jump_hash, write_shards

KEYS = np.random.default_rng(1).integers(0, 1 << 64, 50_000, np.uint64)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_positions(sharded_df):
    positions = collect_rows(sharded_df, "shard", "slot")
    shards = [shard for shard, _ in positions]
    assert positions == [
        (shard, n - shards.index(shard)) for n, shard in enumerate(shards)
    ]


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, (1 << 31) - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    expected = [reference_jump_hash(key, shards) for key in KEYS[:500].tolist()]
    assert jump_hash(KEYS[:500], shards).tolist() == expected


def test_adding_shards_rebalances_evenly_and_moves_keys_only_to_new_shards():
    before = jump_hash(KEYS, 16)
    after = jump_hash(KEYS, 20)
    assert (after[before != after] >= 16).all()
    assert np.bincount(after) / len(KEYS) == pytest.approx([1 / 20] * 20, rel=0.1)


def test_shard_assignment_depends_only_on_key(spark, data_root):
    small_df = queries.document_shards(spark, str(data_root / "sf0.001"))
    large_df = queries.document_shards(spark, str(data_root / "sf0.01"))
    assert_contiguous_positions(large_df)
    assert set(collect_rows(small_df, "doc_id", "shard")) < set(
        collect_rows(large_df, "doc_id", "shard")
    )
    assert set(
        collect_rows(large_df.filter("shard <> grown_shard"), "grown_shard")
    ) == {(16,)}


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    rows = [
        *enumerate(edge_case_texts()),
        *[(3, "x"), (None, "y")] * 20,
        *zip(range(100, 300)),
    ]
    docs = documents(spark, rows)
    sharded_df = assign_shards(
        docs.selectExpr("*", "1 AS Shard", "2 AS slot"), 3, cell_bits=2
    )
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert collect_rows(sharded_df.drop("shard", "slot")) == collect_rows(docs)
    assert collect_rows(sharded_df) == collect_rows(
        assign_shards(docs.repartition(5), 3)
    )

    write_shards(sharded_df, str(tmp_path / "out"))
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) != []


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0
