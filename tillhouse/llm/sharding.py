"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. When
shards are added, rows move only to the new shards, and only as many as needed to rebalance.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, shiftright, xxhash64

from tillhouse.llm.rows import nest_row
from tillhouse.operators.ranking import add_exclusive_running_total

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key, matching other jump hash implementations."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices, state = np.arange(len(keys)), keys
    while len(active_indices):
        state = state * _MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def shard_of(key: Column | str, num_shards: int) -> Column:
    """Map a key of any type, including null, to a shard from 0 to `num_shards` - 1."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return arrow_udf(jump_hash_batch, "int")(xxhash64(key))


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    key: Column | str = "doc_id",
    ties: Sequence[str] = ("text",),
    cell_bits: int = 14,
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based position within the shard.

    Slots are ordered by a hash of `doc_id`, so a shard is read in a deterministic pseudorandom
    order. Rows that share an id get adjacent slots, ordered by the tie-breaker columns `ties`,
    nulls first. A null id is treated like any other. Existing `shard` and `slot` columns are
    replaced. Empty input gives empty output.

    The rows are shuffled once. Each shard is split into 2 ** `cell_bits` buckets for numbering, so
    no single task has to number a whole shard.
    """
    sort_hash = xxhash64("doc_id", lit("slot"))
    nested_df = nest_row(docs, shard=shard_of(key, num_shards), draw=sort_hash)
    nested_df = nested_df.withColumn("cell", shiftright("draw", 64 - cell_bits))
    sort_columns = ["draw", *(f"row.`{name}`" for name in ("doc_id", *ties))]
    numbered_df = add_exclusive_running_total(
        nested_df, "shard", "cell", sort_columns, lit(1), "slot"
    )
    passthrough_columns = (
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    )
    return numbered_df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
