"""Top-N, running totals and full rankings that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.session import repartition_evenly

_SALT_BUCKETS_PER_SCORE = 64
_SEQUENCE_BLOCK_SIZE = 10_000


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most `n`
    rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def add_exclusive_running_total(
    df: DataFrame,
    group_col: str,
    bucket_col: str,
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `amount` over the preceding rows in each row's group.

    Rows are ordered by `bucket_col`, then `order_by`; `group_col` and `bucket_col` must not be null.
    Tasks sort buckets rather than entire groups, and only bucket totals are summed sequentially.
    """
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    group_window = (
        Window.partitionBy(group_col).orderBy(bucket_col).rowsBetween(*cumulative_frame)
    )
    bucket_window = (
        Window.partitionBy(group_col, bucket_col)
        .orderBy(*order_by)
        .rowsBetween(*cumulative_frame)
    )
    bucket_totals = df.groupBy(group_col, bucket_col).agg(
        F.sum(amount).alias(output_col)
    )
    offsets = bucket_totals.withColumn(
        output_col, F.sum(output_col).over(group_window) - col(output_col)
    )
    exclusive_total = col(output_col) + F.sum(amount).over(bucket_window) - amount
    return df.join(offsets, [group_col, bucket_col]).withColumn(
        output_col, exclusive_total
    )


def rank_within_groups(
    df: DataFrame, group_col: str, score_col: str, item_col: str, rank_col: str
) -> DataFrame:
    """Rank each group's items from 1 by descending score, breaking ties deterministically.

    Tied scores are salted into partitions, whose sizes are accumulated in score buckets of width
    0.01. This avoids sorting a large group or a very common score in a single task.
    """
    partition_cols = [group_col, "_falling", "_salt"]
    salted_df = df.withColumns(
        {
            "_falling": -col(score_col),
            "_salt": pmod(xxhash64(item_col), lit(_SALT_BUCKETS_PER_SCORE)),
        }
    )
    partition_counts = (
        salted_df.groupBy(*partition_cols)
        .count()
        .withColumn("_cell", floor(col("_falling") * 100))
    )
    offsets = add_exclusive_running_total(
        partition_counts, group_col, "_cell", partition_cols[1:], col("count"), "_ahead"
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(item_col)
    )
    # Force a sort-merge join: Spark estimates exploded rows at their pre-explode size and would
    # broadcast them. The window requires a shuffle on the same columns anyway.
    joined_df = salted_df.join(
        offsets.select(*partition_cols, "_ahead").hint("merge"), partition_cols
    )
    return joined_df.select(*df.columns, (col("_ahead") + local_rank).alias(rank_col))


def explode_sequence(df: DataFrame, stop: Column, output_col: str) -> DataFrame:
    """Repeat each row with `output_col` from 1 through `stop`, in blocks distributed across tasks."""
    blocks_df = df.withColumn(
        "_first", explode(sequence(lit(1), stop, lit(_SEQUENCE_BLOCK_SIZE)))
    )
    block_sequence = sequence(
        "_first", least(col("_first") + _SEQUENCE_BLOCK_SIZE - 1, stop)
    )
    return (
        repartition_evenly(blocks_df)
        .withColumn(output_col, explode(block_sequence))
        .drop("_first")
    )
