"""Deduplication that keeps the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct

from tillhouse.functions.comparison import any_field_differs


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `precedence_cols` values for each key; nulls sort lowest.

    All remaining columns act as tiebreakers, so the result is independent of row order and
    deterministic across task retries. Map-side partial aggregation means that a hot key
    contributes only one row per task to the shuffle.
    """
    order_cols = _ordering_columns(df, keys, precedence_cols)
    if not order_cols:
        return df.distinct()
    latest_df = df.groupBy(*keys).agg(F.max(struct(*order_cols)).alias("_latest"))
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def latest_per_key_history(
    df: DataFrame,
    keys: Sequence[str],
    precedence_cols: Sequence[str],
    load_col: str,
    ignored_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the change history of the row that `latest_per_key` would select after each load.

    Emits one row per key and load that changed the key's latest record, with the keys, `load_col`,
    the structs `old` (null for a new key) and `new`, and `replaced_at`, the load of the next change.
    Differences only in `ignored_cols` do not count as changes. Rows are first deduplicated by key
    and load, so no window partition is larger than the number of loads.
    """
    order_cols = _ordering_columns(df, keys, precedence_cols)
    compare_cols = [
        name for name in order_cols if name not in (load_col, *ignored_cols)
    ]
    load_window = Window.partitionBy(*keys).orderBy(load_col)
    cumulative_window = load_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        latest_per_key(df, [*keys, load_col], precedence_cols)
        .select(
            *keys,
            load_col,
            F.max(struct(*order_cols)).over(cumulative_window).alias("new"),
        )
        .withColumn("old", lag("new").over(load_window))
        .filter(
            col("old").isNull()
            | any_field_differs(col("old"), col("new"), compare_cols)
        )
        .withColumn("replaced_at", lead(load_col).over(load_window))
    )


def _ordering_columns(
    df: DataFrame, keys: Sequence[str], precedence_cols: Sequence[str]
) -> list[str]:
    return [
        name
        for name in dict.fromkeys([*precedence_cols, *df.columns])
        if name not in keys
    ]
