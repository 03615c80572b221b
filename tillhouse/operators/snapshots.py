"""Change data capture from consecutive full snapshots, treating a missing key as a delete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    get,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.comparison import any_field_differs
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scd2 import CURRENT, END, START


def build_snapshot_calendar(snapshots: DataFrame, date_col: str) -> DataFrame:
    """Return one row per distinct snapshot date, with the next snapshot date as `next_day`."""
    dates_df = snapshots.agg(sort_array(collect_set(date_col)).alias("_days"))
    exploded_df = dates_df.select(
        "_days", posexplode("_days").alias("_position", date_col)
    )
    return exploded_df.select(
        date_col, get("_days", col("_position") + 1).alias("next_day")
    )


def diff_snapshots(
    observations: DataFrame,
    calendar: DataFrame,
    key: str,
    date_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots.

    `observations` has one row per key and snapshot that contains it. The result has the key,
    `date_col`, `change_type` and the other columns as the structs `old` (null for an insert) and
    `new` (null for a delete).
    """
    values = struct(
        *(name for name in observations.columns if name not in (key, date_col))
    )
    key_window = Window.partitionBy(key).orderBy(date_col)
    in_previous_snapshot = lag("next_day").over(key_window) == col(date_col)
    in_next_snapshot = lead(date_col).over(key_window).eqNullSafe(col("next_day"))
    transitions_df = lookup_join(observations, calendar, [date_col]).select(
        key,
        date_col,
        when(in_previous_snapshot, lag(values).over(key_window)).alias("old"),
        values.alias("new"),
        when(~in_next_snapshot, col("next_day")).alias("gone_on"),
    )

    def build_change(
        change_date_col: str, change_type: Column, old: Column, new: Column
    ) -> Column:
        fields = (
            col(change_date_col).alias(date_col),
            change_type.alias("change_type"),
            old.alias("old"),
            new.alias("new"),
        )
        return struct(*fields)

    old, new = col("old"), col("new")
    upsert_type = when(old.isNull(), "insert").when(
        any_field_differs(old, new, tracked_cols), "update"
    )
    delete_type = when(col("gone_on").isNotNull(), "delete")
    changes = array(
        build_change(date_col, upsert_type, old, new),
        build_change("gone_on", delete_type, new, lit(None)),
    )
    return transitions_df.select(key, inline(changes)).filter(
        col("change_type").isNotNull()
    )


def versions_from_changes(changes: DataFrame, key: str, date_col: str) -> DataFrame:
    """Build SCD2 versions from changes. A delete closes a key and a later insert reopens it."""
    intervals_df = changes.withColumn(
        END, lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    )
    return intervals_df.filter(col("change_type") != "delete").select(
        key, "new.*", col(date_col).alias(START), END, col(END).isNull().alias(CURRENT)
    )
