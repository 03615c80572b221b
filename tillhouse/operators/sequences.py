"""Skew-resistant operators on time-ordered rows that never sort a hot key in a single task.

They all bucket time into slots, do as much work as possible within each slot, and combine only
per-slot summaries across the slots of a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tillhouse.functions.time import (
    HOUR,
    SECOND,
    floor_divide,
    to_micros,
    shift_timestamp,
    time_bucket,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

SESSION_START = "session_start"
SESSION_END = "session_end"

# Each length is a few hundred times shorter than the previous, bounding the rows checked per probe.
_HOT_KEY_SLOT_LENGTHS = (10 * SECOND, SECOND / 100)
# Caps the size of the hot key broadcast. Any key beyond the cap has at most 1/N of all rows.
_MAX_HOT_KEYS = 50_000


def detect_state_changes(
    df: DataFrame,
    key: str,
    time_col: str,
    state_col: str,
    slot_length: timedelta = HOUR,
) -> DataFrame:
    """Return the rows at which a key's state changes, with the prior change in `previous`.

    `previous` is a struct of `state_col` and `time_col`, null for a key's first state. `time_col`
    must be non-null and unique within a key.

    Changes are first detected within each slot. A slot's first row may only continue the state of
    the previous slot, which also affects `previous` for its second change. These two rows and the
    slot's last change are therefore the only rows compared across slots.
    """
    state_and_time = struct(state_col, time_col)
    slot_window = Window.partitionBy(key, "_slot").orderBy(time_col)
    cross_slot_window = Window.partitionBy(key, "_inner_slot").orderBy(time_col)
    position = col("_position")
    is_interior = (position > 2) & lead(time_col).over(slot_window).isNotNull()

    def is_state_unchanged(window: WindowSpec) -> Column:
        return struct(state_col).eqNullSafe(lag(struct(state_col)).over(window))

    slot_changes_df = (
        df.withColumn("_slot", time_bucket(time_col, slot_length))
        .withColumn("_repeats", is_state_unchanged(slot_window))
        .filter(~col("_repeats"))
        .withColumn("_position", row_number().over(slot_window))
        .withColumns(
            {
                "previous": when(position > 2, lag(state_and_time).over(slot_window)),
                "_inner_slot": when(is_interior, col("_slot")),
            }
        )
    )
    return (
        slot_changes_df.withColumn(
            "_repeats", (position == 1) & is_state_unchanged(cross_slot_window)
        )
        .filter(~col("_repeats"))
        .withColumn(
            "previous",
            coalesce("previous", lag(state_and_time).over(cross_slot_window)),
        )
        .select(*df.columns, "previous")
    )


def build_activity_spans(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Return each key's first and last event time per slot of length `gap`.

    Events in the same slot are at most `gap` apart, so each span lies within one session.
    """
    return (
        events.groupBy(key, time_bucket(time_col, gap).alias("_slot"))
        .agg(F.min(time_col).alias(SESSION_START), F.max(time_col).alias(SESSION_END))
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, *measures: Column
) -> DataFrame:
    """Merge each key's spans that are at most `gap` apart into sessions, aggregating `measures`.

    The spans may overlap, so existing sessions can be merged with new activity.
    """
    key_window = Window.partitionBy(key).orderBy(SESSION_START, SESSION_END)
    max_previous_end = F.max(SESSION_END).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(
        col(SESSION_START) <= shift_timestamp(max_previous_end, gap), 0
    ).otherwise(1)
    bounds = F.min(SESSION_START).alias(SESSION_START), F.max(SESSION_END).alias(
        SESSION_END
    )
    return (
        spans.withColumn("_opens", new_session_flag)
        .withColumn("_session", F.sum("_opens").over(key_window))
        .groupBy(key, "_session")
        .agg(*bounds, *measures)
        .drop("_session")
    )


def join_sessions(
    df: DataFrame,
    sessions: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the session that covers its time slot.

    A slot belongs to at most one session per key, so this is an equi-join with at most one match
    per row. Even a very long session is distributed across its slots, which avoids skew.
    """
    slots = sequence(time_bucket(SESSION_START, gap), time_bucket(SESSION_END, gap))
    session_slots_df = sessions.withColumn("_slot", explode(slots))
    bucketed_df = df.withColumn("_slot", time_bucket(time_col, gap))
    return lookup_join(bucketed_df, session_slots_df, [key, "_slot"], how).drop("_slot")


def join_first_within_window(
    earlier: DataFrame,
    later: DataFrame,
    keys: Sequence[str],
    item_col: str,
    time_cols: tuple[str, str],
    max_delay: timedelta,
) -> DataFrame:
    """Join each earlier row to the first occurrence of every item that follows within `max_delay`.

    Rows are matched on `keys`, and `time_cols` names the time columns of the two sides. Earlier
    rows without a match are kept with nulls. Both sides must be distinct and contain no nulls.

    A later row can be the first match only for the interval since the item's previous row. It is
    bucketed into slots about as long as that interval, and earlier rows probe one slot of each
    length. The cost therefore scales with the output size, however often an item repeats.
    """
    earlier_micros, later_micros = map(unix_micros, time_cols)
    slot_lengths = [
        to_micros(max_delay),
        *(to_micros(length) for length in _HOT_KEY_SLOT_LENGTHS if length < max_delay),
    ]

    item_window = Window.partitionBy(
        *keys, item_col, time_bucket(time_cols[1], _HOT_KEY_SLOT_LENGTHS[0])
    ).orderBy(time_cols[1])
    intervals_df = later.withColumn(
        "_since",
        greatest(
            lag(later_micros).over(item_window) + 1, later_micros - to_micros(max_delay)
        ),
    )
    interval_start = col("_since")
    slot_length = col("_length")
    best_fit_length = coalesce(
        *(
            when(later_micros - interval_start <= size, size)
            for size in sorted(slot_lengths)
        )
    )
    candidates_df = intervals_df.withColumn("_length", best_fit_length).withColumn(
        "_slot",
        explode(
            sequence(
                floor_divide(interval_start, slot_length),
                floor_divide(later_micros, slot_length),
            )
        ),
    )
    probes_df = earlier.withColumn("_length", explode(lit(slot_lengths))).withColumn(
        "_slot", floor_divide(earlier_micros, slot_length)
    )

    join_keys = [*keys, "_length", "_slot"]
    return (
        lookup_join(
            probes_df,
            candidates_df,
            join_keys,
            "left",
            condition=earlier_micros.between(interval_start, later_micros),
        )
        .groupBy(*earlier.columns, item_col)
        .agg(F.min(time_cols[1]).alias(time_cols[1]), count("*").alias("_probes"))
        .filter(col(item_col).isNotNull() | (col("_probes") == len(slot_lengths)))
        .drop("_probes")
    )


def aggregate_trailing_events(
    probes: DataFrame,
    events: DataFrame,
    lookback: timedelta,
    slot_length: timedelta = HOUR,
    busy_from: int = 5_000,
) -> DataFrame:
    """Aggregate, for each probe, its key's events in the `lookback` window ending at its time.

    Both sides have `key`, `time` and `item` columns; a null item matches nothing. `probe`
    identifies a probe, and `event` holds an event's payload and breaks ties in time. The result
    has one row per probe with these aggregates:

    - `events`: the number of events in the window.
    - `last`: the `time` and `event` of the latest one.
    - `item_events`: the number of events with the probe's item.
    - `first`: the time of the earliest of those.

    Both window bounds are inclusive, and a probe with a null time matches nothing.

    To avoid a range join, the window bounds are sorted together with the events and the results
    are derived from running totals, so the cost is linear even for hot keys. The totals by key and
    by item share one shuffle. Only keys with at least `busy_from` events and bounds are split into
    slots, because combining the slots takes additional shuffles.
    """
    bound_times = {-1: shift_timestamp("time", -lookback), 1: col("time")}
    bounds = (
        struct(time.alias("time"), lit(side).alias("side"))
        for side, time in bound_times.items()
    )
    timeline = probes.select(
        "key", "item", "probe", inline(array(*bounds))
    ).unionByName(events.withColumn("side", lit(0)), allowMissingColumns=True)
    slot_totals = materialize(
        _running_totals_within_slots(
            _assign_hot_key_slots(timeline, slot_length, busy_from)
        )
    )
    totals_df = slot_totals.filter("slot IS NULL").unionByName(
        _running_totals_across_slots(slot_totals.filter("slot IS NOT NULL"))
    )

    side = col("side")
    event_count = F.sum(side * col("events"))
    item_event_count = F.sum(-side * col("item_events"))
    return totals_df.groupBy("key", "item", "probe").agg(
        F.max(when(side == 1, col("time"))).alias("time"),
        event_count.alias("events"),
        when(event_count > 0, F.max("last")).alias("last"),
        item_event_count.alias("item_events"),
        when(item_event_count > 0, F.min("first")).alias("first"),
    )


def _assign_hot_key_slots(
    timeline: DataFrame, slot_length: timedelta, busy_from: int
) -> DataFrame:
    """Add a `slot` column: the time bucket for hot keys, null for keys that fit in one task."""
    key_counts_df = timeline.groupBy("key").agg(count("*").alias("rows"))
    hot_keys_df = key_counts_df.filter(col("rows") >= busy_from).orderBy(
        desc("rows"), "key"
    )
    flagged_df = lookup_join(
        timeline, broadcast(hot_keys_df.limit(_MAX_HOT_KEYS)), ["key"], match_nulls=True
    )
    hot_key_slot = when(col("rows").isNotNull(), time_bucket("time", slot_length))
    return flagged_df.withColumn("slot", hot_key_slot).drop("rows")


def _running_totals_within_slots(timeline: DataFrame) -> DataFrame:
    """Compute running totals per slot, keeping only probe bounds and each slot's boundary rows.

    `events` and `last` cover the key's events up to a row; `item_events` and `first` cover the
    item's events from that row onward. The rows flagged `ends_slot` and `opens_item` therefore
    hold the slot's totals by key and by item respectively.
    """
    key_window_asc = Window.partitionBy("key", "slot").orderBy("time", "side")
    item_window_desc = Window.partitionBy("key", "slot", "item").orderBy(
        desc("time"), desc("side")
    )
    key_frame, item_frame = (
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for window in (key_window_asc, item_window_desc)
    )
    is_event = col("side") == 0
    has_item = col("item").isNotNull()

    def is_slot_boundary(window: WindowSpec) -> Column:
        return col("slot").isNotNull() & lead("side").over(window).isNull()

    key_totals = {
        "events": count_if(is_event).over(key_frame),
        "last": F.max(when(is_event, struct("time", "event"))).over(key_frame),
        "ends_slot": is_slot_boundary(key_window_asc),
    }
    item_totals = {
        "item_events": count_if(is_event & has_item).over(item_frame),
        "first": F.min(when(is_event, col("time"))).over(item_frame),
        "opens_item": has_item & is_slot_boundary(item_window_desc),
    }
    is_needed_by_key = ~is_event | col("ends_slot")
    return (
        timeline.withColumns(key_totals)
        .filter(is_needed_by_key | has_item)
        .withColumn("last", when(is_needed_by_key, col("last")))
        .withColumns(item_totals)
        .filter(is_needed_by_key | col("opens_item"))
        .drop("event")
    )


def _running_totals_across_slots(slot_totals: DataFrame) -> DataFrame:
    """Return the probe bounds with running totals that include the key's other slots."""
    preceding_rows = Window.unboundedPreceding, -1
    earlier_window = (
        Window.partitionBy("key").orderBy("slot").rowsBetween(*preceding_rows)
    )
    later_window = (
        Window.partitionBy("key", "item")
        .orderBy(desc("slot"))
        .rowsBetween(*preceding_rows)
    )
    earlier_slots_df = slot_totals.filter("ends_slot").select(
        *("key", "slot"),
        F.sum("events").over(earlier_window).alias("earlier_events"),
        F.max("last").over(earlier_window).alias("earlier_last"),
    )
    later_slots_df = slot_totals.filter("opens_item").select(
        *("key", "item", "slot"),
        F.sum("item_events").over(later_window).alias("later_events"),
        F.min("first").over(later_window).alias("later_first"),
    )
    totals = {
        "events": col("events") + zeroifnull("earlier_events"),
        "last": coalesce("last", "earlier_last"),
        "item_events": col("item_events") + zeroifnull("later_events"),
        "first": coalesce("first", "later_first"),
    }
    bounds_df = lookup_join(
        slot_totals.filter("side <> 0"), earlier_slots_df, ["key", "slot"]
    )
    bounds_df = lookup_join(bounds_df, later_slots_df, ["key", "item", "slot"])
    return bounds_df.withColumns(totals).select(*slot_totals.columns)
