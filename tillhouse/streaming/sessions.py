"""Incremental sessionization of streaming customer events, including late-arriving data.

A session that receives a new event is recomputed from the events in its date range. That cost
would grow without bound for a shared account that is never idle. Long sessions therefore store
their event and product IDs, and their metrics are incremented only for IDs not yet counted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    concat,
    count_distinct,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.catalog import LONG_VISIT_ITEMS, SESSIONS, SILVER_EVENTS
from tillhouse.functions.time import (
    DAY,
    shift_timestamp,
    may_overlap_dates,
    utc_day,
    expand_dates,
)
from tillhouse.jobs.handover import (
    build_lineage_metadata,
    is_up_to_date,
    read_unprocessed_rows,
)
from tillhouse.operators.fetch import collect_distinct_days
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import BatchKeyFilter
from tillhouse.operators.sequences import (
    SESSION_END,
    SESSION_START,
    build_activity_spans,
    join_sessions,
    merge_spans,
)
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import workspace
from tillhouse.storage.versioned import VersionedTable
from tillhouse.streaming.live_views import sweep_events

# Inactivity timeout: a session ends when the customer has no events for longer than this.
SESSION_GAP = timedelta(minutes=30)

_CUSTOMER = "customer_id"
_TIME = "event_timestamp"
_SESSION_KEY = [_CUSTOMER, SESSION_START, SESSION_END]
_ITEM_KEY = ["item", "kind", _CUSTOMER]
# Stored session metrics, each mapped to the aggregate function that combines its partial results.
_METRIC_AGGREGATIONS = {
    "event_count": F.sum,
    "product_count": F.sum,
    "has_cart": bool_or,
    "has_checkout": bool_or,
}


def keep_sessions(lake: Lakehouse) -> None:
    """Process new events into `gold.sessions`, which also includes sessions that are still open."""
    sweep_events(lake, lambda: update_sessions(lake))


def update_sessions(lake: Lakehouse) -> None:
    """Update the sessions that new events start, extend or merge, leaving all others unchanged."""
    events_table, sessions_table, items_table = map(
        lake.table, (SILVER_EVENTS, SESSIONS, LONG_VISIT_ITEMS)
    )
    if is_up_to_date(sessions_table, [events_table]):
        return

    new_events = read_unprocessed_rows(sessions_table, events_table).filter(
        col(_CUSTOMER).isNotNull()
    )
    with workspace(lake.spark) as materialize:
        changed_sessions = materialize(
            _find_changed_sessions(sessions_table, new_events)
        )
        reprocess_days = collect_distinct_days(
            changed_sessions.filter("has_earlier"), explode(_days_outside_core())
        )
        candidate_events = events_table.read(reprocess_days).unionByName(new_events)
        short_session_events, long_session_events = (
            join_sessions(
                candidate_events,
                changed_sessions.filter(predicate).select(*_SESSION_KEY),
                _CUSTOMER,
                _TIME,
                SESSION_GAP,
            )
            for predicate in (~_is_long_session(), _is_long_session())
        )
        updated_sessions = _aggregate_session_metrics(short_session_events)
        if not changed_sessions.filter(_is_long_session()).isEmpty():
            # Items are written first, but are only treated as counted once the sessions commit too.
            counted_items = items_table.read().filter(
                col("counted_in") <= sessions_table.version
            )
            uncounted_items = materialize(
                _find_uncounted_items(
                    materialize(_items(long_session_events)),
                    counted_items,
                    changed_sessions,
                )
            )
            items_table.append(
                uncounted_items.withColumn(
                    "counted_in", lit(sessions_table.version + 1)
                )
            )
            updated_sessions = updated_sessions.unionByName(
                _increment_core_metrics(uncounted_items, changed_sessions)
            )

        affected_days = reprocess_days | collect_distinct_days(
            changed_sessions, explode(_start_days())
        )
        unchanged_sessions = join_sessions(
            sessions_table.read(affected_days),
            changed_sessions,
            _CUSTOMER,
            SESSION_START,
            SESSION_GAP,
            "left_anti",
        )
        sessions_table.replace(
            unchanged_sessions.unionByName(updated_sessions),
            affected_days,
            notes=build_lineage_metadata([events_table]),
        )


def _find_changed_sessions(
    sessions_table: VersionedTable, new_events: DataFrame
) -> DataFrame:
    """Return the bounds of sessions that contain a new event, without reading older events.

    `has_earlier` indicates whether a session includes any stored sessions. `core` is the long
    stored session with the most events among those, or null if none is long.
    """
    new_spans = build_activity_spans(new_events, _CUSTOMER, _TIME, SESSION_GAP)
    session_struct = struct(*_METRIC_AGGREGATIONS, SESSION_START, SESSION_END)
    stored_sessions = _read_nearby_sessions(sessions_table, new_events).select(
        *_SESSION_KEY,
        lit(True).alias("is_stored"),
        when(_is_long_session(), session_struct).alias("core"),
    )
    merged_sessions = merge_spans(
        new_spans.withColumn("is_stored", lit(False)).unionByName(
            stored_sessions, allowMissingColumns=True
        ),
        _CUSTOMER,
        SESSION_GAP,
        bool_and("is_stored").alias("is_unchanged"),
        bool_or("is_stored").alias("has_earlier"),
        F.max("core").alias("core"),
    )
    return merged_sessions.filter(~col("is_unchanged")).drop("is_unchanged")


def _read_nearby_sessions(
    sessions_table: VersionedTable, events: DataFrame
) -> DataFrame:
    """Read stored sessions for the customers in `events`, on or adjacent to the event dates."""
    if sessions_table.is_empty:
        return sessions_table.read()
    days = expand_dates(collect_distinct_days(events, col("event_date")), -1, +1)
    nearby_sessions = sessions_table.read().filter(
        may_overlap_dates(col(SESSION_START), col(SESSION_END), days)
    )
    return lookup_join(
        nearby_sessions, events.select(_CUSTOMER).distinct(), [_CUSTOMER], "left_semi"
    )


def _is_long_session() -> Column:
    return col(SESSION_END) > shift_timestamp(SESSION_START, DAY)


def _days_outside_core() -> Column:
    def date_range(start_col: str, end_col: str) -> Column:
        return sequence(utc_day(start_col), utc_day(end_col))

    def date_range_or_empty(start_col: str, end_col: str) -> Column:
        return when(
            col(start_col) < col(end_col), date_range(start_col, end_col)
        ).otherwise(array())

    outer_ranges = date_range_or_empty(
        SESSION_START, f"core.{SESSION_START}"
    ), date_range_or_empty(f"core.{SESSION_END}", SESSION_END)
    return when(isnull("core"), date_range(SESSION_START, SESSION_END)).otherwise(
        concat(*outer_ranges)
    )


def _start_days() -> Column:
    return array_compact(
        array(utc_day(SESSION_START), utc_day(f"core.{SESSION_START}"))
    )


def _aggregate_session_metrics(session_events: DataFrame) -> DataFrame:
    event_type = col("event_type")
    return session_events.groupBy(*_SESSION_KEY).agg(
        count_distinct("event_id").alias("event_count"),
        count_distinct("product_id").alias("product_count"),
        bool_or(event_type.eqNullSafe("add_to_cart")).alias("has_cart"),
        bool_or(event_type.eqNullSafe("checkout")).alias("has_checkout"),
    )


def _items(session_events: DataFrame) -> DataFrame:
    """Return the distinct event IDs, product IDs and event types of each session."""
    item_columns = ["event_id", "product_id", "event_type"]
    unpivoted = session_events.unpivot(
        [*_SESSION_KEY, _TIME], item_columns, "kind", "item"
    )
    return (
        unpivoted.dropna()
        .groupBy(*_SESSION_KEY, "kind", "item")
        .agg(F.min(_TIME).alias("seen_at"))
    )


def _find_uncounted_items(
    items: DataFrame, counted_items: DataFrame, changed_sessions: DataFrame
) -> DataFrame:
    """Return the `items` that are not yet counted in their session's `core` metrics."""
    core_sessions = changed_sessions.dropna().select(_CUSTOMER, SESSION_START, "core")
    in_core = col("seen_at").between(
        col("core")[SESSION_START], col("core")[SESSION_END]
    )
    matching_items = BatchKeyFilter(items, _ITEM_KEY).matching(counted_items)
    core_items = lookup_join(
        matching_items, core_sessions, [_CUSTOMER], "inner", condition=in_core
    )
    return items.join(core_items, [*_ITEM_KEY, SESSION_START], "left_anti")


def _increment_core_metrics(
    uncounted_items: DataFrame, changed_sessions: DataFrame
) -> DataFrame:
    kind, item = col("kind"), col("item")
    increments = uncounted_items.select(
        *_SESSION_KEY,
        (kind == "event_id").cast("long").alias("event_count"),
        (kind == "product_id").cast("long").alias("product_count"),
        ((kind == "event_type") & (item == "add_to_cart")).alias("has_cart"),
        ((kind == "event_type") & (item == "checkout")).alias("has_checkout"),
    )
    core_metrics = changed_sessions.dropna().select(
        *_SESSION_KEY, *(f"core.{name}" for name in _METRIC_AGGREGATIONS)
    )
    agg_exprs = (
        agg_fn(name).alias(name) for name, agg_fn in _METRIC_AGGREGATIONS.items()
    )
    return increments.unionByName(core_metrics).groupBy(*_SESSION_KEY).agg(*agg_exprs)
