"""Materialized aggregates that are refreshed after every micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from tillhouse.catalog import BRONZE_CLICKSTREAM, EVENT_FIELDS, SILVER_EVENTS
from tillhouse.feeds import ORDERS
from tillhouse.functions.time import utc_day
from tillhouse.jobs.views import refresh_view
from tillhouse.plans.views import CATEGORY_ACTIVITY, HOURLY_FUNNEL, ORDER_STATUS_TOTALS
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.silver import merge_new_rows
from tillhouse.streaming.sweep import append_stream_to_table


def sweep_events(
    lake: Lakehouse, catch_up: Callable[[], object] = lambda: None
) -> None:
    """Append new Bronze events to Silver by event date, calling `catch_up` after each micro-batch.

    Distinct counts are not additive, so any group that receives a new row must be recomputed.
    `silver.events` lets every live view do that by reading only the affected date partitions.
    """
    bronze_df = lake.append_only(BRONZE_CLICKSTREAM).read_stream(
        lake.config.max_bytes_per_batch
    )
    events_df = bronze_df.dropna(subset=list(SILVER_EVENTS.required)).select(
        *EVENT_FIELDS, utc_day("event_timestamp").alias("event_date")
    )
    append_stream_to_table(lake, events_df, SILVER_EVENTS, catch_up)


def keep_hourly_funnel(lake: Lakehouse) -> None:
    """Refresh distinct event and user counts by hour and event type."""
    sweep_events(lake, lambda: refresh_view(lake, HOURLY_FUNNEL))


def keep_category_activity(lake: Lakehouse) -> None:
    """Refresh distinct event counts by date, event type and product category as of that date."""
    sweep_events(lake, lambda: refresh_view(lake, CATEGORY_ACTIVITY))


def keep_order_status_totals(lake: Lakehouse) -> None:
    """Merge new orders into Silver and refresh order counts and value by date and status.

    Silver holds the state: a superseded order version is removed from its previous group.
    """
    merge_new_rows(
        lake, ORDERS, after_batch=lambda: refresh_view(lake, ORDER_STATUS_TOTALS)
    )
    refresh_view(lake, ORDER_STATUS_TOTALS)
