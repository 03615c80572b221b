"""Match checkout events to the orders they created, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from tillhouse.catalog import (
    BRONZE_CLICKSTREAM,
    BRONZE_ORDERS,
    CHECKOUT_MATCHES,
    CHECKOUT_SIGNALS,
)
from tillhouse.functions.time import is_in_dates, shift_timestamp, utc_day, expand_dates
from tillhouse.jobs.handover import (
    build_lineage_metadata,
    is_up_to_date,
    read_unprocessed_rows,
)
from tillhouse.operators.fetch import collect_distinct_days
from tillhouse.operators.sequences import join_first_within_window
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.sweep import append_stream_to_table

# An order matches a checkout if it has pending status within this window after the checkout.
MATCH_WINDOW = timedelta(minutes=30)

_JOIN_KEYS = ["customer_id", "product_id"]


def keep_checkout_matches(lake: Lakehouse) -> None:
    """Update `gold.checkout_matches` from Bronze clickstream and orders in a single stream.

    A stream-stream outer join would need a watermark before it could emit an unmatched checkout.
    Here the unmatched row is written immediately and replaced if its order arrives later.
    """
    max_bytes = lake.config.max_bytes_per_batch
    events_df = lake.append_only(BRONZE_CLICKSTREAM).read_stream(max_bytes)
    orders_df = lake.append_only(BRONZE_ORDERS).read_stream(max_bytes)
    append_stream_to_table(
        lake,
        _union_checkouts_and_orders(events_df, orders_df),
        CHECKOUT_SIGNALS,
        lambda: update_checkout_matches(lake),
    )


def update_checkout_matches(lake: Lakehouse) -> None:
    """Recompute checkout matches for the dates affected by new checkouts or orders."""
    signals_table = lake.table(CHECKOUT_SIGNALS)
    matches_table = lake.table(CHECKOUT_MATCHES)
    if is_up_to_date(matches_table, [signals_table]):
        return

    window_dates = array(
        utc_day("happened_at"), utc_day(shift_timestamp("happened_at", -MATCH_WINDOW))
    )
    affected_dates = collect_distinct_days(
        read_unprocessed_rows(matches_table, signals_table), explode(window_dates)
    )
    candidates_df = signals_table.read(expand_dates(affected_dates, +1))
    is_affected = is_in_dates(utc_day("event_timestamp"), affected_dates)
    updated_df = (
        matches_table.read(affected_dates)
        .filter(~is_affected)
        .unionByName(_match_checkouts_to_orders(candidates_df).filter(is_affected))
    )
    matches_table.replace(
        updated_df, affected_dates, notes=build_lineage_metadata([signals_table])
    )


def _union_checkouts_and_orders(
    events_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    checkouts_df = events_df.filter(col("event_type") == "checkout").select(
        "event_id", *_JOIN_KEYS, col("event_timestamp").alias("happened_at")
    )
    pending_df = orders_df.filter(col("order_status") == "pending").select(
        "order_id", *_JOIN_KEYS, col("updated_at").alias("happened_at")
    )
    return checkouts_df.dropna().unionByName(
        pending_df.dropna(), allowMissingColumns=True
    )


def _match_checkouts_to_orders(signals_df: DataFrame) -> DataFrame:
    """Return one row per checkout and matching order, or one with a null order if unmatched."""

    def select_join_side(id_col: str, timestamp_col: str) -> DataFrame:
        df = signals_df.filter(col(id_col).isNotNull())
        return df.select(
            id_col, *_JOIN_KEYS, col("happened_at").alias(timestamp_col)
        ).distinct()

    checkouts_df = select_join_side("event_id", "event_timestamp")
    orders_df = select_join_side("order_id", "ordered_at")
    timestamp_cols = "event_timestamp", "ordered_at"
    return join_first_within_window(
        checkouts_df, orders_df, _JOIN_KEYS, "order_id", timestamp_cols, MATCH_WINDOW
    )
