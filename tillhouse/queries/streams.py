"""Incrementally maintained streaming results, returned after all Bronze data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import CHECKOUT_MATCHES, SESSIONS
from tillhouse.jobs.dimensions import update_product_dimension
from tillhouse.jobs.views import read_view
from tillhouse.plans.views import CATEGORY_ACTIVITY, HOURLY_FUNNEL, ORDER_STATUS_TOTALS
from tillhouse.queries.shop import Shop
from tillhouse.streaming import live_views
from tillhouse.streaming.checkouts import keep_checkout_matches
from tillhouse.streaming.sessions import keep_sessions


def stream_funnel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events and users per hour and event type, deduplicating within each group.

    Late-arriving events update their event-time hour, with no limit on lateness.
    """
    lake = Shop(spark, data_dir).lakehouse()
    live_views.keep_hourly_funnel(lake)
    return read_view(lake, HOURLY_FUNNEL)


def stream_category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events per day, event type and point-in-time product category.

    The category is null if no product version was valid on that day.
    """
    shop = Shop(spark, data_dir)
    lake = shop.lakehouse()
    update_product_dimension(lake, shop.raw("product_snapshots"))
    live_views.keep_category_activity(lake)
    return read_view(lake, CATEGORY_ACTIVITY)


def stream_order_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and value per day and status, retracting superseded versions.

    Each order is counted once, using its Silver version. Groups that become empty are removed.
    """
    lake = Shop(spark, data_dir).lakehouse()
    live_views.keep_order_status_totals(lake)
    return read_view(lake, ORDER_STATUS_TOTALS)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's events and flag sessions that reached the cart and checkout.

    A session ends after more than 30 minutes of inactivity. A late event can merge two sessions.
    """
    lake = Shop(spark, data_dir).lakehouse()
    keep_sessions(lake)
    return lake.read(SESSIONS)


def stream_checkout_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match checkout events to the orders they created, keeping unmatched checkouts.

    An order matches if it appears as pending for the same customer and product within 30 minutes.
    Either side may arrive first, with no limit on lateness.
    """
    lake = Shop(spark, data_dir).lakehouse()
    keep_checkout_matches(lake)
    return lake.read(CHECKOUT_MATCHES)
