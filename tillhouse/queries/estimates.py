"""Approximate aggregations based on sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.views import read_view, replace_view
from tillhouse.plans import estimates
from tillhouse.plans.views import FUNNEL_SKETCHES
from tillhouse.queries.shop import Shop, union_with_label


def approx_cart_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and event type, then estimate distinct users by day, week and month.

    Sketches are mergeable, whereas distinct counts are not additive. Event counts are exact; user
    counts typically have an error below 1%.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    replace_view(lake, FUNNEL_SKETCHES, shop.events())
    return estimates.funnel_by_period(read_view(lake, FUNNEL_SKETCHES))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customers active in the last 1, 7 and 30 days, from the raw clickstream.

    Duplicates do not affect a sketch, so the events need no deduplication.
    """
    return estimates.active_customers(Shop(spark, data_dir).raw("bronze_clickstream"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value by region and month.

    Each quantile is an actual order amount, with a rank error of at most 0.05% of the group size.
    """
    return estimates.order_value_quantiles(Shop(spark, data_dir).order_fact())


def approx_ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Bronze ingestion lag for orders and events, to tune the schedule and lookback.

    Returns one row per table and ingestion date. Counts and the maximum lag are exact.
    """
    shop = Shop(spark, data_dir)
    time_cols = {"bronze_orders": "updated_at", "bronze_clickstream": "event_timestamp"}
    return union_with_label(
        "table_name",
        {t: estimates.ingestion_lag(shop.raw(t), time_cols[t]) for t in time_cols},
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that account for about 1% or more of Bronze orders or events.

    These keys can cause data skew in joins and window functions.
    """
    shop = Shop(spark, data_dir)
    tables = ("bronze_orders", "bronze_clickstream")
    key_cols = ("customer_id", "product_id")
    return union_with_label(
        "table_name",
        {t: estimates.find_hot_keys(shop.raw(t), key_cols) for t in tables},
    )


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, blanks and distinct values, to inform quality rules.

    Only the distinct counts are approximate.
    """
    shop = Shop(spark, data_dir)
    tables = ("bronze_orders", "bronze_clickstream", "customer_feed")
    return union_with_label(
        "table_name", {t: estimates.profile_columns(shop.raw(t)) for t in tables}
    )
