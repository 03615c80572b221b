"""Full builds and incremental refreshes of the three materialized dashboard views."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.feeds import CLICKSTREAM, CUSTOMERS, ORDERS
from tillhouse.jobs.dimensions import update_product_dimension
from tillhouse.jobs.views import read_view, refresh_view, replace_view
from tillhouse.plans.views import (
    CART_FUNNEL,
    CATEGORY_REVENUE,
    REGION_REVENUE,
    MaterializedView,
)
from tillhouse.queries.shop import NEW_LOADS_FROM, Shop, loads
from tillhouse.session import run_concurrently
from tillhouse.storage.lakehouse import Lakehouse


def mv_revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly revenue by product category as of the order date.

    A later reclassification therefore never changes past months. Orders with no product version
    in effect on the order date are excluded.
    """
    shop = Shop(spark, data_dir)
    return _stored(shop, CATEGORY_REVENUE, shop.orders(), shop.product_versions())


def mv_revenue_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly revenue, order counts and distinct customer counts by region.

    All order statuses are included, and orders without a region form a separate group.
    """
    shop = Shop(spark, data_dir)
    return _stored(shop, REGION_REVENUE, shop.orders(), shop.customers())


def mv_cart_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily distinct user counts and event counts by event type.

    Duplicate events are counted once. Anonymous events count as events, but not as users.
    """
    shop = Shop(spark, data_dir)
    return _stored(shop, CART_FUNNEL, shop.events())


def mv_region_incremental_refresh(
    spark: SparkSession, data_dir: str, new_from: datetime = NEW_LOADS_FROM
) -> DataFrame:
    """Refresh the region view for new orders and customers; flag the recomputed groups.

    If an order changes month or region, both its old and new groups are recomputed.
    """
    shop = Shop(spark, data_dir)

    def load_batch(lake: Lakehouse, is_incremental: bool) -> None:
        shop.merge_loads(lake, loads(new_from, is_incremental), ORDERS, CUSTOMERS)

    return _build_and_refresh_view(shop, REGION_REVENUE, load_batch)


def mv_category_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    new_from: datetime = NEW_LOADS_FROM,
    new_snapshots_from: date = date(2026, 6, 8),
) -> DataFrame:
    """Refresh the category view for new orders and snapshots; flag the recomputed groups.

    A new product version can move otherwise unchanged orders between groups.
    """
    shop = Shop(spark, data_dir)
    all_snapshots_df = shop.raw("product_snapshots")

    def load_batch(lake: Lakehouse, is_incremental: bool) -> None:
        snapshots_df = (
            all_snapshots_df
            if is_incremental
            else all_snapshots_df.filter(col("snapshot_date") < new_snapshots_from)
        )
        run_concurrently(
            spark,
            lambda: shop.merge_loads(lake, loads(new_from, is_incremental), ORDERS),
            lambda: update_product_dimension(lake, snapshots_df),
        )

    return _build_and_refresh_view(shop, CATEGORY_REVENUE, load_batch)


def mv_funnel_incremental_refresh(
    spark: SparkSession, data_dir: str, new_from: datetime = NEW_LOADS_FROM
) -> DataFrame:
    """Refresh the funnel view for new and late-arriving events; flag the recomputed groups.

    Only dates with added or removed events are rescanned.
    """
    shop = Shop(spark, data_dir)

    def load_batch(lake: Lakehouse, is_incremental: bool) -> None:
        shop.merge_loads(lake, loads(new_from, is_incremental), CLICKSTREAM)

    return _build_and_refresh_view(shop, CART_FUNNEL, load_batch)


def _stored(shop: Shop, view: MaterializedView, *inputs: DataFrame) -> DataFrame:
    lake = shop.empty_lakehouse()
    replace_view(lake, view, *inputs)
    return read_view(lake, view)


def _build_and_refresh_view(
    shop: Shop, view: MaterializedView, load: Callable[[Lakehouse, bool], None]
) -> DataFrame:
    """Build the view from the initial load, then refresh it after an incremental load."""
    lake = shop.empty_lakehouse()
    load(lake, False)
    refresh_view(lake, view)
    initial_version = lake.table(view.table).version
    load(lake, True)
    refresh_view(lake, view)
    view_df = lake.read(view.table).withColumn(
        "touched", col("refreshed_in") > initial_version
    )
    return view_df.drop("refreshed_in")
