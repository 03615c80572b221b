"""Reports on revenue, finance, customers and browsing behaviour."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.catalog import CUSTOMER_PROFILES, REVENUE_CUBE
from tillhouse.plans import behaviour, customers, finance, revenue
from tillhouse.plans.orders import (
    LOAD,
    browsing_before_orders,
    daily_backlog,
    order_timeline,
    status_transitions,
)
from tillhouse.queries.shop import Shop


def revenue_by_category_inclusive(
    spark: SparkSession, data_dir: str, today: date = date(2026, 7, 22)
) -> DataFrame:
    """Monthly category revenue with inclusive version dates, and the orders this counts twice.

    Use it to reconcile with reports that join on `BETWEEN` and end open versions `today`.
    """
    shop = Shop(spark, data_dir)
    return revenue.category_revenue_inclusive(
        shop.orders(), shop.product_versions(), today
    )


def revenue_by_segment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by customer segment and region as of the order date.

    Later customer changes do not affect past months. Orders that predate a customer's first
    version are excluded.
    """
    shop = Shop(spark, data_dir)
    return revenue.segment_revenue(shop.orders(), shop.customer_versions())


def category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical revenue that would be reclassified under current product categories.

    One row per month and category pair. This is the error that the SCD Type 2 dimension prevents.
    """
    shop = Shop(spark, data_dir)
    return revenue.category_revenue_restatement(shop.orders(), shop.product_versions())


def revenue_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cube of revenue and distinct customers by category, region and month.

    Distinct counts are not additive, so every subtotal is precomputed for the dashboard.
    """
    shop = Shop(spark, data_dir)
    table = shop.empty_lakehouse().table(REVENUE_CUBE)
    table.replace(revenue.dashboard_cube(shop.order_fact(), shop.product_versions()))
    return table.read()


def top_products_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per month and point-in-time category.

    A product that is reclassified mid-month is ranked in each category on the orders placed while
    it belonged to that category.
    """
    shop = Shop(spark, data_dir)
    return revenue.top_products(shop.orders(), shop.product_versions())


def revenue_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per region with trailing 7-day, month-to-date and prior-week values.

    A day without orders has no row and counts as 0 in the window calculations for other days.
    """
    return revenue.daily_revenue_trend(Shop(spark, data_dir).order_fact())


def month_close_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's orders and revenue at month-end close with the corrected figures.

    The books close at the start of the second day of the next month. The difference is broken down
    into added, removed and repriced orders.
    """
    shop = Shop(spark, data_dir)
    return finance.month_close_revisions(
        order_timeline(shop.raw("bronze_orders"), shop.config)
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders with payments and refunds.

    Flags unpaid, underpaid and overpaid orders and unmatched payments. Returns one row per order
    ID on either side. Amounts are compared in whole cents.
    """
    shop = Shop(spark, data_dir)
    return finance.reconcile_payments(shop.orders(), shop.payments())


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders that were charged the same amount more than once, with the outstanding refund.

    One row per order, in whole cents. Equal instalments and refunded duplicates are excluded.
    """
    shop = Shop(spark, data_dir)
    return finance.repeated_charges(shop.orders(), shop.payments())


def ad_spend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each ad spend pull restated the spend of earlier days.

    One row per pull, day and channel. The spend fact table is fully overwritten on refresh, so it
    does not retain this history.
    """
    shop = Shop(spark, data_dir)
    return finance.spend_restatements(shop.raw("ad_spend_pulls"), shop.config)


def marketing_return_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily ad spend with revenue and newly acquired customers.

    A customer's acquisition date is the date of their first order. Ratios are null when the
    denominator is zero or missing.
    """
    shop = Shop(spark, data_dir)
    pulls_df = shop.raw("ad_spend_pulls")
    latest_pull_df = pulls_df.filter(col(LOAD) == pulls_df.agg(F.max(LOAD)).scalar())
    return finance.daily_marketing_roi(
        finance.clean_ad_spend(latest_pull_df, shop.config), shop.orders()
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of order status transitions.

    Time in a status is measured from the first version with that status to the next status change.
    """
    shop = Shop(spark, data_dir)
    return status_transitions(shop.raw("bronze_orders"), shop.config)


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day order backlog per status, with its value and age.

    Age is measured from the day on which an order entered its status. Late-arriving versions are
    ordered by event time, and days with no order changes are omitted.
    """
    shop = Shop(spark, data_dir)
    return daily_backlog(shop.raw("bronze_orders"), shop.config)


def order_browsing_attribution(
    spark: SparkSession, data_dir: str, length: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Return each order with its customer's events in the lookback window, and the last event.

    The window spans `length` (one week by default) before the order's earliest valid version. An
    event may be attributed to several orders, and high-volume accounts are not excluded.
    """
    shop = Shop(spark, data_dir)
    return browsing_before_orders(
        shop.raw("bronze_orders"), shop.events(), shop.config, length
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and revenue by monthly acquisition cohort.

    One row per first-order month and number of months elapsed.
    """
    return customers.cohort_retention(Shop(spark, data_dir).orders())


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row of order and browsing metrics per customer, without raw contact details.

    Orders and events with no matching Silver customer are excluded.
    """
    shop = Shop(spark, data_dir)
    table = shop.empty_lakehouse().table(CUSTOMER_PROFILES)
    table.replace(customers.profiles(shop.customers(), shop.orders(), shop.events()))
    return table.read()


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email address or phone number.

    Historical contact details are included. An unlinked account forms its own group.
    """
    return customers.resolve_identities(Shop(spark, data_dir).raw("customer_feed"))


def cart_funnel_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers per day who viewed, then added to the cart, then checked out.

    The steps must occur in that order within one UTC day, but may involve different products.
    """
    return behaviour.ordered_funnel(Shop(spark, data_dir).events())


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart additions that were neither checked out nor removed within a day.

    `later_checkout_at` shows whether the customer eventually checked out the product.
    """
    return behaviour.abandoned_carts(Shop(spark, data_dir).events())


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly views, cart additions, checkouts and orders per product.

    Orders do not require a recorded view, so `orders_per_view` can exceed 1.
    """
    shop = Shop(spark, data_dir)
    return behaviour.product_conversion(shop.events(), shop.orders())
