"""Reports on browsing: the ordered funnel, abandoned carts and conversion per product.

None of them sorts a customer's events. They reduce events to a few times per day and compare
single events with those, so a shared account with a large part of all traffic is no obstacle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.comparison import all_of
from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.time import DAY, month_start, shift_timestamp
from tillhouse.operators.joins import lookup_join


def _is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def _event_timestamp_for(*event_types: str) -> Column:
    return when(_is_event_type(*event_types), col("event_timestamp"))


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count, per day, the customers who viewed a page, then added to the cart, then checked out.

    A customer completes the funnel if and only if a cart addition lies between the day's first
    view and its last checkout. Checking the last addition is usually enough; earlier ones are
    checked only if it came after the last checkout.
    """
    visit_keys = ["customer_id", "event_date"]
    valid_events_df = events.filter(
        all_of(col(name).isNotNull() for name in visit_keys)
    )
    viewers_df = (
        valid_events_df.groupBy(*visit_keys)
        .agg(
            F.min(_event_timestamp_for("page_view")).alias("first_view"),
            F.max(_event_timestamp_for("add_to_cart")).alias("last_add"),
            F.max(_event_timestamp_for("checkout")).alias("last_checkout"),
        )
        .filter(col("first_view").isNotNull())
    )

    def is_in_funnel_order(add_time_col: str) -> Column:
        return col(add_time_col).between(col("first_view"), col("last_checkout"))

    daily_counts_df = viewers_df.groupBy("event_date").agg(
        count("*").alias("viewed"),
        count_if(col("last_add") >= col("first_view")).alias("carted"),
        count_if(is_in_funnel_order("last_add")).alias("by_last_add"),
    )
    add_after_checkout_df = viewers_df.filter(col("last_add") > col("last_checkout"))
    cart_adds_df = valid_events_df.filter(_is_event_type("add_to_cart"))
    earlier_add_counts_df = (
        lookup_join(
            cart_adds_df,
            add_after_checkout_df,
            visit_keys,
            "left_semi",
            condition=is_in_funnel_order("event_timestamp"),
        )
        .groupBy("event_date")
        .agg(count_distinct("customer_id").alias("by_earlier_add"))
    )

    checked_out = col("by_last_add") + zeroifnull("by_earlier_add")
    return (
        daily_counts_df.join(earlier_add_counts_df, "event_date", "left")
        .select("event_date", "viewed", "carted", checked_out.alias("checked_out"))
        .withColumn("conversion", col("checked_out") / col("viewed"))
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Return the cart additions with no checkout or removal of the product within 24 hours.

    An addition is resolved if the same day's last checkout or removal is at or after it, or if
    the first one on a later day is within 24 hours. If neither holds, any checkout on a later day
    falls outside the 24-hour window.
    """
    item_keys = ["customer_id", "product_id"]
    resolving_types = ("checkout", "remove_from_cart")
    cart_events_df = events.dropna(subset=[*item_keys, "event_timestamp"]).filter(
        _is_event_type("add_to_cart", *resolving_types)
    )
    later_days_window = (
        Window.partitionBy(*item_keys)
        .orderBy(desc("event_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    resolution_times_df = (
        cart_events_df.groupBy(*item_keys, "event_date")
        .agg(
            F.max(_event_timestamp_for(*resolving_types)).alias("last_today"),
            F.min(_event_timestamp_for(*resolving_types)).alias("first_today"),
            F.min(_event_timestamp_for("checkout")).alias("first_checkout"),
        )
        .select(
            *item_keys,
            "event_date",
            "last_today",
            F.min("first_today").over(later_days_window).alias("first_later"),
            F.min("first_checkout").over(later_days_window).alias("later_checkout_at"),
        )
    )

    cart_adds_df = cart_events_df.filter(
        _is_event_type("add_to_cart")
    ).withColumnRenamed("event_timestamp", "added_at")
    resolved_same_day = col("last_today") >= col("added_at")
    resolved_next_day = col("first_later") <= shift_timestamp("added_at", DAY)
    return (
        lookup_join(
            cart_adds_df, resolution_times_df, [*item_keys, "event_date"], "inner"
        )
        .filter(~(resolved_same_day | resolved_next_day).eqNullSafe(True))
        .select("event_id", *item_keys, "added_at", "later_checkout_at")
    )


def product_conversion(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return monthly views, cart additions, checkouts, orders and revenue per product."""
    funnel_events_df = events.filter(
        _is_event_type("page_view", "add_to_cart", "checkout")
    ).selectExpr("product_id", "event_date AS day", "event_type")
    sales_df = orders.selectExpr(
        "product_id", "order_date AS day", "amount", "1 AS is_order"
    )
    return (
        funnel_events_df.unionByName(sales_df, allowMissingColumns=True)
        .dropna(subset=["product_id", "day"])
        .groupBy("product_id", month_start("day").alias("month"))
        .agg(
            count_if(_is_event_type("page_view")).alias("page_views"),
            count_if(_is_event_type("add_to_cart")).alias("cart_adds"),
            count_if(_is_event_type("checkout")).alias("checkouts"),
            count("is_order").alias("order_count"),
            sum_or_zero("amount").alias("revenue"),
        )
        .withColumn("orders_per_view", try_divide("order_count", "page_views"))
    )
