"""Revenue reports. All include orders of every status and expect one row per order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    grouping_id,
    lit,
    trunc,
    unix_date,
    when,
)

from tillhouse.functions.money import cents, sum_or_zero
from tillhouse.functions.time import month_start
from tillhouse.operators.joins import inclusive_version_join, point_in_time_join
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.scd2 import END, START
from tillhouse.plans.dimensions import with_category


def _order_month() -> Column:
    return month_start("order_date").alias("month")


def category_revenue_inclusive(
    orders: DataFrame, products: DataFrame, today: date
) -> DataFrame:
    """Monthly category revenue as a `BETWEEN` join on the version dates reports it.

    An order on a change day then counts under both versions; `closing_day_orders` says how often.
    """
    joined = inclusive_version_join(orders, products, "product_id", "order_date", today)
    return joined.groupBy("category", _order_month()).agg(
        F.sum("amount").alias("total_revenue"),
        count_distinct("order_id").alias("order_count"),
        count_if(col("order_date") == col(END)).alias("closing_day_orders"),
    )


def segment_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly revenue by customer segment and region as of the order date."""
    joined = point_in_time_join(orders, customers, "customer_id", "order_date")
    return joined.groupBy("customer_segment", "region", _order_month()).agg(
        F.sum("amount").alias("total_revenue"),
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("unique_customers"),
    )


def category_revenue_restatement(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the historical revenue that would be reclassified under current categories."""
    latest_first_window = Window.partitionBy("product_id").orderBy(desc(START))
    reclassified_versions = products.select(
        "product_id",
        START,
        END,
        col("category").alias("category_then"),
        first("category").over(latest_first_window).alias("category_now"),
    ).filter("category_then IS DISTINCT FROM category_now")
    reclassified_orders = point_in_time_join(
        orders, reclassified_versions, "product_id", "order_date"
    )
    return reclassified_orders.groupBy(
        _order_month(), "category_then", "category_now"
    ).agg(
        F.sum("amount").alias("moved_revenue"),
        count("*").alias("order_count"),
        count_distinct("product_id").alias("product_count"),
    )


def dashboard_cube(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Build a cube of revenue and exact distinct customers over category, region and month.

    `rolled_up` is the grouping ID bitmask (category = 4, region = 2, month = 1), which
    distinguishes subtotals from groups with a null key.

    Each customer has a single region in the fact, so distinct customer counts are additive across
    regions. Only the four grouping sets that include region are therefore computed from the orders.
    """
    orders = with_category(fact, products, "order_date", "left").withColumn(
        "month", _order_month()
    )
    grouping_sets = [
        ["region", *rest]
        for rest in ([], ["category"], ["month"], ["category", "month"])
    ]
    regional_totals = orders.groupingSets(
        grouping_sets, "category", "region", "month"
    ).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("amount").alias("total_revenue"),
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("unique_customers"),
    )

    all_regions = col("all_regions")
    measures = ("total_revenue", "order_count", "unique_customers")
    return (
        regional_totals.withColumn("all_regions", explode(lit([False, True])))
        .groupBy(
            (col("rolled_up") + when(all_regions, 2).otherwise(0)).alias("rolled_up"),
            "category",
            when(~all_regions, col("region")).alias("region"),
            "month",
        )
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def top_products(orders: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` products by revenue for each month and point-in-time category.

    Ranking uses integer cents so that floating-point summation order cannot affect ties.
    """
    sales = (
        with_category(orders, products, "order_date")
        .groupBy("category", _order_month(), "product_id")
        .agg(
            sum_or_zero(cents("amount")).alias("revenue_cents"),
            count("*").alias("order_count"),
        )
    )
    rank_order = [desc("revenue_cents"), asc("product_id")]
    ranked = top_n_per_group(
        sales, ["category", "month"], rank_order, n, "revenue_rank"
    )
    return ranked.select(
        "category",
        "month",
        "revenue_rank",
        "product_id",
        "revenue_cents",
        "order_count",
    )


def daily_revenue_trend(fact: DataFrame) -> DataFrame:
    """Compute daily revenue by region, with trailing 7-day, month-to-date and 7-day lag values."""
    daily = fact.groupBy("region", "order_date").agg(
        count("*").alias("order_count"), sum_or_zero("amount").alias("revenue")
    )
    # Use range frames rather than row frames so that days without orders count as 0.
    day_window = Window.partitionBy("region").orderBy(unix_date("order_date"))
    month_window = Window.partitionBy("region", trunc("order_date", "month")).orderBy(
        "order_date"
    )
    revenue = F.sum("revenue")
    return daily.withColumns(
        {
            "revenue_7d": revenue.over(day_window.rangeBetween(-6, 0)),
            "revenue_month_to_date": revenue.over(month_window),
            "revenue_week_earlier": coalesce(
                revenue.over(day_window.rangeBetween(-7, -7)), lit(0.0)
            ),
        }
    )
