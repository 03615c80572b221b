"""Finance reports: month-end close, payment reconciliation and return on ad spend."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    greatest,
    last_day,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.config import Config
from tillhouse.functions.money import cents, sum_or_zero
from tillhouse.functions.time import start_of_day, month_start, utc_day
from tillhouse.operators import quality
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.snapshots import build_snapshot_calendar, diff_snapshots
from tillhouse.plans.orders import LOAD

# A month's books close at midnight UTC this many days after its last day.
CLOSING_DELAY_DAYS = 2
# Spend below half a cent is treated as zero and never used as a divisor.
MIN_SPEND = 0.005


def month_close_revisions(timeline: DataFrame) -> DataFrame:
    """Compare each month's figures at close with its final figures after later corrections.

    Each order version in `timeline` only counts towards the month of its order date, so a single
    pass covers all months without rebuilding Silver for each close.
    """
    closes_at = start_of_day(date_add(last_day("new.order_date"), CLOSING_DELAY_DAYS))
    is_final = col("replaced_at").isNull()
    is_active_at_close = (col(LOAD) < closes_at) & (
        is_final | (col("replaced_at") >= closes_at)
    )
    amount = col("new.amount")
    orders = (
        timeline.filter(is_active_at_close | is_final)
        .groupBy("order_id", month_start("new.order_date").alias("month"))
        .agg(
            bool_or(is_active_at_close).alias("closing"),
            bool_or(is_final).alias("final"),
            F.max(when(is_active_at_close, amount)).alias("closing_amount"),
            F.max(when(is_final, amount)).alias("final_amount"),
        )
    )

    in_closing = col("closing")
    in_final = col("final")
    is_repriced = ~col("closing_amount").eqNullSafe(col("final_amount"))
    return orders.groupBy("month").agg(
        count_if(in_closing).alias("closing_orders"),
        count_if(in_final).alias("final_orders"),
        sum_or_zero("closing_amount").alias("closing_revenue"),
        sum_or_zero("final_amount").alias("final_revenue"),
        count_if(in_final & ~in_closing).alias("added_orders"),
        count_if(in_closing & ~in_final).alias("removed_orders"),
        count_if(in_closing & in_final & is_repriced).alias("repriced_orders"),
    )


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile order amounts with payments, in cents, including payments for unknown orders."""
    order_amounts = orders.select(
        "order_id",
        "order_status",
        cents("amount").alias("order_cents"),
        lit(True).alias("known"),
    )
    payment_totals = payments.groupBy("order_id").agg(
        F.sum(cents("amount")).alias("paid_cents"),
        count("*").alias("payment_count"),
        bool_or(cents("amount") < 0).alias("has_refund"),
    )

    due = col("order_cents")
    paid = col("paid_cents")
    outcome = (
        when(col("known").isNull(), "unknown_order")
        .when(col("payment_count") == 0, "no_payment")
        .when(due.isNull(), "no_amount")
        .when(paid == due, "settled")
        .when((paid == 0) & col("has_refund"), "refunded")
        .when(paid < due, "underpaid")
        .otherwise("overpaid")
    )
    joined = order_amounts.join(payment_totals, "order_id", "full").fillna(
        0, ["paid_cents", "payment_count"]
    )
    return joined.withColumn("outcome", outcome).drop("known", "has_refund")


def repeated_charges(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders with duplicate charges of the same amount and compute the refund still due.

    A refund of that amount offsets one charge. The refund due is capped at the overpayment, so
    equal instalments are not reported. An unknown order amount is treated as 0.
    """
    amount = cents("amount")
    by_amount = payments.groupBy("order_id", F.abs(amount).alias("charge")).agg(
        (count_if(amount > 0) - count_if(amount < 0)).alias("standing")
    )
    duplicate_count = greatest(col("standing") - 1, lit(0))
    by_order = by_amount.groupBy("order_id").agg(
        F.sum(col("standing") * col("charge")).alias("paid_cents"),
        F.sum(duplicate_count).alias("repeated_charges"),
        F.sum(duplicate_count * col("charge")).alias("repeated_cents"),
    )
    order_amounts = orders.select(
        "order_id", "customer_id", cents("amount").alias("order_cents")
    )
    refund_due = least("repeated_cents", col("paid_cents") - zeroifnull("order_cents"))
    return (
        by_order.filter(col("repeated_charges") > 0)
        .join(order_amounts, "order_id", "left")
        .filter(refund_due > 0)
        .select(
            *order_amounts.columns,
            "paid_cents",
            "repeated_charges",
            refund_due.alias("refund_due_cents"),
        )
    )


def clean_ad_spend(extract: DataFrame, config: Config) -> DataFrame:
    """Return the valid ad spend rows, dropping exact duplicates within an extract."""
    return quality.accepted(
        extract, quality.build_checks(config.rules["ad_spend"])
    ).distinct()


def daily_channel_spend(ad_spend: DataFrame) -> DataFrame:
    """Aggregate spend, net of credits, and the campaign count by day and channel."""
    return ad_spend.groupBy("spend_date", "channel").agg(
        F.sum("spend").alias("spend"),
        count_distinct("campaign_id").alias("campaign_count"),
    )


def spend_restatements(extracts: DataFrame, config: Config) -> DataFrame:
    """Find the daily channel spend and campaign counts that each extract updates, adds or deletes.

    Each extract is compared with the previous one. Dates on or after the previous extract's load
    date were not yet complete, so changes to them count as new data rather than restatements.
    """
    measures = {
        "spend_cents": F.sum(cents("spend")),
        "campaigns": count_distinct("campaign_id"),
    }
    daily_totals = (
        clean_ad_spend(extracts, config)
        .groupBy(LOAD, struct("spend_date", "channel").alias("figure"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    calendar = build_snapshot_calendar(extracts, LOAD)
    cutoff_dates = calendar.select(
        col("next_day").alias(LOAD), utc_day(LOAD).alias("open_from")
    )
    is_before_cutoff = col("figure.spend_date") < col("open_from")
    changes = diff_snapshots(daily_totals, calendar, "figure", LOAD, list(measures))
    old_new_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in measures
        for side in ("old", "new")
    )
    restated = lookup_join(
        changes, cutoff_dates, [LOAD], "inner", condition=is_before_cutoff
    )
    return restated.selectExpr(LOAD, "figure.*", "change_type", *old_new_exprs)


def daily_marketing_roi(spend: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare each day's ad spend with its revenue and number of first-time customers."""
    first_orders = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("report_date")
    )
    metric_dfs = [
        spend.selectExpr("spend_date AS report_date", "spend"),
        orders.selectExpr("order_date AS report_date", "amount", "1 AS is_order"),
        first_orders.selectExpr("report_date", "1 AS is_first"),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    daily_totals = combined.groupBy("report_date").agg(
        sum_or_zero("spend").alias("spend"),
        sum_or_zero("amount").alias("revenue"),
        count("is_order").alias("order_count"),
        count("is_first").alias("new_customers"),
    )
    daily_spend = col("spend")
    return daily_totals.withColumns(
        {
            "revenue_per_spend": when(
                daily_spend >= MIN_SPEND, col("revenue") / daily_spend
            ),
            "spend_per_new_customer": try_divide(daily_spend, "new_customers"),
        }
    )
