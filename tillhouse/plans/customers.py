"""Customer reports: cohort retention, profiles and identity resolution."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    months_between,
    regexp_replace,
    struct,
    translate,
    trim,
    trunc,
    when,
)

from tillhouse.functions.masking import mask_email
from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.time import start_of_day
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize, workspace

# Phone numbers with fewer digits are treated as placeholders and not used to link accounts.
MIN_PHONE_DIGITS = 7


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Return monthly retention and revenue per cohort, defined by the month of the first order."""
    monthly_df = orders.groupBy(
        "customer_id", trunc("order_date", "month").alias("month")
    ).agg(F.sum("amount").alias("amount"))
    with_cohort_df = monthly_df.withColumn(
        "first", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_activity_df = with_cohort_df.groupBy(
        start_of_day("first").alias("cohort_month"),
        months_between("month", "first").cast("int").alias("months_since"),
    ).agg(count("*").alias("active_customers"), sum_or_zero("amount").alias("revenue"))

    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def profiles(customers: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per known customer with order and browsing metrics and no raw contact data."""
    order_stats_df = orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        F.sum("amount").alias("total_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    event_stats_df = events.groupBy("customer_id").agg(
        count("*").alias("event_count"),
        count_distinct("event_date").alias("active_days"),
        F.max("event_timestamp").alias("last_seen"),
    )
    most_viewed = F.min(struct(-col("count"), "product_id"))["product_id"]
    top_products_df = (
        events.filter(
            (col("event_type") == "page_view") & col("product_id").isNotNull()
        )
        .groupBy("customer_id", "product_id")
        .count()
        .groupBy("customer_id")
        .agg(most_viewed.alias("top_product_id"))
    )
    masked_email = mask_email("email").alias("masked_email")
    return (
        customers.select("customer_id", "region", "customer_segment", masked_email)
        .join(order_stats_df, "customer_id", "left")
        .join(event_stats_df, "customer_id", "left")
        .join(top_products_df, "customer_id", "left")
        .fillna(0, ["order_count", "total_revenue", "event_count", "active_days"])
    )


def resolve_identities(customer_feed: DataFrame) -> DataFrame:
    """Group accounts that ever shared an email address or phone number, directly or transitively.

    `group_id` is the group's minimum `customer_id`. Accounts that share a contact are linked to
    the minimum id among them rather than pairwise, so the edge count stays linear even for a
    widely shared contact.
    """
    versions = customer_feed.filter(col("customer_id").isNotNull())
    contacts_df = _extract_contacts(versions)
    min_ids_df = contacts_df.groupBy("contact").agg(
        F.min("customer_id").alias("first_holder")
    )
    edges_df = lookup_join(contacts_df, min_ids_df, ["contact"], "inner")

    with workspace(customer_feed.sparkSession) as checkpoint:
        components_df = materialize(
            connected_components(edges_df, "customer_id", "first_holder", checkpoint)
        )
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked_df = lookup_join(components_df, groups_df, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    accounts_df = (
        versions.select("customer_id").distinct().join(linked_df, "customer_id", "left")
    )
    return accounts_df.select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def normalized_contact_columns() -> list[Column]:
    """Return normalized `email` and `phone` expressions, null for invalid or placeholder values."""
    email = translate(trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    digits = regexp_replace("phone", "[^0-9]", "")
    return [
        when(col("email").contains("@"), email),
        when(length(digits) >= MIN_PHONE_DIGITS, digits),
    ]


def _extract_contacts(versions: DataFrame) -> DataFrame:
    """Return each account's valid contacts. The `@` distinguishes emails from phone numbers."""
    contact = explode(array(*normalized_contact_columns())).alias("contact")
    return versions.select("customer_id", contact).dropna().distinct()
