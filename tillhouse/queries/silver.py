"""Bronze-to-Silver loads, upserts, change data feeds and point-in-time replay."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillhouse.catalog import ORDER_CHANGES, REPLAYED_ORDERS, SILVER_ORDERS
from tillhouse.feeds import CUSTOMERS, ORDERS, PAYMENTS
from tillhouse.functions.comparison import differing_fields, any_field_differs
from tillhouse.jobs.history import publish_order_changes, replay_orders
from tillhouse.jobs.pulls import (
    load_product_snapshots,
    load_pulls,
    read_products,
    resync_orders,
)
from tillhouse.jobs.removal import delete_missing_orders
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import classify_merge_actions, diff_tables
from tillhouse.plans.orders import ORDER_VALUE_COLUMNS, clean_and_dedup
from tillhouse.queries.shop import NEW_LOADS_FROM, Shop, loads
from tillhouse.streaming.gate import LoadRejectedError, merge_until_rejected_load
from tillhouse.streaming.silver import merge_batch, merge_new_rows


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each order's latest valid version from Bronze to Silver, quarantining invalid rows.

    A valid version has an order ID, a customer, a parseable date and no negative amount. Invalid
    versions and late-arriving older versions never overwrite the stored row.
    """
    lake = Shop(spark, data_dir).lakehouse()
    merge_new_rows(lake, ORDERS)
    return lake.read(SILVER_ORDERS).select(*ORDERS.fields)


def silver_orders_fail_loud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into Silver until a load fails validation; return Silver and the failed load.

    The job raises `LoadRejectedError` on that load. It is caught here so that the resulting Silver
    state can be inspected. `failed_load` is null if all loads passed.
    """
    lake = Shop(spark, data_dir).lakehouse()
    failed_load = None
    try:
        merge_until_rejected_load(lake)
    except LoadRejectedError as exc:
        failed_load = exc.load
    silver_df = lake.read(SILVER_ORDERS).select(*ORDERS.fields)
    return silver_df.withColumn("failed_load", lit(failed_load).cast("timestamp"))


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer pulls through Bronze and return each customer's latest version.

    Values are stored as received, without masking. Nulls in the latest version are not filled from
    older versions.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    load_pulls(lake, CUSTOMERS, shop.raw("customer_feed"))
    return lake.read(CUSTOMERS.target).select(*CUSTOMERS.fields)


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment pulls through Bronze and return each payment's latest valid version.

    A valid version has payment and order IDs. Refunds and payments for unknown orders are kept.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    load_pulls(lake, PAYMENTS, shop.raw("payment_feed"))
    return lake.read(PAYMENTS.target).select(*PAYMENTS.fields)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product snapshots into Silver and return each product's latest record.

    Rows without an ID are quarantined. Delisted products are kept with `is_listed` set to false.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    load_product_snapshots(lake, shop.raw("product_snapshots"))
    return read_products(lake).drop("processed_timestamp")


def orders_clean_and_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Bronze in one batch, keeping each order's latest row and parsing its date.

    The result reflects the latest source record, even if it is invalid. Orders whose latest row
    has no date are dropped.
    """
    return clean_and_dedup(Shop(spark, data_dir).raw("bronze_orders")).select(
        *ORDERS.fields
    )


def orders_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current source snapshot into Silver and return each order with its merge action.

    Source rows take precedence regardless of `updated_at`, which repairs updates that incremental
    extracts miss. `merge_action` is `insert`, `update`, or `keep` for orders only in Silver.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    merge_batch(lake, ORDERS, shop.raw("bronze_orders"))
    source_df = shop.raw("erp_orders")
    valid_df = ORDERS.valid_rows(source_df, shop.config)
    actions_df = classify_merge_actions(
        lake.read(SILVER_ORDERS), valid_df, [ORDERS.key]
    )
    resync_orders(lake, source_df)
    return (
        lake.read(SILVER_ORDERS)
        .select(*ORDERS.fields)
        .join(actions_df, ORDERS.key, "left")
    )


def orders_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the inserts and updates that each Bronze load makes to Silver orders.

    Updates include a pre-image and a post-image so that consumers can retract the old values.
    Loads with no changes produce no rows.
    """
    lake = Shop(spark, data_dir).lakehouse()
    publish_order_changes(lake)
    return lake.read(ORDER_CHANGES)


def orders_change_feed_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the changes to Silver orders, followed by deletes from the source system.

    A `delete` row contains the order's last values so that consumers can retract them. Applying
    all rows in commit order reproduces Silver after the deletes.
    """
    shop = Shop(spark, data_dir)
    lake = shop.lakehouse()
    merge_new_rows(lake, ORDERS)
    delete_missing_orders(lake, shop.raw("erp_orders"))
    publish_order_changes(lake)
    return lake.read(ORDER_CHANGES)


def customers_change_feed(
    spark: SparkSession, data_dir: str, new_from: datetime = NEW_LOADS_FROM
) -> DataFrame:
    """Return the Silver customers changed by the new pulls, with the changed columns.

    Contact columns are listed by name when they change, but their values are never exposed.
    """
    shop = Shop(spark, data_dir)
    feed_df = shop.raw("customer_feed")
    incoming_keys_df = (
        feed_df.filter(loads(new_from, new=True)).select(CUSTOMERS.key).distinct()
    )
    versions_df = lookup_join(feed_df, incoming_keys_df, [CUSTOMERS.key], "left_semi")
    before_df, after_df = (
        CUSTOMERS.latest_rows(df, shop.config).select(*CUSTOMERS.fields)
        for df in (versions_df.filter(loads(new_from, new=False)), versions_df)
    )

    value_cols = [name for name in CUSTOMERS.fields if name != CUSTOMERS.key]
    changes_df = diff_tables(before_df, after_df, [CUSTOMERS.key])
    changed_cols = differing_fields(col("old"), col("new"), value_cols).alias(
        "changed_columns"
    )
    old_and_new_cols = (
        col(side)[name].alias(f"{side}_{name}")
        for name in ("region", "customer_segment")
        for side in ("old", "new")
    )
    return changes_df.select(
        CUSTOMERS.key, "change_type", changed_cols, *old_and_new_cols
    )


def silver_orders_replay_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2026, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Rebuild Silver orders as of `moment` and flag those that have changed since.

    Each row includes its source file and load, so previously reported figures can be traced. The
    live Silver table is not modified.
    """
    shop = Shop(spark, data_dir)
    lake = shop.lakehouse()
    replay_orders(lake, moment)
    current_df = shop.orders().select(
        ORDERS.key, struct(*ORDER_VALUE_COLUMNS).alias("now")
    )
    has_changed = any_field_differs(
        struct(*ORDER_VALUE_COLUMNS), col("now"), ORDER_VALUE_COLUMNS
    )
    joined_df = lake.read(REPLAYED_ORDERS).join(current_df, ORDERS.key, "left")
    return joined_df.withColumn("changed_since", has_changed).drop("now")
