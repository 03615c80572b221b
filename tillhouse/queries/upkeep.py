"""Maintenance queries: source deletes, PII erasure, table rebuilds and exports."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse import catalog
from tillhouse.feeds import CLICKSTREAM, CUSTOMERS, ORDERS
from tillhouse.jobs.dimensions import (
    rebuild_customer_dimension,
    update_product_dimension,
)
from tillhouse.jobs.export import EXPORTED_TABLES, export_gold, read_export
from tillhouse.jobs.facts import update_order_fact
from tillhouse.jobs.history import rebuild_from_bronze
from tillhouse.jobs.pulls import load_pulls, refresh_marketing_spend
from tillhouse.jobs.removal import delete_missing_orders, erase_contact_details
from tillhouse.jobs.suppression import flag_erased_rows
from tillhouse.jobs.views import read_view, refresh_view
from tillhouse.operators.merge import diff_tables
from tillhouse.plans.orders import ORDER_VALUE_COLUMNS
from tillhouse.plans.views import CART_FUNNEL, CATEGORY_REVENUE, REGION_REVENUE
from tillhouse.queries.shop import NEW_LOADS_FROM, Shop, loads, union_with_label
from tillhouse.session import run_concurrently
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.streaming.silver import merge_new_rows

_EXPORT_COLUMNS = """
    table_name order_id event_id customer_id product_id order_date amount order_status region
    event_type event_timestamp event_date spend_date channel spend campaign_count product_name
    category name customer_segment effective_start_date effective_end_date is_current month
    total_revenue order_count unique_customers unique_users event_count
""".split()


def orders_source_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate source deletes to Silver, the order fact and both revenue views; return their rows.

    An order is deleted if its id is missing from the source. No other source changes are applied,
    and groups with no remaining orders are removed.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    run_concurrently(
        spark,
        lambda: shop.merge_loads(lake, lit(True), ORDERS, CUSTOMERS),
        lambda: update_product_dimension(lake, shop.raw("product_snapshots")),
    )
    _update_order_tables(lake)
    delete_missing_orders(lake, shop.raw("erp_orders"))
    _update_order_tables(lake)

    order_specs = {
        "silver_orders": catalog.SILVER_ORDERS,
        "fact_orders": catalog.FACT_ORDERS,
    }
    dfs_by_table = {
        name: lake.read(spec).selectExpr(
            "order_id AS row_key", "order_date AS row_date", "amount"
        )
        for name, spec in order_specs.items()
    }
    for view in (CATEGORY_REVENUE, REGION_REVENUE):
        dfs_by_table[view.name] = read_view(lake, view).select(
            col(view.table.keys[0]).alias("row_key"),
            view.table.day_of(view.period).alias("row_date"),
            col("total_revenue").alias("amount"),
            *(name for name in view.measures if name != "total_revenue"),
        )
    return union_with_label("table_name", dfs_by_table)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase requested contact details from Bronze, quarantine and Silver; return all their rows.

    `erased` flags rows of the requested customers, and rows without an id that matched one of
    their contact details. Silver retains the same record versions, so aggregates are unaffected.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    load_pulls(lake, CUSTOMERS, shop.raw("customer_feed"))
    erase_contact_details(lake, shop.raw("erasure_requests"))

    is_erased = col("erased_at").isNotNull().alias("erased")
    dfs_by_table = {
        name: lake.read(spec).select(
            *CUSTOMERS.fields, *catalog.INGESTION_FIELDS, is_erased
        )
        for name, spec in {
            "bronze": CUSTOMERS.bronze,
            "quarantine": CUSTOMERS.quarantine,
        }.items()
    }
    silver_df = lake.read(CUSTOMERS.target).select(*CUSTOMERS.fields)
    dfs_by_table["silver"] = flag_erased_rows(
        silver_df, lake.read(catalog.ERASED_IDENTIFIERS)
    )
    return union_with_label("table_name", dfs_by_table)


def silver_orders_rebuild(
    spark: SparkSession,
    data_dir: str,
    old_rules: str = "capped_orders",
    new_rules: str = "complete_orders",
) -> DataFrame:
    """Replay Bronze with new data quality rules; return the added, changed and removed orders.

    Both rule sets name configuration sections. If an order's latest version is no longer valid,
    the rebuild falls back to an older valid version.
    """
    shop = Shop(spark, data_dir)
    root = shop.lakehouse().root
    old_lake, new_lake = (
        Lakehouse(spark, root, shop.config.with_rules(ORDERS.name, rules))
        for rules in (old_rules, new_rules)
    )
    merge_new_rows(old_lake, ORDERS)
    before_df = old_lake.read(ORDERS.target).select(*ORDERS.fields)
    rebuild_from_bronze(new_lake, ORDERS)

    changes_df = diff_tables(
        before_df, new_lake.read(ORDERS.target).select(*ORDERS.fields), [ORDERS.key]
    )
    value_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for side in ("old", "new")
        for name in ORDER_VALUE_COLUMNS
    )
    change_labels = {"insert": "added", "delete": "removed", "update": "changed"}
    result_df = changes_df.selectExpr(ORDERS.key, "change_type", *value_exprs)
    return result_df.replace(change_labels, subset="change_type")


def gold_export(
    spark: SparkSession,
    data_dir: str,
    new_from: datetime = NEW_LOADS_FROM,
    root: str | None = None,
) -> DataFrame:
    """Export Gold as plain Parquet before and after an incremental load; return the final export.

    Each row populates the columns of its own table; all other columns are null.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    root = root or new_scratch_path(spark, "export")
    for is_incremental in (False, True):
        load_filter = loads(new_from, new=False) | is_incremental
        customers_df = shop.raw("customer_feed").filter(load_filter)
        spend_df = shop.raw("ad_spend_pulls").filter(load_filter)
        snapshot_filter = (col("snapshot_date") < new_from.date()) | is_incremental
        run_concurrently(
            spark,
            partial(
                shop.merge_loads,
                lake,
                loads(new_from, is_incremental),
                ORDERS,
                CUSTOMERS,
                CLICKSTREAM,
            ),
            partial(
                update_product_dimension,
                lake,
                shop.raw("product_snapshots").filter(snapshot_filter),
            ),
            partial(rebuild_customer_dimension, lake, customers_df),
            partial(refresh_marketing_spend, lake, spend_df),
        )
        run_concurrently(
            spark,
            partial(_update_order_tables, lake),
            partial(refresh_view, lake, CART_FUNNEL),
        )
        export_gold(lake, root)
    exported_df = union_with_label(
        "table_name", {name: read_export(spark, root, name) for name in EXPORTED_TABLES}
    )
    return exported_df.select(*_EXPORT_COLUMNS)


def _update_order_tables(lake: Lakehouse) -> None:
    refresh_jobs = (
        partial(refresh_view, lake, view) for view in (CATEGORY_REVENUE, REGION_REVENUE)
    )
    run_concurrently(lake.spark, partial(update_order_fact, lake), *refresh_jobs)
