"""Queries that build and maintain the Gold fact tables."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.catalog import (
    FACT_CLICKSTREAM,
    FACT_MARKETING_SPEND,
    FACT_ORDERS,
    INGESTION_FIELDS,
)
from tillhouse.feeds import CLICKSTREAM, CUSTOMERS, ORDERS
from tillhouse.jobs.facts import read_events_between, update_order_fact
from tillhouse.jobs.maintenance import compact_tables
from tillhouse.jobs.pulls import refresh_marketing_spend
from tillhouse.plans.orders import label_fact_changes
from tillhouse.queries.shop import NEW_LOADS_FROM, Shop, loads, union_with_label
from tillhouse.session import run_concurrently
from tillhouse.storage.spec import TableSpec
from tillhouse.storage.versioned import VersionedTable
from tillhouse.streaming.silver import merge_new_rows


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Silver orders, enriched with customer region, into the date-partitioned fact table.

    The region comes from the latest customer record, and is null if the customer is unknown.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    shop.merge_loads(lake, lit(True), ORDERS, CUSTOMERS)
    update_order_fact(lake)
    return lake.read(FACT_ORDERS)


def fact_orders_incremental_merge(
    spark: SparkSession, data_dir: str, new_from: datetime = NEW_LOADS_FROM
) -> DataFrame:
    """Incrementally merge new loads into the order fact table and label how each order changed.

    The table is first built from the loads before `new_from`. An order whose date changes moves to
    the new partition, and a customer's region change propagates to all their orders.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    snapshots = []
    for is_new in (False, True):
        shop.merge_loads(lake, loads(new_from, is_new), ORDERS, CUSTOMERS)
        update_order_fact(lake)
        snapshots.append(lake.read(FACT_ORDERS))
    return label_fact_changes(*snapshots)


def fact_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze events into the date-partitioned clickstream fact table, one row per event.

    Each batch is validated and deduplicated as for Silver, but written only to the fact table.
    Deduplication keeps the record with the latest event timestamp.
    """
    lake = Shop(spark, data_dir).lakehouse()
    merge_new_rows(lake, CLICKSTREAM)
    return lake.read(FACT_CLICKSTREAM).drop(*INGESTION_FIELDS)


def fact_clickstream_range_read(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 3, 23),
    last: date = date(2026, 3, 29),
) -> DataFrame:
    """Build the full clickstream fact table, then read a date range using partition pruning.

    Both bounds are inclusive. Events are partitioned by event date, not ingestion date.
    """
    lake = Shop(spark, data_dir).lakehouse()
    merge_new_rows(lake, CLICKSTREAM)
    return read_events_between(lake, first, last).drop(*INGESTION_FIELDS)


def fact_marketing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh daily ad spend per channel from the latest pull.

    Each pull is a full snapshot of all dates, so rows missing from the latest one count as deleted.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    refresh_marketing_spend(lake, shop.raw("ad_spend_pulls"))
    return lake.read(FACT_MARKETING_SPEND)


def weekly_fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small files in both fact tables, clustering by customer, and return all rows.

    The data is unchanged. Readers see the old files until the new ones are complete.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    run_concurrently(
        spark,
        partial(_write_small_files, lake.table(FACT_ORDERS), shop.order_fact()),
        partial(_write_small_files, lake.table(FACT_CLICKSTREAM), shop.events()),
    )
    compact_tables(lake)

    def read_with_common_schema(
        spec: TableSpec, kind_col: str, amount: Column
    ) -> DataFrame:
        return lake.read(spec).select(
            col(*spec.keys).alias("row_id"),
            col(spec.partition_by).alias("partition_date"),
            "customer_id",
            "product_id",
            col(kind_col).alias("kind"),
            amount.cast("double").alias("amount"),
        )

    fact_dfs = {
        "fact_orders": read_with_common_schema(
            FACT_ORDERS, "order_status", col("amount")
        ),
        "fact_clickstream": read_with_common_schema(
            FACT_CLICKSTREAM, "event_type", lit(None)
        ),
    }
    return union_with_label("table_name", fact_dfs)


def _write_small_files(table: VersionedTable, rows: DataFrame) -> None:
    """Write each date partition in two unsorted parts to simulate two separate loads."""

    def split_partitions(df: DataFrame) -> DataFrame:
        salted_df = df.withColumn("half", F.hash(*table.spec.keys) > 0)
        return salted_df.hint("rebalance", table.spec.partition_column, "half").drop(
            "half"
        )

    table.append(rows, spread=split_partitions)
