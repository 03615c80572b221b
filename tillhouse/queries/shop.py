"""Access to a shop's raw tables and the cleaned DataFrames lazily derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.config import load_config
from tillhouse.feeds import CLICKSTREAM, CUSTOMERS, ORDERS, PAYMENTS, Feed
from tillhouse.plans.dimensions import customer_history, product_history
from tillhouse.plans.orders import order_fact
from tillhouse.session import run_concurrently, apply_runtime_defaults
from tillhouse.sources.systems import ParquetSource
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.streaming.silver import merge_batch

# By default, incremental queries treat loads ingested at or after this timestamp as new.
NEW_LOADS_FROM = datetime(2026, 6, 24, tzinfo=UTC)

_RAW_TABLE_NAMES = {
    ORDERS: "bronze_orders",
    CLICKSTREAM: "bronze_clickstream",
    CUSTOMERS: "customer_feed",
    PAYMENTS: "payment_feed",
}


class Shop:
    """Lets reports query raw data in a single plan, without materializing intermediate layers."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = apply_runtime_defaults(spark)
        self.source = ParquetSource(spark, data_dir)
        self.config = load_config()

    def raw(self, table: str) -> DataFrame:
        """Read a raw table without transformations."""
        return self.source.read(table)

    def landed_lines(self, table: str) -> DataFrame:
        """Read a JSON lines archive, rebalanced because parsing costs far more than the shuffle."""
        return self.raw(table).hint("rebalance", "file_path", "line_no")

    def orders(self) -> DataFrame:
        """Return the Silver order rows."""
        return self._latest(ORDERS)

    def events(self) -> DataFrame:
        """Return the clickstream fact rows."""
        return self._latest(CLICKSTREAM)

    def customers(self) -> DataFrame:
        """Return the Silver customer rows."""
        return self._latest(CUSTOMERS)

    def payments(self) -> DataFrame:
        """Return the Silver payment rows."""
        return self._latest(PAYMENTS)

    def order_fact(self) -> DataFrame:
        """Return the order fact rows."""
        return order_fact(self.orders(), self.customers())

    def product_versions(self) -> DataFrame:
        """Return the product dimension rows."""
        return product_history(self.raw("product_snapshots"), self.config)

    def customer_versions(self) -> DataFrame:
        """Return the customer dimension rows."""
        return customer_history(self.raw("customer_feed"), self.config)

    def empty_lakehouse(self) -> Lakehouse:
        """Create an empty lakehouse in a scratch directory."""
        return Lakehouse(
            self.spark, new_scratch_path(self.spark, "lakehouse"), self.config
        )

    def lakehouse(self) -> Lakehouse:
        """Create a lakehouse that reads the shop's Bronze orders and events in place."""
        lake = self.empty_lakehouse()
        lake.adopt_history(self.source.bronze_history())
        return lake

    def merge_loads(self, lake: Lakehouse, predicate: Column, *feeds: Feed) -> None:
        """Merge the raw rows that match `predicate` into each feed's target table."""
        jobs = (
            partial(
                merge_batch,
                lake,
                feed,
                self.raw(_RAW_TABLE_NAMES[feed]).filter(predicate),
            )
            for feed in feeds
        )
        run_concurrently(self.spark, *jobs)

    def _latest(self, feed: Feed) -> DataFrame:
        return feed.latest_rows(self.raw(_RAW_TABLE_NAMES[feed]), self.config)


def loads(new_from: datetime, new: bool) -> Column:
    """Return a predicate for rows ingested at or after `new_from` if `new`, otherwise before it."""
    ingested_at = col("ingestion_timestamp")
    return ingested_at >= new_from if new else ingested_at < new_from


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames by name, prepending each label as `label_col`. Missing columns are null."""
    labelled_dfs = (
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
