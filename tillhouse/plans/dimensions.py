"""The product and customer dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.catalog import PRODUCT_FIELDS
from tillhouse.config import Config
from tillhouse.feeds import CUSTOMERS
from tillhouse.functions.time import utc_day
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import point_in_time_join
from tillhouse.operators.scd2 import END, START, build_history
from tillhouse.operators.snapshots import (
    build_snapshot_calendar,
    diff_snapshots,
    versions_from_changes,
)

PRODUCT, SNAPSHOT = "product_id", "snapshot_date"
# Ordering columns used to deduplicate a product that appears more than once in a snapshot.
PRODUCT_TIEBREAKERS = ("updated_at", "product_name", "category")


def deduplicate_product_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the most recently updated row for each product and snapshot."""
    keyed_rows = snapshots.filter(col(PRODUCT).isNotNull())
    latest = latest_per_key(keyed_rows, [PRODUCT, SNAPSHOT], PRODUCT_TIEBREAKERS)
    return latest.select(*PRODUCT_FIELDS, SNAPSHOT)


def product_history(snapshots: DataFrame, config: Config) -> DataFrame:
    """Build the SCD2 product history. Delisted products stay current for late-arriving orders."""
    tracked_columns = config.tracked_attributes["dim_product"]
    return build_history(
        deduplicate_product_snapshots(snapshots), PRODUCT, SNAPSHOT, tracked_columns
    )


def product_changes(snapshots: DataFrame, config: Config) -> DataFrame:
    """Return the product inserts, updates and deletes in each snapshot; see `diff_snapshots`."""
    tracked_columns = config.tracked_attributes["dim_product"]
    calendar = build_snapshot_calendar(snapshots, SNAPSHOT)
    return diff_snapshots(
        deduplicate_product_snapshots(snapshots),
        calendar,
        PRODUCT,
        SNAPSHOT,
        tracked_columns,
    )


def listed_product_history(snapshots: DataFrame, config: Config) -> DataFrame:
    """Build an SCD2 history in which delisting closes a version and relisting opens a new one."""
    return versions_from_changes(product_changes(snapshots, config), PRODUCT, SNAPSHOT)


def customer_history(feed: DataFrame, config: Config) -> DataFrame:
    """Build the SCD2 customer history from each day's latest record, excluding contact details."""
    updates = feed.dropna(subset=[CUSTOMERS.key, "updated_at"]).select(
        CUSTOMERS.key, *CUSTOMERS.precedence, utc_day("updated_at").alias("day")
    )
    daily_latest = latest_per_key(
        updates, [CUSTOMERS.key, "day"], CUSTOMERS.precedence
    ).select(CUSTOMERS.key, "name", "region", "customer_segment", "day")
    return build_history(
        daily_latest, CUSTOMERS.key, "day", config.tracked_attributes["dim_customer"]
    )


def with_category(
    facts: DataFrame, products: DataFrame, date_col: str, how: str = "inner"
) -> DataFrame:
    """Add the product's `category` as of each fact row's `date_col`."""
    versions = products.select(PRODUCT, "category", START, END)
    return point_in_time_join(facts, versions, PRODUCT, date_col, how).drop(START, END)


def enrich_orders_point_in_time(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich every order with the product and customer attributes valid on its order date."""
    enriched = orders.select("order_id", "order_date", "amount", PRODUCT, CUSTOMERS.key)
    for entity, dimension, attributes in (
        ("product", products, ["product_name", "category"]),
        ("customer", customers, ["region", "customer_segment"]),
    ):
        join_key = f"{entity}_id"
        versions = dimension.select(join_key, *attributes, START, END)
        joined = point_in_time_join(enriched, versions, join_key, "order_date", "left")
        enriched = joined.withColumnRenamed(START, f"{entity}_version_start").drop(
            join_key, END
        )
    return enriched
