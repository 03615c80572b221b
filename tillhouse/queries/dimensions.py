"""Queries for SCD Type 2 dimensions and point-in-time lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.catalog import DIM_CUSTOMER, DIM_LISTED_PRODUCT, DIM_PRODUCT
from tillhouse.jobs import dimensions as jobs
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scd2 import find_integrity_violations
from tillhouse.plans.dimensions import (
    PRODUCT,
    SNAPSHOT,
    enrich_orders_point_in_time,
    product_changes,
)
from tillhouse.queries.shop import Shop


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the product dimension from all snapshots.

    A version opens when a product first appears and whenever a tracked attribute changes, so that
    historical reports keep their categories. A product missing from a snapshot stays current.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    jobs.update_product_dimension(lake, shop.raw("product_snapshots"))
    return lake.read(DIM_PRODUCT)


def dim_product_scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot into the existing dimension, closing and opening SCD2 versions.

    All other rows are left unchanged, including invalid ones. The merge is idempotent.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    jobs.apply_latest_snapshot(
        lake, shop.raw("product_snapshots"), shop.raw("stored_dim_product")
    )
    return lake.read(DIM_PRODUCT)


def dim_product_close_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product dimension in which delisting closes a version and relisting opens a new one.

    Its current rows are exactly the products in the latest snapshot.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    jobs.rebuild_listed_products(lake, shop.raw("product_snapshots"))
    return lake.read(DIM_LISTED_PRODUCT)


def dim_product_late_snapshot(
    spark: SparkSession, data_dir: str, late: date = date(2026, 4, 13)
) -> DataFrame:
    """Apply a late-arriving snapshot to the dimension and flag the revised rows.

    The result is the same as processing all snapshots in order. Only products whose history
    conflicts with the late snapshot are rebuilt.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    snapshots = shop.raw("product_snapshots")
    jobs.update_product_dimension(lake, snapshots.filter(col(SNAPSHOT) != late))
    before = lake.read(DIM_PRODUCT).withColumn("revised", lit(False))
    jobs.update_product_dimension(lake, snapshots)
    joined = lookup_join(
        lake.read(DIM_PRODUCT), before, list(DIM_PRODUCT.columns), match_nulls=True
    )
    return joined.fillna(True, ["revised"])


def dim_product_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose stored versions would drop or duplicate facts in a point-in-time join.

    Returns one row per affected product, with counts of incorrect current flags, empty validity
    intervals, overlaps and gap days.
    """
    return find_integrity_violations(
        Shop(spark, data_dir).raw("stored_dim_product"), PRODUCT
    )


def dim_product_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair overlaps, gaps, duplicates and current flags in the existing dimension and store it."""
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    jobs.repair_product_dimension(lake, shop.raw("stored_dim_product"))
    return lake.read(DIM_PRODUCT)


def product_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inserts, updates and deletes between consecutive product snapshots.

    Converts full snapshots into a change feed. Changes to `updated_at` alone are ignored.
    """
    shop = Shop(spark, data_dir)
    old_new_columns = (
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in ("product_name", "category")
    )
    changes = product_changes(shop.raw("product_snapshots"), shop.config)
    return changes.select(SNAPSHOT, PRODUCT, "change_type", *old_new_columns)


def dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the customer dimension, versioned on segment and region.

    Only each day's latest record is used, so a change reverted on the same day creates no version.
    Contact details are excluded.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    jobs.rebuild_customer_dimension(lake, shop.raw("customer_feed"))
    return lake.read(DIM_CUSTOMER)


def orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every order with the product and customer attributes valid on its order date.

    No orders are dropped or duplicated; the attributes are null where no version was active.
    """
    shop = Shop(spark, data_dir)
    return enrich_orders_point_in_time(
        shop.orders(), shop.product_versions(), shop.customer_versions()
    )
