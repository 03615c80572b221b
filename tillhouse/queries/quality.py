"""Data quality checks and audits of the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.catalog import ACCEPTED_ORDERS, REJECTED_ORDERS
from tillhouse.feeds import CLICKSTREAM, ORDERS
from tillhouse.jobs.screening import validate_orders
from tillhouse.operators.quality import build_quality_report
from tillhouse.plans import audits
from tillhouse.queries.shop import Shop, union_with_label


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw orders that violate each configured data quality rule.

    Returns one row per rule, even if it has no violations. Unparseable dates count as missing.
    """
    shop = Shop(spark, data_dir)
    return build_quality_report(shop.raw("bronze_orders"), ORDERS.checks(shop.config))


def dq_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw orders into accepted and quarantine tables; return all rows with failed rules.

    The union of the two tables equals the input, including duplicates.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    validate_orders(lake, shop.raw("bronze_orders"))
    accepted_df = lake.read(ACCEPTED_ORDERS)
    rejected_df = lake.read(REJECTED_ORDERS)
    combined_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    is_accepted = col("failed_rules").isNull().alias("accepted")
    return combined_df.select(*ACCEPTED_ORDERS.columns, is_accepted, "failed_rules")


def dq_gate_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which Bronze loads would pass the strict Silver quality gate, with failure metrics.

    Unlike the gate, this continues after a failure, so it reports everything that needs fixing.
    Invalid rows that are superseded within the same load are ignored.
    """
    shop = Shop(spark, data_dir)
    return audits.preview_quality_gate(shop.raw("bronze_orders"), shop.config)


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the Bronze rows from each landing file and identify reloaded files.

    Returns one row per table and file, derived only from the lineage columns.
    """
    shop = Shop(spark, data_dir)
    audit_cols = {
        "bronze_orders": ("order_id", "updated_at"),
        "bronze_clickstream": ("event_id", "event_timestamp"),
    }
    return union_with_label(
        "table_name",
        {
            t: audits.audit_landing_files(shop.raw(t), *audit_cols[t])
            for t in audit_cols
        },
    )


def bronze_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily Bronze ingestion, flagging missing loads and volume anomalies."""
    shop = Shop(spark, data_dir)
    tables = ("bronze_orders", "bronze_clickstream", "customer_feed", "payment_feed")
    return union_with_label(
        "table_name",
        {table: audits.check_load_health(shop.raw(table)) for table in tables},
    )


def resent_event_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate events with conflicting payloads, and the fields that differ.

    The fact table silently deduplicates events, so ID reuse by a tracker is only visible here.
    """
    events_df = Shop(spark, data_dir).raw("bronze_clickstream")
    return audits.find_conflicting_records(events_df, CLICKSTREAM)


def bronze_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's order rows as rejected, superseded or present in Silver.

    The three counts sum to the load's row count, confirming that no rows were lost.
    """
    shop = Shop(spark, data_dir)
    return audits.reconcile_row_counts(shop.raw("bronze_orders"), shop.config)


def orders_held_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that are missing or stale in Silver because a version was rejected."""
    shop = Shop(spark, data_dir)
    rejected_df = ORDERS.rejected_rows(shop.raw("bronze_orders"), shop.config)
    return audits.find_blocked_orders(rejected_df, shop.orders())


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Silver with the source to find deletes, untracked updates and undelivered changes.

    Returns one row per mismatched order, with the likely cause in `finding`.
    """
    shop = Shop(spark, data_dir)
    return audits.reconcile_with_source(shop.raw("erp_orders"), shop.orders())


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference nonexistent customers, products or orders.

    Returns one row per reference type and missing ID, with the number of referencing rows.
    """
    shop = Shop(spark, data_dir)
    return audits.find_orphan_keys(
        shop.orders(),
        shop.events(),
        shop.payments(),
        shop.raw("customer_feed"),
        shop.raw("product_snapshots"),
    )
