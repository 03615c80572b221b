"""Maintain and read the date-partitioned fact tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse import catalog
from tillhouse.jobs.handover import (
    ChangeSet,
    build_lineage_metadata,
    get_pending_changes,
    is_up_to_date,
)
from tillhouse.jobs.upsert import upsert
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.fetch import collect_distinct_days
from tillhouse.plans.orders import order_fact
from tillhouse.storage.lakehouse import Lakehouse

_SILVER_COLUMNS = [name for name in catalog.FACT_ORDERS.columns if name != "region"]


def update_order_fact(lake: Lakehouse) -> int:
    """Merge orders changed or deleted in Silver since the last run and return their count.

    Unaffected date partitions are not rewritten. A customer's region change would touch nearly
    every partition, so it is stored in a small corrections table that `Lakehouse.read` joins to
    the fact table until compaction applies it.
    """
    fact_table = lake.table(catalog.FACT_ORDERS)
    input_tables = lake.table(catalog.SILVER_ORDERS), lake.table(
        catalog.SILVER_CUSTOMERS
    )
    orders, customers = input_tables
    if is_up_to_date(fact_table, input_tables):
        return 0
    changes = get_pending_changes(fact_table, input_tables)
    _record_region_changes(
        lake, ChangeSet(customers, []) if changes is None else changes[1]
    )
    if changes is None:
        return fact_table.replace(
            order_fact(orders.read(), customers.read()),
            notes=build_lineage_metadata(input_tables),
        )

    latest_changes_df = latest_per_key(
        changes[0].balance(*_SILVER_COLUMNS), ["order_id"], ["surplus"]
    )
    updates_df = order_fact(
        latest_changes_df, customers.read(), (col("surplus") < 0).alias("is_gone")
    )
    # A changed order is still stored in the date partition of the row that Silver removed.
    previous_dates = collect_distinct_days(changes[0].removed, col("order_date"))
    metadata = build_lineage_metadata(input_tables)
    return upsert(
        fact_table,
        updates_df,
        deleting="is_gone",
        check_keys=False,
        stored_under=previous_dates,
        notes=metadata,
    )


def read_events_between(lake: Lakehouse, start_date: date, end_date: date) -> DataFrame:
    """Read clickstream events in an inclusive date range, scanning only those partitions."""
    fact_table = lake.table(catalog.FACT_CLICKSTREAM)
    return fact_table.read(
        day
        for day in fact_table.partitions()
        if day is not None and start_date <= day <= end_date
    )


def _record_region_changes(lake: Lakehouse, customer_changes: ChangeSet) -> None:
    """Store the current region of each customer whose region changed since the last compaction."""
    corrections_table = lake.table(catalog.NEW_REGIONS)
    if customer_changes.is_empty and corrections_table.is_empty:
        return
    changed_df = (
        customer_changes.balance("customer_id", "region")
        .drop("surplus")
        .unionByName(corrections_table.read())
    )
    current_df = customer_changes.table.read().join(
        changed_df, "customer_id", "left_semi"
    )
    corrections_table.replace(current_df)
