"""End-to-end workflows that process pending data through multiple lakehouse layers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from tillhouse.catalog import FACT_CLICKSTREAM, FACT_ORDERS, INGESTION_FIELDS
from tillhouse.feeds import CLICKSTREAM, CUSTOMERS, ORDERS, PAYMENTS
from tillhouse.functions.time import utc_today
from tillhouse.jobs.facts import update_order_fact
from tillhouse.jobs.pull_extracts import PULL
from tillhouse.jobs.pulls import load_pulls
from tillhouse.jobs.views import read_view
from tillhouse.jobs.workflow import run_workflow
from tillhouse.operators.fetch import latest_instant
from tillhouse.operators.merge import full_join_by_key
from tillhouse.plans.orders import label_fact_changes
from tillhouse.plans.views import CART_FUNNEL, CATEGORY_REVENUE, REGION_REVENUE
from tillhouse.queries.shop import NEW_LOADS_FROM, Shop, union_with_label
from tillhouse.session import run_concurrently
from tillhouse.sources.extract import extract_changes
from tillhouse.sources.landing import restore_landing_files
from tillhouse.sources.systems import ParquetSource
from tillhouse.sources.watermarks import initialize_watermarks
from tillhouse.streaming.bronze import load_landed_files
from tillhouse.streaming.silver import merge_new_rows

# Per dashboard view: the grouping column, then the revenue, item and customer count expressions.
_DASHBOARD_COLUMNS = {
    CATEGORY_REVENUE: ("category", "total_revenue", "order_count", "NULL"),
    REGION_REVENUE: ("region", "total_revenue", "order_count", "unique_customers"),
    CART_FUNNEL: ("event_type", "NULL", "event_count", "unique_users"),
}


def daily_workflow_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily workflow on sources and pending files; return the union of the three views.

    Invalid orders are quarantined and do not fail the run. `group_value` is the view's category,
    region or event type.
    """
    shop = Shop(spark, data_dir)
    lake = shop.lakehouse()
    run_concurrently(
        spark,
        lambda: initialize_watermarks(lake, shop.raw("ingestion_watermarks")),
        lambda: restore_landing_files(lake, ORDERS, shop.raw("order_landing")),
        lambda: restore_landing_files(
            lake, CLICKSTREAM, shop.raw("clickstream_landing")
        ),
    )
    run_workflow(lake, shop.source, utc_today())

    dfs_by_view = {
        view.name: read_view(lake, view).select(
            col(group_col).alias("group_value"),
            view.table.day_of(view.period).alias("period_start"),
            expr(revenue_expr).cast("double").alias("total_revenue"),
            expr(items_expr).alias("item_count"),
            expr(customers_expr).cast("long").alias("customer_count"),
        )
        for view, (
            group_col,
            revenue_expr,
            items_expr,
            customers_expr,
        ) in _DASHBOARD_COLUMNS.items()
    }
    return union_with_label("view_name", dfs_by_view)


def orders_source_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed orders from the source and pending files into an existing order fact table.

    `change_type` indicates whether each order was inserted, updated or unchanged.
    """
    shop = Shop(spark, data_dir)
    lake = shop.lakehouse()
    run_concurrently(
        spark,
        lambda: initialize_watermarks(lake, shop.raw("ingestion_watermarks")),
        lambda: restore_landing_files(lake, ORDERS, shop.raw("order_landing")),
        lambda: merge_new_rows(lake, ORDERS),
        lambda: load_pulls(lake, CUSTOMERS, shop.raw("customer_feed")),
    )

    def ingest_to_bronze() -> None:
        extract_changes(lake, shop.source, ORDERS.name, utc_today())
        load_landed_files(lake, ORDERS)

    # The baseline fact table is built from Silver, which does not contain the new rows yet.
    run_concurrently(spark, lambda: update_order_fact(lake), ingest_to_bronze)
    before_df = lake.read(FACT_ORDERS)

    merge_new_rows(lake, ORDERS)
    update_order_fact(lake)
    changes_df = label_fact_changes(before_df, lake.read(FACT_ORDERS))
    return changes_df.replace("moved", "updated", "change_type")


def clickstream_files_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending clickstream files into an existing fact table; `is_new` flags inserted events.

    Late-arriving events go to their event date's partition, resent events are deduplicated, and
    other partitions are not rewritten.
    """
    shop = Shop(spark, data_dir)
    lake = shop.lakehouse()
    run_concurrently(
        spark,
        lambda: restore_landing_files(
            lake, CLICKSTREAM, shop.raw("clickstream_landing")
        ),
        lambda: merge_new_rows(lake, CLICKSTREAM),
    )
    existing_df = lake.read(FACT_CLICKSTREAM).select(
        "event_id", lit(False).alias("is_new")
    )

    load_landed_files(lake, CLICKSTREAM, stamp_arrival=True)
    merge_new_rows(lake, CLICKSTREAM)
    fact_df = lake.read(FACT_CLICKSTREAM).drop(*INGESTION_FIELDS)
    return fact_df.join(existing_df, "event_id", "left").fillna(True, ["is_new"])


def customers_payments_source_to_silver(
    spark: SparkSession,
    data_dir: str,
    new_from: datetime = NEW_LOADS_FROM,
    delivered_until: datetime = datetime(2026, 6, 22, 12, tzinfo=UTC),
) -> DataFrame:
    """Load customers and payments from source to Silver in two runs; return the Silver records.

    The first run reads the pulls before `new_from`, with the latest one limited to rows updated
    before `delivered_until`. The second run reads the rest. `change_type` is the second run's
    effect on each record, and `bronze_rows` is the record's version count in Bronze.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    feeds, snapshots = (CUSTOMERS, PAYMENTS), []
    for source in (
        _PartialPullSource(spark, data_dir, new_from, delivered_until),
        shop.source,
    ):
        run_workflow(
            lake, source, utc_today(), [f"silver_{feed.name}" for feed in feeds]
        )
        snapshots.append(
            [lake.read(feed.target).select(*feed.fields) for feed in feeds]
        )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    dfs_by_source = {}
    for feed, before_df, after_df in zip(feeds, *snapshots):
        version_counts_df = (
            lake.read(feed.bronze)
            .groupBy(feed.key)
            .agg(count("*").alias("bronze_rows"))
        )
        joined_df = full_join_by_key(before_df, after_df, [feed.key]).join(
            version_counts_df, feed.key
        )
        dfs_by_source[feed.name] = joined_df.select(
            col(feed.key).alias("record_id"),
            "new.*",
            "bronze_rows",
            change_type.alias("change_type"),
        )
    union_df = union_with_label("source_name", dfs_by_source)
    shared_cols = ["updated_at", "bronze_rows", "change_type"]
    return union_df.select(*union_df.drop(*shared_cols).columns, *shared_cols)


@dataclass(frozen=True)
class _PartialPullSource(ParquetSource):
    """A Parquet source that simulates a partially delivered latest pull."""

    pulled_before: datetime
    delivered_until: datetime

    def read(self, table: str) -> DataFrame:
        pulls_df = super().read(table).filter(col(PULL) < self.pulled_before)
        is_complete_pull = col(PULL) < lit(latest_instant(pulls_df, PULL))
        return pulls_df.filter(
            is_complete_pull | (col("updated_at") < self.delivered_until)
        )
