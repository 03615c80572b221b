"""Ingestion jobs for data that arrives as batch pulls rather than as files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from tillhouse import catalog
from tillhouse.feeds import ORDERS, Feed
from tillhouse.jobs.pull_extracts import PULL
from tillhouse.jobs.suppression import apply_suppressions
from tillhouse.jobs.upsert import upsert
from tillhouse.operators import quality
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.fetch import (
    collect_min_timestamp,
    latest_instant,
    count_rows_per_day,
)
from tillhouse.operators.merge import diff_row_counts
from tillhouse.plans.dimensions import PRODUCT, PRODUCT_TIEBREAKERS, SNAPSHOT
from tillhouse.plans.finance import clean_ad_spend, daily_channel_spend
from tillhouse.session import run_concurrently
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.silver import merge_new_rows


def load_pulls(lake: Lakehouse, feed: Feed, pulls: DataFrame) -> int:
    """Append new rows to Bronze, merge them into Silver, and return the number appended.

    A pull is the set of rows sharing one `ingestion_timestamp`. Pulls may arrive out of order, and
    may have gained rows since an earlier run. Pulls older than the earliest new or grown pull are
    compared by row count only.
    """
    bronze = lake.append_only(feed.bronze)
    columns = [*feed.fields, PULL]
    new_df = apply_suppressions(lake, feed, pulls.select(*columns))
    if not bronze.is_empty:
        existing_df = bronze.read().select(*columns)
        grown_pulls_df = diff_row_counts(
            existing_df.select(PULL), pulls.select(PULL)
        ).filter("surplus > 0")
        is_recent = col(PULL) >= lit(collect_min_timestamp(grown_pulls_df, PULL))
        new_df = new_df.filter(is_recent).exceptAll(
            apply_suppressions(lake, feed, existing_df.filter(is_recent))
        )
    appended_count = bronze.append(new_df)
    merge_new_rows(lake, feed)
    return appended_count


def load_product_snapshots(lake: Lakehouse, snapshots_df: DataFrame) -> int:
    """Upsert Silver products from new or grown snapshots, and return the product count.

    A late-arriving older snapshot never overwrites a newer one. Invalid rows are quarantined.
    """
    silver = lake.table(catalog.SILVER_PRODUCTS)
    quarantine = lake.append_only(catalog.QUARANTINED_PRODUCTS)
    loaded_counts = silver.notes.get("snapshot_rows", {})
    source_counts = count_rows_per_day(snapshots_df, col(SNAPSHOT))
    pending_counts = {
        day: count
        for day, count in source_counts.items()
        if count != loaded_counts.get(day.isoformat())
    }
    if not pending_counts:
        return 0

    is_pending = col(SNAPSHOT).isin(*pending_counts)
    pending_df = snapshots_df.filter(is_pending).select(*catalog.SNAPSHOT_FIELDS)
    checks = quality.build_checks(lake.config.rules["products"])
    quarantine.append(
        quality.get_rejected_rows(pending_df, checks).exceptAll(
            quarantine.read().filter(is_pending)
        )
    )

    precedence = [SNAPSHOT, *PRODUCT_TIEBREAKERS]
    latest_df = latest_per_key(
        quality.accepted(pending_df, checks), [PRODUCT], precedence
    )
    updates_df = latest_df.withColumn("processed_timestamp", current_timestamp())
    progress = {
        "snapshot_rows": loaded_counts
        | {day.isoformat(): count for day, count in pending_counts.items()}
    }
    return upsert(silver, updates_df, precedence, check_keys=False, notes=progress)


def read_products(lake: Lakehouse) -> DataFrame:
    """Read Silver products, flagging those in the latest snapshot with `is_listed`."""
    silver = lake.table(catalog.SILVER_PRODUCTS)
    latest_snapshot_date = lit(
        max(silver.notes.get("snapshot_rows", ()), default=None)
    ).cast("date")
    return silver.read().withColumn("is_listed", col(SNAPSHOT) == latest_snapshot_date)


def resync_orders(lake: Lakehouse, source_df: DataFrame) -> int:
    """Upsert the valid rows of a full source snapshot into Silver orders; return their count.

    This repairs edits that watermark-based extraction misses, so the source takes precedence
    regardless of `updated_at`. Unchanged orders are not rewritten, nothing is deleted, and a
    source with duplicate orders is rejected.
    """
    audit_columns = dict.fromkeys([PULL, "processed_timestamp"], current_timestamp())
    valid_df = ORDERS.valid_rows(source_df, lake.config).withColumns(audit_columns)
    return upsert(lake.table(ORDERS.target), valid_df, ignoring=list(audit_columns))


def refresh_marketing_spend(lake: Lakehouse, pulls: DataFrame) -> int:
    """Overwrite Silver spend and the spend fact from the latest pull; return the fact row count."""
    pulled_at = latest_instant(pulls, PULL)
    if pulled_at is None:
        return 0
    latest_pull_df = pulls.filter(col(PULL) == pulled_at)
    load_id = f"pull-{pulled_at:%Y%m%dT%H%M%S%f}"
    rejected_df = quality.get_rejected_rows(
        latest_pull_df, quality.build_checks(lake.config.rules["ad_spend"])
    )
    silver = lake.table(catalog.SILVER_AD_SPEND)
    run_concurrently(
        lake.spark,
        lambda: lake.append_only(catalog.BRONZE_AD_SPEND).append(
            latest_pull_df, load_id
        ),
        lambda: lake.append_only(catalog.QUARANTINED_AD_SPEND).append(
            rejected_df, load_id
        ),
        lambda: silver.replace(clean_ad_spend(latest_pull_df, lake.config)),
    )
    return lake.table(catalog.FACT_MARKETING_SPEND).replace(
        daily_channel_spend(silver.read())
    )
