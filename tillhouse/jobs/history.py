"""Jobs built on Bronze history: the order change feed, point-in-time replay and full rebuilds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from tillhouse.catalog import (
    BRONZE_ORDERS,
    DELETED_ORDERS,
    ORDER_CHANGES,
    PUBLISHED_ORDERS,
    REPLAYED_ORDERS,
)
from tillhouse.feeds import ORDERS, Feed
from tillhouse.jobs.suppression import join_deletes, apply_suppressions
from tillhouse.jobs.upsert import upsert
from tillhouse.operators.dedup import latest_per_key, latest_per_key_history
from tillhouse.operators.merge import BatchKeyFilter
from tillhouse.plans.orders import COMMIT, LOAD, build_change_feed, orders_as_of
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import workspace
from tillhouse.streaming.silver import merge_new_rows
from tillhouse.streaming.sweep import process_available_batches

# Load ID prefix for deletes in the change feed, followed by the commit timestamp.
_DELETE_LOAD_PREFIX = "deletes-"


def publish_order_changes(lake: Lakehouse) -> int:
    """Append Silver order changes since the last run to the change feed; return the row count.

    Only new loads are read, and each affected order is compared with its last published state.
    A late-arriving load is committed one microsecond after the previous commit, so consumers can
    always apply changes in commit order.

    Orders deleted at the source follow in a separate commit, also one microsecond later, as
    `delete` rows with their last values. Only a newer version reinserts a deleted order.
    """
    _apply_pending_deletes(lake)
    change_feed = lake.append_only(ORDER_CHANGES)

    def publish_batch(batch_df: DataFrame, load_id: str) -> int:
        published_table = lake.table(PUBLISHED_ORDERS)
        min_commit_time = timestamp_micros(
            lit(published_table.notes.get("last_commit")).cast("long") + 1
        )
        batch_df = join_deletes(batch_df, _read_published_deletes(lake), "left_anti")
        valid_df = ORDERS.valid_rows(batch_df, lake.config).withColumn(
            COMMIT, greatest(LOAD, min_commit_time)
        )
        with workspace(batch_df.sparkSession) as materialize:
            incoming_df = materialize(
                latest_per_key(valid_df, [ORDERS.key, COMMIT], ORDERS.precedence)
            )
            last_commit = incoming_df.agg(unix_micros(F.max(COMMIT))).first()[0]
            if last_commit is None:
                return 0
            existing_df = BatchKeyFilter(incoming_df, [ORDERS.key]).matching(
                published_table.read()
            )
            versions_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
            history_df = latest_per_key_history(
                versions_df, [ORDERS.key], ORDERS.precedence, COMMIT, [LOAD]
            )
            appended_count = change_feed.append(
                build_change_feed(history_df.dropna(subset=[COMMIT])), load_id
            )
            latest_df = latest_per_key(incoming_df, [ORDERS.key], ORDERS.precedence)
            progress = {"last_commit": last_commit}
            upsert(
                published_table,
                latest_df,
                ORDERS.precedence,
                check_keys=False,
                notes=progress,
            )
        return appended_count

    # Leave the batch size unlimited so that a load is never split across micro-batches.
    bronze_stream = (
        lake.append_only(BRONZE_ORDERS).read_stream().select(*ORDERS.fields, LOAD)
    )
    return sum(
        process_available_batches(
            lake, ORDER_CHANGES.name, bronze_stream, publish_batch
        )
    ) + _publish_deletes(lake)


def replay_orders(lake: Lakehouse, as_of: datetime) -> int:
    """Rebuild Silver orders as known just before `as_of`, separately from the live table."""
    orders_df = orders_as_of(lake.read(BRONZE_ORDERS), as_of, lake.config)
    return lake.table(REPLAYED_ORDERS).replace(
        orders_df, notes={"moment": as_of.isoformat()}
    )


def rebuild_from_bronze(lake: Lakehouse, feed: Feed) -> int:
    """Rebuild a feed's quarantine and target tables from all of Bronze; return the key count.

    Use this after changing the quality rules or fixing a bug. Readers see the old table until the
    new one is complete, and the next run rebuilds the downstream tables.
    """
    # Process pending rows first, or the next streaming run would quarantine them again.
    if not (feed is ORDERS and lake.config.stop_at_bad_orders):
        merge_new_rows(lake, feed)
    raw_df = apply_suppressions(lake, feed, lake.read(feed.bronze))
    lake.append_only(feed.quarantine).restart(feed.rejected_rows(raw_df, lake.config))
    latest_df = feed.latest_rows(raw_df, lake.config)
    processed_df = latest_df.withColumn("processed_timestamp", current_timestamp())
    return lake.table(feed.target).replace(processed_df)


def _read_published_deletes(lake: Lakehouse) -> DataFrame:
    change_feed = lake.append_only(ORDER_CHANGES)
    return change_feed.read_loads(
        load_id
        for load_id in change_feed.loads()
        if load_id.startswith(_DELETE_LOAD_PREFIX)
    )


def _publish_deletes(lake: Lakehouse) -> int:
    deleted_table = lake.table(DELETED_ORDERS)
    published_table = lake.table(PUBLISHED_ORDERS)
    if deleted_table.is_empty or published_table.is_empty:
        return 0
    commit_micros = published_table.notes["last_commit"] + 1
    with workspace(lake.spark) as materialize:
        pending_df = materialize(
            join_deletes(
                deleted_table.read(), _read_published_deletes(lake), "left_anti"
            )
        )
        key_filter = BatchKeyFilter(pending_df, [ORDERS.key])
        if not key_filter.size:
            return 0
        deletes_df = join_deletes(
            key_filter.likely(published_table.read()), pending_df, "left_semi"
        ).withColumns(
            {COMMIT: timestamp_micros(lit(commit_micros)), "change_type": lit("delete")}
        )
        appended_count = lake.append_only(ORDER_CHANGES).append(
            deletes_df, f"{_DELETE_LOAD_PREFIX}{commit_micros}"
        )
    _apply_pending_deletes(lake)
    return appended_count


def _apply_pending_deletes(lake: Lakehouse) -> None:
    """Apply any deletes at the end of the change feed that the published state does not reflect."""
    change_feed = lake.append_only(ORDER_CHANGES)
    published_table = lake.table(PUBLISHED_ORDERS)
    commit_micros = published_table.notes.get("last_commit", 0) + 1
    if (load_id := f"{_DELETE_LOAD_PREFIX}{commit_micros}") in change_feed.loads():
        deletes_df = change_feed.read_loads([load_id]).withColumns(
            {LOAD: col(COMMIT), "is_gone": lit(True)}
        )
        upsert(
            published_table,
            deletes_df,
            deleting="is_gone",
            check_keys=False,
            notes={"last_commit": commit_micros},
        )
