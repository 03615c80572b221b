"""Validate and deduplicate Bronze data to one row per key, quarantining invalid rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from tillhouse.feeds import Feed
from tillhouse.jobs.suppression import apply_suppressions
from tillhouse.jobs.upsert import upsert
from tillhouse.session import run_concurrently
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.sweep import process_available_batches


def merge_new_rows(
    lake: Lakehouse, feed: Feed, after_batch: Callable[[], object] = lambda: None
) -> int:
    """Merge unprocessed Bronze rows into the feed's target and return the merged key count."""

    def process_batch(batch_df: DataFrame, load_id: str) -> int:
        merged_count = merge_batch(lake, feed, batch_df, load_id)
        after_batch()
        return merged_count

    bronze_stream = lake.append_only(feed.bronze).read_stream(
        lake.config.max_bytes_per_batch
    )
    return sum(
        process_available_batches(
            lake,
            feed.target.name,
            bronze_stream.drop(*feed.bronze.optional),
            process_batch,
        )
    )


def merge_batch(
    lake: Lakehouse, feed: Feed, raw: DataFrame, load: str | None = None
) -> int:
    """Validate a batch of raw rows, upsert it into the feed's target, and return its key count.

    Rows that fail validation are quarantined with their rejection reasons. Valid rows are upserted
    using the same precedence that deduplicates within a batch. A late-arriving older version thus
    never overwrites a newer one, and the result is independent of batch boundaries and replays.
    """
    raw = apply_suppressions(lake, feed, raw)
    latest_df = feed.latest_rows(raw, lake.config)
    timestamped_df = latest_df.withColumn("processed_timestamp", current_timestamp())
    rejected_df = feed.rejected_rows(raw, lake.config)
    merged_count, _ = run_concurrently(
        lake.spark,
        lambda: upsert(
            lake.table(feed.target), timestamped_df, feed.precedence, check_keys=False
        ),
        lambda: lake.append_only(feed.quarantine).append(rejected_df, load),
    )
    return merged_count
