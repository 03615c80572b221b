"""Ingest landing files into Bronze."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.catalog import QUARANTINED_LINES
from tillhouse.feeds import Feed
from tillhouse.functions.time import SECOND
from tillhouse.operators.fetch import latest_instant
from tillhouse.sources.landing import (
    parse_lines,
    stream_landed_lines,
    undeclared_fields,
)
from tillhouse.storage.append_only import AppendOnlyTable
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.sweep import process_available_batches


def load_landed_files(
    lake: Lakehouse, feed: Feed, *, stamp_arrival: bool = False
) -> int:
    """Append all unprocessed landing files to Bronze and return the number of rows loaded.

    Every non-blank line becomes a row, even if malformed, because Bronze records everything that
    was received. Invalid lines are also copied to quarantine with their raw text and the reason.
    The stream's checkpoint tracks processed files, so retries are idempotent.

    `ingestion_timestamp` is the time of the run or, with `stamp_arrival`, the file's arrival time.
    It breaks ties between record versions, so all micro-batches of a run share the run's
    timestamp, even across a restart.
    """
    bronze = lake.append_only(feed.bronze)
    bronze.create()
    quarantine = lake.append_only(QUARANTINED_LINES)
    timestamp_store = IngestionTimestampStore(lake, feed.bronze.name, bronze)

    def load_batch(lines_df: DataFrame, load_id: str) -> int:
        ingested_at = col("landed_at") if stamp_arrival else lit(timestamp_store.get())
        lines_df = lines_df.withColumn("ingestion_timestamp", ingested_at).drop(
            "landed_at"
        )
        if "extra_fields" in feed.bronze.columns:
            lines_df = lines_df.withColumn(
                "extra_fields", undeclared_fields(col("raw_line"), feed)
            )
        row_count = bronze.append(parse_lines(lines_df, feed), load_id)
        invalid_df = bronze.read_loads([load_id]).filter(col("reason").isNotNull())
        quarantine.append(invalid_df.withColumn("source_name", lit(feed.name)), load_id)
        return row_count

    with timestamp_store:
        return sum(
            process_available_batches(
                lake, feed.bronze.name, stream_landed_lines(lake, feed), load_batch
            )
        )


class IngestionTimestampStore:
    """Persists a run's ingestion timestamp with its checkpoint for reuse until the run succeeds."""

    def __init__(
        self, lake: Lakehouse, stream_name: str, bronze: AppendOnlyTable
    ) -> None:
        state_dir = f"{lake.checkpoint_folder(stream_name)}/sweeps"
        self._files = HadoopFileSystem(lake.spark, state_dir)
        self._bronze = bronze
        run_number = sum(
            name.endswith(".ended") for name in self._files.names(state_dir)
        )
        self._began, self._ended = (
            f"{state_dir}/{run_number:08d}.{ext}" for ext in ("json", "ended")
        )

    def get(self) -> datetime:
        """Return the run's ingestion timestamp, which is set by its first micro-batch."""
        if not self._files.exists(self._began):
            self._files.write_json(
                self._began, _next_load_time(self._bronze).isoformat()
            )
        return datetime.fromisoformat(self._files.read_json(self._began))

    def __enter__(self) -> None:
        pass

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None and self._files.exists(self._began):
            self._files.touch(self._ended)


def _next_load_time(bronze: AppendOnlyTable) -> datetime:
    """Return the current time, kept monotonic despite clock skew because load order breaks ties."""
    now = datetime.now(UTC)
    if bronze.is_empty:
        return now
    # The last load may be the entire registered history. This filter lets the scan skip old files.
    recent_df = bronze.read_last_load().filter(
        col("ingestion_timestamp") > now - SECOND
    )
    latest_timestamp = latest_instant(recent_df, "ingestion_timestamp")
    return now if latest_timestamp is None else max(now, latest_timestamp + SECOND)
