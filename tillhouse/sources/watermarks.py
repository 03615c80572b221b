"""The control table that tracks the extraction watermark of each source."""

from __future__ import annotations

from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tillhouse.catalog import WATERMARKS
from tillhouse.functions.time import EPOCH
from tillhouse.operators.conform import create_literal_df
from tillhouse.operators.merge import merge_upsert
from tillhouse.storage.lakehouse import Lakehouse

# Extracts of different sources run concurrently but share a single control table.
_WRITE_LOCK = Lock()


def initialize_watermarks(lake: Lakehouse, watermarks_df: DataFrame) -> None:
    """Start the control table from existing marks, unless it is already in use."""
    table = lake.table(WATERMARKS)
    if table.is_empty:
        table.replace(watermarks_df)


def read_all_watermarks(lake: Lakehouse) -> DataFrame:
    """Return every `source_name` with its `last_watermark` as a timestamp."""
    watermark_utc = concat("last_watermark", lit("Z")).cast("timestamp")
    return lake.read(WATERMARKS).select(
        "source_name", watermark_utc.alias("last_watermark")
    )


def read_watermark(lake: Lakehouse, source_name: str) -> datetime:
    """Return a source's stored watermark, or the epoch if it has never been extracted."""
    row = lake.read(WATERMARKS).filter(col("source_name") == source_name).first()
    return (
        datetime.fromisoformat(row["last_watermark"]).replace(tzinfo=UTC)
        if row
        else EPOCH
    )


def advance_watermark(lake: Lakehouse, source_name: str, watermark: datetime) -> None:
    """Upsert a source's watermark. The stored watermark never decreases."""
    # In this format, lexicographic order matches chronological order.
    watermark_str = watermark.astimezone(UTC).replace(tzinfo=None).isoformat(sep=" ")
    update_df = create_literal_df(
        lake.spark,
        [(source_name, watermark_str, datetime.now(UTC))],
        WATERMARKS.columns,
    )
    with _WRITE_LOCK:
        table = lake.table(WATERMARKS)
        table.replace(
            merge_upsert(table.read(), update_df, WATERMARKS.keys, ["last_watermark"])
        )
