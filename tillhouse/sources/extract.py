"""Incremental extracts: read changed rows, land them as JSON Lines, then advance the watermark.

The source is read once. The row count and new watermark are observed during the write, so the
watermark cannot advance past a row that was not landed. It is committed last, so a run that
fails at any point can safely be retried.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, unix_micros, xxhash64

from tillhouse.feeds import FEEDS
from tillhouse.functions.time import from_micros
from tillhouse.operators.conform import conform_to_schema, create_empty_df
from tillhouse.session import run_concurrently
from tillhouse.sources.systems import Source
from tillhouse.sources.watermarks import advance_watermark, read_watermark
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.lakehouse import Lakehouse

# Spark's defaults would drop null fields and truncate timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class ExtractResult:
    """Result of one extract. `folder` holds the landed files, or is None if no rows were new."""

    source_name: str
    previous_watermark: datetime
    last_watermark: datetime
    rows_extracted: int
    folder: str | None


def extract_changes(
    lake: Lakehouse, source: Source, name: str, run_date: date
) -> ExtractResult:
    """Extract rows that changed strictly after the source's watermark into the landing zone."""
    extract_config = lake.config.extracts[name]
    watermark = read_watermark(lake, name)
    source_df = source.read_since(
        extract_config.table, extract_config.watermark_column, watermark
    )
    return _write_to_landing(
        lake,
        name,
        source_df.filter(col(extract_config.watermark_column) > watermark),
        watermark,
        run_date,
    )


def extract_with_lookback(
    lake: Lakehouse, source: Source, name: str, run_date: date, existing_df: DataFrame
) -> ExtractResult:
    """Extract with a lookback window before the watermark to capture late-committing transactions.

    Row versions whose key and timestamp are already in `existing_df` are skipped.
    """
    extract_config = lake.config.extracts[name]
    watermark = read_watermark(lake, name)
    since = watermark - timedelta(minutes=extract_config.lookback_minutes)
    join_keys = [FEEDS[name].key, extract_config.watermark_column]
    recent_keys_df = existing_df.filter(
        col(extract_config.watermark_column) >= since
    ).select(*join_keys)
    source_df = source.read_since(
        extract_config.table, extract_config.watermark_column, since
    )
    new_df = conform_to_schema(source_df, FEEDS[name].fields).join(
        recent_keys_df.distinct(), join_keys, "left_anti"
    )
    return _write_to_landing(lake, name, new_df, watermark, run_date)


def extract_all(lake: Lakehouse, source: Source, run_date: date) -> list[ExtractResult]:
    """Run all configured extracts concurrently. A failure in one does not block the others."""
    jobs = (
        partial(extract_changes, lake, source, name, run_date)
        for name in lake.config.extracts
    )
    return run_concurrently(lake.spark, *jobs)


def read_extract(lake: Lakehouse, result: ExtractResult) -> DataFrame:
    """Read the rows that an extract wrote to the landing zone."""
    empty_df = create_empty_df(lake.spark, FEEDS[result.source_name].fields)
    if result.folder is None:
        return empty_df
    return lake.spark.read.schema(empty_df.schema).json(result.folder, mode="FAILFAST")


def _write_to_landing(
    lake: Lakehouse, name: str, df: DataFrame, watermark: datetime, run_date: date
) -> ExtractResult:
    fields = FEEDS[name].fields
    observation = Observation()
    df = conform_to_schema(df, fields).observe(
        observation,
        count("*").alias("rows"),
        F.max(unix_micros(lake.config.extracts[name].watermark_column)).alias("newest"),
        F.hex(bit_xor(xxhash64(*fields))).alias("checksum"),
    )

    fs = HadoopFileSystem(lake.spark, lake.landing_root)
    with fs.draft(lake.landing_root) as staging_dir:
        df.write.options(**LOSSLESS_JSON_OPTIONS).json(staging_dir)
        metrics = observation.get
        if metrics["rows"] == 0:
            return ExtractResult(name, watermark, watermark, 0, None)
        # A content-based directory name makes retries idempotent: the same rows land only once.
        dir_name = "extract-{newest}-{rows}-{checksum}".format(**metrics)
        output_dir = f"{lake.landing_folder(name)}/{run_date.isoformat()}/{dir_name}"
        if not fs.exists(output_dir):
            fs.publish(staging_dir, output_dir)

    new_watermark = max(watermark, from_micros(metrics["newest"]))
    advance_watermark(lake, name, new_watermark)
    return ExtractResult(name, watermark, new_watermark, metrics["rows"], output_dir)
