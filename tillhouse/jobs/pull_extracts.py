"""Incremental extraction of pull-based sources into landing files and then into Bronze.

A pull is the set of rows sharing one `ingestion_timestamp`. It may contain rows that changed long
ago, and may be incomplete when first read. The watermark therefore tracks the latest pull rather
than the latest change, and that pull is re-read to pick up late-arriving rows.
"""

from __future__ import annotations

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from tillhouse.catalog import INGESTION_FIELDS
from tillhouse.feeds import FEEDS
from tillhouse.functions.time import EPOCH, from_micros
from tillhouse.jobs.suppression import apply_suppressions
from tillhouse.operators.conform import as_ddl, conform_to_schema
from tillhouse.operators.fetch import latest_instant
from tillhouse.sources.extract import LOSSLESS_JSON_OPTIONS, ExtractResult
from tillhouse.sources.landing import relative_landing_path
from tillhouse.sources.systems import Source
from tillhouse.sources.watermarks import advance_watermark, read_watermark
from tillhouse.storage.files import HadoopFileSystem, create_file_stream_reader
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.sweep import process_available_batches

(PULL,) = INGESTION_FIELDS


def extract_pulls(
    lake: Lakehouse, source: Source, name: str, run_date: date
) -> ExtractResult:
    """Land the rows missing from Bronze, starting at the watermark, then advance the watermark."""
    feed = FEEDS[name]
    source_table = lake.config.pulls[name].table
    watermark_key = f"{name}.pulls"
    columns = {**feed.fields, **INGESTION_FIELDS}
    # Load files left by an interrupted run first, so their rows are not extracted again.
    load_landed_pulls(lake, name)
    bronze = lake.append_only(feed.bronze)
    if bronze.is_empty:
        watermark = new_watermark = EPOCH
        new_df = apply_suppressions(
            lake, feed, conform_to_schema(source.read(source_table), columns)
        )
    else:
        watermark = read_watermark(lake, watermark_key)
        source_df = conform_to_schema(
            source.read_since(source_table, PULL, watermark), columns
        )
        existing_df = bronze.read().filter(col(PULL) >= watermark).select(*columns)
        new_watermark = latest_instant(existing_df, PULL) or watermark
        new_df = apply_suppressions(lake, feed, source_df).exceptAll(
            apply_suppressions(lake, feed, existing_df)
        )

    observation, folder = Observation(), None
    new_df = new_df.observe(
        observation, count("*").alias("rows"), unix_micros(F.max(PULL)).alias("last")
    )
    fs = HadoopFileSystem(lake.spark, lake.landing_root)
    with fs.draft(lake.landing_root) as staging_path:
        new_df.write.options(**LOSSLESS_JSON_OPTIONS).json(staging_path)
        metrics = observation.get
        if metrics["rows"]:
            folder = f"{_get_landing_folder(lake, name)}/{run_date.isoformat()}/extract-{uuid4().hex}"
            fs.publish(staging_path, folder)
            new_watermark = max(new_watermark, from_micros(metrics["last"]))
    if new_watermark > watermark:
        advance_watermark(lake, watermark_key, new_watermark)
    return ExtractResult(name, watermark, new_watermark, metrics["rows"], folder)


def load_landed_pulls(lake: Lakehouse, name: str) -> int:
    """Append each file landed by `extract_pulls` to Bronze exactly once; return the row count."""
    feed = FEEDS[name]
    folder = _get_landing_folder(lake, name)
    if not HadoopFileSystem(lake.spark, folder).exists(folder):
        return 0
    reader = create_file_stream_reader(
        lake.spark, lake.config.max_bytes_per_batch
    ).options(**LOSSLESS_JSON_OPTIONS)
    landed_df = reader.schema(as_ddl({**feed.fields, **INGESTION_FIELDS})).json(
        folder, mode="FAILFAST"
    )
    bronze = lake.append_only(feed.bronze)

    def append_batch(batch_df: DataFrame, load_id: str) -> int:
        return bronze.append(apply_suppressions(lake, feed, batch_df), load_id)

    with_path_df = landed_df.withColumn("source_file_path", relative_landing_path(lake))
    return sum(
        process_available_batches(
            lake, f"{feed.bronze.name}.pulls", with_path_df, append_batch
        )
    )


def list_loaded_extracts(lake: Lakehouse, name: str, cutoff: datetime) -> list[str]:
    """List the folders landed by `extract_pulls` up to `cutoff` that are fully loaded into Bronze.

    Every extract first loads all earlier ones, so only the latest needs to be verified.
    """
    root = _get_landing_folder(lake, name)
    fs = HadoopFileSystem(lake.spark, lake.landing_root)
    landing_times = {
        f"{root}/{day}/{extract}": landed_at
        for day in fs.names(root)
        for extract, landed_at in fs.modification_times(f"{root}/{day}").items()
    }
    old_folders = sorted(
        (folder for folder in landing_times if landing_times[folder] <= cutoff),
        key=landing_times.get,
    )
    if old_folders and len(old_folders) == len(landing_times):
        is_latest_extract = col("source_file_path").contains(
            old_folders[-1].rpartition("/")[2]
        )
        bronze_count = lake.read(FEEDS[name].bronze).filter(is_latest_extract).count()
        if bronze_count < lake.spark.read.text(old_folders[-1]).count():
            old_folders.pop()
    return old_folders


def _get_landing_folder(lake: Lakehouse, name: str) -> str:
    return f"{lake.landing_root}/{lake.config.pulls[name].folder}"
