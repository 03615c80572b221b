"""Weekly table maintenance: compaction and retention."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql.functions import bit_xor, unix_date, xxhash64

from tillhouse.catalog import TABLES
from tillhouse.functions.time import from_epoch_day
from tillhouse.jobs.handover import get_change_table
from tillhouse.jobs.pull_extracts import list_loaded_extracts
from tillhouse.operators.merge import corrected, find_rows_to_correct
from tillhouse.session import run_concurrently
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.versioned import VersionedTable


def compact_tables(lake: Lakehouse) -> dict[str, int]:
    """Compact and cluster every configured table; return the rewritten row count per table."""
    config = lake.config

    def compact_table(name: str) -> int:
        spec = TABLES[name]
        corrections = spec.corrected_by and lake.table(spec.corrected_by)
        cluster_by = config.cluster_by[name]
        return compact(
            lake.table(spec), cluster_by, config.target_file_bytes, corrections
        )

    jobs = (partial(compact_table, name) for name in config.cluster_by)
    return dict(
        zip(config.cluster_by, run_concurrently(lake.spark, *jobs), strict=True)
    )


def compact(
    table: VersionedTable,
    cluster_by: Sequence[str],
    target_file_bytes: int,
    corrections: VersionedTable | None = None,
) -> int:
    """Rewrite the partitions written since the last compaction into fewer, clustered files.

    Files hold sorted, disjoint ranges of `cluster_by`, so point lookups can skip files using
    Parquet statistics. The table's key comes last in the sort order, which lets a skewed value
    span several files instead of overloading one task.

    Deferred updates and `corrections` are applied during the rewrite. Readers see the same rows
    before and after, so downstream tables stay valid.
    """
    days = table.partitions(
        set(table.folders).difference(table.notes.get("compacted", []))
    )
    days |= find_pending_corrections(table, corrections).keys()
    rows_written = 0
    if days:
        # Many small partitions benefit from parallelism even if together they would not fill a file.
        min_tasks = min(len(days), table.spark.sparkContext.defaultParallelism)
        num_tasks = max(math.ceil(table.size(days) / target_file_bytes), min_tasks)

        spec = table.spec
        df = table.read(days)
        old_folders = table.folders_for(days)
        if corrections:
            df = corrected(df, corrections.read(), corrections.spec.keys)
        sort_columns = list(dict.fromkeys([*cluster_by, *(spec.keys or spec.columns)]))
        range_columns = (
            [spec.partition_column, *sort_columns]
            if spec.partition_by
            else sort_columns
        )
        rows_written, new_folders = table.store(
            df,
            lambda output_df: output_df.repartitionByRange(num_tasks, *range_columns),
            sort_columns,
        )
        compacted_folders = sorted(
            {*table.folders, *new_folders}.difference(old_folders)
        )
        table.commit(old_folders, new_folders, notes={"compacted": compacted_folders})
    if corrections:
        corrections.commit(corrections.folders)
    return rows_written


def find_pending_corrections(
    table: VersionedTable, corrections: VersionedTable | None
) -> dict[date | None, int]:
    """Map each partition that `corrections` would modify to a checksum of its corrections."""
    if corrections is None or corrections.is_empty:
        return {}
    affected_df = find_rows_to_correct(
        table.read(), corrections.read(), corrections.spec.keys
    )
    checksum = bit_xor(xxhash64(*table.spec.keys, "correction"))
    day_checksums = (
        affected_df.groupBy(unix_date(table.spec.partition_value()))
        .agg(checksum)
        .collect()
    )
    return {
        None if day is None else from_epoch_day(day): value
        for day, value in day_checksums
    }


def find_expired_folders(lake: Lakehouse, now: datetime | None = None) -> list[str]:
    """Return the folders that are no longer needed and are past the configured retention period.

    These hold superseded data, published change sets, and pulls already loaded into Bronze. No
    job deletes them; pass the list to your deployment's storage cleanup process.
    """
    cutoff = (now or datetime.now(UTC)) - lake.config.retention
    expired = [
        path
        for name in lake.config.pulls
        for path in list_loaded_extracts(lake, name, cutoff)
    ]
    for spec in TABLES.values():
        if spec.append_only:
            expired += lake.append_only(spec).unused_since(cutoff)
        else:
            table = lake.table(spec)
            expired += [
                *table.unused_since(cutoff),
                *get_change_table(table).appended_until(cutoff),
            ]
    return sorted(expired)
