"""Export Gold tables as plain Parquet folders that external tools can read without this library.

    <root>/<table>/                             an unpartitioned table, or
    <root>/<table>/<partition column>=<day>/    one date partition
    <root>/_superseded/<run>/...                folders replaced by a later export

Each exported folder has a hidden marker file that identifies its source data. Only folders with a
missing or stale marker are written, so the next run completes an interrupted export. Nothing is
deleted, and a non-empty folder that was not created by an export raises an error.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.jobs.maintenance import find_pending_corrections
from tillhouse.operators.conform import as_ddl
from tillhouse.operators.merge import corrected
from tillhouse.session import run_concurrently
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.spec import TableSpec
from tillhouse.storage.versioned import VersionedTable

# Exported tables, keyed by public name. None of them contains contact details.
EXPORTED_TABLES = {
    "fact_orders": catalog.FACT_ORDERS,
    "fact_clickstream": catalog.FACT_CLICKSTREAM,
    "fact_marketing_spend": catalog.FACT_MARKETING_SPEND,
    "dim_product_history": catalog.DIM_PRODUCT,
    "dim_customer_scd2": catalog.DIM_CUSTOMER,
    "mv_revenue_by_category_month": catalog.MV_REVENUE_BY_CATEGORY,
    "mv_revenue_by_region_month": catalog.MV_REVENUE_BY_REGION,
    "mv_cart_funnel_daily": catalog.MV_CART_FUNNEL,
}
_INTERNAL_COLUMNS = ("ingestion_timestamp", "refreshed_in")
_MARKER_PREFIX = "_exported_from_"


def export_gold(lake: Lakehouse, root: str) -> dict[str, int]:
    """Sync the export under `root` with Gold and return the number of folders written per table."""
    jobs = (
        partial(_export_table, lake, name, root.rstrip("/")) for name in EXPORTED_TABLES
    )
    return dict(zip(EXPORTED_TABLES, run_concurrently(lake.spark, *jobs), strict=True))


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read all data files of an exported table."""
    return spark.read.schema(
        as_ddl(_get_public_columns(EXPORTED_TABLES[name]))
    ).parquet(f"{root}/{name}")


def _export_table(lake: Lakehouse, name: str, root: str) -> int:
    spec = EXPORTED_TABLES[name]
    fs = HadoopFileSystem(lake.spark, root)
    corrections_table = spec.corrected_by and lake.table(spec.corrected_by)
    table = lake.table(spec)
    sources_by_folder = _get_source_folders(table, name)
    pending_corrections = find_pending_corrections(table, corrections_table)
    expected_markers = {
        folder: _build_marker_name(
            sources, [pending_corrections.get(day) for day in table.partitions(sources)]
        )
        for folder, sources in sources_by_folder.items()
    }
    existing_markers = _read_existing_markers(fs, root, name, spec)
    stale_folders = [
        folder
        for folder, marker in expected_markers.items()
        if existing_markers.get(folder) != marker
    ]

    superseded_dir = f"{root}/_superseded/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    with fs.draft(root) as staging_dir:
        if stale_folders:
            df = table.read_folders(
                [
                    source
                    for folder in stale_folders
                    for source in sources_by_folder[folder]
                ]
            )
            if corrections_table:
                df = corrected(
                    df, corrections_table.read(), corrections_table.spec.keys
                )
            partition_columns = [spec.partition_by] if spec.partition_by else []
            export_df = df.select(*_get_public_columns(spec))
            if partition_columns:
                # Partitioned writes require each task to sort its output by date.
                # Unpartitioned tables are copied file by file.
                export_df = export_df.hint("rebalance", *partition_columns)
            export_df.write.partitionBy(*partition_columns).parquet(
                f"{staging_dir}/{name}"
            )
        for folder in sorted(
            {*stale_folders, *(existing_markers.keys() - expected_markers.keys())}
        ):
            if folder in existing_markers:
                fs.publish(f"{root}/{folder}", f"{superseded_dir}/{folder}")
            if folder in expected_markers:
                fs.touch(f"{staging_dir}/{folder}/{expected_markers[folder]}")
                fs.publish(f"{staging_dir}/{folder}", f"{root}/{folder}")
    fs.make_folder(f"{root}/{name}")
    return len(stale_folders)


def _get_source_folders(table: VersionedTable, name: str) -> dict[str, list[str]]:
    """Map each expected export folder to its source folders in the table."""
    if not table.spec.partition_by:
        return {name: table.folders}
    sources_by_folder = defaultdict(list)
    for folder in table.folders:
        sources_by_folder[f"{name}/{folder.rpartition('/')[2]}"].append(folder)
    return sources_by_folder


def _read_existing_markers(
    fs: HadoopFileSystem, root: str, name: str, spec: TableSpec
) -> dict[str, str | None]:
    """Map each existing export folder of a table to its marker, or to None if it is empty."""
    folders = [name]
    if spec.partition_by:
        folders = [f"{name}/{entry}" for entry in fs.names(f"{root}/{name}")]
    markers = {}
    for folder in folders:
        entries = fs.names(f"{root}/{folder}")
        marker = next(
            (entry for entry in entries if entry.startswith(_MARKER_PREFIX)), None
        )
        if entries and not marker:
            raise FileExistsError(
                f"{root}/{folder} is in the way, and no export made it"
            )
        if marker or fs.exists(f"{root}/{folder}"):
            markers[folder] = marker
    return markers


def _build_marker_name(*source_state: object) -> str:
    return _MARKER_PREFIX + hashlib.sha256(repr(source_state).encode()).hexdigest()[:32]


def _get_public_columns(spec: TableSpec) -> dict[str, str]:
    return {
        name: data_type
        for name, data_type in spec.columns.items()
        if name not in _INTERNAL_COLUMNS
    }
