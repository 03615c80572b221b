"""Jobs that maintain the Type 2 slowly changing dimensions (SCD2).

The product dimension tracks its progress in commit metadata: `taken_over` is the cutoff date of
history inherited from elsewhere, and `snapshots` lists the snapshot dates applied since.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillhouse.catalog import DIM_CUSTOMER, DIM_LISTED_PRODUCT, DIM_PRODUCT
from tillhouse.jobs.handover import replace_and_publish_changes
from tillhouse.operators import scd2
from tillhouse.operators.fetch import collect_distinct_days
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.dimensions import (
    PRODUCT,
    SNAPSHOT,
    customer_history,
    listed_product_history,
    deduplicate_product_snapshots,
)
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.versioned import VersionedTable

log = logging.getLogger(__name__)


class VersionOverlapError(ValueError):
    """Raised when a write would let a fact row join to two versions of the same product."""


def update_product_dimension(lake: Lakehouse, snapshots: DataFrame) -> list[date]:
    """Apply unprocessed snapshots from the archive to the dimension and return their dates.

    Snapshots newer than all applied ones extend the open versions in a single pass. An
    out-of-order snapshot cannot be applied from the dimension alone, which does not record when a
    product was next seen. Only the products that conflict with it are rebuilt from the archive.

    Inherited history is preserved, and snapshots up to its cutoff date are ignored. If defects in
    that history would cause new overlaps, nothing is committed and `VersionOverlapError` is raised
    to signal that the dimension needs repair.
    """
    table = lake.table(DIM_PRODUCT)
    existing_df = table.read()
    cutoff_date, applied_dates = _get_snapshot_progress(
        table, existing_df if table.folders else None
    )
    if cutoff_date:
        snapshots = snapshots.filter(col(SNAPSHOT) > cutoff_date)
    pending_dates = collect_distinct_days(snapshots, col(SNAPSHOT)) - applied_dates
    if not pending_dates:
        return []

    scd2_args = PRODUCT, SNAPSHOT, lake.config.tracked_attributes["dim_product"]
    incoming_df = deduplicate_product_snapshots(
        snapshots.filter(col(SNAPSHOT).isin(*pending_dates))
    )
    if min(pending_dates) > max(applied_dates, default=date.min):
        versions_df = scd2.extend_history(existing_df, incoming_df, *scd2_args)
    else:
        affected_keys_df = scd2.find_conflicting_keys(
            existing_df, incoming_df, *scd2_args
        )
        archive_df = deduplicate_product_snapshots(
            lookup_join(snapshots, affected_keys_df, [PRODUCT], "left_semi")
        )
        inherited_df = scd2.history_as_of(
            lookup_join(existing_df, affected_keys_df, [PRODUCT], "left_semi"),
            cutoff_date,
        )
        unaffected_df = lookup_join(
            existing_df, affected_keys_df, [PRODUCT], "left_anti"
        )
        versions_df = unaffected_df.unionByName(
            scd2.extend_history(inherited_df, archive_df, *scd2_args)
        )

    _, folders = table.store(versions_df)
    if cutoff_date and (
        overlap_count := scd2.count_new_overlaps(
            existing_df, table.read_folders(folders), PRODUCT
        )
    ):
        raise VersionOverlapError(
            f"{overlap_count} products would gain overlaps; repair the dimension first"
        )
    replace_and_publish_changes(
        table,
        folders,
        _build_progress_metadata(cutoff_date, applied_dates | pending_dates),
    )
    return sorted(pending_dates)


def apply_latest_snapshot(
    lake: Lakehouse, snapshots: DataFrame, inherited_df: DataFrame | None = None
) -> int:
    """Apply only the latest snapshot, as of its date, and return the number of versions inserted.

    `snapshots` may also be Silver products. `inherited_df` seeds the dimension if the table is
    empty. Existing rows are neither assumed valid nor repaired, but a snapshot older than the
    dimension's last processed date is rejected.
    """
    table = lake.table(DIM_PRODUCT)
    existing_df = _read_or_inherit(inherited_df, table)
    run_date = snapshots.agg(F.max(SNAPSHOT)).first()[0]
    cutoff_date, applied_dates = _get_snapshot_progress(table, None)
    if run_date and run_date < (
        last_processed_date := max([cutoff_date or date.min, *applied_dates])
    ):
        raise VersionOverlapError(
            f"The dimension reaches {last_processed_date}, past the snapshot of {run_date}"
        )

    latest_df = deduplicate_product_snapshots(
        snapshots.filter(col(SNAPSHOT) == lit(run_date))
    )
    tracked_columns = lake.config.tracked_attributes["dim_product"]
    versions_df = scd2.apply_snapshot(
        existing_df, latest_df, PRODUCT, SNAPSHOT, tracked_columns
    )
    observation = Observation()
    _, folders = table.store(
        versions_df.observe(observation, count_if("is_inserted").alias("inserted"))
    )
    replace_and_publish_changes(
        table, folders, _build_progress_metadata(run_date, set()) if run_date else {}
    )
    inserted_count = observation.get["inserted"]
    log.info("The snapshot of %s opened %d product versions", run_date, inserted_count)
    return inserted_count


def repair_product_dimension(
    lake: Lakehouse, inherited_df: DataFrame | None = None
) -> int:
    """Fix overlaps, gaps and incorrect flags in the dimension and return the new row count.

    `inherited_df` seeds the dimension if the table is empty. Later runs resume from its last change.
    """
    table = lake.table(DIM_PRODUCT)
    existing_df = _read_or_inherit(inherited_df, table)
    tracked_columns = lake.config.tracked_attributes["dim_product"]
    row_count, folders = table.store(
        scd2.repair_history(existing_df, PRODUCT, tracked_columns)
    )
    replace_and_publish_changes(
        table,
        folders,
        _build_progress_metadata(
            *_get_snapshot_progress(table, table.read_folders(folders))
        ),
    )
    return row_count


def rebuild_listed_products(lake: Lakehouse, snapshots: DataFrame) -> int:
    """Rebuild the product dimension in which delisting closes a version; return the row count."""
    return lake.table(DIM_LISTED_PRODUCT).replace(
        listed_product_history(snapshots, lake.config)
    )


def rebuild_customer_dimension(lake: Lakehouse, feed: DataFrame) -> int:
    """Rebuild the customer dimension from all received versions and return the row count.

    Using the full feed ensures that late-arriving rows are ordered by their own `updated_at`.
    """
    return lake.table(DIM_CUSTOMER).replace(customer_history(feed, lake.config))


def _read_or_inherit(
    inherited_df: DataFrame | None, table: VersionedTable
) -> DataFrame:
    return inherited_df if inherited_df is not None and table.is_empty else table.read()


def _get_snapshot_progress(
    table: VersionedTable, versions_df: DataFrame | None
) -> tuple[date | None, set[date]]:
    """Return the inherited history's cutoff date and the applied snapshot dates.

    Without progress metadata, `versions_df` is treated as inherited up to its latest start date.
    """
    if "snapshots" in table.notes:
        cutoff_iso = table.notes.get("taken_over")
        applied_dates = set(map(date.fromisoformat, table.notes["snapshots"]))
        return cutoff_iso and date.fromisoformat(cutoff_iso), applied_dates
    return (
        None if versions_df is None else versions_df.agg(F.max(scd2.START)).first()[0]
    ), set()


def _build_progress_metadata(
    cutoff_date: date | None, applied_dates: set[date]
) -> dict[str, object]:
    snapshots = sorted(map(date.isoformat, applied_dates))
    return {
        "taken_over": cutoff_date and cutoff_date.isoformat(),
        "snapshots": snapshots,
    }
