"""Jobs that propagate order deletes from the source and erase contact details on request."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, now, when

from tillhouse.catalog import DELETED_ORDERS, ERASED_IDENTIFIERS, HANDLED_ERASURES
from tillhouse.feeds import CUSTOMERS, ORDERS
from tillhouse.jobs.handover import stage_changes
from tillhouse.jobs.suppression import (
    hash_identifiers,
    flag_erased_rows,
    nullify_contact_details,
)
from tillhouse.jobs.upsert import upsert
from tillhouse.operators.joins import lookup_join
from tillhouse.session import run_concurrently
from tillhouse.storage.append_only import AppendOnlyTable
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import workspace
from tillhouse.storage.versioned import VersionedTable
from tillhouse.streaming.silver import merge_new_rows


def delete_missing_orders(
    lake: Lakehouse, source_df: DataFrame, max_deleted_share: float = 1.0
) -> int:
    """Delete the Silver orders that are missing from `source_df`, and return their count.

    Only ids are compared, and Bronze is not modified. Tombstones are written first so that later
    loads cannot restore the orders. The fact table and views drop them on their next update. If
    more than `max_deleted_share` of the orders are missing, the source is assumed to be faulty:
    `ValueError` is raised and nothing is deleted.
    """
    silver = lake.table(ORDERS.target)
    missing_df = silver.read().join(
        source_df.select(ORDERS.key), ORDERS.key, "left_anti"
    )
    with workspace(lake.spark) as materialize:
        tombstones_df = materialize(
            missing_df.withColumns({"deleted_at": now(), "is_gone": lit(True)})
        )
        missing_count = tombstones_df.count()
        total_count = silver.read().count()
        if missing_count > max_deleted_share * total_count:
            raise ValueError(
                f"The source lacks {missing_count} of {total_count} orders; see max_deleted_share"
            )
        upsert(
            lake.table(DELETED_ORDERS),
            tombstones_df,
            ignoring=["deleted_at"],
            check_keys=False,
        )
        return upsert(silver, tombstones_df, deleting="is_gone", check_keys=False)


def erase_contact_details(lake: Lakehouse, requests_df: DataFrame) -> int:
    """Process the pending erasure requests, and return their count.

    Email and phone are set to null in Bronze, quarantine and Silver. This applies to every row of
    a requested customer, and to rows without an id that match any of that customer's current or
    past contact details. No other value changes. Hashes of the ids and contact details are stored
    so that later loads are erased as well.

    Requests are marked as handled last, so the next run completes an interrupted one. Files with
    the old values are listed by `find_expired_folders` once the retention period has passed.
    """
    handled_table = lake.append_only(HANDLED_ERASURES)
    with workspace(lake.spark) as materialize:
        pending_df = materialize(
            requests_df.join(handled_table.read(), "request_id", "left_anti")
        )
        if pending_df.isEmpty():
            return 0
        # Contact details also affect version ranking, so merge into Silver before erasing them.
        merge_new_rows(lake, CUSTOMERS)
        identifiers = _record_erased_identifiers(
            lake, pending_df.select(CUSTOMERS.key).distinct()
        )
        run_concurrently(
            lake.spark,
            partial(_erase_in_loads, lake.append_only(CUSTOMERS.bronze), identifiers),
            partial(
                _erase_in_loads, lake.append_only(CUSTOMERS.quarantine), identifiers
            ),
            partial(_erase_in_silver, lake.table(CUSTOMERS.target), identifiers),
        )
        return handled_table.append(pending_df.withColumn("handled_at", now()))


def _record_erased_identifiers(
    lake: Lakehouse, customer_ids_df: DataFrame
) -> DataFrame:
    """Store hashes of the customers' ids and past contact details; return all stored hashes."""
    versions_df = lookup_join(
        lake.read(CUSTOMERS.bronze), customer_ids_df, [CUSTOMERS.key], "left_semi"
    )
    combined_df = versions_df.unionByName(customer_ids_df, allowMissingColumns=True)
    digests_df = combined_df.select(explode(array(*hash_identifiers())).alias("digest"))
    table = lake.table(ERASED_IDENTIFIERS)
    table.append(digests_df.dropna().subtract(table.read()))
    return table.read()


def _erase_in_loads(table: AppendOnlyTable, identifiers: DataFrame) -> None:
    """Rewrite the loads that contain rows to erase, recording the erasure time in `erased_at`."""
    flagged_df = flag_erased_rows(
        table.read_loads(table.loads(), named=True), identifiers
    )
    pending_loads_df = (
        flagged_df.filter("erased AND erased_at IS NULL").select("load").distinct()
    )
    if load_ids := [load_id for (load_id,) in pending_loads_df.collect()]:
        affected_df = table.read_loads(load_ids, named=True)
        redacted_df = nullify_contact_details(
            flag_erased_rows(affected_df, identifiers)
        )
        erased_at = coalesce("erased_at", when(col("erased"), now()))
        table.rewrite(redacted_df.withColumn("erased_at", erased_at))


def _erase_in_silver(table: VersionedTable, identifiers: DataFrame) -> None:
    """Rewrite the whole table, so that row versions superseded by deferred updates are purged too."""
    redacted_df = nullify_contact_details(flag_erased_rows(table.read(), identifiers))
    _, new_folders = table.store(redacted_df)
    # The change set tells consumers which rows changed without exposing the erased values.
    both_sides = explode(lit(["removed", "added"]))
    changes = stage_changes(
        table, redacted_df.filter("erased").withColumn("side", both_sides)
    )
    table.commit(table.folders, new_folders, notes=changes.notes())
