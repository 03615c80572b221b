"""Upsert batches into versioned tables in three steps.

1. Find the folders that contain the batch's keys, from caller-supplied dates or a key column scan.
2. Join the batch to those folders, and stage the changed rows as a change set.
3. Rewrite the folders with updated or deleted rows (copy-on-write). Inserts go into new files.

A table with `defers_updates` has no date partitions to limit step 3 to, so it uses merge-on-read:
only its small folder of recent rows is rewritten, and compaction later merges that into the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set

from tillhouse.jobs.handover import ChangeSet, stage_changes
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.merge import (
    BatchKeyFilter,
    merge_upsert,
    require_unique_keys,
    get_upsert_changes,
)
from tillhouse.session import cached
from tillhouse.storage.spec import Days
from tillhouse.storage.versioned import CommitMetadata, VersionedTable


def upsert(
    table: VersionedTable,
    batch_df: DataFrame,
    precedence: Sequence[str] = (),
    *,
    ignoring: Sequence[str] = (),
    deleting: str | None = None,
    check_keys: bool = True,
    stored_under: Days | None = None,
    notes: CommitMetadata = None,
) -> int:
    """Merge `batch_df` into `table` by key in a single commit, and return the batch's row count.

    See `get_upsert_changes` for `precedence`, `ignoring` and the boolean column named by
    `deleting`. A batch with duplicate keys is rejected; pass `check_keys=False` to skip that check
    if it is already deduplicated. If all date partitions holding the batch's keys are known, pass
    them as `stored_under` to skip the key scan. A batch that changes nothing writes no data.
    """
    spec = table.spec
    if deleting and spec.defers_updates:
        raise ValueError(
            f"{spec.name} defers its updates, so rows cannot be deleted from it"
        )
    batch_df = conform_to_schema(
        batch_df, {**spec.columns, deleting: "boolean"} if deleting else spec.columns
    )
    if table.is_empty and not check_keys:
        return table.replace(
            batch_df.filter(~col(deleting)) if deleting else batch_df, notes=notes
        )

    changes = ChangeSet(table, [])
    observation = Observation()
    with cached(batch_df):
        # This materializes the cache, so the joins below are planned using the batch's actual size.
        key_filter = BatchKeyFilter(batch_df, spec.keys)
        if key_filter.size:
            if check_keys:
                require_unique_keys(batch_df, spec.keys)
            candidates_df = key_filter.likely(
                _read_candidate_rows(table, key_filter, stored_under)
            )
            change_pairs_df = get_upsert_changes(
                candidates_df, batch_df, spec.keys, precedence, ignoring, deleting
            )
            if not spec.defers_updates:
                source_folder = table.folder_at(col("old.place"))
                change_pairs_df = change_pairs_df.observe(
                    observation, collect_set(source_folder).alias("origins")
                )
            changes = stage_changes(table, _to_change_rows(change_pairs_df))

    if changes.is_empty:
        table.commit(notes=notes)
    elif spec.defers_updates:
        _rewrite_recent_folders(changes, notes)
    else:
        _rewrite_affected_folders(changes, sorted(observation.get["origins"]), notes)
    return key_filter.size


def _read_candidate_rows(
    table: VersionedTable, key_filter: BatchKeyFilter, days: Days | None
) -> DataFrame:
    """Read the folders that may contain the batch's keys. A key can be in any date partition."""
    if table.spec.defers_updates:
        return table.read()
    if days is not None:
        return table.read_folders(table.folders_for(days), located=True)
    existing_df = table.read_folders(table.folders, located=True)
    if len(table.folders) <= 1:
        return existing_df
    locations_df = (
        key_filter.matching(existing_df.select(*table.spec.keys, "place"))
        .select("place")
        .distinct()
    )
    # Safe to collect: one row per folder, regardless of table size.
    folders = [
        name for (name,) in locations_df.select(table.folder_at(col("place"))).collect()
    ]
    return table.read_folders(sorted(folders), located=True)


def _to_change_rows(change_pairs_df: DataFrame) -> DataFrame:
    return (
        change_pairs_df.select(
            col("old").dropFields("place").alias("removed"), col("new").alias("added")
        )
        .unpivot([], ["removed", "added"], "side", "row")
        .filter(col("row").isNotNull())
        .select("side", "row.*")
    )


def _rewrite_affected_folders(
    changes: ChangeSet, affected_folders: Sequence[str], notes: CommitMetadata
) -> None:
    table = changes.table
    keys = list(changes.table.spec.keys)
    unchanged_df = table.read_folders(affected_folders).join(
        changes.removed.select(*keys), keys, "left_anti"
    )
    _, new_folders = table.store(unchanged_df.unionByName(changes.added))
    table.commit(
        affected_folders, new_folders, notes={**changes.notes(), **(notes or {})}
    )


def _rewrite_recent_folders(changes: ChangeSet, notes: CommitMetadata) -> None:
    table = changes.table
    old_folders = changes.table.recent_folders
    _, new_folders = table.store(
        merge_upsert(table.read_folders(old_folders), changes.added, table.spec.keys)
    )
    table.commit(
        old_folders,
        new_folders,
        notes={**changes.notes(), "recent": new_folders, **(notes or {})},
    )
