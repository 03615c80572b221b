"""Change data capture (CDC) between the job that writes a table and its downstream jobs.

The writer appends its removed and added rows to an append-only change table as a single load, and
records the load ID as a version marker in its table's `marks` metadata. A consumer stores the last
marker it processed and reads the subsequent loads. If it cannot, it falls back to a full rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit, when

from tillhouse.operators.merge import diff_row_counts
from tillhouse.storage.append_only import AppendOnlyTable
from tillhouse.storage.spec import TableSpec
from tillhouse.storage.versioned import CommitMetadata, VersionedTable


@dataclass(frozen=True)
class ChangeSet:
    """Rows removed from and added to `table` in the given `loads` of its change table.

    A row added and then removed within these loads appears on both sides; use `balance` for the
    net change.
    """

    table: VersionedTable
    loads: Sequence[str]

    @property
    def is_empty(self) -> bool:
        return not self.loads

    @property
    def removed(self) -> DataFrame:
        return self._side("removed")

    @property
    def added(self) -> DataFrame:
        return self._side("added")

    def balance(self, *columns: str) -> DataFrame:
        """Return the values of `columns` whose row count changed, with the delta in `surplus`."""
        return diff_row_counts(
            self.removed.select(*columns), self.added.select(*columns)
        )

    def notes(self) -> dict[str, Any]:
        """Return the metadata that the writer commits with its table to publish these loads."""
        if self.is_empty:
            return {}
        markers = _get_version_markers(self.table)
        available_loads = get_change_table(self.table).loads()
        last_missing_index = max(
            (i for i, marker in enumerate(markers) if marker not in available_loads),
            default=0,
        )
        return {"marks": [*markers[last_missing_index:], *self.loads]}

    def _side(self, side: str) -> DataFrame:
        changes_df = get_change_table(self.table).read_loads(self.loads)
        return changes_df.filter(col("side") == side).drop("side")


def get_change_table(table: VersionedTable) -> AppendOnlyTable:
    """Return the change table for `table`. Its `side` column is `removed` or `added`."""
    columns = {**table.spec.columns, "side": "string"}
    spec = TableSpec(f"{table.spec.name}.changes", columns, append_only=True)
    return AppendOnlyTable(table.spark, f"{table.root}/changes", spec)


def stage_changes(table: VersionedTable, changes_df: DataFrame) -> ChangeSet:
    """Stage rows with a `side` column as a load, visible once the writer commits its `notes`."""
    load_id = uuid4().hex
    return ChangeSet(
        table, [load_id] if get_change_table(table).append(changes_df, load_id) else []
    )


def append_and_publish_changes(
    table: VersionedTable, df: DataFrame, metadata: CommitMetadata
) -> None:
    """Append rows to a table and publish them as changes for downstream consumers."""
    if table.is_empty:
        table.append(df, notes=metadata)
    else:
        changes = stage_changes(table, df.withColumn("side", lit("added")))
        table.append(changes.added, notes={**changes.notes(), **metadata})


def replace_and_publish_changes(
    table: VersionedTable, folders: Sequence[str], metadata: CommitMetadata
) -> None:
    """Replace the table's contents with the staged `folders` and publish the row-level diff."""
    change_metadata = {"marks": [uuid4().hex]}
    if not table.is_empty:
        count_delta = col("surplus")
        side = when(count_delta > 0, "added").otherwise("removed")
        repeated_sides = array_repeat(side, F.abs(count_delta).cast("int"))
        diff_df = diff_row_counts(table.read(), table.read_folders(folders))
        change_metadata = stage_changes(
            table, diff_df.withColumn("side", explode(repeated_sides))
        ).notes()
    table.commit(table.folders, folders, notes={**change_metadata, **metadata})


def build_lineage_metadata(input_tables: Sequence[VersionedTable]) -> dict[str, Any]:
    """Build commit metadata that records the current version of each input table."""
    return {
        "inputs": {
            table.spec.name: _get_version_markers(table)[-1] for table in input_tables
        }
    }


def is_up_to_date(
    derived_table: VersionedTable, input_tables: Sequence[VersionedTable]
) -> bool:
    """Return whether `derived_table` was built from the current versions of its inputs."""
    return (
        derived_table.notes.get("inputs")
        == build_lineage_metadata(input_tables)["inputs"]
    )


def get_pending_changes(
    derived_table: VersionedTable, input_tables: Sequence[VersionedTable]
) -> list[ChangeSet] | None:
    """Return the changes each input has published since `derived_table` was last updated.

    Returns None if a full rebuild is required: the table was never built, an input was replaced,
    or the changes it needs have already been purged.
    """
    change_sets = []
    for table in input_tables:
        last_processed = derived_table.notes.get("inputs", {}).get(table.spec.name)
        markers = _get_version_markers(table)
        if last_processed not in markers:
            return None
        pending_loads = markers[markers.index(last_processed) + 1 :]
        if not get_change_table(table).loads().issuperset(pending_loads):
            return None
        change_sets.append(ChangeSet(table, pending_loads))
    return change_sets


def read_unprocessed_rows(
    derived_table: VersionedTable, source_table: VersionedTable
) -> DataFrame:
    """Read the rows of an insert-only source that `derived_table` may not have processed yet."""
    changes = get_pending_changes(derived_table, [source_table])
    return source_table.read() if changes is None else changes[0].added


def _get_version_markers(table: VersionedTable) -> list[str]:
    return table.notes.get("marks", ["unwritten"])
