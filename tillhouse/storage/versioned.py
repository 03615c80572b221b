"""Versioned tables that support overwrites, such as the Silver and Gold tables.

Spark cannot overwrite Parquet data atomically or while reading it. Every write therefore goes to
a new directory, and a small manifest file then lists the directories that make up the table:

    data/write=<id>/<partition column>=<day>/    data files written by Spark
    versions/<number>.json                       see `TableManifest`; the highest is current
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit

from tillhouse.functions.time import EPOCH
from tillhouse.operators.conform import as_ddl, create_empty_df
from tillhouse.operators.merge import merge_upsert
from tillhouse.storage.spec import Days, TableSpec, period_start
from tillhouse.storage.table import RepartitionFn, Table

CommitMetadata = Mapping[str, Any] | None

_DATA_DIR = "data"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed to the table after this one opened it. Retry the job."""


@dataclass(frozen=True)
class TableManifest:
    """The data directories of one table version, relative to the table root.

    Jobs record their progress in `notes`, so that it is committed atomically with the data.
    """

    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    committed_at: str = EPOCH.isoformat()


class VersionedTable(Table):
    """A snapshot of a table at the time it was opened, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        super().__init__(spark, root, spec)
        file_stems = (
            name.removesuffix(".json") for name in self.files.names(f"{root}/versions")
        )
        self.version = max(
            (int(stem) for stem in file_stems if stem.isdigit()), default=0
        )
        manifest = self._pointer(self.version)
        self.folders = manifest.folders
        self.notes = manifest.notes

    @property
    def is_empty(self) -> bool:
        return not self.folders

    @property
    def recent_folders(self) -> list[str]:
        """The delta directories holding rows changed since a `defers_updates` table's rewrite."""
        return [
            folder for folder in self.notes.get("recent", []) if folder in self.folders
        ]

    def partitions(self, folders: Iterable[str] | None = None) -> set[date | None]:
        """Return the partition start dates of the whole table, or of the given `folders`."""
        return {
            self._partition_of(f)
            for f in (self.folders if folders is None else folders)
        }

    def folders_for(self, days: Days | None) -> list[str]:
        """Return the directories of the partitions containing `days`, or all of them if None."""
        if days is None:
            return self.folders
        target_partitions = {period_start(day, self.spec.grain) for day in days}
        return [
            folder
            for folder in self.folders
            if self._partition_of(folder) in target_partitions
        ]

    def size(self, days: Days | None = None) -> int:
        """Return the on-disk size in bytes of the data that `read` would scan."""
        return sum(
            self.files.size(f"{self.root}/{folder}")
            for folder in self.folders_for(days)
        )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table, or only the partitions containing `days`, pruning before file listing."""
        folders = self.folders_for(days)
        delta_dirs = [folder for folder in self.recent_folders if folder in folders]
        base_df = self.read_folders(
            [folder for folder in folders if folder not in delta_dirs]
        )
        return (
            merge_upsert(base_df, self.read_folders(delta_dirs), self.spec.keys)
            if delta_dirs
            else base_df
        )

    def read_folders(
        self, folders: Sequence[str], *, located: bool = False
    ) -> DataFrame:
        """Read the given directories. If `located` is set, add a `place` column for `folder_at`."""
        partition_schema = {"write": "string"}
        if self.spec.partition_by:
            partition_schema[self.spec.partition_column] = "date"
        columns = {**self.spec.columns, **partition_schema}
        if folders:
            paths = (f"{self.root}/{folder}" for folder in folders)
            reader = self.spark.read.schema(as_ddl(columns))
            df = reader.option("basePath", f"{self.root}/{_DATA_DIR}").parquet(*paths)
        else:
            df = create_empty_df(self.spark, columns)
        location_exprs = (
            [f"struct({', '.join(partition_schema)}) AS place"] if located else []
        )
        return df.selectExpr(
            *(f"`{name}`" for name in self.spec.columns), *location_exprs
        )

    def folder_at(self, location: Column) -> Column:
        """Convert a row's `place` struct to its relative directory path. Nulls are preserved."""
        path = concat(lit(f"{_DATA_DIR}/write="), location["write"])
        if partition_col := self.spec.partition_column:
            partition_value = coalesce(
                location[partition_col].cast("string"), lit(_NULL_PARTITION)
            )
            path = concat(path, lit(f"/{partition_col}="), partition_value)
        return path

    def replace(
        self, df: DataFrame, days: Days | None = None, *, notes: CommitMetadata = None
    ) -> int:
        """Overwrite the table, or the partitions containing `days`, and return the row count."""
        removed_dirs = self.folders_for(days)
        row_count, added_dirs = self.store(df)
        self._commit_plain_write(removed_dirs, added_dirs, notes)
        return row_count

    def append(
        self,
        df: DataFrame,
        *,
        notes: CommitMetadata = None,
        spread: RepartitionFn | None = None,
    ) -> int:
        """Append `df` to the table and return the number of rows written."""
        row_count, added_dirs = self.store(df, spread)
        self._commit_plain_write([], added_dirs, notes)
        return row_count

    def store(
        self,
        df: DataFrame,
        spread: RepartitionFn | None = None,
        sort_by: Sequence[str] = (),
    ) -> tuple[int, list[str]]:
        """Write `df`, hidden from readers until `commit`. Return the row count and directories."""
        write_dir = f"{_DATA_DIR}/write={uuid4().hex}"
        row_count = self._write(df, f"{self.root}/{write_dir}", spread, sort_by)
        if not row_count:
            return 0, []
        return row_count, (
            self._subfolders(write_dir) if self.spec.partition_by else [write_dir]
        )

    def commit(
        self,
        removed_dirs: Sequence[str] = (),
        added_dirs: Sequence[str] = (),
        *,
        notes: CommitMetadata = None,
    ) -> None:
        """Atomically replace `removed_dirs` with `added_dirs` and update the commit metadata."""
        notes = {**self.notes, **(notes or {})}
        if not removed_dirs and not added_dirs and notes == self.notes:
            return
        folders = sorted(set(self.folders).difference(removed_dirs).union(added_dirs))
        manifest = TableManifest(folders, notes, datetime.now(UTC).isoformat())
        try:
            self.files.write_json(
                self._pointer_path(self.version + 1), asdict(manifest)
            )
        except FileExistsError as error:
            message = f"{self.spec.name} has changed since version {self.version}"
            raise ConcurrentWriteError(message) from error
        self.version, self.folders, self.notes = self.version + 1, folders, notes

    def unused_since(self, cutoff: datetime) -> list[str]:
        """Return the directories unreferenced since `cutoff`, including orphaned writes."""
        referenced_dirs: set[str] = set()
        for manifest in map(self._pointer, range(self.version, 0, -1)):
            referenced_dirs.update(manifest.folders)
            if datetime.fromisoformat(manifest.committed_at) <= cutoff:
                break
        return self._other_folders(_DATA_DIR, referenced_dirs, cutoff)

    def _commit_plain_write(
        self, removed_dirs: list[str], added_dirs: list[str], notes: CommitMetadata
    ) -> None:
        """Commit without row-level change tracking; a new marker forces consumers to rebuild."""
        change_marker = {"marks": [uuid4().hex]} if removed_dirs or added_dirs else {}
        self.commit(removed_dirs, added_dirs, notes={**change_marker, **(notes or {})})

    def _pointer(self, version: int) -> TableManifest:
        if version == 0:
            return TableManifest()
        payload = self.files.read_json(self._pointer_path(version))
        return TableManifest(
            payload["folders"], payload["notes"], payload["committed_at"]
        )

    def _pointer_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def _partition_of(self, folder: str) -> date | None:
        value = folder.rpartition("=")[2]
        if not self.spec.partition_by or value == _NULL_PARTITION:
            return None
        # Spark supports a wider date range than Python, so clamp out-of-range dates.
        if value.startswith("+"):
            return period_start(date.max, self.spec.grain)
        return date.fromisoformat(max(value, date.min.isoformat()))
