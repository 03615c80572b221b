"""Append-only tables, such as the Bronze and quarantine tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract

from tillhouse.operators.conform import conform_to_schema, create_empty_df
from tillhouse.storage.files import HadoopFileSystem, create_file_stream_reader
from tillhouse.storage.spec import TableSpec
from tillhouse.storage.table import Table

_HISTORY_DIR = "history"


class AppendOnlyTable(Table):
    """A table that stores each load in its own directory and can be read as a stream.

    Erasure and replays still need to rewrite loads. They write new directories and leave the old
    ones in place; the latest file in `revisions/` maps each revised load to its current location.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        super().__init__(spark, root, spec)
        self._loads = f"{root}/loads"
        self._revisions = f"{root}/revisions"
        self._history_file = f"{root}/_history.json"
        self._history: str | None = None
        if self.files.exists(self._history_file):
            self._history = self._locate(self.files.read_json(self._history_file))

    @property
    def is_empty(self) -> bool:
        return not self._paths()

    def adopt_history(self, location: str) -> None:
        """Register existing Parquet data as the table's history, to be read in place.

        Call this before the first load or streaming run, as a stream cannot add a source later.
        """
        location = self._locate(location)
        if location == self._history:
            return
        if self._history or self.files.exists(self._loads):
            raise ValueError(
                f"{self.spec.name} is already in use and cannot adopt {location}"
            )
        self.files.write_json(self._history_file, location)
        self._history = location

    def append(self, df: DataFrame, load_id: str | None = None) -> int:
        """Append `df` and return the number of rows written. An existing `load_id` is a no-op."""
        path = f"{self._loads}/{load_id or uuid4().hex}"
        return 0 if self.files.exists(path) else self._write(df, path)

    def loads(self) -> set[str]:
        """Return all load IDs. Registered history counts as one load."""
        return set(self._paths())

    def read(self) -> DataFrame:
        """Read all rows, including the history."""
        return self._read(self._paths().values())

    def read_loads(self, load_ids: Iterable[str], *, named: bool = False) -> DataFrame:
        """Read the given loads. If `named` is set, add a `load` column with the load ID."""
        requested_ids = set(load_ids)
        paths = [
            path for load_id, path in self._paths().items() if load_id in requested_ids
        ]
        df = self._read(paths)
        return (
            df.withColumn("load", self._load_name() if paths else lit(""))
            if named
            else df
        )

    def read_last_load(self) -> DataFrame:
        """Read the most recent load, or the history if nothing has been appended yet."""
        mtimes = self.files.modification_times(self._loads)
        latest_mtime = max(mtimes.values(), default=None)
        return self.read_loads(
            [load_id for load_id in mtimes if mtimes[load_id] == latest_mtime]
            or [_HISTORY_DIR]
        )

    def read_stream(
        self, max_bytes_per_batch: int | None = None, *, named: bool = False
    ) -> DataFrame:
        """Stream rows as originally appended. Without a size limit, no load spans micro-batches."""
        self.files.make_folder(self._loads)
        reader = create_file_stream_reader(self.spark, max_bytes_per_batch).schema(
            self.spec.ddl
        )
        paths = [self._loads]
        if self._history:
            # The file stream source accepts a single file only as a glob pattern.
            parent_dir, _, name = self._history.rpartition("/")
            paths.append(f"{parent_dir}/{{{name}}}")
        extra_columns = {"load": self._load_name()} if named else {}
        return reduce(
            DataFrame.unionByName,
            (reader.parquet(path).withColumns(extra_columns) for path in paths),
        )

    def rewrite(self, df: DataFrame) -> None:
        """Atomically replace the loads listed in the `load` column of `df` with its rows."""
        self._revise(df, {})

    def restart(self, df: DataFrame) -> None:
        """Atomically replace all existing loads with `df`."""
        self._revise(
            df.withColumn("load", lit(uuid4().hex)), dict.fromkeys(self.loads())
        )

    def appended_until(self, cutoff: datetime) -> list[str]:
        """Return the directories of the loads appended at or before `cutoff`."""
        mtimes = self.files.modification_times(self._loads)
        return [
            f"{self._loads}/{load_id}"
            for load_id in sorted(mtimes)
            if mtimes[load_id] <= cutoff
        ]

    def unused_since(self, cutoff: datetime) -> list[str]:
        """Return the table-owned directories that were superseded at or before `cutoff`."""
        mtimes = self.files.modification_times(self._revisions)
        prior_revisions = sorted(
            name for name in mtimes if mtimes[name] <= cutoff and name[0].isdigit()
        )
        if not prior_revisions:
            return []
        retained_revisions = [
            self._revision(name)
            for name in self._revision_names()
            if name >= prior_revisions[-1]
        ]
        referenced_dirs = {
            folder
            for revision in retained_revisions
            for folder in revision.values()
            if folder
        }
        original_dirs = (
            f"{self._loads}/{load_id}" for load_id in retained_revisions[0]
        )
        stale_revised_dirs = self._other_folders("revised", referenced_dirs, cutoff)
        return [*filter(self.files.exists, original_dirs), *stale_revised_dirs]

    def _revise(self, df: DataFrame, dropped_loads: dict[str, None]) -> None:
        prior_revisions = self._revision_names()
        write_dir = f"revised/{uuid4().hex}"
        conformed_df = conform_to_schema(
            df, {**self.spec.columns, "load": "string"}, self.spec.optional
        )
        with self.files.draft(self.root) as staging_path:
            conformed_df.hint("rebalance", "load").write.partitionBy("load").parquet(
                staging_path
            )
            self.files.publish(staging_path, f"{self.root}/{write_dir}")
        written_loads = {
            folder.rpartition("=")[2]: folder for folder in self._subfolders(write_dir)
        }
        revision = {
            **self._revision(max(prior_revisions, default=None)),
            **dropped_loads,
            **written_loads,
        }
        self.files.write_json(
            f"{self._revisions}/{len(prior_revisions) + 1:010d}.json", revision
        )

    def _revision_names(self) -> list[str]:
        return [name for name in self.files.names(self._revisions) if name[0].isdigit()]

    def _revision(self, name: str | None) -> dict[str, str | None]:
        return self.files.read_json(f"{self._revisions}/{name}") if name else {}

    def _paths(self) -> dict[str, str]:
        """Map each load ID to its current path."""
        paths = {
            load_id: f"{self._loads}/{load_id}"
            for load_id in self.files.names(self._loads)
        }
        paths[_HISTORY_DIR] = self._history
        revision = self._revision(max(self._revision_names(), default=None))
        paths |= {
            load_id: folder and f"{self.root}/{folder}"
            for load_id, folder in revision.items()
        }
        return {load_id: path for load_id, path in paths.items() if path}

    def _locate(self, history_path: str) -> str:
        """Return the qualified history path. Raise if it is missing, to avoid silent data loss."""
        fs = HadoopFileSystem(self.spark, history_path)
        if not fs.exists(history_path):
            raise FileNotFoundError(
                f"The history of {self.spec.name} is not at {history_path}"
            )
        return fs.absolute(history_path)

    def _read(self, paths: Iterable[str]) -> DataFrame:
        if not (paths := list(paths)):
            return create_empty_df(self.spark, self.spec.columns)
        return self.spark.read.schema(self.spec.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def _load_name(self) -> Column:
        """Extract a row's load ID from its file path. Files outside the table count as history."""
        load_dir_pattern = rf"\Q{self.files.uri_path(self.root)}\E/(?:loads/|revised/\w+/load=)([^/]+)/"
        load_id = regexp_extract("_metadata.file_path", load_dir_pattern, 1)
        return coalesce(nullif(load_id, lit("")), lit(_HISTORY_DIR))
