"""Access to one shop's tables, landing files and stream checkpoints under a root directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tillhouse.config import Config, load_config
from tillhouse.operators.merge import corrected
from tillhouse.session import apply_runtime_defaults
from tillhouse.storage.append_only import AppendOnlyTable
from tillhouse.storage.spec import TableSpec
from tillhouse.storage.versioned import VersionedTable

_FILE_THREADS = 8


class Lakehouse:
    """The context passed to every job: Spark session, storage root and configuration.

    `root` must be on storage that all executors share and that supports atomic directory renames.
    `landing_root` is the landing zone for JSON files and defaults to a directory under `root`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        config: Config | None = None,
        *,
        landing_root: str | None = None,
    ) -> None:
        self.spark = apply_runtime_defaults(spark)
        self.root = root.rstrip("/")
        self.config = config or load_config()
        self.landing_root = (landing_root or f"{self.root}/landing").rstrip("/")

    def table(self, spec: TableSpec) -> VersionedTable:
        """Open a versioned table at its latest version."""
        return VersionedTable(self.spark, self._location(spec), spec)

    def append_only(self, spec: TableSpec) -> AppendOnlyTable:
        """Open an append-only table."""
        return AppendOnlyTable(self.spark, self._location(spec), spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read any table's current rows with corrections applied. An unwritten table is empty."""
        # Compaction clears the corrections table last, so it must be opened first.
        corrections = spec.corrected_by and self.table(spec.corrected_by)
        df = self._open(spec).read()
        if corrections is None or corrections.is_empty:
            return df
        return corrected(df, corrections.read(), corrections.spec.keys)

    def create_tables(self, specs: Iterable[TableSpec]) -> None:
        """Create missing tables and validate the schemas of existing ones.

        Multiple specs for the same table are processed in the order given.
        """
        specs_by_table: dict[str, list[TableSpec]] = {}
        for spec in specs:
            specs_by_table.setdefault(spec.name, []).append(spec)

        def create_table(table_specs: list[TableSpec]) -> None:
            for spec in table_specs:
                self._open(spec).create()

        with ThreadPoolExecutor(_FILE_THREADS) as pool:
            list(pool.map(create_table, specs_by_table.values()))

    def adopt_history(self, locations: Mapping[TableSpec, str]) -> None:
        """Register existing Parquet data as the history of the given append-only tables."""
        for spec, location in locations.items():
            self.append_only(spec).adopt_history(location)

    def landing_folder(self, feed_name: str) -> str:
        """Return a feed's JSON landing directory, which has one subdirectory per run date."""
        return f"{self.landing_root}/{self.config.landing_folders[feed_name]}"

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _open(self, spec: TableSpec) -> AppendOnlyTable | VersionedTable:
        return self.append_only(spec) if spec.append_only else self.table(spec)

    def _location(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name.replace('.', '/')}"
