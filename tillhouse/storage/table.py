"""Base class for append-only and versioned tables: schema tracking and validated atomic writes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.quality import (
    QualityError,
    build_rules,
    build_checks,
    violation_counts,
)
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.spec import TableSpec

log = logging.getLogger(__name__)

RepartitionFn = Callable[[DataFrame], DataFrame]
"""A function that distributes rows across write tasks, and therefore across output files."""


class SchemaMismatchError(ValueError):
    """Raised when a table spec drops a stored column or changes its type."""


class Table:
    """A table defined by `spec` and stored as Parquet directories under `root`."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.root = root
        self.spec = spec
        self.files = HadoopFileSystem(spark, root)

    def create(self) -> None:
        """Record a new table's schema, or validate an existing one. Adding columns is allowed."""
        path = f"{self.root}/_schema.json"
        if not self.files.exists(path):
            # Another job may be creating the same table concurrently.
            with suppress(FileExistsError):
                self.files.write_json(path, dict(self.spec.columns))
                return
        stored_schema = self.files.read_json(path)
        mismatched_columns = [
            name
            for name, dtype in stored_schema.items()
            if self.spec.columns.get(name) != dtype
        ]
        if mismatched_columns:
            columns = ", ".join(mismatched_columns)
            raise SchemaMismatchError(
                f"{self.spec.name} is stored with another {columns}"
            )

    def _write(
        self,
        df: DataFrame,
        path: str,
        repartition_fn: RepartitionFn | None = None,
        sort_by: Sequence[str] = (),
    ) -> int:
        """Write `df` to a new directory at `path`, unless it is empty, and return the row count.

        The row count and not-null checks are computed by the write job itself. Output is staged
        and published only after validation, so readers never see an interrupted or failed write.
        """
        df = conform_to_schema(df, self.spec.columns, self.spec.optional)
        partition_cols = [self.spec.partition_column] if self.spec.partition_by else []
        if partition_cols:
            df = df.withColumn(partition_cols[0], self.spec.partition_value())
        if repartition_fn:
            df = repartition_fn(df)
        elif partition_cols:
            # Rebalance to write one file per small partition and split skewed ones across tasks.
            df = df.hint("rebalance", *partition_cols)

        observation = Observation()
        not_null_checks = build_checks(build_rules(self.spec.required))
        df = df.observe(
            observation, count("*").alias("rows"), *violation_counts(not_null_checks)
        )
        if sort_by:
            df = df.sortWithinPartitions(*partition_cols, *sort_by)

        with self.files.draft(self.root) as staging_path:
            df.write.partitionBy(*partition_cols).parquet(staging_path)
            violations = dict(observation.get)
            row_count = violations.pop("rows")
            if any(violations.values()):
                raise QualityError(self.spec.name, violations)
            if row_count:
                self.files.publish(staging_path, path)
        log.info("Wrote %d rows for %s", row_count, self.spec.name)
        return row_count

    def _subfolders(self, write_dir: str) -> list[str]:
        """List the partition directories in `write_dir`, relative to the table root."""
        names = self.files.names(f"{self.root}/{write_dir}")
        return [f"{write_dir}/{name}" for name in names if "=" in name]

    def _other_folders(
        self, parent_dir: str, referenced_dirs: set[str], cutoff: datetime
    ) -> list[str]:
        """Return the paths of stale, unreferenced writes or partitions under `parent_dir`."""
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced_dirs}
        candidates: set[str] = set()
        for name, written_at in self.files.modification_times(
            f"{self.root}/{parent_dir}"
        ).items():
            write_dir = f"{parent_dir}/{name}"
            if write_dir in referenced_parents:
                candidates.update(self._subfolders(write_dir))
            elif written_at <= cutoff:
                candidates.add(write_dir)
        return [
            f"{self.root}/{folder}" for folder in sorted(candidates - referenced_dirs)
        ]
