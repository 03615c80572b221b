"""Table definitions: schema, keys, required columns and partitioning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc

from tillhouse.functions.time import utc_day
from tillhouse.operators.conform import as_ddl

PartitionGranularity = Literal["day", "month"]
Days = Iterable[date | None]


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition, where `columns` maps column names to Spark SQL types.

    `required` columns are non-nullable. `optional` columns default to null if a writer omits them.

    Tables are partitioned only by the day or month of a date or timestamp column. This bounds the
    number of partitions, so jobs can safely hold partition lists in memory.

    Two kinds of change would rewrite nearly every file, so they are merged on read until
    compaction. With `defers_updates`, changed rows are stored in a small delta directory that
    overrides the base rows by key. With `corrected_by`, values from the corrections table take
    precedence wherever its keys match.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    partition_by: str | None = None
    grain: PartitionGranularity = "day"
    append_only: bool = False
    defers_updates: bool = False
    corrected_by: TableSpec | None = None

    @property
    def ddl(self) -> str:
        return as_ddl(self.columns)

    @property
    def partition_column(self) -> str | None:
        """The partition column name: `partition_by`, suffixed with the grain if it is derived."""
        if self.partition_by is None:
            return None
        is_identity = self.grain == "day" and self.columns[self.partition_by] == "date"
        return self.partition_by if is_identity else f"{self.partition_by}_{self.grain}"

    def partition_value(self) -> Column:
        """Return an expression for the start date of each row's partition."""
        day = self.day_of(self.partition_by)
        return day if self.grain == "day" else trunc(day, "month")

    def day_of(self, column: str) -> Column:
        """Return the UTC date of one of the table's date or timestamp columns."""
        return col(column) if self.columns[column] == "date" else utc_day(column)


def period_start(day: date | None, grain: PartitionGranularity) -> date | None:
    """Truncate `day` to the given partition granularity."""
    return day.replace(day=1) if day is not None and grain == "month" else day
