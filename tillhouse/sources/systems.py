"""Parquet and JDBC source systems for the shop's raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, array_max, col, lit

from tillhouse import catalog
from tillhouse.operators.conform import as_ddl
from tillhouse.storage.spec import TableSpec

SOURCE_COLUMNS = {
    "erp_orders": catalog.ORDER_FIELDS,
    "ingestion_watermarks": catalog.WATERMARKS.columns,
    "order_landing": catalog.LANDED_LINE_FIELDS,
    "clickstream_landing": catalog.LANDED_LINE_FIELDS,
    "bronze_orders": {**catalog.ORDER_FIELDS, **catalog.LINEAGE_FIELDS},
    "bronze_clickstream": {**catalog.EVENT_FIELDS, **catalog.LINEAGE_FIELDS},
    "customer_feed": {**catalog.CUSTOMER_FIELDS, **catalog.INGESTION_FIELDS},
    "payment_feed": {**catalog.PAYMENT_FIELDS, **catalog.INGESTION_FIELDS},
    "ad_spend_pulls": {**catalog.AD_SPEND_FIELDS, **catalog.INGESTION_FIELDS},
    "product_snapshots": catalog.SNAPSHOT_FIELDS,
    "stored_dim_product": catalog.DIM_PRODUCT.columns,
    "principal_access": {
        "principal_name": "string",
        "group_names": "array<string>",
        "regions": "array<string>",
    },
    "erasure_requests": catalog.ERASURE_REQUEST_FIELDS,
}
# JDBC partition column for each growing table. The other tables have only a few dozen rows.
_INCREMENTAL_COLUMNS = {
    "erp_orders": "updated_at",
    "order_landing": "landed_at",
    "clickstream_landing": "landed_at",
    "bronze_orders": "ingestion_timestamp",
    "bronze_clickstream": "ingestion_timestamp",
    "customer_feed": "updated_at",
    "payment_feed": "updated_at",
    "ad_spend_pulls": "spend_date",
    "product_snapshots": "updated_at",
    "stored_dim_product": "effective_start_date",
    "erasure_requests": "request_id",
}


class Source(Protocol):
    """Interface for reading raw tables by name."""

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""

    def read_since(self, table: str, column: str, since: datetime) -> DataFrame:
        """Read rows whose timestamp `column` is at or after `since`, using predicate pushdown."""


@dataclass(frozen=True)
class ParquetSource:
    """A directory with one Parquet file or subdirectory, `<table>.parquet`, per raw table."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def bronze_history(self) -> dict[TableSpec, str]:
        """Return the paths of the existing Bronze tables, for `Lakehouse.adopt_history`."""
        return {
            catalog.BRONZE_ORDERS: self.path("bronze_orders"),
            catalog.BRONZE_CLICKSTREAM: self.path("bronze_clickstream"),
        }

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read
        if table in SOURCE_COLUMNS:
            reader = reader.schema(as_ddl(SOURCE_COLUMNS[table]))
        return reader.parquet(self.path(table))

    def read_since(self, table: str, column: str, since: datetime) -> DataFrame:
        return self.read(table).filter(col(column) >= since)


@dataclass(frozen=True)
class JdbcSource:
    """A relational database. `options`, such as credentials, are passed to Spark's JDBC reader."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, table: str) -> DataFrame:
        """Read a table, range-partitioned over parallel connections if it has a partition column."""
        if table not in _INCREMENTAL_COLUMNS:
            return self._reader().load(dbtable=table)
        return self._sliced(
            table,
            _INCREMENTAL_COLUMNS[table],
            *self._span(table, _INCREMENTAL_COLUMNS[table]),
        )

    def read_since(self, table: str, column: str, since: datetime) -> DataFrame:
        """Read changed rows in equal time-range partitions over parallel connections."""
        partition_column = _INCREMENTAL_COLUMNS.get(table, column)
        if partition_column != column:
            # All rows in a pull share its timestamp, so partition by a per-row column. Bounds only
            # set the partition stride and filter no rows, so the literal's time zone is harmless.
            from_clause = (
                f"{table} WHERE {column} >= {{ts '{since:%Y-%m-%d %H:%M:%S}'}}"
            )
            df = self._sliced(
                table, partition_column, *self._span(from_clause, partition_column)
            )
            return df.filter(col(column) >= since)
        lower_bound, upper_bound = self._span(table, column, lit(since))
        # Each partition is a separate transaction. Defer rows updated mid-read to the next extract,
        # or they could advance the watermark past changes that an earlier partition missed.
        is_within_bounds = col(column).between(
            since, lit(upper_bound).cast("timestamp")
        )
        return self._sliced(table, column, lower_bound, upper_bound).filter(
            is_within_bounds
        )

    def _span(
        self, from_clause: str, column: str, *min_values: Column
    ) -> tuple[str | None, str | None]:
        bounds_df = self._reader().load(
            query=f"SELECT MIN({column}) lo, MAX({column}) hi FROM {from_clause}"
        )
        bound_cols = (
            array_max(array(bound, *min_values)).cast("string")
            for bound in bounds_df.columns
        )
        return tuple(bounds_df.select(*bound_cols).first())

    def _sliced(
        self, table: str, column: str, lower_bound: str | None, upper_bound: str | None
    ) -> DataFrame:
        if lower_bound is None:
            return self._reader().load(dbtable=table)
        return self._reader().load(
            dbtable=table,
            partitionColumn=column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )

    def _reader(self) -> DataFrameReader:
        options = {"fetchsize": "10000", **self.options, "url": self.url}
        return self.spark.read.format("jdbc").options(**options)
