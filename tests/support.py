"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.tasks import WorkflowError
from tillhouse.queries import all_queries
from tillhouse.queries.sql import duckdb_sql
from tillhouse.sources.systems import SOURCE_COLUMNS
from tillhouse.storage.files import HadoopFileSystem

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "map<string, string>": pa.map_(pa.string(), pa.string()),
}


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_arrow_table(columns: Mapping[str, str], rows: Iterable) -> pa.Table:
    """Build an Arrow table from mappings or tuples in column order. Omitted values are null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema: Mapping[str, str] | str, rows: Iterable
) -> DataFrame:
    """A small DataFrame. `columns` may be given as text such as `id string, n int`."""
    if isinstance(schema, str):
        schema = dict(field.split() for field in schema.split(","))
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, nulls first, with timestamps in UTC."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    arrays = (
        (
            column.cast(ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sort_rows(zip(*(column.to_pylist() for column in arrays)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, nulls first, rounding the sort key so floating-point error doesn't affect order."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (v is not None, round(v, 4) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def get_input_files(df: DataFrame) -> set[Path]:
    """Return the local paths of a DataFrame's input files."""
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_publishing(path_part: str) -> Iterator[None]:
    """Inject a crash before publishing a path containing `path_part`; expect the block to raise."""
    original_publish = HadoopFileSystem.publish

    def publish_or_crash(fs: HadoopFileSystem, staging_path: str, path: str) -> None:
        if path_part in path:
            raise SimulatedCrash(path)
        original_publish(fs, staging_path, path)

    with mock.patch.object(HadoopFileSystem, "publish", publish_or_crash):
        with pytest.raises((SimulatedCrash, WorkflowError), match=path_part):
            yield


@contextmanager
def running_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: Path
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Submit the query for each selected test's `name` parameter and yield the futures by name.

    Only tests in the requesting module are considered. The queries run concurrently because a
    single query leaves most cores idle on small data.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name: str) -> pa.Table:
        return all_queries()[name](spark, str(data_dir)).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {name: pool.submit(run_query, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)


def run_reference_query(query_name: str, data_dir: Path) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    return run_sql(duckdb_sql(query_name), data_dir)


def run_sql(
    sql: str, data_dir: Path, tables: Iterable[str] = SOURCE_COLUMNS
) -> pa.Table:
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        return pa.table(connection.sql(sql))


def assert_same_result(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, with a tolerance on doubles for summation order."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(actual_table) == _get_column_types(expected)
    actual_rows = collect_rows(actual_table)
    expected_rows = collect_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
