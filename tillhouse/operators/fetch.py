"""Small aggregates that jobs collect to the driver to decide what to read next."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date, unix_micros

from tillhouse.functions.time import from_epoch_day, from_micros


def count_rows_per_day(rows: DataFrame, date_expr: Column) -> dict[date | None, int]:
    """Return the row count per value of `date_expr`. Dates have low enough cardinality to collect.

    Dates outside Python's supported range (years 1 to 9999) are clamped to that range.
    """
    counts: Counter[date | None] = Counter()
    for epoch_day, count in (
        rows.select(date_expr.alias("d")).groupBy(unix_date("d")).count().collect()
    ):
        counts[None if epoch_day is None else from_epoch_day(epoch_day)] += count
    return counts


def collect_distinct_days(rows: DataFrame, date_expr: Column) -> set[date | None]:
    """Return the distinct dates found by `count_rows_per_day`."""
    return set(count_rows_per_day(rows, date_expr))


def collect_min_timestamp(rows: DataFrame, column: str) -> datetime | None:
    """Return the minimum of a timestamp column, or None if it has no non-null values."""
    return _collect_timestamp(rows, F.min(column))


def latest_instant(rows: DataFrame, column: str) -> datetime | None:
    """Return the maximum of a timestamp column, or None if it has no non-null values."""
    return _collect_timestamp(rows, F.max(column))


def _collect_timestamp(rows: DataFrame, agg_expr: Column) -> datetime | None:
    epoch_micros = rows.agg(unix_micros(agg_expr)).first()[0]
    return None if epoch_micros is None else from_micros(epoch_micros)
