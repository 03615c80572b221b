"""Skew-tolerant lookup and dimension joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.comparison import all_of


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be heavily skewed, to a `lookup_df` with few rows per key.

    No join hints are used: AQE broadcasts `lookup_df` if its runtime size allows, and otherwise
    splits the skewed partitions of `df`. Skew handling requires both sides to be shuffled for
    this join, but a `lookup_df` just aggregated by `keys` would reuse its existing partitioning.
    Null-safe equality hashes the keys differently, which forces that shuffle.

    Null keys match each other only if `match_nulls` is set, as needed for grouping columns.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(all_of(col(key).isNotNull() for key in keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    if condition is not None:
        join_condition &= condition
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def point_in_time_join(
    fact_df: DataFrame, dim_df: DataFrame, key: str, date_col: str, how: str = "inner"
) -> DataFrame:
    """Join each fact to the SCD Type 2 dimension version that was effective on its `date_col`.

    Start dates are inclusive, end dates are exclusive and a null end date is open-ended, so a
    fact matches at most one version if versions do not overlap. This is an equi-join on `key`
    with the date range as a residual filter; a key has at most one version per day of history.
    """
    start_date = col("effective_start_date")
    end_date = col("effective_end_date")
    is_effective = (start_date <= col(date_col)) & (
        end_date.isNull() | (col(date_col) < end_date)
    )
    return lookup_join(fact_df, dim_df, [key], how, condition=is_effective)


def inclusive_version_join(
    fact_df: DataFrame, dim_df: DataFrame, key: str, date_col: str, today: date
) -> DataFrame:
    """Join facts to dimension versions on an inclusive date range; open versions end `today`.

    A fact dated on a version boundary matches both versions. Use this to reconcile with reports
    that use `BETWEEN`; use `point_in_time_join` to avoid double counting.
    """
    end_date = coalesce("effective_end_date", lit(today))
    in_range = col(date_col).between(col("effective_start_date"), end_date)
    return lookup_join(fact_df, dim_df, [key], "inner", condition=in_range)
