"""Expressions for monetary amounts, which are stored as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def cents(amount_column: str) -> Column:
    """Convert an amount to integer cents for exact sums and comparisons. Nulls are preserved."""
    return F.round(col(amount_column) * 100).cast("long")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))
