"""Null-safe comparisons across multiple columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    terms = list(conditions) or [lit(False)]
    midpoint = len(terms) // 2
    return any_of(terms[:midpoint]) | any_of(terms[midpoint:]) if midpoint else terms[0]


def any_field_differs(left: Column, right: Column, fields: Iterable[str]) -> Column:
    """Return true if two structs differ in any of `fields`, using null-safe equality."""
    return any_of(~left[field].eqNullSafe(right[field]) for field in fields)


def differing_fields(left: Column, right: Column, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of the `fields` that differ between two structs."""
    return concat_ws(
        ",", *(when(any_field_differs(left, right, [field]), field) for field in fields)
    )
