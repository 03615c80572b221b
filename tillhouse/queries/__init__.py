"""Predefined queries that run the jobs and reports against a directory of raw tables.

Each query takes a SparkSession and that directory and returns a DataFrame. Queries that need
stored tables create them in a new lakehouse under `spark.checkpoint.dir`; the input is read-only.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    access,
    dimensions,
    estimates,
    facts,
    ingestion,
    models,
    quality,
    reports,
    silver,
    streams,
    upkeep,
    views,
    workflows,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    silver,
    quality,
    dimensions,
    facts,
    views,
    workflows,
    upkeep,
    access,
    reports,
    streams,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
