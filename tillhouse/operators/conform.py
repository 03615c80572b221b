"""Conform DataFrames to a declared schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, inline, lit, struct


def as_ddl(schema: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select the `schema` columns in order and cast them; values that fail the cast become null.

    A missing column is an error unless it is `optional`, because it indicates a source schema
    change rather than a bad record.
    """
    source_exprs = {name: f"`{name}`" for name in schema}
    source_exprs |= {name: "NULL" for name in optional if name not in df.columns}
    return df.selectExpr(
        *(
            f"try_cast({source_exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def resolve_aliases(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Coalesce each alias column into its canonical column, preferring the canonical value."""
    for alias, canonical_name in aliases.items():
        if alias in df.columns:
            source_cols = [
                column for column in (canonical_name, alias) if column in df.columns
            ]
            df = df.withColumn(canonical_name, coalesce(*source_cols)).drop(alias)
    return df


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few control rows without starting Python workers."""
    if not rows:
        return create_empty_df(spark, schema)
    structs = (
        struct(
            *(
                lit(value).cast(schema[name]).alias(name)
                for name, value in zip(schema, row)
            )
        )
        for row in rows
    )
    return spark.range(0, 1, numPartitions=1).select(inline(array(*structs)))
