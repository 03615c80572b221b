"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)


def sanitized_text() -> Column:
    """Return `text` safe for decoding: null becomes empty and invalid UTF-8 is replaced."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and the sanitized `text`, to avoid column name collisions."""
    return docs.select(col("doc_id").cast("long"), sanitized_text())


def surrogate_row_key(*columns: str) -> Column:
    """Build a compact, non-null row key from `doc_id` and a hash of `columns`.

    The hash distinguishes rows that share an id but differ in content.
    """
    content_hash = xxhash64(
        *(part for name in columns for part in (isnull(name), col(name)))
    )
    # Match the key's type after materialization. A cast on the join key would add a shuffle.
    return struct("doc_id", content_hash).cast("struct<doc_id: long, content: long>")


def nest_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add `columns` at the top level."""
    extra_columns = (column.alias(name) for name, column in columns.items())
    return docs.select(struct("*").alias("row"), *extra_columns)


def join_decisions(
    docs: DataFrame, row_key: Column, decisions_df: DataFrame
) -> DataFrame:
    """Nest `docs` with `nest_row`, deduplicate by `row_key` and join to the decisions on `handle`.

    Duplicate rows are dropped before the shuffle, and the texts are shuffled only once.
    """
    return (
        nest_row(docs, handle=row_key)
        .dropDuplicates(["handle"])
        .join(decisions_df, "handle")
    )
