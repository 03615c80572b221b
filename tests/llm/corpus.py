"""Synthetic corpus builders and reference implementations for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row handle found leaks new size score rate copies count cell draw value name rank bucket "
    "block digest fingerprint keeper n_tokens toxic col turns first dotted.name"
).split()


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns to expose name collisions."""
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3).select("*", *extra_columns)
    )


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefgh"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, non-alphabetic, non-Latin and very long texts."""
    long_text = generate_random_text(random.Random(0), 200_000)
    return [
        None,
        "",
        " \t\n",
        "12 + 34",
        "x",
        "É é\x00😀",
        "日本語のテキスト",
        long_text,
    ]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edit_distance_row(
    pattern: Sequence, text: Sequence, *, free_start: bool = False
) -> list[int]:
    """Return the Levenshtein distance between `pattern` and each prefix of `text`.

    With `free_start`, return the minimum distance to any substring ending at each position.
    """
    row = [0 if free_start else end for end in range(len(text) + 1)]
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for end, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[end] + (pattern_symbol != text_symbol),
                    prev_row[end + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
