"""Strict JSON Lines parsers that require exactly one JSON object per line.

Spark's JSON functions stop after the first value and ignore trailing content. Each line is
therefore parsed as the first element of an array whose second element is a sentinel. The sentinel
only appears in that position if the line was a single complete value.
"""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    lower,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Randomized per process so that input data cannot spoof the sentinel.
_SENTINEL_KEY = f"end_{uuid4().hex[:16]}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def has_content(line: Column) -> Column:
    """Return false for empty or whitespace-only lines."""
    return line.rlike(r"(?U)\S")


def parse_json_record(line: Column, fields: Mapping[str, str]) -> Column:
    """Parse a line's top-level `fields` into a struct; null if it is not a single JSON object.

    A `string` field holds the content of a JSON string, or compact JSON text for any other value.
    """
    fields_ddl = ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in {**fields, _SENTINEL_KEY: "string"}.items()
    )
    parsed = from_json(
        _wrap_with_sentinel(line), f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )
    return _unwrap_if_complete(parsed)


def parse_json_map(line: Column) -> Column:
    """Parse all top-level fields into a map of variants; null if not a single JSON object."""
    parsed = try_variant_get(
        try_parse_json(_wrap_with_sentinel(line)), "$", "array<map<string, variant>>"
    )
    return _unwrap_if_complete(parsed)


def variant_to_double(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. Quoted numbers yield null."""
    return to_json(value).try_cast("double")


def has_json_value(value: Column) -> Column:
    """Return true if a variant is neither SQL null nor JSON `null`."""
    return value.isNotNull() & ~is_variant_null(value)


def infer_column_type(value: Column) -> Column:
    """Infer the Spark column type of a variant; null for JSON `null`."""
    variant_schema = schema_of_variant(value)
    return (
        when(variant_schema.isin("STRING", "BIGINT", "BOOLEAN"), lower(variant_schema))
        .when(variant_schema.startswith("OBJECT"), "struct")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema != "VOID", "double")
    )


def infer_json_type(json_text: Column) -> Column:
    """Classify compact, non-null JSON text as a string, object, array, boolean or number."""
    return (
        when(json_text.startswith('"'), "string")
        .when(json_text.startswith("{"), "object")
        .when(json_text.startswith("["), "array")
        .when(json_text.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _wrap_with_sentinel(line: Column) -> Column:
    return concat(lit("["), line, lit(f',{{"{_SENTINEL_KEY}":""}}]'))


def _unwrap_if_complete(parsed: Column) -> Column:
    def extract_record(elements: Column) -> Column:
        is_complete = (size(elements) == 2) & get(elements, 1)[
            _SENTINEL_KEY
        ].isNotNull()
        return when(is_complete, get(elements, 0))

    # Bind the parsed value to a lambda variable so it is evaluated once, not once per reference.
    return get(transform(array(parsed), extract_record), 0)
