"""Schema drift handling for clickstream events, whose tracker can add fields without notice.

Bronze stores undeclared values as JSON text in `extra_fields`, so a new field never fails the
stream. Schema inference discovers the fields, and the stored schema then supplies their types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    isnull,
    lit,
    map_entries,
    parse_json,
    size,
    sort_array,
    struct,
    try_variant_get,
    when,
)

from tillhouse.catalog import EVENT_FIELDS, EVENT_VALUE_KINDS, INFERRED_EVENT_FIELDS
from tillhouse.functions import json_lines
from tillhouse.jobs.handover import build_lineage_metadata
from tillhouse.storage.lakehouse import Lakehouse


def classify_json_values(lines_df: DataFrame) -> DataFrame:
    """Infer the type (`kind`) of each top-level JSON value and, for objects, of each `member`."""
    fields = explode(json_lines.parse_json_map(col("raw_line"))).alias(
        "field_name", "value"
    )
    top_level_entry = array(struct(lit(None).cast("string").alias("key"), "value"))
    nested_entries = map_entries(try_variant_get("value", "$", "map<string, variant>"))
    value_type = col("kind")
    return (
        lines_df.select("landed_at", fields)
        .select(
            "landed_at",
            "field_name",
            inline(coalesce(concat(top_level_entry, nested_entries), top_level_entry)),
        )
        .withColumn("kind", json_lines.infer_column_type(col("value")))
        .select(
            "field_name",
            col("key").alias("member"),
            value_type,
            value_type.isNotNull().cast("long").alias("value_count"),
            when(value_type.isNotNull(), col("landed_at")).alias("first_landed_at"),
        )
    )


def aggregate_value_kinds(value_types_df: DataFrame) -> DataFrame:
    """Aggregate value counts and first arrival times by field, member and value type."""
    return value_types_df.groupBy("field_name", "member", "kind").agg(
        F.sum("value_count").alias("value_count"),
        F.min("first_landed_at").alias("first_landed_at"),
    )


def infer_types(value_types_df: DataFrame) -> DataFrame:
    """Return the inferred type, non-null count and first arrival time per field and member.

    A mix of `bigint` and `double` widens to `double`; any other mix falls back to `string`.
    """
    observed_types = sort_array(collect_set("kind"))
    inferred_type = (
        when(size(observed_types) == 1, get(observed_types, 0))
        .when(observed_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return value_types_df.groupBy("field_name", "member").agg(
        inferred_type.alias("inferred_type"),
        F.sum("value_count").alias("value_count"),
        F.min("first_landed_at").alias("first_landed_at"),
        col("field_name").isin(*EVENT_FIELDS).alias("is_declared"),
    )


def store_inferred_schema(lake: Lakehouse, lines_df: DataFrame) -> None:
    """Infer the schema of archived clickstream lines and store it for later runs."""
    lake.table(EVENT_VALUE_KINDS).replace(
        aggregate_value_kinds(classify_json_values(lines_df))
    )
    publish_inferred_fields(lake)


def publish_inferred_fields(lake: Lakehouse) -> None:
    """Infer top-level field types from the stored value type counts and save them."""
    value_types_table = lake.table(EVENT_VALUE_KINDS)
    fields_df = infer_types(value_types_table.read().filter(isnull("member")))
    lake.table(INFERRED_EVENT_FIELDS).replace(
        fields_df, notes=build_lineage_metadata([value_types_table])
    )


def extract_undeclared_values(bronze_events_df: DataFrame) -> DataFrame:
    """Explode Bronze `extra_fields` into one row per value outside the declared schema."""
    values_df = bronze_events_df.select(
        "source_file_path",
        "event_id",
        explode("extra_fields").alias("field_name", "json_value"),
    )
    value_type = json_lines.infer_json_type(col("json_value"))
    return values_df.select(
        "source_file_path",
        "event_id",
        "field_name",
        value_type.alias("value_kind"),
        when(value_type == "string", parse_json("json_value").cast("string")).alias(
            "string_value"
        ),
        "json_value",
    )
