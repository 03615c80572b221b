"""The landing zone: JSON Lines files under `<landing root>/<feed directory>/<run date>/`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    instr,
    isnull,
    lit,
    map_filter,
    replace,
    split,
    substr,
    substring_index,
    timestamp_micros,
    to_json,
    transform_values,
    try_element_at,
    unix_micros,
    url_decode,
    when,
)

from tillhouse.feeds import Feed
from tillhouse.functions import json_lines
from tillhouse.functions.time import read_instant
from tillhouse.storage.files import HadoopFileSystem, create_file_stream_reader
from tillhouse.storage.lakehouse import Lakehouse

# Each file is restored as a directory: `delivery=<arrival in microseconds>_<escaped original path>`.
_RESTORED_DIR_PREFIX = "delivery="


def restore_landing_files(lake: Lakehouse, feed: Feed, lines_df: DataFrame) -> None:
    """Restore archived lines to the landing zone so that the next streaming run loads them.

    Each file is restored as a directory of part files, so a large one can be split across tasks.
    The directory name encodes the original path and arrival time for `stream_landed_lines`.
    """
    delivery = concat_ws("_", unix_micros("landed_at"), "file_path")
    run_date = try_element_at(split("file_path", "/"), lit(-2))
    partition_cols = ["run_date", "delivery"]
    (
        lines_df.select(
            run_date.alias("run_date"),
            delivery.alias("delivery"),
            "line_no",
            "raw_line",
        )
        .hint("rebalance", "delivery")
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .mode("append")
        .text(lake.landing_folder(feed.name))
    )


def relative_landing_path(lake: Lakehouse) -> Column:
    """Return a row's file path relative to the landing root, which stays valid if the root moves."""
    root = f"{HadoopFileSystem(lake.spark, lake.landing_root).uri_path(lake.landing_root).rstrip('/')}/"
    uri = col("_metadata.file_path")
    return _percent_decode(substr(uri, instr(uri, root) + len(root)))


def stream_landed_lines(lake: Lakehouse, feed: Feed) -> DataFrame:
    """Stream a feed's files as `raw_line`, `landed_at` and `source_file_path`."""
    landing_dir = lake.landing_folder(feed.name)
    HadoopFileSystem(lake.spark, landing_dir).make_folder(landing_dir)
    lines_df = (
        create_file_stream_reader(lake.spark, lake.config.max_bytes_per_batch)
        .text(landing_dir)
        .select(
            "value",
            relative_landing_path(lake).alias("path"),
            "_metadata.file_modification_time",
        )
        .withColumn("parent", substring_index(substring_index("path", "/", -2), "/", 1))
    )

    parent = col("parent")
    delivery = when(
        parent.startswith(_RESTORED_DIR_PREFIX),
        substr(parent, lit(len(_RESTORED_DIR_PREFIX) + 1)),
    )
    arrival_time = timestamp_micros(substring_index(delivery, "_", 1).try_cast("long"))
    original_path = _percent_decode(substr(delivery, instr(delivery, "_") + 1))
    return lines_df.select(
        col("value").alias("raw_line"),
        coalesce(arrival_time, "file_modification_time").alias("landed_at"),
        coalesce(original_path, "path").alias("source_file_path"),
    )


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each non-blank `raw_line`, adding `source_name`, the feed's typed fields and `reason`.

    A field that is missing or cannot be cast becomes null without affecting the other fields.
    `reason` is null for a valid line, otherwise the first match of `not_json_object`,
    `missing_key`, `bad_timestamp` and `bad_<numeric field>`. Only invalid lines retain `raw_line`.
    """
    raw_types = {
        n: "variant" if dtype == "double" else "string"
        for n, dtype in feed.fields.items()
    }
    raw_types |= {alias: raw_types[name] for alias, name in feed.aliases.items()}
    line = col("raw_line")
    # Predicate pushdown stops at a generator, so downstream filters cannot repeat the parse.
    parsed_df = lines_df.filter(json_lines.has_content(line)).withColumn(
        "_record", explode(array(json_lines.parse_json_record(line, raw_types)))
    )

    record = col("_record")
    raw_cols = {name: record[name] for name in feed.fields}
    raw_cols |= {
        name: coalesce(record[name], record[alias])
        for alias, name in feed.aliases.items()
    }
    field_types = feed.fields.items()
    timestamp_cols = {
        name: read_instant(raw_cols[name])
        for name, dtype in field_types
        if dtype == "timestamp"
    }
    numeric_cols = {
        name: json_lines.variant_to_double(raw_cols[name])
        for name, dtype in field_types
        if dtype == "double"
    }

    reason = when(record.isNull(), "not_json_object").when(
        raw_cols[feed.key].isNull(), "missing_key"
    )
    for name in timestamp_cols:
        reason = reason.when(raw_cols[name].isNotNull() & isnull(name), "bad_timestamp")
    for name in numeric_cols:
        reason = reason.when(
            json_lines.has_json_value(raw_cols[name]) & isnull(name), f"bad_{name}"
        )
    typed_df = (
        parsed_df.withColumns(raw_cols | timestamp_cols | numeric_cols)
        .withColumn("reason", reason)
        .drop("_record")
    )
    return typed_df.withColumns(
        {
            "raw_line": when(col("reason").isNotNull(), line),
            "source_name": lit(feed.name),
        }
    )


def undeclared_fields(line: Column, feed: Feed) -> Column:
    """Return a line's non-null fields outside the feed's schema, as a map of name to JSON text."""
    extra_fields = map_filter(
        json_lines.parse_json_map(line),
        lambda name, value: ~name.isin(*feed.fields, *feed.aliases)
        & json_lines.has_json_value(value),
    )
    return transform_values(extra_fields, lambda _, value: to_json(value))


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Unlike form decoding, plus signs are preserved."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
