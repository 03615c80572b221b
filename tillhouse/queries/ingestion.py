"""Ingestion from source systems and landing files into Bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from tillhouse import catalog
from tillhouse.feeds import CLICKSTREAM, ORDERS, Feed
from tillhouse.functions.time import utc_today
from tillhouse.jobs.screening import validate_landed_lines
from tillhouse.operators.conform import create_literal_df
from tillhouse.queries.shop import Shop
from tillhouse.sources import extract, schema_drift
from tillhouse.sources.landing import parse_lines, restore_landing_files
from tillhouse.sources.watermarks import initialize_watermarks, read_all_watermarks
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming import typed_events
from tillhouse.streaming.bronze import load_landed_files


def orders_incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract orders changed since the watermark; return the landed rows and the new watermark.

    Only rows strictly after the watermark are extracted. They are written as raw JSON lines before
    the watermark is saved, so a retry cannot lose data.
    """
    shop = Shop(spark, data_dir)
    lake = _create_lakehouse_with_watermarks(shop)
    run = extract.extract_changes(lake, shop.source, ORDERS.name, utc_today())
    return extract.read_extract(lake, run).withColumn(
        "new_watermark", lit(run.last_watermark)
    )


def orders_extract_with_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract orders with a lookback, skipping versions already in Bronze or the landing zone.

    `recovered` flags the versions that an extract without a lookback would have missed.
    """
    shop = Shop(spark, data_dir)
    lake = _create_lakehouse_with_watermarks(shop)
    version_keys = ["order_id", "updated_at"]
    landed_df = parse_lines(shop.raw("order_landing"), ORDERS).select(*version_keys)
    existing_df = shop.raw("bronze_orders").select(*version_keys).unionByName(landed_df)
    run = extract.extract_with_lookback(
        lake, shop.source, ORDERS.name, utc_today(), existing_df
    )
    is_recovered = col("updated_at") <= run.previous_watermark
    return extract.read_extract(lake, run).withColumn("recovered", is_recovered)


def sources_watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all configured extracts; return each source's old and new watermark and row count.

    A source's first extract starts from the Unix epoch. The watermark is unchanged for sources
    with no new rows or no configured extract.
    """
    shop = Shop(spark, data_dir)
    lake = _create_lakehouse_with_watermarks(shop)
    results = extract.extract_all(lake, shop.source, utc_today())
    runs_df = create_literal_df(
        spark,
        [
            (run.source_name, run.previous_watermark, run.rows_extracted)
            for run in results
        ],
        {
            "source_name": "string",
            "previous_watermark": "timestamp",
            "rows_extracted": "bigint",
        },
    )
    return runs_df.join(read_all_watermarks(lake), "source_name", "full").selectExpr(
        "source_name",
        "coalesce(previous_watermark, last_watermark) AS previous_watermark",
        "coalesce(last_watermark, previous_watermark) AS last_watermark",
        "coalesce(rows_extracted, 0) AS rows_extracted",
    )


def bronze_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order landing files into an empty Bronze table as raw rows with lineage columns.

    Every non-blank line becomes a row, with nulls for unparseable values, so that downstream
    layers can always be rebuilt from Bronze.
    """
    bronze_df = _load_into_empty_bronze(Shop(spark, data_dir), ORDERS, "order_landing")
    return bronze_df.select(*ORDERS.fields, "source_file_path")


def clickstream_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clickstream landing files into an empty Bronze table, each file exactly once.

    Malformed, duplicate and late-arriving records are all kept. The stream stops once all
    available files have been processed.
    """
    bronze_df = _load_into_empty_bronze(
        Shop(spark, data_dir), CLICKSTREAM, "clickstream_landing"
    )
    return bronze_df.select(*CLICKSTREAM.fields, "source_file_path")


def clickstream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clickstream files into Bronze and return the values of undeclared fields.

    Returns one row per line and undeclared key with a value. Preserving these values lets the
    tracker add fields at any time without job changes or data loss.
    """
    bronze_df = _load_into_empty_bronze(
        Shop(spark, data_dir), CLICKSTREAM, "clickstream_landing"
    )
    return schema_drift.extract_undeclared_values(bronze_df)


def clickstream_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and store the clickstream schema, recording when each field was first populated.

    Scans all lines instead of sampling, because a new field is initially sparse.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    schema_drift.store_inferred_schema(lake, shop.landed_lines("clickstream_landing"))
    return lake.read(catalog.INFERRED_EVENT_FIELDS)


def clickstream_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clickstream files with the inferred schema and select well-known added fields.

    Every added field is stored as a typed column. A selected field is null in all rows if it is
    missing from the schema or was inferred as a different type.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    restore_landing_files(lake, CLICKSTREAM, shop.raw("clickstream_landing"))
    typed_events.update_inferred_schema(lake)
    typed_events.load_typed_events(lake)

    inferred_cols = {}
    for field in typed_events.read_inferred_fields(lake):
        inferred_cols[field.sql_type, field.name] = (
            col(field.column) if field.kind != "struct" else None
        )
        for subfield in field.members:
            inferred_cols[subfield.sql_type, field.name, subfield.name] = col(
                field.column
            )[subfield.column]

    def get_typed_col(sql_type: str, *path: str) -> Column:
        return (
            lit(inferred_cols.get((sql_type, *path)))
            .cast(sql_type)
            .alias("_".join(path))
        )

    return lake.read(typed_events.read_typed_events_spec(lake)).select(
        *CLICKSTREAM.fields,
        "source_file_path",
        *(get_typed_col("string", name) for name in ("device", "referrer", "variant")),
        get_typed_col("double", "scroll_depth"),
        get_typed_col("bigint", "quantity"),
        get_typed_col("boolean", "consent"),
        *(get_typed_col("bigint", "screen", subfield) for subfield in ("w", "h")),
        array_join(get_typed_col("array<string>", "tags"), ",").alias("tag_list"),
    )


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed lines against their schemas; return the quarantined ones with a reason.

    Each invalid line includes its file and line number so that the producer can locate it. Valid
    lines are stored as typed rows.
    """
    shop = Shop(spark, data_dir)
    lake = shop.empty_lakehouse()
    validate_landed_lines(
        lake,
        shop.landed_lines("order_landing"),
        shop.landed_lines("clickstream_landing"),
    )
    return lake.read(catalog.INVALID_LINES)


def _create_lakehouse_with_watermarks(shop: Shop) -> Lakehouse:
    lake = shop.empty_lakehouse()
    initialize_watermarks(lake, shop.raw("ingestion_watermarks"))
    return lake


def _load_into_empty_bronze(shop: Shop, feed: Feed, archive_table: str) -> DataFrame:
    lake = shop.empty_lakehouse()
    restore_landing_files(lake, feed, shop.raw(archive_table))
    load_landed_files(lake, feed)
    return lake.read(feed.bronze)
