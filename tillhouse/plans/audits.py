"""Reports on the data itself: what arrived, what became of it, and what does not add up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    percentile,
    sequence,
    struct,
    substring_index,
    weekday,
    when,
)

from tillhouse.catalog import ORDER_FIELDS
from tillhouse.config import Config
from tillhouse.feeds import ORDERS, Feed
from tillhouse.functions.comparison import any_of
from tillhouse.functions.time import utc_day
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.merge import table_changes
from tillhouse.operators.quality import checks_for
from tillhouse.plans.orders import LOAD, clean_each_load

# A day's volume is unusual if it is off by this factor from that of this many earlier weeks.
UNUSUAL_FACTOR = 2
COMPARED_WEEKS = 4


def file_audit(bronze: DataFrame, key: str, record_time: str) -> DataFrame:
    """What each landing file delivered. A `load_count` above 1 means it was loaded again."""
    file = "source_file_path"
    per_load = bronze.groupBy(file, LOAD).agg(
        count("*").alias("rows"),
        count_if(col(key).isNull()).alias("null_keys"),
        F.min(record_time).alias("oldest"),
        F.max(record_time).alias("newest"),
    )
    # This is the only shuffle that grows with the rows, so it carries nothing but file and key.
    keys = bronze.groupBy(file).agg(count_distinct(key).alias("keys"))
    return (
        per_load.unionByName(keys, allowMissingColumns=True)
        .groupBy(file)
        .agg(
            F.sum("rows").alias("row_count"),
            count(LOAD).alias("load_count"),
            F.min(LOAD).alias("first_loaded"),
            F.max(LOAD).alias("last_loaded"),
            F.sum("keys").alias("distinct_keys"),
            F.sum("null_keys").alias("null_key_rows"),
            F.min("oldest").alias("oldest_record"),
            F.max("newest").alias("newest_record"),
        )
    )


def load_health(bronze: DataFrame) -> DataFrame:
    """Every day from a table's first load to its last, with a `finding` if it looks wrong.

    A day has had `no_load`, or a `low_volume` or `high_volume` against `usual_rows`: the median
    of the same weekday in the weeks before. Row checks cannot see rows that never came.
    """
    daily = (
        bronze.groupBy(LOAD)
        .count()
        .groupBy(utc_day(LOAD).alias("load_date"))
        .agg(count("*").alias("load_count"), F.sum("count").alias("row_count"))
    )
    span = daily.agg(sequence(F.min("load_date"), F.max("load_date")).alias("days"))
    days = span.select(explode("days").alias("load_date")).join(
        daily, "load_date", "left"
    )

    weekdays = Window.partitionBy(weekday("load_date")).orderBy("load_date")
    median = percentile("row_count", 0.5).over(
        weekdays.rowsBetween(-COMPARED_WEEKS, -1)
    )
    rows = col("row_count")
    usual = col("usual_rows")
    finding = (
        when(col("load_count") == 0, "no_load")
        .when(rows * UNUSUAL_FACTOR < usual, "low_volume")
        .when(rows > usual * UNUSUAL_FACTOR, "high_volume")
    )
    return (
        days.fillna(0).withColumn("usual_rows", median).withColumn("finding", finding)
    )


def conflicting_deliveries(bronze: DataFrame, feed: Feed) -> DataFrame:
    """The keys whose rows disagree, with the `differing_fields` joined by commas.

    It is meant for feeds whose records never change. Null differs from any value, and rows without
    a key are left out. A key that is sent without end is reduced before the shuffle.
    """
    rows = count("*")

    def varies(name: str) -> Column:
        return (F.min(name) < F.max(name)) | count(name).between(1, rows - 1)

    differing = (when(varies(name), name) for name in feed.fields if name != feed.key)
    return (
        bronze.filter(col(feed.key).isNotNull())
        .groupBy(feed.key)
        .agg(
            concat_ws(",", *differing).alias("differing_fields"),
            rows.alias("deliveries"),
            F.min(LOAD).alias("first_loaded"),
            F.max(LOAD).alias("last_loaded"),
        )
        .filter(col("differing_fields") != "")
    )


def gate_preview(bronze: DataFrame, config: Config) -> DataFrame:
    """Whether each Bronze load would pass the strict Silver gate, and by how many rows it fails."""
    checks = checks_for(config.rules[ORDERS.name])
    unchecked = lit(False)
    received = bronze.groupBy(LOAD).agg(count("*").alias("rows_in"))
    cleaned = (
        clean_each_load(bronze)
        .groupBy(LOAD)
        .agg(
            count("*").alias("rows_cleaned"),
            count_if(checks.get("null_customer_id", unchecked)).alias(
                "null_customer_ids"
            ),
            count_if(checks.get("min_amount", unchecked)).alias("negative_amounts"),
            count_if(any_of(checks.values())).alias("bad_rows"),
        )
    )
    loads = received.join(cleaned, LOAD, "left").fillna(0)
    return loads.withColumn("passed", col("bad_rows") == 0).drop("bad_rows")


def row_accounting(bronze: DataFrame, config: Config) -> DataFrame:
    """Each load's rows split into rejected, superseded and those that stand in Silver."""
    is_rejected = any_of(ORDERS.checks(config).values())
    received = bronze.groupBy(LOAD).agg(
        count("*").alias("bronze_rows"), count_if(is_rejected).alias("rejected_rows")
    )
    standing = (
        ORDERS.latest_rows(bronze, config)
        .groupBy(LOAD)
        .agg(count("*").alias("silver_rows"), F.sum("amount").alias("silver_amount"))
    )
    loads = received.join(standing, LOAD, "left").fillna(0)
    return loads.selectExpr(
        LOAD,
        "bronze_rows",
        "rejected_rows",
        "bronze_rows - rejected_rows - silver_rows AS superseded_rows",
        "silver_rows",
        "silver_amount",
    )


def held_back_orders(quarantine: DataFrame, silver: DataFrame) -> DataFrame:
    """The orders that Silver lacks, or has in an outdated version, because a row was rejected.

    Most of a quarantine needs no attention, as a valid version has since taken the bad one's
    place. This is the rest, each order with its latest rejected row's reasons and origin.
    """
    rejected = quarantine.filter(col(ORDERS.key).isNotNull()).select(
        ORDERS.key, "failed_rules", "updated_at", "source_file_path", LOAD
    )
    latest = latest_per_key(rejected, [ORDERS.key], ["updated_at", LOAD])
    standing = silver.select(ORDERS.key, struct("updated_at").alias("standing"))
    finding = when(col("standing").isNull(), "missing_in_silver").when(
        struct("updated_at") > col("standing"), "outdated_in_silver"
    )
    return (
        latest.join(standing, ORDERS.key, "left")
        .withColumns(
            {"silver_updated_at": col("standing.updated_at"), "finding": finding}
        )
        .filter(col("finding").isNotNull())
        .drop("standing")
    )


def reconcile_with_source(source_orders: DataFrame, silver: DataFrame) -> DataFrame:
    """The orders on which Silver and the order system disagree, and the likely cause.

    A watermark extract sees neither deletes nor edits that leave `updated_at` alone.
    """
    source = source_orders.select(*ORDER_FIELDS).withColumns(ORDERS.readings())
    source_time = col("new.updated_at")
    silver_time = col("old.updated_at")
    finding = (
        when(col("change_type") == "insert", "missing_in_silver")
        .when(col("change_type") == "delete", "deleted_in_source")
        .when(source_time.eqNullSafe(silver_time), "silent_edit")
        .when(silver_time.isNull() | (source_time > silver_time), "source_newer")
        .otherwise("silver_newer")
    )
    return table_changes(silver.select(*ORDER_FIELDS), source, [ORDERS.key]).select(
        ORDERS.key,
        finding.alias("finding"),
        source_time.alias("source_updated_at"),
        silver_time.alias("silver_updated_at"),
    )


def orphans(
    orders: DataFrame,
    events: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """The ids that orders, events and payments point to but that do not exist, with row counts.

    Pointers are counted per id before they are looked up, so a hot id is a single row by then.
    """

    def pointers(rows: DataFrame, origin: str, columns: list[str]) -> DataFrame:
        return rows.unpivot([], columns, "column", "id").withColumn(
            "origin", lit(origin)
        )

    def ids(rows: DataFrame, column: str) -> DataFrame:
        return rows.select(
            lit(column).alias("column"), col(column).alias("id")
        ).distinct()

    pointing = [
        pointers(orders, "order", ["customer_id", "product_id"]),
        pointers(events, "event", ["customer_id", "product_id"]),
        pointers(payments, "payment", ["order_id"]),
    ]
    existing = [
        ids(customers, "customer_id"),
        ids(products, "product_id"),
        ids(orders, "order_id"),
    ]
    all_pointers = reduce(DataFrame.unionByName, pointing).dropna()
    counted = all_pointers.groupBy("origin", "column", "id").count()
    missing = counted.join(
        reduce(DataFrame.unionByName, existing), ["column", "id"], "left_anti"
    )
    return missing.select(
        concat_ws("_", "origin", substring_index("column", "_", 1)).alias("relation"),
        col("id").alias("missing_id"),
        col("count").alias("row_count"),
    )
