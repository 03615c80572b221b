"""Order transformations: batch cleaning, the order fact and historical queries over Bronze."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    current_timestamp,
    datediff,
    explode,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
)

from tillhouse.catalog import FACT_ORDERS, LINEAGE_FIELDS, ORDER_FIELDS
from tillhouse.config import Config
from tillhouse.feeds import ORDERS
from tillhouse.functions.comparison import any_field_differs
from tillhouse.functions.money import cents
from tillhouse.functions.time import HOUR, to_micros, utc_day
from tillhouse.operators.conform import resolve_aliases
from tillhouse.operators.dedup import latest_per_key, latest_per_key_history
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import full_join_by_key
from tillhouse.operators.sequences import (
    detect_state_changes,
    aggregate_trailing_events,
)
from tillhouse.storage.scratch import materialize

LOAD = "ingestion_timestamp"
COMMIT = "commit_timestamp"
ORDER_VALUE_COLUMNS = [name for name in ORDER_FIELDS if name != ORDERS.key]


def clean_and_dedup(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the latest raw row per order, drop rows with a null date, then parse the date.

    Unlike `ORDERS.latest_rows`, this deduplicates before validating: an invalid row never falls
    back to an older version, so the result reflects the latest source record. `within` lists
    additional columns to partition the deduplication by.
    """
    keyed_rows = resolve_aliases(raw, ORDERS.aliases).filter(
        col(ORDERS.key).isNotNull()
    )
    precedence = [name for name in ORDERS.precedence if name in keyed_rows.columns]
    return (
        latest_per_key(
            keyed_rows.select(ORDERS.key, *precedence),
            [ORDERS.key, *within],
            precedence,
        )
        .filter(col("order_date").isNotNull())
        .withColumns({**ORDERS.readings(), "processed_timestamp": current_timestamp()})
    )


def clean_each_load(raw: DataFrame) -> DataFrame:
    """Clean each Bronze load independently and drop rows with an unparseable date."""
    return clean_and_dedup(raw, within=[LOAD]).filter(col("order_date").isNotNull())


def order_fact(
    orders: DataFrame, customers: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Enrich every order with its customer's latest region, which is null for unknown customers."""
    regions = customers.select("customer_id", "region")
    return lookup_join(orders, regions, ["customer_id"]).select(
        *FACT_ORDERS.columns, *extra_columns
    )


def label_fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each order fact row in `after` with its `change_type` relative to `before`.

    The type is `inserted`, `moved` (date changed), `updated` (any other change) or `unchanged`.
    """
    value_columns = [name for name in FACT_ORDERS.columns if name != ORDERS.key]
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(any_field_differs(old, new, ["order_date"]), "moved")
        .when(any_field_differs(old, new, value_columns), "updated")
        .otherwise("unchanged")
    )
    joined = full_join_by_key(before, after, [ORDERS.key]).filter(new.isNotNull())
    return joined.select(ORDERS.key, "new.*", change_type.alias("change_type"))


def orders_as_of(bronze: DataFrame, as_of: datetime, config: Config) -> DataFrame:
    """Reconstruct Silver orders from the loads before `as_of`, with file and load lineage."""
    ingested = bronze.filter(col(LOAD) < as_of).select(*ORDER_FIELDS, *LINEAGE_FIELDS)
    return latest_per_key(
        ORDERS.valid_rows(ingested, config), [ORDERS.key], ORDERS.precedence
    )


def order_timeline(bronze: DataFrame, config: Config) -> DataFrame:
    """Return every Silver version of each order, with the loads that created and superseded it."""
    valid = ORDERS.valid_rows(bronze.select(*ORDER_FIELDS, LOAD), config)
    return latest_per_key_history(valid, [ORDERS.key], ORDERS.precedence, LOAD)


def build_change_feed(timeline: DataFrame) -> DataFrame:
    """Emit an `insert` row for each new order, and preimage and postimage rows for each update."""

    def build_row_image(side: str, change_type: Column) -> Column:
        values = (col(side)[name].alias(name) for name in ORDER_VALUE_COLUMNS)
        return struct(change_type.alias("change_type"), ORDERS.key, *values)

    is_update = col("old").isNotNull()
    row_images = array(
        build_row_image("old", when(is_update, "update_preimage")),
        build_row_image("new", when(is_update, "update_postimage").otherwise("insert")),
    )
    changes = timeline.select(COMMIT, inline(row_images))
    return changes.filter(col("change_type").isNotNull())


def status_transitions(bronze: DataFrame, config: Config) -> DataFrame:
    """Count order status transitions and measure the time spent in the previous status."""
    versions = _get_valid_status_versions(bronze, config).select(
        ORDERS.key, "order_status", "updated_at"
    )
    changes = detect_state_changes(versions, ORDERS.key, "updated_at", "order_status")
    transitions = changes.filter(col("previous").isNotNull())
    hours = (
        unix_micros("updated_at") - unix_micros("previous.updated_at")
    ) / to_micros(HOUR)
    return transitions.groupBy(
        col("previous.order_status").alias("from_status"),
        col("order_status").alias("to_status"),
    ).agg(
        count("*").alias("transition_count"),
        count_distinct(ORDERS.key).alias("order_count"),
        avg(hours).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
    )


def daily_backlog(bronze: DataFrame, config: Config) -> DataFrame:
    """Compute end-of-day order count, value and age by status, for every day with a change.

    To avoid exploding each order into one row per day, orders contribute deltas to a cohort (the
    orders that entered the same status on the same day), and cohort totals are forward-filled.
    """
    deltas = materialize(
        _compute_backlog_deltas(_get_valid_status_versions(bronze, config))
    )
    # The calendar has only one row per day with a change.
    day_number = row_number().over(Window.orderBy("report_date"))
    calendar = deltas.select("report_date").distinct().withColumn("number", day_number)
    calendar = calendar.withColumn(
        "last_number", F.max("number").over(Window.partitionBy())
    )

    cohort_window = Window.partitionBy("order_status", "since").orderBy("number")
    cohorts = deltas.join(calendar, "report_date").select(
        *("order_status", "since", "number"),
        F.sum("orders").over(cohort_window).alias("orders"),
        F.sum("cents").over(cohort_window).alias("cents"),
        coalesce(lead("number").over(cohort_window) - 1, "last_number").alias("until"),
    )
    order_count = col("orders")
    age_days = datediff("report_date", "since")
    return (
        cohorts.filter(order_count > 0)
        .withColumn("number", explode(sequence("number", "until")))
        .join(calendar, "number")
        .groupBy("report_date", "order_status")
        .agg(
            F.sum(order_count).alias("order_count"),
            F.sum("cents").alias("amount_cents"),
            F.sum(when(age_days == 0, order_count).otherwise(0)).alias("entered_count"),
            (F.sum(order_count * age_days) / F.sum(order_count)).alias("mean_age_days"),
            F.max(age_days).alias("max_age_days"),
        )
    )


def browsing_before_orders(
    bronze: DataFrame, events: DataFrame, config: Config, lookback: timedelta
) -> DataFrame:
    """For each order, summarize its customer's events in the `lookback` window up to placement."""
    placed_orders = (
        ORDERS.valid_rows(bronze.select(*ORDER_FIELDS, LOAD), config)
        .groupBy(ORDERS.key)
        .agg(
            F.max(struct(*ORDERS.precedence)).alias("latest"),
            F.min("updated_at").alias("placed_at"),
        )
        .select(ORDERS.key, "latest.customer_id", "latest.product_id", "placed_at")
    )
    probes = placed_orders.selectExpr(
        "customer_id AS key",
        "product_id AS item",
        "placed_at AS time",
        f"{ORDERS.key} AS probe",
    )
    customer_events = events.dropna(subset=["customer_id", "event_timestamp"]).select(
        col("customer_id").alias("key"),
        when(col("event_type") == "page_view", col("product_id")).alias("item"),
        col("event_timestamp").alias("time"),
        struct("event_id", "event_type").alias("event"),
    )
    return aggregate_trailing_events(probes, customer_events, lookback).selectExpr(
        f"probe AS {ORDERS.key}",
        "key AS customer_id",
        "item AS product_id",
        "time AS placed_at",
        "events AS event_count",
        "item_events AS product_views",
        "first AS first_view_at",
        "last.event.event_id AS last_event_id",
        "last.event.event_type AS last_event_type",
        "last.time AS last_event_at",
    )


def _get_valid_status_versions(bronze: DataFrame, config: Config) -> DataFrame:
    """Return valid versions with a status and update time, deduplicated by order and time."""
    valid = ORDERS.valid_rows(bronze.select(*ORDER_FIELDS, LOAD), config)
    status_updates = valid.dropna(subset=["order_status", "updated_at"])
    return latest_per_key(status_updates, [ORDERS.key, "updated_at"], ORDERS.precedence)


def _compute_backlog_deltas(versions: DataFrame) -> DataFrame:
    """Compute the daily net change in `orders` and `cents` per (`order_status`, `since`) cohort."""
    amount_cents = coalesce(cents("amount"), lit(0)).alias("cents")
    daily_states = versions.groupBy(
        ORDERS.key, utc_day("updated_at").alias("report_date")
    ).agg(
        F.max(struct("updated_at", "order_status", amount_cents)).alias("last"),
        (F.min("order_status") != F.max("order_status")).alias("is_mixed"),
    )
    order_window = Window.partitionBy(ORDERS.key).orderBy("report_date")
    status = col("last.order_status")
    status_changed = col("is_mixed") | ~status.eqNullSafe(
        lag(status).over(order_window)
    )
    status_since = F.max("entered").over(order_window).alias("since")
    sign = 2 * col("pos") - 1
    return (
        daily_states.withColumn("entered", when(status_changed, col("report_date")))
        .select(ORDERS.key, "report_date", status, status_since, "last.cents")
        .withColumn("state", struct("order_status", "since", "cents"))
        .withColumn("before", lag("state").over(order_window))
        .select(
            "report_date", posexplode(array("before", "state")).alias("pos", "state")
        )
        .filter(col("state").isNotNull())
        .groupBy("state.order_status", "state.since", "report_date")
        .agg(
            F.sum(sign).alias("orders"), F.sum(sign * col("state.cents")).alias("cents")
        )
    )
