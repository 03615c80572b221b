"""Materialized view definitions. The views are refreshed by `tillhouse.jobs.views`."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse import catalog
from tillhouse.functions.money import cents
from tillhouse.functions.sketches import LOG2_REGISTERS, hash_for_sketch
from tillhouse.functions.time import month_start, utc_hour
from tillhouse.plans.dimensions import with_category
from tillhouse.plans.orders import order_fact
from tillhouse.storage.spec import PartitionGranularity, TableSpec


@dataclass(frozen=True, eq=False)
class MaterializedView:
    """An aggregate of a date-partitioned `fact`, stored in `table` and grouped by its keys.

    `members` projects the fact, joined to the optional `dimension`, to pre-aggregation rows with
    only the grouping columns, the fact's key and the inputs to `measures` (SQL aggregates). A
    group is stale if and only if one of these rows has changed. `period` is the grouping column
    that identifies the day or month of a group's fact rows, depending on `grain`.
    """

    table: TableSpec
    fact: TableSpec
    members: Callable[..., DataFrame]
    measures: Mapping[str, str]
    period: str
    grain: PartitionGranularity = "day"
    dimension: TableSpec | None = None

    @property
    def name(self) -> str:
        return self.table.name.partition(".")[2]

    @property
    def inputs(self) -> list[TableSpec]:
        """The source tables passed to `members`, in argument order."""
        return [self.fact, self.dimension] if self.dimension else [self.fact]

    def aggregate(self, member_rows: DataFrame) -> DataFrame:
        """Group `member_rows` by the table's keys and compute the measures."""
        measures = (expr(sql).alias(name) for name, sql in self.measures.items())
        return member_rows.groupBy(*self.table.keys).agg(*measures)

    def compute(self, *inputs: DataFrame) -> DataFrame:
        """Compute the full view from the given input DataFrames."""
        return self.aggregate(self.members(*inputs))


def _orders_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    enriched = with_category(orders, products, "order_date")
    month = month_start("order_date").alias("month")
    return enriched.select("category", month, "order_id", "amount")


def _orders_by_region(orders: DataFrame, customers: DataFrame) -> DataFrame:
    month = month_start("order_date").alias("month")
    fact = order_fact(orders, customers)
    return fact.select("region", month, "order_id", "customer_id", "amount")


def _orders_by_status(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_date", "order_status", "order_id", cents("amount").alias("cents")
    )


def _events_by_day(events: DataFrame) -> DataFrame:
    return events.select("event_date", "event_type", "event_id", "customer_id")


def _prepare_sketch_events(events: DataFrame) -> DataFrame:
    dated_events = _events_by_day(events).filter(col("event_date").isNotNull())
    return dated_events.withColumn("customer_id", hash_for_sketch("customer_id"))


def _events_by_hour(events: DataFrame) -> DataFrame:
    hour = utc_hour("event_timestamp").alias("hour_start")
    return events.select(hour, "event_type", "event_id", "customer_id")


def _events_by_category(events: DataFrame, products: DataFrame) -> DataFrame:
    enriched = with_category(
        events.dropna(subset=["product_id"]), products, "event_date", "left"
    )
    return enriched.select("event_date", "category", "event_type", "event_id")


# The facts have one row per order and each order matches at most one product version, so count(*)
# equals the distinct order count and avoids a shuffle on order_id.
_REVENUE_MEASURES = {"total_revenue": "sum(amount)", "order_count": "count(*)"}

# Both revenue views read Silver orders, which equal the order fact without the region column.
CATEGORY_REVENUE = MaterializedView(
    table=catalog.MV_REVENUE_BY_CATEGORY,
    fact=catalog.SILVER_ORDERS,
    members=_orders_by_category,
    measures=_REVENUE_MEASURES,
    period="month",
    grain="month",
    dimension=catalog.DIM_PRODUCT,
)
REGION_REVENUE = MaterializedView(
    table=catalog.MV_REVENUE_BY_REGION,
    fact=catalog.SILVER_ORDERS,
    members=_orders_by_region,
    measures={**_REVENUE_MEASURES, "unique_customers": "count(DISTINCT customer_id)"},
    period="month",
    grain="month",
    dimension=catalog.SILVER_CUSTOMERS,
)
CART_FUNNEL = MaterializedView(
    table=catalog.MV_CART_FUNNEL,
    fact=catalog.FACT_CLICKSTREAM,
    members=_events_by_day,
    measures={"unique_users": "count(DISTINCT customer_id)", "event_count": "count(*)"},
    period="event_date",
)
FUNNEL_SKETCHES = MaterializedView(
    table=catalog.MV_FUNNEL_SKETCHES,
    fact=catalog.FACT_CLICKSTREAM,
    members=_prepare_sketch_events,
    measures={
        "event_count": "count(*)",
        "users": f"hll_sketch_agg(customer_id, {LOG2_REGISTERS})",
    },
    period="event_date",
)
HOURLY_FUNNEL = MaterializedView(
    table=catalog.MV_HOURLY_FUNNEL,
    fact=catalog.SILVER_EVENTS,
    members=_events_by_hour,
    measures={
        "event_count": "count(DISTINCT event_id)",
        "unique_users": "count(DISTINCT customer_id)",
    },
    period="hour_start",
)
CATEGORY_ACTIVITY = MaterializedView(
    table=catalog.MV_CATEGORY_ACTIVITY,
    fact=catalog.SILVER_EVENTS,
    members=_events_by_category,
    measures={"event_count": "count(DISTINCT event_id)"},
    period="event_date",
    dimension=catalog.DIM_PRODUCT,
)
ORDER_STATUS_TOTALS = MaterializedView(
    table=catalog.MV_ORDER_STATUS_TOTALS,
    fact=catalog.SILVER_ORDERS,
    members=_orders_by_status,
    measures={"order_count": "count(*)", "amount_cents": "coalesce(sum(cents), 0)"},
    period="order_date",
)
