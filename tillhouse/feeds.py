"""Definitions of the keyed Bronze feeds, including how each is validated and deduplicated."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse import catalog
from tillhouse.config import Config
from tillhouse.functions.time import read_day, utc_day
from tillhouse.operators import quality
from tillhouse.operators.dedup import latest_per_key
from tillhouse.storage.spec import TableSpec


@dataclass(frozen=True, eq=False)
class Feed:
    """Defines how raw records in `bronze` are deduplicated to one row per `key` in `target`.

    `precedence` orders the versions of a key and covers every column, so ties are broken
    deterministically. `readings` parse raw columns before validation and ranking; `derived`
    columns are added after deduplication. `aliases` map alternative source names to field names.
    """

    name: str
    key: str
    fields: Mapping[str, str]
    precedence: tuple[str, ...]
    bronze: TableSpec
    quarantine: TableSpec
    target: TableSpec
    readings: Callable[[], dict[str, Column]] = dict
    derived: Callable[[], dict[str, Column]] = dict
    aliases: Mapping[str, str] = field(default_factory=dict)

    def checks(self, config: Config) -> quality.Checks:
        """Build the configured data quality checks for this feed's raw rows."""
        return quality.build_checks(config.rules[self.name], self.readings())

    def valid_rows(self, raw_df: DataFrame, config: Config) -> DataFrame:
        """Return all versions that pass the quality checks, with raw columns parsed."""
        return quality.accepted(raw_df, self.checks(config)).withColumns(
            self.readings()
        )

    def rejected_rows(self, raw_df: DataFrame, config: Config) -> DataFrame:
        """Return the rows that fail the checks, with their raw values and rejection reasons."""
        return quality.get_rejected_rows(raw_df, self.checks(config))

    def latest_rows(self, raw_df: DataFrame, config: Config) -> DataFrame:
        """Return the latest valid version of each key. Invalid rows never supersede valid ones."""
        valid_df = self.valid_rows(
            raw_df.select(*self.fields, *catalog.INGESTION_FIELDS), config
        )
        return latest_per_key(valid_df, [self.key], self.precedence).withColumns(
            self.derived()
        )


def _build_precedence(
    fields: Mapping[str, str], key: str, timestamp_column: str
) -> tuple[str, ...]:
    """Return the sort columns: source timestamp, ingestion fields, then the rest as declared."""
    return (
        timestamp_column,
        *catalog.INGESTION_FIELDS,
        *(name for name in fields if name not in (key, timestamp_column)),
    )


ORDERS = Feed(
    name="orders",
    key="order_id",
    fields=catalog.ORDER_FIELDS,
    precedence=_build_precedence(catalog.ORDER_FIELDS, "order_id", "updated_at"),
    bronze=catalog.BRONZE_ORDERS,
    quarantine=catalog.QUARANTINED_ORDERS,
    target=catalog.SILVER_ORDERS,
    readings=lambda: {"order_date": read_day(col("order_date"))},
    aliases={"cust_id": "customer_id"},
)
CLICKSTREAM = Feed(
    name="clickstream",
    key="event_id",
    fields=catalog.EVENT_FIELDS,
    precedence=_build_precedence(catalog.EVENT_FIELDS, "event_id", "event_timestamp"),
    bronze=catalog.BRONZE_CLICKSTREAM,
    quarantine=catalog.QUARANTINED_EVENTS,
    target=catalog.FACT_CLICKSTREAM,
    derived=lambda: {"event_date": utc_day("event_timestamp")},
)
CUSTOMERS = Feed(
    name="customers",
    key="customer_id",
    fields=catalog.CUSTOMER_FIELDS,
    precedence=_build_precedence(catalog.CUSTOMER_FIELDS, "customer_id", "updated_at"),
    bronze=catalog.BRONZE_CUSTOMERS,
    quarantine=catalog.QUARANTINED_CUSTOMERS,
    target=catalog.SILVER_CUSTOMERS,
)
PAYMENTS = Feed(
    name="payments",
    key="payment_id",
    fields=catalog.PAYMENT_FIELDS,
    precedence=_build_precedence(catalog.PAYMENT_FIELDS, "payment_id", "updated_at"),
    bronze=catalog.BRONZE_PAYMENTS,
    quarantine=catalog.QUARANTINED_PAYMENTS,
    target=catalog.SILVER_PAYMENTS,
)

FEEDS = {feed.name: feed for feed in (ORDERS, CLICKSTREAM, CUSTOMERS, PAYMENTS)}
