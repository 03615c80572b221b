"""Schemas and storage specs for all lakehouse tables, grouped by layer."""

from __future__ import annotations

from tillhouse.storage.spec import TableSpec

ORDER_FIELDS = {
    "order_id": "string",
    "customer_id": "string",
    "product_id": "string",
    "order_date": "string",
    "amount": "double",
    "order_status": "string",
    "updated_at": "timestamp",
}
EVENT_FIELDS = {
    "event_id": "string",
    "customer_id": "string",
    "event_type": "string",
    "product_id": "string",
    "event_timestamp": "timestamp",
}
CUSTOMER_FIELDS = {
    "customer_id": "string",
    "name": "string",
    "email": "string",
    "phone": "string",
    "region": "string",
    "customer_segment": "string",
    "updated_at": "timestamp",
}
PAYMENT_FIELDS = {
    "payment_id": "string",
    "order_id": "string",
    "amount": "double",
    "method": "string",
    "updated_at": "timestamp",
}
AD_SPEND_FIELDS = {
    "campaign_id": "string",
    "spend_date": "date",
    "channel": "string",
    "spend": "double",
}
PRODUCT_FIELDS = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
}
SNAPSHOT_FIELDS = {**PRODUCT_FIELDS, "updated_at": "timestamp", "snapshot_date": "date"}
ERASURE_REQUEST_FIELDS = {
    "request_id": "bigint",
    "customer_id": "string",
    "requested_at": "timestamp",
}

INGESTION_FIELDS = {"ingestion_timestamp": "timestamp"}
LINEAGE_FIELDS = {"source_file_path": "string", **INGESTION_FIELDS}
# Cleaned tables retain the ingestion timestamp as a tie-breaker against rows that arrive later.
_PROCESSING_FIELDS = {**INGESTION_FIELDS, "processed_timestamp": "timestamp"}
_VALIDITY_FIELDS = {
    "effective_start_date": "date",
    "effective_end_date": "date",
    "is_current": "boolean",
}
_TYPED_ORDER_FIELDS = {**ORDER_FIELDS, "order_date": "date"}
_REVENUE_MEASURES = {"total_revenue": "double", "order_count": "bigint"}
_LINE_POSITION_FIELDS = {"file_path": "string", "line_no": "bigint"}
_ERROR_FIELDS = {"reason": "string", "raw_line": "string"}

# Schema for an archive of landing files, one row per line.
LANDED_LINE_FIELDS = {
    **_LINE_POSITION_FIELDS,
    "raw_line": "string",
    "landed_at": "timestamp",
}


def _bronze(name: str, columns: dict[str, str], **extra_columns: str) -> TableSpec:
    """Build an append-only Bronze spec with optional columns for rows ingested from files.

    Malformed lines retain their raw text and the error `reason`.
    """
    optional = {**extra_columns, **_ERROR_FIELDS}
    return TableSpec(
        f"bronze.{name}",
        {**columns, **optional},
        optional=tuple(optional),
        append_only=True,
    )


def _quarantine_spec(name: str, columns: dict[str, str], **optional: str) -> TableSpec:
    columns = {**columns, "failed_rules": "string", **optional}
    return TableSpec(
        f"quarantine.{name}", columns, optional=tuple(optional), append_only=True
    )


def _view_spec(
    name: str, group_keys: dict[str, str], measures: dict[str, str]
) -> TableSpec:
    """Build a Gold materialized view spec keyed by its grouping columns.

    `refreshed_in` is the view version in which a row was last computed.
    """
    columns = {**group_keys, **measures, "refreshed_in": "bigint"}
    return TableSpec(f"gold.{name}", columns, keys=tuple(group_keys))


# Control: ingestion state and source metadata.

WATERMARKS = TableSpec(
    "control.ingestion_watermarks",
    {"source_name": "string", "last_watermark": "string", "updated_at": "timestamp"},
    keys=("source_name",),
    required=("source_name", "last_watermark"),
)
INFERRED_EVENT_FIELDS = TableSpec(
    "control.inferred_event_fields",
    {
        "field_name": "string",
        "inferred_type": "string",
        "value_count": "bigint",
        "first_landed_at": "timestamp",
        "is_declared": "boolean",
    },
    keys=("field_name",),
)
# Counts of observed value types for each top-level event field or nested object `member`.
EVENT_VALUE_KINDS = TableSpec(
    "control.event_value_kinds",
    {
        "field_name": "string",
        "member": "string",
        "kind": "string",
        "value_count": "bigint",
        "first_landed_at": "timestamp",
    },
)
# Tombstones for orders deleted at the source, with the timestamp of the last known version.
DELETED_ORDERS = TableSpec(
    "control.deleted_orders",
    {"order_id": "string", "updated_at": "timestamp", "deleted_at": "timestamp"},
    keys=("order_id",),
)
HANDLED_ERASURES = TableSpec(
    "control.handled_erasures",
    {**ERASURE_REQUEST_FIELDS, "handled_at": "timestamp"},
    append_only=True,
)
# Suppression list of hashed IDs and contact details, used to erase PII from matching rows.
# The hashes can be brute-forced, so this table is never exposed to readers.
ERASED_IDENTIFIERS = TableSpec("control.erased_identifiers", {"digest": "string"})

# Bronze: all raw data, as ingested.

BRONZE_ORDERS = _bronze("orders", {**ORDER_FIELDS, **LINEAGE_FIELDS})
BRONZE_CLICKSTREAM = _bronze(
    "clickstream_events",
    {**EVENT_FIELDS, **LINEAGE_FIELDS},
    extra_fields="map<string, string>",
)
BRONZE_CUSTOMERS = _bronze(
    "customers",
    {**CUSTOMER_FIELDS, **INGESTION_FIELDS},
    source_file_path="string",
    erased_at="timestamp",
)
BRONZE_PAYMENTS = _bronze(
    "payments", {**PAYMENT_FIELDS, **INGESTION_FIELDS}, source_file_path="string"
)
BRONZE_AD_SPEND = TableSpec(
    "bronze.ad_spend", {**AD_SPEND_FIELDS, **INGESTION_FIELDS}, append_only=True
)

# Quarantine: rejected rows and lines, with their failure reasons.

QUARANTINED_ORDERS = _quarantine_spec("orders", {**ORDER_FIELDS, **LINEAGE_FIELDS})
QUARANTINED_EVENTS = _quarantine_spec(
    "clickstream_events", {**EVENT_FIELDS, **LINEAGE_FIELDS}
)
QUARANTINED_CUSTOMERS = _quarantine_spec(
    "customers", {**CUSTOMER_FIELDS, **INGESTION_FIELDS}, erased_at="timestamp"
)
QUARANTINED_PAYMENTS = _quarantine_spec(
    "payments", {**PAYMENT_FIELDS, **INGESTION_FIELDS}
)
QUARANTINED_AD_SPEND = _quarantine_spec(
    "ad_spend", {**AD_SPEND_FIELDS, **INGESTION_FIELDS}
)
QUARANTINED_PRODUCTS = _quarantine_spec("products", SNAPSHOT_FIELDS)
QUARANTINED_LINES = TableSpec(
    "quarantine.landed_lines",
    {"source_name": "string", **_ERROR_FIELDS, **LINEAGE_FIELDS},
    append_only=True,
)

# Screening: results of on-demand validation of a full input. Each run overwrites the last.

ACCEPTED_ORDERS = TableSpec(
    "screening.accepted_orders", {**ORDER_FIELDS, **LINEAGE_FIELDS}
)
REJECTED_ORDERS = TableSpec("screening.quarantined_orders", QUARANTINED_ORDERS.columns)
VALID_ORDER_LINES = TableSpec(
    "screening.order_lines", {**_LINE_POSITION_FIELDS, **ORDER_FIELDS}
)
VALID_EVENT_LINES = TableSpec(
    "screening.event_lines", {**_LINE_POSITION_FIELDS, **EVENT_FIELDS}
)
INVALID_LINES = TableSpec(
    "screening.quarantined_lines",
    {"source_name": "string", **_LINE_POSITION_FIELDS, **_ERROR_FIELDS},
)

# Silver: typed and validated rows. Updates mostly affect recent rows, so partitioning by date
# lets an upsert avoid rewriting older partitions.

SILVER_ORDERS = TableSpec(
    "silver.orders",
    {**_TYPED_ORDER_FIELDS, **_PROCESSING_FIELDS},
    keys=("order_id",),
    required=("order_id", "customer_id", "order_date"),
    partition_by="order_date",
)
REPLAYED_ORDERS = TableSpec(
    "silver.orders_replayed",
    {**_TYPED_ORDER_FIELDS, **LINEAGE_FIELDS},
    keys=("order_id",),
)
ORDER_CHANGES = TableSpec(
    "silver.order_changes",
    {"commit_timestamp": "timestamp", "change_type": "string", **_TYPED_ORDER_FIELDS},
    append_only=True,
)
# The latest version of each order published to the change feed.
PUBLISHED_ORDERS = TableSpec(
    "silver.published_orders",
    {**_TYPED_ORDER_FIELDS, **INGESTION_FIELDS},
    keys=("order_id",),
    partition_by="order_date",
)
SILVER_CUSTOMERS = TableSpec(
    "silver.customers",
    {**CUSTOMER_FIELDS, **_PROCESSING_FIELDS},
    keys=("customer_id",),
    required=("customer_id",),
    defers_updates=True,
)
# Customers whose region has changed since the order fact table was last compacted.
NEW_REGIONS = TableSpec(
    "silver.new_regions",
    {"customer_id": "string", "region": "string"},
    keys=("customer_id",),
)
SILVER_PRODUCTS = TableSpec(
    "silver.products",
    {**SNAPSHOT_FIELDS, "processed_timestamp": "timestamp"},
    keys=("product_id",),
    required=("product_id", "snapshot_date"),
)
SILVER_PAYMENTS = TableSpec(
    "silver.payments",
    {**PAYMENT_FIELDS, **_PROCESSING_FIELDS},
    keys=("payment_id",),
    required=("payment_id", "order_id"),
    partition_by="updated_at",
    grain="month",
)
SILVER_AD_SPEND = TableSpec(
    "silver.ad_spend", AD_SPEND_FIELDS, required=("spend_date", "channel")
)
# All event records, including redelivered duplicates, partitioned by event date.
SILVER_EVENTS = TableSpec(
    "silver.events",
    {**EVENT_FIELDS, "event_date": "date"},
    required=("event_id", "event_timestamp"),
    partition_by="event_date",
)
# Distinct event IDs, product IDs and event types for sessions longer than a day.
LONG_VISIT_ITEMS = TableSpec(
    "silver.long_visit_items",
    {
        "customer_id": "string",
        "kind": "string",
        "item": "string",
        "seen_at": "timestamp",
        "counted_in": "bigint",
    },
    partition_by="seen_at",
    grain="month",
)
# Join state: checkout events and pending orders, retained while a match may still arrive.
CHECKOUT_SIGNALS = TableSpec(
    "silver.checkout_signals",
    {
        "event_id": "string",
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "happened_at": "timestamp",
    },
    required=("customer_id", "product_id", "happened_at"),
    partition_by="happened_at",
)

# Gold: dimensions, facts and dashboard aggregates.

DIM_PRODUCT = TableSpec(
    "gold.dim_product",
    {**PRODUCT_FIELDS, **_VALIDITY_FIELDS},
    required=("product_id", "effective_start_date", "is_current"),
)
DIM_LISTED_PRODUCT = TableSpec(
    "gold.dim_listed_product", DIM_PRODUCT.columns, required=DIM_PRODUCT.required
)
DIM_CUSTOMER = TableSpec(
    "gold.dim_customer",
    {
        "customer_id": "string",
        "name": "string",
        "region": "string",
        "customer_segment": "string",
        **_VALIDITY_FIELDS,
    },
    required=("customer_id", "effective_start_date", "is_current"),
)
FACT_ORDERS = TableSpec(
    "gold.fact_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "order_date": "date",
        "amount": "double",
        "order_status": "string",
        "region": "string",
    },
    keys=("order_id",),
    required=("order_id", "customer_id", "order_date"),
    partition_by="order_date",
    corrected_by=NEW_REGIONS,
)
FACT_CLICKSTREAM = TableSpec(
    "gold.fact_clickstream",
    {**EVENT_FIELDS, "event_date": "date", **INGESTION_FIELDS},
    keys=("event_id",),
    required=("event_id",),
    partition_by="event_date",
)
FACT_MARKETING_SPEND = TableSpec(
    "gold.fact_marketing_spend",
    {
        "spend_date": "date",
        "channel": "string",
        "spend": "double",
        "campaign_count": "bigint",
    },
    keys=("spend_date", "channel"),
    required=("spend_date", "channel"),
)

MV_REVENUE_BY_CATEGORY = _view_spec(
    "mv_revenue_by_category_month",
    {"category": "string", "month": "timestamp"},
    _REVENUE_MEASURES,
)
MV_REVENUE_BY_REGION = _view_spec(
    "mv_revenue_by_region_month",
    {"region": "string", "month": "timestamp"},
    {**_REVENUE_MEASURES, "unique_customers": "bigint"},
)
MV_CART_FUNNEL = _view_spec(
    "mv_cart_funnel_daily",
    {"event_date": "date", "event_type": "string"},
    {"unique_users": "bigint", "event_count": "bigint"},
)
MV_HOURLY_FUNNEL = _view_spec(
    "mv_funnel_hourly",
    {"hour_start": "timestamp", "event_type": "string"},
    {"event_count": "bigint", "unique_users": "bigint"},
)
MV_CATEGORY_ACTIVITY = _view_spec(
    "mv_category_activity_daily",
    {"event_date": "date", "category": "string", "event_type": "string"},
    {"event_count": "bigint"},
)
MV_ORDER_STATUS_TOTALS = _view_spec(
    "mv_order_status_daily",
    {"order_date": "date", "order_status": "string"},
    {"order_count": "bigint", "amount_cents": "bigint"},
)
MV_FUNNEL_SKETCHES = _view_spec(
    "mv_funnel_sketches",
    {"event_date": "date", "event_type": "string"},
    {"event_count": "bigint", "users": "binary"},
)

SESSIONS = TableSpec(
    "gold.sessions",
    {
        "customer_id": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "event_count": "bigint",
        "product_count": "bigint",
        "has_cart": "boolean",
        "has_checkout": "boolean",
    },
    keys=("customer_id", "session_start"),
    partition_by="session_start",
)
CHECKOUT_MATCHES = TableSpec(
    "gold.checkout_matches",
    {
        "event_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "event_timestamp": "timestamp",
        "order_id": "string",
        "ordered_at": "timestamp",
    },
    partition_by="event_timestamp",
    grain="month",
)
REVENUE_CUBE = TableSpec(
    "gold.revenue_cube",
    {
        "rolled_up": "int",
        "category": "string",
        "region": "string",
        "month": "timestamp",
        **_REVENUE_MEASURES,
        "unique_customers": "bigint",
    },
    keys=("rolled_up", "category", "region", "month"),
)
CUSTOMER_PROFILES = TableSpec(
    "gold.customer_profiles",
    {
        "customer_id": "string",
        "region": "string",
        "customer_segment": "string",
        "masked_email": "string",
        "order_count": "bigint",
        "total_revenue": "double",
        "first_order_date": "date",
        "last_order_date": "date",
        "event_count": "bigint",
        "active_days": "bigint",
        "last_seen": "timestamp",
        "top_product_id": "string",
    },
    keys=("customer_id",),
)

TABLES = {
    spec.name: spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
}
