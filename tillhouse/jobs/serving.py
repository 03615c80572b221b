"""Serve tables to a principal with column masking and row-level security applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.functions.masking import EMAIL_MASK, EMAIL_VISIBLE_CHARACTERS, PHONE_MASK
from tillhouse.plans.access import Grants, mask_personal_data, restrict_regions
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.spec import TableSpec

# Only Gold tables and Silver customers are exposed. All other tables are internal to the pipeline.
SERVED_TABLES = (
    *(spec for name, spec in catalog.TABLES.items() if name.startswith("gold.")),
    catalog.SILVER_CUSTOMERS,
)
# Tables without order data. No row-level filter applies.
UNRESTRICTED_TABLES = (
    catalog.DIM_PRODUCT,
    catalog.DIM_LISTED_PRODUCT,
    catalog.DIM_CUSTOMER,
    catalog.SILVER_CUSTOMERS,
    catalog.FACT_CLICKSTREAM,
    catalog.FACT_MARKETING_SPEND,
    catalog.MV_CART_FUNNEL,
    catalog.MV_HOURLY_FUNNEL,
    catalog.MV_CATEGORY_ACTIVITY,
    catalog.MV_FUNNEL_SKETCHES,
    catalog.SESSIONS,
)
# Tables in which each row holds order data for one region. Deny by default: a table in neither
# list, including a newly added one, is empty for readers without access to all regions.
REGION_FILTERED_TABLES = (
    catalog.FACT_ORDERS,
    catalog.MV_REVENUE_BY_REGION,
    catalog.REVENUE_CUBE,
    catalog.CUSTOMER_PROFILES,
)
_SQL_FUNCTIONS = (
    "mask_email(email STRING) RETURNS STRING"
    f" RETURN if(:cleared, email, left(email, {EMAIL_VISIBLE_CHARACTERS}) || '{EMAIL_MASK}')",
    f"mask_phone(phone STRING) RETURNS STRING RETURN if(:cleared, phone, '{PHONE_MASK}')",
    "may_see_region(region STRING) RETURNS BOOLEAN"
    " RETURN :all_regions OR array_contains(:regions, region) IS TRUE",
)


def read_with_grants(lake: Lakehouse, spec: TableSpec, grants: Grants) -> DataFrame:
    """Read a table, masked and filtered according to `grants`. Stored data is not modified."""
    if spec not in SERVED_TABLES:
        raise PermissionError(f"{spec.name} is not served to readers")
    masked_df = mask_personal_data(lake.read(spec), grants)
    if spec in REGION_FILTERED_TABLES:
        return restrict_regions(masked_df, grants)
    return (
        masked_df
        if grants.all_regions or spec in UNRESTRICTED_TABLES
        else masked_df.limit(0)
    )


def register_views(lake: Lakehouse, grants: Grants) -> list[str]:
    """Register the served tables as temporary views, such as `gold_fact_orders`.

    This only controls what the session exposes. File access must be restricted at the storage layer.
    """
    views = {spec.name.replace(".", "_"): spec for spec in SERVED_TABLES}
    for name, spec in views.items():
        read_with_grants(lake, spec, grants).createOrReplaceTempView(name)
    return list(views)


def register_functions(spark: SparkSession, grants: Grants) -> None:
    """Register the access rules as SQL functions `mask_email`, `mask_phone` and `may_see_region`."""
    sql_args = {
        "cleared": grants.personal_data,
        "all_regions": grants.all_regions,
        "regions": sorted(grants.regions),
    }
    for definition in _SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}", args=sql_args)
