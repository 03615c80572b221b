"""Access control queries: column masking and row-level security per principal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import access
from tillhouse.plans.views import REGION_REVENUE
from tillhouse.queries.shop import Shop, union_with_label
from tillhouse.storage.scratch import materialize


def customers_masked_view(
    spark: SparkSession,
    data_dir: str,
    principals: Sequence[str] = ("privacy_officer", "regional_analyst", "visitor"),
) -> DataFrame:
    """Return Silver customers for each principal, masking contact details unless authorized.

    Masking is applied at read time and does not filter rows. Unknown principals get masked values.
    """
    shop = Shop(spark, data_dir)
    customers = shop.customers().select(
        "customer_id", "name", "email", "phone", "region"
    )
    grants = access.read_grants(shop.raw("principal_access"), principals, shop.config)
    by_principal = {
        grant.principal: access.mask_personal_data(customers, grant) for grant in grants
    }
    return union_with_label("principal_name", by_principal)


def fact_orders_row_filter(
    spark: SparkSession,
    data_dir: str,
    principals: Sequence[str] = (
        "regional_analyst",
        "finance_lead",
        "contractor",
        "visitor",
    ),
) -> DataFrame:
    """Return the order fact for each principal, filtered to their authorized regions.

    Orders with a null region are visible only to principals with access to all regions.
    """
    shop = Shop(spark, data_dir)
    fact = materialize(shop.order_fact())
    grants = access.read_grants(shop.raw("principal_access"), principals, shop.config)
    by_principal = {
        grant.principal: access.restrict_regions(fact, grant) for grant in grants
    }
    return union_with_label("principal_name", by_principal)


def secured_revenue_by_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each principal's monthly dashboard revenue after applying the region row filter.

    Useful for explaining why totals differ between principals. Principals with no visible data
    are omitted.
    """
    shop = Shop(spark, data_dir)
    region_revenue = REGION_REVENUE.compute(shop.orders(), shop.customers())
    return access.revenue_per_principal(
        region_revenue, shop.raw("principal_access"), shop.config
    )
