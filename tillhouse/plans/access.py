"""Access control: column masking for personal data and row-level security by region.

Group names and regions must match exactly. Missing, null or misspelt values grant no access.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    transform,
    when,
)

from tillhouse.config import Config
from tillhouse.functions.masking import mask_email, mask_phone
from tillhouse.operators.joins import lookup_join

_MASKS = {"email": mask_email, "phone": mask_phone}


@dataclass(frozen=True)
class Grants:
    """The read permissions of one principal."""

    principal: str
    personal_data: bool = False
    all_regions: bool = False
    regions: frozenset[str] = frozenset()


def read_grants(
    access: DataFrame, principals: Sequence[str], config: Config
) -> list[Grants]:
    """Look up each principal's grants in the access table, which has at most one row for each."""
    grants_by_principal = {}
    for row in access.filter(col("principal_name").isin(*principals)).collect():
        groups = row["group_names"] or []
        grants_by_principal[row["principal_name"]] = Grants(
            principal=row["principal_name"],
            personal_data=config.personal_data_group in groups,
            all_regions=config.all_regions_group in groups,
            regions=frozenset(row["regions"] or []) - {None},
        )
    return [grants_by_principal.get(name, Grants(name)) for name in principals]


def mask_personal_data(df: DataFrame, grants: Grants) -> DataFrame:
    """Mask the `email` and `phone` columns, unless the principal may read personal data."""
    if grants.personal_data:
        return df
    masked_columns = {
        name: mask(name) for name, mask in _MASKS.items() if name in df.columns
    }
    return df.withColumns(masked_columns)


def restrict_regions(df: DataFrame, grants: Grants) -> DataFrame:
    """Filter rows to the principal's regions, using a predicate that can be pushed down."""
    if grants.all_regions:
        return df
    return df.filter(col("region").isin(*sorted(grants.regions)))


def revenue_per_principal(
    region_revenue: DataFrame, access: DataFrame, config: Config
) -> DataFrame:
    """Return the monthly revenue visible to each principal under the region filter.

    The fact table assigns each customer one region, so even distinct customer counts are additive
    across regions. Principals are therefore joined to the monthly region view, not to the orders.
    """

    def region_scope(region: Column) -> Column:
        return concat(lit("region:"), region)

    global_scope = lit("all")
    region_scopes = array_distinct(transform("regions", region_scope))
    is_global = array_contains("group_names", config.all_regions_group)
    granted_scopes = when(is_global, array(global_scope)).otherwise(region_scopes)
    principal_scopes_df = access.select(
        "principal_name", explode(granted_scopes).alias("scope")
    )

    totals = [
        F.sum(name).alias(name)
        for name in ("total_revenue", "order_count", "unique_customers")
    ]
    scope_totals_df = (
        region_revenue.withColumn(
            "scope", explode(array(global_scope, region_scope(col("region"))))
        )
        .groupBy("scope", "month")
        .agg(*totals)
    )
    visible_df = lookup_join(principal_scopes_df, scope_totals_df, ["scope"], "inner")
    return visible_df.groupBy("principal_name", "month").agg(*totals)
