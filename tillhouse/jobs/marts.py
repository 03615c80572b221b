"""Data marts that are fully rebuilt from Silver and Gold."""

from __future__ import annotations

from tillhouse import catalog
from tillhouse.jobs.handover import build_lineage_metadata, is_up_to_date
from tillhouse.plans.customers import profiles
from tillhouse.plans.revenue import dashboard_cube
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.spec import TableSpec

# Maps each mart to its transformation and input tables.
_MARTS = {
    catalog.REVENUE_CUBE: (dashboard_cube, [catalog.FACT_ORDERS, catalog.DIM_PRODUCT]),
    catalog.CUSTOMER_PROFILES: (
        profiles,
        [catalog.SILVER_CUSTOMERS, catalog.SILVER_ORDERS, catalog.FACT_CLICKSTREAM],
    ),
}


def rebuild_mart(lake: Lakehouse, spec: TableSpec) -> int:
    """Rebuild a mart if any of its inputs has changed, and return the number of rows written."""
    transform, input_specs = _MARTS[spec]
    correction_specs = [
        input_spec.corrected_by for input_spec in input_specs if input_spec.corrected_by
    ]
    mart, *inputs = map(lake.table, [spec, *input_specs, *correction_specs])
    if is_up_to_date(mart, inputs):
        return 0
    return mart.replace(
        transform(*map(lake.read, input_specs)), notes=build_lineage_metadata(inputs)
    )
