"""On-demand validation of a full input, with valid and invalid rows stored separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse import catalog
from tillhouse.feeds import CLICKSTREAM, ORDERS
from tillhouse.operators import quality
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.landing import parse_lines
from tillhouse.storage.lakehouse import Lakehouse


def validate_orders(lake: Lakehouse, raw_df: DataFrame) -> list[int]:
    """Split raw orders by the configured rules; return the accepted and rejected row counts."""
    checks = ORDERS.checks(lake.config)
    return run_concurrently(
        lake.spark,
        lambda: lake.table(catalog.ACCEPTED_ORDERS).replace(
            quality.accepted(raw_df, checks)
        ),
        lambda: lake.table(catalog.REJECTED_ORDERS).replace(
            quality.get_rejected_rows(raw_df, checks)
        ),
    )


def validate_landed_lines(
    lake: Lakehouse, order_lines_df: DataFrame, event_lines_df: DataFrame
) -> int:
    """Store valid lines as typed rows and invalid ones with a reason; return the invalid count."""
    is_valid = col("reason").isNull()
    with (
        cached(parse_lines(order_lines_df, ORDERS)) as orders_df,
        cached(parse_lines(event_lines_df, CLICKSTREAM)) as events_df,
    ):
        invalid_count = lake.table(catalog.INVALID_LINES).replace(
            orders_df.unionByName(events_df, allowMissingColumns=True).filter(~is_valid)
        )
        run_concurrently(
            lake.spark,
            lambda: lake.table(catalog.VALID_ORDER_LINES).replace(
                orders_df.filter(is_valid)
            ),
            lambda: lake.table(catalog.VALID_EVENT_LINES).replace(
                events_df.filter(is_valid)
            ),
        )
    return invalid_count
