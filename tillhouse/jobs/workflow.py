"""The daily workflow, from the source systems to the dashboard views.

The workflow itself is stateless. Each task derives its pending work from the tables, so an
interrupted run can be resumed by running it again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import Any

from tillhouse import catalog
from tillhouse.feeds import CLICKSTREAM, CUSTOMERS, FEEDS, ORDERS
from tillhouse.jobs.dimensions import (
    rebuild_customer_dimension,
    update_product_dimension,
)
from tillhouse.jobs.export import export_gold
from tillhouse.jobs.facts import update_order_fact
from tillhouse.jobs.history import publish_order_changes
from tillhouse.jobs.maintenance import compact_tables
from tillhouse.jobs.marts import rebuild_mart
from tillhouse.jobs.pull_extracts import extract_pulls, load_landed_pulls
from tillhouse.jobs.pulls import load_product_snapshots, refresh_marketing_spend
from tillhouse.jobs.removal import delete_missing_orders, erase_contact_details
from tillhouse.jobs.tasks import Task, run_tasks
from tillhouse.jobs.views import refresh_view
from tillhouse.plans import views
from tillhouse.sources.extract import (
    ExtractResult,
    extract_changes,
    extract_with_lookback,
)
from tillhouse.sources.systems import Source
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.bronze import load_landed_files
from tillhouse.streaming.checkouts import keep_checkout_matches
from tillhouse.streaming.gate import merge_until_rejected_load
from tillhouse.streaming.live_views import sweep_events
from tillhouse.streaming.sessions import update_sessions
from tillhouse.streaming.silver import merge_new_rows
from tillhouse.streaming.typed_events import load_typed_events, update_inferred_schema

# Maps each delete or erasure task to the task that loads the table it modifies. When a removal task
# is a target, the tasks that read that table wait for it.
_REMOVAL_TASK_DEPENDENCIES = {
    "order_deletes": "silver_orders",
    "erase_customers": "silver_customers",
}


def run_workflow(
    lake: Lakehouse, source: Source, run_date: date, targets: Sequence[str] = ()
) -> dict[str, Any]:
    """Create missing tables and run the `targets`, which default to the configured ones.

    Returns each task's result, or raises `WorkflowError`.
    """
    targets = targets or lake.config.workflow_targets
    tasks = _build_loading_tasks(lake, source, run_date) | _build_serving_tasks(lake)
    for removal_task, load_task in _REMOVAL_TASK_DEPENDENCIES.items():
        for name, task in tasks.items():
            if (
                removal_task in targets
                and name != removal_task
                and load_task in task.needs
            ):
                tasks[name] = Task(task.run, [*task.needs, removal_task])
    # Compaction rewrites tables that other tasks write to, so it runs last.
    other_targets = [name for name in targets if name != "compact"]
    tasks["compact"] = Task(
        partial(compact_tables, lake),
        ["fact_orders", "fact_clickstream", *other_targets],
    )
    lake.create_tables(catalog.TABLES.values())
    return run_tasks(lake.spark, tasks, targets)


def _build_loading_tasks(
    lake: Lakehouse, source: Source, run_date: date
) -> dict[str, Task]:
    """Build the tasks that load source data through Bronze and Silver into dimensions and facts."""
    pull_tasks = {}
    for name in lake.config.pulls:
        extract_task = f"extract_{name}"
        bronze_task = f"bronze_{name}"
        pull_tasks[extract_task] = Task(
            partial(extract_pulls, lake, source, name, run_date)
        )
        pull_tasks[bronze_task] = Task(
            partial(load_landed_pulls, lake, name), [extract_task]
        )
        pull_tasks[f"silver_{name}"] = Task(
            partial(merge_new_rows, lake, FEEDS[name]), [bronze_task]
        )
    return pull_tasks | {
        "extract_orders": Task(partial(_extract_orders, lake, source, run_date)),
        "bronze_orders": Task(
            partial(load_landed_files, lake, ORDERS), ["extract_orders"]
        ),
        "bronze_clickstream": Task(partial(load_landed_files, lake, CLICKSTREAM)),
        "event_schema": Task(partial(update_inferred_schema, lake)),
        "typed_clickstream": Task(partial(load_typed_events, lake), ["event_schema"]),
        "silver_orders": Task(partial(_merge_orders, lake), ["bronze_orders"]),
        "order_deletes": Task(partial(_delete_orders, lake, source), ["silver_orders"]),
        "erase_customers": Task(
            lambda: erase_contact_details(lake, source.read("erasure_requests")),
            ["silver_customers"],
        ),
        "silver_products": Task(
            lambda: load_product_snapshots(lake, source.read("product_snapshots"))
        ),
        "silver_events": Task(partial(sweep_events, lake), ["bronze_clickstream"]),
        "dim_product": Task(
            lambda: update_product_dimension(lake, source.read("product_snapshots"))
        ),
        "dim_customer": Task(
            lambda: rebuild_customer_dimension(lake, lake.read(CUSTOMERS.bronze)),
            ["silver_customers"],
        ),
        "fact_orders": Task(
            partial(update_order_fact, lake),
            ["silver_orders", "silver_customers", "dim_product"],
        ),
        "fact_clickstream": Task(
            partial(merge_new_rows, lake, CLICKSTREAM),
            ["bronze_clickstream", "dim_product"],
        ),
        "fact_marketing_spend": Task(
            lambda: refresh_marketing_spend(lake, source.read("ad_spend_pulls"))
        ),
    }


def _build_serving_tasks(lake: Lakehouse) -> dict[str, Task]:
    """Build the tasks that produce tables for dashboards, analysts and downstream systems."""

    def build_view_task(view: views.MaterializedView, *dependencies: str) -> Task:
        return Task(partial(refresh_view, lake, view), dependencies)

    return {
        "refresh_category_revenue": build_view_task(
            views.CATEGORY_REVENUE, "fact_orders"
        ),
        "refresh_region_revenue": build_view_task(views.REGION_REVENUE, "fact_orders"),
        "refresh_cart_funnel": build_view_task(views.CART_FUNNEL, "fact_clickstream"),
        "refresh_funnel_sketches": build_view_task(
            views.FUNNEL_SKETCHES, "fact_clickstream"
        ),
        "refresh_hourly_funnel": build_view_task(views.HOURLY_FUNNEL, "silver_events"),
        "refresh_category_activity": build_view_task(
            views.CATEGORY_ACTIVITY, "silver_events", "dim_product"
        ),
        "refresh_order_status": build_view_task(
            views.ORDER_STATUS_TOTALS, "silver_orders"
        ),
        "sessions": Task(partial(update_sessions, lake), ["silver_events"]),
        "checkout_matches": Task(
            partial(keep_checkout_matches, lake),
            ["bronze_orders", "bronze_clickstream"],
        ),
        "order_changes": Task(partial(publish_order_changes, lake), ["silver_orders"]),
        "revenue_cube": Task(
            partial(rebuild_mart, lake, catalog.REVENUE_CUBE), ["fact_orders"]
        ),
        "customer_profiles": Task(
            partial(rebuild_mart, lake, catalog.CUSTOMER_PROFILES),
            ["silver_customers", "silver_orders", "fact_clickstream"],
        ),
        "export_gold": Task(
            partial(
                export_gold, lake, lake.config.export_root or f"{lake.root}/export"
            ),
            [
                "refresh_category_revenue",
                "refresh_region_revenue",
                "refresh_cart_funnel",
                "dim_customer",
                "fact_marketing_spend",
            ],
        ),
    }


def _extract_orders(lake: Lakehouse, source: Source, run_date: date) -> ExtractResult:
    if lake.config.look_back:
        return extract_with_lookback(
            lake, source, ORDERS.name, run_date, lake.read(ORDERS.bronze)
        )
    return extract_changes(lake, source, ORDERS.name, run_date)


def _delete_orders(lake: Lakehouse, source: Source) -> int:
    return delete_missing_orders(
        lake, source.read("erp_orders"), lake.config.max_deleted_share
    )


def _merge_orders(lake: Lakehouse) -> int:
    if lake.config.stop_at_bad_orders:
        return merge_until_rejected_load(lake)
    return merge_new_rows(lake, ORDERS)
