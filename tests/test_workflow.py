"""Tests for the daily workflow and the CLI."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, replace
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tests.awkward_shop import (
    INGESTION_TIMESTAMPS,
    generate_edge_case_tables,
    write_raw_tables,
)
from tests.support import (
    assert_same_result,
    at,
    collect_rows,
    run_sql,
    stop_before_publishing,
)
from tillhouse import Lakehouse, catalog
from tillhouse.cli import main
from tillhouse.feeds import CLICKSTREAM, ORDERS
from tillhouse.jobs.tasks import Task, WorkflowError, run_tasks
from tillhouse.jobs.workflow import run_workflow
from tillhouse.plans.views import CART_FUNNEL, CATEGORY_REVENUE, REGION_REVENUE
from tillhouse.queries import all_queries
from tillhouse.queries.sql import duckdb_sql
from tillhouse.sources.extract import read_extract
from tillhouse.sources.landing import restore_landing_files
from tillhouse.sources.systems import ParquetSource
from tillhouse.sources.watermarks import initialize_watermarks
from tillhouse.streaming.gate import LoadRejectedError

TODAY = date(2026, 7, 22)
POST_RUN_NAMES = {
    "order_rows": "order_rows_after_run",
    "event_rows": "event_rows_after_run",
}
# Maps each task to its output table and the SQL query that defines the expected rows.
SERVING_TASKS = {
    "refresh_category_revenue": (
        catalog.MV_REVENUE_BY_CATEGORY,
        "mv_revenue_by_category_month",
    ),
    "refresh_region_revenue": (
        catalog.MV_REVENUE_BY_REGION,
        "mv_revenue_by_region_month",
    ),
    "refresh_cart_funnel": (catalog.MV_CART_FUNNEL, "mv_cart_funnel_daily"),
    "refresh_hourly_funnel": (catalog.MV_HOURLY_FUNNEL, "stream_funnel_hourly"),
    "refresh_category_activity": (
        catalog.MV_CATEGORY_ACTIVITY,
        "stream_category_activity",
    ),
    "refresh_order_status": (
        catalog.MV_ORDER_STATUS_TOTALS,
        "stream_order_status_totals",
    ),
    "sessions": (catalog.SESSIONS, "stream_sessions"),
    "checkout_matches": (catalog.CHECKOUT_MATCHES, "stream_checkout_order_match"),
    "order_changes": (catalog.ORDER_CHANGES, "orders_change_feed"),
    "revenue_cube": (catalog.REVENUE_CUBE, "revenue_dashboard_cube"),
    "customer_profiles": (catalog.CUSTOMER_PROFILES, "customer_profile"),
}
COMPACTED_TABLES = (
    catalog.FACT_ORDERS,
    catalog.FACT_CLICKSTREAM,
    catalog.SILVER_ORDERS,
    catalog.SILVER_CUSTOMERS,
    catalog.SILVER_EVENTS,
    catalog.CHECKOUT_SIGNALS,
)
ORDER_RELATED_COLUMNS = {
    "order_id",
    "order_count",
    "total_revenue",
    "amount",
    "amount_cents",
}


@dataclass(frozen=True)
class PointInTimeSource(ParquetSource):
    """Source that returns only extracts and snapshots from before `moment`, and no orders."""

    moment: datetime

    def read(self, table):
        df = super().read(table)
        arrival_columns = {"ingestion_timestamp", "snapshot_date"}.intersection(
            df.columns
        )
        return (
            df.filter(col(*arrival_columns) < self.moment)
            if arrival_columns
            else df.limit(0)
        )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=5)
    )


@pytest.fixture(scope="module")
def source(spark, shop):
    return ParquetSource(spark, str(shop))


@pytest.fixture
def morning(spark, tmp_path, source):
    """Return a pre-run lakehouse with Bronze history, watermarks and unprocessed landing files."""
    lake = Lakehouse(spark, str(tmp_path))
    lake.adopt_history(source.bronze_history())
    initialize_watermarks(lake, source.read("ingestion_watermarks"))
    restore_landing_files(lake, ORDERS, source.read("order_landing"))
    restore_landing_files(lake, CLICKSTREAM, source.read("clickstream_landing"))
    return lake


def test_failed_task_blocks_only_downstream_tasks(spark):
    executed = []
    tasks = {
        "broken": Task(lambda: 1 / 0),
        "child": Task(lambda: executed.append("child"), ("broken", "sound")),
        "grandchild": Task(lambda: executed.append("grandchild"), ("child",)),
        "sound": Task(lambda: executed.append("sound")),
        "unasked": Task(lambda: executed.append("unasked")),
    }
    with pytest.raises(WorkflowError) as exc_info:
        run_tasks(spark, tasks, ["grandchild"])
    assert list(exc_info.value.failed) == ["broken"]
    assert exc_info.value.blocked == ["child", "grandchild"]
    assert executed == ["sound"]


@pytest.mark.parametrize(
    ("batch_bytes", "stops"), [(10**12, False), (1, False), (1, True)]
)
def test_version_tie_breaking_is_independent_of_batch_size(
    lake, source, batch_bytes, stops
):
    lake.config = replace(lake.config, max_bytes_per_batch=batch_bytes)
    folder = Path(lake.landing_folder(ORDERS.name), "2026-07-01")
    folder.mkdir(parents=True)
    base_order = {"order_id": "o", "customer_id": "c", "order_date": "2026-07-01"}
    for file_index, amount in enumerate([99.0, 1.0]):
        (folder / f"{file_index}.json").write_text(
            json.dumps({**base_order, "amount": amount})
        )
        os.utime(folder / f"{file_index}.json", (1e9 + file_index,) * 2)

    empty_source = PointInTimeSource(source.spark, source.folder, at("2020-01-01"))
    if stops:
        with stop_before_publishing("-00000001"):
            run_workflow(lake, empty_source, TODAY, ["silver_orders"])
    run_workflow(lake, empty_source, TODAY, ["silver_orders"])
    assert collect_rows(lake.read(ORDERS.target), "amount") == [(99.0,)]

    (folder / "next day.json").write_text(json.dumps({**base_order, "amount": 2.0}))
    run_workflow(lake, empty_source, TODAY, ["silver_orders"])
    assert collect_rows(lake.read(ORDERS.target), "amount") == [(2.0,)]


def test_growing_extracts_and_interrupted_runs_load_rows_exactly_once(lake, source):
    def run_extract(source):
        return run_workflow(lake, source, TODAY, ["silver_customers"])[
            "extract_customers"
        ]

    feed_df = source.read("customer_feed")
    partial_source = mock.Mock()
    partial_source.read.return_value = feed_df.filter(
        col("ingestion_timestamp") == INGESTION_TIMESTAMPS[0]
    ).distinct()
    run_extract(partial_source)

    incremental_source = mock.Mock(wraps=source, spec=["read_since"])
    for failure_point in (
        "pulls/customers",
        "ingestion_watermarks/versions",
        "bronze/customers/loads",
    ):
        with stop_before_publishing(failure_point):
            run_extract(incremental_source)
    assert run_extract(incremental_source).last_watermark == INGESTION_TIMESTAMPS[-1]
    assert run_extract(incremental_source).folder is None
    assert incremental_source.read_since.call_args.args[-1] == INGESTION_TIMESTAMPS[-1]
    assert collect_rows(
        lake.read(catalog.BRONZE_CUSTOMERS), *feed_df.columns
    ) == collect_rows(feed_df)


def test_workflow_applies_lookback_and_fails_on_invalid_orders(morning, shop, source):
    morning.config = replace(morning.config, look_back=True, stop_at_bad_orders=True)
    extract = run_workflow(morning, source, TODAY, ["extract_orders"])["extract_orders"]
    extracted_rows = collect_rows(read_extract(morning, extract), "updated_at")
    assert extracted_rows[0][0] < extract.previous_watermark < extracted_rows[-1][0]

    with pytest.raises(WorkflowError) as exc_info:
        run_workflow(morning, source, TODAY, ["refresh_order_status"])
    assert isinstance(exc_info.value.failed["silver_orders"], LoadRejectedError)
    assert exc_info.value.blocked == ["refresh_order_status"]


class TestCommandLine:
    @pytest.fixture(autouse=True)
    def use_the_test_session(self, spark, monkeypatch):
        monkeypatch.setattr("tillhouse.cli.build_session", lambda master: spark)

    def test_sql_applies_principal_grants(self, spark, tmp_path, shop):
        path_args = [f"--lake={tmp_path / 'lake'}", f"--sources={shop}"]
        output_path = str(tmp_path / "answer")
        columns = "customer_id, email, phone"
        main(["run", "silver_customers", *path_args])
        query = f"SELECT {columns} FROM silver_customers"
        main(["sql", query, *path_args, "--principal=visitor", "--output", output_path])
        masked_view_sql = duckdb_sql("customers_masked_view")
        expected_sql = f"SELECT {columns} FROM ({masked_view_sql}) WHERE principal_name = 'visitor'"
        assert_same_result(spark.read.parquet(output_path), run_sql(expected_sql, shop))

    def test_list_describes_every_query(self, capsys):
        main(["list"])
        descriptions = dict(
            line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
        )
        assert list(descriptions) == list(all_queries())
