"""Tests for deletes, PII erasure, rebuilds and exports. All contact details are synthetic."""

from __future__ import annotations

import shutil
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from tests.awkward_shop import INGESTION_TIMESTAMPS, write_raw_tables
from tests.support import get_input_files, make_df, collect_rows, stop_before_publishing
from tillhouse import Lakehouse, catalog
from tillhouse.feeds import CUSTOMERS, ORDERS
from tillhouse.jobs.export import EXPORTED_TABLES, export_gold
from tillhouse.jobs.facts import update_order_fact
from tillhouse.jobs.history import publish_order_changes, rebuild_from_bronze
from tillhouse.jobs.maintenance import find_expired_folders
from tillhouse.jobs.pulls import load_pulls
from tillhouse.jobs.removal import erase_contact_details
from tillhouse.jobs.tasks import WorkflowError
from tillhouse.jobs.workflow import run_workflow
from tillhouse.sources.systems import ParquetSource
from tillhouse.streaming.silver import merge_batch, merge_new_rows

JAN, FEB, MAR = (date(2026, month, 10) for month in (1, 2, 3))


def order(order_id, order_date, amount=1.0, version=0, product="p"):
    return (
        order_id,
        "c1",
        product,
        order_date.isoformat(),
        amount,
        "paid",
        INGESTION_TIMESTAMPS[version],
        "f",
        INGESTION_TIMESTAMPS[0],
    )


def customer(customer_id, email, phone=None, version=0, region="north"):
    return (
        customer_id,
        "Ann",
        email,
        phone,
        region,
        None,
        INGESTION_TIMESTAMPS[version],
        INGESTION_TIMESTAMPS[version],
    )


def append_bronze_load(lake, feed, *rows):
    lake.append_only(feed.bronze).append(make_df(lake.spark, feed.bronze.columns, rows))


@pytest.fixture
def source_with(spark, tmp_path_factory):
    def build_source(**tables):
        return ParquetSource(
            spark, str(write_raw_tables(tmp_path_factory.mktemp("source"), tables))
        )

    return build_source


def test_order_deletes_propagate_and_survive_replay(lake, source_with):
    initial_orders = order("kept", JAN), order("gone", FEB)
    append_bronze_load(lake, ORDERS, *initial_orders)
    source = source_with(erp_orders=[("kept",)])
    run_workflow(lake, source, MAR, ["refresh_region_revenue"])
    tasks = ["refresh_region_revenue", "order_deletes"]
    for failure_point in ("silver/orders/versions", "fact_orders/versions"):
        with stop_before_publishing(failure_point):
            run_workflow(lake, source, MAR, tasks)
    run_workflow(lake, source, MAR, tasks)
    assert collect_rows(lake.read(catalog.DELETED_ORDERS), "order_id") == [("gone",)]
    assert lake.table(catalog.FACT_ORDERS).partitions() == {JAN}
    assert collect_rows(lake.read(catalog.MV_REVENUE_BY_REGION), "order_count") == [
        (1,)
    ]

    append_bronze_load(lake, ORDERS, *initial_orders)
    assert merge_new_rows(lake, ORDERS) == rebuild_from_bronze(lake, ORDERS) == 1
    assert lake.read(ORDERS.bronze).count() == 4
    append_bronze_load(lake, ORDERS, order("gone", MAR, version=1))
    merge_new_rows(lake, ORDERS)
    assert collect_rows(lake.read(ORDERS.target), "order_date") == [(JAN,), (MAR,)]


def test_change_feed_emits_delete_exactly_once(lake, source_with):
    initial_orders = order("kept", JAN), order("gone", FEB)
    append_bronze_load(lake, ORDERS, *initial_orders)
    publish_order_changes(lake)
    source = source_with(erp_orders=[("kept",)])
    with stop_before_publishing("published_orders/versions"):
        run_workflow(lake, source, MAR, ["order_changes", "order_deletes"])

    append_bronze_load(lake, ORDERS, *initial_orders)
    assert publish_order_changes(lake) == 0
    assert collect_rows(lake.read(catalog.PUBLISHED_ORDERS), "order_id") == [("kept",)]
    append_bronze_load(lake, ORDERS, order("gone", MAR, version=1))
    assert publish_order_changes(lake) == 1
    changes_df = lake.read(catalog.ORDER_CHANGES).filter("order_id = 'gone'")
    changes = [
        row[1:]
        for row in collect_rows(
            changes_df, "commit_timestamp", "change_type", "order_date"
        )
    ]
    assert changes == [("insert", FEB), ("delete", FEB), ("insert", MAR)]


def test_deletes_abort_when_source_is_missing_most_orders(lake, source_with):
    append_bronze_load(lake, ORDERS, order("a", JAN), order("b", FEB))
    with pytest.raises(WorkflowError, match="lacks 2 of 2 orders"):
        run_workflow(lake, source_with(), MAR, ["order_deletes"])
    assert lake.read(ORDERS.target).count() == 2


def test_erased_pii_is_not_reingested_or_retained_in_files(spark, lake, source_with):
    initial_rows = [
        customer("asks", "secret@shop.example", "555-0100"),
        customer(None, " SECRET@shop.example", "555-0177"),
        customer(None, "chained@shop.example", "555-0177"),
        customer("other", "other@shop.example", "555-0100"),
    ]
    feed_rows = [*initial_rows, customer("asks", "secret.too@shop.example", version=1)]
    run_workflow(
        lake, source_with(customer_feed=initial_rows), MAR, ["silver_customers"]
    )
    request_rows = [(1, "asks"), (2, None), (3, "later")]
    source = source_with(customer_feed=feed_rows, erasure_requests=request_rows)
    for failure_point in ("bronze/customers/revisions", "handled_erasures/loads"):
        with stop_before_publishing(failure_point):
            run_workflow(lake, source, MAR, ["erase_customers"])
    requests_df = source.read("erasure_requests")
    assert [erase_contact_details(lake, requests_df) for _ in range(2)] == [3, 0]

    feed_rows.append(customer("later", "secret3@shop.example", version=1))
    feed_rows.append(customer(None, "secret@shop.example"))
    assert (
        load_pulls(
            lake, CUSTOMERS, source_with(customer_feed=feed_rows).read("customer_feed")
        )
        == 2
    )
    assert find_expired_folders(lake) == []
    for folder in find_expired_folders(lake, datetime.now(UTC) + timedelta(hours=169)):
        shutil.rmtree(folder)
    rerun_result = run_workflow(lake, source, MAR, ["extract_customers"])[
        "extract_customers"
    ]
    assert rerun_result.rows_extracted == 0

    assert collect_rows(
        lake.read(CUSTOMERS.bronze), "customer_id", "email", "phone"
    ) == [
        *[(None, None, None)] * 2,
        (None, "chained@shop.example", "555-0177"),
        *[("asks", None, None)] * 2,
        ("later", None, None),
        ("other", "other@shop.example", "555-0100"),
    ]
    silver_rows = collect_rows(lake.read(CUSTOMERS.target), *CUSTOMERS.fields)
    assert silver_rows[0] == (
        "asks",
        "Ann",
        None,
        None,
        "north",
        None,
        INGESTION_TIMESTAMPS[1],
    )
    tables = (
        pq.ParquetFile(file).read() for file in Path(lake.root).rglob("*.parquet")
    )
    contents = [str(table.to_pylist()) for table in tables]
    contents += [file.read_text() for file in Path(lake.root).rglob("*.json")]
    assert not any("secret" in content.lower() for content in contents)


def test_rebuild_replaces_quarantine_and_preserves_silver_until_commit(spark, lake):
    append_bronze_load(
        lake,
        ORDERS,
        order("dear", JAN, 501.0),
        order("vague", JAN, 500.0, product=None),
    )
    old_rules_lake, new_rules_lake = (
        Lakehouse(spark, lake.root, lake.config.with_rules("orders", rule_set))
        for rule_set in ("capped_orders", "complete_orders")
    )
    merge_new_rows(old_rules_lake, ORDERS)
    with stop_before_publishing("silver/orders/versions"):
        rebuild_from_bronze(new_rules_lake, ORDERS)
    assert collect_rows(lake.read(ORDERS.target), "order_id") == [("vague",)]

    rebuild_from_bronze(new_rules_lake, ORDERS)
    assert collect_rows(lake.read(ORDERS.target), "order_id") == [("dear",)]
    quarantined_rows = collect_rows(
        lake.read(ORDERS.quarantine), "order_id", "failed_rules"
    )
    assert quarantined_rows == [("vague", "null_product_id")]


class TestExport:
    @staticmethod
    def load(lake, feed, *rows):
        merge_batch(lake, feed, make_df(lake.spark, feed.bronze.columns, rows))
        update_order_fact(lake)

    @staticmethod
    def read_elsewhere(export_root):
        dataset = ds.dataset(export_root / "fact_orders", partitioning="hive")
        return collect_rows(dataset.to_table(), "order_id", "order_date", "region")

    def test_reexports_only_changed_partitions(self, spark, lake, tmp_path):
        export_root = tmp_path / "export"
        self.load(lake, ORDERS, order("stays", JAN), order("moves", FEB))
        assert export_gold(lake, str(export_root))["fact_orders"] == 2
        january_files = get_input_files(
            spark.read.parquet(f"{export_root}/fact_orders/order_date={JAN}")
        )

        self.load(lake, ORDERS, order("moves", MAR, version=1))
        with stop_before_publishing(f"export/fact_orders/order_date={MAR}"):
            export_gold(lake, str(export_root))
        assert export_gold(lake, str(export_root)) == {
            **dict.fromkeys(EXPORTED_TABLES, 0),
            "fact_orders": 1,
        }
        assert self.read_elsewhere(export_root) == [
            ("moves", str(MAR), None),
            ("stays", str(JAN), None),
        ]
        assert all(file.exists() for file in january_files)

        self.load(lake, CUSTOMERS, customer("c0", None))
        export_gold(lake, str(export_root))
        self.load(lake, CUSTOMERS, customer("c1", None, region=""))
        assert [
            export_gold(lake, str(export_root))["fact_orders"] for _ in range(2)
        ] == [2, 0]
        assert [row[2] for row in self.read_elsewhere(export_root)] == ["", ""]

    def test_does_not_overwrite_unmanaged_folder(self, lake, tmp_path):
        unmanaged_file = tmp_path / "export" / "fact_marketing_spend" / "budget.csv"
        unmanaged_file.parent.mkdir(parents=True)
        unmanaged_file.touch()
        with pytest.raises(FileExistsError, match="no export made it"):
            export_gold(lake, str(tmp_path / "export"))
        assert unmanaged_file.exists()
