"""Test that batch jobs are incremental and idempotent."""

from __future__ import annotations

import shutil
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.awkward_shop import (
    INGESTION_TIMESTAMPS,
    SNAPSHOT_DATES,
    generate_edge_case_tables,
    write_raw_tables,
)
from tests.support import (
    assert_same_result,
    at,
    get_input_files,
    make_df,
    collect_rows,
    run_reference_query,
    stop_before_publishing,
)
from tillhouse import Lakehouse, catalog, load_config
from tillhouse.feeds import CLICKSTREAM, CUSTOMERS, ORDERS, PAYMENTS
from tillhouse.jobs.dimensions import (
    VersionOverlapError,
    apply_latest_snapshot,
    repair_product_dimension,
    update_product_dimension,
)
from tillhouse.jobs.facts import read_events_between, update_order_fact
from tillhouse.jobs.history import publish_order_changes, rebuild_from_bronze
from tillhouse.jobs.maintenance import compact_tables, find_expired_folders
from tillhouse.jobs.pulls import (
    load_product_snapshots,
    load_pulls,
    read_products,
    refresh_marketing_spend,
    resync_orders,
)
from tillhouse.jobs.serving import read_with_grants, register_functions, register_views
from tillhouse.jobs.views import read_view, refresh_view
from tillhouse.operators.merge import DuplicateKeyError
from tillhouse.operators.scd2 import current_versions, find_integrity_violations
from tillhouse.plans.access import Grants
from tillhouse.plans.views import CART_FUNNEL, CATEGORY_REVENUE, REGION_REVENUE
from tillhouse.queries.shop import Shop, loads
from tillhouse.sources.systems import SOURCE_COLUMNS, ParquetSource
from tillhouse.streaming.silver import merge_batch

JAN, FEB, MAR = (date(2026, month, 10) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=4)
    )


@pytest.fixture(scope="module")
def source(spark, shop):
    return ParquetSource(spark, str(shop))


def merge(lake, feed, *rows):
    merge_batch(lake, feed, make_df(lake.spark, feed.bronze.columns, rows))


def order(order_id, customer_id, order_date, amount=1.0, status="paid", version=0):
    return (
        order_id,
        customer_id,
        "p",
        order_date.isoformat(),
        amount,
        status,
        INGESTION_TIMESTAMPS[version],
    )


def customer(customer_id, region, version=0):
    # The contact details are synthetic test data.
    return (
        customer_id,
        "Ann",
        "ann@shop.example",
        "555-0100",
        region,
        None,
        INGESTION_TIMESTAMPS[version],
    )


@pytest.fixture
def trading(lake):
    """Return a lakehouse whose order fact table has one order in each of three months."""
    merge(lake, CUSTOMERS, customer("c1", "north"), customer("c2", "south"))
    merge(
        lake,
        ORDERS,
        order("a", "c1", JAN),
        order("b", "c2", FEB),
        order("c", "c3", MAR),
    )
    assert update_order_fact(lake) == 3
    return lake


class TestPulls:

    def test_loads_rows_added_to_pull_between_runs(self, lake, source):
        pulls_df = source.read("payment_feed")
        load_pulls(lake, PAYMENTS, pulls_df.filter("method = 'card'").distinct())
        load_pulls(lake, PAYMENTS, pulls_df)
        assert collect_rows(
            lake.read(PAYMENTS.bronze), *pulls_df.columns
        ) == collect_rows(pulls_df)

    def test_handles_late_and_partial_product_snapshots(self, lake, shop, source):
        snapshots_df = source.read("product_snapshots")
        is_late = col("snapshot_date") == SNAPSHOT_DATES[1]
        load_product_snapshots(
            lake, snapshots_df.filter(~is_late & (col("category") == "Toys"))
        )
        with stop_before_publishing("silver/products/versions"):
            load_product_snapshots(lake, snapshots_df.filter(~is_late))
        load_product_snapshots(lake, snapshots_df)
        assert load_product_snapshots(lake, snapshots_df) == 0

        products_df = read_products(lake).drop("processed_timestamp")
        assert_same_result(products_df, run_reference_query("silver_products", shop))
        null_key_df = snapshots_df.filter("product_id IS NULL").withColumn(
            "why", lit("null_product_id")
        )
        assert collect_rows(lake.read(catalog.QUARANTINED_PRODUCTS)) == collect_rows(
            null_key_df
        )
        assert (
            apply_latest_snapshot(lake, products_df)
            == products_df.filter("is_listed").count()
        )

    def test_failed_spend_refresh_leaves_fact_table_unchanged(self, lake, shop, source):
        pulls_df = source.read("ad_spend_pulls")
        refresh_marketing_spend(
            lake, pulls_df.filter(col("ingestion_timestamp") == INGESTION_TIMESTAMPS[0])
        )
        previous_rows = collect_rows(lake.read(catalog.FACT_MARKETING_SPEND))
        with stop_before_publishing("fact_marketing_spend/versions"):
            refresh_marketing_spend(lake, pulls_df)
        assert collect_rows(lake.read(catalog.FACT_MARKETING_SPEND)) == previous_rows

        refresh_marketing_spend(lake, pulls_df)
        assert lake.read(catalog.BRONZE_AD_SPEND).count() == pulls_df.count()
        expected = run_reference_query("fact_marketing_spend", shop)
        assert_same_result(lake.read(catalog.FACT_MARKETING_SPEND), expected)

    def test_resync_overwrites_newer_rows_but_rejects_duplicate_keys(self, spark, lake):
        merge(lake, ORDERS, order("a", "c1", JAN, version=1))
        with pytest.raises(DuplicateKeyError):
            resync_orders(
                lake, make_df(spark, ORDERS.fields, [order("a", "c1", FEB)] * 2)
            )
        resync_orders(
            lake, make_df(spark, ORDERS.fields, [order("a", "c1", FEB, None)])
        )
        assert collect_rows(lake.read(ORDERS.target), "order_date", "amount") == [
            (FEB, None)
        ]


class TestProductDimension:
    @pytest.mark.parametrize(
        "arrivals", [[(0, 1), (2,), (3, 4, 5)], [(1, 4), (2,), (0, 5), (3,)]]
    )
    def test_handles_out_of_order_snapshots(self, lake, shop, source, arrivals):
        snapshots_df = source.read("product_snapshots")
        arrived_dates = []
        for indices in arrivals:
            dates = [SNAPSHOT_DATES[i] for i in indices]
            arrived_dates += dates
            arrived_df = snapshots_df.filter(col("snapshot_date").isin(arrived_dates))
            assert update_product_dimension(lake, arrived_df) == dates
        assert update_product_dimension(lake, snapshots_df) == []
        expected = run_reference_query("dim_product_history", shop)
        assert_same_result(lake.read(catalog.DIM_PRODUCT), expected)

    def test_applying_snapshot_is_idempotent(self, lake, shop, source):
        inputs = source.read("product_snapshots"), source.read("stored_dim_product")
        expected = run_reference_query("dim_product_scd2_apply", shop)
        with stop_before_publishing("dim_product/versions"):
            apply_latest_snapshot(lake, *inputs)
        assert (
            apply_latest_snapshot(lake, *inputs)
            == expected.num_rows - inputs[1].count()
            > 0
        )
        assert apply_latest_snapshot(lake, *inputs) == 0
        assert_same_result(lake.read(catalog.DIM_PRODUCT), expected)

    @pytest.mark.parametrize("applied_by_hand", [False, True])
    def test_updates_preserve_existing_dimension_history(
        self, spark, lake, data_root, applied_by_hand
    ):
        dataset = Shop(spark, str(data_root / "sf0.01"))
        snapshots_df = dataset.raw("product_snapshots")
        snapshot_date = col("snapshot_date")
        repair_product_dimension(lake, dataset.raw("stored_dim_product"))
        repaired_df = lake.read(catalog.DIM_PRODUCT)
        existing_keys = set(
            collect_rows(repaired_df, "product_id", "effective_start_date")
        )
        if applied_by_hand:
            apply_latest_snapshot(lake, snapshots_df.filter(snapshot_date < MAR))
        update_product_dimension(
            lake, snapshots_df.filter(snapshot_date != date(2026, 4, 13))
        )
        assert update_product_dimension(lake, snapshots_df) == [date(2026, 4, 13)]

        versions_df = lake.read(catalog.DIM_PRODUCT)
        fields = catalog.PRODUCT_FIELDS
        assert find_integrity_violations(versions_df, "product_id").isEmpty()
        assert existing_keys <= set(
            collect_rows(versions_df, "product_id", "effective_start_date")
        )
        latest_snapshot_df = snapshots_df.filter(snapshot_date == date(2026, 7, 20))
        listed_df = current_versions(dataset.product_versions()).join(
            latest_snapshot_df, "product_id", "left_semi"
        )
        assert set(collect_rows(listed_df, *fields)) <= set(
            collect_rows(current_versions(versions_df), *fields)
        )

    def test_rejects_writes_that_create_overlapping_versions(self, spark, lake):
        def make_snapshot(snapshot_date):
            return make_df(
                spark,
                catalog.SNAPSHOT_FIELDS,
                [("p", "kite", "Toys", None, snapshot_date)],
            )

        closed_versions = [("p", "kite", "Garden", JAN, MAR, False)]
        table = lake.table(catalog.DIM_PRODUCT)
        table.replace(make_df(spark, table.spec.columns, closed_versions))
        with pytest.raises(VersionOverlapError, match="repair"):
            update_product_dimension(lake, make_snapshot(FEB))
        repair_product_dimension(lake)
        assert update_product_dimension(lake, make_snapshot(MAR)) == [MAR]
        with pytest.raises(VersionOverlapError, match="reaches 2026-03-10"):
            apply_latest_snapshot(lake, make_snapshot(FEB))

    def test_tracked_attributes_are_configurable(self, spark, tmp_path):
        config_path = tmp_path / "settings.toml"
        config_path.write_text('[tracked_attributes]\ndim_product = ["category"]')
        lake = Lakehouse(spark, str(tmp_path / "lake"), load_config(config_path))
        name_change_rows = [
            ("p", "kite", "Toys", None, JAN),
            ("p", "big kite", "Toys", None, FEB),
        ]
        update_product_dimension(
            lake, make_df(spark, SOURCE_COLUMNS["product_snapshots"], name_change_rows)
        )
        assert collect_rows(lake.read(catalog.DIM_PRODUCT)) == [
            ("p", "kite", "Toys", JAN, None, True)
        ]
        assert "dim_customer" in lake.config.tracked_attributes


class TestFacts:
    def test_writes_only_changed_orders_and_their_partitions(self, trading):
        assert update_order_fact(trading) == 0
        february_files = get_input_files(trading.table(catalog.FACT_ORDERS).read([FEB]))
        merge(
            trading,
            ORDERS,
            order("a", "c1", MAR, version=1),
            order("b", "c2", FEB, version=1),
        )
        assert update_order_fact(trading) == 1
        fact_table = trading.table(catalog.FACT_ORDERS)
        assert fact_table.partitions() == {FEB, MAR}
        assert get_input_files(fact_table.read([FEB])) == february_files

    def test_update_does_not_scan_unaffected_partitions(self, trading):
        merge(
            trading,
            ORDERS,
            order("a", "c1", MAR, version=1),
            order("c", "c3", JAN, version=1),
        )
        for file in get_input_files(trading.table(catalog.FACT_ORDERS).read([FEB])):
            # Corrupt the file on purpose so that any read of this partition fails.
            file.write_text("not Parquet")
        assert update_order_fact(trading) == 2
        moved_df = trading.table(catalog.FACT_ORDERS).read([JAN, MAR])
        assert collect_rows(moved_df, "order_id", "order_date") == [
            ("a", MAR),
            ("c", JAN),
        ]

    def test_repeated_date_changes_and_duplicates_yield_one_row_per_order(
        self, trading
    ):
        for version, order_date in enumerate((FEB, MAR), 1):
            rows = [
                order(order_id, "c1", order_date, None, None, version)
                for order_id in ("a", "new", None)
            ]
            merge(trading, ORDERS, *rows, *rows)
        update_order_fact(trading)
        merge(trading, ORDERS, order("", "c1", JAN))
        update_order_fact(trading)
        actual = collect_rows(
            trading.read(catalog.FACT_ORDERS), "order_id", "order_date"
        )
        assert actual == [("", JAN), ("a", MAR), ("b", FEB), ("c", MAR), ("new", MAR)]

    def test_region_change_is_merged_on_read_until_compaction(self, trading):
        compact_tables(trading)
        customer_updates = (
            customer("c1", None, 1),
            customer("c2", "south", 1),
            customer("c3", "west"),
        )
        original_files = get_input_files(trading.table(catalog.FACT_ORDERS).read())
        merge(trading, CUSTOMERS, *customer_updates)
        update_order_fact(trading)
        expected = [("a", None), ("b", "south"), ("c", "west")]
        assert (
            collect_rows(trading.read(catalog.FACT_ORDERS), "order_id", "region")
            == expected
        )
        assert (
            get_input_files(trading.table(catalog.FACT_ORDERS).read()) == original_files
        )

        assert compact_tables(trading)[catalog.FACT_ORDERS.name] == 2
        assert trading.table(catalog.NEW_REGIONS).is_empty
        assert (
            collect_rows(trading.read(catalog.FACT_ORDERS), "order_id", "region")
            == expected
        )

    def test_region_change_reverted_after_crash_has_no_effect(self, trading):
        merge(trading, CUSTOMERS, customer("c1", "west", 1))
        with stop_before_publishing("fact_orders/versions"):
            update_order_fact(trading)
        merge(trading, CUSTOMERS, customer("c1", "north", 2))
        update_order_fact(trading)
        assert collect_rows(trading.read(catalog.FACT_ORDERS), "order_id", "region")[
            0
        ] == ("a", "north")

    def test_daily_load_rewrites_only_partitions_with_superseded_orders(
        self, spark, data_root
    ):
        dataset = Shop(spark, str(data_root / "sf0.01"))
        lake = dataset.empty_lakehouse()
        specs = (catalog.SILVER_ORDERS, catalog.FACT_ORDERS)
        for is_new in (False, True):
            old_tables = [lake.table(spec) for spec in specs]
            dataset.merge_loads(
                lake, loads(at("2026-06-30"), is_new), ORDERS, CUSTOMERS
            )
            update_order_fact(lake)

        assert not lake.table(catalog.NEW_REGIONS).is_empty
        daily_load_df = dataset.raw("bronze_orders").filter(
            loads(at("2026-06-30"), new=True)
        )
        for old_table in old_tables:
            previous_dates = collect_rows(
                old_table.read().join(daily_load_df, "order_id", "left_semi"),
                "order_date",
            )
            rewritten_partitions = old_table.partitions(
                set(old_table.folders) - set(lake.table(old_table.spec).folders)
            )
            assert (
                set()
                < rewritten_partitions
                <= {order_date for (order_date,) in previous_dates}
            )
            assert len(rewritten_partitions) < len(old_table.folders) / 4

    def test_date_range_read_prunes_partitions(self, lake):
        timestamped_rows = [
            (str(day), None, None, None, at(str(day))) for day in (JAN, FEB, MAR)
        ]
        merge(lake, CLICKSTREAM, ("timeless",), *timestamped_rows)
        events_df = read_events_between(lake, JAN, FEB)
        assert collect_rows(events_df, "event_date") == [(JAN,), (FEB,)]
        scanned_partitions = {file.parent.name for file in get_input_files(events_df)}
        assert scanned_partitions == {f"event_date={JAN}", f"event_date={FEB}"}


class TestViews:
    def test_recomputes_only_affected_groups(self, trading):
        assert refresh_view(trading, REGION_REVENUE) == 3
        merge(trading, ORDERS, order("a", "c3", MAR, 2.0, version=1))
        update_order_fact(trading)
        merge(trading, ORDERS, order("b", "c2", FEB, status="shipped", version=1))
        update_order_fact(trading)

        assert refresh_view(trading, REGION_REVENUE) == 2
        assert refresh_view(trading, REGION_REVENUE) == 0
        assert collect_rows(trading.read(REGION_REVENUE.table)) == [
            (None, at("2026-03-01"), 3.0, 2, 1, 2),
            ("south", at("2026-02-01"), 1.0, 1, 1, 1),
        ]

    def test_new_product_version_regroups_unchanged_orders(self, spark, trading):
        snapshots = [("p", "kite", "Toys", None, JAN), ("p", "kite", None, None, MAR)]
        for num_snapshots, num_recomputed in ((1, 3), (2, 2)):
            snapshots_df = make_df(
                spark, SOURCE_COLUMNS["product_snapshots"], snapshots[:num_snapshots]
            )
            update_product_dimension(trading, snapshots_df)
            assert refresh_view(trading, CATEGORY_REVENUE) == num_recomputed
        assert collect_rows(
            read_view(trading, CATEGORY_REVENUE), "month", "category"
        ) == [
            (at("2026-01-01"), "Toys"),
            (at("2026-02-01"), "Toys"),
            (at("2026-03-01"), None),
        ]

    def test_backfilled_timestamp_removes_event_from_null_date_group(self, lake):
        for event_timestamp in (None, at("2026-01-10")):
            merge(lake, CLICKSTREAM, ("e", "c1", None, None, event_timestamp))
            refresh_view(lake, CART_FUNNEL)
        assert collect_rows(read_view(lake, CART_FUNNEL)) == [(JAN, None, 1, 1)]

    def test_compaction_does_not_invalidate_groups(self, trading):
        refresh_view(trading, REGION_REVENUE)
        assert compact_tables(trading)[catalog.FACT_ORDERS.name] == 3
        assert refresh_view(trading, REGION_REVENUE) == 0

    def test_rebuilds_view_when_previous_inputs_have_expired(self, trading):
        refresh_view(trading, REGION_REVENUE)
        merge(trading, ORDERS, order("a", "c1", JAN, 9.0, version=1))
        update_order_fact(trading)
        for folder in find_expired_folders(
            trading, datetime.now(UTC) + timedelta(days=8)
        ):
            shutil.rmtree(folder)
        assert refresh_view(trading, REGION_REVENUE) == 3
        revenues = collect_rows(read_view(trading, REGION_REVENUE), "total_revenue")
        assert revenues == [(1.0,), (1.0,), (9.0,)]


def test_rebuild_with_new_quality_rules_propagates_to_fact_and_view(
    spark, trading, tmp_path
):
    merge(trading, ORDERS, order("dear", "c1", JAN, 50.0))
    update_order_fact(trading)
    refresh_view(trading, REGION_REVENUE)
    bronze_rows = (
        order("a", "c1", JAN),
        order("dear", "c1", JAN, 50.0),
        order("due", "c2", FEB, -2.0),
    )
    trading.append_only(ORDERS.bronze).append(
        make_df(spark, ORDERS.bronze.columns, bronze_rows)
    )

    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        "[quality.orders]\nrange_checks = { amount = { min = -5, max = 10 } }"
    )
    lake = Lakehouse(spark, trading.root, load_config(config_path))
    assert rebuild_from_bronze(lake, ORDERS) == update_order_fact(lake) == 2
    assert refresh_view(lake, REGION_REVENUE) == 2
    revenue = collect_rows(read_view(lake, REGION_REVENUE), "region", "total_revenue")
    assert revenue == [("north", 1.0), ("south", -2.0)]

    merge(lake, ORDERS, order("next", "c1", JAN))
    assert update_order_fact(lake) == refresh_view(lake, REGION_REVENUE) == 1


def test_rejects_unknown_config_key(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text("[workflow]\nlookback = true")
    with pytest.raises(ValueError, match=r"\[workflow\]: lookback"):
        load_config(config_path)


def test_change_feed_publishes_late_load_without_rereading_earlier_loads(spark, lake):
    bronze = lake.append_only(ORDERS.bronze)
    for load_id, version, timestamp in (
        ("punctual", 0, INGESTION_TIMESTAMPS[3]),
        ("late", 1, INGESTION_TIMESTAMPS[2]),
    ):
        row = (*order("a", "c1", JAN, float(version), version=version), "f", timestamp)
        bronze.append(make_df(spark, ORDERS.bronze.columns, [row]), load_id)
        with stop_before_publishing("published_orders/versions"):
            publish_order_changes(lake)
        publish_order_changes(lake)
        for file in get_input_files(bronze.read()):
            file.write_text("corrupted on purpose, so that reading it again would fail")

    next_commit_timestamp = INGESTION_TIMESTAMPS[3] + timedelta(microseconds=1)
    changes_df = lake.read(catalog.ORDER_CHANGES)
    assert collect_rows(changes_df, "commit_timestamp", "amount", "change_type") == [
        (INGESTION_TIMESTAMPS[3], 0.0, "insert"),
        (next_commit_timestamp, 0.0, "update_preimage"),
        (next_commit_timestamp, 1.0, "update_postimage"),
    ]


def test_grants_mask_columns_filter_rows_and_deny_bronze_access(spark, trading):
    register_views(trading, Grants("analyst", regions=frozenset(["north"])))
    assert collect_rows(spark.sql("SELECT order_id FROM gold_fact_orders")) == [("a",)]
    contacts = collect_rows(spark.sql("SELECT email, phone FROM silver_customers"))
    assert contacts == [("an***@masked.com", "***-***-****")] * 2

    officer_grants = Grants("officer", personal_data=True, all_regions=True)
    phones = collect_rows(
        read_with_grants(trading, catalog.SILVER_CUSTOMERS, officer_grants), "phone"
    )
    assert phones == [("555-0100",)] * 2
    assert read_with_grants(trading, catalog.FACT_ORDERS, officer_grants).count() == 3
    assert read_with_grants(trading, catalog.FACT_ORDERS, Grants("visitor")).isEmpty()
    with pytest.raises(PermissionError):
        read_with_grants(trading, catalog.BRONZE_CUSTOMERS, officer_grants)


@pytest.mark.parametrize(
    ("grants", "expected"),
    [
        (Grants("visitor"), ("an***@masked.com", "***-***-****", False, False)),
        (
            Grants("clerk", True, regions=frozenset(["it's"])),
            ("ann@x", None, True, False),
        ),
        (
            Grants("lead", all_regions=True),
            ("an***@masked.com", "***-***-****", True, True),
        ),
    ],
)
def test_sql_functions_enforce_grants(spark, grants, expected):
    register_functions(spark, grants)
    # The email address is synthetic test data.
    select_list = "mask_email('ann@x'), mask_phone(NULL), may_see_region(:region), may_see_region(NULL)"
    assert (
        spark.sql(f"SELECT {select_list}", args={"region": "it's"}).first() == expected
    )
