"""Tests for the physical plan properties that let the jobs scale to large, skewed data."""

from __future__ import annotations

import io
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    sha1,
    spark_partition_id,
    when,
)

from tests.support import at, make_df, collect_rows
from tillhouse.catalog import DIM_PRODUCT
from tillhouse.feeds import CUSTOMERS, ORDERS
from tillhouse.functions.time import DAY, EPOCH, SECOND
from tillhouse.jobs.export import export_gold
from tillhouse.jobs.handover import get_pending_changes
from tillhouse.jobs.views import _get_changed_members, refresh_view
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.fetch import latest_instant
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import BatchKeyFilter, get_upsert_changes
from tillhouse.operators.ranking import explode_sequence, top_n_per_group
from tillhouse.plans import behaviour, revenue
from tillhouse.plans.access import Grants, restrict_regions
from tillhouse.plans.orders import browsing_before_orders, status_transitions
from tillhouse.plans.views import CATEGORY_REVENUE, REGION_REVENUE
from tillhouse.queries.shop import Shop
from tillhouse.session import apply_runtime_defaults
from tillhouse.streaming.bronze import IngestionTimestampStore
from tillhouse.streaming.silver import merge_batch

REPORTS = {
    "category revenue": lambda s: CATEGORY_REVENUE.compute(
        s.orders(), s.product_versions()
    ),
    "inclusive revenue": lambda s: revenue.category_revenue_inclusive(
        s.orders(), s.product_versions(), date(2026, 7, 22)
    ),
    "daily trend": lambda s: revenue.daily_revenue_trend(s.order_fact()),
    "status transitions": lambda s: status_transitions(
        s.raw("bronze_orders"), s.config
    ),
    "ordered funnel": lambda s: behaviour.ordered_funnel(s.events()),
    "abandoned carts": lambda s: behaviour.abandoned_carts(s.events()),
}


def get_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final adaptive query execution (AQE) plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def capture_parquet_writes(job: Callable[[], object]) -> list[DataFrame]:
    """Run `job` and return the DataFrames it writes as Parquet."""
    original_write = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as spy:
        job()
    return [call.args[0]._df for call in spy.call_args_list]


@pytest.fixture(scope="module")
def shop(spark, data_root):
    return Shop(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with lowered size thresholds, so small inputs are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return apply_runtime_defaults(session)


@pytest.fixture
def skewed(large):
    """Return 300,000 rows, a third of which share the hot key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return large.range(300_000, numPartitions=16).select(
        key.alias("key"), F.hash("id").alias("n")
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_nested_loop_joins_python_udfs_and_single_partitions(shop, name):
    plan = get_plan(REPORTS[name](shop))
    for operator in ("CartesianProduct", "NestedLoop", "Python", "SinglePartition"):
        assert operator not in plan
    assert "source_file_path" not in plan


def test_lookup_join_splits_hot_key_when_joining_to_aggregate(skewed):
    key_counts_df = skewed.groupBy("key").count()
    joined_df = lookup_join(skewed, key_counts_df, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    tasks = (
        joined_df.groupBy("task")
        .agg(count("count").alias("rows"), F.max("n"))
        .collect()
    )
    assert sum(task["rows"] for task in tasks) == 300_000
    assert max(task["rows"] for task in tasks) < 30_000


def test_batch_key_filter_prunes_target_rows_before_shuffle(large):
    target_df = large.range(300_000).select(
        "id", sha1(col("id").cast("string")).alias("key")
    )
    key_filter = BatchKeyFilter(target_df.filter("id % 100 = 0"), ["key"])
    candidates_df = key_filter.likely(target_df)
    assert "BroadcastHashJoin" in get_plan(candidates_df)
    assert "hashpartitioning(key" not in get_plan(candidates_df)
    assert (
        key_filter.matching(target_df).count() == 3000 <= candidates_df.count() < 4000
    )


def test_upsert_changes_use_single_join(large):
    target_df = make_df(
        large, "id string, n int", [("a", 1), ("b", 1), ("other", 1), (None, 1)]
    )
    batch_df = make_df(
        large, "id string, n int", [("a", None), ("b", 1), ("new", 2), (None, 2)]
    )
    changes_df = get_upsert_changes(target_df, batch_df, ["id"]).selectExpr(
        "new.id", "old.n AS was", "new.n"
    )
    assert collect_rows(changes_df) == [
        (None, None, 2),
        ("a", 1, None),
        ("new", None, 2),
    ]
    assert get_final_plan(changes_df).count("Join") == 1


def test_customer_region_change_scans_orders_once(spark, lake):
    def merge_rows(feed, *rows):
        merge_batch(lake, feed, make_df(spark, feed.bronze.columns, rows))

    merge_rows(
        ORDERS, ("a", "moves", "p", "2026-01-10"), ("b", "unknown", "p", "2026-01-10")
    )
    merge_rows(CUSTOMERS, {"customer_id": "moves", "region": "north"})
    refresh_view(lake, REGION_REVENUE)
    merge_rows(CUSTOMERS, {"customer_id": "moves", "updated_at": at("2026-02-01")})

    input_tables = [lake.table(spec) for spec in REGION_REVENUE.inputs]
    changes = get_pending_changes(lake.table(REGION_REVENUE.table), input_tables)
    members_df = _get_changed_members(REGION_REVENUE, *changes)
    assert get_final_plan(members_df).count("FileScan parquet [order_id") == 1
    assert collect_rows(members_df, "order_id", "region", "surplus") == [
        ("a", None, 1),
        ("a", "north", -1),
    ]


def test_tables_without_date_partitions_are_exported_without_shuffle(
    spark, lake, tmp_path
):
    versions = [("p", None, "", date(2026, 1, 10), None, True)] * 2
    lake.table(DIM_PRODUCT).replace(make_df(spark, DIM_PRODUCT.columns, versions))
    export_root = str(tmp_path / "export")
    written_dfs = capture_parquet_writes(lambda: export_gold(lake, export_root))
    assert ["Exchange" in get_plan(df) for df in written_dfs] == [False] * 6
    assert (
        collect_rows(spark.read.parquet(f"{export_root}/dim_product_history"))
        == versions
    )
    assert (
        collect_rows(
            spark.read.parquet(f"{export_root}/dim_customer_scd2"), "customer_id"
        )
        == []
    )


@pytest.mark.parametrize(
    ("views", "slots"), [(4000, 0), (6000, 101)], ids=["ordinary", "busy"]
)
def test_browsing_is_preaggregated_hourly_only_for_hot_customers(
    spark, config, views, slots
):
    bronze_df = make_df(
        spark, ORDERS.bronze.columns, [("a", "c", "p", "1970-1-1", 1.0, "paid", EPOCH)]
    )
    events_df = spark.range(views).selectExpr(
        *("string(id) AS event_id", "'c' AS customer_id", "'page_view' AS event_type"),
        *("'p' AS product_id", "timestamp_seconds(60 * (59 - id)) AS event_timestamp"),
    )
    result_df = browsing_before_orders(bronze_df, events_df, config, 7 * DAY)
    assert collect_rows(result_df, "event_count", "product_views") == [
        (views - 59, views - 59)
    ]
    # Downstream shuffles get only the two bounds of the order's 7-day window and a few rows per hour.
    intermediate_df = spark.read.parquet(*result_df.inputFiles())
    assert intermediate_df.agg(count_distinct("slot")).first()[0] == slots
    assert intermediate_df.count() <= 2 + 2 * slots


def test_batch_key_range_is_pushed_down(shop):
    orders_df = shop.raw("erp_orders")
    key_filter = BatchKeyFilter(orders_df.limit(3), ["order_id"])
    assert "LessThanOrEqual(order_id" in get_plan(key_filter.likely(orders_df))


@pytest.mark.parametrize("ahead", [False, True])
def test_future_ingestion_timestamp_filter_is_pushed_down(spark, lake, ahead):
    future = at("2999-01-01")
    timestamps = [None, EPOCH, EPOCH, future if ahead else EPOCH]
    bronze_table = lake.append_only(ORDERS.bronze)
    bronze_table.append(
        make_df(
            spark,
            bronze_table.spec.columns,
            [{"ingestion_timestamp": ts} for ts in timestamps],
        )
    )
    with mock.patch(
        "tillhouse.streaming.bronze.latest_instant", wraps=latest_instant
    ) as spy:
        ingestion_ts = IngestionTimestampStore(lake, "sweep", bronze_table).get()
    assert (
        (ingestion_ts == future + SECOND)
        if ahead
        else (EPOCH + SECOND < ingestion_ts < future)
    )
    assert "GreaterThan(ingestion_timestamp" in get_plan(spy.call_args.args[0])


def test_explode_sequence_distributes_large_range_across_partitions(large):
    exploded_df = explode_sequence(large.range(1), lit(300_000), "n")
    assert (
        exploded_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 60_000
    )


def test_dedup_and_top_n_use_partial_aggregation_before_shuffle(skewed):
    assert "partial_max" in get_plan(latest_per_key(skewed, ["key"], ["n"]))
    assert "3, Partial" in get_plan(
        top_n_per_group(skewed, ["key"], [col("n")], 3, "rank")
    )


def test_watermark_and_region_filters_are_pushed_down(shop):
    changed_df = shop.source.read_since("erp_orders", "updated_at", at("2026-07-01"))
    assert "GreaterThanOrEqual(updated_at" in get_plan(changed_df)
    analyst_grants = Grants("analyst", regions=frozenset(["north", "west"]))
    visible_df = restrict_regions(shop.raw("customer_feed"), analyst_grants)
    assert "In(region, [north,west])" in get_plan(visible_df)
