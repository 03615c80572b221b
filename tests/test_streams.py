"""Streaming results must be independent of batch boundaries, row order and restarts."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.awkward_shop import (
    INGESTION_TIMESTAMPS,
    generate_edge_case_tables,
    write_raw_tables,
)
from tests.support import (
    at,
    get_input_files,
    make_df,
    collect_rows,
    stop_before_publishing,
)
from tillhouse import Lakehouse, catalog
from tillhouse.feeds import CLICKSTREAM, ORDERS
from tillhouse.jobs.dimensions import update_product_dimension
from tillhouse.operators.quality import build_rules
from tillhouse.streaming import live_views
from tillhouse.streaming.checkouts import keep_checkout_matches
from tillhouse.streaming.gate import LoadRejectedError, merge_until_rejected_load
from tillhouse.streaming.sessions import keep_sessions
from tillhouse.streaming.silver import merge_new_rows

BATCH_JOBS = {
    "silver_orders": (lambda lake: merge_new_rows(lake, ORDERS), catalog.SILVER_ORDERS),
    "fact_clickstream": (
        lambda lake: merge_new_rows(lake, CLICKSTREAM),
        catalog.FACT_CLICKSTREAM,
    ),
    "stream_funnel_hourly": (live_views.keep_hourly_funnel, catalog.MV_HOURLY_FUNNEL),
    "stream_category_activity": (
        live_views.keep_category_activity,
        catalog.MV_CATEGORY_ACTIVITY,
    ),
    "stream_order_status_totals": (
        live_views.keep_order_status_totals,
        catalog.MV_ORDER_STATUS_TOTALS,
    ),
    "stream_sessions": (keep_sessions, catalog.SESSIONS),
    "stream_checkout_order_match": (keep_checkout_matches, catalog.CHECKOUT_MATCHES),
}


def append_bronze_load(lake, feed, *rows):
    """Append one load, as a single file, to a feed's Bronze table."""
    lake.append_only(feed.bronze).append(
        make_df(lake.spark, feed.bronze.columns, rows).coalesce(1)
    )


def read_matching_columns(lake, spec, reference):
    return lake.read(spec).select(reference.column_names)


@pytest.fixture(scope="module")
def tables():
    return generate_edge_case_tables(seed=3)


@pytest.fixture(scope="module")
def shop(tables, tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("awkward"), tables)


class TestSilverOrders:
    def test_invalid_and_stale_versions_do_not_update_stored_row(self, lake):
        valid = (
            "o",
            "c",
            "p",
            "2026-03-01",
            5.0,
            "paid",
            at("2026-03-02"),
            "f",
            INGESTION_TIMESTAMPS[0],
        )
        append_bronze_load(lake, ORDERS, valid)
        assert merge_new_rows(lake, ORDERS) == 1
        rows_before = collect_rows(lake.read(ORDERS.target))
        stale = (
            "o",
            "c",
            "p",
            "2026-01-01",
            5.0,
            "pending",
            at("2026-03-01"),
            "f",
            INGESTION_TIMESTAMPS[1],
        )
        invalid = (
            "o",
            None,
            "p",
            "1 March",
            -5.0,
            "shipped",
            at("2026-03-03"),
            "f",
            INGESTION_TIMESTAMPS[1],
        )
        append_bronze_load(lake, ORDERS, stale, invalid)

        with stop_before_publishing("quarantine/orders"):
            merge_new_rows(lake, ORDERS)
        merge_new_rows(lake, ORDERS)
        assert merge_new_rows(lake, ORDERS) == 0
        assert collect_rows(lake.read(ORDERS.target)) == rows_before
        assert collect_rows(
            lake.read(ORDERS.quarantine), "order_date", "failed_rules"
        ) == [("1 March", "null_customer_id,null_order_date,min_amount")]


class TestQualityGate:

    def test_rejected_load_fails_on_restart_until_rules_are_relaxed(self, spark, lake):
        def make_order(order_id, amount, load_index):
            return (
                order_id,
                "c",
                "p",
                "2026-03-01",
                amount,
                "paid",
                None,
                "f",
                INGESTION_TIMESTAMPS[load_index],
            )

        invalid_load = make_order("b", -1.0, 1), make_order("c", 1.0, 1)
        append_bronze_load(
            lake,
            ORDERS,
            make_order("a", 1.0, 0),
            *invalid_load,
            make_order("d", 1.0, 2),
        )
        for _ in range(2):
            with pytest.raises(
                LoadRejectedError, match=r"2026-04-01.*min_amount \(1 rows\)"
            ):
                merge_until_rejected_load(lake)
            assert lake.table(ORDERS.target).version == 1
        (first_row,) = collect_rows(lake.read(ORDERS.target))

        relaxed_config = replace(
            lake.config, rules={"orders": build_rules(["customer_id"])}
        )
        assert (
            merge_until_rejected_load(Lakehouse(spark, lake.root, relaxed_config)) == 3
        )
        assert collect_rows(lake.read(ORDERS.target))[0] == first_row


class TestLongSessions:
    START, STEP = at("2026-03-25"), timedelta(minutes=25)

    def event(self, index):
        """Build the event at `index`. Event and product IDs repeat several days apart."""
        event_type = "checkout" if index == 130 else "search"
        event_time = self.START + index * self.STEP
        return f"e{index % 350}", "kiosk", event_type, f"p{index % 270}", event_time

    def test_incremental_update_reads_only_nearby_partitions(self, lake):
        append_bronze_load(lake, CLICKSTREAM, *map(self.event, range(600)))
        keep_sessions(lake)
        events_table = lake.table(catalog.SILVER_EVENTS)
        session_end = self.event(600)[-1]
        for file in get_input_files(
            events_table.read(events_table.partitions() - {session_end.date()})
        ):
            file.write_text("corrupted on purpose, so that reading it again would fail")
        late_event = ("new", "kiosk", "add_to_cart", "p1", self.START)
        append_bronze_load(lake, CLICKSTREAM, self.event(600), late_event)
        keep_sessions(lake)
        expected = ("kiosk", self.START, session_end, 351, 270, True, True)
        assert collect_rows(lake.read(catalog.SESSIONS)) == [expected]

    def test_long_and_short_sessions_merge_without_double_counting(self, lake):
        missing_indices = [100, 120, 360, 500]
        append_bronze_load(
            lake,
            CLICKSTREAM,
            *(self.event(n) for n in range(505) if n not in missing_indices),
        )
        keep_sessions(lake)
        append_bronze_load(lake, CLICKSTREAM, *map(self.event, missing_indices[1:]))
        with stop_before_publishing("gold/sessions/versions"):
            keep_sessions(lake)
        keep_sessions(lake)
        metric_columns = "event_count", "product_count", "has_checkout"
        sessions = collect_rows(lake.read(catalog.SESSIONS), *metric_columns)
        assert sessions == [(100, 100, False), (350, 270, True)]
        append_bronze_load(lake, CLICKSTREAM, self.event(100))
        keep_sessions(lake)
        assert collect_rows(lake.read(catalog.SESSIONS), *metric_columns) == [
            (350, 270, True)
        ]


def test_late_event_merges_sessions_across_month_boundary(lake):
    midnight = at("2026-04-01")
    gap = timedelta(minutes=30)
    earlier_event = ("e1", "c", "add_to_cart", "p", midnight - gap)
    later_event = ("e2", "c", None, "p", midnight + gap)
    append_bronze_load(lake, CLICKSTREAM, earlier_event, later_event)
    keep_sessions(lake)
    assert lake.read(catalog.SESSIONS).count() == 2
    append_bronze_load(lake, CLICKSTREAM, ("e1", "c", "search", None, midnight))
    keep_sessions(lake)
    merged_session = ("c", midnight - gap, midnight + gap, 2, 1, True, False)
    assert collect_rows(lake.read(catalog.SESSIONS)) == [merged_session]


def test_late_order_after_midnight_joins_unmatched_checkout(lake):
    checkout_time = at("2026-03-31 23:45")
    order_time = at("2026-04-01 00:15")
    append_bronze_load(lake, CLICKSTREAM, ("e", "c", "checkout", "p", checkout_time))
    keep_checkout_matches(lake)
    checkout = ("e", "c", "p", checkout_time)
    assert collect_rows(lake.read(catalog.CHECKOUT_MATCHES)) == [
        (*checkout, None, None)
    ]
    append_bronze_load(lake, ORDERS, ("o", "c", "p", None, None, "pending", order_time))
    keep_checkout_matches(lake)
    assert collect_rows(lake.read(catalog.CHECKOUT_MATCHES)) == [
        (*checkout, "o", order_time)
    ]


def test_streams_handle_extreme_timestamps(spark, lake):
    # In UTC, the first and last timestamps fall in the years 0 and 10000.
    timestamps = [
        "0001-01-01T00:00+01:00",
        "0001-01-01T00:00Z",
        "9999-12-31T23:50-01:00",
    ]
    checkouts_df = make_df(
        spark, "event_id string", [(ts,) for ts in timestamps]
    ).selectExpr(
        "event_id",
        "'checkout' AS event_type",
        "'p' AS product_id",
        """to_timestamp(event_id, "yyyy-MM-dd'T'HH:mmXXX") AS event_timestamp""",
        "'f' AS source_file_path",
    )
    for ingested_at, customer_id in zip(INGESTION_TIMESTAMPS, ["first", "second"]):
        load_columns = {
            "customer_id": lit(customer_id),
            "ingestion_timestamp": lit(ingested_at),
        }
        lake.append_only(CLICKSTREAM.bronze).append(
            checkouts_df.withColumns(load_columns)
        )
        merge_new_rows(lake, CLICKSTREAM)
        live_views.keep_hourly_funnel(lake)
        keep_sessions(lake)
        keep_checkout_matches(lake)

    assert (
        collect_rows(lake.read(CLICKSTREAM.target), "customer_id") == [("second",)] * 3
    )
    assert (
        collect_rows(lake.read(catalog.MV_HOURLY_FUNNEL), "unique_users") == [(2,)] * 3
    )
    assert (
        lake.read(catalog.SESSIONS).count()
        == lake.read(catalog.CHECKOUT_MATCHES).count()
        == 6
    )


def test_order_update_removes_empty_status_group(lake):
    for status, order_date in (("pending", "2026-03-01"), ("paid", "2026-04-02")):
        append_bronze_load(
            lake, ORDERS, ("o", "c", "p", order_date, 19.99, status, at(order_date))
        )
        live_views.keep_order_status_totals(lake)
    totals_df = lake.read(catalog.MV_ORDER_STATUS_TOTALS).drop("refreshed_in")
    assert collect_rows(totals_df) == [(date(2026, 4, 2), "paid", 1, 1999)]


def test_streaming_jobs_load_shared_events_once(lake):
    append_bronze_load(lake, CLICKSTREAM, ("e1", "c", "search", None, at("2026-04-01")))
    live_views.keep_hourly_funnel(lake)
    keep_sessions(lake)
    assert (
        lake.read(catalog.SILVER_EVENTS).count()
        == lake.read(catalog.SESSIONS).count()
        == 1
    )
