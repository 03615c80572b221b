"""Test report queries against hand-computed results on small synthetic boundary cases."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from tests.awkward_shop import write_raw_tables
from tests.support import at, sort_rows, collect_rows
from tillhouse.queries import all_queries

TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
NOON = at("2026-03-10 12:00")
MARCH, APRIL, MAY = (at(f"2026-0{month}-01") for month in (3, 4, 5))
MARCH_CLOSE_TIME = at("2026-04-02")


def march_date(day):
    return date(2026, 3, day)


def order(
    order_id,
    day="2026-03-10",
    amount=10.0,
    *,
    by="c",
    of="p",
    status="paid",
    changed=NOON,
    file="f",
    loaded=MARCH,
):
    return order_id, by, of, day, amount, status, changed, file, loaded


def event(event_id, event_type, event_time=NOON, *, by="c", of="p"):
    return event_id, by, event_type, of, event_time, "f", MARCH


def customer(
    customer_id, region=None, segment=None, *, changed=MARCH, email=None, phone=None
):
    return customer_id, "Ann", email, phone, region, segment, changed, MARCH


def product(product_id, category, day=1, name="kite"):
    return product_id, name, category, None, march_date(day)


def payments(*order_amounts):
    return [
        (f"y{i}", *pair, "card", NOON, MARCH) for i, pair in enumerate(order_amounts)
    ]


# Maps each query name to its raw input tables and complete expected result.
CASES = {
    "payment_reconciliation": (
        {
            "bronze_orders": [
                order("settled", amount=0.3),
                order("free", amount=0.0),
                order("unpriced", amount=None),
                *map(order, ["unpaid", "refunded", "short", "twice", "blank"]),
            ],
            "payment_feed": payments(
                ("settled", 0.1),
                ("settled", 0.2),
                ("free", 5.0),
                ("free", -5.0),
                ("unpriced", 1.0),
                ("refunded", 10.0),
                ("refunded", -10.0),
                ("short", 9.99),
                ("twice", 10.0),
                ("twice", 10.0),
                ("blank", None),
                ("stray", 2.0),
            ),
        },
        [
            ("settled", "paid", 30, 30, 2, "settled"),
            ("free", "paid", 0, 0, 2, "settled"),
            ("unpriced", "paid", None, 100, 1, "no_amount"),
            ("unpaid", "paid", 1000, 0, 0, "no_payment"),
            ("refunded", "paid", 1000, 0, 2, "refunded"),
            ("short", "paid", 1000, 999, 1, "underpaid"),
            ("blank", "paid", 1000, 0, 1, "underpaid"),
            ("twice", "paid", 1000, 2000, 2, "overpaid"),
            ("stray", None, None, 200, 1, "unknown_order"),
        ],
    ),
    "double_charges": (
        {
            "bronze_orders": [
                *map(order, "twice thrice halves undone partly tip".split())
            ],
            "payment_feed": payments(
                *[("twice", 10.0), ("halves", 5.0), ("undone", 10.0), ("partly", 10.0)]
                * 2,
                *[("thrice", 10.0), ("stray", 2.0), ("blank", None), ("free", 0.0)] * 3,
                ("thrice", -10.0),
                ("undone", -10.0),
                ("partly", -9.99),
                ("tip", 10.0),
                ("tip", 10.01),
            ),
        },
        [
            ("twice", "c", 1000, 2000, 1, 1000),
            ("thrice", "c", 1000, 2000, 1, 1000),
            ("partly", "c", 1000, 1001, 1, 1),
            ("stray", None, None, 600, 2, 400),
        ],
    ),
    "ad_spend_restatements": (
        {
            "ad_spend_pulls": [
                *[("a", march_date(9), "repeated", 1.0, NOON)] * 2,
                ("a", march_date(9), "repeated", 1.0, APRIL),
                ("a", march_date(9), "corrected", 1.0, NOON),
                ("a", march_date(9), "corrected", 1.0, APRIL),
                ("b", march_date(9), "corrected", -0.25, APRIL),
                ("a", march_date(9), "withdrawn", None, NOON),
                ("a", march_date(9), "late", 2.0, APRIL),
                ("a", march_date(10), "still running", 1.0, NOON),
                ("a", march_date(10), "still running", 3.0, APRIL),
                ("a", march_date(9), None, 1.0, APRIL),
            ]
        },
        [
            (APRIL, march_date(9), "corrected", "update", 100, 75, 1, 2),
            (APRIL, march_date(9), "withdrawn", "delete", None, None, 1, None),
            (APRIL, march_date(9), "late", "insert", None, 200, None, 1),
        ],
    ),
    "resent_event_conflicts": (
        {
            "bronze_clickstream": [
                *[event("alike", None), event("retimed", "search")] * 2,
                (*event("retimed", "search", NOON + TICK)[:-1], APRIL),
                event("reused", "checkout"),
                event("reused", "Checkout", by=None),
                event(None, "search"),
                event(None, "checkout"),
            ]
        },
        [
            ("retimed", "event_timestamp", 3, MARCH, APRIL),
            ("reused", "customer_id,event_type", 2, MARCH, MARCH),
        ],
    ),
    "month_close_revisions": (
        {
            "bronze_orders": [
                order("just in time", amount=1.0, loaded=MARCH_CLOSE_TIME - TICK),
                order("too late", amount=2.0, loaded=MARCH_CLOSE_TIME),
                order("repriced", amount=None),
                order("repriced", amount=4.0, loaded=MAY),
                order("moved", amount=8.0),
                order("moved", "2026-04-01", 8.0, loaded=MAY),
            ]
        },
        [(MARCH, 3, 3, 9.0, 7.0, 1, 1, 1), (APRIL, 1, 1, 8.0, 8.0, 0, 0, 0)],
    ),
    "marketing_return_daily": (
        {
            "bronze_orders": [
                order("1"),
                order("2", by="d"),
                order("3", "2026-03-11", None),
            ],
            "ad_spend_pulls": [
                ("withdrawn", march_date(9), "web", 50.0, MARCH),
                ("a", march_date(10), "web", 3.0, APRIL),
                ("b", march_date(10), "tv", 1.0, APRIL),
                ("a", march_date(12), "web", 0.004, APRIL),
            ],
        },
        [
            (march_date(10), 4.0, 20.0, 2, 2, 5.0, 2.0),
            (march_date(11), 0.0, 0.0, 1, 0, None, None),
            (march_date(12), 0.004, 0.0, 0, 0, None, None),
        ],
    ),
    "revenue_trend_daily": (
        {
            "bronze_orders": [
                order("1", "2026-03-25", 1.0),
                order("2", "2026-03-26", 2.0),
                order("3", "2026-04-01", 4.0),
                order("4", "2026-04-01", None),
                order("5", "2026-04-01", 8.0, by="northerner"),
            ],
            "customer_feed": [customer("northerner", "north")],
        },
        [
            (None, march_date(25), 1, 1.0, 1.0, 1.0, 0.0),
            (None, march_date(26), 1, 2.0, 3.0, 3.0, 0.0),
            (None, date(2026, 4, 1), 2, 4.0, 6.0, 4.0, 1.0),
            ("north", date(2026, 4, 1), 1, 8.0, 8.0, 8.0, 0.0),
        ],
    ),
    "revenue_by_segment_month": (
        {
            "bronze_orders": [
                order("before the customer", "2026-02-28"),
                order("day before", "2026-03-09", None),
                order("change day", "2026-03-10", 1.0),
                order("after", "2026-03-31", 2.0),
            ],
            "customer_feed": [
                customer("c", "north", "new"),
                customer("c", None, "loyal", changed=NOON),
            ],
        },
        [("new", "north", MARCH, None, 1, 1), ("loyal", None, MARCH, 3.0, 2, 1)],
    ),
    "category_restatement": (
        {
            "bronze_orders": [
                order("1", "2026-03-14", 1.0),
                order("2", "2026-03-01", 2.0),
                order("change day", "2026-03-15"),
                order("3", of="renamed"),
                order("4", amount=None, of="unfiled"),
            ],
            "product_snapshots": [
                product("p", "Toys"),
                product("p", "toys", 15),
                product("renamed", "Toys"),
                product("renamed", "Toys", 15, "big kite"),
                product("unfiled", None),
                product("unfiled", "Toys", 15),
            ],
        },
        [(MARCH, "Toys", "toys", 3.0, 2, 1), (MARCH, None, "Toys", None, 1, 1)],
    ),
    "top_products_by_category_month": (
        {
            "bronze_orders": [
                *(order(name, of=name) for name in "abcdefghijZ"),
                order("a cent more", amount=0.01, of="j"),
                order("reclassified", "2026-03-15", None, of="a"),
            ],
            "product_snapshots": [
                *(product(name, "Toys") for name in "abcdefghijZ"),
                product("a", None, 15),
            ],
        },
        [
            ("Toys", MARCH, 1, "j", 1001, 2),
            *(
                ("Toys", MARCH, rank, name, 1000, 1)
                for rank, name in enumerate("Zabcdefgh", 2)
            ),
            (None, MARCH, 1, "a", 0, 1),
        ],
    ),
    "secured_revenue_by_principal": (
        {
            "bronze_orders": [
                order("1", amount=1.0, by="n"),
                order("2", amount=2.0, by="n"),
                order("3", amount=4.0, by="w"),
                order("4", amount=8.0, by="unknown"),
            ],
            "customer_feed": [customer("n", "north"), customer("w", "west")],
            "principal_access": [
                ("lead", ["global-access"], ["north"]),
                ("analyst", None, ["north", "north", None]),
                ("misspelt", ["Global-Access"], ["West"]),
            ],
        },
        [("lead", MARCH, 15.0, 4, 3), ("analyst", MARCH, 3.0, 2, 1)],
    ),
    "abandoned_carts": (
        {
            "bronze_clickstream": [
                *(
                    event(x, "add_to_cart", of=x)
                    for x in ("at once", "a day", "late", "before")
                ),
                event("1", "remove_from_cart", of="at once"),
                event("2", "checkout", NOON + DAY, of="a day"),
                event("3", "checkout", NOON + DAY + TICK, of="late"),
                event("4", "checkout", NOON - TICK, of="before"),
                event("5", "checkout", by="another", of="before"),
                event("anonymous", "add_to_cart", by=None),
            ]
        },
        [
            ("late", "c", "late", NOON, NOON + DAY + TICK),
            ("before", "c", "before", NOON, None),
        ],
    ),
    "cart_funnel_ordered": (
        {
            "bronze_clickstream": [
                *(
                    event(f"v{customer_id}", "page_view", by=customer_id)
                    for customer_id in "abcd"
                ),
                *(
                    event(f"a{customer_id}", "add_to_cart", by=customer_id)
                    for customer_id in "abc"
                ),
                event("at the same time", "checkout", by="a", of=None),
                event("before the cart", "checkout", NOON - TICK, by="b"),
                event("next day", "checkout", NOON + DAY / 2, by="c"),
                event("before the view", "add_to_cart", NOON - TICK, by="d"),
            ]
        },
        [(march_date(10), 4, 3, 1, 0.25)],
    ),
    "product_conversion": (
        {
            "bronze_orders": [
                order("1"),
                order("2", amount=None),
                order("3", "2026-04-01"),
            ],
            "bronze_clickstream": [
                *[event("1", "page_view", APRIL - TICK, by=None)] * 2,
                event("2", "add_to_cart"),
                event("3", "CHECKOUT"),
                event("4", "checkout", of="q"),
            ],
        },
        [
            ("p", MARCH, 1, 1, 0, 2, 10.0, 2.0),
            ("p", APRIL, 0, 0, 0, 1, 10.0, None),
            ("q", MARCH, 0, 0, 1, 0, 0.0, None),
        ],
    ),
    "customer_cohort_retention": (
        {
            "bronze_orders": [
                order("1", "2026-03-31"),
                order("2", "2026-04-01"),
                order("3", "2026-04-30"),
                order("4", by="d"),
                order("5", "2027-01-01", None, by="d"),
            ]
        },
        [
            (MARCH, 0, 2, 2, 1.0, 20.0),
            (MARCH, 1, 2, 1, 0.5, 20.0),
            (MARCH, 10, 2, 1, 0.5, 0.0),
        ],
    ),
    "customer_identity_groups": (
        {
            "customer_feed": [
                customer("b", email=" Ann@shop.example"),
                customer("c", email="ann@shop.example"),
                customer("c", phone="555-0100"),
                customer("Z", phone="(555) 0100"),
                *(
                    customer(name, email="n/a", phone="123456")
                    for name in ("stub1", "stub2")
                ),
                customer("x", email="É@shop.example"),
                customer("y", email="é@shop.example"),
            ]
        },
        [
            *((x, "Z", 3) for x in "bcZ"),
            *((x, x, 1) for x in ("stub1", "stub2", "x", "y")),
        ],
    ),
    "bronze_file_audit": (
        {
            "bronze_orders": [
                order("1"),
                order("1", loaded=APRIL),
                order(None, changed=MAY),
            ],
            "bronze_clickstream": [event("1", "search", None)] * 2,
        },
        [
            ("bronze_orders", "f", 3, 2, MARCH, APRIL, 1, 1, NOON, MAY),
            ("bronze_clickstream", "f", 2, 1, MARCH, MARCH, 1, 0, None, None),
        ],
    ),
    "bronze_load_health": (
        {
            "bronze_orders": [
                order("1", loaded=MARCH + day * DAY)
                for day, row_count in enumerate([10, 10, 10, 0, 10, 10, 10, 1, 100, 12])
                for _ in range(row_count)
            ]
        },
        [
            *(
                ("bronze_orders", march_date(day), 1, 10, None, None)
                for day in (1, 2, 3, 5, 6, 7)
            ),
            ("bronze_orders", march_date(4), 0, 0, None, "no_load"),
            ("bronze_orders", march_date(8), 1, 1, 10.0, "low_volume"),
            ("bronze_orders", march_date(9), 1, 100, 10.0, "high_volume"),
            ("bronze_orders", march_date(10), 1, 12, 10.0, None),
        ],
    ),
    "bronze_row_accounting": (
        {
            "bronze_orders": [
                order("tied"),
                order("tied"),
                order("reloaded"),
                order("bad", amount=-1.0),
                order("reloaded", amount=None, loaded=APRIL),
                order("tied", changed=NOON - TICK, loaded=APRIL),
            ]
        },
        [(MARCH, 4, 1, 2, 1, 10.0), (APRIL, 2, 0, 1, 1, 0.0)],
    ),
    "dq_gate_by_load": (
        {
            "bronze_orders": [
                order("both", amount=-0.01, by=None),
                order("free", amount=0.0),
                order("mended", amount=-1.0, changed=NOON - TICK, loaded=APRIL),
                order("mended", loaded=APRIL),
                order("no such day", "2026-02-30", -1.0, loaded=MAY),
            ]
        },
        [
            (MARCH, 2, 2, 1, 1, False),
            (APRIL, 2, 1, 0, 0, True),
            (MAY, 1, 0, 0, 0, True),
        ],
    ),
    "orders_held_back": (
        {
            "bronze_orders": [
                order("missing", "soon", -1.0),
                order("outdated"),
                order("outdated", by=None, changed=NOON + TICK),
                order("same time"),
                order("same time", by=None),
            ]
        },
        [
            (
                "missing",
                "null_order_date,min_amount",
                NOON,
                "f",
                MARCH,
                None,
                "missing_in_silver",
            ),
            (
                "outdated",
                "null_customer_id",
                NOON + TICK,
                "f",
                MARCH,
                NOON,
                "outdated_in_silver",
            ),
        ],
    ),
    "source_reconciliation": (
        {
            "bronze_orders": [
                *map(order, ["same", "deleted", "newer", "undated", "edited"])
            ],
            "erp_orders": [
                order("same", " 2026-3-10T09:00"),
                order("new"),
                order("edited", status="PAID"),
                order("newer", changed=NOON + TICK),
                order("undated", changed=None),
            ],
        },
        [
            ("new", "missing_in_silver", NOON, None),
            ("deleted", "deleted_in_source", None, NOON),
            ("newer", "source_newer", NOON + TICK, NOON),
            ("undated", "silver_newer", None, NOON),
            ("edited", "silent_edit", NOON, NOON),
        ],
    ),
    "orphan_references": (
        {
            "bronze_orders": [
                order("1", by="C"),
                order("2", by="C", of=None),
                order("bad", ""),
            ],
            "bronze_clickstream": [event("1", "search", by=None, of="")] * 2,
            "customer_feed": [customer("c"), customer(None)],
            "product_snapshots": [product("p", "Toys"), product(None, "Toys")],
            "payment_feed": payments(("1", 1.0), ("bad", 1.0)),
        },
        [
            ("order_customer", "C", 2),
            ("event_product", "", 1),
            ("payment_order", "bad", 1),
        ],
    ),
    "silver_orders_replay_as_of": (
        {
            "bronze_orders": [
                *(order("steady", file=file, loaded=APRIL - TICK) for file in "Za"),
                order("steady", amount=1.0, changed=NOON - TICK, loaded=APRIL),
                order("revised"),
                order("revised", amount=None, loaded=APRIL),
                order("unknown then", loaded=APRIL),
            ]
        },
        [
            (
                "steady",
                "c",
                "p",
                march_date(10),
                10.0,
                "paid",
                NOON,
                "a",
                APRIL - TICK,
                False,
            ),
            ("revised", "c", "p", march_date(10), 10.0, "paid", NOON, "f", MARCH, True),
        ],
    ),
    "orders_point_in_time": (
        {
            "bronze_orders": [
                order("early", "2026-02-28"),
                order("eve", "2026-03-09"),
                order("change day"),
                order("ahead", "2030-01-01", of=None),
            ],
            "product_snapshots": [product("p", "Toys"), product("p", "Garden", 10)],
            "customer_feed": [
                customer("c", "north", "new"),
                customer("c", "west", changed=NOON),
            ],
        },
        [
            ("early", date(2026, 2, 28), 10.0, *[None] * 6),
            (
                "eve",
                march_date(9),
                10.0,
                "kite",
                "Toys",
                march_date(1),
                "north",
                "new",
                march_date(1),
            ),
            (
                "change day",
                march_date(10),
                10.0,
                "kite",
                "Garden",
                march_date(10),
                "west",
                None,
                march_date(10),
            ),
            (
                "ahead",
                date(2030, 1, 1),
                10.0,
                None,
                None,
                None,
                "west",
                None,
                march_date(10),
            ),
        ],
    ),
    "order_backlog_daily": (
        {
            "bronze_orders": [
                order("waits", amount=1.0),
                order("waits", amount=2.0, changed=NOON + DAY),
                order("returns", amount=None),
                order(
                    "returns", amount=None, status="held", changed=NOON + 4 * DAY - TICK
                ),
                order("returns", amount=None, changed=NOON + 4 * DAY),
                order("leaves", changed=NOON + DAY),
                order("leaves", status="sent", changed=NOON + 4 * DAY),
            ]
        },
        [
            (march_date(10), "paid", 2, 100, 2, 0.0, 0),
            (march_date(11), "paid", 3, 1200, 1, 2 / 3, 1),
            (march_date(14), "paid", 2, 200, 1, 2.0, 4),
            (march_date(14), "sent", 1, 1000, 1, 0.0, 0),
        ],
    ),
    "order_browsing_attribution": (
        {
            "bronze_orders": [
                order("1"),
                order("1", changed=MAY),
                order("1", amount=-1.0, changed=MARCH),
                order("undated", changed=None),
                order("long after", of=None, changed=MAY),
            ],
            "bronze_clickstream": [
                event("too early", "page_view", NOON - 7 * DAY - TICK),
                event("a", "page_view", of="q"),
                event("first", "page_view", NOON - 7 * DAY),
                event("b", None),
                event("too late", "page_view", NOON + TICK),
            ],
        },
        [
            ("1", "c", "p", NOON, 3, 1, NOON - 7 * DAY, "b", None, NOON),
            ("undated", "c", "p", None, 0, 0, None, None, None, None),
            ("long after", "c", None, MAY, 0, 0, None, None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield futures by query name. Cases run concurrently since each leaves most cores idle."""

    def run_query(name, data_dir):
        return collect_rows(
            all_queries()[name](spark, str(write_raw_tables(data_dir, CASES[name][0])))
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(results, name):
    assert results[name].result() == sort_rows(CASES[name][1])
