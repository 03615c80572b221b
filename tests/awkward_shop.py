"""Generate a small retail dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the contact details and the malformed lines.
Values are sampled from small pools so that ties, nulls, duplicates and boundary values are common.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, at
from tillhouse.sources.systems import SOURCE_COLUMNS

ORDER_IDS = [*(f"o{n}" for n in range(60)), "", "O1", "o1 ", None]
EVENT_IDS = [*(f"e{n}" for n in range(400)), "", None, None]
PAYMENT_IDS = [*(f"y{n}" for n in range(120)), None]
CUSTOMER_IDS = ["kiosk"] * 4 + [
    "c1",
    "c2",
    "C2",
    "c3",
    "c4",
    "c5",
    "",
    "～",
    "\U0001f600",
    None,
]
ACCOUNT_IDS = [*CUSTOMER_IDS, *(f"k{n}" for n in range(40))]
PRODUCT_IDS = ["p1"] * 4 + ["p2", "p3", "p4", "P4", "p5", "", None]
PRODUCT_NAMES = ["red kite", "red kite", "red kite", "Red kite", "hose", None]
REGIONS = ["north", "north", "North", "west", "west ", "coast", "all", "", None]
SEGMENTS = ["new", "loyal", None]
CATEGORIES = ["Toys", "Toys", "Toys", "Toys ", "toys", "Garden", "", None]
AMOUNTS = [10.0, 10.0, 19.99, 0.07, 0.0, 1234.56, -10.0, None]
STATUSES = ["pending"] * 3 + ["paid", "shipped", "PAID", "", None]
FUNNEL_STEPS = ["page_view", "add_to_cart", "checkout"]
EVENT_TYPES = FUNNEL_STEPS * 2 + ["remove_from_cart", "CHECKOUT", "", None]
SOURCE_FILES = ["a.json", "b.json", "B.json"]

EDGE_CASE_EMAILS = [" U1@Shop.example ", "x", "\U0001f600"]
EMAILS = [f"u{n}@shop.example" for n in range(150)] + EDGE_CASE_EMAILS + [None] * 40
PHONES = [
    *(f"555-01{n:02d}" for n in range(100)),
    "(555) 0101",
    "12345",
    *["n/a", None] * 40,
]
PRINCIPALS = [
    "privacy_officer",
    "regional_analyst",
    "finance_lead",
    "contractor",
    "a",
    "b",
    "c",
]
GROUP_LISTS = [None, [], ["pii-authorized"], ["global-access", None], ["Global-Access"]]
REGION_LISTS = [None, [], ["north", "west", "north"], ["coast", None, "all"], [""]]

PARSEABLE_DATES = [
    "2026-01-05",
    "2026-03-31",
    "2026-04-01",
    "2026-4-13",
    " 2026-04-13 ",
    "2026-04-20T09:30:00Z",
    "2026-05-31 noon",
    "2026-06-01",
    "2026-06-08",
    "2026-07-22",
    "2026-07-23",
    "2025-12-31",
]
UNPARSEABLE_DATES = ["2026-02-30", "2026-03", "13/04/2026", "\t2026-04-13", "", None]
SNAPSHOT_DATES = [
    date.fromisoformat(f"2026-{day}")
    for day in ("01-05", "04-06", "04-13", "06-01", "06-08", "07-20")
]
INGESTION_TIMESTAMPS = [
    at(f"2026-{day}")
    for day in ("03-31", "04-01", "04-02", "05-02", "06-23", "06-24", "07-02")
]
WATERMARK = at("2026-03-23 00:30:00")
TIMESTAMPS = [
    *(
        at("2026-03-23") + timedelta(minutes=minutes, microseconds=microseconds)
        for minutes in (-90, -30, 0, 15, 30, 60, 120, 1440, 1470, 10_080)
        for microseconds in (0, 0, 1, -1)
    ),
    at("1969-12-31 23:59:59.5"),
    at("1970-01-01"),
    None,
]

MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "[]",
    '[{"order_id":"o1"}]',
    "{}",
    '{"event_id":"e1"',
    "timed out",
    '{"order_id":"o1"} {"event_id":"e1"}',
    "{'order_id':'o1'}",
]
EDGE_CASE_KEYS = ["cust_id", "Event_ID", "a.b", "depth"]
EDGE_CASE_VALUES = [
    7,
    -3,
    2.5,
    True,
    None,
    "19.99",
    'a "quoted"\\ é\n',
    [1, "b"],
    {"z": 1, "a": None},
]
EDGE_CASE_TIMESTAMPS = [
    "2026-03-23T02:00:00+02:00",
    "2026-03-22T19:00:00.5-05:30",
    "2026-03-23T00:00:00",
    "2026-02-30T00:00:00Z",
    "2026-03-23T24:00:00Z",
    "2026-03-23T00:00:00.1234567Z",
]
EDGE_CASE_FILE_NAMES = ["plain", "a b+c%20", "x=1 [é]"]


def write_raw_tables(output_dir: Path, tables: dict[str, list]) -> Path:
    """Write every raw table as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in SOURCE_COLUMNS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all raw tables. The output is deterministic for a given seed."""
    rng = random.Random(seed)

    def sample_rows(count: int, *pools: list) -> list[tuple]:
        rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    date_strings = PARSEABLE_DATES * 2 + UNPARSEABLE_DATES
    nullable_dates = [*SNAPSHOT_DATES, None]
    order_pools = (
        ORDER_IDS,
        [*CUSTOMER_IDS, "gone"],
        [*PRODUCT_IDS, "gone"],
        date_strings,
        AMOUNTS,
        STATUSES,
        TIMESTAMPS,
    )
    event_pools = EVENT_IDS, CUSTOMER_IDS, EVENT_TYPES, PRODUCT_IDS, TIMESTAMPS
    customer_pools = (
        ACCOUNT_IDS,
        ["Ann", "Bo", None],
        EMAILS,
        PHONES,
        REGIONS,
        SEGMENTS,
        TIMESTAMPS,
    )
    payment_pools = (
        PAYMENT_IDS,
        [*ORDER_IDS, "gone"],
        AMOUNTS,
        ["card", "cash", None],
        [*TIMESTAMPS[:6], None],
    )
    spend_pools = (
        ["m1", "m2", None],
        nullable_dates,
        ["web", "Web", None],
        [*AMOUNTS, 0.004],
    )
    product_pools = PRODUCT_IDS, PRODUCT_NAMES, CATEGORIES, [*TIMESTAMPS[:3], None]
    dim_product_pools = (
        PRODUCT_IDS[:-1],
        PRODUCT_NAMES,
        CATEGORIES,
        SNAPSHOT_DATES,
        nullable_dates,
        [True, False],
    )

    # Keep the earliest batches valid so that some data passes the strict quality gate.
    bronze_orders = [
        row
        for row in sample_rows(500, *order_pools, SOURCE_FILES, INGESTION_TIMESTAMPS)
        if row[-1] > INGESTION_TIMESTAMPS[2]
        or (row[1] is not None and (row[4] or 0) >= 0)
    ]
    erp_orders = sample_rows(50, [*ORDER_IDS, "new1", "new2"], *order_pools[1:]) + [
        row[:7] for row in bronze_orders[:40]
    ]
    return {
        "erp_orders": list(
            {row[0]: row for row in erp_orders if row[0] is not None}.values()
        ),
        "ingestion_watermarks": [
            ("orders", f"{WATERMARK:%Y-%m-%d %H:%M:%S}", WATERMARK),
            ("retired", "2025-01-01 00:00:00.000001", WATERMARK),
        ],
        "order_landing": _generate_landed_lines(
            rng, "erp/orders", "erp_orders", sample_rows(80, *order_pools)
        ),
        "clickstream_landing": _generate_landed_lines(
            rng, "clickstream", "bronze_clickstream", sample_rows(120, *event_pools)
        ),
        "bronze_orders": bronze_orders,
        "bronze_clickstream": sample_rows(
            600, *event_pools, SOURCE_FILES, INGESTION_TIMESTAMPS
        ),
        "customer_feed": sample_rows(120, *customer_pools, INGESTION_TIMESTAMPS),
        "payment_feed": sample_rows(150, *payment_pools, INGESTION_TIMESTAMPS[:3]),
        "ad_spend_pulls": sample_rows(80, *spend_pools, INGESTION_TIMESTAMPS[:2]),
        "product_snapshots": sample_rows(70, *product_pools, SNAPSHOT_DATES),
        "stored_dim_product": sample_rows(25, *dim_product_pools),
        "principal_access": [
            (name, rng.choice(GROUP_LISTS), rng.choice(REGION_LISTS))
            for name in PRINCIPALS
        ],
        "erasure_requests": [
            (request_id, *row)
            for request_id, row in enumerate(
                sample_rows(20, [*ACCOUNT_IDS, "gone"], TIMESTAMPS)
            )
        ],
    }


def _generate_landed_lines(
    rng: random.Random, path_prefix: str, table: str, rows: list[tuple]
) -> list[tuple]:
    """Serialize rows as landing-zone JSON lines, injecting edge-case values and malformed lines."""
    lines = list(MALFORMED_LINES)
    for row in rows:
        record = dict(zip(SOURCE_COLUMNS[table], row))
        timestamp_field = list(record)[-1]
        valid_timestamp = (
            record[timestamp_field] and record[timestamp_field].isoformat()
        )
        record[timestamp_field] = rng.choice(
            [valid_timestamp] * 18 + EDGE_CASE_TIMESTAMPS
        )
        if rng.random() < 0.6:
            record[rng.choice([*record, *EDGE_CASE_KEYS])] = rng.choice(
                EDGE_CASE_VALUES
            )
        lines.append(json.dumps(record, ensure_ascii=rng.random() < 0.5))

    landing_rows = []
    for i, line in enumerate(lines):
        line_index, file_index = divmod(i, len(EDGE_CASE_FILE_NAMES))
        path = f"{path_prefix}/2026-07-0{file_index + 1}/{EDGE_CASE_FILE_NAMES[file_index]}.json"
        landing_rows.append(
            (path, line_index + 1, line, INGESTION_TIMESTAMPS[-file_index - 1])
        )
    return landing_rows
