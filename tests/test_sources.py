"""Tests for source extraction, watermarks and ingestion of landing files into Bronze.

All input lines are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import json
import os
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.awkward_shop import generate_edge_case_tables, write_raw_tables
from tests.support import at, make_df, sort_rows, collect_rows, stop_before_publishing
from tillhouse import catalog
from tillhouse.feeds import CLICKSTREAM, ORDERS, PAYMENTS
from tillhouse.functions.time import EPOCH
from tillhouse.queries.ingestion import (
    clickstream_schema_evolution,
    clickstream_typed_fields,
)
from tillhouse.sources import schema_drift
from tillhouse.sources.extract import (
    extract_all,
    extract_changes,
    extract_with_lookback,
    read_extract,
)
from tillhouse.sources.landing import parse_lines
from tillhouse.sources.systems import SOURCE_COLUMNS, JdbcSource, ParquetSource
from tillhouse.sources.watermarks import advance_watermark, read_watermark
from tillhouse.streaming.bronze import load_landed_files
from tillhouse.streaming.typed_events import (
    read_inferred_fields,
    load_typed_events,
    read_typed_events_spec,
    update_inferred_schema,
)

TODAY = date(2026, 7, 22)
NOON = at("2026-07-21 12:00:00.000001")
FIRST_ORDER = (
    "o1",
    "",
    None,
    " 2026-7-21 ",
    0.1 + 0.2,
    'say "é"\n',
    NOON - timedelta(hours=1),
)
SECOND_ORDER = ("o2", "c2", "p2", "", None, None, NOON)
JSON_KINDS = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


@pytest.fixture
def source_with(spark, tmp_path_factory):
    def make_source(**tables):
        return ParquetSource(
            spark, str(write_raw_tables(tmp_path_factory.mktemp("source"), tables))
        )

    return make_source


def write_landing_file(lake, path: str, *lines: str) -> Path:
    file = Path(lake.landing_root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("\n".join(lines), "utf-8")
    return file


def string_or_none(value):
    return value if isinstance(value, str) else None


def normalize_json(json_text: str) -> str:
    return json.dumps(json.loads(json_text, parse_int=float), sort_keys=True)


class TestExtracts:
    def test_values_reach_bronze_unchanged(self, lake, source_with):
        payment = ("y1", "o1", -1e-7, None, NOON)
        source = source_with(
            erp_orders=[FIRST_ORDER, SECOND_ORDER], payment_feed=[payment]
        )
        runs = extract_all(lake, source, TODAY)
        row_counts = {run.source_name: run.rows_extracted for run in runs}
        assert row_counts == {"orders": 2, "customers": 0, "payments": 1}
        assert runs[0].folder.startswith(f"{lake.landing_root}/erp/orders/2026-07-22/")
        assert not Path(lake.landing_folder("customers")).exists()

        for feed, expected in (
            (ORDERS, [FIRST_ORDER, SECOND_ORDER]),
            (PAYMENTS, [payment]),
        ):
            assert load_landed_files(lake, feed) == len(expected)
            assert collect_rows(lake.read(feed.bronze), *feed.fields) == expected

    def test_rerun_writes_nothing(self, lake, source_with):
        source = source_with(erp_orders=[FIRST_ORDER, SECOND_ORDER, ("never-updated",)])
        assert (
            extract_changes(lake, source, "orders", TODAY).previous_watermark == EPOCH
        )
        paths_before = set(Path(lake.root).rglob("*"))
        rerun = extract_changes(lake, source, "orders", TODAY)
        assert (rerun.rows_extracted, rerun.folder, rerun.last_watermark) == (
            0,
            None,
            NOON,
        )
        assert set(Path(lake.root).rglob("*")) == paths_before

    @pytest.mark.parametrize("step", ["erp/orders", "ingestion_watermarks/versions"])
    def test_retry_does_not_lose_or_duplicate_rows(self, lake, source_with, step):
        source = source_with(erp_orders=[FIRST_ORDER, SECOND_ORDER])
        with stop_before_publishing(step):
            extract_changes(lake, source, "orders", TODAY)
        assert read_watermark(lake, "orders") == EPOCH
        extract_changes(lake, source, "orders", TODAY)
        assert read_watermark(lake, "orders") == NOON
        assert load_landed_files(lake, ORDERS) == 2

    def test_lookback_extracts_late_commits_and_preserves_watermark(
        self, spark, lake, source_with
    ):
        advance_watermark(lake, "orders", NOON)
        order_before_lookback = (
            "o0",
            *[None] * 5,
            NOON - timedelta(hours=2, microseconds=1),
        )
        source = source_with(
            erp_orders=[order_before_lookback, FIRST_ORDER, SECOND_ORDER]
        )
        ingested_df = make_df(spark, ORDERS.fields, [SECOND_ORDER] * 2)
        run = extract_with_lookback(lake, source, "orders", TODAY, ingested_df)
        assert collect_rows(read_extract(lake, run)) == [FIRST_ORDER]
        advance_watermark(lake, "orders", NOON.replace(microsecond=0))
        assert read_watermark(lake, "orders") == NOON

    def test_incremental_jdbc_read_is_partitioned_over_changed_time_range(self, spark):
        in_flight_order = ("o3", *[None] * 5, NOON + timedelta(seconds=1))
        bounds_df = make_df(
            spark, "lo timestamp, hi timestamp", [(FIRST_ORDER[-1], NOON)]
        )
        orders_df = make_df(
            spark, ORDERS.fields, [FIRST_ORDER, SECOND_ORDER, in_flight_order]
        )
        with mock.patch.object(
            DataFrameReader, "load", side_effect=[bounds_df, orders_df]
        ) as mock_load:
            source = JdbcSource(spark, "jdbc:made-up", connections=4)
            result_df = source.read_since("orders", "updated_at", EPOCH)
        assert collect_rows(result_df) == [FIRST_ORDER, SECOND_ORDER]
        assert mock_load.call_args.kwargs == {
            "dbtable": "orders",
            "partitionColumn": "updated_at",
            "lowerBound": "2026-07-21 08:30:00.000001",
            "upperBound": "2026-07-21 09:30:00.000001",
            "numPartitions": 4,
        }

    def test_full_table_and_single_batch_jdbc_reads_are_partitioned(self, spark):
        bounds_df = make_df(
            spark, "lo timestamp, hi timestamp", [(FIRST_ORDER[-1], NOON)]
        )
        payment_rows = [
            {"ingestion_timestamp": timestamp} for timestamp in (EPOCH, NOON)
        ]
        payments_df = make_df(spark, SOURCE_COLUMNS["payment_feed"], payment_rows)
        with mock.patch.object(
            DataFrameReader, "load", side_effect=[bounds_df, payments_df] * 2
        ) as mock_load:
            source = JdbcSource(spark, "jdbc:made-up")
            assert source.read("payment_feed").count() == 2
            assert (
                source.read_since("payment_feed", "ingestion_timestamp", NOON).count()
                == 1
            )
        for call in mock_load.call_args_list[1::2]:
            assert call.kwargs["partitionColumn"] == "updated_at"
            assert call.kwargs["numPartitions"] == 8


class TestLineParsing:
    def test_invalid_lines_get_expected_rejection_reason(self, spark):
        # Lines with a rejection reason are intentionally malformed.
        expected_reasons = {
            '{"order_id":"a","amount":1e2,"updated_at":null,"more":{"x":1,"x":2}}': None,
            ' {"order_id":null,"order_id":7,"amount":null} ': None,
            '{"order_id":"a"} trailing': "not_json_object",
            '{"order_id":"a"},{"order_id":"b"}': "not_json_object",
            '{"order_id":"a"},{"__end_of_line__":""}] junk': "not_json_object",
            '{"order_id":"a"}]': "not_json_object",
            '[{"order_id":"a"}]': "not_json_object",
            '{"order_id":"a","amount":NaN}': "not_json_object",
            "null": "not_json_object",
            '{"Order_ID":"a","amount":"x"}': "missing_key",
            '{"order_id":"a","updated_at":1782864000,"amount":"x"}': "bad_timestamp",
            '{"order_id":"a","amount":"1.5"}': "bad_amount",
            '{"order_id":"a","amount":true}': "bad_amount",
        }
        rows = [(text, text) for text in [*expected_reasons, "", " \t"]]
        lines_df = make_df(spark, "raw_line string, text string", rows)
        assert (
            dict(collect_rows(parse_lines(lines_df, ORDERS), "text", "reason"))
            == expected_reasons
        )

    def test_type_mismatch_does_not_affect_other_fields(self, spark):
        line = json.dumps(
            {
                "amount": [1],
                "order_id": 12,
                "cust_id": True,
                "product_id": {"z": 1, "a": [2.5]},
            }
        )
        parsed_df = parse_lines(make_df(spark, "raw_line string", [(line,)]), ORDERS)
        expected = ("12", "true", '{"z":1,"a":[2.5]}', None, None, None, None)
        assert collect_rows(parsed_df, *ORDERS.fields) == [expected]


class TestBronzeIngestion:
    def test_restart_loads_only_unprocessed_files_regardless_of_age(self, lake):
        write_landing_file(
            lake,
            "clickstream/2026-07-01/a b+c%.json",
            '{"event_id":"e1"}',
            "",
            "cut off {",
        )
        assert load_landed_files(lake, CLICKSTREAM) == 2
        assert load_landed_files(lake, CLICKSTREAM) == 0
        os.utime(
            write_landing_file(
                lake, "clickstream/2020-01-01/late.json", '{"event_id":"e1"}'
            ),
            (1e9, 1e9),
        )
        assert load_landed_files(lake, CLICKSTREAM, stamp_arrival=True) == 1

        bronze_df = lake.read(CLICKSTREAM.bronze)
        assert collect_rows(bronze_df, "source_file_path", "event_id") == [
            ("clickstream/2020-01-01/late.json", "e1"),
            ("clickstream/2026-07-01/a b+c%.json", None),
            ("clickstream/2026-07-01/a b+c%.json", "e1"),
        ]
        min_timestamp_df = bronze_df.agg(F.min("ingestion_timestamp"))
        assert collect_rows(min_timestamp_df) == [(EPOCH + timedelta(seconds=1e9),)]
        quarantine_df = lake.read(catalog.QUARANTINED_LINES)
        quarantined_rows = collect_rows(
            quarantine_df, "source_name", "reason", "raw_line"
        )
        assert quarantined_rows == [("clickstream", "not_json_object", "cut off {")]

    def test_empty_files_do_not_create_a_load(self, lake):
        write_landing_file(lake, "erp/orders/2026-07-01/empty.json")
        write_landing_file(lake, "erp/orders/2026-07-01/blank.json", "", " ")
        assert load_landed_files(lake, ORDERS) == 0
        assert lake.append_only(ORDERS.bronze).is_empty

    def test_interrupted_ingestion_resumes_on_next_run(self, lake):
        write_landing_file(
            lake, "erp/orders/2026-07-01/a.json", '{"order_id":"o1"}', "cut off {"
        )
        with stop_before_publishing("bronze/orders/loads"):
            load_landed_files(lake, ORDERS)
        write_landing_file(lake, "erp/orders/2026-07-01/b.json", '{"order_id":"o2"}')
        assert load_landed_files(lake, ORDERS) == lake.read(ORDERS.bronze).count() == 3
        assert lake.read(catalog.QUARANTINED_LINES).count() == 1

    def test_ingestion_timestamp_increases_monotonically(self, spark, lake):
        future_timestamp = at("2999-01-01")
        previous_load_df = make_df(
            spark, ORDERS.bronze.columns, [{"ingestion_timestamp": future_timestamp}]
        )
        lake.append_only(ORDERS.bronze).append(previous_load_df)
        write_landing_file(lake, "erp/orders/2026-07-01/a.json", '{"order_id":"o1"}')
        load_landed_files(lake, ORDERS)
        new_load_df = lake.read(ORDERS.bronze).filter(
            col("ingestion_timestamp") > future_timestamp
        )
        assert collect_rows(new_load_df, "order_id") == [("o1",)]


class TestSchemaDrift:
    @pytest.mark.parametrize("shop", ["sample", "awkward"])
    def test_preserves_all_undeclared_field_values(
        self, spark, data_root, tmp_path, shop
    ):
        data_dir = data_root / "sf0.01"
        if shop == "awkward":
            data_dir = write_raw_tables(tmp_path, generate_edge_case_tables(2))
        expected = []
        for record in pq.read_table(
            data_dir / "clickstream_landing.parquet"
        ).to_pylist():
            try:
                json_fields = json.loads(record["raw_line"]).items()
            except (ValueError, AttributeError):
                continue
            expected += [
                (
                    record["file_path"],
                    name,
                    JSON_KINDS[type(v)],
                    string_or_none(v),
                    json.dumps(v),
                )
                for name, v in json_fields
                if name not in CLICKSTREAM.fields and v is not None
            ]
        actual = collect_rows(
            clickstream_schema_evolution(spark, str(data_dir)).drop("event_id")
        )

        def normalize_rows(rows):
            return sort_rows(
                (*row, normalize_json(json_text)) for *row, json_text in rows
            )

        assert expected and normalize_rows(actual) == normalize_rows(expected)

    def test_inferred_schema_is_applied_to_new_fields(self, spark, lake):
        lines = [
            '{"event_id":"e1","depth":1,"variant":5,"huge":1e2,"nothing":null}',
            '{"event_id":"e2","depth":0.5,"variant":"b","huge":9223372036854775808,"ok":true}',
            '{"event_id":"e3","whole":1,"whole":2,"one":1.0}',
        ]
        landing_rows = [(line, NOON) for line in lines]
        archive_df = make_df(
            spark, "raw_line string, landed_at timestamp", landing_rows
        )
        schema_drift.store_inferred_schema(lake, archive_df)
        inferred_df = lake.read(catalog.INFERRED_EVENT_FIELDS)
        assert collect_rows(
            inferred_df, "field_name", "inferred_type", "value_count"
        ) == [
            ("depth", "double", 2),
            ("event_id", "string", 3),
            ("huge", "double", 2),
            ("nothing", "string", 0),
            ("ok", "boolean", 1),
            ("one", "double", 1),
            ("variant", "string", 2),
            ("whole", "bigint", 1),
        ]

        write_landing_file(lake, "clickstream/2026-07-01/a.json", *lines)
        load_typed_events(lake)
        fields = ["depth", "variant", "ok", "whole"]
        assert collect_rows(
            lake.read(read_typed_events_spec(lake)), "event_id", *fields
        ) == [
            ("e1", 1.0, "5", None, None),
            ("e2", 0.5, "b", True, None),
            ("e3", None, None, None, 2),
        ]

    def test_typed_table_schema_evolves_with_new_fields_and_type_changes(self, lake):
        def ingest_file(name, *lines):
            write_landing_file(lake, f"clickstream/2026-07-01/{name}.json", *lines)
            update_inferred_schema(lake)
            loaded_count = load_typed_events(lake)
            added_columns = (field.column for field in read_inferred_fields(lake))
            return loaded_count, collect_rows(
                lake.read(read_typed_events_spec(lake)), "event_id", *added_columns
            )

        assert ingest_file("a", '{"event_id":"1","n":1,"o":{"x":1}}') == (
            1,
            [("1", 1, {"x": 1})],
        )
        assert ingest_file("b", '{"event_id":"2","N":true,"o":{"y":"up"}}') == (
            1,
            [
                ("1", None, 1, {"x": 1, "y": None}),
                ("2", True, None, {"x": None, "y": "up"}),
            ],
        )
        loaded_count, rows = ingest_file("c", '{"event_id":"3","n":"many"}')
        assert (loaded_count, [row[2] for row in rows]) == (3, ["1", None, "many"])

    def test_added_fields_are_returned_only_with_their_expected_types(
        self, spark, tmp_path
    ):
        lines = [
            '{"event_id":"1","device":"old","device":"é \\"tv\\"","variant":7,"scroll_depth":1,'
            '"quantity":2,"consent":true,"screen":{"w":800,"h":1.5},'
            '"tags":["a",null,3,{"k": [1]}]}',
            '{"event_id":"2","Device":"x","variant":{"z": 1, "a": null},"scroll_depth":0.25,'
            '"quantity":"2","consent":null,"tags":[null]}',
            '{"event_id":"3","device":"cut off"} and',
        ]
        landing_rows = [
            ("clickstream/2026-07-01/a.json", *line, NOON)
            for line in enumerate(lines, 1)
        ]
        data_dir = write_raw_tables(tmp_path, {"clickstream_landing": landing_rows})
        result_df = clickstream_typed_fields(spark, str(data_dir))
        assert collect_rows(result_df, "event_id", *result_df.columns[6:]) == [
            (None,) * 10,
            ("1", 'é "tv"', None, "7", 1.0, None, True, 800, None, 'a,3,{"k":[1]}'),
            ("2", None, None, '{"z":1,"a":null}', 0.25, None, None, None, None, ""),
        ]
