"""Test that approximate queries stay within their stated error bounds of the exact results."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests.awkward_shop import generate_edge_case_tables, write_raw_tables
from tests.support import collect_rows, run_sql
from tillhouse.plans.estimates import find_hot_keys
from tillhouse.queries import estimates
from tillhouse.queries.sql import duckdb_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def shop(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.1"
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=6)
    )


def assert_counts_close(actual, expected, estimated: int):
    """Assert that rows match, allowing the last `estimated` columns to differ by 5% or by 2."""
    assert [row[:-estimated] for row in actual] == [
        row[:-estimated] for row in expected
    ]
    for row, expected_row in zip(actual, expected):
        assert row[-estimated:] == pytest.approx(
            expected_row[-estimated:], rel=0.05, abs=2
        )


def assert_quantiles_close(actual, expected, probabilities):
    """Assert that approximate quantiles have a rank error of at most 0.5%.

    Each `expected` row ends with all the values in its group. Each `actual` row ends with one
    quantile per probability.
    """
    assert [row[: -len(probabilities)] for row in actual] == [
        row[:-1] for row in expected
    ]
    for row, (*_, values) in zip(actual, expected):
        for probability, quantile in zip(probabilities, row[-len(probabilities) :]):
            assert quantile in values
            assert sum(value <= quantile for value in values) >= (
                probability - 0.005
            ) * len(values)
            assert sum(value < quantile for value in values) <= (
                probability + 0.005
            ) * len(values)


def test_cart_funnel(spark, shop):
    sql = f"""
        SELECT grain, date_trunc(grain, event_date)::DATE, event_type, count(*),
            count(DISTINCT customer_id)
        FROM ({duckdb_sql("fact_clickstream")}), unnest(['day', 'week', 'month']) AS g (grain)
        WHERE event_date IS NOT NULL GROUP BY ALL"""
    actual = collect_rows(estimates.approx_cart_funnel(spark, str(shop)))
    assert_counts_close(actual, collect_rows(run_sql(sql, shop)), estimated=1)


def test_active_customers(spark, shop):
    sql = f"""
        WITH seen AS (
            SELECT DISTINCT event_timestamp::DATE AS day, customer_id
            FROM ({duckdb_sql("event_rows")}) WHERE customer_id IS NOT NULL)
        SELECT today, count(DISTINCT customer_id) FILTER (day = today),
            count(DISTINCT customer_id) FILTER (day > today - 7), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT day AS today FROM seen)
        JOIN seen ON day BETWEEN today - 29 AND today GROUP BY today"""
    actual = collect_rows(estimates.approx_active_customers(spark, str(shop)))
    assert_counts_close(actual, collect_rows(run_sql(sql, shop)), estimated=3)


def test_hot_keys(spark, shop):
    actual = collect_rows(estimates.approx_hot_keys(spark, str(shop)))
    for table in ("bronze_orders", "bronze_clickstream"):
        for column in ("customer_id", "product_id"):
            values = pq.read_table(shop / f"{table}.parquet")[column]
            counts = Counter(values.drop_null().to_pylist())
            total = counts.total()
            hot_keys = {row[2]: row[3:] for row in actual if row[:2] == (table, column)}
            assert {
                key for key, count in counts.items() if count >= 0.01 * total
            } <= set(hot_keys)
            for key, stats in hot_keys.items():
                assert counts[key] >= 0.005 * total
                assert stats == (pytest.approx(counts[key], abs=0.005 * total), total)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    frequent_key = when(row_id % 100 == 0, "hot").when(row_id % 250 == 1, "warm")
    key = frequent_key.otherwise(row_id.cast("string"))
    actual = collect_rows(
        find_hot_keys(spark.range(1_000_000).select(key.alias("key")), ["key"])
    )
    assert actual == [("key", "hot", pytest.approx(10_000, abs=500), 1_000_000)]


def test_column_profile(spark, shop):
    expected = []
    for table in ("bronze_orders", "bronze_clickstream", "customer_feed"):
        for column, values in (
            pq.read_table(shop / f"{table}.parquet").to_pydict().items()
        ):
            blank_count = sum(
                isinstance(value, str) and not value.strip(" ") for value in values
            )
            distinct_count = len(set(values) - {None})
            expected.append(
                (
                    table,
                    column,
                    len(values),
                    values.count(None),
                    blank_count,
                    distinct_count,
                )
            )
    actual = collect_rows(estimates.approx_bronze_profile(spark, str(shop)))
    assert_counts_close(actual, sorted(expected), estimated=1)
