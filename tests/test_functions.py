"""Test edge cases of the column expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col, hll_sketch_estimate

from tests.support import at, make_df, collect_rows
from tillhouse.functions import time
from tillhouse.functions.masking import mask_email, mask_phone
from tillhouse.functions.money import cents
from tillhouse.functions.sketches import distinct_sketch


def assert_evaluates_to(spark, expression, input_type, cases):
    """Assert that `expression` maps every key of `cases` to its value."""
    df = make_df(spark, {"value": input_type}, [(value,) for value in cases])
    assert (
        dict(collect_rows(df.withColumn("result", expression(col("value"))))) == cases
    )


def test_date_parsing(spark):
    expected_date = date(2026, 3, 8)
    valid_inputs = ["2026-03-08", "2026-3-8", "  2026-03-08 "]
    valid_inputs += ["2026-03-08T23:00:00-05:00", "2026-03-08T", "2026-03-08 x\ny"]
    invalid_inputs = [
        "2026",
        "2026-03",
        "26-03-08",
        "02026-03-08",
        "2026-03-008",
        "2026-02-29",
        "0000-01-01",
        "08/03/2026",
        "2026-03-08x",
        "2026-03-08\n",
        "\t2026-03-08",
        "+2026-03-08",
        "",
        None,
    ]
    cases = (
        dict.fromkeys(valid_inputs, expected_date)
        | dict.fromkeys(invalid_inputs)
        | {"0001-1-1": date.min}
    )
    assert_evaluates_to(spark, time.read_day, "string", cases)


def test_timestamp_parsing(spark):
    valid_cases = {
        "2026-07-01T00:00:00Z": at("2026-07-01"),
        "2026-07-01T01:26:58.622302+02:00": at("2026-06-30 23:26:58.622302"),
        "2026-06-30T18:30:00.5-05:30": at("2026-07-01 00:00:00.5"),
    }
    invalid_inputs = [
        "2026-07-01T00:00:00",
        "2026-07-01 00:00:00Z",
        "2026-07-01T00:00Z",
        "2026-07-01T24:00:00Z",
        "2026-07-01T00:00:60Z",
        "2026-07-01T00:00:00.1234567Z",
        "2026-07-01T00:00:00+0200",
        "2026-06-31T00:00:00Z",
        "2026-07-01T00:00:00Z\n",
        "now",
        None,
    ]
    assert_evaluates_to(
        spark, time.read_instant, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_day_hour_and_month_truncation_uses_utc(spark):
    just_before_epoch = at("1969-12-31 23:59:59.999999")
    day_cases = {
        just_before_epoch: date(1969, 12, 31),
        at("2026-03-08"): date(2026, 3, 8),
        None: None,
    }
    assert_evaluates_to(spark, time.utc_day, "timestamp", day_cases)
    assert_evaluates_to(
        spark, time.utc_hour, "timestamp", {just_before_epoch: at("1969-12-31 23:00")}
    )
    assert_evaluates_to(
        spark, time.month_start, "date", {date(2026, 3, 31): at("2026-03-01")}
    )


def test_cents_rounds_off_floating_point_error(spark):
    cases = {19.99: 1999, 0.07: 7, -4.35: -435, None: None}
    assert_evaluates_to(spark, lambda _: cents("value"), "double", cases)


def test_email_and_phone_masking(spark):
    # The email addresses and phone numbers are synthetic test data.
    emoji = "\U0001f600"
    prefix_by_email = {
        "ann@shop.example": "an",
        "a": "a",
        "": "",
        " b@x": " b",
        f"{emoji}éx": f"{emoji}é",
    }
    email_cases = {
        email: f"{prefix}***@masked.com" for email, prefix in prefix_by_email.items()
    }
    assert_evaluates_to(spark, mask_email, "string", email_cases | {None: None})
    assert_evaluates_to(
        spark, mask_phone, "string", dict.fromkeys(["555-0100", None], "***-***-****")
    )


def test_distinct_sketch_counts_empty_string_but_not_null(spark):
    df = make_df(spark, "value string", [("",), ("a",), ("a",), (None,)])
    assert df.agg(hll_sketch_estimate(distinct_sketch("value"))).first()[0] == 2
