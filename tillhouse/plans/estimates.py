"""Approximate aggregations using bounded-size sketches, to avoid shuffling every row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    trim,
    trunc,
    unix_micros,
    when,
)

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.sketches import (
    distinct_sketch,
    estimate_distinct_from_sketches,
)
from tillhouse.functions.time import (
    SECOND,
    floor_divide,
    to_micros,
    month_start,
    utc_day,
)
from tillhouse.operators.conform import create_literal_df

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Number of counters in the frequent-items sketch. Count error is below 0.05% of the row count.
MAX_TRACKED_KEYS = 10_000
# Table-wide sketches are merged in two stages, with at most this many intermediate groups. With
# one stage, a single task would have to merge the sketches from every input partition.
MERGE_GROUPS = 1024


def funnel_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to event counts and approximate users by day, week and month."""
    period_starts = {"day": col("event_date")} | {
        g: trunc("event_date", g) for g in ("week", "month")
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["event_type", "event_count", "users"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "event_type")
        .agg(
            F.sum("event_count").alias("event_count"),
            estimate_distinct_from_sketches("users").alias("approx_users"),
        )
    )


def active_customers(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers over each trailing window, for every day with activity.

    Events are aggregated once into daily sketches; only the sketches are exploded across windows.
    """
    daily_sketches = (
        events.dropna(subset=["customer_id", "event_timestamp"])
        .groupBy(utc_day("event_timestamp").alias("day"))
        .agg(distinct_sketch("customer_id").alias("users"))
    )
    age = col("age")
    estimates = (
        estimate_distinct_from_sketches(when(age < days, col("users"))).alias(
            f"active_{days}d"
        )
        for days in window_days
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", age).alias("event_date"))
        .agg(*estimates, bool_or(age == 0).alias("has_activity"))
        .filter("has_activity")
        .drop("has_activity")
    )


def order_value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order value by region and month."""
    quantiles = _approx_quantile_columns(
        "amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return (
        fact.filter(col("amount").isNotNull())
        .groupBy("region", month_start("order_date").alias("month"))
        .agg(count("*").alias("order_count"), *quantiles)
    )


def ingestion_lag(bronze: DataFrame, event_time_col: str) -> DataFrame:
    """Summarize the lag from `event_time_col` to Bronze ingestion by load date, in whole seconds."""
    lag_micros = unix_micros("ingestion_timestamp") - unix_micros(event_time_col)
    quantiles = _approx_quantile_columns(
        "lag", {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    )
    return (
        bronze.filter(col(event_time_col).isNotNull())
        .withColumn("lag", floor_divide(lag_micros, to_micros(SECOND)))
        .groupBy(utc_day("ingestion_timestamp").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            F.max("lag").alias("max_lag_seconds"),
            *quantiles,
        )
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Find values that make up roughly `min_share` or more of a string column's non-null rows.

    Builds a frequent-items sketch per column in one pass, without shuffling input rows. With the
    default threshold, every value with at least 1% of the rows is reported and none below 0.5%.
    """
    top_k = int(2 / min_share)
    max_tracked = max(top_k, MAX_TRACKED_KEYS)
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(summary, {max_tracked}), {top_k})"
    )
    return (
        df.withColumn("merge_group", _merge_group())
        .unpivot("merge_group", list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("summary"),
        )
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), expr(top_k_sql).alias("frequent"))
        .select(
            "column_name",
            inline("frequent").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(col("approx_rows") >= min_share * col("total_rows"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null and blank counts and an approximate distinct count for every column."""

    def build_column_stats(name: str, dtype: str) -> Column:
        is_blank = trim(name) == "" if dtype == "string" else lit(False)
        return struct(
            lit(name).alias("column_name"),
            count_if(col(name).isNull()).alias("nulls"),
            count_if(is_blank).alias("blanks"),
            distinct_sketch(name).alias("sketch"),
        )

    partial_stats = df.groupBy(_merge_group()).agg(
        count("*").alias("rows"),
        array(*(build_column_stats(name, dtype) for name, dtype in df.dtypes)).alias(
            "summaries"
        ),
    )
    # Union in the column names so that an empty table still yields a row of zeros per column.
    column_names = create_literal_df(
        df.sparkSession, [[n] for n in df.columns], {"column_name": "string"}
    )
    return (
        partial_stats.select("rows", inline("summaries"))
        .unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero("nulls").alias("null_count"),
            sum_or_zero("blanks").alias("blank_count"),
            estimate_distinct_from_sketches("sketch").alias("approx_distinct"),
        )
    )


def _merge_group() -> Column:
    return spark_partition_id() % MERGE_GROUPS


def _approx_quantile_columns(
    column: str, probabilities: Mapping[str, float]
) -> list[Column]:
    quantiles = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
