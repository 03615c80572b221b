"""Detect accounts whose traffic looks like a bot or a shared terminal.

There are no labels, so this is unsupervised anomaly detection: each account is scored by how far
it exceeds the typical account. Volume alone is not enough: a loyal customer visits often, but has
less activity per day than a script or a terminal shared by many people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    percentile_approx,
    sort_array,
    struct,
)

from tillhouse.functions.time import HOUR, time_bucket
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

DAILY_AVERAGES = ("events_per_day", "hours_per_day")
SIGNALS = (
    "active_hours",
    *DAILY_AVERAGES,
    "peak_day_events",
    "peak_day_hours",
    "peak_hour_events",
)
# An average over this many active days gets half weight, as a single busy day is weak evidence.
SHRINKAGE_DAYS = 5
# Each signal is log-transformed, centred on the median and scaled by the distance from the median
# to the 95th percentile. An account is flagged when two of its signals reach this threshold.
AUTOMATION_THRESHOLD = 2.25
# Lower bound on that scale (about a 50% increase), for datasets with nearly identical accounts.
MIN_SCALE = 0.4


def score_accounts(events: DataFrame) -> DataFrame:
    """Return each account's signals, `automation_score`, `is_automated` and `strongest_signal`.

    The score is the second-highest scaled signal, so a single outlier cannot flag an account.
    """
    accounts = materialize(_compute_signals(events))
    signal_quantiles = accounts.agg(
        *(percentile_approx(log(s), [0.5, 0.95]) for s in SIGNALS)
    ).first()

    distances = []
    for signal, quantiles in zip(SIGNALS, signal_quantiles, strict=True):
        median, p95 = quantiles or (0.0, 0.0)
        distance = (log(signal) - median) / max(p95 - median, MIN_SCALE)
        if signal in DAILY_AVERAGES:
            distance *= col("active_days") / (col("active_days") + SHRINKAGE_DAYS)
        distances.append(
            struct(distance.alias("distance"), lit(signal).alias("signal"))
        )
    ranked = sort_array(array(*distances), asc=False)
    score = ranked[1]["distance"]
    return accounts.withColumns(
        {
            "automation_score": score,
            "is_automated": score >= AUTOMATION_THRESHOLD,
            "strongest_signal": ranked[0]["signal"],
        }
    )


def filter_automated_traffic(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop events from flagged accounts. Anonymous events are kept."""
    flagged = scores.filter("is_automated").select("customer_id")
    return lookup_join(events, flagged, ["customer_id"], "left_anti")


def _compute_signals(events: DataFrame) -> DataFrame:
    hour = time_bucket("event_timestamp", HOUR).alias("hour")
    daily_activity = (
        events.dropna(subset=["customer_id", "event_timestamp"])
        .groupBy("customer_id", "event_date", hour)
        .count()
        .groupBy("customer_id", "event_date")
        .agg(
            F.sum("count").alias("events"),
            count("*").alias("hours"),
            F.max("count").alias("peak"),
        )
    )
    return daily_activity.groupBy("customer_id").agg(
        F.sum("events").alias("event_count"),
        count("*").alias("active_days"),
        F.sum("hours").alias("active_hours"),
        avg("events").alias("events_per_day"),
        avg("hours").alias("hours_per_day"),
        F.max("events").alias("peak_day_events"),
        F.max("hours").alias("peak_day_hours"),
        F.max("peak").alias("peak_hour_events"),
    )
