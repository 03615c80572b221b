"""Short-term forecast of daily revenue per region.

A single region's daily revenue is too noisy to estimate weekly seasonality. The model is therefore
fitted to total revenue, as a linear trend times a day-of-week factor, and allocated to regions by
revenue share. The full history is used, with exponentially decaying weights. The model uses
weighted medians throughout, so it is robust to outliers such as promotion days.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit, posexplode, try_divide

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

HALF_LIFE_DAYS = 56
# A slope estimated over this many days is shrunk by half, as short-term trends are mostly noise.
SHRINKAGE_DAYS = 28

_DAYS_PER_WEEK = 7


def forecast_revenue(
    fact: DataFrame, cutoff: date, days: int = 14, half_life: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Forecast `days` days of revenue from `cutoff` for each region with an earlier order.

    The weight of a historical day halves every `half_life` days.
    """
    daily_revenue = materialize(
        fact.filter(col("order_date") < cutoff + timedelta(days=days))
        .groupBy("region", datediff("order_date", lit(cutoff)).alias("offset"))
        .agg(sum_or_zero("amount").alias("revenue"))
    )
    history = daily_revenue.filter(col("offset") < 0)

    # Collects only one value per calendar day of history to the driver.
    daily_totals = dict(history.groupBy("offset").sum("revenue").collect())
    past_offsets = np.arange(min(daily_totals, default=-1), 0)
    series = np.array(
        [daily_totals.get(offset, 0.0) for offset in past_offsets.tolist()]
    )
    total_forecast = lit(forecast_series(series, days, half_life).tolist())

    weighted_revenue = F.sum(col("revenue") * F.pow(2.0, col("offset") / half_life))
    share = try_divide(
        weighted_revenue, lit(float(series @ np.exp2(past_offsets / half_life)))
    )
    regional_forecast = (
        history.groupBy("region")
        .agg(share.alias("share"))
        .select("*", posexplode(total_forecast).alias("offset", "shop_revenue"))
    )
    return (
        lookup_join(
            regional_forecast, daily_revenue, ["region", "offset"], match_nulls=True
        )
        .select(
            "region",
            date_add(lit(cutoff), "offset").alias("forecast_date"),
            (col("share") * col("shop_revenue")).alias("forecast_revenue"),
            col("revenue").alias("actual_revenue"),
        )
        .fillna(0.0)
    )


def forecast_series(
    series: np.ndarray, days: int, half_life: float = HALF_LIFE_DAYS
) -> np.ndarray:
    """Forecast the next `days` values of a daily series of any length, clipped at zero."""
    past = np.arange(-len(series), 0)
    future = np.arange(days)
    weights = np.exp2(past / half_life)
    overall_median = _weighted_median(series, weights, 0.0)
    weekday_weights = (
        weights * (past % _DAYS_PER_WEEK == weekday)
        for weekday in range(_DAYS_PER_WEEK)
    )
    weekday_medians = np.array(
        [_weighted_median(series, w, overall_median) for w in weekday_weights]
    )

    baseline = weekday_medians[past % _DAYS_PER_WEEK]
    ratios = np.divide(series, baseline, out=np.ones(len(series)), where=baseline > 0)
    weights = weights * (baseline > 0)
    # Fit Tukey's resistant line through the medians of the first and last thirds by weight.
    cum_weights = np.cumsum(weights)
    third = weights.sum() / 3
    left = weights * (cum_weights - weights <= third)
    right = weights * (cum_weights >= 2 * third)
    run, rise = (
        _weighted_median(x, right, 0.0) - _weighted_median(x, left, 0.0)
        for x in (past, ratios)
    )
    slope = rise * run / (run**2 + SHRINKAGE_DAYS**2)
    level = _weighted_median(ratios - slope * past, weights, 1.0)
    return np.maximum(
        weekday_medians[future % _DAYS_PER_WEEK] * (level + slope * future), 0.0
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray, default: float) -> float:
    """Return the weighted median, or `default` if there are no non-zero weights."""
    if not weights.any():
        return default
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))
