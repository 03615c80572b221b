"""Predict each customer's probability of a repeat purchase."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    struct,
)

from tillhouse.storage.scratch import materialize

HORIZON_DAYS = 30
# Lookback windows before the cutoff for the order count features.
LOOKBACK_DAYS = (30, 60, 120)
REGULARISATION = 0.01


def predict_repeat_purchase(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the `probability` that each customer as of `cutoff` reorders within the horizon.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels were
    known by the cutoff. Later orders are only used to populate `ordered_again`.
    """
    customers = materialize(
        orders.groupBy("customer_id").agg(
            _aggregate_features_and_label(cutoff - timedelta(days=HORIZON_DAYS)).alias(
                "then"
            ),
            _aggregate_features_and_label(cutoff).alias("now"),
        )
    )
    has_ordered = col("past_orders") > 0
    probability = _train(customers.select("then.*").filter(has_ordered))
    return (
        customers.select("customer_id", "now.*")
        .filter(has_ordered)
        .select(
            "customer_id",
            "past_orders",
            probability.alias("probability"),
            "ordered_again",
        )
    )


def _aggregate_features_and_label(cutoff: date) -> Column:
    """Aggregate features from orders before `cutoff`, and the label from orders in the horizon."""
    age_days = datediff(lit(cutoff), "order_date")
    log_counts = (log1p(count_if(age_days.between(1, days))) for days in LOOKBACK_DAYS)
    return struct(
        count_if(age_days > 0).alias("past_orders"),
        array(*log_counts).alias("features"),
        bool_or(age_days.between(1 - HORIZON_DAYS, 0)).alias("ordered_again"),
    )


def _train(examples: DataFrame) -> Column:
    """Fit the model and return it as a column expression over `features`."""
    num_examples, num_positives = examples.agg(
        count("*"), count_if("ordered_again")
    ).first()
    if num_positives in (0, num_examples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return lit((num_positives + 1) / (num_examples + 2))
    labelled = examples.select(
        array_to_vector("features").alias("features"),
        col("ordered_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(labelled)
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
