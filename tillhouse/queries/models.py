"""Predictions from machine learning models trained on the shop's data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning.categories import suggest_categories
from tillhouse.learning.forecast import forecast_revenue
from tillhouse.learning.recommendations import recommend_products
from tillhouse.learning.repeat_purchase import predict_repeat_purchase
from tillhouse.learning.segments import cluster_customers
from tillhouse.learning.traffic import score_accounts, filter_automated_traffic
from tillhouse.operators.scd2 import current_versions
from tillhouse.plans.views import CART_FUNNEL
from tillhouse.queries.shop import Shop
from tillhouse.storage.scratch import materialize

# Default cutoff: models train on data before this date and predict from this date onward.
CUTOFF = date(2026, 6, 1)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's 30-day repeat purchase probability and the actual outcome.

    Predictions use no data from `cutoff` onward, so the two columns can be used for evaluation.
    """
    return predict_repeat_purchase(Shop(spark, data_dir).orders(), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products per buyer based on order and browsing history.

    Only data before `cutoff` is used, and products that the customer has already bought are
    excluded.
    """
    shop = Shop(spark, data_dir)
    return recommend_products(shop.orders(), shop.events(), cutoff)


def customer_segments_learned(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 7, 1)
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM).

    Segment IDs are unordered labels and may differ between runs on different data.
    """
    return cluster_customers(Shop(spark, data_dir).orders(), cutoff)


def product_category_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name, to fill gaps and detect misclassification.

    A product's own category label does not influence its prediction.
    """
    return suggest_categories(
        current_versions(Shop(spark, data_dir).product_versions())
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return a two-week daily revenue forecast per region alongside the actuals.

    The forecast uses only orders dated before `cutoff`.
    """
    return forecast_revenue(Shop(spark, data_dir).order_fact(), cutoff)


def automated_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account on how closely its browsing resembles a bot or a shared terminal.

    Returns one row per account, with the features behind its score and whether it is flagged.
    """
    return score_accounts(Shop(spark, data_dir).events())


def cart_funnel_without_automated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily distinct users and events by type, excluding accounts flagged as automated."""
    required_cols = (
        "event_id",
        "customer_id",
        "event_type",
        "event_timestamp",
        "event_date",
    )
    events_df = materialize(Shop(spark, data_dir).events().select(*required_cols))
    return CART_FUNNEL.compute(
        filter_automated_traffic(events_df, score_accounts(events_df))
    )
