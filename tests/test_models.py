"""Tests for the ML queries: held-out accuracy, temporal data leakage and minimal inputs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_result,
    at,
    make_df,
    sort_rows,
    collect_rows,
    run_reference_query,
)
from tillhouse.learning import categories, forecast, recommendations, traffic
from tillhouse.learning.recommendations import recommend_products
from tillhouse.learning.repeat_purchase import predict_repeat_purchase
from tillhouse.learning.segments import cluster_customers
from tillhouse.queries import models
from tillhouse.queries.shop import Shop
from tillhouse.storage import scratch

JUNE, JULY = date(2026, 6, 1), date(2026, 7, 1)
ORDER_SCHEMA = "customer_id string, product_id string, order_date date, amount double, region string"
EVENT_SCHEMA = (
    "customer_id string, product_id string, event_date date, event_timestamp timestamp"
)
PRODUCT_SCHEMA = "product_id string, product_name string, category string"


@pytest.fixture(scope="module")
def large_shop(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def small_shop(spark, data_root):
    return Shop(spark, str(data_root / "sf0.01"))


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


class TestRepeatPurchase:

    def test_future_orders_do_not_leak_into_probability(self, small_shop):
        orders = small_shop.orders()
        baseline_df = predict_repeat_purchase(
            orders.where(col("order_date") < JUNE), JUNE
        )
        result_df = predict_repeat_purchase(orders, JUNE)
        assert_same_result(
            result_df.drop("ordered_again"), baseline_df.drop("ordered_again").toArrow()
        )

    def test_probability_defaults_to_half_without_training_data(self, spark):
        orders = make_df(
            spark, ORDER_SCHEMA, [("c1", None, date(2026, 5, 31)), ("c1", None, JULY)]
        )
        assert collect_rows(predict_repeat_purchase(orders, JUNE)) == [
            ("c1", 1, 0.5, False)
        ]


class TestRecommendations:

    def test_future_activity_does_not_leak_into_recommendations(self, small_shop):
        orders = small_shop.orders()
        events = small_shop.events()
        baseline_df = recommend_products(
            orders.where(col("order_date") < JUNE),
            events.where(col("event_date") < JUNE),
            JUNE,
        )
        assert_same_result(
            recommend_products(orders, events, JUNE), baseline_df.toArrow()
        )

    def test_iterates_until_convergence(self, small_shop, caplog):
        with caplog.at_level("INFO", recommendations.__name__):
            result_df = recommend_products(
                small_shop.orders(), small_shop.events(), JUNE
            )
        iteration_logs = (
            record
            for record in caplog.records
            if record.name == recommendations.__name__
        )
        *earlier_deltas, final_delta = (
            record.args[1] / 100 for record in iteration_logs
        )
        assert (
            min(earlier_deltas) > recommendations.CONVERGENCE_THRESHOLD >= final_delta
        )
        assert any(
            score != round(score, 2) for (score,) in collect_rows(result_df, "score")
        )

    def test_recommends_all_remaining_products_in_small_catalog(self, spark):
        may = date(2026, 5, 1)
        purchases = [
            ("all", "a"),
            ("all", "b"),
            ("all", "c"),
            ("one", "a"),
            ("one", "a"),
            ("x", None),
        ]
        orders = make_df(spark, ORDER_SCHEMA, [(*pair, may) for pair in purchases])
        views = [("one", "unsold"), ("browser", "a"), (None, "a")]
        events = make_df(spark, EVENT_SCHEMA, [(*pair, may) for pair in views])
        result_df = recommend_products(orders, events, JUNE)
        assert collect_rows(result_df, "customer_id", "product_id") == [
            ("one", "b"),
            ("one", "c"),
        ]

    @pytest.fixture
    def history(self, spark):
        """Return orders and events for 60 customers, plus one who viewed all 40 products."""
        may = date(2026, 5, 1)
        interactions = np.random.default_rng(1).integers(0, [60, 40], (500, 2))
        rows = [
            (f"c{customer}", f"p{product}", may) for customer, product in interactions
        ]
        hot_rows = [("busy", f"p{product}", may) for product in range(40)]
        return make_df(spark, ORDER_SCHEMA, rows[:150] + hot_rows[:5]), make_df(
            spark, EVENT_SCHEMA, rows[150:] + hot_rows
        )

    def test_broadcasts_only_hot_customers_and_score_buckets(
        self, history, monkeypatch
    ):
        captured_dfs = []
        original_write = scratch._write_and_read

        def capture_write(df, path):
            captured_dfs.append(df)
            return original_write(df, path)

        monkeypatch.setattr(scratch, "_write_and_read", capture_write)
        captured_dfs.append(recommend_products(*history, JUNE))
        explain = history[0].sparkSession._jvm.PythonSQLUtils.explainString
        plans = "".join(
            explain(df._jdf.queryExecution(), "formatted") for df in captured_dfs
        )
        broadcast_inputs = re.findall(
            r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plans
        )
        broadcast_columns = {
            frozenset(re.findall(r"(\w+)#", columns)) for columns in broadcast_inputs
        }
        hot_customer_columns = frozenset({"_lookup_customer_id", "lots"})
        score_bucket_columns = frozenset({"taste", "_cell", "_ahead"})
        assert broadcast_columns == {hot_customer_columns, score_bucket_columns}

    def test_recommendations_are_independent_of_block_size(self, history, monkeypatch):
        single_block_result = recommend_products(*history, JUNE).toArrow()
        monkeypatch.setattr(recommendations, "_BLOCK_INTERESTS", 100)
        monkeypatch.setattr(recommendations, "_LOT_INTERESTS", 10)
        assert_same_result(recommend_products(*history, JUNE), single_block_result)


class TestSegments:
    @staticmethod
    def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def converged_cost(self, points: np.ndarray, seed: int) -> float:
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 5, replace=False
        )
        for _ in range(200):
            labels = self.distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in np.unique(labels)]
            )
        return self.distances(points, centroids).min(axis=1).sum()

    def test_customers_with_identical_features_share_a_segment(self, spark):
        orders = make_df(
            spark, ORDER_SCHEMA, [("c1", None, JUNE, None), ("c2", None, JUNE, 0.0)]
        )
        actual = collect_rows(cluster_customers(orders, JULY))
        assert actual == [("c1", 30, 1, 0.0, 0), ("c2", 30, 1, 0.0, 0)]


class TestCategories:
    def test_outperforms_majority_class_baseline(self, spark, large_shop):
        result_pdf = models.product_category_suggestion(
            spark, str(large_shop)
        ).toPandas()
        labelled = result_pdf.dropna(subset="category")
        assert result_pdf.product_id.is_unique
        assert result_pdf.suggested_category.isin(labelled.category).all()
        assert result_pdf.confidence.between(0, 1).all()
        baseline_accuracy = labelled.category.value_counts(normalize=True).max()
        assert (
            labelled.suggested_category == labelled.category
        ).mean() >= baseline_accuracy + 0.4

    def test_matches_leave_one_out_retraining(self, spark):
        products = [
            ("1", "red kite", "Toys"),
            ("2", "Blue KITE kite", "Toys"),
            ("3", "red ball", "Toys"),
            ("4", "", "Toys"),
            ("5", "green hose", "Garden"),
            ("6", "red hose", "Garden"),
            ("7", "théière", "Tea"),
            ("8", "blue hose", None),
            ("9", None, None),
        ]

        def tokenize(name):
            return set((name or "").lower().split())

        def predict_leave_one_out(product_id, name):
            training_set = [
                (tokenize(n), c)
                for i, n, c in products
                if c is not None and i != product_id
            ]

            def score_category(category, size):
                prior = size / len(training_set)
                counts = (
                    sum(t in tokens for tokens, c in training_set if c == category)
                    for t in tokenize(name)
                )
                return prior * math.prod(
                    1 + n / (categories.SMOOTHING * prior) for n in counts
                )

            class_sizes = Counter(category for _, category in training_set)
            scores = [
                (score_category(category, size), category)
                for category, size in class_sizes.items()
            ]
            best_score, category = max(scores)
            return category, pytest.approx(
                best_score / sum(value for value, _ in scores)
            )

        result_df = categories.suggest_categories(
            make_df(spark, PRODUCT_SCHEMA, products)
        )
        expected = [
            (product_id, *predict_leave_one_out(product_id, name))
            for product_id, name, _ in products
        ]
        assert (
            collect_rows(result_df, "product_id", "suggested_category", "confidence")
            == expected
        )

    def test_sole_labelled_product_gets_no_suggestion(self, spark):
        products = make_df(
            spark, PRODUCT_SCHEMA, [("1", "kite", "Toys"), ("2", "hose", None)]
        )
        assert collect_rows(categories.suggest_categories(products)) == [
            ("1", "Toys", None, None),
            ("2", None, "Toys", 1.0),
        ]


class TestForecast:

    def test_future_orders_do_not_leak_into_forecast(self, small_shop):
        fact_df = small_shop.order_fact()
        baseline_df = forecast.forecast_revenue(
            fact_df.where(col("order_date") < JUNE), JUNE
        )
        result_df = forecast.forecast_revenue(fact_df, JUNE)
        assert_same_result(
            result_df.drop("actual_revenue"),
            baseline_df.drop("actual_revenue").toArrow(),
        )

    def test_weekly_seasonality_is_robust_to_outlier(self):
        week = [10.0, 10.0, 0.0, 10.0, 20.0, 30.0, 30.0]
        series = np.tile(week, 10)
        series[-4] = 500.0
        np.testing.assert_allclose(forecast.forecast_series(series, 14), week * 2)

    def test_old_history_contributes_to_forecast(self, spark):
        days = [JUNE - timedelta(days=age) for age in range(1, 200)]
        rows = [
            ("c", "p", day, 10.0, "early" if day.year == 2025 else "late")
            for day in days
        ]
        result_df = forecast.forecast_revenue(
            make_df(spark, ORDER_SCHEMA, rows), JUNE, days=1
        )
        (_, early), (_, late) = collect_rows(result_df, "region", "forecast_revenue")
        assert 0 < early < late
        assert early + late == pytest.approx(10.0)

    def test_handles_any_history_length(self):
        for length in (1, 6, 13, 14, 27, 28, 100_000):
            np.testing.assert_allclose(
                forecast.forecast_series(np.full(length, 5.0), 14), 5.0
            )

    def test_forecasts_zero_for_inactive_region(self, spark):
        fact_df = make_df(
            spark,
            ORDER_SCHEMA,
            [("c", "p", date(2020, 1, 1), 5.0), ("c", "p", JUNE, 7.0)],
        )
        assert collect_rows(forecast.forecast_revenue(fact_df, JUNE, days=1)) == [
            (None, JUNE, 0.0, 7.0)
        ]


class TestTraffic:
    @pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
    def test_flags_shared_kiosk_with_few_false_positives(self, spark, data_root, scale):
        result_pdf = models.automated_traffic_detection(
            spark, str(data_root / scale)
        ).toPandas()
        most_active = result_pdf.loc[result_pdf.event_count.idxmax()]
        assert most_active.is_automated
        assert most_active.automation_score == result_pdf.automation_score.max()
        assert result_pdf.is_automated.mean() < 0.005

    def test_funnel_excludes_only_flagged_accounts(self, spark, data_root):
        shop_dir = data_root / "sf0.01"
        scores = models.automated_traffic_detection(spark, str(shop_dir)).where(
            "is_automated"
        )
        flagged_ids = {
            customer_id for (customer_id,) in collect_rows(scores, "customer_id")
        }
        events = run_reference_query("fact_clickstream", shop_dir)
        ids_by_group = defaultdict(list)
        for day, event_type, customer_id in collect_rows(
            events, "event_date", "event_type", "customer_id"
        ):
            if customer_id not in flagged_ids:
                ids_by_group[day, event_type].append(customer_id)
        expected = [
            (*group, len(set(ids) - {None}), len(ids))
            for group, ids in ids_by_group.items()
        ]
        result_df = models.cart_funnel_without_automated(spark, str(shop_dir))
        assert flagged_ids and collect_rows(result_df) == sort_rows(expected)

    def test_detects_bots_among_real_accounts(self, spark, small_shop):
        # Two synthetic bots: one polls around the clock, one scrapes in a single burst.
        start = at("2026-03-01")
        polls = [("poller", start + timedelta(minutes=20 * n)) for n in range(300)]
        burst = [("scraper", start + timedelta(seconds=n)) for n in range(900)]
        bot_rows = [
            (customer_id, "p", time.date(), time) for customer_id, time in polls + burst
        ]
        bot_events = make_df(spark, EVENT_SCHEMA, bot_rows)
        events = small_shop.events().select(bot_events.columns).unionByName(bot_events)

        scores = traffic.score_accounts(events)
        flagged_ids = {
            customer_id
            for customer_id, in collect_rows(
                scores.where("is_automated"), "customer_id"
            )
        }
        assert {"poller", "scraper"} <= flagged_ids
        retained_ids = {
            customer_id
            for customer_id, in collect_rows(
                traffic.filter_automated_traffic(events, scores), "customer_id"
            )
        }
        assert None in retained_ids and not retained_ids & flagged_ids
