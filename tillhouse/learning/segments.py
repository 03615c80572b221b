"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, lit, log1p

from tillhouse.functions.comparison import any_of
from tillhouse.functions.money import sum_or_zero
from tillhouse.session import cached, run_concurrently
from tillhouse.storage.scratch import materialize

# k-means converges to a local optimum, so keep the best of several restarts.
NUM_RESTARTS = 4
MAX_ITERATIONS = 100
# Training stops when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01

_RFM_FEATURES = ("recency_days", "order_count", "total_revenue")


def cluster_customers(
    orders: DataFrame, cutoff: date, num_segments: int = 5
) -> DataFrame:
    """Cluster customers who ordered before `cutoff` on standardised, log-scaled RFM features."""
    customers = materialize(
        orders.filter(col("order_date") < cutoff)
        .groupBy("customer_id")
        .agg(
            datediff(lit(cutoff), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            sum_or_zero("amount").alias("total_revenue"),
        )
    )
    has_variance = customers.agg(
        any_of(F.min(name) < F.max(name) for name in _RFM_FEATURES)
    ).first()[0]
    if not has_variance:
        return customers.withColumn("segment", lit(0))

    log_features = customers.withColumn(
        "logs", array_to_vector(array(*map(log1p, _RFM_FEATURES)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled = scaler.fit(log_features).transform(log_features)
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE)
        for seed in range(NUM_RESTARTS)
    ]
    with cached(scaled.select("features")) as training:
        models = run_concurrently(
            orders.sparkSession, *(partial(e.fit, training) for e in estimators)
        )
    best_model = min(
        models, key=lambda model: model.summary.trainingCost
    ).setPredictionCol("segment")
    return best_model.transform(scaled).select("customer_id", *_RFM_FEATURES, "segment")
