"""Product recommendations from clusters of customers with similar preferences.

This is a mixture model: each customer belongs to one cluster (`taste`), and each cluster has its
own distribution over products. Fitting reassigns every customer to their most likely cluster until
convergence. Each iteration sums every customer's log-likelihood per cluster, then updates the
product counts for reassigned customers; no product pairs or customer pairs are ever generated.

The joins use explicit strategy hints. Spark would otherwise estimate the product and customer
tables from their Parquet files, which are far smaller than the decoded rows, and broadcast them.
"""

from __future__ import annotations

import itertools
import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    lit,
    log1p,
    pmod,
    posexplode,
    rint,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import (
    explode_sequence,
    rank_within_groups,
    top_n_per_group,
)
from tillhouse.session import short_lived_shuffles
from tillhouse.storage.scratch import MaterializeFn, materialize, workspace

log = logging.getLogger(__name__)

NUM_CLUSTERS = 24
# Fitting has converged once an iteration reassigns at most this fraction of customers.
CONVERGENCE_THRESHOLD = 0.01
# All customers are reassigned simultaneously, so some could oscillate forever. The log-likelihood
# gain required to switch cluster therefore increases by this much with each iteration.
INERTIA = 0.5
# Pseudo-count of interactions added to every cluster, distributed by overall product popularity.
SMOOTHING = 1000.0

_INTERACTION_KEYS = ["customer_id", "product_id"]
# Target number of interactions per block of customers. Each block is scored by one task.
_BLOCK_INTERESTS = 1_000_000
# To limit skew, customers with more interactions than this are salted across several blocks, in
# buckets (`lots`) of about this size.
_LOT_INTERESTS = 10_000


def recommend_products(
    orders: DataFrame, events: DataFrame, cutoff: date, count: int = 10
) -> DataFrame:
    """Recommend to each buyer before `cutoff` their cluster's top products they have not bought.

    Only products with at least one purchase are recommended. `score` is the log of the product's
    share of the cluster's interactions.
    """
    with short_lived_shuffles(orders.sparkSession):
        interactions = materialize(_build_interactions(orders, events, cutoff))
        customers, products = _fit_clusters(interactions)
    rankings = _rank_products_by_cluster(products)

    # Taking the top `purchases + count` leaves enough candidates after excluding past purchases.
    buyers = customers.filter(col("purchases") > 0)
    positions = explode_sequence(buyers, col("purchases") + count, "position")
    candidates = lookup_join(
        positions, rankings.hint("merge"), ["taste", "position"], "inner"
    ).join(interactions.filter("bought").hint("merge"), _INTERACTION_KEYS, "left_anti")
    top_n = top_n_per_group(
        candidates, ["customer_id"], [col("position")], count, "recommendation_rank"
    )
    return top_n.select("customer_id", "recommendation_rank", "product_id", "score")


def _build_interactions(
    orders: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    """Return the interaction count and purchase flag per customer and product before `cutoff`."""
    purchases = orders.filter(col("order_date") < cutoff).select(
        *_INTERACTION_KEYS, lit(True).alias("bought")
    )
    views = events.filter(col("event_date") < cutoff).select(
        *_INTERACTION_KEYS, lit(False).alias("bought")
    )
    return (
        purchases.unionByName(views)
        .dropna()
        .groupBy(*_INTERACTION_KEYS)
        .agg(F.count("*").alias("meetings"), bool_or("bought").alias("bought"))
    )


def _join_cluster_assignments(
    interactions: DataFrame, customers: DataFrame
) -> DataFrame:
    return lookup_join(
        interactions, customers.hint("shuffle_hash"), ["customer_id"], "inner"
    )


def _fit_clusters(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit to convergence; return each customer's cluster and `purchases`, and product affinities."""
    with workspace(interactions.sparkSession) as materialize_temp:
        customers = materialize_temp(_initialize_clusters(interactions))
        products = _add_product_affinity(
            _count_product_customers(
                _join_cluster_assignments(interactions, customers)
            ),
            materialize_temp,
        )
        num_blocks = interactions.count() // _BLOCK_INTERESTS + 1
        product_customers = _group_customers_by_product(
            interactions, customers, num_blocks, materialize_temp
        )
        for iteration in itertools.count():
            observation = Observation()
            cluster_scores = _score_cluster_fit(product_customers, products, num_blocks)
            assignments = _assign_clusters(
                customers, cluster_scores, INERTIA * iteration
            )
            has_moved = col("taste") != col("former")
            customers = materialize_temp(
                assignments.observe(
                    observation, avg(has_moved.cast("int")).alias("moved")
                )
            )
            moved_fraction = observation.get["moved"] or 0.0
            log.info(
                "Pass %d moved %.1f%% of the customers",
                iteration + 1,
                100 * moved_fraction,
            )
            customer_counts = _update_customer_counts(
                products,
                _join_cluster_assignments(interactions, customers.filter(has_moved)),
            )
            if moved_fraction <= CONVERGENCE_THRESHOLD:
                return materialize(customers), _add_product_affinity(
                    customer_counts, materialize
                )
            products = _add_product_affinity(customer_counts, materialize_temp)


def _initialize_clusters(interactions: DataFrame) -> DataFrame:
    """Assign initial clusters by hashing the product each customer interacted with most.

    Randomly initialised clusters become more alike as the dataset grows, and would need ever more
    iterations to separate. These clusters differ from the start.
    """
    top_product = F.max(struct("meetings", xxhash64(*_INTERACTION_KEYS), "product_id"))[
        "product_id"
    ]
    cluster = pmod(xxhash64(top_product), lit(NUM_CLUSTERS)).cast("int")
    return interactions.groupBy("customer_id").agg(
        cluster.alias("taste"),
        count_if("bought").alias("purchases"),
        ceil(F.count("*") / _LOT_INTERESTS).alias("lots"),
    )


def _group_customers_by_product(
    interactions: DataFrame,
    customers: DataFrame,
    num_blocks: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Collect the ids of customers who interacted with each product (`audience`), per `block`."""
    skewed_customers = materialize_fn(
        customers.filter(col("lots") > 1).select("customer_id", "lots")
    )
    salt = pmod(xxhash64("product_id"), coalesce("lots", lit(1)))
    block = pmod(xxhash64("customer_id", salt), lit(num_blocks)).cast("int")
    return materialize_fn(
        lookup_join(interactions, skewed_customers, ["customer_id"])
        .groupBy(block.alias("block"), "product_id")
        .agg(collect_list("customer_id").alias("audience"))
    )


def _score_cluster_fit(
    product_customers: DataFrame, products: DataFrame, num_blocks: int
) -> DataFrame:
    """Compute each customer's log-likelihood (`fits`) under every cluster.

    `own_parts` is the leave-one-out correction that applies if the customer is in that cluster.
    Product statistics are shuffled once per block instead of once per customer, and partial
    aggregation nearly completes each customer's sums before they are shuffled.
    """
    corrections = transform("weights", lambda weight: log1p(-1 / weight))
    product_stats = products.select(
        "product_id", "log_shares", corrections.alias("own_parts")
    )
    return (
        lookup_join(
            product_customers, product_stats.hint("merge"), ["product_id"], "inner"
        )
        .repartitionById(num_blocks, "block")
        .select(explode("audience").alias("customer_id"), "log_shares", "own_parts")
        .groupBy("customer_id")
        .agg(
            _aggregate_per_cluster("sum(log_shares[{group}])").alias("fits"),
            _aggregate_per_cluster("sum(own_parts[{group}])").alias("own_parts"),
        )
    )


def _assign_clusters(
    customers: DataFrame, cluster_scores: DataFrame, inertia: float
) -> DataFrame:
    """Assign each customer's most likely cluster, excluding their contribution to the `former` one."""

    def adjust_score(score: Column, cluster: Column) -> Column:
        # Round so that floating-point summation order cannot decide ties.
        adjustment = when(
            cluster == col("taste"), get("own_parts", cluster) + inertia
        ).otherwise(0)
        return rint((score + adjustment) * 1e6)

    best_cluster = array_position("fits", array_max("fits")) - 1
    scored = cluster_scores.join(customers.hint("shuffle_hash"), "customer_id")
    return scored.withColumn("fits", transform("fits", adjust_score)).select(
        "customer_id",
        col("taste").alias("former"),
        best_cluster.cast("int").alias("taste"),
        "purchases",
    )


def _rank_products_by_cluster(products: DataFrame) -> DataFrame:
    """Rank all purchased products by `score` within each cluster, as `position`."""
    scores = products.filter("sells").select(
        "product_id", posexplode("log_shares").alias("taste", "score")
    )
    return rank_within_groups(scores, "taste", "score", "product_id", "position")


def _count_product_customers(clustered_interactions: DataFrame) -> DataFrame:
    """Count each product's customers per cluster (`fans`) and in total; `sells` flags any purchase."""
    return clustered_interactions.groupBy("product_id").agg(
        _aggregate_per_cluster("count_if(taste = {group})").alias("fans"),
        F.count("*").alias("all_fans"),
        bool_or("bought").alias("sells"),
    )


def _update_customer_counts(products: DataFrame, moved: DataFrame) -> DataFrame:
    """Incrementally update the `_count_product_customers` result for the `moved` interactions."""
    deltas = moved.groupBy("product_id").agg(
        _aggregate_per_cluster(
            "sum(if(taste = {group}, 1, if(former = {group}, -1, 0)))"
        ).alias("gains")
    )
    updated_counts = coalesce(
        zip_with("fans", "gains", lambda count, delta: count + delta), "fans"
    )
    return products.join(deltas.hint("merge"), "product_id", "left").select(
        "product_id", updated_counts.alias("fans"), "all_fans", "sells"
    )


def _add_product_affinity(
    customer_counts: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Add per-cluster smoothed customer counts (`weights`) and log probabilities (`log_shares`)."""
    observation = Observation()
    products = materialize_fn(
        customer_counts.observe(
            observation,
            _aggregate_per_cluster("coalesce(sum(fans[{group}]), 0)").alias("sizes"),
        )
    )
    cluster_sizes = observation.get["sizes"]
    pseudo_count = col("all_fans") * (SMOOTHING / max(sum(cluster_sizes), 1))
    totals = lit([size + SMOOTHING for size in cluster_sizes])
    weights = transform("fans", lambda count: count + pseudo_count)
    log_shares = zip_with(
        "weights", totals, lambda weight, total: F.log(weight / total)
    )
    return products.withColumn("weights", weights).withColumn("log_shares", log_shares)


def _aggregate_per_cluster(sql_template: str) -> Column:
    """Build an array with one SQL aggregate per cluster, substituting its index for `{group}`."""
    terms = (sql_template.format(group=cluster) for cluster in range(NUM_CLUSTERS))
    return expr(f"array({', '.join(terms)})")
