"""Predict product categories from product names with naive Bayes.

The model consists only of word counts per category. Subtracting a product's own words from those
counts gives exactly the model trained on all other products, so every product gets a
leave-one-out prediction in a single pass, without cross-validation folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
)

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

# Pseudo-count added to every word, distributed across categories in proportion to their priors.
SMOOTHING = 10.0

_WORD_PATTERN = r"[\p{L}\p{M}]+"
# Sentinel word appended to every name, so that a category can be scored on its prior alone.
_WILDCARD_WORD = ""


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return each product's `suggested_category` and its posterior probability as `confidence`.

    A category that shares no word with a name is scored on its prior alone, so only the most
    frequent of those can win. Scoring the two most frequent categories plus those that share a
    word is therefore exact for any held-out product, and avoids a product-category cross join.
    """
    words = array_distinct(
        regexp_extract_all(lower("product_name"), lit(_WORD_PATTERN), 0)
    )
    tokenized = products.select(
        "product_id", "category", coalesce(words, array()).alias("words")
    )
    observation = Observation()
    tokenized = materialize(
        tokenized.observe(observation, count("category").alias("examples"))
    )

    scores = _score_candidates(
        tokenized, _count_words_by_category(tokenized), observation.get["examples"]
    )
    return tokenized.drop("words").join(
        _select_most_probable(scores), "product_id", "left"
    )


def _count_words_by_category(tokenized: DataFrame) -> DataFrame:
    """Count the names containing each `word` per `candidate` category, and add the category `size`."""
    labelled = tokenized.filter(col("category").isNotNull()).withColumnRenamed(
        "category", "candidate"
    )
    category_sizes = labelled.groupBy("candidate").agg(count("*").alias("size"))
    top_categories = category_sizes.orderBy(desc("size"), desc("candidate")).limit(2)
    occurrences = labelled.select("candidate", explode("words").alias("word"))
    return lookup_join(
        occurrences.groupBy("word", "candidate").count(), category_sizes, ["candidate"]
    ).unionByName(
        top_categories.withColumn("word", lit(_WILDCARD_WORD)), allowMissingColumns=True
    )


def _score_candidates(
    tokenized: DataFrame, word_counts: DataFrame, num_examples: int
) -> DataFrame:
    """Compute the leave-one-out `prior` and log `score` of each product's candidate categories."""
    self_count = col("candidate").eqNullSafe(col("category")).cast("int")
    num_other_examples = num_examples - col("category").isNotNull().cast("int")
    log_lift = log1p((col("count") - self_count) / (SMOOTHING * col("prior")))
    product_words = tokenized.withColumn(
        "word", explode(array_append("words", _WILDCARD_WORD))
    )
    return (
        lookup_join(
            product_words,
            word_counts,
            ["word"],
            "inner",
            condition=col("size") > self_count,
        )
        .withColumn("prior", (col("size") - self_count) / num_other_examples)
        .groupBy("product_id", "candidate", "prior")
        .agg((log("prior") + sum_or_zero(log_lift)).alias("score"))
    )


def _select_most_probable(scores: DataFrame) -> DataFrame:
    # Unscored categories contribute the remaining prior mass to the normalising constant.
    unscored_mass = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-F.max("score"))
    odds = exp(col("score") - F.max("score").over(Window.partitionBy("product_id")))
    return (
        scores.withColumn("odds", odds)
        .groupBy("product_id")
        .agg(
            F.max(struct("odds", "candidate"))["candidate"].alias("suggested_category"),
            (1 / (F.sum("odds") + unscored_mass)).alias("confidence"),
        )
    )
