"""Resample sources to target weights by entropy balancing, without Python UDFs.

Among all sampling rates that give each source its target token count, entropy balancing
(Hainmueller, Political Analysis 2012) picks those with the lowest KL divergence from keeping every
document once. They have the form min(max_copies, exp(tilt × size)), with one tilt per source that
minimises the convex dual. This affects as few documents as possible, so the rates of long documents
change the most. Setting `per_token` drops the size from the exponent and removes that length bias.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    signum,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.rows import surrogate_row_key, join_decisions
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import add_exclusive_running_total
from tillhouse.storage.scratch import MaterializeFn, materialize, workspace

_MAX_NEWTON_STEPS = 100
_RELATIVE_TOLERANCE = 1e-5
# Buckets per unit of rounding priority. Priorities are spread widely enough that a bucket holds
# at most 0.1% of a source.
_CELLS_PER_UNIT = 256


def build_mixture_plan(
    docs: DataFrame,
    weights: Mapping[str, float] | Column,
    *,
    size: Column | None = None,
    budget: float = 1.0,
    max_copies: int = 3,
    per_token: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Compute the `copies` of each row needed for every `source` to meet its target token share.

    `weights` maps sources to weights, or is an expression over a table with one row per source
    and the columns `source` and `source_size`. The total target is `budget` times the corpus token
    count. Each source is capped at `max_copies` times its own token count, and any excess is
    redistributed to the others by weight. `size` is a row's token count, by default the number of
    words delimited by ASCII whitespace.

    Returns `doc_id`, `source`, `size`, `source_size`, the source's `target`, the row's sampling
    `rate`, its `copies` (the rate rounded up or down) and its surrogate key `handle`. Each source
    ends within half a document of its target. The result is deterministic given the rows and `seed`.

    Null is treated as a separate source. Sources without a positive weight and rows with a null or
    zero size get no copies. Duplicate rows are counted separately. Empty input gives empty output.
    """
    if max_copies < 1 or budget < 0:
        raise ValueError("max_copies must be at least 1, and the budget not negative")
    if size is None:
        size = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    size = greatest(size.cast("long"), lit(0))
    sizes_df = materialize(
        docs.select(_mixture_row_key().alias("handle"), "source", size.alias("size"))
    )
    tilt_feature = lit(1) if per_token else col("size")
    with workspace(docs.sparkSession) as materialize_temp:
        histogram_df = materialize_temp(sizes_df.groupBy("source", "size").count())
        targets_df = _targets(histogram_df, weights, budget, max_copies)
        tilts_df = materialize(
            _solve_tilts(
                histogram_df, targets_df, tilt_feature, max_copies, materialize_temp
            )
        )
    joined_df = lookup_join(sizes_df, tilts_df, ["source"], "inner", match_nulls=True)
    rounded_df = _round_rates(
        joined_df.withColumn("rate", _sampling_rate(tilt_feature, max_copies)), seed
    )
    return rounded_df.select(
        "handle.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        "handle",
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of `docs`, unchanged, according to a plan from `build_mixture_plan`.

    Rows with the same id, source and text are deduplicated first and their copy counts summed.
    """
    copies_df = (
        plan.filter("copies > 0").groupBy("handle").agg(F.sum("copies").alias("copies"))
    )
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        join_decisions(docs, _mixture_row_key(), copies_df)
        .select("row", copy_index)
        .select("row.*")
    )


def _mixture_row_key() -> Column:
    return surrogate_row_key("source", "text")


def _sampling_rate(tilt_feature: Column, max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * tilt_feature), lit(float(max_copies)))
    return when((col("size") > 0) & (col("target") > 0), capped_rate).otherwise(0.0)


def _targets(
    histogram_df: DataFrame,
    weights: Mapping[str, float] | Column,
    budget: float,
    max_copies: int,
) -> DataFrame:
    """Allocate token targets by water-filling: equal tokens per weight, up to each source's cap."""
    if isinstance(weights, Mapping):
        map_entries = chain.from_iterable(
            (name, float(weight)) for name, weight in weights.items()
        )
        weights = create_map(*map(lit, map_entries)).cast("map<string, double>")[
            col("source")
        ]
    weight = col("weight")
    ceiling = col("ceiling")
    sources_df = (
        histogram_df.groupBy("source")
        .agg(F.sum(col("size") * col("count")).alias("source_size"))
        .withColumn("weight", greatest(weights.cast("double"), lit(0.0)))
        .withColumn("ceiling", col("source_size") * signum(weight) * max_copies)
    )
    # Compute a candidate level per source, assuming that all preceding sources are at their cap.
    # The highest candidate is the true level.
    cap_order = Window.orderBy(try_divide(ceiling, weight), "source")
    running_window = cap_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_tokens = (
        F.sum("source_size").over(full_window) * budget
        - F.sum(ceiling).over(running_window)
        + ceiling
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    return sources_df.withColumn(
        "level", try_divide(remaining_tokens, remaining_weight)
    ).select(
        "source",
        row_number().over(cap_order).alias("source_number"),
        "source_size",
        least(ceiling, weight * F.max("level").over(full_window)).alias("target"),
    )


def _solve_tilts(
    histogram_df: DataFrame,
    targets_df: DataFrame,
    tilt_feature: Column,
    max_copies: int,
    materialize_temp: MaterializeFn,
) -> DataFrame:
    """Solve the dual for all sources at once by Newton's method, with one aggregation per step.

    The dual's gradient is the expected token count minus the target, and its Hessian is diagonal.
    Steps are taken on the log of the token count, which is nearly linear in the tilt. A step that
    leaves the bracketing interval falls back to bisection.
    """
    target = col("target")
    tilt = col("tilt")
    size = col("size")
    max_tilt = math.log(max_copies) + 1
    is_capped = target >= col("source_size") * max_copies
    state_df = targets_df.withColumns(
        {
            "tilt": when(is_capped, max_tilt).otherwise(0.0),
            "low": least(log(try_divide(target, col("source_size"))), lit(0.0)) - 1,
            "high": lit(max_tilt),
        }
    )

    rate = _sampling_rate(tilt_feature, max_copies)
    tokens = size.cast("double") * col("count")
    expected = col("expected")
    has_converged = F.abs(expected - target) <= target * _RELATIVE_TOLERANCE
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    log_residual = log(try_divide(expected, target))
    newton_tilt = tilt - try_divide(log_residual * expected, col("curvature"))
    candidate_tilt = when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    is_within_cap = tilt * tilt_feature <= math.log(max_copies)
    for _ in range(_MAX_NEWTON_STEPS):
        observation = Observation()
        totals_df = materialize_temp(
            lookup_join(histogram_df, state_df, ["source"], "inner", match_nulls=True)
            .groupBy(*targets_df.columns, "tilt", "low", "high")
            .agg(
                F.sum(tokens * rate).alias("expected"),
                F.sum(when(is_within_cap, tokens * tilt_feature * rate)).alias(
                    "curvature"
                ),
                F.sum(tokens * floor(rate)).alias("rounded_down"),
            )
            .observe(observation, count_if(~has_converged).alias("unsettled"))
        )
        if observation.get["unsettled"] == 0:
            return totals_df.select(*targets_df.columns, "tilt", "rounded_down")
        # Round to single precision to drop the digits that depend on summation order across tasks.
        next_tilt = when(has_converged, tilt).otherwise(
            candidate_tilt.cast("float").cast("double")
        )
        state_df = totals_df.withColumns({"tilt": next_tilt, "low": low, "high": high})
    raise ArithmeticError(f"The tilts did not settle in {_MAX_NEWTON_STEPS} steps")


def _round_rates(rates_df: DataFrame, seed: int) -> DataFrame:
    """Floor the rates, then round rows up in priority order until the source's target is met.

    Priorities follow Pareto sampling (Rosén, 1997), so a row is rounded up with a probability
    close to the fractional part of its rate.
    """

    def log_odds(probability: Column) -> Column:
        return log((probability + 1e-12) / (1 - probability + 1e-12))

    floor_rate = floor("rate")
    fraction = col("rate") - floor_rate
    uniform_draw = shiftrightunsigned(xxhash64("handle", lit(seed)), 11) / 2.0**53
    priority_df = rates_df.withColumn(
        "priority", log_odds(uniform_draw) - log_odds(fraction)
    )
    priority_df = priority_df.withColumn(
        "cell", floor(col("priority") * _CELLS_PER_UNIT)
    )
    extra_tokens = when(fraction > 0, col("size")).otherwise(0)
    cumulative_df = add_exclusive_running_total(
        priority_df,
        "source_number",
        "cell",
        ["priority", "handle"],
        extra_tokens,
        "gained",
    )
    shortfall = col("target") - col("rounded_down") - col("gained")
    should_round_up = (extra_tokens > 0) & (extra_tokens <= 2 * shortfall)
    return cumulative_df.withColumn(
        "copies", (floor_rate + should_round_up.cast("int")).cast("int")
    )
