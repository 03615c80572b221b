"""Type 2 slowly changing dimensions.

A version is active from `effective_start_date` (inclusive) to `effective_end_date` (exclusive),
which is null while the version is open. The builders take *observations*: at most one row per key
and day. This bounds every window partition by the number of days, even for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    greatest,
    lag,
    lead,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from tillhouse.functions.comparison import any_field_differs
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import lookup_join, point_in_time_join
from tillhouse.operators.merge import diff_row_counts

START = "effective_start_date"
END = "effective_end_date"
CURRENT = "is_current"


def current_versions(dimension: DataFrame) -> DataFrame:
    """Return the rows flagged as current."""
    return dimension.filter(col(CURRENT))


def build_history(
    observations: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build the full SCD2 history, starting a new version whenever a tracked column changes.

    Untracked columns keep their value from the start of the version. A key missing from later
    observations stays open.
    """
    key_window = Window.partitionBy(key).orderBy(START)
    tracked_values = struct(*tracked_cols)
    return (
        observations.withColumnRenamed(date_col, START)
        .withColumn(
            "_opens", ~tracked_values.eqNullSafe(lag(tracked_values).over(key_window))
        )
        .filter("_opens")
        .drop("_opens")
        .withColumn(END, lead(START).over(key_window))
        .withColumn(CURRENT, col(END).isNull())
    )


def extend_history(
    dimension: DataFrame,
    observations: DataFrame,
    key: str,
    date_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Extend a valid dimension with observations that are all later than its existing versions."""
    current_df = (
        current_versions(dimension)
        .withColumnRenamed(START, date_col)
        .drop(END, CURRENT)
    )
    extended_df = build_history(
        current_df.unionByName(observations), key, date_col, tracked_cols
    )
    return dimension.filter(~col(CURRENT)).unionByName(extended_df)


def history_as_of(dimension: DataFrame, as_of_date: date | None) -> DataFrame:
    """Roll a valid dimension back to `as_of_date`.

    Versions that start later are dropped, and versions that were closed later are reopened.
    """
    end_date = when(col(END) <= lit(as_of_date), col(END))
    started_df = dimension.filter(col(START) <= lit(as_of_date))
    return started_df.withColumns({END: end_date, CURRENT: end_date.isNull()})


def find_conflicting_keys(
    dimension: DataFrame,
    observations: DataFrame,
    key: str,
    date_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the keys whose observed values do not match the dimension on the observation date."""
    observed_df = observations.select(
        key, date_col, struct(*tracked_cols).alias("_seen")
    )
    existing_df = dimension.select(
        key, START, END, struct(*tracked_cols).alias("_known")
    )
    joined_df = point_in_time_join(observed_df, existing_df, key, date_col, "left")
    return (
        joined_df.filter(~col("_seen").eqNullSafe(col("_known"))).select(key).distinct()
    )


def find_revised_keys(
    before: DataFrame, after: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the keys whose `attributes` history differs between two dimensions.

    `revised_from` is the first date that differs. Each version adds its attributes on its start
    date and retracts them on its end date, so the boundary between adjacent versions with the
    same attributes cancels out.
    """

    def select_boundaries(versions: DataFrame, boundary_col: str) -> DataFrame:
        nonempty_df = versions.filter(
            _has_nonempty_interval() & col(boundary_col).isNotNull()
        )
        return nonempty_df.select(key, *attributes, col(boundary_col).alias("_day"))

    diff_df = diff_row_counts(
        select_boundaries(before, START).unionByName(select_boundaries(after, END)),
        select_boundaries(after, START).unionByName(select_boundaries(before, END)),
    )
    return diff_df.groupBy(key).agg(F.min("_day").alias("revised_from"))


def close_changed_versions(
    dimension: DataFrame,
    snapshot: DataFrame,
    key: str,
    date_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Close, on the snapshot date, each current row whose tracked values have changed."""
    incoming_df = snapshot.select(
        key, struct(date_col, *tracked_cols).alias("_incoming")
    )
    incoming = col("_incoming")
    should_close = (
        col(CURRENT)
        & incoming.isNotNull()
        & any_field_differs(struct(*tracked_cols), incoming, tracked_cols)
    )
    updates = {
        END: when(should_close, incoming[date_col]).otherwise(col(END)),
        CURRENT: col(CURRENT) & ~should_close,
    }
    return (
        lookup_join(dimension, incoming_df, [key])
        .withColumns(updates)
        .drop("_incoming")
    )


def build_new_versions(
    dimension: DataFrame,
    snapshot: DataFrame,
    key: str,
    date_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return a new open version for each snapshot row that matches no current row."""
    join_keys = [key, *tracked_cols]
    current_df = current_versions(dimension).select(*join_keys).distinct()
    return (
        lookup_join(snapshot, current_df, join_keys, "left_anti", match_nulls=True)
        .withColumnRenamed(date_col, START)
        .withColumns({END: lit(None).cast("date"), CURRENT: lit(True)})
    )


def apply_snapshot(
    dimension: DataFrame,
    snapshot: DataFrame,
    key: str,
    date_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Apply one snapshot to a possibly inconsistent dimension, leaving unaffected rows as is.

    Closed and new versions are returned in one DataFrame, so a single write applies both
    atomically. The added column `is_inserted` flags the new versions.
    """
    existing_df = close_changed_versions(
        dimension, snapshot, key, date_col, tracked_cols
    )
    inserted_df = build_new_versions(dimension, snapshot, key, date_col, tracked_cols)
    return existing_df.withColumn("is_inserted", lit(False)).unionByName(
        inserted_df.withColumn("is_inserted", lit(True))
    )


def repair_history(
    dimension: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Rebuild an inconsistent dimension into a valid one, treating start dates as authoritative.

    Versions with the same key and start date are deduplicated, keeping the longest. Versions with
    an empty interval are dropped unless their key has no others. Each remaining version ends at
    the next change in a tracked column, and the last one is open.
    """
    flagged_df = dimension.withColumn("_is_open", col(END).isNull())
    deduped_df = latest_per_key(flagged_df, [key, START], ["_is_open", END, CURRENT])
    is_usable = _has_nonempty_interval() == bool_or(_has_nonempty_interval()).over(
        Window.partitionBy(key)
    )
    usable_df = deduped_df.withColumn("_is_usable", is_usable).filter("_is_usable")
    return build_history(
        usable_df.drop("_is_open", "_is_usable", END, CURRENT), key, START, tracked_cols
    )


def find_integrity_violations(dimension: DataFrame, key: str) -> DataFrame:
    """Return one row per key whose versions would drop or duplicate facts in a point-in-time join.

    Overlaps and gaps are found with a sweep line over the start and end dates. Overlapping pairs
    are counted without a self-join: versions that start on the same date overlap each other and
    every version that is still active.
    """
    start = col(START)
    end = col(END)
    is_current = col(CURRENT)
    is_nonempty = _has_nonempty_interval()
    is_start = col("_edge") == 0
    # Empty versions are counted under a null date, so they do not affect the sweep.
    boundary_dates = array(when(is_nonempty, start), when(is_nonempty, end))
    daily_counts_df = (
        dimension.select("*", posexplode(boundary_dates).alias("_edge", "_day"))
        .filter(is_start | col("_day").isNotNull())
        .groupBy(key, "_day")
        .agg(
            count_if(is_start).alias("version_count"),
            count_if(is_start & is_current).alias("current_count"),
            count_if(is_start & (is_current != end.isNull())).alias("flag_mismatches"),
            count_if(~is_nonempty).alias("empty_versions"),
            count_if(is_start & is_nonempty).alias("_opened"),
            count_if(~is_start).alias("_closed"),
        )
    )

    key_window = Window.partitionBy(key).orderBy("_day")
    opened_count = col("_opened")
    active_count = F.sum(opened_count - col("_closed")).over(key_window)
    same_start_pairs = shiftright(opened_count * (opened_count - 1), 1)
    daily_metrics_df = daily_counts_df.withColumns(
        {
            "overlapping_pairs": opened_count * (active_count - opened_count)
            + same_start_pairs,
            "gap_days": when(
                active_count == 0, datediff(lead("_day").over(key_window), "_day")
            ),
        }
    )

    violation_cols = [
        "flag_mismatches",
        "empty_versions",
        "overlapping_pairs",
        "gap_days",
    ]
    metric_cols = ["version_count", "current_count", *violation_cols]
    metrics_df = daily_metrics_df.groupBy(key).agg(
        *(sum_or_zero(name).alias(name) for name in metric_cols)
    )
    return metrics_df.filter(
        (col("current_count") != 1) | (greatest(*violation_cols) > 0)
    )


def count_new_overlaps(before: DataFrame, after: DataFrame, key: str) -> int:
    """Count the keys that have more overlapping version pairs in `after` than in `before`."""
    before_overlaps, after_overlaps = (
        find_integrity_violations(versions, key).selectExpr(
            key, f"overlapping_pairs * {sign} AS n"
        )
        for versions, sign in ((before, -1), (after, 1))
    )
    return (
        before_overlaps.union(after_overlaps)
        .groupBy(key)
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
        .count()
    )


def _has_nonempty_interval() -> Column:
    return col(END).isNull() | (col(END) > col(START))
