"""Store and refresh the materialized views defined in `tillhouse.plans.views`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.catalog import DIM_PRODUCT
from tillhouse.jobs.handover import (
    ChangeSet,
    build_lineage_metadata,
    get_pending_changes,
    is_up_to_date,
)
from tillhouse.operators.fetch import collect_distinct_days, count_rows_per_day
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import diff_row_counts, undo_changes
from tillhouse.operators.scd2 import find_revised_keys
from tillhouse.plans.dimensions import PRODUCT
from tillhouse.plans.views import MaterializedView
from tillhouse.session import cached
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.spec import period_start
from tillhouse.storage.versioned import VersionedTable


def read_view(lake: Lakehouse, view: MaterializedView) -> DataFrame:
    """Read a materialized view's group keys and measures."""
    return lake.read(view.table).drop("refreshed_in")


def replace_view(lake: Lakehouse, view: MaterializedView, *input_dfs: DataFrame) -> int:
    """Recompute a view from `input_dfs`, overwrite its table, and return the group count."""
    view_table = lake.table(view.table)
    return view_table.replace(
        _add_refresh_version(view.compute(*input_dfs), view_table),
        notes=build_lineage_metadata([]),
    )


def refresh_view(lake: Lakehouse, view: MaterializedView) -> int:
    """Incrementally refresh a view from its input tables; return the number of groups recomputed.

    The inputs' change sets identify the groups with added, removed or updated rows. Only those are
    recomputed, from the fact partitions covering their periods. Each is fully re-aggregated,
    because distinct counts cannot be updated from a delta. Empty groups are dropped.
    """
    view_table = lake.table(view.table)
    inputs = [lake.table(spec) for spec in view.inputs]
    if is_up_to_date(view_table, inputs):
        return 0
    changes = get_pending_changes(view_table, inputs)
    if changes is None:
        view_df = view.compute(*(table.read() for table in inputs))
        return view_table.replace(
            _add_refresh_version(view_df, view_table),
            notes=build_lineage_metadata(inputs),
        )

    fact, *dimensions = inputs
    group_keys = list(view.table.keys)
    with cached(
        _get_changed_members(view, *changes).select(*group_keys).distinct()
    ) as affected_groups_df:
        period_counts = count_rows_per_day(
            affected_groups_df, view.table.day_of(view.period)
        )
        if not period_counts:
            view_table.commit(notes=build_lineage_metadata(inputs))
            return 0
        days = {
            *period_counts,
            *(
                day
                for day in fact.partitions()
                if period_start(day, view.grain) in period_counts
            ),
        }
        members_df = view.members(
            fact.read(days), *(table.read() for table in dimensions)
        )
        recomputed_df = view.aggregate(
            lookup_join(
                members_df,
                affected_groups_df,
                group_keys,
                "left_semi",
                match_nulls=True,
            )
        )
        unchanged_df = lookup_join(
            view_table.read(),
            affected_groups_df,
            group_keys,
            "left_anti",
            match_nulls=True,
        )
        view_table.replace(
            unchanged_df.unionByName(_add_refresh_version(recomputed_df, view_table)),
            notes=build_lineage_metadata(inputs),
        )
    return sum(period_counts.values())


def _get_changed_members(
    view: MaterializedView,
    fact_changes: ChangeSet,
    dim_changes: ChangeSet | None = None,
) -> DataFrame:
    """Return the symmetric difference of the view's previous and current pre-aggregation rows."""
    current_dim_dfs = [dim_changes.table.read()] if dim_changes else []
    if not dim_changes or dim_changes.is_empty:
        return diff_row_counts(
            view.members(fact_changes.removed, *current_dim_dfs),
            view.members(fact_changes.added, *current_dim_dfs),
        )

    # Apply the fact changes against the old dimension, then the dimension changes against the new fact.
    if view.dimension is DIM_PRODUCT:
        dim_columns, affected_facts_df = [
            *DIM_PRODUCT.columns
        ], _get_facts_with_product_changes(fact_changes.table, dim_changes)
    else:
        dim_columns, affected_facts_df = [
            "customer_id",
            "region",
        ], _get_facts_with_region_changes(fact_changes.table, dim_changes)
    projected_dfs = (
        df.select(*dim_columns)
        for df in (*current_dim_dfs, dim_changes.removed, dim_changes.added)
    )
    previous_dim_df = undo_changes(*projected_dfs, keys=dim_columns[:1])
    # Both sides of the diff reuse this small shuffle, so the fact table is scanned only once.
    affected_facts_df = affected_facts_df.hint("rebalance")
    before_df = view.members(
        fact_changes.removed.unionByName(affected_facts_df), previous_dim_df
    )
    after_df = view.members(fact_changes.added, previous_dim_df).unionByName(
        view.members(affected_facts_df, *current_dim_dfs)
    )
    return diff_row_counts(before_df, after_df)


def _get_facts_with_product_changes(
    fact: VersionedTable, product_changes: ChangeSet
) -> DataFrame:
    """Return facts whose category may have changed, pruning partitions before the first revision."""
    revised_df = find_revised_keys(
        product_changes.removed, product_changes.added, PRODUCT, ["category"]
    )
    revision_days = collect_distinct_days(revised_df, col("revised_from"))
    first_partition = period_start(
        min(revision_days, default=date.max), fact.spec.grain
    )
    recent_df = fact.read(
        day for day in fact.partitions() if day is not None and day >= first_partition
    )
    return lookup_join(recent_df, revised_df, [PRODUCT], "left_semi")


def _get_facts_with_region_changes(
    fact: VersionedTable, customer_changes: ChangeSet
) -> DataFrame:
    changed_customers_df = customer_changes.balance("customer_id", "region").select(
        "customer_id"
    )
    return lookup_join(fact.read(), changed_customers_df, ["customer_id"], "left_semi")


def _add_refresh_version(df: DataFrame, view_table: VersionedTable) -> DataFrame:
    return df.withColumn("refreshed_in", lit(view_table.version + 1).cast("long"))
