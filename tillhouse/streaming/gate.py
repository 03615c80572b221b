"""Fail-fast quality gate from Bronze to Silver orders: a load with invalid rows stops the stream.

Use it instead of `merge_new_rows` when invalid data needs manual review before any later data is
published.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, collect_set, count, unix_micros

from tillhouse.feeds import ORDERS
from tillhouse.functions.time import from_micros
from tillhouse.jobs.suppression import apply_suppressions
from tillhouse.jobs.upsert import upsert
from tillhouse.operators import quality
from tillhouse.operators.dedup import latest_per_key
from tillhouse.plans.orders import LOAD, clean_each_load
from tillhouse.session import cached
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.sweep import process_available_batches


class LoadRejectedError(quality.QualityError):
    """Raised when the Bronze load with ingestion time `load` fails the rules in `violations`."""

    def __init__(self, load: datetime, violations: Mapping[str, int]) -> None:
        super().__init__(f"The load of {load.isoformat()}", violations)
        self.load = load


def merge_until_rejected_load(lake: Lakehouse) -> int:
    """Upsert Bronze loads into Silver in time order, raising `LoadRejectedError` at an invalid one.

    Each load is cleaned and validated independently, and its rows overwrite existing ones
    regardless of `updated_at`. The stream is only used to discover new loads. These are read in
    groups of about `rows_per_gate_group` rows, stopping at the group with an invalid load. Merging
    a group's valid loads together is equivalent to merging them sequentially. A restart resumes
    with the rejected load in its own group. Returns the number of orders merged.
    """
    checks = quality.build_checks(lake.config.rules[ORDERS.name])
    bronze = lake.append_only(ORDERS.bronze)

    def merge_group(group: Sequence[Row], batch_name: str) -> int:
        load_times = [from_micros(load["time"]) for load in group]
        bronze_df = bronze.read_loads(
            {load_id for load in group for load_id in load["names"]}
        )
        with cached(
            clean_each_load(
                bronze_df.filter(col(LOAD).between(load_times[0], load_times[-1]))
            )
        ) as cleaned_df:
            rejection = _find_first_rejection(cleaned_df, checks)
            merged_count = 0
            if valid_load_times := [
                ts for ts in load_times if not rejection or ts < rejection.load
            ]:
                latest_df = latest_per_key(
                    cleaned_df.filter(col(LOAD) <= valid_load_times[-1]),
                    [ORDERS.key],
                    [LOAD],
                )
                progress = {"gate": {batch_name: valid_load_times[-1].isoformat()}}
                updates_df = apply_suppressions(lake, ORDERS, latest_df)
                silver = lake.table(ORDERS.target)
                merged_count = upsert(
                    silver, updates_df, check_keys=False, notes=progress
                )
        if rejection:
            raise rejection
        return merged_count

    def merge_batch(batch_df: DataFrame, batch_name: str) -> int:
        grouped_by_load = batch_df.groupBy(unix_micros(LOAD).alias("time"))
        load_stats_df = grouped_by_load.agg(
            count("*").alias("rows"), collect_set("load").alias("names")
        )
        loads = sorted(load_stats_df.collect())
        groups = []
        if (
            last_merged_time := lake.table(ORDERS.target)
            .notes.get("gate", {})
            .get(batch_name)
        ):
            loads = [
                load
                for load in loads
                if from_micros(load["time"]) > datetime.fromisoformat(last_merged_time)
            ]
            groups = [[loads.pop(0)]] if loads else []
        groups += _batch_loads(loads, lake.config.rows_per_gate_group)
        return sum(merge_group(group, batch_name) for group in groups)

    # No batch size limit: a load split across micro-batches would be validated in parts.
    stream_df = bronze.read_stream(named=True).select(LOAD, "load")
    return sum(
        process_available_batches(
            lake, f"{ORDERS.target.name}_gated", stream_df, merge_batch
        )
    )


def _batch_loads(loads: Sequence[Row], rows_per_group: int) -> Iterator[list[Row]]:
    group, row_count = [], 0
    for load in loads:
        group.append(load)
        row_count += load["rows"]
        if row_count >= rows_per_group:
            yield group
            group, row_count = [], 0
    if group:
        yield group


def _find_first_rejection(
    cleaned_df: DataFrame, checks: quality.Checks
) -> LoadRejectedError | None:
    rejected_by_load = quality.get_rejected_rows(cleaned_df, checks).groupBy(
        unix_micros(LOAD).alias("load")
    )
    first_rejected = (
        rejected_by_load.agg(*quality.violation_counts(checks)).orderBy("load").first()
    )
    if first_rejected is None:
        return None
    return LoadRejectedError(
        from_micros(first_rejected["load"]),
        {rule: first_rejected[rule] for rule in checks},
    )
