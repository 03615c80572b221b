"""Tests for table storage: atomic writes, partitioning, upserts and maintenance."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, lit, raise_error, when

from tests.support import (
    get_input_files,
    make_df,
    sort_rows,
    collect_rows,
    stop_before_publishing,
)
from tillhouse import Lakehouse
from tillhouse.jobs.handover import (
    build_lineage_metadata,
    get_change_table,
    get_pending_changes,
)
from tillhouse.jobs.maintenance import compact
from tillhouse.jobs.upsert import upsert
from tillhouse.operators.merge import DuplicateKeyError
from tillhouse.operators.quality import QualityError
from tillhouse.storage.scratch import materialize, workspace
from tillhouse.storage.spec import TableSpec
from tillhouse.storage.table import SchemaMismatchError
from tillhouse.storage.versioned import ConcurrentWriteError

COLUMNS = {"id": "string", "day": "date", "value": "int"}
DAILY_SPEC = TableSpec(
    "gold.daily", COLUMNS, keys=("id",), required=("id",), partition_by="day"
)
MONTHLY_SPEC = replace(DAILY_SPEC, grain="month")
UNPARTITIONED_SPEC = replace(DAILY_SPEC, partition_by=None)
DEFERRED_UPDATES_SPEC = replace(UNPARTITIONED_SPEC, defers_updates=True)
SPECS_BY_LAYOUT = {
    "daily": DAILY_SPEC,
    "monthly": MONTHLY_SPEC,
    "flat": UNPARTITIONED_SPEC,
    "deferring": DEFERRED_UPDATES_SPEC,
}
APPEND_ONLY_SPEC = TableSpec("bronze.journal", COLUMNS, append_only=True)
MON = date(2026, 3, 2)
TUE = date(2026, 3, 3)
LATER = date(2026, 4, 1)
ROWS = [("a", MON, 1), ("b", TUE, 1), ("c", LATER, 1), ("d", None, 1)]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, COLUMNS, values)


@pytest.fixture
def table(lake, rows):
    daily_table = lake.table(DAILY_SPEC)
    assert daily_table.replace(rows(*ROWS)) == len(ROWS)
    return daily_table


def make_downstream_table(lake, table):
    """Create a downstream table whose lineage records the current version of `table`."""
    consumer = lake.table(replace(DAILY_SPEC, name=f"gold.consumer_{table.version}"))
    consumer.commit(notes=build_lineage_metadata([table]))
    return consumer


class TestWrites:
    def test_unwritten_table_is_empty(self, lake):
        for spec in (DAILY_SPEC, APPEND_ONLY_SPEC):
            assert lake.read(spec).dtypes == list(COLUMNS.items())
            assert lake.read(spec).isEmpty()

    def test_failed_write_is_rolled_back(self, lake, table, rows):
        paths_before = set(Path(table.root).iterdir())
        failing_expr = when(col("id") == "c", raise_error("lost")).otherwise(2)
        with pytest.raises(PySparkException):
            table.replace(table.read().withColumn("value", failing_expr))
        with pytest.raises(QualityError, match="null_id"):
            table.replace(rows(("a", MON, 2), (None, MON, 2)))
        assert collect_rows(lake.read(DAILY_SPEC)) == ROWS
        assert set(Path(table.root).iterdir()) == paths_before

    def test_reads_have_snapshot_isolation(self, table, rows):
        snapshot_df = table.read()
        table.replace(rows())
        assert table.read().isEmpty()
        assert collect_rows(snapshot_df) == ROWS

    def test_rejects_concurrent_write_from_stale_version(self, lake, table, rows):
        lake.table(DAILY_SPEC).append(rows(("first", MON, 1)))
        with pytest.raises(ConcurrentWriteError):
            table.append(rows(("second", MON, 1)))
        assert collect_rows(lake.read(DAILY_SPEC)) == [*ROWS, ("first", MON, 1)]

    def test_min_and_max_dates_are_valid_partitions(self, lake, rows):
        boundary_rows = [("a", date.min, 1), ("b", date.max, 1)]
        lake.table(DAILY_SPEC).replace(rows(*boundary_rows))
        assert (
            collect_rows(lake.table(DAILY_SPEC).read([date.min, date.max]))
            == boundary_rows
        )

    def test_append_is_idempotent_per_load_id(self, lake, rows):
        bronze_table = lake.append_only(APPEND_ONLY_SPEC)
        assert [
            bronze_table.append(rows(*ROWS), load_id)
            for load_id in ("one", "one", "two")
        ] == [4, 0, 4]
        assert bronze_table.read().count() == 8

    def test_history_registration_is_idempotent_and_persisted(
        self, lake, rows, tmp_path
    ):
        history_path = str(tmp_path / "history")
        rows(*ROWS[:2]).write.parquet(history_path)
        lake.adopt_history({APPEND_ONLY_SPEC: history_path})
        lake.append_only(APPEND_ONLY_SPEC).append(rows(*ROWS[2:]))
        lake.adopt_history({APPEND_ONLY_SPEC: f"{history_path}/"})
        assert (
            collect_rows(Lakehouse(lake.spark, lake.root).read(APPEND_ONLY_SPEC))
            == ROWS
        )
        with pytest.raises(ValueError, match="already in use"):
            lake.adopt_history({APPEND_ONLY_SPEC: str(tmp_path)})

    def test_missing_history_path_raises(self, lake, tmp_path):
        with pytest.raises(FileNotFoundError, match="misspelt"):
            lake.adopt_history({APPEND_ONLY_SPEC: str(tmp_path / "misspelt")})

    def test_schema_evolution_allows_new_columns_but_rejects_type_changes(
        self, lake, table
    ):
        evolved_spec = replace(DAILY_SPEC, columns={**COLUMNS, "note": "string"})
        lake.create_tables([DAILY_SPEC, evolved_spec])
        assert collect_rows(lake.read(evolved_spec)) == [(*row, None) for row in ROWS]
        with pytest.raises(SchemaMismatchError, match="value"):
            lake.create_tables(
                [replace(DAILY_SPEC, columns={**COLUMNS, "value": "string"})]
            )

    def test_materialize_writes_to_shared_checkpoint_dir(self, spark, rows):
        materialized_df = materialize(rows(*ROWS))
        assert collect_rows(materialized_df) == ROWS
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
        assert all(
            file.is_relative_to(checkpoint_dir)
            for file in get_input_files(materialized_df)
        )

    def test_workspace_cleans_up_only_its_own_tables(self, spark, rows):
        with workspace(spark) as materialize_temp:
            temp_df = materialize_temp(rows(*ROWS))
            materialized_df = materialize(temp_df)
        assert not any(file.exists() for file in get_input_files(temp_df))
        assert collect_rows(materialized_df) == ROWS

    def test_rewrite_replaces_loads_and_old_files_expire_later(self, lake, rows):
        bronze_table = lake.append_only(APPEND_ONLY_SPEC)
        bronze_table.append(rows(*ROWS[:2]), "one")
        bronze_table.append(rows(*ROWS[2:]), "two")
        for value in (2, 3):
            first_load_df = bronze_table.read_loads(["one"], named=True)
            bronze_table.rewrite(first_load_df.withColumn("value", lit(value)))
        assert collect_rows(bronze_table.read(), "value") == [(1,), (1,), (3,), (3,)]
        assert bronze_table.unused_since(datetime.now(UTC) - timedelta(hours=1)) == []
        unused_files = set(
            Path(bronze_table.root).rglob("*.parquet")
        ) - get_input_files(bronze_table.read())
        expired_dirs = map(Path, bronze_table.unused_since(datetime.now(UTC)))
        assert {
            file for directory in expired_dirs for file in directory.rglob("*.parquet")
        } == unused_files

        bronze_table.restart(rows())
        assert bronze_table.read().isEmpty()


class TestUpsert:
    @pytest.mark.parametrize("spec", SPECS_BY_LAYOUT.values(), ids=SPECS_BY_LAYOUT)
    def test_partition_change_removes_key_from_old_partition(self, lake, rows, spec):
        upsert(lake.table(spec), rows(*ROWS))
        batch = [("a", None, 2), ("d", LATER, 2), ("e", MON, 2)]
        assert upsert(lake.table(spec), rows(*batch)) == 3
        assert collect_rows(lake.read(spec)) == sorted([*batch, *ROWS[1:3]])

    def test_unaffected_partitions_are_not_rewritten(self, table, rows):
        unaffected_files = get_input_files(table.read([LATER, None]))
        upsert(table, rows(("a", TUE, 2)))
        assert get_input_files(table.read([LATER, None])) == unaffected_files
        assert table.partitions() == {TUE, LATER, None}

    def test_new_keys_are_appended_without_rewriting_files(self, table, rows):
        existing_files = get_input_files(table.read())
        upsert(table, rows(("new", MON, 1), ROWS[0]))
        assert get_input_files(table.read()) > existing_files

    def test_lower_precedence_batch_does_not_create_version(self, table, rows):
        assert (
            upsert(table, rows(("a", TUE, 0), ("b", MON, None)), precedence=["value"])
            == 2
        )
        assert table.version == 1

    def test_failure_before_commit_leaves_table_unchanged(self, lake, table, rows):
        with stop_before_publishing("versions"):
            upsert(table, rows(("a", TUE, 2), ("new", MON, 2)))
        assert collect_rows(lake.read(DAILY_SPEC)) == ROWS

    def test_change_feed_returns_net_changes_until_table_is_overwritten(
        self, lake, table, rows
    ):
        consumer = make_downstream_table(lake, table)
        upsert(table, rows(("a", MON, 2), ("b", TUE, 2), ("new", MON, 2)))
        compact(table, ["value"], 2**28)
        batch_df = rows(("a", MON, 1), ("new", MON, 3), ("c",), ("unknown",))
        upsert(table, batch_df.withColumn("gone", isnull("value")), deleting="gone")
        (changes,) = get_pending_changes(consumer, [table])
        expected = [("b", 1, -1), ("b", 2, 1), ("c", 1, -1), ("new", 3, 1)]
        assert collect_rows(changes.balance("id", "value")) == expected
        assert table.partitions() == {MON, TUE, None}

        table.replace(rows(), [TUE])
        assert get_pending_changes(consumer, [table]) is None

    @pytest.mark.parametrize("spec", SPECS_BY_LAYOUT.values(), ids=SPECS_BY_LAYOUT)
    def test_random_upserts_and_compactions_match_reference_model(
        self, lake, rows, spec
    ):
        rng = random.Random(0)
        table, model, snapshots = lake.table(spec), {}, {}
        for step in range(7):
            batch = [
                (key, rng.choice([MON, TUE, LATER, None]), rng.randrange(step + 2))
                for key in rng.sample("abcdefghijkl", 4)
            ]
            upsert(table, rows(*batch), precedence=["value"])
            if rng.random() < 0.4:
                compact(table, ["value"], 2**28)
            for key, day, value in batch:
                if key not in model or value > model[key][1]:
                    model[key] = day, value
            current_rows = {(key, *values) for key, values in model.items()}
            assert collect_rows(table.read()) == sorted(current_rows)
            snapshots[make_downstream_table(lake, table)] = current_rows

        for consumer, snapshot in snapshots.items():
            (changes,) = get_pending_changes(consumer, [table])
            expected = sort_rows(
                (*row, 1 if row in current_rows else -1)
                for row in current_rows ^ snapshot
            )
            assert collect_rows(changes.balance(*COLUMNS)) == expected

    def test_deferred_updates_do_not_rewrite_base_files_until_compaction(
        self, lake, rows
    ):
        table = lake.table(DEFERRED_UPDATES_SPEC)
        table.replace(rows(*ROWS))
        base_files = get_input_files(table.read())
        for updated_row in (("a", MON, 2), ("b", MON, 2)):
            upsert(table, rows(updated_row))
        assert get_input_files(table.read()) > base_files
        assert table.read_folders(table.recent_folders).count() == 2
        rows_before = collect_rows(table.read())
        assert compact(table, ["id"], 2**28) == len(ROWS)
        assert (collect_rows(table.read()), len(table.folders)) == (rows_before, 1)

    def test_empty_batch_does_not_create_version(self, table, rows):
        assert upsert(table, rows()) == 0
        assert table.version == 1

    def test_rejects_batch_with_duplicate_keys(self, lake, table, rows):
        with pytest.raises(DuplicateKeyError, match="2 rows for id='z'"):
            upsert(table, rows(("a", MON, 2), ("z", MON, 2), ("z", TUE, 3)))
        assert collect_rows(lake.read(DAILY_SPEC)) == ROWS


class TestMaintenance:
    def test_compaction_sorts_and_merges_only_modified_partitions(self, table, rows):
        for load_index in range(3):
            table.append(
                rows(*((f"n{load_index}-{n}", MON, n * 7 % 10) for n in range(10)))
            )
        rows_before = collect_rows(table.read())
        assert compact(table, ["value"], 2**28) == len(rows_before)
        assert compact(table, ["value"], 2**28) == 0
        assert collect_rows(table.read()) == rows_before

        unaffected_files = get_input_files(table.read([TUE, LATER, None]))
        table.append(rows(("late", MON, 0)))
        assert compact(table, ["value"], 2**28) == 32
        assert get_input_files(table.read([TUE, LATER, None])) == unaffected_files
        (file,) = get_input_files(table.read([MON]))
        values = pq.ParquetFile(file).read()["value"].to_pylist()
        assert values == sorted(values)

    def test_compaction_splits_skewed_value_across_files(self, table, rows):
        table.replace(rows(*((f"n{n}", MON, 7) for n in range(5000))))
        compact(table, ["value"], table.size() // 4)
        assert (
            max(
                pq.read_metadata(file).num_rows
                for file in get_input_files(table.read())
            )
            < 2000
        )

    def test_replaced_directories_expire_only_after_retention_period(
        self, table, rows, config
    ):
        (replaced_file,) = get_input_files(table.read([MON]))
        upsert(table, rows(("a", MON, 2)))
        (changes_dir,) = Path(get_change_table(table).root, "loads").iterdir()

        def get_expired_paths(elapsed_hours):
            cutoff = (
                datetime.now(UTC) + timedelta(hours=elapsed_hours) - config.retention
            )
            return [
                *get_change_table(table).appended_until(cutoff),
                *table.unused_since(cutoff),
            ]

        assert get_expired_paths(167) == []
        assert get_expired_paths(169) == [str(changes_dir), str(replaced_file.parent)]
        assert replaced_file.exists()
