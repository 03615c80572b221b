"""Tests for the generic operators, using handwritten rows and brute-force reference results."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.support import at, make_df, sort_rows, collect_rows
from tillhouse.functions.time import EPOCH
from tillhouse.operators import (
    joins,
    merge,
    quality,
    ranking,
    scd2,
    sequences,
    snapshots,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.conform import conform_to_schema, resolve_aliases
from tillhouse.operators.dedup import latest_per_key, latest_per_key_history
from tillhouse.plans.orders import clean_and_dedup

VERSIONED_SCHEMA = "id string, version int, value string"
OBSERVATION_SCHEMA = "id string, kind string, day date"
VALIDITY_SCHEMA = (
    "effective_start_date date, effective_end_date date, is_current boolean"
)
DIMENSION_SCHEMA = f"id string, kind string, {VALIDITY_SCHEMA}"
JAN, FEB, MAR, APR = (date(2026, month, 1) for month in range(1, 5))
SCD2_ARGS = "id", "day", ["kind"]


class TestConform:
    def test_casts_valid_values_and_nulls_invalid_ones(self, spark):
        df = make_df(
            spark, "extra int, id bigint, amount string", [(0, 7, "1.5"), (0, 8, "1,5")]
        )
        conformed_df = conform_to_schema(df, {"id": "string", "amount": "double"})
        assert collect_rows(conformed_df) == [("7", 1.5), ("8", None)]

    def test_only_optional_columns_may_be_missing(self, spark):
        df = make_df(spark, "id string", [("a",)])
        schema = {"id": "string", "note": "string"}
        assert collect_rows(conform_to_schema(df, schema, optional=["id", "note"])) == [
            ("a", None)
        ]
        with pytest.raises(AnalysisException, match="note"):
            conform_to_schema(df, schema)

    def test_alias_fills_nulls_without_overriding_values(self, spark):
        df = make_df(
            spark, "customer_id string, cust_id string", [("a", "b"), (None, "c")]
        )
        assert collect_rows(resolve_aliases(df, {"cust_id": "customer_id"})) == [
            ("a",),
            ("c",),
        ]


class TestDedup:
    def test_result_is_independent_of_row_order(self, spark):
        tied_rows = [("a", 2, "x"), ("a", 2, "y"), ("a", 2, None)]
        rows = [*tied_rows, ("a", 1, "z"), ("a", None, "z"), ("b", None, None)]
        for input_rows in (rows, rows[::-1] * 2):
            result_df = latest_per_key(
                make_df(spark, VERSIONED_SCHEMA, input_rows), ["id"], ["version"]
            )
            assert collect_rows(result_df) == [("a", 2, "y"), ("b", None, None)]

    def test_history_includes_only_loads_that_change_latest_record(self, spark):
        rows = [
            ("a", 2, "x", 1),
            ("a", 1, "late", 2),
            ("a", 2, "x", 3),
            ("a", 3, "y", 4),
        ]
        versions_df = make_df(spark, f"{VERSIONED_SCHEMA}, load int", rows)
        history_df = latest_per_key_history(
            versions_df, ["id"], ["version", "load"], "load"
        )
        values_df = history_df.selectExpr(
            "load", "old.value AS old", "new.value AS new", "replaced_at"
        )
        assert collect_rows(values_df) == [(1, None, "x", 4), (4, "x", "y", None)]


class TestCleanAndDedup:
    COLUMNS = (
        "order_id string, cust_id string, order_date string, order_status string,"
        " updated_at timestamp"
    )

    def clean(self, spark, *rows):
        cleaned_df = clean_and_dedup(make_df(spark, self.COLUMNS, rows))
        assert cleaned_df.filter("processed_timestamp IS NULL").isEmpty()
        return collect_rows(
            cleaned_df, "order_id", "customer_id", "order_date", "order_status"
        )

    def test_keeps_latest_version(self, spark):
        old = ("a", "c", "2026-01-01", "pending", at("2026-01-01 08:00"))
        new = ("a", "c", "2026-01-01", "shipped", at("2026-01-01 10:00"))
        assert self.clean(spark, new, old) == [("a", "c", JAN, "shipped")]

    def test_drops_null_id_and_keeps_unique_row(self, spark):
        rows = (None, "c", "2026-01-01", "paid"), ("b", "c", "2026-02-01", "paid")
        assert self.clean(spark, *rows) == [("b", "c", FEB, "paid")]

    def test_invalid_date_does_not_fall_back_to_older_version(self, spark):
        old = [
            (order_id, "c", "2026-01-01", "paid", at("2026-01-01")) for order_id in "ab"
        ]
        updated_at = at("2026-01-02")
        new = [
            ("a", "c", None, "paid", updated_at),
            ("b", "c", "soon", "paid", updated_at),
        ]
        assert self.clean(spark, *old, *new) == [("b", "c", None, "paid")]


class TestQuality:
    @pytest.fixture
    def checked(self, spark):
        rows = [("a", 0.0), ("", None), (None, -1.0), ("b", 100.5), (None, 5.0)]
        rules = quality.build_rules(["id"], {"amount": {"min": 0, "max": 100}})
        return make_df(spark, "id string, amount double", rows), quality.build_checks(
            rules
        )

    def test_splits_accepted_and_rejected_rows_with_all_reasons(self, checked):
        assert collect_rows(quality.accepted(*checked)) == [("", None), ("a", 0.0)]
        assert collect_rows(quality.get_rejected_rows(*checked)) == [
            (None, -1.0, "null_id,min_amount"),
            (None, 5.0, "null_id"),
            ("b", 100.5, "max_amount"),
        ]

    def test_enforce_checks_reports_failed_rules_and_row_counts(self, checked):
        df, checks = checked
        quality.enforce_checks(quality.accepted(df, checks), checks, "Orders")
        message = r"null_id \(2 rows\), min_amount \(1 rows\)"
        with pytest.raises(quality.QualityError, match=message):
            quality.enforce_checks(df, checks, "Orders")

    def test_rejects_unknown_range_bound(self):
        with pytest.raises(ValueError, match="minimum"):
            quality.build_rules(range_checks={"amount": {"minimum": 0}})


class TestMerge:
    @pytest.fixture
    def sides(self, spark):
        target = [
            ("kept", 1, "t"),
            ("newer", 1, "t"),
            ("older", 5, "t"),
            ("tied", 1, "t"),
        ]
        batch = [
            ("new", 1, "z"),
            ("newer", 2, None),
            ("older", 4, "z"),
            ("tied", 1, "z"),
        ]
        return make_df(spark, VERSIONED_SCHEMA, target), make_df(
            spark, VERSIONED_SCHEMA, batch
        )

    @pytest.mark.parametrize(
        ("precedence", "contested"), [((), "z"), (["version"], "t")]
    )
    def test_upsert_is_idempotent(self, sides, precedence, contested):
        merged_df = merge.merge_upsert(*sides, ["id"], precedence)
        expected = {
            "kept": "t",
            "new": "z",
            "newer": None,
            "older": contested,
            "tied": contested,
        }
        assert dict(collect_rows(merged_df, "id", "value")) == expected
        assert collect_rows(
            merge.merge_upsert(merged_df, sides[1], ["id"], precedence)
        ) == collect_rows(merged_df)

    def test_diff_tables_uses_null_safe_comparison(self, spark):
        before_df = make_df(
            spark, VERSIONED_SCHEMA, [("gone",), ("same",), ("filled",), ("emptied", 1)]
        )
        after_df = make_df(
            spark, VERSIONED_SCHEMA, [("new",), ("same",), ("filled", 1), ("emptied",)]
        )
        assert dict(
            collect_rows(
                merge.diff_tables(before_df, after_df, ["id"]), "id", "change_type"
            )
        ) == {
            "gone": "delete",
            "new": "insert",
            "filled": "update",
            "emptied": "update",
        }


class TestSlowlyChangingDimensions:
    OBSERVATIONS = [
        ("a", "x", JAN),
        ("a", None, FEB),
        ("a", None, MAR),
        ("a", "x", APR),
        ("b", "y", JAN),
        ("b", "y", MAR),
        ("c", None, APR),
    ]
    VERSIONS = sort_rows(
        [
            ("a", "x", JAN, FEB, False),
            ("a", None, FEB, APR, False),
            ("a", "x", APR, None, True),
            ("b", "y", JAN, None, True),
            ("c", None, APR, None, True),
        ]
    )

    def test_full_incremental_and_snapshot_builds_match(self, spark):
        observations_df = make_df(spark, OBSERVATION_SCHEMA, self.OBSERVATIONS)
        assert (
            collect_rows(scd2.build_history(observations_df, *SCD2_ARGS))
            == self.VERSIONS
        )

        initial_df = scd2.build_history(
            observations_df.filter(col("day") < MAR), *SCD2_ARGS
        )
        extended_df = scd2.extend_history(
            initial_df, observations_df.filter(col("day") >= MAR), *SCD2_ARGS
        )
        assert collect_rows(extended_df) == self.VERSIONS

        versions = []
        for day in (JAN, FEB, MAR, APR, APR):
            snapshot_df = observations_df.filter(col("day") == day)
            updated_df = scd2.apply_snapshot(
                make_df(spark, DIMENSION_SCHEMA, versions), snapshot_df, *SCD2_ARGS
            )
            versions = collect_rows(updated_df.drop("is_inserted"))
        assert versions == self.VERSIONS

    def test_key_missing_from_snapshot_closes_version(self, spark):
        observations_df = make_df(spark, OBSERVATION_SCHEMA, self.OBSERVATIONS)
        calendar = snapshots.build_snapshot_calendar(observations_df, "day")
        changes_df = snapshots.diff_snapshots(observations_df, calendar, *SCD2_ARGS)
        assert collect_rows(
            snapshots.versions_from_changes(changes_df, "id", "day").filter("id = 'b'")
        ) == [
            ("b", "y", JAN, FEB, False),
            ("b", "y", MAR, APR, False),
        ]

    def test_point_in_time_join_matches_one_version_on_boundary_date(self, spark):
        version_rows = [("a", "old", FEB, MAR), ("a", "new", MAR), (None, "x", JAN)]
        versions_df = make_df(spark, DIMENSION_SCHEMA, version_rows)
        fact_rows = [("a", JAN), ("a", MAR), ("a", date.max), (None, MAR)]
        facts_df = make_df(spark, "id string, day date", fact_rows)
        joined_df = joins.point_in_time_join(facts_df, versions_df, "id", "day", "left")
        assert collect_rows(joined_df, "id", "day", "kind") == [
            (None, MAR, None),
            ("a", JAN, None),
            ("a", MAR, "new"),
            ("a", date.max, "new"),
        ]
        inclusive_df = joins.inclusive_version_join(
            facts_df, versions_df, "id", "day", today=APR
        )
        assert collect_rows(inclusive_df, "day", "kind") == [(MAR, "new"), (MAR, "old")]

    def test_revision_date_is_first_day_histories_differ(self, spark):
        before = [
            (key, "x", FEB) for key in ("closed", "earlier", "moved", "same", "split")
        ]
        after = [
            ("closed", "x", FEB, APR),
            ("earlier", "x", JAN),
            ("moved", "x", FEB, MAR),
            ("moved", None, MAR),
            ("new", "x", APR),
            ("same", "x", FEB),
            ("same", "hollow", APR, JAN),
            ("split", "x", FEB, MAR),
            ("split", "x", MAR),
        ]
        history_dfs = make_df(spark, DIMENSION_SCHEMA, before), make_df(
            spark, DIMENSION_SCHEMA, after
        )
        revision_dates = dict(
            collect_rows(scd2.find_revised_keys(*history_dfs, "id", ["kind"]))
        )
        assert revision_dates == {
            "closed": APR,
            "earlier": JAN,
            "moved": MAR,
            "new": APR,
        }

    def test_integrity_check_counts_overlaps_and_gaps(self, spark):
        invalid_rows = [
            *[("piled", "x", JAN, None, True)] * 4,
            ("gap", "x", JAN, FEB, False),
            ("gap", "x", MAR, MAR, False),
            ("gap", "x", APR, None, True),
            ("ended", "x", JAN, FEB, True),
            ("ended", "x", APR, MAR, False),
        ]
        dimension_df = make_df(spark, DIMENSION_SCHEMA, self.VERSIONS + invalid_rows)
        assert collect_rows(scd2.find_integrity_violations(dimension_df, "id")) == [
            ("ended", 2, 1, 1, 1, 0, 0),
            ("gap", 3, 1, 0, 1, 0, (APR - FEB).days),
            ("piled", 4, 4, 0, 0, 6, 0),
        ]

    def test_repair_fixes_all_violations_and_preserves_valid_keys(self, spark):
        invalid_rows = [
            ("gap", "x", JAN, FEB, False),
            ("gap", "never", FEB, FEB, False),
            ("gap", "x", MAR, None, True),
            ("hollow", "x", MAR, JAN, False),
            ("piled", "short", JAN, FEB, True),
            ("piled", "long", JAN, None, False),
            ("piled", "next", MAR, APR, True),
        ]
        dimension_df = make_df(
            spark, DIMENSION_SCHEMA, self.VERSIONS + invalid_rows * 2
        )
        repaired_df = scd2.repair_history(dimension_df, "id", ["kind"])
        assert scd2.find_integrity_violations(repaired_df, "id").isEmpty()
        assert collect_rows(repaired_df) == [
            *self.VERSIONS,
            ("gap", "x", JAN, None, True),
            ("hollow", "x", MAR, None, True),
            ("piled", "long", JAN, MAR, False),
            ("piled", "next", MAR, None, True),
        ]


class TestSequences:
    GAP = timedelta(minutes=30)
    TIMED = "id string, time timestamp"

    @staticmethod
    def scattered(seed):
        """Generate rows on a coarse time grid around the epoch, so gaps often equal `GAP` exactly."""
        rng = random.Random(seed)
        rows = set()
        for _ in range(250):
            key = rng.choice("aab")
            minutes = 10 * rng.randrange(300)
            offset = timedelta(minutes=minutes, microseconds=rng.randrange(2))
            rows.add((key, at("1969-12-31") + offset))
        return sorted(rows)

    @pytest.mark.parametrize("slot_hours", [0.25, 1, 6])
    def test_state_changes_match_sequential_scan(self, spark, slot_hours):
        rng = random.Random(0)
        rows = [(*row, rng.choice(["x", "x", "y", None])) for row in self.scattered(1)]
        expected, last_change = [], {}
        for key, time, state in rows:
            if key not in last_change or last_change[key]["state"] != state:
                previous = last_change.get(key, {})
                expected.append(
                    (key, time, previous.get("state"), previous.get("time"))
                )
                last_change[key] = {"state": state, "time": time}

        states_df = make_df(spark, f"{self.TIMED}, state string", rows)
        result_df = sequences.detect_state_changes(
            states_df, "id", "time", "state", timedelta(hours=slot_hours)
        )
        flattened_df = result_df.selectExpr(
            "id", "time", "previous.state", "previous.time AS since"
        )
        assert collect_rows(flattened_df) == expected

    def test_sessionization_matches_sequential_scan(self, spark):
        rows, expected = self.scattered(2), []
        for previous, row in pairwise([("", None), *rows]):
            same_session = previous[0] == row[0] and row[1] - previous[1] <= self.GAP
            expected.append((*row, expected[-1][2] if same_session else row[1]))
        events_df = make_df(spark, self.TIMED, rows)
        spans_df = sequences.build_activity_spans(events_df, "id", "time", self.GAP)
        sessions_df = sequences.merge_spans(spans_df, "id", self.GAP)
        result_df = sequences.join_sessions(
            events_df, sessions_df, "id", "time", self.GAP
        )
        assert collect_rows(result_df, "id", "time", "session_start") == expected

    def test_join_first_within_window_matches_brute_force(self, spark):
        rng = random.Random(0)

        def generate_rows_with_bursts(seed):
            """Generate grid rows plus bursts from microseconds to an hour either side of the epoch."""
            offsets = (
                rng.choice([-1, 1]) * 10 ** rng.uniform(0, 9.6) for _ in range(300)
            )
            bursts = {
                ("a", EPOCH + timedelta(microseconds=offset)) for offset in offsets
            }
            return sorted(bursts.union(self.scattered(seed)))

        left_rows = generate_rows_with_bursts(3)
        right_rows = [
            (*row, rng.choice("xxxy")) for row in generate_rows_with_bursts(4)
        ]
        expected = []
        for key, time in left_rows:
            candidates = [
                (item, ts) for k, ts, item in right_rows if k == key and time <= ts
            ]
            first_by_item = {
                item: ts for item, ts in reversed(candidates) if ts <= time + self.GAP
            }
            expected += [
                (key, time, *first) for first in first_by_item.items() or [(None, None)]
            ]

        left_df = make_df(spark, self.TIMED, left_rows)
        right_df = make_df(spark, "id string, then timestamp, item string", right_rows)
        time_cols = "time", "then"
        result_df = sequences.join_first_within_window(
            left_df, right_df, ["id"], "item", time_cols, self.GAP
        )
        assert collect_rows(result_df) == sort_rows(expected)

    @pytest.mark.parametrize(
        "busy_from", [1, 200, 5000], ids=["all busy", "one busy", "none busy"]
    )
    def test_aggregate_trailing_events_matches_brute_force(self, spark, busy_from):
        rng = random.Random(0)
        lookback = timedelta(hours=5)

        def generate_row():
            time = EPOCH + timedelta(minutes=20 * rng.randrange(-90, 90))
            return rng.choice("aaaaaabc"), rng.choice(["x", "y", "", None]), time

        events = [(*generate_row(), rng.choice(["e", "f", None])) for _ in range(300)]
        events += events[:20]
        edge_cases = [
            (None, "x", EPOCH),
            ("a", "x", None),
            ("b", None, None),
            ("unseen", "x", EPOCH),
        ]
        probe_rows = [generate_row() for _ in range(100)] + edge_cases * 2
        probes = [(*row, index) for index, row in enumerate(probe_rows)]
        expected = []
        for key, item, time, probe_id in probes:
            in_window = [
                e
                for e in events
                if time and e[0] == key and time - lookback <= e[2] <= time
            ]
            item_times = [e[2] for e in in_window if item is not None and e[1] == item]
            last_event = (
                sort_rows(e[2:] for e in in_window)[-1] if in_window else (None, None)
            )
            expected.append(
                (
                    probe_id,
                    time,
                    len(in_window),
                    *last_event,
                    len(item_times),
                    min(item_times, default=None),
                )
            )

        base_schema = "key string, item string, time timestamp"
        probes_df = make_df(spark, f"{base_schema}, probe int", probes)
        events_df = make_df(spark, f"{base_schema}, event string", events)
        result_df = sequences.aggregate_trailing_events(
            probes_df, events_df, lookback, busy_from=busy_from
        )
        select_exprs = (
            "probe",
            "time",
            "events",
            "last.time AS then",
            "last.event",
            "item_events",
            "first",
        )
        assert collect_rows(result_df.selectExpr(*select_exprs)) == expected


class TestRanking:
    def test_ranks_are_consecutive_despite_ties(self, spark):
        items = [(group, f"item{n}", n % 4) for group in "ab" for n in range(300)]
        scored_df = make_df(spark, "team string, item string, score int", items)
        ranked_df = ranking.rank_within_groups(
            scored_df, "team", "score", "item", "place"
        )
        expected = [(group, n + 1, 3 - n // 75) for group in "ab" for n in range(300)]
        assert collect_rows(ranked_df, "team", "place", "score") == expected

    def test_explode_sequence_is_contiguous_across_blocks(self, spark):
        limits_df = make_df(spark, "last int", [(1,), (20_001,)])
        exploded_df = ranking.explode_sequence(limits_df, col("last"), "n")
        assert collect_rows(exploded_df) == [
            (1, 1),
            *((20_001, n) for n in range(1, 20_002)),
        ]


@pytest.mark.parametrize("ordered_passes", [0, 2])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, ordered_passes
):
    chain = [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(300)]
    star = [("star", f"star{n}") for n in range(200)]
    special_cases = [
        ("x1", "x2"),
        ("x2", "x1"),
        ("x2", "x3"),
        ("x3", "x1"),
        ("alone", "alone"),
        ("y", None),
    ]
    edges_df = make_df(spark, "a string, b string", chain + star + special_cases)
    labels_df = connected_components(edges_df, "a", "b", ordered_passes=ordered_passes)
    components_df = (
        labels_df.groupBy("component").agg(F.min("node"), count("*")).drop("component")
    )
    assert collect_rows(components_df) == [("chain000", 301), ("star", 201), ("x1", 3)]
