"""Tests for source mixing by entropy balancing."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, documents_from_texts, edge_case_texts
from tests.support import collect_rows
from tillhouse.llm.mixing import apply_mixture, build_mixture_plan
from tillhouse.llm.queries import source_weights


def make_sized_documents(spark, sizes_by_source):
    pairs = (
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    )
    return documents(
        spark,
        [
            (doc_id, "w " * size, None, source)
            for doc_id, (source, size) in enumerate(pairs)
        ],
    )


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    doc_counts = {"a": 3000, "B": 900, "c": 5, "d": 400, None: 500}
    sizes_by_source = {
        source: [int(rng.lognormvariate(3, 1)) for _ in range(n)]
        for source, n in doc_counts.items()
    }
    return make_sized_documents(spark, sizes_by_source)


@pytest.fixture(scope="module")
def plan(skewed):
    return build_mixture_plan(skewed, source_weights())


@pytest.fixture(scope="module")
def by_source(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    docs = make_sized_documents(
        spark, {"a": [100] * 9, "b": [90], "c": [10], "unweighted": [200]}
    )
    plan_df = build_mixture_plan(docs, {"a": 3, "b": 1, "c": 2})
    # Of 1200 words, c is allocated 400 but capped at 30. Redistributing the excess raises b from
    # 200 to 292.5, above its own cap of 270.
    assert collect_rows(plan_df.select("source", "target").distinct()) == [
        ("a", 900.0),
        ("b", 270.0),
        ("c", 30.0),
        ("unweighted", 0.0),
    ]
    assert [copies for _, copies in collect_rows(plan_df, "doc_id", "copies")] == [
        1
    ] * 9 + [3, 3, 0]


def test_sampling_rates_are_exponential_in_size_and_meet_targets(by_source):
    for rows in by_source.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-4
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 0 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_per_token_entropy_gives_uniform_rate_within_source(spark):
    docs = make_sized_documents(spark, {"a": [1, 9, 50], "b": [5, 15]})
    plan_df = build_mixture_plan(docs, {"a": 3, "b": 5}, per_token=True)
    assert [
        rate for _, rate in collect_rows(plan_df, "doc_id", "rate")
    ] == pytest.approx([0.5, 0.5, 0.5, 2.5, 2.5])


def test_rounding_error_is_at_most_half_the_largest_document(by_source):
    for rows in by_source.values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        sampled_size = sum(row.copies * row.size for row in rows)
        assert abs(sampled_size - rows[0].target) <= max(row.size for row in rows) / 2
        expected_copies = sum(row.rate for row in rows)
        assert sum(row.copies for row in rows) == pytest.approx(
            expected_copies, rel=0.05
        )


def test_plan_is_independent_of_partitioning(skewed, plan):
    repartitioned_plan = build_mixture_plan(
        skewed.repartition(7, "text"), source_weights()
    )
    assert collect_rows(repartitioned_plan, "doc_id", "rate", "copies") == collect_rows(
        plan, "doc_id", "rate", "copies"
    )


def test_apply_mixture_replicates_full_rows(skewed, plan):
    copies_by_id = dict(collect_rows(plan, "doc_id", "copies"))
    expected = [
        row for row in collect_rows(skewed) for _ in range(copies_by_id[row[0]])
    ]
    assert collect_rows(apply_mixture(skewed, plan)) == expected


def test_counts_duplicate_rows_and_duplicate_or_null_ids_separately(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "c")])
    mixed_df = apply_mixture(docs, build_mixture_plan(docs, lit(1), budget=2))
    assert Counter(collect_rows(mixed_df, "doc_id", "text")) == {
        (1, "a"): 4,
        (1, "b"): 2,
        (None, "c"): 2,
    }


@pytest.mark.parametrize("budget", [1e-4, 2.99995])
def test_converges_for_extreme_sizes_and_budgets(spark, budget):
    plan_rows = build_mixture_plan(
        documents_from_texts(spark, edge_case_texts()), lit(1), budget=budget
    ).collect()
    assert sum(row.rate * row.size for row in plan_rows) == pytest.approx(
        plan_rows[0].target, rel=1e-4
    )
    assert [(row.size, row.copies) for row in plan_rows if row.doc_id < 3] == [
        (0, 0)
    ] * 3


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "unweighted")]])
def test_empty_or_unweighted_input_produces_empty_mixture(spark, rows):
    docs = documents(spark, rows)
    plan_df = build_mixture_plan(docs, {})
    assert collect_rows(plan_df, "target", "copies") == [(0.0, 0)] * len(rows)
    assert apply_mixture(docs, plan_df).count() == 0
