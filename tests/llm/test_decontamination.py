"""Tests for benchmark decontamination, checked against a full edit distance matrix.

All benchmark items are synthetic.
"""

from __future__ import annotations

import random
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    edit_distance_row,
    documents,
    documents_from_texts,
    edge_case_texts,
    get_executed_plan,
    generate_random_text,
)
from tests.support import make_df, collect_rows
from tillhouse.llm import decontamination, queries
from tillhouse.llm.decontamination import (
    LeakRule,
    closest_end,
    drop_contaminated,
    find_leaks,
)

BENCHMARK_ITEM = (
    "Which river flows through the old town of Varn, and where does it end?"
)


def benchmark(spark, texts):
    return make_df(spark, "item_id bigint, text string", enumerate(texts))


def collect_leaks(leaks_df):
    return collect_rows(leaks_df.selectExpr("doc_id", "inline(leaks)"))


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distances = edit_distance_row(pattern, text, free_start=True)
    assert closest_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(0.35, index_chars=100), LeakRule(0.0)]
)
def test_finds_all_and_only_matches_within_edit_budget(spark, rule):
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randint(5, 20)) for _ in range(12)]
    texts = [rng.choices("abc", k=rng.randint(0, 120)) for _ in range(80)]
    leaks_df = find_leaks(
        documents_from_texts(spark, map(" ".join, texts)),
        benchmark(spark, map(" ".join, items)),
        rule,
    )

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            distances = edit_distance_row(item, text, free_start=True)
            if min(distances) <= rule.budget(len(item)):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        min(distances),
                        2 * distances.index(min(distances)) - 1,
                    )
                )
    leaks = collect_leaks(leaks_df)
    assert [(*leak[:3], leak[4]) for leak in leaks] == expected != []
    for doc_id, item_id, edits, start, end in leaks:
        assert (
            edit_distance_row(
                items[item_id], " ".join(texts[doc_id])[start:end].split()
            )[-1]
            == edits
        )


def test_common_prefix_does_not_trigger_verification_of_every_item():
    rng = random.Random(1)
    items = [
        (n, f"which of the following is {generate_random_text(rng, 24)}")
        for n in range(500)
    ]
    index = decontamination._PieceIndex(items, LeakRule())
    with mock.patch.object(
        decontamination, "closest_end", wraps=closest_end
    ) as closest_end_spy:
        matches = list(
            index.search(
                [
                    f"which of the following is {generate_random_text(rng, 99)}",
                    items[7][1],
                ]
            )
        )
    assert matches == [[], [(7, 0, 0, len(items[7][1]))]]
    assert closest_end_spy.call_count == 2


def test_matching_ignores_case_and_punctuation(spark):
    edited_item = (
        "WHICH river -- flows through\nthe new town of Varn and where, does it end"
    )
    cjk_item = "富士山の高さは何メートル"
    texts = [
        f"😀 Quiz:  {edited_item}? Discuss.",
        f"問題は{cjk_item}です",
        f"{edge_case_texts()[-1]} {BENCHMARK_ITEM}",
    ]
    leaks_df = find_leaks(
        documents_from_texts(spark, [*texts, BENCHMARK_ITEM[:40]]),
        benchmark(spark, [BENCHMARK_ITEM, cjk_item]),
    )
    leaks = collect_leaks(leaks_df)
    assert [
        (item_id, edits, texts[doc_id][start:end])
        for doc_id, item_id, edits, start, end in leaks
    ] == [
        (0, 1, edited_item),
        (1, 0, cjk_item),
        (0, 0, BENCHMARK_ITEM[:-1]),
    ]


def test_preserves_clean_and_edge_case_rows(spark):
    clean_rows = [*enumerate(edge_case_texts()), (None, "x"), (4, "x")]
    docs = documents(spark, [*clean_rows, (4, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)])
    benchmark_rows = [
        (1, None),
        (2, ""),
        (3, "x"),
        (None, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
    ]
    benchmark_df = make_df(spark, "item_id bigint, text string", benchmark_rows)
    assert collect_rows(drop_contaminated(docs, benchmark_df)) == collect_rows(
        documents(spark, clean_rows)
    )
    assert [leak[:2] for leak in collect_leaks(find_leaks(docs, benchmark_df))] == [
        (None, None),
        (4, None),
    ]


@pytest.mark.parametrize("items", [[], [None, "too short"]])
def test_finds_no_leaks_without_usable_benchmark_items(spark, items):
    assert collect_rows(
        find_leaks(
            documents_from_texts(spark, [BENCHMARK_ITEM]), benchmark(spark, items)
        )
    ) == [(0, False, [])]
    assert collect_rows(find_leaks(documents(spark, []), benchmark(spark, items))) == []


def test_finds_leaks_in_sample_data_without_shuffle(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    doc_rows = queries.read_table(spark, sf_dir, "documents").collect()
    items = queries.read_table(spark, sf_dir, "benchmark").collect()
    leaks_df = queries.benchmark_leaks(spark, sf_dir)
    assert "Exchange" not in get_executed_plan(leaks_df)
    expected = sorted(
        (doc.doc_id, any(item.text in doc.text for item in items)) for doc in doc_rows
    )
    assert collect_rows(leaks_df, "doc_id", "contaminated") == expected
