"""Tests for block-based exact deduplication."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    documents_from_texts,
    edge_case_texts,
)
from tests.support import assert_same_result, collect_rows, run_sql
from tillhouse.llm import exact_dedup, queries
from tillhouse.llm.exact_dedup import find_exact_duplicates


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[lowercase_ascii(text)].append(doc_id)
    return sorted(
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("buckets", [2, 1 << 24])
def test_distinguishes_texts_despite_hash_collisions(spark, monkeypatch, buckets):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", buckets)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aAb", k=rng.randint(0, 11))) for _ in range(600)]
    texts += ["a" * length for length in range(12)] + ["abbab"] * 300
    result_df = find_exact_duplicates(
        documents_from_texts(spark, texts), block_chars=2, split_above=8
    )
    assert collect_rows(result_df) == reference_exact_dedup(texts)


def test_handles_edge_case_and_long_texts(spark):
    long_text = edge_case_texts()[-1]
    texts = [
        *edge_case_texts(),
        "é é\x00😀",
        "X",
        "x\n",
        long_text.upper(),
        long_text[:-1] + "!",
    ]
    result_df = find_exact_duplicates(
        documents_from_texts(spark, texts), block_chars=100_000
    )
    assert collect_rows(result_df) == reference_exact_dedup(texts)


def test_splits_blocks_on_code_point_boundaries(spark):
    texts = ["a😀" * 1500, "A😀" * 1500, "a😀" * 1499 + "a😁"]
    assert collect_rows(
        find_exact_duplicates(documents_from_texts(spark, texts))
    ) == reference_exact_dedup(texts)


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c"), (2, "A")]
    )
    result_df = find_exact_duplicates(docs, fold_case=False)
    assert collect_rows(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 1, 2, False),
        (1, 1, 1, True),
        (1, 1, 2, True),
        (2, 2, 1, True),
    ]


def test_matches_reference_sql_on_sample_data(spark, data_root):
    sf_dir = data_root / "sf0.01"
    expected = run_sql(queries.EXACT_DUPLICATE_GROUPS_SQL, sf_dir, ["documents"])
    assert_same_result(queries.exact_duplicate_groups(spark, str(sf_dir)), expected)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
