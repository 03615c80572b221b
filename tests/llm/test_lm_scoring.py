"""Tests for cross-entropy difference scoring, checked against leave-one-out n-gram models."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    documents,
    documents_from_texts,
    edge_case_texts,
    generate_random_text,
)
from tests.support import make_df, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.lm_scoring import cross_entropy_difference


def ids(spark, doc_ids):
    return make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


def reference_losses(texts, target_ids, order, prior_weight):
    tokens = [(text or "").lower().split() for text in texts]
    vocab = {token for token, n in Counter(sum(tokens, [])).items() if n > 1}
    padding = range(order - 1)
    padded = [
        [*padding, *(token if token in vocab else None for token in doc_tokens), "END"]
        for doc_tokens in tokens
    ]

    def count_tokens(doc_ids):
        return sum(len(tokens[doc_id]) + 1 for doc_id in doc_ids)

    def compute_loss(doc_id, train_ids, scale):
        other_ids = [other_id for other_id in train_ids if other_id != doc_id]
        counts = Counter(
            tuple(padded[other_id][start : start + length])
            for other_id in other_ids
            for length in range(1, order + 1)
            for start in range(len(padded[other_id]) - length + 1)
        )
        sequence, token_losses = padded[doc_id], []
        for end in range(order, len(sequence) + 1):
            prob = (scale * counts[sequence[end - 1],] + 1) / (
                scale * count_tokens(other_ids) + len(vocab) + 2
            )
            for ngram in (
                tuple(sequence[end - length : end]) for length in range(2, order + 1)
            ):
                prob = scale * counts[ngram] + prior_weight * prob
                prob /= scale * counts[ngram[:-1]] + prior_weight
            token_losses.append(-math.log2(prob))
        return sum(token_losses) / len(token_losses)

    all_ids = range(len(texts))
    scale = count_tokens(target_ids) / count_tokens(all_ids)
    return [
        (
            n,
            len(tokens[n]),
            compute_loss(n, target_ids, 1),
            compute_loss(n, all_ids, scale),
        )
        for n in all_ids
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes", "max_fan_out"),
    [(1, 1 << 20, 512), (2, 1, 512), (3, 1500, 512), (2, 1, 3)],
)
def test_losses_match_reference_regardless_of_partitioning(
    spark, order, block_bytes, max_fan_out
):
    rng = random.Random(order)
    texts = [generate_random_text(rng, rng.randint(1, 60), "aAb") for _ in range(30)]
    texts += [None, "", " \n", "once", texts[0], "ab " * 500]
    target_ids = [0, 3, 4, 9, 30]
    scores_df = cross_entropy_difference(
        documents_from_texts(spark, texts),
        ids(spark, [*target_ids, 3, None, 777]),
        order=order,
        prior_weight=2.0,
        block_bytes=block_bytes,
        shard_ngrams=300,
        max_fan_out=max_fan_out,
    )
    expected = reference_losses(texts, target_ids, order, 2.0)
    assert collect_rows(scores_df) == [
        pytest.approx((*row, row[2] - row[3])) for row in expected
    ]


@pytest.mark.parametrize("words", [1000, 2_200_000])
def test_vocabulary_size_is_not_capped(spark, words):
    # Each word occurs in two 1000-word texts. The larger vocabulary needs 22-bit token IDs.
    text_expr = (
        "array_join(transform(sequence(0, 999), n -> string(id div 2 * 1000 + n)), ' ')"
    )
    docs = spark.range(words // 500).selectExpr("id AS doc_id", f"{text_expr} AS text")
    scores_df = cross_entropy_difference(docs, ids(spark, []))
    # With no target documents, the model is uniform over all words plus the unknown and end tokens.
    assert (
        collect_rows(scores_df, "target_loss")
        == [pytest.approx((math.log2(words + 2),))] * docs.count()
    )


def test_supports_ngrams_too_wide_for_one_integer_key(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(12)]
    scores_df = cross_entropy_difference(
        documents_from_texts(spark, texts),
        ids(spark, [0, 1]),
        order=5,
        prior_weight=2.0,
    )
    expected = reference_losses(texts, [0, 1], 5, 2.0)
    assert collect_rows(scores_df) == [
        pytest.approx((*row, row[2] - row[3])) for row in expected
    ]


def test_high_quality_documents_have_lower_loss_difference(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    labels_df = queries.read_table(spark, sf_dir, "labels")
    labeled_df = queries.quality_loss_differences(spark, sf_dir).join(
        labels_df, "doc_id"
    )
    positives = negatives = concordant_pairs = 0
    for _, quality in collect_rows(labeled_df, "loss_difference", "quality"):
        positives = positives + quality
        negatives = negatives + 1 - quality
        concordant_pairs += positives * (1 - quality)
    assert concordant_pairs / (positives * negatives) > 0.85


def test_loss_difference_is_zero_without_target_documents(spark):
    docs = documents(spark, [*enumerate(edge_case_texts()), (None, "x"), (4, "x")])
    scores_df = cross_entropy_difference(docs, ids(spark, []))
    assert collect_rows(scores_df, "loss_difference") == [(0.0,)] * 10
    assert collect_rows(scores_df, "n_tokens")[-1] == (200_000,)


@pytest.mark.parametrize("texts", [[], [None], ["unique"]])
def test_handles_empty_vocabulary(spark, texts):
    scores_df = cross_entropy_difference(
        documents_from_texts(spark, texts), ids(spark, [0])
    )
    assert len(collect_rows(scores_df)) == len(texts)
