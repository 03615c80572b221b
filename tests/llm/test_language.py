"""Tests for language identification, using synthetic languages with different alphabets."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from tests.llm.corpus import (
    documents,
    documents_from_texts,
    edge_case_texts,
    get_executed_plan,
    generate_random_text,
)
from tests.support import collect_rows
from tillhouse.llm import queries
from tillhouse.llm.language import (
    identify_language,
    filter_by_language,
    train_language_filter,
)

# Use more languages than fit in a one-byte bitmask.
ALPHABETS = {
    f"l{n:02}": "abcdefghijklmnopqrstuvwxyz"[2 * n : 2 * n + 6] for n in range(11)
}


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [
        (0, generate_random_text(rng, 3000, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    return documents(
        spark, [*rows, (1, None, "l00"), (2, "жук", None), (3, "42", "digits")]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_filter(examples)


def test_classifies_held_out_documents_accurately(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, sf_dir).filter("held_out")
    labeled_df = predictions_df.join(
        queries.read_table(spark, sf_dir, "documents"), "doc_id"
    )
    assert labeled_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.98


def test_each_language_has_distinct_mask_bit(model):
    rng = random.Random(2)
    languages, scores = model.predict(
        [
            generate_random_text(rng, 50, alphabet).upper()
            for alphabet in ALPHABETS.values()
        ]
    )
    assert model.languages == tuple(languages) == tuple(ALPHABETS)
    assert scores.min() > 0.8


def test_prediction_uses_full_text(model):
    rng = random.Random(3)
    text = f"{generate_random_text(rng, 20_000, ALPHABETS['l00'])} {generate_random_text(rng, 25_000, ALPHABETS['l09'])}"
    assert model.predict([text])[0].tolist() == ["l09"]


def test_coverage_corrects_for_bloom_filter_false_positives(examples):
    undersized_model = train_language_filter(examples, slots_per_gram=1)
    unknown_language_text = generate_random_text(
        random.Random(4), 20_000, "абвгдежзиклмнопрстуфхцчшэюя"
    )
    assert undersized_model.false_positive_rates.min() > 0.25
    assert np.abs(undersized_model.coverage([unknown_language_text])).max() < 0.1


def test_handles_edge_case_texts(spark, model):
    predictions = collect_rows(
        identify_language(documents_from_texts(spark, edge_case_texts()), model)
    )
    assert [row[1:] for row in predictions[:4]] == [("und", 0.0)] * 4
    assert all(
        lang in ALPHABETS and 0 <= score <= 1 for _, lang, score in predictions[4:]
    )


def test_filter_preserves_rows_in_known_languages(spark, model):
    rng = random.Random(5)
    l00_text, l10_text = (
        generate_random_text(rng, 30, ALPHABETS[lang]) for lang in ("l00", "l10")
    )
    docs = documents(
        spark,
        [
            (1, l00_text),
            (1, l00_text),
            (None, l10_text),
            (3, "просто текст"),
            (4, None),
        ],
    )
    filtered_df = filter_by_language(docs, model)
    assert collect_rows(filtered_df) == collect_rows(docs)[:3]
    assert collect_rows(filter_by_language(docs, model, languages=["l10"]), "text") == [
        (l10_text,)
    ]
    assert (
        get_executed_plan(filter_by_language(docs, model)).count("ArrowEvalPython") == 1
    )


def test_filter_drops_unknown_languages_in_known_script_and_keeps_short_texts(
    spark, data_root
):
    # Synthetic Finnish, Indonesian, Polish and Swahili sentences.
    unknown_language_texts = [
        "Aamulla menin torille ostamaan kalaa ja perunoita, mutta kauppias oli lähtenyt kotiin.",
        "Tadi pagi saya pergi ke pasar untuk membeli ikan dan sayuran bersama teman lama saya.",
        "Rano poszedłem na targ, żeby kupić ryby i ziemniaki, ale sprzedawca wrócił już do domu.",
        "Asubuhi nilienda sokoni kununua samaki na viazi, lakini muuzaji alikuwa amerudi nyumbani.",
    ]
    corpus_df = queries.read_table(spark, str(data_root / "sf0.1"), "documents")
    corpus_model = train_language_filter(corpus_df)
    sample_rows = collect_rows(corpus_df.orderBy("doc_id").limit(4), "text")
    short_texts = [
        "a",
        *(
            " ".join(text.split()[:num_words])
            for (text,) in sample_rows
            for num_words in (1, 3, 8)
        ),
    ]
    filtered_df = filter_by_language(
        documents_from_texts(spark, [*short_texts, *unknown_language_texts]),
        corpus_model,
    )
    assert collect_rows(filtered_df, "doc_id", "text") == list(enumerate(short_texts))
    assert filter_by_language(corpus_df, corpus_model).count() == corpus_df.count()


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_model = train_language_filter(documents(spark, []))
    assert collect_rows(
        identify_language(documents_from_texts(spark, ["text"]), empty_model)
    ) == [(0, "und", 0.0)]
    filtered_df = filter_by_language(
        documents_from_texts(spark, ["text", "42", None]), empty_model
    )
    assert collect_rows(filtered_df, "text") == [("text",)]
    assert collect_rows(identify_language(documents(spark, []), model)) == []


def test_training_rejects_too_many_languages(examples):
    with pytest.raises(ValueError, match="more than 10"):
        train_language_filter(examples, max_languages=10)
