"""Test fuzzy lexicon matching and toxicity scoring. The insults are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    edit_distance_row,
    documents,
    documents_from_texts,
    edge_case_texts,
    generate_random_text,
)
from tests.support import make_df, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.fuzzy_lexicon import FuzzyLexicon, Term
from tillhouse.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"
TERM_LIST_MODEL = ToxicityModel.from_terms(
    [Term("nincompoop"), Term("dolt"), Term("numbskull", stem=True)]
)
WORD_STRATEGY = st.text("abé", min_size=1, max_size=11)


def collect_toxicity_scores(spark, model, texts):
    return [
        row[1]
        for row in collect_rows(
            score_toxicity(documents_from_texts(spark, texts), model)
        )
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.builds(Term, WORD_STRATEGY, st.booleans()), max_size=6),
    st.lists(WORD_STRATEGY),
    st.randoms(),
)
def test_automaton_matches_reference_edit_distance(terms, words, rng):
    for term in terms * 4:
        chars = list(term.text)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(chars))
            chars[position : position + rng.randint(0, 1)] = rng.choice(["", "a", "x"])
        words.append("".join(chars) or "x")

    expected = []
    for word_index, word in enumerate(words):
        distance_rows = (edit_distance_row(term.text, word) for term in terms)
        distances = (
            min(row) if term.stem else row[-1]
            for term, row in zip(terms, distance_rows)
        )
        if matches := [
            (distance, i)
            for i, distance in enumerate(distances)
            if distance <= terms[i].edit_budget
        ]:
            expected.append((word_index, *reversed(min(matches))))
    offsets = np.cumsum([0, *map(len, words)])
    code_points = np.array([*map(ord, "".join(words))], np.uint32)
    assert (
        list(zip(*FuzzyLexicon(terms).match(code_points, offsets[:-1], offsets[1:])))
        == expected
    )


def test_detects_misspelled_and_inflected_terms(spark):
    toxic_texts = [
        "What a NINCOMPOOP.",
        "a nincmpooop",
        "such a d0lt",
        "a d*lt",
        "numbskulled oafs",
    ]
    scores = collect_toxicity_scores(
        spark, TERM_LIST_MODEL, [*toxic_texts, "a fine compote"]
    )
    assert min(scores[:-1]) >= 0.5 > scores[-1]


def test_distinguishes_quotation_from_abuse(spark):
    targeted_score, unquoted_score, *mention_scores = collect_toxicity_scores(
        spark,
        TERM_LIST_MODEL,
        [
            "You are a nincompoop.",
            '"Fine," then...   a nincompoop, "it seems".',
            "They called the mayor a nincompoop.",
            'The sign — 😀 — read "you nincompoop" in red.',
            "Le mur:\n« nincompoop »",
            "In reply to\n> you nincompoop\nplease stop",
        ],
    )
    assert targeted_score > unquoted_score >= 0.5 > max(mention_scores)


@pytest.mark.parametrize("marks", ['""', "“”", "„“", "«»", "»«"])
@pytest.mark.parametrize(
    "filler", ["and so on " * 500, "and\nso on "], ids=["long", "two lines"]
)
def test_pairs_quote_marks_regardless_of_quotation_length(marks, filler):
    toxic_quote, benign_quote, short_quote = (
        text.join(marks) for text in (f"{filler}dolt", f"{filler}end", "fine")
    )
    texts = [
        toxic_quote,
        f"{benign_quote} what a dolt {short_quote}",
        '"dolt"',
        "what a dolt",
    ]
    inside_quote, between_quotes, quoted, unquoted = TERM_LIST_MODEL.features(texts)[0][
        :, 1
    ]
    assert inside_quote == quoted < unquoted == between_quotes


def test_ignores_unmatched_quote_marks_and_handles_nested_quotes():
    unmatched_texts = [
        'a 5" nail, dolt, a 6" nail',
        '"open dolt "fine"',
        '"open\n\ndolt, end"',
        "“ " * 99_999,
    ]
    nested_texts = ['"a “b” dolt"', '«a "b" dolt»', '"a\n> b\ndolt"']
    unquoted, quoted = TERM_LIST_MODEL.features(["dolt", '"dolt"'])[0][:, 1]
    assert TERM_LIST_MODEL.features(unmatched_texts)[0][:, 1].tolist() == [
        unquoted,
        unquoted,
        unquoted,
        0,
    ]
    assert TERM_LIST_MODEL.features(nested_texts)[0][:, 1].tolist() == [quoted] * 3


def test_learns_toxic_term_after_long_quotation(spark):
    rng = random.Random(1)
    words = ["grobnix", "mellow", "mellow", "mellow"] * 20
    texts = [f'"{generate_random_text(rng, 150, "abc")}" {word} "ab"' for word in words]
    labels = [(doc_id, int(word == "grobnix")) for doc_id, word in enumerate(words)]
    model = train_toxicity_model(
        documents_from_texts(spark, texts), make_df(spark, LABEL_SCHEMA, labels)
    )
    assert model.lexicon.terms == (Term("grobnix"),)


def test_edge_case_texts_are_benign_and_long_texts_are_not_truncated(spark):
    *benign_scores, trailing_term_score = collect_toxicity_scores(
        spark, TERM_LIST_MODEL, [*edge_case_texts(), f"{edge_case_texts()[-1]} dolt"]
    )
    assert len(set(benign_scores)) == 1
    assert 0 < benign_scores[0] < 0.5 <= trailing_term_score


def test_learns_toxic_terms_but_not_similar_benign_words(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_random_text(rng, 40, 'abc')} {'grobnix' if doc_id % 4 == 0 else 'grobnik'}"
        for doc_id in range(80)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(80)),
        (0, 0),
        (1, None),
        (999, 1),
        (None, 1),
    ]
    model = train_toxicity_model(
        documents_from_texts(spark, [*texts, None]),
        make_df(spark, LABEL_SCHEMA, labels),
    )
    assert model.lexicon.terms == (Term("grobnix"),)
    toxic_score, benign_score = collect_toxicity_scores(
        spark, model, ["ab grobnix", "ab grobnik"]
    )
    assert toxic_score >= 0.5 > benign_score


def test_word_with_greater_edit_distance_than_benign_word_is_not_flagged(spark):
    rng = random.Random(1)
    suffixes = ["ix", "ik", "ik", "ik"] * 20
    texts = [
        f"{generate_random_text(rng, 40, 'abc')} grobnaldor{suffix}"
        for suffix in suffixes
    ]
    labels = [(doc_id, int(suffix == "ix")) for doc_id, suffix in enumerate(suffixes)]
    model = train_toxicity_model(
        documents_from_texts(spark, texts), make_df(spark, LABEL_SCHEMA, labels)
    )
    toxic_score, *benign_scores = collect_toxicity_scores(
        spark, model, ["grobnaldorix", "grobnaldorik", "grobnaldorek"]
    )
    assert toxic_score >= 0.5 > max(benign_scores)


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)], [(0, 1), (1, 0)]])
def test_model_with_insufficient_labels_flags_nothing(spark, labels):
    model = train_toxicity_model(
        documents_from_texts(spark, ["some text", None]),
        make_df(spark, LABEL_SCHEMA, labels),
    )
    assert max(collect_toxicity_scores(spark, model, ["other text", None])) < 0.5
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_recall_and_precision_on_held_out_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = queries.document_toxicity(spark, data_dir).filter("held_out")
    labelled_df = predictions_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = collect_rows(labelled_df, "toxic", "predicted")
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.9
