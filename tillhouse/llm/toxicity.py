"""Toxicity scoring based on fuzzy lexicon matches, weighted by their surrounding context."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from tillhouse.llm.batches import SPACE, NormalizedTexts, split_record_batches
from tillhouse.llm.fuzzy_lexicon import FuzzyLexicon, Term
from tillhouse.llm.rows import select_id_and_text
from tillhouse.storage.scratch import materialize

# English, German, French and Spanish words that signal reported speech or negation.
_DISTANCING_WORDS = frozenset(
    "said says called calls calling wrote quoted word term insult slur not never "
    "sagte nannte schrieb wort begriff nicht kein "
    "dit traité écrit mot terme pas "
    "dijo llamó escribió palabra término nunca".split()
)
# Second-person words in the same languages.
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú eres usted".split()
)
_WINDOW_WORDS, _WINDOW_CHARS = 4, 120
_QUOTED_WEIGHT = 0.15
_DISTANCED_WEIGHT = 0.4
_ADDRESSED_WEIGHT = 2.0

# Matches a quotation mark, a paragraph break, or a blockquote line.
_QUOTE_DELIMITER_PATTERN = re.compile(r'["“”„«»]|\n[^\S\n]*\n|^> .*', re.MULTILINE)
_CLOSING_QUOTES = {'"': '"', "“": "”“", "„": '“”"', "«": "»", "»": "«"}
# Most quotation marks can either open or close a quote. Adjacent characters often disambiguate.
_OPENING_QUOTE_PATTERN = re.compile(r"(?<![^\s(\[]).\w")
_CLOSING_QUOTE_PATTERN = re.compile(r'(?<=[^\s(\[{:=—])["“](?!\w)|»(?!\w)')
_MASKED_LETTER = re.compile(r"[*@$](?<=\w.)(?=\w)")

_STEM_LENGTHS = range(4, 10)
_VOTES_PER_EXAMPLE = 3
# Minimum log-likelihood ratio for a term. About one key in 10,000 reaches it by chance.
_MIN_SIGNIFICANCE = 7.0
# Prior confidence in a hit at edit distance 0, 1 and 2.
_PRIOR_CONFIDENCE = np.array([1.0, 0.9, 0.85])
# Prior coefficients for `ToxicityModel.features`. One hit in neutral context scores as toxic.
_PRIOR_COEFFICIENTS = np.array([-3.0, 6.0, 0.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, hit weights by term and edit distance, and logistic calibration coefficients."""

    lexicon: FuzzyLexicon
    weights: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def from_terms(cls, terms: Sequence[Term]) -> ToxicityModel:
        """Build a model from a curated term list using only the priors, without labels."""
        weights = np.tile(_hit_weight(_PRIOR_CONFIDENCE), (len(terms), 1))
        return cls(FuzzyLexicon(terms), weights, _PRIOR_COEFFICIENTS)

    def features(self, texts: Sequence[str]) -> tuple[np.ndarray, list[list[str]]]:
        """Return the feature matrix and the matched terms for each text.

        The features are an intercept, log-scaled evidence and log-scaled evidence per 100 words.
        """
        words = _tokenize_masked_words(texts)
        hits, word_counts = _find_hits(self.lexicon, words)
        hits = hits[self.weights[hits[:, 1], hits[:, 2]] > 0]
        normalized_texts = words.texts()
        evidence = np.zeros(len(texts))
        matched_terms: list[set[str]] = [set() for _ in texts]
        for row, row_hits in groupby(hits.tolist(), itemgetter(0)):
            quote_boundaries = _find_quote_boundaries(texts[row])
            for _, term, edits, start, end in row_hits:
                is_quoted = (
                    bisect_right(quote_boundaries, words.offset_in_original(row, start))
                    % 2
                )
                context_weight = (
                    _QUOTED_WEIGHT
                    if is_quoted
                    else _context_weight(normalized_texts[row], start, end)
                )
                evidence[row] += self.weights[term, edits] * context_weight
                matched_terms[row].add(self.lexicon.terms[term].text)
        density = evidence / np.maximum(word_counts / 100, 1)
        features = np.column_stack(
            [np.ones(len(texts)), np.log1p(evidence), np.log1p(density)]
        )
        return features, [sorted(terms) for terms in matched_terms]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full text, returning `doc_id`, `score` (0 to 1) and the matched `terms`.

    Hits are heavily down-weighted inside quotes or blockquotes, down-weighted after reported
    speech or negation, and doubled near a second-person word. Null or empty texts and texts with
    no hits get the model's base score. Returns one row per input row, including duplicates, and
    does not shuffle.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            features, terms = model.features(batch["text"].to_pylist())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": _sigmoid(features @ model.coefficients),
                    "terms": pa.array(terms, pa.list_(pa.string())),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id long, score double, terms array<string>"
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    known_terms: Sequence[Term] = (),
    max_examples: int = 30_000,
    max_terms: int = 500,
) -> ToxicityModel:
    """Fit the lexicon, hit weights and score calibration to `labels` (`doc_id`, `toxic` 0 or 1).

    Trains on the `max_examples` labeled documents with the lowest ID hashes, and adds at most
    `max_terms` words and stems to `known_terms`. Fuzzy matches of a term lose their weight if
    non-toxic examples show that they are ordinary words.

    Null labels and labels without a document are ignored, conflicting labels resolve to toxic,
    and identical texts are deduplicated. Falls back to a model built from `known_terms` alone
    unless both classes are present.
    """
    examples = materialize(
        _sample_labeled_examples(select_id_and_text(docs), labels, max_examples)
    )
    toxic_count, total_count = examples.agg(count_if("toxic"), count("*")).first()
    if toxic_count in (0, total_count):
        return ToxicityModel.from_terms(known_terms)
    base_rate = toxic_count / total_count
    candidates = _find_candidate_keys(examples, base_rate, limit=100 * max_terms)
    terms = dict.fromkeys(
        [*known_terms, *_select_terms(examples, candidates, max_terms)]
    )
    model = ToxicityModel.from_terms(list(terms))
    model = replace(model, weights=_fit_weights(examples, model.lexicon, base_rate))
    return replace(model, coefficients=_fit_calibration(examples, model))


def _find_quote_boundaries(text: str) -> list[int]:
    """Return alternating start and end offsets of the outermost quotations, in a single pass.

    A quotation can be any length and span multiple lines. An opening mark that is not closed
    within its paragraph is ignored.
    """
    boundaries: list[int] = []
    open_quotes: dict[str, int] = {}
    for match in _QUOTE_DELIMITER_PATTERN.finditer(text):
        delimiter, start = match[0][0], match.start()
        if delimiter == "\n":
            open_quotes.clear()
            continue
        if delimiter != ">":
            opener_offsets = [
                offset
                for opener, offset in open_quotes.items()
                if delimiter in _CLOSING_QUOTES[opener]
            ]
            if not opener_offsets or _OPENING_QUOTE_PATTERN.match(text, start):
                if delimiter in _CLOSING_QUOTES and not _CLOSING_QUOTE_PATTERN.match(
                    text, start
                ):
                    open_quotes[delimiter] = start
                continue
            start = max(opener_offsets)
            open_quotes = {
                opener: offset
                for opener, offset in open_quotes.items()
                if offset < start
            }
        while boundaries and boundaries[-2] > start:
            del boundaries[-2:]
        boundaries += [start, match.end()]
    return boundaries


def _strip_quotations(text: str) -> str:
    boundaries = [0, *_find_quote_boundaries(text), len(text)]
    return " ".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _tokenize_masked_words(texts: Sequence[str]) -> NormalizedTexts:
    """Tokenize texts, treating a masked letter (as in `f*ol`) as a one-character substitution."""
    return NormalizedTexts.of([_MASKED_LETTER.sub("0", text) for text in texts])


def _find_hits(
    lexicon: FuzzyLexicon, words: NormalizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text, term, edits, start, end) hits in reading order, and each text's word count."""
    word_boundaries = np.flatnonzero(np.diff(words.points != SPACE)) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    matched, terms, edits = lexicon.match(words.points, starts, ends)
    rows = np.searchsorted(words.bounds, starts[matched], side="right") - 1
    text_starts = words.bounds[rows]
    hits = np.column_stack(
        [rows, terms, edits, starts[matched] - text_starts, ends[matched] - text_starts]
    )
    return hits, np.diff(np.searchsorted(starts, words.bounds))


def _context_weight(normalized_text: str, start: int, end: int) -> float:
    words_before = normalized_text[max(start - _WINDOW_CHARS, 0) : start].split()[
        -_WINDOW_WORDS:
    ]
    words_after = normalized_text[end : end + _WINDOW_CHARS].split()[:_WINDOW_WORDS]
    if not _DISTANCING_WORDS.isdisjoint(words_before):
        return _DISTANCED_WEIGHT
    return (
        1.0
        if _SECOND_PERSON_WORDS.isdisjoint(words_before + words_after)
        else _ADDRESSED_WEIGHT
    )


def _hit_weight(confidence: np.ndarray) -> np.ndarray:
    """Convert confidence to a weight, which is zero for hits at least as likely to be benign."""
    return np.maximum(2 * confidence - 1, 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _sample_labeled_examples(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    sampled_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    examples = docs.join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _iter_unquoted_words(batch: pa.RecordBatch) -> Iterator[set[str]]:
    """Yield the distinct words of each text, excluding quotations."""
    texts = [_strip_quotations(text) for text in batch["text"].to_pylist()]
    return (set(text.split()) for text in _tokenize_masked_words(texts).texts())


def _keys(word: str) -> list[str]:
    """Return a word's candidate keys: its stems, and the full word marked by a trailing space."""
    return [
        *(word[:length] for length in _STEM_LENGTHS if length <= len(word)),
        f"{word} ",
    ]


def _find_candidate_keys(
    examples: DataFrame, base_rate: float, limit: int
) -> list[str]:
    """Return the keys that occur mainly in toxic examples, most significant first.

    A stem is counted once per distinct matching word in an example, so a stem that toxic texts
    use in several forms outranks one that long non-toxic texts contain by chance.
    """

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            counts_by_label = {True: Counter(), False: Counter()}
            for is_toxic, words in zip(
                batch["toxic"].to_pylist(), _iter_unquoted_words(batch)
            ):
                counts_by_label[is_toxic].update(
                    [key for word in words for key in _keys(word)]
                )
            for is_toxic, counts in counts_by_label.items():
                if counts:
                    labels = pa.repeat(is_toxic, len(counts))
                    keys, totals = list(counts), list(counts.values())
                    yield pa.record_batch({"key": keys, "toxic": labels, "n": totals})

    key_counts = (
        examples.mapInArrow(count_keys, "key string, toxic boolean, n long")
        .groupBy("key")
        .agg(
            F.sum(when(col("toxic"), col("n"))).alias("toxic"),
            F.sum("n").alias("total"),
        )
    )
    toxic_count = col("toxic")
    total_count = col("total")
    # Smooth the toxic fraction toward the base rate for keys with few occurrences.
    precision = (toxic_count + 2 * base_rate) / (total_count + 2)
    class_stats = ((toxic_count, base_rate), (total_count - toxic_count, 1 - base_rate))
    log_likelihood_ratio = sum(
        coalesce(n * log(n / total_count / prior), lit(0.0)) for n, prior in class_stats
    )
    top_keys = (
        key_counts.filter(
            (precision >= (1 + base_rate) / 2)
            & (log_likelihood_ratio >= _MIN_SIGNIFICANCE)
        )
        .orderBy(log_likelihood_ratio.desc(), F.length("key").desc(), "key")
        .limit(limit)
    )
    return top_keys.select("key").toArrow()["key"].to_pylist()


def _select_terms(examples: DataFrame, candidates: list[str], limit: int) -> list[Term]:
    """Select terms by having each toxic example vote for its top-ranked keys.

    This excludes words that merely co-occur with toxic terms.
    """
    rank_by_key = {key: rank for rank, key in enumerate(candidates)}
    unranked = len(rank_by_key)

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            votes = []
            for words in _iter_unquoted_words(batch):
                best_ranks = {
                    min(rank_by_key.get(key, unranked) for key in _keys(word))
                    for word in words
                }
                votes += sorted(best_ranks - {unranked})[:_VOTES_PER_EXAMPLE]
            yield pa.record_batch({"place": pa.array(votes, pa.int64())})

    vote_counts = (
        examples.filter("toxic")
        .mapInArrow(emit_votes, "place long")
        .groupBy("place")
        .count()
    )
    top_voted = (
        vote_counts.filter(col("count") > 1)
        .orderBy(desc("count"), "place")
        .limit(limit)
    )
    keys = (candidates[row["place"]] for row in top_voted.collect())
    return [Term(key.rstrip(), stem=not key.endswith(" ")) for key in keys]


def _fit_weights(
    examples: DataFrame, lexicon: FuzzyLexicon, base_rate: float
) -> np.ndarray:
    """Weight each (term, edit distance) pair by how far its toxic rate exceeds the base rate."""

    def find_labeled_hits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            hits, _ = _find_hits(
                lexicon,
                NormalizedTexts.of(
                    [" ".join(words) for words in _iter_unquoted_words(batch)]
                ),
            )
            rows, terms, edits = hits[:, :3].T
            labels = batch["toxic"].take(rows)
            yield pa.record_batch({"term": terms, "edits": edits, "toxic": labels})

    hits = examples.mapInArrow(
        find_labeled_hits, "term long, edits long, toxic boolean"
    )
    hit_counts = hits.groupBy("term", "edits").agg(count_if("toxic"), count("*"))
    confidence = np.tile(_PRIOR_CONFIDENCE, (len(lexicon.terms), 1))
    for term, edits, toxic_count, total_count in hit_counts.collect():
        excess_toxic = (toxic_count - base_rate * total_count) / (1 - base_rate)
        confidence[term, edits] = (excess_toxic + confidence[term, edits]) / (
            total_count + 1
        )
    # Hits at larger edit distances are rare, so cap their confidence at that of closer matches.
    return _hit_weight(np.minimum.accumulate(confidence, axis=1))


def _fit_calibration(examples: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Fit a logistic regression on the three features, regularized toward the prior coefficients."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            features, _ = model.features(batch["text"].to_pylist())
            yield pa.record_batch(
                {"features": features.tolist(), "toxic": batch["toxic"]}
            )

    rows = sorted(
        examples.mapInArrow(
            extract_features, "features array<double>, toxic boolean"
        ).collect()
    )
    features, labels = (np.array(column, float) for column in zip(*rows))
    coefficients = np.zeros_like(_PRIOR_COEFFICIENTS)
    for _ in range(100):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (scores - labels) + coefficients - _PRIOR_COEFFICIENTS
        hessian = (features.T * scores * (1 - scores)) @ features + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return coefficients
