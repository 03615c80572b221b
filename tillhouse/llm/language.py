"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are stored
with one bit per language in each slot, so ANDing the probed slots gives a bitmask of all languages
that contain an n-gram. Counting each language's bit across a text's masks and correcting for false
positives gives that language's coverage: the fraction of the text's n-grams that it contains.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list

from tillhouse.llm.batches import NormalizedTexts, split_record_batches
from tillhouse.llm.rows import nest_row, sanitized_text

UNDETERMINED = "und"

# Odd 64-bit multipliers: one for the polynomial n-gram hash, and one per Bloom filter probe.
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROBE_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class LanguageFilter:
    """Per-language n-gram Bloom filters. Row r of `slots` holds languages 8r to 8r + 7."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(
        cls,
        ngram_hashes: Mapping[str, np.ndarray],
        orders: Sequence[int],
        slots_per_gram: int,
    ) -> LanguageFilter:
        """Build a filter from each language's n-gram hashes."""
        languages = tuple(sorted(ngram_hashes))
        num_slots = (
            1
            << (
                slots_per_gram * max(map(len, ngram_hashes.values()), default=1)
            ).bit_length()
        )
        slots = np.zeros((-(-len(languages) // 8), num_slots), np.uint8)
        fill_ratios = np.zeros(len(languages))
        for lang_idx, language in enumerate(languages):
            used_slots = np.unique(
                np.concatenate(_probe_slots(ngram_hashes[language], num_slots))
            )
            slots[lang_idx // 8, used_slots] |= 1 << lang_idx % 8
            fill_ratios[lang_idx] = len(used_slots) / num_slots
        return cls(
            languages, tuple(orders), slots, fill_ratios ** len(_PROBE_MULTIPLIERS)
        )

    def coverage(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that each language contains."""
        hits, totals = self._hits(texts)
        return self._share(hits.sum(axis=0), totals.sum(axis=0))

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's best language and its coverage, breaking ties alphabetically."""
        return self.judge(texts)[:2]

    def judge(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the `predict` outputs plus the coverage of each text's highest-order n-grams."""
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        hits, totals = self._hits(texts)
        coverage = top_order_coverage = self._share(
            hits.sum(axis=0), totals.sum(axis=0)
        )
        for order_hits, total in zip(hits, totals):
            top_order_coverage = np.where(
                total > 0, self._share(order_hits, total), top_order_coverage
            )
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        rows = np.arange(len(texts))
        best_lang = coverage.argmax(axis=1)
        scores = (
            has_letter * cov[rows, best_lang].clip(0, 1)
            for cov in (coverage, top_order_coverage)
        )
        return (
            np.where(has_letter, np.array(self.languages)[best_lang], UNDETERMINED),
            *scores,
        )

    def _hits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Count per-language hits and total n-grams, indexed by ascending order and then text."""
        hits, totals = [], []
        for hashes, rows in _hash_ngrams(texts, self.orders):
            probes = _probe_slots(hashes, self.slots.shape[1])
            mask_counts = np.zeros((len(self.slots), len(texts) * 256), np.int64)
            for histogram, slots in zip(mask_counts, self.slots):
                mask = np.bitwise_and.reduce([slots[indices] for indices in probes])
                histogram += np.bincount(rows * 256 + mask, minlength=len(histogram))
            counts_by_text = mask_counts.reshape(len(self.slots), len(texts), 256)
            hits.append(
                np.hstack(counts_by_text @ _BITS_OF_BYTE)[:, : len(self.languages)]
            )
            totals.append(counts_by_text[0].sum(axis=1, keepdims=True))
        return np.array(hits), np.array(totals)

    def _share(self, hits: np.ndarray, totals: np.ndarray) -> np.ndarray:
        hit_rate = hits / np.maximum(totals, 1)
        return (hit_rate - self.false_positive_rates) / (1 - self.false_positive_rates)


def train_language_filter(
    examples: DataFrame,
    *,
    orders: Sequence[int] = (2, 4),
    min_share: float = 5e-6,
    min_ratio: float = 0.2,
    slots_per_gram: int = 16,
    max_languages: int = 256,
) -> LanguageFilter:
    """Train a filter on the n-gram counts of every `text` labelled with a `lang`.

    An n-gram is added to a language if its relative frequency there is at least `min_share` and at
    least `min_ratio` times its relative frequency in any other language. The first threshold limits
    the data collected to the driver to 1 / `min_share` hashes per language; more than
    `max_languages` languages raise a ValueError. The second prevents quoted foreign passages from
    saturating every filter as the corpus grows.

    Rows whose `lang` is null or `und` and texts without letters are ignored. Duplicate rows are
    each counted. With no usable examples, the filter has no languages.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_record_batches(batches):
            for language in pc.unique(chunk["lang"]):
                texts = (
                    chunk["text"].filter(pc.equal(chunk["lang"], language)).to_pylist()
                )
                all_hashes = np.concatenate(
                    [hashes for hashes, _ in _hash_ngrams(texts, orders)]
                )
                hashes, counts = np.unique(
                    all_hashes.view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(hashes)),
                        "gram": hashes,
                        "n": counts,
                    }
                )

    counts_df = (
        examples.filter(col("lang") != UNDETERMINED)
        .select("lang", sanitized_text())
        .mapInArrow(count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
    frequency = col("n") / col("total")
    ngram_table = (
        counts_df.join(totals_df, "lang")
        .filter(frequency >= min_share)
        .withColumn(
            "ratio", frequency / F.max(frequency).over(Window.partitionBy("gram"))
        )
        .filter(col("ratio") >= min_ratio)
        .groupBy("lang")
        .agg(collect_list("gram").alias("grams"))
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(ngram_table) > max_languages:
        raise ValueError(f"The examples have more than {max_languages} languages")
    ngram_hashes = {
        language.as_py(): hashes.values.to_numpy().view(np.uint64)
        for language, hashes in zip(ngram_table["lang"], ngram_table["grams"])
    }
    return LanguageFilter.of(ngram_hashes, orders, slots_per_gram)


def identify_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Predict each row's language from its full text, without a shuffle.

    Returns `doc_id`, `lang_pred` and `score`, the fraction (0 to 1) of the text's n-grams that the
    predicted language contains. Null texts and texts without letters get `und` and 0, as do all
    texts if the model has no languages. Duplicate rows each produce an output row. Empty input
    produces an empty result.
    """
    predictions_df = docs.select("doc_id", _predict_language(model).alias("found"))
    return predictions_df.select("doc_id", "found.lang_pred", "found.score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageFilter,
    *,
    languages: Sequence[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Return the rows, unchanged, scoring at least `min_score` in one of `languages` (default: any).

    Only a text's highest-order n-grams count towards `min_score`. Languages with the same script
    share most short n-grams, which would let through texts in languages the model was not trained on.

    Null texts and texts without letters are always dropped. If the model has no languages, all
    other rows are retained unless `languages` is specified.
    """
    if not model.languages and languages is None:
        return docs.filter(col("text").rlike(r"\p{L}"))
    allowed_langs = [
        lang for lang in model.languages if languages is None or lang in languages
    ]
    is_accepted = col("found.lang_pred").isin(allowed_langs) & (
        col("found.of_longest") >= min_score
    )
    return (
        nest_row(docs, found=_predict_language(model))
        .filter(is_accepted)
        .select("row.*")
    )


def _predict_language(model: LanguageFilter) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        chunks = split_record_batches([pa.record_batch({"text": texts})])
        columns = zip(*(model.judge(chunk["text"].to_pylist()) for chunk in chunks))
        field_names = ["lang_pred", "score", "of_longest"]
        return pa.StructArray.from_arrays(map(np.concatenate, columns), field_names)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it per filtered field.
    predict_udf = arrow_udf(
        predict, "lang_pred string, score double, of_longest double"
    )
    return predict_udf.asNondeterministic()(sanitized_text())


def _hash_ngrams(
    texts: Sequence[str], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the hashes of all n-grams of letters and spaces, with row indices."""
    normalized = NormalizedTexts.of(texts, categories="LM")
    code_points = normalized.points
    rows = normalized.row_of_each_point()
    hashes = code_points * _NGRAM_HASH_MULTIPLIER
    for order in range(1, max(orders) + 1):
        if order > 1:
            hashes = (hashes[:-1] + code_points[order - 1 :]) * _NGRAM_HASH_MULTIPLIER
        if order in orders:
            in_same_row = rows[: len(hashes)] == rows[order - 1 :]
            yield hashes[in_same_row], rows[order - 1 :][in_same_row]


def _probe_slots(hashes: np.ndarray, num_slots: int) -> list[np.ndarray]:
    """Return the slot indices for each hash function. `num_slots` must be a power of two."""
    mixed = hashes ^ (hashes >> np.uint64(29))
    shift = np.uint64(65 - num_slots.bit_length())
    return [
        ((mixed * multiplier) >> shift).view(np.int64)
        for multiplier in _PROBE_MULTIPLIERS
    ]
