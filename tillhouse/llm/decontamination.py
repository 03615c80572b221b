"""Benchmark decontamination by approximate string matching with a pigeonhole filter.

A passage within k edits of a test item must contain at least one of the item's k + 1 segments
unchanged. Texts are therefore scanned for exact segment matches, and only the window around each
match is verified against the item, using Myers' bit-parallel edit distance (JACM 1999). The filter
has no false negatives within the edit budget.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    concat,
    size,
    sort_array,
)

from tillhouse.llm.batches import SPACE, NormalizedTexts, split_record_batches
from tillhouse.llm.rows import nest_row, sanitized_text
from tillhouse.storage.scratch import materialize

_LEAK_FIELDS = ("item_id", "edits", "start", "end")
_LEAKS_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _LEAK_FIELDS]))
_LEAKS_DDL = f"array<struct<{', '.join(f'{name}: long' for name in _LEAK_FIELDS)}>>"

_Item = tuple[int | None, str]


@dataclass(frozen=True)
class LeakRule:
    """Criteria for a leak: a passage within `error_rate` edits per word of a benchmark item.

    An edit inserts, deletes or substitutes a word. Words are runs of letters and digits, so case,
    spacing and punctuation are ignored. Items shorter than `min_words` words are skipped because
    they would match by chance. Each task indexes up to `index_chars` characters of items, plus one
    item; larger benchmarks are searched in multiple passes, with the same result.
    """

    error_rate: float = 0.2
    min_words: int = 5
    index_chars: int = 16_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_words < 1:
            raise ValueError(
                "error_rate must be from 0 to below 1, and min_words at least 1"
            )

    def budget(self, words: int) -> int:
        """Return the maximum edit distance allowed for an item with the given word count."""
        return min(int(words * self.error_rate + 1e-9), words - 1)


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Search each row's full text for all `items` (`item_id`, `text`), without a shuffle.

    Returns `doc_id`, `contaminated` and the sorted array `leaks`. Each entry holds the matched
    `item_id`, the edit distance (`edits`) of its closest passage (the earliest on ties), and that
    passage's zero-based code point offsets, `start` (inclusive) and `end` (exclusive).

    Null and empty texts are never contaminated, and null items match nothing. Duplicate items are
    reported once. Duplicate rows each produce an output row. If `items` is empty, no row is
    contaminated. Empty `docs` produce an empty result.
    """
    leaks_df = _add_leaks_column(docs.select("doc_id", "text"), items, rule)
    leaks = sort_array(array_distinct("leaks")).alias("leaks")
    return leaks_df.select(
        "row.doc_id", (size("leaks") > 0).alias("contaminated"), leaks
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows in which `find_leaks` finds no leaks, unchanged."""
    return (
        _add_leaks_column(docs, items, rule).filter(size("leaks") == 0).select("row.*")
    )


def closest_end(pattern: Sequence[str], text: Iterable[str]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` in `text`.

    One column of the distance matrix is stored as two bit vectors, `vp` and `vn`, which mark the
    positive and negative vertical deltas between adjacent rows. `hp` and `hn` are the horizontal
    equivalents, and `d0` marks zero diagonal deltas.
    """
    word_masks: dict[str, int] = {}
    for pos, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _add_leaks_column(docs: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    result_df = nest_row(docs, leaks=array().cast(_LEAKS_DDL))
    for batch_idx, batch in enumerate(_batch_items(items, rule.index_chars)):
        if batch_idx:
            result_df = materialize(result_df)
        matches_df = result_df.select("row", "leaks", "row.text").withColumn(
            "new", _build_leak_search_column(batch, rule)
        )
        result_df = matches_df.select("row", concat("leaks", "new").alias("leaks"))
    return result_df


def _batch_items(items: DataFrame, target_chars: int) -> Iterator[list[_Item]]:
    batch, batch_chars = [], 0
    texts_df = items.select(col("item_id").cast("long"), sanitized_text())
    for item_id, text in texts_df.toLocalIterator():
        batch.append((item_id, text))
        batch_chars += len(text) + 1
        if batch_chars >= target_chars:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _build_leak_search_column(items: list[_Item], rule: LeakRule) -> Column:
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _PieceIndex(items, rule)
        for texts in batches:
            chunks = split_record_batches([pa.record_batch({"text": texts})])
            results = [
                leaks
                for chunk in chunks
                for leaks in index.search(chunk["text"].to_pylist())
            ]
            yield pa.array(results, _LEAKS_ARROW_TYPE)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return arrow_udf(search, _LEAKS_DDL).asNondeterministic()(sanitized_text())


class _PieceIndex:
    """Aho-Corasick index over the segments of a batch of benchmark items."""

    def __init__(self, items: list[_Item], rule: LeakRule) -> None:
        self._rule = rule
        self._ids = [item_id for item_id, _ in items]
        self._items = NormalizedTexts.of([text for _, text in items]).texts()
        postings_by_segment = defaultdict(list)
        for item_idx, words in enumerate(map(str.split, self._items)):
            if len(words) >= rule.min_words:
                budget = rule.budget(len(words))
                boundaries = (len(words) * i // (budget + 1) for i in range(budget + 2))
                for start, end in pairwise(boundaries):
                    # Maximum number of words a match can span before and after the segment start.
                    extent = (start + budget, len(words) - start + budget)
                    postings_by_segment[" ".join(["", *words[start:end], ""])].append(
                        (item_idx, *extent)
                    )
        self._pieces = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            self._pieces.add_word(segment, (len(segment), postings))
        self._pieces.make_automaton()

    def search(
        self, texts: list[str]
    ) -> Iterator[list[tuple[int | None, int, int, int]]]:
        """Yield a list of `(item_id, edits, start, end)` leaks for each text."""
        normalized = NormalizedTexts.of(texts)
        for row_idx, text in enumerate(normalized.texts()):
            code_points = normalized.points[
                normalized.bounds[row_idx] : normalized.bounds[row_idx + 1]
            ]
            yield [
                (
                    self._ids[item_idx],
                    edits,
                    *(normalized.offset_in_original(row_idx, x) for x in span),
                )
                for item_idx, edits, *span in self._passages(
                    text, np.flatnonzero(code_points == SPACE)
                )
            ]

    def _passages(
        self, text: str, space_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield each matched item's closest passage; `space_offsets[n]` precedes word n of `text`."""
        windows_by_item = defaultdict(set)
        for last_char, (length, postings) in (
            self._pieces.iter(text) if len(self._pieces) else ()
        ):
            word_idx = int(space_offsets.searchsorted(last_char + 1 - length))
            for item_idx, before, after in postings:
                windows_by_item[item_idx].add(
                    (
                        max(word_idx - before, 0),
                        min(word_idx + after, len(space_offsets) - 1),
                    )
                )

        def slice_words(start: int, end: int) -> list[str]:
            return text[space_offsets[start] : space_offsets[end]].split()

        for item_idx, windows in windows_by_item.items():
            pattern = self._items[item_idx].split()
            budget = self._rule.budget(len(pattern))
            matches = [
                (match[0], start, match[1])
                for start, end in _merge_overlapping_windows(windows)
                if (
                    match := _match_within_budget(
                        pattern, slice_words(start, end), budget
                    )
                )
            ]
            if matches:
                edits, start, length = min(matches)
                end = start + length
                _, length = closest_end(
                    pattern[::-1], reversed(slice_words(start, end))
                )
                yield item_idx, edits, space_offsets[end - length] + 1, space_offsets[
                    end
                ]


def _match_within_budget(
    pattern: list[str], window: list[str], budget: int
) -> tuple[int, int] | None:
    """Return the `closest_end` result for a window, or None if its distance exceeds `budget`.

    A common phrase can be a segment of thousands of items. Each pattern word missing from the
    window costs one edit, so counting them prunes most candidates before computing the distance.
    """
    if sum(map(set(window).__contains__, pattern)) < len(pattern) - budget:
        return None
    match = closest_end(pattern, window)
    return match if match[0] <= budget else None


def _merge_overlapping_windows(
    windows: set[tuple[int, int]],
) -> Iterable[tuple[int, int]]:
    """Merge overlapping windows so that no word is compared twice."""

    def merge(acc: tuple[int, int], window: tuple[int, int]) -> tuple[int, int]:
        return (acc[0], max(acc[1], window[1])) if window[0] <= acc[1] else window

    return dict(accumulate(sorted(windows), merge)).items()
