"""Helpers to split Arrow batches into size-bounded chunks and normalise their text as arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Kana and Han, which are written without spaces between words.
_UNSPACED_SCRIPTS = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))
# Fixed per-row overhead, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 256


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose `sizes`, excluding the last item, sum to under `limit`."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def split_record_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `max_bytes` of `text` each, excluding their last row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        yield from (batch[chunk] for chunk in chunk_by_size(row_sizes, max_bytes))


@dataclass(frozen=True)
class NormalizedTexts:
    """Texts in one code point array, normalised to lower-case words: `Hi, you!` becomes ` hi you `."""

    points: np.ndarray
    bounds: (
        np.ndarray
    )  # start offset of each text in `points`, then the end offset of the last
    origin: np.ndarray  # offset of each code point before normalisation

    @classmethod
    def of(cls, texts: Sequence[str], categories: str = "LMN") -> NormalizedTexts:
        """Normalise `texts` into words, which are runs of the major Unicode `categories`.

        Each kana or Han character is a separate word.
        """
        padded = "".join(f" {text} " for text in texts)
        raw_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.intp)
        starts = np.cumsum([0, *(len(text) + 2 for text in texts)])

        point_counts = np.bincount(raw_points)
        translation_table = np.full(len(point_counts), SPACE, "<u4")
        for point in np.flatnonzero(point_counts).tolist():
            if unicodedata.category(chr(point))[0] in categories:
                translation_table[point] = ord(chr(point).lower()[0])
        points = translation_table[raw_points]

        keep_mask = points != SPACE
        keep_mask[1:] |= points[:-1] != SPACE
        keep_mask[starts[:-1]] = True
        origin = np.flatnonzero(keep_mask)
        points = points[origin]
        if len(point_counts) > _UNSPACED_SCRIPTS[0][0]:
            word_breaks = _find_missing_space_positions(points)
            points = np.insert(points, word_breaks, SPACE)
            origin = np.insert(origin, word_breaks, origin[word_breaks])
        return cls(points, np.searchsorted(origin, starts), origin)

    def texts(self) -> list[str]:
        """Return each normalised text as a string."""
        joined = self.points.tobytes().decode("utf-32-le")
        return [joined[start:end] for start, end in pairwise(self.bounds.tolist())]

    def row_of_each_point(self) -> np.ndarray:
        """Return the index of the text that each code point belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def offset_in_original(self, row: int, offset: int) -> int:
        """Map an `offset` in a normalised text to its offset in the original text."""
        start = self.bounds[row]
        return int(self.origin[start + offset] - self.origin[start]) - 1


def _find_missing_space_positions(points: np.ndarray) -> np.ndarray:
    is_unspaced = np.any(
        [(low <= points) & (points <= high) for low, high in _UNSPACED_SCRIPTS], axis=0
    )
    in_word = points != SPACE
    return (
        np.flatnonzero(
            (is_unspaced[:-1] | is_unspaced[1:]) & in_word[:-1] & in_word[1:]
        )
        + 1
    )
