"""Vectorized 64-bit hashing of words and character n-grams over batches of texts."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache

import numpy as np

from vacancylake.llm.tasks import offsets, slice_by_size

# Maximum characters per chunk, to bound memory usage. Words are never split, so a single longer
# word can exceed the limit.
TEXT_CHUNK_CHARS = 1 << 16

# Sentinel prefix length: hash the entire word.
WHOLE_WORD = 0

_REST_OF_WORD = re.compile(r"\S*")

_HASH_BATCH_SIZE = 1 << 20

# The 64-bit golden ratio constant (an odd multiplier) and the two SplitMix64 finalizer multipliers.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def count_hashes(hash_arrays: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and their counts, streaming the input in batches."""
    hashes = np.zeros(0, np.uint64)
    counts = np.zeros(0, np.int64)
    for batch in _joined(hash_arrays):
        batch_hashes, batch_counts = np.unique(batch, return_counts=True)
        hashes, inverse = np.unique(
            np.append(hashes, batch_hashes), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, batch_counts)).astype(np.int64)
    return hashes, counts


def _joined(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= _HASH_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


@cache
def _build_char_table(name: str) -> np.ndarray:
    """Build a lookup table mapping each code point to a positive code, or to 0 for separators."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    predicates = {
        "letters": np.char.isalpha,
        "alphanumeric": np.char.isalnum,
        "visible": lambda characters: ~np.char.isspace(characters),
    }
    return (codes + 1) * predicates[name](codes.view("<U1"))


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    factors = (HASH_BASE, np.uint64(pow(int(HASH_BASE), -1, 1 << 64)))
    return tuple(np.cumprod(np.full(count, factor)) for factor in factors)


@dataclass
class TextChunk:
    """Concatenated lowercase text segments, with a separator before, between and after them.

    Attributes:
        codes: One code per character, 0 for word separators.
        rows: Index of the source text of each segment.
        bounds: Offset of the separator before each segment, followed by that of the final one.
    """

    codes: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end offsets of each word."""
        is_word_char = self.codes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        return boundaries[0::2], boundaries[1::2]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Number of words before each segment, followed by the total word count."""
        return np.searchsorted(self.words[0], self.bounds)

    @cached_property
    def _powers(self) -> tuple[np.ndarray, np.ndarray]:
        return _powers(max(len(self.codes), TEXT_CHUNK_CHARS + 2))

    @cached_property
    def _sums(self) -> np.ndarray:
        return np.cumsum(self.codes * self._powers[0][: len(self.codes)])

    def word_hashes(self, prefix_length: int = WHOLE_WORD) -> np.ndarray:
        """Hash the first ``prefix_length`` characters of each word (by default the whole word)."""
        starts, ends = self.words
        stops = (
            ends
            if prefix_length == WHOLE_WORD
            else np.minimum(ends, starts + prefix_length)
        )
        sums = self._sums[stops - 1] - self._sums[starts - 1]
        return mix64(
            sums * self._powers[1][starts] * HASH_BASE + np.uint64(prefix_length)
        )

    def ngram_hashes(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the character n-gram hashes (n > 1) and the number of n-grams per segment.

        Each word is padded with one separator on either side.
        """
        count = max(len(self.codes) - order + 1, 0)
        shifted = [self.codes[offset : offset + count] for offset in range(order)]
        hashes = shifted[0].astype(np.uint64)
        is_valid = (shifted[0] | shifted[1]) != 0
        for codes in shifted[1:]:
            hashes *= HASH_BASE
            hashes += codes
        for codes in shifted[1:-1]:
            is_valid &= codes != 0
        starts = np.flatnonzero(is_valid)
        counts = np.diff(np.searchsorted(starts, self.bounds))
        return hashes[starts] + np.uint64(order << 56), counts


def iter_text_chunks(
    texts: Sequence[str | None], char_class: str
) -> Iterator[TextChunk]:
    """Yield chunks that cover all texts in order, without truncation.

    Words are runs of characters in ``char_class``: 'letters', 'alphanumeric' or 'visible'.
    """
    indexed_segments = [
        (row, segment)
        for row, text in enumerate(texts)
        if text
        for segment in _cut(text)
    ]
    sizes = np.array([len(segment) + 1 for _, segment in indexed_segments], np.int64)
    for chunk_slice in slice_by_size(sizes, TEXT_CHUNK_CHARS):
        rows, segments = zip(*indexed_segments[chunk_slice])
        code_points = np.frombuffer(
            f" {' '.join(segments)} ".encode("utf-32-le"), "<u4"
        )
        yield TextChunk(
            _build_char_table(char_class).take(code_points),
            np.array(rows),
            offsets(sizes[chunk_slice]),
        )


def _cut(text: str) -> Iterator[str]:
    """Lowercase the text and split it at whitespace into chunk-sized segments."""
    text, start = text.lower(), 0
    while len(text) - start > TEXT_CHUNK_CHARS:
        limit = start + TEXT_CHUNK_CHARS
        stop = next(
            (pos for pos in range(limit, start, -1) if text[pos].isspace()), None
        )
        stop = stop or _REST_OF_WORD.match(text, limit).end()
        yield text[start:stop]
        start = stop
    yield text[start:]
