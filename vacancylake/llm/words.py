"""Vectorized word splitting and exact corpus word counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.tasks import (
    from_bytes,
    offsets,
    distribute_library,
    iter_text_slices,
    to_bytes,
)


@dataclass(frozen=True)
class WordDelimiters:
    """ASCII characters that separate words. Those in ``stops`` also end a text segment."""

    spaces: bytes
    stops: bytes = b""


@dataclass(frozen=True)
class WordBatch:
    """The flattened, dictionary-encoded words of a batch of texts, with ASCII letters lowercased.

    Attributes:
        spellings: The dictionary of distinct words.
        codes: The index of each word in ``spellings``.
        bounds: The word offset of each text, followed by the total word count.
        is_last: Whether each word is the last in its segment or text.
    """

    spellings: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray
    is_last: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, splitting: WordDelimiters) -> WordBatch:
        """Split full texts into words. Null texts produce no words."""
        content, text_offsets = to_bytes(texts)
        raw = content.tobytes().lower()
        delimiters = splitting.spaces + splitting.stops
        is_delim = _is_one_of(raw, delimiters)
        can_start = np.append(True, is_delim)
        can_end = np.append(is_delim, True)
        can_start[text_offsets] = can_end[text_offsets] = True
        starts = np.flatnonzero(can_start[:-1] & ~is_delim)
        ends = np.flatnonzero(can_end[1:] & ~is_delim)
        word_bytes = np.frombuffer(raw.translate(None, delimiters), np.uint8)
        words = from_bytes(word_bytes, offsets(ends + 1 - starts)).dictionary_encode()

        bounds = starts.searchsorted(text_offsets)
        is_first = np.zeros(len(starts) + 1, bool)
        is_first[bounds] = True
        if splitting.stops:
            is_first[
                starts.searchsorted(np.flatnonzero(_is_one_of(raw, splitting.stops)))
            ] = True
        return cls(
            words.dictionary.cast("string"),
            words.indices.to_numpy(),
            bounds,
            is_first[1:],
        )

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Repeat each per-text value once for every word in that text."""
        return np.repeat(values, np.diff(self.bounds))


def _is_one_of(raw: bytes, chars: bytes) -> np.ndarray:
    return np.frombuffer(
        raw.translate(bytes(code in chars for code in range(256))), bool
    )


def iter_word_batches(
    batches: Iterable[pa.RecordBatch], splitting: WordDelimiters
) -> Iterator[tuple[pa.RecordBatch, WordBatch]]:
    """Yield slices of each batch together with the words of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice], WordBatch.of(batch["text"][row_slice], splitting)


def word_counts(texts: DataFrame, splitting: WordDelimiters) -> DataFrame:
    """Aggregate ``(lang, text)`` rows into ``(lang, word, uses)`` counts. ``lang`` must not be null."""
    distribute_library(texts.sparkSession)
    counts = texts.mapInArrow(
        partial(_count_batch_words, splitting), "lang string, word string, uses bigint"
    )
    return counts.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))


def _count_batch_words(
    splitting: WordDelimiters, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, words in iter_word_batches(batches, splitting):
        langs = batch["lang"].dictionary_encode()
        keys = (
            words.per_word(langs.indices.to_numpy().astype(np.int64) << 32)
            | words.codes
        )
        keys, counts = np.unique(keys, return_counts=True)
        lang = langs.dictionary.take(keys >> 32)
        word = words.spellings.take(keys & 0xFFFFFFFF)
        yield pa.record_batch({"lang": lang, "word": word, "uses": counts})
