"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are interleaved, with one bit
per language in every slot, so ANDing an n-gram's slots gives a bitmask of all languages that
contain it. A text's hits are counted per language and corrected for each filter's false positive
rate. The prediction is the language that matches the largest fraction of the text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.llm.hashing import count_hashes, mix64, iter_text_chunks
from vacancylake.llm.tasks import (
    distribute_library,
    iter_text_slices,
    sanitized_text,
    with_text_columns,
)
from vacancylake.runtime import join_skewed_aggregate, stage

UNDETERMINED = "und"

NGRAM_ORDERS = (2, 5)
NUM_HASHES = 3

# Minimum slots per n-gram of the language with the most distinct n-grams, subject to the bounds.
# At MAX_SLOTS every n-gram is still inserted, but there are more false positives to correct for.
SLOTS_PER_NGRAM = 8
MIN_SLOTS, MAX_SLOTS = 1 << 21, 1 << 26

# An n-gram, however rare, is typical of a language if its frequency there is at least this
# fraction of its highest frequency in any language.
MIN_RELATIVE_FREQUENCY = 0.25

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``n % 8`` of ``masks[n // 8]`` belongs to ``languages[n]``."""

    languages: list[str]
    masks: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        set_bit_counts = [
            np.bincount(masks, minlength=256) @ _BITS_OF_BYTE for masks in self.masks
        ]
        return (
            np.ravel(set_bit_counts)[: len(self.languages)] / self.masks.shape[1]
        ) ** NUM_HASHES

    def identify(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's index into ``languages`` (-1 if undetermined) and its score."""
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        hits, totals = self._count_hits(texts)
        fp_rates = self.false_positive_rates
        scores = (hits / np.maximum(totals, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        scores = scores.clip(0, 1)
        return np.where(totals > 0, scores.argmax(axis=1), -1), scores.max(axis=1)

    def _count_hits(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros(len(texts))
        for chunk in iter_text_chunks(texts, "letters"):
            num_segments = len(chunk.rows)
            for order in NGRAM_ORDERS:
                hashes, counts = chunk.ngram_hashes(order)
                slots = _compute_bloom_slots(hashes, self.masks.shape[1])
                bin_offsets = np.repeat(np.arange(num_segments) * 256, counts)
                np.add.at(totals, chunk.rows, counts)
                for byte_index, masks in enumerate(self.masks):
                    hit_masks = np.bitwise_and.reduce(
                        [masks.take(slot) for slot in slots]
                    )
                    mask_counts = np.bincount(
                        bin_offsets + hit_masks, minlength=num_segments * 256
                    ).reshape(num_segments, 256)
                    np.add.at(
                        hits[:, byte_index],
                        chunk.rows,
                        mask_counts @ _BITS_OF_BYTE.astype(float),
                    )
        return (
            hits.reshape(len(texts), 8 * len(self.masks))[:, : len(self.languages)],
            totals,
        )


def fit_language_filters(
    docs: DataFrame, num_slots: int | None = None
) -> LanguageFilters:
    """Fit one Bloom filter per language on the ``text`` of every row with a non-null ``lang``.

    ``num_slots`` must be a power of two, and by default scales with the number of distinct n-grams.
    Only the filters are collected to the driver: one byte per slot for every eight languages.
    """
    distribute_library(docs.sparkSession)
    labelled_docs = docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    partial_counts = labelled_docs.mapInArrow(
        _count_ngrams, "lang string, ngram bigint, uses bigint"
    )
    ngram_counts = stage(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("uses").alias("uses")),
        "ngrams",
    )
    language_stats = ngram_counts.groupBy("lang").agg(
        F.sum("uses").alias("total"), F.count("*").alias("ngrams")
    )
    ranked_stats = language_stats.orderBy(F.desc("total"), "lang").collect()
    languages = [row.lang for row in ranked_stats]
    max_ngrams = max((row.ngrams for row in ranked_stats), default=0)
    num_slots = num_slots or min(
        max(1 << (SLOTS_PER_NGRAM * max_ngrams).bit_length(), MIN_SLOTS), MAX_SLOTS
    )

    frequency = F.col("uses") / F.col("total")
    typical_ngrams = (
        join_skewed_aggregate(ngram_counts, language_stats, "lang")
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("ngram")))
        .where(frequency >= MIN_RELATIVE_FREQUENCY * F.col("highest"))
    )

    def set_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_index = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            for slot in _compute_bloom_slots(
                batch["ngram"].to_numpy().view(np.uint64), num_slots
            ):
                # Pack eight one-byte slots into each little-endian bigint.
                cell, bit = np.divmod(
                    8 * (lang_index // 8 * num_slots + slot) + lang_index % 8, 64
                )
                yield pa.record_batch({"cell": cell, "bit": 1 << bit})

    bits = typical_ngrams.select("lang", "ngram").mapInArrow(
        set_bits, "cell bigint, bit bigint"
    )
    packed_masks = bits.groupBy("cell").agg(F.bit_or("bit").alias("mask")).toArrow()
    masks = np.zeros((-(-len(languages) // 8), num_slots), np.uint8)
    masks.view("<i8").flat[packed_masks["cell"].to_numpy()] = packed_masks[
        "mask"
    ].to_numpy()
    return LanguageFilters(languages, masks)


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams in that language.

    Texts that are null or have no letters get 'und' and 0, as do all texts if ``filters`` has no
    languages. Ties go to the language with the most training text. All rows and columns are
    preserved, except that existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def predict_language(texts: pa.Array) -> dict[str, pa.Array]:
        lang_indices, scores = broadcast_filters.value.identify(texts.to_pylist())
        lang_codes = np.array(
            [*broadcast_filters.value.languages, UNDETERMINED], object
        )
        return {
            "lang_pred": pa.array(lang_codes[lang_indices], pa.string()),
            "score": pa.array(scores),
        }

    return with_text_columns(
        docs, predict_language, {"lang_pred": "string", "score": "double"}
    )


def _compute_bloom_slots(hashes: np.ndarray, num_slots: int) -> list[np.ndarray]:
    """Compute the Bloom filter slots of each n-gram using double hashing."""
    mixed = mix64(hashes).view(np.int64)
    stride = (mixed >> 32) | 1
    return [(mixed + probe * stride) & (num_slots - 1) for probe in range(NUM_HASHES)]


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = count_hashes(
                chunk.ngram_hashes(order)[0]
                for row_slice in iter_text_slices(texts)
                for chunk in iter_text_chunks(texts[row_slice].to_pylist(), "letters")
                for order in NGRAM_ORDERS
            )
            lang_codes = pa.repeat(language, len(ngrams))
            yield pa.record_batch(
                {"lang": lang_codes, "ngram": ngrams.view(np.int64), "uses": counts}
            )
