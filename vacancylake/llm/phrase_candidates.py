"""Generate candidate frequent phrases without shuffling the corpus's n-grams as strings.

Uses Apriori with direct hashing (Park, Chen and Yu 1995). A phrase can only be frequent if each of
its words is frequent, and so is its sequence of 32-bit word hashes. Hash collisions can only
increase a count, so there are no false negatives. Sequences are counted in packed blocks that are
hash-partitioned evenly across buckets, regardless of skew in word or bigram frequencies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.hashing import HASH_BASE, mix64
from vacancylake.llm.tasks import from_bytes, to_bytes
from vacancylake.llm.words import WordDelimiters, iter_word_batches
from vacancylake.runtime import stage

# Approximate upper limit on the number of sequences counted per bucket.
SEQUENCES_PER_BUCKET = 1 << 20

_BUCKETS_PER_TASK = 4


def find_candidate_phrases(
    texts: DataFrame,
    splitting: WordDelimiters,
    word_counts_df: DataFrame,
    max_words: int,
    min_count: int,
) -> DataFrame:
    """Return a superset of the 2- to ``max_words``-word phrases seen at least ``min_count`` times.

    ``texts`` is ``(lang, text)`` and ``word_counts_df`` holds its staged word counts. The result has
    ``lang``, ``phrase``, ``word_uses`` (per-word counts) and ``bound`` (an upper bound on its count).
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_words = word_counts_df.agg(F.sum("uses")).first()[0] or 0
    num_buckets = max(
        total_words // SEQUENCES_PER_BUCKET, _BUCKETS_PER_TASK * num_partitions
    )
    lengths = range(2, max_words + 1)

    def filter_bucket(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _filter_frequent_sequences(key[0].as_py(), min_count, batches)

    block_schema = "length int, lane bigint, marks binary, uses binary"
    blocks_df = texts.mapInArrow(
        partial(_pack_sequence_counts, splitting, lengths, num_buckets), block_schema
    )
    grouped = blocks_df.groupBy("length", "lane")
    sequences_df = stage(
        grouped.applyInArrow(filter_bucket, "marks array<long>, uses long"), "marks"
    )

    word_hash = F.crc32("word").bitwiseXOR(F.crc32("lang")).alias("mark")
    frequent_words_df = stage(
        word_counts_df.where(F.col("uses") >= min_count).select("*", word_hash),
        "frequent-words",
    )
    return reduce(
        DataFrame.union,
        (
            _resolve_phrases(sequences_df, frequent_words_df, length)
            for length in lengths
        ),
    )


def _resolve_phrases(
    sequences_df: DataFrame, frequent_words_df: DataFrame, length: int
) -> DataFrame:
    """Resolve hash sequences of one length to all matching phrases of same-language frequent words."""
    joined_df = sequences_df.where(F.size("marks") == length)
    positions = range(length)
    for pos in positions:
        lookup_df = frequent_words_df.select(
            "lang", "mark", F.struct("word", "uses").alias(f"word_{pos}")
        )
        keyed_df = joined_df.withColumn("mark", F.col("marks")[pos])
        joined_df = keyed_df.join(
            lookup_df.hint("merge"), ["mark", "lang"] if pos else "mark"
        )
    words = F.array(*(f"word_{pos}" for pos in positions))
    return joined_df.select(
        "lang",
        F.array_join(words["word"], " ").alias("phrase"),
        words["uses"].alias("word_uses"),
        F.least("uses", F.array_min(words["uses"])).alias("bound"),
    )


def _pack_sequence_counts(
    splitting: WordDelimiters,
    lengths: range,
    lanes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate sequence counts per batch of texts into one block per length and bucket."""
    for rows, words in iter_word_batches(batches, splitting):
        word_hashes = _hash_words(words.spellings)[words.codes] ^ words.per_word(
            _hash_words(rows["lang"])
        )
        starts = np.arange(len(word_hashes))
        for length in lengths:
            starts = starts[~words.is_last[starts + length - 2]]
            sequences = np.stack(
                [word_hashes[starts + offset] for offset in range(length)], axis=1
            )
            digests, distinct, counts = _merge_sequence_counts(
                sequences, np.ones(len(sequences), np.uint32)
            )
            bucket_ids = (digests // np.uint64((1 << 64) // lanes + 1)).astype(np.int64)
            boundaries = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=-1))
            if len(boundaries):
                columns = {"length": np.full(len(boundaries) - 1, length, np.int32)}
                columns["lane"] = bucket_ids[boundaries[:-1]]
                columns["marks"] = from_bytes(distinct.ravel(), boundaries * length)
                columns["uses"] = from_bytes(counts, boundaries)
                yield pa.record_batch(columns)


def _hash_words(words: pa.StringArray) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, encoded), np.uint32, len(encoded))


def _merge_sequence_counts(
    sequences: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by digest, merge adjacent duplicates and return digests, sequences and summed counts."""
    digests = np.zeros(len(sequences), np.uint64)
    for word_hashes in sequences.T:
        digests = digests * HASH_BASE + word_hashes
    digests = mix64(digests)
    order = digests.argsort()
    sequences = sequences.take(order, axis=0)
    is_group_start = np.zeros(len(order), bool)
    is_group_start[:1] = True
    for word_hashes in sequences.T:
        is_group_start[1:] |= word_hashes[1:] != word_hashes[:-1]
    group_starts = np.flatnonzero(is_group_start)
    totals = np.add.reduceat(counts[order], group_starts, dtype=counts.dtype)
    return digests[order[group_starts]], sequences.take(group_starts, axis=0), totals


def _filter_frequent_sequences(
    length: int, min_count: int, batches: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    """Return a bucket's frequent sequences. Those with colliding digests get their combined count."""
    sequences = np.zeros((0, length), np.uint32)
    counts = np.zeros(0, np.int64)
    merged_size = 0
    for batch in batches:
        batch_hashes, batch_counts = (
            to_bytes(batch[name])[0].view(np.uint32) for name in ("marks", "uses")
        )
        sequences = np.vstack([sequences, batch_hashes.reshape(-1, length)])
        counts = np.append(counts, batch_counts)
        if len(counts) > merged_size + SEQUENCES_PER_BUCKET:
            _, sequences, counts = _merge_sequence_counts(sequences, counts)
            merged_size = len(counts)
    digests, sequences, counts = _merge_sequence_counts(sequences, counts)
    is_group_start = np.append(True, digests[1:] != digests[:-1])
    totals = np.add.reduceat(counts, np.flatnonzero(is_group_start))[
        is_group_start.cumsum() - 1
    ]
    frequent_indices = np.flatnonzero(totals >= min_count)
    distinct, first_indices = np.unique(
        sequences[frequent_indices].astype(np.int64), axis=0, return_index=True
    )
    hash_lists = pa.FixedSizeListArray.from_arrays(distinct.ravel(), length).cast(
        pa.list_(pa.int64())
    )
    return pa.record_batch(
        {"marks": hash_lists, "uses": totals[frequent_indices[first_indices]]}
    )
