"""Bloom filters that drop non-matching rows before a join shuffles them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words. With 20 million keys, the false positive rate is
# about 2%.
BLOOM_FILTER_WORDS = 1 << 22

_BITS_PER_KEY = 3


def bloom_filter_rows(
    df: DataFrame,
    keys: DataFrame,
    columns: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return all rows of ``df`` that match ``keys`` on ``columns``, plus a few false positives.

    The columns must have the same types on both sides. The keys are aggregated into a Bloom filter,
    a table of at most ``num_words`` rows regardless of the key count, which is broadcast. ``df`` is
    therefore never shuffled, and hot keys cause no skew. Each key sets three bits in one word, and
    empty words are omitted, so a small key set produces a small table.
    """
    probed, might_contain = _probe_bloom_filter(df, keys, columns, num_words, "inner")
    return probed.where(might_contain).select(*df.columns)


def split_by_bloom_filter(
    df: DataFrame,
    keys: DataFrame,
    columns: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that definitely do not."""
    probed, might_contain = _probe_bloom_filter(df, keys, columns, num_words, "left")
    unmatched = probed.where(f"({might_contain}) IS NOT TRUE").select(*df.columns)
    return bloom_filter_rows(df, keys, columns, num_words), unmatched


def _probe_bloom_filter(
    df: DataFrame, keys: DataFrame, columns: Sequence[str], num_words: int, how: str
) -> tuple[DataFrame, str]:
    """Return ``df`` joined to its Bloom filter words, and the SQL predicate for membership."""
    key_hash = f"xxhash64({', '.join(columns)})"
    word_index = (
        f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {num_words}) AS sieve_word"
    )
    bit_offsets = (
        f"int(shiftright({key_hash}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    bitmask = " | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets)
    bloom_filter = keys.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or({bitmask}) AS sieve_bits")
    )
    probed = df.selectExpr("*", word_index).join(
        F.broadcast(bloom_filter), "sieve_word", how
    )
    return probed, f"({bitmask}) & ~sieve_bits = 0"
