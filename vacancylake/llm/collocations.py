"""Per-language collocation mining.

Candidates come from ``phrase_candidates`` with an upper bound on their count, and therefore on
their score. Exact counts are computed with size-limited broadcast tries, each in one pass over the
texts and without a shuffle. To find the top phrases per language, the most promising candidates are
counted first, followed by those whose upper bounds still reach the lowest-ranked result. A larger
corpus therefore needs no extra passes, and no phrase is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.language import UNDETERMINED
from vacancylake.llm.phrase_candidates import find_candidate_phrases
from vacancylake.llm.tasks import distribute_library, sanitized_text
from vacancylake.llm.tries import PhraseTrie
from vacancylake.llm.words import WordDelimiters, word_counts, iter_word_batches
from vacancylake.operators.ranking import top_n_per_key
from vacancylake.runtime import join_skewed_aggregate, stage

SPLIT_RULES = WordDelimiters(spaces=b" \t", stops=b".,;:!?\n\v\f\r")

# The maximum score, reached when a phrase's parts never occur outside it.
SCORE_SCALE = 1_000_000

# Approximate limits on the number of phrases per trie and their total size in bytes.
MAX_TRIE_PHRASES = 1 << 17
MAX_TRIE_BYTES = 16 << 20

# Number of candidates counted in the first pass for each requested phrase.
_CANDIDATES_PER_RESULT = 4
# Candidates taken from each hash bucket. Bucketing keeps one task from ranking a whole language.
_CANDIDATES_PER_SHARE = 64

_PHRASE_KEY = ["lang", "phrase"]


@dataclass(frozen=True)
class PhraseRules:
    """Criteria for selecting phrases.

    Attributes:
        max_words: Maximum number of words in a phrase. The minimum is two.
        min_count: Minimum number of occurrences of a candidate.
        absorbing_percent: A candidate is dropped if a longer candidate contains it and has at least
            this percentage of its occurrences, even if the longer one is also dropped.
        top: Number of phrases to return per language.
    """

    max_words: int = 3
    min_count: int = 10
    absorbing_percent: int = 50
    top: int = 2000


def mine_collocations(
    docs: DataFrame,
    rules: PhraseRules = PhraseRules(),
    trie_phrases: int = MAX_TRIE_PHRASES,
) -> DataFrame:
    """Return ``(lang, rank, phrase, a, l, r, n, score)`` for the top phrases of each language.

    Texts are split into segments at stop punctuation and line breaks, and A to Z are lowercased.
    ``a`` is the phrase's count within segments, including overlaps, and ``n`` is the language's
    total word count. Splitting a phrase between two words gives parts that occur ``l`` and ``r``
    times and a score of ``a * a / (l * r)`` in integer millionths. The lowest-scoring split is
    used, with ties going to the first. Phrases are ranked by score, then ``a``, then byte order.

    Null text is treated as empty and a null ``lang`` as 'und'. Rows are not deduplicated and texts
    are not truncated. Other columns are ignored, and empty input produces empty output.
    """
    if rules.max_words < 2 or rules.min_count < 1 or rules.top < 1:
        raise ValueError("Ask for at least one phrase, of two words, that occurs.")
    texts = _select_texts(docs)
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    words = stage(word_counts(texts, SPLIT_RULES), "words")
    raw_candidates = find_candidate_phrases(
        texts, SPLIT_RULES, words, rules.max_words, rules.min_count
    )
    candidates = stage(
        raw_candidates.select(
            *_PHRASE_KEY, _score_upper_bound().alias("ceiling"), "bound"
        ),
        "candidates",
    )
    score_phrases = partial(_score_candidates, texts, candidates, rules, trie_phrases)

    top_n = rules.top
    shortlist = stage(
        _select_top_candidates(candidates, _CANDIDATES_PER_RESULT * top_n), "likely"
    )
    top_phrases = stage(
        top_n_per_key(score_phrases(shortlist), ["lang"], order_by, top_n, "rank"),
        "best",
    )

    cutoffs = top_phrases.where(F.col("rank") == top_n).select(
        "lang", F.array("score", "a").alias("bar")
    )
    may_qualify = F.isnull("bar") | (F.array("ceiling", "bound") >= F.col("bar"))
    remaining = (
        candidates.join(cutoffs, "lang", "left")
        .where(may_qualify)
        .join(shortlist, _PHRASE_KEY, "left_anti")
    )
    remaining = stage(remaining.select(*_PHRASE_KEY), "rivals")
    if not remaining.isEmpty():
        top_phrases = top_n_per_key(
            score_phrases(remaining).union(top_phrases.drop("rank")),
            ["lang"],
            order_by,
            top_n,
            "rank",
        )

    totals = words.groupBy("lang").agg(F.sum("uses").alias("n"))
    ranked = join_skewed_aggregate(top_phrases, totals, "lang").withColumn(
        "rank", F.col("rank").cast("long")
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def count_phrases(
    docs: DataFrame, phrases: DataFrame, trie_phrases: int = MAX_TRIE_PHRASES
) -> DataFrame:
    """Return ``(lang, phrase, uses)`` for each given ``(lang, phrase)`` found in the documents.

    A phrase is one or more lowercased words joined by single spaces. Documents are tokenized as in
    ``mine_collocations``.
    """
    sc = docs.sparkSession.sparkContext
    distribute_library(docs.sparkSession)
    distinct_phrases = phrases.select(*_PHRASE_KEY).dropna().distinct()
    indexed_phrases = stage(
        distinct_phrases.withColumn("number", F.monotonically_increasing_id()),
        "phrases",
    )
    trie_fraction = F.greatest(
        F.octet_length(F.concat(*_PHRASE_KEY)) / MAX_TRIE_BYTES, F.lit(1 / trie_phrases)
    )
    num_tries = math.ceil(indexed_phrases.agg(F.sum(trie_fraction)).first()[0] or 1)

    def count_shard(shard: int) -> DataFrame:
        shard_phrases = indexed_phrases.where(
            F.pmod(F.xxhash64(*_PHRASE_KEY), F.lit(num_tries)) == shard
        ).toArrow()
        trie = PhraseTrie.build(
            *(shard_phrases[name].combine_chunks() for name in _PHRASE_KEY)
        )
        broadcast_trie = sc.broadcast((trie, shard_phrases["number"].to_numpy()))
        partial_counts = _select_texts(docs).mapInArrow(
            partial(_count_phrase_batches, broadcast_trie), "number bigint, uses bigint"
        )
        shard_counts = stage(
            partial_counts.groupBy("number").agg(F.sum("uses").alias("uses")),
            "phrase-counts",
        )
        broadcast_trie.destroy()
        return shard_counts

    counts = reduce(DataFrame.union, map(count_shard, range(num_tries)))
    return indexed_phrases.join(counts, "number").drop("number")


def _select_texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNDETERMINED)
    )
    return docs.select(lang.alias("lang"), sanitized_text().alias("text"))


def _select_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Select about ``count`` candidates per language with high score upper bounds.

    The selection does not affect the final result.
    """
    num_buckets = math.ceil(count / _CANDIDATES_PER_SHARE)
    bucketed = candidates.withColumn(
        "share", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
    )
    order_by = [F.desc("ceiling"), F.desc("bound"), "phrase"]
    return top_n_per_key(
        bucketed, ["lang", "share"], order_by, math.ceil(count / num_buckets)
    ).select(*_PHRASE_KEY)


def _count_phrase_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie, phrase_ids = shared.value
    counts = np.zeros(len(phrase_ids), np.int64)
    for rows, words in iter_word_batches(batches, SPLIT_RULES):
        counts += trie.count(rows["lang"], words)
    yield pa.record_batch({"number": phrase_ids, "uses": counts}).filter(counts > 0)


def _score_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    rules: PhraseRules,
    size: int,
    chosen: DataFrame,
) -> DataFrame:
    """Return ``(lang, phrase, a, l, r, score)`` for ``chosen`` candidates that pass ``rules``."""
    words = F.split("phrase", " ")
    spans = [
        F.when(
            F.size(words) >= max(start + length, length + 1),
            F.slice(words, start + 1, length),
        )
        for length in range(2, rules.max_words)
        for start in range(rules.max_words - length + 1)
    ]
    subphrase = F.explode(
        F.array(*(F.array_join(span, " ") for span in spans)).cast("array<string>")
    )
    longer_phrases = candidates.select(
        "lang", F.col("phrase").alias("longer"), subphrase.alias("phrase")
    )
    longer_phrases = stage(
        longer_phrases.join(chosen, _PHRASE_KEY, "left_semi"), "longer-phrases"
    )

    split_pos = F.col("cut")
    splits = chosen.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    ).withColumns(
        {
            "left": F.array_join(F.slice(words, 1, split_pos), " "),
            "right": F.array_join(F.slice(words, split_pos + 1, rules.max_words), " "),
        }
    )
    parts = splits.select(
        "lang", F.explode(F.array("phrase", "left", "right")).alias("phrase")
    )
    counts = stage(
        count_phrases(texts, parts.union(longer_phrases["lang", "longer"]), size),
        "counts",
    )

    def with_count(df: DataFrame, phrase_col: str, count_col: str) -> DataFrame:
        return df.join(counts.toDF("lang", phrase_col, count_col), ["lang", phrase_col])

    for phrase_col, count_col in (("phrase", "a"), ("left", "l"), ("right", "r")):
        splits = with_count(splits, phrase_col, count_col)
    score = _ratio_in_millionths(F.col("a"), F.col("a"), F.col("l"), F.col("r")).alias(
        "score"
    )
    min_scores = splits.groupBy(*_PHRASE_KEY, "a").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("lowest")
    )
    longer_counts = with_count(longer_phrases, "longer", "uses").where(
        F.col("uses") >= rules.min_count
    )
    max_longer_counts = longer_counts.groupBy(*_PHRASE_KEY).agg(
        F.max("uses").alias("most")
    )
    is_subsumed = 100 * F.col("most") >= rules.absorbing_percent * F.col("a")
    return (
        min_scores.join(max_longer_counts, _PHRASE_KEY, "left")
        .where((F.col("a") >= rules.min_count) & ~is_subsumed.eqNullSafe(True))
        .select(*_PHRASE_KEY, "a", "lowest.l", "lowest.r", "lowest.score")
    )


def _score_upper_bound() -> Column:
    """Return an upper bound on a candidate's score.

    Relies on a multi-word part occurring at least as often as the phrase that contains it.
    """
    count_bound = F.col("bound")
    first_count = F.col("word_uses")[0]
    last_count = F.element_at("word_uses", -1)
    ngram_bound = _ratio_in_millionths(
        count_bound, F.lit(1), F.greatest(first_count, last_count), F.lit(1)
    )
    bigram_bound = _ratio_in_millionths(
        count_bound, count_bound, first_count, last_count
    )
    return F.when(F.size("word_uses") == 2, bigram_bound).otherwise(ngram_bound)


def _ratio_in_millionths(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute ``a * b / (c * d)`` in integer millionths. Exact for counts below 10**16."""
    decimal_type = "decimal(19, 0)"
    numerator = a.cast(decimal_type) * b.cast(decimal_type) * SCORE_SCALE
    return F.call_function(
        "div", numerator, c.cast(decimal_type) * d.cast(decimal_type)
    )
