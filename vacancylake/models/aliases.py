"""Suggest new taxonomy aliases: unmatched words that occur in contexts similar to a label's aliases.

A word is represented by its contexts: the words immediately before and after it, and the labels
of the ads it appears in. A label is represented by the contexts of the words its aliases match.
Words are joined to labels only on shared contexts and are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.analytics.vocabulary import is_candidate_term
from vacancylake.functions.ads import cleaned_text
from vacancylake.operators.ranking import top_n_per_key
from vacancylake.operators.tagging import alias_hits, with_tags
from vacancylake.runtime import join_skewed_aggregate, repartition_small_scan, stage
from vacancylake.sources.taxonomy import Taxonomy

_LABEL_KEY = ["category", "label"]
_CONTEXT_KEY = ["relation", "other"]
_COUNT_COLUMNS = ["term", *_CONTEXT_KEY, "count"]

# Context types. _IN_AD is counted once per ad that contains a word, giving its document frequency.
_BEFORE, _AFTER, _TOPIC, _IN_AD = range(4)


def suggest_aliases(
    vacancies: DataFrame, taxonomy: Taxonomy, count: int = 5, min_ads: int = 5
) -> DataFrame:
    """Return the top ``count`` unmatched words for each label, ranked by context similarity.

    ``similarity`` is the Bhattacharyya coefficient of the two context distributions, from 0 to 1.
    """
    contexts = repartition_small_scan(
        stage(_count_contexts(vacancies, taxonomy), "word-contexts"), "term"
    )
    doc_freqs = contexts.where(F.col("relation") == _IN_AD)
    vocabulary = doc_freqs.select("term", F.col("count").alias("ads"))
    word_contexts = contexts.where(F.col("relation") != _IN_AD)
    covered_words = stage(_find_covered_words(vocabulary, taxonomy), "covered-words")

    is_own_label = (F.col("relation") == _TOPIC) & (F.col("other") == F.col("label"))
    label_contexts = (
        word_contexts.join(covered_words, "term")
        .where(~is_own_label)
        .groupBy(*_LABEL_KEY, *_CONTEXT_KEY)
        .agg(F.sum("count").alias("count"))
    )
    candidates = vocabulary.where(
        (F.col("ads") >= min_ads) & is_candidate_term(F.col("term"))
    )
    candidates = candidates.join(covered_words, "term", "left_anti")
    word_totals = _sum_counts(word_contexts, ["term"]).join(candidates, "term")
    word_shares = _normalize_counts(word_contexts, word_totals, ["term"], "word_share")
    label_shares = _normalize_counts(
        label_contexts,
        _sum_counts(label_contexts, _LABEL_KEY),
        _LABEL_KEY,
        "label_share",
    )
    similarity = F.sum(F.sqrt(F.col("word_share") * F.col("label_share")))
    scored = (
        join_skewed_aggregate(word_shares, label_shares, _CONTEXT_KEY)
        .groupBy(*_LABEL_KEY, "term", "ads")
        .agg(F.round(similarity, 6).alias("similarity"))
    )
    top_terms = top_n_per_key(scored, _LABEL_KEY, [F.desc("similarity"), "term"], count)
    return top_terms.select(*_LABEL_KEY, "rank_no", "term", "similarity", "ads")


def _count_contexts(vacancies: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count the occurrences of each ``term`` in each context.

    Each batch is pre-aggregated on dictionary-encoded words, which avoids exploding every ad into
    one row per word and label.
    """

    # Nested so that they are pickled with the task and executors don't need this package installed.
    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = pc.list_flatten(batch["words"]).dictionary_encode()
        codes = words.indices.to_numpy()
        decode = words.dictionary.take
        ad_indices = pc.list_parent_indices(batch["words"]).to_numpy()
        # Cleaned text starts and ends with a space, so every word has two neighbours.
        word_positions = np.flatnonzero(ad_indices[:-2] == ad_indices[2:]) + 1

        def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
            keys, counts = np.unique(
                left.astype(np.int64) << 32 | right, return_counts=True
            )
            return *np.divmod(keys, 1 << 32), counts

        def build_batch(
            relation: int,
            terms: np.ndarray,
            context_values: pa.Array,
            counts: np.ndarray,
        ):
            relations = np.full(len(terms), relation, np.int32)
            return pa.record_batch(
                [decode(terms), relations, context_values, counts], _COUNT_COLUMNS
            )

        for relation, offset in ((_BEFORE, -1), (_AFTER, 1)):
            terms, neighbours, counts = count_pairs(
                codes[word_positions], codes[word_positions + offset]
            )
            yield build_batch(relation, terms, decode(neighbours), counts)

        ads, terms, _ = count_pairs(ad_indices[word_positions], codes[word_positions])
        terms_by_ad = pa.LargeListArray.from_arrays(
            ads.searchsorted(range(len(batch) + 1)), terms
        )
        labels = batch["labels"]
        tags = pa.table(
            {"label": pc.list_flatten(labels), "ad": pc.list_parent_indices(labels)}
        )
        ads_by_label = zip(*tags.group_by("label").aggregate([("ad", "list")]).columns)
        topic_groups = [
            (_TOPIC, label.as_py(), label_ads.values)
            for label, label_ads in ads_by_label
        ]
        for relation, context_value, group_ads in [
            (_IN_AD, "", np.arange(len(batch))),
            *topic_groups,
        ]:
            terms, counts = (
                terms_by_ad.take(group_ads).flatten().value_counts().flatten()
            )
            yield build_batch(
                relation, terms, pa.repeat(context_value, len(terms)), counts
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_batch(batch)

    texts = vacancies.select("id", cleaned_text().alias("cleaned"))
    tagged_ads = with_tags(texts, taxonomy, ["id"]).select(
        F.split("cleaned", " ").alias("words"),
        F.array_distinct("tags.label").alias("labels"),
    )
    partial_counts = tagged_ads.mapInArrow(
        count_partition, "term string, relation int, other string, count bigint"
    )
    return partial_counts.groupBy("term", *_CONTEXT_KEY).agg(
        F.sum("count").alias("count")
    )


def _find_covered_words(vocabulary: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Match words to labels by alias. Multi-word aliases match on their first word."""
    first_words = taxonomy.aliases.withColumn(
        "alias", F.regexp_extract("alias", "^[^ ]* ?", 0)
    )
    texts = vocabulary.withColumn("cleaned", F.concat(F.lit(" "), "term", F.lit(" ")))
    return (
        alias_hits(texts, first_words, ["term"]).select("term", *_LABEL_KEY).distinct()
    )


def _sum_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("count").alias("total"))


def _normalize_counts(
    counts: DataFrame, totals: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Replace ``count`` with its fraction of the per-key total. Keys not in ``totals`` are dropped."""
    shares = join_skewed_aggregate(counts, totals, keys).withColumn(
        output_col, F.col("count") / F.col("total")
    )
    return shares.drop("count", "total")
