"""Tag cleaned text using a taxonomy.

An alias matches at the start of a word: 'java' matches 'javascript', but 'sql' does not match
'mysql'. A typical taxonomy is compiled into a single regex, so tagging takes one pass over each
text and needs no shuffle. A larger taxonomy is joined to the words of each text instead.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vacancylake.functions.ads import or_empty
from vacancylake.functions.text import extract_year_mentions, max_years
from vacancylake.runtime import pushdown_barrier
from vacancylake.schemas import SUMMARY_FIELDS
from vacancylake.sources.taxonomy import CATEGORY_TO_SUMMARY_FIELD, Taxonomy

# Sorting tags by these fields puts each category's labels, and their aliases, in file order.
_TAG_FIELDS = ("category", "label_no", "alias_no", "label", "alias")
_TAG_TYPE = "struct<category: string, label_no: int, alias_no: int, label: string, alias: string>"

# Maximum length of the prefix used as the join key between phrases and aliases.
_JOIN_PREFIX_LENGTH = 4


def with_tags(
    texts: DataFrame,
    taxonomy: Taxonomy,
    key: Sequence[str],
    output_column: str = "tags",
) -> DataFrame:
    """Add ``output_column``, an array of every alias found in ``cleaned`` along with its label.

    Rows with the same ``key`` must have the same text.
    """
    aliases = taxonomy.inline_aliases
    if aliases is not None:
        return texts.withColumn(
            output_column,
            pushdown_barrier(_match_tags_inline(F.col("cleaned"), aliases)),
        )
    tags_by_key = (
        alias_hits(texts, taxonomy.aliases, key)
        .groupBy(*key)
        .agg(F.sort_array(F.collect_set(F.struct(*_TAG_FIELDS))).alias(output_column))
    )
    return texts.join(tags_by_key, list(key), "left").withColumn(
        output_column, or_empty(F.col(output_column))
    )


def _match_tags_inline(cleaned: Column, aliases: list[Row]) -> Column:
    """Return the tags of the longest alias at each word and of every alias that is its prefix."""
    if not aliases:
        return F.array().cast(f"array<{_TAG_TYPE}>")
    tags_by_alias = defaultdict(list)
    for row in aliases:
        tags_by_alias[row.alias].append(row.asDict())
    prefix_tags = {
        alias: [
            tag
            for end in range(len(alias) + 1)
            for tag in tags_by_alias.get(alias[:end], ())
        ]
        for alias in tags_by_alias
    }
    lookup = F.from_json(
        F.lit(json.dumps(prefix_tags)), f"map<string, array<{_TAG_TYPE}>>"
    )
    matches = F.regexp_extract_all(
        cleaned, F.lit(f" (?=({_build_longest_match_regex(sorted(tags_by_alias))}))"), 1
    )
    tags = F.flatten(
        F.transform(F.array_distinct(matches), lambda alias: lookup[alias])
    )
    return F.array_distinct(F.sort_array(tags))


def _build_longest_match_regex(literals: list[str]) -> str:
    """Build a trie regex for the longest match among ``literals`` (must be sorted and distinct)."""
    prefix = commonprefix(literals)
    suffixes = [literal[len(prefix) :] for literal in literals]
    if suffixes == [""]:
        return re.escape(prefix)
    branches = [
        _build_longest_match_regex(list(group))
        for _, group in groupby(suffixes, key=lambda s: s[:1])
    ]
    # An empty suffix sorts first but must be tried last.
    return f"{re.escape(prefix)}(?:{'|'.join(reversed(branches))})"


def build_alias_regex(taxonomy: Taxonomy) -> str:
    """Build a regex that matches any alias. For a large taxonomy, it matches everywhere."""
    aliases = taxonomy.inline_aliases
    return (
        _build_longest_match_regex(sorted({row.alias for row in aliases}))
        if aliases
        else ""
    )


def alias_hits(
    texts: DataFrame, aliases: DataFrame, key: Sequence[str], prefilter_regex: str = ""
) -> DataFrame:
    """Join each ``phrase`` in the ``cleaned`` column to the ``aliases`` that are a prefix of it.

    A phrase starts at a word and spans as many words as the longest alias. The result may contain
    duplicates. Words where ``prefilter_regex`` does not match are excluded from the join.
    """
    alias = F.col("alias")
    alias_stats = aliases.agg(
        F.max(F.size(F.split(alias, " "))).alias("words"),
        F.collect_set(F.least(F.length(alias), F.lit(_JOIN_PREFIX_LENGTH))).alias(
            "prefix_lengths"
        ),
    ).first()
    phrase_pattern = (
        f" (?={prefilter_regex})(?=((?:[^ ]++ ){{0,{max(alias_stats.words or 1, 1)}}}))"
    )
    phrases = F.array_distinct(
        F.regexp_extract_all("cleaned", F.lit(phrase_pattern), 1)
    )
    prefixes = F.array(
        *(
            F.substring("phrase", 1, length)
            for length in alias_stats.prefix_lengths or [0]
        )
    )
    return (
        texts.select(*key, F.explode(phrases).alias("phrase"))
        .withColumn("prefix", F.explode(prefixes))
        .join(
            aliases.withColumn("prefix", F.substring(alias, 1, _JOIN_PREFIX_LENGTH)),
            "prefix",
        )
        .where(F.col("phrase").startswith(alias))
        .drop("prefix")
    )


def first_alias_per_label(tags: Column) -> Column:
    """Deduplicate sorted ``tags`` by label, keeping the first matching alias of each."""

    def is_first_for_label(tag: Column, index: Column) -> Column:
        previous = F.get(tags, index - 1)
        same_label = (previous["category"] == tag["category"]) & (
            previous["label_no"] == tag["label_no"]
        )
        return (index == 0) | ~same_label

    return F.filter(tags, is_first_for_label)


def with_summary(
    texts: DataFrame, taxonomy: Taxonomy, key: Sequence[str], languages: Column
) -> DataFrame:
    """Set ``summarized_description`` from the column ``cleaned`` and the spoken ``languages``."""

    def get_labels(category: str) -> Column:
        return F.array_distinct(
            F.filter("tags", lambda tag: tag["category"] == category)["label"]
        )

    fields = {
        name: get_labels(category)
        for category, name in CATEGORY_TO_SUMMARY_FIELD.items()
    }
    fields["languages"] = or_empty(languages)
    fields["year_exp"] = max_years(extract_year_mentions(F.col("cleaned")))
    summary = F.struct(*(fields[name].alias(name) for name in SUMMARY_FIELDS))
    tagged = with_tags(texts, taxonomy, key)
    return tagged.withColumn("summarized_description", summary).drop("tags", "cleaned")
