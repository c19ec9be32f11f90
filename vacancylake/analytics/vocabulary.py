"""Analyse taxonomy coverage of stored ads: matches, false positives and unmatched terms."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.ads import cleaned_text
from vacancylake.functions.text import (
    YEAR_UNITS_PATTERN,
    extract_year_mentions,
    max_years,
)
from vacancylake.functions.time import timestamp_literal
from vacancylake.operators.tagging import (
    alias_hits,
    build_alias_regex,
    first_alias_per_label,
    with_tags,
)
from vacancylake.runtime import stage
from vacancylake.sources.taxonomy import Taxonomy


def _select_cleaned_texts(vacancies: DataFrame) -> DataFrame:
    return vacancies.select(
        F.col("id").alias("vacancy_id"), cleaned_text().alias("cleaned")
    )


def tag_keywords(vacancies: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return one row per ad and matching label, with the label's first matching alias."""
    return (
        with_tags(_select_cleaned_texts(vacancies), taxonomy, ["vacancy_id"])
        .select("vacancy_id", F.inline(first_alias_per_label(F.col("tags"))))
        .select("vacancy_id", "category", "label", "alias")
    )


def experience_years(
    vacancies: DataFrame, units: str = YEAR_UNITS_PATTERN
) -> DataFrame:
    """Return the maximum years each ad mentions, in any context, and the number of mentions."""
    ads_with_years = _select_cleaned_texts(vacancies).withColumn(
        "years", extract_year_mentions(F.col("cleaned"), units)
    )
    return ads_with_years.select(
        "vacancy_id",
        max_years(F.col("years")).alias("year_exp"),
        F.size("years").alias("mentions"),
    )


def taxonomy_change_impact(
    vacancies: DataFrame, before: Taxonomy, after: Taxonomy
) -> DataFrame:
    """Return the change type and the ads gained and lost for each label in either taxonomy."""
    tagged = with_tags(
        _select_cleaned_texts(vacancies), before, ["vacancy_id"], "before"
    )
    tagged = with_tags(tagged, after, ["vacancy_id"], "after")

    def extract_labels(tags_col: str) -> Column:
        pairs = F.arrays_zip(f"{tags_col}.category", f"{tags_col}.label")
        return pairs.cast("array<struct<category: string, label: string>>").alias(
            tags_col
        )

    had_tag, has_tag = (
        F.array_contains(tags_col, F.col("tag")) for tags_col in ("before", "after")
    )
    counts = (
        tagged.select(extract_labels("before"), extract_labels("after"))
        .withColumn("tag", F.explode(F.array_union("before", "after")))
        .select("tag.*", had_tag.alias("had"), has_tag.alias("has"))
        .groupBy("category", "label")
        .agg(
            F.count_if("had").alias("ads_before"),
            F.count_if("has").alias("ads_after"),
            F.count_if(F.col("has") & ~F.col("had")).alias("gained"),
            F.count_if(F.col("had") & ~F.col("has")).alias("lost"),
        )
    )
    return (
        _diff_labels(before, after)
        .join(counts, ["category", "label"], "left")
        .fillna(0)
    )


def _diff_labels(before: Taxonomy, after: Taxonomy) -> DataFrame:
    def collect_aliases(taxonomy: Taxonomy, output_col: str) -> DataFrame:
        aliases = F.sort_array(F.collect_set("alias"))
        return taxonomy.aliases.groupBy("category", "label").agg(
            aliases.alias(output_col)
        )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") != F.col("new"), "edited")
        .otherwise("same")
    )
    joined = collect_aliases(before, "old").join(
        collect_aliases(after, "new"), ["category", "label"], "full"
    )
    return joined.select("category", "label", change_type.alias("label_change"))


def alias_prefix_audit(vacancies: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """List the words each alias matches, to expose false positives such as 'java' in 'javelin'."""
    alias = F.col("alias")
    word_count = F.size(F.split(alias, " ")) - alias.endswith(" ").cast("int")
    matched_words = F.array_join(F.slice(F.split("phrase", " "), 1, word_count), " ")
    aliases = taxonomy.aliases.select("alias").distinct()
    matches = alias_hits(
        _select_cleaned_texts(vacancies),
        aliases,
        ["vacancy_id"],
        build_alias_regex(taxonomy),
    )
    # The extra row with a null ``hit`` holds the total number of ads that the alias matches.
    counts = stage(
        matches.select(
            "vacancy_id",
            "alias",
            F.explode(F.array(matched_words, F.lit(None))).alias("hit"),
        )
        .groupBy("alias", "hit")
        .agg(F.count_distinct("vacancy_id").alias("ads")),
        "alias-hits",
    )
    totals = counts.where(F.isnull("hit")).select(
        "alias", F.col("ads").alias("alias_ads")
    )
    return (
        counts.where(F.isnotnull("hit"))
        .join(totals, "alias")
        .withColumn("share", F.col("ads") / F.col("alias_ads"))
        .withColumn("is_whole_word", F.length("hit") <= F.length(alias))
        .drop("alias_ads")
    )


def filter_unmatched_terms(terms: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Keep the rows whose single-word ``term`` matches no alias."""
    padded_terms = terms.withColumn("cleaned", F.concat(F.lit(" "), "term", F.lit(" ")))
    return (
        with_tags(padded_terms, taxonomy, ["term"])
        .where(F.size("tags") == 0)
        .drop("cleaned", "tags")
    )


def is_candidate_term(word: Column) -> Column:
    """Return whether a word starts with a letter and has at least three characters."""
    return (F.length(word) >= 3) & word.rlike(r"^\p{L}")


def emerging_terms(
    vacancies: DataFrame,
    taxonomy: Taxonomy,
    now: datetime,
    recent_period: timedelta = timedelta(days=30),
    min_ads: int = 5,
    top_n: int = 100,
) -> DataFrame:
    """Return the ``top_n`` unmatched terms whose share of ads grew most, as label candidates."""
    dated_ads = vacancies.dropna(subset="published").withColumn(
        "is_recent", F.col("published") >= timestamp_literal(now - recent_period)
    )
    ad_counts = (
        F.count_if("is_recent").alias("recent_ads"),
        F.count_if(~F.col("is_recent")).alias("earlier_ads"),
    )
    # Add-one smoothing keeps the growth finite for terms with no earlier ads.
    smoothed_recent = F.col("recent_ads") + 1
    smoothed_earlier = F.col("earlier_ads") + 1
    market_factor = (
        dated_ads.agg(*ad_counts).select(smoothed_earlier / smoothed_recent).scalar()
    )
    terms = (
        dated_ads.select(
            "is_recent", F.explode(F.array_distinct(F.split(cleaned_text(), " ")))
        )
        .groupBy(F.col("col").alias("term"))
        .agg(*ad_counts)
        # A single condition prevents predicate pushdown: the regex runs per term, not per word.
        .where(F.when(F.col("recent_ads") >= min_ads, is_candidate_term(F.col("term"))))
    )
    top_terms = (
        filter_unmatched_terms(terms, taxonomy)
        .withColumn("growth", smoothed_recent / smoothed_earlier * market_factor)
        .orderBy(F.desc("growth"), "term")
        .limit(top_n)
    )
    sorted_terms = F.sort_array(
        F.collect_list(F.struct(-F.col("growth"), *top_terms.columns))
    )
    return (
        top_terms.agg(sorted_terms.alias("terms"))
        .select(F.posexplode("terms").alias("index", "top"))
        .withColumn("rank_no", F.col("index") + 1)
        .select(
            "top.term", "rank_no", "top.recent_ads", "top.earlier_ads", "top.growth"
        )
    )
