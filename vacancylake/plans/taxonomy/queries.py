"""Queries that tag the stored ads and help users improve their taxonomy file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.analytics import vocabulary
from vacancylake.functions.ads import (
    LABEL_LIST_FIELDS,
    distinct_items,
    flatten_summary,
    or_empty,
    relevance_verdict,
)
from vacancylake.jobs import upkeep
from vacancylake.models.aliases import suggest_aliases
from vacancylake.plans import inputs
from vacancylake.schemas import TAXONOMY_FILES, VACANCIES
from vacancylake.sources.tables import read_table
from vacancylake.sources.taxonomy import explode_aliases, can_match


def scan_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the aliases in every taxonomy revision, flagging those that can never match."""
    aliases_df = explode_aliases(read_table(spark, data_dir, TAXONOMY_FILES))
    return aliases_df.withColumn("can_match", can_match(F.col("alias")))


def tag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each stored ad with its matching labels from the current taxonomy."""
    texts_df = inputs.read_vacancy_texts(spark, data_dir)
    return vocabulary.tag_keywords(texts_df, inputs.taxonomy(spark, data_dir))


def max_experience_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the maximum years of experience mentioned in each ad, in English or Latvian."""
    return vocabulary.experience_years(inputs.read_vacancy_texts(spark, data_dir))


def retag_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retag all ads with the current taxonomy and count the labels each gained and lost."""
    store = inputs.create_seeded_store(spark, data_dir)
    old_summaries_df = store.read(VACANCIES).select(
        "id", F.col("summarized_description").alias("old")
    )
    upkeep.retag_vacancies(store, inputs.taxonomy(spark, data_dir))

    def count_labels_only_in(left: str, right: str) -> Column:
        array_pairs = (
            (F.col(f"{left}.{name}"), F.col(f"{right}.{name}"))
            for name in LABEL_LIST_FIELDS
        )
        return sum(
            F.size(F.array_except(distinct_items(a), or_empty(b)))
            for a, b in array_pairs
        )

    retagged_df = store.read(VACANCIES).join(old_summaries_df, "id")
    return retagged_df.select(
        F.col("id").alias("vacancy_id"),
        *flatten_summary(),
        count_labels_only_in("summarized_description", "old").alias("labels_gained"),
        count_labels_only_in("old", "summarized_description").alias("labels_lost"),
    )


def purge_irrelevant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete non-IT ads and return each ad's relevance verdict and whether it was retained."""
    store = inputs.create_seeded_store(spark, data_dir)
    classified_df = store.read(VACANCIES).select(
        "id", "web_source", relevance_verdict().alias("verdict")
    )
    upkeep.purge_irrelevant(store)
    retained_df = store.read(VACANCIES).select("id", F.lit(True).alias("kept"))
    return (
        classified_df.join(retained_df, "id", "left")
        .fillna(False)
        .withColumnRenamed("id", "vacancy_id")
    )


def taxonomy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ads each label would gain or lose under the latest taxonomy revision."""
    previous, current = (
        inputs.taxonomy(spark, data_dir, revisions_ago) for revisions_ago in (1, 0)
    )
    return vocabulary.taxonomy_change_impact(
        inputs.read_vacancy_texts(spark, data_dir), previous, current
    )


def alias_prefix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words that each alias actually matches."""
    texts_df = inputs.read_vacancy_texts(spark, data_dir)
    return vocabulary.alias_prefix_audit(texts_df, inputs.taxonomy(spark, data_dir))


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 fastest-growing terms not covered by the taxonomy."""
    texts_df = inputs.read_vacancy_texts(spark, data_dir)
    return vocabulary.emerging_terms(
        texts_df, inputs.taxonomy(spark, data_dir), inputs.NOW
    )


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each label, suggest terms outside the taxonomy with usage most similar to its aliases."""
    return suggest_aliases(
        inputs.read_vacancy_texts(spark, data_dir), inputs.taxonomy(spark, data_dir)
    )
