"""Entity resolution for reposted ads, distinct jobs and employers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.analytics.twins import build_duplicate_edges
from vacancylake.functions.text import employer_key, title_key
from vacancylake.operators.graphs import resolve_roots, connected_components
from vacancylake.operators.timelines import as_of_join, even_slots
from vacancylake.runtime import (
    pushdown_barrier,
    join_skewed_aggregate,
    repartition_small_scan,
    stage,
)

# An ad counts as a repost if it is published at most this long after a matching ad expired.
REPOST_GAP = timedelta(days=30)

# Shorter names that differ by one character are more likely different companies than a typo.
TYPO_MIN_LENGTH = 8


def predecessors(vacancies: DataFrame) -> DataFrame:
    """Return ``(node, published, parent)``, linking each ad to the ad it reposts, if any.

    The parent is the ad with the same board, employer and title that expired most recently before
    this one was published. Ads without an employer, a title or a positive lifetime are excluded.
    """
    job_key = ["web_source", "employer", "title_key"]
    ads = (
        vacancies.withColumn("title_key", pushdown_barrier(title_key(F.col("title"))))
        .where(F.isnotnull("employer") & (F.col("title_key") != ""))
        .where(F.col("published") < F.col("expires"))
    )
    ads = stage(ads.select(*job_key, "id", "published", "expires"), "titled-ads")
    time_bucket = even_slots(ads.select("published").union(ads.select("expires")))
    last_expired = as_of_join(
        ads, ads.drop("published"), job_key, "published", ["expires", "id"], time_bucket
    )
    is_recent = F.col("published") - F.col("match.expires") <= REPOST_GAP
    return ads.join(
        last_expired.where(is_recent), [*job_key, "published"], "left"
    ).select(F.col("id").alias("node"), "published", F.col("match.id").alias("parent"))


def repost_chains(vacancies: DataFrame) -> DataFrame:
    """Trace each ad back to its original posting. Long chains indicate hard-to-fill jobs."""
    parent_edges = stage(predecessors(vacancies), "predecessors")
    first_postings = parent_edges.where(F.isnull("parent")).select(
        F.col("node").alias("root"), F.col("published").alias("first_published")
    )
    days_since_first = F.date_diff(
        F.col("published").cast("date"), F.col("first_published").cast("date")
    )
    return (
        resolve_roots(parent_edges)
        .join(first_postings, "root")
        .select(
            F.col("node").alias("vacancy_id"),
            F.col("parent").alias("predecessor_id"),
            F.col("root").alias("root_id"),
            "depth",
            days_since_first.alias("days_since_first"),
        )
    )


def distinct_jobs(vacancies: DataFrame, employers: DataFrame) -> DataFrame:
    """Map each ad to a job, defined as a connected component of duplicate and repost edges."""
    repost_edges = predecessors(vacancies).select("node", "parent").dropna()
    components = connected_components(
        build_duplicate_edges(vacancies, employers).union(repost_edges)
    )
    ads = (
        vacancies.select(
            F.col("id").alias("node"), "web_source", "published", "expires"
        )
        .join(components, "node", "left")
        .withColumn("job_id", F.coalesce("component", "node"))
    )
    job_stats = ads.groupBy("job_id").agg(
        F.count("*").alias("ads"),
        F.count_distinct("web_source").alias("boards"),
        F.min("published").alias("first_published"),
        F.max("expires").alias("last_expires"),
    )
    enriched_ads = join_skewed_aggregate(ads, job_stats, "job_id")
    return enriched_ads.select(F.col("node").alias("vacancy_id"), *job_stats.columns)


def employer_identity_groups(employers: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Cluster employers whose normalized name keys are equal or one edit apart."""
    employer_keys = stage(
        employers.select("id", employer_key(F.col("title")).alias("name_key")),
        "employer-keys",
    )
    distinct_keys = stage(
        employer_keys.where(F.col("name_key") != "")
        .groupBy("name_key")
        .agg(F.min("id").alias("node")),
        "distinct-keys",
    )
    ad_counts = vacancies.groupBy(F.col("employer").alias("id")).count()
    members = (
        employer_keys.join(distinct_keys, "name_key", "left")
        .withColumn("node", F.coalesce("node", "id"))
        .join(
            connected_components(
                _build_typo_edges(repartition_small_scan(distinct_keys, "node"))
            ),
            "node",
            "left",
        )
        .select("id", "name_key", F.coalesce("component", "node").alias("group_id"))
    )
    group_stats = (
        members.join(ad_counts, "id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("spellings"),
            F.zeroifnull(F.sum("count")).alias("group_ads"),
        )
    )
    return join_skewed_aggregate(members, group_stats, "group_id").select(
        F.col("id").alias("employer_id"), "name_key", *group_stats.columns
    )


def _build_typo_edges(keys: DataFrame) -> DataFrame:
    """Build edges that connect all keys one insertion, deletion or substitution apart.

    Each key is expanded into its single-character deletion variants. Keys with the same variant at
    the same position differ by one substitution, and are linked to their minimum node rather than
    pairwise. That node is also linked to the key equal to the variant, if one exists. Very long
    keys are shuffled as hashes, since a key has as many variants as characters.
    """

    def hash_if_long(key: Column) -> Column:
        return F.when(F.length(key) < 64, key).otherwise(F.sha2(key, 256)).alias("rest")

    eligible_keys = keys.where(F.length("name_key") >= TYPO_MIN_LENGTH)
    positions = eligible_keys.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("name_key")))
    )
    variant = hash_if_long(F.overlay("name_key", F.lit(""), "place", 1))
    variants = positions.select("node", "place", variant)
    # Force sort-merge joins: Spark estimates sizes from before the explode and might broadcast.
    min_nodes = (
        variants.groupBy("rest", "place")
        .agg(F.min("node").alias("parent"))
        .hint("merge")
    )
    substitution_edges = variants.join(min_nodes, ["rest", "place"]).select(
        "node", "parent"
    )
    full_keys = eligible_keys.select("node", hash_if_long(F.col("name_key")))
    deletion_edges = full_keys.join(min_nodes, "rest").select("node", "parent")
    return substitution_edges.union(deletion_edges).where(
        F.col("node") != F.col("parent")
    )
