"""Cluster ads into job families by their skills, regardless of title or language."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.analytics.skills import get_ads_with_skills
from vacancylake.models.training import (
    repartition_deterministically,
    warn_if_not_converged,
)
from vacancylake.runtime import join_skewed_aggregate, stage

_NUM_SKILL_FEATURES = 2_048

# K-means has converged when no centroid moves further than this.
_CONVERGENCE_TOLERANCE = 0.01


def role_clusters(
    vacancies: DataFrame, num_clusters: int = 12, max_iterations: int = 50
) -> DataFrame:
    """Return the k-means cluster and squared distance to its centroid for each ad with skills.

    Each ad is represented as an L2-normalized skill vector. Ads with identical skill sets are
    clustered as a single weighted point.
    """
    ads = get_ads_with_skills(vacancies).select(
        F.col("id").alias("vacancy_id"), "skills"
    )
    skill_sets = stage(
        ads.groupBy("skills").agg(F.count("*").alias("ads")), "skill-sets"
    )
    assignments = stage(
        _assign_clusters(skill_sets, num_clusters, max_iterations), "skill-clusters"
    )

    centroid = F.col("centre")
    centroid_weight_sum = F.aggregate(
        "skills", F.lit(0.0), lambda acc, skill: acc + centroid[skill]
    )
    squared_distance = (
        1 - 2 * centroid_weight_sum / F.sqrt(F.size("skills")) + F.col("squared_norm")
    )
    cluster_details = join_skewed_aggregate(
        assignments, _build_cluster_profiles(assignments), "cluster_id"
    ).select(
        "skills",
        F.size("skills").alias("skill_count"),
        "cluster_id",
        F.greatest(F.round(squared_distance, 12), F.lit(0.0)).alias("squared_distance"),
        "top_skills",
    )
    return ads.join(cluster_details, "skills").drop("skills")


def _assign_clusters(
    skill_sets: DataFrame, num_clusters: int, max_iterations: int
) -> DataFrame:
    """Add ``cluster_id`` to each distinct skill set."""
    hashing_tf = HashingTF(
        inputCol="skills", outputCol="present", numFeatures=_NUM_SKILL_FEATURES
    )
    normalizer = Normalizer(inputCol="present", outputCol="features")
    num_points = (
        normalizer.transform(hashing_tf.transform(skill_sets))
        .select("features")
        .distinct()
        .count()
    )
    if num_points < 2:
        return skill_sets.withColumn("cluster_id", F.lit(0))
    points = normalizer.transform(
        hashing_tf.transform(
            repartition_deterministically(skill_sets, num_points, "skills")
        )
    )
    # Spark's k-means fails if k exceeds the number of distinct points.
    kmeans = KMeans(
        k=min(num_clusters, num_points), weightCol="ads", maxIter=max_iterations, seed=0
    )
    model = kmeans.setTol(_CONVERGENCE_TOLERANCE).fit(points)
    warn_if_not_converged(
        "The clustering of roles", model.summary.numIter, max_iterations
    )
    assignments = model.transform(points)
    return assignments.select("skills", "ads", F.col("prediction").alias("cluster_id"))


def _build_cluster_profiles(assignments: DataFrame) -> DataFrame:
    """Return each cluster's centroid as a map keyed by skill, its squared norm and top skills."""
    cluster_sizes = assignments.groupBy("cluster_id").agg(F.sum("ads").alias("size"))
    # Cast to decimal so that the total is independent of summation order.
    weight = (F.col("ads") / F.sqrt(F.size("skills"))).cast("decimal(28, 15)")
    skill_means = (
        assignments.withColumn("skill", F.explode("skills"))
        .groupBy("cluster_id", "skill")
        .agg(F.sum("ads").alias("ads"), F.sum(weight).cast("double").alias("weight"))
        .join(cluster_sizes, "cluster_id")
        .withColumn("mean", F.col("weight") / F.col("size"))
    )
    skills_by_frequency = F.sort_array(
        F.collect_list(F.struct(-F.col("ads"), "skill", "mean"))
    )
    squared_norm = F.aggregate(
        "ranked.mean", F.lit(0.0), lambda acc, mean: acc + mean * mean
    )
    return (
        skill_means.groupBy("cluster_id")
        .agg(skills_by_frequency.alias("ranked"))
        .select(
            "cluster_id",
            F.map_from_arrays("ranked.skill", "ranked.mean").alias("centre"),
            squared_norm.alias("squared_norm"),
            F.array_join(F.slice("ranked.skill", 1, 3), "|").alias("top_skills"),
        )
    )
