"""Weighted PageRank on the bipartite graph of employers and the skills they require."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.functions.ads import skills
from vacancylake.runtime import stage
from vacancylake.sources.files import IterationCheckpointer

DAMPING_FACTOR = 0.85

# Number of skill -> employer -> skill iterations between convergence checks.
_ITERATIONS_PER_PASS = 3


def skill_centrality(vacancies_df: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Return the PageRank score of each employer and skill, with edges weighted by ad count.

    The graph is bipartite, so only the skill scores are iterated. They have converged once no
    score's relative change over one iteration exceeds ``tolerance``.
    """
    # Window partitions stay small: an employer has at most one edge per taxonomy skill.
    employer_window = Window.partitionBy("employer")
    edges_df = stage(
        vacancies_df.dropna(subset="employer")
        .select("employer", F.explode(skills()).alias("skill"))
        .groupBy("employer", "skill")
        .agg(F.count("*").alias("weight"))
        .withColumn(
            "to_skill", F.col("weight") / F.sum("weight").over(employer_window)
        ),
        "skill-edges",
    )
    num_nodes = sum(
        edges_df.agg(F.count_distinct("skill"), F.count_distinct("employer")).first()
    )
    teleport_score = (1 - DAMPING_FACTOR) / max(num_nodes, 1)
    contribution_sum = F.sum(F.col("score") * F.col("weight") / F.col("skill_weight"))

    def compute_skill_scores(scored_edges_df: DataFrame) -> DataFrame:
        return scored_edges_df.groupBy("skill").agg(
            (
                teleport_score
                + DAMPING_FACTOR * F.sum(F.col("employer_score") * F.col("to_skill"))
            ).alias("score"),
            F.sum("weight").alias("skill_weight"),
            F.max("score").alias("previous"),
        )

    # The initial scores sum to the steady-state total, so only their distribution has to converge.
    initial_score = (
        teleport_score
        * (1 + DAMPING_FACTOR * F.sum("to_skill"))
        / (1 - DAMPING_FACTOR**2)
    )
    checkpointer = IterationCheckpointer("skill-scores")
    skill_scores_df = checkpointer.finish(
        edges_df.groupBy("skill").agg(
            initial_score.alias("score"), F.sum("weight").alias("skill_weight")
        )
    )
    while True:
        for _ in range(_ITERATIONS_PER_PASS):
            employer_score = teleport_score + DAMPING_FACTOR * contribution_sum.over(
                employer_window
            )
            joined_df = edges_df.join(skill_scores_df, "skill").withColumn(
                "employer_score", employer_score
            )
            skill_scores_df = checkpointer.finish(compute_skill_scores(joined_df))
        if skill_scores_df.where(
            F.abs(F.col("score") / F.col("previous") - 1) > tolerance
        ).isEmpty():
            break

    employer_scores_df = (
        edges_df.join(skill_scores_df, "skill")
        .groupBy(F.col("employer").cast("string").alias("node"))
        .agg((teleport_score + DAMPING_FACTOR * contribution_sum).alias("score"))
        .select(F.lit("employer").alias("node_kind"), "node", "score")
    )
    return employer_scores_df.union(
        skill_scores_df.select(F.lit("skill"), "skill", "score")
    )
