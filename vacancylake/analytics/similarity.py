"""Approximate nearest-neighbour search over ad skills, using MinHash LSH to avoid a cross join.

Each distinct skill set is assigned to a fixed number of MinHash buckets. Oversized buckets are
split recursively by additional MinHash values, so buckets become more selective as the data grows.
All members of a bucket are then compared pairwise, in tiles of bounded size. Neighbours that share
no bucket are missed, but every reported similarity is exact.

Bucket rows carry ids rather than skill arrays, which are shuffled once, to the final tiles. A first
pass over a sample of the tiles gives each set a similarity threshold (``bar``), so the remaining
tiles emit only the neighbours that exceed it.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.analytics.skills import get_ads_with_skills
from vacancylake.functions.ads import is_live
from vacancylake.operators.ranking import top_n_per_key
from vacancylake.runtime import join_skewed_aggregate, repartition_small_scan, stage

_MIN_HASHES = 96

# Buckets with more skill sets than this are oversized and get split.
_BUCKET_SETS = 512

# Maximum number of split rounds. Near-identical sets rarely separate, so buckets that are still
# oversized afterwards are spread over multiple tiles.
_SPLITS = 16

# One in this many buckets is sampled for the first pass.
_EARLY_SAMPLE_MODULUS = 8


def similar_vacancies(
    vacancies: DataFrame, now: datetime, count: int = 5, min_skills: int = 3
) -> DataFrame:
    """Return up to ``count`` other live ads per live ad, ranked by Jaccard similarity of skills."""
    ads = get_ads_with_skills(vacancies.where(is_live(now))).where(
        F.size("skills") >= min_skills
    )
    # Keep one extra candidate throughout, because each ad also matches itself.
    limit = count + 1
    skill_sets = stage(
        top_n_per_key(ads.select("id", "skills"), ["skills"], ["id"], limit)
        .groupBy("skills")
        .agg(F.min("id").alias("set_id"), F.collect_list("id").alias("ids")),
        "skill-sets",
    )
    top_matches = _rank_similar_ads(
        skill_sets,
        _find_nearest_neighbours(
            repartition_small_scan(skill_sets["set_id", "skills"], "set_id"), count
        ),
        limit,
    )
    other_matches = F.slice(
        F.filter("best", lambda other: other["similar_id"] != F.col("id")), 1, count
    )
    return (
        join_skewed_aggregate(ads, top_matches, "skills")
        .select(
            F.col("id").alias("vacancy_id"),
            F.posexplode(other_matches).alias("index", "other"),
        )
        .withColumn("rank_no", F.col("index") + 1)
        .select("vacancy_id", "rank_no", "other.similar_id", "other.similarity")
    )


def _find_nearest_neighbours(skill_sets: DataFrame, count: int) -> DataFrame:
    """Return ``(set_id, other_id, similarity)`` covering each set's top ``count`` LSH matches."""
    tiles = _assign_tiles(skill_sets, count + 1)
    is_sampled = F.pmod("bucket", F.lit(_EARLY_SAMPLE_MODULUS)) == 0
    sample_pairs = _top_k_per_tile(
        tiles.where(is_sampled), skill_sets.withColumn("bar", F.lit(0.0)), count
    ).distinct()
    sample_top_k = stage(
        top_n_per_key(
            sample_pairs, ["set_id"], [F.desc("similarity"), "other_id"], count
        ),
        "first",
    )
    thresholds = sample_top_k.where(F.col("rank_no") == count).select(
        "set_id", F.col("similarity").alias("bar")
    )
    sets_with_thresholds = skill_sets.join(thresholds, "set_id", "left").fillna(
        {"bar": 0.0}
    )
    return sample_top_k.drop("rank_no").union(
        _top_k_per_tile(tiles.where(~is_sampled), sets_with_thresholds, count)
    )


def _assign_tiles(skill_sets: DataFrame, num_replicated: int) -> DataFrame:
    """Return ``(set_id, bucket, tile)``. Any two sets in a final bucket share a bounded tile."""
    buckets = F.transform(F.sequence(F.lit(1), F.lit(_MIN_HASHES)), _min_hash)
    set_size = F.size("skills").alias("size")
    members = skill_sets.select("set_id", set_size, F.explode(buckets).alias("bucket"))
    finalized_dfs = []
    for split_round in range(_SPLITS + 1):
        members = stage(members, "buckets")
        bucket_sizes = members.groupBy("bucket").count()
        oversized_buckets = stage(
            bucket_sizes.where(F.col("count") > _BUCKET_SETS), "crowded-buckets"
        )
        # The count is non-null only for members of oversized buckets.
        members_with_counts = members.join(oversized_buckets, "bucket", "left")
        if split_round == _SPLITS or oversized_buckets.isEmpty():
            break
        finalized_dfs.append(members_with_counts.where(F.isnull("count")))
        members = _split_buckets(
            members_with_counts.where(F.isnotnull("count")), skill_sets, num_replicated
        )

    # Create one tile for each pair of a bucket's shards.
    num_shards = F.coalesce(F.ceil(F.col("count") / _BUCKET_SETS), F.lit(1))
    shard_pair = F.sort_array(
        F.array(F.pmod(F.xxhash64("set_id"), num_shards), "partner")
    )
    return (
        reduce(
            lambda left, right: left.union(right), finalized_dfs, members_with_counts
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_shards - 1)))
        .select(
            "set_id",
            "bucket",
            (shard_pair[0] * num_shards + shard_pair[1]).alias("tile"),
        )
    )


def _split_buckets(
    members: DataFrame, skill_sets: DataFrame, num_replicated: int
) -> DataFrame:
    """Split each bucket of ``count`` members into sub-buckets by an additional MinHash value.

    The ``num_replicated`` smallest sets are replicated to every sub-bucket, so that a set unlike
    all others still has candidates.
    """
    num_sub_buckets = F.ceil(4 * F.col("count") / _BUCKET_SETS)
    sub_bucket = F.pmod(_min_hash(F.col("bucket")), num_sub_buckets)
    assigned_members = (
        members.join(skill_sets, "set_id").withColumn("part", sub_bucket).drop("skills")
    )
    # dense_rank lets each task prune to its smallest sets, even when there are duplicate rows.
    size_rank = F.dense_rank().over(
        Window.partitionBy("bucket").orderBy("size", "set_id")
    )
    smallest_sets = (
        members.withColumn("place", size_rank)
        .where(F.col("place") <= num_replicated)
        .distinct()
    )
    replicas = smallest_sets.drop("place").withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_sub_buckets - 1))
    )
    new_bucket = F.xxhash64("bucket", "part").alias("bucket")
    return assigned_members.unionByName(replicas).select("set_id", "size", new_bucket)


def _top_k_per_tile(tiles: DataFrame, skill_sets: DataFrame, count: int) -> DataFrame:
    """Return each set's top ``count`` neighbours per tile that exceed its threshold (``bar``)."""

    def score_tile(members: pa.StructArray) -> Iterator[tuple[np.ndarray, ...]]:
        ids, first_indices = np.unique(
            members.field("set_id").to_numpy(), return_index=True
        )
        skills = members.field("skills").take(first_indices)
        rows = np.arange(len(ids))
        sizes = skills.value_lengths().to_numpy()
        thresholds = members.field("bar").to_numpy()[first_indices]
        skill_codes = skills.flatten().dictionary_encode().indices.to_numpy()
        # A skill found in only one set is in no intersection, so omit it from the matrix.
        is_shared = np.bincount(skill_codes) > 1
        column_indices = np.cumsum(is_shared) - 1
        shared_mask = is_shared[skill_codes]
        skill_matrix = np.zeros((len(ids), is_shared.sum()), np.float32)
        skill_matrix[
            np.repeat(rows, sizes)[shared_mask],
            column_indices[skill_codes[shared_mask]],
        ] = 1
        similarity = (skill_matrix @ skill_matrix.T).astype(np.float64)
        similarity /= sizes[:, None] + sizes - similarity
        similarity[rows, rows] = 0
        for _ in range(min(count, len(ids))):
            nearest = similarity[rows].argmax(axis=1)
            above_threshold = similarity[rows, nearest] > thresholds[rows]
            rows = rows[above_threshold]
            nearest = nearest[above_threshold]
            yield ids[rows], ids[nearest], similarity[rows, nearest]
            similarity[rows, nearest] = 0

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.column("members"):
                if matches := list(score_tile(tile.values)):
                    columns = [np.concatenate(column) for column in zip(*matches)]
                    yield pa.record_batch(
                        columns, names=["set_id", "other_id", "similarity"]
                    )

    return (
        tiles.join(skill_sets, "set_id")
        .groupBy("bucket", "tile")
        .agg(F.collect_list(F.struct("set_id", "skills", "bar")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .mapInArrow(score_batches, "set_id bigint, other_id bigint, similarity double")
    )


def _rank_similar_ads(skill_sets: DataFrame, pairs: DataFrame, limit: int) -> DataFrame:
    """Collect the top ``limit`` ads from each skill set and its neighbours into ``best``."""
    pairs_with_self = pairs.union(
        skill_sets.select("set_id", "set_id", F.lit(1.0))
    ).distinct()
    neighbours = (
        top_n_per_key(
            pairs_with_self, ["set_id"], [F.desc("similarity"), "other_id"], limit
        )
        .hint("merge")
        .join(skill_sets.select(F.col("set_id").alias("other_id"), "ids"), "other_id")
        .join(skill_sets.drop("ids"), "set_id")
        .select("set_id", "skills", "similarity", F.explode("ids").alias("similar_id"))
    )
    top_neighbours = top_n_per_key(
        neighbours, ["set_id"], [F.desc("similarity"), "similar_id"], limit
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("rank_no", "similar_id", "similarity"))
    )
    return top_neighbours.groupBy("set_id", "skills").agg(sorted_matches.alias("best"))


def _min_hash(seed: Column) -> Column:
    return F.array_min(F.transform("skills", lambda skill: F.xxhash64(seed, skill)))
