"""Jaccard similarity self-join over word shingles, using an LSH forest (Bawa et al. 2005).

Each tree assigns a text a label of ``MAX_PREFIX_DEPTH`` MinHash digits. Sorted by label, a tree is
a prefix trie whose nodes (buckets) are contiguous row ranges. The prefix is shortened from the full
depth until the target recall is met, and the texts in each bucket are then compared exactly.

Near-duplicates share a bucket in most trees. Buckets with the same minimum member, their anchor,
are therefore merged, so that a text is shuffled once per anchor rather than once per tree. Each
candidate pair is verified exactly once, under the anchor of the tree in which its labels have the
longest common prefix. Texts in the dense core of a large group skip pairwise comparison with each
other entirely (see ``cores``).

Most texts are alone in their buckets. Bounded-size Bloom filters drop them before the shuffles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.cores import (
    THRESHOLD_EPSILON,
    select_large_group_nodes,
    find_dense_cores,
    with_core,
)
from vacancylake.llm.hashing import HASH_BASE, mix64, iter_text_chunks
from vacancylake.llm.linking import (
    FindLinks,
    Tile,
    assign_clusters,
    connect_tiles,
    assign_shards,
    link_tiles,
    collapse_exact_duplicates,
)
from vacancylake.llm.tasks import (
    deduplicate_documents,
    document_key,
    join_without_broadcast,
    key_documents,
    sanitized_text,
    with_text_columns,
)
from vacancylake.operators.sieves import bloom_filter_rows, split_by_bloom_filter
from vacancylake.runtime import stage

# Lower thresholds need more trees. A text's trees per anchor must fit in a bigint bitmask.
MIN_TREES, MAX_TREES = 32, 63
MAX_PREFIX_DEPTH = 8

# Approximate maximum number of shingles per shard of a large group.
SHARD_SHINGLES = 1 << 20

_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096
_PERMUTATIONS = (
    mix64(np.arange(1, MAX_TREES * MAX_PREFIX_DEPTH + 1, dtype=np.uint64)).astype(
        np.uint32
    )
    | 1
)

_SIGNATURE_FIELDS = {
    "digest": "binary",
    "size": "int",
    "labels": "array<bigint>",
    "reach": "int",
}


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Matching criteria and search settings for the Jaccard similarity join.

    Attributes:
        words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two texts to be linked.
        recall: Target recall for pairs exactly at the threshold. It is higher for closer pairs.
        shard_rows: Number of texts per shard of a large group. Does not affect the results.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    shard_rows: int = 256

    @property
    def trees(self) -> int:
        """Number of trees needed to meet the recall at prefix depth 1, capped at ``MAX_TREES``."""
        tree_counts = range(MIN_TREES, MAX_TREES)
        return next(
            (n for n in tree_counts if 1 - (1 - self.threshold) ** n >= self.recall),
            MAX_TREES,
        )


def cluster_by_jaccard(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, class_id, n_links, kept)`` for every row.

    ``n_links`` is the number of other rows linked directly, ``class_id`` is the minimum id in the
    connected component, and ``kept`` flags the document with that id. Texts are lowercased and
    tokenized on whitespace, and shingles are compared by 64-bit hash. A text shorter than a shingle
    forms a single shingle. Null texts and texts without words are never linked.

    Repeated rows are treated as ordinary duplicates and get the same ``kept`` value. Null ids sort
    first. Different texts with the same id are separate documents, ordered by hash. Other columns
    are ignored, and empty input gives an empty result.
    """
    return _cluster_documents(docs, join, partial(_count_links, join)).select(
        "key.doc_id",
        F.col("leader.doc_id").alias("class_id"),
        "n_links",
        (F.col("key") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the minimum id, with all columns, from each ``cluster_by_jaccard`` cluster.

    Link counts are not needed here, so even a huge group of near-duplicates takes about linear work.

    Line-level deduplication removes exactly the content that makes near-duplicates similar. If lines
    were removed from ``docs``, pass the unmodified documents as ``originals``: a row is then kept
    only if it is also the first among the rows whose originals share a cluster. An original matches
    a row if it has the same id and contains all of the row's lines.
    """
    drop_flags = _cluster_documents(docs, join, _find_spanning_links).selectExpr(
        "key AS document", "key != leader AS goes"
    )
    if originals is not None:
        drop_flags = drop_flags.union(
            _find_residual_duplicates(docs, originals, join).withColumn(
                "goes", F.lit(True)
            )
        )
    doc_flags = drop_flags.groupBy("document").agg(
        F.max("goes").alias("goes"), F.count("*").alias("count")
    )
    duplicates = stage(doc_flags.where("goes OR count > 1"), "copies")

    candidates, unique = split_by_bloom_filter(
        key_documents(docs), duplicates, ["document"]
    )
    to_drop = duplicates.where("goes").hint("merge")
    retained = deduplicate_documents(candidates.select("row.*")).join(
        to_drop, "document", "left_anti"
    )
    return unique.union(retained).select("row.*")


def _find_residual_duplicates(
    docs: DataFrame, originals: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return each ``document`` whose original shares a cluster with an earlier one's original."""
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    current_lines = docs.select(
        "doc_id", document_key().alias("document"), line_hashes.alias("lines")
    ).distinct()
    original_lines = originals.select(
        "doc_id", document_key().alias("key"), line_hashes.alias("had")
    ).distinct()
    lineage = current_lines.join(original_lines, "doc_id").where(
        F.size(F.array_except("lines", "had")) == 0
    )
    clusters = (
        _cluster_documents(originals, join, _find_spanning_links)
        .where("n_links > 0")["key", "leader"]
        .distinct()
    )
    doc_clusters = stage(
        join_without_broadcast(lineage, clusters, "key")["document", "leader"],
        "related",
    )
    earliest_docs = doc_clusters.groupBy("leader").agg(
        F.min("document").alias("earliest")
    )
    return (
        join_without_broadcast(doc_clusters, earliest_docs, "leader")
        .where("document != earliest")
        .select("document")
    )


def _cluster_documents(
    docs: DataFrame,
    join: JaccardJoinConfig,
    build_links: Callable[[DataFrame, DataFrame, FindLinks], DataFrame],
) -> DataFrame:
    docs = docs["doc_id", "text"]
    signatures = with_text_columns(
        docs, partial(_compute_signatures, join), _SIGNATURE_FIELDS
    )
    signatures = stage(
        signatures.select(document_key().alias("key"), *_SIGNATURE_FIELDS), "signatures"
    )
    nodes = collapse_exact_duplicates(signatures)
    depth = select_prefix_depth(dict(nodes.groupBy("reach").count().collect()), join)

    members = stage(
        _group_by_anchor(nodes, depth).join(nodes.drop("digest", "reach"), "node"),
        "members",
    )
    shard_fraction = F.greatest(
        F.col("size") / SHARD_SHINGLES, F.lit(1 / join.shard_rows)
    )
    shard_counts = members.groupBy("group").agg(
        F.ceil(F.sum(shard_fraction)).alias("shards"), F.count("*").alias("population")
    )
    candidate_docs = bloom_filter_rows(
        docs.withColumn("key", document_key()), members, ["key"]
    ).drop("key")
    links = build_links(
        candidate_docs,
        join_without_broadcast(members, shard_counts, "group"),
        partial(_verify_candidates, join, depth),
    )
    return assign_clusters(signatures, nodes, links)


def _count_links(
    join: JaccardJoinConfig, docs: DataFrame, members: DataFrame, verify: FindLinks
) -> DataFrame:
    # Stage first: Spark cannot split a skewed join partition if a later aggregate reuses the
    # join's partitioning.
    members = stage(members, "members")
    large_group_nodes = stage(select_large_group_nodes(members, "key"), "homes")
    large_group_docs = docs.join(
        large_group_nodes, document_key() == F.col("key"), "left_semi"
    )
    cores = find_dense_cores(
        _with_texts(large_group_nodes, large_group_docs),
        partial(_compute_majority_shingles, join),
        partial(_is_near_center, join),
    )
    sharded_members = assign_shards(with_core(members, cores))
    return link_tiles(_with_texts(sharded_members, docs), verify).union(cores)


def _find_spanning_links(
    docs: DataFrame, members: DataFrame, verify: FindLinks
) -> DataFrame:
    return connect_tiles(_with_texts(members, docs), verify)


def _with_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    texts = (
        deduplicate_documents(docs)
        .select(F.col("document").alias("key"), "row.text")
        .withColumn("text", sanitized_text())
    )
    return members.join(texts.hint("merge"), "key").drop("key", "size")


def select_prefix_depth(
    depth_histogram: Mapping[int, int], join: JaccardJoinConfig
) -> int:
    """Return the longest prefix that meets the target recall, both in theory and on this corpus.

    ``depth_histogram`` counts texts by the length of the longest label prefix they share with their
    own probe: a subset of their shingles that barely meets the similarity threshold.
    """
    num_recalled = 0
    num_probes = sum(depth_histogram.values())
    for depth in range(MAX_PREFIX_DEPTH, 0, -1):
        num_recalled += depth_histogram.get(depth, 0)
        expected_recall = 1 - (1 - join.threshold**depth) ** join.trees
        if expected_recall >= join.recall and num_recalled >= math.floor(
            join.recall * num_probes
        ):
            return depth
    raise ValueError(f"{join.trees} trees cannot reach a recall of {join.recall}.")


def _group_by_anchor(nodes: DataFrame, depth: int) -> DataFrame:
    """Return ``(group, node, trees)`` per anchor and text, with a bitmask of the matching trees."""
    sort_keys = ["tree", "label", "node"]
    prefixes = (
        nodes.select("node", F.posexplode("labels").alias("tree", "label"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            "node",
            "tree",
            F.shiftright("label", 8 * (MAX_PREFIX_DEPTH - depth)).alias("prefix"),
        )
    )
    leaves = stage(
        prefixes.mapInArrow(_drop_singleton_leaves, prefixes.schema), "leaves"
    )
    anchors = (
        leaves.groupBy("tree", "prefix")
        .agg(F.min("node").alias("group"), F.count("*").alias("leaves"))
        .where("leaves > 1")
    )
    return (
        join_without_broadcast(leaves, anchors, ["tree", "prefix"])
        .groupBy("group", "node")
        .agg(F.expr("bit_or(shiftleft(1L, tree))").alias("trees"))
    )


def _drop_singleton_leaves(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep sorted leaves that share a prefix with an adjacent row or lie on a batch boundary."""
    for batch in batches:
        prefixes = batch["prefix"].to_numpy()
        same_prefix = np.concatenate([[True], prefixes[1:] == prefixes[:-1], [True]])
        yield batch.filter(same_prefix[:-1] | same_prefix[1:])


def build_shingle_sets(texts: Sequence[str | None], words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    segments_by_text = [[np.zeros(0, np.uint64)] for _ in texts]
    for chunk in iter_text_chunks(texts, "visible"):
        word_hashes = chunk.word_hashes()
        bounds = chunk.word_bounds
        for row, start, end in zip(chunk.rows, bounds, bounds[1:]):
            segments_by_text[row].append(word_hashes[start:end])
    return [
        _hash_shingles(np.concatenate(segments), words) for segments in segments_by_text
    ]


def _hash_shingles(word_hashes: np.ndarray, words: int) -> np.ndarray:
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(len(word_hashes) - words + 1, 1)
    shingles = np.zeros(num_shingles, np.uint64)
    for offset in range(min(words, len(word_hashes))):
        shingles = shingles * HASH_BASE + word_hashes[offset : offset + num_shingles]
    shingles = np.sort(mix64(shingles))
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def _compute_signatures(
    join: JaccardJoinConfig, texts: pa.Array
) -> dict[str, pa.Array]:
    shingle_sets = build_shingle_sets(texts.to_pylist(), join.words)
    probe_sizes = [
        math.ceil(join.threshold * len(shingles)) for shingles in shingle_sets
    ]
    probe_minhashes = np.stack(
        [
            _compute_minhashes(shingles[:size], join.trees)
            for shingles, size in zip(shingle_sets, probe_sizes)
        ]
    )
    remainder_minhashes = np.stack(
        [
            _compute_minhashes(shingles[size:], join.trees)
            for shingles, size in zip(shingle_sets, probe_sizes)
        ]
    )
    digits = _to_prefix_digits(np.minimum(probe_minhashes, remainder_minhashes))
    prefix_matches = np.logical_and.accumulate(
        digits == _to_prefix_digits(probe_minhashes), axis=2
    )
    digests = [
        hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None
        for shingles in shingle_sets
    ]
    packed_labels = digits.view(">i8").astype(np.int64).ravel()
    labels = pa.FixedSizeListArray.from_arrays(packed_labels, join.trees)
    return {
        "digest": pa.array(digests, pa.binary()),
        "size": pa.array(map(len, shingle_sets), pa.int32()),
        "labels": labels.cast(pa.list_(pa.int64())),
        "reach": pa.array(prefix_matches.sum(axis=2).max(axis=1), pa.int32()),
    }


def _compute_minhashes(shingles: np.ndarray, trees: int) -> np.ndarray:
    minhashes = np.full(trees * MAX_PREFIX_DEPTH, np.iinfo(np.uint32).max, np.uint32)
    values = shingles.astype(np.uint32)[:, None] | 1
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = (
            values[start : start + _SHINGLE_BATCH_SIZE]
            * _PERMUTATIONS[: len(minhashes)]
        )
        np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
    return minhashes


def _to_prefix_digits(minhashes: np.ndarray) -> np.ndarray:
    return (
        mix64(minhashes.astype(np.uint64))
        .astype(np.uint8)
        .reshape(len(minhashes), -1, MAX_PREFIX_DEPTH)
    )


def _compute_majority_shingles(join: JaccardJoinConfig, members: pa.Table) -> bytes:
    """Return the shingles in more than half of the texts, which approximate their common source."""
    shingle_sets = build_shingle_sets(members["text"].to_pylist(), join.words)
    shingles, doc_freqs = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[2 * doc_freqs > len(shingle_sets)].tobytes()


def _is_near_center(
    join: JaccardJoinConfig, members: pa.Table, majority: bytes
) -> np.ndarray:
    center = np.frombuffer(majority, np.uint64)
    shingle_sets = build_shingle_sets(members["text"].to_pylist(), join.words)
    intersection_sizes = np.array(
        [
            len(np.intersect1d(shingles, center, assume_unique=True))
            for shingles in shingle_sets
        ]
    )
    union_sizes = (
        np.array([len(shingles) for shingles in shingle_sets])
        + len(center)
        - intersection_sizes
    )
    return (
        intersection_sizes / union_sizes >= (1 + join.threshold) / 2 + THRESHOLD_EPSILON
    )


def _verify_candidates(join: JaccardJoinConfig, depth: int, tile: Tile) -> None:
    labels = tile.members["labels"].combine_chunks().flatten().to_numpy()
    labels = labels.view(np.uint64).reshape(-1, join.trees)
    tree_masks = tile.members["trees"].to_numpy()
    label_xor = labels[tile.left, None] ^ labels[tile.right]
    best_tree = label_xor.argmin(axis=2)
    is_candidate = np.take_along_axis(label_xor, best_tree[..., None], 2)[
        ..., 0
    ] < 1 << 8 * (MAX_PREFIX_DEPTH - depth)
    should_verify = is_candidate & (tree_masks[tile.left, None] >> best_tree & 1 == 1)
    rows, columns = np.nonzero(
        np.triu(should_verify, 1) if tile.is_diagonal else should_verify
    )
    if not len(rows):
        return

    candidate_rows, (left, right) = np.unique(
        [tile.left[rows], tile.right[columns]], return_inverse=True
    )
    shingle_sets = build_shingle_sets(
        tile.members["text"].take(candidate_rows).to_pylist(), join.words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersection_sizes = _compute_intersection_sizes(shingle_sets, sizes)[left, right]
    is_match = (
        intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
        >= join.threshold
    )
    tile.link(candidate_rows[left[is_match]], candidate_rows[right[is_match]])


def _compute_intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product (off-diagonal only)."""
    shingles = np.concatenate(shingle_sets)
    order = shingles.argsort()
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
    is_repeat = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)))
    num_columns = columns.max(initial=-1) + 1
    for offset in range(0, num_columns, _COLUMN_BATCH_SIZE):
        start, end = np.searchsorted(columns, [offset, offset + _COLUMN_BATCH_SIZE])
        incidence = np.zeros(
            (len(shingle_sets), min(_COLUMN_BATCH_SIZE, num_columns - offset)),
            np.float32,
        )
        incidence[set_ids[start:end], columns[start:end] - offset] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes
