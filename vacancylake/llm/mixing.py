"""Train and cross-validate the convolutional classifier on all labelled texts.

Spark computes feature counts over all texts. Tasks then train replicas of the networks, one per
shard, and the replicas are averaged several times during the pass over the shards (iterative
parameter mixing; McDonald, Hall and Mann 2010). Each task holds embeddings only for the features in
its shard and emits only the weights that changed. No text is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.convnet import (
    EMBEDDING_DIM,
    MIN_DOC_FREQUENCY,
    TEXTS_PER_CLASS,
    ConvNet,
    SGDTrainer,
    FeatureClassCounts,
    Vocabulary,
    count_document_frequencies,
)
from vacancylake.llm.language import LanguageFilters
from vacancylake.llm.shards import FOLDS, ShardedDataset, read_shards
from vacancylake.llm.tasks import distribute_library
from vacancylake.runtime import stage

AVERAGING_ROUNDS = 4

# Weight deltas are quantized to integer multiples of this, so their sums are order-independent.
_FIXED_POINT_UNIT = 2.0**-12

_COUNT_COLUMNS = [f"texts_{i}" for i in range(2 * FOLDS)]
_DELTA_COLUMNS = [f"change_{i}" for i in range(EMBEDDING_DIM)]


@dataclass
class _FoldCounts(Vocabulary):
    """Document frequency of each feature, and the total over all features, by fold and label.

    Network ``n`` trains on the folds in the mask ``folds[n]``. Network ``FOLDS`` trains on all.
    """

    counts: np.ndarray
    totals: np.ndarray
    folds: np.ndarray

    def evidence(self, net_idx: int, buckets: np.ndarray) -> FeatureClassCounts:
        counts = self.counts.take(buckets - 1, axis=2)[self.folds[net_idx]].sum(
            axis=0, dtype=np.int64
        )
        totals = self.totals[self.folds[net_idx]].sum(axis=0)
        return FeatureClassCounts(self.features[buckets - 1], counts, totals)


@dataclass(frozen=True)
class _WeightDeltas:
    """A network's accumulated sparse weight updates.

    Positive ``places`` are embedding buckets; negative ones index the network's dense rows.
    """

    places: np.ndarray
    values: np.ndarray

    def plus(self, indices: np.ndarray, values: np.ndarray) -> _WeightDeltas:
        merged_indices = np.union1d(self.places, indices)
        sums = np.zeros((len(merged_indices), EMBEDDING_DIM), np.float32)
        sums[merged_indices.searchsorted(self.places)] = self.values
        sums[merged_indices.searchsorted(indices)] += values
        return _WeightDeltas(merged_indices, sums)

    def net(self, class_counts: FeatureClassCounts, buckets: np.ndarray) -> ConvNet:
        """Build the current network, restricted to the ``buckets`` covered by ``class_counts``."""
        net = ConvNet.untrained(class_counts)
        is_dense = self.places < 0
        in_buckets = np.isin(self.places, buckets)
        net.embeddings[
            buckets.searchsorted(self.places[in_buckets]) + 1
        ] += self.values[in_buckets]
        dense = net.dense_rows()
        dense[self.places[is_dense]] += self.values[is_dense]
        net.set_dense_rows(dense)
        return net


def cross_validate(
    shards: ShardedDataset, languages: LanguageFilters, steps: int
) -> tuple[ConvNet, DataFrame]:
    """Return the network trained on all texts and out-of-fold ``(label, language, logit)`` rows.

    Each network runs at least ``steps`` sequential steps, and enough to sample all its training
    texts. If holding out a fold would leave a class empty, that fold's network trains on all folds.
    """
    distribute_library(shards.rows.sparkSession)
    sc = shards.rows.sparkSession.sparkContext
    fold_counts = _count_features(shards)
    pa.default_memory_pool().release_unused()
    fold_counts_bc = sc.broadcast(fold_counts)
    *fold_deltas, full_deltas = _train(shards, fold_counts_bc, steps)

    models_bc = sc.broadcast((fold_deltas, languages))
    schema = "label bigint, language bigint, logit double"
    logits = shards.distinct_rows.mapInArrow(
        partial(_predict_out_of_fold, fold_counts_bc, models_bc), schema
    )
    logits = stage(logits, "logits")
    models_bc.destroy()
    fold_counts_bc.destroy()
    buckets = np.arange(len(fold_counts.features)) + 1
    return full_deltas.net(fold_counts.evidence(FOLDS, buckets), buckets), logits


def _count_features(shards: ShardedDataset) -> _FoldCounts:
    def count_per_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches):
            features, counts = count_document_frequencies(
                shard.texts, 2 * shard.folds + shard.labels, 2 * FOLDS
            )
            yield pa.record_batch(
                [features.view(np.int64), *counts], ["feature", *_COUNT_COLUMNS]
            )

    shard_counts = shards.distinct_rows.mapInArrow(
        count_per_shard, _bigint_schema("feature", *_COUNT_COLUMNS)
    )
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]
    feature_counts = stage(shard_counts.groupBy("feature").agg(*sum_exprs), "features")
    totals = np.reshape(feature_counts.agg(*sum_exprs).first(), (FOLDS, 2))

    frequent_features = feature_counts.where(
        sum(map(F.col, _COUNT_COLUMNS)) >= MIN_DOC_FREQUENCY
    )
    table = frequent_features.select(
        "feature", *(F.col(name).cast("int") for name in _COUNT_COLUMNS)
    ).toArrow()
    features = table["feature"].to_numpy().view(np.uint64)
    order = features.argsort()
    columns = (table[name].to_numpy()[order] for name in _COUNT_COLUMNS)
    counts = np.stack(
        [column.astype(np.min_scalar_type(column.max(initial=0))) for column in columns]
    )

    fold_masks = ~np.eye(FOLDS + 1, FOLDS, dtype=bool)
    fold_masks[(fold_masks @ shards.sizes).min(axis=1) == 0] = True
    return _FoldCounts(
        features[order], counts.reshape(FOLDS, 2, len(order)), totals, fold_masks
    )


def _train(
    shards: ShardedDataset, counted: Broadcast, steps: int
) -> list[_WeightDeltas]:
    # When shards hold only a few long texts, use more rounds to avoid resampling each text often.
    steps_per_shard = shards.sizes.sum(axis=0).max() / shards.count / TEXTS_PER_CLASS
    num_rounds = min(
        max(math.ceil(steps / steps_per_shard), AVERAGING_ROUNDS), shards.count
    )
    net_deltas = [
        _WeightDeltas(np.zeros(0, np.int64), np.zeros((0, EMBEDDING_DIM), np.float32))
    ] * (FOLDS + 1)
    for round_idx, shard_ids in enumerate(
        np.array_split(np.arange(shards.count), num_rounds)
    ):
        deltas_bc = shards.rows.sparkSession.sparkContext.broadcast(net_deltas)
        train_fn = partial(
            _train_shards,
            counted,
            deltas_bc,
            math.ceil(steps / num_rounds),
            round_idx,
            num_rounds,
        )
        delta_sums = (
            shards.rows.where(
                F.col("shard").between(int(shard_ids[0]), int(shard_ids[-1]))
            )
            .mapInArrow(train_fn, _bigint_schema("net", "place", *_DELTA_COLUMNS))
            .groupBy("net", "place")
            .sum(*_DELTA_COLUMNS)
            .toArrow()
        )
        deltas_bc.destroy()
        net_ids, indices, *columns = (
            column.to_numpy() for column in delta_sums.columns
        )
        means = np.column_stack(columns) * (_FIXED_POINT_UNIT / len(shard_ids))
        net_deltas = [
            deltas.plus(indices[net_ids == n], means[net_ids == n])
            for n, deltas in enumerate(net_deltas)
        ]
    return net_deltas


def _train_shards(
    counted: Broadcast,
    start: Broadcast,
    steps: int,
    turn: int,
    turns: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a replica of each network on each shard and yield the quantized weight deltas."""
    for shard in read_shards(batches):
        buckets, words = counted.value.read_compactly(shard.texts)
        for net_idx, deltas in enumerate(start.value):
            train_rows = np.flatnonzero(counted.value.folds[net_idx][shard.folds])
            if not len(train_rows):
                continue
            class_counts = counted.value.evidence(net_idx, buckets)
            net = deltas.net(class_counts, buckets)
            initial_weights = np.vstack([net.dense_rows(), net.embeddings[1:]])
            rng = np.random.default_rng([shard.number, net_idx])
            trainer = SGDTrainer(
                net, class_counts, words, shard.labels, train_rows, rng
            )
            trainer.run(max(steps, trainer.steps_per_pass), turn, turns)

            quantized = np.rint(
                (np.vstack([net.dense_rows(), net.embeddings[1:]]) - initial_weights)
                / _FIXED_POINT_UNIT
            )
            is_changed = quantized.any(axis=1)
            indices = np.append(np.arange(len(buckets) - len(quantized), 0), buckets)[
                is_changed
            ]
            columns = [
                np.full(len(indices), net_idx),
                indices,
                *quantized[is_changed].T.astype(np.int64),
            ]
            yield pa.record_batch(columns, ["net", "place", *_DELTA_COLUMNS])


def _predict_out_of_fold(
    counted: Broadcast, judges: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fold_deltas, languages = judges.value
    for shard in read_shards(batches):
        for fold in np.unique(shard.folds):
            is_held_out = shard.folds == fold
            texts = list(compress(shard.texts, is_held_out))
            buckets, words = counted.value.read_compactly(texts)
            net = fold_deltas[fold].net(counted.value.evidence(fold, buckets), buckets)
            columns = [
                shard.labels[is_held_out],
                languages.identify(texts)[0],
                net.logits_of(*words),
            ]
            yield pa.record_batch(columns, ["label", "language", "logit"])


def _bigint_schema(*names: str) -> str:
    return ", ".join(f"{name} bigint" for name in names)
