"""A convolutional text classifier based on Kim (2014), with training and inference in NumPy.

A word's embedding is the sum of the hashed embeddings of the word and its prefixes, so inflected
forms share parameters. Filters of several widths are convolved over the words, the activations are
max-pooled per filter, and a linear layer maps them to one logit. A single passage can therefore
determine the prediction, regardless of text length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import compress, islice

import numpy as np

from vacancylake.llm.hashing import WHOLE_WORD, count_hashes, mix64, iter_text_chunks
from vacancylake.llm.learning import Adam, sigmoid
from vacancylake.llm.tasks import offsets

PREFIX_LENGTHS = (5, 7, WHOLE_WORD)
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

# Minimum number of texts a feature must appear in to be learned.
MIN_DOC_FREQUENCY = 2

# Number of texts sampled from each class per training step.
TEXTS_PER_CLASS = 16

# The all-zero embedding row, used for unknown features and the padding between texts.
_PADDING_BUCKET = 0
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_WORDS_PER_BATCH = 1 << 13

_DROPOUT = 0.15
_DENSE_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 1.0
_WEIGHT_DECAY = 0.001

# Additive smoothing: treat every feature as also seen in this many minority-class texts.
_PRIOR_PSEUDOCOUNT = 1.0

# Embedding updates are strongly damped for features that appear in fewer texts than this.
_SHRINKAGE_DOC_COUNT = 10.0

# Mask of the weights each filter uses within the widest window.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH).repeat(EMBEDDING_DIM)
    < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)


@dataclass
class Vocabulary:
    """Maps hashes to buckets. ``features`` holds the sorted hashes of the non-padding buckets."""

    features: np.ndarray

    def read(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as concatenated word buckets and the start offset of each text.

        Each text is left-padded so that no window from the previous text reaches its words, and
        ends with one padding token.
        """
        chunks = []
        counts = np.zeros(len(texts), np.int64)
        for rows, hashes in _iter_word_features(texts):
            chunks.append(
                (rows, self._buckets_of(hashes.ravel()).reshape(hashes.shape))
            )
            np.add.at(counts, rows, 1)
        bounds = offsets(counts + _MAX_KERNEL_WIDTH)
        position = _MAX_KERNEL_WIDTH - 1
        buckets = np.full((len(PREFIX_LENGTHS), bounds[-1]), _PADDING_BUCKET, np.int32)
        for rows, chunk_buckets in chunks:
            buckets[:, position + np.arange(len(rows)) + rows * _MAX_KERNEL_WIDTH] = (
                chunk_buckets
            )
            position += len(rows)
        return buckets, bounds

    def read_compactly(
        self, texts: Sequence[str | None]
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return the buckets the texts use, and the texts encoded with only those buckets."""
        buckets, bounds = self.read(texts)
        is_used = np.zeros(len(self.features) + 1, bool)
        is_used[buckets] = True
        is_used[_PADDING_BUCKET] = False
        return np.flatnonzero(is_used), (
            is_used.cumsum(dtype=np.int32)[buckets],
            bounds,
        )

    def __getstate__(self) -> dict[str, np.ndarray]:
        """Skip ``_directory`` when pickling: it is as large as the weights and cheap to rebuild."""
        return {
            name: value for name, value in vars(self).items() if name != "_directory"
        }

    @cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray, np.uint64]:
        """Lookup index: features plus a sentinel, start offsets by hash prefix, and prefix shift."""
        bits = (4 * len(self.features) + 1).bit_length()
        shift = np.uint64(64 - bits)
        starts = self.features.searchsorted(
            np.arange(1 << bits, dtype=np.uint64) << shift
        )
        return np.append(self.features, ~np.uint64(0)), starts.astype(np.int32), shift

    def _buckets_of(self, hashes: np.ndarray) -> np.ndarray:
        features, starts, shift = self._directory
        positions = starts.take((hashes >> shift).view(np.int64))
        pending = np.flatnonzero(features.take(positions) < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[features.take(positions[pending]) < hashes[pending]]
        return np.where(
            features.take(positions) == hashes, positions + 1, _PADDING_BUCKET
        )


class FeatureClassCounts:
    """Per-class document frequencies of ``features``, indexed by bucket.

    ``counts`` has one row per class, and ``totals`` holds the per-class sums over all features.
    """

    def __init__(
        self, features: np.ndarray, counts: np.ndarray, totals: np.ndarray
    ) -> None:
        self.features = features
        self._counts = np.insert(
            counts * (counts.sum(axis=0) >= MIN_DOC_FREQUENCY),
            _PADDING_BUCKET,
            0,
            axis=1,
        )
        self._shares = (totals + 1) / (totals.sum() + 2)

    def log_odds(self, without: Sequence[int] = (0, 0)) -> np.ndarray:
        """Return the log odds ratios after subtracting ``without`` from the per-class counts."""
        negative, positive = (
            np.log(
                (class_counts - excluded).clip(0) / prior
                + _PRIOR_PSEUDOCOUNT / self._shares.min()
            )
            for class_counts, excluded, prior in zip(
                self._counts, without, self._shares
            )
        )
        return (positive - negative).astype(np.float32)

    def trust(self) -> np.ndarray:
        total = self._counts.sum(axis=0, dtype=np.float32)
        return (total / (total + _SHRINKAGE_DOC_COUNT)) ** 2


@dataclass
class ConvNet(Vocabulary):
    """Text CNN with a bucket per hash found in at least two training texts. Others embed as zero."""

    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    @staticmethod
    def untrained(class_counts: FeatureClassCounts) -> ConvNet:
        """Initialize a model. A feature's noise derives from its hash, so all tasks agree on it."""
        shrinkage = class_counts.trust()
        embeddings = np.zeros((len(shrinkage), EMBEDDING_DIM), np.float32)
        embeddings[:, 0] = class_counts.log_odds()
        for dimension in range(1, EMBEDDING_DIM):
            uniform = (
                mix64(class_counts.features + np.uint64(dimension)).view(np.int64)
                / 2.0**63
            )
            embeddings[1:, dimension] = 0.1 * 3**0.5 * uniform * shrinkage[1:]
        kernels = (
            np.random.default_rng(0).normal(0, 0.1, _KERNEL_MASK.shape) * _KERNEL_MASK
        )
        num_filters = len(_KERNEL_MASK)
        kernels[:, 0] += 0.5
        dense = (
            kernels,
            np.zeros(num_filters),
            np.full(num_filters, 1 / num_filters),
            -np.ones(1),
        )
        return ConvNet(
            class_counts.features,
            embeddings,
            *(param.astype(np.float32) for param in dense),
        )

    @staticmethod
    def fit(
        texts: Sequence[str], labels: np.ndarray, steps: int, seed: int = 0
    ) -> ConvNet:
        """Train in a single process on texts of both classes, using class-balanced batches."""
        trainer = _InMemoryTrainer(texts, labels, np.random.default_rng(seed))
        trainer.run(steps)
        return trainer.net

    @property
    def dense(self) -> list[np.ndarray]:
        return [self.kernels, self.biases, self.output, self.intercept]

    def dense_rows(self) -> np.ndarray:
        """Return a copy of the non-embedding weights, packed into rows of ``EMBEDDING_DIM``."""
        flat = np.concatenate([param.ravel() for param in self.dense])
        return np.pad(flat, (0, -len(flat) % EMBEDDING_DIM)).reshape(-1, EMBEDDING_DIM)

    def set_dense_rows(self, rows: np.ndarray) -> None:
        for param, start in zip(
            self.dense, offsets([param.size for param in self.dense])
        ):
            param.flat = rows.flat[start : start + param.size]

    def logits(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return one logit per untruncated text. Texts with no known words get the same logit."""
        return self.logits_of(*self.read(texts))

    def logits_of(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        pooled = np.zeros((len(self.biases), len(bounds) - 1), np.float32)
        for start, activations in self.responses(
            partial(self.embed, buckets), bounds[-1]
        ):
            first, last = np.searchsorted(
                bounds, [start, start + activations.shape[1] - 1], "right"
            )
            batch_bounds = np.maximum(bounds[first - 1 : last] - start, 0)
            running_max = pooled[:, first - 1 : last]
            np.maximum(
                running_max,
                np.maximum.reduceat(activations, batch_bounds, axis=1),
                out=running_max,
            )
        return (self.output.astype(float) @ pooled) + self.intercept

    def embed(self, buckets: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the word embeddings at ``positions``. Positions past the end count as padding."""
        return self.embeddings.take(
            buckets.take(positions, axis=1, mode="clip"), axis=0
        ).sum(axis=0)

    def responses(
        self, embed: Callable[[np.ndarray], np.ndarray], length: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(start, activations)`` for all filters over ``length`` positions, in batches."""
        for start in range(0, length, _WORDS_PER_BATCH):
            batch_size = min(_WORDS_PER_BATCH, length - start)
            word_vectors = embed(
                np.arange(start, start + batch_size + _MAX_KERNEL_WIDTH - 1)
            )
            windows = np.hstack(
                [
                    word_vectors[shift : shift + batch_size]
                    for shift in range(_MAX_KERNEL_WIDTH)
                ]
            )
            yield start, self.kernels @ windows.T + self.biases[:, None]


class SGDTrainer:
    """Mini-batch gradient descent on selected ``rows`` of encoded texts, even just a few hundred.

    With random initialization, the model would overfit so few texts before finding the informative
    words. The first embedding dimension is therefore initialized to the feature's log odds ratio,
    as in Li et al. (2017). During training, each text uses leave-one-out log odds that exclude its
    own contribution.
    """

    def __init__(
        self,
        net: ConvNet,
        class_counts: FeatureClassCounts,
        words: tuple[np.ndarray, np.ndarray],
        labels: np.ndarray,
        rows: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        self.net, self._dense = net, Adam(net.dense)
        self._trust = class_counts.trust()[:, None]
        leave_one_out = [
            class_counts.log_odds(without=excluded) for excluded in ((1, 0), (0, 1))
        ]
        self._own_share = class_counts.log_odds() - np.stack(leave_one_out)

        self._random, self._labels = rng, labels
        self._buckets, self._bounds = words
        rows_by_class = [
            rows[labels[rows] == label] for label in np.unique(labels[rows])
        ]
        self._queues = [
            _iter_shuffled_rows(class_rows, rng) for class_rows in rows_by_class
        ]
        self.steps_per_pass = -(-max(map(len, rows_by_class)) // TEXTS_PER_CLASS)

    def run(self, steps: int, turn: int = 0, turns: int = 1) -> None:
        """Run one of ``turns`` training rounds. The learning rate decays over their second half."""
        for step in range(steps):
            self.step(pace=min(2 - 2 * (turn + step / steps) / turns, 1))

    def step(self, pace: float) -> None:
        """Train on one mini-batch. Gradients flow only through each filter's max-pooled window."""
        net, (buckets, bounds, labels) = self.net, self._draw()
        own_contribution = self._own_share[labels.repeat(np.diff(bounds)), buckets].sum(
            axis=0
        )

        def embed(positions: np.ndarray) -> np.ndarray:
            word_vectors = net.embed(buckets, positions)
            word_vectors[..., 0] -= own_contribution.take(positions, mode="clip")
            return word_vectors

        pooled = np.zeros((len(labels), len(net.biases)), np.float32)
        max_positions = np.zeros(pooled.shape, np.int64)
        for start, activations in net.responses(embed, bounds[-1]):
            batch_bounds = (bounds - start).clip(0, activations.shape[1])
            for row in np.flatnonzero(np.diff(batch_bounds)):
                row_activations = activations[
                    :, batch_bounds[row] : batch_bounds[row + 1]
                ]
                is_new_max = row_activations.max(axis=1) > pooled[row]
                max_positions[row, is_new_max] = (
                    start
                    + batch_bounds[row]
                    + row_activations[is_new_max].argmax(axis=1)
                )
                pooled[row, is_new_max] = row_activations[is_new_max].max(axis=1)

        errors = (sigmoid(pooled @ net.output + net.intercept) - labels) / len(labels)
        filter_grads = (errors[:, None] * net.output * (pooled > 0)).astype(np.float32)
        positions = max_positions[..., None] + np.arange(_MAX_KERNEL_WIDTH)
        windows = embed(positions).reshape(*pooled.shape, -1)
        kernel_grads = (
            np.einsum("tf,tfw->fw", filter_grads, windows) + _WEIGHT_DECAY * net.kernels
        )
        word_grads = (filter_grads[..., None] * net.kernels).reshape(
            *positions.shape, EMBEDDING_DIM
        )

        used_buckets = buckets.take(positions, axis=1, mode="clip")
        np.subtract.at(
            net.embeddings,
            used_buckets,
            pace * _EMBEDDING_LEARNING_RATE * self._trust[used_buckets] * word_grads,
        )
        gradients = [
            kernel_grads * _KERNEL_MASK,
            filter_grads.sum(axis=0),
            errors @ pooled,
            errors.sum(),
        ]
        self._dense.step(gradients, pace * _DENSE_LEARNING_RATE)

    def _draw(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample a mini-batch of buckets, offsets and labels, with feature dropout applied."""
        rows = np.array(
            [row for queue in self._queues for row in islice(queue, TEXTS_PER_CLASS)]
        )
        bounds = self._bounds
        buckets = np.hstack(
            [self._buckets[:, bounds[row] : bounds[row + 1]] for row in rows]
        )
        buckets[self._random.random(buckets.shape, np.float32) < _DROPOUT] = (
            _PADDING_BUCKET
        )
        return buckets, offsets(bounds[rows + 1] - bounds[rows]), self._labels[rows]


class _InMemoryTrainer(SGDTrainer):
    """Trains a new model on texts held in memory."""

    def __init__(
        self, texts: Sequence[str], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        features, counts = count_document_frequencies(texts, labels)
        is_frequent = counts.sum(axis=0) >= MIN_DOC_FREQUENCY
        class_counts = FeatureClassCounts(
            features[is_frequent], counts[:, is_frequent], counts.sum(axis=1)
        )
        net = ConvNet.untrained(class_counts)
        super().__init__(
            net, class_counts, net.read(texts), labels, np.arange(len(texts)), rng
        )


def _iter_shuffled_rows(rows: np.ndarray, rng: np.random.Generator) -> Iterator[int]:
    """Yield rows indefinitely, reshuffling after each full pass."""
    while True:
        yield from rng.permutation(rows)


def _iter_word_features(
    texts: Sequence[str | None],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ordered chunks of words as their text indices and one hash per prefix length."""
    for chunk in iter_text_chunks(texts, "alphanumeric"):
        rows = np.repeat(chunk.rows, np.diff(chunk.word_bounds))
        yield rows, np.stack([chunk.word_hashes(prefix) for prefix in PREFIX_LENGTHS])


def count_document_frequencies(
    texts: Sequence[str], labels: np.ndarray, num_classes: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return all features and their per-class document frequencies.

    Each chunk of a long text counts as a separate document.
    """

    def iter_text_features(label: int) -> Iterator[np.ndarray]:
        for rows, hashes in _iter_word_features(list(compress(texts, labels == label))):
            yield from map(
                np.unique, np.split(hashes, np.flatnonzero(np.diff(rows)) + 1, axis=1)
            )

    counts_by_class = [
        count_hashes(iter_text_features(label)) for label in range(num_classes)
    ]
    features, _ = count_hashes(hashes for hashes, _ in counts_by_class)
    counts = np.zeros((num_classes, len(features)), np.int64)
    for label, (hashes, frequencies) in enumerate(counts_by_class):
        counts[label, np.searchsorted(features, hashes)] = frequencies
    return features, counts
