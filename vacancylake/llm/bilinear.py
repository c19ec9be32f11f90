"""A class-factored log-bilinear language model (Mnih and Hinton 2007).

The embeddings of the preceding symbols are multiplied by position-specific matrices and summed into
a predicted vector. Its dot product with an output embedding adjusts a unigram prior: once for the
next symbol's class, and once for the symbol within that class. Both distributions are normalised
exactly, using matrix products over about ``2 * sqrt(VOCAB_SIZE)`` output embeddings.

Training avoids normalisation by using noise-contrastive estimation (Mnih and Teh 2012), which
discriminates the true class and symbol from noise sampled from the priors. Tokens of the same class
are grouped and share their noise samples, so training is also a batch of matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from vacancylake.llm.learning import sigmoid
from vacancylake.llm.tasks import offsets

NUM_CLASSES = 128
CLASS_SIZE = 128
VOCAB_SIZE = NUM_CLASSES * CLASS_SIZE
# Beginning-of-sequence symbol that pads the context before a text's first token.
START_SYMBOL = VOCAB_SIZE

CONTEXT_SIZE = 3
EMBEDDING_DIM = 16
NOISE_SAMPLES = 8
LEARNING_RATE = 0.4
MIXER_LEARNING_RATE = 0.1

_TOKENS_PER_GROUP = 16
_GROUPS_PER_STEP = 128
_SCORING_BATCH_SIZE = 512
# Logits are clipped to this magnitude so that their exponentials fit in float32.
_MAX_LOGIT = 40


@dataclass(frozen=True)
class UnigramPriors:
    """The unigram distribution over symbols. Each class is a contiguous block of symbols."""

    masses: np.ndarray

    @cached_property
    def of_class(self) -> np.ndarray:
        return (
            self.masses.reshape(NUM_CLASSES, CLASS_SIZE).sum(axis=1) / self.masses.sum()
        )

    @cached_property
    def within_class(self) -> np.ndarray:
        symbol_masses = (
            self.masses.reshape(NUM_CLASSES, CLASS_SIZE) + (self.of_class == 0)[:, None]
        )
        return symbol_masses / symbol_masses.sum(axis=1, keepdims=True)

    def noise(self, classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """For each class, sample the output row indices of noise classes and in-class noise symbols."""
        shape = (len(classes), NOISE_SAMPLES)
        cdf = self.within_class.cumsum()
        noise_classes = rng.choice(NUM_CLASSES, shape, p=self.of_class)
        noise_symbols = cdf.searchsorted(classes[:, None] + rng.random(shape)).clip(
            max=VOCAB_SIZE - 1
        )
        return np.hstack([VOCAB_SIZE + noise_classes, noise_symbols])


@dataclass(frozen=True)
class Network:
    """The model weights and their per-row AdaGrad accumulators (sums of squared gradients).

    Attributes:
        inputs: Input embeddings for each symbol and for ``START_SYMBOL``.
        mixers: The stacked context matrices, one per position, nearest first.
        outputs: Output embeddings for each symbol, then each class. The last column is the bias.
    """

    inputs: np.ndarray
    mixers: np.ndarray
    outputs: np.ndarray
    input_squares: np.ndarray
    mixer_squares: np.ndarray
    output_squares: np.ndarray

    @classmethod
    def untrained(cls) -> Network:
        """Create an initial network whose predictions equal the priors."""
        inputs = np.random.default_rng(0).normal(
            scale=0.1, size=(VOCAB_SIZE + 1, EMBEDDING_DIM)
        )
        weights = (
            inputs,
            np.tile(np.eye(EMBEDDING_DIM), (CONTEXT_SIZE, 1)),
            np.zeros((VOCAB_SIZE + NUM_CLASSES, EMBEDDING_DIM)),
        )
        accumulators = (np.ones(len(matrix)) for matrix in weights)
        return cls(*(array.astype(np.float32) for array in (*weights, *accumulators)))

    def blended(self, other: Network, other_weight: float) -> Network:
        """Return the weighted average of this network and ``other``, which gets ``other_weight``."""
        pairs = (
            (getattr(self, field.name), getattr(other, field.name))
            for field in fields(self)
        )
        return Network(*(left + other_weight * (right - left) for left, right in pairs))

    def log_gains(
        self, priors: UnigramPriors, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return ``ln(P(symbol | context) / P(symbol))`` for each token."""
        log_ratios, (classes, class_offsets) = np.zeros(len(symbols)), np.divmod(
            symbols, CLASS_SIZE
        )
        for class_id, indices in _iter_class_batches(classes, _SCORING_BATCH_SIZE):
            predicted = self._predicted(contexts[indices])[1]
            symbol_outputs = self.outputs[
                class_id * CLASS_SIZE : (class_id + 1) * CLASS_SIZE
            ]
            log_ratios[indices] = _log_likelihood_ratio(
                predicted, self.outputs[VOCAB_SIZE:], priors.of_class, class_id
            )
            log_ratios[indices] += _log_likelihood_ratio(
                predicted,
                symbol_outputs,
                priors.within_class[class_id],
                class_offsets[indices],
            )
        return log_ratios

    def train(
        self,
        priors: UnigramPriors,
        contexts: np.ndarray,
        symbols: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Train for one epoch on the given tokens, updating the weights in place."""
        groups = rng.permutation(_sample_class_groups(symbols // CLASS_SIZE, rng))
        classes = symbols[groups[:, 0]] // CLASS_SIZE
        shared_rows = np.column_stack(
            [VOCAB_SIZE + classes, priors.noise(classes, rng)]
        )
        for start in range(0, len(groups), _GROUPS_PER_STEP):
            batch = slice(start, start + _GROUPS_PER_STEP)
            indices = groups[batch].ravel()
            batch_contexts = contexts.take(indices, axis=0)
            targets = symbols[indices]
            input_grads, mixer_grads, output_grads = self.gradients(
                batch_contexts, targets, shared_rows[batch], indices >= 0
            )
            output_rows = np.append(targets, shared_rows[batch])
            _adagrad_step(
                self.inputs,
                self.input_squares,
                batch_contexts.ravel(),
                input_grads,
                LEARNING_RATE,
            )
            _adagrad_step(
                self.mixers,
                self.mixer_squares,
                np.arange(len(mixer_grads)),
                mixer_grads,
                MIXER_LEARNING_RATE,
            )
            _adagrad_step(
                self.outputs,
                self.output_squares,
                output_rows,
                output_grads,
                LEARNING_RATE,
            )

    def gradients(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        shared_rows: np.ndarray,
        mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradients of the noise-contrastive log-likelihood for a batch of whole groups.

        ``shared_rows`` holds each group's output row indices: its class, then its noise samples.
        ``mask`` is false for padding. Returns the gradients for each context symbol, for the context
        matrices, and for each token's output row followed by each shared output row.
        """
        embedded, predicted = self._predicted(contexts)
        target_outputs = self.outputs.take(symbols, axis=0)
        shared_outputs = self.outputs.take(shared_rows, axis=0)
        grouped = predicted.reshape(len(shared_rows), -1, EMBEDDING_DIM)
        log_noise_ratio = math.log(NOISE_SAMPLES)
        target_errors = (
            mask
            * sigmoid(
                log_noise_ratio - np.einsum("ij,ij->i", predicted, target_outputs)
            )
        )[:, None]
        shared_errors = -sigmoid(
            grouped @ shared_outputs.transpose(0, 2, 1) - log_noise_ratio
        )
        shared_errors[:, :, 0] += 1
        shared_errors *= mask.reshape(len(shared_rows), -1, 1)

        predicted_grads = target_errors * target_outputs + (
            shared_errors @ shared_outputs
        ).reshape(-1, EMBEDDING_DIM)
        predicted_grads[:, -1] = 0
        shared_grads = (shared_errors.transpose(0, 2, 1) @ grouped).reshape(
            -1, EMBEDDING_DIM
        )
        output_grads = np.vstack([target_errors * predicted, shared_grads])
        return (
            (predicted_grads @ self.mixers.T).reshape(-1, EMBEDDING_DIM),
            embedded.T @ predicted_grads,
            output_grads,
        )

    def _predicted(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = self.inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = embedded @ self.mixers
        predicted[:, -1] = 1
        return embedded, predicted


def build_contexts(symbols: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return each token's preceding symbols, nearest first, for texts delimited by ``text_offsets``."""
    contexts = np.empty((len(symbols), CONTEXT_SIZE), symbols.dtype)
    shifted = symbols
    for position in range(CONTEXT_SIZE):
        shifted = np.roll(shifted, 1)
        shifted[text_offsets[:-1]] = START_SYMBOL
        contexts[:, position] = shifted
    return contexts


def _log_likelihood_ratio(
    predicted: np.ndarray,
    outputs: np.ndarray,
    priors: np.ndarray,
    targets: np.ndarray | int,
) -> np.ndarray:
    logits = predicted @ outputs.T
    logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    target_logits = logits[np.arange(len(logits)), targets]
    return target_logits - np.log(
        np.exp(logits, out=logits) @ priors.astype(logits.dtype)
    )


def _iter_class_batches(
    classes: np.ndarray, batch_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(class_id, token_indices)`` batches of at most ``batch_size`` tokens."""
    order = classes.astype(np.uint8).argsort(kind="stable")
    bounds = offsets(np.bincount(classes))
    for class_id, (class_start, class_end) in enumerate(zip(bounds, bounds[1:])):
        for start in range(class_start, class_end, batch_size):
            yield class_id, order[start : min(start + batch_size, class_end)]


def _sample_class_groups(classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Shuffle token indices into single-class rows, padding each class's last row with -1."""
    shuffled = rng.permutation(len(classes))
    class_counts = np.bincount(classes)
    order = shuffled[classes.astype(np.uint8)[shuffled].argsort(kind="stable")]
    padded = np.insert(
        order, np.repeat(class_counts.cumsum(), -class_counts % _TOKENS_PER_GROUP), -1
    )
    return padded.reshape(-1, _TOKENS_PER_GROUP)


def _adagrad_step(
    weights: np.ndarray,
    accumulators: np.ndarray,
    rows: np.ndarray,
    gradients: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one AdaGrad update in place to the given row indices, which may contain duplicates."""
    np.add.at(accumulators, rows, np.einsum("ij,ij->i", gradients, gradients))
    updates = gradients * (learning_rate / np.sqrt(accumulators[rows]))[:, None]
    # Scatter-add is the training bottleneck; a complex64 view updates two floats per operation.
    pair_indices = rows[:, None].astype(np.intp) * (EMBEDDING_DIM // 2) + np.arange(
        EMBEDDING_DIM // 2
    )
    np.add.at(
        weights.view(np.complex64).ravel(),
        pair_indices.ravel(),
        updates.view(np.complex64).ravel(),
    )
