"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The number of labelled examples varies by language, and so does the classifier's confidence. Its
logits on held-out labelled texts are therefore used to calibrate one threshold per language. The
language is detected from the text itself, so a score depends only on the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.convnet import ConvNet
from vacancylake.llm.language import LanguageFilters
from vacancylake.llm.learning import sigmoid
from vacancylake.llm.mixing import cross_validate
from vacancylake.llm.shards import build_labelled_shards
from vacancylake.llm.tasks import with_text_columns

SHARD_ROWS = 2_000
SHARD_BYTES = 8 << 20
TRAINING_STEPS = 400

# L2 regularization strengths for the slope, the shared intercept and the per-language offsets.
_SLOPE_RIDGE = 1.0
_COMMON_RIDGE = 0.01
_LANGUAGE_RIDGE = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated classifier that scores a text as ``sigmoid(slope * logit - thresholds[language])``.

    The last threshold applies to texts in an unknown language. ``net`` is None if a class was
    missing from the training labels, in which case every logit is 0.
    """

    net: ConvNet | None
    languages: LanguageFilters
    slope: float
    thresholds: np.ndarray

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        logits = self.net.logits(texts) if self.net else np.zeros(len(texts))
        return sigmoid(
            self.slope * logits - self.thresholds[self.languages.identify(texts)[0]]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    languages: LanguageFilters,
    shard_rows: int = SHARD_ROWS,
    shard_bytes: int = SHARD_BYTES,
    steps: int = TRAINING_STEPS,
) -> ToxicityModel:
    """Train a toxicity model on ``labels.toxic``.

    The word counts, network and thresholds are fitted on all labelled texts. Each task trains on
    about ``shard_rows`` texts and ``shard_bytes`` bytes at a time. Training runs for at least
    ``steps`` steps, or longer if needed to sample every text. Labels other than 0 and 1 are
    ignored, null texts are treated as empty, and texts are deduplicated.

    If either class is missing, every text is scored with the toxic base rate, smoothed by adding
    one clean example. If there are no labels, nothing is predicted toxic.
    """
    shards = build_labelled_shards(docs, labels, "toxic", shard_rows, shard_bytes)
    class_counts = shards.sizes.sum(axis=0)
    n_groups = len(languages.languages) + 1
    if not class_counts.all():
        n_clean, n_toxic = class_counts + [1, 0] + 0.01
        return ToxicityModel(
            None, languages, 0.0, np.full(n_groups, -np.log(n_toxic / n_clean))
        )

    net, logits = cross_validate(shards, languages, steps)
    # The class weights average 1 and restore the class distribution from before deduplication.
    class_weights = (
        shards.documents / shards.documents.sum() * class_counts.sum() / class_counts
    )
    slope, intercept, *lang_offsets = _calibrate(logits, class_weights, n_groups)
    # Clamp the slope: a negative value can only be noise and would invert the ranking.
    return ToxicityModel(
        net, languages, max(slope, 0.01), -(intercept + np.array(lang_offsets))
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, computed on the full text) and ``predicted`` (1 if ``score >= 0.5``).

    Null and empty texts get the same score as any text with no known words. All rows and columns
    are preserved, except that existing ``score`` and ``predicted`` columns are overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict[str, pa.Array]:
        scores = model_bc.value.scores(texts.to_pylist())
        return {
            "score": pa.array(scores),
            "predicted": pa.array((scores >= 0.5).astype(np.int32)),
        }

    return with_text_columns(docs, score_batch, {"score": "double", "predicted": "int"})


def _calibrate(
    logits: DataFrame, class_weights: np.ndarray, n_groups: int
) -> np.ndarray:
    """Fit the slope, shared intercept and per-language offsets to ``(label, language, logit)``.

    Uses class-weighted logistic regression, solved with Newton's method. Each iteration aggregates
    six sums per language over all rows. Language -1 maps to the last of the ``n_groups`` groups.
    """
    ridge = np.array([_SLOPE_RIDGE, _COMMON_RIDGE, *[_LANGUAGE_RIDGE] * n_groups])
    logit = F.col("logit")
    label = F.col("label")
    group = F.pmod("language", F.lit(n_groups))
    weight = F.lit(class_weights.tolist())[label]

    def compute_loss_and_step(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        slope, intercept, *lang_offsets = coefficients.tolist()
        log_odds = slope * logit + intercept + F.lit(lang_offsets)[group]
        prob = 0.5 + 0.5 * F.tanh(0.5 * log_odds)
        log_loss = (
            F.greatest(log_odds, F.lit(0.0))
            + F.log1p(F.exp(-F.abs(log_odds)))
            - label * log_odds
        )
        gradient_terms = [(prob - label) * logit**power for power in (1, 0)]
        hessian_terms = [prob * (1 - prob) * logit**power for power in (2, 1, 0)]
        sums = [
            F.sum(weight * term) for term in (log_loss, *gradient_terms, *hessian_terms)
        ]

        loss = ridge @ coefficients**2 / 2
        gradient = ridge * coefficients
        hessian = np.diag(ridge)
        for group_id, group_loss, *group_grad, h00, h01, h11 in (
            logits.groupBy(group).agg(*sums).collect()
        ):
            jacobian = np.zeros((2, len(ridge)))
            jacobian[0, 0] = jacobian[1, 1] = jacobian[1, 2 + group_id] = 1
            loss += group_loss
            gradient += group_grad @ jacobian
            hessian += jacobian.T @ [[h00, h01], [h01, h11]] @ jacobian
        return loss, np.linalg.solve(hessian, gradient)

    best_coefs = np.append(1.0, np.zeros(n_groups + 1))
    best_loss, step = compute_loss_and_step(best_coefs)
    while np.abs(step).max() > 1e-4:
        loss, next_step = compute_loss_and_step(best_coefs - step)
        if loss < best_loss:
            best_coefs = best_coefs - step
            best_loss = loss
            step = next_step
        else:
            step = step / 2
    return best_coefs - step
