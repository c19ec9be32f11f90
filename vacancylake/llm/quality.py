"""Compression-based text quality scoring.

One Zstandard dictionary is trained on text labelled good and one on text labelled bad. Each text is
compressed with both, and the bytes that the good dictionary saves over the bad one, per input byte,
are calibrated into a probability. The compression ratio is also a calibration feature, since
neither dictionary helps with highly repetitive text or random noise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from vacancylake.llm.learning import (
    LabelledSample,
    fit_logistic,
    collect_labelled_sample,
    sigmoid,
)
from vacancylake.llm.tasks import with_text_columns

MAX_ROWS = 8_000
MAX_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
MIN_SCORE = 0.3

# Maximum size of a compression frame. In a single long frame, back-references to the text itself
# would soon outweigh the dictionary.
FRAME_BYTES = 512

_COMPRESSION_LEVEL = 3
_FOLDS = 3

# Added to the text length when normalising, so that very short texts give only weak evidence.
_DAMPING_BYTES = 64

# L2 penalties for the intercept, the byte savings, the compression ratio and its square.
_RIDGE_PENALTIES = np.array([1e-3, 1e-4, 1e-3, 1e-3])


@dataclass(frozen=True)
class QualityModel:
    """The compression dictionaries for bad and good text, and the calibration coefficients."""

    dictionaries: tuple[bytes, bytes]
    coefficients: np.ndarray

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        return sigmoid(_extract_features(self.dictionaries, texts) @ self.coefficients)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> QualityModel:
    """Fit a model of ``labels.quality`` on a sample capped at ``max_rows`` and ``max_bytes``.

    Calibration uses out-of-fold features. Unless the sample contains both classes, the model gives
    every text the same score: the fraction of good texts, smoothed with one extra good example.
    """
    sample = collect_labelled_sample(docs, labels, "quality", max_rows, max_bytes)
    if not sample.has_both_classes:
        return QualityModel((b"", b""), np.array([sample.log_odds(default=1), 0, 0, 0]))
    features = np.zeros((len(sample.texts), len(_RIDGE_PENALTIES)))
    for train_sample, held_out in sample.splits(_FOLDS):
        features[held_out] = _extract_features(
            _train_dictionaries(train_sample), list(compress(sample.texts, held_out))
        )
    coefficients = fit_logistic(
        features, sample.labels, sample.weights, _RIDGE_PENALTIES
    )
    return QualityModel(_train_dictionaries(sample), coefficients)


def with_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a 0 to 1 ``score`` for each full text, and ``predicted``: 1 if ``score >= min_score``.

    Null and empty texts are scored as if neither dictionary saved any bytes. All rows and columns
    are preserved, except that existing ``score`` and ``predicted`` columns are overwritten.
    """

    def score_batch(texts: pa.Array) -> dict[str, pa.Array]:
        scores = model.scores(texts.to_pylist())
        predictions = (scores >= min_score).astype(np.int32)
        return {"score": pa.array(scores), "predicted": pa.array(predictions)}

    return with_text_columns(docs, score_batch, {"score": "double", "predicted": "int"})


def _split_into_frames(text: str | None) -> list[bytes]:
    """Split the UTF-8 encoded text into evenly sized frames."""
    encoded = (text or "").encode()
    num_frames = -(-len(encoded) // FRAME_BYTES)
    ends = [len(encoded) * (i + 1) // num_frames for i in range(num_frames)]
    return [encoded[start:end] for start, end in zip([0, *ends], ends)]


def _train_dictionaries(sample: LabelledSample) -> tuple[bytes, bytes]:
    """Train the bad and good dictionaries with the same target size, to avoid favouring either."""
    bad_frames, good_frames = (
        [
            frame
            for text in compress(sample.texts, sample.labels == label)
            for frame in _split_into_frames(text)
        ]
        for label in (0, 1)
    )
    dict_size = min(
        DICTIONARY_BYTES,
        *(sum(map(len, frames)) // 4 for frames in (bad_frames, good_frames)),
    )
    return _train_dictionary(bad_frames, dict_size), _train_dictionary(
        good_frames, dict_size
    )


def _train_dictionary(frames: list[bytes], dict_size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dict_size, frames, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw text as the dictionary.
        return b"".join(frames)[:DICTIONARY_BYTES]


def _extract_features(
    dictionaries: tuple[bytes, bytes], texts: Sequence[str | None]
) -> np.ndarray:
    """Return one row per text: intercept, normalised savings, compression ratio and its square."""
    compress_with_bad, compress_with_good = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        for dictionary in dictionaries
    )
    sizes = [
        [
            sum(map(len, map(encoder, frames)))
            for encoder in (compress_with_bad, compress_with_good, bytes)
        ]
        for frames in map(_split_into_frames, texts)
    ]
    bad_size, good_size, raw_size = np.reshape(sizes, (-1, 3)).T
    savings, ratio = np.array([bad_size - good_size, good_size]) / (
        raw_size + _DAMPING_BYTES
    )
    return np.column_stack([np.ones(len(texts)), savings, ratio, ratio**2])
