"""Tests for the language, ConvNet and quality classifiers against naive reference implementations."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import zstandard

from tests.llm.corpus import make_random_text
from vacancylake.llm import convnet
from vacancylake.llm.convnet import EMBEDDING_DIM, PREFIX_LENGTHS, ConvNet
from vacancylake.llm.hashing import iter_text_chunks
from vacancylake.llm.language import fit_language_filters
from vacancylake.llm.quality import QualityModel


def ngrams(text):
    padded = [f" {word} " for word in text.split()]
    return [
        word[i : i + n]
        for word in padded
        for n in (2, 5)
        for i in range(len(word) - n + 1)
    ]


def make_language_filters(spark, texts):
    return fit_language_filters(
        spark.createDataFrame(texts.items(), "lang string, text string")
    )


def test_language_scores_match_exact_ngram_sets(spark):
    rng = random.Random(1)
    alphabets = {"x": "abcdef", "y": "defghi", "z": "ahijkl"}
    train_texts = {
        lang: make_random_text(rng, 1500, letters)
        for lang, letters in alphabets.items()
    }
    counts = {lang: Counter(ngrams(text)) for lang, text in train_texts.items()}
    totals = {lang: ngram_counts.total() for lang, ngram_counts in counts.items()}

    def is_typical(lang, ngram):
        freqs = {
            candidate: counts[candidate][ngram] / totals[candidate]
            for candidate in counts
        }
        return freqs[lang] > 0 and freqs[lang] >= 0.25 * max(freqs.values())

    filters = make_language_filters(spark, train_texts)
    texts = [
        make_random_text(rng, 30, "".join(rng.sample("abcdefghijklm", 5)))
        for _ in range(40)
    ]
    for text, lang_idx, score in zip(texts, *filters.identify(texts)):
        hit_rates = {
            lang: np.mean([is_typical(lang, g) for g in ngrams(text)])
            for lang in counts
        }
        assert score == pytest.approx(max(hit_rates.values()), abs=1e-4)
        assert hit_rates[filters.languages[lang_idx]] == max(hit_rates.values())


def test_ties_prefer_language_with_more_text_and_rare_words_are_recognized(spark):
    filters = make_language_filters(
        spark, {"few": "aa " * 400_000 + "xyzzy", "many": "aa " * 500_000}
    )
    lang_indices, scores = filters.identify(["aa", "xyzzy"])
    assert [filters.languages[n] for n in lang_indices] == [
        "many",
        "few",
    ] and scores.min() == 1


def reference_logit(net, text):
    feature_index = {
        feature: idx for idx, feature in enumerate(net.features.tolist(), 1)
    }

    def embed_word(word):
        (chunk,) = iter_text_chunks([word], "alphanumeric")
        indices = [
            feature_index.get(int(chunk.word_hashes(prefix)[0]), 0)
            for prefix in PREFIX_LENGTHS
        ]
        return net.embeddings[indices].sum(axis=0)

    padding = [np.zeros(EMBEDDING_DIM)] * 3
    vectors = [*padding, *map(embed_word, text.split()), *padding]
    windows = [np.concatenate(vectors[i : i + 3]) for i in range(len(vectors) - 2)]
    max_pooled = [
        max(0, *(kernel @ window + bias for window in windows))
        for kernel, bias in zip(net.kernels, net.biases)
    ]
    return net.output @ max_pooled + net.intercept[0]


def test_convnet_logits_match_naive_convolution():
    rng, labels = random.Random(2), np.arange(80) % 2
    texts = [
        f"{make_random_text(rng, 9, 'abc')} {'turnip' * label} {make_random_text(rng, 3)}"
        for label in labels
    ]
    net = ConvNet.fit(texts[:60], labels[:60], steps=30)
    held_out = [*texts[60:], "", "turnip", "turnips"]
    assert net.logits(held_out) == pytest.approx(
        [reference_logit(net, t) for t in held_out], abs=1e-4
    )


def test_every_word_in_large_vocabulary_affects_score():
    words = [f"w{i}" for i in range(300_000)]
    texts = [
        " ".join(words[start : start + 5_000]) for start in range(0, len(words), 5_000)
    ]
    net = ConvNet.fit(texts * 2 + ["clean"] * 120, np.repeat([1, 0], 120), steps=0)
    assert net.logits(words).min() > net.logits([""])[0]


def test_training_gradients_match_finite_differences(monkeypatch):
    rng, labels = random.Random(3), np.arange(32) % 2
    texts = [make_random_text(rng, 6, "ab" if label else "abc") for label in labels]
    trainer = convnet._InMemoryTrainer(texts, labels, np.random.default_rng(0))
    recorded_gradients = []
    trainer.net.biases += 0.1
    trainer._own_share *= 0
    param_names = ("embeddings", "kernels", "biases", "output", "intercept")
    initial_params = {
        name: getattr(trainer.net, name).astype(float) for name in param_names
    }
    monkeypatch.setattr(convnet, "_WEIGHT_DECAY", 0)
    monkeypatch.setattr(trainer, "_draw", lambda: (*trainer.net.read(texts), labels))
    monkeypatch.setattr(
        trainer._dense,
        "step",
        lambda gradients, _: recorded_gradients.extend(gradients),
    )
    trainer.step(pace=1)
    recorded_gradients.insert(
        0,
        (initial_params["embeddings"] - trainer.net.embeddings)
        / trainer._trust.clip(1e-9),
    )

    def loss(name, delta):
        net = replace(
            trainer.net, **initial_params | {name: initial_params[name] + delta}
        )
        logits = np.array([reference_logit(net, text) for text in texts])
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in zip(param_names, recorded_gradients):
        derivative = (loss(name, 1e-6 * gradient) - loss(name, -1e-6 * gradient)) / 2e-6
        assert derivative == pytest.approx(np.vdot(gradient, gradient), rel=0.02)


def test_quality_scores_match_direct_zstd_compression():
    rng = random.Random(4)
    dictionaries = (
        make_random_text(rng, 400, "#$%&").encode(),
        make_random_text(rng, 400).encode(),
    )
    model = QualityModel(dictionaries, np.array([0.3, 9, -2, 1]))
    texts = [
        "",
        "a",
        make_random_text(rng, 60),
        make_random_text(rng, 700, "#$%&"),
        make_random_text(rng, 200_000),
    ]
    for text, score in zip(texts, model.scores(texts)):
        size, num_frames, ratios = len(text), math.ceil(len(text) / 512), []
        frames = [
            text[size * n // num_frames : size * (n + 1) // num_frames].encode()
            for n in range(num_frames)
        ]
        for dictionary in map(zstandard.ZstdCompressionDict, dictionaries):
            flags = {"write_content_size": False, "write_dict_id": False}
            compressor = zstandard.ZstdCompressor(
                level=3, dict_data=dictionary, **flags
            )
            ratios.append(
                sum(len(compressor.compress(frame)) for frame in frames) / (size + 64)
            )
        bad_ratio, good_ratio = ratios
        logit = 0.3 + 9 * (bad_ratio - good_ratio) - 2 * good_ratio + good_ratio**2
        assert score == pytest.approx(1 / (1 + math.exp(-logit)))
