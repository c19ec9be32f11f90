"""Tests for language model counts, gradients and probabilities on synthetic texts."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import by
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text
from vacancylake.llm import lm_scoring, queries
from vacancylake.llm.bilinear import (
    CLASS_SIZE,
    NUM_CLASSES,
    CONTEXT_SIZE,
    NOISE_SAMPLES,
    START_SYMBOL,
    VOCAB_SIZE,
    EMBEDDING_DIM,
    Network,
    UnigramPriors,
    build_contexts,
)
from vacancylake.llm.lm_scoring import (
    WORD_DELIMITERS,
    fit_language_model,
    score_texts,
    score_tokens,
)
from vacancylake.llm.words import WordBatch


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), None]


def make_random_network(rng):
    shapes = [
        (VOCAB_SIZE + 1, EMBEDDING_DIM),
        (CONTEXT_SIZE * EMBEDDING_DIM, EMBEDDING_DIM),
        (VOCAB_SIZE + NUM_CLASSES, EMBEDDING_DIM),
    ]
    return Network(
        *(rng.normal(scale=0.4, size=shape) for shape in shapes), None, None, None
    )


def reference_prediction(network, context):
    blocks = np.split(network.mixers, CONTEXT_SIZE)
    return np.append(
        sum(network.inputs[s] @ block for s, block in zip(context, blocks))[:-1], 1
    )


@pytest.fixture(scope="module")
def training():
    """Return training texts with a recurring bigram and more distinct words than VOCAB_SIZE."""
    rng = random.Random(1)
    texts = [
        f"{make_random_text(rng, 20)} Good morning {make_random_text(rng, 20)}"
        for _ in range(400)
    ]
    return [
        *texts,
        *texts[:9],
        *EDGE_CASE_TEXTS,
        "y" * 100_000,
        make_random_text(rng, 30_000),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lm_scoring, "_TOKENS_PER_COPY", 1_000)
        return fit_language_model(
            documents(spark, enumerate(training), "word", "uses"), mixes=2
        )


def test_counts_and_base_scores_match_unigram_reference(spark, training, model):
    texts = [
        *training[::40],
        *training[-13:],
        "never seen GOOD",
        "y" * 99_999,
        training[0],
    ]
    rows = [*enumerate(texts), (None, "good"), (0, texts[0])]
    scored = score_texts(
        documents(spark, rows, "score", "row", "gain"), model
    ).collect()
    counts = Counter(token for text in training for token in tokenize_text(text))
    assert (model.tokens, model.types, len(scored)) == (
        counts.total(),
        len(counts),
        len(rows),
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row in scored:
        token_counts = [
            counts[token] for token in tokenize_text(dict(rows)[row.doc_id])
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0


def test_joined_word_counts_give_same_scores_as_broadcast(spark, training, model):
    docs = documents(spark, enumerate([*training[:30], "unseen"]))
    vocab_symbols = model.lexicon.own_symbols
    small_lexicon = replace(
        model.lexicon, words=model.lexicon.words[: len(vocab_symbols)]
    )
    small_lexicon = replace(
        small_lexicon, uses=small_lexicon.uses[: len(vocab_symbols)]
    )
    joined = by(score_texts(docs, replace(model, lexicon=small_lexicon)), "doc_id")
    for doc_id, row in by(score_texts(docs, model), "doc_id").items():
        assert tuple(joined[doc_id]) == pytest.approx(tuple(row), rel=1e-6)


def test_token_scores_sum_to_document_score(spark, training, model):
    texts = [
        "Good morning",
        "morning good",
        f"unseen {'y' * 100_000}",
        training[0],
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, enumerate(texts), "token", "position")
    tokens = sorted(score_tokens(docs, model).collect())
    for doc_id, doc_row in by(score_texts(docs, model), "doc_id").items():
        _, positions, words, base_scores, scores = zip(
            *(t for t in tokens if t.doc_id == doc_id)
        )
        assert list(positions) == list(range(doc_row.n_tokens))
        assert [word.encode() or None for word in words] == tokenize_text(texts[doc_id])
        assert (sum(base_scores), sum(scores)) == pytest.approx(
            (doc_row.base_score, doc_row.score)
        )
    likely_score, unlikely_score = [
        row.score for row in tokens if row.token == "morning"
    ][:2]
    assert likely_score > unlikely_score and all(row.score < 0 for row in tokens)
    assert score_tokens(documents(spark, []), model).isEmpty()


def test_next_word_probabilities_sum_to_one(model):
    words, counts = zip(*model.counts.collect())
    tokens = model.lexicon.read(
        WordBatch.of(pa.array([f"good {word}" for word in words]), WORD_DELIMITERS)
    )
    gains = model.network.log_gains(
        model.lexicon.priors, tokens.contexts, tokens.symbols
    )
    weights = (np.array(counts) + 0.1) * np.exp(gains[tokens.bounds[:-1] + 1])
    assert weights.sum() + 0.1 == pytest.approx(
        model.tokens + 0.1 * (model.types + 1), rel=1e-5
    )
    assert words[weights.argmax()] == "morning" and len(words) > VOCAB_SIZE


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    gain = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    assert (
        queries.lm_scores(spark, sample_dir).where("held_out").agg(gain).first()[0]
        > 0.2
    )


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), empty_model).isEmpty()
    assert tuple(score_texts(documents(spark, [(1, "a b")]), empty_model).first()) == (
        1,
        3,
        0,
        0,
        0,
    )


def test_contexts_do_not_cross_document_boundaries():
    contexts = build_contexts(np.arange(6), np.array([0, 1, 6]))
    assert contexts[[1, 2, 5]].tolist() == [
        [START_SYMBOL] * 3,
        [1, START_SYMBOL, START_SYMBOL],
        [4, 3, 2],
    ]


def test_log_gains_match_two_level_softmax_reference():
    rng = np.random.default_rng(2)
    network = make_random_network(rng)
    priors = UnigramPriors(rng.random(VOCAB_SIZE))
    contexts = rng.integers(START_SYMBOL + 1, size=(50, CONTEXT_SIZE))
    symbols = rng.integers(VOCAB_SIZE, size=50)
    gains = network.log_gains(priors, contexts, symbols)
    for context, symbol, gain in zip(contexts, symbols, gains):
        exp_logits = np.exp(network.outputs @ reference_prediction(network, context))
        class_idx, member_idx = divmod(symbol, CLASS_SIZE)
        class_weights = (
            priors.masses.reshape(NUM_CLASSES, -1).sum(axis=1) * exp_logits[VOCAB_SIZE:]
        )
        member_weights = (priors.masses * exp_logits[:VOCAB_SIZE]).reshape(
            NUM_CLASSES, -1
        )[class_idx]
        probability = (
            class_weights[class_idx]
            / class_weights.sum()
            * member_weights[member_idx]
            / member_weights.sum()
        )
        assert math.exp(gain) == pytest.approx(
            probability * priors.masses.sum() / priors.masses[symbol]
        )


def test_nce_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    network = make_random_network(rng)
    direction = make_random_network(rng)
    contexts = rng.integers(9, size=(8, CONTEXT_SIZE))
    symbols = rng.integers(9, size=8)
    shared_ids = rng.integers(30, size=(2, 1 + 2 * NOISE_SAMPLES))
    token_mask = np.arange(8) != 3

    def log_likelihood(step):
        param_names = ("inputs", "mixers", "outputs")
        perturbed = replace(
            network,
            **{n: vars(network)[n] + step * vars(direction)[n] for n in param_names},
        )
        total = 0
        for token_idx in np.flatnonzero(token_mask):
            rows = perturbed.outputs[[symbols[token_idx], *shared_ids[token_idx // 4]]]
            logits = rows @ reference_prediction(
                perturbed, contexts[token_idx]
            ) - math.log(NOISE_SAMPLES)
            total -= (
                np.logaddexp(0, -logits[:2]).sum() + np.logaddexp(0, logits[2:]).sum()
            )
        return total

    deltas = (
        direction.inputs[contexts.ravel()],
        direction.mixers,
        direction.outputs[np.append(symbols, shared_ids)],
    )
    derivative = sum(
        map(
            np.vdot,
            network.gradients(contexts, symbols, shared_ids, token_mask),
            deltas,
        )
    )
    assert derivative == pytest.approx(
        (log_likelihood(1e-6) - log_likelihood(-1e-6)) / 2e-6, rel=1e-5
    )
