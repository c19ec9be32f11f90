"""Tests that toxicity training uses all labelled texts, which are synthetic: 'turnip' is toxic."""

import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_random_text
from tests.measuring import measured
from vacancylake.llm import mixing, toxicity
from vacancylake.llm.convnet import SGDTrainer, count_document_frequencies
from vacancylake.llm.language import LanguageFilters
from vacancylake.llm.learning import fit_logistic, sigmoid
from vacancylake.llm.shards import FOLDS, build_labelled_shards
from vacancylake.llm.toxicity import fit_toxicity

EMPTY_LANGUAGE_FILTERS = LanguageFilters([], np.zeros((0, 8), np.uint8))


def make_labelled_docs(spark, texts, labels):
    labels_df = spark.createDataFrame(
        list(enumerate(labels.tolist())), "doc_id bigint, toxic int"
    )
    return documents(spark, enumerate(texts)), labels_df


def test_training_uses_every_text_in_large_dataset(spark):
    # Each word appears in only two texts, so skipping either drops it from the vocabulary.
    texts = [f"w{i // 2} {'ab'[i % 2]}" for i in range(14_000)]
    labels = np.arange(14_000) // 2 % 2
    model = fit_toxicity(
        *make_labelled_docs(spark, texts, labels), EMPTY_LANGUAGE_FILTERS, steps=5
    )
    assert np.array_equal(
        model.net.features, count_document_frequencies(texts, labels)[0]
    )


def test_shards_deduplicate_texts_and_replicate_minority_class(spark):
    texts = [f"w{i}" for i in range(299)] + ["x" * 9000]
    labels = np.arange(600) % 100 < 1
    docs_df, labels_df = make_labelled_docs(spark, texts * 2, labels.astype(int))
    shards = build_labelled_shards(
        docs_df.union(docs_df), labels_df.union(labels_df), "toxic", 100, 2100
    )
    assert sorted(row.text for row in shards.distinct_rows.collect()) == sorted(texts)
    assert shards.sizes.sum(axis=0).tolist() == [
        297,
        3,
    ] and shards.documents.tolist() == [594, 6]
    by_file = shards.rows.withColumn("file", F.input_file_name()).groupBy(
        "shard", "file"
    )
    positive_counts = sorted(by_file.sum("label").drop("file").collect())
    assert shards.count == 5 and positive_counts == [(shard, 3) for shard in range(5)]


@pytest.mark.parametrize("toxic_every", [2, 100])
def test_sharding_shuffles_texts_only_once(spark, toxic_every):
    rng = random.Random(3)
    labels = np.arange(600) % toxic_every == 0
    texts = [rng.randbytes(2000).hex() for _ in labels]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df, labels_df = make_labelled_docs(session, texts, labels.astype(int))
    with measured(spark) as metrics:
        shards = build_labelled_shards(docs_df, labels_df, "toxic", 150, 1 << 20)
    assert shards.count == 4 and shards.distinct_rows.count() == 600
    assert metrics.bytes_shuffled < 1.3 * sum(map(len, texts))


def test_sharding_handles_null_duplicate_and_conflicting_rows(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (4, "c"),
        (5, "d"),
        (None, "e"),
    ]
    labels = [
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (5, 2),
        (None, 1),
        (6, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    shards = build_labelled_shards(documents(spark, texts), labels, "toxic", 2, 1000)
    distinct_rows = sorted(shards.distinct_rows.select("text", "label").collect())
    assert distinct_rows == [("", 0), ("a", 0), ("b", 0), ("c", 0), ("c", 1)]
    positive_rows = sorted(
        shards.rows.where("label = 1").select("shard", "is_lent").collect()
    )
    assert positive_rows == [(0, False), (1, True), (2, True)]
    assert build_labelled_shards(
        documents(spark, []), labels, "toxic", 2, 1000
    ).rows.isEmpty()


def test_every_text_is_counted_sampled_and_scored(spark, small_pieces, monkeypatch):
    # Each text has a unique length, which identifies it in a sampled batch.
    texts = [f"{'turnip ' * n}w{n}" for n in range(300)]
    labels = np.arange(300) % 10 // 9
    shards = build_labelled_shards(
        *make_labelled_docs(spark, texts, labels), "toxic", 150, 1 << 20
    )
    _, logits = mixing.cross_validate(shards, EMPTY_LANGUAGE_FILTERS, steps=1)
    assert sorted(row.label for row in logits.collect()) == sorted(labels)
    actual, (_, expected) = mixing._count_features(shards), count_document_frequencies(
        texts, labels
    )
    assert np.array_equal(
        actual.counts.sum(axis=0), expected[:, expected.sum(axis=0) >= 2]
    )
    assert np.array_equal(actual.totals.sum(axis=0), expected.sum(axis=1))

    sampled_lengths = {}

    def fake_step(trainer, learning_rate):
        sampled_lengths.setdefault(trainer, set()).update(
            np.diff(trainer._draw()[1]) - 3
        )

    monkeypatch.setattr(SGDTrainer, "step", fake_step)
    rows = shards.rows.toArrow()
    empty_deltas = mixing._WeightDeltas(np.zeros(0, int), np.zeros((0, 8)))
    broadcasts = SimpleNamespace(value=actual), SimpleNamespace(
        value=[empty_deltas] * (FOLDS + 1)
    )
    list(
        mixing._train_shards(
            *broadcasts, steps=1, turn=0, turns=1, batches=rows.to_batches()
        )
    )
    for fold in range(FOLDS + 1):
        expected_lengths = {
            len(row["text"].split()) for row in rows.to_pylist() if row["fold"] != fold
        }
        assert (
            set().union(*list(sampled_lengths.values())[fold :: FOLDS + 1])
            == expected_lengths
        )


def test_model_averaging_learns_phrase_regardless_of_partitioning(spark):
    rng = random.Random(1)
    labels = np.arange(15_000) % 2
    phrases = [
        "soggy turnip" if label else f"turnip {make_random_text(rng, 4)} soggy"
        for label in labels
    ]
    texts = [
        f"{make_random_text(rng, 12)} {phrase} {make_random_text(rng, 5)}"
        for phrase in phrases
    ]
    docs_df, labels_df = make_labelled_docs(spark, texts, labels)
    train_df = docs_df.where("doc_id >= 100")
    model, coalesced_model = (
        fit_toxicity(df, labels_df, EMPTY_LANGUAGE_FILTERS)
        for df in (train_df, train_df.coalesce(1))
    )
    scores = model.scores(texts[:100])
    assert np.array_equal(scores >= 0.5, labels[:100])
    assert coalesced_model.scores(texts[:100]) == pytest.approx(scores, abs=1e-6)


def test_distributed_calibration_matches_local_logistic_regression(spark):
    rng = np.random.default_rng(2)
    weights = np.array([0.9, 1.4])
    logits = rng.normal(0, 4, 500)
    languages = rng.integers(-1, 2, 500)
    labels = (rng.random(500) < sigmoid(0.7 * logits - 2 + languages)).astype(int)
    rows = list(zip(labels.tolist(), languages.tolist(), logits.tolist()))
    logits_df = spark.createDataFrame(
        rows, "label bigint, language bigint, logit double"
    ).coalesce(2)
    features = np.column_stack([logits, np.ones(500), np.eye(4)[languages]])
    expected = fit_logistic(
        features, labels, weights[labels], np.array([1, 0.01, 1, 1, 1, 1])
    )
    assert toxicity._calibrate(logits_df, weights, 4) == pytest.approx(
        expected, abs=1e-6
    )
