"""Tests for the language, toxicity and quality classifiers, evaluated on held-out documents."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import by, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_sample_table,
)
from vacancylake.llm import queries
from vacancylake.llm.convnet import ConvNet
from vacancylake.llm.language import (
    LanguageFilters,
    fit_language_filters,
    with_language,
)
from vacancylake.llm.learning import is_in_fold, collect_labelled_sample
from vacancylake.llm.quality import fit_quality, with_quality
from vacancylake.llm.toxicity import fit_toxicity, with_toxicity

EMPTY_LANGUAGE_FILTERS = LanguageFilters([], np.zeros((0, 8), np.uint8))


def make_labels_df(spark, label_col, rows):
    return spark.createDataFrame(list(rows), f"doc_id bigint, {label_col} int")


def held_out(rows, data_dir, label_col):
    """Return the scores, predictions and labels of the labelled held-out documents."""
    labels = read_sample_table(data_dir, "labels")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    test_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    return np.array(
        [(row.score, row.predicted, labels[row.doc_id][label_col]) for row in test_rows]
    ).T


def assert_scores_edge_cases(spark, score_fn):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    scored = score_fn(documents(spark, rows, "score", "PREDICTED", "a.b")).collect()
    assert sorted((row[:2] for row in scored), key=repr) == sorted(rows, key=repr)
    assert all(0 <= row.score <= 1 and row["a.b"] == "extra" for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1
    assert score_fn(documents(spark, [])).isEmpty()


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    rows = queries.language_id(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) > 0.98


def test_language_filters_support_many_languages_and_correct_for_false_positives(spark):
    rng = random.Random(1)
    alphabets = {
        f"l{n}": "".join(chr(0x4E00 + 4 * n + k) for k in range(4)) for n in range(11)
    }
    train_rows = [
        (lang, make_random_text(rng, 3000, letters))
        for lang, letters in alphabets.items()
    ]
    train_rows += [
        (None, make_random_text(rng, 3000)),
        ("mute", None),
        ("digits", "1 2 3"),
    ]
    filters = fit_language_filters(
        spark.createDataFrame(train_rows, "lang string, text string"), 2048
    )
    assert sorted(filters.languages) == sorted(alphabets)
    assert filters.false_positive_rates.min() > 0.5

    texts = [make_random_text(rng, 300, letters) for letters in alphabets.values()]
    mixed_text = (
        make_random_text(rng, 20_000, alphabets["l0"])
        + " "
        + make_random_text(rng, 30_000, alphabets["l9"])
    )
    docs = documents(
        spark,
        enumerate([*texts, mixed_text, None, "", "4 + 2", make_random_text(rng, 3000)]),
    )
    *rows, unknown = sorted(with_language(docs, filters).collect())
    assert [row.lang_pred for row in rows] == [*alphabets, "l9", "und", "und", "und"]
    assert min(row.score for row in rows[:11]) > 0.9 and unknown.score < 0.2
    assert_scores_edge_cases(spark, lambda df: with_language(df, filters))


def test_language_is_undetermined_without_training_data(spark):
    filters = fit_language_filters(
        spark.createDataFrame([], "lang string, text string")
    )
    assert collect_sorted(with_language(documents(spark, [(1, "a")]), filters)) == [
        (1, "a", "und", 0.0)
    ]


def test_detects_held_out_toxic_documents(spark, large_sample_dir):
    rows = queries.toxicity(spark, large_sample_dir).collect()
    scores, predicted, labels = held_out(rows, large_sample_dir, "toxic")
    assert len(rows) == 10_000 and np.array_equal(predicted, scores >= 0.5)
    assert (
        predicted[labels == 1].mean() >= 0.85 and predicted[labels == 0].mean() <= 0.01
    )


def test_convnet_detects_multiword_phrase_at_any_position():
    rng = random.Random(2)

    # The synthetic toxic phrase consists of two words that are harmless on their own.
    def make_text(is_toxic, prefix_words=12):
        middle = (
            "soggy turnip" if is_toxic else f"turnip {make_random_text(rng, 4)} soggy"
        )
        return (
            f"{make_random_text(rng, prefix_words)} {middle} {make_random_text(rng, 5)}"
        )

    labels = np.arange(300) % 2
    model = ConvNet.fit([make_text(label) for label in labels], labels, steps=400)
    test_texts = [make_text(label) for label in labels[:50]] + [
        make_text(0, 200_000),
        make_text(1, 200_000),
    ]
    logits = model.logits(test_texts)
    assert np.array_equal(logits > 0, labels[:52])
    assert [model.logits([text])[0] for text in test_texts] == pytest.approx(
        logits, abs=1e-4
    )


def test_fits_toxicity_threshold_per_language(spark):
    rng = random.Random(3)
    alphabets = {"strict": "abcd", "lenient": "klmn"}
    # The trigger word is usually labelled toxic in one language and rarely in the other.
    rows, label_rows = [], []
    for doc_id in range(800):
        lang = rng.choice(list(alphabets))
        has_trigger = doc_id % 2
        rows.append(
            (
                doc_id,
                f"{'turnip ' * has_trigger}{make_random_text(rng, 8, alphabets[lang])}",
                lang,
            )
        )
        label_rows.append(
            (
                doc_id,
                int(has_trigger and rng.random() < (0.9 if lang == "strict" else 0.2)),
            )
        )
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string"
    ).coalesce(2)
    labels = make_labels_df(spark, "toxic", label_rows)
    model = fit_toxicity(docs, labels, fit_language_filters(docs), steps=20)
    thresholds = dict(zip(model.languages.languages, model.thresholds))
    assert thresholds["lenient"] > thresholds["strict"] + 1
    assert_scores_edge_cases(spark, lambda df: with_toxicity(df, model))


def test_classifies_quality_of_held_out_documents(spark, large_sample_dir):
    rows = queries.quality(spark, large_sample_dir).collect()
    scores, predicted, labels = held_out(rows, large_sample_dir, "quality")
    assert len(rows) == 10_000 and np.array_equal(predicted, scores >= 0.3)
    assert (
        predicted[labels == 1].mean() >= 0.99 and predicted[labels == 0].mean() <= 0.15
    )
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_quality_model_scores_edge_case_rows(spark):
    rng = random.Random(5)
    # The low-quality texts contain only symbols.
    docs = documents(
        spark,
        [
            (n, make_random_text(rng, 50, "abcdef" if n % 2 else "#$%&"))
            for n in range(60)
        ],
    )
    model = fit_quality(
        docs, make_labels_df(spark, "quality", [(n, n % 2) for n in range(60)])
    )
    assert_scores_edge_cases(spark, lambda df: with_quality(df, model))


@pytest.mark.parametrize("query", [queries.quality, queries.toxicity])
def test_held_out_labels_and_languages_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query
):
    overrides = {
        "documents": {"lang": "xx", "source": "xx"},
        "labels": {"quality": 0, "toxic": 1},
    }
    for name, values in overrides.items():
        masked_columns = {
            key: F.when(is_in_fold(5, 0), value).otherwise(F.col(key))
            for key, value in values.items()
        }
        masked_df = queries.read_corpus_table(spark, sample_dir, name).withColumns(
            masked_columns
        )
        masked_df.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    baseline, masked = (
        by(query(spark, data_dir), "doc_id") for data_dir in (sample_dir, str(tmp_path))
    )
    assert [masked[key].score for key in baseline] == pytest.approx(
        [row.score for row in baseline.values()], abs=1e-5
    )


@pytest.mark.parametrize("values", [[], [0, None, 7], [1], [0, 1], [1, 0, 0]])
def test_scores_are_valid_with_few_or_no_labels(spark, values):
    docs = documents(spark, enumerate([None, "some words", "other words"]))
    labels = make_labels_df(spark, "toxic", enumerate(values))
    toxicity_model = fit_toxicity(docs, labels, EMPTY_LANGUAGE_FILTERS, steps=5)
    quality_model = fit_quality(
        docs, make_labels_df(spark, "quality", enumerate(values))
    )
    toxicity = toxicity_model.scores(EDGE_CASE_TEXTS)
    quality = quality_model.scores([*EDGE_CASE_TEXTS, "long " * 10**6])
    assert all(0 <= score <= 1 for score in [*toxicity, *quality])
    if not values:
        assert toxicity.max() < 0.5 < quality.min()


def test_labelled_sample_respects_size_limits_and_weights_classes(spark):
    rng = random.Random(4)
    rows = [(doc_id, make_random_text(rng, 20)) for doc_id in range(200)] + [
        (0, "x" * 9000)
    ]
    labels = make_labels_df(
        spark, "flag", [(doc_id, int(doc_id < 20)) for doc_id in range(300)] * 2
    )
    docs = documents(spark, rows * 2)
    sample = collect_labelled_sample(docs, labels, "flag", max_rows=60, max_bytes=3000)
    assert 2500 < sum(map(len, sample.texts)) <= 3000
    assert len(set(sample.texts)) == len(sample.texts)
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)
