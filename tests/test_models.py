"""Evaluate trained models on held-out ads and aliases."""

import json
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import DAY, NOW, by, collect_sorted, make_df, make_taxonomy, vacancy
from tests.comparing import run_sql
from vacancylake.models.aliases import suggest_aliases
from vacancylake.models.demand import forecast_skill_shares, recommend_skills
from vacancylake.models.pay_period import classify_pay_period
from vacancylake.models.remote import classify_remote
from vacancylake.models.roles import role_clusters
from vacancylake.models.salary import estimate_pay
from vacancylake.models.training import ConvergenceWarning
from vacancylake.plans import inputs
from vacancylake.plans.estimates.queries import TEST_SPLIT_START
from vacancylake.plans.statements import statement
from vacancylake.schemas import VACANCIES


@pytest.fixture(scope="module")
def ads(spark, large_sample_dir):
    return inputs.vacancies(spark, large_sample_dir)


def filter_by_split(rows, split):
    return [row for row in rows if row.split == split]


def overwrite_test_period_column(df, column, value):
    """Set ``column`` to ``value`` for ads published in the test period, then repartition."""
    is_test_period = F.col("published") >= F.lit(TEST_SPLIT_START.isoformat()).cast(
        "timestamp_ntz"
    )
    return df.withColumn(
        column, F.when(is_test_period, value).otherwise(F.col(column))
    ).repartition(5)


def test_pay_model_beats_median_baseline_without_label_leakage(ads):
    rows = estimate_pay(ads, TEST_SPLIT_START).collect()
    median_pay = median(row.actual_pay for row in filter_by_split(rows, "train"))
    mae = mean(
        abs(row.predicted_pay - row.actual_pay) for row in filter_by_split(rows, "test")
    )
    assert mae <= 0.5 * mean(
        abs(median_pay - row.actual_pay) for row in filter_by_split(rows, "test")
    )

    masked_df = estimate_pay(
        overwrite_test_period_column(ads, "salary_max", 777.0), TEST_SPLIT_START
    )
    predictions = dict(masked_df.select("vacancy_id", "predicted_pay").collect())
    assert predictions == {row.vacancy_id: row.predicted_pay for row in rows}


def test_remote_classifier_meets_auc_threshold_without_label_leakage(ads):
    rows = classify_remote(ads, TEST_SPLIT_START).collect()
    remote_scores, on_site_scores = (
        np.array(
            [
                row.remote_probability
                for row in filter_by_split(rows, "test")
                if row.remote == label
            ]
        )
        for label in (True, False)
    )
    roc_auc = (np.sign(remote_scores[:, None] - on_site_scores).mean() + 1) / 2
    assert roc_auc >= 0.85

    masked_df = classify_remote(
        overwrite_test_period_column(ads, "remote", True), TEST_SPLIT_START
    )
    predictions = dict(masked_df.select("vacancy_id", "remote_probability").collect())
    assert predictions == {row.vacancy_id: row.remote_probability for row in rows}


def test_pay_period_classifier_meets_balanced_accuracy_threshold(ads):
    test_rows = filter_by_split(
        classify_pay_period(ads, TEST_SPLIT_START).collect(), "test"
    )
    recalls = [
        mean(
            row.predicted_hourly == label
            for row in test_rows
            if row.is_hourly_rate == label
        )
        for label in (True, False)
    ]
    assert mean(recalls) >= 0.9


@pytest.mark.parametrize("model", [estimate_pay, classify_remote, classify_pay_period])
@pytest.mark.parametrize("examples", [0, 1])
def test_model_predicts_with_zero_or_one_training_example(spark, model, examples):
    labels = {"salary_max": 1500.0, "is_hourly_rate": False, "remote": True}
    rows = [
        vacancy(n, published=TEST_SPLIT_START - DAY, **labels) for n in range(examples)
    ]
    rows.append(vacancy(9, title=None, salary_max=1e300, summarized_description=None))
    predictions = by(
        model(make_df(spark, VACANCIES, rows), TEST_SPLIT_START), "vacancy_id"
    )
    assert len(predictions) == len(rows)
    assert predictions[9][-1] is not None


def test_clusters_are_compact_correctly_summarized_and_deterministic(
    ads, large_sample_dir
):
    clusters_df = role_clusters(ads)
    rows_by_id = by(clusters_df, "vacancy_id")
    source_rows = run_sql(statement("skilled_vacancies"), large_sample_dir)
    skills_by_id = {row["id"]: row["skills"] for row in source_rows if row["skills"]}
    assert rows_by_id.keys() == skills_by_id.keys()

    vocabulary = sorted({skill for skills in skills_by_id.values() for skill in skills})
    vectors = np.array(
        [
            np.isin(vocabulary, skills) / len(skills) ** 0.5
            for skills in skills_by_id.values()
        ]
    )
    ids, clusters = np.array([(n, rows_by_id[n].cluster_id) for n in skills_by_id]).T
    assert set(clusters) <= set(range(12))
    for cluster in set(clusters):
        members, points = ids[clusters == cluster], vectors[clusters == cluster]
        distances = ((points - points.mean(axis=0)) ** 2).sum(axis=1)
        assert [rows_by_id[n].squared_distance for n in members] == pytest.approx(
            distances, abs=1e-9
        )
        counts = Counter(skill for n in members for skill in skills_by_id[n])
        top_skills = sorted(counts, key=lambda skill: (-counts[skill], skill))[:3]
        assert rows_by_id[members[0]].top_skills == "|".join(top_skills)
    total_sum_of_squares = ((vectors - vectors.mean(axis=0)) ** 2).sum()
    assert (
        sum(row.squared_distance for row in rows_by_id.values())
        <= 0.8 * total_sum_of_squares
    )
    assert collect_sorted(role_clusters(ads.repartition(5))) == collect_sorted(
        clusters_df
    )


def test_recommendations_beat_popularity_baseline(ads, large_sample_dir):
    train_skills = defaultdict(set)
    test_skills = defaultdict(set)
    for row in run_sql(statement("vacancy_skills"), large_sample_dir):
        if row["employer"] is not None and row["published"] is not None:
            (train_skills if row["published"] < TEST_SPLIT_START else test_skills)[
                row["employer"]
            ].add(row["skill"])
    employer_counts = Counter(
        skill for skills in train_skills.values() for skill in skills
    )
    popular_skills = sorted(
        employer_counts, key=lambda skill: (-employer_counts[skill], skill)
    )
    baseline_hits = sum(
        len(
            test_skills[employer].intersection(
                [skill for skill in popular_skills if skill not in skills][:5]
            )
        )
        for employer, skills in train_skills.items()
    )

    rows = recommend_skills(ads, TEST_SPLIT_START).collect()
    expected_counts = {
        employer: min(5, len(employer_counts) - len(skills))
        for employer, skills in train_skills.items()
    }
    assert Counter(row.employer_id for row in rows) == Counter(expected_counts)
    assert not any(row.skill in train_skills[row.employer_id] for row in rows)
    assert all(
        row.is_hit == (row.skill in test_skills[row.employer_id]) for row in rows
    )
    assert sum(row.is_hit for row in rows) > 1.2 * baseline_hits


def test_recommendations_fall_back_to_popularity_without_related_skills(spark):
    employer_skills = [(1, "lonely"), (2, "rare"), (3, "common"), (4, "common")]
    rows = [
        vacancy(n, [skill], employer=n, published=TEST_SPLIT_START - DAY)
        for n, skill in employer_skills
    ]
    recommendations_df = recommend_skills(
        make_df(spark, VACANCIES, rows), TEST_SPLIT_START
    ).where("employer_id = 1")
    assert collect_sorted(recommendations_df.select("rank_no", "skill")) == [
        (1, "common"),
        (2, "rare"),
    ]


def test_forecast_is_empty_with_one_week_of_history(spark):
    assert forecast_skill_shares(
        make_df(spark, VACANCIES, [vacancy(1, "ab")]), NOW.date()
    ).isEmpty()


def test_alias_suggestions_recover_held_out_aliases(spark, ads, large_sample_dir):
    held_out = {
        "wolang",
        "wikrel",
        "mk9",
        "nimbreljs",
        "tvs ",
        "coder",
        "helpdesk",
        "dokrel",
    }
    latest_taxonomy_sql = "SELECT arg_max(body, revision) AS body FROM taxonomy_files"
    keywords = json.loads(run_sql(latest_taxonomy_sql, large_sample_dir)[0]["body"])
    expected = set()
    for labels in keywords.values():
        for label, aliases in labels.items():
            expected |= {
                (label, alias.strip()) for alias in aliases if alias in held_out
            }
            labels[label] = [alias for alias in aliases if alias not in held_out]

    suggestions_df = suggest_aliases(
        ads.repartition(8), make_taxonomy(spark, keywords), count=3
    )
    assert len(expected) == len(held_out)
    assert expected <= set(collect_sorted(suggestions_df.select("label", "term")))


def test_each_skill_set_gets_own_cluster_when_fewer_than_k(spark):
    skill_lists = [["a", "b"], ["b", "a", "a", None], ["c"], [None], []]
    rows = [vacancy(n, skills) for n, skills in enumerate(skill_lists)]
    assignments = by(role_clusters(make_df(spark, VACANCIES, rows)), "vacancy_id")
    summaries = {n: (row.skill_count, row.top_skills) for n, row in assignments.items()}
    assert summaries == {0: (2, "a|b"), 1: (2, "a|b"), 2: (1, "c")}
    assert all(row.squared_distance == 0 for row in assignments.values())


def test_term_with_same_context_as_alias_ranks_first(spark):
    texts = [
        "We ship with Docker daily",
        "We ship with Podman daily",
        "Lunch is free",
        "",
        None,
    ]
    rows = [vacancy(n, title=text) for n, text in enumerate(texts * 5)]
    suggestions_df = suggest_aliases(
        make_df(spark, VACANCIES, rows), make_taxonomy(spark), count=1
    )
    assert collect_sorted(suggestions_df) == [
        ("technologies", "Containers", 1, "podman", 1.0, 5)
    ]


def test_alias_suggestions_are_independent_of_batching(spark, small_pieces):
    texts = [
        "We ship with Docker daily",
        "We ship with Podman daily",
        "Docker or Podman",
        None,
    ]
    rows = [vacancy(n, title=text) for n, text in enumerate(texts * 60)]
    suggestions_df = suggest_aliases(
        make_df(spark, VACANCIES, rows).coalesce(2), make_taxonomy(spark), 1
    )
    # 'podman' has five equally frequent contexts and 'docker' has four; two are shared.
    similarity = round(2 * (1 / 5 * 1 / 4) ** 0.5, 6)
    assert collect_sorted(suggestions_df) == [
        ("technologies", "Containers", 1, "podman", similarity, 120)
    ]


def test_rare_term_affects_predictions(spark):
    def make_ad(ad_id, title, pay, published=TEST_SPLIT_START - DAY):
        labels = {"salary_max": pay, "is_hourly_rate": False, "remote": pay > 1000}
        return vacancy(ad_id, title=title, published=published, **labels)

    # All 700 of these terms are more frequent, and more correlated with the labels, than 'rare'.
    common_titles = [
        " ".join(f"w{n}" for n in range(start, 700, 2)) for start in (0, 1)
    ]
    rows = [make_ad(n, common_titles[n % 2], 1000.0 + 500 * (n % 2)) for n in range(40)]
    rows += [make_ad(n, "plain", 1000.0) for n in range(40, 60)]
    rows += [make_ad(n, "plain rare", 4000.0) for n in range(60, 70)]
    rows += [make_ad(70, "plain", 1000.0, NOW), make_ad(71, "plain rare", 1000.0, NOW)]
    pay_predictions = by(
        estimate_pay(make_df(spark, VACANCIES, rows), TEST_SPLIT_START), "vacancy_id"
    )
    assert pay_predictions[71].predicted_pay > 2 * pay_predictions[70].predicted_pay
    remote_predictions = by(
        classify_remote(make_df(spark, VACANCIES, rows), TEST_SPLIT_START), "vacancy_id"
    )
    assert (
        remote_predictions[71].remote_probability
        > remote_predictions[70].remote_probability + 0.1
    )


def test_warns_when_solver_does_not_converge(ads):
    with pytest.warns(ConvergenceWarning):
        role_clusters(ads, max_iterations=1)
