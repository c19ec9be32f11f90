"""Test sketches, similarity search and centrality against exact brute-force results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.builders import (
    DAY,
    NOW,
    by,
    collect_sorted,
    make_df,
    page,
    make_store,
    vacancy,
)
from tests.comparing import run_sql
from vacancylake.analytics import similarity, sketches
from vacancylake.analytics.centrality import skill_centrality
from vacancylake.analytics.similarity import similar_vacancies
from vacancylake.plans.estimates import queries
from vacancylake.plans.statements import statement
from vacancylake.schemas import LISTING_PAYLOADS, VACANCIES


def test_approx_listed_ads_is_within_five_percent(spark, sample_dir):
    sightings = defaultdict(list)
    weekly_sql = (
        "SELECT *, date_trunc('week', scan_started)::DATE::VARCHAR AS monday FROM ({})"
    )
    for row in run_sql(weekly_sql.format(statement("scan_listings")), sample_dir):
        for website in (row["website"], "(all)"):
            for week in (row["monday"], "(all)"):
                sightings[website, week].append((row["website"], row["web_id"]))
    estimates = {
        row[:2]: row for row in queries.approx_listed_ads(spark, sample_dir).collect()
    }
    assert estimates.keys() == sightings.keys()
    for key, ads in sightings.items():
        assert estimates[key].sightings == len(ads)
        assert estimates[key].distinct_ads == pytest.approx(
            len(set(ads)), rel=0.05, abs=2
        )


def test_sketches_deduplicate_ads_per_board(spark):
    duplicate_page = page(1, [1, 1, None])
    pages = [
        duplicate_page,
        duplicate_page,
        page(2, [1], scan_started=NOW + 4 * DAY),
        page(3, [1], "flat"),
    ]
    listings_df = make_df(
        spark, LISTING_PAYLOADS, [*pages, page(4, [9], http_status=None)]
    )
    totals_df = sketches.listed_ad_totals(sketches.weekly_listing_sketches(listings_df))
    assert collect_sorted(totals_df.where("website = '(all)'").drop("website")) == [
        ("(all)", 4, 2),
        ("2024-01-29", 3, 2),
        ("2024-02-05", 1, 1),
    ]


def test_salary_quantiles_use_only_valid_monthly_salaries(spark, tmp_path):
    salaries = [1500.0, 0.0, -1.0, None, float("nan"), float("inf")]
    ads = [
        vacancy(n, salary_max=salary, is_hourly_rate=False, country=7)
        for n, salary in enumerate(salaries)
    ]
    store = make_store(spark, tmp_path, vacancies=[*ads, vacancy(9, salary_max=9.0)])
    assert collect_sorted(
        sketches.approx_salary_quantiles(store.read).drop("month_start")
    ) == [(country, 1, 1500, 1500, 1500, 1500) for country in ("(all)", "(unknown)")]


def test_salary_quantile_rank_error_is_within_one_percent(spark, large_sample_dir):
    salaries = defaultdict(list)
    salaries_sql = f"""
        SELECT coalesce(country_code, '(unknown)') AS place, pay,
            date_trunc('month', published)::DATE AS month_start
        FROM ({statement("skilled_vacancies")}) LEFT JOIN countries ON countries.id = country
        WHERE pay IS NOT NULL AND published IS NOT NULL ORDER BY pay
    """
    for row in run_sql(salaries_sql, large_sample_dir):
        for country in (row["place"], "(all)"):
            salaries[country, row["month_start"]].append(row["pay"])
    estimates = {
        r[:2]: r
        for r in queries.approx_salary_quantiles(spark, large_sample_dir).collect()
    }
    assert estimates.keys() == salaries.keys()
    for key, values in salaries.items():
        size = len(values)
        tolerance = 0.01 * len(values) + 1
        assert estimates[key].ads == size
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), estimates[key][3:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_top_titles_finds_heavy_hitters_when_cardinality_exceeds_counters(spark):
    title_expr = """CASE WHEN id % 200 = 0 THEN 'Just  Common!' WHEN id % 260 = 1 THEN 'too rare'
        WHEN id % 10 = 2 THEN 'C++ dev' WHEN id = 3 THEN '--' WHEN id > 4 THEN string(id) END"""
    ads_df = spark.range(200_000).selectExpr(f"{title_expr} AS title")
    top_titles = by(sketches.approx_top_titles(ads_df), "title_key")
    estimates = {key: row.estimated_ads for key, row in top_titles.items()}
    assert estimates == pytest.approx(
        {"just common": 1_000, "c++ dev": 20_000}, abs=199
    )
    assert top_titles["c++ dev"].total_ads == 199_998


def test_board_overlap_is_within_five_percent(spark):
    id_ranges = {
        1: range(150_000),
        2: range(100_000, 180_000),
        5: range(500_000, 500_003),
    }
    ads_df = spark.sql("SELECT 9 AS web_source, NULL AS employer")
    for board, id_range in id_ranges.items():
        ads_df = ads_df.union(
            spark.range(id_range.start, id_range.stop).selectExpr(str(board), "id")
        )
    estimates = {
        row[:2]: row for row in sketches.approx_board_overlap(ads_df).collect()
    }
    assert sorted(estimates) == list(combinations(id_ranges, 2))
    for (a, b), row in estimates.items():
        union_size = len({*id_ranges[a], *id_ranges[b]})
        intersection_size = len({*id_ranges[a]} & {*id_ranges[b]})
        assert row[2:] == pytest.approx(
            (union_size, intersection_size), abs=0.05 * union_size
        )
        assert 0 <= row.in_both <= row.in_either


@pytest.mark.parametrize(
    ("sizes", "required"),
    [((1, 10), 0.95), ((3, 25), 0.9), ((11, 25), 0.9)],
    ids=["ordinary sets", "mixed sets", "only wide sets"],
)
def test_similar_vacancies_approximates_all_pairs_jaccard(spark, sizes, required):
    rng = random.Random(1)
    skill_sets = {
        n: set(map(str, rng.sample(range(40), rng.randint(*sizes)))) for n in range(200)
    }
    skill_sets |= dict.fromkeys(range(200, 260), skill_sets[0] | {"x", "y"}) | {
        260: {"alone", "by", "itself"}
    }
    rows = [vacancy(n, skills) for n, skills in skill_sets.items()] + [
        vacancy(999, skill_sets[1], expires=NOW)
    ]
    neighbours = defaultdict(list)
    for row in sorted(
        similar_vacancies(make_df(spark, VACANCIES, rows), NOW).collect()
    ):
        neighbours[row.vacancy_id].append(row)

    eligible = {n: skills for n, skills in skill_sets.items() if len(skills) >= 3}
    optimal_total = 0
    for n, skills in eligible.items():
        jaccard = {
            m: len(skills & eligible[m]) / len(skills | eligible[m])
            for m in eligible
            if m != n
        }
        optimal_total += sum(sorted(jaccard.values())[-5:])
        actual = {row.similar_id: row.similarity for row in neighbours[n]}
        assert [row.rank_no for row in neighbours[n]] == list(
            range(1, min(len(actual), 5) + 1)
        )
        assert list(actual.values()) == sorted(
            (jaccard[m] for m in actual), reverse=True
        )
        assert all(actual.values())
    assert neighbours.keys() == eligible.keys()
    assert (
        sum(row.similarity for rows in neighbours.values() for row in rows)
        >= required * optimal_total - 1e-9
    )


def top_k_similarity_ratio(spark, skill_sets):
    ads_df = make_df(
        spark, VACANCIES, [vacancy(n, skills) for n, skills in enumerate(skill_sets)]
    )
    labels = sorted(set().union(*skill_sets))
    multi_hot = np.array(
        [[label in skills for label in labels] for skills in skill_sets], float
    )
    intersections = multi_hot @ multi_hot.T
    sizes = multi_hot.sum(axis=1)
    jaccard = intersections / (sizes[:, None] + sizes - intersections) - np.eye(
        len(skill_sets)
    )
    pairs = similar_vacancies(ads_df, NOW).collect()
    assert (
        len({(row.vacancy_id, row.similar_id) for row in pairs})
        == len(pairs)
        == 5 * len(skill_sets)
    )
    assert all(
        row.similarity == jaccard[row.vacancy_id, row.similar_id] for row in pairs
    )
    return sum(row.similarity for row in pairs) / np.sort(jaccard)[:, -5:].sum()


def test_similar_vacancies_are_found_in_oversized_buckets(spark):
    rng = random.Random(4)
    skill_sets = [
        set(map(str, rng.sample(range(40), rng.randint(11, 14)))) for _ in range(2000)
    ]
    assert (
        top_k_similarity_ratio(spark, [*skill_sets, {"0", "unlike", "others"}]) >= 0.999
    )


def test_unsplittable_bucket_falls_back_to_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_MIN_HASHES", 1)
    monkeypatch.setattr(similarity, "_BUCKET_SETS", 16)
    monkeypatch.setattr(similarity, "_SPLITS", 1)
    monkeypatch.setattr(similarity, "_min_hash", lambda seed: seed.cast("bigint"))
    rng = random.Random(5)
    skill_sets = [set(map(str, rng.sample(range(20), 8))) for _ in range(100)]
    assert top_k_similarity_ratio(spark, skill_sets) == pytest.approx(1)


def test_centrality_matches_exact_pagerank(spark):
    rng = random.Random(2)
    ads = [
        (rng.choice([0, 0, rng.randrange(25)]), rng.sample("abcdefgh", 2))
        for _ in range(150)
    ]
    ads += [(77, ["island"]), (78, []), (None, ["nobody's"])]
    edges = Counter(
        (str(employer), skill)
        for employer, skills in ads
        if employer is not None
        for skill in skills
    )
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array([[edges[a, b] + edges[b, a] for a in nodes] for b in nodes])
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))

    rows = [
        vacancy(n, skills, employer=employer)
        for n, (employer, skills) in enumerate(ads)
    ]
    scores_df = skill_centrality(make_df(spark, VACANCIES, rows)).select(
        "node", "score"
    )
    assert dict(scores_df.collect()) == pytest.approx(
        dict(zip(nodes, expected)), rel=1e-3
    )
