"""Tests for reports on skewed synthetic data: a few heavily reposted jobs, with many ties.

The reference SQL compares all pairs of vacancies; the reports must match it without doing so.
"""

import random

import pytest

from tests.builders import DAY, HOUR, NOW, SECOND, source, vacancy, write_input_tables
from tests.comparing import assert_matches_sql
from vacancylake.plans.catalog import discover_queries


@pytest.fixture(scope="module")
def market_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    employer_names = ["SIA Agency", '"agency"', "Other", "", "AS"]
    employer_names += sorted(
        {"".join(rng.choices("aā😀", k=rng.randint(7, 9))) for _ in range(900)}
    )

    def make_random_vacancy(vacancy_id):
        published = (
            NOW - rng.randrange(900) * 12 * HOUR + rng.choice([0, 0, 1, 9_000]) * SECOND
        )
        return vacancy(
            vacancy_id,
            rng.choices(["a", "b", "Z", "ā", None], k=rng.randrange(4)),
            web_source=rng.choice([1, 1, 1, 2, 3]),
            employer=rng.choice([1, 1, 1, 2, 3, 4, 5, None]),
            title=rng.choice(["C++ dev", "c++/DEV", "C++ dev", "Tester", "--", None]),
            published=rng.choice([published] * 20 + [None]),
            expires=published + rng.choice([-1, 0, 2, 7, 30]) * DAY,
            salary_max=rng.choice(
                [None, 0, 9, 1500, 2000, 2500, 9e4, float("nan"), float("inf")]
            ),
            is_hourly_rate=rng.choice([False, False, True, None]),
        )

    return write_input_tables(
        tmp_path_factory.mktemp("market"),
        sources=[
            source(source_id, f"board{source_id}.example") for source_id in (1, 2, 3, 4)
        ],
        employers=list(enumerate(employer_names, 1)),
        vacancies=[
            make_random_vacancy(vacancy_id)
            for vacancy_id in rng.sample(range(-50, 2**40), 700)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "cross_board_postings",
        "repost_chains",
        "distinct_jobs",
        "employer_identity_groups",
        "salary_by_skill",
        "salary_outliers",
        "open_vacancies_daily",
    ],
)
def test_report_matches_reference_sql(spark, market_dir, name):
    assert_matches_sql(discover_queries()[name](spark, market_dir), name, market_dir)
