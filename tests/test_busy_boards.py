"""Tests for reports on synthetic logs skewed to one vacancy, with tied and boundary timestamps."""

import random

import pytest

from tests.builders import (
    DAY,
    HOUR,
    NOW,
    fetch,
    make_nested_body,
    page,
    vacancy,
    write_input_tables,
)
from tests.comparing import assert_matches_sql
from vacancylake.plans.catalog import discover_queries


@pytest.fixture(scope="module")
def logs_dir(spark, tmp_path_factory):
    rng = random.Random(1)

    def make_random_fetch(seq):
        web_id = str(rng.choice([0, 0, rng.randrange(12)]))
        salary = {
            "salaryTo": rng.choice([0, 900, 900, 950]),
            "ratePer": rng.choice([None, "MONTHLY"]),
        }
        return fetch(
            seq,
            web_id,
            fetched_at=NOW - rng.randrange(20) * DAY - rng.choice([0, 3, 7]) * HOUR,
            http_status=rng.choice([200, 200, 200, 404, None]),
            body=make_nested_body(
                web_id, salary, employerName=rng.choice(["Acme", "Acme", "", None])
            ),
        )

    def make_random_page(seq):
        scan_fields = {"scan_started": NOW - rng.randrange(20) * DAY}
        web_ids = rng.choices([*range(15), None], k=rng.randrange(9))
        return page(
            seq, web_ids, http_status=rng.choice([200] * 9 + [500]), **scan_fields
        )

    fetches = list(map(make_random_fetch, range(400)))
    pages = list(map(make_random_page, range(50)))
    return write_input_tables(
        tmp_path_factory.mktemp("logs"),
        detail_payloads=fetches + fetches[:1] * 150,
        listing_payloads=pages + pages[:5],
        vacancies=[vacancy(n, published=NOW - n % 3 * DAY) for n in range(20)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "vacancy_history",
        "salary_revisions",
        "refresh_yield",
        "sightings_as_of",
        "scan_churn",
        "listing_spells",
        "delisted_vacancies",
        "stream_fetch_lag",
        "stream_retry_sessions",
    ],
)
def test_report_matches_reference_sql(spark, logs_dir, name):
    assert_matches_sql(discover_queries()[name](spark, logs_dir), name, logs_dir)
