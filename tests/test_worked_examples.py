"""Tests of reports against hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime
from math import log

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    DAY,
    FLAT_BOARD,
    HOUR,
    NESTED_BOARD,
    NOW,
    SECOND,
    call,
    collect_sorted,
    fetch,
    make_flat_body,
    make_nested_body,
    page,
    queued,
    source,
    vacancy,
    write_input_tables,
)
from vacancylake.jobs.exports import export_dimensions
from vacancylake.plans import inputs
from vacancylake.plans.catalog import discover_queries
from vacancylake.policy import NEVER_CHECKED

ALL, UNKNOWN = "(all)", "(unknown)"


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def scan(seq, day_of_month, web_ids, **overrides):
    return page(seq, web_ids, scan_started=day(day_of_month), **overrides)


# The scans on days 3 and 5 are incomplete.
SCANS = [
    *[scan(1, 1, [1, 2, 2])] * 2,
    scan(2, 2, [2, 3]),
    scan(3, 3, [1]),
    scan(4, 3, [2], http_status=500),
    scan(5, 4, [1, 2]),
    scan(6, 5, [4]),
    scan(7, 5, [], body=None),
]


def paid(vacancy_id, salary, *skills, **overrides):
    return vacancy(
        vacancy_id,
        skills,
        **{"salary_max": salary, "is_hourly_rate": False, **overrides}
    )


def make_salary_fetch(seq, day_of_month, salary, period="MONTHLY", **overrides):
    body = make_nested_body("1", {"salaryTo": salary, "ratePer": period}, **overrides)
    return fetch(seq, fetched_at=day(day_of_month), body=body)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query over ``tables`` and asserts on the selected columns."""

    def assert_query_result(query_name, columns, expected, where="true", **tables):
        result_df = discover_queries()[query_name](
            spark, write_input_tables(tmp_path / query_name, **tables)
        )
        actual = collect_sorted(result_df.where(where).select(*columns.split()))
        approx_expected = [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in sorted(expected, key=repr)
        ]
        assert actual == approx_expected != []

    return assert_query_result


def test_text_search_scores_whole_words_and_breaks_ties_by_id(expect):
    titles = {4: "Data", 2: "data!", 3: "data data senior databases", 5: None}
    ads = [vacancy(n, title=title) for n, title in titles.items()]
    short_title_score = log(10 / 7) * 2.2 / 1.9
    long_title_score = log(10 / 7) * 4.4 / 4.7 + log(10 / 3) * 2.2 / 3.7
    expected = [
        (3, 1, long_title_score),
        (2, 2, short_title_score),
        (4, 3, short_title_score),
    ]
    ads.append(vacancy(1, title="data", expires=NOW))
    expect("ranked_text_search", "vacancy_id rank_no score", expected, vacancies=ads)


def test_emerging_terms_require_five_recent_ads_and_exclude_aliases(expect):
    cutoff = NOW - 30 * DAY
    ads = [
        vacancy(n, title="zig zig ada gopher javas ai 3dx", published=cutoff)
        for n in range(5)
    ]
    ads += [vacancy(n, title="rare") for n in range(5, 9)]
    ads += [vacancy(9, title="gopher rare", published=cutoff - SECOND)]
    ads += [vacancy(10, title="zig rare", published=None)]
    expected = [("ada", 1, 5, 0, 1.2), ("zig", 2, 5, 0, 1.2), ("gopher", 3, 5, 1, 0.6)]
    expect(
        "emerging_terms",
        "term rank_no recent_ads earlier_ads growth",
        expected,
        vacancies=ads,
    )


def test_alias_prefix_audit_reports_full_matched_word(expect):
    ads = [
        vacancy(1, title="Java javas javas"),
        vacancy(2, title="java go gopher"),
        vacancy(3),
    ]
    expected = [("go ", "go", 1, 1.0, True), ("java", "java", 2, 1.0, True)]
    expected.append(("java", "javas", 1, 0.5, False))
    expect(
        "alias_prefix_audit",
        "alias hit ads share is_whole_word",
        expected,
        vacancies=ads,
    )


def test_frequent_skill_sets_and_pair_cooccurrence(expect):
    skills_per_ad = ["abc", "cbaa", "ad", "ad", "bd", [None], []]
    ads = [vacancy(n, skills) for n, skills in enumerate(skills_per_ad)]
    itemsets = [(pair, 2, 2, 0.4, False) for pair in ("a|b", "a|c", "b|c")]
    itemsets += [("a|d", 2, 2, 0.4, True), ("a|b|c", 3, 2, 0.4, True)]
    expect(
        "frequent_skill_sets",
        "skills set_size ads support is_maximal",
        itemsets,
        vacancies=ads,
    )
    pairs = [
        ("a", "b", 2, 0.5, 2 / 3, 10 / 12),
        ("a", "c", 2, 0.5, 1.0, 10 / 8),
        ("a", "d", 2, 0.5, 2 / 3, 10 / 12),
        ("b", "c", 2, 2 / 3, 1.0, 10 / 6),
        ("b", "d", 1, 1 / 3, 1 / 3, 5 / 9),
    ]
    expect(
        "skill_pairs",
        "skill_a skill_b ads share_of_a share_of_b lift",
        pairs,
        vacancies=ads,
    )


def test_market_cube_distinguishes_nulls_from_totals(expect):
    ads = [
        paid(1, 1000.0, employer=1, remote=True, published=day(1) - SECOND),
        paid(2, 3000.0, employer=1, published=day(1)),
        paid(3, 9.0, is_hourly_rate=None, published=None),
    ]
    q4_metrics = (1, 1, 1, 1000.0)
    q1_metrics = (1, 1, 1, 3000.0)
    undated_metrics = (1, 0, 0, None)
    expected = [
        *(("2023-Q4", remote, *q4_metrics) for remote in ("true", ALL)),
        *(("2024-Q1", remote, *q1_metrics) for remote in (UNKNOWN, ALL)),
        *((UNKNOWN, remote, *undated_metrics) for remote in (UNKNOWN, ALL)),
        (ALL, "true", *q4_metrics),
        (ALL, UNKNOWN, 2, 1, 1, 3000.0),
        (ALL, ALL, 3, 1, 2, 2000.0),
    ]
    columns = "published_quarter remote ads employers paid_ads mean_pay"
    expect("market_cube", columns, expected * 4, vacancies=ads)


def test_monthly_demand_counts_missing_months_as_zero(expect):
    november = datetime(2023, 11, 30)
    october = datetime(2023, 10, 1)
    ads = [vacancy(1, "a", published=october), vacancy(2, "a", published=november)]
    ads += [
        vacancy(3, "abc"),
        vacancy(4, "ab"),
        vacancy(5),
        vacancy(6, "a", published=None),
    ]
    expected = [
        (date(2023, 10, 1), "a", 1, 1.0, 1, 0, 1),
        (date(2023, 11, 1), "a", 1, 1.0, 1, 1, 2),
        (date(2024, 1, 1), "a", 2, 2 / 3, 1, 0, 3),
        (date(2024, 1, 1), "b", 2, 2 / 3, 1, 0, 2),
        (date(2024, 1, 1), "c", 1, 1 / 3, 3, 0, 1),
    ]
    columns = "month_start skill ads share rank_no previous_ads ads_3_months"
    expect("skill_demand_monthly", columns, expected, vacancies=ads)


def test_salary_quantiles_interpolate_and_bands_include_lower_bound(expect):
    def make_ad(vacancy_id, salary, years):
        return paid(
            vacancy_id,
            salary,
            summarized_description={"frameworks": ["a"], "year_exp": years},
        )

    ads = [
        make_ad(1, 100.0, 3),
        make_ad(2, 100.0, 5.9),
        make_ad(3, 200.0, 4),
        make_ad(4, 600.0, 4),
        make_ad(5, 0.0, 4),
    ]
    ads += [
        make_ad(6, 50.0, 6),
        make_ad(7, 10.0, None),
        make_ad(8, 30.0, 0),
        make_ad(9, float("inf"), 1),
    ]
    expected = [
        ("middle", 4, 250.0, 100.0, 150.0, 300.0),
        ("senior", 1, 50.0, 50.0, 50.0, 50.0),
        ("unstated", 2, 20.0, 15.0, 20.0, 25.0),
    ]
    expect(
        "salary_by_skill",
        "experience_band ads mean_pay p25 p50 p75",
        expected,
        vacancies=ads,
    )


def test_salary_of_exactly_five_times_median_is_not_an_outlier(expect):
    salaries = [19.0, 20.0, 80.0, 90.0, 95.0, 105.0, 110.0, 140.0, 500.0, 501.0]
    ads = [
        paid(n, salary, is_hourly_rate=None) for n, salary in enumerate(salaries)
    ] + [paid(10, 1e6)]
    expected = [(0, 100.0, 30.0, -2.7, "low"), (9, 100.0, 30.0, 401 / 30, "high")]
    columns = "vacancy_id peer_median peer_mad deviation direction"
    expect("salary_outliers", columns, expected, vacancies=ads)


def test_city_share_denominator_includes_employers_outside_top_five(expect):
    ads = [vacancy(n, employer=min(n, 6), city=1) for n in range(1, 8)]
    ads += [
        vacancy(8, employer=1, city=1, expires=NOW),
        vacancy(9, employer=99, city=1),
    ]
    employers = [(n, str(n)) for n in range(1, 7)]
    tables = {"employers": employers, "cities": [(1, "")], "vacancies": ads}
    expected = [(1, 6, 2, 2 / 7), *((n + 1, n, 1, 1 / 7) for n in range(1, 5))]
    expect(
        "top_employers_by_city",
        "rank_no employer_id live_ads city_share",
        expected,
        **tables
    )


def test_employer_without_ads_has_empty_profile(expect):
    ads = [
        paid(1, 100.0, *"dcb", employer=1, remote=True, published=day(1)),
        paid(2, 300.0, *"da", employer=1, remote=False, web_source=2, expires=NOW),
        vacancy(3, employer=1, published=None),
    ]
    expected = [
        (1, 3, 2, 2, day(1), day(31), 0.5, 200.0, "d|a|b"),
        (2, 0, 0, 0, *[None] * 4, ""),
    ]
    columns = (
        "employer_id ads live_ads boards first_published last_published remote_share "
    )
    tables = {"vacancies": ads, "employers": [(1, "Acme"), (2, "Idle")]}
    expect("employer_profiles", columns + "median_pay top_skills", expected, **tables)


def test_daily_open_count_includes_publish_and_expiry_dates(expect):
    intervals = [
        (day(28) + 23 * HOUR, day(29)),
        (day(29), day(29)),
        (day(31), NOW),
        (day(2), day(1)),
    ]
    ads = [
        vacancy(n, published=start, expires=end)
        for n, (start, end) in enumerate(intervals)
    ]
    counts = {
        28: (1, 1, 0, 1.0),
        29: (2, 1, 2, 1.5),
        30: (0, 0, 0, 1.0),
        31: (1, 1, 0, 1.0),
    }
    expected = [
        (day(day_of_month).date(), *values) for day_of_month, values in counts.items()
    ]
    columns = "calendar_day open_ads opened closed mean_open_7_days"
    expect("open_vacancies_daily", columns, expected, vacancies=ads)


def test_churn_compares_with_previous_scan_even_if_incomplete(expect):
    expected = [
        (day(1), 1, 0, 2, 1, 2, 0),
        (day(2), 1, 0, 2, 0, 1, 1),
        (day(3), 2, 1, 1, 0, 1, 2),
        (day(4), 1, 0, 2, 0, 1, 0),
        (day(5), 2, 1, 1, 0, 1, 2),
    ]
    columns = (
        "scan_started pages unreadable_pages ads repeated_sightings appeared vanished"
    )
    expect("scan_churn", columns, expected, listing_payloads=SCANS)


def test_listing_spells_ignore_incomplete_scans(expect):
    expected = [
        ("1", 1, day(1), day(1), 1, day(2)),
        ("1", 2, day(4), day(4), 1, None),
        ("2", 1, day(1), day(4), 3, None),
        ("3", 1, day(2), day(2), 1, day(4)),
    ]
    columns = "web_id spell_no first_scan last_scan scans ended_at"
    expect("listing_spells", columns, expected, listing_payloads=SCANS)


def test_ad_in_later_incomplete_scan_is_not_delisted(expect):
    ads = [vacancy(n, published=day(4)) for n in range(1, 6)]
    ads += [
        vacancy(6, published=day(4) + SECOND),
        vacancy(7, published=day(1), web_source=2),
    ]
    tables = {"vacancies": ads, "listing_payloads": SCANS}
    expected = [(3, day(4), day(2)), (5, day(4), None)]
    expect(
        "delisted_vacancies", "vacancy_id checked_scan last_listed", expected, **tables
    )


def test_as_of_join_uses_latest_valid_payload_at_scan_time(expect):
    details = [
        make_salary_fetch(1, 3, 100),
        make_salary_fetch(2, 3, 200),
        fetch(3, fetched_at=day(4), body="{"),
    ]
    tables = {
        "listing_payloads": SCANS,
        "detail_payloads": [*details, make_salary_fetch(4, 5, 300)],
    }
    expected = [(day(1), None, None), (day(3), 2, 200.0), (day(4), 2, 200.0)]
    columns = "scan_started payload_seq salary_max"
    expect("sightings_as_of", columns, expected, "web_id = '1'", **tables)


def test_collection_funnel_assigns_one_outcome_per_listed_ad(expect):
    tables = {
        "listing_payloads": [
            *SCANS,
            scan(8, 6, [5, 6]),
            scan(9, 7, [1], website="new.example"),
        ],
        "detail_payloads": [
            fetch(1, "4"),
            fetch(1, "4"),
            fetch(2, "5"),
            fetch(3, "5", body=""),
        ],
        "vacancies": [vacancy(1)],
        "unscanned_vacancies": [queued(1, "1"), queued(2, "2")],
    }
    expected = [
        ("stored", 1, 1 / 6, 0, day(1)),
        ("queued", 1, 1 / 6, 0, day(1)),
        ("no_payload", 2, 2 / 6, 0, day(2)),
        ("not_loaded", 1, 1 / 6, 1, day(5)),
        ("bad_json", 1, 1 / 6, 2, day(6)),
        ("unregistered", 1, 1.0, 0, day(7)),
    ]
    expect(
        "collection_funnel", "fate ads share fetches first_listed", expected, **tables
    )


def test_edits_appear_in_history_salary_revisions_and_refresh_yield(expect):
    details = [
        make_salary_fetch(1, 1, 100),
        make_salary_fetch(2, 6, 100, nativeTranslation={"content": "Reworded"}),
        make_salary_fetch(3, 7, 200),
        make_salary_fetch(4, 7, 100),
        make_salary_fetch(5, 8, 5, "HOURLY"),
        make_salary_fetch(6, 13, 5, "HOURLY"),
    ]
    versions = [
        (1, day(1), day(7), 2, 100.0),
        (2, day(7), day(7), 1, 200.0),
        (3, day(7), day(8), 1, 100.0),
        (4, day(8), None, 2, 5.0),
    ]
    columns = "version_no valid_from valid_to fetches salary_max"
    expect("vacancy_history", columns, versions, detail_payloads=details)
    columns = "employer_name revised_ads raises cuts mean_ratio max_ratio"
    expect(
        "salary_revisions",
        columns,
        [("Acme", 1, 1, 1, 1.25, 2.0)],
        detail_payloads=details,
    )
    yields = [(0, 1, 1), (1, 2, 2), (5, 2, 1)]
    expect(
        "refresh_yield",
        "days_waited refetches changed",
        yields,
        detail_payloads=details,
    )


def test_deduplicates_cross_board_postings_and_reposts_at_window_boundaries(expect):
    def make_ad(vacancy_id, source_id, employer, published, title="C++ dev"):
        dates = {"published": published, "expires": published + DAY}
        return vacancy(
            vacancy_id, web_source=source_id, employer=employer, title=title, **dates
        )

    ads = [
        make_ad(1, 1, 1, day(1)),
        make_ad(2, 2, 2, day(8), "c++/DEV"),
        make_ad(3, 1, 2, day(15) + SECOND),
        make_ad(4, 1, 1, day(2) + 30 * DAY),
        make_ad(5, 1, 1, day(3) + 60 * DAY + SECOND),
        make_ad(6, 2, 1, day(1), "C dev"),
    ]
    tables = {"vacancies": ads, "employers": [(1, "SIA Acme"), (2, '"ACME"')]}
    columns = "vacancy_id twins other_boards first_twin_id is_earliest"
    expect(
        "cross_board_postings",
        columns,
        [(1, 1, 1, 2, True), (2, 1, 1, 1, False)],
        **tables
    )
    chains = [(4, 1, 1, 1, 31), *((n, None, n, 0, 0) for n in (1, 2, 3, 5, 6))]
    columns = "vacancy_id predecessor_id root_id depth days_since_first"
    expect("repost_chains", columns, chains, **tables)
    jobs = [*((n, 1, 3, 2) for n in (1, 2, 4)), *((n, n, 1, 1) for n in (3, 5, 6))]
    expect("distinct_jobs", "vacancy_id job_id ads boards", jobs, **tables)


def test_fuzzy_matching_applies_only_to_long_employer_names(expect):
    names = [
        "Longname",
        "SIA longnamee",
        "lungnamee",
        "Longnam",
        "Longnan",
        "AS",
        "Ltd",
    ]
    tables = {
        "employers": list(enumerate(names, 1)),
        "vacancies": [vacancy(1, employer=3)],
    }
    expected = [
        *((n, 1, 3, 1) for n in (1, 2, 3)),
        *((n, n, 1, 0) for n in (4, 5, 6, 7)),
    ]
    columns = "employer_id group_id spellings group_ads"
    expect("employer_identity_groups", columns, expected, **tables)


def test_search_with_names_includes_missing_values_and_expired_ads(expect):
    ads = [
        vacancy(
            9, city=1, employer=404, salary_min=0.0, salary_max=6000.0, expires=NOW
        ),
        vacancy(5, published=NOW - 365 * DAY, salary_max=1.0),
        vacancy(1, published=NOW - 365 * DAY - SECOND),
        vacancy(2, city=2),
        vacancy(3, remote=True),
        vacancy(4, expires=NEVER_CHECKED),
    ]
    tables = {
        "sources": [source(1, "birch-work.example")],
        "cities": [(1, "Velmava"), (2, "Ogre")],
    }
    expected = [(5, 1, True, None, None), (9, 2, False, None, "Velmava")]
    columns = "db_id result_no is_live employer_name city_name"
    expect("search_with_names", columns, expected, vacancies=ads, **tables)


def test_facets_count_missing_values_as_unknown(expect):
    summary = {
        "languages": ["en", "EN", "en", None],
        "frameworks": ["a"],
        "technologies": ["a"],
    }
    ads = [vacancy(1, employer=1, city=1, remote=False, summarized_description=summary)]
    ads += [vacancy(2, city=404), vacancy(3, expires=NOW)]
    known_values = [("language", "en"), ("language", "EN"), ("skill", "a")]
    known_values += [("city", ""), ("remote", "false")]
    expected = [
        *((facet, value, 1, 1, 0.5) for facet, value in known_values),
        *((facet, UNKNOWN, 1, 0, 0.5) for facet in dict(known_values)),
        ("country", UNKNOWN, 2, 1, 1.0),
        ("website", NESTED_BOARD, 2, 1, 1.0),
    ]
    columns = "facet facet_value ads employers share"
    expect("search_facets", columns, expected, vacancies=ads, cities=[(1, "")])


def test_exported_dimensions_are_sorted_by_id_across_files(
    spark, tmp_path, small_pieces
):
    cities = [(n * 37 % 101 * 2**40, "" if n == 0 else str(n)) for n in range(101)]
    ads = [vacancy(1, city=0), vacancy(2, city=0, expires=NOW), vacancy(3, city=5)]
    reader = inputs.make_table_reader(
        spark, write_input_tables(tmp_path, cities=cities, vacancies=ads)
    )
    export_dimensions(reader, NOW, str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("*/dimension=city/*.parquet"))
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert len(files) > 1
    assert [row["db_id"] for row in rows] == [n << 40 for n in range(101)]
    assert [row["list_no"] for row in rows] == list(range(1, 102))
    referenced_cities = [
        (row["name"], row["ads"], row["live_ads"]) for row in rows if row["ads"]
    ]
    assert referenced_cities == [("", 2, 1)]


def test_scan_status_uses_latest_event_and_breaks_ties_by_seq(expect):
    event_time = datetime(2024, 2, 2, 22)
    calls = [
        call(2, "scan_start", called_at=event_time),
        call(1, "scan_end", called_at=event_time),
    ]
    calls += [call(3, "scan_end"), call(4, "scan_start", website=FLAT_BOARD.upper())]
    sources = [source(1, NESTED_BOARD), source(2, FLAT_BOARD, scanning=None)]
    expected = [
        (1, True, event_time, event_time + 2 * HOUR, True),
        (2, None, NEVER_CHECKED, None, False),
    ]
    columns = "id scanning status_updated due_at is_due"
    expect(
        "mark_source_scanning", columns, expected, store_calls=calls, sources=sources
    )


def test_upsert_dimensions_does_not_normalize_names(expect):
    calls = [call(1, "add", employer_name="Acme", city_name="")] * 2
    calls += [
        call(2, "update", employer_name="acme "),
        call(3, "delete", city_name="Ogre"),
    ]
    expected = [("employer", "Acme", False, 1), ("employer", "Idle", False, 0)]
    expected += [("employer", "acme ", True, 1), ("city", "", True, 1)]
    tables = {"store_calls": calls, "employers": [(1, "Acme"), (7, "Idle")]}
    expect("upsert_dimensions", "dimension name is_new calls", expected, **tables)


def test_flat_board_cycle_inserts_refreshes_and_defers(expect):
    stale_cutoff = NOW - 5 * DAY
    ads = [
        vacancy(n, web_source=2, last_checked=stale_cutoff + (n == 3) * SECOND)
        for n in (1, 2, 3)
    ]
    details = [fetch(n, str(n), "flat") for n in (1, 3, 4)]
    tables = {
        "vacancies": [*ads, vacancy(9, last_checked=stale_cutoff)],
        "listing_payloads": [page(1, [1, 4, 5], "flat")],
        "detail_payloads": [
            *details,
            fetch(2, "2", "flat", body=make_flat_body(alga_no_lidz="much")),
        ],
    }
    expected = [
        ("1", "refreshed", NOW, "Programmētājs", 1800.0),
        ("2", "deferred", stale_cutoff + 2 * HOUR, "Stored title", None),
        ("3", "untouched", stale_cutoff + SECOND, "Stored title", None),
        ("4", "inserted", NOW, "Programmētājs", 1800.0),
    ]
    expect(
        "flat_board_cycle",
        "web_id outcome last_checked title salary_max",
        expected,
        **tables
    )
