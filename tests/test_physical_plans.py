"""Test physical plan properties that query results alone would not reveal."""

import re

import pytest

from tests.builders import collect_sorted
from tests.measuring import measured
from vacancylake.analytics.vocabulary import tag_keywords
from vacancylake.operators import postings
from vacancylake.operators.freshness import claim
from vacancylake.plans import inputs
from vacancylake.plans.payloads.queries import extract_descriptions
from vacancylake.plans.search.queries import search_vacancies
from vacancylake.schemas import ATTACHMENT_TEXT, DETAIL_PAYLOADS, LISTING_PAYLOADS
from vacancylake.sources.bodies import FLAT_FEED, NESTED_FEED
from vacancylake.sources.details import decode_valid_ads
from vacancylake.sources.listings import decode_pages, sightings
from vacancylake.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_search_filters_are_pushed_down_to_the_scan(spark, sample_dir, plan):
    plan_text = plan(search_vacancies(spark, sample_dir))
    pushed_filters = re.search(r"PushedFilters: .*", plan_text)[0]
    for column in (
        "web_source",
        "expires",
        "published",
        "country",
        "remote",
        "salary_max",
    ):
        assert f"({column}," in pushed_filters
    assert "Join" not in plan_text


def test_body_is_parsed_once_without_shuffle_or_python_udf(spark, sample_dir, plan):
    ads_plan = plan(decode_valid_ads(read_table(spark, sample_dir, DETAIL_PAYLOADS)))
    pages_plan = plan(
        sightings(decode_pages(read_table(spark, sample_dir, LISTING_PAYLOADS)))
    )
    assert ads_plan.count("from_json") == 1 and "darba_apraksts" not in ads_plan
    assert pages_plan.count("from_json") == len([NESTED_FEED, FLAT_FEED])
    assert (
        "Exchange" not in ads_plan + pages_plan
        and "Python" not in ads_plan + pages_plan
    )


def test_decoder_codegen_stays_under_the_jit_method_size_limit(
    spark, sample_dir, capsys
):
    decode_valid_ads(
        read_table(spark, sample_dir, DETAIL_PAYLOADS), with_texts=True
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_tagging_cleans_each_text_once_without_shuffle(spark, sample_dir, plan):
    taxonomy = inputs.taxonomy(spark, sample_dir)
    plan_text = plan(tag_keywords(inputs.vacancies(spark, sample_dir), taxonomy))
    assert plan_text.count("regexp_replace") == 1
    assert "Exchange" not in plan_text and "Python" not in plan_text
    assert "ReadSchema: struct<id:bigint,title:string,description:string>" in plan_text


@pytest.mark.parametrize("size", [20, 50_000])
def test_claim_applies_a_partial_limit_before_the_shuffle(
    spark, sample_dir, plan, size
):
    assert f"{size}, Partial" in plan(claim(inputs.vacancies(spark, sample_dir), size))


def test_large_claim_does_not_modify_session_config(spark, sample_dir):
    session = spark.newSession()
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    session.conf.set(config_key, "2")
    low_threshold_df, default_df = (
        claim(inputs.vacancies(s, sample_dir), 3) for s in (session, spark)
    )
    assert collect_sorted(low_threshold_df) == collect_sorted(default_df)
    assert session.conf.get(config_key) == "2"


def test_full_rows_are_shuffled_only_for_duplicates_and_ads_with_images(
    spark, large_sample_dir, plan
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    payloads_df = read_table(session, large_sample_dir, DETAIL_PAYLOADS)
    attachments_df = read_table(session, large_sample_dir, ATTACHMENT_TEXT)
    with measured(spark) as full_shuffle_metrics:
        payloads_df.repartition("seq").write.format("noop").mode("append").save()
    for transform in (postings.described_ads, postings.distinct_descriptions):
        with measured(spark) as metrics:
            result_df = transform(payloads_df, attachments_df)
            result_df.write.format("noop").mode("append").save()
        assert metrics.bytes_shuffled < 0.35 * full_shuffle_metrics.bytes_shuffled
        plan_text = plan(result_df)
        assert (
            len(re.findall(r"from_json.*darba_apraksts", plan_text)) == 1
            and "Python" not in plan_text
        )


def test_deduplicates_when_duplicates_exceed_the_list_limit(
    spark, sample_dir, monkeypatch
):
    expected = collect_sorted(extract_descriptions(spark, sample_dir))
    monkeypatch.setattr(postings, "MAX_LISTED_REPEATS", 0)
    assert collect_sorted(extract_descriptions(spark, sample_dir)) == expected
