"""Test that AQE splits skewed join partitions when a third of the synthetic rows share one key."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import DAY, NOW, SECOND, make_df, vacancy, write_input_tables
from vacancylake.operators.dimensions import (
    DIMENSIONS,
    with_dimension_ids,
    with_dimension_names,
)
from vacancylake.operators.postings import with_description
from vacancylake.plans import inputs
from vacancylake.plans.catalog import discover_queries
from vacancylake.schemas import ATTACHMENT_TEXT
from vacancylake.streaming import monitoring

# Spark's defaults, with size thresholds scaled down so this small dataset is not broadcast.
SCALED_DOWN_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture(scope="module")
def market_dir(spark, tmp_path_factory):
    rng = random.Random(3)
    skills = [f"skill{n}" for n in range(30)]

    def make_ad(ad_id):
        pay_fields = {"salary_max": rng.uniform(500, 5000), "is_hourly_rate": False}
        published = NOW - 60 * DAY + rng.randrange(10**5) * SECOND
        if ad_id % 3:
            description = " ".join(f"docker w{rng.randrange(3000)}x" for _ in range(3))
            job_fields = {"employer": rng.randrange(2, 3000), "title": f"Job {ad_id}"}
            job_fields["description"] = description
            return vacancy(
                ad_id,
                rng.sample(skills, 3),
                published=published,
                **job_fields,
                **pay_fields,
            )
        job_fields = {
            "employer": 1,
            "title": "Hot job",
            "web_source": 1 + (ad_id % 30 == 3),
        }
        return vacancy(
            ad_id, skills[:3], published=published, **job_fields, **pay_fields
        )

    dates = {"published": NOW - 70 * DAY, "expires": NOW - 61 * DAY}
    original_ad = vacancy(0, employer=1, title="Hot job", **dates)
    employer_names = [
        (
            f"agency{''.join(rng.choices('.,;:!?', k=9))}"
            if n % 3 == 0
            else f"{rng.random():.5f}"
        )
        for n in range(3000)
    ]
    single_file_dir = write_input_tables(
        tmp_path_factory.mktemp("single"),
        employers=list(enumerate(employer_names, 1)),
        vacancies=[original_ad, *map(make_ad, range(1, 6000))],
    )
    # AQE can only split a shuffle partition that was written by multiple map tasks.
    output_dir = tmp_path_factory.mktemp("market")
    for name in ("vacancies", "employers", "countries", "cities", "taxonomy_files"):
        df = spark.read.parquet(f"{single_file_dir}/{name}.parquet")
        df.repartition(4).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture
def session(spark):
    session = spark.newSession()
    for name, value in SCALED_DOWN_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def split_keys(monkeypatch):
    """Return a function that runs a query and returns the first join key of each skew join.

    Skew joins in the query's intermediate Parquet writes are included.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(df):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        plans.append(execution.executedPlan().toString())

    def record_and_write(writer, path):
        record_plan(writer._df)
        original_write(writer, path)

    def get_skew_join_keys(df):
        record_plan(df)
        return set(re.findall(r"Join\(skew=true\) \[(\w+)", "".join(plans)))

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return get_skew_join_keys


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("distinct_jobs", {"employer_key", "job_id"}),
        ("repost_chains", {"via", "root"}),
        ("employer_identity_groups", {"name_key", "group_id"}),
        ("role_clusters", {"skills"}),
        ("similar_vacancies", {"skills"}),
        ("salary_model", {"employer"}),
        ("alias_suggestions", {"term"}),
    ],
)
def test_report_splits_skewed_joins(session, market_dir, split_keys, name, keys):
    assert keys <= split_keys(discover_queries()[name](session, market_dir))


def test_dimension_joins_split_skewed_id_and_name(session, market_dir, split_keys):
    read_table = inputs.make_table_reader(session, market_dir)
    ads_df = inputs.vacancies(session, market_dir)
    assert "employer" in split_keys(with_dimension_names(ads_df, read_table))
    name_cols = (
        F.col(dim.id_column).cast("string").alias(dim.name_column) for dim in DIMENSIONS
    )
    assert "employer_name" in split_keys(
        with_dimension_ids(ads_df.select("id", "published", *name_cols), read_table)
    )


def test_attachment_join_splits_skewed_file_id(session, market_dir, split_keys):
    ads_df = inputs.vacancies(session, market_dir).select(
        F.col("employer").cast("string").alias("file_id"),
        F.md5("vacancy_web_id").alias("markup"),
    )
    attachment_text_df = make_df(
        session, ATTACHMENT_TEXT, [(n, str(n), "text") for n in range(50)]
    )
    assert "file_id" in split_keys(with_description(ads_df, attachment_text_df))


def test_fetch_join_splits_skewed_web_id(session, market_dir, split_keys):
    fetches_df = inputs.vacancies(session, market_dir).selectExpr(
        "'board' AS website",
        "employer AS web_id",
        "published AS fetched_at",
        "200 AS http_status",
    )
    listings_df = fetches_df.groupBy("website", "web_id").agg(
        F.min("fetched_at").alias("scan_started")
    )
    assert "web_id" in split_keys(
        monitoring._join_listings_to_fetches(listings_df, fetches_df)
    )
