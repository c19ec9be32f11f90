"""Search and export queries that serve job seekers and external clients."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.analytics import seekers, similarity
from vacancylake.clients import register_sql_objects
from vacancylake.functions.ads import flatten_summary
from vacancylake.jobs import exports
from vacancylake.operators import search
from vacancylake.operators.dimensions import CITY, COUNTRY, DIMENSIONS
from vacancylake.operators.ranking import with_row_number_by_id
from vacancylake.plans import inputs
from vacancylake.plans.inputs import NOW
from vacancylake.runtime import new_scratch_path, stage
from vacancylake.schemas import SAVED_SEARCHES, SOURCES, VACANCIES

QUERY_WORDS = ("senior", "data", "engineer", "pelith", "rqx")


def search_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one board's active remote Baltic ads from the last 30 days paying 1000-4000 a month."""
    reader = inputs.make_table_reader(spark, data_dir)
    criteria = search.Search(
        website="alder-jobs.example",
        min_salary=1000,
        max_salary=4000,
        salary_hourly=False,
        remote_job=True,
        max_age=timedelta(days=30),
        country_ids=search.lookup_ids_by_name(reader, COUNTRY, ["LV", "EE", "LT"]),
    )
    matches_df = search.search_vacancies(
        reader(VACANCIES), reader(SOURCES), criteria, NOW
    )
    return matches_df.select("*", *flatten_summary()).drop("summarized_description")


def search_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one board's on-site ads in two cities from the last year, including expired ads."""
    reader = inputs.make_table_reader(spark, data_dir)
    criteria = search.Search(
        website="birch-work.example",
        include_expired=True,
        min_salary=1500,
        max_salary=6000,
        salary_hourly=False,
        remote_job=False,
        max_age=timedelta(days=365),
        city_ids=search.lookup_ids_by_name(reader, CITY, ["Velmava", "Ārzelava"]),
    )
    return exports.export_search(
        reader, criteria, NOW, new_scratch_path(spark, "search")
    )


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches in a single pass and return their numbered matches."""
    reader = inputs.make_table_reader(spark, data_dir)
    return seekers.run_saved_searches(reader, reader(SAVED_SEARCHES), NOW)


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active ads for each facet value on the search page."""
    return seekers.search_facets(inputs.make_table_reader(spark, data_dir), NOW)


def ranked_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 active ads per board by relevance to ``QUERY_WORDS``."""
    return seekers.ranked_text_search(
        inputs.read_vacancy_texts(spark, data_dir), QUERY_WORDS, NOW
    )


def similar_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five active ads with similar skills for each active ad."""
    return similarity.similar_vacancies(inputs.vacancies(spark, data_dir), NOW)


def export_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the employer, country and city dimensions and read them back."""
    output_dir = new_scratch_path(spark, "dimensions")
    return exports.export_dimensions(
        inputs.make_table_reader(spark, data_dir), NOW, output_dir
    )


def export_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each ad's summary as JSON and read the documents back."""
    output_dir = new_scratch_path(spark, "summaries")
    return exports.export_summaries(
        inputs.vacancies(spark, data_dir), output_dir
    ).select(
        "vacancy_id",
        F.isnotnull("summarized_description").alias("has_summary"),
        exports.summary_json("summarized_description").alias("summary_json"),
        *flatten_summary(),
    )


def sql_client_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL client lookups: three dimension lists and each website's id and scan-due flag."""
    reader = inputs.make_table_reader(spark, data_dir)
    register_sql_objects(reader)
    lookup_dfs = {
        dim.table.name: spark.sql(f"SELECT *, boolean(NULL) FROM {dim.id_column}_list")
        for dim in DIMENSIONS
    }
    websites_df = (
        reader(SOURCES)
        .select("website")
        .union(reader(SAVED_SEARCHES).select("website"))
    )
    lookup_dfs["websites"] = (
        websites_df.dropna()
        .distinct()
        .selectExpr(
            "board_id(website)",
            "website",
            f"scan_is_due(website, TIMESTAMP_NTZ '{NOW}')",
        )
        .orderBy("website")
    )
    labeled_dfs = (
        df.toDF("db_id", "name", "is_stale").withColumns(
            {"lookup": F.lit(lookup_name), "arrival": F.monotonically_increasing_id()}
        )
        for lookup_name, df in lookup_dfs.items()
    )
    staged_df = stage(reduce(DataFrame.union, labeled_dfs), "lookups")
    numbered_df = with_row_number_by_id(staged_df, ["lookup"], "arrival", "row_no")
    return numbered_df.select("lookup", "row_no", "db_id", "name", "is_stale")
