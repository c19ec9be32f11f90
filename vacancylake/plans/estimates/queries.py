"""Queries that return sketch-based approximations or model predictions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from vacancylake.analytics import sketches
from vacancylake.jobs.exports import publish_parquet
from vacancylake.models import demand, pay_period, remote, roles, salary
from vacancylake.plans import inputs
from vacancylake.plans.inputs import NOW
from vacancylake.runtime import new_scratch_path

# Models are trained on ads published before this timestamp and evaluated on the later ones.
TEST_SPLIT_START = datetime(2024, 1, 1)


def approx_listed_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per board and week, and estimate distinct listed ads from those alone."""
    weekly_sketches = sketches.weekly_listing_sketches(inputs.listings(spark, data_dir))
    return sketches.listed_ad_totals(
        publish_parquet(weekly_sketches, new_scratch_path(spark, "sketches"))
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate salary percentiles per country and month."""
    return sketches.approx_salary_quantiles(inputs.make_table_reader(spark, data_dir))


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent job titles with approximate counts."""
    return sketches.approx_top_titles(inputs.vacancies(spark, data_dir))


def approx_board_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of employers shared by each pair of boards."""
    return sketches.approx_board_overlap(inputs.vacancies(spark, data_dir))


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ad's monthly salary from its title, skills, employer and location."""
    return salary.estimate_pay(inputs.vacancies(spark, data_dir), TEST_SPLIT_START)


def remote_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each ad is remote from its text."""
    return remote.classify_remote(
        inputs.read_vacancy_texts(spark, data_dir), TEST_SPLIT_START
    )


def pay_period_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each stated salary is for a pay period other than a month."""
    return pay_period.classify_pay_period(
        inputs.vacancies(spark, data_dir), TEST_SPLIT_START
    )


def role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ads into twelve job families by their skills."""
    return roles.role_clusters(inputs.vacancies(spark, data_dir))


def employer_skill_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five skills that each employer is most likely to require next."""
    return demand.recommend_skills(inputs.vacancies(spark, data_dir), TEST_SPLIT_START)


def skill_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each skill's share of new ads for the current week and the next three."""
    week_start = NOW.date() - timedelta(days=NOW.weekday())
    return demand.forecast_skill_shares(inputs.vacancies(spark, data_dir), week_start)
