"""Job market analytics queries over the stored ads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from vacancylake.analytics import centrality, market, pay, skills
from vacancylake.plans import inputs
from vacancylake.plans.inputs import NOW


def skill_demand_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's monthly share of new ads."""
    return skills.skill_demand_monthly(inputs.vacancies(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of skills that co-occur in ads."""
    return skills.skill_pairs(inputs.vacancies(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent skill itemsets of any size, with a minimum support of 0.5% of ads."""
    return skills.frequent_skill_sets(inputs.vacancies(spark, data_dir))


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score skills and employers by their centrality in the employer-skill graph."""
    return centrality.skill_centrality(inputs.vacancies(spark, data_dir))


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly salary quartiles per skill and experience band."""
    return pay.salary_by_skill(inputs.vacancies(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ads whose salary differs from their peer group's by more than a factor of five."""
    return pay.salary_outliers(inputs.vacancies(spark, data_dir))


def top_employers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five employers in each city by number of active ads."""
    return market.top_employers_by_city(inputs.make_table_reader(spark, data_dir), NOW)


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one hiring profile per employer."""
    return market.employer_profiles(inputs.make_table_reader(spark, data_dir), NOW)


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of ads by board, country, quarter and remote flag, with all subtotals."""
    return market.market_cube(inputs.make_table_reader(spark, data_dir))


def open_vacancies_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open ads per board and day, up to yesterday."""
    yesterday = NOW.date() - timedelta(days=1)
    return market.open_vacancies_daily(inputs.vacancies(spark, data_dir), yesterday)
