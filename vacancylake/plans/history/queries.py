"""Queries that derive history from the logs and reconcile the store against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancylake.analytics import funnel, history, scans
from vacancylake.jobs.exports import publish_parquet
from vacancylake.jobs.integrity import build_key_report
from vacancylake.plans import inputs
from vacancylake.plans.inputs import NOW
from vacancylake.runtime import new_scratch_path
from vacancylake.schemas import ATTACHMENT_TEXT, SOURCES, VACANCIES


def vacancy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every ad to a history table, and read it back."""
    versions = history.vacancy_history(inputs.details(spark, data_dir))
    return publish_parquet(versions, new_scratch_path(spark, "history"))


def salary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which employers raise or cut the salary of active ads, and by how much."""
    return history.salary_revisions(inputs.details(spark, data_dir))


def refresh_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a refetch found a change, by board and days since the previous fetch."""
    attachments = inputs.make_table_reader(spark, data_dir)(ATTACHMENT_TEXT)
    return history.refresh_yield(inputs.details(spark, data_dir), attachments)


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each board's listed ads that were stored, are pending or were lost, with reasons."""
    listings = inputs.listings(spark, data_dir)
    details = inputs.details(spark, data_dir)
    return funnel.collection_funnel(
        inputs.make_table_reader(spark, data_dir), listings, details
    )


def sightings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed ad's title and salary as of each scan."""
    listings = inputs.listings(spark, data_dir)
    details = inputs.details(spark, data_dir)
    return history.sightings_as_of(listings, details)


def scan_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing scan's completeness and the ads added or removed with it."""
    return scans.scan_churn(inputs.listings(spark, data_dir))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each ad stayed listed, including ads that were delisted and relisted."""
    return scans.listing_spells(inputs.listings(spark, data_dir))


def delisted_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored ads that still appear active but are no longer listed on their board."""
    read = inputs.make_table_reader(spark, data_dir)
    listings = inputs.listings(spark, data_dir)
    return scans.delisted_vacancies(read(VACANCIES), read(SOURCES), listings, NOW)


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values, duplicates and dangling references for each key in the store."""
    return build_key_report(inputs.make_table_reader(spark, data_dir))
