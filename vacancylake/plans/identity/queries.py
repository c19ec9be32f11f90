"""Entity resolution queries that deduplicate job ads and employer name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancylake.analytics import identity, twins
from vacancylake.plans import inputs
from vacancylake.schemas import EMPLOYERS, VACANCIES


def cross_board_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ads whose job was also posted on other boards within a week."""
    reader = inputs.make_table_reader(spark, data_dir)
    return twins.cross_board_postings(reader(VACANCIES), reader(EMPLOYERS))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each reposted ad to its original posting."""
    return identity.repost_chains(inputs.vacancies(spark, data_dir))


def distinct_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ad to its canonical job, resolving cross-board duplicates and reposts."""
    reader = inputs.make_table_reader(spark, data_dir)
    return identity.distinct_jobs(reader(VACANCIES), reader(EMPLOYERS))


def employer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each employer's name variants so that its ads can be counted together."""
    reader = inputs.make_table_reader(spark, data_dir)
    return identity.employer_identity_groups(reader(EMPLOYERS), reader(VACANCIES))
