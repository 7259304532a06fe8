"""Compute usage by user, project, group and site."""

from pyspark.sql import DataFrame, SparkSession

from hpcledger.functions.periods import QUARTER_COLUMNS
from hpcledger.loaders.dimensions import extract_quarters
from hpcledger.plans.inputs import Inputs
from hpcledger.reports import usage

REPORTED_QUARTER = (2024, "q1")
WATCHED_LABEL_PATTERNS = ("Vel", "osk", "7[)]$")
WATCHED_TOTAL_KSU = 500


def usage_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily usage across all projects, labelled with their full name.

    :meth:`hpcledger.ledger.Ledger.usage` returns this for a single quarter, measure and label style.
    """
    inputs = Inputs(spark, data_dir)
    return usage.aggregate_by_user(inputs.user_usage(), inputs.table("host_users"))


def project_usage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's daily KSU for each queue that has a charge weight."""
    return usage.build_queue_series(Inputs(spark, data_dir).project_usage())


def scheme_usage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grant's remaining KSU per day."""
    return usage.build_scheme_series(Inputs(spark, data_dir).scheme_usage())


def user_usage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily SU per project."""
    return usage.build_user_series(Inputs(spark, data_dir).user_usage())


def user_day_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's matrix of reporting days by users, in long format.

    :meth:`hpcledger.ledger.Ledger.usage` returns one project's matrix in wide format, with a column per user.
    """
    inputs = Inputs(spark, data_dir)
    return usage.build_day_matrix(inputs.user_usage(), inputs.table("host_users"))


def site_usage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's site-wide matrix of reporting days by users, in long format for a stacked chart."""
    inputs = Inputs(spark, data_dir)
    return usage.build_site_matrix(inputs.user_usage(), inputs.table("host_users"))


def usage_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-wide KSU, user count and project count per day."""
    return usage.compute_site_totals(Inputs(spark, data_dir).user_usage())


def usage_quarter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's KSU for every day of the quarter, backfilled from the next reporting day."""
    return usage.build_quarter_grid(Inputs(spark, data_dir).user_usage())


def select_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KSU of users whose label matches any of ``WATCHED_LABEL_PATTERNS``."""
    inputs = Inputs(spark, data_dir)
    return usage.get_matching_user_usage(
        inputs.user_usage(), inputs.table("host_users"), WATCHED_LABEL_PATTERNS
    ).drop(*QUARTER_COLUMNS)


def rank_users_by_su(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users in each quarter by their highest reading."""
    return usage.rank_users(Inputs(spark, data_dir).user_usage())


def order_by_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its user's position in the project's chart legend."""
    return usage.order_by_last_value(Inputs(spark, data_dir).user_usage())


def project_group_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KSU of each named project group."""
    inputs = Inputs(spark, data_dir)
    return usage.compute_group_totals(inputs.user_usage(), inputs.table("host_groups"))


def daily_usage_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's usage delta between consecutive readings."""
    return usage.compute_increments(Inputs(spark, data_dir).user_usage())


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings where a user consumed more than ten times their typical daily usage."""
    return usage.detect_spikes(Inputs(spark, data_dir).user_usage())
