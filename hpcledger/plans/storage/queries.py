"""Storage usage by user from the file scans, and by project from the quota monitor."""

from pyspark.sql import DataFrame, SparkSession

from hpcledger.plans.inputs import Inputs
from hpcledger.reports import quota


def project_storage_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and latest quota readings for each project and storage point."""
    return quota.get_first_and_latest_readings(
        Inputs(spark, data_dir).table("quota_readings"), arrival="reading_id"
    )


def quota_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's remaining quota per day."""
    readings = Inputs(spark, data_dir).table("quota_readings")
    return quota.compute_headroom(
        quota.get_daily_readings(readings, arrival="reading_id")
    )


def over_quota_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every continuous period during which a project exceeded a quota."""
    return quota.over_quota_episodes(
        Inputs(spark, data_dir).table("quota_readings"), arrival="reading_id"
    )


def storage_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the days until each project reaches its quota, based on its growth over the last 30 days."""
    return quota.forecast_days_to_quota(
        Inputs(spark, data_dir).table("quota_readings"), arrival="reading_id"
    )
