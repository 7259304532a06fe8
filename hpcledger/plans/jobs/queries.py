"""Batch job listings, statistics, queue behaviour and ML models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hpcledger.functions.periods import timestamp_ntz_literal
from hpcledger.loaders.facts import to_job_rows
from hpcledger.models import outcomes, shapes
from hpcledger.plans.inputs import AS_OF, Inputs
from hpcledger.reports import jobs
from hpcledger.runtime import checkpoint, make_unique_folder_path
from hpcledger.settings import DEFAULT_SITE

# Filter values for the listings and statistics below. Project filters mix group aliases and project codes.
CREATION_TIME_RANGE = (datetime(2024, 1, 1), datetime(2024, 3, 31, 23, 59, 59))
SERVICE_ACCOUNTS = ("svc_flow", "svc_mover", "svc")
LISTED_PROJECTS = ("ocean", "genomics", "hub01", "none00")
CHARTED_PROJECTS = ("ocean", "weather", "hub01")
BACKLOG_TIME_RANGE = (datetime(2023, 10, 1), datetime(2024, 5, 15, 23))

# Models are trained on the jobs created before this timestamp and score the remaining jobs.
TRAINING_CUTOFF = datetime(2024, 4, 1)


def jobs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished jobs with their owner's name, wait time, utilisation and size class."""
    inputs = Inputs(spark, data_dir)
    return jobs.report(inputs.jobs(), inputs.table("host_users"))


def job_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs in total and by state."""
    return jobs.count_by_state(Inputs(spark, data_dir).latest_sightings())


def jobs_by_ctime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished jobs created within ``CREATION_TIME_RANGE``."""
    filtered_df = jobs.filter_by_creation_time(
        _read_finished_jobs(spark, data_dir), *CREATION_TIME_RANGE
    )
    return filtered_df.select(
        "year",
        "jobid",
        "project",
        "queue",
        "username",
        "jobname",
        "ctime",
        "ncpus",
        "exitstatus",
    )


def jobs_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished jobs owned by the ``SERVICE_ACCOUNTS``."""
    return jobs.filter_by_state(
        Inputs(spark, data_dir).selected_sightings(usernames=SERVICE_ACCOUNTS)
    ).select(
        "year",
        "jobid",
        "username",
        "project",
        "queue",
        "jobname",
        "ctime",
        "ncpus",
        "walltime",
        "exitstatus",
    )


def jobs_by_project_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished jobs in the ``LISTED_PROJECTS``."""
    filtered_df = jobs.filter_by_state(
        Inputs(spark, data_dir).selected_sightings(projects=LISTED_PROJECTS)
    )
    return filtered_df.select(
        "year", "jobid", "project", "queue", "username", "ctime", "ncpus"
    )


def job_size_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate finished job counts and core hours by queue and size class."""
    return jobs.compute_size_distribution(_read_finished_jobs(spark, data_dir))


def jobs_pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean CPU utilisation of finished jobs by project and queue."""
    return jobs.mean_by(
        jobs.filter_by_state(Inputs(spark, data_dir).jobs()),
        "cpuutil",
        "project",
        "queue",
    )


def job_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean wait time of finished jobs in ``CHARTED_PROJECTS`` by queue (rows) and size class (columns)."""
    pivot_df = jobs.pivot_job_statistics(
        to_job_rows(
            Inputs(spark, data_dir).selected_sightings(projects=CHARTED_PROJECTS), AS_OF
        )
    )
    return pivot_df.toDF(*[name.lower() for name in pivot_df.columns])


def job_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report used versus requested resources and job failure rates by project and user."""
    return jobs.efficiency(Inputs(spark, data_dir).latest_sightings())


def job_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the charges for finished jobs by project, queue and quarter."""
    inputs = Inputs(spark, data_dir)
    return jobs.compute_charges(
        inputs.latest_sightings(), inputs.system_queues(), DEFAULT_SITE.system
    )


def frequent_executables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executables that account for at least 1% of each quarter's jobs."""
    return jobs.frequent_executables(Inputs(spark, data_dir).latest_sightings())


def job_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a failure model on earlier jobs, then predict the failure probability of later jobs."""
    train_df, test_df = _split_train_test(
        outcomes.with_failure_label(Inputs(spark, data_dir).latest_sightings()),
        "failed",
    )
    model_path = make_unique_folder_path(spark, "failure-model")
    outcomes.train_failure_model(train_df, model_path)
    return outcomes.predict_failures(test_df, model_path).select(
        "year", "jobid", "failed", "p_fail"
    )


def job_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster finished jobs into five size classes by resource request, save the centroids, and label the jobs."""
    features_df = checkpoint(
        shapes.with_shape_features(_read_finished_jobs(spark, data_dir)).select(
            "year", "jobid", *shapes.SHAPE_FEATURES
        )
    )
    model_path = make_unique_folder_path(spark, "shape-classes")
    shapes.train_shape_clusters(features_df, model_path)
    return shapes.assign_shape_clusters(features_df, model_path)


def _read_finished_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.filter_by_state(Inputs(spark, data_dir).latest_sightings())


def _split_train_test(df: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    df = checkpoint(df.select("year", "jobid", *outcomes.SUBMISSION_COLUMNS, label_col))
    is_train = F.col("ctime") < timestamp_ntz_literal(TRAINING_CUTOFF)
    return df.filter(is_train), df.filter(~is_train)
