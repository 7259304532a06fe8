"""Incremental, per-batch updates of the live tables behind the dashboards.

Each update merges its batch into the fact tables and then recomputes only the groups that the batch may have changed.
Recomputing, rather than applying deltas, keeps the updates idempotent when a batch is replayed.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hpcledger.functions.periods import QUARTER_COLUMNS, with_quarter
from hpcledger.loaders import facts
from hpcledger.loaders.readings import merge_project_storage, merge_user_usage
from hpcledger.operators.scope import Scope
from hpcledger.reports import queues, quota, usage
from hpcledger.reports.quota import SPACE_KEY
from hpcledger.runtime import checkpoint, run_concurrently
from hpcledger.store import tables
from hpcledger.store.parquet import Store, exclusively

# A cohort is the set of jobs with the same creation date, project and queue.
COHORT_KEY = ("created_on", "project", "queue", *QUARTER_COLUMNS)


@exclusively
def update_project_usage(store: Store, readings: DataFrame) -> None:
    """Merge user readings and recompute the daily totals for the affected projects and dates."""
    merge_user_usage(store, readings)
    day_scope = Scope(
        facts.to_fact_rows(readings), ["project", "usage_date", *QUARTER_COLUMNS]
    )
    store.refresh(
        tables.PROJECT_DAILY_USAGE,
        usage.compute_project_totals(store.read(tables.USER_USAGE, day_scope)),
        day_scope,
    )


@exclusively
def update_job_counts(
    store: Store, records: DataFrame, as_of: datetime | None = None
) -> None:
    """Merge job observations and recompute the state counts for every project and queue those jobs have been in.

    Stored jobs are read once, filtered to the batch's keys. Counts come from a narrow cohort membership table (see
    ``COHORT_KEY``), of which only the cohorts affected by the batch are read and shuffled.
    """
    observations_df = facts.to_job_rows(
        facts.to_job_observations(records), as_of or datetime.now()
    )
    job_key = list(tables.JOBS.key)
    columns = [*job_key, "project", "queue", *tables.JOB_COHORTS.values, "origin"]
    existing_df = store.versions(
        tables.JOBS, Scope(observations_df, job_key, ready=True)
    ).select(*columns)
    if store.has(tables.JOBS):
        existing_df = checkpoint(existing_df)
    cohort_states_df = checkpoint(
        _get_latest_cohort_states(
            existing_df.unionByName(observations_df.select(*columns))
        )
    )
    store.append(
        tables.JOB_COHORTS,
        cohort_states_df.sortWithinPartitions(*QUARTER_COLUMNS, "created_on"),
    )

    def recompute_counts() -> None:
        cohort_scope = Scope(cohort_states_df, COHORT_KEY, ready=True)
        members_df = store.read(tables.JOB_COHORTS, cohort_scope).filter(
            F.col("status").isNotNull()
        )
        store.refresh(
            tables.JOB_COUNTS_BY_DAY,
            queues.state_counts(members_df, COHORT_KEY),
            cohort_scope,
        )

        queue_scope = cohort_scope.coarsened(["project", "queue"])
        totals_df = queues.combine_state_counts(
            store.read(tables.JOB_COUNTS_BY_DAY, queue_scope), queue_scope.columns
        )
        store.refresh(tables.JOB_COUNTS, totals_df, queue_scope)

    run_concurrently(
        store.spark,
        recompute_counts,
        lambda: store.upsert(tables.JOBS, observations_df, existing_df),
    )


@exclusively
def update_quota_alerts(store: Store, readings: DataFrame) -> None:
    """Merge quota readings and create, update or clear the alerts for the affected storage spaces.

    An alert can span years, so quota status is pre-aggregated by quarter and only affected quarters are reread.
    """
    merge_project_storage(store, readings)
    quarter_scope = Scope(facts.to_fact_rows(readings), [*SPACE_KEY, *QUARTER_COLUMNS])
    quarterly_status_df = quota.compute_quota_status(
        store.read(tables.PROJECT_STORAGE, quarter_scope), quarter_scope.columns
    )
    store.refresh(tables.QUOTA_STANDING_BY_QUARTER, quarterly_status_df, quarter_scope)

    space_scope = Scope(readings, SPACE_KEY)
    overall_status_df = quota.combine_quota_status(
        store.read(tables.QUOTA_STANDING_BY_QUARTER, space_scope), SPACE_KEY
    )
    store.refresh(
        tables.QUOTA_ALERTS,
        overall_status_df.filter(F.col("since_ts").isNotNull()),
        space_scope,
    )


def _get_latest_cohort_states(versions_df: DataFrame) -> DataFrame:
    """Return each job's latest state in its current cohort, plus a null-status row for each cohort it has left."""
    dated_df = with_quarter(versions_df, "ctime").withColumn(
        "created_on", F.col("ctime").cast("date")
    )
    cohort = F.struct(*COHORT_KEY).alias("cohort")
    jobs_df = dated_df.groupBy(*tables.JOBS.key).agg(
        F.max(F.struct("origin", cohort, *tables.JOB_COHORTS.values)).alias("latest"),
        F.collect_set(cohort).alias("cohorts"),
    )
    status = F.when(
        F.col("cohort") == F.col("latest.cohort"), F.col("latest.status")
    ).alias("status")
    exploded_df = jobs_df.withColumn("cohort", F.explode("cohorts"))
    return exploded_df.select(
        "cohort.*", "jobid", status, "latest.ncpus", "latest.ctime", "latest.origin"
    )
