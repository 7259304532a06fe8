"""Replay the inputs through the streaming jobs.

Each job writes the records received before the second load to an inbox directory and runs its stream until all
available data is processed. It then writes the remaining records and restarts the stream from its checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hpcledger.loaders.readings import (
    EXCLUDED_COLUMNS,
    merge_storage_grants,
    merge_usage_grants,
)
from hpcledger.operators.changes import STORAGE_GRANT_KEY, USAGE_GRANT_KEY
from hpcledger.plans.ingest import queries as ingest
from hpcledger.plans.inputs import (
    AS_OF,
    DUMP_TABLES,
    Inputs,
    create_store,
    split_into_two_loads,
)
from hpcledger.runtime import scratch_folder
from hpcledger.sources.files import unpack_dump_files
from hpcledger.store import tables
from hpcledger.store.parquet import Store
from hpcledger.streaming import live
from hpcledger.streaming.inbox import watch_dumps, watch_readings


def account_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the account logs into a store and return its usage facts and grant history."""
    return ingest.read_account_facts(_replay_dumps(Inputs(spark, data_dir), "account"))


def quota_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quota logs into a store and return its project storage and grant history."""
    return ingest.read_quota_facts(_replay_dumps(Inputs(spark, data_dir), "quota"))


def file_report_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scan reports into a store and return its user storage."""
    return ingest.read_user_storage(_replay_dumps(Inputs(spark, data_dir), "scan"))


def jobs_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scheduler dumps into a store and return its jobs."""
    return ingest.read_stored_jobs(_replay_dumps(Inputs(spark, data_dir), "jobs"))


def incremental_usage_grant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the compute grant history from streamed scheme readings and return it."""
    store = _replay_readings(
        Inputs(spark, data_dir), "scheme_readings", merge_usage_grants
    )
    return store.read(tables.USAGE_GRANTS).select(
        *USAGE_GRANT_KEY, "grant_date", "allocation"
    )


def incremental_storage_grant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the storage grant history from streamed quota readings and return it."""
    store = _replay_readings(
        Inputs(spark, data_dir), "quota_readings", merge_storage_grants
    )
    return store.read(tables.STORAGE_GRANTS).select(
        *STORAGE_GRANT_KEY, "grant_date", "capacity", "inodes"
    )


def stream_project_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each project's daily compute totals from streamed user readings and return them."""
    store = _replay_readings(
        Inputs(spark, data_dir), "usage_readings", live.update_project_usage
    )
    return store.read(tables.PROJECT_DAILY_USAGE).select(
        "project", "usage_date", "n_users", "ksu"
    )


def stream_job_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the job and CPU counts per state from streamed job records and return them."""
    update_fn = partial(live.update_job_counts, as_of=AS_OF)
    return _replay_readings(Inputs(spark, data_dir), "job_records", update_fn).read(
        tables.JOB_COUNTS
    )


def stream_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the over-quota alerts from streamed quota readings and return the open alerts."""
    store = _replay_readings(
        Inputs(spark, data_dir), "quota_readings", live.update_quota_alerts
    )
    return store.read(tables.QUOTA_ALERTS)


def _replay_dumps(inputs: Inputs, feed: str) -> Store:
    loader = inputs.new_loader()
    with scratch_folder(inputs.spark, "inbox") as inbox:
        for batch_df in split_into_two_loads(inputs.table(DUMP_TABLES[feed])):
            unpack_dump_files(batch_df, inbox)
            watch_dumps(loader, feed, inbox).awaitTermination()
    return loader.store


def _replay_readings(
    inputs: Inputs, source: str, update_fn: Callable[[Store, DataFrame], None]
) -> Store:
    store = create_store(inputs.spark)
    with scratch_folder(inputs.spark, "inbox") as inbox:
        for batch_df in split_into_two_loads(
            inputs.table(source).drop(*EXCLUDED_COLUMNS)
        ):
            batch_df.write.mode("append").parquet(inbox)
            watch_readings(store, source, source, inbox, update_fn).awaitTermination()
    return store
