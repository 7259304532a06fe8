"""Merge typed readings into a new store, usually in two batches, and return the stored tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hpcledger.functions.periods import QUARTER_COLUMNS
from hpcledger.loaders import dimensions, readings
from hpcledger.loaders.readings import READING_TABLES
from hpcledger.operators.identity import look_up_users
from hpcledger.operators.keyed import count_distinct_ids
from hpcledger.plans.inputs import (
    AS_OF,
    Inputs,
    create_store,
    union_with_label,
    split_into_two_loads,
)
from hpcledger.runtime import run_concurrently
from hpcledger.sources.tables import read_directory
from hpcledger.store import tables
from hpcledger.store.parquet import Store


def dimension_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the projects, systems, storage points and schemes in all readings, and return the dimension members."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    keys_df = union_with_label(
        "source",
        {
            name: readings.select_dimension_keys(name, inputs.table(name))
            for name in READING_TABLES
        },
    )
    for batch_df in split_into_two_loads(keys_df):
        dimensions.register_names(store, batch_df)

    def read_members(table: tables.Table, name_col: str) -> DataFrame:
        return store.read(table).withColumnRenamed(name_col, "name")

    members_df = union_with_label(
        "dimension",
        {
            "project": read_members(tables.PROJECTS, "project"),
            "system": read_members(tables.SYSTEMS, "system"),
            "scheme": read_members(tables.SCHEMES, "scheme"),
            "storagepoint": read_members(tables.STORAGE_POINTS, "storagepoint"),
        },
    )
    return members_df.select("dimension", "system", "name", "description").fillna(
        {"system": ""}
    )


def user_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the users in the compute readings, followed by those found only in the file scans."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    for table_name in ("usage_readings", "storage_readings"):
        dimensions.register_users(
            store, inputs.table(table_name), inputs.table("host_users")
        )
    return store.read(tables.USERS)


def queue_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each system's queues with their first declared weight. Queues without a weight are logged."""
    store = create_store(spark)
    dimensions.register_queues(store, Inputs(spark, data_dir).table("queue_readings"))
    return store.read(tables.SYSTEM_QUEUES)


def job_dimension_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the projects, queues, states, executables and users in the job records."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    for batch_df in split_into_two_loads(inputs.table("job_records")):
        dimensions.register_job_names(store, batch_df, inputs.table("host_users"))
    return union_with_label(
        "dimension",
        {
            "project": store.read(tables.JOB_PROJECTS).toDF("name"),
            "queue": store.read(tables.JOB_QUEUES).toDF("name"),
            "state": store.read(tables.JOB_STATES).toDF("name"),
            "executable": store.read(tables.JOB_EXECUTABLES).toDF("name"),
            "user": store.read(tables.JOB_USERS).toDF("name", "fullname"),
        },
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine readings that reference a queue without a weight or a quarter without any user usage."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    run_concurrently(
        spark,
        partial(dimensions.register_quarters, store, inputs.dated("usage_readings")),
        partial(dimensions.register_queues, store, inputs.table("queue_readings")),
    )
    orphans_df = readings.find_unknown_queue_orphans(
        inputs.table("queue_readings"), store.versions(tables.SYSTEM_QUEUES)
    )
    for table_name in ("scheme_readings", "quota_readings"):
        orphans_df = orphans_df.unionByName(
            readings.find_unknown_quarter_orphans(
                store, table_name, inputs.table(table_name)
            )
        )
    readings.quarantine(store, orphans_df)
    return store.read(tables.ORPHANS).drop("raw")


def user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the login account of each user who submitted a job."""
    inputs = Inputs(spark, data_dir)
    return look_up_users(inputs.table("host_users"), inputs.table("job_records"))


def scheme_usage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scheme readings, keeping one remaining balance per grant and day."""
    df = Inputs(spark, data_dir).table("scheme_readings")
    stored_df = _merge_and_read(
        create_store(spark), df, readings.merge_scheme_usage, tables.SCHEME_USAGE
    )
    return stored_df.drop("usage_cpu", "usage_wall")


def project_usage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the queues, then upsert the queue readings, keeping one per project, queue and day."""
    df = Inputs(spark, data_dir).table("queue_readings")
    store = create_store(spark)
    dimensions.register_queues(store, df)
    return _merge_and_read(
        store, df, readings.merge_project_usage, tables.PROJECT_USAGE
    )


def project_storage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the quota readings, keeping one size and inode count per project, storage point and timestamp."""
    df = Inputs(spark, data_dir).table("quota_readings")
    stored_df = _merge_and_read(
        create_store(spark), df, readings.merge_project_storage, tables.PROJECT_STORAGE
    )
    return stored_df.drop("size_quota", "inodes_quota")


def user_usage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user readings, keeping one per project, user and day."""
    df = Inputs(spark, data_dir).table("usage_readings")
    return _merge_and_read(
        create_store(spark), df, readings.merge_user_usage, tables.USER_USAGE
    )


def user_storage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scan readings, keeping one per project, user, storage point, folder and scan date."""
    df = Inputs(spark, data_dir).table("storage_readings")
    return _merge_and_read(
        create_store(spark), df, readings.merge_user_storage, tables.USER_STORAGE
    )


def jobs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the job records, keeping each job's latest state with its timings and CPU utilisation."""
    df = Inputs(spark, data_dir).table("job_records")
    stored_df = _merge_and_read(
        create_store(spark), df, partial(readings.merge_jobs, as_of=AS_OF), tables.JOBS
    )
    return stored_df.drop("reading_id")


def _merge_and_read(
    store: Store,
    df: DataFrame,
    merge_fn: Callable[[Store, DataFrame], None],
    table: tables.Table,
) -> DataFrame:
    for batch_df in split_into_two_loads(df):
        merge_fn(store, batch_df)
    return (
        store.read(table)
        .withColumn("reading_id", F.col("origin.position"))
        .drop("origin")
    )
