"""Rebuild a store from tables of dump files, and export stored tables.

Each ingest job extracts its dumps to an inbox directory under their original file names, loads that directory
the same way as a scheduled load, and returns the resulting store contents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hpcledger.functions.measures import total
from hpcledger.functions.periods import QUARTER_COLUMNS
from hpcledger.loaders import readings
from hpcledger.loaders.dimensions import extract_users
from hpcledger.loaders.dumps import FEEDS
from hpcledger.operators.keyed import join_lookup
from hpcledger.plans.inputs import (
    AS_OF,
    DUMP_TABLES,
    Inputs,
    create_store,
    union_with_label,
    unpacked,
)
from hpcledger.runtime import run_concurrently
from hpcledger.settings import DEFAULT_SITE
from hpcledger.store import tables
from hpcledger.store.dashboard import get_configured_database
from hpcledger.store.parquet import Store


def account_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the account logs and return the stored project, scheme and user usage and the grant history."""
    return read_account_facts(_ingest(Inputs(spark, data_dir), "account"))


def quota_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the quota logs and return the stored project storage and the storage grant history."""
    return read_quota_facts(_ingest(Inputs(spark, data_dir), "quota"))


def file_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the scan reports and return the user storage table."""
    return read_user_storage(_ingest(Inputs(spark, data_dir), "scan"))


def jobs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the scheduler dumps and return the jobs table."""
    return read_stored_jobs(_ingest(Inputs(spark, data_dir), "jobs"))


def table_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user usage, user storage and jobs partitioned by period, then read back and summarize each period."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    run_concurrently(
        spark,
        lambda: readings.merge_user_usage(store, inputs.table("usage_readings")),
        lambda: readings.merge_user_storage(store, inputs.table("storage_readings")),
        lambda: readings.merge_jobs(store, inputs.table("job_records"), AS_OF),
    )

    def summarize_by_period(
        df: DataFrame, date_col: str, measure_col: str
    ) -> DataFrame:
        return df.groupBy(*QUARTER_COLUMNS).agg(
            F.count("*").alias("n_rows"),
            F.min(date_col).cast("date").alias("first_date"),
            F.max(date_col).cast("date").alias("last_date"),
            total(F.col(measure_col).cast("double")).alias("total"),
        )

    return union_with_label(
        "table_name",
        {
            "user_usage": summarize_by_period(
                store.read(tables.USER_USAGE), "usage_date", "usage_su"
            ),
            "user_storage": summarize_by_period(
                store.read(tables.USER_STORAGE), "scandate", "inodes"
            ),
            "jobs": summarize_by_period(
                store.read(tables.JOBS).withColumn("quarter", F.lit("all")),
                "ctime",
                "ncpus",
            ),
        },
    )


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish users and user usage to the dashboard database, then read back and join the two tables."""
    inputs = Inputs(spark, data_dir)
    database = get_configured_database(spark, trial=data_dir)
    usernames_df = inputs.table("usage_readings").select("username")
    database.publish(
        tables.USERS, extract_users(usernames_df, inputs.table("host_users"))
    )
    database.publish(tables.USER_USAGE, inputs.user_usage())
    published_df = join_lookup(
        database.read(spark, tables.USER_USAGE),
        database.read(spark, tables.USERS),
        ["username"],
    )
    return published_df.select(
        "project",
        "username",
        "usage_date",
        *tables.USERS.values,
        *tables.USER_USAGE.values
    )


def read_account_facts(store: Store) -> DataFrame:
    """Read all facts loaded from account logs, with one ``value`` per fact, project, ``member`` and day."""

    def read_fact(
        table: tables.Table,
        member_col: str,
        date_col: str = "usage_date",
        value_col: str = "usage_su",
    ) -> DataFrame:
        system = (
            F.col("system") if "system" in table.key else F.lit(DEFAULT_SITE.system)
        )
        df = store.read(table).select(
            "project", system, member_col, date_col, value_col
        )
        return df.toDF("project", "system", "member", "usage_date", "value")

    return union_with_label(
        "fact",
        {
            "project_usage": read_fact(tables.PROJECT_USAGE, "queue"),
            "scheme_usage": read_fact(tables.SCHEME_USAGE, "scheme"),
            "user_usage": read_fact(tables.USER_USAGE, "username"),
            "usage_grant": read_fact(
                tables.USAGE_GRANTS, "scheme", "grant_date", "allocation"
            ),
        },
    )


def read_quota_facts(store: Store) -> DataFrame:
    """Read all facts loaded from quota logs. Grants are timestamped at the start of their grant date."""
    grants_df = store.read(tables.STORAGE_GRANTS).withColumns(
        {"ts": F.col("grant_date").cast("timestamp_ntz"), "size": F.col("capacity")}
    )
    facts_df = union_with_label(
        "fact",
        {
            "project_storage": store.read(tables.PROJECT_STORAGE),
            "storage_grant": grants_df,
        },
    )
    return facts_df.select(
        "fact", "project", "system", "storagepoint", "scheme", "ts", "size", "inodes"
    )


def read_user_storage(store: Store) -> DataFrame:
    """Read the user storage table without its partition and lineage columns."""
    return store.read(tables.USER_STORAGE).drop(*QUARTER_COLUMNS, "origin")


def read_stored_jobs(store: Store) -> DataFrame:
    """Read the jobs table without its lineage column."""
    return store.read(tables.JOBS).drop("origin")


def _ingest(inputs: Inputs, *feeds: str) -> Store:
    loader = inputs.new_loader()
    with unpacked(
        inputs.spark, [inputs.table(DUMP_TABLES[feed]) for feed in feeds]
    ) as inboxes:
        loader.load_all(
            {feed: [inbox] for feed, inbox in zip(feeds, inboxes, strict=True)}
        )
    return loader.store
