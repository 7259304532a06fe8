"""Schemas and readers for the input tables in a data directory, each stored as Parquet under NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

from hpcledger.operators.identity import Directory

DUMP_FILE_SCHEMA = "file_name string, received_at timestamp_ntz, content string"

SCHEMAS = {
    "account_logs": DUMP_FILE_SCHEMA,
    "quota_logs": DUMP_FILE_SCHEMA,
    "scan_files": DUMP_FILE_SCHEMA,
    "job_dumps": DUMP_FILE_SCHEMA,
    "job_records": """
        record_id bigint, jobid string, project string, queue string, username string, status string,
        jobname string, jobprio int, exe string, arguments string,
        ctime timestamp_ntz, qtime timestamp_ntz, mtime timestamp_ntz, stime timestamp_ntz,
        maxwalltime bigint, maxmem bigint, ncpus int, walltime bigint, mem bigint, cputime bigint,
        exitstatus int, received_at timestamp_ntz""",
    "usage_readings": """
        reading_id bigint, project string, username string, fullname string, usage_date date,
        usage_cpu double, usage_wall double, usage_su double, efficiency double, received_at timestamp_ntz""",
    "scheme_readings": """
        reading_id bigint, project string, system string, scheme string, usage_date date,
        allocation double, balance double, reserved string, received_at timestamp_ntz""",
    "queue_readings": """
        reading_id bigint, project string, system string, queue string, weight double, usage_date date,
        usage_cpu double, usage_wall double, usage_su double, received_at timestamp_ntz""",
    "quota_readings": """
        reading_id bigint, project string, system string, storagepoint string, ts timestamp_ntz,
        size bigint, size_quota bigint, size_limit string,
        inodes bigint, inodes_quota bigint, inodes_limit string, received_at timestamp_ntz""",
    "storage_readings": """
        reading_id bigint, project string, username string, system string, storagepoint string,
        folder string, scandate date, size bigint, inodes bigint, received_at timestamp_ntz""",
    "host_users": "username string, uid bigint, gid bigint, fullname string",
    "host_groups": "group_name string, gid bigint, aliases array<string>",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_dump_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of dump files, repartitioning it if it has too few Parquet files to decode on all cores."""
    files_df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        files_df.repartition(parallelism, "file_name")
        if len(files_df.inputFiles()) < parallelism
        else files_df
    )


def read_directory(spark: SparkSession, data_dir: str) -> Directory:
    """Read the login accounts and groups."""
    return Directory(
        read_table(spark, data_dir, "host_users"),
        read_table(spark, data_dir, "host_groups"),
    )


def empty_directory(spark: SparkSession) -> Directory:
    """Return a directory with no users or groups, so IDs stay numeric and full names fall back to usernames."""
    return Directory(
        empty_table(spark, SCHEMAS["host_users"]),
        empty_table(spark, SCHEMAS["host_groups"]),
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame known to be empty at planning time, so Spark can optimize away joins with it."""
    return spark.sql(
        f"SELECT fields.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS fields) LIMIT 0"
    )
