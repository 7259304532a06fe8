"""Convert typed readings and job observations to fact rows, and deduplicate them by key without a store."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hpcledger.functions.measures import cpu_utilisation
from hpcledger.functions.periods import (
    QUARTER_COLUMNS,
    quarter_end,
    seconds_between,
    timestamp_ntz_literal,
    with_quarter,
)
from hpcledger.operators.keyed import latest
from hpcledger.operators.scope import filter_latest_records
from hpcledger.settings import DEFAULT_SITE, Site
from hpcledger.store.tables import JOBS, Table, origin

# Candidate date columns. Each reading type has exactly one of them.
READING_DATE_COLUMNS = ("usage_date", "scandate", "ts")


def get_date_column(readings: DataFrame) -> str:
    """Return the name of the date column for readings of any type."""
    (name,) = set(READING_DATE_COLUMNS) & set(readings.columns)
    return name


def with_reading_quarter(readings: DataFrame) -> DataFrame:
    """Add ``year`` and ``quarter`` columns to typed readings."""
    return with_quarter(readings, get_date_column(readings))


def to_fact_rows(readings: DataFrame) -> DataFrame:
    """Add the quarter columns and an ``origin`` that gives precedence to the highest ``reading_id``."""
    return with_reading_quarter(readings).withColumn(
        "origin", origin(position=F.col("reading_id"))
    )


def merge_readings(readings: DataFrame, table: Table) -> DataFrame:
    """Return the rows that ``table`` would hold after loading the readings, without using a store."""
    key = [name for name in table.key if name not in QUARTER_COLUMNS]
    return with_reading_quarter(
        latest(
            readings.selectExpr(*key, *table.values, "reading_id"), key, "reading_id"
        )
    )


def with_service_units_only(df: DataFrame, usage_column: str) -> DataFrame:
    """Copy ``usage_column`` to ``usage_su``, with nulls for the times and efficiency that the feed doesn't report."""
    null_measures = dict.fromkeys(
        ("usage_cpu", "usage_wall", "efficiency"), F.lit(None).cast("double")
    )
    return df.withColumns({"usage_su": F.col(usage_column), **null_measures})


def scheme_usage(df: DataFrame) -> DataFrame:
    """Record a scheme's remaining ``balance`` as its usage, since that is what the dashboards plot."""
    return with_service_units_only(df, "balance")


def usage_grant_observations(df: DataFrame) -> DataFrame:
    """Convert scheme rows with a non-null ``allocation`` to compute grant observations."""
    return df.filter(F.col("allocation").isNotNull()).withColumnRenamed(
        "usage_date", "grant_date"
    )


def storage_grant_observations(df: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Convert quota rows to storage grant observations."""
    return df.withColumns(
        {
            "scheme": F.lit(site.storage_scheme),
            "capacity": F.col("size_quota"),
            "inodes": F.col("inodes_quota"),
        }
    )


def to_job_observations(records: DataFrame) -> DataFrame:
    """Add ``year`` and an ``origin`` that gives precedence to the latest ``mtime``, then the highest ``record_id``."""
    return records.withColumns(
        {
            "year": F.year("ctime"),
            "origin": origin(ts=F.col("mtime"), position=F.col("record_id")),
        }
    )


def latest_sightings(
    records: DataFrame, row_filter: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return each job's latest record, provided it passes ``row_filter``, with the ``year`` key column added."""
    keyed_df = records.withColumn("year", F.year("ctime"))
    key = list(JOBS.key)
    order_by = ("mtime", "record_id")
    return (
        latest(keyed_df, key, *order_by)
        if row_filter is None
        else filter_latest_records(keyed_df, key, order_by, row_filter)
    )


def filter_received_by_close(readings: DataFrame) -> DataFrame:
    """Keep the readings that were received by the end of their own quarter."""
    return (
        with_reading_quarter(readings)
        .filter(F.col("received_at").cast("date") <= quarter_end())
        .drop(*QUARTER_COLUMNS)
    )


def get_jobs_at_quarter_close(records: DataFrame) -> DataFrame:
    """Return each quarter's jobs in their latest known state as of the end of that quarter.

    Records of the same job may disagree on its creation quarter, so all four quarter ends of its year are evaluated
    in a single pass.
    """
    state = F.struct("mtime", "record_id", *records.drop("mtime", "record_id").columns)
    quarter_received = (F.year("received_at") - F.year("ctime")) * 4 + F.quarter(
        "received_at"
    )
    state_by_quarter = F.array(
        *[F.max(F.when(quarter_received <= quarter, state)) for quarter in (1, 2, 3, 4)]
    )
    snapshots_df = records.groupBy(F.year("ctime"), "jobid").agg(
        state_by_quarter.alias("known")
    )
    return snapshots_df.select(
        F.inline(
            F.filter("known", lambda job, index: F.quarter(job["ctime"]) == index + 1)
        )
    )


def to_job_rows(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Convert observations to jobs table rows, with times as seconds after ``ctime``, wait time and CPU utilisation.

    For jobs that haven't started, wait time is measured up to ``as_of``. Null memory values default to 0.
    """
    created_at = F.col("ctime")
    offsets = {
        name: seconds_between(created_at, F.col(name))
        for name in ("mtime", "qtime", "stime")
    }
    waittime = seconds_between(
        created_at, F.coalesce("stime", timestamp_ntz_literal(as_of))
    )
    jobs_df = observations.withColumns(
        {**offsets, "waittime": waittime, "cpuutil": cpu_utilisation()}
    )
    return jobs_df.fillna({"maxmem": 0, "mem": 0, "exe": ""})
