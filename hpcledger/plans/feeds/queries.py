"""Parse the feeds without loading them, and run data quality checks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hpcledger.functions import parsing
from hpcledger.loaders.dumps import FEEDS
from hpcledger.loaders.facts import get_date_column
from hpcledger.loaders.readings import READING_TABLES
from hpcledger.plans.inputs import Inputs, union_with_label
from hpcledger.reports import quality
from hpcledger.sources.account import scan_account_logs
from hpcledger.sources.jobs import TIME_ATTRIBUTES, parse_job_entries, scan_job_dumps
from hpcledger.sources.logs import split_log_blocks, list_snapshots
from hpcledger.sources.quota import scan_quota_logs
from hpcledger.sources.scans import scan_file_reports
from hpcledger.sources.tables import read_directory
from hpcledger.store import tables


def dump_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each snapshot in the account and quota logs with its position, timestamp and length."""
    inputs = Inputs(spark, data_dir)
    return union_with_label(
        "feed",
        {feed: list_snapshots(inputs.dumps(feed)) for feed in ("account", "quota")},
    )


def account_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account log line with its validation status, measures, and scheme and user counts."""
    reports_df = scan_account_logs(Inputs(spark, data_dir).dumps("account"))
    count_sources = {"n_schemes": "stakeholders", "n_users": "users"}
    counts_df = reports_df.withColumns(
        {
            name: F.array_size(F.map_keys(map_col))
            for name, map_col in count_sources.items()
        }
    )
    return counts_df.drop(*count_sources.values(), "received_at", "raw")


def quota_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table row of the quota logs with its validation status and measures."""
    return scan_quota_logs(Inputs(spark, data_dir).dumps("quota")).drop(
        "received_at", "raw"
    )


def file_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan report entry with its validation status, plus any reports rejected at the file level."""
    return scan_file_reports(Inputs(spark, data_dir).dumps("scan")).drop(
        "received_at", "ts", "raw"
    )


def jobs_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduler dump entry with its validation status and the raw values of its main attributes."""
    attribute_names = (
        "Job_Name",
        "Job_Owner",
        "job_state",
        "queue",
        "project",
        "ctime",
        "mtime",
    )
    return scan_job_dumps(Inputs(spark, data_dir).dumps("jobs")).select(
        "file_name",
        "job_key",
        "verdict",
        *[F.col("attributes")[name].alias(name.lower()) for name in attribute_names],
        "ncpus",
        F.col("exitstatus").alias("exit_status"),
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that the four loaders would reject, and return the rejects table."""
    inputs = Inputs(spark, data_dir)
    loader = inputs.new_loader()
    rejected_dfs = [loader.rejects(feed, inputs.dumps(feed)) for feed in FEEDS]
    loader.store.register(tables.REJECTS, reduce(DataFrame.unionByName, rejected_dfs))
    return loader.store.read(tables.REJECTS).drop("digest")


def resolve_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each uid and gid in the scan reports to a name, flagging those missing from the directory."""
    return quality.audit_identity_coverage(
        Inputs(spark, data_dir).dumps("scan"), read_directory(spark, data_dir)
    )


def normalize_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the readings' reservation and hard limit strings into base units."""
    inputs = Inputs(spark, data_dir)
    reserved_df = quality.parse_quantities(
        inputs.table("scheme_readings"), {"reserved": parsing.SERVICE_UNITS}
    )
    limit_units = {"size_limit": parsing.BYTES, "inodes_limit": parsing.COUNT}
    return reserved_df.unionByName(
        quality.parse_quantities(inputs.table("quota_readings"), limit_units)
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct timestamp string in the four feeds as wall-clock time, and count its occurrences."""
    inputs = Inputs(spark, data_dir)
    blocks_df = split_log_blocks(
        inputs.dumps("account").unionByName(inputs.dumps("quota"))
    )
    job_times = F.explode(
        F.array(*[f"attributes.{path}" for path in TIME_ATTRIBUTES.values()])
    )
    scans_df = scan_file_reports(inputs.dumps("scan"))
    return union_with_label(
        "source",
        {
            "log": quality.parse_distinct_timestamps(
                blocks_df, F.col("stamp"), parsing.log_time
            ),
            "job": quality.parse_distinct_timestamps(
                parse_job_entries(inputs.dumps("jobs")), job_times, parsing.job_time
            ),
            "scan": quality.parse_distinct_timestamps(
                scans_df, F.col("scan_time"), parsing.scan_time
            ),
        },
    )


def normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the requested and used durations of each job in the scheduler dumps to seconds."""
    return quality.durations(parse_job_entries(Inputs(spark, data_dir).dumps("jobs")))


def clean_job_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the executable and arguments of each job in the scheduler dumps, stripping scheduler markup."""
    return quality.extract_commands(
        parse_job_entries(Inputs(spark, data_dir).dumps("jobs"))
    )


def account_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account reports whose totals do not reconcile to within half a service unit."""
    return quality.find_account_mismatches(
        scan_account_logs(Inputs(spark, data_dir).dumps("account"))
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and rejected entries, and new and stored jobs, for each scheduler dump in arrival order."""
    return quality.audit_job_loads(Inputs(spark, data_dir).dumps("jobs"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a daily collector has no readings for a project."""
    daily_tables = [name for name in READING_TABLES if name != "storage_readings"]
    return quality.gaps(_union_deliveries(Inputs(spark, data_dir), daily_tables))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving readings by collector and quarter, showing when each quarter could be closed."""
    return quality.summarize_late_arrivals(
        _union_deliveries(Inputs(spark, data_dir), READING_TABLES)
    )


def _union_deliveries(inputs: Inputs, table_names: Sequence[str]) -> DataFrame:
    def select_delivery_columns(readings_df: DataFrame) -> DataFrame:
        day = F.col(get_date_column(readings_df)).cast("date").alias("day")
        return readings_df.select("reading_id", "project", day, "received_at")

    return union_with_label(
        "source",
        {name: select_delivery_columns(inputs.table(name)) for name in table_names},
    )
