"""Data quality checks on the feeds: malformed values, reconciliation mismatches, and missing or late data."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hpcledger.functions.measures import null_to_zero, total
from hpcledger.functions.parsing import (
    Unit,
    duration_seconds,
    is_malformed,
    parse_quantity,
    strip_markup,
)
from hpcledger.functions.periods import QUARTER_COLUMNS, with_quarter
from hpcledger.operators.identity import Directory
from hpcledger.operators.keyed import count_distinct_ids, earliest
from hpcledger.operators.ordered import Earlier, with_prefix_aggregates
from hpcledger.runtime import checkpoint
from hpcledger.sources.jobs import DURATION_ATTRIBUTES, scan_job_dumps
from hpcledger.sources.scanning import FILE_COLUMNS, is_accepted
from hpcledger.sources.scans import parse_report_entries


def parse_quantities(readings: DataFrame, units: Mapping[str, Unit]) -> DataFrame:
    """Parse raw quantities into base units, one row per reading and ``source`` column, flagged ``bad`` if malformed."""
    unpivoted_df = (
        readings.select("reading_id", *units)
        .distinct()
        .unpivot("reading_id", list(units), "source", "raw")
    )
    values = [
        F.when(F.col("source") == column, parse_quantity(F.col("raw"), unit))
        for column, unit in units.items()
    ]
    parsed_df = unpivoted_df.select(
        "source", "reading_id", "raw", F.coalesce(*values).alias("value")
    )
    return parsed_df.withColumn("bad", is_malformed(F.col("raw"), F.col("value")))


def parse_distinct_timestamps(
    df: DataFrame, raw_timestamp: Column, parse_fn: Callable[[Column], Column]
) -> DataFrame:
    """Parse each distinct timestamp string once and return it with its occurrence count."""
    counts = (
        df.select(raw_timestamp.alias("raw"))
        .dropna()
        .groupBy("raw")
        .agg(F.count("*").alias("n"))
    )
    parsed_df = counts.withColumn("ts", parse_fn(F.col("raw")))
    return parsed_df.select("raw", "ts", F.col("ts").isNull().alias("bad"), "n")


def durations(entries: DataFrame) -> DataFrame:
    """Parse each job entry's requested and used durations into seconds, flagged ``bad`` if any is malformed."""
    raw_columns = {
        name: F.col(f"attributes.{path}") for name, path in DURATION_ATTRIBUTES.items()
    }
    parsed_df = entries.withColumns(
        {name: duration_seconds(raw) for name, raw in raw_columns.items()}
    )
    any_malformed = F.greatest(
        *[is_malformed(raw, F.col(name)) for name, raw in raw_columns.items()]
    )
    return parsed_df.select(
        "file_name", "job_key", *DURATION_ATTRIBUTES, any_malformed.alias("bad")
    )


def extract_commands(entries: DataFrame) -> DataFrame:
    """Extract each job entry's executable and arguments without markup. Submit arguments are appended unchanged."""
    submit_arguments = F.coalesce("attributes.Submit_arguments", F.lit(""))
    return entries.select(
        "file_name",
        "job_key",
        strip_markup(F.col("attributes.executable")).alias("exe"),
        F.concat(
            strip_markup(F.col("attributes.argument_list")), submit_arguments
        ).alias("arguments"),
    )


def audit_identity_coverage(scan_files: DataFrame, directory: Directory) -> DataFrame:
    """Return every uid and gid in the scan reports, with its name and whether it resolves in the directory."""
    entries = scan_files.select(F.inline(parse_report_entries(F.col("content"))))
    ids = (
        entries.select("entry.uid", "entry.gid")
        .unpivot([], ["uid", "gid"], "kind", "id")
        .dropna()
    )
    counts = ids.groupBy("kind", "id").agg(F.count("*").alias("n_entries"))
    owners = directory.owner_names().unpivot("name", "uid", "kind", "id")
    groups = directory.group_names().unpivot("name", "gid", "kind", "id")
    return counts.join(owners.unionByName(groups), ["kind", "id"], "left").select(
        "kind",
        "id",
        F.coalesce("name", F.col("id").cast("string")).alias("name"),
        F.col("name").isNotNull().alias("resolved"),
        "n_entries",
    )


def find_account_mismatches(reports: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Find reports where user usage doesn't sum to ``used``, or used, reserved and balances don't sum to the grant."""

    def sum_map_field(map_column: str, field: str) -> Column:
        values = F.map_values(map_column)[field]
        return null_to_zero(
            F.aggregate(values, F.lit(0.0), lambda acc, x: acc + null_to_zero(x))
        )

    totals_df = reports.filter(is_accepted()).select(
        "file_name",
        "line_no",
        "ts",
        "project",
        *[
            null_to_zero(name).alias(name)
            for name in ("used", "reserved", "total_grant")
        ],
        sum_map_field("users", "usage").alias("users_su"),
        sum_map_field("stakeholders", "balance").alias("balance_su"),
    )
    expected_grant = F.col("used") + F.col("reserved") + F.col("balance_su")
    return (
        totals_df.withColumn(
            "users_mismatch", F.abs(F.col("users_su") - F.col("used")) > tolerance
        )
        .withColumn(
            "grant_mismatch", F.abs(expected_grant - F.col("total_grant")) > tolerance
        )
        .filter(F.col("users_mismatch") | F.col("grant_mismatch"))
    )


def gaps(readings: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between consecutive ``day`` values for each ``source`` and ``project``."""
    days = readings.select("source", "project", "day").distinct()
    previous_day = F.lag("day").over(
        Window.partitionBy("source", "project").orderBy("day")
    )
    return days.select(
        "source",
        "project",
        F.date_add(previous_day, 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", previous_day) - 1).alias("n_days"),
    ).filter(F.col("n_days") > 0)


def summarize_late_arrivals(
    readings: DataFrame, late_threshold_days: int = 1
) -> DataFrame:
    """Count readings that arrived more than ``late_threshold_days`` after their ``day``, by ``source`` and quarter.

    ``settled_on`` is the arrival date of the quarter's last reading; statements generated earlier were incomplete.
    """
    arrivals_df = with_quarter(readings, "day").withColumn(
        "arrived", F.col("received_at").cast("date")
    )
    counts = count_distinct_ids(
        arrivals_df, ["source", *QUARTER_COLUMNS, "day", "arrived"], "reading_id", "n"
    )
    delay_days = F.datediff("arrived", "day")
    return counts.groupBy("source", *QUARTER_COLUMNS).agg(
        F.sum("n").alias("n_readings"),
        total(F.when(delay_days > late_threshold_days, F.col("n"))).alias("n_late"),
        F.max(delay_days).alias("max_days_late"),
        F.max("arrived").alias("settled_on"),
    )


def audit_job_loads(job_dumps: DataFrame) -> DataFrame:
    """Compute load metrics for each scheduler dump as if the dumps were loaded one at a time in arrival order.

    No load is replayed: a job counts as new in the first dump that contains it, and the table size is a running sum.
    """
    load_key = ["received_at", "file_name"]
    job_key_columns = [F.year("ctime").alias("year"), "jobid"]
    entries = checkpoint(
        scan_job_dumps(job_dumps).select(
            *FILE_COLUMNS, *job_key_columns, is_accepted().alias("accepted")
        )
    )
    first_seen_df = earliest(entries.filter("accepted"), ["jobid", "year"], *load_key)
    # Include a row per file so that dumps with no entries are still reported.
    events = (
        job_dumps.select(*load_key)
        .unionByName(entries.select(*load_key, "accepted"), allowMissingColumns=True)
        .unionByName(
            first_seen_df.select(*load_key, F.lit(True).alias("is_new")),
            allowMissingColumns=True,
        )
    )
    load_counts = events.groupBy(*load_key).agg(
        F.count_if("accepted").alias("n_found"),
        F.count_if(~F.col("accepted")).alias("n_rejected"),
        F.count("is_new").alias("n_new"),
    )
    prefix_sums = {
        "loads_before": Earlier.sum(F.lit(1)),
        "jobs_before": Earlier.sum(F.col("n_new")),
    }
    return with_prefix_aggregates(
        checkpoint(load_counts.withColumn("feed", F.lit("jobs"))),
        ["feed"],
        load_key,
        prefix_sums,
    ).select(
        "file_name",
        (null_to_zero("loads_before") + 1).alias("load_no"),
        "n_found",
        "n_rejected",
        "n_new",
        (F.col("n_found") - F.col("n_new")).alias("n_updated"),
        (null_to_zero("jobs_before") + F.col("n_new")).alias("n_stored"),
    )
