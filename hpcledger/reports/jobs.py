"""Filters and statistics for the jobs table."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hpcledger.errors import require_choice
from hpcledger.functions.measures import (
    STANDARD_BINS,
    SizeBins,
    core_seconds,
    total,
    total_core_hours,
)
from hpcledger.functions.periods import (
    QUARTER_COLUMNS,
    timestamp_ntz_literal,
    with_quarter,
)
from hpcledger.operators.identity import expand_projects, with_fullname
from hpcledger.operators.keyed import join_lookup
from hpcledger.operators.scope import Scope

FINISHED = "F"

REPORT_COLUMNS = (
    "year",
    "jobid",
    "username",
    "fullname",
    "project",
    "queue",
    "status",
    "ctime",
    "jobname",
    "waittime",
    "maxwalltime",
    "maxmem",
    "ncpus",
    "mem",
    "cputime",
    "cpuutil",
    "exitstatus",
)


def filter_by_state(jobs: DataFrame, status: str | None = FINISHED) -> DataFrame:
    """Return the jobs with the given status, or all jobs if ``status`` is None."""
    return jobs if status is None else jobs.filter(F.col("status") == status)


def filter_by_creation_time(
    jobs: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the jobs created between ``start`` and ``end`` inclusive, or all jobs if either bound is None."""
    if start is None or end is None:
        return jobs
    # The year is part of the key, so this predicate is pushed down ahead of any shuffle.
    in_year_range = F.col("year").between(start.year, end.year)
    return jobs.filter(
        in_year_range
        & F.col("ctime").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )


def build_job_filter(
    groups: DataFrame,
    projects: Sequence[str] | None = None,
    usernames: Sequence[str] | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Build a job filter on project codes or group aliases, and on exact usernames. None matches all values."""
    project_scope = (
        None
        if projects is None
        else Scope(expand_projects(groups, projects), ["project"])
    )

    def filter_jobs(jobs: DataFrame) -> DataFrame:
        user_jobs = (
            jobs
            if usernames is None
            else jobs.filter(F.col("username").isin(list(usernames)))
        )
        return (
            user_jobs if project_scope is None else project_scope.select_from(user_jobs)
        )

    return filter_jobs


def with_size_bin(jobs: DataFrame, bins: SizeBins | None = STANDARD_BINS) -> DataFrame:
    """Add each job's size bin as ``ncpusbin``, unless ``bins`` is None."""
    return (
        jobs
        if bins is None
        else jobs.withColumn("ncpusbin", bins.label(bins.number(F.col("ncpus"))))
    )


def report(
    jobs: DataFrame,
    users: DataFrame,
    status: str | None = FINISHED,
    bins: SizeBins | None = STANDARD_BINS,
) -> DataFrame:
    """Build the base table for job statistics: jobs with the given status, plus owner's full name and size bin."""
    return with_size_bin(
        with_fullname(filter_by_state(jobs, status), users).select(*REPORT_COLUMNS),
        bins,
    )


def count_by_state(jobs: DataFrame) -> DataFrame:
    """Count the jobs in each state and add a grand total row, even for empty input."""
    state_counts = jobs.groupBy("status").agg(F.count("*").alias("n_jobs"))
    grand_total = state_counts.select(
        F.lit(True).alias("is_total"),
        F.lit("").alias("status"),
        total("n_jobs").alias("n_jobs"),
    )
    return grand_total.unionByName(state_counts.withColumn("is_total", F.lit(False)))


def compute_size_distribution(
    jobs: DataFrame, bins: SizeBins | None = STANDARD_BINS
) -> DataFrame:
    """Aggregate job counts and core hours by queue and size bin. Jobs without a size bin go in bin 0."""
    bin_no = bins.number(F.col("ncpus")) if bins else F.lit(0)
    label = bins.label(F.col("bin_no")) if bins else F.lit(None).cast("string")
    grouped = jobs.withColumn("bin_no", bin_no).groupBy("queue", "bin_no")
    return grouped.agg(
        label.alias("ncpusbin"),
        F.count("*").alias("n_jobs"),
        total_core_hours().alias("core_hours"),
    )


def mean_by(jobs: DataFrame, measure: str, group_by: str, split_by: str) -> DataFrame:
    """Compute the unweighted mean of a numeric column by two others, dropping jobs with a null in any of the three."""
    numeric_columns = [
        field.name for field in jobs.schema if isinstance(field.dataType, NumericType)
    ]
    require_choice("measure", measure, numeric_columns)
    require_choice("attribute", group_by, jobs.columns)
    require_choice(
        "second attribute",
        split_by,
        [name for name in jobs.columns if name != group_by],
    )
    grouped = jobs.dropna(subset=[measure, group_by, split_by]).groupBy(
        group_by, split_by
    )
    return grouped.agg(
        F.count("*").alias("n_jobs"), F.avg(measure).alias(f"mean_{measure}")
    )


def pivot_job_statistics(
    jobs: DataFrame,
    measure: str = "waittime",
    group_by: str = "queue",
    split_by: str = "ncpusbin",
    bins: SizeBins = STANDARD_BINS,
) -> DataFrame:
    """Pivot the means of finished jobs for a bar chart: a row per ``group_by`` and a column per ``split_by`` value."""
    means = mean_by(
        with_size_bin(filter_by_state(jobs), bins), measure, group_by, split_by
    )
    pivot_values = list(bins.labels) if split_by == "ncpusbin" else None
    return (
        means.groupBy(group_by)
        .pivot(split_by, pivot_values)
        .agg(F.first(f"mean_{measure}"))
    )


def efficiency(jobs: DataFrame) -> DataFrame:
    """Compute the ratio of used to requested CPU, walltime and memory for finished jobs, by project and user."""
    has_run = (
        (F.col("walltime") > 0) & (F.col("ncpus") > 0) & F.col("cputime").isNotNull()
    )
    has_memory_metrics = F.col("mem").isNotNull() & F.col("maxmem").isNotNull()

    def utilization(used: Column, requested: Column) -> Column:
        return F.try_divide(F.sum(used.cast("double")), F.sum(requested.cast("double")))

    return (
        filter_by_state(jobs)
        .filter(has_run)
        .groupBy("project", "username")
        .agg(
            F.count("*").alias("n_jobs"),
            F.count_if(F.col("exitstatus") != 0).alias("n_failed"),
            total_core_hours().alias("core_hours"),
            utilization(F.col("cputime"), core_seconds()).alias("cpu_efficiency"),
            utilization(F.col("walltime"), F.col("maxwalltime")).alias(
                "time_efficiency"
            ),
            utilization(
                *[F.when(has_memory_metrics, F.col(name)) for name in ("mem", "maxmem")]
            ).alias("mem_efficiency"),
        )
    )


def compute_charges(
    jobs: DataFrame, system_queues: DataFrame, system: str
) -> DataFrame:
    """Compute charges for finished jobs by project, queue and quarter. Queues without a weight get a null charge."""
    grouped = with_quarter(filter_by_state(jobs), "ctime").groupBy(
        "project", "queue", *QUARTER_COLUMNS
    )
    usage_df = grouped.agg(
        F.count("*").alias("n_jobs"), total_core_hours().alias("core_hours")
    )
    weights_df = system_queues.filter(F.col("system") == system).select(
        "queue", "chargeweight"
    )
    joined_df = join_lookup(usage_df, weights_df, ["queue"], "left")
    return joined_df.withColumn(
        "charge_su", F.col("core_hours") * F.col("chargeweight")
    )


def frequent_executables(jobs: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the executables run by at least ``min_percent`` of a quarter's jobs that specify one.

    Once the jobs have been merged, an exact count is as cheap as an approximate sketch, so ``est_jobs`` is exact.
    """
    jobs_with_exe = with_quarter(jobs.filter(F.col("exe") != ""), "ctime")
    counts = jobs_with_exe.groupBy(*QUARTER_COLUMNS, "exe").agg(
        F.count("*").alias("est_jobs")
    )
    totals = counts.groupBy(*QUARTER_COLUMNS).agg(F.sum("est_jobs").alias("n_jobs"))
    # The totals have only one row per quarter, so they are safe to broadcast.
    joined_df = counts.join(F.broadcast(totals), list(QUARTER_COLUMNS))
    return joined_df.filter(F.col("est_jobs") * 100 >= F.col("n_jobs") * min_percent)
