"""Map the accepted rows of each dump feed to fact rows, and attribute them to systems, projects and users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.functions.periods import with_quarter
from hpcledger.loaders.facts import with_service_units_only
from hpcledger.operators.identity import Directory, resolve_ids
from hpcledger.settings import Site
from hpcledger.store.tables import origin

# Bytes per block in file scan reports.
BLOCK_SIZE = 512


def to_account_reports(accepted_df: DataFrame, site: Site) -> DataFrame:
    """Attribute account reports to the site's system, using the snapshot date as ``usage_date``."""
    return to_snapshot_rows(accepted_df, site).withColumn(
        "usage_date", F.col("ts").cast("date")
    )


def to_project_usage_rows(reports: DataFrame, site: Site) -> DataFrame:
    """Return one row per report, with the project's usage attributed to the combined queue."""
    reports_with_queue = reports.withColumns(
        {"queue": F.lit(site.combined_queue), "weight": F.lit(site.combined_weight)}
    )
    return with_service_units_only(reports_with_queue, "used")


def to_scheme_rows(reports: DataFrame) -> DataFrame:
    """Return one row per report and funding ``scheme``, with its ``allocation`` and ``balance``."""
    shares = reports.select("*", F.explode("stakeholders").alias("scheme", "share"))
    return shares.withColumns(
        {"allocation": F.col("share.grant"), "balance": F.col("share.balance")}
    )


def to_user_usage_rows(reports: DataFrame) -> DataFrame:
    """Return one row per report and user."""
    return with_service_units_only(
        reports.select("*", F.explode("users").alias("username", "share")),
        "share.usage",
    )


def to_snapshot_rows(accepted_df: DataFrame, site: Site) -> DataFrame:
    """Attribute log lines to the site's system. Precedence goes to the latest snapshot, then file, then line."""
    line_origin = _file_origin(ts=F.col("ts"), position=F.col("line_no"))
    return with_quarter(accepted_df, "ts").withColumns(
        {"system": F.lit(site.system), "origin": line_origin}
    )


def to_user_storage_rows(
    accepted_df: DataFrame, directory: Directory, site: Site
) -> DataFrame:
    """Resolve owner names and charge each scan entry to a project. Precedence is by file name, then position.

    Scratch storage is charged by file location, so the entry's project is charged and the group identifies the
    folder. Long-term storage is charged by file group, so there the two are swapped.
    """
    resolved_df = resolve_ids(accepted_df, directory.owner_names(), "uid", "username")
    resolved_df = resolve_ids(resolved_df, directory.group_names(), "gid", "group_name")
    on_scratch = F.col("storagepoint") == site.scratch_point
    location = F.col("project")
    group = F.col("group_name")
    return with_quarter(resolved_df, "ts").withColumns(
        {
            "system": F.when(on_scratch, site.system).otherwise(site.global_system),
            "project": F.when(on_scratch, location).otherwise(group),
            "folder": F.when(on_scratch, group).otherwise(location),
            "scandate": F.col("ts").cast("date"),
            "size": F.try_multiply(_sum_own_and_shared("blocks"), F.lit(BLOCK_SIZE)),
            "inodes": _sum_own_and_shared("count"),
            "origin": _file_origin(position=F.col("position")),
        }
    )


def dumps_to_job_observations(accepted_df: DataFrame) -> DataFrame:
    """Add ``year`` and ``origin`` to dumped jobs. Precedence is by ``mtime``, then file name, then job key."""
    return accepted_df.withColumns(
        {
            "year": F.year("ctime"),
            "origin": _file_origin(ts=F.col("mtime"), entry=F.col("job_key")),
        }
    )


def _sum_own_and_shared(measure: str) -> Column:
    """Sum single-link and hard-linked usage. Hard-link shares are fractional, so truncate only after adding."""
    return (F.col(f"{measure}_single") + F.col(f"{measure}_multiple")).try_cast(
        "bigint"
    )


def _file_origin(**fields: Column) -> Column:
    """Build an ``origin`` with the arrival time, so a corrected file supersedes an earlier one of the same name."""
    return origin(
        file_name=F.col("file_name"), received_at=F.col("received_at"), **fields
    )
