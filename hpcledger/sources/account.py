"""Parse compute account logs, in which each snapshot has one JSON line per project."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hpcledger.functions.parsing import parse_strict_json
from hpcledger.sources.logs import split_log_blocks
from hpcledger.sources.scanning import (
    any_null,
    with_pushdown_barrier,
    get_provenance_columns,
    with_verdict,
)

REPORT = """struct<
    status: int, project: string, message: string,
    usage: struct<
        total_grant: double, running_job_reserved: double, used: double,
        stakeholders: map<string, struct<balance: double, `grant`: double>>,
        users: map<string, struct<usage: double>>>>"""

STATUS_SUCCESS = 200


def scan_account_logs(files: DataFrame) -> DataFrame:
    """Parse each report and attach its snapshot timestamp ``ts``. Rejected rows keep any fields that parsed.

    A line is rejected if its snapshot has no valid timestamp ('no_time'), it isn't a complete JSON object
    ('bad_json'), the accounting service reported a failure ('bad_status'), or the project or usage is
    missing ('incomplete').
    """
    lines = split_log_blocks(files).select(
        "*", F.posexplode("lines").alias("index", "line")
    )
    is_timestamp_line = (F.col("block_no") > 0) & (F.col("index") == 0)
    line, report = F.col("line"), F.col("report")
    parsed = with_pushdown_barrier(
        lines.filter(~is_timestamp_line & line.rlike("[^ \t]")),
        report=parse_strict_json(line, REPORT),
    )
    validated = with_verdict(
        parsed,
        raw=line,
        no_time=F.col("ts").isNull(),
        bad_json=report.isNull(),
        bad_status=~report["status"].eqNullSafe(STATUS_SUCCESS),
        incomplete=any_null(report["project"], report["usage"]),
    )
    return validated.select(
        *get_provenance_columns(files),
        (F.col("banner_no") + F.col("index") + 1).alias("line_no"),
        "ts",
        "verdict",
        "report.status",
        "report.project",
        "report.message",
        "report.usage.total_grant",
        F.col("report.usage.running_job_reserved").alias("reserved"),
        "report.usage.used",
        "report.usage.stakeholders",
        "report.usage.users",
        "raw",
    )
