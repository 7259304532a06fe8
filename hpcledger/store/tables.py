"""Table definitions: schema, natural key, partitioning, and the merge rule for duplicate keys."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F

from hpcledger.functions.periods import QUARTER_COLUMNS

# The provenance of a fact row. Origins are compared field by field, and the greatest takes precedence.
ORIGIN_FIELDS = {
    "ts": "timestamp_ntz",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "entry": "string",
    "position": "bigint",
}
ORIGIN_TYPE = (
    "struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in ORIGIN_FIELDS.items())
    + ">"
)


def origin(**fields: Column) -> Column:
    """Build the ``origin`` struct from the ``ORIGIN_FIELDS`` that a feed provides. Missing fields are null."""
    # Cast each field separately so that Spark can tell at planning time which ones a feed lacks.
    typed_fields = [
        fields.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in ORIGIN_FIELDS.items()
    ]
    return F.struct(*typed_fields).cast(ORIGIN_TYPE)


class Rule(Enum):
    """Which rows a table keeps per key: the first, the one with the greatest origin, all, or the latest revision."""

    FIRST_WINS = auto()
    LATEST_WINS = auto()
    ALL_COUNT = auto()
    RECOMPUTED = auto()


# The metadata columns that each merge rule adds to a table.
METADATA_COLUMNS = {
    Rule.FIRST_WINS: {},
    Rule.LATEST_WINS: {"origin": ORIGIN_TYPE},
    Rule.ALL_COUNT: {"origin": ORIGIN_TYPE},
    Rule.RECOMPUTED: {"revision": "bigint", "withdrawn": "boolean"},
}


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``partitions`` are key columns, so all versions of a row are in the same partition. ``lookup`` lists the key
    columns that a load uses to find existing rows when filtering by origin or partition isn't selective enough. A
    write fails if any ``required`` column contains a null. ``write_options`` are passed to the Parquet writer.
    """

    name: str
    rule: Rule
    key: Mapping[str, str]
    values: Mapping[str, str] = field(default_factory=dict)
    partitions: tuple[str, ...] = ()
    lookup: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """The data type of each stored column, by name."""
        return {**self.key, **self.values, **METADATA_COLUMNS[self.rule]}

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


def _columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, dtype)


def _define_quarterly_table(
    name: str, rule: Rule, key: Mapping[str, str], values: Mapping[str, str]
) -> Table:
    return Table(
        name, rule, {**key, **_QUARTER_COLUMNS}, values, partitions=QUARTER_COLUMNS
    )


_QUARTER_COLUMNS = {"year": "int", "quarter": "string"}
_DATE_RANGE_COLUMNS = _columns_of_type("date", "start_date", "end_date")
_COMPUTE_USAGE_COLUMNS = _columns_of_type(
    "double", "usage_cpu", "usage_wall", "usage_su"
)
_GRANT_KEY = _columns_of_type("string", "project", "system", "scheme")
_STORAGE_KEY = _columns_of_type("string", "project", "system", "storagepoint")
_JOB_STATE_KEY = _columns_of_type("string", "project", "queue", "status")
_JOB_COUNT_COLUMNS = {
    "n_jobs": "bigint",
    "ncpus": "bigint",
    "oldest_ctime": "timestamp_ntz",
}
_ALERT_COLUMNS = _columns_of_type("timestamp_ntz", "ts", "since_ts") | _columns_of_type(
    "boolean", "over_size", "over_inodes"
)
_PART_KEY = _columns_of_type("string", "feed", "file_name", "digest") | {
    "received_at": "timestamp_ntz"
}
_RECORD_COUNT_COLUMNS = _columns_of_type("bigint", "n_accepted", "n_refused")

# Dimensions shared by the usage and storage facts.
USERS = Table(
    "users",
    Rule.FIRST_WINS,
    {"username": "string"},
    {"uid": "bigint", "gid": "bigint", "fullname": "string"},
)
PROJECTS = Table(
    "projects", Rule.FIRST_WINS, {"project": "string"}, {"description": "string"}
)
QUARTERS = Table(
    "quarters",
    Rule.FIRST_WINS,
    _QUARTER_COLUMNS,
    _DATE_RANGE_COLUMNS,
    required=tuple(_DATE_RANGE_COLUMNS),
)
SYSTEMS = Table("systems", Rule.FIRST_WINS, {"system": "string"})
STORAGE_POINTS = Table(
    "storage_points",
    Rule.FIRST_WINS,
    _columns_of_type("string", "system", "storagepoint"),
)
SCHEMES = Table("schemes", Rule.FIRST_WINS, {"scheme": "string"})
SYSTEM_QUEUES = Table(
    "system_queues",
    Rule.FIRST_WINS,
    _columns_of_type("string", "system", "queue"),
    {"chargeweight": "double", "reading_id": "bigint"},
)

# Usage and storage facts. All values are point-in-time snapshots, never deltas.
USER_USAGE = _define_quarterly_table(
    "user_usage",
    Rule.LATEST_WINS,
    _columns_of_type("string", "project", "username") | {"usage_date": "date"},
    _COMPUTE_USAGE_COLUMNS | {"efficiency": "double"},
)
PROJECT_USAGE = _define_quarterly_table(
    "project_usage",
    Rule.LATEST_WINS,
    _columns_of_type("string", "project", "system", "queue") | {"usage_date": "date"},
    _COMPUTE_USAGE_COLUMNS,
)
# In this table ``usage_su`` is the remaining grant balance, not the amount spent.
SCHEME_USAGE = _define_quarterly_table(
    "scheme_usage",
    Rule.LATEST_WINS,
    _GRANT_KEY | {"usage_date": "date"},
    _COMPUTE_USAGE_COLUMNS,
)
PROJECT_STORAGE = _define_quarterly_table(
    "project_storage",
    Rule.LATEST_WINS,
    _STORAGE_KEY | {"ts": "timestamp_ntz"},
    _columns_of_type("bigint", "size", "inodes", "size_quota", "inodes_quota"),
)
USER_STORAGE = _define_quarterly_table(
    "user_storage",
    Rule.LATEST_WINS,
    _columns_of_type(
        "string", "project", "username", "system", "storagepoint", "folder"
    )
    | {"scandate": "date"},
    _columns_of_type("bigint", "size", "inodes"),
)

# Grants. Every observation is kept, because a late-arriving one can affect which of the others count as changes.
USAGE_GRANT_OBSERVATIONS = _define_quarterly_table(
    "usage_grant_observations",
    Rule.ALL_COUNT,
    _GRANT_KEY | {"grant_date": "date"},
    {"allocation": "double"},
)
STORAGE_GRANT_OBSERVATIONS = _define_quarterly_table(
    "storage_grant_observations",
    Rule.ALL_COUNT,
    _STORAGE_KEY | {"scheme": "string", "ts": "timestamp_ntz"},
    _columns_of_type("bigint", "capacity", "inodes"),
)
# High-water mark of each grant's observations, so that its history can be extended without rereading earlier ones.
USAGE_GRANT_PROGRESS = _define_quarterly_table(
    "usage_grant_progress", Rule.LATEST_WINS, _GRANT_KEY, {}
)
STORAGE_GRANT_PROGRESS = _define_quarterly_table(
    "storage_grant_progress", Rule.LATEST_WINS, _STORAGE_KEY | {"scheme": "string"}, {}
)
USAGE_GRANTS = _define_quarterly_table(
    "usage_grants",
    Rule.RECOMPUTED,
    _GRANT_KEY | {"grant_date": "date"},
    {"allocation": "double"},
)
STORAGE_GRANTS = _define_quarterly_table(
    "storage_grants",
    Rule.RECOMPUTED,
    _STORAGE_KEY | {"scheme": "string", "grant_date": "date"},
    _columns_of_type("bigint", "capacity", "inodes"),
)

# Jobs and their dimensions. Job IDs are reused each year; mtime, qtime and stime are offsets in seconds from ctime.
JOBS = Table(
    "jobs",
    Rule.LATEST_WINS,
    {"year": "int", "jobid": "string"},
    _columns_of_type(
        "string", "project", "queue", "username", "status", "jobname", "exe"
    )
    | {"ctime": "timestamp_ntz"}
    | _columns_of_type(
        "bigint", "mtime", "qtime", "stime", "waittime", "maxwalltime", "maxmem"
    )
    | {"ncpus": "int"}
    | _columns_of_type("bigint", "walltime", "mem", "cputime")
    | {"cpuutil": "double", "exitstatus": "int"},
    partitions=("year",),
    lookup=("year", "jobid"),
)
JOB_PROJECTS = Table("job_projects", Rule.FIRST_WINS, {"project": "string"})
JOB_QUEUES = Table("job_queues", Rule.FIRST_WINS, {"queue": "string"})
JOB_STATES = Table("job_states", Rule.FIRST_WINS, {"status": "string"})
JOB_EXECUTABLES = Table("job_executables", Rule.FIRST_WINS, {"exe": "string"})
JOB_USERS = Table(
    "job_users", Rule.FIRST_WINS, {"username": "string"}, {"fullname": "string"}
)

# Tables maintained by the streaming jobs. Daily and quarterly pre-aggregates avoid a full history scan per batch.
PROJECT_DAILY_USAGE = _define_quarterly_table(
    "project_daily_usage",
    Rule.RECOMPUTED,
    {"project": "string", "usage_date": "date"},
    {"n_users": "bigint", "ksu": "double"},
)
# A job's state in every cohort it has belonged to. The status is null in cohorts that it has left.
JOB_COHORTS = _define_quarterly_table(
    "job_cohorts",
    Rule.LATEST_WINS,
    {"created_on": "date"} | _columns_of_type("string", "project", "queue", "jobid"),
    {"status": "string", "ncpus": "int", "ctime": "timestamp_ntz"},
)
JOB_COUNTS_BY_DAY = _define_quarterly_table(
    "job_counts_by_day",
    Rule.RECOMPUTED,
    {"created_on": "date"} | _JOB_STATE_KEY,
    _JOB_COUNT_COLUMNS,
)
JOB_COUNTS = Table("job_counts", Rule.RECOMPUTED, _JOB_STATE_KEY, _JOB_COUNT_COLUMNS)
QUOTA_STANDING_BY_QUARTER = _define_quarterly_table(
    "quota_standing_by_quarter",
    Rule.RECOMPUTED,
    _STORAGE_KEY,
    _ALERT_COLUMNS | {"clear_ts": "timestamp_ntz"},
)
QUOTA_ALERTS = Table("quota_alerts", Rule.RECOMPUTED, _STORAGE_KEY, _ALERT_COLUMNS)

# Rejected input and loaded files. A collector may reuse a file name, so the keys include a digest.
REJECTS = Table(
    "rejects",
    Rule.FIRST_WINS,
    _columns_of_type("string", "feed", "file_name", "position", "reason", "digest"),
    {"raw": "string"},
    partitions=("feed",),
    lookup=("feed", "file_name"),
)
ORPHANS = Table(
    "orphans",
    Rule.RECOMPUTED,
    {"source": "string", "reading_id": "bigint"},
    _columns_of_type("string", "project", "reason", "missing_key", "raw"),
    partitions=("source",),
)
LOADED_FILES = Table(
    "loaded_files",
    Rule.FIRST_WINS,
    _columns_of_type("string", "feed", "url")
    | _columns_of_type("bigint", "length", "modified"),
    partitions=("feed",),
)
# One row per file part, as defined in ``sources.parts``. Small row groups limit how many are in memory at once.
ARCHIVE = Table(
    "archive",
    Rule.FIRST_WINS,
    _PART_KEY,
    _columns_of_type("bigint", "start_byte", "n_bytes", "n_chars", "lines_before")
    | {
        "lead_in": "array<string>",
        "is_text": "boolean",
        "encoding": "string",
        "content": "binary",
        "text": "string",
    },
    partitions=("feed",),
    write_options={
        "parquet.block.size": str(4 * 2**20),
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "4",
        # File contents rarely repeat, so dictionary encoding would build and discard a dictionary per row group.
        "parquet.enable.dictionary#content": "false",
        "parquet.enable.dictionary#text": "false",
    },
)
# ``days`` lists the dates in the keys of a part's facts. Jobs are keyed by year, so they use the year's first day.
ARCHIVE_INDEX = Table(
    "archive_index",
    Rule.FIRST_WINS,
    _PART_KEY | {"shelf": "string"},
    {"start_byte": "bigint", **_RECORD_COUNT_COLUMNS, "days": "array<date>"},
    partitions=("feed", "shelf"),
)
# Cached scan results for the completed parts of growing logs, so that later loads don't have to reread them.
FINISHED_PARTS = Table(
    "finished_parts",
    Rule.RECOMPUTED,
    _columns_of_type("string", "feed", "url") | {"number": "bigint"},
    _columns_of_type(
        "string", "file_name", "checksum", "encoding", "stamp", "first_line"
    )
    | _columns_of_type(
        "bigint",
        "part_bytes",
        "base",
        "start_byte",
        "n_bytes",
        "n_chars",
        "n_nul",
        "n_stray",
    )
    | _columns_of_type("bigint", "n_lines", "banner", "header", "rule")
    | _columns_of_type("boolean", "is_gzip", "is_cut_short"),
    partitions=("feed",),
)
FILE_VERDICTS = Table(
    "file_verdicts",
    Rule.RECOMPUTED,
    _columns_of_type("string", "feed", "shelf", "file_name"),
    _columns_of_type("string", "encoding", "verdict")
    | {"n_bytes": "bigint", **_RECORD_COUNT_COLUMNS},
    partitions=("feed", "shelf"),
)
WITHDRAWALS = Table(
    "withdrawals",
    Rule.FIRST_WINS,
    _PART_KEY | _columns_of_type("string", "ticket", "state"),
    {"days": "array<date>", "noted_at": "timestamp_ntz"},
    partitions=("feed",),
)

DIMENSIONS = (
    USERS,
    PROJECTS,
    QUARTERS,
    SYSTEMS,
    STORAGE_POINTS,
    SCHEMES,
    SYSTEM_QUEUES,
)
JOB_DIMENSIONS = (JOB_PROJECTS, JOB_QUEUES, JOB_STATES, JOB_EXECUTABLES, JOB_USERS)
FACTS = (USER_USAGE, PROJECT_USAGE, SCHEME_USAGE, PROJECT_STORAGE, USER_STORAGE, JOBS)
GRANTS = (USAGE_GRANTS, STORAGE_GRANTS)
LIVE_TABLES = (PROJECT_DAILY_USAGE, JOB_COUNTS, QUOTA_ALERTS)
OBSERVATION_TABLES = (USAGE_GRANT_OBSERVATIONS, STORAGE_GRANT_OBSERVATIONS)
PROGRESS_TABLES = (USAGE_GRANT_PROGRESS, STORAGE_GRANT_PROGRESS)
INTERMEDIATE_TABLES = (
    *OBSERVATION_TABLES,
    *PROGRESS_TABLES,
    JOB_COHORTS,
    JOB_COUNTS_BY_DAY,
    QUOTA_STANDING_BY_QUARTER,
)
INGESTION_TABLES = (
    REJECTS,
    ORPHANS,
    LOADED_FILES,
    ARCHIVE,
    ARCHIVE_INDEX,
    FINISHED_PARTS,
    FILE_VERDICTS,
    WITHDRAWALS,
)

TABLES_BY_NAME = {
    table.name: table
    for table in (
        *DIMENSIONS,
        *JOB_DIMENSIONS,
        *FACTS,
        *GRANTS,
        *LIVE_TABLES,
        *INTERMEDIATE_TABLES,
        *INGESTION_TABLES,
    )
}
