"""Builders for small test inputs. All names and values in the tests are synthetic."""

import json
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hpcledger.sources.tables import SCHEMAS
from hpcledger.store.parquet import Store

BANNER = "%" * 17
SEPARATOR_LINE = "-" * 60
QUOTA_HEADER = (
    "           fs       Usage      Quota      Limit   iUsage   iQuota   iLimit"
)

NEW_YEAR = datetime(2024, 1, 1)

# Default values for non-nullable columns, used unless a test overrides them.
DEFAULTS = {
    "project": "p1",
    "username": "ann",
    "system": "hpc1",
    "scheme": "Merit",
    "queue": "normal",
    "storagepoint": "scratch",
    "folder": "g1",
    "jobid": "1",
    "status": "F",
    "jobname": "run",
    "maxwalltime": 3600,
    **dict.fromkeys(("usage_date", "scandate"), NEW_YEAR.date()),
    **dict.fromkeys(("ts", "ctime", "qtime", "mtime", "received_at"), NEW_YEAR),
    **dict.fromkeys(("size", "inodes", "uid", "gid"), 1),
    **dict.fromkeys(("size_quota", "inodes_quota"), 100),
}


def jan(day: int) -> date:
    """Return the given day of January 2024."""
    return date(2024, 1, day)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an input table in Arrow, assigning sequential ids and filling missing columns from ``DEFAULTS``."""
    records = [
        {**DEFAULTS, "reading_id": n, "record_id": n, **row}
        for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and a list of tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_input_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_dump_rows(files: dict[str, str]) -> list[dict]:
    """Build dump table rows from a mapping of file name to content."""
    return [{"file_name": name, "content": content} for name, content in files.items()]


def dumps(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Return the result of :func:`make_dump_rows` as a DataFrame."""
    return table(spark, "account_logs", make_dump_rows(files))


def write_dump_files(inbox_dir: Path, files: dict[str, str]) -> str:
    """Write dump files to a directory and return its path."""
    inbox_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (inbox_dir / name).write_bytes(content.encode())
    return str(inbox_dir)


def make_snapshot(timestamp: datetime, *lines: str) -> str:
    """Build one log snapshot: a banner, a timestamp and the given lines."""
    return "\n".join(
        [
            BANNER,
            f"{timestamp:%a %b} {timestamp.day:2} {timestamp:%H:%M:%S} AEDT {timestamp.year}",
            *lines,
            "",
        ]
    )


def make_account_report(
    project: str = "p1", used: float = 0.0, grant: float | None = 1000.0, **users: float
) -> str:
    """Build one JSON line of an account log."""
    usage = {
        "total_grant": grant,
        "running_job_reserved": 0.0,
        "used": used,
        "stakeholders": {
            "Merit": {"name": "Merit", "balance": (grant or 0) - used, "grant": grant}
        },
        "users": {name: {"usage": su, "acquired": 0.0} for name, su in users.items()},
    }
    return json.dumps({"status": 200, "project": project, "usage": usage})


def make_quota_table(*rows: str) -> str:
    """Build one text table of a quota log."""
    return "\n".join(
        [SEPARATOR_LINE, QUOTA_HEADER, SEPARATOR_LINE, *rows, SEPARATOR_LINE]
    )


def make_scan_entry(**overrides: object) -> dict:
    """Build one scan report entry, with optional field overrides."""
    usage = {
        "blocks": {"single": 8, "multiple": 0.0},
        "count": {"single": 2, "multiple": 0.0},
    }
    return {
        "project": "p1",
        "gid": 50,
        "uid": 7,
        "scan_time": "2024-01-06T03:00:00+00:00",
        **usage,
        **overrides,
    }


def make_job_entry(**overrides: object) -> dict:
    """Build one scheduler dump entry, with optional field overrides."""
    times = dict.fromkeys(("ctime", "qtime", "mtime"), "Tue Mar 12 09:00:00 2024")
    attributes = {
        "Job_Name": "run",
        "Job_Owner": "ann@login1",
        "job_state": "Q",
        "queue": "normal",
        "project": "p1",
    }
    return {
        **attributes,
        **times,
        "Resource_List": {"walltime": "02:00:00", "jobprio": "0"},
        **overrides,
    }


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls first."""
    return [
        tuple(row)
        for row in df.select(*columns).orderBy(*range(1, len(columns) + 1)).collect()
    ]


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def count_rows_on_disk(store: Store) -> Counter:
    """Count the physical rows of each table in a store, including superseded rows."""
    root = Path(urlparse(store.location).path)
    counts = Counter()
    for path in root.glob("*/**/part-*.parquet"):
        counts[path.relative_to(root).parts[0]] += pq.read_metadata(path).num_rows
    return counts


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return sum_shuffle_records(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )
