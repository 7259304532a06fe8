"""Parse file-system quota logs, whose snapshots contain text tables with one row per project and storage point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.functions.parsing import parse_integer
from hpcledger.sources.logs import split_log_blocks, split_sections
from hpcledger.sources.scanning import (
    any_null,
    with_pushdown_barrier,
    is_accepted,
    get_provenance_columns,
    with_verdict,
)

# A table header starts and ends with these tokens. A line starting with the separator ends the table.
HEADER_START = "fs"
HEADER_END = "iLimit"
SEPARATOR_LINE = "-" * 11

# Row fields in the order they appear in the log. A trailing comment may follow them.
FIELDS = (
    "project",
    "storagepoint",
    "size",
    "size_quota",
    "size_limit",
    "inodes",
    "inodes_quota",
    "inodes_limit",
)
NAME_FIELDS = ("project", "storagepoint")
NUMERIC_FIELDS = ("size", "size_quota", "inodes", "inodes_quota")


def scan_quota_logs(files: DataFrame) -> DataFrame:
    """Parse every table row, with its snapshot timestamp as ``ts``. Hard limits and trailing comments are dropped.

    A row is rejected, and its fields are null, if its snapshot has no parseable timestamp ('no_time'), or if it
    has too few fields or a numeric field that isn't a plain integer ('bad_row').
    """
    lines_df = _extract_table_lines(split_log_blocks(files))
    tokenized_df = with_pushdown_barrier(
        lines_df, fields=F.regexp_extract_all("line", F.lit("[^ \t]+"), 0)
    )
    raw_fields = {name: F.get("fields", index) for index, name in enumerate(FIELDS)}
    parsed_df = with_pushdown_barrier(
        tokenized_df.filter(F.size("fields") > 0),
        **{name: raw_fields[name] for name in NAME_FIELDS},
        **{name: parse_integer(raw_fields[name]) for name in NUMERIC_FIELDS},
    )
    validated_df = with_verdict(
        parsed_df,
        raw=F.col("line"),
        no_time=F.col("ts").isNull(),
        bad_row=(F.size("fields") < len(FIELDS))
        | any_null(*map(F.col, NUMERIC_FIELDS)),
    )
    value_columns = [
        F.when(is_accepted(), F.col(name)).alias(name)
        for name in (*NAME_FIELDS, *NUMERIC_FIELDS)
    ]
    return validated_df.select(
        *get_provenance_columns(files),
        "line_no",
        "ts",
        "verdict",
        *value_columns,
        "raw",
    )


def _is_header(line: Column) -> Column:
    """Match a table header. Both ends are checked because a project code may start with the same prefix."""
    return line.rlike(rf"(?s)\A[ \t]*+{HEADER_START}.*{HEADER_END}[ \t]*\z")


def _extract_table_lines(blocks_df: DataFrame) -> DataFrame:
    """Extract table rows, from the second line after a header up to the next separator, header or banner."""
    tables_df = blocks_df.select(
        *get_provenance_columns(blocks_df),
        "ts",
        "banner_no",
        F.inline(split_sections(F.col("lines"), _is_header)),
    )
    separator_flags = F.transform(
        "body", lambda line, index: (index > 0) & line.startswith(SEPARATOR_LINE)
    )
    end_position = F.array_position(F.array_append(separator_flags, True), True).cast(
        "int"
    )
    data_lines = F.slice("body", 2, F.greatest(end_position - 2, F.lit(0)))
    line_no = F.col("banner_no") + F.col("opened_at") + 2 + F.col("index")
    return (
        tables_df.filter(F.col("opened_at") > 0)
        .select("*", F.posexplode(data_lines).alias("index", "line"))
        .select(
            *get_provenance_columns(blocks_df), "ts", line_no.alias("line_no"), "line"
        )
    )
