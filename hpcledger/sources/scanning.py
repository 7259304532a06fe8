"""Parsing and validation helpers shared by all feed scans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"

# Columns identifying a row's source file.
FILE_COLUMNS = ("file_name", "received_at")

# Column identifying the part of the source file, when files are read in parts.
PART_COLUMN = "part"


def get_provenance_columns(df: DataFrame) -> list[str]:
    """Return the provenance columns present in ``df``, which scans pass through to their output."""
    return [name for name in (*FILE_COLUMNS, PART_COLUMN) if name in df.columns]


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so each is evaluated once per row.

    Spark pushes a filter below a projection by inlining the projected expression, which would re-parse a
    document for every field the filter references. It can't push the filter below a generator.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def with_verdict(df: DataFrame, raw: Column, **reject_conditions: Column) -> DataFrame:
    """Add ``verdict`` (the name of the first matching reject condition, or 'ok') and, for rejected rows, ``raw``."""
    verdict = F.coalesce(
        *[F.when(condition, reason) for reason, condition in reject_conditions.items()],
        F.lit(OK)
    )
    return df.withColumn("verdict", verdict).withColumn(
        "raw", F.when(~is_accepted(), raw)
    )


def any_null(*columns: Column) -> Column:
    """Return whether any of the columns is null. Requires at least two columns."""
    return F.greatest(*[column.isNull() for column in columns])


def is_accepted() -> Column:
    """Return whether a scanned row passed validation and can be loaded."""
    return F.col("verdict") == OK
