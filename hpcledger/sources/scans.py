"""Parse file-scan reports: JSON arrays of storage usage per owner and group on one storage point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.functions.parsing import scan_time, parse_strict_json
from hpcledger.settings import DEFAULT_SITE, Site
from hpcledger.sources.scanning import (
    any_null,
    with_pushdown_barrier,
    get_provenance_columns,
    with_verdict,
)

ENTRY_SCHEMA = """struct<
    project: string, gid: bigint, uid: bigint, scan_time: string,
    blocks: struct<single: bigint, multiple: double>,
    count: struct<single: bigint, multiple: double>>"""

# Paths of an entry's required fields, keyed by output column name.
ENTRY_FIELD_PATHS = {
    "project": "project",
    "gid": "gid",
    "uid": "uid",
    "scan_time": "scan_time",
    "blocks_single": "blocks.single",
    "blocks_multiple": "blocks.multiple",
    "count_single": "count.single",
    "count_multiple": "count.multiple",
}


def parse_report_entries(content: Column) -> Column:
    """Return the raw ``text`` and parsed ``entry`` of each element, or null if the report isn't a complete JSON array.

    Entries are parsed individually, so one with a type mismatch becomes null without affecting the others.
    """
    raw_entries = parse_strict_json(content, "array<string>")
    return F.transform(
        raw_entries,
        lambda text: F.struct(
            text.alias("text"), parse_strict_json(text, ENTRY_SCHEMA).alias("entry")
        ),
    )


def scan_file_reports(files: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Parse every entry, adding its 1-based ``position`` and the storage point from the file name.

    Files are named TIME.PROJECT.STORAGEPOINT.json. An entire file is rejected, as one row at position 0, if its
    name doesn't match ('bad_name'), its storage point is unknown to the site ('unknown_point') or its content
    isn't a complete array ('bad_json'). An entry is rejected if a required field is missing ('incomplete') or
    its timestamp can't be parsed into ``ts`` ('bad_time').
    """
    name_parts = F.split("file_name", r"\.")
    with_point_df = files.withColumn(
        "storagepoint", F.when(F.size(name_parts) == 4, F.get(name_parts, 2))
    )
    storage_point = F.col("storagepoint")
    is_known_point = (storage_point == site.scratch_point) | storage_point.startswith(
        site.global_prefix
    )
    parsed_df = with_pushdown_barrier(
        with_point_df,
        entries=F.when(is_known_point, parse_report_entries(F.col("content"))),
    )

    entries_df = parsed_df.select(
        *get_provenance_columns(files),
        "storagepoint",
        F.when(F.col("entries").isNull(), F.col("content")).alias("refused_content"),
        "entries",
    ).select(
        "*",
        F.posexplode(F.coalesce("entries", F.array(F.lit(None)))).alias(
            "index", "element"
        ),
    )
    is_file_rejected = F.col("refused_content").isNotNull()
    entry_fields = {
        name: F.col(f"element.entry.{path}") for name, path in ENTRY_FIELD_PATHS.items()
    }
    validated_df = with_verdict(
        with_pushdown_barrier(
            entries_df, ts=scan_time(entry_fields["scan_time"])
        ).withColumns(entry_fields),
        raw=F.coalesce("refused_content", "element.text", F.lit("null")),
        bad_name=storage_point.isNull(),
        unknown_point=~is_known_point,
        bad_json=is_file_rejected,
        incomplete=any_null(*entry_fields.values()),
        bad_time=F.col("ts").isNull(),
    )
    position = (
        F.when(is_file_rejected, 0).otherwise(F.col("index") + 1).alias("position")
    )
    return validated_df.select(
        *get_provenance_columns(files),
        position,
        "storagepoint",
        "verdict",
        *ENTRY_FIELD_PATHS,
        "ts",
        "raw",
    )
