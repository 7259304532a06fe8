"""Parse scheduler dumps: JSON objects mapping job keys to attributes, at the top level or nested under 'Jobs'."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.functions.parsing import (
    duration_seconds,
    is_malformed,
    job_time,
    memory_bytes,
    parse_strict_json,
    strip_markup,
)
from hpcledger.sources.scanning import (
    any_null,
    with_pushdown_barrier,
    get_provenance_columns,
    with_verdict,
)

ATTRIBUTES_SCHEMA = """struct<
    Job_Name: string, Job_Owner: string, job_state: string, queue: string, project: string,
    ctime: string, qtime: string, mtime: string, stime: string,
    Resource_List: struct<walltime: string, mem: string, ncpus: int, jobprio: string>,
    resources_used: struct<walltime: string, mem: string, cput: string>,
    executable: string, argument_list: string, Submit_arguments: string, Exit_status: int>"""

# The key that holds the jobs in a wrapped dump, and a placeholder key that appears among the jobs but isn't one.
WRAPPER_KEY = "Jobs"
PLACEHOLDER_KEY = "_default"

# An entry is rejected if any of these attributes is missing.
REQUIRED_ATTRIBUTES = (
    "Job_Name",
    "Job_Owner",
    "job_state",
    "queue",
    "project",
    "ctime",
    "qtime",
    "mtime",
    "Resource_List.walltime",
    "Resource_List.jobprio",
)

# Map each typed output column to the string attribute it is parsed from.
TIME_ATTRIBUTES = {
    "ctime": "ctime",
    "qtime": "qtime",
    "mtime": "mtime",
    "stime": "stime",
}
DURATION_ATTRIBUTES = {
    "maxwalltime": "Resource_List.walltime",
    "walltime": "resources_used.walltime",
    "cputime": "resources_used.cput",
}
SIZE_ATTRIBUTES = {"maxmem": "Resource_List.mem", "mem": "resources_used.mem"}

# Parse each kind as one array. With nine separate parsers, the generated method is too large for the JVM to compile.
_PARSERS = {
    "times": (TIME_ATTRIBUTES, job_time),
    "durations": (DURATION_ATTRIBUTES, duration_seconds),
    "sizes": (SIZE_ATTRIBUTES, memory_bytes),
}


def parse_job_entries(files: DataFrame) -> DataFrame:
    """Return one row per ``job_key`` in each valid dump, with its original ``attributes``."""
    return (
        _parse_entries_or_reject(files)
        .filter(F.col("refused_content").isNull())
        .drop("refused_content", "text")
    )


def scan_job_dumps(files: DataFrame) -> DataFrame:
    """Parse each entry into a typed job observation, keeping its original ``attributes``.

    A dump that isn't a complete JSON object is rejected as one row with an empty ``job_key`` ('bad_json'). An
    entry is rejected if it lacks a required attribute ('incomplete') or has a malformed timestamp, duration
    or size ('bad_value').
    """
    parsed_arrays = {}
    typed_columns = []
    any_malformed = F.lit(False)
    for kind, (paths, parse) in _PARSERS.items():
        parsed_arrays[kind] = F.transform(_attribute_array(paths.values()), parse)
        for index, (name, path) in enumerate(paths.items()):
            typed_columns.append(F.col(kind)[index].alias(name))
            any_malformed |= is_malformed(
                F.col(f"attributes.{path}"), F.col(kind)[index]
            )

    validated = with_verdict(
        with_pushdown_barrier(_parse_entries_or_reject(files), **parsed_arrays),
        raw=F.coalesce("refused_content", "text", F.lit("null")),
        bad_json=F.col("refused_content").isNotNull(),
        incomplete=any_null(
            *[F.col(f"attributes.{path}") for path in REQUIRED_ATTRIBUTES]
        ),
        bad_value=any_malformed,
    )
    return validated.select(
        *get_provenance_columns(files),
        "job_key",
        "verdict",
        F.substring_index("job_key", ".", 1).alias("jobid"),
        "attributes.project",
        "attributes.queue",
        F.substring_index("attributes.Job_Owner", "@", 1).alias("username"),
        F.col("attributes.job_state").alias("status"),
        F.col("attributes.Job_Name").alias("jobname"),
        strip_markup(F.col("attributes.executable")).alias("exe"),
        *typed_columns,
        "attributes.Resource_List.ncpus",
        F.col("attributes.Exit_status").alias("exitstatus"),
        "attributes",
        "raw",
    )


def _attribute_array(paths: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(f'attributes.{path}' for path in paths)})")


def _parse_entries_or_reject(files: DataFrame) -> DataFrame:
    """Explode dumps into entries with ``text`` and ``attributes``; a malformed dump yields one ``refused_content`` row.

    Entries are parsed individually, so one that doesn't match the schema becomes null without affecting the others.
    """
    content = F.col("content")
    is_rejected = F.col("texts").isNull()
    dumps = with_pushdown_barrier(files, texts=_extract_entry_texts(content))
    entry_texts = F.coalesce("texts", F.create_map(F.lit(""), F.lit(None)))
    entries = (
        dumps.withColumn("refused_content", F.when(is_rejected, content))
        .select(
            *get_provenance_columns(files),
            "refused_content",
            F.explode(entry_texts).alias("job_key", "text"),
        )
        .filter(F.col("job_key") != PLACEHOLDER_KEY)
    )
    return with_pushdown_barrier(
        entries, attributes=parse_strict_json(F.col("text"), ATTRIBUTES_SCHEMA)
    )


def _extract_entry_texts(content: Column) -> Column:
    """Map each job key to its JSON text, or return null for a malformed dump. A typical dump is parsed only once."""
    wrapped = parse_strict_json(content, f"struct<{WRAPPER_KEY}: map<string, string>>")
    # Cheap pre-check: the wrapper key can only be present if it appears literally or the text has Unicode escapes.
    may_be_wrapped = content.contains(f'"{WRAPPER_KEY}"') | content.contains("\\u00")
    is_wrapped = may_be_wrapped & F.array_contains(
        F.json_object_keys(content), WRAPPER_KEY
    )
    empty_map_if_valid = F.when(
        wrapped.isNotNull(), F.create_map().cast("map<string, string>")
    )
    return F.coalesce(
        F.when(may_be_wrapped, wrapped[WRAPPER_KEY]),
        F.when(is_wrapped, empty_map_if_valid).otherwise(
            parse_strict_json(content, "map<string, string>")
        ),
    )
