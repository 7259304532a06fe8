"""Import the tables of a legacy accounting database, in which facts reference dimensions by surrogate ids.

Ids are resolved to natural keys and then dropped. Years and dates may be stored as strings, and integers as floats.
Sentinel values become nulls. An imported row has an empty origin, so any regular load takes precedence over it, and
an imported grant is treated as an observation at the start of its day.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hpcledger.functions.periods import QUARTER_COLUMNS, add_seconds, with_quarter
from hpcledger.loaders import grants
from hpcledger.operators.keyed import join_lookup, latest
from hpcledger.operators.scope import materialize_lookup, deduplicate_sparse
from hpcledger.runtime import exists, run_concurrently, staged
from hpcledger.sources.tables import empty_table
from hpcledger.store import tables
from hpcledger.store.parquet import Store
from hpcledger.store.tables import Table, origin

logger = logging.getLogger(__name__)

# Feed name for quarantined rows. Their ``file_name`` is the legacy table name, and their ``position`` the legacy id.
FEED = "legacy"

# Sentinel values that the legacy database uses in place of null, keyed by target column name.
NULL_SENTINELS = {
    **dict.fromkeys(("usage_cpu", "usage_wall", "usage_su", "efficiency"), -999),
    **dict.fromkeys(("allocation", "capacity", "size", "inodes", "exitstatus"), -999),
    **dict.fromkeys(
        ("stime", "maxwalltime", "walltime", "cputime", "cpuutil", "uid", "gid"), -1
    ),
}


@dataclass(frozen=True)
class LegacyTable:
    """A legacy table's target ``table``, foreign keys to dimensions (``ids``) and source column names."""

    table: Table
    ids: Mapping[str, str] = field(default_factory=dict)
    old_names: Mapping[str, str] = field(default_factory=dict)


_PROJECT = {"project_id": "Projects"}
_SYSTEM = {"system_id": "Systems"}
_USER = {"user_id": "Users"}
_POINT = {"storagepoint_id": "StoragePoints"}
_SCHEME = {"scheme_id": "Schemes"}
_QUARTER = {"quarter_id": "Quarters"}
_USAGE_DATE = {"usage_date": "date"}
_GRANT_DATE = {"grant_date": "date"}

# The usage tables and the job tables use separate id sequences for projects and users.
LEGACY_TABLES = {
    "Users": LegacyTable(tables.USERS, old_names={"username": "user"}),
    "Projects": LegacyTable(tables.PROJECTS),
    "Quarters": LegacyTable(tables.QUARTERS),
    "Systems": LegacyTable(tables.SYSTEMS),
    "Schemes": LegacyTable(tables.SCHEMES),
    "StoragePoints": LegacyTable(tables.STORAGE_POINTS, _SYSTEM),
    "SystemQueues": LegacyTable(tables.SYSTEM_QUEUES, _SYSTEM),
    "UserUsage": LegacyTable(tables.USER_USAGE, _PROJECT | _USER, _USAGE_DATE),
    "SchemeUsage": LegacyTable(
        tables.SCHEME_USAGE, _PROJECT | _SYSTEM | _SCHEME, _USAGE_DATE
    ),
    "ProjectUsage": LegacyTable(
        tables.PROJECT_USAGE, _PROJECT | {"systemqueue_id": "SystemQueues"}, _USAGE_DATE
    ),
    "ProjectStorage": LegacyTable(
        tables.PROJECT_STORAGE, _PROJECT | _SYSTEM | _POINT, {"ts": "date"}
    ),
    "UserStorage": LegacyTable(tables.USER_STORAGE, _PROJECT | _USER | _POINT),
    "UsageGrants": LegacyTable(
        tables.USAGE_GRANTS, _PROJECT | _SYSTEM | _SCHEME | _QUARTER, _GRANT_DATE
    ),
    "StorageGrants": LegacyTable(
        tables.STORAGE_GRANTS,
        _PROJECT | _SYSTEM | _POINT | _SCHEME | _QUARTER,
        _GRANT_DATE,
    ),
    "Project": LegacyTable(tables.JOB_PROJECTS),
    "Queue": LegacyTable(tables.JOB_QUEUES),
    "JobState": LegacyTable(tables.JOB_STATES),
    "Executable": LegacyTable(tables.JOB_EXECUTABLES, old_names={"exe": "path"}),
    "User": LegacyTable(tables.JOB_USERS),
    "Jobs": LegacyTable(
        tables.JOBS,
        {
            "project": "Project",
            "queue": "Queue",
            "user": "User",
            "status": "JobState",
            "exe": "Executable",
        },
        {"waittime": "waitime"},
    ),
}


def read_legacy_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the ``LEGACY_TABLES`` that exist in a folder as NAME.parquet, or as NAME.csv with a header."""
    dfs_by_name = {}
    for name in LEGACY_TABLES:
        if exists(spark, f"{folder}/{name}.parquet"):
            dfs_by_name[name] = spark.read.parquet(f"{folder}/{name}.parquet")
        elif exists(spark, f"{folder}/{name}.csv"):
            # Use a null marker that never occurs in the data, so quoted empty strings aren't read as null.
            reader = spark.read.options(
                header=True, escape='"', multiLine=True, nullValue="\0"
            )
            dfs_by_name[name] = reader.csv(f"{folder}/{name}.csv")
    if not dfs_by_name:
        raise FileNotFoundError(
            f"{folder} holds none of the tables {', '.join(LEGACY_TABLES)}"
        )
    return dfs_by_name


def import_legacy(store: Store, old: Mapping[str, DataFrame]) -> dict[str, int]:
    """Merge legacy tables, keyed as in ``LEGACY_TABLES``, into a store and return the rejected row count per table.

    Tables and columns may be missing, as the legacy system created them on first use. A row is quarantined if a
    foreign key has no matching dimension row ('unknown_id'), or if its key or a quarter's bounds can't be parsed
    ('incomplete'). Duplicate keys resolve to the highest legacy id. The import is idempotent, even after later loads.
    """
    if unknown_tables := sorted(old.keys() - LEGACY_TABLES.keys()):
        raise ValueError(
            f"Unknown old tables {', '.join(unknown_tables)}; choose from {', '.join(LEGACY_TABLES)}"
        )
    lookups = _build_dimension_lookups(store.spark, old)
    rejected_counts = dict(
        zip(
            old,
            run_concurrently(
                store.spark,
                *[partial(_import_table, store, old, name, lookups) for name in old],
            ),
        )
    )
    for name in filter(rejected_counts.get, rejected_counts):
        logger.warning(
            "Refused %d row(s) of the old table %s", rejected_counts[name], name
        )
    return rejected_counts


def is_imported() -> Column:
    """Return whether a stored row with an ``origin`` was imported from the legacy database."""
    return F.col("origin.file_name").isNull() & F.col("origin.position").isNull()


def _build_dimension_lookups(
    spark: SparkSession, old: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build an ``id`` to natural key lookup for each dimension referenced directly or through another dimension."""

    def build_lookup(dimension: str) -> DataFrame:
        valid_df = _convert_legacy_table(spark, old, dimension, lookups).filter(
            F.col("reason").isNull() & F.col("id").isNotNull()
        )
        key = F.min(F.struct(*LEGACY_TABLES[dimension].table.key)).alias("key")
        return materialize_lookup(valid_df.groupBy("id").agg(key).select("id", "key.*"))

    lookups, required_dimensions = {}, {
        dimension for name in old for dimension in LEGACY_TABLES[name].ids.values()
    }
    required_dimensions |= {
        dimension
        for name in required_dimensions
        for dimension in LEGACY_TABLES[name].ids.values()
    }
    while ready := [
        name
        for name in required_dimensions - lookups.keys()
        if {*LEGACY_TABLES[name].ids.values()} <= lookups.keys()
    ]:
        lookups.update(
            zip(
                ready,
                run_concurrently(
                    spark, *[partial(build_lookup, name) for name in ready]
                ),
                strict=True,
            )
        )
    return lookups


def _import_table(
    store: Store,
    old: Mapping[str, DataFrame],
    name: str,
    members: Mapping[str, DataFrame],
) -> int:
    table = LEGACY_TABLES[name].table
    key = list(table.key)

    def keep_highest_id(df: DataFrame) -> DataFrame:
        numeric_id_df = df.withColumn("number", F.col("id").try_cast("decimal(38)"))
        return latest(numeric_id_df, key, "number", "id").drop("number")

    with staged(
        store.spark, _convert_legacy_table(store.spark, old, name, members)
    ) as converted_df:
        rejected_df = converted_df.filter(F.col("reason").isNotNull())
        if n_rejected := rejected_df.count():
            source_columns = {
                "feed": F.lit(FEED),
                "file_name": F.lit(name),
                "position": F.coalesce("id", F.lit("")),
            }
            store.register(
                tables.REJECTS,
                rejected_df.withColumns(
                    {**source_columns, "digest": F.sha2("raw", 256)}
                ),
            )
        accepted_df = converted_df.filter(F.col("reason").isNull())
        _merge(
            store,
            table,
            (
                deduplicate_sparse(accepted_df, key, keep_highest_id)
                if table in tables.FACTS
                else keep_highest_id(accepted_df)
            ),
        )
    return n_rejected


def _merge(store: Store, table: Table, df: DataFrame) -> None:
    """Merge legacy rows into ``table``. The rows must be unique by key."""
    imported_df = df.withColumn("origin", origin())
    if table is tables.USAGE_GRANTS:
        grants.USAGE_TRACKER.track(
            store, imported_df.filter(F.col("allocation").isNotNull())
        )
    elif table is tables.STORAGE_GRANTS:
        grants.STORAGE_TRACKER.track(
            store,
            _fill_missing_grant_measures(imported_df).withColumn(
                "ts", F.col("grant_date").cast("timestamp_ntz")
            ),
        )
    elif table is tables.JOBS:
        modified_at = add_seconds(F.col("ctime"), F.col("mtime"))
        store.upsert(
            table, df.withColumn("origin", origin(ts=modified_at)), unique=True
        )
    elif table.rule is tables.Rule.LATEST_WINS:
        store.upsert(table, imported_df, unique=True)
    else:
        store.register(table, df)


def _fill_missing_grant_measures(storage_grants: DataFrame) -> DataFrame:
    """Forward-fill, then backfill, null measures, since the legacy system wrote only the measure that changed."""
    date_window = Window.partitionBy(*grants.STORAGE_TRACKER.grant).orderBy(
        "grant_date"
    )
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return storage_grants.withColumns(
        {
            name: F.coalesce(
                F.last(name, ignorenulls=True).over(date_window),
                F.first(name, ignorenulls=True).over(unbounded_window),
            )
            for name in tables.STORAGE_GRANTS.values
        }
    )


def _convert_legacy_table(
    spark: SparkSession,
    old: Mapping[str, DataFrame],
    name: str,
    members: Mapping[str, DataFrame],
) -> DataFrame:
    """Convert a legacy table to the target schema, keeping ``id`` and setting ``reason`` and ``raw`` on rejects."""
    spec = LEGACY_TABLES[name]
    source_df = old[name] if name in old else empty_table(spark, "id string")
    df, table, resolved_columns, is_resolved = (
        source_df.select(F.struct("*").alias("old")),
        spec.table,
        {},
        F.lit(True),
    )

    def get_source_column(column: str) -> Column:
        return (
            F.col("old")[column]
            if column in source_df.columns
            else F.lit(None).cast("string")
        )

    def get_source_id(column: str) -> Column:
        is_integer = column in source_df.columns and isinstance(
            source_df.schema[column].dataType, IntegralType
        )
        return (
            get_source_column(column).cast("string")
            if is_integer
            else _normalize_id(get_source_column(column))
        )

    for id_column, dimension in spec.ids.items():
        key = LEGACY_TABLES[dimension].table.key
        lookup_df = members[dimension].select(
            "id", F.struct(*key).alias(f"in_{dimension}")
        )
        df = join_lookup(
            df.withColumn("id", get_source_id(id_column)), lookup_df, ["id"], "left"
        )
        resolved_columns = {
            column: F.col(f"in_{dimension}")[column] for column in key
        } | resolved_columns
        is_resolved &= F.col(f"in_{dimension}").isNotNull()

    def convert_column(column: str, data_type: str) -> Column:
        typed_value = (
            resolved_columns[column]
            if column in resolved_columns
            else _cast_value(
                get_source_column(spec.old_names.get(column, column)), data_type
            )
        )
        return (
            F.nullif(typed_value, F.lit(NULL_SENTINELS[column]))
            if column in NULL_SENTINELS
            else typed_value
        ).alias(column)

    target_columns = [
        convert_column(column, data_type)
        for column, data_type in {**table.key, **table.values}.items()
    ]
    df = df.select(
        *target_columns,
        get_source_id("id").alias("id"),
        is_resolved.alias("is_resolved"),
        "old",
    )
    if table.partitions == QUARTER_COLUMNS:
        (date_column,) = [
            column
            for column, data_type in table.key.items()
            if data_type in ("date", "timestamp_ntz")
        ]
        df = with_quarter(df, date_column)
    is_incomplete = F.expr(
        " OR ".join(f"{column} IS NULL" for column in (*table.key, *table.required))
    )
    reason = F.when(~F.col("is_resolved"), "unknown_id").when(
        is_incomplete, "incomplete"
    )
    validated_df = df.withColumns(
        {"reason": reason, "raw": F.when(reason.isNotNull(), F.to_json("old"))}
    )
    return validated_df.drop("is_resolved", "old")


def _normalize_id(value: Column) -> Column:
    """Normalize an id to a string, so that 7, 7.0 and '7' all match."""
    return F.coalesce(
        value.try_cast("decimal(38)").cast("string"), value.cast("string")
    )


def _cast_value(value: Column, data_type: str) -> Column:
    if data_type in ("int", "bigint"):
        return F.coalesce(
            value.try_cast(data_type), value.try_cast("double").try_cast(data_type)
        )
    return value.try_cast(data_type)
