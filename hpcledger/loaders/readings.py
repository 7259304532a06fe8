"""Load typed readings and job records, which collectors deliver as rows instead of as dump files."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.errors import require_choice
from hpcledger.functions.periods import QUARTER_COLUMNS, with_quarter
from hpcledger.loaders import dimensions, facts, grants
from hpcledger.loaders.dimensions import QUEUE_KEY
from hpcledger.operators.identity import Directory
from hpcledger.operators.keyed import join_lookup
from hpcledger.operators.scope import Scope
from hpcledger.runtime import checkpoint, run_concurrently
from hpcledger.settings import DEFAULT_SITE, Site
from hpcledger.sources.tables import SCHEMAS, empty_directory
from hpcledger.store import tables
from hpcledger.store.parquet import Store, exclusively

READING_TABLES = (
    "usage_readings",
    "scheme_readings",
    "queue_readings",
    "quota_readings",
    "storage_readings",
)
SOURCES = (*READING_TABLES, "job_records")

# Source columns that are never stored. A job's arguments can be many times larger than the rest of its record.
EXCLUDED_COLUMNS = ("arguments",)


def merge_user_usage(store: Store, readings: DataFrame) -> None:
    """Upsert compute readings by project, user and day. A correction overwrites every measure."""
    store.upsert(tables.USER_USAGE, facts.to_fact_rows(readings))


def merge_scheme_usage(store: Store, readings: DataFrame) -> None:
    """Upsert remaining balances by project, system, scheme and day."""
    store.upsert(tables.SCHEME_USAGE, facts.scheme_usage(facts.to_fact_rows(readings)))


@exclusively
def merge_project_usage(store: Store, readings: DataFrame) -> None:
    """Upsert readings by project, system, queue and day, and quarantine those with an unregistered queue.

    Quarantined readings whose queue has since been registered are upserted too, and only then leave quarantine.
    """
    source = "queue_readings"
    queues = store.versions(tables.SYSTEM_QUEUES)
    quarantined = store.read(tables.ORPHANS).filter(
        (F.col("source") == source) & (F.col("reason") == "unknown_queue")
    )
    parsed = quarantined.select(
        F.from_json("raw", SCHEMAS[source]).alias("reading")
    ).select("reading.*")
    released = join_lookup(parsed, queues, QUEUE_KEY, "left_semi")
    matched = join_lookup(readings, queues, QUEUE_KEY, "left_semi").unionByName(
        released, allowMissingColumns=True
    )
    store.upsert(tables.PROJECT_USAGE, facts.to_fact_rows(matched))
    quarantine(
        store,
        find_unknown_queue_orphans(readings, queues),
        released.withColumn("source", F.lit(source)),
    )


def merge_project_storage(store: Store, readings: DataFrame) -> None:
    """Upsert readings by project, storage point and snapshot time, so a day can have several snapshots."""
    store.upsert(tables.PROJECT_STORAGE, facts.to_fact_rows(readings))


def merge_user_storage(store: Store, readings: DataFrame) -> None:
    """Upsert readings by project, user, storage point, folder and scan date. Rescans are never summed."""
    store.upsert(tables.USER_STORAGE, facts.to_fact_rows(readings))


def merge_jobs(store: Store, records: DataFrame, as_of: datetime | None = None) -> None:
    """Upsert each job's latest state. Wait times of unstarted jobs are measured up to ``as_of`` (default: now)."""
    store.upsert(
        tables.JOBS,
        facts.to_job_rows(facts.to_job_observations(records), as_of or datetime.now()),
    )


def merge_usage_grants(store: Store, readings: DataFrame) -> None:
    """Update the compute grant history from scheme readings."""
    grants.USAGE_TRACKER.track(
        store, facts.usage_grant_observations(facts.to_fact_rows(readings))
    )


def merge_storage_grants(
    store: Store, readings: DataFrame, site: Site = DEFAULT_SITE
) -> None:
    """Update the storage grant history from quota readings."""
    grants.STORAGE_TRACKER.track(
        store, facts.storage_grant_observations(facts.to_fact_rows(readings), site)
    )


def quarantine(
    store: Store, orphans: DataFrame, released: DataFrame | None = None
) -> None:
    """Add rows to the orphans table, and delete those that match ``released`` on ``source`` and ``reading_id``."""
    key = list(tables.ORPHANS.key)
    affected = (
        orphans
        if released is None
        else orphans.select(*key).union(released.select(*key))
    )
    store.refresh(tables.ORPHANS, orphans.dropDuplicates(key), Scope(affected, key))


def find_unknown_queue_orphans(readings: DataFrame, queues: DataFrame) -> DataFrame:
    """Return the queue readings with no match in the registered ``queues``, as orphan rows."""
    orphans = join_lookup(readings, queues, QUEUE_KEY, "left_anti")
    return _to_orphan_rows(
        orphans,
        readings.columns,
        "queue_readings",
        "unknown_queue",
        F.concat_ws("/", *QUEUE_KEY),
    )


def find_unknown_quarter_orphans(
    store: Store, source: str, readings: DataFrame
) -> DataFrame:
    """Return the readings with an unregistered quarter, for example after a clock reset, as orphan rows."""
    orphans = join_lookup(
        facts.with_reading_quarter(readings),
        store.versions(tables.QUARTERS),
        QUARTER_COLUMNS,
        "left_anti",
    )
    period = F.concat_ws(".", F.col("year").cast("string"), "quarter")
    return _to_orphan_rows(orphans, readings.columns, source, "unknown_quarter", period)


def load_readings(
    store: Store,
    source: str,
    readings: DataFrame,
    directory: Directory | None = None,
    site: Site = DEFAULT_SITE,
    as_of: datetime | None = None,
) -> None:
    """Load rows from one of ``SOURCES`` into all downstream fact, history and dimension tables."""
    load_all_readings(store, {source: readings}, directory, site, as_of)


def load_all_readings(
    store: Store,
    readings_by_source: Mapping[str, DataFrame],
    directory: Directory | None = None,
    site: Site = DEFAULT_SITE,
    as_of: datetime | None = None,
) -> None:
    """Load rows from several of ``SOURCES`` concurrently, registering their names and quarters in one batch."""
    merges_by_source = {
        "usage_readings": [merge_user_usage],
        "scheme_readings": [merge_scheme_usage, merge_usage_grants],
        "queue_readings": [_merge_with_queues],
        "quota_readings": [
            merge_project_storage,
            partial(merge_storage_grants, site=site),
        ],
        "storage_readings": [merge_user_storage],
        "job_records": [partial(merge_jobs, as_of=as_of)],
    }
    steps = [
        partial(merge, store, df)
        for source, df in readings_by_source.items()
        for merge in merges_by_source[require_choice("source", source, SOURCES)]
    ]
    accounts = (directory or empty_directory(store.spark)).users
    run_concurrently(
        store.spark,
        *steps,
        *_build_registration_steps(store, readings_by_source, accounts, site)
    )


def select_dimension_keys(
    source: str,
    readings: DataFrame,
    site: Site = DEFAULT_SITE,
    extra_columns: Sequence[str] = ("received_at",),
) -> DataFrame:
    """Select each reading's project, system, storage point and scheme (null if absent), plus ``extra_columns``."""
    if source == "quota_readings":
        readings = readings.withColumn("scheme", F.lit(site.storage_scheme))
    key_columns = [
        (
            F.col(name)
            if name in readings.columns
            else F.lit(None).cast("string").alias(name)
        )
        for name in ("project", "system", "storagepoint", "scheme")
    ]
    return readings.select(*key_columns, *extra_columns)


def _merge_with_queues(store: Store, readings: DataFrame) -> None:
    dimensions.register_queues(store, readings)
    merge_project_usage(store, readings)


def _build_registration_steps(
    store: Store,
    readings_by_source: Mapping[str, DataFrame],
    accounts: DataFrame,
    site: Site,
) -> list[Callable[[], None]]:
    """Build the steps that register a load's dimension members. No two steps write to the same table."""
    readings = {
        source: df
        for source, df in readings_by_source.items()
        if source in READING_TABLES
    }
    records = readings_by_source.get("job_records")

    def register_users() -> None:
        # Only usage readings include full names, so register their users before those from file scans.
        for source in ("usage_readings", "storage_readings"):
            if source in readings:
                dimensions.register_users(store, readings[source], accounts)

    def register_shared_dimensions() -> None:
        steps = []
        quarter_dfs = (
            []
            if records is None
            else [with_quarter(records, "ctime").select(*QUARTER_COLUMNS)]
        )
        if readings:
            key_dfs = [
                select_dimension_keys(
                    name, facts.with_reading_quarter(df), site, QUARTER_COLUMNS
                )
                for name, df in readings.items()
            ]
            dimension_keys = checkpoint(
                reduce(DataFrame.unionByName, key_dfs).distinct()
            )
            steps.append(partial(dimensions.register_names, store, dimension_keys))
            quarter_dfs.append(dimension_keys.select(*QUARTER_COLUMNS))
        if quarter_dfs:
            steps.append(
                partial(
                    dimensions.register_quarters,
                    store,
                    reduce(DataFrame.unionByName, quarter_dfs),
                )
            )
        run_concurrently(store.spark, *steps)

    job_steps = (
        []
        if records is None
        else [partial(dimensions.register_job_names, store, records, accounts)]
    )
    return [register_users, register_shared_dimensions, *job_steps]


def _to_orphan_rows(
    df: DataFrame, columns: list[str], source: str, reason: str, missing_key: Column
) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        "reading_id",
        "project",
        F.lit(reason).alias("reason"),
        missing_key.alias("missing_key"),
        F.to_json(F.struct(*columns)).alias("raw"),
    )
