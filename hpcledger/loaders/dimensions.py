"""Register dimension members. Dimensions are insert-only: later loads never update an existing member."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hpcledger.errors import require_choice
from hpcledger.functions.periods import QUARTER_COLUMNS, quarter_end, quarter_start
from hpcledger.operators.identity import with_fullname
from hpcledger.operators.keyed import earliest
from hpcledger.runtime import checkpoint, run_concurrently
from hpcledger.store import tables
from hpcledger.store.parquet import Store

logger = logging.getLogger(__name__)

QUEUE_KEY = ["system", "queue"]


def extract_quarters(rows: DataFrame) -> DataFrame:
    """Return each distinct ``year`` and ``quarter`` in ``rows``, with its start and end dates."""
    quarters = rows.select(*QUARTER_COLUMNS).distinct()
    return quarters.withColumns(
        {"start_date": quarter_start(), "end_date": quarter_end()}
    )


def extract_users(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one record per ``username`` in ``rows``.

    If ``rows`` has a ``fullname`` column, it must also have ``reading_id``. When a user's earliest reading has a
    name, that name is used and ``uid`` and ``gid`` are null. Otherwise the name and ids are looked up in the login
    ``accounts``, with the username as the fallback name.
    """
    if "fullname" in rows.columns:
        # Aggregating strings needs a sort, so first reduce each name to its earliest reading id, which doesn't.
        by_name = rows.groupBy("username", F.col("fullname").alias("given"))
        earliest_per_name = by_name.agg(F.min("reading_id").alias("reading_id"))
        users = earliest(earliest_per_name, ["username"], "reading_id")
    else:
        users = (
            rows.select("username")
            .distinct()
            .withColumn("given", F.lit(None).cast("string"))
        )
    id_columns = [
        F.when(F.col("given").isNull(), F.col(name)).alias(name)
        for name in ("uid", "gid")
    ]
    fullname = F.coalesce("given", "fullname", "username").alias("fullname")
    return users.join(accounts, "username", "left").select(
        "username", *id_columns, fullname
    )


def extract_queues(readings: DataFrame) -> DataFrame:
    """Return each system's queues with their earliest declared ``weight``. Queues without a weight are excluded."""
    weighted_readings = readings.filter(F.col("weight").isNotNull())
    weights = weighted_readings.select(
        *QUEUE_KEY, F.col("weight").alias("chargeweight"), "reading_id"
    )
    return earliest(weights, QUEUE_KEY, "reading_id")


def register_names(store: Store, rows: DataFrame) -> None:
    """Register the projects, systems, storage points and schemes whose key columns are present and non-null in ``rows``.

    Projects take their ``description`` from ``rows`` when it is provided. The input is scanned only once.
    """
    target_tables = [
        table
        for table in (
            tables.PROJECTS,
            tables.SYSTEMS,
            tables.STORAGE_POINTS,
            tables.SCHEMES,
        )
        if set(table.key) <= set(rows.columns)
    ]
    description = F.col("description") if "description" in rows.columns else F.lit(None)
    key_columns = sorted({name for table in target_tables for name in table.key})
    names = checkpoint(
        rows.select(
            *key_columns, F.coalesce(description, F.lit("")).alias("description")
        ).distinct()
    )

    def register(table: tables.Table) -> None:
        members = names.dropna(subset=list(table.key)).groupBy(*table.key)
        store.register(table, members.agg(F.max("description").alias("description")))

    run_concurrently(
        store.spark, *[partial(register, table) for table in target_tables]
    )


def declare_quarter(
    store: Store,
    year: int,
    quarter: str,
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Register a quarter with site-specific start and end dates. An existing quarter is left unchanged.

    Raises ``ValueError`` if the quarter is new and either date is missing or ``end`` is before ``start``.
    """
    require_choice("quarter", quarter, ("q1", "q2", "q3", "q4"))
    if start is not None and end is not None and start <= end:
        store.register(
            tables.QUARTERS,
            _create_single_row_df(
                store, year=year, quarter=quarter, start_date=start, end_date=end
            ),
        )
    elif (
        store.versions(tables.QUARTERS)
        .filter((F.col("year") == year) & (F.col("quarter") == quarter))
        .isEmpty()
    ):
        raise ValueError(
            f"The new quarter {year}.{quarter} needs a first day, and a last day that isn't before it"
        )


def declare_project(store: Store, project: str, description: str = "") -> None:
    """Register a project with its description. An existing project is left unchanged."""
    store.register(
        tables.PROJECTS,
        _create_single_row_df(store, project=project, description=description),
    )


def declare_user(store: Store, username: str, fullname: str) -> None:
    """Register a user and their full name for both readings and jobs. An existing user is left unchanged."""
    user = _create_single_row_df(
        store, username=username, fullname=fullname, uid=None, gid=None
    )
    for table in (tables.USERS, tables.JOB_USERS):
        store.register(table, user)


def register_quarters(store: Store, rows: DataFrame) -> None:
    """Register every quarter that appears in ``rows``."""
    store.register(tables.QUARTERS, extract_quarters(rows))


def register_users(store: Store, rows: DataFrame, accounts: DataFrame) -> None:
    """Register every user that appears in ``rows``; see :func:`extract_users`."""
    store.register(tables.USERS, extract_users(rows, accounts))


def register_queues(store: Store, readings: DataFrame) -> DataFrame:
    """Register every queue that has a weight in ``readings``, and return the queues that still have none."""
    store.register(tables.SYSTEM_QUEUES, extract_queues(readings))
    rejected = (
        readings.select(*QUEUE_KEY)
        .distinct()
        .join(store.versions(tables.SYSTEM_QUEUES), QUEUE_KEY, "left_anti")
    )
    n_rejected, example = rejected.agg(
        F.count("*"), F.min(F.concat_ws("/", *QUEUE_KEY))
    ).first()
    if n_rejected:
        logger.warning(
            "Refused %d queue(s) that have no charge weight, such as %s",
            n_rejected,
            example,
        )
    return rejected


def register_job_names(store: Store, sightings: DataFrame, accounts: DataFrame) -> None:
    """Register the projects, queues, states, executables and users that appear in the job records."""
    names = sightings.select("project", "queue", "status", "exe", "username").fillna(
        {"exe": ""}
    )
    members = checkpoint(names.unpivot([], names.columns, "kind", "name").distinct())

    def register(table: tables.Table) -> None:
        (key,) = table.key
        rows = members.filter(F.col("kind") == key).select(F.col("name").alias(key))
        store.register(
            table, with_fullname(rows, accounts) if table is tables.JOB_USERS else rows
        )

    run_concurrently(
        store.spark, *[partial(register, table) for table in tables.JOB_DIMENSIONS]
    )


def _create_single_row_df(store: Store, **values: object) -> DataFrame:
    return store.spark.range(1, numPartitions=1).select(
        *[F.lit(value).alias(name) for name, value in values.items()]
    )
