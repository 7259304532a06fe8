"""Run maintenance on an incrementally loaded store and report its contents afterwards for validation."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hpcledger.functions.measures import total
from hpcledger.functions.periods import QUARTER_COLUMNS, with_quarter
from hpcledger.loaders import readings
from hpcledger.loaders.dumps import FEEDS
from hpcledger.loaders.withdrawal import withdraw_dumps
from hpcledger.plans.ingest import queries as ingest
from hpcledger.plans.inputs import (
    AS_OF,
    DUMP_TABLES,
    SECOND_LOAD_START,
    Inputs,
    split_into_loads,
    create_store,
    union_with_label,
    unpacked,
)
from hpcledger.runtime import (
    checkpoint,
    make_unique_folder_path,
    run_concurrently,
    scratch_folder,
)
from hpcledger.sources.files import read_dump_files
from hpcledger.sources.tables import read_directory
from hpcledger.store import tables
from hpcledger.store.dashboard import get_configured_database
from hpcledger.store.parquet import Store
from hpcledger.streaming.inbox import watch_readings

# The measure column to sum for each table.
MEASURE_BY_TABLE = {
    "user_usage": "usage_su",
    "scheme_usage": "usage_su",
    "project_usage": "usage_su",
    "project_storage": "inodes",
    "user_storage": "inodes",
    "usage_grants": "allocation",
    "storage_grants": "inodes",
    "jobs": "walltime",
}

# Cutoff timestamps for the loads that run before the copy and before the compaction.
PRE_COPY_CUTOFFS = (datetime(2023, 12, 1), datetime(2024, 1, 15), SECOND_LOAD_START)
PRE_COMPACTION_CUTOFFS = tuple(
    datetime(2024, 3, 1) - timedelta(days=15 * i) for i in reversed(range(10))
)

# Tables to stream and compact, mapped to (source table, merge function, date column).
STREAMED_TABLES = {
    "user_usage": ("usage_readings", readings.merge_user_usage, "usage_date"),
    "user_storage": ("storage_readings", readings.merge_user_storage, "scandate"),
    "jobs": ("job_records", partial(readings.merge_jobs, as_of=AS_OF), "ctime"),
}

# Dumps received within this (start, end) range are withdrawn.
BAD_DELIVERY_RANGE = (datetime(2024, 1, 1), datetime(2024, 2, 1))

_GROUP_KEY = ("table_name", "project", *QUARTER_COLUMNS)


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ten loads, compact the store, stream the rest, and label each record as kept, replaced or new."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)

    def select_audit_columns(name: str, df: DataFrame) -> DataFrame:
        day = F.col(STREAMED_TABLES[name][2]).cast("date")
        value = F.col(MEASURE_BY_TABLE[name]).cast("double")
        return df.select("origin.position", "project", day, value).toDF(
            "delivery_id", "project", "day", "value"
        )

    def replay_table(name: str) -> DataFrame:
        table, (source, merge_fn, _) = (
            tables.TABLES_BY_NAME[name],
            STREAMED_TABLES[name],
        )
        *initial_loads, final_load = split_into_loads(
            inputs.table(source).drop(*readings.EXCLUDED_COLUMNS),
            PRE_COMPACTION_CUTOFFS,
        )
        with scratch_folder(spark, "inbox") as inbox:

            def stream_load(load: DataFrame) -> None:
                load.write.mode("append").parquet(inbox)
                watch_readings(
                    store, source, source, inbox, merge_fn
                ).awaitTermination()

            for load in initial_loads:
                stream_load(load)
            store.compact([table])
            compacted_df = select_audit_columns(name, store.versions(table))
            stream_load(final_load)
        return union_with_label(
            "state",
            {
                "replaced": compacted_df,
                "new": select_audit_columns(name, store.read(table)),
            },
        )

    replayed_dfs = run_concurrently(
        spark, *[partial(replay_table, name) for name in STREAMED_TABLES]
    )
    snapshots_df = union_with_label(
        "table_name", dict(zip(STREAMED_TABLES, replayed_dfs, strict=True))
    )
    state = (
        F.when(F.min("state") != F.max("state"), "kept")
        .otherwise(F.min("state"))
        .alias("state")
    )
    classified_df = snapshots_df.groupBy(*snapshots_df.drop("state").columns).agg(state)
    return classified_df.select(
        "table_name", "delivery_id", "state", "project", "day", "value"
    )


def store_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a store after three loads, load the rest into the copy, and aggregate both by table, project and quarter."""
    inputs = Inputs(spark, data_dir)
    source_store = create_store(spark)
    directory = read_directory(spark, data_dir)
    *initial_loads, final_load = _split_sources_into_loads(
        inputs, readings.SOURCES, PRE_COPY_CUTOFFS
    )
    for load in initial_loads:
        readings.load_all_readings(source_store, load, directory, as_of=AS_OF)
    target_store = source_store.copy_to(make_unique_folder_path(spark, "store"))
    readings.load_all_readings(target_store, final_load, directory, as_of=AS_OF)

    def read_measures(store: Store) -> DataFrame:
        table_dfs = run_concurrently(
            spark,
            *[
                partial(store.read, tables.TABLES_BY_NAME[name], whole=True)
                for name in MEASURE_BY_TABLE
            ],
        )
        return union_with_label(
            "table_name",
            {
                name: _select_measure(name, df)
                for name, df in zip(MEASURE_BY_TABLE, table_dfs, strict=True)
            },
        )

    combined_df = union_with_label(
        "location",
        {"source": read_measures(source_store), "copy": read_measures(target_store)},
    )
    return combined_df.groupBy("location", *_GROUP_KEY).agg(
        F.count("*").alias("n_rows"), total("figure").alias("total")
    )


def dashboard_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish after each of two loads, then count the second publish's changes and the final database rows."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    directory = read_directory(spark, data_dir)
    database = get_configured_database(spark, trial=f"{data_dir} in two loads")
    for load in _split_sources_into_loads(
        inputs, readings.READING_TABLES, (SECOND_LOAD_START,)
    ):
        readings.load_all_readings(store, load, directory)
        changes = database.publish_store(store)

    table_names = [name for name in MEASURE_BY_TABLE if name in changes]
    published_df = union_with_label(
        "table_name",
        {
            name: _select_measure(
                name, database.read(spark, tables.TABLES_BY_NAME[name])
            )
            for name in table_names
        },
    )
    changes_df = union_with_label(
        "table_name",
        {
            name: changes[name].select("project", *QUARTER_COLUMNS, "change")
            for name in table_names
        },
    )
    change = F.col("change")
    return (
        published_df.unionByName(changes_df, allowMissingColumns=True)
        .groupBy(*_GROUP_KEY)
        .agg(
            *[
                F.count_if(change == change_type).alias(f"n_{change_type}")
                for change_type in ("added", "changed", "removed")
            ],
            F.count_if(change.isNull()).alias("n_rows"),
            total("figure").alias("total"),
        )
    )


def archive_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every dump as a gzip file, rebuild a store from the archive alone, and report each file's contribution."""
    inputs = Inputs(spark, data_dir)
    loader = inputs.new_loader()
    with unpacked(
        spark, [inputs.table(DUMP_TABLES[feed]) for feed in FEEDS], compress=True
    ) as archive_folders:
        folder_by_feed = dict(zip(FEEDS, archive_folders, strict=True))
        loader.load_all({feed: [folder] for feed, folder in folder_by_feed.items()})
        contribution_tasks = [
            partial(
                loader.contributions,
                feed,
                read_dump_files(spark, [folder_by_feed[feed]]),
            )
            for feed in FEEDS
        ]
        return checkpoint(
            union_with_label(
                "feed",
                dict(
                    zip(
                        FEEDS, run_concurrently(spark, *contribution_tasks), strict=True
                    )
                ),
            )
        )


def _read_dated_facts(store: Store) -> list[DataFrame]:
    def with_common_columns(
        df: DataFrame, table_name: Column, date_column: str, measure_column: str
    ) -> DataFrame:
        return df.withColumns(
            {
                "table_name": table_name,
                "day": F.col(date_column).cast("date"),
                "figure": F.col(measure_column).cast("double"),
            }
        )

    return [
        with_common_columns(
            ingest.read_account_facts(store), F.col("fact"), "usage_date", "value"
        ),
        with_common_columns(
            ingest.read_quota_facts(store), F.col("fact"), "ts", "inodes"
        ),
        with_common_columns(
            ingest.read_user_storage(store),
            F.lit(tables.USER_STORAGE.name),
            "scandate",
            "inodes",
        ),
        with_common_columns(
            ingest.read_stored_jobs(store), F.lit(tables.JOBS.name), "ctime", "walltime"
        ),
    ]


def _split_sources_into_loads(
    inputs: Inputs, sources: tuple[str, ...], cutoffs: tuple[datetime, ...]
) -> list[dict[str, DataFrame]]:
    loads_by_source = [
        split_into_loads(inputs.table(source), cutoffs) for source in sources
    ]
    return [
        dict(zip(sources, load_dfs, strict=True))
        for load_dfs in zip(*loads_by_source, strict=True)
    ]


def _select_measure(table_name: str, df: DataFrame) -> DataFrame:
    with_quarter_df = (
        with_quarter(df, "ctime") if table_name == tables.JOBS.name else df
    )
    return with_quarter_df.select(
        "project",
        *QUARTER_COLUMNS,
        F.col(MEASURE_BY_TABLE[table_name]).cast("double").alias("figure"),
    )
