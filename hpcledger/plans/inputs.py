"""Raw and merged input tables of a data directory, and the dates shared by the built-in jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hpcledger.functions.periods import timestamp_ntz_literal
from hpcledger.loaders import facts
from hpcledger.loaders.dimensions import QUEUE_KEY, extract_queues
from hpcledger.loaders.dumps import DumpLoader
from hpcledger.operators.changes import USAGE_GRANT_KEY, storage_grant_changes
from hpcledger.operators.keyed import latest
from hpcledger.operators.scope import Scope
from hpcledger.reports.jobs import build_job_filter
from hpcledger.runtime import make_unique_folder_path, run_concurrently, scratch_folders
from hpcledger.sources.files import unpack_dump_files
from hpcledger.sources.tables import read_directory, read_dump_table, read_table
from hpcledger.store import tables
from hpcledger.store.parquet import Store

# Wait time for batch jobs that have not started is measured up to this timestamp.
AS_OF = datetime(2024, 5, 16)

# For jobs that load in two batches, the first batch contains the rows received before this timestamp.
SECOND_LOAD_START = datetime(2024, 2, 15)

# Maps each feed to the table that contains its dump files.
DUMP_TABLES = {
    "account": "account_logs",
    "quota": "quota_logs",
    "scan": "scan_files",
    "jobs": "job_dumps",
}


@dataclass(frozen=True)
class Inputs:
    """Access to the input tables in ``data_dir`` and to the merged tables that loading them would produce."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    def dumps(self, feed: str) -> DataFrame:
        """Read a feed's dump files, partitioned across all cores for parsing."""
        return read_dump_table(self.spark, self.data_dir, DUMP_TABLES[feed])

    def dated(self, name: str) -> DataFrame:
        """Read a readings table and add the quarter columns, keeping duplicate and superseded readings."""
        return facts.with_reading_quarter(self.table(name))

    def user_usage(self) -> DataFrame:
        """Return one compute reading per project, user and day."""
        return facts.merge_readings(self.table("usage_readings"), tables.USER_USAGE)

    def scheme_usage(self) -> DataFrame:
        """Return one remaining balance per grant and day."""
        return facts.merge_readings(
            facts.scheme_usage(self.table("scheme_readings")), tables.SCHEME_USAGE
        )

    def project_usage(self) -> DataFrame:
        """Return one compute reading per project, day and queue, excluding queues without a charge weight."""
        registered_queues = Scope(self.system_queues(), QUEUE_KEY)
        return facts.merge_readings(
            registered_queues.select_from(self.table("queue_readings")),
            tables.PROJECT_USAGE,
        )

    def system_queues(self) -> DataFrame:
        """Return each system's queues with their charge weights."""
        return extract_queues(self.table("queue_readings"))

    def user_storage(self) -> DataFrame:
        """Return one scan reading per project, user, storage point, folder and date."""
        return facts.merge_readings(self.table("storage_readings"), tables.USER_STORAGE)

    def closing_usage_grants(self) -> DataFrame:
        """Return the latest observation of each compute grant. Spending reports do not need the earlier history."""
        observations_df = facts.usage_grant_observations(self.dated("scheme_readings"))
        return latest(observations_df, USAGE_GRANT_KEY, "grant_date", "reading_id")

    def storage_grants(self) -> DataFrame:
        """Return the change history of each storage grant."""
        return storage_grant_changes(
            facts.storage_grant_observations(self.dated("quota_readings")), "reading_id"
        )

    def latest_sightings(self) -> DataFrame:
        """Return the latest record for each job."""
        return facts.latest_sightings(self.table("job_records"))

    def selected_sightings(self, **filters: Sequence[str]) -> DataFrame:
        """Return the latest record for each job, filtered by ``projects`` or ``usernames``."""
        return facts.latest_sightings(
            self.table("job_records"),
            build_job_filter(self.table("host_groups"), **filters),
        )

    def jobs(self) -> DataFrame:
        """Build the jobs table from the latest job records."""
        return facts.to_job_rows(self.latest_sightings(), AS_OF)

    def new_loader(self) -> DumpLoader:
        """Create a dump loader that writes to a new store and uses the accounts and groups in ``data_dir``."""
        return DumpLoader(
            create_store(self.spark),
            read_directory(self.spark, self.data_dir),
            as_of=AS_OF,
        )


def create_store(spark: SparkSession) -> Store:
    """Create an empty store in the cluster's shared directory."""
    return Store(spark, make_unique_folder_path(spark, "store"))


@contextmanager
def unpacked(
    spark: SparkSession, dumps: Sequence[DataFrame], compress: bool = False
) -> Iterator[list[str]]:
    """Extract dump tables concurrently, each to its own temporary directory that is removed on exit."""
    with scratch_folders(spark, "inbox", len(dumps)) as folders:
        write_tasks = [
            partial(unpack_dump_files, df, folder, compress)
            for df, folder in zip(dumps, folders)
        ]
        run_concurrently(spark, *write_tasks)
        yield folders


def split_into_two_loads(df: DataFrame) -> list[DataFrame]:
    """Split ``df`` into the rows received before ``SECOND_LOAD_START`` and those received at or after it."""
    return split_into_loads(df, [SECOND_LOAD_START])


def split_into_loads(df: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split ``df`` into consecutive batches by ``received_at``, starting a new batch at each of the ``cutoffs``."""
    predicates = [
        F.lit(False),
        *(F.col("received_at") < timestamp_ntz_literal(cutoff) for cutoff in cutoffs),
        F.lit(True),
    ]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(predicates)
    ]


def union_with_label(label_col: str, dfs_by_label: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames by name, prepending a ``label_col`` that identifies the source. Missing columns are null."""
    labelled_dfs = [
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
