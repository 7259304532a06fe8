"""Read corpus tables from a data folder and materialise scratch tables in the cluster's shared storage."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hpcledger.runtime import scratch_folder

Materialiser = Callable[[DataFrame], DataFrame]

# For jobs that run in waves: makes Spark delete a wave's shuffle files as soon as its result is written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialise_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``folder`` must not already exist."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materialiser]:
    """Yield a function that materialises a DataFrame to shared storage.

    The tables survive executor loss and remain available until the context exits.
    """
    table_ids = itertools.count()
    with scratch_folder(spark, purpose) as folder:
        yield lambda df: materialise_parquet(df, f"{folder}/{next(table_ids)}")
