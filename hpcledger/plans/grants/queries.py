"""Grant change histories, effective grants, and spending against them."""

from pyspark.sql import DataFrame, SparkSession

from hpcledger.loaders.readings import merge_storage_grants, merge_usage_grants
from hpcledger.operators.changes import STORAGE_GRANT_KEY, USAGE_GRANT_KEY
from hpcledger.plans.inputs import Inputs, create_store
from hpcledger.reports import quota
from hpcledger.store import tables


def usage_grant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the change history of each compute grant."""
    store = create_store(spark)
    merge_usage_grants(store, Inputs(spark, data_dir).table("scheme_readings"))
    return store.read(tables.USAGE_GRANTS).select(
        *USAGE_GRANT_KEY, "grant_date", "allocation"
    )


def storage_grant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the change history of each storage grant, ignoring jitter."""
    store = create_store(spark)
    merge_storage_grants(store, Inputs(spark, data_dir).table("quota_readings"))
    return store.read(tables.STORAGE_GRANTS).select(
        *STORAGE_GRANT_KEY, "grant_date", "capacity", "inodes"
    )


def storage_grant_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening and latest storage grants for each project, storage point and quarter."""
    return quota.get_opening_and_latest_grants(
        Inputs(spark, data_dir).storage_grants()
    ).drop("scheme")


def system_storage_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's opening grants for scratch and for long-term storage, regardless of its storage point."""
    return quota.get_system_grants(Inputs(spark, data_dir).storage_grants())
