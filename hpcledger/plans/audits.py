"""Store-wide audit summaries for validating loads and migrations."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.functions.measures import total
from hpcledger.functions.periods import QUARTER_COLUMNS, with_quarter
from hpcledger.loaders.grants import TRACKERS
from hpcledger.loaders.legacy import is_imported
from hpcledger.plans.ingest.queries import (
    read_account_facts,
    read_quota_facts,
    read_user_storage,
)
from hpcledger.plans.inputs import union_with_label
from hpcledger.plans.upkeep.queries import MEASURE_BY_TABLE
from hpcledger.reports.provenance import references
from hpcledger.runtime import run_concurrently
from hpcledger.store import tables
from hpcledger.store.parquet import Store


def count_dimension_references(store: Store) -> DataFrame:
    """Count the rows in each feed that reference each stored project, user, scheme, storage point and quarter.

    Duplicate dimension members appear as duplicate rows, and missing members are absent from the result.
    """
    project, username, scheme, fact, member = map(
        F.col, ("project", "username", "scheme", "fact", "member")
    )
    storage_point = F.concat_ws("/", "system", "storagepoint")
    quarter = F.concat_ws(".", *QUARTER_COLUMNS)

    def extract_refs(
        df: DataFrame, date_col: str, **dimension_cols: Column
    ) -> DataFrame:
        return references(
            with_quarter(df, date_col),
            project=project,
            quarter=quarter,
            **dimension_cols,
        )

    user_member = F.when(fact == "user_usage", member)
    scheme_member = F.when(fact.isin("scheme_usage", "usage_grant"), member)
    refs_by_feed = {
        "account": extract_refs(
            read_account_facts(store),
            "usage_date",
            user=user_member,
            scheme=scheme_member,
        ),
        "quota": extract_refs(
            read_quota_facts(store), "ts", scheme=scheme, storagepoint=storage_point
        ),
        "scan": extract_refs(
            read_user_storage(store),
            "scandate",
            user=username,
            storagepoint=storage_point,
        ),
    }
    counts = [
        F.count_if(F.col("feed") == feed).alias(f"n_{feed}") for feed in refs_by_feed
    ]
    dimensions = {
        "project": (tables.PROJECTS, project),
        "user": (tables.USERS, username),
        "scheme": (tables.SCHEMES, scheme),
        "storagepoint": (tables.STORAGE_POINTS, storage_point),
        "quarter": (tables.QUARTERS, quarter),
    }
    members = {
        dim: store.versions(table).select(name.alias("name"))
        for dim, (table, name) in dimensions.items()
    }
    join_keys = ["dimension", "name"]
    return union_with_label("dimension", members).join(
        union_with_label("feed", refs_by_feed).groupBy(*join_keys).agg(*counts),
        join_keys,
    )


def summarize_imported_rows(store: Store) -> DataFrame:
    """Count all rows, imported rows and null measures, and sum the measure, by table, project and quarter."""
    traced_histories = {
        tracker.history.name: tracker.traced(store) for tracker in TRACKERS.values()
    }

    def read_measure(name: str) -> DataFrame:
        df = (
            traced_histories[name]
            if name in traced_histories
            else store.read(tables.TABLES_BY_NAME[name], whole=True)
        )
        period_df = with_quarter(df, "ctime") if name == tables.JOBS.name else df
        measure = F.col(MEASURE_BY_TABLE[name]).cast("double")
        return period_df.select(
            "project",
            *QUARTER_COLUMNS,
            measure.alias("figure"),
            is_imported().alias("is_imported"),
        )

    measure_dfs = run_concurrently(
        store.spark, *[partial(read_measure, name) for name in MEASURE_BY_TABLE]
    )
    return (
        union_with_label(
            "table_name", dict(zip(MEASURE_BY_TABLE, measure_dfs, strict=True))
        )
        .groupBy("table_name", "project", *QUARTER_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_imported").alias("n_imported"),
            F.count_if(F.col("figure").isNull()).alias("n_unknown"),
            total("figure").alias("total"),
        )
    )
