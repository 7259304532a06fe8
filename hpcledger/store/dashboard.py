"""Sync the stored tables to the dashboard SQL database by key, without downtime.

Spark compares the periods that changed since the last publish against row digests in the database, and the
executors write the differences to a staging table. A single transaction then applies them, so readers see either a
table's old rows or its new ones, and a failed publish leaves the old rows intact.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hpcledger.runtime import checkpoint, run_concurrently
from hpcledger.store.generations import period_name
from hpcledger.store.parquet import Store
from hpcledger.store.tables import (
    DIMENSIONS,
    FACTS,
    GRANTS,
    JOB_DIMENSIONS,
    LIVE_TABLES,
    Table,
)

# Sentinel values the dashboards expect in place of null, by column.
NULL_SENTINELS = {
    "uid": -1,
    "gid": -1,
    "usage_cpu": -999,
    "usage_wall": -999,
    "usage_su": -999,
    "efficiency": -999,
    "stime": -1,
    "walltime": -1,
    "cputime": -1,
    "cpuutil": -1,
    "exitstatus": -999,
}

# Quotas are published through the grant history instead, which filters out their jitter.
UNPUBLISHED_COLUMNS = ("size_quota", "inodes_quota")

URL_SETTING = "spark.hpcledger.dashboard.url"
MAX_STAGING_ATTEMPTS = 3

PUBLISHED_TABLES = (*DIMENSIONS, *JOB_DIMENSIONS, *FACTS, *GRANTS, *LIVE_TABLES)

# Columns added to every published table: digests of the row's key and of the whole row. Databases differ in how
# they compare text (trailing spaces, for example), whereas digests compare the same everywhere.
ROW_KEY, ROW_DIGEST = "row_key", "row_digest"

# Tracks the published version of each period.
PERIOD_VERSIONS_TABLE = "published_periods"


@dataclass(frozen=True)
class DashboardDatabase:
    """A database accessed through the JDBC ``url``, using at most ``connections`` concurrent connections.

    ``key_text_type`` overrides the SQL type of string key columns, for databases that can't compare or index
    Spark's default type. ``options`` are passed to Spark's JDBC source; supply credentials there.
    """

    url: str
    connections: int = 8
    key_text_type: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(
        self,
        table: Table,
        df: DataFrame,
        period_versions: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Sync the database table to match ``df``, and return each affected key with its ``change`` type.

        A change is 'added', 'changed' or 'removed'. ``period_versions`` maps each period to a number that changes
        whenever its rows do. Periods whose version is already published are skipped in both source and target.
        """
        spark = df.sparkSession
        source_df = _to_published_rows(table, df)
        with closing(self._connect(spark)) as connection:
            self._create_if_absent(connection, table, source_df)
            target_df = self._scan(spark, table.name)
            if period_versions is not None and (
                published_versions := _fetch_published_versions(connection, table)
            ):
                in_changed_period = _build_period_filter(
                    table,
                    {
                        period
                        for period, _ in period_versions.items()
                        ^ published_versions.items()
                    },
                )
                source_df, target_df = source_df.filter(
                    in_changed_period
                ), target_df.filter(in_changed_period)
            changes_df = checkpoint(_differences(table, source_df, target_df))
            version_statements = [
                f"DELETE FROM {PERIOD_VERSIONS_TABLE} WHERE table_name = '{table.name}'"
            ]
            version_statements += [
                f"INSERT INTO {PERIOD_VERSIONS_TABLE} VALUES ('{table.name}', {_quote_literal(period)}, {version:d})"
                for period, version in (period_versions or {}).items()
            ]
            with self._staged(connection, table, changes_df) as merge_statements:
                _commit(connection, *merge_statements, *version_statements)
        return changes_df.select(*table.key, "change")

    def publish_store(
        self, store: Store, tables: Iterable[Table] = PUBLISHED_TABLES
    ) -> dict[str, DataFrame]:
        """Publish each of ``tables`` that exists in the store, and return the changes by table name."""
        tables = list(filter(store.has, tables))
        # Read versions before data, so a load in between is picked up by the next publish instead of being missed.
        table_versions = run_concurrently(
            store.spark, *[partial(store.period_stamps, table) for table in tables]
        )
        return {
            table.name: self.publish(table, store.read(table), versions)
            for table, versions in zip(tables, table_versions)
        }

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read a published table in parallel, using evenly sized partitions."""
        return self._scan(spark, table.name).drop(ROW_KEY, ROW_DIGEST)

    @contextmanager
    def _staged(
        self, connection: Any, table: Table, changes_df: DataFrame
    ) -> Iterator[list[str]]:
        """Write the changes to a staging table, yield the statements that apply them, and drop the table on exit.

        If an executor is lost just after committing its partition, Spark inserts that partition again. The row
        count is therefore verified afterwards, and the write is retried on a mismatch.
        """
        spark = changes_df.sparkSession
        staging_table = f"staged_{uuid.uuid4().hex[:16]}"
        if not (n_changes := changes_df.count()):
            yield []
            return
        try:
            for _ in range(MAX_STAGING_ATTEMPTS):
                self._write(table, changes_df, staging_table)
                if _execute_query(
                    connection, f"SELECT COUNT(*) FROM {staging_table}"
                ) == [(n_changes,)]:
                    break
            else:
                raise RuntimeError(
                    f"The staged changes of {table.name} keep differing in number from those written"
                )
            key = self._columns(spark, [ROW_KEY])
            change = self._columns(spark, ["change"])
            columns = self._columns(spark, changes_df.drop("change").columns)
            yield [
                f"DELETE FROM {table.name} WHERE {key} IN (SELECT {key} FROM {staging_table} WHERE {change} <> 'added')",
                f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging_table} WHERE {change} <> 'removed'",
            ]
        finally:
            if _has_table(connection, staging_table):
                _commit(connection, f"DROP TABLE {staging_table}")

    def _create_if_absent(self, connection: Any, table: Table, df: DataFrame) -> None:
        if not _has_table(connection, PERIOD_VERSIONS_TABLE):
            columns = "table_name VARCHAR(128), period_name VARCHAR(128), stamp BIGINT"
            _commit(connection, f"CREATE TABLE {PERIOD_VERSIONS_TABLE} ({columns})")
        if not _has_table(connection, table.name):
            _commit(
                connection,
                f"DELETE FROM {PERIOD_VERSIONS_TABLE} WHERE table_name = '{table.name}'",
            )
            self._write(table, df.limit(0), table.name)
            key = self._columns(df.sparkSession, [ROW_KEY])
            _commit(
                connection,
                f"CREATE UNIQUE INDEX {table.name}_by_key ON {table.name} ({key})",
            )

    def _write(self, table: Table, df: DataFrame, name: str) -> None:
        sql_types = {
            column: self.key_text_type
            for column, data_type in table.key.items()
            if data_type == "string"
        }
        sql_types |= {ROW_KEY: "varchar(32)", "change": "varchar(7)"}
        column_ddl = ", ".join(
            f"{column} {sql_types[column]}"
            for column in df.columns
            if sql_types.get(column)
        )
        writer = df.write.format("jdbc").mode("overwrite").options(**self._access(name))
        writer.options(
            createTableColumnTypes=column_ddl,
            batchsize=10_000,
            numPartitions=self.connections,
        ).save()

    def _scan(self, spark: SparkSession, name: str) -> DataFrame:
        partition_options = {
            "partitionColumn": ROW_DIGEST,
            "lowerBound": 0,
            "upperBound": 2**62,
            "numPartitions": self.connections,
        }
        return (
            spark.read.format("jdbc")
            .options(**self._access(name), **partition_options, fetchsize=10_000)
            .load()
        )

    def _connect(self, spark: SparkSession) -> Any:
        """Open a JDBC connection on the driver, using Spark's own connection factory."""
        settings = spark._jvm.PythonUtils.toScalaMap(
            self._access(PERIOD_VERSIONS_TABLE)
        )
        options = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                settings
            )
        )
        connection = self._dialect(spark).createConnectionFactory(options).apply(-1)
        connection.setAutoCommit(False)
        return connection

    def _columns(self, spark: SparkSession, names: Sequence[str]) -> str:
        return ", ".join(map(self._dialect(spark).quoteIdentifier, names))

    def _dialect(self, spark: SparkSession) -> Any:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _access(self, name: str) -> dict[str, str]:
        return {**self.options, "url": self.url, "dbtable": name}


def get_configured_database(spark: SparkSession, trial: str) -> DashboardDatabase:
    """Return the database configured by the session's ``URL_SETTING``.

    If it is unset, a local session falls back to an in-memory Derby database, one per ``trial`` name. That database
    is private to its process, so on a cluster, where each executor would write to its own copy, this raises instead.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return DashboardDatabase(url)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that every executor can reach"
        )
    url = f"jdbc:derby:memory:dashboards-{uuid.uuid5(uuid.NAMESPACE_URL, trial)};create=true"
    return DashboardDatabase(url, connections=4, key_text_type="varchar(32672)")


def _to_published_rows(table: Table, df: DataFrame) -> DataFrame:
    def serialize_columns(names: Iterable[str]) -> Column:
        return F.expr(
            f"to_json(array({', '.join(f'string({name})' for name in names)}))"
        )

    columns = [
        name for name in (*table.key, *table.values) if name not in UNPUBLISHED_COLUMNS
    ]
    filled_df = df.select(*columns).fillna(
        {name: NULL_SENTINELS[name] for name in columns if name in NULL_SENTINELS}
    )
    digest = F.shiftrightunsigned(F.xxhash64(serialize_columns(columns)), 2)
    return filled_df.withColumns(
        {ROW_KEY: F.md5(serialize_columns(table.key)), ROW_DIGEST: digest}
    )


def _differences(table: Table, wanted: DataFrame, held: DataFrame) -> DataFrame:
    old_row = F.col("old")
    is_removed = F.col(ROW_DIGEST).isNull()
    joined_df = wanted.join(
        held.select(ROW_KEY, F.struct(*table.key, ROW_DIGEST).alias("old")),
        ROW_KEY,
        "full",
    )
    return (
        joined_df.filter(~F.col(ROW_DIGEST).eqNullSafe(old_row[ROW_DIGEST]))
        .withColumns({name: F.coalesce(name, old_row[name]) for name in table.key})
        .withColumn(
            "change",
            F.when(old_row.isNull(), "added")
            .when(is_removed, "removed")
            .otherwise("changed"),
        )
        .drop("old")
    )


def _build_period_filter(table: Table, periods: set[str]) -> Column:
    """Build a filter on ``periods`` with simple comparisons that allow both partition pruning and JDBC pushdown."""
    if not table.partitions:
        return F.lit(bool(periods))
    predicate = period_name(table.partitions).isin(sorted(periods))
    partition_specs = [
        dict(segment.split("=") for segment in period.split("/")) for period in periods
    ]
    for name in table.partitions:
        predicate &= F.col(name).isin(
            [
                F.lit(value).cast(table.key[name])
                for value in {spec[name] for spec in partition_specs}
            ]
        )
    return predicate


def _fetch_published_versions(connection: Any, table: Table) -> dict[str, int]:
    return dict(
        _execute_query(
            connection,
            f"SELECT period_name, stamp FROM {PERIOD_VERSIONS_TABLE} WHERE table_name = '{table.name}'",
        )
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _has_table(connection: Any, name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    with _transaction(connection):
        with closing(
            metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            )
        ) as result_set:
            return result_set.next()


def _execute_query(connection: Any, query: str) -> list[tuple]:
    with _transaction(connection), closing(connection.createStatement()) as statement:
        result_set = statement.executeQuery(query)
        rows = []
        while result_set.next():
            rows.append(
                tuple(
                    result_set.getObject(1 + index)
                    for index in range(result_set.getMetaData().getColumnCount())
                )
            )
        return rows


def _commit(connection: Any, *statements: str) -> None:
    with _transaction(connection), closing(connection.createStatement()) as statement:
        for sql in statements:
            statement.executeUpdate(sql)


@contextmanager
def _transaction(connection: Any) -> Iterator[None]:
    try:
        yield
    except BaseException:
        connection.rollback()
        raise
    connection.commit()
