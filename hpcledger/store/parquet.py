"""The accounting tables as Parquet folders under one URL.

A merge compares a batch with what is stored, appends only the rows that change the table, and leaves it to
:meth:`Store.read` to pick each key's winner. Nothing is ever overwritten. So a load writes as much as its
batch rather than as much as the quarter, a crash can't lose stored rows, and a repeated load adds nothing.
:meth:`Store.compact` and :meth:`Store.copy_to` shed the superseded rows.

Any number of programs may work on one store. Each writes its rows aside, in a folder of its own, and then moves the
finished files into the table. That move, and whatever must read before it writes, happens under a lease.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial, reduce, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hpcledger import runtime
from hpcledger.functions.periods import in_periods
from hpcledger.operators.keyed import latest
from hpcledger.operators.scope import Scope, deduplicate_sparse
from hpcledger.runtime import (
    checkpoint,
    copy_folder,
    count_entries,
    exists,
    run_concurrently,
)
from hpcledger.sources.tables import empty_table
from hpcledger.store.generations import GENERATION_COLUMN, Generations, period_name
from hpcledger.store.leases import LeaseManager
from hpcledger.store.tables import TABLES_BY_NAME, ORIGIN_FIELDS, Rule, Table, origin

COMPRESSION = "zstd"

LEASE_SECONDS = 60
LEASE_WAIT_TIMEOUT_SECONDS = 3600


class Store:
    """The tables at ``location``, which is any URL that Spark can write to.

    Other programs take this one for dead once it has been silent for ``lease_seconds``. It waits for them for
    ``patience_seconds`` at a time, and then raises :class:`~hpcledger.errors.StoreBusy`. Reading never waits.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lease_seconds: float = LEASE_SECONDS,
        patience_seconds: float = LEASE_WAIT_TIMEOUT_SECONDS,
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.leases = LeaseManager(
            spark, f"{self.location}/leases", lease_seconds, patience_seconds
        )

    def exclusive(self, name: str) -> AbstractContextManager:
        """A lease that lets one thread of one program at a time work on whatever is called ``name``."""
        return self.leases.hold(name)

    def path(self, table: Table) -> str:
        """The folder of a table."""
        return f"{self.location}/{table.name}"

    def stream_path(self, name: str = "") -> str:
        """The folder in which a stream keeps its progress."""
        return f"{self.location}/streams/{name}"

    def has(self, table: Table) -> bool:
        """Whether a table has been written."""
        return exists(self.spark, self.path(table)) or bool(
            self._generations(table).ceilings
        )

    def read(
        self, table: Table, within: Scope | None = None, whole: bool = False
    ) -> DataFrame:
        """The rows that count, by the table's rule; empty if it hasn't been written.

        ``within`` must be on key columns. Filters that the caller puts on key columns reach the scan too. Compacted
        rows are not shuffled, except for the keys that have been loaded again since.

        A caller that will use the ``whole`` result should say so. All keys are then read now, and only the rows of
        those that are stored more than once are sorted and shuffled.
        """
        generations = self._generations(table)
        winners = _all_winners if whole else _winners
        rows = self._stored(table, generations, within)
        if generations.ceilings:
            sure, contested = _split_by_key_uniqueness(table, generations, rows)
            rows = sure.unionByName(winners(table, contested))
        else:
            rows = winners(table, rows)
        if table.rule is Rule.RECOMPUTED:
            return rows.filter("NOT withdrawn").selectExpr(*table.key, *table.values)
        return rows.selectExpr(*table.columns)

    def versions(self, table: Table, within: Scope | None = None) -> DataFrame:
        """Every row stored at this moment, with the superseded ones that no compaction has shed."""
        return self._stored(table, self._generations(table), within).drop(
            GENERATION_COLUMN
        )

    def versions_since(self, table: Table, rows: DataFrame) -> DataFrame:
        """The :meth:`versions` in the periods of ``rows`` whose ``origin`` isn't less than all of theirs."""
        oldest = ", ".join(
            f"CAST(min(origin).{name} AS string) AS {name}" for name in ORIGIN_FIELDS
        )
        touched = f"collect_set(struct({', '.join(table.partitions)}))"
        partitions, fields = rows.selectExpr(touched, f"struct({oldest})").first()
        bound = {
            name: F.lit(text)
            for name, text in fields.asDict().items()
            if text is not None
        }
        is_recent = _build_origin_pushdown_filter(bound) & (
            F.col("origin") >= origin(**bound)
        )
        return self.versions(table).filter(in_periods(partitions) & is_recent)

    def period_stamps(self, table: Table) -> dict[str, int]:
        """For each period, a number that changes when rows are written to it. No column is read for this."""
        files = (
            self.versions(table)
            .select(period_name(table.partitions), F.input_file_name())
            .toDF("period", "file")
        )
        return dict(
            files.distinct()
            .groupBy("period")
            .agg(F.bit_xor(F.xxhash64("file")))
            .collect()
        )

    def register(self, table: Table, rows: DataFrame) -> None:
        """Add the rows whose key isn't stored yet. Rows that share a key must agree."""
        _require_rule(table, Rule.FIRST_WINS)
        unseen = _winners(table, _cast_to_schema(table, rows))
        with self.exclusive(table.name):
            if self.has(table):
                stored = self.versions(
                    table, Scope(rows, table.lookup) if table.lookup else None
                )
                unseen = checkpoint(unseen.join(stored, list(table.key), "left_anti"))
                # Most loads bring nothing new, and each would still leave an empty file.
                if unseen.isEmpty():
                    return
            self.append(table, unseen)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        rivals: DataFrame | None = None,
        unique: bool = False,
    ) -> None:
        """Merge rows so that each key keeps the one with the greatest ``origin``, whichever load it came in.

        A caller that has read the stored versions of the rows' keys already can pass them as ``rivals``. One that has
        left a single row per key can declare them ``unique``, which spares a sort and a shuffle.
        """
        _require_rule(table, Rule.LATEST_WINS)
        rows = _cast_to_schema(table, rows)
        batch = (rows if unique else _winners(table, rows)).alias("batch")
        if self.has(table):
            stored = self._rivals(table, rows) if rivals is None else rivals
            same_key = " AND ".join(
                f"stored.{name} = batch.{name}" for name in table.key
            )
            is_beaten = F.expr(f"{same_key} AND stored.origin >= batch.origin")
            batch = batch.join(stored.alias("stored"), is_beaten, "left_anti")
        self.append(table, batch)

    def refresh(self, table: Table, rows: DataFrame, within: Scope) -> None:
        """Make ``rows`` all that the table holds ``within`` a scope, withdrawing the rows that they lack."""
        with self.exclusive(table.name):
            self.append(table, self.revisions(table, rows, within))

    def revisions(self, table: Table, rows: DataFrame, within: Scope) -> DataFrame:
        """What :meth:`refresh` would append. The caller must keep other writers out of the scope until it has."""
        _require_rule(table, Rule.RECOMPUTED)
        values = f"struct({', '.join(table.values)})"
        stored = _winners(table, self.versions(table, within))
        before = stored.selectExpr(
            *table.key, "revision", f"IF(withdrawn, NULL, {values}) AS before"
        )
        after = rows.selectExpr(*table.key, f"{values} AS after")
        changes = after.join(before, list(table.key), "full").filter(
            "before IS DISTINCT FROM after"
        )
        bookkeeping = [
            "coalesce(revision, 0) + 1 AS revision",
            "after IS NULL AS withdrawn",
        ]
        return changes.selectExpr(*table.key, "after.*", *bookkeeping)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Write rows that are already known to be new."""
        self.append_together((table, rows))

    def append_together(self, *additions: tuple[Table, DataFrame]) -> None:
        """Write new rows of several tables side by side, and let them join their tables in the order given."""
        with self.appending(*additions):
            pass

    @contextmanager
    def appending(
        self, *additions: tuple[Table, DataFrame]
    ) -> Iterator[Callable[[Table], DataFrame]]:
        """Write new rows aside now. They join their tables, in the order given, if the block ends well.

        The block gets a function that reads them back, so rows that other work needs first are written only once.
        """
        with self._aside() as folder:
            writes = [
                partial(self._write, table, rows, f"{folder}/{table.name}")
                for table, rows in additions
            ]
            run_concurrently(self.spark, *writes)
            yield lambda table: self.spark.read.schema(table.schema).parquet(
                f"{folder}/{table.name}"
            )
            for table, _ in additions:
                pattern = "*/" * len(table.partitions) + "part-*"
                source = f"{folder}/{table.name}"
                self._publish(
                    table,
                    source,
                    runtime.glob_relative_paths(self.spark, source, pattern),
                )

    def remove(
        self, table: Table, unwanted: Scope, derived: Mapping[str, Column] | None = None
    ) -> list[str]:
        """Take every version of the rows in a scope out of a table, which may let superseded rows count again.

        The scope may use ``derived`` columns. The periods that hold such rows are rewritten, and returned.
        """
        period = period_name(table.partitions)
        with self.exclusive(table.name):
            rows = (
                self.versions(table).withColumns(dict(derived))
                if derived
                else self.versions(table)
            )
            periods = sorted(
                name
                for (name,) in unwanted.select_from(rows)
                .select(period)
                .distinct()
                .collect()
            )
            if periods:
                self._rewrite(
                    table,
                    periods,
                    unwanted.exclude_from(rows.filter(period.isin(periods))),
                )
        return periods

    def compact(
        self, tables: Iterable[Table] = TABLES_BY_NAME.values()
    ) -> dict[str, list[str]]:
        """Rewrite each period that has superseded or repeated rows with one row per key, in the order of the keys.

        Returns those periods by table name. Only periods that were loaded since the last compaction are looked at.
        Reads give the same rows throughout, loads wait for one period at most, and a compaction that breaks off can
        be run again. Nothing is removed; see :meth:`stale_folders`.
        """
        done = {}
        for table in filter(self.has, tables):
            unsettled = self._generations(table).unsettled_periods(self.path(table))
            done[table.name] = [
                period for period in unsettled if self._compact_period(table, period)
            ]
        return {name: periods for name, periods in done.items() if periods}

    def stale_folders(self) -> list[str]:
        """The folders that rewrites have replaced. The site may remove them once no earlier read is running."""
        folders = []
        for table in TABLES_BY_NAME.values():
            generations = self._generations(table)
            folders += [f"{self.path(table)}/{period}" for period in generations.floors]
            folders += generations.folders(counting=False)
        return [folder for folder in folders if count_entries(self.spark, folder)]

    def copy_to(self, location: str, tables: Iterable[Table] | None = None) -> "Store":
        """Write a copy of just the rows that count, which any Parquet reader can use and loads can go on in.

        A copy of all tables takes the streams' progress along. Nothing should be loading meanwhile.
        """
        copy = Store(self.spark, location)
        chosen = list(
            filter(self.has, TABLES_BY_NAME.values() if tables is None else tables)
        )
        with_streams = tables is None and exists(self.spark, self.stream_path())
        taken = [table.name for table in chosen if copy.has(table)]
        if taken := taken + ["streams"] * (
            with_streams and exists(self.spark, copy.stream_path())
        ):
            raise FileExistsError(f"{location} already holds {', '.join(taken)}")

        def copy_table(table: Table) -> None:
            copy.append(
                table,
                _exclude_withdrawn(table, _all_winners(table, self.versions(table))),
            )

        run_concurrently(self.spark, *[partial(copy_table, table) for table in chosen])
        if with_streams:
            copy_folder(self.spark, self.stream_path(), copy.stream_path())
        return copy

    def _generations(self, table: Table) -> Generations:
        return Generations(
            self.spark, f"{self.location}/generations/{table.name}", table.partitions
        )

    def _stored(
        self, table: Table, generations: Generations, within: Scope | None
    ) -> DataFrame:
        """The rows of the generations that count. Once a table has marks, each row has its ``GENERATION``."""
        parts = []
        if exists(self.spark, self.path(table)):
            parts.append(self.spark.read.schema(table.schema).parquet(self.path(table)))
        if generations.ceilings:
            schema = f"{table.schema}, {GENERATION_COLUMN} int"
            parts = [
                empty_table(self.spark, schema),
                *(first.withColumn(GENERATION_COLUMN, F.lit(0)) for first in parts),
            ]
            if folders := generations.folders(counting=True):
                parts.append(
                    self.spark.read.schema(schema)
                    .option("basePath", generations.folder)
                    .parquet(*folders)
                )
            parts = [reduce(DataFrame.unionByName, parts).filter(generations.counts())]
        if not parts:
            return empty_table(self.spark, table.schema)
        return parts[0] if within is None else within.select_from(parts[0])

    def _aside(self) -> AbstractContextManager[str]:
        return runtime.scratch_folder(self.spark, "rows", f"{self.location}/incoming")

    def _write(self, table: Table, rows: DataFrame, folder: str) -> None:
        writer = (
            _cast_to_schema(table, rows)
            .write.options(**table.write_options)
            .partitionBy(*table.partitions)
        )
        writer.parquet(folder, compression=COMPRESSION)

    def _publish(self, table: Table, folder: str, parts: Sequence[str]) -> None:
        if not parts:
            if not self.has(table):
                runtime.make_folder(self.spark, self.path(table))
            return
        with self.exclusive(table.name):
            generations = self._generations(table)
            target = (
                generations.path(generations.for_appending())
                if generations.ceilings
                else self.path(table)
            )
            self.leases.confirm()
            runtime.move_part_files(self.spark, folder, target, parts)

    def _compact_period(self, table: Table, period: str) -> bool:
        """Settle a period, and return whether it had to be rewritten for that."""
        is_dead = F.col("withdrawn") if table.rule is Rule.RECOMPUTED else F.lit(False)
        with self.exclusive(table.name):
            rows = self.versions(table).filter(period_name(table.partitions) == period)
            keys = rows.groupBy(*_get_dedup_columns(table)).agg(
                ((F.count("*") > 1) | F.bool_or(is_dead)).alias("untidy")
            )
            if is_untidy := not keys.filter("untidy").isEmpty():
                self._rewrite(table, [period], rows)
            else:
                generations = self._generations(table)
                self.leases.confirm()
                generations.mark(period, generations.for_rewriting() - 1)
        return is_untidy

    def _rewrite(self, table: Table, periods: Sequence[str], rows: DataFrame) -> None:
        """Make the winners of ``rows`` all that the periods hold. The caller has the table's lease."""
        generations = self._generations(table)
        number = generations.for_rewriting()
        order = dict.fromkeys([*table.partitions, *table.key])
        self._write(
            table,
            _exclude_withdrawn(table, _winners(table, rows)).orderBy(*order),
            generations.path(number),
        )
        self.leases.confirm()
        for period in periods:
            generations.mark(period, number)

    def _rivals(self, table: Table, rows: DataFrame) -> DataFrame:
        """The stored rows that could equal or beat one of ``rows``.

        They are looked up by key if the table says so. Otherwise they are those in the rows' partitions that
        aren't older than all of them: none when loads arrive in order, and then nothing stored is shuffled.
        """
        if table.lookup:
            return Scope(rows, table.lookup).narrow(self.versions(table))
        return self.versions_since(table, rows)


def exclusively(update: Callable[..., None]) -> Callable[..., None]:
    """Make an update, whose first argument is a store, run in one program at a time."""

    @wraps(update)
    def under_lease(store: Store, *args: object, **options: object) -> None:
        with store.exclusive(update.__name__):
            update(store, *args, **options)

    return under_lease


def _split_by_key_uniqueness(
    table: Table, generations: Generations, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The rows that are known to be their key's only one, and the others.

    The keys that were added to compacted periods are measured. If they are few enough to broadcast, they pick their
    rivals out of those periods. If not, a join would cost the same shuffle as picking winners from all the rows.
    """
    tidy = rows.filter(generations.is_tidy())
    loose = rows.filter(~generations.is_tidy())
    if not (periods := generations.reopened_periods()):
        return tidy, loose
    is_reopened = period_name(table.partitions).isin(periods)
    settled = tidy.filter(~is_reopened)
    reopened = tidy.filter(is_reopened)
    added = Scope(loose.filter(is_reopened), list(table.key), ready=True)
    if not added.is_small():
        return settled, loose.unionByName(reopened)
    return settled.unionByName(added.exclude_from(reopened)), loose.unionByName(
        added.select_from(reopened)
    )


def _build_origin_pushdown_filter(bound: dict[str, Column]) -> Column:
    """What an origin of at least ``bound`` implies for single fields, by whose statistics Parquet can skip rows."""
    test = F.lit(False)
    for name, kind in ORIGIN_FIELDS.items():
        if name in bound:
            return test | (F.col("origin")[name] >= bound[name].cast(kind))
        test |= F.col("origin")[name].isNotNull()
    return F.lit(True)


def _require_rule(table: Table, rule: Rule) -> None:
    if table.rule is not rule:
        raise ValueError(
            f"Table {table.name} is kept as {table.rule.name}, not {rule.name}"
        )


def _cast_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    values = {
        name: f"nvl({name}, raise_error('{table.name}.{name} must not be null'))"
        for name in table.required
    }
    casts = [
        f"CAST({values.get(name, name)} AS {kind}) AS {name}"
        for name, kind in table.columns.items()
    ]
    return rows.selectExpr(*casts)


def _get_dedup_columns(table: Table) -> list[str]:
    return [*table.key, "origin"] if table.rule is Rule.ALL_COUNT else list(table.key)


def _exclude_withdrawn(table: Table, winners: DataFrame) -> DataFrame:
    """The winners that aren't withdrawn, with their bookkeeping."""
    return winners.filter("NOT withdrawn") if table.rule is Rule.RECOMPUTED else winners


def _all_winners(table: Table, stored: DataFrame) -> DataFrame:
    """The winners of stored rows. A load writes each of its facts once, and few of them come again in a later one."""
    if "origin" not in table.columns or not table.values:
        return _winners(table, stored)
    return deduplicate_sparse(
        stored, _get_dedup_columns(table), partial(_winners, table)
    )


def _winners(table: Table, rows: DataFrame) -> DataFrame:
    key = list(table.key)
    if table.rule is Rule.LATEST_WINS:
        return latest(rows, key, "origin")
    if table.rule is Rule.RECOMPUTED:
        return latest(rows, key, "revision")
    # A write that broke off and was run again can leave copies behind.
    return rows.dropDuplicates(_get_dedup_columns(table))
