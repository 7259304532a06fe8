"""Roll back dump files that were delivered in error, so that the store reads as if they had never been loaded.

A merge keeps only the latest row per key, so rows that a file overwrote are recovered from the archive. The index
lists the days that each part covers, and only the parts that share a day with the withdrawn ones are decoded again.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hpcledger.errors import require_choice
from hpcledger.functions.periods import QUARTER_COLUMNS, with_quarter
from hpcledger.loaders.archive import DELIVERY_KEY, Archive
from hpcledger.loaders.dumps import FACT_TABLES, DumpLoader
from hpcledger.loaders.grants import TRACKERS
from hpcledger.operators.scope import Scope
from hpcledger.runtime import checkpoint, run_concurrently
from hpcledger.store import tables

logger = logging.getLogger(__name__)


def withdraw_dumps(
    loader: DumpLoader,
    feed: str,
    file_names: DataFrame | Sequence[str],
    ticket: str | None = None,
) -> int:
    """Withdraw a feed's archived files, given by name or in a ``file_name`` column, and return the file count.

    Deletes their facts, observations and quarantine rows, restores the measures and job states that they overwrote,
    and rebuilds grant histories. Dimension members are kept, and only the affected periods are rewritten. Readers
    may miss the affected rows until the rollback completes. Names that are not in the archive are skipped.

    The ``withdrawals`` table records the files under ``ticket``, an idempotency key that defaults to a digest of the
    names. Retrying with the same ticket resumes an interrupted withdrawal and is a no-op for a finished one, so it
    never removes a corrected file loaded later under the same name. The withdrawn content itself is not reloaded.
    """
    store = loader.store
    archive = Archive(loader.store, require_choice("feed", feed, FACT_TABLES))
    if not isinstance(file_names, DataFrame):
        file_names = store.spark.createDataFrame(
            [(name,) for name in file_names], "file_name string"
        )
    file_names = checkpoint(archive.shelved(file_names.select("file_name").distinct()))
    digest, n_requested = file_names.agg(
        F.hex(F.bit_xor(F.xxhash64("file_name"))), F.count("*")
    ).first()
    ticket = F.lit(ticket or digest).cast("string")

    def record_state(state: str, parts: DataFrame) -> None:
        log_entries = parts.withColumns(
            {"ticket": ticket, "state": F.lit(state), "noted_at": F.localtimestamp()}
        )
        # Write a single file so that the append is atomic.
        store.append(tables.WITHDRAWALS, log_entries.repartition(1))

    def read_withdrawal_log() -> DataFrame:
        return store.versions(tables.WITHDRAWALS).filter(
            (F.col("feed") == feed) & (F.col("ticket") == ticket)
        )

    with archive.exclusive():
        if read_withdrawal_log().isEmpty():
            record_state("begun", archive.index(file_names))
        parts = read_withdrawal_log()
        n_files, is_finished = parts.agg(
            F.count_distinct("file_name"), F.bool_or(F.expr("state = 'finished'"))
        ).first()
        if n_files < n_requested:
            logger.warning(
                "The archive lacks %d of the %s files to withdraw",
                n_requested - n_files,
                feed,
            )
        if n_files and not is_finished:
            _roll_back_parts(loader, archive, archive.shelved(parts))
            record_state("finished", parts)
    return n_files


def _roll_back_parts(loader: DumpLoader, archive: Archive, parts: DataFrame) -> None:
    """Roll back ``parts``. Every step is idempotent and does not depend on data that an earlier step deletes."""
    store = loader.store
    feed = archive.feed
    tracker = TRACKERS.get(archive.feed)
    file_scope = Scope(parts, ["feed", "file_name"], ready=True)
    lineage_columns = {"feed": F.lit(feed), "file_name": F.col("origin.file_name")}
    target_tables = [*FACT_TABLES[feed], *([tracker.log] if tracker else [])]
    delete_steps = [
        partial(store.remove, table, file_scope, lineage_columns)
        for table in target_tables
    ]
    run_concurrently(
        store.spark, partial(store.remove, tables.REJECTS, file_scope), *delete_steps
    )

    days = parts.select(F.explode("days").alias("day"))
    remaining_parts = archive.index()
    same_day_parts = Scope(days, ["day"]).select_from(
        remaining_parts.withColumn("day", F.explode("days"))
    )
    same_name_parts = file_scope.select_from(remaining_parts)
    loader.replay(
        feed,
        archive.contents(
            same_day_parts.select(*DELIVERY_KEY).union(
                same_name_parts.select(*DELIVERY_KEY)
            )
        ),
    )
    if tracker:
        tracker.rebuild(store, Scope(with_quarter(days, "day"), QUARTER_COLUMNS))

    withdrawn_scope = archive.names(
        checkpoint(parts.join(same_name_parts, "file_name", "left_anti"))
    )
    verdicts = store.read(tables.FILE_VERDICTS, withdrawn_scope).withColumn(
        "verdict", F.lit("withdrawn")
    )
    store.refresh(tables.FILE_VERDICTS, verdicts, withdrawn_scope)
