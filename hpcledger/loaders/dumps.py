"""Load the dump files of the four feeds into a store."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hpcledger.errors import require_choice
from hpcledger.functions.periods import with_quarter
from hpcledger.loaders import dimensions, facts, feeds, grants
from hpcledger.loaders.archive import CONTENT_KEY, Archive, get_distinct_new_parts
from hpcledger.loaders.growth import survey_growth
from hpcledger.operators.identity import Directory
from hpcledger.operators.scope import Scope
from hpcledger.runtime import checkpoint, run_concurrently, staged
from hpcledger.settings import DEFAULT_SITE, Site
from hpcledger.sources.account import scan_account_logs
from hpcledger.sources.jobs import scan_job_dumps
from hpcledger.sources.manifest import FILE_VERSION_KEY, list_paths
from hpcledger.sources.parts import (
    PART_BYTES,
    PartReader,
    to_scan_input,
    with_small_batches,
    restore_line_numbers,
    to_single_parts,
)
from hpcledger.sources.quota import scan_quota_logs
from hpcledger.sources.scanning import FILE_COLUMNS, PART_COLUMN, is_accepted
from hpcledger.sources.scans import scan_file_reports
from hpcledger.sources.tables import empty_directory
from hpcledger.store import tables
from hpcledger.store.parquet import Store

logger = logging.getLogger(__name__)

# The fact tables populated by each feed.
FACT_TABLES = {
    "account": (tables.PROJECT_USAGE, tables.SCHEME_USAGE, tables.USER_USAGE),
    "quota": (tables.PROJECT_STORAGE,),
    "scan": (tables.USER_STORAGE,),
    "jobs": (tables.JOBS,),
}
FEEDS = tuple(FACT_TABLES)

# Target input size per task, once there is enough data to give every core at least this much.
TASK_BYTES = 128 * 2**20


@dataclass(frozen=True)
class LoadReport:
    """Counts of accepted and rejected lines or entries in a load and, for job dumps, of new jobs.

    ``hidden`` counts the skipped entries in the input folders: subfolders, and names that start with '.' or '_'.
    """

    feed: str
    found: int
    rejected: int
    new: int | None = None
    hidden: int = 0

    def __str__(self) -> str:
        text = f"{self.feed}: {self.found} entries found, {self.rejected} refused"
        if self.new is not None:
            text += f", {self.new} new, {self.found - self.new} updated or unchanged"
        return (
            f"{text}; passed over {self.hidden} hidden file(s) or subfolder(s)"
            if self.hidden
            else text
        )


class _FeedSpec(NamedTuple):
    scan: Callable[[DataFrame], DataFrame]
    position: str
    whole_file: str
    day: str
    merge: Callable[[DataFrame], int | None]

    @property
    def is_log(self) -> bool:
        return self.position == "line_no"


class DumpLoader:
    """Parses dump files once, quarantines invalid records, merges the valid ones, then archives the files.

    Args:
        store: the store that holds the target tables.
        directory: maps owner and group ids to names. Without one, ids stay numeric.
        site: the site-specific names that rows are attributed to.
        as_of: the end of the wait time for jobs that haven't started; defaults to the time of each load.
        archive: whether to keep a compressed copy of each loaded file in the store. Later loads don't open an
            archived file if its size and modification time are unchanged, and skip it if its content is
            unchanged. Source files are never modified.
        part_bytes: the size of the parts that logs are split into. When a log has grown, only the last loaded
            part and the new parts are parsed and archived.
        growing: whether collectors are still appending to the logs. If so, an unterminated last line is deferred
            to a later load, and only the two ends of the previously read data are re-read. This distinguishes
            log rotation from appends; an edit in the middle is detected only by a load without this setting.
    """

    def __init__(
        self,
        store: Store,
        directory: Directory | None = None,
        site: Site = DEFAULT_SITE,
        as_of: datetime | None = None,
        archive: bool = True,
        part_bytes: int = PART_BYTES,
        growing: bool = False,
    ) -> None:
        if part_bytes <= 0 or part_bytes % 4:
            raise ValueError(
                "part_bytes must be a positive multiple of 4, the width of the widest encoding"
            )
        self.store = store
        self.spark = store.spark
        self.directory = directory or empty_directory(store.spark)
        self.site = site
        self.as_of = as_of
        self.archive = archive
        self.part_bytes = part_bytes
        self.growing = growing
        self._feeds = {
            "account": _FeedSpec(
                scan_account_logs, "line_no", "0", "date(ts)", self._merge_accounts
            ),
            "quota": _FeedSpec(
                scan_quota_logs, "line_no", "0", "date(ts)", self._merge_quotas
            ),
            "scan": _FeedSpec(
                partial(scan_file_reports, site=site),
                "position",
                "0",
                "date(ts)",
                self._merge_scans,
            ),
            "jobs": _FeedSpec(
                _scan_job_observations,
                "job_key",
                "",
                "trunc(date(ctime), 'year')",
                self._merge_jobs,
            ),
        }

    def load_paths(self, feed: str, paths: Sequence[str]) -> LoadReport:
        """Load a feed's plain or gzipped files, given as folders, file paths or glob patterns."""
        return self.load_listed(feed, list_paths(self.spark, paths))

    def load_all(self, paths_by_feed: Mapping[str, Sequence[str]]) -> list[LoadReport]:
        """Load several feeds concurrently. A rerun after an interruption skips files that are already archived."""
        loads = [
            partial(self.load_paths, feed, paths)
            for feed, paths in paths_by_feed.items()
        ]
        return run_concurrently(self.spark, *loads)

    def load_listed(self, feed: str, manifest: DataFrame) -> LoadReport:
        """Load the files of a manifest, in any Unicode encoding, and record each one's status in ``file_verdicts``.

        A non-text file, such as a corrupt compressed file or a zero-filled one, is rejected entirely as 'not_text'.
        It isn't marked as loaded, so the next load retries it.
        """
        is_log = self._feed(feed).is_log
        with Archive(self.store, feed).exclusive():
            loaded_files = self.store.versions(tables.LOADED_FILES).filter(
                F.col("feed") == feed
            )
            pending_files = checkpoint(
                manifest.join(loaded_files, list(FILE_VERSION_KEY), "left_anti")
            )
            length = F.when(~F.col("hidden"), F.col("length"))
            n_hidden, n_files, n_bytes = pending_files.agg(
                F.count_if("hidden"), F.count(length), F.sum(length)
            ).first()
            # Return early, since most scheduled loads find no new files.
            if not n_files:
                return LoadReport(feed, 0, 0, hidden=n_hidden)
            n_tasks = max(
                self.spark.sparkContext.defaultParallelism, n_bytes // TASK_BYTES
            )
            n_tasks = min(n_tasks, n_files + n_bytes // self.part_bytes)
            reader = (
                PartReader(n_tasks, self.part_bytes, self.growing)
                if is_log
                else PartReader(n_tasks)
            )
            read_metadata = (
                partial(survey_growth, self.store, feed, reader)
                if self.follows(feed)
                else reader.survey
            )
            return replace(
                self._load(
                    feed,
                    read_metadata(pending_files.filter("NOT hidden")),
                    reader.fetch,
                ),
                hidden=n_hidden,
            )

    def follows(self, feed: str) -> bool:
        """Return whether a feed's files are treated as append-only logs that are still growing."""
        return self.growing and self._feed(feed).is_log

    def load(self, feed: str, files: DataFrame) -> LoadReport:
        """Load rows of ``file_name``, ``received_at`` and ``content`` (text or bytes), or rows of an archive."""
        archive = Archive(self.store, require_choice("feed", feed, FEEDS))
        if "lead_in" in files.columns:
            parts = files.withColumn("url", F.col("file_name"))
        else:
            parts = with_small_batches(to_single_parts(files)).withColumn(
                "url", F.uuid()
            )
        with archive.exclusive(), staged(
            self.spark, archive.shelved(parts), tables.ARCHIVE.write_options
        ) as staged_parts:

            def fetch(requested_parts: DataFrame) -> DataFrame:
                return Scope(
                    requested_parts, ["url", "digest", "received_at"]
                ).select_from(staged_parts)

            return self._load(feed, staged_parts.drop("content", "text"), fetch)

    def replay(self, feed: str, parts: DataFrame) -> None:
        """Reprocess parts from the store's own archive to restore rows that were deleted from its tables."""
        with staged(self.spark, self._scan(feed, parts)) as parsed_df:
            self._merge(feed, parsed_df)

    def rejects(self, feed: str, files: DataFrame) -> DataFrame:
        """Return the records that loading these files would reject, in the quarantine table's schema."""
        return self._refused(feed, self._scan(feed, to_single_parts(files)))

    def contributions(self, feed: str, files: DataFrame) -> DataFrame:
        """Return each file's size, digest, accepted and rejected counts, and number of stored facts sourced from it.

        The files are read eagerly. Those whose exact content was counted by an earlier load are not parsed again.
        """
        content = F.col("content").cast("binary")
        files = files.withColumns(
            {
                "digest": F.sha2(content, 256),
                "n_bytes": F.length(content).cast("bigint"),
            }
        )
        archived_counts = Archive(
            self.store, require_choice("feed", feed, FEEDS)
        ).file_tallies()
        file_stats = checkpoint(
            files.select(*CONTENT_KEY, "n_bytes").join(
                archived_counts, CONTENT_KEY, "left"
            )
        )
        metric_dfs = [
            file_stats,
            *[
                self.store.read(table).select(
                    "origin.file_name", F.lit(True).alias("stored")
                )
                for table in FACT_TABLES[feed]
            ],
        ]
        uncounted_scope = Scope(
            file_stats.filter("n_accepted IS NULL"), CONTENT_KEY, ready=True
        )
        if not uncounted_scope.is_empty():
            accepted_flag = is_accepted().cast("bigint")
            parsed_df = self._scan(
                feed, to_single_parts(uncounted_scope.select_from(files))
            )
            metric_dfs.append(
                parsed_df.select(
                    "file_name",
                    accepted_flag.alias("n_accepted"),
                    (1 - accepted_flag).alias("n_refused"),
                )
            )
        metrics_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
        )
        summary_df = metrics_df.groupBy("file_name").agg(
            F.max("n_bytes").alias("n_bytes"),
            F.max("digest").alias("sha256"),
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("n_accepted", "n_refused")
            ],
            F.count("stored").alias("n_stored"),
        )
        return summary_df.filter(F.col("sha256").isNotNull())

    def _feed(self, feed: str) -> _FeedSpec:
        return self._feeds[require_choice("feed", feed, FEEDS)]

    def _load(
        self,
        feed: str,
        part_metadata: DataFrame,
        fetch: Callable[[DataFrame], DataFrame],
    ) -> LoadReport:
        """Merge the new parts. Their load metadata is committed last, so an interrupted load is retried."""
        store = self.store
        archive = Archive(self.store, feed)
        parts = archive.recognised(part_metadata)
        loaded_file_writes = (
            [(tables.LOADED_FILES, _get_file_stamps(parts))]
            if self.archive and "modified" in parts.columns
            else []
        )
        if store.has(tables.ARCHIVE_INDEX) and parts.filter("is_new").isEmpty():
            store.append_together(*loaded_file_writes)
            return LoadReport(feed, 0, 0)

        def stage_load_metadata(parsed_df: DataFrame) -> None:
            parts_with_counts = checkpoint(
                archive.tallied(parts, self._tallies(feed, parsed_df))
            )
            metadata_writes = [
                (tables.FILE_VERDICTS, archive.verdicts(parts_with_counts, parts))
            ]
            if self.archive:
                metadata_writes.append(
                    (tables.ARCHIVE_INDEX, get_distinct_new_parts(parts_with_counts))
                )
            metadata_commit.enter_context(
                store.appending(*metadata_writes, *loaded_file_writes)
            )

        with ExitStack() as metadata_commit, ExitStack() as archive_commit:
            contents = fetch(get_distinct_new_parts(parts))
            if self.archive:
                # Parse the staged archive copy, so that the archive holds exactly what was loaded.
                contents = archive_commit.enter_context(
                    store.appending((tables.ARCHIVE, contents))
                )(tables.ARCHIVE)
            with staged(self.spark, self._scan(feed, contents)) as parsed_df:
                steps = partial(self._merge, feed, parsed_df), partial(
                    stage_load_metadata, parsed_df
                )
                report, _ = run_concurrently(self.spark, *steps)
        logger.info("%s", report)
        return report

    def _merge(self, feed: str, parsed_df: DataFrame) -> LoadReport:
        (n_accepted, n_rejected), n_new, _ = run_concurrently(
            self.spark,
            parsed_df.agg(F.count_if(is_accepted()), F.count_if(~is_accepted())).first,
            partial(self._feed(feed).merge, parsed_df.filter(is_accepted())),
            partial(
                self.store.register, tables.REJECTS, self._refused(feed, parsed_df)
            ),
        )
        return LoadReport(feed, n_accepted, n_rejected, n_new)

    def _scan(self, feed: str, parts: DataFrame) -> DataFrame:
        spec = self._feed(feed)
        rows = spec.scan(to_scan_input(parts.filter("is_text")))
        parsed_df = (
            (restore_line_numbers(rows) if spec.is_log else rows)
            .withColumn("digest", F.col(PART_COLUMN)["digest"])
            .drop(PART_COLUMN)
        )
        non_text_parts = parts.filter("NOT is_text AND start_byte = 0")
        rejected_df = non_text_parts.selectExpr(
            *FILE_COLUMNS, "digest", "'not_text' AS verdict", "base64(content) AS raw"
        )
        return parsed_df.unionByName(rejected_df, allowMissingColumns=True)

    def _tallies(self, feed: str, parsed_df: DataFrame) -> DataFrame:
        entries = parsed_df.filter(F.col("verdict") != "not_text")
        return entries.groupBy("file_name", "digest").agg(
            F.count_if(is_accepted()).alias("n_accepted"),
            F.count_if(~is_accepted()).alias("n_refused"),
            F.collect_set(F.when(is_accepted(), F.expr(self._feed(feed).day))).alias(
                "days"
            ),
        )

    def _refused(self, feed: str, parsed_df: DataFrame) -> DataFrame:
        spec = self._feed(feed)
        return parsed_df.filter(~is_accepted()).select(
            F.lit(feed).alias("feed"),
            "file_name",
            F.coalesce(
                F.col(spec.position).cast("string"), F.lit(spec.whole_file)
            ).alias("position"),
            F.col("verdict").alias("reason"),
            F.sha2("raw", 256).alias("digest"),
            "raw",
        )

    def _merge_accounts(self, accepted_df: DataFrame) -> None:
        store = self.store
        reports = feeds.to_account_reports(accepted_df, self.site)
        projects = feeds.to_project_usage_rows(reports, self.site)
        schemes = feeds.to_scheme_rows(reports)
        users = feeds.to_user_usage_rows(reports)
        dimension_names = reports.select(
            "project",
            "system",
            F.explode_outer(F.map_keys("stakeholders")).alias("scheme"),
        )
        queues = projects.withColumns(
            {"chargeweight": F.col("weight"), "reading_id": F.lit(None)}
        )
        run_concurrently(
            self.spark,
            partial(
                grants.USAGE_TRACKER.track,
                store,
                facts.usage_grant_observations(schemes),
            ),
            partial(store.upsert, tables.USER_USAGE, users),
            partial(store.upsert, tables.PROJECT_USAGE, projects),
            partial(store.upsert, tables.SCHEME_USAGE, facts.scheme_usage(schemes)),
            partial(store.register, tables.SYSTEM_QUEUES, queues),
            partial(dimensions.register_names, store, dimension_names),
            partial(dimensions.register_quarters, store, reports),
            partial(dimensions.register_users, store, users, self.directory.users),
        )

    def _merge_quotas(self, accepted_df: DataFrame) -> None:
        store = self.store
        rows = feeds.to_snapshot_rows(accepted_df, self.site)
        observations = facts.storage_grant_observations(rows, self.site)
        run_concurrently(
            self.spark,
            partial(grants.STORAGE_TRACKER.track, store, observations),
            partial(store.upsert, tables.PROJECT_STORAGE, rows),
            partial(dimensions.register_names, store, observations),
            partial(dimensions.register_quarters, store, rows),
        )

    def _merge_scans(self, accepted_df: DataFrame) -> None:
        store = self.store
        rows = feeds.to_user_storage_rows(accepted_df, self.directory, self.site)
        with staged(
            self.spark, rows.select(*tables.USER_STORAGE.columns)
        ) as storage_df:
            run_concurrently(
                self.spark,
                partial(store.upsert, tables.USER_STORAGE, storage_df),
                partial(dimensions.register_names, store, storage_df),
                partial(dimensions.register_quarters, store, storage_df),
                partial(
                    dimensions.register_users, store, storage_df, self.directory.users
                ),
            )

    def _merge_jobs(self, accepted_df: DataFrame) -> int:
        store = self.store
        observations = feeds.dumps_to_job_observations(accepted_df)
        key = list(tables.JOBS.key)
        # This snapshots the table's file list, so the count can run concurrently with the upsert.
        existing_jobs = store.versions(tables.JOBS, Scope(observations, key))
        new_keys = (
            observations.select(*key).distinct().join(existing_jobs, key, "left_anti")
        )
        n_new, *_ = run_concurrently(
            self.spark,
            new_keys.count,
            partial(
                store.upsert,
                tables.JOBS,
                facts.to_job_rows(observations, self.as_of or datetime.now()),
                existing_jobs,
            ),
            partial(
                dimensions.register_job_names, store, observations, self.directory.users
            ),
            partial(
                dimensions.register_quarters, store, with_quarter(observations, "ctime")
            ),
        )
        return n_new


def _scan_job_observations(files: DataFrame) -> DataFrame:
    return scan_job_dumps(files).drop("attributes")


def _get_file_stamps(parts: DataFrame) -> DataFrame:
    """Return the version keys of fully loaded files, which later loads can skip as long as they are unchanged."""
    is_done = F.bool_and(F.col("is_text") & ~F.col("is_cut_short"))
    return (
        parts.groupBy("feed", *FILE_VERSION_KEY)
        .agg(is_done.alias("is_done"))
        .filter("is_done")
    )
