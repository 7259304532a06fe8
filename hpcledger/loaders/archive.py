"""Archive of a feed's ingested files: their raw bytes, an index, and a load status (verdict) per file.

The index has one narrow row per archived part. It is partitioned by ``shelf``, which is derived from the file name
alone: the month in the name, or a hash of the name if there is none. A batch reads only the partitions of its own
file names, so the amount it scans doesn't grow with the store's history.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hpcledger.operators.keyed import join_lookup, latest
from hpcledger.operators.scope import Scope
from hpcledger.runtime import checkpoint
from hpcledger.sources.files import unpack_dump_files
from hpcledger.store import tables
from hpcledger.store.parquet import Store

# Number of hash partitions for file names that contain no month.
N_HASH_PARTITIONS = 32

# Matches a year and month, such as 2024-01 or 202401.
_MONTH_PATTERN = r"(?<![0-9])(19|20)[0-9]{2}-?(0[1-9]|1[0-2])"

# Keys that identify a part's content and a single delivery of that content.
CONTENT_KEY = ["file_name", "digest"]
DELIVERY_KEY = [*CONTENT_KEY, "received_at"]

_COUNT_COLUMNS = ("n_accepted", "n_refused")


def shelf() -> Column:
    """Derive the ``shelf`` partition value from ``file_name``. There are at most 2,432 distinct values."""
    month = F.replace(F.regexp_substr("file_name", F.lit(_MONTH_PATTERN)), F.lit("-"))
    return F.coalesce(
        F.concat(F.lit("m"), month),
        F.format_string("h%02d", F.crc32("file_name") % N_HASH_PARTITIONS),
    )


class Archive:
    """The files that a store has ingested for one ``feed``."""

    def __init__(self, store: Store, feed: str) -> None:
        self.store, self.feed = store, feed

    def exclusive(self) -> AbstractContextManager:
        """Return the exclusive lease that serialises loads and withdrawals of this feed's files."""
        return self.store.exclusive(f"files-of-{self.feed}")

    def shelved(self, files: DataFrame) -> DataFrame:
        """Add the ``feed`` and ``shelf`` partition columns."""
        return files.withColumns({"feed": F.lit(self.feed), "shelf": shelf()})

    def index(self, files: DataFrame | None = None) -> DataFrame:
        """Return the archived parts that aren't withdrawn.

        If given, ``files`` limits the result to those files and must have the partition columns.
        """
        parts = self._own(tables.ARCHIVE_INDEX)
        if files is not None:
            parts = self.names(files).select_from(parts)
        return join_lookup(
            parts,
            self._own(tables.WITHDRAWALS).select(*DELIVERY_KEY),
            DELIVERY_KEY,
            "left_anti",
        )

    def names(self, files: DataFrame) -> Scope:
        """Return a scope for ``files``, which must have the partition columns and be cheap to re-read."""
        return Scope(
            files, list(tables.FILE_VERDICTS.key), ready=True, listed=["feed", "shelf"]
        )

    def contents(self, parts: DataFrame) -> DataFrame:
        """Return the archived rows, including content, for the given index entries."""
        return Scope(parts, DELIVERY_KEY).select_from(self._own(tables.ARCHIVE))

    def export(self, folder: str) -> None:
        """Export the latest version of each non-withdrawn file as gzip. Loading the export rebuilds a store."""
        current_parts = self.contents(_get_current_parts(self.index())).dropDuplicates(
            ["file_name", "start_byte"]
        )
        unpack_dump_files(current_parts, folder, compress=True, order=["start_byte"])

    def recognised(self, parts: DataFrame) -> DataFrame:
        """Flag each incoming part with ``is_new``, and add the stored counts to parts that are already archived.

        A withdrawn file that is redelivered unchanged is not considered new.
        """
        parts = checkpoint(self.shelved(parts))
        if not self.store.has(tables.ARCHIVE_INDEX):
            return parts.withColumns(
                {
                    "is_new": F.lit(True),
                    **dict.fromkeys(_COUNT_COLUMNS, F.lit(None).cast("bigint")),
                }
            )
        stored_counts = (
            self.index(parts)
            .groupBy(*CONTENT_KEY)
            .agg(*[F.max(name).alias(name) for name in _COUNT_COLUMNS])
        )
        parts = parts.join(stored_counts, CONTENT_KEY, "left")
        is_new = F.col("n_accepted").isNull()
        if self.store.has(tables.WITHDRAWALS):
            withdrawn = (
                self._own(tables.WITHDRAWALS)
                .select(*CONTENT_KEY, F.lit(True).alias("unwanted"))
                .distinct()
            )
            parts = parts.join(withdrawn, CONTENT_KEY, "left")
            is_new &= F.bool_or(F.col("unwanted").isNull()).over(
                Window.partitionBy("url")
            )
        return checkpoint(parts.withColumn("is_new", is_new))

    def tallied(self, parts: DataFrame, scan_stats: DataFrame) -> DataFrame:
        """Add the scan's accepted and refused counts and ``days`` to the new parts from :meth:`recognised`."""
        stats = scan_stats.select(
            *CONTENT_KEY, "days", F.struct(*_COUNT_COLUMNS).alias("found")
        )
        counts = {
            name: F.coalesce(name, f"found.{name}", F.lit(0)) for name in _COUNT_COLUMNS
        }
        return parts.join(stats, CONTENT_KEY, "left").withColumns(counts).drop("found")

    def file_tallies(self) -> DataFrame:
        """Return the accepted and refused counts of each single-part file, whose ``digest`` is the file's SHA-256.

        A non-text file counts as one refused record.
        """
        index = self._own(tables.ARCHIVE_INDEX)
        non_text_counts = (
            self._own(tables.ARCHIVE)
            .filter("NOT is_text")
            .selectExpr(*CONTENT_KEY, "0L", "1L")
        )
        counts = index.select(*CONTENT_KEY, *_COUNT_COLUMNS).union(non_text_counts)
        single_part_counts = counts.join(
            index.filter("start_byte > 0").select("file_name"), "file_name", "left_anti"
        )
        return single_part_counts.groupBy(*CONTENT_KEY).agg(
            *[F.max(name).alias(name) for name in _COUNT_COLUMNS]
        )

    def verdicts(self, parts_with_counts: DataFrame, parts: DataFrame) -> DataFrame:
        """Return revisions that set one verdict per file with new ``parts``, based on all parts of its latest version."""
        files = (
            _get_current_parts(
                join_lookup(
                    parts_with_counts,
                    parts.filter("is_new").select("url"),
                    ["url"],
                    "left_semi",
                )
            )
            .groupBy(*tables.FILE_VERDICTS.key)
            .agg(
                F.max(F.when(F.col("is_text"), F.col("encoding"))).alias("encoding"),
                *[
                    F.sum(name).alias(name)
                    for name in ("n_bytes", "n_chars", *_COUNT_COLUMNS)
                ],
            )
        )
        n_accepted, n_refused = map(F.col, _COUNT_COLUMNS)
        verdict = (
            F.when(F.col("n_chars") == 0, "empty")
            .when(F.col("encoding").isNull(), "not_text")
            .when(n_accepted + n_refused == 0, "no_entries")
            .when(n_accepted == 0, "refused")
            .when(n_refused > 0, "partial")
            .otherwise("loaded")
        )
        scope = self.names(parts.filter("is_new"))
        return self.store.revisions(
            tables.FILE_VERDICTS, files.withColumn("verdict", verdict), scope
        )

    def _own(self, table: tables.Table) -> DataFrame:
        return self.store.versions(table).filter(F.col("feed") == self.feed)


def get_distinct_new_parts(parts: DataFrame) -> DataFrame:
    """Return the parts flagged ``is_new``, deduplicated by content key across the files of a batch."""
    return latest(parts.filter("is_new"), CONTENT_KEY, "received_at", "url")


def _get_current_parts(parts: DataFrame) -> DataFrame:
    """Return the parts of each file's current version. A delivery supersedes everything from its first part onwards."""
    file_window = Window.partitionBy("file_name").orderBy(
        "start_byte", F.desc("received_at"), F.desc("digest")
    )
    is_latest = F.col("received_at") >= F.max("received_at").over(file_window)
    is_first_at_offset = ~F.col("start_byte").eqNullSafe(
        F.lag("start_byte").over(file_window)
    )
    return (
        parts.withColumn("counts", is_latest & is_first_at_offset)
        .filter("counts")
        .drop("counts")
    )
