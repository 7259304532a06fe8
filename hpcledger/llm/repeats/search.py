"""Exact substring deduplication: find every byte covered by a passage that also occurs earlier.

A suffix array would sort all suffixes in full. Finding repeats of a given length only requires sorting to that
depth, so this uses a most-significant-digit (MSD) radix sort: a shuffle partitions the suffixes into buckets by their
first digit, and tasks sort each bucket on the remaining digits. It compares bytes, not hashes, so the result is exact.

Bucket sizes are computed before the shuffle to handle skew. A skewed bucket is salted into normal-sized slices.
Repeats within a slice are resolved there, and each slice's first occurrences are re-sorted with a finer first digit.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.llm.batches import find_run_starts, utf8
from hpcledger.llm.columns import bind_once
from hpcledger.llm.repeats.radix import (
    Pieces,
    cut,
    flatten_binary,
    ranges,
    find_repeated_windows,
)
from hpcledger.llm.tables import (
    SHUFFLE_CLEANUP_CONF,
    Materialiser,
    scratch_tables,
    materialise_parquet,
)
from hpcledger.operators.keyed import make_unique_column_name
from hpcledger.runtime import rebind_to_session, make_unique_folder_path, clone_session

# A bucket larger than this multiple of the target size is considered skewed and is split into slices.
SKEW_FACTOR = 4

# Broadcast the skewed buckets table up to this many rows; use a shuffle join above that.
MAX_BROADCAST_BUCKETS = 1_000_000

# Unique key and sort order of a document. The digest only breaks ties between texts with the same id.
_DOCUMENT_KEY = ["id", "digest"]


@dataclass(frozen=True)
class SuffixSort:
    """Minimum repeat length and partitioning settings for the suffix sort. Only ``length`` affects the result.

    Attributes:
        length: minimum length in bytes for a passage to count as a repeat.
        bucket_bytes: target average bucket size in bytes. A task holds one bucket in memory at a time.
        waves: number of sequential passes over which the buckets are sorted. Each wave re-reads the texts but
            needs only its share of the shuffle space, which totals about four times the input size.
    """

    length: int = 100
    bucket_bytes: int = 2**20
    waves: int = 2

    def __post_init__(self) -> None:
        if self.length < 1 or self.waves < 1 or self.bucket_bytes < 8 * self.length:
            raise ValueError(
                "length and waves must be positive, and bucket_bytes at least 8 * length"
            )


def with_repeated_passages(
    docs: DataFrame,
    config: SuffixSort = SuffixSort(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``repeats`` (the maximal runs of repeated bytes) and ``kept_bytes`` (the remaining bytes, concatenated).

    A byte of the UTF-8 text is repeated if it is covered by a substring of ``config.length`` bytes that also starts
    earlier, either in a document with a smaller id or at a lower offset in the same document. Runs have a zero-based
    ``start`` and an exclusive ``end``. Substrings never span documents, and are matched against the original input,
    not the deduplicated text.

    The output has one row per input row. Null, empty and short texts have no repeats, and long texts are never
    truncated. Null ids sort last, and texts with the same id are ordered by text hash. Rows with the same id and
    text are treated as one document and get the same result. Other columns pass through, but existing ``repeats``
    and ``kept_bytes`` columns are overwritten.
    """
    spark = docs.sparkSession
    key_exprs = [F.col(id_column), F.xxhash64(utf8(text_column))]
    texts = docs.select(*key_exprs, F.lit(0), utf8(text_column)).toDF(
        *_DOCUMENT_KEY, "start", "bytes"
    )
    session = clone_session(spark, SHUFFLE_CLEANUP_CONF)
    with scratch_tables(session, "suffix-sort") as materialise:
        repeats = _find_repeats(rebind_to_session(session, texts), config, materialise)
        runs_by_doc = repeats.groupBy(*_DOCUMENT_KEY).agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")
        )
        merged = materialise_parquet(
            runs_by_doc.withColumn("runs", bind_once(F.col("runs"), _merge_runs)),
            make_unique_folder_path(spark, "repeats"),
        )

    temp_column = make_unique_column_name(docs, "found")
    join_condition = [
        expr.eqNullSafe(F.col(temp_column)[name])
        for name, expr in zip(_DOCUMENT_KEY, key_exprs, strict=True)
    ]
    joined = docs.join(
        rebind_to_session(spark, merged).select(F.struct("*").alias(temp_column)),
        join_condition,
        "left",
    )
    runs = F.coalesce(F.col(temp_column)["runs"], F.array())
    return joined.withColumns(
        {"repeats": runs, "kept_bytes": _remove_runs(utf8(text_column), runs)}
    ).drop(temp_column)


def drop_repeated_passages(
    docs: DataFrame,
    config: SuffixSort = SuffixSort(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the passages found by :func:`with_repeated_passages` from the texts, keeping all rows and columns.

    A multi-byte character that partly overlaps a repeat is removed entirely. Texts without repeats, including
    nulls, are unchanged.
    """
    packed = docs.select(F.col(id_column), F.col(text_column), F.struct("*")).toDF(
        "doc_id", "text", "row"
    )
    kept_bytes = _remove_runs(
        utf8("text"), _align_to_char_boundaries(utf8("text"), F.col("repeats"))
    )
    text = F.when(F.size("repeats") > 0, kept_bytes.cast("string")).otherwise(
        F.col("text")
    )
    cleaned = with_repeated_passages(packed, config).select(
        F.col("row").withField(text_column, text).alias("row")
    )
    return cleaned.select("row.*")


def _find_repeats(
    segments: DataFrame, config: SuffixSort, materialise: Materialiser
) -> DataFrame:
    """Return the ``start`` and ``end`` of each run of repeated windows. A window belongs to at most one run."""
    repeat_dfs = [
        segments.select(*_DOCUMENT_KEY, "start", F.col("start").alias("end")).limit(0)
    ]
    for number in itertools.count():
        sizes = segments.groupBy(
            *_DOCUMENT_KEY, "start", F.length("bytes").alias("size")
        ).count()
        n_bytes, max_copies = sizes.agg(F.sum("size"), F.max("count")).first()
        if not n_bytes:
            break
        if max_copies > 1:
            segments = materialise(segments.distinct())
        round_result = _SortRound(config, number, n_bytes).run(segments, materialise)
        repeat_dfs.append(round_result.filter(F.col("bytes").isNull()).drop("bytes"))
        segments = round_result.filter(F.col("bytes").isNotNull()).drop("end")
    return reduce(DataFrame.unionByName, repeat_dfs)


class _SortRound:
    """One round of sorting the windows of text segments. The anchor length doubles each round, up to the window length."""

    def __init__(self, config: SuffixSort, number: int, n_bytes: int) -> None:
        self.sort, self.number = config, number
        self.anchor_length = min(
            max(config.length // 3 - 1, 1) * 2**number, config.length
        )
        windows_per_piece = (config.length - self.anchor_length + 2) / 2
        self.n_buckets = (
            int(n_bytes * (1 + config.length / windows_per_piece) / config.bucket_bytes)
            + 1
        )
        self.n_waves = min(config.waves, self.n_buckets)

    def run(self, segments: DataFrame, materialise: Materialiser) -> DataFrame:
        """Return runs of repeated windows (null ``bytes``) and runs left unresolved by their slice (with ``bytes``)."""
        position_ddl = segments.drop("bytes").schema.toNullable().toDDL()
        sizes = segments.select("bytes").mapInArrow(
            self._measure, "bucket bigint, size bigint"
        )
        slice_counts = sizes.groupBy("bucket").agg(
            F.ceil(F.sum("size") / self.sort.bucket_bytes).alias("slices")
        )
        skewed_buckets = materialise(slice_counts.filter(F.col("slices") > SKEW_FACTOR))
        if skewed_buckets.count() <= MAX_BROADCAST_BUCKETS:
            skewed_buckets = F.broadcast(skewed_buckets)

        def sort_wave(wave: int) -> DataFrame:
            schema = f"{position_ddl}, bytes binary, anchor bigint, periodic boolean"
            pieces = segments.mapInArrow(
                lambda batches: self._deal(batches, wave), schema
            )
            bucketed = pieces.withColumn(
                "bucket", F.col("anchor") % self.n_buckets
            ).join(skewed_buckets, "bucket", "left")
            salted = bucketed.withColumn(
                "slice", F.pmod(F.xxhash64(*_DOCUMENT_KEY, "start"), "slices")
            ).drop("slices")
            buckets = salted.groupBy("bucket", "slice")
            return materialise(
                buckets.applyInArrow(
                    lambda group: self._settle(group),
                    f"{position_ddl}, `end` int, bytes binary",
                )
            )

        return reduce(DataFrame.unionByName, map(sort_wave, range(self.n_waves)))

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Pieces]:
        """Split the text into pieces, yielding them in batches that cover about a megabyte of text."""
        chunks = cut(data, offsets, self.sort.length, self.anchor_length, self.number)
        while chunk_batch := list(itertools.islice(chunks, 32)):
            yield Pieces(*map(np.concatenate, zip(*chunk_batch, strict=True)))

    def _measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pieces in self._cut(*flatten_binary(batch["bytes"])):
                yield pa.record_batch(
                    {
                        "bucket": pieces.anchor % self.n_buckets,
                        "size": pieces.end - pieces.start,
                    }
                )

    def _deal(
        self, batches: Iterator[pa.RecordBatch], wave: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_binary(batch["bytes"])
            text, shift = memoryview(data), batch["start"].to_numpy() - offsets[:-1]
            for pieces in self._cut(data, offsets):
                in_wave = pieces.anchor % self.n_buckets % self.n_waves == wave
                row_indices, starts, ends, anchors, periodic = (
                    column[in_wave] for column in pieces
                )
                piece_bytes = [
                    text[start:end].tobytes()
                    for start, end in zip(starts.tolist(), ends.tolist())
                ]
                yield pa.record_batch(
                    {name: batch[name].take(row_indices) for name in _DOCUMENT_KEY}
                    | {
                        "start": pa.array(starts + shift[row_indices], pa.int32()),
                        "bytes": pa.array(piece_bytes, pa.binary()),
                    }
                    | {"anchor": anchors, "periodic": periodic}
                )

    def _settle(self, pieces: pa.Table) -> pa.Table:
        pieces, length = (
            pieces.sort_by([(name, "ascending") for name in (*_DOCUMENT_KEY, "start")]),
            self.sort.length,
        )
        data, offsets = flatten_binary(pieces["bytes"].combine_chunks())
        shift = pieces["start"].to_numpy() - offsets[:-1]

        def build_runs(windows: np.ndarray, with_bytes: bool) -> pa.Table:
            run_indices = find_run_starts(windows - np.arange(len(windows)))
            starts = windows[run_indices]
            ends = starts + np.diff(run_indices, append=len(windows)) + length - 1
            row_indices = np.searchsorted(offsets, starts, side="right") - 1
            texts = [
                data[start:end].tobytes() if with_bytes else None
                for start, end in zip(starts, ends)
            ]
            return pa.table(
                {name: pieces[name].take(row_indices) for name in _DOCUMENT_KEY}
                | {
                    name: pa.array(positions + shift[row_indices], pa.int32())
                    for name, positions in (("start", starts), ("end", ends))
                }
                | {"bytes": pa.array(texts, pa.binary())}
            )

        repeated = find_repeated_windows(
            data,
            offsets,
            pieces["anchor"].to_numpy(),
            pieces["periodic"].to_numpy(),
            length,
        )
        if not pieces["slice"][0].is_valid:
            return build_runs(repeated, with_bytes=False)
        unresolved = np.setdiff1d(
            ranges(offsets[:-1], np.diff(offsets) - length + 1),
            repeated,
            assume_unique=True,
        )
        return pa.concat_tables(
            [
                build_runs(repeated, with_bytes=False),
                build_runs(unresolved, with_bytes=True),
            ]
        )


def _merge_runs(runs: Column) -> Column:
    """Merge adjacent or overlapping runs. Both the starts and the ends must be in ascending order."""
    first_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            run["start"] > F.get(runs, i - 1)["end"], F.lit(True)
        ),
    )
    last_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            run["end"] < F.get(runs, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )


def _align_to_char_boundaries(text: Column, runs: Column) -> Column:
    def find_boundary(data: Column, offset: Column, step: int) -> Column:
        candidates = [offset + step * distance for distance in range(4)]
        continuation_flags = [
            F.substring(data, pos + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
            for pos in candidates
        ]
        return F.coalesce(
            *[
                F.when(~is_continuation, pos)
                for is_continuation, pos in zip(
                    continuation_flags, candidates, strict=True
                )
            ],
            offset,
        )

    def expand_run(data: Column, run: Column) -> Column:
        return F.struct(
            find_boundary(data, run["start"], -1).alias("start"),
            find_boundary(data, run["end"], 1).alias("end"),
        )

    return bind_once(
        text, lambda data: F.transform(runs, lambda run: expand_run(data, run))
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(runs["end"], 0)
        ends = F.array_append(runs["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(bind_once(text, extract_gaps), "").cast("binary")
