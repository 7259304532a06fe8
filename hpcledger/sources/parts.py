"""Read dump files as *parts*: line-aligned chunks that any task can decode independently.

A small file is a single part. A large log is split at the first line ending after every multiple of the part size, so
appending to a log changes only its last existing part. Files are read in two passes. The *survey* pass collects each
part's metadata without retaining its content, and a prefix scan over that metadata adds context from preceding parts:

- ``lines_before`` is the offset that converts the part's line numbers to file line numbers;
- ``lead_in`` holds a few synthetic lines that restore the snapshot and table open at the start of the part;
- ``digest`` is a cumulative hash of the file up to the part's end; for a first part, the SHA-256 of its bytes.

The *fetch* pass then reads only the required parts, so file content is never joined or shuffled.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hpcledger.functions.parsing import log_time
from hpcledger.functions.periods import add_seconds, timestamp_ntz_literal
from hpcledger.runtime import rebind_to_session, clone_session
from hpcledger.sources.encodings import (
    CHAR_COUNT_COLUMNS,
    HEAD_BYTES,
    BOM,
    UTF8,
    decode,
    detect_encoding,
    is_text,
)
from hpcledger.sources.logs import BANNER
from hpcledger.sources.manifest import (
    GZIP_SUFFIX,
    EMBEDDED_NAME_SUFFIX,
    FILE_VERSION_KEY,
    Dump,
    StorageClient,
)
from hpcledger.sources.quota import HEADER_END, HEADER_START, SEPARATOR_LINE
from hpcledger.sources.scanning import FILE_COLUMNS, PART_COLUMN

PART_BYTES = 4 * 2**20

# Longer stretches without a line ending, such as a zero-filled file, are split mid-line.
MAX_LINE_BYTES = 64 * 2**20

# A task flushes its buffered rows once their content reaches this size.
MAX_BATCH_BYTES = 8 * 2**20

# Each row is a whole file, so Spark's default batches of thousands of rows would hold a task's entire input.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}

# Marker lines determine how subsequent lines are parsed.
_MARKER_LINE_PATTERNS = {
    "banner": BANNER,
    "header": rf"[ \t]*{HEADER_START}.*{HEADER_END}[ \t]*$",
    "rule": SEPARATOR_LINE,
}

# Upper bound on the length of a parseable timestamp.
_MAX_TIMESTAMP_LENGTH = 1000

_PART_STATS_SCHEMA = "n_bytes bigint, checksum string, encoding string, n_chars bigint, n_nul bigint, n_stray bigint"
_PART_METADATA_SCHEMA = f"""
    url string, length bigint, modified bigint, number bigint, file_name string, is_gzip boolean, base bigint,
    start_byte bigint, is_cut_short boolean, {_PART_STATS_SCHEMA},
    n_lines bigint, banner bigint, header bigint, rule bigint, stamp string, first_line string"""
_CONTENT_SCHEMA = "content binary, text string"


@dataclass(frozen=True)
class PartReader:
    """Reads the files of a manifest in ``n_tasks`` tasks.

    Attributes:
        part_bytes: approximate part size in bytes; must be a multiple of 4. If None, each file is a single part.
        growing: whether the files may still be being written. If so, an unterminated last line is dropped.
    """

    n_tasks: int
    part_bytes: int | None = None
    growing: bool = False

    def survey(self, manifest_df: DataFrame) -> DataFrame:
        """Return metadata for every part of every file, including context from preceding parts."""
        return with_part_context(self.describe(self.ranges(manifest_df)))

    def ranges(self, manifest_df: DataFrame) -> DataFrame:
        """Return one row per byte range of each file, indexed by ``number`` (null for non-splittable files)."""
        range_index = F.lit(None).cast("bigint")
        if self.part_bytes:
            is_unsplittable = F.col("url").endswith(GZIP_SUFFIX) | F.col(
                "url"
            ).endswith(EMBEDDED_NAME_SUFFIX)
            range_indices = F.sequence(
                F.lit(0), F.expr(f"greatest(length - 1, 0) DIV {self.part_bytes}")
            )
            range_index = F.explode_outer(F.when(~is_unsplittable, range_indices))
        return manifest_df.select(*FILE_VERSION_KEY, range_index.alias("number"))

    def describe(self, ranges_df: DataFrame) -> DataFrame:
        """Compute metadata for the parts in the given byte ranges, each independently of the others."""
        schema = StructType.fromDDL(_PART_METADATA_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def describe_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            storage = StorageClient()
            parts = (
                row | part
                for row in _rows(batches)
                for part in self._described(storage, row)
            )
            return _to_record_batches(parts, arrow_schema)

        return ranges_df.repartition(self.n_tasks, "url", "number").mapInArrow(
            describe_batches, schema
        )

    def fetch(self, parts_df: DataFrame) -> DataFrame:
        """Add each surveyed part's bytes as ``content``, plus the decoded ``text`` if the encoding isn't UTF-8."""
        split_key = F.when(~F.col("is_gzip"), F.col("start_byte"))
        partitioned_df = parts_df.repartition(
            self.n_tasks, "url", split_key
        ).sortWithinPartitions("url", "start_byte")
        schema = StructType(
            parts_df.schema.toNullable().fields
            + StructType.fromDDL(_CONTENT_SCHEMA).fields
        )
        arrow_schema = to_arrow_schema(schema)
        return partitioned_df.mapInArrow(
            lambda batches: _to_record_batches(
                _fetch_parts(_rows(batches)), arrow_schema
            ),
            schema,
        )

    def whole(self, manifest_df: DataFrame) -> DataFrame:
        """Read each file's name, arrival time and ``content``. Skips the survey, so each file is opened only once."""
        schema = StructType.fromDDL("file_name string, modified bigint, content binary")
        arrow_schema = to_arrow_schema(schema)
        partitioned_df = manifest_df.select(*FILE_VERSION_KEY).repartition(
            self.n_tasks, "url"
        )
        files_df = partitioned_df.mapInArrow(
            lambda batches: _to_record_batches(
                _read_whole_files(_rows(batches)), arrow_schema
            ),
            schema,
        )
        return files_df.withColumn("received_at", _modified_time_utc()).select(
            *FILE_COLUMNS, "content"
        )

    def _described(self, storage: StorageClient, file_range: dict) -> Iterator[dict]:
        with storage.dump(file_range["url"], file_range["length"]) as dump:
            encoding = detect_encoding(dump.read(0, HEAD_BYTES))
            part_size = self.part_bytes or dump.length + 1
            newline = "\n".encode(encoding)
            range_index = file_range["number"]
            boundary_indices = (
                range(dump.length // part_size + 2)
                if range_index is None
                else (range_index, range_index + 1)
            )
            for start, end in pairwise(
                [
                    _find_line_boundary(dump, index * part_size, newline)
                    for index in boundary_indices
                ]
            ):
                if start == end > 0:
                    continue
                content = dump.read(start, end)
                if self.growing and end == dump.length:
                    content = _trim_partial_line(content, newline)
                text, stats = _decode_with_stats(content, encoding, start == 0)
                location = {
                    "file_name": dump.name,
                    "is_gzip": dump.is_gzip,
                    "base": dump.base,
                    "start_byte": start,
                }
                markers = _find_marker_lines(text) if end - start < dump.length else {}
                yield location | stats | markers | {
                    "is_cut_short": len(content) < end - start
                }


def to_single_parts(files_df: DataFrame) -> DataFrame:
    """Convert each row of ``file_name``, ``received_at`` and ``content`` (string or binary) to one fetched part."""
    binary_df = files_df.select(*FILE_COLUMNS, F.col("content").cast("binary"))
    schema = StructType.fromDDL(
        f"file_name string, received_at timestamp_ntz, {_PART_STATS_SCHEMA}, {_CONTENT_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_file(file: dict) -> dict:
        encoding = detect_encoding(file["content"][:HEAD_BYTES])
        text, stats = _decode_with_stats(file["content"], encoding, starts_file=True)
        return file | stats | {"text": None if encoding == UTF8 else text}

    parts_df = binary_df.mapInArrow(
        lambda batches: _to_record_batches(
            map(decode_file, _rows(batches)), arrow_schema
        ),
        schema,
    )
    first_part_columns = {
        "start_byte": F.lit(0),
        "lines_before": F.lit(0),
        "lead_in": F.array().cast("array<string>"),
    }
    return parts_df.withColumns(
        {
            "digest": F.col("checksum"),
            "is_text": is_text(*map(F.col, CHAR_COUNT_COLUMNS)),
            **first_part_columns,
        }
    )


def with_small_batches(files_df: DataFrame) -> DataFrame:
    """Rebind the DataFrame to a session that sends Python a few megabytes per batch, or one file if that is larger."""
    return rebind_to_session(
        clone_session(files_df.sparkSession, SMALL_BATCH_SETTINGS), files_df
    )


def to_scan_input(parts_df: DataFrame) -> DataFrame:
    """Convert fetched parts to scan input, prepending each lead-in and adding position metadata in ``PART_COLUMN``."""
    content, bom = F.col("content"), BOM.encode()
    has_bom = (F.col("start_byte") == 0) & F.startswith(content, F.lit(bom))
    without_bom = F.when(has_bom, F.substr(content, F.lit(len(bom) + 1))).otherwise(
        content
    )
    text = F.coalesce("text", F.make_valid_utf8(without_bom.cast("string")))
    part = F.struct("digest", "lines_before", F.size("lead_in").alias("n_lead_in"))
    return parts_df.select(
        *FILE_COLUMNS,
        part.alias(PART_COLUMN),
        F.concat_ws("\n", "lead_in", text).alias("content"),
    )


def restore_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Drop lead-in rows from a scan of :func:`to_scan_input` and make ``line_no`` relative to the whole file."""
    part_line_no = F.col("line_no").cast("bigint") - F.col(PART_COLUMN)["n_lead_in"]
    return lines_df.where(part_line_no > 0).withColumn(
        "line_no", part_line_no + F.col(PART_COLUMN)["lines_before"]
    )


def with_part_context(parts_df: DataFrame) -> DataFrame:
    """Add context with a prefix scan over each file's parts. The rows are narrow, and about 250,000 per terabyte."""
    file_window = Window.partitionBy("url").orderBy("start_byte")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lines_before = F.col("lines_before")
    prefix_hash = F.bit_xor(F.xxhash64("start_byte", "checksum")).over(preceding_window)
    numbered_df = parts_df.drop("number").withColumns(
        {
            "received_at": _modified_time_utc(),
            "lines_before": F.coalesce(
                F.sum("n_lines").over(preceding_window), F.lit(0)
            ),
            "stamp": F.when(
                F.col("banner").isNotNull(),
                F.coalesce("stamp", F.lead("first_line").over(file_window)),
            ),
            "digest": F.coalesce(
                F.sha2(F.concat(prefix_hash.cast("string"), "checksum"), 256),
                "checksum",
            ),
            "is_text": is_text(
                *[F.sum(name).over(full_window) for name in CHAR_COUNT_COLUMNS]
            ),
        }
    )
    previous_markers = {
        name: F.coalesce(
            F.max(lines_before + F.col(name)).over(preceding_window), F.lit(0)
        )
        for name in _MARKER_LINE_PATTERNS
    }
    context_df = numbered_df.withColumns(
        previous_markers
        | {"stamp": F.last("stamp", ignorenulls=True).over(preceding_window)}
    )

    banner, header, separator, timestamp = map(F.col, (*_MARKER_LINE_PATTERNS, "stamp"))
    in_table = (header > banner) & (separator < header + 2)
    lead_in = F.array(
        F.when(banner > 0, BANNER),
        F.when(
            banner.between(1, lines_before - 1),
            F.when(log_time(timestamp).isNotNull(), timestamp).otherwise(""),
        ),
        F.when(in_table, f"{HEADER_START} {HEADER_END}"),
        F.when(in_table & (header < lines_before), ""),
    )
    return context_df.withColumn("lead_in", F.array_compact(lead_in)).drop(
        *_MARKER_LINE_PATTERNS, "stamp", "first_line", "n_lines"
    )


def _modified_time_utc() -> Column:
    """Convert ``modified`` to a UTC timestamp, so the result doesn't depend on the session time zone."""
    return add_seconds(timestamp_ntz_literal("1970-01-01"), F.col("modified") / 1000)


def _find_line_boundary(dump: Dump, offset: int, newline: bytes) -> int:
    """Return the end of the line containing byte ``offset``, or 0 at the file's start. Deterministic across tasks."""
    if not 0 < offset < dump.length:
        return min(offset, dump.length)
    dump.stream.seek(dump.base + offset)
    limit = min(offset + MAX_LINE_BYTES, dump.length)
    while chunk := dump.stream.readline(limit - offset):
        # In a wide encoding, the line feed byte may be part of another character.
        chunk += dump.stream.read(-len(chunk) % len(newline))
        offset = min(offset + len(chunk), limit)
        if chunk.endswith(newline):
            break
    return offset


def _trim_partial_line(content: bytes, newline: bytes) -> bytes:
    offset = content.rfind(newline)
    while offset > 0 and offset % len(newline):
        offset = content.rfind(newline, 0, offset + len(newline) - 1)
    return content[: offset + len(newline)] if offset >= 0 else b""


def _decode_with_stats(
    content: bytes, encoding: str, starts_file: bool
) -> tuple[str, dict]:
    text, counts = decode(content, encoding, starts_file)
    return text, counts | {
        "n_bytes": len(content),
        "checksum": _checksum(content),
        "encoding": encoding,
    }


def _find_marker_lines(text: str) -> dict:
    """Return a part's line count, the line number of its last marker of each type, and candidate timestamp lines."""
    text = text.replace("\r\n", "\n")
    markers = {
        "n_lines": text.count("\n"),
        "first_line": text[:_MAX_TIMESTAMP_LENGTH].partition("\n")[0],
    }
    for name, pattern in _MARKER_LINE_PATTERNS.items():
        start = max(
            (
                match.start()
                for match in re.finditer(f"\n{pattern}", f"\n{text}", re.MULTILINE)
            ),
            default=None,
        )
        if start is not None:
            markers[name] = text.count("\n", 0, start) + 1
            if name == "banner" and 0 < (
                next_line_start := text.find("\n", start) + 1
            ) < len(text):
                markers["stamp"] = text[
                    next_line_start : next_line_start + _MAX_TIMESTAMP_LENGTH
                ].partition("\n")[0]
    return markers


def _fetch_parts(parts: Iterable[dict]) -> Iterator[dict]:
    storage = StorageClient()
    for file_key, file_parts in groupby(parts, itemgetter("url", "is_gzip")):
        with storage.stream(*file_key) as stream:
            for part in file_parts:
                stream.seek(part["base"] + part["start_byte"])
                content, encoding = stream.read(part["n_bytes"]), part["encoding"]
                if _checksum(content) != part["checksum"]:
                    raise OSError(
                        f"{part['url']} was rewritten while it was being loaded; load it again"
                    )
                needs_decoding = part["is_text"] and encoding != UTF8
                text = (
                    decode(content, encoding, part["start_byte"] == 0)[0]
                    if needs_decoding
                    else None
                )
                yield part | {"content": content, "text": text}


def _read_whole_files(files: Iterable[dict]) -> Iterator[dict]:
    storage = StorageClient()
    for file in files:
        with storage.dump(file["url"], file["length"]) as dump:
            yield file | {"file_name": dump.name, "content": dump.read(0, dump.length)}


def _checksum(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row.get("content", b"")) + _MAX_TIMESTAMP_LENGTH
        if n_bytes >= MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
