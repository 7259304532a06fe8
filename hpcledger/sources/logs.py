"""Split account and quota logs into snapshots, each of which starts with a banner line and a timestamp."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.functions.parsing import log_time
from hpcledger.sources.scanning import with_pushdown_barrier, get_provenance_columns

# A line with this prefix marks the start of a snapshot.
BANNER = "%" * 16


def split_sections(lines: Column, is_header: Callable[[Column], Column]) -> Column:
    """Split an array of lines into sections at each header line.

    Each section has ``opened_at``, the 1-based position of its header, and ``body``, the lines after the header.
    The first section holds the lines before the first header and has ``opened_at`` 0.
    """
    positions = F.array_compact(
        F.transform(lines, lambda line, index: F.when(is_header(line), index + 1))
    )

    def build_section(start: Column, end: Column) -> Column:
        return F.struct(
            start.alias("opened_at"),
            F.slice(lines, start + 1, end - start - 1).alias("body"),
        )

    return F.zip_with(
        F.array_prepend(positions, 0),
        F.array_append(positions, F.size(lines) + 1),
        build_section,
    )


def split_log_blocks(files: DataFrame) -> DataFrame:
    """Split each log into one row per block.

    ``block_no`` starts at 1, and block 0 holds the lines before the first banner. ``banner_no`` is the
    banner's line number and ``lines`` are the lines after it. ``stamp`` is the line that follows the banner,
    and ``ts`` is that line parsed as a timestamp, or null if it is invalid.
    """
    text = F.replace("content", F.lit("\r\n"), F.lit("\n"))
    raw_lines = F.col("pieces")
    lines = F.col("all_lines")
    # Drop the empty element left by a trailing newline.
    n_lines = F.size(raw_lines) - (F.element_at(raw_lines, -1) == "").cast("int")
    lines_df = with_pushdown_barrier(files, pieces=F.split(text, "\n"))
    lines_df = with_pushdown_barrier(lines_df, all_lines=F.slice(raw_lines, 1, n_lines))

    def build_block(section: Column, block_no: Column) -> Column:
        return F.struct(
            block_no.alias("block_no"),
            section["opened_at"].alias("banner_no"),
            F.when(block_no > 0, F.get(lines, section["opened_at"])).alias("stamp"),
            section["body"].alias("lines"),
        )

    blocks = F.transform(
        split_sections(lines, lambda line: line.startswith(BANNER)), build_block
    )
    return with_pushdown_barrier(
        lines_df.select(*get_provenance_columns(files), F.inline(blocks)),
        ts=log_time(F.col("stamp")),
    )


def list_snapshots(files: DataFrame) -> DataFrame:
    """List each log's snapshots with the banner's line number, the timestamp and the number of lines after it."""
    blocks = split_log_blocks(files).filter(F.col("block_no") > 0)
    n_lines = F.greatest(F.size("lines") - 1, F.lit(0)).alias("n_lines")
    return blocks.select(
        "file_name", "block_no", F.col("banner_no").alias("line_no"), "ts", n_lines
    )
