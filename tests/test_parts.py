"""Tests for reading logs in line-aligned parts. The malformed logs are synthetic."""

import gzip
import io
import random
from datetime import datetime
from functools import reduce
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from hpcledger.runtime import checkpoint
from hpcledger.sources import parts
from hpcledger.sources.account import scan_account_logs
from hpcledger.sources.manifest import Dump, list_paths
from hpcledger.sources.parts import PartReader, to_scan_input, restore_line_numbers
from hpcledger.sources.quota import scan_quota_logs
from hpcledger.store import tables
from tests.building import (
    BANNER,
    QUOTA_HEADER,
    SEPARATOR_LINE,
    make_account_report,
    dumps,
    collect_rows,
    make_snapshot,
)

ENCODINGS = ("UTF-8", "UTF-16LE", "UTF-16BE", "UTF-32LE", "UTF-32BE")

# In UTF-16 and UTF-32, this string contains line feed bytes (0x0A) that are not line breaks.
NEWLINE_BYTE_CHARS = "\u0a0a\u0100\u0a00\u010a"


def generate_shuffled_log(seed):
    """Generate a log with every line type in random order, so that a part can start in any parser state."""
    rng = random.Random(seed)
    timestamps = [
        make_snapshot(datetime(2024, 1, day)).splitlines()[1] for day in (1, 2, 3)
    ]
    structural_lines = [
        *(f"{BANNER}\n{timestamp}" for timestamp in timestamps),
        BANNER,
        QUOTA_HEADER,
        QUOTA_HEADER,
        f"{QUOTA_HEADER}\n{SEPARATOR_LINE}",
        SEPARATOR_LINE,
        "",
        " ",
    ]
    lines = [
        *structural_lines,
        NEWLINE_BYTE_CHARS,
        "\0",
        make_account_report(),
        *["p1 scratch 5 9 9 1 9 9"] * 9,
    ]
    return (
        "".join(line + rng.choice(["\n", "\r\n"]) for line in rng.choices(lines, k=250))
        + "no line end"
    )


@given(
    st.text(f"a\n{NEWLINE_BYTE_CHARS}"),
    st.sampled_from(ENCODINGS),
    st.sampled_from([4, 8, 24]),
)
def test_parts_are_line_aligned_and_concatenate_to_original_file(
    text, encoding, part_size
):
    content = text.encode(encoding)
    newline = "\n".encode(encoding)
    dump = Dump(
        "log",
        io.BytesIO(b"name\n" + content + b"appended since"),
        5,
        len(content),
        is_gzip=False,
    )
    boundaries = [
        parts._find_line_boundary(dump, offset, newline)
        for offset in range(0, len(content) + 2 * part_size, part_size)
    ]
    chunks = [
        dump.read(start, end).decode(encoding)
        for start, end in pairwise(boundaries)
        if start < end
    ]
    assert "".join(chunks) == text and all(
        chunk.endswith("\n") for chunk in chunks[:-1]
    )
    assert (
        parts._trim_partial_line(content, newline).decode(encoding)
        == text[: text.rfind("\n") + 1]
    )


def test_parsed_rows_are_independent_of_part_boundaries_in_any_encoding(
    spark, tmp_path
):
    logs = {
        f"{encoding}.log": generate_shuffled_log(seed)
        for seed, encoding in enumerate(ENCODINGS)
    }
    for name, text in logs.items():
        (tmp_path / name).write_bytes(f"\ufeff{text}".encode(name.removesuffix(".log")))
    logs["packed.log"] = generate_shuffled_log(9)
    (tmp_path / "packed.log.gz").write_bytes(gzip.compress(logs["packed.log"].encode()))

    readers = [PartReader(3, part_size) for part_size in (4, 300)]
    manifest = list_paths(spark, [str(tmp_path)])
    fetched_dfs = [
        reader.fetch(reader.survey(manifest)).withColumn("task", F.spark_partition_id())
        for reader in readers
    ]
    parts_df = checkpoint(reduce(DataFrame.union, fetched_dfs))
    assert (
        parts_df.filter("file_name = 'UTF-8.log'").select("task").distinct().count()
        >= 3
    )
    for scan in (scan_account_logs, scan_quota_logs):
        columns = ("file_name", "line_no", "ts", "verdict", "project", "raw")
        expected = collect_rows(scan(dumps(spark, logs)), *columns)
        assert len({verdict for *_, verdict, _, _ in expected}) == 3
        assert collect_rows(
            restore_line_numbers(scan(to_scan_input(parts_df))), *columns
        ) == [row for row in expected for _ in readers]


def test_fetch_raises_if_file_is_rewritten_between_reads(tmp_path):
    (tmp_path / "a.log").write_bytes(b"new")
    part = {
        "url": (tmp_path / "a.log").as_uri(),
        "is_gzip": False,
        "base": 0,
        "start_byte": 0,
    }
    with pytest.raises(OSError, match="rewritten"):
        list(
            parts._fetch_parts(
                [part | parts._decode_with_stats(b"old", "UTF-8", starts_file=True)[1]]
            )
        )
