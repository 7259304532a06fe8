"""Test that the separator scan recovers the written documents regardless of block boundaries."""

import base64

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from hpcledger.llm.token_files import TokenFormat, count_tokens, write_token_files
from hpcledger.operators.ordered import MAX_GROUP_ROWS_SETTING
from tests.llm.corpora import documents, table, with_clashing_columns


@pytest.fixture
def byte_vocabulary(tmp_path):
    """Write a byte-level vocabulary with no merges (one token per byte) and return its path."""
    path = tmp_path / "bytes.ranks"
    path.write_bytes(
        b"\n".join(
            base64.b64encode(bytes([byte])) + b" %d" % byte for byte in range(256)
        )
    )
    return str(path)


def counts_by_row(spark, docs, output_dir, vocabulary_path):
    doc_index = write_token_files(docs, str(output_dir), vocabulary_path)
    counts = count_tokens(spark, [str(output_dir)], block_tokens=100_000)
    counts_with_file_name = counts.withColumn(
        "file_name", F.substring_index("path", "/", -1)
    )
    return sorted(
        counts_with_file_name.join(doc_index, ["file_name", "ordinal"], "full")
        .select("n_tokens", "doc_id")
        .collect()
    )


@pytest.mark.parametrize(
    "width, block_tokens, max_group_rows",
    [(2, 1, 10), (2, 7, 99), (4, 16, 99), (2, 999, 99)],
)
def test_counts_documents_spanning_block_boundaries(
    spark, tmp_path, configure, width, block_tokens, max_group_rows
):
    configure(MAX_GROUP_ROWS_SETTING, max_group_rows)
    token_format = TokenFormat(separator=0x0102, width=width)
    lengths = [0, 5, 0, 0, 60, 6, 1]
    # The separator's byte sequence also appears across the boundary between adjacent token IDs.
    terminated_tokens = np.array(
        [token for length in lengths for token in [0x0201] * length + [0x0102]],
        token_format.dtype,
    )
    (tmp_path / "closed file.bin").write_bytes(terminated_tokens.tobytes())
    (tmp_path / "cut.bin").write_bytes(
        np.array([7, 0x0102] + [7] * 30, token_format.dtype).tobytes() + b"\x02"
    )
    (tmp_path / "empty.bin").touch()

    actual = sorted(
        count_tokens(
            spark, [str(tmp_path)], token_format, block_tokens=block_tokens
        ).collect()
    )
    expected = [
        (n, sum(lengths[:n]) + n, length, True) for n, length in enumerate(lengths)
    ]
    assert [row[1:] for row in actual] == [
        *expected,
        (0, 0, 1, True),
        (1, 2, 30, False),
    ]


def test_round_trip_preserves_token_counts(spark, tmp_path, byte_vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (4, "é😀"),
        (4, "é😀"),
        (None, "abc"),
        (5, " " * 1_200_000 + "x"),
    ]
    docs = with_clashing_columns(table(spark, rows, "doc_id bigint, text string"))
    expected = sorted((len((text or "").encode()), doc_id) for doc_id, text in rows)
    assert counts_by_row(spark, docs, tmp_path / "tokens", byte_vocabulary) == expected
    assert (
        counts_by_row(spark, documents(spark, []), tmp_path / "none", byte_vocabulary)
        == []
    )


def test_long_runs_are_not_split_mid_token(spark, tmp_path, byte_vocabulary):
    with open(byte_vocabulary, "ab") as ranks_file:
        for rank, merged_token in enumerate([b"ab", b"abc", b"  "], start=256):
            ranks_file.write(b"\n" + base64.b64encode(merged_token) + b" %d" % rank)
    docs = documents(
        spark, ["xy," + "abc," * 20_000, "abc" * 40_000, "x" + " " * 1_200_000]
    )
    assert counts_by_row(spark, docs, tmp_path / "tokens", byte_vocabulary) == [
        (40_000, 1),
        (40_003, 0),
        (600_001, 2),
    ]


def test_missing_vocabulary_raises_descriptive_error(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        write_token_files(documents(spark, []), str(tmp_path))


def test_task_retry_does_not_duplicate_documents(spark, tmp_path, byte_vocabulary):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    docs = documents(spark, ["one", "three"])
    flaky_docs = docs.mapInArrow(fail_on_first_attempt, docs.schema)
    assert counts_by_row(spark, flaky_docs, tmp_path / "tokens", byte_vocabulary) == [
        (3, 0),
        (5, 1),
    ]
