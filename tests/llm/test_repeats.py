"""Test repeated-passage removal against a brute-force sliding-window scan. All texts are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hpcledger.llm import queries
from hpcledger.llm.repeats import (
    SuffixSort,
    drop_repeated_passages,
    radix,
    search,
    with_repeated_passages,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)


def reference_repeat_scan(texts, length):
    """Return the repeated byte ranges and the remaining bytes for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                repeat_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def found(docs, config=SuffixSort()):
    rows = sorted(collect_by_id(with_repeated_passages(docs, config)).items())
    return [
        ([tuple(span) for span in row.repeats], bytes(row.kept_bytes))
        for _, row in rows
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab\0", max_size=60), min_size=1, max_size=5),
    st.integers(1, 14),
    st.integers(1, 14),
)
def test_radix_passes_find_exactly_the_duplicate_windows(texts, length, anchor_length):
    data, offsets = radix.flatten_binary(
        pa.array([text.encode() for text in ["skipped", *texts, "c" * length]])[1:]
    )
    (segments,) = radix.cut(data, offsets, length, min(anchor_length, length), seed=0)
    segment_bytes = pa.array(
        [data[start:end].tobytes() for start, end in zip(segments.start, segments.end)]
    )
    segment_data, segment_offsets = radix.flatten_binary(segment_bytes)
    repeated = radix.find_repeated_windows(
        segment_data, segment_offsets, segments.anchor, segments.periodic, length
    )
    positions = radix.ranges(segments.start, np.diff(segment_offsets))

    starts = [
        pos
        for low, high in zip(offsets, offsets[1:])
        for pos in range(low, high - length + 1)
    ]
    windows = [data[pos : pos + length].tobytes() for pos in starts]
    assert (
        list(radix.ranges(segments.start, np.diff(segment_offsets) - length + 1))
        == starts
    )
    assert list(positions[repeated]) == [
        pos for n, pos in enumerate(starts) if windows[n] in windows[:n]
    ]


def test_varied_repeat_patterns_match_reference_scan(spark):
    passage = generate_text(40, seed=1)
    long_text = generate_text(60_000, seed=2)
    texts = [
        *[
            None,
            "",
            "short",
            passage,
            passage,
            f"{generate_text(9)} {passage} {generate_text(9, seed=3)}",
        ],
        *[f"<{passage[:99]}>", f"<{passage[:100]}>", passage[:60], passage[60:120]],
        *[
            passage[:100] + passage[120:220],
            "ab" * 49,
            "ab" * 51,
            "z" * 200_000,
            "é霧" * 30,
            "è霧" + "é霧" * 30,
        ],
        *[
            long_text,
            long_text[100_000:250_000] + "!" + long_text[:70_000],
            f"{generate_text(30, seed=4)}|" * 2,
        ],
    ]
    assert found(documents(spark, texts).repartition(3)) == reference_repeat_scan(
        texts, 100
    )


def test_skewed_buckets_are_split_without_changing_result(spark, monkeypatch):
    def settle_with_size_check(self, pieces):
        assert sum(map(len, pieces["bytes"].to_pylist())) <= max_bytes
        return real_settle(self, pieces)

    config = SuffixSort(length=24, bucket_bytes=2000, waves=3)
    real_settle = search._SortRound._settle
    rng = random.Random(5)
    max_bytes = search.SKEW_FACTOR * config.bucket_bytes
    monkeypatch.setattr(search._SortRound, "_settle", settle_with_size_check)
    # Duplicates skew a bucket with identical windows; a common phrase in varying contexts skews it with distinct ones.
    phrase_texts = [
        f"{rng.randrange(10**4)} one common phrase {rng.randrange(10**4)}"
        for _ in range(900)
    ]
    texts = [*phrase_texts, *[generate_text(12)] * 700, *phrase_texts[::7]]
    rng.shuffle(texts)
    assert found(documents(spark, texts), config) == reference_repeat_scan(
        texts, config.length
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text_a = generate_text(30)
    text_b = generate_text(30, seed=1)
    rows = [
        (None, text_a, None),
        (5, text_a, "a"),
        (5, text_a, "b"),
        (7, f"{text_b}!", None),
        (7, f"{text_b}?", None),
    ]
    result = with_repeated_passages(table(spark, rows)).collect()
    assert [bytes(row.kept_bytes) for row in result if row.doc_id is None] == [b""]
    assert [bytes(row.kept_bytes) for row in result if row.doc_id == 5] == [
        text_a.encode()
    ] * 2
    assert sorted(len(row.kept_bytes) for row in result if row.doc_id == 7) == [
        1,
        len(text_b) + 1,
    ]


def test_removal_preserves_character_boundaries_and_all_columns(spark):
    passage = generate_text(30)
    rows = [
        ("a", f"{passage}é", "web"),
        ("b", f"start {passage}è end", None),
        ("c", None, "web"),
    ]
    docs = with_clashing_columns(
        table(spark, rows, "url string, body string, repeats string")
    )
    cleaned = drop_repeated_passages(docs, id_column="url", text_column="body")
    assert collect_by_id(cleaned) == collect_by_id(
        docs.replace(rows[1][1], "start  end")
    )
    assert cleaned.columns == docs.columns


def test_empty_input_returns_empty_output(spark):
    result = with_repeated_passages(with_clashing_columns(documents(spark, [])))
    assert result.isEmpty() and result.columns[-2:] == ["repeats", "kept_bytes"]


def test_rejects_invalid_bucket_bytes():
    with pytest.raises(ValueError, match="bucket_bytes"):
        SuffixSort(bucket_bytes=100)


def test_query_summary_matches_reference_scan(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    expected = {}
    for doc, (spans, kept_bytes) in zip(
        docs, reference_repeat_scan([doc["text"] for doc in docs], 100)
    ):
        num_removed = sum(end - start for start, end in spans)
        expected[doc["doc_id"]] = (
            num_removed + len(kept_bytes),
            num_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    assert {
        doc_id: row[1:]
        for doc_id, row in collect_by_id(
            queries.repeated_passages(spark, data_dir)
        ).items()
    } == expected
