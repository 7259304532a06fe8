"""Tests for n-gram backoff scoring against a pure-Python reference implementation."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from hpcledger.llm import backoff
from hpcledger.llm.backoff import NgramCounts, count_ngrams, ngram_key, score_documents
from hpcledger.llm.tables import materialise_parquet
from tests.building import get_final_plan
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

TEXTS = [
    None,
    "",
    " ",
    "b",
    "B c",
    "novel",
    *(generate_text(5 + 9 * seed, seed, vocabulary=12) for seed in range(30)),
]


def counted(texts, order):
    counts = Counter()
    for tokens in ((text or "").lower().split() for text in texts):
        counts.update(
            tuple(tokens[i : i + n])
            for n in range(order + 1)
            for i in range(len(tokens) - max(n - 1, 0))
        )
    return counts


def reference_score(text, counts, order):
    def score_ngram(ngram):
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]]
        return 0.4 * score_ngram(ngram[1:]) if len(ngram) > 1 else 1 / (counts[()] + 1)

    tokens = tuple((text or "").lower().split())
    return sum(
        math.log10(score_ngram(tokens[max(end - order, 0) : end]))
        for end in range(1, len(tokens) + 1)
    )


@pytest.mark.parametrize(
    "order, block_bytes, waves", [(3, 200, 4), (3, 200, 1), (1, 10**6, 1), (5, 1000, 2)]
)
def test_leave_one_out_scores_match_reference(spark, order, block_bytes, waves):
    scores = collect_by_id(
        score_documents(
            documents(spark, TEXTS), order=order, block_bytes=block_bytes, waves=waves
        )
    )
    for doc_id, text in enumerate(TEXTS):
        leave_one_out_counts = counted(TEXTS[:doc_id] + TEXTS[doc_id + 1 :], order)
        assert scores[doc_id].log10_score == pytest.approx(
            reference_score(text, leave_one_out_counts, order)
        )
    assert scores[0][1:] == scores[1][1:] == (0, 0.0, None, 0, 0)


def test_persisted_model_scores_another_corpus(spark, tmp_path):
    counts = count_ngrams(documents(spark, ["a b c", "a b d", "b c"]), block_bytes=4)
    persisted_counts = NgramCounts(
        materialise_parquet(counts.table, str(tmp_path / "model")), counts.order
    )
    (row,) = score_documents(
        documents(spark, ["A b c d x"]), persisted_counts
    ).collect()
    expected_score = (2 / 8) * (2 / 2) * (1 / 2) * (0.4 * 0.4 / 8) * (0.4 * 0.4 / 9)
    assert row == (
        0,
        5,
        pytest.approx(math.log10(expected_score)),
        pytest.approx(expected_score**-0.2),
        2,
        1,
    )


@pytest.mark.parametrize("counting_bytes, scoring_bytes", [(100, 10**6), (10**6, 100)])
def test_counting_and_scoring_block_sizes_can_differ(
    spark, counting_bytes, scoring_bytes
):
    counts = count_ngrams(documents(spark, TEXTS[::2]), block_bytes=counting_bytes)
    scores = collect_by_id(
        score_documents(documents(spark, TEXTS), counts, block_bytes=scoring_bytes)
    )
    expected = [reference_score(text, counted(TEXTS[::2], 3), 3) for text in TEXTS]
    assert [
        scores[doc_id].log10_score for doc_id in range(len(TEXTS))
    ] == pytest.approx(expected)


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = generate_text(200_000, vocabulary=30)
    rows = [
        (1, "x y z", None),
        (1, "x y z", None),
        (None, long_text, "a"),
        (2, long_text[:999], "a"),
    ]
    scores = score_documents(
        with_clashing_columns(table(spark, rows)), block_bytes=50_000
    ).collect()
    texts = [text for _, text, _ in rows]
    expected = [
        reference_score(text, counted(texts[:n] + texts[n + 1 :], 3), 3)
        for n, text in enumerate(texts)
    ]
    assert sorted(row.log10_score for row in scores) == pytest.approx(sorted(expected))


def test_aggregation_and_join_share_one_shuffle_per_wave(spark, monkeypatch):
    def capture_plan(*args):
        plans.append(get_final_plan(original_joined(*args)))
        return original_joined(*args)

    original_joined, plans = backoff._joined, []
    monkeypatch.setattr(backoff, "_joined", capture_plan)
    score_documents(documents(spark, TEXTS), waves=1)
    assert [
        len(re.findall(r"\bExchange ", plan)) - plan.count("ReusedExchange")
        for plan in plans
    ] == [1]
    assert "HashAggregate" in plans[0] and "ShuffledHashJoin" in plans[0]


def test_ngrams_are_shuffled_in_runs_without_loss(spark, monkeypatch):
    def capture_runs(runs_df, *args):
        shuffled_runs.extend(runs_df.collect())
        return original_joined(runs_df, *args)

    original_joined = backoff._joined
    shuffled_runs = []
    text = generate_text(20_000, vocabulary=30)
    monkeypatch.setattr(backoff, "_joined", capture_runs)
    score_documents(documents(spark, [text]), waves=2)
    expected = counted([text], 3)
    assert len(shuffled_runs) < len(expected) / 50
    assert sorted(
        count for run in shuffled_runs for count in run.occurrences
    ) == sorted(expected.values())


def test_factorize_distinguishes_keys_differing_only_in_low_bits():
    keys, codes = backoff._factorize_keys(
        np.array([2**63 + 1, 2**63, 3, 2**63 + 1, 0], np.uint64)
    )
    assert keys.tolist() == [0, 3, 2**63, 2**63 + 1] and codes.tolist() == [
        3,
        2,
        1,
        3,
        0,
    ]


def test_duplicate_rows_do_not_skew_blocks(spark, monkeypatch):
    def capture_block_sizes(blocks_df, *args):
        block_sizes.extend(
            len(backoff._decompress_ints(block.sizes)) for block in blocks_df.collect()
        )
        return original_exploded(blocks_df, *args)

    original_exploded = backoff._exploded
    block_sizes = []
    monkeypatch.setattr(backoff, "_exploded", capture_block_sizes)
    scores = score_documents(
        table(spark, [(1, "x y", None)] * 400), block_bytes=100, waves=1
    ).collect()
    assert [row.log10_score for row in scores] == pytest.approx([math.log10(0.5)] * 400)
    assert sum(block_sizes) == 400 and max(block_sizes) < 60


def test_count_table_joins_to_phrases_on_full_ngram_key(spark):
    expected = {" ".join(ngram): count for ngram, count in counted(TEXTS, 3).items()}
    counts_df = count_ngrams(documents(spark, TEXTS), block_bytes=500).table
    joined_rows = (
        documents(spark, expected)
        .withColumn("key", ngram_key("text"))
        .join(counts_df, "key", "full")
        .collect()
    )
    assert {row.text: row["count"] for row in joined_rows} == expected
    assert len({row.key >> 60 for row in joined_rows}) == 16


def test_empty_corpora(spark):
    assert score_documents(documents(spark, [])).collect() == []
    assert score_documents(documents(spark, [None]), waves=1).collect() == [
        (0, 0, 0.0, None, 0, 0)
    ]
    single_doc_df = documents(spark, ["word"])
    for counts in (None, count_ngrams(documents(spark, []))):
        assert score_documents(single_doc_df, counts).collect() == [
            (0, 1, 0.0, 1.0, 0, 1)
        ]
