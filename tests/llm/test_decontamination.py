"""Tests for matching benchmark n-grams on word boundaries and mapping matches back to the original text."""

import random

import pytest

from hpcledger.llm.decontamination import Benchmark
from tests.building import get_final_plan
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
    words,
)

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = words(15, 1)


@pytest.fixture(
    scope="module", params=[2**20, 50], ids=["one automaton", "several parts"]
)
def benchmark(request, spark):
    items = [
        (10, " ".join(QUESTION)),
        (9, "Crème brûlée!"),
        (9, "Crème brûlée!"),
        (11, "crème, BRûLéE"),
    ]
    items += [(12, None), (13, "?!"), (None, "nameless item")]
    return Benchmark(table(spark, items, ITEM_SCHEMA), max_bytes=request.param)


def test_overlap_handles_ngrams_short_items_and_edge_case_texts(spark, benchmark):
    texts = [
        "-\n".join(QUESTION[1:14]).upper(),
        " ".join(QUESTION[:12]),
        f"😀é CRèME_brûlée; {' '.join(QUESTION)} and crème brûlée",
        "écrème brûlée or CRÈME BRÛLÉE",
        "a nameless item",
        None,
        "",
    ]
    result = collect_by_id(
        benchmark.overlap(with_clashing_columns(documents(spark, texts)))
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for _, row in sorted(result.items())
    ] == [
        (13, 13, ["10"], True),
        (12, 0, [], False),
        (21, 19, ["10", "11", "9"], True),
        (5, 0, [], False),
        (3, 2, [], True),
        (0, 0, [], False),
        (0, 0, [], False),
    ]
    assert [texts[2][start:end] for start, end in result[2].spans] == [
        f"CRèME_brûlée; {' '.join(QUESTION)}",
        "crème brûlée",
    ]


def test_contamination_threshold_is_five_percent_of_words_at_any_position(
    spark, benchmark
):
    texts = [f"{generate_text(n_words)} crème brûlée" for n_words in (38, 39, 300_000)]
    docs_df = with_clashing_columns(documents(spark, [*texts, None]))
    clean_df = benchmark.drop_contaminated(docs_df.union(docs_df))
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 1, 2, 2, 3, 3]
    assert collect_by_id(benchmark.overlap(docs_df))[2].n_hit == 2


def reference_overlap(tokens, items, window_size):
    matched_positions, item_ids = set(), set()
    for item_id, item in enumerate(items):
        length = min(window_size, len(item))
        ngrams = {
            tuple(item[start : start + length])
            for start in range(len(item) - length + 1)
        }
        for start in range(len(tokens)):
            if tuple(tokens[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                item_ids.add(str(item_id))
    return len(tokens), len(matched_positions), sorted(item_ids)


@pytest.mark.parametrize(
    "width, vocabulary", [(1, 300), (2, 30), (3, 9), (6, 3), (13, 2), (13, 1000)]
)
def test_overlap_matches_brute_force_for_every_item_slice(spark, width, vocabulary):
    items = [
        words(n_words, n_words, vocabulary)
        for n_words in (5, 7, 12, 13, 14, 19, 20, 21, 27)
    ]
    item_slices = [
        item[start:end]
        for item in items
        for end in range(len(item) + 1)
        for start in range(end)
    ]
    rng = random.Random(width)
    texts = [
        [
            *rng.choices("ax", k=rng.randrange(3)),
            *item_slice,
            *rng.choices("ax", k=rng.randrange(3)),
        ]
        for item_slice in item_slices
    ]
    benchmark = Benchmark(
        table(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA),
        window_words=width,
    )
    result = collect_by_id(benchmark.overlap(documents(spark, map(" ".join, texts))))
    assert [result[doc_id][1:4] for doc_id in range(len(texts))] == [
        reference_overlap(text, items, width) for text in texts
    ]


def test_large_benchmark_requires_no_shuffle(spark):
    items = [(item_id, generate_text(100, item_id)) for item_id in range(4000)]
    docs_df = documents(spark, [generate_text(100, seed) for seed in (0, 3999, 4000)])
    overlap_df = Benchmark(table(spark, items, ITEM_SCHEMA)).overlap(docs_df)
    assert "Exchange" not in get_final_plan(overlap_df)
    assert [(row.n_hit, row.item_ids) for row in overlap_df.collect()] == [
        (100, ["0"]),
        (100, ["3999"]),
        (0, []),
    ]


def test_question_and_answer_columns_are_matched_separately(spark):
    items_df = table(
        spark,
        [("q1", "what colour", "deep blue")],
        "name string, question string, answer string",
    )
    benchmark = Benchmark(
        items_df, id_column="name", text_columns=["question", "answer"]
    )
    assert [
        row.n_hit
        for row in benchmark.overlap(
            documents(spark, ["deep blue", "colour deep"])
        ).collect()
    ] == [2, 0]


def test_overlapping_matches_across_benchmark_shards_count_once(spark):
    benchmark = Benchmark(
        table(spark, [(1, "a b"), (2, "b c"), (3, "c d")], ITEM_SCHEMA), max_bytes=3
    )
    assert benchmark.overlap(documents(spark, ["x a b c d"])).collect() == [
        (0, 5, 4, ["1", "2", "3"], [(2, 9)], True)
    ]


def test_empty_inputs(spark, benchmark):
    assert benchmark.overlap(documents(spark, [])).collect() == []
    assert Benchmark(table(spark, [], ITEM_SCHEMA)).overlap(
        documents(spark, ["a b"])
    ).collect() == [(0, 2, 0, [], [], False)]
