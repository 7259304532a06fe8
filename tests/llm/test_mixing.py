"""Test per-source target allocation and how closely systematic sampling meets the targets."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from hpcledger.llm.mixing import (
    Mixture,
    mix_documents,
    plan_mix,
    compute_source_targets,
)
from hpcledger.operators.ordered import MAX_GROUP_ROWS_SETTING
from tests.llm.corpora import documents, table, with_clashing_columns

MIXTURE = Mixture((3, 1, 2), budget=1.5)
SOURCE_SIZE_SCHEMA = "source string, source_size bigint"


def reference_allocation(sizes, weights, budget):
    """Allocate the budget by weight, capping each source at twice its size and redistributing the excess."""
    targets, remaining = {}, dict(weights)
    while remaining:
        shares = {
            name: (budget - sum(targets.values())) * w / sum(remaining.values())
            for name, w in remaining.items()
        }
        capped = {
            name: 2 * sizes[name]
            for name in remaining
            if shares[name] > 2 * sizes[name]
        }
        targets |= capped or shares
        remaining = {
            name: weight for name, weight in remaining.items() if name not in targets
        }
    return targets


@pytest.mark.parametrize("max_group_rows", [1000, 2])
def test_targets_follow_code_point_order_and_redistribute_excess(
    spark, configure, max_group_rows
):
    configure(MAX_GROUP_ROWS_SETTING, max_group_rows)
    sizes = {"": 0, "B": 900, "a": 40, "é": 310, "\uffff": 500, "😀": 250, None: 100}
    weights = dict(zip(sizes, (3, 1, 2) * 3))
    actual = dict(
        compute_source_targets(
            table(spark, list(sizes.items()), SOURCE_SIZE_SCHEMA), MIXTURE
        )
        .select("source", "target")
        .collect()
    )
    assert actual == pytest.approx(
        reference_allocation(sizes, weights, 1.5 * sum(sizes.values()))
    )


def test_named_weights_exclude_unlisted_sources_and_cap_unreachable_budget(spark):
    sizes = table(spark, [("a", 100), ("b", 100), (None, 100)], SOURCE_SIZE_SCHEMA)
    for budget, expected in (
        (0.5, {"a": 50, "b": 0, None: 100}),
        (9, {"a": 200, "b": 0, None: 200}),
    ):
        actual = compute_source_targets(
            sizes, Mixture({"a": 1, None: 2}, budget)
        ).collect()
        assert {row.source: row.target for row in actual} == expected


def test_sample_is_within_one_document_of_target_regardless_of_partitioning(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (n, "w " * (1 + n * 7919 % 50), "hot" if n % 2 else f"s{n % 10}")
        for n in range(3000)
    ]
    docs = table(spark, rows)
    plan = sorted(plan_mix(docs, MIXTURE).collect())
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) < 50
        assert all(
            abs(row.copies - rate) < 1 and row.copies <= 2 for row in source_rows
        )
    configure("spark.sql.shuffle.partitions", 3)
    assert sorted(plan_mix(docs.repartition(5), MIXTURE).collect()) == plan


def test_mix_matches_plan_with_nulls_and_duplicate_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d e", "x"),
        (2, None, "y"),
        (3, "", "y"),
    ]
    rows += [(4, "f\x0bg h", None), (5, "w " * 300_000, None), (None, None, None)]
    docs = with_clashing_columns(table(spark, rows))
    plan = plan_mix(docs, MIXTURE).collect()
    assert sorted(row.size for row in plan) == [0, 0, 0, 2, 2, 2, 3, 300_000]
    mixed = mix_documents(docs, MIXTURE)
    assert mixed.columns == [*docs.columns, "copy"]
    sampled_rows = mixed.collect()
    assert {row[:-1] for row in sampled_rows} <= set(docs.collect())
    planned_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in sampled_rows) == planned_counts


def test_duplicate_rows_are_sampled_individually_like_reference_sampler(
    spark, configure
):
    configure(MAX_GROUP_ROWS_SETTING, 300)
    docs = table(
        spark,
        [(0, "w " * 10, "web")] * 1000 + [(n, "w " * n, "web") for n in range(1, 11)],
    )
    sampling_keys = docs.selectExpr(
        "length(text)",
        "xxhash64(doc_id, xxhash64(text), 0)",
        "doc_id",
        "xxhash64(source, 0)",
    )
    expected = []
    for rank, (_, _, doc_id, source_hash) in enumerate(sorted(sampling_keys.collect())):
        start = Fraction(source_hash % 2**32, 2**32) + rank * Fraction(3, 2)
        expected.append(
            (doc_id, math.floor(start + Fraction(3, 2)) - math.floor(start))
        )

    plan = plan_mix(docs, MIXTURE).collect()
    assert sorted((row.doc_id, row.copies) for row in plan) == sorted(expected)
    assert abs(sum(row.taken for row in plan) - plan[0].target) < 10
    sampled_counts = Counter(
        row.doc_id for row in mix_documents(docs, MIXTURE).collect()
    )
    assert sampled_counts == Counter(
        doc_id for doc_id, copies in expected for _ in range(copies)
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_documents(documents(spark, []), MIXTURE).collect() == []
    with pytest.raises(ValueError):
        Mixture((1, -1))
