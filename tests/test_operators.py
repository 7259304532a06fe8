"""Test the shared operators against plain Python implementations, on small groups and large, sliced groups."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hpcledger.operators import scope
from hpcledger.operators.components import find_component_roots
from hpcledger.operators.keyed import join_lookup, count_distinct_ids, earliest, latest
from hpcledger.operators.ordered import (
    MAX_GROUP_ROWS_SETTING,
    SLICE_COLUMN,
    Earlier,
    with_row_number,
    top_n_per_group,
    with_prefix_aggregates,
)
from tests.building import get_final_plan, make_df, collect_rows


@pytest.fixture
def sliced(configure):
    """Treat groups of over 20 rows as large, and disable AQE coalescing so they are split into eight slices."""
    configure(MAX_GROUP_ROWS_SETTING, 20)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed (team, place, value) rows: two large groups and many small ones, with ties and nulls in value."""
    rng = random.Random(1)
    teams = ["hot"] * 300 + ["warm"] * 90 + [f"t{n % 20}" for n in range(100)]
    return [
        (team, place, rng.choice([None, 0, 0, 1, 5, -3]))
        for place, team in enumerate(teams)
    ]


def test_deduplication_keeps_all_columns_of_selected_row(spark):
    versions = [("k", 1, 9, 10), ("k", 2, 1, None), ("k", 2, 0, 30)]
    df = make_df(spark, "key string, a int, b int, value int", versions * 2)
    assert collect_rows(latest(df, ["key"], "a", "b"), "a", "b", "value") == [
        (2, 1, None)
    ]
    assert collect_rows(earliest(df, ["key"], "a", "b"), "a", "b", "value") == [
        (1, 9, 10)
    ]
    assert collect_rows(
        earliest(df.filter("b > 0"), ["key"], "b"), "a", "b", "value"
    ) == [(2, 1, None)]


@pytest.mark.parametrize(
    ("order", "step"), [(["id"], "partial_max_by"), (["id", "tie"], "1, Partial")]
)
def test_duplicate_keys_are_reduced_before_shuffle(spark, order, step):
    df = spark.range(100).selectExpr("id % 3 AS key", "id", "-id AS tie")
    assert step in get_final_plan(latest(df, ["key"], *order)).split("Exchange")[1]


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.shuffle.partitions", 32)
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    peaks_df = df.groupBy("key").agg(F.max("value").alias("peak"))
    ratios_df = (
        join_lookup(df, peaks_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("value") / F.col("peak")))
    )
    assert "skew=true" in get_final_plan(ratios_df)


def test_distinct_ids_are_counted_exactly(spark):
    ids = [0, 0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), 127, 127]
    df = make_df(
        spark,
        "key string, id bigint",
        [("a", n) for n in ids] + [("b", n) for n in range(200)],
    )
    assert collect_rows(count_distinct_ids(df, ["key"], "id", "n"), "key", "n") == [
        ("a", 10),
        ("b", 200),
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (5, "SortMergeJoin")]
)
def test_scope_is_broadcast_only_within_size_limit(
    spark, configure, monkeypatch, limit, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(scope, "MAX_BROADCAST_BYTES", limit)
    filtered_df = scope.Scope(spark.range(3), ["id"]).select_from(spark.range(1, 100))
    assert join in get_final_plan(filtered_df)
    assert collect_rows(filtered_df, "id") == [(1,), (2,)]


def test_prefix_aggregates_carry_across_slices(spark, sliced, lopsided):
    aggregates = {
        "sum": Earlier.sum(F.coalesce("value", F.lit(0))),
        "least": Earlier.min(F.col("value")),
        "previous": Earlier.max(F.struct("place", "value")),
    }
    result_df = with_prefix_aggregates(
        make_df(spark, "team string, place int, value int", lopsided),
        ["team"],
        ["place"],
        aggregates,
    )

    expected, seen = [], defaultdict(list)
    for team, place, value in lopsided:
        non_null_values = [
            prior_value for prior_value in seen[team] if prior_value is not None
        ]
        total, previous = (
            (sum(non_null_values), seen[team][-1]) if seen[team] else (None, None)
        )
        expected.append((place, total, min(non_null_values, default=None), previous))
        seen[team].append(value)
    assert (
        collect_rows(result_df, "place", "sum", "least", "previous.value") == expected
    )
    assert SLICE_COLUMN in get_final_plan(result_df)


def test_ranks_have_no_gaps_across_slices(spark, sliced, lopsided):
    df = make_df(spark, "team string, place int, value int", lopsided)
    order = [F.desc_nulls_last("value"), "place"]
    by_team = defaultdict(list)
    for team, place, _ in sorted(
        lopsided, key=lambda row: (row[2] is None, -(row[2] or 0), row[1])
    ):
        by_team[team].append(place)
    expected = sorted(
        (place, rank)
        for places in by_team.values()
        for rank, place in enumerate(places, start=1)
    )

    assert (
        collect_rows(with_row_number(df, ["team"], order), "place", "rank") == expected
    )
    assert collect_rows(top_n_per_group(df, ["team"], order, 3), "place", "rank") == [
        row for row in expected if row[1] <= 3
    ]
    assert (
        collect_rows(top_n_per_group(df, ["team"], order, 5000), "place", "rank")
        == expected
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(999, leaf) for leaf in range(500, 700)],
        *[(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)],
        *[(node, node + 1) for node in range(2000, 2200)],
        (5000, 5000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )

    assert (
        collect_rows(
            find_component_roots(make_df(spark, "a int, b int", edges), "a", "b"),
            "node",
            "root",
        )
        == expected
    )
