"""Tests for near-duplicate vector pairs and clusters against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hpcledger.llm.embedding_dedup import (
    CollisionCounting,
    find_near_duplicate_vectors,
    quantise_unit_vectors,
    iter_window_pairs,
)
from tests.llm.corpora import (
    collect_by_id,
    reference_connected_components,
    table,
    with_clashing_columns,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.mark.parametrize(
    "block_rows", [1024, 100, 8], ids=["one shard", "several shards", "pairs of blocks"]
)
def test_clusters_near_threshold_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 24))[
        np.concatenate([np.zeros(200, int), rng.integers(0, 60, 400)])
    ]
    vectors = centres + rng.normal(size=centres.shape) * rng.choice(
        [0, 0.1, 0.15, 0.2], (600, 1)
    )
    labels = (rng.random(600) < 0.2).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    components = reference_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )

    vectors_df = table(
        spark, list(zip(range(600), vectors.tolist(), labels.tolist())), VECTOR_SCHEMA
    )
    result = collect_by_id(
        find_near_duplicate_vectors(
            vectors_df, CollisionCounting(block_rows=block_rows), label_column="label"
        )
    )
    assert result == {
        n: (n, adjacency[n].sum(), root, n == root) for n, root in components.items()
    }


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (n, vector, 0) for n, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 1),
        (23, [1.0, 1.0, 0.0], 0),
    ]
    rows += [
        (30, [1.0, 1.0], 0),
        (31, [1e300, 1e300], 0),
        (32, [1e-300, 1e-300], 0),
        (32, [1e-300, 1e-300], 0),
    ]
    rows += [(None, [1.0, 1.0], 0)]
    result = find_near_duplicate_vectors(
        with_clashing_columns(table(spark, rows, VECTOR_SCHEMA)), label_column="label"
    ).collect()
    expected = [
        (n, 3, 30, n == 30) if n in (30, 31, 32) else (n, 0, n, True)
        for n, _, _ in rows
    ]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


def test_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).collect() == []


def test_collision_counting_meets_target_recall_with_few_false_positives():
    lsh = CollisionCounting(miss_rate=0.02)
    rng = np.random.default_rng(2)
    queries, orthogonal = rng.normal(size=(2, 1500, 256))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    orthogonal -= queries * (orthogonal * queries).sum(axis=1, keepdims=True)
    points = 0.98 * queries + math.sqrt(1 - 0.98**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    positions = lsh.positions(
        quantise_unit_vectors(np.concatenate([queries, points])), lsh.projections
    )
    pairs = np.stack(
        np.meshgrid(np.arange(1500), np.arange(1500, 3000), indexing="ij"), axis=1
    )
    is_candidate = np.array(
        [lsh.collide_often(positions, query_pairs) for query_pairs in pairs]
    )
    assert is_candidate.trace() >= 0.97 * 1500
    assert is_candidate.sum() - is_candidate.trace() < 100


def test_window_pairs_yield_each_close_pair_in_a_cell_once(monkeypatch):
    monkeypatch.setattr("hpcledger.llm.embedding_dedup.PAIRS_AT_ONCE", 50)
    cells, positions = np.random.default_rng(3).integers([-2, -40], [2, 40], (300, 2)).T
    pairs = np.sort(
        np.concatenate(list(iter_window_pairs(cells, positions, 5)), axis=1), axis=0
    )
    is_close = (cells[:, None] == cells) & (np.abs(positions[:, None] - positions) <= 5)
    assert sorted(pairs.T.tolist()) == np.argwhere(np.triu(is_close, 1)).tolist()


def generate_correlated_vectors(n_vectors, planted):
    """Generate unit vectors with a mean cosine similarity of 0.75.

    The last ``planted`` vectors are near-duplicates of the first ``planted``, each with a similarity of 0.9801.
    """
    rng = np.random.default_rng(n_vectors)
    vectors = rng.normal(size=(n_vectors, 64)) + math.sqrt(3)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    originals = vectors[:planted]
    orthogonal = rng.normal(size=(planted, 64))
    orthogonal -= originals * (orthogonal * originals).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    vectors[n_vectors - planted :] = (
        0.9801 * originals + math.sqrt(1 - 0.9801**2) * orthogonal
    )
    return vectors


def test_finds_planted_pairs_in_large_correlated_group(spark):
    vectors = generate_correlated_vectors(20_000, planted=500)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )
    result = collect_by_id(
        find_near_duplicate_vectors(vectors_df).filter("n_links > 0")
    )
    assert result == {
        n: (n, 1, n % 19_500, n < 500) for n in [*range(500), *range(19_500, 20_000)]
    }


def test_candidate_pair_fraction_decreases_with_group_size():
    def estimate_candidate_fraction(n_vectors):
        unit_vectors = quantise_unit_vectors(
            generate_correlated_vectors(n_vectors, planted=0)
        )
        depth = lsh.depth(n_vectors, math.sqrt(0.5))
        sweeps = (
            iter_window_pairs(*lsh.places(unit_vectors, depth, sweep), lsh.reach)
            for sweep in range(4)
        )
        n_candidates = (
            sum(pairs.shape[1] for sweep in sweeps for pairs in sweep)
            / 4
            * lsh.sweeps(depth)
        )
        return n_candidates / math.comb(n_vectors, 2)

    lsh = CollisionCounting()
    assert (
        2 * estimate_candidate_fraction(100_000)
        < estimate_candidate_fraction(20_000)
        < 0.6
    )
