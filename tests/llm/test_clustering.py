"""Tests for k-means with rotation-based distance bounds against an integer implementation of Lloyd's algorithm."""

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from hpcledger.llm import queries
from hpcledger.llm.clustering import (
    KMeans,
    Rotation,
    cluster_vectors,
    find_nearest_centroids,
)
from tests.llm.corpora import collect_by_id, table, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, config):
    """Run Lloyd's algorithm and return the final centroids and each row's (id, cluster, squared distance)."""

    def find_nearest(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, c)), cluster_id)
            for cluster_id, c in enumerate(centroids)
        )[::-1]

    points = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
    ]
    init_candidates = sorted(
        (vec_id is None, digest(f"{config.seed}:{vec_id}"), point)
        for vec_id, point in points
    )
    centroids = [point for *_, point in init_candidates[: config.n_clusters]]
    for _ in range(config.n_rounds):
        clusters = [[] for _ in centroids]
        for _, point in points:
            clusters[find_nearest(point)[0]].append(point)
        centroids = [
            [sum(coords) // len(members) for coords in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return centroids, [(vec_id, *find_nearest(point)) for vec_id, point in points]


def assert_matches_reference_kmeans(result, rows, config):
    centroids, members = reference_kmeans(rows, config)
    assert sorted((row[:3] for row in result.members.collect()), key=str) == sorted(
        members, key=str
    )
    distances_by_cluster = [
        [distance for _, cluster, distance in members if cluster == n]
        for n in range(len(centroids))
    ]
    expected = [
        (n, centroid, len(distances), sum(distances))
        for n, (centroid, distances) in enumerate(zip(centroids, distances_by_cluster))
    ]
    assert sorted(map(tuple, result.clusters.collect())) == expected


@pytest.mark.parametrize("n_leading, offset", [(0, 0), (2, 0), (6, 0), (3, 10**8)])
def test_rotation_preserves_nearest_centroid_and_tie_breaking(n_leading, offset):
    rng = np.random.default_rng(1)
    points = rng.integers(-2, 3, (3000, 6)) + offset
    centroids = rng.integers(-2, 3, (40, 6)) + offset
    rotation = Rotation(
        np.zeros(6), np.linalg.qr(rng.normal(size=(6, 6)))[0], n_leading
    )
    clusters, distances, _ = find_nearest_centroids(
        points, rotation.sketch(points), centroids, rotation.sketch(centroids)
    )
    distance_matrix = np.square(points[:, None] - centroids).sum(axis=2)
    assert (clusters == distance_matrix.argmin(axis=1)).all() and (
        distances == distance_matrix.min(axis=1)
    ).all()


def test_bound_prunes_most_distance_computations_on_low_rank_data(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 4)) @ rng.normal(size=(4, 32)) + rng.normal(
        3, 0.05, (400, 32)
    )
    rows = list(enumerate(vectors.tolist()))
    config = KMeans(dimensions=32, n_clusters=20, n_leading=4)
    result = cluster_vectors(table(spark, rows, VECTOR_SCHEMA), config)
    assert_matches_reference_kmeans(result, rows, config)
    assert np.mean([row.n_measured for row in result.members.collect()]) < 1.5


def test_invalid_vectors_are_dropped_and_duplicates_leave_empty_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        *[(1, [0.5, -0.51])] * 5,
        (1, [0.0, 0.0]),
        (None, [-9.0, 1e6]),
        (2, [-0.001, 0.3]),
    ]
    config = KMeans(dimensions=2, n_clusters=5)
    vectors_df = with_clashing_columns(
        table(
            spark, [*valid_rows, *enumerate(invalid_vectors, start=10)], VECTOR_SCHEMA
        )
    )
    result = cluster_vectors(vectors_df, config)
    assert_matches_reference_kmeans(result, valid_rows, config)
    assert not result.clusters.filter("size = 0").isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0, 2.0]), (2, [3.0, 4.0])]], ids=["empty", "few"]
)
def test_centroid_count_is_capped_at_vector_count(spark, rows):
    config = KMeans(dimensions=2, n_rounds=1)
    assert_matches_reference_kmeans(
        cluster_vectors(table(spark, rows, VECTOR_SCHEMA), config), rows, config
    )


def test_rejects_int64_overflow_and_too_many_clusters(spark):
    with pytest.raises(ValueError, match="64 bits"):
        cluster_vectors(
            table(spark, [(1, [1e30])], VECTOR_SCHEMA), KMeans(dimensions=1)
        )
    with pytest.raises(ValueError, match="at most"):
        KMeans(n_clusters=10**6)


def test_embedding_clusters_job_matches_reference(spark, data_dir):
    embedding_rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    centroids, members = reference_kmeans(
        [(row["vec_id"], row["embedding"]) for row in embedding_rows], KMeans()
    )
    inertias = [
        sum(distance for _, cluster, distance in members if cluster == n)
        for n in range(len(centroids))
    ]
    assert {
        vec_id: row[1:]
        for vec_id, row in collect_by_id(
            queries.embedding_clusters(spark, data_dir)
        ).items()
    } == {
        vec_id: (
            n,
            distance,
            inertias[n],
            sum(inertias),
            digest(",".join(map(str, centroids[n]))),
        )
        for vec_id, n, distance in members
    }
