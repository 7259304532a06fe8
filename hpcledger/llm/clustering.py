"""Exact k-means over integer vectors, using a PCA lower bound to skip most distance computations.

Every vector is rotated onto the data's principal axes once and stored with a *sketch*: its leading coordinates and
the norm of the residual. The squared distance between two sketches is the squared projected distance plus the
squared difference of the residual norms, which is a lower bound on the true squared distance. Centroids whose bound
exceeds a known distance are pruned, and distances to the rest are computed in integer arithmetic. Results do not
depend on floating-point rounding or row order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hpcledger.llm.batches import lists_to_matrix
from hpcledger.llm.tables import scratch_tables, materialise_parquet
from hpcledger.runtime import make_unique_folder_path

# The centroids and the rotation matrix are sent to every task, so each is capped at this many elements (32 MB).
MAX_MODEL_ELEMENTS = 2**22

# Maximum number of elements in a task's matrix of lower bounds or of point-centroid differences.
ELEMENTS_PER_BATCH = 2**21

# Lower bounds are reduced by this fraction of the squared norms, which far exceeds any rounding error.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KMeans:
    """Configuration for k-means clustering.

    Attributes:
        dimensions: required vector length.
        n_clusters: number of centroids, capped at the number of vectors.
        n_rounds: number of centroid update iterations.
        scale: quantisation factor; a component x becomes the integer floor(scale * x).
        seed: the initial centroids are the vectors with the smallest SHA-256 of 'SEED:ID', in hash order.
        n_leading: number of principal components in a sketch. Higher values prune more but cost more to compute;
            the clustering is unaffected.
    """

    dimensions: int = 64
    n_clusters: int = 16
    n_rounds: int = 3
    scale: float = 64
    seed: int = 1
    n_leading: int = 24

    def __post_init__(self) -> None:
        if (
            min(self.dimensions, self.n_clusters) < 1
            or min(self.n_rounds, self.n_leading) < 0
        ):
            raise ValueError(
                "dimensions and n_clusters must be positive, and n_rounds and n_leading not negative"
            )
        if max(self.n_clusters, self.dimensions) * self.dimensions > MAX_MODEL_ELEMENTS:
            raise ValueError(
                f"The centroids and the rotation may each hold {MAX_MODEL_ELEMENTS} numbers at most"
            )


@dataclass(frozen=True)
class Rotation:
    """A PCA rotation: the data's ``mean`` and its principal ``axes`` as columns, in descending order of variance."""

    mean: np.ndarray
    axes: np.ndarray
    n_leading: int

    def sketch(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leading rotated coordinates, followed by the norm of its residual."""
        leading, residual = np.hsplit(
            (points - self.mean) @ self.axes, [self.n_leading]
        )
        return np.column_stack([leading, np.linalg.norm(residual, axis=1)])


@dataclass(frozen=True)
class Clustering:
    """The result of :func:`cluster_vectors`.

    Attributes:
        members: one row per vector with its id, ``cluster``, squared ``distance`` to the centroid, and
            ``n_measured``, the number of exact distances computed after pruning.
        clusters: one row per ``cluster`` with its ``centroid``, ``size`` and ``inertia`` (sum of squared distances).
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    config: KMeans = KMeans(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Cluster vectors with Lloyd's algorithm, followed by a final assignment step.

    Each vector is assigned to the nearest centroid, with ties broken by the lowest cluster index. Each centroid is
    updated to the floor of its cluster's mean, or left unchanged if the cluster is empty.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped. If none
    remain, or the input is empty, both results are empty. Duplicate rows are all counted and returned. During
    initialisation, null ids sort last and rows with the same id are ordered by vector. Other columns are ignored,
    regardless of their names. Raises ``ValueError`` if a squared distance could overflow 64 bits.
    """
    spark = vectors.sparkSession
    points = _quantise_vectors(vectors, config, id_column, vector_column)
    with scratch_tables(spark, "clustering") as materialise:
        rotation = _fit_pca(points, config)
        sketched = materialise(_with_sketches(points, rotation))
        centroids = _init_centroids(sketched, config)
        for _ in range(config.n_rounds):
            centroids = _update_centroids(sketched, centroids, rotation)
        members = materialise_parquet(
            _assign_clusters(sketched, centroids, rotation),
            make_unique_folder_path(spark, "clusters"),
        )

    totals = members.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    centroid_lists = _to_list_array(centroids)
    clusters = spark.createDataFrame(
        pa.table({"cluster": cluster_ids, "centroid": centroid_lists})
    )
    return Clustering(
        members.withColumnRenamed("id", id_column),
        clusters.join(totals, "cluster", "left").fillna(0),
    )


def find_nearest_centroids(
    points: np.ndarray,
    sketches: np.ndarray,
    centroids: np.ndarray,
    centroid_sketches: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid, the exact squared distance to it, and the number of distances computed."""

    def squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        differences = points[rows] - centroids[columns]
        return np.einsum("ij,ij->i", differences, differences)

    norms = np.add.outer(
        np.square(sketches).sum(axis=1), np.square(centroid_sketches).sum(axis=1)
    )
    lower_bounds = norms * (1 - ROUNDING_TOLERANCE) - 2 * sketches @ centroid_sketches.T
    point_indices = np.arange(len(points))
    best_by_bound = lower_bounds.argmin(axis=1)
    distances = np.full(lower_bounds.shape, np.iinfo(np.int64).max)
    distances[point_indices, best_by_bound] = squared_distances(
        point_indices, best_by_bound
    )

    is_candidate = lower_bounds <= distances[point_indices, best_by_bound][:, None]
    is_candidate[point_indices, best_by_bound] = False
    candidates = np.stack(np.nonzero(is_candidate))
    for rows, columns in np.array_split(
        candidates,
        is_candidate.sum() * points.shape[1] // ELEMENTS_PER_BATCH + 1,
        axis=1,
    ):
        distances[rows, columns] = squared_distances(rows, columns)
    return distances.argmin(axis=1), distances.min(axis=1), is_candidate.sum(axis=1) + 1


def _quantise_vectors(
    vectors: DataFrame, config: KMeans, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        F.col(id_column), F.col(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    is_valid = (F.size("vector") == config.dimensions) & F.forall(
        "vector", lambda x: F.abs(x) < float("inf")
    )
    point = F.transform("vector", lambda x: F.floor(x * config.scale))
    return df.filter(is_valid).select("id", point.alias("point"))


def _fit_pca(points: DataFrame, config: KMeans) -> Rotation:
    """Fit a PCA rotation from the eigenvectors of the covariance matrix of all points.

    Prepending a 1 to each point lets a single Gram matrix hold the count, the sums and the second moments.
    """
    n_dims = config.dimensions

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_dims + 1, n_dims + 1))
        max_squared_norm = 0.0
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), lists_to_matrix(batch["point"], n_dims)]
            )
            gram += augmented.T @ augmented
            max_squared_norm = (
                np.square(augmented).sum(axis=1).max(initial=max_squared_norm)
            )
        cells = np.arange(gram.size)
        yield pa.record_batch(
            {
                "cell": cells,
                "product": gram.ravel(),
                "largest": np.full(len(cells), max_squared_norm),
            }
        )

    partial_moments = points.select("point").mapInArrow(
        compute_moments, "cell bigint, product double, largest double"
    )
    moments = (
        partial_moments.groupBy("cell")
        .agg(F.sum("product").alias("product"), F.max("largest").alias("largest"))
        .toArrow()
    )
    # A centroid's norm cannot exceed the largest point norm, apart from the error from flooring its components.
    if (
        2 * np.sqrt(moments["largest"].to_numpy().max(initial=0)) + np.sqrt(n_dims)
    ) ** 2 >= 2.0**63:
        raise ValueError(
            "Squared distances might not fit in 64 bits; choose a smaller scale"
        )
    gram = np.zeros((n_dims + 1, n_dims + 1))
    gram.flat[moments["cell"].to_numpy()] = moments["product"].to_numpy()
    means = gram / max(gram[0, 0], 1)
    _, axes = np.linalg.eigh(means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]))
    # Round the mean to integers so that subtracting it is exact.
    return Rotation(
        np.rint(means[0, 1:]), axes[:, ::-1].copy(), min(config.n_leading, n_dims)
    )


def _with_sketches(points: DataFrame, rotation: Rotation) -> DataFrame:
    @F.arrow_udf("array<double>")
    def sketch(batch: pa.Array) -> pa.Array:
        return _to_list_array(
            rotation.sketch(lists_to_matrix(batch, len(rotation.mean)))
        )

    return points.withColumn("sketch", sketch("point"))


def _init_centroids(points: DataFrame, config: KMeans) -> np.ndarray:
    seeded_hash = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("id").cast("string")), 256
    )
    ordered = points.select(seeded_hash.alias("draw"), "point").orderBy(
        F.asc_nulls_last("draw"), "point"
    )
    initial_centroids = [row.point for row in ordered.take(config.n_clusters)]
    return np.array(initial_centroids, np.int64).reshape(-1, config.dimensions)


def _search_batches(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, rotation: Rotation
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, tuple[np.ndarray, ...]]]:
    """Yield size-limited chunks of rows, each with its points and their :func:`find_nearest_centroids` result."""
    centroid_sketches = rotation.sketch(centroids)
    chunk_size = max(ELEMENTS_PER_BATCH // max(centroids.shape), 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            points = lists_to_matrix(chunk["point"], centroids.shape[1])
            sketches = lists_to_matrix(chunk["sketch"], rotation.n_leading + 1)
            yield chunk, points, find_nearest_centroids(
                points, sketches, centroids, centroid_sketches
            )


def _update_centroids(
    sketched: DataFrame, centroids: np.ndarray, rotation: Rotation
) -> np.ndarray:
    """Return the centroids after one iteration. Each task emits one partial sum per cluster, regardless of its size."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for _, points, (clusters, *_) in _search_batches(batches, centroids, rotation):
            np.add.at(sums, clusters, points)
            np.add.at(sizes, clusters, 1)
        non_empty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cluster": non_empty,
                "size": sizes[non_empty],
                "sums": _to_list_array(sums[non_empty]),
            }
        )

    partial_sums = sketched.drop("id").mapInArrow(
        compute_partial_sums, "cluster bigint, size bigint, sums array<bigint>"
    )
    components = partial_sums.select(
        "cluster", "size", F.posexplode("sums").alias("axis", "sum")
    )
    totals = (
        components.groupBy("cluster", "axis").agg(F.sum("sum"), F.sum("size")).toArrow()
    )
    clusters, axes, sums, sizes = (column.to_numpy() for column in totals.columns)
    updated = centroids.copy()
    updated[clusters, axes] = sums // sizes
    return updated


def _assign_clusters(
    sketched: DataFrame, centroids: np.ndarray, rotation: Rotation
) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, (clusters, distances, n_measured) in _search_batches(
            batches, centroids, rotation
        ):
            result_columns = [
                clusters.astype(np.int32),
                distances,
                n_measured.astype(np.int32),
            ]
            yield pa.record_batch(
                [chunk["id"], *result_columns],
                ["id", "cluster", "distance", "n_measured"],
            )

    id_type = sketched.schema["id"].dataType.simpleString()
    return sketched.mapInArrow(
        assign, f"id {id_type}, cluster int, distance bigint, n_measured int"
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
