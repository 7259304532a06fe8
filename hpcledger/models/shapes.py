"""Cluster jobs by requested resources, as a cross-check on the fixed CPU-count bins."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hpcledger.runtime import checkpoint, run_concurrently

# Maps each feature to its resource request column. The feature is the base-2 logarithm of the request.
SHAPE_FEATURES = {
    "log_cpus": "ncpus",
    "log_walltime": "maxwalltime",
    "log_mem": "maxmem",
}

# k-means|| usually reaches a lower cost, but on small, skewed datasets only random finds enough centroids.
_INIT_MODES = ("k-means||", "random")

_CENTROID_SCHEMA = "cluster_id int, " + ", ".join(
    f"{feature} double" for feature in SHAPE_FEATURES
)


def with_shape_features(jobs: DataFrame) -> DataFrame:
    """Add the log-scaled features, keeping only jobs with positive CPU, walltime and memory requests."""
    return jobs.withColumns(
        {feature: F.log2(request) for feature, request in SHAPE_FEATURES.items()}
    ).dropna(subset=list(SHAPE_FEATURES))


def train_shape_clusters(shapes: DataFrame, path: str, n_clusters: int = 5) -> None:
    """Fit k-means with two initialisation modes, and save the better model's centroids at a new ``path``.

    Most jobs have duplicate requests, so training uses the distinct points, weighted by job count.
    Cluster ids are assigned in ascending order of CPU count.
    """
    spark = shapes.sparkSession
    points = checkpoint(shapes.groupBy(F.array(*SHAPE_FEATURES).alias("point")).count())
    centroids = [row.point for row in points.take(n_clusters + 1)]
    if len(centroids) > n_clusters:
        vectors = points.withColumn("features", array_to_vector("point"))
        estimators = [
            KMeans(k=n_clusters, weightCol="count", initMode=mode, seed=0, maxIter=100)
            for mode in _INIT_MODES
        ]
        models = run_concurrently(
            spark, *[partial(kmeans.fit, vectors) for kmeans in estimators]
        )
        best_model = min(
            models,
            key=lambda model: (
                -len(model.clusterCenters()),
                model.summary.trainingCost,
            ),
        )
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    indexed_centroids = F.posexplode(
        F.lit(sorted(centroids)).cast("array<array<double>>")
    ).alias("cluster_id", "centre")
    coordinates = [
        F.col("centre")[index].alias(feature)
        for index, feature in enumerate(SHAPE_FEATURES)
    ]
    spark.range(1, numPartitions=1).select(indexed_centroids).select(
        "cluster_id", *coordinates
    ).write.parquet(path)


def assign_shape_clusters(shapes: DataFrame, path: str) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid saved at ``path``, or null if there are none."""

    def build_candidate(centroid: Row) -> Column:
        squared_distance = sum(
            (F.col(feature) - centroid[feature]) ** 2 for feature in SHAPE_FEATURES
        )
        return F.struct(
            squared_distance.alias("distance"),
            F.lit(centroid.cluster_id).alias("cluster_id"),
        )

    centroids = (
        shapes.sparkSession.read.schema(_CENTROID_SCHEMA).parquet(path).collect()
    )
    candidates = F.array(*map(build_candidate, centroids)).cast(
        "array<struct<distance: double, cluster_id: int>>"
    )
    return shapes.withColumn("cluster_id", F.array_min(candidates)["cluster_id"])
