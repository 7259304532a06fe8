"""Predict how long a newly submitted job will wait, and how likely it is to fail.

Both models use only features known at submission. Categorical values are hashed into a fixed number of features,
so model size is independent of site size, and unseen or missing values do not contribute to a prediction.
"""

import sys

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.reports.jobs import filter_by_state

SUBMISSION_COLUMNS = (
    "project",
    "queue",
    "username",
    "jobname",
    "jobprio",
    "exe",
    "ctime",
    "maxwalltime",
    "maxmem",
    "ncpus",
)
WAIT_FEATURES = (
    "queue",
    "queue_and_priority",
    "cpus",
    "cpus_squared",
    "hours",
    "office_hours",
)
FAILURE_FEATURES = (
    "queue",
    "project",
    "username",
    "jobname",
    "exe",
    "cpu_class",
    "hour_class",
    "memory_class",
)


def with_failure_label(jobs: DataFrame) -> DataFrame:
    """Filter to finished jobs with a known exit status and add the boolean ``failed`` label."""
    return (
        filter_by_state(jobs)
        .dropna(subset=["exitstatus"])
        .withColumn("failed", F.col("exitstatus") != 0)
    )


def train_wait_model(jobs: DataFrame, path: str) -> None:
    """Fit a ridge regression to the logarithm of ``waittime``, in one pass, and save it at a new ``path``."""
    regression = LinearRegression(solver="normal", regParam=1e-4, standardization=False)
    _train(jobs, F.log1p("waittime"), WAIT_FEATURES, 2**9, regression, path)


def predict_waits(jobs: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_wait`` in seconds using the model at ``path``, or 0 if its training set was empty."""
    wait_seconds = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(sys.float_info.max)
    )
    return _predict(jobs, path, "predicted_wait", wait_seconds, untrained=0.0)


def train_failure_model(jobs: DataFrame, path: str) -> None:
    """Fit a logistic regression to ``failed`` and save it at a new ``path``.

    Features aren't standardised, so regularisation shrinks the coefficients of rare categories the most.
    """
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, standardization=False, maxIter=25
    )
    _train(
        jobs, F.col("failed").cast("double"), FAILURE_FEATURES, 2**16, regression, path
    )


def predict_failures(jobs: DataFrame, path: str) -> DataFrame:
    """Add ``p_fail`` using the model at ``path``, or 0.5 if its training set was empty."""
    return _predict(
        jobs, path, "p_fail", vector_to_array("probability")[1], untrained=0.5
    )


def _with_features(jobs: DataFrame) -> DataFrame:
    def clamped_log2(value: Column) -> Column:
        return F.log2(F.greatest(value, F.lit(1)))

    def bucketize(value: Column) -> Column:
        return F.floor(value).cast("string")

    log_cpus = clamped_log2(F.col("ncpus"))
    log_hours = F.log2(F.greatest("maxwalltime", F.lit(60)) / 3600)
    return jobs.withColumns(
        {
            "queue_and_priority": F.concat_ws(
                "/", "queue", F.col("jobprio").cast("string")
            ),
            "cpus": log_cpus,
            "cpus_squared": log_cpus * log_cpus,
            "hours": log_hours,
            "office_hours": F.hour("ctime").between(9, 17),
            "cpu_class": bucketize(log_cpus),
            "hour_class": bucketize(log_hours),
            "memory_class": bucketize(clamped_log2(F.try_divide("maxmem", "ncpus"))),
        }
    )


def _train(
    jobs: DataFrame,
    label: Column,
    features: tuple[str, ...],
    num_features: int,
    estimator: Estimator,
    path: str,
) -> None:
    training_data = (
        _with_features(jobs).select(*features, label.alias("label")).persist()
    )
    try:
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=num_features
        )
        stages = [] if training_data.isEmpty() else [hasher, estimator]
        Pipeline(stages=stages).fit(training_data).save(path)
    finally:
        training_data.unpersist()


def _predict(
    jobs: DataFrame, path: str, output_column: str, prediction: Column, untrained: float
) -> DataFrame:
    model = PipelineModel.load(path)
    value = prediction if model.stages else F.lit(untrained)
    return model.transform(_with_features(jobs)).select(
        *jobs.columns, value.alias(output_column)
    )
