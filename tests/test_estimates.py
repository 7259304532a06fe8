"""Validate sketches against exact counts and models against held-out jobs."""

from math import ceil, floor

import numpy as np
import pytest

from hpcledger.models.shapes import SHAPE_FEATURES
from hpcledger.plans.jobs import queries
from tests.building import write_input_tables
from tests.comparing import run_reference_sql


@pytest.fixture(scope="module")
def jobs(data_dir):
    return run_reference_sql("latest_jobs", data_dir).to_pandas()


def keys(pdf):
    return sorted(zip(pdf.year, pdf.jobid, strict=True))


def test_failure_model_meets_auc_threshold_on_holdout(spark, data_dir, jobs):
    predictions = queries.job_failure_model(spark, data_dir).toPandas()
    finished_jobs = jobs[(jobs.status == "F") & jobs.exitstatus.notna()]
    assert keys(predictions) == keys(
        finished_jobs[finished_jobs.ctime >= queries.TRAINING_CUTOFF]
    )
    n_failures = predictions.failed.sum()
    n_successes = (~predictions.failed).sum()
    concordant_pairs = (
        predictions.p_fail.rank()[predictions.failed].sum()
        - n_failures * (n_failures + 1) / 2
    )
    assert concordant_pairs / (n_failures * n_successes) >= 0.7


def test_clusters_are_compact_and_jobs_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    labelled = queries.job_shape_clusters(spark, data_dir).toPandas()
    points = labelled[list(SHAPE_FEATURES)].to_numpy()
    centroids = labelled.groupby("cluster_id")[list(SHAPE_FEATURES)].mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labelled.cluster_id).mean() >= 0.97
    assert (
        squared_distances[labelled.index, labelled.cluster_id].sum()
        <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "cpus", [[4], [1, 1, 2, 4096], [1] * 500 + [1000, 1001, 1002, 2**30]]
)
def test_few_distinct_shapes_get_one_cluster_each(spark, tmp_path, cpus):
    records = [
        {"jobid": str(n), "ncpus": ncpus, "maxmem": 1}
        for n, ncpus in enumerate([*cpus, 0, None])
    ]
    labelled = queries.job_shape_clusters(
        spark, write_input_tables(tmp_path, job_records=records)
    ).toPandas()
    assert len(labelled) == len(cpus)
    assert (
        labelled.cluster_id.nunique()
        == len(labelled.groupby(["log_cpus", "cluster_id"]))
        == len(set(cpus))
    )


def test_extreme_outlier_leaves_no_cluster_empty(spark, tmp_path):
    cpu_requests = [2**30, 1, *range(100_000, 100_005)]
    records = [
        {"jobid": str(ncpus), "ncpus": ncpus, "maxmem": 1} for ncpus in cpu_requests
    ]
    labelled = queries.job_shape_clusters(
        spark, write_input_tables(tmp_path, job_records=records)
    ).toPandas()
    assert set(labelled.cluster_id) == {0, 1, 2, 3, 4}
