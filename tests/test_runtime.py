"""Tests for the shared folder, session cloning, concurrent steps and task retries."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from hpcledger import runtime
from hpcledger.loaders.readings import merge_usage_grants
from hpcledger.operators.ordered import MAX_GROUP_ROWS_SETTING, with_row_number
from hpcledger.store import tables
from hpcledger.store.dashboard import get_configured_database
from tests.building import jan, collect_rows, count_rows_on_disk, table


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.coalesce(2).mapInArrow(yield_then_fail, df.schema)


def test_staged_data_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with runtime.staged(spark, spark.range(3)) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert runtime.get_shared_folder(spark).removeprefix("file:") in str(
            staged_file
        )
        assert staged_df.count() == 3
    assert not staged_file.parent.exists()


def test_cluster_requires_shared_folder_and_database_settings():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.get_shared_folder(cluster_session)
    with pytest.raises(RuntimeError, match="database"):
        get_configured_database(cluster_session, trial="any")


def test_cloned_session_inherits_config_without_modifying_original(spark, configure):
    configure("spark.sql.shuffle.partitions", 3)
    configure("fs.example.endpoint", "storage.invalid")
    original_conf = spark.conf.getAll
    cloned_session = runtime.clone_session(
        spark, {"spark.sql.files.openCostInBytes": "1k"}
    )
    assert cloned_session.conf.getAll == original_conf | {
        "spark.sql.files.openCostInBytes": "1k"
    }
    assert spark.conf.getAll == original_conf


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_task_retries_do_not_write_duplicates(spark, store):
    rows = [
        {"usage_date": jan(day), "allocation": float(day // 10)} for day in range(1, 21)
    ]
    merge_usage_grants(
        store, fail_first_task_attempt(table(spark, "scheme_readings", rows))
    )
    assert count_rows_on_disk(store) == {
        "usage_grant_observations": 20,
        "usage_grants": 3,
        "usage_grant_progress": 1,
    }
    assert collect_rows(store.read(tables.USAGE_GRANTS), "grant_date") == [
        (jan(1),),
        (jan(10),),
        (jan(20),),
    ]


def test_task_retries_do_not_affect_row_numbers(spark, configure):
    configure(MAX_GROUP_ROWS_SETTING, 10)
    df = fail_first_task_attempt(spark.range(100).selectExpr("'all' AS team", "id"))
    assert collect_rows(with_row_number(df, ["team"], ["id"]), "id", "rank") == [
        (n, n + 1) for n in range(100)
    ]
