"""Test concurrent store access. Each ``Store`` instance simulates a process, since they share only the location."""

import os
import signal
import subprocess
import sys
import time
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from hpcledger import DumpLoader, LeaseLost, Store, StoreBusy, declare_project
from hpcledger.runtime import run_concurrently
from hpcledger.store import tables
from tests.building import (
    write_dump_files,
    make_df,
    make_quota_table,
    count_rows_on_disk,
    make_snapshot,
    collect_values,
)

KILLED_WRITER_SCRIPT = """
import os, signal, sys
from hpcledger import Store, build_session
from hpcledger.store.tables import PROJECTS

store = Store(build_session("local[1]"), sys.argv[1], lease_seconds=2)
rows = store.spark.sql("SELECT 'lost' AS project, '' AS description")
with store.exclusive(PROJECTS.name), store.appending((PROJECTS, rows)):
    os.killpg(0, signal.SIGKILL)
"""


def open_second_store(store, **options):
    return Store(store.spark, store.location, **options)


def test_second_writer_raises_store_busy_while_lease_is_held(store):
    first = open_second_store(store, lease_seconds=2)
    second = open_second_store(store, patience_seconds=3)
    with first.exclusive("projects"), first.exclusive("projects"), second.exclusive(
        "users"
    ):
        with pytest.raises(
            StoreBusy, match=f"-{os.getpid()}-.* is working on projects"
        ):
            declare_project(second, "p1")
    declare_project(second, "p1")
    assert count_rows_on_disk(store) == {"projects": 1}


def test_concurrent_writers_are_serialized_and_release_leases(spark, store, tmp_path):
    def increment_counter(writer):
        for _ in range(3):
            with writer.exclusive("counter"):
                current_value = len(counter_values)
                time.sleep(0.02)
                counter_values.append(current_value)

    counter_values = []
    run_concurrently(
        spark, *[partial(increment_counter, open_second_store(store)) for _ in range(4)]
    )
    assert counter_values == list(range(12))
    assert not list(tmp_path.glob("store/leases/counter@*@60"))


def test_stalled_writer_loses_expired_lease_and_commits_nothing(spark, store, tmp_path):
    stalled_writer = open_second_store(store, lease_seconds=1000)
    df = make_df(spark, tables.PROJECTS.schema, [("p1", "late")])
    with pytest.raises(LeaseLost), stalled_writer.exclusive(
        "projects"
    ), stalled_writer.appending((tables.PROJECTS, df)):
        (lease_file,) = tmp_path.glob("store/leases/projects@*")
        os.utime(lease_file, (time.time() - 1001,) * 2)
        declare_project(store, "p1", "in time")
    assert collect_values(store.versions(tables.PROJECTS), "description") == ["in time"]


def test_killed_writer_needs_no_recovery_and_orphaned_files_are_kept(store, tmp_path):
    command = [sys.executable, "-c", KILLED_WRITER_SCRIPT, store.location]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], start_new_session=True, timeout=300
    )
    assert result.returncode == -signal.SIGKILL
    orphaned_files = [
        *tmp_path.glob("store/leases/projects@*"),
        *tmp_path.glob("store/incoming/**/*.parquet"),
    ]

    declare_project(open_second_store(store, patience_seconds=30), "p1")
    assert collect_values(store.read(tables.PROJECTS), "project") == ["p1"]
    assert len(orphaned_files) == 2 and all(path.exists() for path in orphaned_files)


def test_concurrent_loaders_store_same_file_once_and_reader_sees_no_duplicates(
    spark, store, tmp_path
):
    def make_log_file(day):
        # The second row of the table is deliberately malformed so that it is rejected.
        return {
            f"{day}.log": make_snapshot(
                datetime(2024, 1, day),
                make_quota_table(f"p1 scratch 5 {day}0000 9 1 9 9", "short"),
            )
        }

    def load(name, files):
        try:
            return (
                DumpLoader(open_second_store(store))
                .load_paths("quota", [write_dump_files(tmp_path / name, files)])
                .found
            )
        finally:
            finished_loaders.append(name)

    def poll_for_duplicates():
        while len(finished_loaders) < 2:
            timestamps = collect_values(store.read(tables.PROJECT_STORAGE), "ts")
            assert len(set(timestamps)) == len(timestamps)
            time.sleep(1)

    finished_loaders = []
    *found_counts, _ = run_concurrently(
        spark,
        partial(load, "a", make_log_file(1) | make_log_file(2)),
        partial(load, "b", make_log_file(2) | make_log_file(3)),
        poll_for_duplicates,
    )
    row_counts = count_rows_on_disk(store)
    assert sorted(found_counts) == [1, 2]
    assert [
        row_counts[name]
        for name in ("archive", "rejects", "project_storage", "projects")
    ] == [3, 3, 3, 1]
    assert collect_values(store.read(tables.STORAGE_GRANTS), "capacity") == [
        10_000,
        20_000,
        30_000,
    ]
