"""Tests for streaming restarts, failures and late-arriving data."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from hpcledger.loaders.dumps import DumpLoader
from hpcledger.loaders.readings import merge_jobs, merge_usage_grants
from hpcledger.store import tables
from hpcledger.streaming import live
from hpcledger.streaming.inbox import await_all, watch_dumps, watch_readings
from tests.building import (
    NEW_YEAR,
    write_dump_files,
    jan,
    make_quota_table,
    collect_rows,
    count_rows_on_disk,
    make_snapshot,
    table,
    collect_values,
)


def test_restart_reads_only_new_files_regardless_of_age_and_retries_failed_batch(
    store, tmp_path, monkeypatch
):
    loader = DumpLoader(store, archive=False)
    inbox = tmp_path / "inbox"
    file_counts = []
    original_load = loader.load_listed

    def load_and_fail_once(feed, files_df):
        file_counts.append(original_load(feed, files_df).found)
        if len(file_counts) == 2:
            raise OSError("lost before the batch was marked done")

    def write_quota_dump(name, size):
        # The second row of the table is deliberately malformed so that it is rejected.
        write_dump_files(
            inbox,
            {
                name: make_snapshot(
                    NEW_YEAR,
                    make_quota_table(f"p1 scratch {size} 9 9 1 9 9", "short row"),
                )
            },
        )

    monkeypatch.setattr(loader, "load_listed", load_and_fail_once)
    write_quota_dump("b.log", 2)
    watch_dumps(loader, "quota", str(inbox)).awaitTermination()

    write_quota_dump("a.log", 1)
    os.utime(inbox / "a.log", (1, 1))
    with pytest.raises(StreamingQueryException):
        watch_dumps(loader, "quota", str(inbox)).awaitTermination()
    row_counts_before = count_rows_on_disk(store)
    for _ in range(2):
        watch_dumps(loader, "quota", str(inbox)).awaitTermination()

    assert file_counts == [1, 1, 1]
    assert count_rows_on_disk(store) == row_counts_before
    assert collect_values(store.read(tables.PROJECT_STORAGE), "size") == [2]
    assert collect_values(store.versions(tables.REJECTS), "file_name") == [
        "a.log",
        "b.log",
    ]


def test_stream_quarantines_empty_dump_once(store, tmp_path):
    inbox = write_dump_files(
        tmp_path / "inbox", {"1:1.p.scratch.json": "", "1:2.p.scratch.json": "[]"}
    )
    watch_dumps(DumpLoader(store), "scan", inbox, max_files=1).awaitTermination()
    assert collect_rows(store.versions(tables.REJECTS), "file_name", "reason") == [
        ("1:1.p.scratch.json", "bad_json")
    ]


def test_long_stream_detects_empty_dumps_in_every_batch(store, tmp_path, monkeypatch):
    loader = DumpLoader(store)
    batches = []
    file_names = [f"{n:02} é.log" for n in range(12)]
    monkeypatch.setattr(
        loader,
        "load_listed",
        lambda _, files_df: batches.append(collect_values(files_df, "url")),
    )
    inbox = write_dump_files(tmp_path / "inbox", dict.fromkeys(file_names, ""))
    watch_dumps(loader, "quota", inbox, max_files=1).awaitTermination()
    assert sorted(batches) == [
        [(tmp_path / "inbox" / name).as_uri()] for name in file_names
    ]


def test_long_running_query_uses_caller_session(spark, store, tmp_path):
    query = watch_dumps(
        DumpLoader(store),
        "jobs",
        write_dump_files(tmp_path / "inbox", {}),
        every="1 minute",
    )
    try:
        assert [active_query.id for active_query in spark.streams.active] == [query.id]
    finally:
        query.stop()


def test_failed_query_stops_other_queries(spark, store, tmp_path):
    def fail(*_):
        raise OSError("disk full")

    inbox = str(tmp_path / "inbox")
    table(spark, "usage_readings", [{}]).write.parquet(inbox)
    handlers = {"idle": lambda *_: None, "failing": fail}
    queries = [
        watch_readings(store, name, "usage_readings", inbox, handlers[name], "1 minute")
        for name in handlers
    ]
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_all(queries)
    assert spark.streams.active == []


def test_late_reading_backdates_grant_change(spark, store, tmp_path):
    inbox = str(tmp_path / "inbox")

    def stream_and_collect(*rows):
        table(spark, "scheme_readings", list(rows)).write.mode("append").parquet(inbox)
        watch_readings(
            store, "grants", "scheme_readings", inbox, merge_usage_grants
        ).awaitTermination()
        return collect_rows(store.read(tables.USAGE_GRANTS), "grant_date", "allocation")

    initial_rows = [
        {"usage_date": jan(1), "allocation": 5.0},
        {"usage_date": jan(3), "allocation": 8.0},
    ]
    assert stream_and_collect(*initial_rows) == [(jan(1), 5.0), (jan(3), 8.0)]
    assert stream_and_collect(
        {"reading_id": 3, "usage_date": jan(2), "allocation": 8.0}
    ) == [(jan(1), 5.0), (jan(2), 8.0)]


def test_corrections_replace_earlier_values_in_daily_total(spark, store):
    def update_and_collect(*rows):
        live.update_project_usage(store, table(spark, "usage_readings", list(rows)))
        return collect_rows(
            store.read(tables.PROJECT_DAILY_USAGE), "usage_date", "n_users", "ksu"
        )

    initial_rows = [
        {"usage_su": 1000.0},
        {"username": "bob", "usage_su": 500.0},
        {"usage_date": jan(2)},
    ]
    assert update_and_collect(*initial_rows) == [(jan(1), 2, 1.5), (jan(2), 1, None)]
    assert update_and_collect({"reading_id": 9, "usage_su": None}) == [
        (jan(1), 2, 0.5),
        (jan(2), 1, None),
    ]


def test_job_counts_track_status_and_queue_changes(spark, store):
    def update_and_collect(records_df):
        live.update_job_counts(store, records_df, NEW_YEAR)
        return collect_rows(
            store.read(tables.JOB_COUNTS),
            "queue",
            "status",
            "n_jobs",
            "ncpus",
            "oldest_ctime",
        )

    noon = NEW_YEAR + timedelta(hours=12)
    later = NEW_YEAR + timedelta(days=3)
    queued_jobs = [
        {"status": "Q", "ncpus": 4},
        {"jobid": "2", "status": "Q", "ctime": later},
        {"jobid": "3", "status": "H"},
    ]
    assert update_and_collect(table(spark, "job_records", queued_jobs)) == [
        ("normal", "H", 1, 0, NEW_YEAR),
        ("normal", "Q", 2, 4, NEW_YEAR),
    ]

    updates = [
        {"mtime": later, "queue": "fast", **job}
        for job in ({"status": "R", "ncpus": 4}, {"jobid": "3"})
    ]
    updates_df = table(spark, "job_records", updates)
    # Simulate an earlier attempt at this batch that failed after merging the jobs.
    merge_jobs(store, updates_df, NEW_YEAR)
    fast_queue_rows = [("fast", "F", 1, 0, NEW_YEAR), ("fast", "R", 1, 4, NEW_YEAR)]
    assert update_and_collect(updates_df) == [
        *fast_queue_rows,
        ("normal", "Q", 1, 0, later),
    ]

    new_job_df = table(
        spark, "job_records", [{"jobid": "4", "status": "Q", "ctime": noon}]
    )
    assert update_and_collect(new_job_df) == [
        *fast_queue_rows,
        ("normal", "Q", 2, 0, noon),
    ]


def test_quota_alerts_span_quarters_and_are_updated_and_cleared(spark, store):
    def update_and_collect(*readings):
        rows = [
            {"ts": NEW_YEAR + timedelta(days=day), "size": size}
            for day, size in readings
        ]
        live.update_quota_alerts(store, table(spark, "quota_readings", rows))
        alerts = collect_rows(store.read(tables.QUOTA_ALERTS), "since_ts", "ts")
        return [
            ((since_ts - NEW_YEAR).days, (last_ts - NEW_YEAR).days)
            for since_ts, last_ts in alerts
        ]

    assert update_and_collect((-9, 100), (-5, 101), (-1, 101), (2, 101)) == [(-5, 2)]
    assert update_and_collect((-3, 100)) == [(-1, 2)]
    assert update_and_collect((4, 100)) == []
