"""Tests for loading dump files and typed readings into a store. The malformed dumps are synthetic."""

import gzip
import json
import os
from datetime import date, datetime

import pytest

from hpcledger.loaders import dimensions, readings
from hpcledger.loaders.dumps import DumpLoader, LoadReport
from hpcledger.operators.identity import Directory
from hpcledger.plans.inputs import Inputs, split_into_two_loads
from hpcledger.settings import Site
from hpcledger.sources.files import read_dump_files, unpack_dump_files
from hpcledger.store import tables
from hpcledger.store.parquet import Store
from hpcledger.streaming.inbox import watch_dumps, watch_readings
from tests.building import (
    make_account_report,
    write_dump_files,
    make_job_entry,
    dumps,
    make_df,
    jan,
    make_quota_table,
    collect_rows,
    count_rows_on_disk,
    make_scan_entry,
    make_snapshot,
    table,
    collect_values,
)
from tests.comparing import run_reference_sql


@pytest.fixture
def directory(spark):
    users = [
        {"username": "ann", "uid": 7, "gid": 50, "fullname": "Ann Lee"},
        {"username": "zed", "uid": 7},
    ]
    return Directory(
        table(spark, "host_users", users),
        table(spark, "host_groups", [{"group_name": "g1", "gid": 50}]),
    )


EDGE_CASE_FILE_NAMES = [
    "_hidden.log",
    ".dot",
    "",
    "a b*.log",
    "é霧\n.log",
    "x" * 5000,
    "plain.gz",
    f"{'0' * 64}.named",
]


def contents(files_df):
    return dict(
        collect_rows(
            files_df.withColumn("content", files_df.content.cast("string")),
            "file_name",
            "content",
        )
    )


@pytest.mark.parametrize("compress", [False, True])
def test_unpack_and_read_round_trip_with_edge_case_file_names(
    spark, tmp_path, compress
):
    files = {
        "2024-01-06T03:00:00.p1.scratch.json": "[]\r\n",
        "empty.log": "",
        "a+b.log": "é\n\n",
        "_empty": "",
    }
    files |= {name: f"line\nof {name[:9]}" for name in EDGE_CASE_FILE_NAMES}
    unpack_dump_files(dumps(spark, files), str(tmp_path), compress)
    write_dump_files(tmp_path, {"by hand %41 [1].log": "h"})

    files_df = read_dump_files(spark, [str(tmp_path)])
    assert contents(files_df) == files | {"by hand %41 [1].log": "h"}
    assert files_df.count() == len(os.listdir(tmp_path)) == len(files) + 1


def test_unpack_raises_on_unsupported_filesystem(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "hpcledger.sources.files.make_folder", lambda *_: "viewfs://cluster/inbox"
    )
    with pytest.raises(OSError, match="Can't write single files"):
        unpack_dump_files(dumps(spark, {"a.log": "x"}), str(tmp_path))


def test_streaming_preserves_edge_case_file_names(spark, store, tmp_path):
    unpack_dump_files(
        dumps(spark, dict.fromkeys(EDGE_CASE_FILE_NAMES, "not a dump")),
        str(tmp_path / "inbox"),
    )
    watch_dumps(DumpLoader(store), "jobs", str(tmp_path / "inbox")).awaitTermination()
    rejected_rows = collect_rows(store.versions(tables.REJECTS), "file_name", "raw")
    assert rejected_rows == [
        (name, "not a dump") for name in sorted(EDGE_CASE_FILE_NAMES)
    ]


def test_relative_paths_and_globs_may_contain_colons(spark, tmp_path):
    first = "2024-01-06T03:00:00.p1.scratch.json"
    second = "2024-01-07T03:00:00.p1.gdata.json"
    write_dump_files(tmp_path, {first: "1", second: "", "notes:[1].txt": "3"})
    filesystem = spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark._jsc.hadoopConfiguration()
    )
    relative_path = os.path.relpath(
        tmp_path / first, filesystem.getWorkingDirectory().toUri().getPath()
    )
    # Put a colon before the first slash to mimic a bare file name.
    assert contents(read_dump_files(spark, [f"03:00/../{relative_path}"])) == {
        first: "1"
    }
    assert contents(read_dump_files(spark, [f"{tmp_path}/*.json"])) == {
        first: "1",
        second: "",
    }
    paths = [f"{tmp_path}/*T03:00:00.p1.s*", f"{tmp_path}/notes:[1].txt"]
    assert contents(read_dump_files(spark, paths)) == {first: "1", "notes:[1].txt": "3"}


def test_loads_gzipped_logs_and_reports_non_text_files_as_rejects(store, tmp_path):
    log = make_snapshot(
        datetime(2024, 1, 6), make_quota_table("p1 scratch 5 9 9 1 9 9")
    ).encode()
    invalid_files = {
        "cut.log.gz": gzip.compress(log)[:-9],
        "image.log": b"\x89PNG\x00\xff",
    }
    valid_files = {"old.log.gz": gzip.compress(log), "stray.log": log + b"caf\xe9\n"}
    inbox = write_dump_files(tmp_path / "inbox", {".partial": "x", "_draft": "y"})
    for name, content in (invalid_files | valid_files).items():
        (tmp_path / "inbox" / name).write_bytes(content)

    report = DumpLoader(store).load_paths("quota", [inbox])
    assert (
        str(report)
        == "quota: 2 entries found, 2 refused; passed over 2 hidden file(s) or subfolder(s)"
    )
    assert collect_rows(store.read(tables.REJECTS), "file_name", "reason") == [
        (name, "not_text") for name in invalid_files
    ]
    archived = dict(collect_rows(store.read(tables.ARCHIVE), "file_name", "content"))
    assert archived == invalid_files | {
        "old.log": log,
        "stray.log": valid_files["stray.log"],
    }


def test_incremental_load_does_not_reopen_loaded_files(store, tmp_path):
    loader = DumpLoader(store)
    report = json.dumps([make_scan_entry()])
    inbox = write_dump_files(
        tmp_path / "inbox", {"1:1.p1.scratch.json": report + " " * 5000}
    )
    assert loader.load_paths("scan", [inbox]).found == 1
    # Change the content but not the size or mtime, so that reopening the file would load it again.
    loaded_file = tmp_path / "inbox" / "1:1.p1.scratch.json"
    mtime_ns = loaded_file.stat().st_mtime_ns
    loaded_file.write_text(" " * 5000 + report)
    os.utime(loaded_file, ns=(mtime_ns, mtime_ns))
    write_dump_files(
        tmp_path / "inbox", {f"2:{n} é+%.p1.scratch.json": report for n in range(12)}
    )
    load_reports = [loader.load_paths("scan", [inbox]) for _ in range(2)]
    assert load_reports == [LoadReport("scan", 12, 0), LoadReport("scan", 0, 0)]


def test_account_logs_populate_fact_history_and_dimension_tables(
    store, directory, tmp_path
):
    log = (
        make_snapshot(
            datetime(2024, 1, 1, 6),
            make_account_report(used=10.0, ann=4.0, bob=6.0),
            "collector restarted",
        )
        + make_snapshot(
            datetime(2024, 1, 1, 18), make_account_report(used=20.0, ann=14.0)
        )
        + make_snapshot(
            datetime(2024, 1, 2, 6),
            make_account_report(used=30.0, grant=500.0, ann=None),
        )
    )
    loader = DumpLoader(store, directory, Site(system="deep"), archive=False)
    inbox = write_dump_files(tmp_path / "inbox", {"account.log": log})
    assert loader.load_paths("account", [inbox]) == LoadReport(
        "account", found=3, rejected=1
    )

    assert collect_rows(
        store.read(tables.USER_USAGE), "username", "usage_date", "usage_su", "usage_cpu"
    ) == [
        ("ann", jan(1), 14.0, None),
        ("ann", jan(2), None, None),
        ("bob", jan(1), 6.0, None),
    ]
    assert collect_rows(store.read(tables.PROJECT_USAGE), "queue", "usage_su") == [
        ("combined", 20.0),
        ("combined", 30.0),
    ]
    assert collect_rows(store.read(tables.SCHEME_USAGE), "usage_date", "usage_su") == [
        (jan(1), 980.0),
        (jan(2), 470.0),
    ]
    assert collect_rows(
        store.read(tables.USAGE_GRANTS), "grant_date", "allocation"
    ) == [(jan(1), 1000.0), (jan(2), 500.0)]
    assert collect_rows(store.read(tables.USERS), "username", "uid", "fullname") == [
        ("ann", 7, "Ann Lee"),
        ("bob", None, "bob"),
    ]
    assert collect_rows(
        store.read(tables.SYSTEM_QUEUES), "system", "queue", "chargeweight"
    ) == [("deep", "combined", 2.0)]
    assert collect_rows(store.read(tables.QUARTERS), "start_date", "end_date") == [
        (jan(1), date(2024, 3, 31))
    ]
    assert collect_values(store.read(tables.SCHEMES), "scheme") == ["Merit"]
    assert collect_rows(
        store.read(tables.REJECTS), "file_name", "position", "reason", "raw"
    ) == [("account.log", "4", "bad_json", "collector restarted")]

    row_counts = count_rows_on_disk(store)
    loader.load_paths("account", [inbox])
    assert count_rows_on_disk(store) == row_counts
    assert not store.has(tables.ARCHIVE)


def test_late_arriving_quota_log_corrects_grant_history(spark, store):
    def make_log(day, quota):
        return make_snapshot(
            datetime(2024, 1, day, 6), make_quota_table(f"p1 gdata 5 {quota} 0 1 9 0")
        )

    loader = DumpLoader(store)
    loader.load(
        "quota",
        dumps(spark, {"a.log": make_log(1, 0) + make_log(3, 1500) + make_log(4, 2400)}),
    )
    assert collect_rows(
        store.read(tables.STORAGE_GRANTS), "grant_date", "capacity"
    ) == [(jan(1), 0), (jan(3), 1500)]

    loader.load("quota", dumps(spark, {"b.log": make_log(2, 1100)}))
    expected = [(jan(1), 0), (jan(2), 1100), (jan(4), 2400)]
    assert (
        collect_rows(store.read(tables.STORAGE_GRANTS), "grant_date", "capacity")
        == expected
    )
    assert collect_rows(
        store.read(tables.STORAGE_POINTS), "system", "storagepoint"
    ) == [("hpc1", "gdata")]
    assert collect_values(store.read(tables.SCHEMES), "scheme") == ["Combined"]


def test_scratch_is_charged_by_location_and_long_term_storage_by_group(
    store, directory, tmp_path
):
    shared_entry = make_scan_entry(
        blocks={"single": 2, "multiple": 1.9}, count={"single": 1, "multiple": 0.5}
    )
    unknown_owner_entry = make_scan_entry(
        uid=8, gid=51, scan_time="2023-12-31T23:30:00-11:00"
    )
    files = {
        "2024-01-06T03:00:00.p1.scratch.json": json.dumps(
            [make_scan_entry(), shared_entry]
        ),
        "2024-01-06T03:00:00.p1.gdata2.json": json.dumps(
            [make_scan_entry(), unknown_owner_entry]
        ),
        "2024-01-07T03:00:00.p1.gdata2.json": "",
    }
    DumpLoader(store, directory).load_paths(
        "scan", [write_dump_files(tmp_path / "inbox", files)]
    )

    columns = ("project", "folder", "username", "system", "scandate", "size", "inodes")
    assert collect_rows(store.read(tables.USER_STORAGE), *columns) == [
        ("51", "p1", "8", "global", date(2023, 12, 31), 4096, 2),
        ("g1", "p1", "ann", "global", jan(6), 4096, 2),
        ("p1", "g1", "ann", "hpc1", jan(6), 1536, 1),
    ]
    assert collect_rows(store.read(tables.QUARTERS), "year", "quarter") == [
        (2023, "q4"),
        (2024, "q1"),
    ]
    assert collect_rows(store.read(tables.REJECTS), "position", "reason") == [
        ("0", "bad_json")
    ]
    assert contents(store.read(tables.ARCHIVE)) == files


def test_stale_job_record_does_not_overwrite_newer_state(spark, store):
    finished_job = make_job_entry(
        job_state="F",
        stime="Tue Mar 12 09:10:00 2024",
        mtime="Tue Mar 12 10:10:00 2024",
        Resource_List={
            "walltime": "100:00:00",
            "jobprio": "0",
            "ncpus": 16,
            "mem": "2gb",
        },
        resources_used={"walltime": "01:00:00", "cput": "08:00:00"},
        executable="<job:Executable>/bin/model</job:Executable>",
    )
    prior_year_job = make_job_entry(ctime="Sun Dec 31 23:00:00 2023")
    loader = DumpLoader(store, as_of=datetime(2024, 1, 1))
    loader.load(
        "jobs", dumps(spark, {"a.json": json.dumps({"1.server": finished_job})})
    )
    report = loader.load(
        "jobs",
        dumps(
            spark,
            {
                "b.json": json.dumps(
                    {"1": make_job_entry(), "1.old": prior_year_job, "2": {}}
                )
            },
        ),
    )

    assert (
        str(report) == "jobs: 2 entries found, 1 refused, 1 new, 1 updated or unchanged"
    )
    columns = (
        "year",
        "jobid",
        "status",
        "exe",
        "waittime",
        "maxwalltime",
        "maxmem",
        "mem",
        "cpuutil",
    )
    assert collect_rows(store.read(tables.JOBS), *columns) == [
        (2023, "1", "Q", "", 3600, 7200, 0, 0, None),
        (2024, "1", "F", "/bin/model", 600, 360_000, 2**31, 0, 0.5),
    ]
    assert collect_values(store.read(tables.JOB_STATES), "status") == ["F", "Q"]


def test_file_is_archived_only_after_successful_load_and_then_skipped(
    store, tmp_path, monkeypatch
):
    loader = DumpLoader(store)
    name = "t.p1.scratch.json"
    inbox = write_dump_files(
        tmp_path / "inbox", {name: json.dumps([make_scan_entry()])}
    )

    def failing_upsert(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "upsert", failing_upsert)
        loader.load_paths("scan", [inbox])
    assert not store.has(tables.ARCHIVE)

    assert [loader.load_paths("scan", [inbox]).found for _ in range(2)] == [1, 0]
    assert os.listdir(inbox) == [name]

    write_dump_files(
        tmp_path / "inbox",
        {name: json.dumps([make_scan_entry(count={"single": 5, "multiple": 0.0})])},
    )
    loader.load_paths("scan", [f"{inbox}/{name}"])
    assert collect_values(store.read(tables.USER_STORAGE), "inodes") == [5]
    assert count_rows_on_disk(store)["archive"] == 2

    rebuilt_store = Store(store.spark, str(tmp_path / "rebuilt"))
    DumpLoader(rebuilt_store).load("scan", store.read(tables.ARCHIVE))
    assert collect_values(rebuilt_store.read(tables.USER_STORAGE), "inodes") == [5]


def test_concurrent_feed_loads_register_shared_dimension_members_once(store, tmp_path):
    snapshot_time = datetime(2024, 1, 6)
    files = {
        "account": {
            "a.log": make_snapshot(snapshot_time, make_account_report(), "not a report")
        },
        "quota": {
            "q.log": make_snapshot(
                snapshot_time, make_quota_table("p1 scratch 5 9 9 1 9 9", "not a row")
            )
        },
        "scan": {"t.p1.scratch.json": json.dumps([make_scan_entry(), {}])},
    }
    DumpLoader(store).load_all(
        {feed: [write_dump_files(tmp_path / feed, files[feed])] for feed in files}
    )
    row_counts = count_rows_on_disk(store)
    assert [
        row_counts[name]
        for name in ("projects", "systems", "storage_points", "quarters")
    ] == [1, 1, 1, 1]
    assert collect_values(store.versions(tables.REJECTS), "feed") == list(files)


def test_unknown_feed_raises(spark, store):
    with pytest.raises(ValueError, match="feed"):
        DumpLoader(store).load("tape", dumps(spark, {}))


def test_register_users_keeps_first_full_name(spark, store, directory):
    first_batch = [
        {"username": "ann"},
        {"username": "ann", "fullname": "Late"},
        {"username": "zed", "fullname": "Zed Given"},
    ]
    second_batch = [{"username": "zed", "fullname": "Zed Changed"}, {"username": "new"}]
    for rows in (first_batch, second_batch):
        dimensions.register_users(
            store, table(spark, "usage_readings", rows), directory.users
        )
    assert collect_rows(store.read(tables.USERS), "username", "uid", "fullname") == [
        ("ann", 7, "Ann Lee"),
        ("new", None, "new"),
        ("zed", None, "Zed Given"),
    ]


def test_register_queues_keeps_first_weight_and_rejects_queues_without_one(
    spark, store, caplog
):
    first_batch_df = table(
        spark,
        "queue_readings",
        [{}, {"weight": 0.0}, {"weight": 3.0}, {"queue": "retired"}],
    )
    assert collect_rows(
        dimensions.register_queues(store, first_batch_df), "system", "queue"
    ) == [("hpc1", "retired")]
    assert "hpc1/retired" in caplog.text
    dimensions.register_queues(
        store,
        table(
            spark, "queue_readings", [{"weight": 5.0}, {"system": "b", "weight": 1.0}]
        ),
    )
    assert collect_rows(store.read(tables.SYSTEM_QUEUES), "system", "chargeweight") == [
        ("b", 1.0),
        ("hpc1", 0.0),
    ]

    for _ in range(2):
        readings.merge_project_usage(store, first_batch_df)
    assert collect_values(store.read(tables.PROJECT_USAGE), "queue") == ["normal"]
    assert collect_rows(
        store.versions(tables.ORPHANS), "reading_id", "missing_key"
    ) == [(4, "hpc1/retired")]


@pytest.mark.parametrize("way", ["at once", "in order", "reversed", "streamed"])
def test_quarantined_readings_are_reprocessed_when_queue_weight_arrives(
    spark, store, data_dir, tmp_path, way
):
    def load_batch(store, df):
        readings.load_readings(store, "queue_readings", df)

    readings_df = Inputs(spark, data_dir).table("queue_readings")
    inbox = str(tmp_path / "inbox")
    for batch_df in {
        "at once": [readings_df],
        "reversed": split_into_two_loads(readings_df)[::-1],
    }.get(way, split_into_two_loads(readings_df)):
        if way == "streamed":
            batch_df.write.mode("append").parquet(inbox)
            watch_readings(
                store, "queues", "queue_readings", inbox, load_batch
            ).awaitTermination()
        else:
            load_batch(store, batch_df)
    expected_ids = run_reference_sql("project_usage_upsert", data_dir)[
        "reading_id"
    ].to_pylist()
    expected_orphans = [
        row
        for row in run_reference_sql("orphan_facts", data_dir).to_pylist()
        if row["reason"] == "unknown_queue"
    ]
    assert collect_values(
        store.read(tables.PROJECT_USAGE), "origin.position"
    ) == sorted(expected_ids)
    assert collect_values(store.read(tables.ORPHANS), "reading_id") == sorted(
        row["reading_id"] for row in expected_orphans
    )


def test_first_declaration_is_not_overwritten_by_later_declarations_or_loads(
    spark, store, directory
):
    for bounds in ((), (jan(1),), (jan(2), jan(1))):
        with pytest.raises(ValueError, match="2024.q1"):
            dimensions.declare_quarter(store, 2024, "q1", *bounds)
    for bounds, label in (
        ((date(2023, 12, 30), jan(31)), "First"),
        ((jan(1), jan(2)), "Second"),
        ((), "Third"),
    ):
        dimensions.declare_quarter(store, 2024, "q1", *bounds)
        dimensions.declare_project(store, "p1", label)
        dimensions.declare_user(store, "ann", label)
    readings.load_all_readings(
        store,
        {name: table(spark, name, [{}]) for name in readings.SOURCES[-2:]},
        directory,
    )
    dimensions.register_names(
        store, make_df(spark, tables.PROJECTS.schema, [("p2", None), ("p2", "Given")])
    )

    assert collect_rows(store.read(tables.QUARTERS), "start_date", "end_date") == [
        (date(2023, 12, 30), jan(31))
    ]
    assert collect_values(store.read(tables.PROJECTS), "description") == [
        "First",
        "Given",
    ]
    assert [
        collect_values(store.read(user_table), "fullname")
        for user_table in (tables.USERS, tables.JOB_USERS)
    ] == [["First"]] * 2
    with pytest.raises(Exception, match="quarters.end_date must not be null"):
        store.register(
            tables.QUARTERS,
            make_df(spark, tables.QUARTERS.schema, [(2024, "q2", jan(1), None)]),
        )


def test_load_all_readings_registers_each_shared_dimension_once(
    spark, store, monkeypatch
):
    def register_spy(dimension, df):
        registered_names.append(dimension.name)
        original_register(dimension, df)

    original_register = store.register
    registered_names = []
    monkeypatch.setattr(store, "register", register_spy)
    dates = {"ctime": datetime(2023, 12, 1), "scandate": date(2024, 4, 1)}
    sources = {
        name: table(spark, name, [{"project": name, **dates}])
        for name in readings.SOURCES
    }
    readings.load_all_readings(store, sources)
    assert {
        registered_names.count(name)
        for name in ("projects", "systems", "storage_points", "schemes", "quarters")
    } == {1}
    assert collect_values(store.versions(tables.PROJECTS), "project") == sorted(
        readings.READING_TABLES
    )
    assert collect_rows(store.versions(tables.QUARTERS), "year", "quarter") == [
        (2023, "q4"),
        (2024, "q1"),
        (2024, "q2"),
    ]
