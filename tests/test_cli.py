"""End-to-end CLI tests, from loading dump files to saving a report."""

import json
from datetime import datetime

import pytest

from hpcledger.cli import main
from tests.building import (
    make_account_report,
    write_dump_files,
    make_job_entry,
    make_snapshot,
    table,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_load_report_copy_and_publish(spark, run, tmp_path):
    store_args = ["--store", tmp_path / "store"]
    accounts_dir = write_dump_files(
        tmp_path / "a",
        {"a.log": make_snapshot(datetime(2024, 1, 2), make_account_report(ann=12.5))},
    )
    jobs_dir = write_dump_files(
        tmp_path / "j", {"j.json": json.dumps({"77.server": make_job_entry()})}
    )

    assert run(
        "refresh", *store_args, "--account", accounts_dir, "--jobs", jobs_dir
    ).splitlines() == [
        "account: 1 entries found, 0 refused",
        "jobs: 1 entries found, 0 refused, 1 new, 0 updated or unchanged",
    ]
    assert "0 entries found" in run("load", "jobs", jobs_dir, *store_args)
    assert "|77 " in run(
        "report", "jobs", *store_args, "--status", "all", "--bins", "off"
    )

    run("copy", tmp_path / "copy", *store_args)
    csv_args = ["--format", "csv", "--output", tmp_path / "out"]
    run(
        "report", "usage", 2024, "q1", "--wide", "--store", tmp_path / "copy", *csv_args
    )
    assert (
        next((tmp_path / "out").glob("*.csv")).read_text()
        == "usage_date,ann (ann)\n2024-01-02,12.5\n"
    )

    url = "jdbc:derby:memory:command-line;create=true"
    run("publish", url, *store_args, "--connections", 2)
    assert spark.read.jdbc(url, "usage_grants").first().allocation == 1000.0


def test_declare_compact_and_rebuild_from_exported_archive(run, tmp_path):
    store_args = ["--store", tmp_path / "store"]
    rebuilt_store_args = ["--store", tmp_path / "rebuilt"]
    run(
        "declare",
        "quarter",
        2024,
        "q1",
        "--start",
        "2024-03-01",
        "--end",
        "2024-03-31",
        *store_args,
    )
    run("declare", "project", "p1", "--description", "Tides", *store_args)
    run("declare", "user", "ann", "Ann Lee", *store_args)
    for state in "QR":
        dump = {f"{state}.json": json.dumps({"7": make_job_entry(job_state=state)})}
        run("load", "jobs", write_dump_files(tmp_path / "j", dump), *store_args)
    assert run("compact", "--tables", "jobs", *store_args).splitlines() == [
        "jobs: 1 period(s) compacted",
        f"no longer needed: the files in {tmp_path}/store/jobs/year=2024",
    ]
    statement = run("report", "member_statement", *store_args)
    assert (
        "|2024-03-01|2024-03-31|p1     |Tides      |ann     |Ann Lee |1 " in statement
    )

    run("export", "jobs", tmp_path / "archive", *store_args)
    assert "2 entries found, 0 refused, 1 new" in run(
        "load", "jobs", tmp_path / "archive" / "*.gz", *rebuilt_store_args
    )


def test_watch_streams_from_multiple_inboxes(spark, run, tmp_path):
    store_args = ["--store", tmp_path / "store"]
    table(spark, "quota_readings", [{"project": "full1", "size": 101}]).write.parquet(
        str(tmp_path / "q")
    )
    table(spark, "job_records", [{"jobid": "77"}]).write.parquet(str(tmp_path / "j"))
    run(
        "watch",
        "--quota-alerts",
        tmp_path / "q",
        "--job-records",
        tmp_path / "j",
        "--as-of",
        "2024-01-02",
        *store_args,
    )
    assert "|full1 " in run("report", "table", "quota_alerts", *store_args)
    assert "|86400 " in run("report", "jobs", *store_args)


def test_runs_builtin_job_on_data_directory(run, data_dir):
    assert "|is_total|status|n_jobs|" in run("run", "job_count", data_dir)


@pytest.mark.parametrize(
    ("words", "message"),
    [
        (["report", "usage", 2024, "q1"], "2024.q1 isn't registered"),
        (["load", "quota", "/no/such/folder"], "Path does not exist"),
        (["refresh"], "Give at least one of --account"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    run, tmp_path, capsys, words, message
):
    with pytest.raises(SystemExit) as exc_info:
        run(*words, "--store", tmp_path)
    assert exc_info.value.code == 2
    assert message in capsys.readouterr().err
