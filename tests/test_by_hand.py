"""Test the built-in jobs on small synthetic inputs against hand-computed results."""

import json
from datetime import date, datetime, timedelta

import pytest

from hpcledger.plans.catalog import discover_jobs
from tests.building import (
    NEW_YEAR,
    make_account_report,
    write_input_tables,
    make_dump_rows,
    make_job_entry,
    jan,
    collect_rows,
    make_scan_entry,
    make_snapshot,
)


def at(day: float) -> datetime:
    """Return the timestamp for a day of January 2024. Out-of-range days roll over into other months."""
    return NEW_YEAR + timedelta(days=day - 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, columns, **tables):
        return collect_rows(
            discover_jobs()[name](spark, write_input_tables(tmp_path, **tables)),
            *columns.split()
        )

    return run_job


def test_job_counts_as_new_only_in_first_received_dump(run):
    contents = {
        "b": {"1": make_job_entry(), "2": make_job_entry()},
        "a": {"2": make_job_entry(), "3": make_job_entry(), "4": {}},
    }
    files = [
        {"file_name": name, "content": json.dumps(jobs), "received_at": at(day)}
        for day, (name, jobs) in enumerate(contents.items())
    ]
    audit = run(
        "ingest_audit",
        "load_no file_name n_found n_rejected n_new n_updated n_stored",
        job_dumps=files,
    )
    assert audit == [(1, "b", 2, 0, 2, 0, 2), (2, "a", 2, 1, 1, 1, 3)]


def test_ids_resolve_to_min_name_or_fall_back_to_id(run):
    report = json.dumps([make_scan_entry(), make_scan_entry(), make_scan_entry(uid=8)])
    assert run(
        "resolve_identity",
        "kind id name resolved n_entries",
        scan_files=make_dump_rows({"t.p1.scratch.json": report}),
        host_users=[{"username": "zed", "uid": 7}, {"username": "ann", "uid": 7}],
    ) == [
        ("gid", 50, "50", False, 3),
        ("uid", 7, "ann", True, 2),
        ("uid", 8, "8", False, 1),
    ]


def test_matrix_columns_are_ordered_by_label(run):
    assert run(
        "user_day_matrix",
        "column_no name usage_date usage_su",
        usage_readings=[
            {"usage_su": 3.0},
            {"username": "bob", "usage_date": jan(5), "usage_su": 4.0},
        ],
        host_users=[
            {"username": "ann", "fullname": "Zora"},
            {"username": "bob", "fullname": "Al"},
        ],
    ) == [
        (1, "Al (bob)", jan(1), 0),
        (1, "Al (bob)", jan(5), 4),
        (2, "Zora (ann)", jan(1), 3),
        (2, "Zora (ann)", jan(5), 0),
    ]


def test_efficiency_is_ratio_of_sums_over_jobs_that_ran(run):
    records = [
        {
            "jobid": "1",
            "ncpus": 2,
            "walltime": 1800,
            "cputime": 3600,
            "mem": 1,
            "maxmem": 4,
            "exitstatus": 0,
        },
        {
            "jobid": "2",
            "ncpus": 3,
            "walltime": 3600,
            "cputime": 3600,
            "maxmem": 100,
            "exitstatus": 1,
        },
        {"jobid": "3", "ncpus": 3, "walltime": 0, "cputime": 0},
    ]
    columns = "n_jobs n_failed core_hours cpu_efficiency time_efficiency mem_efficiency"
    assert run("job_efficiency", columns, job_records=records) == [
        (2, 1, 4, 0.5, 0.75, 0.25)
    ]


def test_frequent_executable_threshold_is_one_percent_of_jobs(run):
    executables = ["common"] * 197 + ["just"] * 2 + ["rare"] + ["", None] * 5
    records = [{"jobid": str(i), "exe": exe} for i, exe in enumerate(executables)]
    frequent = run("frequent_executables", "exe est_jobs n_jobs", job_records=records)
    assert frequent == [("common", 197, 200), ("just", 2, 200)]


def test_jobs_by_user_filters_on_latest_owner(run):
    owners = [("1", "svc"), ("1", "ann"), ("2", "ann"), ("2", "svc")]
    records = [{"jobid": job_id, "username": user} for job_id, user in owners]
    assert run("jobs_by_user", "jobid", job_records=records) == [("2",)]


def test_reconciliation_flags_mismatched_totals(run):
    grant_mismatch = make_account_report("grant", used=10.0, ann=10.0).replace(
        '"balance": 990.0', '"balance": 900.0'
    )
    reconciled = make_account_report("fine", used=10.0, ann=9.5)
    users_mismatch = make_account_report("users", used=10.0, ann=9.0)
    log = make_snapshot(NEW_YEAR, reconciled, users_mismatch, grant_mismatch)
    assert run(
        "account_reconciliation",
        "project users_su balance_su users_mismatch grant_mismatch",
        account_logs=make_dump_rows({"a.log": log}),
    ) == [("grant", 10, 900, False, True), ("users", 9, 990, True, False)]


def test_reports_daily_feed_gaps_and_lateness(run):
    readings = [
        {"usage_date": jan(day), "received_at": at(received_day)}
        for day, received_day in ((1, 2), (2, 12), (6, 6))
    ]
    assert run("feed_gaps", "gap_start gap_end n_days", usage_readings=readings) == [
        (jan(3), jan(5), 3)
    ]
    lateness = run(
        "feed_lateness",
        "n_readings n_late max_days_late settled_on",
        usage_readings=readings,
    )
    assert lateness == [(3, 1, 10, jan(12))]


def test_over_quota_episode_ends_when_reading_is_within_both_quotas(run):
    usage_values = [(105, 1), (100, 103), (100, 100), (120, 1)]
    readings = [
        {"ts": at(day), "size": size, "inodes": inodes}
        for day, (size, inodes) in enumerate(usage_values, 1)
    ]
    assert run(
        "over_quota_episodes",
        "start_ts end_ts cleared_ts n_readings peak_excess_bytes peak_excess_inodes",
        quota_readings=readings,
    ) == [(at(1), at(2), at(3), 2, 5, 3), (at(4), at(4), None, 1, 20, 0)]
