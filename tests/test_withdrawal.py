"""Tests for withdrawing loaded dump files from a store. The incorrect and corrupt files are synthetic."""

import json
from datetime import date, datetime

import pytest

from hpcledger import DumpLoader, withdraw_dumps
from hpcledger.store import tables
from tests.building import (
    make_job_entry,
    dumps,
    make_quota_table,
    collect_rows,
    make_snapshot,
    collect_values,
)


def log(day, size, quota, *rows):
    return make_snapshot(
        datetime(day.year, day.month, day.day),
        make_quota_table(f"p1 scratch {size} {quota} 9 1 9 9", *rows),
    )


def test_withdrawal_restores_previous_job_state_even_if_bad_dump_changed_ctime(
    spark, store
):
    bad_entry = make_job_entry(
        job_state="F",
        ctime="Tue Jan  2 09:00:00 2024",
        mtime="Wed Mar 13 09:00:00 2024",
    )
    loader = DumpLoader(store)
    files = {
        "a.json": json.dumps({"1": make_job_entry()}),
        "b.json": json.dumps({"1": bad_entry}),
    }
    loader.load("jobs", dumps(spark, files))
    withdraw_dumps(loader, "jobs", ["b.json"], ticket="T-1")
    assert collect_values(store.read(tables.JOBS), "status") == ["Q"]
    assert collect_rows(store.read(tables.WITHDRAWALS), "ticket", "state") == [
        ("T-1", "begun"),
        ("T-1", "finished"),
    ]
