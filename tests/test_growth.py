"""Test incremental scans of log files that are appended to in place. All logs and corruption are synthetic."""

from datetime import datetime

import pytest
from hpcledger.loaders.growth import survey_growth
from hpcledger.runtime import checkpoint
from hpcledger.sources.manifest import list_paths
from hpcledger.sources.parts import PartReader
from hpcledger.store import tables
from tests.building import (
    write_dump_files,
    make_quota_table,
    collect_rows,
    make_snapshot,
)

READER = PartReader(3, 256, growing=True)


def log(last_day, project="p1"):
    days = range(1, last_day + 1)
    return "".join(
        make_snapshot(
            datetime(2024, 1, day),
            make_quota_table(f"{project} scratch {day} 9 9 1 9 9"),
        )
        for day in days
    )


def collect_sorted_parts(parts_df):
    return [row.asDict() for row in parts_df.orderBy("url", "start_byte").collect()]


@pytest.fixture
def deliver(spark, tmp_path):
    def write_and_list_files(files):
        inbox = write_dump_files(tmp_path / "inbox", {})
        for name, content in files.items():
            (tmp_path / "inbox" / name).write_bytes(
                content.encode("UTF-16" if name == "wide" else "UTF-8")
            )
        return checkpoint(list_paths(spark, [inbox]))

    return write_and_list_files


def test_incremental_scan_matches_full_scan_for_appended_rotated_and_truncated_logs(
    store, deliver
):
    initial_files = dict.fromkeys(
        ("grown", "wide", "rotated", "cut", "emptied", "new end"), log(6)[:-80]
    ) | {"short": "%"}
    survey_growth(store, "quota", READER, deliver(initial_files))

    updated_files = dict.fromkeys(("grown", "wide", "short", "added"), log(9)) | {
        "cut": log(2),
        "emptied": "",
    }
    updated_files |= {
        "rotated": "restarted\n" + log(8, "p2"),
        "new end": log(2) + log(8, "longer"),
    }
    expected = collect_sorted_parts(READER.survey(deliver(updated_files)))
    # This edit is only visible if the scan re-reads the middle of the appended log, which it should skip.
    manifest_df = deliver({"grown": log(9).replace("p1 scratch 3", "XX scratch 3")})
    actual = collect_sorted_parts(survey_growth(store, "quota", READER, manifest_df))
    null_timestamps = {"modified": None, "received_at": None}
    assert [part | null_timestamps for part in actual] == [
        part | null_timestamps for part in expected
    ]

    finished_parts = [
        part
        for part in expected
        if part["start_byte"] + part["n_bytes"] < part["length"]
    ]
    stored_parts = collect_rows(
        store.read(tables.FINISHED_PARTS), "url", "start_byte", "checksum"
    )
    assert stored_parts == [
        (part["url"], part["start_byte"], part["checksum"]) for part in finished_parts
    ]


def test_stored_parts_are_not_reused_when_part_size_changes(store, deliver):
    manifest_df = deliver({"quota.log": log(6)})
    large_part_reader = PartReader(3, 512, growing=True)
    survey_growth(store, "quota", READER, manifest_df)
    assert collect_sorted_parts(
        survey_growth(store, "quota", large_part_reader, manifest_df)
    ) == collect_sorted_parts(large_part_reader.survey(manifest_df))
