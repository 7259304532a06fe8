"""Tests for parsing the account, quota, scan and job feeds. The malformed dumps are synthetic."""

import json
from datetime import datetime

import pytest

from hpcledger.sources.account import scan_account_logs
from hpcledger.sources.jobs import scan_job_dumps
from hpcledger.sources.logs import list_snapshots
from hpcledger.sources.quota import scan_quota_logs
from hpcledger.sources.scans import scan_file_reports
from tests.building import (
    BANNER,
    QUOTA_HEADER,
    SEPARATOR_LINE,
    make_account_report,
    make_job_entry,
    dumps,
    make_quota_table,
    collect_rows,
    make_scan_entry,
    make_snapshot,
)

SCAN_TIME = datetime(2024, 1, 6, 6, 15, 2)
QUOTA_ROW = "p1 scratch 10 20 40 1 2 4"


def test_snapshot_blocks_are_delimited_by_banners(spark):
    log = (
        "preamble\n"
        + make_snapshot(SCAN_TIME, "one", "")
        + f"{BANNER}\n{BANNER}\nno time\n{'%' * 15}\n{BANNER}"
    )
    files_df = dumps(
        spark,
        {
            "lf": log,
            "crlf": log.replace("\n", "\r\n") + "\r\n",
            "empty": "",
            "plain": "text\n",
        },
    )
    expected_blocks = [
        (1, 2, SCAN_TIME, 2),
        (2, 6, None, 0),
        (3, 7, None, 1),
        (4, 10, None, 0),
    ]
    assert collect_rows(
        list_snapshots(files_df), "file_name", "block_no", "line_no", "ts", "n_lines"
    ) == [(name, *block) for name in ("crlf", "lf") for block in expected_blocks]


def test_account_lines_get_first_matching_verdict(spark):
    valid_report = make_account_report(used=5.0)
    lines = [
        valid_report,
        " \t",
        valid_report[:-1],
        "[1]",
        '{"status": 503, "message": "down"}',
        "{}",
        '{"status": 200, "usage": {}}',
    ]
    parsed_df = scan_account_logs(
        dumps(spark, {"log": f"{valid_report}\n" + make_snapshot(SCAN_TIME, *lines)})
    )
    assert collect_rows(parsed_df, "line_no", "verdict", "used", "message", "raw") == [
        (1, "no_time", 5.0, None, valid_report),
        (4, "ok", 5.0, None, None),
        (6, "bad_json", None, None, lines[2]),
        (7, "bad_json", None, None, lines[3]),
        (8, "bad_status", None, "down", lines[4]),
        (9, "bad_status", None, None, lines[5]),
        (10, "incomplete", None, None, lines[6]),
    ]


def test_quota_rows_require_eight_fields_and_integer_values(spark):
    rows = [
        "   fs0 scratch 7905488603709 10990000000000 - 703700 1097000 2194000 over size quota",
        "p2\tgdata\t1\t2\t3\t4\t5\t6",
        "",
        "p3 gdata 1 2 3 4 5",
        "p4 gdata 37.9 GiB 1 GiB 2 GiB 4 5 6",
        f"p5 gdata {2**63} 2 3 4 5 6",
    ]
    parsed_df = scan_quota_logs(
        dumps(spark, {"log": make_snapshot(SCAN_TIME, make_quota_table(*rows))})
    )
    assert collect_rows(
        parsed_df,
        "line_no",
        "verdict",
        "project",
        "size",
        "size_quota",
        "inodes",
        "inodes_quota",
    ) == [
        (6, "ok", "fs0", 7905488603709, 10990000000000, 703700, 1097000),
        (7, "ok", "p2", 1, 2, 4, 5),
        *[
            (line_no, "bad_row", None, None, None, None, None)
            for line_no in (9, 10, 11)
        ],
    ]


def test_quota_tables_end_at_separator_header_or_banner(spark):
    table_without_timestamp = "\n".join([QUOTA_HEADER, SEPARATOR_LINE, QUOTA_ROW, ""])
    first_snapshot = make_snapshot(
        SCAN_TIME,
        QUOTA_ROW,
        QUOTA_HEADER,
        QUOTA_ROW,
        QUOTA_ROW,
        QUOTA_HEADER,
        SEPARATOR_LINE,
        QUOTA_ROW,
        SEPARATOR_LINE,
        "fs check is running",
        QUOTA_ROW,
        QUOTA_HEADER,
    )
    second_snapshot = make_snapshot(
        SCAN_TIME, QUOTA_ROW, QUOTA_HEADER, SEPARATOR_LINE, SEPARATOR_LINE, QUOTA_ROW
    )
    parsed_df = scan_quota_logs(
        dumps(
            spark, {"log": table_without_timestamp + first_snapshot + second_snapshot}
        )
    )
    assert collect_rows(parsed_df, "line_no", "verdict") == [
        (3, "no_time"),
        (9, "ok"),
        (12, "ok"),
    ]


def test_scan_reports_are_rejected_per_file_or_per_entry(spark):
    entries = [
        make_scan_entry(),
        make_scan_entry(count={"single": 1}),
        make_scan_entry(scan_time="soon"),
        None,
        make_scan_entry(uid="x"),
    ]
    valid_report = json.dumps([make_scan_entry()])
    files = {
        "1.p.gdata1a.json": json.dumps(entries, indent=2),
        "2.p.scratch.retry.json": valid_report,
        "3.p.Scratch.json": valid_report,
        "4.p.scratch.json": valid_report[:-1],
        "5.p.scratch.json": json.dumps(make_scan_entry()),
        "6.p.scratch.json": "",
        "7.p.scratch.json": "[]",
    }
    parsed_df = scan_file_reports(dumps(spark, files))
    assert [
        row[1:]
        for row in collect_rows(
            parsed_df, "file_name", "position", "storagepoint", "verdict", "uid"
        )
    ] == [
        (1, "gdata1a", "ok", 7),
        (2, "gdata1a", "incomplete", 7),
        (3, "gdata1a", "bad_time", 7),
        (4, "gdata1a", "incomplete", None),
        (5, "gdata1a", "incomplete", None),
        (0, None, "bad_name", None),
        (0, "Scratch", "unknown_point", None),
        *[(0, "scratch", "bad_json", None)] * 3,
    ]
    assert parsed_df.filter("verdict != 'ok' AND raw IS NULL").isEmpty()


def test_job_dumps_may_be_bare_or_wrapped(spark):
    jobs = {"1.server": make_job_entry(), "_default": {}}
    files = {
        "bare": json.dumps(jobs),
        "cut": json.dumps({"Jobs": jobs})[:-1],
        "empty": "",
        "list": json.dumps([jobs]),
        "no jobs": json.dumps({"timestamp": 1, "Jobs": None}),
        "nothing": "{}",
        "odd placeholder": json.dumps({**jobs, "_default": 5}),
        "wrapped": json.dumps(
            {"timestamp": 1, "2": make_job_entry(), "Jobs": jobs}, indent=1
        ),
    }
    assert collect_rows(
        scan_job_dumps(dumps(spark, files)), "file_name", "job_key", "verdict"
    ) == [
        ("bare", "1.server", "ok"),
        ("cut", "", "bad_json"),
        ("empty", "", "bad_json"),
        ("list", "", "bad_json"),
        ("odd placeholder", "1.server", "ok"),
        ("wrapped", "1.server", "ok"),
    ]


def test_job_dump_is_wrapped_only_if_it_has_top_level_jobs_key(spark):
    jobs = {"1.server": make_job_entry(Job_Name="Jobs")}
    files = {
        "escaped": json.dumps({"Jobs": jobs}).replace("Jobs", r"\u004aobs"),
        "named so": json.dumps(jobs),
        "no object": json.dumps({"Jobs": 5, **jobs}),
        "single quotes": json.dumps({"Jobs": jobs}).replace('"Jobs"', "'Jobs'"),
        "without jobs": json.dumps({"Jobs": None, **jobs}),
    }
    assert collect_rows(
        scan_job_dumps(dumps(spark, files)), "file_name", "job_key", "verdict"
    ) == [
        ("escaped", "1.server", "ok"),
        ("named so", "1.server", "ok"),
        ("no object", "", "bad_json"),
        ("single quotes", "", "bad_json"),
    ]


def test_invalid_job_does_not_affect_other_jobs_in_dump(spark):
    jobs = {
        "1": make_job_entry(stime=None, resources_used=None),
        "2": make_job_entry(queue=None, stime="later"),
        "3": make_job_entry(stime=""),
        "4": make_job_entry(resources_used={"mem": "-4gb"}),
        "5": make_job_entry(Resource_List={"walltime": "1:00:00"}),
        "6": None,
        "7": make_job_entry(Exit_status="failed"),
    }
    parsed_df = scan_job_dumps(dumps(spark, {"dump": json.dumps({"Jobs": jobs})}))
    verdicts = [
        "ok",
        "incomplete",
        "bad_value",
        "bad_value",
        "incomplete",
        "incomplete",
        "incomplete",
    ]
    assert collect_rows(parsed_df, "job_key", "verdict") == list(
        zip(jobs, verdicts, strict=True)
    )


@pytest.mark.parametrize(
    ("scan", "content"),
    [
        (
            scan_account_logs,
            lambda n: make_snapshot(SCAN_TIME, make_account_report()) * n,
        ),
        (
            scan_account_logs,
            lambda n: make_snapshot(SCAN_TIME, *[make_account_report()] * n),
        ),
        (
            scan_quota_logs,
            lambda n: make_snapshot(SCAN_TIME, make_quota_table(QUOTA_ROW)) * n,
        ),
        (
            scan_quota_logs,
            lambda n: make_snapshot(SCAN_TIME, *[make_quota_table(QUOTA_ROW)] * n),
        ),
        (
            scan_quota_logs,
            lambda n: make_snapshot(SCAN_TIME, make_quota_table(*[QUOTA_ROW] * n)),
        ),
        (scan_file_reports, lambda n: json.dumps([make_scan_entry()] * n)),
        (
            scan_job_dumps,
            lambda n: json.dumps(dict.fromkeys(range(n), make_job_entry())),
        ),
    ],
)
def test_large_file_is_parsed_completely(spark, scan, content):
    """Guard against quadratic parsing: at this size, a scan that copied the file for each row would hang."""
    result = scan(dumps(spark, {"t.p.scratch.json": content(50_000)})).toArrow()
    assert result["verdict"].to_pylist() == ["ok"] * 50_000


def test_trailing_text_is_rejected_in_every_json_feed(spark):
    def make_files_with_trailing_text(content):
        suffixes = [
            '],"x":[1',
            '],"closed":true} junk',
            ',"x":1',
            "}",
            ']}},"x":{"y":[',
        ]
        return dumps(
            spark,
            {
                f"{n}.p1.scratch.json": content + suffix
                for n, suffix in enumerate(suffixes)
            },
        )

    jobs = {"1": make_job_entry()}
    parsed_dfs = [
        scan_account_logs(
            make_files_with_trailing_text(
                make_snapshot(datetime(2024, 1, 1)) + make_account_report()
            )
        ),
        scan_file_reports(
            make_files_with_trailing_text(json.dumps([make_scan_entry()]))
        ),
        scan_job_dumps(make_files_with_trailing_text(json.dumps(jobs))),
        scan_job_dumps(make_files_with_trailing_text(json.dumps({"Jobs": jobs}))),
    ]
    for parsed_df in parsed_dfs:
        assert collect_rows(parsed_df, "verdict") == [("bad_json",)] * 5


def test_rejected_entry_preserves_all_fields_in_raw_column(spark):
    entries = [
        {"fs": "scratch", "size": {"single": 1}},
        make_scan_entry(uid="seven"),
        make_job_entry(Exit_status=[]),
        None,
    ]
    scans_df = scan_file_reports(
        dumps(spark, {"t.p1.scratch.json": json.dumps(entries)})
    )
    jobs_df = scan_job_dumps(
        dumps(spark, {"jobs.json": json.dumps(dict(enumerate(entries)))})
    )
    for parsed_df, position_col in ((scans_df, "position"), (jobs_df, "job_key")):
        assert [
            json.loads(raw) for _, raw in collect_rows(parsed_df, position_col, "raw")
        ] == entries
