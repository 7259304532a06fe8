"""Tests for the text parsers and calendar arithmetic. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hpcledger.functions import parsing
from hpcledger.functions.measures import STANDARD_BINS, SizeBins
from hpcledger.functions.periods import (
    quarter_end,
    quarter_start,
    seconds_between,
    timestamp_ntz_literal,
    with_quarter,
)
from tests.building import make_df, collect_rows


def check(spark, parse, valid, invalid):
    expected = {**valid, **dict.fromkeys([*invalid, "", None])}
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", parse(F.col("text"))).collect()) == expected


def test_log_time_parses_without_timezone_conversion(spark):
    valid = {
        "Sat Jan  6 06:15:02 AEDT 2024": datetime(2024, 1, 6, 6, 15, 2),
        "Mon Apr 01 00:00:00 UTC 2024": datetime(2024, 4, 1),
        "Mon Feb 29 23:59:59 x 2024": datetime(2024, 2, 29, 23, 59, 59),
        "Sun Oct 1 02:30:00 AEDT 2023": datetime(2023, 10, 1, 2, 30),
    }
    invalid = [
        "Fri Feb 30 06:15:00 AEDT 2024",
        "Sat Jan  6 24:00:00 AEDT 2024",
        "Sat Jan  6 06:15:60 AEDT 2024",
        "Sat Jan  0 06:15:02 AEDT 2024",
        "Sat Jan  6 06:15:02 2024",
        "Sat Jan  6 06:15:02 AEDT 2024\r",
        "Sat Jan  6 06:15:02 AEDT 202",
        "Sam Jan  6 06:15:02 AEDT 2024",
        "2024",
        "date: write error",
    ]
    check(spark, parsing.log_time, valid, invalid)


def test_job_time_requires_timestamp_without_timezone(spark):
    valid = {"Tue Mar 12 09:45:37 2019": datetime(2019, 3, 12, 9, 45, 37)}
    check(
        spark,
        parsing.job_time,
        valid,
        ["Tue Mar 12 09:45:37 UTC 2019", "Wed Apr 31 10:00:00 2024", "1696273674"],
    )


def test_scan_time_drops_utc_offset(spark):
    valid = {
        "2024-03-31T23:20:00.023077+00:00": datetime(2024, 3, 31, 23, 20, 0, 23077),
        "2024-01-06T03:00:00.1234569Z": datetime(2024, 1, 6, 3, 0, 0, 123456),
        "2024-01-06T03:00:00-11:30": datetime(2024, 1, 6, 3),
        "2024-01-06": datetime(2024, 1, 6),
    }
    check(
        spark,
        parsing.scan_time,
        valid,
        ["2024-02-30T03:00:00", "2024-01-06T", "2024-01-06Z", "2024-1-6", "pending"],
    )


def test_durations_are_limited_only_by_bigint_range(spark):
    valid = {
        "100:05:00": 360_300,
        "0:90:90": 5490,
        "0" * 30 + "1:0:0": 3600,
        f"0:0:{2**63 - 1}": 2**63 - 1,
    }
    invalid = ["45:00", "1:02:03:04", "-1:00:00", " 1:00:00", "1:00:00\n", "١:00:00"]
    check(
        spark,
        parsing.duration_seconds,
        valid,
        [*invalid, f"0:1:{2**63 - 1}", "9" * 40 + ":0:0"],
    )


def test_memory_is_truncated_to_whole_bytes(spark):
    valid = {
        "2gb": 2**31,
        " 0.3 KB ": 307,
        "4096": 4096,
        "1.9b": 1,
        "1T": 2**40,
        "0yb": 0,
        f"{2**63 - 1}B": 2**63 - 1,
    }
    check(
        spark,
        parsing.memory_bytes,
        valid,
        ["-4gb", "1.gb", ".5gb", "1 g b", "1gib", "8eb", str(2**63)],
    )


@pytest.mark.parametrize(
    ("unit", "good", "bad"),
    [
        (
            parsing.BYTES,
            {
                " 100 KB": 102_400,
                "10B": 10,
                "1EB": 2**60,
                "1.5tib": 1.5 * 2**40,
                "3G": 3 * 2**30,
            },
            ["1Ki"],
        ),
        (
            parsing.SERVICE_UNITS,
            {"100KSU": 1e5, "1MSU": 1e6, "10.0 su": 10, "2.5k": 2500},
            ["1,000SU", "1KB", "1e3"],
        ),
        (
            parsing.COUNT,
            {"10K": 10_000, "    4 K": 4000, "7": 7},
            ["10KB", "+7", "none"],
        ),
    ],
)
def test_quantities_scale_by_unit_base(spark, unit, good, bad):
    check(spark, lambda text: parsing.parse_quantity(text, unit), good, bad)


def test_strict_json_requires_exactly_one_complete_value(spark):
    valid = {'{"a": 1}': 1, ' {"z": [{}], "a": 2}\r': 2}
    invalid = [
        '{"a": 1',
        '{"a": 1, "z": {"b": 1}',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]} x',
        '{"a": 1}]}} x',
        '{"a": 1}],"x":[1',
        '{"a": 1}],"x":[',
        '{"a": 1}],"items":[{"a": 2}',
        '{"a": 1}]},"x":{"y":[',
        '{"a": 1}],"closed":true} junk',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": 1, "z": NaN}',
        "null",
    ]
    check(
        spark,
        lambda text: parsing.parse_strict_json(text, "struct<a: int>")["a"],
        valid,
        invalid,
    )


def test_markup_is_stripped_in_one_pass(spark):
    expected = {
        "<j:E>/bin/é</j:E>": "/bin/é",
        "a < b <i>c": "a < b c",
        "<<b>i>": "<i>",
        "<>": "<>",
        None: "",
    }
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(df.select("text", parsing.strip_markup(F.col("text"))).collect())
        == expected
    )


def test_quarters_have_calendar_bounds_in_any_year(spark):
    days_df = make_df(
        spark,
        "day date",
        [
            (date(7, 11, 5),),
            (date(1066, 7, 1),),
            (date(2020, 3, 31),),
            (date(2166, 5, 9),),
        ],
    )
    quarters_df = with_quarter(days_df, "day").withColumns(
        {"start": quarter_start(), "end": quarter_end()}
    )
    assert collect_rows(quarters_df, "year", "quarter", "start", "end") == [
        (7, "q4", date(7, 10, 1), date(7, 12, 31)),
        (1066, "q3", date(1066, 7, 1), date(1066, 9, 30)),
        (2020, "q1", date(2020, 1, 1), date(2020, 3, 31)),
        (2166, "q2", date(2166, 4, 1), date(2166, 6, 30)),
    ]


def test_seconds_between_ignores_dst_transition(spark):
    elapsed_seconds = seconds_between(
        timestamp_ntz_literal("2023-10-01 01:00:00"),
        timestamp_ntz_literal("2023-10-01 02:30:00"),
    )
    assert spark.range(1).select(elapsed_seconds).first()[0] == 5400


def test_size_bins_have_inclusive_upper_bounds(spark):
    expected = {
        None: None,
        0: None,
        1: "XXS",
        2: "XXS",
        3: "XS",
        16: "XS",
        17: "S",
        128: "S",
        1024: "M",
        1025: "L",
    }
    jobs_df = make_df(spark, "ncpus int", [(ncpus,) for ncpus in expected])
    assert (
        dict(
            jobs_df.select(
                "ncpus", STANDARD_BINS.label(STANDARD_BINS.number(F.col("ncpus")))
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("text", ["0,small", "0,small,0", "5", "a,b,c"])
def test_invalid_size_bins_raise(text):
    with pytest.raises(ValueError):
        SizeBins.parse(text)
