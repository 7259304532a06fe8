"""Test grant change histories against a row-by-row reference implementation."""

import random
from datetime import timedelta
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hpcledger.loaders import facts
from hpcledger.operators.changes import storage_grant_changes, usage_grant_changes
from hpcledger.operators.ordered import MAX_GROUP_ROWS_SETTING
from tests.building import NEW_YEAR, jan, collect_rows, count_shuffled_rows, table

# (project, day offset from January 1, allocation); the offsets span the year boundary.
SCHEME_READINGS = st.tuples(
    st.sampled_from("ab"), st.integers(-4, 4), st.sampled_from([None, 0.0, 5.0, 7.5])
)


def reference_history(readings, has_changed):
    """Compute the expected change history from pre-sorted (project, day, values) readings."""
    current_values, history = {}, {}
    for project, day, values in readings:
        grant_key = (project, day.year, (day.month - 1) // 3)
        if grant_key not in current_values or any(
            map(has_changed, values, current_values[grant_key])
        ):
            current_values[grant_key] = history[project, day] = values
    return sorted((*key, *values) for key, values in history.items())


def collect_storage_history(spark, rows):
    observations_df = facts.storage_grant_observations(
        facts.to_fact_rows(table(spark, "quota_readings", rows))
    )
    history_df = storage_grant_changes(
        observations_df.unionByName(observations_df), "origin"
    )
    return collect_rows(history_df, "project", "grant_date", "capacity", "inodes")


def make_daily_quotas(*sizes):
    return [
        {"ts": NEW_YEAR + timedelta(days=n), "size_quota": size}
        for n, size in enumerate(sizes)
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(SCHEME_READINGS, min_size=30))
def test_usage_grant_history_matches_reference(spark, readings):
    dated_readings = [
        (project, jan(1) + timedelta(days=offset), allocation)
        for project, offset, allocation in readings
    ]
    rows = [
        {"project": project, "usage_date": day, "allocation": allocation}
        for project, day, allocation in dated_readings
    ]
    observations_df = facts.usage_grant_observations(
        facts.to_fact_rows(table(spark, "scheme_readings", rows))
    )
    sorted_readings = [
        (*row[:2], row[2:])
        for row in sorted(dated_readings, key=lambda row: row[1])
        if row[2] is not None
    ]
    history_df = usage_grant_changes(observations_df, "origin")
    assert collect_rows(
        history_df, "project", "grant_date", "allocation"
    ) == reference_history(sorted_readings, float.__ne__)


def test_drift_is_measured_from_last_recorded_value(spark):
    assert collect_storage_history(
        spark, make_daily_quotas(0, 600, 1200, 1800, 2400)
    ) == [
        ("p1", jan(1), 0, 100),
        ("p1", jan(3), 1200, 100),
        ("p1", jan(5), 2400, 100),
    ]


def test_change_must_exceed_absolute_and_relative_tolerance(spark):
    large_quota = 10**15
    history = collect_storage_history(
        spark,
        make_daily_quotas(
            0, 1024, 1025, large_quota, large_quota + 10**6, large_quota + 10**6 + 1
        ),
    )
    assert [capacity for _, _, capacity, _ in history] == [
        0,
        1025,
        large_quota,
        large_quota + 10**6 + 1,
    ]


@pytest.mark.parametrize("max_group_rows", [50, 1_000_000])
def test_storage_grant_history_matches_reference(spark, configure, max_group_rows):
    configure(MAX_GROUP_ROWS_SETTING, max_group_rows)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 23)
    rng, count = random.Random(3), 3000
    quotas = {
        "constant": [5] * count,
        "drift": [7 * n for n in range(count)],
        "extremes": [
            rng.choice([-(2**63), 2**63 - 1, 2**63 - 10**9, 0]) for _ in range(count)
        ],
        "few": [0, 2000, 2500],
        "huge walk": list(
            accumulate([10**15] + [rng.randint(-(10**5), 10**5) for _ in range(count)])
        ),
        "jitter": [10**9 + rng.randint(0, 1030) for _ in range(count)],
        "jumps": list(
            accumulate(
                rng.choice([-90, 80] * 40 + [2049, 3073, -5000]) for _ in range(count)
            )
        ),
        "walk": list(accumulate(rng.randint(-150, 150) for _ in range(count))),
    }
    rows = [
        {
            "project": project,
            "ts": NEW_YEAR + timedelta(days=-3, minutes=n // 2 * 10),
            "size_quota": size,
            "inodes_quota": rng.randint(0, 1040) if project == "walk" else 0,
        }
        for project, sizes in quotas.items()
        for n, size in enumerate(sizes)
    ]

    def exceeds_tolerance(new, old):
        return abs(new - old) > max(1024, 1e-9 * max(abs(new), abs(old)))

    readings = [
        (row["project"], row["ts"].date(), (row["size_quota"], row["inodes_quota"]))
        for row in rows
    ]
    assert collect_storage_history(spark, rows) == reference_history(
        readings, exceeds_tolerance
    )


def test_single_scheme_observations_are_shuffled_once(spark, tmp_path):
    readings = [{"ts": NEW_YEAR + timedelta(days=day)} for day in range(5)]
    table(spark, "quota_readings", readings).write.parquet(str(tmp_path / "readings"))
    readings_df = facts.with_reading_quarter(
        spark.read.parquet(str(tmp_path / "readings"))
    )
    assert (
        count_shuffled_rows(
            storage_grant_changes(
                facts.storage_grant_observations(readings_df), "reading_id"
            )
        )
        == 5
    )
