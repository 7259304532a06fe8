"""Test incremental grant histories, resumed from stored state, against a full recompute over all observations."""

import random
from datetime import timedelta

import pytest

from hpcledger.loaders import facts, grants
from tests.building import NEW_YEAR, jan, collect_rows, table


def make_observations(spark, tracker, rows):
    """Build an observations DataFrame from (reading ID, hour of year, granted amount) tuples."""
    readings = [
        {
            "reading_id": reading_id,
            "ts": NEW_YEAR + timedelta(hours=hour),
            "size_quota": amount,
        }
        for reading_id, hour, amount in rows
    ]
    if tracker is grants.STORAGE_TRACKER:
        return facts.storage_grant_observations(
            facts.to_fact_rows(table(spark, "quota_readings", readings))
        )
    readings = [
        row | {"usage_date": row["ts"].date(), "allocation": float(row["size_quota"])}
        for row in readings
    ]
    return facts.usage_grant_observations(
        facts.to_fact_rows(table(spark, "scheme_readings", readings))
    )


@pytest.mark.parametrize(
    "tracker", [grants.USAGE_TRACKER, grants.STORAGE_TRACKER], ids=["usage", "storage"]
)
def test_in_order_batch_skips_stored_observations_and_late_batch_corrects_history(
    spark, store, tmp_path, tracker
):
    def track_and_verify(batch):
        tracked_rows.extend(batch)
        tracker.track(store, make_observations(spark, tracker, batch))
        expected_df = tracker.fold(
            make_observations(spark, tracker, tracked_rows), "origin"
        )
        assert collect_rows(store.read(tracker.history), *columns) == collect_rows(
            expected_df, *columns
        )

    rng = random.Random(3)
    tracked_rows = []
    columns = ("grant_date", *tracker.history.values)
    rows = [(i, i * 5, 600 * rng.randrange(5)) for i in range(60)]
    track_and_verify(rows[:10] + rows[20:32])
    original_files = {
        path: path.read_bytes()
        for path in tmp_path.glob(f"store/{tracker.log.name}/**/*.parquet")
    }
    for path in original_files:
        path.write_bytes(b"made-up damage, which a batch in order must not notice")
    track_and_verify(rows[32:])
    for path, content in original_files.items():
        path.write_bytes(content)
    track_and_verify(rows[10:20])
    assert original_files


def test_retry_after_failed_history_commit_recovers_history_and_lineage(
    spark, store, monkeypatch
):
    def fail_on_history_publish(target_table, *files):
        if target_table is tracker.history:
            raise OSError("stopped before the history")
        original_publish(target_table, *files)

    tracker = grants.USAGE_TRACKER
    original_publish = store._publish
    tracker.track(store, make_observations(spark, tracker, [(1, 0, 5), (2, 1, 5)]))
    batch_df = make_observations(
        spark, tracker, [(3, 24, 8), (4, 25, 5), (5, 26, 5), (6, 48, 5)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "_publish", fail_on_history_publish)
        tracker.track(store, batch_df)
    tracker.track(store, batch_df)
    assert collect_rows(
        tracker.traced(store), "grant_date", "allocation", "origin.position"
    ) == [
        (jan(1), 5.0, 1),
        (jan(2), 5.0, 4),
    ]
    assert store.versions(tracker.log).count() == 6


@pytest.mark.parametrize(
    "tracker", [grants.USAGE_TRACKER, grants.STORAGE_TRACKER], ids=["usage", "storage"]
)
def test_late_batch_is_deduplicated_against_stored_observations(spark, store, tracker):
    first = (1, 0, 5000)
    second = (2, 48, 9000)
    late = (3, 24, 9000)
    for batch in ([first, second], [second, late]):
        tracker.track(store, make_observations(spark, tracker, batch))
    assert collect_rows(store.versions(tracker.log), "origin.position") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_rows(store.read(tracker.history), "grant_date") == [
        (jan(1),),
        (jan(2),),
    ]
