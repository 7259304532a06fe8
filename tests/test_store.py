"""Tests for the Parquet store's three merge strategies, its partition layout, and the database export."""

import shutil
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from hpcledger.loaders import facts
from hpcledger.loaders.readings import merge_jobs, merge_user_usage
from hpcledger.operators.scope import Scope
from hpcledger.store import dashboard, tables
from hpcledger.store.dashboard import (
    URL_SETTING,
    DashboardDatabase,
    get_configured_database,
)
from hpcledger.store.generations import Generations
from hpcledger.store.parquet import Store
from hpcledger.streaming.inbox import watch_readings
from tests.building import (
    NEW_YEAR,
    get_final_plan,
    make_df,
    jan,
    collect_rows,
    count_rows_on_disk,
    count_shuffled_rows,
    table,
    collect_values,
)


def usage(spark, *rows):
    return table(spark, "usage_readings", list(rows))


def job_counts(spark, *rows):
    return make_df(
        spark, "project string, status string, n_jobs bigint", list(rows)
    ).selectExpr(
        "*",
        "'normal' AS queue",
        "0L AS ncpus",
        "CAST(NULL AS timestamp_ntz) AS oldest_ctime",
    )


@pytest.mark.parametrize(
    "stored",
    [tables.USERS, tables.JOBS, tables.USAGE_GRANTS],
    ids=lambda stored: stored.name,
)
def test_unwritten_table_reads_as_empty(store, stored):
    df = store.read(stored)
    assert df.isEmpty()
    assert dict(df.drop("origin").dtypes) == {**stored.key, **stored.values}


def test_register_never_updates_existing_rows(spark, store):
    store.register(
        tables.PROJECTS, make_df(spark, tables.PROJECTS.schema, [("p1", "first")] * 2)
    )
    for _ in range(2):
        store.register(
            tables.PROJECTS,
            make_df(spark, tables.PROJECTS.schema, [("p1", "second"), ("P1", "")]),
        )
    assert collect_rows(store.read(tables.PROJECTS), "project", "description") == [
        ("P1", ""),
        ("p1", "first"),
    ]
    assert count_rows_on_disk(store) == {"projects": 2}


def test_upsert_writes_only_new_or_changed_rows(spark, store):
    previous_quarter_date = date(2023, 12, 31)
    first_df = usage(
        spark,
        {"reading_id": 10, "usage_date": jan(1), "usage_su": 1.0},
        {"reading_id": 11, "usage_date": jan(2), "usage_su": 2.0},
        {"reading_id": 12, "usage_date": previous_quarter_date, "usage_su": 3.0},
    )
    second_df = usage(
        spark,
        {"reading_id": 5, "usage_date": jan(1), "usage_su": 9.0},
        {"reading_id": 20, "usage_date": previous_quarter_date, "usage_su": None},
    )
    for batch_df in (first_df, second_df, second_df, first_df, usage(spark)):
        merge_user_usage(store, batch_df)
    expected = [(previous_quarter_date, None), (jan(1), 1.0), (jan(2), 2.0)]
    assert (
        collect_rows(store.read(tables.USER_USAGE), "usage_date", "usage_su")
        == expected
    )
    assert count_rows_on_disk(store) == {"user_usage": 4}


def test_refresh_deletes_and_restores_rows_within_scope(spark, store):
    def refresh_and_collect(*rows, projects=("p1",)):
        scope = Scope(
            make_df(spark, "project string", [(project,) for project in projects]),
            ["project"],
        )
        store.refresh(tables.JOB_COUNTS, job_counts(spark, *rows), scope)
        return collect_rows(
            store.read(tables.JOB_COUNTS), "project", "status", "n_jobs"
        )

    p2_row = ("p2", "Q", 7)
    assert refresh_and_collect(("p1", "Q", 1), p2_row, projects=("p1", "p2")) == [
        ("p1", "Q", 1),
        p2_row,
    ]
    assert refresh_and_collect(("p1", "R", 1)) == [("p1", "R", 1), p2_row]
    row_counts_before = count_rows_on_disk(store)
    assert refresh_and_collect(("p1", "R", 1)) == [("p1", "R", 1), p2_row]
    assert count_rows_on_disk(store) == row_counts_before
    assert refresh_and_collect(("p1", "Q", 1)) == [("p1", "Q", 1), p2_row]
    assert refresh_and_collect() == [p2_row]


def test_table_rejects_wrong_merge_strategy(spark, store):
    with pytest.raises(ValueError, match="user_usage"):
        store.register(tables.USER_USAGE, usage(spark))


def test_facts_are_partitioned_by_quarter_and_jobs_by_year(spark, store, tmp_path):
    merge_user_usage(
        store, usage(spark, {"usage_date": jan(1)}, {"usage_date": date(1066, 10, 14)})
    )
    merge_jobs(store, table(spark, "job_records", [{}]), NEW_YEAR)
    partition_dirs = {
        str(path.parent.relative_to(tmp_path / "store"))
        for path in tmp_path.glob("**/*.parquet")
    }
    assert partition_dirs == {
        "user_usage/year=2024/quarter=q1",
        "user_usage/year=1066/quarter=q4",
        "jobs/year=2024",
    }


def test_key_column_filters_are_pushed_down(spark, store, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    merge_user_usage(store, usage(spark, {}))
    plan = get_final_plan(
        store.read(tables.USER_USAGE).filter("year = 2024 AND project = 'p1'")
    )
    assert "= 2024)" in plan.split("PartitionFilters")[1]
    assert "EqualTo(project,p1)" in plan


def test_scope_is_pushed_down_as_literal_predicates(spark, store, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    merge_user_usage(
        store, usage(spark, *[{"usage_date": jan(day)} for day in range(1, 6)])
    )
    keys_df = make_df(
        spark,
        "year int, quarter string, usage_date date",
        [(2024, "q1", jan(2)), (2024, "q1", jan(4))],
    )
    scoped_df = store.read(tables.USER_USAGE, Scope(keys_df, keys_df.columns))
    plan = get_final_plan(scoped_df)
    assert "= q1)" in plan.split("PartitionFilters")[1]
    assert "LessThanOrEqual(usage_date,2024-01-04)" in plan
    assert collect_rows(scoped_df, "usage_date") == [(jan(2),), (jan(4),)]


def test_copy_deduplicates_by_key_and_never_overwrites(spark, store, tmp_path):
    for reading_id in (1, 2):
        merge_user_usage(
            store,
            usage(spark, {"reading_id": reading_id, "usage_su": float(reading_id)}),
        )
    counts_df = job_counts(spark, ("p1", "Q", 1))
    store.refresh(tables.JOB_COUNTS, counts_df, Scope(counts_df, ["project"]))

    copied_store = store.copy_to(str(tmp_path / "copy"))
    merge_user_usage(copied_store, usage(spark, {"reading_id": 1, "usage_su": 1.0}))
    assert count_rows_on_disk(copied_store) == {"user_usage": 1, "job_counts": 1}
    assert collect_rows(copied_store.read(tables.USER_USAGE), "usage_su") == [(2.0,)]
    with pytest.raises(FileExistsError):
        store.copy_to(copied_store.location)


def test_stream_resumes_from_checkpoint_in_copied_store(spark, store, tmp_path):
    def append_and_stream(target):
        counts = []
        usage(spark, {}).write.mode("append").parquet(inbox)
        query = watch_readings(
            target,
            "usage",
            "usage_readings",
            inbox,
            lambda _, df: counts.append(df.count()),
        )
        query.awaitTermination()
        return counts

    inbox = str(tmp_path / "inbox")
    assert (
        append_and_stream(store)
        == append_and_stream(store.copy_to(str(tmp_path / "copy")))
        == [1]
    )


def test_compaction_deduplicates_by_key_and_allows_further_loads(
    spark, store, monkeypatch
):
    def load_reading(reading_id, day=jan(1)):
        merge_user_usage(
            store,
            usage(
                spark,
                {
                    "reading_id": reading_id,
                    "usage_date": day,
                    "usage_su": float(reading_id),
                },
            ),
        )

    def collect_usage(read_fn):
        return collect_values(read_fn(tables.USER_USAGE), "usage_su")

    def fail(*_):
        raise OSError("stopped before the mark")

    for reading_id in range(1, 11):
        load_reading(reading_id, jan(1 + reading_id % 2))
    load_reading(0, date(2023, 12, 31))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Generations, "mark", fail)
        store.compact()
    assert collect_usage(store.read) == [0, 9, 10]

    assert store.compact() == {"user_usage": ["year=2024/quarter=q1"]}
    assert collect_usage(store.read) == collect_usage(store.versions) == [0, 9, 10]
    assert store.compact() == {}
    load_reading(4)
    load_reading(12)
    assert collect_usage(store.read) == [0, 9, 12]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Generations, "mark", fail)
        store.compact()
    assert collect_usage(store.read) == [0, 9, 12]

    store.compact()
    stale_files = [
        file
        for folder in store.stale_folders()
        for file in Path(urlparse(folder).path).glob("*.parquet")
    ]
    for file in stale_files:
        file.write_bytes(b"made-up damage, which no read may notice")
    assert len(stale_files) > 10
    assert collect_usage(store.read) == collect_usage(store.versions) == [0, 9, 12]


def test_compaction_purges_deleted_rows_and_allows_reinsertion(spark, store):
    full_scope = Scope(job_counts(spark, ("p1", "Q", 1)), ["project"])
    for rows in ([("p1", "Q", 1)], []):
        store.refresh(tables.JOB_COUNTS, job_counts(spark, *rows), full_scope)
    assert store.compact() == {"job_counts": [""]}
    assert store.versions(tables.JOB_COUNTS).isEmpty()
    store.refresh(tables.JOB_COUNTS, job_counts(spark, ("p1", "Q", 2)), full_scope)
    assert collect_values(store.read(tables.JOB_COUNTS), "n_jobs") == [2]


def test_removing_stale_folders_does_not_affect_reads_or_loads(spark, store, tmp_path):
    def load_tables(target, value):
        counts_df = job_counts(spark, ("p1", "Q", value))
        target.refresh(tables.JOB_COUNTS, counts_df, Scope(counts_df, ["project"]))
        merge_user_usage(
            target, usage(spark, {"reading_id": value, "usage_su": float(value)})
        )

    def collect_metrics():
        return collect_values(
            cleaned_store.read(tables.JOB_COUNTS), "n_jobs"
        ) + collect_values(cleaned_store.read(tables.USER_USAGE), "usage_su")

    for value in (1, 2):
        load_tables(store, value)
    store.compact()
    assert len(store.stale_folders()) == 2
    # Simulate an object store, where a folder disappears once its last file is deleted.
    shutil.copytree(
        tmp_path / "store" / "generations", tmp_path / "rest" / "generations"
    )
    cleaned_store = Store(spark, str(tmp_path / "rest"))
    assert (
        collect_metrics() == [2, 2]
        and cleaned_store.has(tables.JOB_COUNTS)
        and cleaned_store.compact() == {}
    )
    load_tables(cleaned_store, 3)
    assert collect_metrics() == [3, 3]


def test_late_row_in_compacted_partition_shuffles_only_its_key(spark, store, tmp_path):
    readings = [{"username": f"u{i}", "usage_su": 1.0} for i in range(200)]
    merge_user_usage(store, usage(spark, *readings, {"usage_date": date(2023, 12, 31)}))
    assert store.compact() == {}
    assert count_shuffled_rows(store.read(tables.USER_USAGE)) == 0

    merge_user_usage(
        store, usage(spark, {"reading_id": 999, "username": "u7", "usage_su": 5.0})
    )
    assert count_shuffled_rows(store.read(tables.USER_USAGE)) == 2
    (unchanged_file,) = tmp_path.glob("store/user_usage/year=2023/*/*.parquet")
    unchanged_file.write_bytes(
        b"made-up damage, which a second compaction must not notice"
    )
    assert store.compact() == {"user_usage": ["year=2024/quarter=q1"]}
    assert collect_values(
        store.read(tables.USER_USAGE).filter("year = 2024"), "usage_su"
    ) == [1.0] * 199 + [5.0]


def test_read_is_correct_when_late_keys_exceed_broadcast_threshold(
    spark, store, monkeypatch
):
    merge_user_usage(
        store, usage(spark, {"usage_su": 1.0}, {"username": "bob", "usage_su": 2.0})
    )
    store.compact()
    merge_user_usage(store, usage(spark, {"reading_id": 9, "usage_su": 3.0}))
    monkeypatch.setattr("hpcledger.operators.scope.MAX_BROADCAST_BYTES", 0)
    assert collect_values(store.read(tables.USER_USAGE), "usage_su") == [2.0, 3.0]


def test_copy_and_full_read_shuffle_only_duplicate_keys(
    spark, store, tmp_path, monkeypatch
):
    def spy_write(target, table_def, df, folder):
        shuffle_counts.append(count_shuffled_rows(df))
        original_write(target, table_def, df, folder)

    merge_user_usage(
        store,
        usage(spark, *[{"username": f"u{i}", "usage_su": 1.0} for i in range(200)]),
    )
    merge_user_usage(
        store, usage(spark, {"reading_id": 999, "username": "u7", "usage_su": 5.0})
    )
    shuffle_counts = []
    original_write = Store._write
    expected = [1.0] * 199 + [5.0]
    monkeypatch.setattr(Store, "_write", spy_write)
    copied_store = store.copy_to(str(tmp_path / "copy"))
    assert shuffle_counts == [2]
    assert (
        collect_values(copied_store.versions(tables.USER_USAGE), "usage_su") == expected
    )

    full_df = store.read(tables.USER_USAGE, whole=True)
    assert count_shuffled_rows(full_df) == 2
    assert collect_values(full_df, "usage_su") == expected


@pytest.mark.parametrize("max_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_full_read_handles_key_hash_collisions(spark, store, monkeypatch, max_bytes):
    # Spark's hash functions skip nulls, so these two keys collide.
    key_a = {"project": "x", "username": None}
    key_b = {"project": None, "username": "x"}
    merge_user_usage(
        store,
        usage(
            spark,
            key_a | {"usage_su": 1.0},
            key_b | {"usage_su": 2.0},
            {"usage_su": 3.0},
        ),
    )
    merge_user_usage(store, usage(spark, key_a | {"reading_id": 9, "usage_su": 4.0}))
    monkeypatch.setattr("hpcledger.operators.scope.MAX_BROADCAST_BYTES", max_bytes)
    assert collect_values(store.read(tables.USER_USAGE, whole=True), "usage_su") == [
        2.0,
        3.0,
        4.0,
    ]


def test_very_late_job_is_compared_only_with_stored_rows_for_its_key(spark, store):
    recent_jobs = [
        {"jobid": str(i), "mtime": NEW_YEAR + timedelta(days=90)} for i in range(50)
    ]
    merge_jobs(store, table(spark, "job_records", recent_jobs), NEW_YEAR)
    late_df = facts.to_job_observations(
        table(spark, "job_records", [{"jobid": "1"}, {"jobid": "9"}])
    )
    assert collect_values(store._rivals(tables.JOBS, late_df), "jobid") == ["1", "9"]


def test_publishing_twice_preserves_text_and_fills_nulls_with_sentinels(
    spark, store, tmp_path
):
    users = [
        ("ann", 1, 2, " Åsa  霧 "),
        ("ann ", None, None, ""),
        ("Ann", 3, None, "x" * 40_000),
    ]
    store.register(tables.USERS, make_df(spark, tables.USERS.schema, users))
    merge_jobs(store, table(spark, "job_records", [{}]), NEW_YEAR)
    database = get_configured_database(spark, trial=str(tmp_path))
    for _ in range(2):
        database.publish_store(store)

    users_df = database.read(spark, tables.USERS)
    assert collect_rows(users_df, "uid", "gid", "username", "fullname") == [
        (-1, -1, "ann ", ""),
        (1, 2, "ann", " Åsa  霧 "),
        (3, -1, "Ann", "x" * 40_000),
    ]
    jobs_df = database.read(spark, tables.JOBS)
    assert collect_rows(
        jobs_df, "ctime", "stime", "cpuutil", "exitstatus", "ncpus"
    ) == [(NEW_YEAR, -1, -1.0, -999, None)]


def test_publish_detects_and_repairs_duplicate_inserts(spark, tmp_path, monkeypatch):
    original_write = DashboardDatabase._write
    attempts = []

    def duplicate_first_write(database, table_def, df, table_name):
        if table_name != table_def.name:
            attempts.append(table_def.name)
        original_write(
            database, table_def, df.union(df) if len(attempts) == 1 else df, table_name
        )

    monkeypatch.setattr(DashboardDatabase, "_write", duplicate_first_write)
    database = get_configured_database(spark, trial=str(tmp_path))
    database.publish(
        tables.USERS, make_df(spark, tables.USERS.schema, [("ann", 1, 2, "Ann")])
    )
    assert database.read(spark, tables.USERS).count() == 1
    assert attempts == ["users", "users"]


def test_republish_is_incremental_and_rolls_back_on_failure(
    spark, tmp_path, monkeypatch
):
    def collect_published_rows():
        return collect_rows(
            database.read(spark, tables.JOB_COUNTS), "project", "status", "n_jobs"
        )

    def fail_after_delete(connection, *statements):
        original_commit(
            connection, *statements[:1], *["made-up failure"] * (len(statements) > 1)
        )

    database = get_configured_database(spark, trial=str(tmp_path))
    original_commit = dashboard._commit
    old_rows = [("p1", "Q", 1), ("p1", "R", 2), ("p1 ", "Q", 3)]
    new_rows = [("p1", "F", 4), ("p1", "R", 5), ("p1 ", "Q", 3)]
    database.publish(tables.JOB_COUNTS, job_counts(spark, *old_rows))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Syntax error"):
        patch.setattr(dashboard, "_commit", fail_after_delete)
        database.publish(tables.JOB_COUNTS, job_counts(spark, *new_rows))
    assert collect_published_rows() == old_rows

    changes_df = database.publish(tables.JOB_COUNTS, job_counts(spark, *new_rows))
    assert collect_rows(changes_df, "status", "change") == [
        ("F", "added"),
        ("Q", "removed"),
        ("R", "changed"),
    ]
    assert collect_published_rows() == new_rows


def test_publish_store_compares_only_updated_partitions(
    spark, store, tmp_path, monkeypatch
):
    def publish_and_collect():
        return collect_rows(
            database.publish_store(store)["user_usage"], "usage_date", "change"
        )

    def spy_diff(table_def, source_df, target_df):
        compared_counts.append((source_df.count(), target_df.count()))
        return original_diff(table_def, source_df, target_df)

    database = get_configured_database(spark, trial=str(tmp_path))
    original_diff = dashboard._differences
    compared_counts = []
    merge_user_usage(
        store,
        usage(spark, {"usage_date": date(2023, 12, 31)}, {}, {"usage_date": jan(2)}),
    )
    publish_and_collect()
    monkeypatch.setattr(dashboard, "_differences", spy_diff)
    merge_user_usage(
        store,
        usage(
            spark,
            {"reading_id": 8},
            {"reading_id": 9, "usage_date": jan(2), "usage_su": 1.0},
        ),
    )
    assert [publish_and_collect(), publish_and_collect()] == [[(jan(2), "changed")], []]
    assert compared_counts == [(2, 2), (0, 0)]


def test_dashboard_database_url_is_read_from_session_config(spark, configure):
    configure(URL_SETTING, "jdbc:postgresql://dashboards.invalid/usage")
    assert (
        get_configured_database(spark, trial="unused").url
        == "jdbc:postgresql://dashboards.invalid/usage"
    )
