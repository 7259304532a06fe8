"""Test importing a legacy database. The legacy tables are synthetic."""

from datetime import date, datetime

import pytest

from hpcledger import import_legacy
from hpcledger.loaders.legacy import is_imported, read_legacy_tables
from hpcledger.loaders.readings import merge_user_usage
from hpcledger.store import tables
from hpcledger.store.parquet import Store
from tests.building import (
    write_dump_files,
    make_df,
    jan,
    collect_rows,
    count_rows_on_disk,
    count_shuffled_rows,
    table,
)

# ID 1 refers to a different project and user in the usage tables than in the job tables.
LEGACY_CSV_FILES = {
    "Users.csv": "id,user,uid,gid,fullname\n1,ann,-1,50,Ann Lee\n",
    "Projects.csv": 'id,project,description\n1,p1,"Tides, and ""waves"""\n',
    "Quarters.csv": "id,year,quarter,start_date,end_date\n-4,2024,q1,2023-12-30,2024-03-31 00:00:00\n",
    "Systems.csv": "id,system\n7,hpc1\n",
    "Schemes.csv": "id,scheme\n1,Combined\n",
    "StoragePoints.csv": "id,system_id,storagepoint\n3,7.0,scratch\n",
    "SystemQueues.csv": "id,system_id,queue,chargeweight\n1,7,normal,2.5\n",
    "UserUsage.csv": """id,project_id,user_id,date,usage_cpu,usage_su
9,1,1,2024-01-01,-999.0,1.0
10,1,1,2024-01-01,-999.0,2.0
11,1,1,2024-01-02,5.0,-999
12,1,2,2024-01-02,5.0,4.0
13,1,1,2024-02-30,5.0,4.0
""",
    "StorageGrants.csv": """id,project_id,system_id,storagepoint_id,scheme_id,quarter_id,date,capacity,inodes
1,1,7,3,1,-4,2024-01-01,1e12,5000.0
2,1,7,3,1,-4,2024-01-09,,9000.0
""",
    "Project.csv": "id,project\n1,j1\n",
    "Queue.csv": "id,queue\n1,normal\n",
    "JobState.csv": "id,status\n1,Q\n",
    "Executable.csv": 'id,path\n1,""\n',
    "User.csv": "id,username,fullname\n1,bob,Bob Roy\n",
    "Jobs.csv": """id,year,jobid,project,queue,user,status,exe,ctime,mtime,stime,waitime,walltime,cpuutil,exitstatus
1,2024,77,1,1,1,1,1,2024-01-05 09:00:00.000000,60.0,-1.0,3600.0,-1.0,-1.0,-999
""",
}


def test_import_is_idempotent_and_later_loads_take_precedence(spark, store, tmp_path):
    legacy_tables = read_legacy_tables(
        spark, write_dump_files(tmp_path / "old", LEGACY_CSV_FILES)
    )
    assert {
        name: count
        for name, count in import_legacy(store, legacy_tables).items()
        if count
    } == {"UserUsage": 2}

    assert collect_rows(store.read(tables.REJECTS), "position", "reason") == [
        ("12", "unknown_id"),
        ("13", "incomplete"),
    ]
    assert collect_rows(store.read(tables.USERS), "uid", "gid", "fullname") == [
        (None, 50, "Ann Lee")
    ]
    assert collect_rows(store.read(tables.PROJECTS), "description") == [
        ('Tides, and "waves"',)
    ]
    assert collect_rows(store.read(tables.QUARTERS), "year", "start_date") == [
        (2024, date(2023, 12, 30))
    ]
    assert collect_rows(store.read(tables.SYSTEM_QUEUES), "system", "chargeweight") == [
        ("hpc1", 2.5)
    ]
    assert collect_rows(store.read(tables.STORAGE_GRANTS), "capacity", "inodes") == [
        (10**12, 5000),
        (10**12, 9000),
    ]
    assert collect_rows(store.read(tables.USER_USAGE), "usage_cpu", "usage_su") == [
        (None, 2.0),
        (5.0, None),
    ]
    columns = (
        "project",
        "username",
        "exe",
        "ctime",
        "waittime",
        "stime",
        "walltime",
        "cpuutil",
        "exitstatus",
    )
    assert collect_rows(store.read(tables.JOBS), *columns) == [
        ("j1", "bob", "", datetime(2024, 1, 5, 9), 3600, *[None] * 4)
    ]

    merge_user_usage(
        store,
        table(spark, "usage_readings", [{"reading_id": -(2**63), "usage_su": 7.0}]),
    )
    row_counts = count_rows_on_disk(store)
    import_legacy(store, legacy_tables)
    assert count_rows_on_disk(store) == row_counts
    usage_df = store.read(tables.USER_USAGE).withColumn("is_imported", is_imported())
    assert collect_rows(usage_df, "usage_date", "usage_su", "is_imported") == [
        (jan(1), 7.0, False),
        (jan(2), None, True),
    ]


def test_import_shuffles_only_facts_with_duplicate_keys(spark, store, monkeypatch):
    def spy_write(target_store, target_table, df, folder):
        shuffled_row_counts[target_table.name] = count_shuffled_rows(df)
        original_write(target_store, target_table, df, folder)

    usage_rows = [(day, 1, -7, f"2024-01-{day:02}", 1.0) for day in range(1, 10)] + [
        (10, 1, -7, "2024-01-09", 2.0)
    ]
    schema = "id bigint, project_id int, user_id bigint, date string, usage_su double"
    legacy_tables = {
        "Users": make_df(spark, "id double, user string", [(-7.0, "ann")]),
        "Projects": make_df(spark, "id string, project string", [("1.0", "p1")]),
        "UserUsage": make_df(spark, schema, usage_rows).coalesce(1),
    }
    shuffled_row_counts = {}
    original_write = Store._write
    monkeypatch.setattr(Store, "_write", spy_write)
    assert not any(import_legacy(store, legacy_tables).values())
    # Both rows with the duplicate key are in the same partition, so only the later one is shuffled.
    assert shuffled_row_counts["user_usage"] == 1
    imported_rows = collect_rows(
        store.read(tables.USER_USAGE), "project", "username", "usage_date", "usage_su"
    )
    assert imported_rows == [
        ("p1", "ann", jan(day), 2.0 if day == 9 else 1.0) for day in range(1, 10)
    ]


def test_rejects_unknown_tables_and_empty_export(spark, store, tmp_path):
    with pytest.raises(ValueError, match="Unknown old tables Tapes"):
        import_legacy(store, {"Tapes": make_df(spark, "id int", [])})
    with pytest.raises(FileNotFoundError):
        read_legacy_tables(spark, str(tmp_path))
