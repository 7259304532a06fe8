"""Test file discovery, encoding detection and per-file validation. The corrupt files are synthetic."""

import random
import threading
from datetime import datetime

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from hpcledger import DumpLoader
from hpcledger.plans.inputs import unpacked
from hpcledger.runtime import count_entries
from hpcledger.sources.encodings import HEAD_BYTES, detect_encoding
from hpcledger.sources.files import read_dump_files, unpack_dump_files
from hpcledger.sources.manifest import StorageClient, list_paths
from hpcledger.store import tables
from hpcledger.streaming.inbox import watch_dumps
from tests.building import (
    write_dump_files,
    dumps,
    make_quota_table,
    collect_rows,
    count_rows_on_disk,
    make_snapshot,
    collect_values,
)


def log(*rows, project="p1"):
    return make_snapshot(
        datetime(2024, 1, 6), make_quota_table(f"{project} scratch 5 9 9 1 9 9", *rows)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "encoding", ["UTF-8", "UTF-16LE", "UTF-16BE", "UTF-32LE", "UTF-32BE"]
)
@pytest.mark.parametrize("mark", ["", "\ufeff"])
def test_detects_encoding_with_or_without_bom(encoding, mark):
    assert detect_encoding((mark + log()).encode(encoding)[:HEAD_BYTES]) == encoding


def test_contributions_decodes_only_files_not_fully_counted_by_a_load(
    spark, store, tmp_path, monkeypatch
):
    def spy_scan(feed, parts_df):
        decoded_files.extend(collect_values(parts_df, "file_name"))
        return original_scan(feed, parts_df)

    loader = DumpLoader(store, part_bytes=512)
    files = {
        "edited": log(),
        "empty": "",
        "long": log(project="p2") * 4,
        "mixed": log("short"),
        "zeros": "\0" * 9,
    }
    loader.load_paths("quota", [write_dump_files(tmp_path / "inbox", files)])
    inbox = write_dump_files(
        tmp_path / "inbox", {"edited": log("short", "short"), "new": log()}
    )

    original_scan, decoded_files = loader._scan, []
    monkeypatch.setattr(loader, "_scan", spy_scan)
    contributions_df = loader.contributions("quota", read_dump_files(spark, [inbox]))
    assert collect_rows(
        contributions_df, "file_name", "n_accepted", "n_refused", "n_stored"
    ) == [
        ("edited", 1, 2, 0),
        ("empty", 0, 0, 0),
        ("long", 4, 0, 1),
        ("mixed", 1, 1, 1),
        ("new", 1, 0, 0),
        ("zeros", 0, 1, 0),
    ]
    assert decoded_files == ["edited", "long", "new"]


def test_file_rows_are_sent_to_python_in_size_limited_arrow_batches(
    spark, store, monkeypatch
):
    def iter_rows_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 4 * 2**20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield from batch.to_pylist()

    monkeypatch.setattr("hpcledger.sources.parts._rows", iter_rows_with_size_check)
    files = {f"{i}.log": log(project=f"p{i}") + " " * 200_000 for i in range(60)}
    assert DumpLoader(store).load("quota", dumps(spark, files).coalesce(1)).found == 60


def test_feeds_are_unpacked_concurrently_and_cleaned_up(spark, monkeypatch):
    def unpack_after_barrier(*args):
        barrier.wait(timeout=60)
        unpack_dump_files(*args)

    barrier = threading.Barrier(2)
    monkeypatch.setattr(
        "hpcledger.plans.inputs.unpack_dump_files", unpack_after_barrier
    )
    with unpacked(
        spark, [dumps(spark, {"a.log": "1"}), dumps(spark, {"a.log": "2", "b.log": ""})]
    ) as folders:
        assert [count_entries(spark, folder) for folder in folders] == [1, 2]
        assert [
            collect_values(read_dump_files(spark, [folder]), "content")
            for folder in folders
        ] == [[b"1"], [b"", b"2"]]
    assert [count_entries(spark, folder) for folder in folders] == [0, 0]


def test_load_computes_entry_counts_once_for_indexing_and_validation(
    spark, store, monkeypatch
):
    def count_batch_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def spy_tallies(*args):
        counts_df = original_tallies(*args)
        return counts_df.mapInArrow(count_batch_rows, counts_df.schema)

    loader = DumpLoader(store)
    row_counter = spark.sparkContext.accumulator(0)
    original_tallies = loader._tallies
    monkeypatch.setattr(loader, "_tallies", spy_tallies)
    next_day_snapshot = make_snapshot(
        datetime(2024, 1, 7),
        make_quota_table("p1 scratch 5 9 9 1 9 9", "p2 scratch 5 9 9 1 9 9"),
    )
    loader.load("quota", dumps(spark, {"a.log": log("short") + next_day_snapshot}))
    (part,) = store.read(tables.ARCHIVE_INDEX).collect()
    assert (part.n_accepted, part.n_refused, sorted(day.day for day in part.days)) == (
        3,
        1,
        [6, 7],
    )
    assert row_counter.value == 1


def test_already_loaded_files_are_not_in_query_plan_or_reopened(spark, store, tmp_path):
    inbox = write_dump_files(
        tmp_path / "inbox", {f"old-{i}.log": log(project="old") for i in range(10_000)}
    )
    manifest_df = list_paths(spark, [inbox])
    store.append(tables.LOADED_FILES, manifest_df.withColumn("feed", F.lit("quota")))

    # This file is written after the manifest is defined, so it is only found if listing runs lazily in a task.
    write_dump_files(tmp_path / "inbox", {"new.log": log(project="new")})
    assert DumpLoader(store).load_listed("quota", manifest_df).found == 1
    assert manifest_df.inputFiles() == [] and "old-" not in get_executed_plan(
        manifest_df
    )
    assert count_rows_on_disk(store)["loaded_files"] == 10_001


def test_batch_prunes_unrelated_partitions_and_does_not_shuffle_file_content(
    store, tmp_path, monkeypatch
):
    def spy_write(table, df, folder):
        plans[table.name] = get_executed_plan(df)
        original_write(table, df, folder)

    loader = DumpLoader(store)
    original_write = store._write
    plans = {}
    initial_files = {
        "q_20231105.log": log(),
        "q_20240106.log": log(),
        "q_20240501.log": log(),
        "undated.log": log(),
    }
    loader.load_paths("quota", [write_dump_files(tmp_path / "first", initial_files)])
    unrelated_paths = [
        path
        for partition in ("m202401", "h*")
        for path in tmp_path.glob(f"store/*/*/shelf={partition}/*.parquet")
    ]
    for path in (*unrelated_paths, *tmp_path.glob("store/archive/*/*.parquet")):
        path.write_bytes(b"made-up damage, which the next batch must not notice")

    monkeypatch.setattr(store, "_write", spy_write)
    inbox = write_dump_files(
        tmp_path / "inbox",
        {"q_20231105.log": log(), "q_20240502.log": log(project="p2")},
    )
    watch_dumps(loader, "quota", inbox).awaitTermination()
    index_df = store.versions(tables.ARCHIVE_INDEX).filter(
        "shelf IN ('m202311', 'm202405')"
    )
    assert collect_values(index_df, "file_name") == [
        "q_20231105.log",
        "q_20240501.log",
        "q_20240502.log",
    ]
    downstream_plan, read_operator, _ = plans["archive"].partition("MapInArrow")
    assert (
        len(unrelated_paths) == 4
        and read_operator
        and "Exchange" not in downstream_plan
    )


def test_lists_and_reads_files_on_remote_filesystem(tmp_path):
    write_dump_files(
        tmp_path / "inbox",
        {"a 1.log": "one\ntwo\n", "b.txt": "", "c.json": "", "_d.log": ""},
    )
    client = StorageClient()
    remote_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    client._folders = {
        "s3://dumps": (remote_fs, "."),
        "s3://dumps/inbox": (remote_fs, "inbox"),
    }
    entries = sorted(client.entries("s3://dumps/inbox/", "*.{log,txt}"))
    listing = [
        (url.removeprefix("s3://dumps/inbox/"), length, hidden)
        for url, length, _, hidden in entries
    ]
    assert listing == [
        ("_d.log", 0, True),
        ("a%201.log", 8, False),
        ("b.txt", 0, False),
    ]
    with client.dump(*entries[1][:2]) as dump:
        assert (dump.name, dump.read(4, 99), dump.read(0, 3)) == (
            "a 1.log",
            b"two\n",
            b"one",
        )
