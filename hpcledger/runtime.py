"""Utilities for Spark sessions, file system access, shared scratch storage and concurrent Spark jobs."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load reuses more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's default configuration, overridden by ``settings``."""
    builder = SparkSession.builder.appName("hpcledger").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a clone of ``spark`` with ``settings`` applied, or ``spark`` itself if they already match.

    The original session is never modified.
    """
    if all(spark.conf.get(name, None) == value for name, value in settings.items()):
        return spark
    cloned = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - cloned.conf.getAll.items():
        if cloned.conf.isModifiable(name) or not name.startswith("spark."):
            cloned.conf.set(name, value)
    return cloned


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind another session's DataFrame to ``spark``. Its files are still read with the original session's config."""
    view_name = f"adopted_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors.

    If none is configured, a local session gets a temporary folder that is deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="hpcledger-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_folder_path(
    spark: SparkSession, purpose: str, within: str | None = None
) -> str:
    """Generate a unique folder path under ``within``, which defaults to the shared scratch folder."""
    return f"{within or get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, url: str) -> bool:
    """Return whether a file or folder exists at ``url``, on any file system that Spark can read."""
    filesystem, path = _get_filesystem_and_path(spark, url)
    return filesystem.exists(path)


def qualify_url(spark: SparkSession, url: str) -> str:
    """Convert a path or URL to a fully qualified, percent-encoded URL."""
    filesystem, path = _get_filesystem_and_path(spark, url)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def make_folder(spark: SparkSession, url: str) -> str:
    """Create the folder at ``url`` if it doesn't exist and return its qualified URL (see :func:`qualify_url`)."""
    filesystem, path = _get_filesystem_and_path(spark, url)
    filesystem.mkdirs(path)
    return qualify_url(spark, url)


def make_empty_file(spark: SparkSession, url: str) -> None:
    """Create an empty file at ``url``, failing if it already exists."""
    filesystem, path = _get_filesystem_and_path(spark, url)
    filesystem.create(path, False).close()


def count_entries(spark: SparkSession, url: str) -> int:
    """Count the entries in a folder. Returns 1 for a file and 0 if the path doesn't exist."""
    filesystem, path = _get_filesystem_and_path(spark, url)
    return len(filesystem.listStatus(path)) if filesystem.exists(path) else 0


class MarkerFile:
    """An empty marker file that is created, refreshed and deleted only by this instance."""

    def __init__(self, spark: SparkSession, url: str) -> None:
        self.url = url
        self._filesystem, self._path = _get_filesystem_and_path(spark, url)
        self.touch()

    def touch(self) -> None:
        """Overwrite the file, setting its modification time to the file system's current time."""
        self._filesystem.create(self._path, True).close()

    def remove(self) -> None:
        """Delete the file."""
        self._filesystem.delete(self._path, False)


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return paths matching a glob such as 'year=*/quarter=*', relative to ``folder``. For small listings only."""
    paths = [
        status.getPath().toString()
        for status in _glob_status(spark, f"{folder}/{pattern}")
    ]
    return ["/".join(path.split("/")[-pattern.count("/") - 1 :]) for path in paths]


def glob_urls(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified URLs of the files and folders matching a glob. For small listings only."""
    return [
        status.getPath().toUri().toASCIIString()
        for status in _glob_status(spark, pattern)
    ]


def get_modification_times(spark: SparkSession, pattern: str) -> dict[str, float]:
    """Return modification times in epoch seconds by file name for files matching a glob. For small listings only."""
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in _glob_status(spark, pattern)
    }


def move_part_files(
    spark: SparkSession, source: str, target: str, parts: Sequence[str]
) -> None:
    """Move newly written Spark part files from ``source`` to ``target``, preserving their relative paths."""
    filesystem, _ = _get_filesystem_and_path(spark, target)
    for folder in {part.rpartition("/")[0] for part in parts}:
        filesystem.mkdirs(_path(spark, f"{target}/{folder}"))
    for part in parts:
        if not filesystem.rename(
            _path(spark, f"{source}/{part}"), _path(spark, f"{target}/{part}")
        ):
            raise OSError(f"Can't move {source}/{part} to {target}")


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder of small files to a new location."""
    conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
        False,
        conf,
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, within: str | None = None
) -> Iterator[str]:
    """Create a temporary folder, by default in the shared scratch folder, and delete it when the context exits."""
    folder = make_unique_folder_path(spark, purpose, within)
    filesystem, path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


@contextmanager
def scratch_folders(
    spark: SparkSession, purpose: str, count: int
) -> Iterator[list[str]]:
    """Create ``count`` scratch folders and delete them concurrently on exit, since deleting many files is slow."""
    exit_stacks = [ExitStack() for _ in range(count)]
    try:
        yield [
            stack.enter_context(scratch_folder(spark, purpose)) for stack in exit_stacks
        ]
    finally:
        run_concurrently(spark, *[stack.close for stack in exit_stacks])


@contextmanager
def staged(
    spark: SparkSession, rows: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table, written with ``options``, until the context exits.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    """
    with scratch_folder(spark, "staged") as folder:
        rows.write.options(**(options or {})).mode("append").parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle.

    Waits for all actions to finish, then returns their results in order or raises the first failure.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _glob_status(spark: SparkSession, pattern: str) -> list[Any]:
    filesystem, path = _get_filesystem_and_path(spark, pattern)
    return list(filesystem.globStatus(path) or ())


def _path(spark: SparkSession, url: str) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(url)


def _get_filesystem_and_path(spark: SparkSession, url: str) -> tuple[Any, Any]:
    path = _path(spark, url)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
