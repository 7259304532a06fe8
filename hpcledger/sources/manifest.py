"""List dump files into a DataFrame and open them on the executors. File listings never pass through the driver.

A *manifest* has one row per folder entry, with its ``url``, ``length``, ``modified`` time in epoch milliseconds, and
a ``hidden`` flag that marks subfolders and files that are still being written. Tasks access files through pyarrow,
so dumps must be on a mounted file system, HDFS or an object store that pyarrow supports.

A file ending in .gz is read with its original name and decompressed content. A name that is invalid on some file
systems, or that would be treated as hidden, is embedded in the file: the file is named after the name's hash, and
its first line is the URL-encoded name. Opening a dump handles both cases, so all dumps share one code path.
"""

import gzip
import io
import os
import re
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote, unquote, unquote_plus, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from hpcledger.runtime import exists, qualify_url, glob_urls

GZIP_SUFFIX = ".gz"
EMBEDDED_NAME_SUFFIX = ".named"
EMBEDDED_NAME_PATTERN = rf"[0-9a-f]{{64}}{re.escape(EMBEDDED_NAME_SUFFIX)}"

# Columns that identify a version of a file without reading its content.
FILE_VERSION_KEY = ("url", "length", "modified")

_MANIFEST_SCHEMA = "url string, length bigint, modified bigint, hidden boolean"
_LISTING_BATCH_SIZE = 10_000
_WILDCARD = re.compile(r"[*?\[{]")


def list_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Build a manifest from folders, files and glob patterns. Raises ``FileNotFoundError`` for a missing path."""
    if not paths:
        raise ValueError("Give at least one folder, file or pattern")
    locations = [
        location
        for path in dict.fromkeys(map(unambiguous, paths))
        for location in _resolve_locations(spark, path)
    ]
    urls, patterns = (
        pa.array(column, pa.string()) for column in zip(*locations, strict=True)
    )
    manifest = list_locations(
        spark.createDataFrame(pa.table({"url": urls, "pattern": patterns}))
    )
    return manifest.dropDuplicates(["url"]) if len(locations) > 1 else manifest


def list_locations(locations: DataFrame) -> DataFrame:
    """Build a manifest of the file or folder at each ``url``, filtering folder entries by ``pattern`` if set."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = StorageClient()
        entries = (
            entry
            for batch in batches
            for location in batch.to_pylist()
            for entry in storage.entries(**location)
        )
        while chunk := list(islice(entries, _LISTING_BATCH_SIZE)):
            yield pa.record_batch(
                list(zip(*chunk, strict=True)), names=[*FILE_VERSION_KEY, "hidden"]
            )

    return locations.select("url", "pattern").mapInArrow(
        list_partition, _MANIFEST_SCHEMA
    )


def unambiguous(path: str) -> str:
    """Prefix a relative path with './' so that Hadoop doesn't parse the text before a colon as a URI scheme."""
    return path if re.match(r"[A-Za-z][\w+.-]*:/|/", path) else f"./{path}"


@dataclass(frozen=True)
class Dump:
    """An open dump with its original ``name``. Its content is ``length`` bytes of ``stream`` from offset ``base``."""

    name: str
    stream: BinaryIO
    base: int
    length: int
    is_gzip: bool

    def read(self, start: int, end: int) -> bytes:
        """Read the dump's bytes from ``start`` (inclusive) to ``end`` (exclusive)."""
        self.stream.seek(self.base + start)
        return self.stream.read(min(end, self.length) - start)


class StorageClient:
    """Client for accessing files by URL within a task. Caches one file system connection per folder."""

    def __init__(self) -> None:
        self._folders: dict[str, tuple[FileSystem, str]] = {}

    def locate(self, url: str) -> tuple[FileSystem, str]:
        """Resolve a URL to its file system and path. Raises ``OSError`` if Python can't access the file system."""
        folder, _, name = _canonicalize_url(url).rpartition("/")
        if folder not in self._folders:
            try:
                self._folders[folder] = FileSystem.from_uri(
                    f"{folder}/".replace("s3a://", "s3://", 1)
                )
            except (pa.ArrowException, OSError) as error:
                raise OSError(
                    f"Can't reach {url} from Python; use a file system that pyarrow supports"
                ) from error
        filesystem, root = self._folders[folder]
        return (
            filesystem,
            f"{root.rstrip('/')}/{unquote(name, errors='surrogateescape')}",
        )

    def entries(
        self, url: str, pattern: str | None
    ) -> Iterator[tuple[str, int, int, bool]]:
        """Yield the manifest rows for a file or folder, or nothing if it no longer exists."""
        (filesystem, path), url = self.locate(url), _canonicalize_url(url)
        info = filesystem.get_file_info(path)
        if info.is_file:
            yield url, info.size, info.mtime_ns // 10**6, _is_hidden(info.base_name)
        elif info.type == FileType.Directory:
            globs = _expand_braces(pattern or "*")
            for name, is_file, length, modified_ns in _iter_folder_entries(
                filesystem, path
            ):
                if any(fnmatchcase(name, glob) for glob in globs):
                    yield f"{url}/{_escape_path(name)}", length, modified_ns // 10**6, _is_hidden(
                        name
                    ) or not is_file

    @contextmanager
    def stream(self, url: str, is_gzip: bool = False) -> Iterator[BinaryIO]:
        """Open a file as a binary stream, decompressing it if ``is_gzip`` is set."""
        filesystem, path = self.locate(url)
        raw = (
            io.FileIO(path)
            if isinstance(filesystem, LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        with io.BufferedReader(raw, 2**16) as buffered:
            yield gzip.GzipFile(fileobj=buffered, mode="rb") if is_gzip else buffered

    @contextmanager
    def dump(self, url: str, length: int) -> Iterator[Dump]:
        """Open a file as a dump, up to its listed ``length``. A corrupt gzip file is read as raw bytes."""
        name = unquote(url.rpartition("/")[2])
        offset = 0
        is_gzip = False
        with self.stream(url) as stream:
            if name.endswith(GZIP_SUFFIX):
                with suppress(gzip.BadGzipFile, EOFError, zlib.error):
                    gzip_stream = gzip.GzipFile(fileobj=stream, mode="rb")
                    length = gzip_stream.seek(0, io.SEEK_END)
                    name, stream, is_gzip = (
                        name.removesuffix(GZIP_SUFFIX),
                        gzip_stream,
                        True,
                    )
            if re.fullmatch(EMBEDDED_NAME_PATTERN, name):
                stream.seek(0)
                header = stream.readline()
                name, offset = unquote_plus(
                    header.decode(errors="replace").removesuffix("\n")
                ), len(header)
            yield Dump(name, stream, offset, length - offset, is_gzip)


def _resolve_locations(spark: SparkSession, path: str) -> list[tuple[str, str | None]]:
    if exists(spark, path):
        return [(qualify_url(spark, path), None)]
    folder, _, pattern = path.rstrip("/").rpartition("/")
    folders = (
        [qualify_url(spark, f"{folder}/")]
        if exists(spark, f"{folder}/")
        else glob_urls(spark, folder)
    )
    if not folders or not _WILDCARD.search(path):
        raise FileNotFoundError(f"Path does not exist: {path}")
    return [
        (
            (url, pattern)
            if _WILDCARD.search(pattern)
            else (f"{url}/{_escape_path(pattern)}", None)
        )
        for url in folders
    ]


def _iter_folder_entries(
    filesystem: FileSystem, path: str
) -> Iterator[tuple[str, bool, int, int]]:
    """Yield ``(name, is_file, size, mtime_ns)`` per entry. Local folders are listed lazily, so they can be any size."""
    if not isinstance(filesystem, LocalFileSystem):
        for info in filesystem.get_file_info(FileSelector(path)):
            yield info.base_name, info.is_file, info.size or 0, info.mtime_ns or 0
        return
    with os.scandir(path) as entries:
        for entry in entries:
            # An in-progress file may have been renamed since it was listed.
            with suppress(FileNotFoundError):
                yield entry.name, entry.is_file(), entry.stat().st_size, entry.stat().st_mtime_ns


def _expand_braces(pattern: str) -> list[str]:
    """Expand a brace pattern such as '*.{log,gz}' into plain glob patterns."""
    if not (match := re.search(r"\{([^{}]*)\}", pattern)):
        return [pattern]
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    return [
        expanded
        for choice in match[1].split(",")
        for expanded in _expand_braces(prefix + choice + suffix)
    ]


def _is_hidden(name: str) -> bool:
    return name.startswith((".", "_")) or name.endswith("._COPYING_")


def _escape_path(path: str) -> str:
    return quote(path, errors="surrogateescape")


def _canonicalize_url(url: str) -> str:
    scheme, authority, path, *_ = urlsplit(url)
    return f"{scheme}://{authority}{_escape_path(unquote(path, errors='surrogateescape')).rstrip('/')}"
