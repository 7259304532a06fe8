"""Read dump files into rows of ``file_name``, ``received_at`` and ``content``, and write such rows back to files."""

import gzip
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hpcledger.runtime import rebind_to_session, exists, make_folder, clone_session
from hpcledger.sources.manifest import (
    GZIP_SUFFIX,
    EMBEDDED_NAME_PATTERN,
    EMBEDDED_NAME_SUFFIX,
    StorageClient,
    list_paths,
    list_locations,
    unambiguous,
)
from hpcledger.sources.parts import PartReader, with_small_batches

# Scan reports have colons in their names, which Hadoop's checksumming local file system can't open.
READ_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# File streams skip files more than maxFileAge older than the newest one. Dumps can arrive months late.
NO_AGE_LIMIT = "365000d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_PORTABLE_NAME_PATTERN = r"\A[A-Za-z0-9][\w.:+-]{0,200}(?<!_)\z"


def read_dump_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read whole files from the given folders, file paths and glob patterns. ``content`` is binary."""
    reader = PartReader(spark.sparkContext.defaultParallelism)
    return reader.whole(list_paths(spark, paths).filter("NOT hidden"))


def stream_arrivals(
    spark: SparkSession, inbox: str, max_files: int | None = None
) -> DataFrame:
    """Stream the paths of new files in ``inbox``, regardless of age, without opening them. See :func:`arrived`."""
    # Limit listing parallelism, since by default Spark launches one task per file in the batch.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    reader = clone_session(spark, listing_conf).readStream.options(
        **READ_OPTIONS, **build_file_stream_options(max_files)
    )
    # The query must start in the caller's session to be visible to its listeners and spark.streams.
    return rebind_to_session(
        spark,
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(unambiguous(inbox))
        .select("path"),
    )


def arrived(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Build a micro-batch's manifest from the checkpoint's source log, since the batch itself omits empty files."""
    log_path = f"{checkpoint}/sources/0/{batch_id}"
    entries = spark.read.schema("path string, batchId bigint").json(
        log_path if exists(spark, log_path) else f"{log_path}.compact"
    )
    return list_locations(
        entries.filter(F.col("batchId") == batch_id).selectExpr(
            "path AS url", "'*' AS pattern"
        )
    )


def build_file_stream_options(max_files: int | None) -> dict[str, str]:
    """Build file stream options that accept files of any age and limit each micro-batch to ``max_files``."""
    return {"maxFileAge": NO_AGE_LIMIT} | (
        {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    )


def unpack_dump_files(
    files: DataFrame, folder: str, compress: bool = False, order: Sequence[str] = ()
) -> None:
    """Write each row to a file in ``folder`` from the executors, gzip-compressed if ``compress`` is set.

    Rows may share a file name only if ``order`` gives columns to sort them by; they are then streamed into one file.
    Each file is published atomically. Raises ``OSError`` if Python can't access the folder's file system.
    """
    try:
        filesystem, root = StorageClient().locate(
            make_folder(files.sparkSession, folder)
        )
    except OSError as error:
        raise OSError(
            f"Can't write single files to {folder}; use a file system that pyarrow supports"
        ) from error
    suffix = GZIP_SUFFIX if compress else ""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks creating files in the same folder block each other, so each uses its own hidden staging folder.
        staging_folder = f"{root}/.{uuid.uuid4().hex}"
        temp_path = f"{staging_folder}/.unfinished"
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns, strict=True)
        )
        filesystem.create_dir(staging_folder, recursive=False)
        try:
            for (name, header), file_rows in groupby(rows, lambda row: row[:2]):
                contents = (content for *_, content in file_rows)
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    for content in chain([header + next(contents)], contents):
                        file.write(
                            gzip.compress(content, 6, mtime=0) if compress else content
                        )
                filesystem.move(temp_path, f"{root}/{name}{suffix}")
        finally:
            filesystem.delete_dir(staging_folder)
        yield from ()

    name = F.col("file_name")
    is_portable = name.rlike(_PORTABLE_NAME_PATTERN) & ~name.rlike(
        rf"\A{EMBEDDED_NAME_PATTERN}\z"
    )
    output_df = (
        files.repartition(name).sortWithinPartitions(name, *order) if order else files
    ).select(
        F.when(is_portable, name).otherwise(
            F.concat(F.sha2(name, 256), F.lit(EMBEDDED_NAME_SUFFIX))
        ),
        F.when(is_portable, "")
        .otherwise(F.concat(F.url_encode(name), F.lit("\n")))
        .cast("binary"),
        F.col("content").cast("binary"),
    )
    write_df = output_df.toDF("name", "first_line", "content").mapInArrow(
        write_partition, "name string"
    )
    with_small_batches(write_df).write.format("noop").mode("append").save()
