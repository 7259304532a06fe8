"""Streaming ingestion from the landing directories where collectors write dump files and Parquet files of readings."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hpcledger.loaders.dumps import DumpLoader
from hpcledger.loaders.readings import EXCLUDED_COLUMNS
from hpcledger.runtime import make_unique_folder_path, staged
from hpcledger.sources.files import arrived, build_file_stream_options, stream_arrivals
from hpcledger.sources.tables import SCHEMAS
from hpcledger.store.parquet import Store


def watch_dumps(
    loader: DumpLoader,
    feed: str,
    input_dir: str,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a stream that loads a feed's dump files as they arrive in ``input_dir``.

    Files must appear atomically, and each file name is processed once. Only the logs of a ``growing`` loader are
    monitored for changes; see :func:`follow_logs`.

    If ``every`` is a trigger interval such as '5 minutes', the stream runs until stopped. Otherwise it terminates
    after processing all available files. ``max_files`` limits the files per batch; the rest go into later batches.
    """
    if loader.follows(feed):
        return follow_logs(loader, feed, [input_dir], every)

    def process_batch(_: DataFrame, batch_id: int) -> None:
        loader.load_listed(
            feed, arrived(loader.spark, loader.store.stream_path(feed), batch_id)
        )

    return _start_query(
        stream_arrivals(loader.spark, input_dir, max_files),
        loader.store.stream_path(feed),
        process_batch,
        every,
    )


def follow_logs(
    loader: DumpLoader, feed: str, paths: Sequence[str], every: str | None = None
) -> StreamingQuery:
    """Start a stream that loads new, appended or rotated logs from the given directories, files and glob patterns.

    Runs at the trigger interval ``every``, or once if it is omitted. Each batch loads all changes, regardless of the
    number of files. Spark tasks list the files and the store tracks what has been loaded, so the stream itself keeps
    no progress or per-file state.
    """

    def process_batch(*_: object) -> None:
        loader.load_paths(feed, paths)

    trigger_df = (
        loader.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return _start_query(
        trigger_df, make_unique_folder_path(loader.spark, "ticks"), process_batch, every
    )


def watch_readings(
    store: Store,
    name: str,
    source: str,
    input_dir: str,
    update_fn: Callable[[Store, DataFrame], None],
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a stream that applies the idempotent ``update_fn`` to ``source`` rows as files arrive in ``input_dir``.

    The checkpoint is kept in the store under ``name``. See :func:`watch_dumps` for the other parameters.
    """
    reader = store.spark.readStream.schema(SCHEMAS[source]).options(
        **build_file_stream_options(max_files)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(store.spark, batch_df) as staged_df:
            update_fn(store, staged_df)

    return _start_query(
        reader.parquet(input_dir).drop(*EXCLUDED_COLUMNS),
        store.stream_path(name),
        process_batch,
        every,
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _start_query(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
