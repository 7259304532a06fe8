"""Collect part metadata for append-only logs incrementally, without re-reading what earlier loads have read.

A part is *finished* once more bytes follow it, because appends can no longer change it. The store caches the metadata
of finished parts, and the next run re-reads only the first and last of them. If both are unchanged, the log has only
grown and the cache is valid. Otherwise the log was rotated, truncated or replaced, and is read from the beginning.

The metadata describes file content rather than load progress, so it stays valid if a load is interrupted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hpcledger.operators.scope import Scope
from hpcledger.runtime import checkpoint
from hpcledger.sources.manifest import FILE_VERSION_KEY
from hpcledger.sources.parts import PartReader, with_part_context
from hpcledger.store.parquet import Store
from hpcledger.store.tables import FINISHED_PARTS

_PART_KEY = ["url", "number"]


def survey_growth(
    store: Store, feed: str, reader: PartReader, manifest: DataFrame
) -> DataFrame:
    """Compute ``reader.survey`` incrementally for append-only logs. The caller must hold the feed's lease."""
    cache_columns = {
        "feed": F.lit(feed),
        "part_bytes": F.lit(reader.part_bytes).cast("bigint"),
    }
    log_scope = Scope(
        manifest.withColumns(cache_columns),
        ["feed", "url"],
        ready=True,
        listed=["feed"],
    )
    ranges = reader.ranges(manifest)
    if store.has(FINISHED_PARTS):
        cached_parts = (
            store.read(FINISHED_PARTS, log_scope)
            .filter(F.col("part_bytes") == reader.part_bytes)
            .drop(*cache_columns)
        )
        intact_parts = checkpoint(
            _filter_intact_log_parts(
                checkpoint(
                    cached_parts.join(manifest.select(*FILE_VERSION_KEY), "url")
                ),
                reader,
            )
        )
        parts = checkpoint(
            reader.describe(
                ranges.join(intact_parts, _PART_KEY, "left_anti")
            ).unionByName(intact_parts)
        )
    else:
        parts = checkpoint(reader.describe(ranges))
    finished_parts = parts.filter(
        "number IS NOT NULL AND NOT is_cut_short AND start_byte + n_bytes < length"
    )
    store.refresh(FINISHED_PARTS, finished_parts.withColumns(cache_columns), log_scope)
    return with_part_context(parts)


def _filter_intact_log_parts(cached_parts: DataFrame, reader: PartReader) -> DataFrame:
    """Keep the cached parts of logs whose first and last cached parts are unchanged."""
    fingerprint = F.struct("number", "start_byte", "checksum", "encoding")
    boundaries = cached_parts.groupBy(*FILE_VERSION_KEY).agg(
        F.array_distinct(F.array(F.min(fingerprint), F.max(fingerprint))).alias("marks")
    )
    boundary_parts = boundaries.select(*FILE_VERSION_KEY, F.inline("marks"))
    changed_parts = boundary_parts.join(
        reader.describe(boundary_parts.select(*FILE_VERSION_KEY, "number")),
        boundary_parts.columns,
        "left_anti",
    )
    return cached_parts.join(changed_parts.select("url"), "url", "left_anti")
