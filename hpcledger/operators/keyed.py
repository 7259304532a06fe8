"""Deduplication by key, and joins to lookup tables with unique keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def latest(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order``. ``order`` must not be null.

    Each task deduplicates its own rows before the shuffle, so even a heavily skewed key shuffles only
    one row per task.
    """
    return _pick_row_per_key(df, keys, order, pick="max_by", direction="DESC")


def earliest(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the smallest ``order``; see :func:`latest`."""
    return _pick_row_per_key(df, keys, order, pick="min_by", direction="ASC")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with one row per key.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise adaptive query execution splits a skewed key
    across tasks, but only if both sides come directly from a shuffle, which is not true of a table just
    aggregated by ``keys``. Null-safe join keys are hashed differently, which forces the required shuffle.
    """
    key_aliases = {key: make_unique_column_name(df, f"_key_{key}") for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def count_distinct_ids(
    df: DataFrame, keys: Sequence[str], id_column: str, output_column: str
) -> DataFrame:
    """Return the exact count of distinct integer ids per key.

    Ids are packed into 64-bit bitmaps, so sequential ids shuffle 64 to a row, and sparse ids cost no more
    than in a regular distinct count.
    """
    bucket = F.expr(f"shiftright({id_column}, 6)")
    bit_mask = F.expr(f"shiftleft(1L, CAST({id_column} & 63 AS int))")
    bitmaps = df.groupBy(*keys, bucket).agg(F.bit_or(bit_mask).alias("seen"))
    return bitmaps.groupBy(*keys).agg(F.sum(F.bit_count("seen")).alias(output_column))


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], pick: str, direction: str
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    if len(order) == 1 and not isinstance(df.schema[order[0]].dataType, StructType):
        # A single non-struct order column allows a hash aggregation, which avoids a sort.
        return df.groupBy(*keys).agg(
            *[F.expr(f"{pick}({name}, {order[0]}) AS {name}") for name in value_columns]
        )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(f'{name} {direction}' for name in order)}"
    numbered = df.selectExpr("*", f"row_number() OVER ({window}) AS _place")
    # Spark plans this filter as a WindowGroupLimit both before and after the shuffle.
    return numbered.filter("_place = 1").selectExpr(*keys, *value_columns)
