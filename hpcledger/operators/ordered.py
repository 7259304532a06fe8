"""Ranks and running aggregates within groups that may be too large for one task.

A window function sends each group to a single task. That works for a series with one row per day, but not for
all the users of a quarter or for a key heavily skewed by a faulty collector. These operators count the rows per
group first. Small groups use a regular window. Large groups are range-partitioned into slices that are processed
in parallel, and each slice is then combined with a one-row aggregate of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hpcledger.functions.measures import null_to_zero
from hpcledger.operators.scope import Scope
from hpcledger.runtime import checkpoint

MAX_GROUP_ROWS_SETTING = "spark.hpcledger.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000
SLICE_COLUMN = "_slice"

Order = Sequence[Column | str]


@dataclass(frozen=True)
class Earlier:
    """A prefix aggregate over the preceding rows in a group, excluding the current row; null for the first row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> "Earlier":
        """Sum the preceding values."""
        return cls(
            value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
        )

    @classmethod
    def min(cls, value: Column) -> "Earlier":
        """Take the minimum of the preceding values."""
        return cls(value, F.min, F.least)

    @classmethod
    def max(cls, value: Column) -> "Earlier":
        """Take the maximum of the preceding values. Acts like ``lag`` for a struct that starts with the sort key."""
        return cls(value, F.max, F.greatest)


def split_large_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Eagerly count rows per group, and split ``df`` into groups that fit one task and oversized groups (or None)."""
    max_group_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    skewed_keys = Scope(
        df.groupBy(*keys).count().filter(F.col("count") > max_group_rows), keys
    )
    if skewed_keys.is_empty():
        return df, None
    return skewed_keys.exclude_from(df), skewed_keys.select_from(df)


def assign_range_slices(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition ``df`` into evenly sized slices, numbered in sort order in ``SLICE_COLUMN``."""
    return df.repartitionByRange(*keys, *order).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: Mapping[str, Earlier],
    deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed over the preceding rows of each row's group.

    ``order`` must have no ties within a group. If a transformation is needed to remove them, pass it as
    ``deduplicate`` so that, for small groups, it shares one shuffle with the window.
    """
    small_groups, large_groups = split_large_groups(df, keys)
    window = _preceding_rows_window(keys, order)
    result = deduplicate(small_groups.repartition(*keys)).withColumns(
        {
            name: spec.aggregate(spec.value).over(window)
            for name, spec in aggregates.items()
        }
    )
    if large_groups is None:
        return result
    return result.unionByName(
        with_sliced_prefix_aggregates(
            deduplicate(large_groups), keys, order, aggregates
        )
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, output_column: str = "rank"
) -> DataFrame:
    """Number the rows of each group from 1. ``order`` must have no ties within a group."""
    counted = with_prefix_aggregates(
        checkpoint(df), keys, order, {output_column: Earlier.sum(F.lit(1))}
    )
    return counted.withColumn(
        output_column, (null_to_zero(output_column) + 1).cast("int")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``rank``."""
    # Below this threshold, Spark limits each task to ``n`` rows per group before the shuffle.
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = with_row_number(df, keys, order)
    return ranked.filter(F.col("rank") <= n)


def _preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_sliced_prefix_aggregates(
    df: DataFrame, keys: Sequence[str], order: Order, aggregates: Mapping[str, Earlier]
) -> DataFrame:
    """Like ``with_prefix_aggregates``, but slices every group. Intended for large groups; keys must not be null."""
    # Spark samples range boundaries randomly, so checkpoint to give both sides of the join the same slices.
    sliced = checkpoint(assign_range_slices(df, keys, order))
    slice_key = [*keys, SLICE_COLUMN]
    cross_slice_window = _preceding_rows_window(keys, [SLICE_COLUMN])
    within_slice_window = _preceding_rows_window(slice_key, order)

    slice_aggregates = sliced.groupBy(*slice_key).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    slice_prefix = F.struct(
        *[
            spec.aggregate(F.col(name)).over(cross_slice_window).alias(name)
            for name, spec in aggregates.items()
        ]
    )
    combined_columns = {
        name: spec.combine(
            F.col("_carried")[name],
            spec.aggregate(spec.value).over(within_slice_window),
        )
        for name, spec in aggregates.items()
    }
    return (
        sliced.join(
            slice_aggregates.select(*slice_key, slice_prefix.alias("_carried")),
            slice_key,
        )
        .withColumns(combined_columns)
        .drop(SLICE_COLUMN, "_carried")
    )
