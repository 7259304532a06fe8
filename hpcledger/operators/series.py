"""Daily time series within a quarter: row numbering, zero fill and backfill between readings.

A quarter has about 92 days, which bounds the size of every window, array and map in this module regardless of
group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hpcledger.functions.measures import null_to_zero
from hpcledger.functions.periods import CALENDAR_BOUNDS, QUARTER_COLUMNS, QuarterBounds
from hpcledger.operators.keyed import join_lookup


def with_point_numbers(
    points_df: DataFrame, keys: Sequence[str], date_col: str, value: Column
) -> DataFrame:
    """Select ``value`` per key and date, with a 1-based ``point_no`` ordered by date within each key and quarter."""
    point_no = F.row_number().over(
        Window.partitionBy(*keys, *QUARTER_COLUMNS).orderBy(date_col)
    )
    return points_df.select(
        *keys, *QUARTER_COLUMNS, date_col, point_no.alias("point_no"), value
    )


def pack_series(
    points_df: DataFrame, keys: Sequence[str], date_col: str, measures: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per key and quarter, with a ``points`` map from date to measures.

    ``points_df`` must have one row per key and date. Packing makes it cheap to join labels and ranks.
    """
    entries = F.collect_list(F.struct(date_col, F.struct(*measures)))
    return points_df.groupBy(*keys, *QUARTER_COLUMNS).agg(
        F.map_from_entries(entries).alias("points")
    )


def with_series_dates(series_df: DataFrame) -> DataFrame:
    """Add a sorted ``dates`` array of the dates on which each packed series has a data point."""
    return series_df.withColumn("dates", F.sort_array(F.map_keys("points")))


def with_group_dates(
    series_df: DataFrame,
    readings_df: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
) -> DataFrame:
    """Add a sorted ``dates`` array of all reading dates in each packed series' group and quarter."""
    keys = [*group_cols, *QUARTER_COLUMNS]
    distinct_days_df = readings_df.select(*keys, date_col).distinct()
    dates_df = distinct_days_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(date_col)).alias("dates")
    )
    if not group_cols:
        # Site-wide dates have only one row per quarter, so they are safe to broadcast.
        return join_lookup(series_df, F.broadcast(dates_df), keys)
    # Exploding multiplies the row count, so rebalance hot groups even if they are below the skew join threshold.
    return join_lookup(series_df, dates_df, keys).hint(
        "rebalance", *series_df.drop("points").columns
    )


def explode_zero_filled(series_df: DataFrame, date_col: str) -> DataFrame:
    """Explode each series to one row per entry in ``dates``, filling missing values with 0."""
    return _with_measures(series_df.withColumn(date_col, F.explode("dates")), date_col)


def explode_backfilled(
    series_df: DataFrame,
    source_date_col: str,
    whole_quarter: bool = False,
    bounds: QuarterBounds = CALENDAR_BOUNDS,
) -> DataFrame:
    """Explode each series to one row per ``day``, from the start of the quarter to the last of its ``dates``.

    Each day is backfilled from the first date on or after it, which is returned in ``source_date_col``. Zero fill
    is applied first: a member missing on that date gets 0, even if it has a later reading. If ``whole_quarter``
    is set, the days after the last date are included with null values.
    """
    dates = F.col("dates")
    end_dates = F.array_union(dates, F.array(bounds.end())) if whole_quarter else dates

    def build_interval(end_date: Column, index: Column) -> Column:
        start_date = F.coalesce(F.date_add(F.get(dates, index - 1), 1), bounds.start())
        return F.struct(
            F.get(dates, index).alias(source_date_col),
            F.sequence(start_date, end_date).alias("days"),
        )

    intervals_df = _with_measures(
        series_df.select("*", F.inline(F.transform(end_dates, build_interval))),
        source_date_col,
    )
    return intervals_df.withColumn("day", F.explode("days")).drop("days")


def wide(df: DataFrame, index_col: str, pivot_col: str, value_col: str) -> DataFrame:
    """Pivot to wide format for charts or spreadsheets, with one column per ``pivot_col`` value, sorted as text.

    Spark fails if the number of pivot values exceeds ``spark.sql.pivotMaxValues``; long format has no such limit.
    """
    return (
        df.groupBy(index_col).pivot(pivot_col).agg(F.sum(value_col)).orderBy(index_col)
    )


def _with_measures(series_df: DataFrame, date_col: str) -> DataFrame:
    measures = series_df.schema["points"].dataType.valueType.names
    has_date = F.col(date_col).isNotNull()
    return (
        series_df.withColumn("_point", F.try_element_at("points", F.col(date_col)))
        .withColumns(
            {
                name: F.when(has_date, null_to_zero(F.col("_point")[name]))
                for name in measures
            }
        )
        .drop("points", "dates", "_point")
    )
