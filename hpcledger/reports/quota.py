"""Reports on project storage usage against quota. A *space* is a project's allocation on one storage point.

Reports with an ``arrival`` parameter also accept unmerged readings. That column is the tiebreaker for duplicate
timestamps (the highest value wins), which avoids an extra shuffle of all readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.functions.periods import QUARTER_COLUMNS, exact_seconds_between
from hpcledger.operators.changes import STORAGE_GRANT_KEY
from hpcledger.operators.keyed import join_lookup, earliest, latest
from hpcledger.operators.ordered import Earlier, with_prefix_aggregates
from hpcledger.settings import DEFAULT_SITE, Site

SPACE_KEY = ("project", "system", "storagepoint")

SECONDS_PER_DAY = 86_400
MIN_TREND_POINTS = 3

_MEASURE_COLUMNS = ("size", "size_quota", "inodes", "inodes_quota")


def get_first_and_latest_readings(
    project_storage: DataFrame, arrival: str | None = None
) -> DataFrame:
    """Return the first and latest stored size and inode count for each space."""
    columns = ("ts", "size", "inodes")
    first_last_df = (
        _select_readings(project_storage, arrival)
        .groupBy(*SPACE_KEY)
        .agg(
            F.min_by(
                F.struct(*columns), F.struct("ts", F.bitwise_not("arrival"))
            ).alias("first"),
            F.max_by(F.struct(*columns), F.struct("ts", "arrival")).alias("last"),
        )
    )
    return first_last_df.select(
        *SPACE_KEY,
        "first.*",
        *[F.col(f"last.{name}").alias(f"latest_{name}") for name in columns],
    )


def get_daily_readings(
    project_storage: DataFrame, arrival: str | None = None
) -> DataFrame:
    """Return the latest reading for each space and ``day``."""
    readings = _select_readings(project_storage, arrival).withColumn(
        "day", F.col("ts").cast("date")
    )
    return latest(readings, [*SPACE_KEY, "day"], "ts", "arrival")


def get_opening_and_latest_grants(grant_history: DataFrame) -> DataFrame:
    """Return the opening and latest storage grants for each space and quarter."""
    amount_columns = ("capacity", "inodes")
    return grant_history.groupBy(*STORAGE_GRANT_KEY).agg(
        F.min("grant_date").alias("grant_date"),
        *[F.min_by(name, "grant_date").alias(name) for name in amount_columns],
        F.max("grant_date").alias("latest_date"),
        *[
            F.max_by(name, "grant_date").alias(f"latest_{name}")
            for name in amount_columns
        ],
    )


def get_system_grants(grant_history: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return each project's opening scratch and long-term storage grants per quarter.

    Users request long-term storage by its common prefix, without knowing which file system hosts their data.
    That ``requested`` name resolves to the project's first storage point on the global system.
    """
    on_scratch = (F.col("system") == site.system) & (
        F.col("storagepoint") == site.scratch_point
    )
    on_global = F.col("system") == site.global_system
    requested = F.when(on_scratch, site.scratch_point).when(
        on_global, site.global_prefix
    )
    candidates = grant_history.filter(on_scratch | on_global).withColumn(
        "requested", requested
    )
    request_key = ["project", *QUARTER_COLUMNS, "requested"]
    opening_grants = earliest(candidates, request_key, "grant_date", "storagepoint")
    return opening_grants.select(
        *request_key, "system", "storagepoint", "capacity", "inodes"
    )


def compute_headroom(daily_readings: DataFrame) -> DataFrame:
    """Compute each space's remaining quota and utilization from the output of :func:`get_daily_readings`."""
    return daily_readings.select(
        *SPACE_KEY,
        "day",
        "size",
        "size_quota",
        (-_excess_over_quota("size")).alias("free_bytes"),
        (-_excess_over_quota("inodes")).alias("free_inodes"),
        F.try_divide("size", "size_quota").alias("size_share"),
        F.try_divide("inodes", "inodes_quota").alias("inodes_share"),
    )


def over_quota_episodes(
    project_storage: DataFrame, arrival: str | None = None
) -> DataFrame:
    """Find each run of consecutive readings in which a space exceeded its byte or inode quota.

    Over-quota readings are grouped into runs by ``cleared_ts``, the timestamp of the next reading within quota.
    """
    is_over = _is_over_quota("size") | _is_over_quota("inodes")
    cleared_ts_agg = {"cleared_ts": Earlier.min(F.when(~is_over, F.col("ts")))}
    readings = with_prefix_aggregates(
        _select_readings(project_storage, arrival),
        SPACE_KEY,
        [F.desc("ts")],
        cleared_ts_agg,
        _deduplicate_readings,
    )
    episodes = (
        readings.filter(is_over)
        .groupBy(*SPACE_KEY, "cleared_ts")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_readings"),
            F.greatest(F.max(_excess_over_quota("size")), F.lit(0)).alias(
                "peak_excess_bytes"
            ),
            F.greatest(F.max(_excess_over_quota("inodes")), F.lit(0)).alias(
                "peak_excess_inodes"
            ),
        )
    )
    return episodes.select(
        *SPACE_KEY,
        "start_ts",
        "end_ts",
        "cleared_ts",
        "n_readings",
        "peak_excess_bytes",
        "peak_excess_inodes",
    )


def compute_quota_status(project_storage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the quota status of each group of readings as of its latest ``ts``.

    ``over_size`` and ``over_inodes`` describe the latest reading. ``clear_ts`` is the time of the last reading
    within quota. ``since_ts`` is the time of the first reading after that, or null if the latest is within quota.
    """
    is_over = _is_over_quota("size") | _is_over_quota("inodes")
    readings = project_storage.select(
        *keys,
        "ts",
        F.when(is_over, F.col("ts")).alias("since_ts"),
        F.when(~is_over, F.col("ts")).alias("clear_ts"),
        _is_over_quota("size").alias("over_size"),
        _is_over_quota("inodes").alias("over_inodes"),
    )
    return combine_quota_status(readings, keys)


def combine_quota_status(period_statuses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine :func:`compute_quota_status` results for non-overlapping periods into one status per group."""
    last_clear_df = period_statuses.groupBy(*keys).agg(
        F.max("clear_ts").alias("last_clear")
    )
    in_current_episode = F.col("last_clear").isNull() | (
        F.col("since_ts") > F.col("last_clear")
    )
    return (
        join_lookup(period_statuses, last_clear_df, keys)
        .groupBy(*keys)
        .agg(
            F.max("ts").alias("ts"),
            F.min(F.when(in_current_episode, F.col("since_ts"))).alias("since_ts"),
            F.max("clear_ts").alias("clear_ts"),
            F.max_by("over_size", "ts").alias("over_size"),
            F.max_by("over_inodes", "ts").alias("over_inodes"),
        )
    )


def forecast_days_to_quota(
    project_storage: DataFrame, arrival: str | None = None, lookback_days: int = 30
) -> DataFrame:
    """Fit a linear regression to each space's recent sizes and estimate the days until it reaches its quota.

    The estimate is null for a space that is under quota and grows by less than one byte per day.
    """
    readings = _select_readings(project_storage, arrival)
    latest_aliases = {"ts": "now_ts", "size": "now_size", "size_quota": "now_quota"}
    latest_df = (
        latest(readings, SPACE_KEY, "ts", "arrival")
        .select(*SPACE_KEY, *latest_aliases)
        .withColumnsRenamed(latest_aliases)
    )
    # Measure both axes relative to the latest reading so that small slopes keep their precision at very large sizes.
    offset_days = exact_seconds_between(F.col("now_ts"), F.col("ts")) / SECONDS_PER_DAY
    slope = F.regr_slope(F.col("size") - F.col("now_size"), offset_days)
    recent_df = _deduplicate_readings(
        join_lookup(readings, latest_df, SPACE_KEY).filter(
            offset_days >= -lookback_days
        )
    )
    trends_df = recent_df.groupBy(
        *SPACE_KEY,
        *[F.col(alias).alias(name) for name, alias in latest_aliases.items()],
    ).agg(
        F.count("*").alias("n_points"),
        F.when(F.count("*") >= MIN_TREND_POINTS, slope).alias("bytes_per_day"),
    )
    free_bytes = -_excess_over_quota("size")
    growth_rate = F.col("bytes_per_day")
    return trends_df.withColumn(
        "days_to_full",
        F.when(free_bytes <= 0, 0.0).when(growth_rate >= 1, free_bytes / growth_rate),
    )


def _select_readings(project_storage: DataFrame, arrival: str | None) -> DataFrame:
    return project_storage.selectExpr(
        *SPACE_KEY, "ts", *_MEASURE_COLUMNS, f"{arrival or 0} AS arrival"
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return latest(readings, [*SPACE_KEY, "ts"], "arrival")


def _is_over_quota(measure: str) -> Column:
    return F.col(measure) > F.col(f"{measure}_quota")


def _excess_over_quota(measure: str) -> Column:
    return F.col(measure) - F.col(f"{measure}_quota")
