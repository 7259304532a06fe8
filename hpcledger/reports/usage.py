"""Compute usage reports by user, project and site.

Each reading is cumulative (quarter to date), so readings can be summed across users and projects but never across days.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hpcledger.errors import require_choice
from hpcledger.functions.measures import null_to_zero, to_ksu, total
from hpcledger.functions.periods import (
    CALENDAR_BOUNDS,
    QUARTER_COLUMNS,
    QuarterBounds,
    quarter_start,
)
from hpcledger.operators import series
from hpcledger.operators.identity import FULL_LABEL, get_group_members, with_label
from hpcledger.operators.keyed import join_lookup
from hpcledger.operators.ordered import with_row_number
from hpcledger.operators.scope import Scope

MEASURES = ("usage_su", "usage_wall", "usage_cpu")

_CHART_KEY = ("project", *QUARTER_COLUMNS)


def aggregate_by_user(
    usage: DataFrame,
    users: DataFrame,
    measures: Sequence[str] = MEASURES,
    label: str = FULL_LABEL,
) -> DataFrame:
    """Sum usage across projects per user and day, and add user labels. A sum is null if all its inputs are null."""
    sum_exprs = [
        F.sum(require_choice("measure", measure, MEASURES)).alias(measure)
        for measure in measures
    ]
    daily = usage.groupBy(*QUARTER_COLUMNS, "username", "usage_date").agg(*sum_exprs)
    return with_label(daily, users, label).select(
        *QUARTER_COLUMNS, "username", "name", "usage_date", *measures
    )


def get_matching_user_usage(
    usage: DataFrame, users: DataFrame, patterns: Sequence[str], label: str = FULL_LABEL
) -> DataFrame:
    """Return daily KSU for users whose label contains a match for any regex in ``patterns``."""
    is_match = reduce(
        operator.or_,
        [F.col("name").rlike(pattern) for pattern in patterns],
        F.lit(False),
    )
    # Filter distinct users first, so each label is tested once and only matching users' readings are shuffled.
    user_scope = Scope(
        with_label(usage.select("username").distinct(), users, label).filter(is_match),
        ["username"],
    )
    daily = aggregate_by_user(user_scope.select_from(usage), users, ["usage_su"], label)
    return daily.withColumn("ksu", to_ksu(null_to_zero("usage_su"))).drop("usage_su")


def compute_site_totals(usage: DataFrame) -> DataFrame:
    """Return site-wide KSU and distinct user and project counts per day."""
    return _aggregate_totals(usage, [*QUARTER_COLUMNS, "usage_date"])


def compute_project_totals(usage: DataFrame) -> DataFrame:
    """Return the user count and KSU per project and day. KSU is null if every user's value is null."""
    return usage.groupBy(*_CHART_KEY, "usage_date").agg(
        F.count("*").alias("n_users"), to_ksu(F.sum("usage_su")).alias("ksu")
    )


def compute_group_totals(usage: DataFrame, groups: DataFrame) -> DataFrame:
    """Return daily KSU per named project group. A project counts in full towards every group it belongs to."""
    keys = ["group_alias", "usage_date"]
    totals = _aggregate_totals(
        join_lookup(usage, get_group_members(groups), ["project"]), keys
    )
    return totals.select(*keys, "ksu", "n_projects", "n_users")


def compute_quarter_to_date(usage: DataFrame) -> DataFrame:
    """Return ``used_su`` per project and quarter, as of the project's latest reporting date (``as_of``)."""
    daily = usage.groupBy(*_CHART_KEY, "usage_date").agg(
        total("usage_su").alias("used_su")
    )
    return daily.groupBy(*_CHART_KEY).agg(
        F.max("usage_date").alias("as_of"),
        F.max_by("used_su", "usage_date").alias("used_su"),
    )


def build_user_series(usage: DataFrame, scale: float = 1.0) -> DataFrame:
    """Build a daily time series of SU per project and user, multiplied by ``scale``."""
    su = (F.col("usage_su") * scale).alias("su")
    return series.with_point_numbers(usage, ["project", "username"], "usage_date", su)


def build_queue_series(project_usage: DataFrame) -> DataFrame:
    """Build a daily time series of KSU per project and queue."""
    ksu = to_ksu(F.col("usage_su")).alias("ksu")
    return series.with_point_numbers(
        project_usage, ["project", "system", "queue"], "usage_date", ksu
    )


def build_scheme_series(scheme_usage: DataFrame) -> DataFrame:
    """Build a daily time series of remaining KSU per grant."""
    ksu = to_ksu(F.col("usage_su")).alias("ksu")
    return series.with_point_numbers(
        scheme_usage, ["project", "system", "scheme"], "usage_date", ksu
    )


def build_day_matrix(
    usage: DataFrame,
    users: DataFrame,
    measure: str = "usage_su",
    label: str = FULL_LABEL,
) -> DataFrame:
    """Build each project's date-by-user matrix, with one row per cell and missing values filled with 0.

    Only reporting dates are included. ``column_no`` orders the users in each matrix by label.
    """
    require_choice("measure", measure, MEASURES)
    packed = with_label(
        series.pack_series(usage, ["project", "username"], "usage_date", [measure]),
        users,
        label,
    )
    packed = with_row_number(packed, _CHART_KEY, ["name", "username"], "column_no")
    cells = series.explode_zero_filled(
        series.with_group_dates(packed, usage, ["project"], "usage_date"), "usage_date"
    )
    return cells.select(
        *_CHART_KEY, "usage_date", "username", "name", "column_no", measure
    )


def build_site_matrix(
    usage: DataFrame,
    users: DataFrame,
    measure: str = "usage_su",
    label: str = FULL_LABEL,
) -> DataFrame:
    """Like :func:`aggregate_by_user` for one measure, but zero-filled so every user has every reporting date."""
    daily = aggregate_by_user(usage, users, [measure], label)
    packed = series.pack_series(daily, ["username", "name"], "usage_date", [measure])
    cells = series.explode_zero_filled(
        series.with_group_dates(packed, usage, [], "usage_date"), "usage_date"
    )
    return cells.select(*QUARTER_COLUMNS, "usage_date", "username", "name", measure)


def build_quarter_grid(
    usage: DataFrame, bounds: QuarterBounds = CALENDAR_BOUNDS
) -> DataFrame:
    """Return each user's KSU for every day of the quarter, backfilled from the site's next reporting date."""
    daily = usage.groupBy("username", *QUARTER_COLUMNS, "usage_date").agg(
        to_ksu(total("usage_su")).alias("ksu")
    )
    packed = series.pack_series(daily, ["username"], "usage_date", ["ksu"])
    with_dates = series.with_group_dates(packed, usage, [], "usage_date")
    backfilled = series.explode_backfilled(
        with_dates, "source_date", whole_quarter=True, bounds=bounds
    )
    return backfilled.select("username", *QUARTER_COLUMNS, "day", "source_date", "ksu")


def rank_users(usage: DataFrame) -> DataFrame:
    """Rank users within each quarter by their highest single reading in any project, breaking ties by username."""
    max_usage = usage.groupBy(*QUARTER_COLUMNS, "username").agg(
        F.max("usage_su").alias("max_su")
    )
    return with_row_number(
        max_usage, QUARTER_COLUMNS, [F.desc_nulls_last("max_su"), "username"]
    )


def order_by_last_value(usage: DataFrame) -> DataFrame:
    """Add each user's ``rank`` in the project's chart legend, ordered by descending SU on the chart's last date."""
    packed = series.pack_series(
        usage, ["project", "username"], "usage_date", ["usage_su"]
    )
    last_days = usage.groupBy(*_CHART_KEY).agg(F.max("usage_date").alias("last_day"))
    last_su = null_to_zero(F.try_element_at("points", F.col("last_day"))["usage_su"])
    packed = join_lookup(packed, last_days, _CHART_KEY).withColumn("last_su", last_su)
    return (
        with_row_number(packed, _CHART_KEY, [F.desc("last_su"), "username"])
        .select("*", F.explode("points").alias("usage_date", "point"))
        .select(
            *_CHART_KEY, "username", "usage_date", "point.usage_su", "last_su", "rank"
        )
    )


def compute_increments(usage: DataFrame) -> DataFrame:
    """Compute SU spent since each user's previous reading. The baseline is 0 on the day before each quarter starts."""
    window = Window.partitionBy("project", "username", *QUARTER_COLUMNS).orderBy(
        "usage_date"
    )
    previous_date = F.coalesce(
        F.lag("usage_date").over(window), F.date_sub(quarter_start(), 1)
    )
    # Each key has at most one row per day, which limits skew, and :func:`detect_spikes` can reuse this partitioning.
    readings = usage.filter(F.col("usage_su").isNotNull()).repartition(
        "project", "username"
    )
    return readings.select(
        "project",
        "username",
        "usage_date",
        "usage_su",
        (F.col("usage_su") - null_to_zero(F.lag("usage_su").over(window))).alias(
            "spent_su"
        ),
        F.datediff("usage_date", previous_date).alias("n_days"),
    ).withColumn("su_per_day", F.col("spent_su") / F.col("n_days"))


def detect_spikes(usage: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return readings whose daily SU rate exceeds ``factor`` times the user's median positive rate in that project."""
    rate = F.col("su_per_day")
    median_rate = (
        F.median(rate)
        .over(Window.partitionBy("project", "username"))
        .alias("usual_su_per_day")
    )
    rates = (
        compute_increments(usage)
        .filter(rate > 0)
        .select("project", "username", "usage_date", rate, median_rate)
    )
    return rates.filter(rate > factor * F.col("usual_su_per_day"))


def _aggregate_totals(usage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate KSU and distinct user and project counts by ``keys``.

    Uses a union because Spark would triple the rows to compute both distinct counts in one aggregation.
    """
    user_totals = usage.groupBy(*keys, "username").agg(
        F.sum("usage_su").alias("usage_su")
    )
    combined = user_totals.unionByName(
        usage.select(*keys, "project").distinct(), allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(
        to_ksu(total("usage_su")).alias("ksu"),
        F.count("username").alias("n_users"),
        F.count("project").alias("n_projects"),
    )
