"""Reduce repeated observations of a grant to its change history.

Monitors report every grant in every snapshot. A history retains a quarter's first observation and each one that
differs from the last retained, then deduplicates to the last change per date. Quarters are processed independently.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hpcledger.functions.periods import QUARTER_COLUMNS
from hpcledger.operators.ordered import (
    SLICE_COLUMN,
    assign_range_slices,
    split_large_groups,
)

USAGE_GRANT_KEY = ("project", "system", "scheme", *QUARTER_COLUMNS)
STORAGE_GRANT_KEY = ("project", "system", "storagepoint", "scheme", *QUARTER_COLUMNS)

# Quota readings are noisy. A change is significant only if it exceeds both the absolute and relative tolerance.
ABSOLUTE_TOLERANCE = 1024
RELATIVE_TOLERANCE = 1e-9

_HISTORY_SCHEMA = "array<struct<grant_date: date, capacity: bigint, inodes: bigint>>"


def usage_grant_changes(observations: DataFrame, arrival: str) -> DataFrame:
    """Return each compute grant's change history, from observations of its ``allocation`` on a ``grant_date``.

    ``arrival`` orders observations within a date, and null allocations must already be filtered out. A date has
    a change if its observations differ or its final value differs from the previous date's. This needs only a
    daily aggregate, so no task processes more than one row per day of any grant.
    """
    daily = observations.groupBy(*USAGE_GRANT_KEY, "grant_date").agg(
        F.max_by("allocation", arrival).alias("allocation"),
        (F.min("allocation") != F.max("allocation")).alias("moved"),
    )
    previous_allocation = F.lag("allocation").over(
        Window.partitionBy(*USAGE_GRANT_KEY).orderBy("grant_date")
    )
    changed = F.col("moved") | ~F.col("allocation").eqNullSafe(previous_allocation)
    return (
        daily.withColumn("changed", changed).where("changed").drop("moved", "changed")
    )


def storage_grant_changes(observations: DataFrame, arrival: str) -> DataFrame:
    """Return each storage grant's change history, from observations of its ``capacity`` and ``inodes`` at a ``ts``.

    ``arrival`` breaks timestamp ties. Changes are measured against the last retained observation, not the
    previous one, so gradual drift is detected: 0, 600, 1200, 1800, 2400 retains 0, 1200 and 2400.

    The history is therefore a fold over *steps*. A step is a list of (trigger, outcome) transitions: the first
    trigger that differs significantly from the current quota replaces that quota with its outcome. Normally each
    observation is one step, and is both trigger and outcome. A grant with too many observations for one task is
    first condensed, in parallel and losslessly, to one step per slice and date.
    """
    observations = observations.select(
        *STORAGE_GRANT_KEY, "ts", arrival, "capacity", "inodes"
    )
    small_groups, large_groups = split_large_groups(observations, STORAGE_GRANT_KEY)
    quota = F.struct("capacity", "inodes")
    # Loaders pass system and scheme as literals. Repartitioning by those too would cause a second shuffle.
    single_steps = small_groups.repartition(
        "project", "storagepoint", *QUARTER_COLUMNS
    ).withColumns(
        {
            "grant_date": F.col("ts").cast("date"),
            "options": F.array(_make_transition(quota, quota)),
        }
    )
    history = _fold_grant_history(single_steps, order=["ts", arrival])
    if large_groups is None:
        return history
    return history.unionByName(
        _fold_grant_history(
            _condense_observations(large_groups.distinct(), arrival),
            order=[SLICE_COLUMN],
        )
    )


def _make_transition(trigger: Column, outcome: Column) -> Column:
    return F.struct(trigger.alias("trigger"), outcome.alias("outcome"))


def is_real_move(quota: Column, in_force: Column) -> Column:
    """Check whether ``quota`` differs from ``in_force`` beyond tolerance in ``capacity`` or ``inodes``, or ``in_force`` is null."""

    def exceeds_tolerance(measure: str) -> Column:
        new, old = quota[measure], in_force[measure]
        magnitude = F.greatest(F.abs(new.cast("double")), F.abs(old.cast("double")))
        abs_diff = F.try_subtract(F.greatest(new, old), F.least(new, old))
        tolerance = F.greatest(
            F.lit(ABSOLUTE_TOLERANCE), magnitude * RELATIVE_TOLERANCE
        )
        return F.coalesce(abs_diff > tolerance, F.lit(True))

    return (
        in_force.isNull() | exceeds_tolerance("capacity") | exceeds_tolerance("inodes")
    )


def _fold_grant_history(steps: DataFrame, order: list[str]) -> DataFrame:
    def apply_step(history: Column, step: Column) -> Column:
        in_force = F.try_element_at(history, F.lit(-1))
        triggered = F.filter(
            step["options"],
            lambda transition: is_real_move(transition["trigger"], in_force),
        )
        outcome = F.get(triggered, 0)["outcome"]
        change = F.struct(step["grant_date"], outcome["capacity"], outcome["inodes"])
        earlier_entries = F.filter(
            history, lambda entry: entry["grant_date"] < step["grant_date"]
        )
        updated_history = F.concat(
            earlier_entries, F.array(change).cast(_HISTORY_SCHEMA)
        )
        return F.when(outcome.isNull(), history).otherwise(updated_history)

    sorted_steps = F.sort_array(
        F.collect_list(F.struct("grant_date", *order, "options"))
    )
    history = F.aggregate("steps", F.array().cast(_HISTORY_SCHEMA), apply_step)
    return (
        steps.groupBy(*STORAGE_GRANT_KEY)
        .agg(sorted_steps.alias("steps"))
        .select(*STORAGE_GRANT_KEY, F.inline(history))
    )


def _condense_observations(observations: DataFrame, arrival: str) -> DataFrame:
    """Condense each segment (the observations of one grant, date and slice) into a single equivalent step."""
    order = ["ts", arrival]
    segment_key = [*STORAGE_GRANT_KEY, "grant_date", SLICE_COLUMN]
    sliced = assign_range_slices(observations, STORAGE_GRANT_KEY, order).withColumn(
        "grant_date", F.col("ts").cast("date")
    )
    row_number = F.row_number().over(Window.partitionBy(*segment_key).orderBy(*order))
    numbered = sliced.select(
        *segment_key, row_number.alias("place"), "capacity", "inodes"
    )
    schema = f"{numbered.schema.toDDL()}, last_capacity bigint, last_inodes bigint"
    triggers = numbered.groupBy(*segment_key).applyInPandas(
        _make_trigger_finder(), schema
    )

    outcome = F.struct(
        F.col("last_capacity").alias("capacity"), F.col("last_inodes").alias("inodes")
    )
    transition = _make_transition(F.struct("capacity", "inodes"), outcome).alias(
        "option"
    )
    sorted_transitions = F.sort_array(F.collect_list(F.struct("place", transition)))[
        "option"
    ]
    return triggers.groupBy(*segment_key).agg(sorted_transitions.alias("options"))


def _make_trigger_finder() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the function that reduces a segment to its triggers. It is a closure so executors don't need this package.

    Whatever the current quota, the first significant change in a segment sets a new running maximum or minimum of
    one of the measures, so only those observations can be triggers. A trigger's outcome is the last observation
    retained when scanning forward from it.
    """

    def exceeds_tolerance(
        left: np.ndarray, right: np.ndarray, multiplier: int = 1
    ) -> np.ndarray:
        magnitude = np.maximum(np.abs(left.astype(float)), np.abs(right.astype(float)))
        abs_diff = (np.maximum(left, right) - np.minimum(left, right)).astype(np.uint64)
        return (
            abs_diff
            > multiplier
            * np.maximum(ABSOLUTE_TOLERANCE, magnitude * RELATIVE_TOLERANCE)
        ).any(axis=1)

    def find_next_change(quotas: np.ndarray, index: int) -> int | None:
        start, batch_size = index + 1, 16
        while start < len(quotas):
            change_offsets = np.flatnonzero(
                exceeds_tolerance(quotas[start : start + batch_size], quotas[index])
            )
            if change_offsets.size:
                return start + change_offsets[0]
            start = start + batch_size
            batch_size = batch_size * 2
        return None

    def find_last_changes(quotas: np.ndarray, starts: np.ndarray) -> list[int]:
        last_change_by_index: dict[int, int] = {}
        for start in starts:
            chain, index = [], start
            while index is not None and index not in last_change_by_index:
                chain.append(index)
                index = find_next_change(quotas, index)
            last_change_by_index.update(
                dict.fromkeys(
                    chain, chain[-1] if index is None else last_change_by_index[index]
                )
            )
        return [last_change_by_index[start] for start in starts]

    def find_triggers(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place")
        quotas = pdf[["capacity", "inodes"]].to_numpy()
        running_max = np.maximum.accumulate(quotas)
        running_min = np.minimum.accumulate(quotas)
        is_new_extreme = (
            (running_max[1:] > running_max[:-1]) | (running_min[1:] < running_min[:-1])
        ).any(axis=1)
        # No value is within tolerance of two values that differ by three times the tolerance. So once the range is
        # that wide, a trigger has already fired, and a jump of that size is retained regardless of earlier values.
        triggers = np.flatnonzero(
            np.append(
                True,
                is_new_extreme
                & ~exceeds_tolerance(running_max, running_min, multiplier=3)[:-1],
            )
        )
        last_jump = np.flatnonzero(
            np.append(True, exceeds_tolerance(quotas[1:], quotas[:-1], multiplier=3))
        )[-1]
        outcomes = quotas[find_last_changes(quotas, np.maximum(triggers, last_jump))]
        return pdf.iloc[triggers].assign(
            last_capacity=outcomes[:, 0], last_inodes=outcomes[:, 1]
        )

    return find_triggers
