"""Maintain grant histories incrementally, including for late-arriving observations.

A history is a fold over a grant's observations within one quarter. Its state is the last history row plus a
high-water mark, so a batch that is past the watermark resumes the fold without reading earlier observations. A late
observation can add a change or invalidate a stored one. All observations are therefore retained, and only the
grants with late data in a batch are recomputed from the start of their quarter.

The watermark is committed before the other tables. If a load fails in between, its retry is treated as late data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hpcledger.operators import changes
from hpcledger.operators.keyed import join_lookup
from hpcledger.operators.scope import Scope
from hpcledger.runtime import checkpoint
from hpcledger.store import tables
from hpcledger.store.parquet import Store
from hpcledger.store.tables import Table, origin


@dataclass(frozen=True)
class GrantTracker:
    """Tracks the history of one grant type, given its tables, key, event-time column and change detection rule."""

    log: Table
    history: Table
    progress: Table
    grant: Sequence[str]
    time: str
    fold: Callable[[DataFrame, str], DataFrame]
    is_move: Callable[[Column, Column], Column]

    def track(self, store: Store, observations: DataFrame) -> None:
        """Store observations and update the affected grant histories."""
        batch = observations.select(*self.log.columns)
        sort_key = self._place()
        bounds = (
            F.min(sort_key).alias("earliest"),
            F.max(sort_key).alias("origin"),
            F.min("origin").alias("oldest"),
        )
        watermarks = checkpoint(batch.groupBy(*self.grant).agg(*bounds))
        batch_scope = Scope(watermarks, self.grant, ready=True)
        with store.exclusive(self._lease):
            if store.has(self.log):
                joined_watermarks = checkpoint(
                    watermarks.join(
                        self._reached(store, batch_scope), list(self.grant), "left"
                    )
                )
                watermarks = joined_watermarks.filter(
                    "reached IS NULL OR origin > reached"
                )
                late_grants = joined_watermarks.filter(
                    "is_known AND (reached IS NULL OR earliest <= reached)"
                )
                batch, history_df = self._continued(
                    store, batch, batch_scope, late_grants
                )
            else:
                history_df = self.fold(batch, "origin")
            revisions = store.revisions(self.history, history_df, batch_scope)
            store.append_together(
                (self.progress, watermarks),
                (self.log, batch),
                (self.history, revisions),
            )

    def rebuild(self, store: Store, scope: Scope) -> None:
        """Recompute the histories in ``scope`` from the stored observations."""
        with store.exclusive(self._lease):
            store.refresh(
                self.history,
                self.fold(
                    _deduplicate_observations(store.versions(self.log, scope)), "origin"
                ),
                scope,
            )

    def traced(self, store: Store) -> DataFrame:
        """Return the stored history with the ``origin`` of each row's source observation.

        The source is the day's first observation with the row's values that follows the last observation that counts
        as a change from those values.
        """
        daily_key = list(self.history.key)
        values = F.struct(*self.history.values)
        log_df = store.versions(self.log).withColumn(
            "grant_date", F.col(self.time).cast("date")
        )
        observed_df = log_df.select(
            *daily_key,
            values.alias("seen"),
            F.struct(self.time, "origin").alias("place"),
        )
        observed_df = join_lookup(
            observed_df,
            store.read(self.history).select(*daily_key, values.alias("kept")),
            daily_key,
        )
        change_position = F.when(
            self.is_move(F.col("seen"), F.col("kept")), F.col("place")
        )
        matching_df = join_lookup(
            observed_df.filter("seen = kept"),
            observed_df.groupBy(*daily_key).agg(F.max(change_position).alias("away")),
            daily_key,
        )
        first_match_df = (
            matching_df.filter("away IS NULL OR place > away")
            .groupBy(*daily_key, "kept")
            .agg(F.min("place").alias("place"))
        )
        return first_match_df.select(*daily_key, "kept.*", "place.origin")

    @property
    def _lease(self) -> str:
        return f"fold-of-{self.history.name}"

    def _place(self) -> Column:
        """Return an observation's sort key in the fold. A file snapshot has a single key, as it may be redelivered."""
        file_name = F.col("origin.file_name")
        ts = F.coalesce("origin.ts", F.col(self.time).cast("timestamp_ntz"))
        return origin(
            ts=ts,
            file_name=file_name,
            position=F.when(file_name.isNull(), F.col("origin.position")),
        )

    def _reached(self, store: Store, batch_scope: Scope) -> DataFrame:
        """Return each known grant's watermark, which is null if its history was copied or written without one."""
        watermarks = store.versions(self.progress, batch_scope)
        known_grants = watermarks.unionByName(
            store.versions(self.history, batch_scope).select(*self.grant),
            allowMissingColumns=True,
        )
        return known_grants.groupBy(*self.grant).agg(
            F.max("origin").alias("reached"), F.lit(True).alias("is_known")
        )

    def _continued(
        self, store: Store, batch: DataFrame, batch_scope: Scope, late_grants: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the batch's observations that aren't stored yet, and the full updated histories of its grants."""
        stored_history = store.read(self.history, batch_scope)
        new_observations = batch
        fold_input = batch
        late_scope = Scope(late_grants, self.grant, ready=True)
        if not late_scope.is_empty():
            stored_observations = store.versions(self.log, late_scope)
            dedup_key = [*self.log.key, "origin"]
            # A late reading is still a new delivery, so stored rows are this recent only if a batch is redelivered.
            recent_observations = store.versions_since(
                self.log, late_grants.withColumn("origin", F.col("oldest"))
            )
            if recent_observations.count():
                new_observations = join_lookup(
                    batch,
                    late_scope.select_from(recent_observations)
                    .select(*dedup_key)
                    .distinct(),
                    dedup_key,
                    "left_anti",
                )
            stored_history = late_scope.exclude_from(stored_history)
            fold_input = _deduplicate_observations(
                stored_observations.unionByName(batch)
            )
        is_last = F.col("grant_date") == F.max("grant_date").over(
            Window.partitionBy(*self.grant)
        )
        stored_history = stored_history.withColumn("is_last", is_last)
        day_start = F.col("grant_date").cast(self.log.key[self.time])
        current_state = stored_history.filter("is_last").withColumns(
            {self.time: day_start, "origin": origin()}
        )
        history_df = self.fold(
            fold_input.unionByName(current_state.select(*self.log.columns)), "origin"
        )
        return new_observations, history_df.unionByName(
            stored_history.filter("NOT is_last").drop("is_last")
        )


USAGE_TRACKER = GrantTracker(
    tables.USAGE_GRANT_OBSERVATIONS,
    tables.USAGE_GRANTS,
    tables.USAGE_GRANT_PROGRESS,
    changes.USAGE_GRANT_KEY,
    "grant_date",
    changes.usage_grant_changes,
    lambda allocation, current_allocation: allocation != current_allocation,
)
STORAGE_TRACKER = GrantTracker(
    tables.STORAGE_GRANT_OBSERVATIONS,
    tables.STORAGE_GRANTS,
    tables.STORAGE_GRANT_PROGRESS,
    changes.STORAGE_GRANT_KEY,
    "ts",
    changes.storage_grant_changes,
    changes.is_real_move,
)

# The grant tracker for each log feed.
TRACKERS = {"account": USAGE_TRACKER, "quota": STORAGE_TRACKER}


def _deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate log lines redelivered unchanged in a later version of their file, keeping the latest delivery.

    Typed readings pass through unchanged. Their duplicates share a sort key, so they don't affect the fold.
    """
    is_log_line = (
        F.col("origin.file_name").isNotNull() | F.col("origin.received_at").isNotNull()
    )
    log_lines = observations.filter(is_log_line).withColumns(
        {
            "received_at": F.col("origin.received_at"),
            "origin": _origin_with_received_at(F.lit(None).cast("timestamp_ntz")),
        }
    )
    latest_lines = log_lines.groupBy(*observations.columns).agg(
        F.max("received_at").alias("received_at")
    )
    deduplicated_df = latest_lines.withColumn(
        "origin", _origin_with_received_at(F.col("received_at"))
    ).drop("received_at")
    return observations.filter(~is_log_line).unionByName(deduplicated_df)


def _origin_with_received_at(received_at: Column) -> Column:
    return F.col("origin").withField("received_at", received_at)
