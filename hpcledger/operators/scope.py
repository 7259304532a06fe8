"""A key set that is computed once and reused to filter large tables."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hpcledger.functions.periods import QUARTER_COLUMNS, in_periods
from hpcledger.operators.keyed import join_lookup, latest, make_unique_column_name
from hpcledger.runtime import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20

# Estimated per-value overhead in a broadcast hash table.
BYTES_PER_VALUE = 40


class Scope:
    """The distinct combinations of ``columns`` in ``df``, such as the groups affected by a batch.

    Evaluation is lazy. On first use, the size of the key set is estimated: small sets are broadcast, and larger
    ones use a shuffle join. Set ``ready`` to skip deduplication and checkpointing when ``df`` is cheap to re-read
    and has few duplicate keys. The ``listed`` columns must have low cardinality; their values are inlined into
    the query plan as literals to enable partition pruning.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        ready: bool = False,
        listed: Sequence[str] = (),
    ) -> None:
        self.columns = list(columns)
        self._ready = ready
        self._rows = df.selectExpr(*columns)
        self._period = [name for name in QUARTER_COLUMNS if name in columns]
        self._listed = list(listed)
        self._ranged = {
            name: dtype
            for name, dtype in self._rows.dtypes
            if name not in (*QUARTER_COLUMNS, *listed)
        }

    def is_empty(self) -> bool:
        """Return whether the key set is empty."""
        return self._summary.n_bytes == 0

    def select_from(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the scope (left semi join)."""
        return join_lookup(
            df.filter(self._bounds), self._join_side(), self.columns, "left_semi"
        )

    def exclude_from(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the scope (left anti join)."""
        return join_lookup(df, self._join_side(), self.columns, "left_anti")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` without a shuffle, keeping all matching rows and possibly some non-matching ones."""
        return self.select_from(df) if self.is_small() else df.filter(self._bounds)

    def coarsened(self, columns: Sequence[str]) -> "Scope":
        """Project the scope onto ``columns``, excluding period columns and reusing the cached keys and statistics."""
        projected = Scope(
            self._keys,
            [name for name in columns if name not in QUARTER_COLUMNS],
            ready=True,
        )
        projected._summary = self._summary
        return projected

    def is_small(self) -> bool:
        """Return whether the key set is small enough to broadcast."""
        return self._summary.n_bytes <= MAX_BROADCAST_BYTES

    def _join_side(self) -> DataFrame:
        return F.broadcast(self._keys) if self.is_small() else self._keys

    @cached_property
    def _keys(self) -> DataFrame:
        return self._rows if self._ready else checkpoint(self._rows.distinct())

    @cached_property
    def _summary(self) -> Row:
        row_bytes = " + ".join(
            f"{BYTES_PER_VALUE} + nvl(octet_length(string({name})), 0)"
            for name in self.columns
        )
        return self._keys.selectExpr(
            f"nvl(sum({row_bytes}), 0) AS n_bytes",
            f"collect_set(struct({', '.join(self._period)})) AS periods",
            *[
                f"array(string(min({name})), string(max({name}))) AS {name}"
                for name in self._ranged
            ],
            *[f"collect_set({name}) AS {name}" for name in self._listed],
        ).first()

    @cached_property
    def _bounds(self) -> Column:
        """A literal predicate on the keys' quarters, min/max ranges and listed values, used for file skipping."""
        predicate = in_periods(self._summary.periods) if self._period else F.lit(True)
        for name, dtype in self._ranged.items():
            lower, upper = (F.lit(bound).cast(dtype) for bound in self._summary[name])
            predicate &= F.col(name).between(lower, upper) | F.col(name).isNull()
        for name in self._listed:
            predicate &= F.col(name).isin(self._summary[name])
        return predicate


def filter_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``filter_fn`` to the latest record per key, pruning keys that cannot match before deduplication.

    The filter cannot simply be pushed down, because only a key's latest record determines whether it matches.
    It is instead applied once to find candidate keys, and again after deduplication.
    """
    return filter_fn(latest(Scope(filter_fn(df), keys).narrow(df), keys, *order))


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table for reuse across joins, adding a broadcast hint if it is small enough."""
    df = checkpoint(lookup_df)
    return F.broadcast(df) if Scope(df, df.columns, ready=True).is_small() else df


def deduplicate_sparse(
    df: DataFrame, keys: Sequence[str], pick: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate a DataFrame that is cheap to re-read and has few duplicates. ``pick`` must keep one row per key.

    Key hashes are counted eagerly. Rows with a unique hash have a unique key, so they skip the sort and shuffle.
    If there are too many duplicate hashes to broadcast, ``pick`` is applied to the entire DataFrame.
    """
    key_hash = F.xxhash64(*keys)
    hash_col = make_unique_column_name(df, "_code")
    dup_hashes = checkpoint(
        df.groupBy(key_hash.alias(hash_col))
        .count()
        .filter("count > 1")
        .select(hash_col)
    )
    if not (n_dup_hashes := dup_hashes.count()):
        return df
    if n_dup_hashes * BYTES_PER_VALUE > MAX_BROADCAST_BYTES:
        return pick(df)
    unique_df, dup_df = (
        df.join(F.broadcast(dup_hashes), key_hash == F.col(hash_col), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(pick(dup_df))
