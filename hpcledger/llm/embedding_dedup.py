"""Find near-duplicate vectors by counting collisions in query-centred windows of random projections.

The method follows Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015). Unit vectors are projected onto
random directions and sorted along each. Two vectors collide on a projection if one lies in a window around the
other. A pair at the threshold collides with a known probability, which gives a minimum collision count that nearly
every true pair reaches. Cosine similarity is computed only for pairs that reach it.

A window on a single projection covers a fixed fraction of any group, so candidate pairs are generated by *sweeps*.
A sweep buckets the vectors into cells, defined by intervals on additional projections, sorts each cell along one
projection, and pairs each vector with those in its window. Enough sweeps are run for a pair at the threshold to
become a candidate in at least one. Intervals and windows depend only on differences between vectors, so a shared
mean direction degrades neither. Groups of all sizes use the same code path; larger and denser groups use more
projections to define their cells.

Identical vectors are first deduplicated into a single node. Each task holds at most two blocks of nodes, and
returns link counts and a spanning forest instead of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hpcledger.llm.batches import find_run_starts
from hpcledger.llm.forests import connected_components, union_pairs
from hpcledger.llm.tables import Materialiser, scratch_tables
from hpcledger.operators.keyed import join_lookup
from hpcledger.runtime import checkpoint

GROUP_KEY = ("label", "dimensions")
SHARD_KEY = (*GROUP_KEY, "sweep", "shard")

# The maximum number of projections that define a sweep's cells, and the number used to estimate a group's spread.
MAX_DEPTH = 40
PROBES = 8

# Shuffling a vector for one more sweep costs about as much as counting collisions for this many pairs.
PAIRS_PER_COPY = 200

# Unit vectors and directions are quantised with these scale factors, which makes projected positions exact
# integers. Every task therefore computes the same position for a vector, regardless of summation order.
VECTOR_STEPS, DIRECTION_STEPS = 2**20, 2**10
POSITION_STEPS = VECTOR_STEPS * DIRECTION_STEPS

PAIRS_AT_ONCE = 2**16
COMPONENTS_PER_BATCH = 2**18


@dataclass(frozen=True)
class CollisionCounting:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    ``window`` is the window half-width and ``interval`` is the cell width along a projection, both in units of the
    distance between unit vectors at the ``threshold``. The collision filter and the sweeps each miss a pair at the
    threshold with probability at most ``miss_rate``. A vector is shuffled once per sweep, and the number of sweeps
    is proportional to ``-log(miss_rate)``.
    """

    threshold: float = 0.98
    projections: int = 24
    window: float = 2.0
    interval: float = 5.0
    miss_rate: float = 1e-7
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        in_range = (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and 0 < self.projections < 256
        )
        if not (in_range and min(self.window, self.interval, self.block_rows) > 0):
            raise ValueError(
                f"Shares must be in (0, 1), sizes positive and projections under 256: {self}"
            )

    @property
    def distance(self) -> float:
        """The Euclidean distance between unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    @property
    def reach(self) -> int:
        """The window half-width in quantised position units."""
        return math.ceil(self.window * self.distance * POSITION_STEPS)

    @property
    def min_collisions(self) -> int:
        """The highest collision count that a pair at the threshold misses with probability at most ``miss_rate``."""
        p_collision = math.erf(self.window / math.sqrt(2))
        n_projections = self.projections
        binomial_pmf = [
            math.comb(n_projections, k)
            * p_collision**k
            * (1 - p_collision) ** (n_projections - k)
            for k in range(n_projections)
        ]
        return int(
            np.searchsorted(np.cumsum(binomial_pmf), self.miss_rate, side="right")
        )

    def meeting_chance(self, depth: int, distance: float) -> float:
        """Return the probability that unit vectors ``distance`` apart become candidates in a sweep of ``depth``."""
        scale = self.distance / distance / math.sqrt(2)
        cell_width = self.interval * scale
        p_same_interval = math.erf(cell_width) + math.expm1(
            -(cell_width**2)
        ) / cell_width / math.sqrt(math.pi)
        return math.erf(self.window * scale) * p_same_interval**depth

    def sweeps(self, depth: int) -> int:
        """Return the number of sweeps needed to miss a pair at the threshold with probability at most ``miss_rate``."""
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-self.meeting_chance(depth, self.distance))
        )

    def depth(self, size: int, spread: float) -> int:
        """Return the lowest-cost depth for a group of ``size`` vectors with typical pairwise distance ``spread``."""

        def estimate_cost(depth: int) -> float:
            pairs_per_vector = (
                size / 2 * self.meeting_chance(depth, max(spread, self.distance))
            )
            return self.sweeps(depth) * (PAIRS_PER_COPY + pairs_per_vector)

        return min(range(1, MAX_DEPTH + 1), key=estimate_cost)

    def positions(
        self, unit_vectors: np.ndarray, n_projections: int, *seed_keys: int
    ) -> np.ndarray:
        """Project the output of :func:`quantise_unit_vectors` onto ``n_projections`` standard normal directions."""
        directions = np.random.default_rng([self.seed, *seed_keys]).normal(
            size=(unit_vectors.shape[1], n_projections)
        )
        return (unit_vectors @ np.rint(directions * DIRECTION_STEPS)).astype(np.int64)

    def places(
        self, unit_vectors: np.ndarray, depth: int, sweep: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell in a sweep and its position on the projection that the sweep sorts by."""
        positions = self.positions(unit_vectors, depth + 1, depth, sweep)
        rng = np.random.default_rng([self.seed, depth, sweep, 1])
        cell_width = math.ceil(self.interval * self.distance * POSITION_STEPS)
        intervals = (
            positions[:, 1:] + rng.integers(cell_width, size=depth)
        ) // cell_width
        return intervals @ rng.integers(2**63, size=depth), positions[:, 0].copy()

    def collide_often(self, positions: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return whether each pair of rows of ``positions`` collides on at least ``min_collisions`` projections."""
        collides = np.abs(positions[pairs[0]] - positions[pairs[1]]) <= self.reach
        return np.count_nonzero(collides, axis=1) >= self.min_collisions


def find_near_duplicate_vectors(
    df: DataFrame,
    config: CollisionCounting = CollisionCounting(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the minimum id in its connected component) and ``kept``.

    Two rows are linked if they have the same label and vector length and their cosine similarity, in double
    precision, is at least the threshold. A row has no links, and is kept, if its id, label or vector is null, or if
    the vector is empty, all zeros or has a null or non-finite component. Duplicate rows are linked to each other,
    and empty input produces empty output.
    """
    label = F.col(label_column) if label_column else F.lit(0)
    vectors = df.select(
        F.col(id_column).alias("id"),
        label.alias("label"),
        F.col(vector_column).alias("vector"),
    )
    digest = F.struct(
        *[
            F.xxhash64(F.lit(half), "label", "vector").alias(half)
            for half in ("high", "low")
        ]
    )
    valid_rows = vectors.filter(_is_valid_vector()).withColumns(
        {"digest": digest, "dimensions": F.size("vector")}
    )
    invalid_rows = vectors.filter(~_is_valid_vector()).select(
        "id", F.lit(0).alias("links"), F.col("id").alias("component")
    )

    with scratch_tables(df.sparkSession, "vectors") as materialise:
        nodes = materialise(
            valid_rows.groupBy("digest", *GROUP_KEY).agg(
                F.min("id").alias("node"),
                F.count("*").alias("copies"),
                F.first("vector").alias("vector"),
            )
        )
        edges = materialise(
            _search_shards(
                _assign_shards(nodes.drop("digest"), config, materialise), config
            )
        )
        node_results = (
            nodes.join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(connected_components(edges), "node", "left")
            .select(
                "digest",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("root", "node").alias("component"),
            )
        )
        row_results = join_lookup(
            valid_rows.select("id", "digest"), node_results, ["digest"]
        ).drop("digest")
        return checkpoint(
            row_results.unionByName(invalid_rows).select(
                F.col("id").alias(id_column),
                F.col("links").alias("n_links"),
                F.col("component").alias("component_id"),
                F.col("id").eqNullSafe(F.col("component")).alias("kept"),
            )
        )


def quantise_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalise vectors to unit length, scale them by ``VECTOR_STEPS`` and round to the nearest integer."""
    return np.rint(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * VECTOR_STEPS
    )


def iter_window_pairs(
    cells: np.ndarray, positions: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield the unique index pairs that share a cell and lie within ``radius`` of each other, in bounded batches."""
    # Offset each cell along a single axis, with gaps wide enough that no window spans two cells.
    sort_keys = (
        np.unique(cells, return_inverse=True)[1] * (np.ptp(positions) + radius + 1)
        + positions
    )
    order = np.argsort(sort_keys)
    pair_counts = (
        np.searchsorted(sort_keys[order], sort_keys[order] + radius, "right")
        - np.arange(len(sort_keys))
        - 1
    )
    pair_offsets = np.cumsum(pair_counts) - pair_counts
    for start, end in pairwise(
        [*find_run_starts(pair_offsets // PAIRS_AT_ONCE), len(sort_keys)]
    ):
        queries = np.repeat(np.arange(start, end), pair_counts[start:end])
        neighbour_offsets = (
            np.arange(len(queries)) + pair_offsets[start] - pair_offsets[queries] + 1
        )
        yield order[np.stack([queries, queries + neighbour_offsets])]


def _is_valid_vector() -> Column:
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    has_id_and_label = F.col("id").isNotNull() & F.col("label").isNotNull()
    return (
        has_id_and_label & is_finite & F.exists("vector", lambda value: value != 0)
    ).eqNullSafe(True)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling rows by powers of two so squaring cannot overflow."""
    values = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _split_batch_by(
    batch: pa.RecordBatch, *columns: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group a batch by ``dimensions`` and the given columns, yielding each group with its quantised unit vectors."""
    keys = np.column_stack([batch[name] for name in ("dimensions", *columns)])
    for key in np.unique(keys, axis=0):
        sub_batch = batch.filter((keys == key).all(axis=1))
        yield sub_batch, quantise_unit_vectors(_to_scaled_matrix(sub_batch["vector"]))


def _plan_groups(nodes: DataFrame, config: CollisionCounting) -> DataFrame:
    """Compute each group's ``depth`` from the count and spread of its nodes, and its number of ``shards`` per sweep."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch, unit_vectors in (
            group for batch in batches for group in _split_batch_by(batch)
        ):
            positions = config.positions(unit_vectors, PROBES) / POSITION_STEPS
            yield pa.record_batch(
                [*sub_batch.select(GROUP_KEY).columns, *positions.T.copy()],
                [*GROUP_KEY, *projection_columns],
            )

    @F.arrow_udf("int")
    def choose_depth(sizes: pa.Array, spreads: pa.Array) -> pa.Array:
        return pa.array(
            list(map(config.depth, sizes.to_pylist(), spreads.to_pylist())), pa.int32()
        )

    projection_columns = [f"line_{i}" for i in range(PROBES)]
    projected = nodes.mapInArrow(
        project,
        nodes.select(
            *GROUP_KEY, *[F.lit(0.0).alias(name) for name in projection_columns]
        ).schema,
    )
    # On a random projection, the mean squared distance between two vectors is twice the variance of the positions.
    spread = F.round(F.sqrt(2 * sum(map(F.var_pop, projection_columns)) / PROBES), 2)
    group_stats = projected.groupBy(*GROUP_KEY).agg(
        F.count("*").alias("size"), spread.alias("spread")
    )
    n_shards = F.ceil(2 * F.col("size") / config.block_rows)
    return group_stats.filter("size > 1").select(
        *GROUP_KEY,
        choose_depth("size", "spread").alias("depth"),
        n_shards.alias("shards"),
    )


def _assign_shards(
    nodes: DataFrame, config: CollisionCounting, materialise: Materialiser
) -> DataFrame:
    """Replicate each node once per ``sweep`` of its group and assign it a ``shard`` by hashing its cell."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch, unit_vectors in (
            group for batch in batches for group in _split_batch_by(batch, "depth")
        ):
            depth = sub_batch["depth"][0].as_py()
            cells = np.column_stack(
                [
                    config.places(unit_vectors, depth, sweep)[0]
                    for sweep in range(config.sweeps(depth))
                ]
            )
            yield sub_batch.append_column(
                "cells", pa.array(list(cells), pa.list_(pa.int64()))
            )

    with_plan = join_lookup(nodes, materialise(_plan_groups(nodes, config)), GROUP_KEY)
    with_cells = materialise(
        with_plan.mapInArrow(
            add_cells, f"{with_plan.schema.toDDL()}, cells array<bigint>"
        )
    )
    exploded = with_cells.select("*", F.posexplode("cells").alias("sweep", "cell"))
    return exploded.withColumn(
        "shard", F.pmod(F.xxhash64("cell"), F.col("shards"))
    ).drop("cells", "cell", "shards")


def _search_shards(sharded_nodes: DataFrame, config: CollisionCounting) -> DataFrame:
    """Search every pair of blocks in each shard, returning a ``node``'s ``links`` count and local ``root`` per tile."""
    shard_sizes = sharded_nodes.groupBy(*SHARD_KEY).count().filter(F.col("count") > 1)
    # Only split shards that are too large for a single task.
    n_blocks = F.when(
        F.col("count") > 2 * config.block_rows,
        F.ceil(F.col("count") / config.block_rows),
    ).otherwise(1)
    tiles = (
        join_lookup(sharded_nodes, shard_sizes, SHARD_KEY)
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner", "count")
    )
    id_type = sharded_nodes.schema["node"].dataType

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, config)

    schema = StructType().add("node", id_type).add("root", id_type).add("links", "long")
    return tiles.groupBy(*SHARD_KEY, "low", "high").applyInArrow(search, schema)


def _search_tile(tile: pa.Table, config: CollisionCounting) -> pa.Table:
    vectors = _to_scaled_matrix(tile["vector"])
    copy_counts = np.asarray(tile["copies"])
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    unit_vectors = quantise_unit_vectors(vectors)
    depth, sweep, low_block, high_block = (
        tile[name][0].as_py() for name in ("depth", "sweep", "low", "high")
    )
    blocks = np.asarray(tile["block"])
    projections = config.positions(unit_vectors, config.projections).astype(np.float32)
    get_cells_and_positions = cache(
        lambda sweep_index: config.places(unit_vectors, depth, sweep_index)
    )

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for pairs in iter_window_pairs(*get_cells_and_positions(sweep), config.reach):
        if low_block != high_block:
            pairs = pairs[:, blocks[pairs[0]] != blocks[pairs[1]]]
        pairs = pairs[:, config.collide_often(projections, pairs)]
        # Deduplicate across sweeps: count a pair only in the first sweep where it is a candidate.
        for previous_sweep in range(sweep):
            if not pairs.size:
                break
            cells, positions = (
                values[pairs] for values in get_cells_and_positions(previous_sweep)
            )
            pairs = pairs[
                :,
                (cells[0] != cells[1])
                | (np.abs(positions[0] - positions[1]) > config.reach),
            ]
        pairs = pairs[
            :,
            _pair_dot_products(vectors, pairs) / (norms[pairs[0]] * norms[pairs[1]])
            >= config.threshold,
        ]
        np.add.at(link_counts, pairs.ravel(), copy_counts[pairs[::-1]].ravel())
        union_pairs(roots, pairs)
    nodes = tile["node"]
    linked_indices = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": nodes.take(linked_indices),
            "root": nodes.take(roots[linked_indices]),
            "links": link_counts[linked_indices],
        }
    )


def _pair_dot_products(vectors: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        pairs, pairs.shape[1] * vectors.shape[1] // COMPONENTS_PER_BATCH + 1, axis=1
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", vectors[left], vectors[right]) for left, right in chunks]
    )
