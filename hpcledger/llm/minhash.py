"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-graph candidate pairs.

Each text is hashed once into bins (Li, Owen and Zhang, 2012), and empty bins are filled by optimal densification
(Shrivastava, 2017). Texts with identical shingle sets are first deduplicated into a single node, so exact copies add
no comparisons. Nodes whose signatures match across a whole band share a bucket.

Bucket members are compared only with the bucket's centres, so the number of pairs is linear in the bucket size. This
resolves nearly every bucket. Nodes that still share a bucket with another component are re-bucketed by their rarest
shingles, where an exact bound prunes most of them (the positional prefix filter of Xiao et al., 2008). The remainder,
such as pages generated from one template, are compared in blocks of bounded size: each set is shuffled once per block
that contains a candidate match, and each task returns a spanning forest instead of pairs. The star edges therefore
lose no connectivity relative to an all-pairs comparison within each bucket.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hpcledger.llm.batches import find_run_starts, splitmix64, make_text_udf, hash_words
from hpcledger.llm.forests import connected_components, union_pairs
from hpcledger.llm.tables import Materialiser, scratch_tables
from hpcledger.operators.keyed import join_lookup
from hpcledger.operators.scope import Scope
from hpcledger.runtime import checkpoint

WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Approximate limits on the nodes and shingles per block. A task holds two blocks at a time.
BLOCK_NODES = 1024
BLOCK_SHINGLES = 2**19

# Maximum number of cells in the set-by-shingle incidence matrix that a task builds at a time.
CELLS_AT_ONCE = 2**22

# Columns of a bucket membership row. ``shared`` is an upper bound on the node's overlap with a match in that bucket.
MEMBER_COLUMNS = ("bucket", "node", "size", "component", "shared")


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability about ``(1 - s ** band_bins) ** bands``. With the
    defaults, this false negative rate is three in a million at the threshold, and lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_bins: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_bins) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"Sizes must be positive and the threshold in (0, 1]: {self}"
            )

    @property
    def share(self) -> Fraction:
        """The threshold as a fraction, for exact arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached_by(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with ``overlap`` elements in common meet the Jaccard similarity threshold."""
        return self.share.denominator * overlap.cast("long") >= self.share.numerator * (
            size + other_size - overlap
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept`` flag.

    Two texts are linked if the Jaccard similarity of their full shingle sets meets the threshold. A text shorter
    than a shingle counts as one shingle. Null and blank texts have no shingles and are never linked. Rows with a
    null id are not linked either; they are kept and have a null component. Duplicate input rows produce duplicate
    output rows, and an id shared by several texts can merge their groups. Texts are never truncated, and empty
    input yields empty output.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    with scratch_tables(docs.sparkSession, "minhash") as materialise:
        sketches = materialise(
            texts.select("id", _compute_sketch("text", method).alias("sketch")).select(
                "id", "sketch.*"
            )
        )
        is_linkable = (F.col("size") > 0) & F.col("id").isNotNull()
        nodes = materialise(
            sketches.filter(is_linkable)
            .groupBy("digest", "size")
            .agg(F.min("id").alias("node"), F.first("buckets").alias("buckets"))
        )
        members = materialise(
            _select_initial_centres(materialise(_filter_shared_buckets(nodes)))
        )
        sets = materialise(
            _build_shingle_sets(members, texts, sketches, method.shingle_words)
        )
        components = _with_component(
            nodes.select("digest", "node"),
            _link_duplicates(members, sets, method, materialise),
        )
        linked = join_lookup(
            sketches.filter(is_linkable), components, ["digest"]
        ).select("id", "size", "component")
        singletons = sketches.filter(~is_linkable).select(
            "id", "size", F.col("id").alias("component")
        )
        return checkpoint(
            linked.unionByName(singletons).select(
                F.col("id").alias(id_column),
                F.col("size").alias("n_shingles"),
                F.col("component").alias("component_id"),
                F.col("id").eqNullSafe(F.col("component")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each group from ``find_near_duplicate_groups``, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Empty input yields empty output.
    """
    groups = find_near_duplicate_groups(
        docs, method, id_column=id_column, text_column=text_column
    )
    ids = groups.filter(F.col(id_column).isNotNull()).groupBy(id_column)
    ids = ids.agg(F.bool_or("kept").alias("kept"), (F.count("*") > 1).alias("repeated"))
    unique_docs = Scope(
        ids.filter(~F.col("kept") | F.col("repeated")), [id_column]
    ).exclude_from(docs)
    duplicate_ids = Scope(ids.filter(F.col("kept") & F.col("repeated")), [id_column])
    if duplicate_ids.is_empty():
        return unique_docs
    first_row = F.min_by(
        F.struct("*"), F.struct(text_column, F.struct("*").cast("string"))
    )
    return unique_docs.union(
        duplicate_ids.select_from(docs)
        .groupBy(id_column)
        .agg(first_row)
        .toDF("id", "row")
        .select("row.*")
    )


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's shingles, in ascending order."""
    word_hashes = hash_words(text)
    width = max(min(shingle_words, len(word_hashes)), 1)
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        hashes = hashes * WORD_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
    hashes = np.sort(splitmix64(hashes))
    return hashes[find_run_starts(hashes)]


def pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the strictly upper triangular matrix of intersection sizes for the sets concatenated in ``shingles``."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_starts(shingles[order]), append=len(order))
    row_indices = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    col_indices = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    width = max(CELLS_AT_ONCE // len(sizes), 1)
    for start in range(0, len(doc_freqs), width):
        chunk = slice(*np.searchsorted(col_indices, [start, start + width]))
        incidence = np.zeros(
            (len(sizes), min(width, len(doc_freqs) - start)), np.float32
        )
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return np.triu(overlaps, 1)


class Signer:
    """Computes MinHash signatures and LSH bucket keys from shingle sets."""

    def __init__(self, method: MinHash) -> None:
        n_bins = method.bands * method.band_bins
        rng = np.random.default_rng(method.seed)
        self._bin_edges = np.array(
            [(i << 64) // n_bins for i in range(n_bins)], np.uint64
        )
        self._donor_order = rng.random((n_bins, n_bins)).argsort(axis=1)
        self._band_multipliers = (
            rng.integers(0, 2**63, (method.bands, method.band_bins), np.uint64) * 2 + 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash per bin. An empty bin copies the first filled bin in its own fixed random order."""
        bin_starts = np.searchsorted(shingles, self._bin_edges)
        is_filled = bin_starts < np.append(bin_starts[1:], len(shingles))
        donors = self._donor_order[~is_filled]
        bin_starts[~is_filled] = bin_starts[
            donors[np.arange(len(donors)), is_filled[donors].argmax(axis=1)]
        ]
        return shingles[bin_starts]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket key for each band of the signature."""
        bands = splitmix64(self.signature(shingles)).reshape(
            self._band_multipliers.shape
        )
        return (bands * self._band_multipliers).sum(axis=1).view(np.int64)


def _compute_sketch(text_column: str, method: MinHash) -> Column:
    hasher = Signer(method)
    width = method.shingle_words

    def sketch_text(text: bytes) -> tuple:
        shingles = hash_shingles(text, width)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            hasher.buckets(shingles) if len(shingles) else None,
        )

    result_type = "size bigint, digest binary, buckets array<bigint>"
    return make_text_udf(
        lambda texts: [sketch_text(text) for text in texts], result_type
    )(text_column)


def _build_shingle_sets(
    members: DataFrame, texts: DataFrame, sketches: DataFrame, width: int
) -> DataFrame:
    """Return the full shingle set of each node that shares a bucket.

    Only these texts are rehashed, and duplicate rows are hashed once.
    """

    def hash_batch(batch: list[bytes]) -> list[np.ndarray]:
        return [hash_shingles(text, width).view(np.int64) for text in batch]

    member_ids = Scope(members.select(F.col("node").alias("id")), ["id"])
    candidates = member_ids.select_from(texts)
    if (
        not member_ids.select_from(sketches)
        .groupBy("id")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        candidates = candidates.distinct()
    return candidates.select(
        F.col("id").alias("node"),
        make_text_udf(hash_batch, "array<bigint>")("text").alias("shingles"),
    )


def _link_duplicates(
    members: DataFrame, sets: DataFrame, method: MinHash, materialise: Materialiser
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a node with a smaller id."""
    roots = connected_components(
        materialise(_confirmed(_build_star_edges(members, method), sets, method))
    )

    unresolved_nodes = Scope(_filter_unresolved_members(members, roots), ["node"])
    if unresolved_nodes.is_empty():
        return roots
    sets = materialise(unresolved_nodes.select_from(sets))
    members = materialise(
        _bucket_by_rarest_shingles(_with_component(sets, roots), method)
    )
    if members.isEmpty():
        return roots
    tiles = _assign_tiles(materialise(_assign_blocks(members, materialise)), method)
    return connected_components(
        roots.unionByName(
            materialise(_spanning_forests(tiles.join(sets, "node"), method))
        )
    )


def _filter_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return members of multi-node buckets, with each node's collision count across all bands as ``company``."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    collisions = join_lookup(
        members,
        members.groupBy("bucket").count().filter(F.col("count") > 1),
        ["bucket"],
    )
    return collisions.withColumn(
        "company", F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    ).drop("count")


def _select_initial_centres(members: DataFrame) -> DataFrame:
    """Mark each bucket's most likely originals as centres: the smallest set and the one with the most collisions.

    The former is the original when the duplicates add text, and the latter when they edit it.
    """
    centres = members.groupBy("bucket").agg(
        F.min(F.struct("size", "node"))["node"].alias("smallest"),
        F.min(F.struct(-F.col("company"), "size", "node"))["node"].alias(
            "most_typical"
        ),
    )
    is_centre = (
        F.col("node").isin(F.col("smallest"), F.col("most_typical")).alias("is_centre")
    )
    singletons = members.withColumns(
        {"component": F.col("node"), "shared": F.col("size")}
    )
    return join_lookup(singletons, centres, ["bucket"]).select(
        *MEMBER_COLUMNS, is_centre
    )


def _build_star_edges(members: DataFrame, method: MinHash) -> DataFrame:
    """Pair each centre with its bucket's members from other components, if their sizes could meet the threshold."""
    centres = members.filter("is_centre").select(
        "bucket", F.struct("node", "size", "component", "shared").alias("hub")
    )
    max_overlap = F.least("shared", "hub.shared")
    return (
        members.join(centres, "bucket")
        .filter(F.col("component") != F.col("hub.component"))
        .filter(~F.col("is_centre") | (F.col("hub.node") < F.col("node")))
        .filter(method.reached_by(max_overlap, F.col("size"), F.col("hub.size")))
        .select("node", F.col("hub.node").alias("root"))
        .distinct()
    )


def _confirmed(edges: DataFrame, sets: DataFrame, method: MinHash) -> DataFrame:
    # Join the centres' sets last: by then a high-degree centre's edges are large enough for Spark to split the
    # skewed partition across tasks.
    pairs = edges.join(sets, "node").join(sets.toDF("root", "root_shingles"), "root")
    overlap = F.size(F.array_intersect("shingles", "root_shingles"))
    sizes = [
        F.size(name).cast("long").alias(f"n_{name}")
        for name in ("shingles", "root_shingles")
    ]
    pair_stats = pairs.select(
        "node", "root", *sizes, F.explode(F.array(overlap)).alias("common")
    )
    is_similar = method.reached_by(
        F.col("common"), F.col("n_shingles"), F.col("n_root_shingles")
    )
    return pair_stats.filter(is_similar).select("node", "root")


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def _filter_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-centre members of buckets in which those members span more than one component."""
    non_centres = _with_component(members.filter(~F.col("is_centre")), roots)
    buckets = non_centres.groupBy("bucket").agg(
        _has_multiple_components().alias("open")
    )
    return join_lookup(non_centres, buckets.filter("open"), ["bucket"], "left_semi")


def _bucket_by_rarest_shingles(sets: DataFrame, method: MinHash) -> DataFrame:
    """Prefix filter: bucket each node by the shingles that could be its rarest in common with another component.

    The overlap of two sets is limited to their rarest common shingle and the more frequent ones. ``shared`` holds
    this upper bound.
    """
    sized_sets = sets.withColumn("size", F.size("shingles").cast("long"))
    postings = sized_sets.select(
        "node", "component", "size", F.explode("shingles").alias("bucket")
    )
    shingle_stats = postings.groupBy("bucket").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("least_size"),
        _has_multiple_components().alias("open"),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    return (
        join_lookup(postings, shingle_stats.filter("open"), ["bucket"])
        .withColumn("shared", F.row_number().over(frequency_window))
        .filter(
            method.reached_by(
                F.col("shared"), F.col("size"), F.greatest("shared", "least_size")
            )
        )
        .select(*MEMBER_COLUMNS)
    )


def _assign_blocks(members: DataFrame, materialise: Materialiser) -> DataFrame:
    """Add each node's ``block`` and an ``outsider`` flag for members outside their bucket's largest component.

    Nodes that reach the same minimum component id within two bucket hops get the same ``family`` key, which tends to
    co-locate candidate pairs in one block. Outsiders are placed in separate blocks, because only they need to be
    compared with the other nodes.
    """
    component_counts = members.groupBy("bucket", "component").count()
    bucket_stats = component_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.min("component").alias("least"),
        _has_multiple_components().alias("open"),
    )
    is_outsider = (F.col("component") != F.col("largest")).alias("outsider")
    one_hop_min = F.min("least").over(Window.partitionBy("node")).alias("least_met")
    unresolved = materialise(
        join_lookup(members, bucket_stats.filter("open"), ["bucket"]).select(
            *MEMBER_COLUMNS, is_outsider, one_hop_min
        )
    )
    two_hop_mins = unresolved.groupBy("bucket").agg(
        F.min("least_met").alias("least_reached")
    )
    by_node = join_lookup(unresolved, two_hop_mins, ["bucket"]).groupBy("node")
    nodes = by_node.agg(
        F.xxhash64(F.min("least_reached"), F.bool_or("outsider")).alias("family"),
        F.greatest(F.max("size"), F.lit(BLOCK_SHINGLES // BLOCK_NODES)).alias("room"),
    )
    block_counts = nodes.groupBy("family").agg(
        F.ceil(F.sum("room") / BLOCK_SHINGLES).alias("blocks")
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("node"), F.col("blocks"))).alias(
        "block"
    )
    node_blocks = join_lookup(nodes, block_counts, ["family"]).select("node", block)
    return unresolved.join(node_blocks, "node").select(
        *MEMBER_COLUMNS, "outsider", "block"
    )


def _assign_tiles(members: DataFrame, method: MinHash) -> DataFrame:
    """Return one row per ``node`` and tile (a ``low`` and ``high`` pair of blocks) in which it may have a match."""
    block_stats = members.groupBy("bucket", F.col("block").alias("other")).agg(
        F.bool_or("outsider").alias("has_outsider"),
        F.max("shared").alias("most_shared"),
        F.min("size").alias("least_size"),
    )
    return (
        members.join(block_stats, "bucket")
        .filter(F.col("outsider") | F.col("has_outsider"))
        .filter(
            method.reached_by(
                F.least("shared", "most_shared"), F.col("size"), F.col("least_size")
            )
        )
        .select(
            "node",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        .distinct()
    )


def _spanning_forests(tiles: DataFrame, method: MinHash) -> DataFrame:
    """Compare all full shingle sets within each tile and return its spanning forest as (``node``, ``root``) edges."""
    threshold = method.share
    id_type = tiles.schema["node"].dataType

    def build_forest(tile: pa.Table) -> pa.Table:
        sizes = np.asarray(pc.list_value_length(tile["shingles"]), np.int64)
        overlaps = pairwise_intersection_sizes(
            np.asarray(pc.list_flatten(tile["shingles"])), sizes
        )
        cutoffs = np.add.outer(threshold.numerator * sizes, threshold.numerator * sizes)
        roots = np.arange(len(tile))
        union_pairs(
            roots,
            np.stack(
                np.nonzero(
                    overlaps * np.int64(threshold.denominator + threshold.numerator)
                    >= cutoffs
                )
            ),
        )
        non_roots = np.flatnonzero(roots != np.arange(len(tile)))
        return pa.table(
            {
                "node": tile["node"].take(non_roots),
                "root": tile["node"].take(roots[non_roots]),
            }
        )

    return tiles.groupBy("low", "high").applyInArrow(
        build_forest, StructType().add("node", id_type).add("root", id_type)
    )


def _has_multiple_components() -> Column:
    return F.min("component") != F.max("component")
