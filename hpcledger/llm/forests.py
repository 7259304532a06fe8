"""Connected components of a similarity graph, with edges first contracted by union-find within each task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hpcledger.operators.components import find_component_roots

LINKS_AT_ONCE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given a materialised table of (``node``, ``root``) edges.

    Each task contracts bounded batches of edges into star graphs. The distributed algorithm then merges the stars
    across batches, which takes far fewer iterations than running it on the original edges.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= LINKS_AT_ONCE:
                yield _to_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    edges = edges.select("node", "root")
    star_edges = edges.coalesce(edges.count() // LINKS_AT_ONCE + 1).mapInArrow(
        contract, edges.schema
    )
    return find_component_roots(star_edges, "node", "root")


def union_pairs(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Union each pair of indices in place, compressing paths so every element points to its set's minimum index."""
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes = (
        pa.chunked_array([*edges["node"].chunks, *edges["root"].chunks]).unique().sort()
    )
    roots = np.arange(len(nodes))
    union_pairs(
        roots, np.stack([pc.index_in(endpoints, nodes) for endpoints in edges.columns])
    )
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})
