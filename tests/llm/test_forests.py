"""Tests that connected components do not depend on how the edges are batched."""

import random

import pytest

from hpcledger.llm.forests import connected_components
from tests.llm.corpora import reference_connected_components, table


@pytest.mark.parametrize("links_at_once", [20, 10**6])
def test_merges_components_across_batches(spark, configure, monkeypatch, links_at_once):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr("hpcledger.llm.forests.LINKS_AT_ONCE", links_at_once)
    rng = random.Random(0)
    nodes = [f"n{i}" for i in range(200)]
    edges = [tuple(rng.choices(nodes, k=2)) for _ in range(150)]
    expected = {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
    assert (
        dict(
            connected_components(
                table(spark, edges, "node string, root string")
            ).collect()
        )
        == expected
    )
