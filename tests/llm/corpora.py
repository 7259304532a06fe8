"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that the operators use for intermediate or output columns.
CLASHING_COLUMN_NAMES = (
    "id",
    "size",
    "node",
    "kept",
    "score",
    "found",
    "spans",
    "spans_found",
    "drawn",
    "copies",
    "block",
)


def words(count: int, seed: int = 0, vocabulary: int = 100_000) -> list[str]:
    """Generate random lowercase words."""
    rng = random.Random(seed)
    return [
        "".join(chr(ord("a") + int(digit)) for digit in str(rng.randrange(vocabulary)))
        for _ in range(count)
    ]


def generate_text(n_words: int, seed: int = 0, vocabulary: int = 100_000) -> str:
    """Generate a string of random space-separated words."""
    return " ".join(words(n_words, seed, vocabulary))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with a single source and sequential ids starting at 0."""
    return table(spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)])


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions."""
    return spark.createDataFrame(rows, schema).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own. Operators must accept them and leave them unchanged."""
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CLASHING_COLUMN_NAMES}
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
