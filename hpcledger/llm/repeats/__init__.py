"""Exact substring deduplication using a depth-limited radix sort of all suffixes."""

from hpcledger.llm.repeats.search import (
    SuffixSort,
    drop_repeated_passages,
    with_repeated_passages,
)

__all__ = ["SuffixSort", "drop_repeated_passages", "with_repeated_passages"]
