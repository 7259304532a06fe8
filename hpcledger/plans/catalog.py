"""Discover the built-in jobs and index them by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

SUBJECTS = (
    "ingest",
    "streams",
    "upkeep",
    "feeds",
    "merges",
    "grants",
    "usage",
    "storage",
    "jobs",
    "projects",
)


def discover_jobs(
    *subjects: str,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions of the given subjects (default: all), keyed by name."""
    modules = [
        import_module(f"hpcledger.plans.{subject}.queries")
        for subject in subjects or SUBJECTS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
