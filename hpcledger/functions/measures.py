"""Accounting measures: service units, ratios, core hours and job size bins."""

from dataclasses import dataclass
from itertools import pairwise
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

SU_PER_KSU = 1000


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return null_to_zero(F.sum(value))


def to_ksu(service_units: Column) -> Column:
    """Convert service units (SU) to thousands of service units (KSU)."""
    return service_units / SU_PER_KSU


def core_seconds() -> Column:
    """Return a job's ``ncpus`` times its ``walltime``, as a double so that site-wide sums can't overflow."""
    return F.col("ncpus").cast("double") * F.col("walltime")


def total_core_hours() -> Column:
    """Sum the core hours of a group of jobs. Jobs with null ``ncpus`` or ``walltime`` contribute 0."""
    return total(core_seconds()) / 3600


def cpu_utilisation() -> Column:
    """Return CPU time as a fraction of allocated core seconds; null if either is null or the allocation is 0."""
    return F.try_divide("cputime", core_seconds())


@dataclass(frozen=True)
class SizeBins:
    """Job size bins by CPU count. Each bin excludes its lower edge and includes its upper edge."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                "Size bins need at least one label, and one more edge than labels"
            )
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError("The edges of size bins must rise")

    @classmethod
    def parse(cls, text: str) -> "SizeBins":
        """Parse alternating edges and labels, such as ``0,small,16,large,inf``."""
        parts = text.split(",")
        return cls(tuple(map(float, parts[::2])), tuple(parts[1::2]))

    def number(self, ncpus: Column) -> Column:
        """Return the 1-based bin number for a CPU count, or 0 if the count is null or out of range."""
        matches = [
            F.when((ncpus > low) & (ncpus <= high), bin_number)
            for bin_number, (low, high) in enumerate(pairwise(self.edges), start=1)
        ]
        return F.coalesce(*matches, F.lit(0))

    def label(self, bin_number: Column) -> Column:
        """Return the label for a bin number, or null for 0."""
        return F.get(F.lit(list(self.labels)), bin_number - 1)


# Standard job size bins, with edges given as CPU counts.
STANDARD_BINS = SizeBins(
    edges=(0, 2, 16, 128, 1024, inf), labels=("XXS", "XS", "S", "M", "L")
)
