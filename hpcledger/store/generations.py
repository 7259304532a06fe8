"""Track where a table's rows are stored after some of its periods have been compacted.

Generation 0 is the table's base folder. Rewriting a period writes its deduplicated rows to a new, odd generation and
then creates a commit marker, which makes that period's older generations obsolete. Until the marker exists, the new
files only duplicate existing rows, which doesn't affect reads. A period with no rows to remove gets an even marker
instead and is not rewritten. Either way, its generations up to the marker are *compacted*: they hold one row per key.

Loads append to the even generation after the latest marker. The markers alone record that a table exists and where
its rows are, so obsolete folders can be deleted, including the base folder.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hpcledger.runtime import make_empty_file, glob_relative_paths

GENERATION_COLUMN = "generation"


def period_name(partitions: Sequence[str]) -> Column:
    """A row's period as it is written in paths, such as 'year=2024/quarter=q1'; empty without partitions."""
    return F.concat_ws(
        "/",
        *[
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in partitions
        ],
    )


class Generations:
    """A snapshot, taken at construction, of a table's generations after generation 0, stored under ``folder``.

    ``floors`` maps each rewritten period to its first active generation, and ``ceilings`` maps each period with a
    marker to its last compacted generation.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partitions: Sequence[str]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.partitions = partitions
        markers = [
            name.split(",")
            for name in glob_relative_paths(spark, f"{folder}/_marks", "*")
        ]
        sorted_markers = sorted(
            (int(generation), "/".join(period)) for generation, *period in markers
        )
        self.floors = {
            period: generation
            for generation, period in sorted_markers
            if generation % 2
        }
        self.ceilings = {period: generation for generation, period in sorted_markers}

    def path(self, generation: int) -> str:
        """Return the folder of a generation."""
        return f"{self.folder}/{GENERATION_COLUMN}={generation}"

    def for_appending(self) -> int:
        """Return the generation that loads append to."""
        return (max(self.ceilings.values(), default=-1) | 1) + 1

    def for_rewriting(self) -> int:
        """Return an odd generation higher than all existing ones, including those left by interrupted rewrites."""
        return (
            max(
                [self.for_appending(), *(generation for generation, _ in self._written)]
            )
            + 1
        ) | 1

    def mark(self, period: str, generation: int) -> None:
        """Mark a period as compacted up to ``generation``. An odd generation also supersedes all earlier ones."""
        marker_name = ",".join([str(generation), *filter(None, period.split("/"))])
        make_empty_file(self.spark, f"{self.folder}/_marks/{marker_name}")

    def counts(self) -> Column:
        """Return whether a row's generation is still active. Spark applies this by partition pruning, not per row."""
        return F.col(GENERATION_COLUMN) >= self._of_period(self.floors)

    def is_tidy(self) -> Column:
        """Return whether a row's generation is compacted. This is also applied by partition pruning."""
        return F.col(GENERATION_COLUMN) <= self._of_period(self.ceilings)

    def reopened_periods(self) -> list[str]:
        """Return the compacted periods that have been written to since their latest marker."""
        return sorted(
            {
                period
                for generation, period in self._written
                if generation > self.ceilings.get(period, generation)
            }
        )

    def unsettled_periods(self, base_folder: str) -> list[str]:
        """Return the periods with a generation not known to be compacted, without opening any files."""
        pattern = "/".join(f"{name}=*" for name in self.partitions)
        base_periods = (
            glob_relative_paths(self.spark, base_folder, pattern) if pattern else [""]
        )
        unmarked_periods = {
            *base_periods,
            *(period for _, period in self._written),
        } - self.ceilings.keys()
        return sorted([*unmarked_periods, *self.reopened_periods()])

    def folders(self, counting: bool) -> list[str]:
        """Return the period folders after generation 0: the active ones if ``counting``, else the obsolete ones."""
        selected = [
            (n, period)
            for n, period in self._written
            if (n >= self.floors.get(period, 0)) == counting
        ]
        return [f"{self.path(generation)}/{period}" for generation, period in selected]

    def _of_period(self, generation_by_period: Mapping[str, int]) -> Column:
        if not generation_by_period:
            return F.lit(-1)
        lookup_map = F.map_from_arrays(
            F.lit(list(generation_by_period)),
            F.lit(list(generation_by_period.values())),
        )
        return F.coalesce(
            F.try_element_at(lookup_map, period_name(self.partitions)), F.lit(-1)
        )

    @cached_property
    def _written(self) -> list[tuple[int, str]]:
        pattern = "/".join(
            f"{name}=*" for name in (GENERATION_COLUMN, *self.partitions)
        )
        paths = glob_relative_paths(self.spark, self.folder, pattern)
        split_paths = (
            path.removeprefix(f"{GENERATION_COLUMN}=").partition("/") for path in paths
        )
        return [(int(generation), period) for generation, _, period in split_paths]
