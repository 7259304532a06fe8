"""Calendar quarters and wall-clock arithmetic, independent of the session time zone."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

QUARTER_COLUMNS = ("year", "quarter")


def with_quarter(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``year`` and ``quarter`` ('q1' to 'q4') columns derived from the date or timestamp in ``date_col``."""
    quarter = F.expr(f"elt(quarter({date_col}), 'q1', 'q2', 'q3', 'q4')")
    return df.withColumns({"year": F.year(date_col), "quarter": quarter})


def in_periods(periods: Sequence[Row]) -> Column:
    """Build a predicate matching rows in any of ``periods``, each with a ``year`` and an optional ``quarter``."""
    years_by_filter = defaultdict(list)
    for period in periods:
        years_by_filter[
            f"quarter = '{period.quarter}'" if "quarter" in period else "true"
        ].append(str(period.year))
    # Group by quarter to keep the expression tree shallow, even when bad timestamps produce many distinct years.
    predicates = [
        f"({quarter_filter} AND year IN ({', '.join(years)}))"
        for quarter_filter, years in years_by_filter.items()
    ]
    return F.expr(" OR ".join(predicates) or "false")


def quarter_start() -> Column:
    """Return the first day of the row's ``year`` and ``quarter``."""
    return F.expr("make_date(year, CAST(substring(quarter, 2) AS int) * 3 - 2, 1)")


def quarter_end() -> Column:
    """Return the last day of the row's ``year`` and ``quarter``."""
    return F.last_day(F.add_months(quarter_start(), 2))


@dataclass(frozen=True)
class QuarterBounds:
    """The first and last day of a quarter. Unset bounds default to those of each row's calendar quarter."""

    first_day: date | None = None
    last_day: date | None = None

    def start(self) -> Column:
        """Return the first day of the row's quarter."""
        return quarter_start() if self.first_day is None else F.lit(self.first_day)

    def end(self) -> Column:
        """Return the last day of the row's quarter."""
        return quarter_end() if self.last_day is None else F.lit(self.last_day)

    def days_until(self, day: Column | str) -> Column:
        """Return the number of days from the start of the row's quarter to ``day``."""
        return F.datediff(day, self.start())

    def calendar_quarters(self) -> list[Row]:
        """Return the calendar quarters that overlap these bounds."""
        first_index, last_index = (
            day.year * 4 + (day.month - 1) // 3
            for day in (self.first_day, self.last_day)
        )
        return [
            Row(year=index // 4, quarter=f"q{index % 4 + 1}")
            for index in range(first_index, last_index + 1)
        ]


CALENDAR_BOUNDS = QuarterBounds()


def timestamp_ntz_literal(value: datetime | date | str) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` alone would interpret a naive datetime in the system time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two wall-clock timestamps, ignoring daylight saving time."""
    return (end - start).cast("bigint")


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two wall-clock timestamps, including the fractional part."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def add_seconds(start: Column, seconds: Column) -> Column:
    """Add ``seconds`` to the wall-clock timestamp ``start``."""
    return start + F.expr("INTERVAL 1 SECOND") * seconds
