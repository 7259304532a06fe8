"""Parse the text output of monitoring tools into typed values.

Every parser returns null unless the entire input matches its format, and none raises, so one bad value can't fail
a load. Timestamps are parsed as local time: zones and offsets are dropped, because accounting uses local days.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Unit prefixes in exponent order, from base**1 to base**8.
PREFIXES = "KMGTPEZY"

# Matches the tags that the scheduler wraps around executables and arguments.
MARKUP_TAG = r"<[^<]+?>"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_TIME_PATTERN = rf"{_HOUR_PATTERN}:[0-5]\d:[0-5]\d"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_SENTINEL = f"seal_{uuid.uuid4().hex}"


class Unit(NamedTuple):
    """A unit of measure: the base of its prefixes and a regex for its symbol."""

    base: int
    symbol: str


SERVICE_UNITS = Unit(1000, "SU")
BYTES = Unit(1024, "i?B")
MEMORY = Unit(1024, "B")
COUNT = Unit(1000, "")


def log_time(text: Column) -> Column:
    """Read a time such as ``Sat Jan  6 06:15:02 AEDT 2024``."""
    return _parse_timestamp(text, zone=" [A-Za-z]+")


def job_time(text: Column) -> Column:
    """Read a time such as ``Sat Jan  6 06:15:02 2024``."""
    return _parse_timestamp(text, zone="")


def scan_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional fractional seconds and offset. A bare date parses as midnight."""
    date_pattern = rf"{_YEAR_PATTERN}-\d\d-\d\d"
    offset_pattern = rf"(?:Z|[+-]{_HOUR_PATTERN}(?::?[0-5]\d)?)"
    pattern = rf"\A({date_pattern}(?:\z|T{_TIME_PATTERN}(?:\.\d+)?)){offset_pattern}?\z"
    return F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")


def duration_seconds(text: Column) -> Column:
    """Parse an ``H:M:S`` duration into seconds. No field has an upper limit, but the result must fit a bigint."""
    # Avoid split_part, which compiles a regex for every value.
    fields = (
        F.substring_index(F.substring_index(text, ":", n), ":", -1) for n in (1, 2, 3)
    )
    hours, minutes, seconds = (field.try_cast("bigint") for field in fields)
    total_minutes = F.try_add(F.try_multiply(hours, F.lit(60)), minutes)
    return F.when(
        text.rlike(r"\A\d+:\d+:\d+\z"),
        F.try_add(F.try_multiply(total_minutes, F.lit(60)), seconds),
    )


def parse_integer(text: Column) -> Column:
    """Parse a digits-only string as a bigint; null on overflow."""
    return F.when(text.rlike(r"\A\d+\z"), text.try_cast("bigint"))


def parse_quantity(text: Column, unit: Unit) -> Column:
    """Parse a quantity such as ``2.86KSU`` or ``1.28 TiB`` into base units, without rounding. Case-insensitive."""
    number, exponent = _extract_number_and_exponent(text, unit)
    return number.try_cast("double") * F.pow(F.lit(unit.base), exponent)


def memory_bytes(text: Column) -> Column:
    """Parse a memory size such as ``1.5gb`` into whole bytes; null if the result overflows a bigint."""

    def to_bytes(size: Column) -> Column:
        scaled = size["number"].try_cast("double") * F.pow(
            F.lit(MEMORY.base), size["power"]
        )
        # Cast unprefixed sizes directly to bigint, as they can exceed the precision of a double.
        unscaled = F.substring_index(size["number"], ".", 1).try_cast("bigint")
        return F.when(size["power"] == 0, unscaled).when(
            scaled < 2.0**63, scaled.try_cast("bigint")
        )

    # Bind the parsed parts to a lambda variable with transform, so the regex isn't re-evaluated for each reference.
    number, exponent = _extract_number_and_exponent(text, MEMORY)
    return F.transform(
        F.array(F.struct(number.alias("number"), exponent.alias("power"))), to_bytes
    )[0]


def is_malformed(text: Column, parsed_value: Column) -> Column:
    """Return whether parsing failed: ``text`` is not null but ``parsed_value`` is."""
    return text.isNotNull() & parsed_value.isNull()


def strip_markup(text: Column) -> Column:
    """Remove the scheduler's markup tags. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), MARKUP_TAG, "")


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse text that is exactly one complete JSON value of ``data_type``; return null otherwise.

    ``from_json`` alone returns partial results for truncated input and ignores anything after the first value.
    Wrapping the text in an envelope makes both cases fail validation. The input can't close the envelope early,
    because the sentinel key is random, and any injected member is caught by the key and size checks.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_JSON_SENTINEL}":{{"items":['),
            text,
            F.lit(f'],"{_JSON_SENTINEL}":[]}}}}'),
        ),
        f"{_JSON_SENTINEL} map<string, array<{data_type}>>, damage string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"},
    )

    def extract_payload(parsed: Column) -> Column:
        items = parsed[_JSON_SENTINEL]["items"]
        is_valid = parsed["damage"].isNull() & (
            F.map_keys(parsed[_JSON_SENTINEL]) == F.lit(["items", _JSON_SENTINEL])
        )
        return F.when(is_valid & (F.size(items) == 1), F.get(items, 0))

    return F.transform(F.array(envelope), extract_payload)[0]


def _parse_timestamp(text: Column, zone: str) -> Column:
    weekday_pattern = "|".join(WEEKDAYS)
    month_pattern = "|".join(MONTHS)
    pattern = rf"\A(?:{weekday_pattern}) (?:{month_pattern})  ?(\d\d? {_TIME_PATTERN}){zone} {_YEAR_PATTERN}\z"
    month_number = F.find_in_set(F.substring(text, 5, 3), F.lit(",".join(MONTHS))).cast(
        "string"
    )
    # If the pattern doesn't match, the day is an empty string and try_cast returns null.
    day_and_time = F.regexp_extract(text, pattern, 1)
    iso_text = F.concat(
        F.substring(text, -4, 4), F.lit("-"), month_number, F.lit("-"), day_and_time
    )
    return iso_text.try_cast("timestamp_ntz")


def _extract_number_and_exponent(text: Column, unit: Unit) -> tuple[Column, Column]:
    pattern = rf"(?i)\A *(\d+(?:\.\d+)?) *+([{PREFIXES}]?)(?:{unit.symbol})? *\z"
    prefix = F.translate(F.regexp_extract(text, pattern, 2), PREFIXES.lower(), PREFIXES)
    return F.regexp_extract(text, pattern, 1), F.find_in_set(
        prefix, F.lit(",".join(PREFIXES))
    )
