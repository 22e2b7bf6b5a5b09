"""Parsing and comparison helpers for `timestamp_ntz` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    expr,
    hour,
    lit,
    regexp_replace,
    timestamp_add,
    trim,
    when,
)

from optledger.functions.text import ColumnOrName

# Spark's cast is more lenient than the feed formats (it accepts a year alone, a time zone or year 0),
# so a regex validates the format and the cast only checks that the date and time are valid.
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
_US_DATE = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4})\z"

# A load tag is a 14-digit timestamp followed by a sequence number. These are the factors by which the
# timestamp is scaled, one for each sequence number length that fits in a bigint.
TAG_SCALES = tuple(10**sequence_digits for sequence_digits in range(6))
_MIN_TAG_TIMESTAMP = 10**13


def timestamp_literal(value: date) -> Column:
    """Create a `timestamp_ntz` literal. A date without a time is treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd`, `MM/dd/yyyy` or `yyyy-MM-dd HH:mm:ss[.ffffff]`, returning null for invalid input."""
    trimmed = trim(text)
    us_date_as_iso = regexp_replace(trimmed, _US_DATE, "$3-$1-$2")
    iso_string = when(trimmed.rlike(_ISO_TIME), trimmed).when(
        trimmed.rlike(_US_DATE), us_date_as_iso
    )
    return iso_string.try_cast("timestamp_ntz")


def parse_load_tag(tag: str) -> Column:
    """Parse the first 14 digits of a load tag as `yyyyMMddHHmmss`, returning null for invalid tags."""
    when_clauses = (
        f"WHEN `{tag}` >= {_MIN_TAG_TIMESTAMP * scale} THEN `{tag}` div {scale}"
        for scale in reversed(TAG_SCALES)
    )
    ts = f"CASE {' '.join(when_clauses)} END"
    # Arithmetic is several times faster than string parsing. Reject second 60, which would pass as a leap second.
    return expr(
        f"""try_make_timestamp_ntz({ts} div 10000000000, {ts} div 100000000 % 100, {ts} div 1000000 % 100,
            {ts} div 10000 % 100, {ts} div 100 % 100, nullif({ts} % 100, 60))"""
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds. Avoids `timestamp_diff`, which uses the session time zone."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional hours."""
    return seconds_between(start, end) / 3600


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def next_midnight(timestamp: Column) -> Column:
    """Return the first midnight strictly after a timestamp."""
    return date_add(timestamp.cast("date"), 1).cast("timestamp_ntz")
