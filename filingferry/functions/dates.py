"""Strict date parsing, date ranges, and UTC helpers independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingferry.functions.numbers import floor_div
from filingferry.functions.text import extract_full_match

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_STRICT_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LENIENT_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIMESTAMP_PATTERN = (
    _STRICT_DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})"
)


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format; return null if invalid."""
    return extract_full_match(text, _STRICT_DATE_PATTERN).try_cast("date")


def parse_date_lenient(text: Column) -> Column:
    """Parse a date like :func:`parse_date`, but allow single-digit months and days."""
    return extract_full_match(text, _LENIENT_DATE_PATTERN).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a UTC offset; return null if invalid."""
    return extract_full_match(text, _TIMESTAMP_PATTERN).try_cast("timestamp")


def date_sequence(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or an empty array if reversed."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array())


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for midnight UTC on ``day``."""
    return F.lit(datetime.combine(day, time(), UTC))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def utc_month(instant: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def utc_hour(instant: Column) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return F.pmod(floor_div(F.unix_micros(instant), MICROS_PER_HOUR), 24).cast("int")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)
